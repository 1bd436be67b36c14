"""Command-line interface: ``python -m hailstone.llm NAME FOLDER [--output PATH]``."""

import argparse
import inspect
from collections.abc import Sequence

from hailstone.llm import queries
from hailstone.session import build_session
from hailstone.sources.scratch import application_scratch_dir

JOBS = (
    queries.rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.texts_without_repeated_lines,
    queries.texts_without_repeated_passages,
    queries.near_duplicate_components,
    queries.surrogate_texts,
    queries.token_digests,
    queries.token_alignments,
    queries.packed_pieces,
    queries.document_shards,
    queries.similar_embeddings,
    queries.embedding_clusters,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a folder of corpus tables, then write the result to Parquet or show it."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    with application_scratch_dir(spark):
        result = args.job(spark, args.folder)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hailstone.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument(
            "folder", help="folder of documents.parquet and the other tables"
        )
        subparser.add_argument(
            "--output", help="new Parquet folder; without it, some rows are shown"
        )
        subparser.set_defaults(job=job)
    return parser
