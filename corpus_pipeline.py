"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. All but the last return the columns of ``docs``, with ``n_chars`` kept in sync with the text.
Edge cases are documented in each operator's module. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.llm import jaccard, lines, packing, privacy, rules
from hailstone.llm.queries import build_piece_manifest, get_surrogate_key
from hailstone.llm.support.corpus import read_table
from hailstone.sources.scratch import Scratch, materialize

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return rules.filter_passing_documents(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that end up blank."""
    deduped_df = lines.delete_repeated_runs(docs, report=False)
    return deduped_df.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked at 80% Jaccard similarity on five-word shingles."""
    return jaccard.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data and secrets with surrogate values. No rows are dropped."""
    return privacy.replace_with_surrogates(docs, get_surrogate_key(spark), report=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the pieces with their tokens."""
    return build_piece_manifest(packing.pack_documents(docs), "tokens")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]

# Line deduplication can push a near-duplicate below the similarity threshold. This order drops
# near-duplicates while they are intact, then reapplies the quality rules to the shortened texts.
NEAR_DEDUP_FIRST_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("line_dedup", delete_repeated_lines),
    ("quality_rules_again", apply_quality_rules),
    *STAGES[3:],
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    *cleaning_stages, (last_name, last_stage) = stages
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
