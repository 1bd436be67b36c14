"""Test every operator and stage on edge-case rows, huge texts, empty input and column name conflicts."""

from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from hailstone.llm import alignment, bpe, jaccard, passages, rules, sharding
from hailstone.llm.quality import fit_quality
from hailstone.llm.support.corpus import wrap_with_key
from hailstone.llm.toxicity import fit_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, random_sentence

CONFLICTING_COLUMN_NAMES = [
    "row",
    "doc",
    "version",
    "size",
    "node",
    "doomed",
    "edits",
    "spans",
    "label",
    "tokens",
]


def scores(fit, docs: DataFrame) -> DataFrame:
    return fit(docs, docs.selectExpr("doc_id", "doc_id % 2 AS label")).score(docs)


def staged(stage, docs: DataFrame) -> DataFrame:
    return stage(docs.sparkSession, docs, "")


OPERATORS = {
    "round_trip": bpe.round_trip,
    "ledger": rules.rule_ledger,
    "components": jaccard.similar_components,
    "passages": passages.remove_repeated_passages,
    "alignment": lambda docs: alignment.summarize_alignments(
        alignment.align_tokens(docs)
    ),
    "shards": partial(sharding.write_shards, shards=2),
    "quality": partial(scores, partial(fit_quality, steps=5)),
    "toxicity": partial(scores, fit_toxicity),
    **{name: partial(staged, stage) for name, stage in STAGES},
}
EXPECTED_ROW_COUNTS = {"quality_rules": 4, "line_dedup": 10, "near_duplicates": 11}

# A 3 MB document ending in a synthetic email address and passage. The passage is repeated under a
# null id, and a second passage appears in two rows with the same id but different texts.
PASSAGE = random_sentence(7, 300)
OTHER = random_sentence(8, 300)
HUGE_DOCUMENT = "\n".join(
    [
        *(random_sentence(seed, 500) for seed in range(100, 1100)),
        "kim@example.org",
        PASSAGE,
    ]
)
DUPLICATE_ID_ROWS = [(5, f"{OTHER}\none"), (5, f"{OTHER}\ntwo")]
INPUTS = {
    "odd": EDGE_CASE_ROWS,
    "none": [],
    "huge": [(None, PASSAGE), (9, HUGE_DOCUMENT), *DUPLICATE_ID_ROWS],
}


@pytest.fixture(scope="module")
def results(spark) -> dict[tuple[str, str], Future]:
    """Run all cases concurrently, since a single case leaves most cores idle."""

    def run_case(name: str, input_name: str) -> list:
        docs = create_documents_df(spark, INPUTS[input_name])
        return OPERATORS[name](
            docs.withColumns({n: F.lit("own") for n in CONFLICTING_COLUMN_NAMES})
        ).collect()

    cases = [(name, input_name) for name in OPERATORS for input_name in INPUTS]
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, *case) for case in cases}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(results, name):
    assert results[name, "none"].result() == []


@pytest.mark.parametrize("name", [name for name in OPERATORS if name != "packing"])
def test_edge_case_input_returns_expected_row_count(results, name):
    assert len(results[name, "odd"].result()) == EXPECTED_ROW_COUNTS.get(
        name, len(EDGE_CASE_ROWS)
    )


def test_packs_every_edge_case_row(results):
    assert sum(
        segment.start == 0 for segment in results["packing", "odd"].result()
    ) == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("name", ["passages", *[name for name, _ in STAGES[:-1]]])
def test_extra_columns_pass_through(results, name):
    for row in results[name, "odd"].result():
        assert {row[column] for column in CONFLICTING_COLUMN_NAMES} == {"own"}


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_rows_score_between_zero_and_one(results, name):
    assert all(0 <= row.score <= 1 for row in results[name, "odd"].result())


@pytest.mark.parametrize("name", OPERATORS)
def test_huge_document_appears_in_output(results, name):
    assert 9 in {row.doc_id for row in results[name, "huge"].result()}


def test_replaces_pii_at_end_of_huge_document(results):
    (text,) = [
        row.text for row in results["personal_data", "huge"].result() if row.doc_id == 9
    ]
    assert len(text) == len(HUGE_DOCUMENT) and "kim@example.org" not in text


@pytest.mark.parametrize("name", ["passages", "line_dedup"])
def test_orders_null_ids_last_and_duplicate_ids_by_text_hash(spark, results, name):
    first_text = (
        wrap_with_key(create_documents_df(spark, DUPLICATE_ID_ROWS))
        .orderBy("version")
        .first()
        .row.text
    )
    texts = [row.text for row in results[name, "huge"].result()]
    assert [text for text in texts if PASSAGE in text] == [HUGE_DOCUMENT]
    assert [text for text in texts if OTHER in text] == [first_text]


def test_near_dedup_breaks_id_ties_by_text_hash(spark, results):
    first_text = (
        wrap_with_key(create_documents_df(spark, DUPLICATE_ID_ROWS))
        .orderBy("version")
        .first()
        .row.text
    )
    rows = results["near_duplicates", "huge"].result()
    assert [row.text for row in rows if row.doc_id == 5] == [first_text]
