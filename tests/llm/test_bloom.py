"""Tests for the Bloom filter that avoids shuffling unedited texts, and for workspace isolation."""

from collections import Counter

import pytest

from hailstone.llm.support import bloom
from hailstone.llm.support.corpus import DOC_KEY, Workspace, wrap_with_key, join_edits
from tests.compare import collect_task_metrics, collect_tuples


@pytest.mark.parametrize("count", [0, 1, 30_000])
def test_no_false_negatives_and_low_false_positive_rate(spark, count):
    might_contain = bloom.build_bloom_predicate("id", spark.range(count))
    assert spark.range(count).where(might_contain).count() == count
    assert spark.range(-50_000, 0).where(might_contain).count() < 0.02 * 50_000


def test_join_edits_shuffles_only_candidate_rows_unless_filter_is_too_large(
    spark, monkeypatch
):
    docs = spark.range(5_000).selectExpr(
        "nullif(id % 4000, 20) AS doc_id", "string(id) AS text"
    )
    edits = wrap_with_key(docs.where("int(text) % 20 = 0")).selectExpr(
        *DOC_KEY, "'new' AS edit"
    )
    expected = Counter(
        collect_tuples(docs.selectExpr("*", "if(int(text) % 20 = 0, 'new', NULL)"))
    )

    def count_shuffled_records() -> int:
        joined = join_edits(docs, edits).select("row.*", "edit")
        actual = Counter()
        task_metrics = collect_task_metrics(
            spark, lambda: actual.update(collect_tuples(joined))
        )
        assert actual == expected
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )

    assert count_shuffled_records() < 600
    monkeypatch.setattr(bloom, "MAX_BYTES", 100)
    assert count_shuffled_records() > 5_000


def test_workspace_does_not_modify_session_config(spark):
    original_conf = spark.conf.getAll
    with Workspace(spark) as workspace:
        materialized_df = workspace.keep(spark.range(3))
        result_df = workspace.result(spark.range(3), "numbers")
        assert all(
            file.endswith(".zstd.parquet") for file in materialized_df.inputFiles()
        )
        assert spark.conf.getAll == original_conf
    assert result_df.sparkSession is spark and result_df.count() == 3
