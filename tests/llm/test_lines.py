"""Test suffix array construction against a naive sort, and detection and removal of repeated lines."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from hailstone.llm import lines, queries
from hailstone.llm.lines.suffix_array import build_suffix_array, compute_suffix_ranks
from hailstone.session import session_settings
from hailstone.sources.scratch import Scratch
from tests.compare import create_df, collect_tuples
from tests.llm.corpus import create_documents_df, random_sentence

MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def test_suffix_order_and_lcp_lengths_match_naive_sort(spark):
    rng = random.Random(4)
    long_string = tuple(rng.choices(range(3), k=61))
    strings = [
        long_string,
        long_string,
        (*long_string[:55], 7),
        long_string[:17],
        (1,) * 22,
        (0, 1) * 9,
        (2,),
    ]
    symbols = [
        (100 * string_id + offset, 100 * string_id + len(string), len(string), symbol)
        for string_id, string in enumerate(strings)
        for offset, symbol in enumerate(string)
    ]
    with session_settings(spark, MULTI_PARTITION_SETTINGS), Scratch(spark) as scratch:
        symbols_df = create_df(
            spark, symbols, "at long, stop long, span long, rank long"
        )
        entries = build_suffix_array(
            compute_suffix_ranks(symbols_df, scratch), scratch
        ).collect()
    actual = [
        (strings[entry.first // 100][entry.first % 100 :], entry.copies, entry.common)
        for entry in sorted(entries, key=lambda entry: entry.ranks)
    ]
    suffix_counts = Counter(
        string[start:] for string in strings for start in range(len(string))
    )
    sorted_suffixes = sorted(suffix_counts)
    lcp_lengths = [
        len(commonprefix(pair)) for pair in zip([(), *sorted_suffixes], sorted_suffixes)
    ]
    assert actual == list(
        zip(sorted_suffixes, map(suffix_counts.get, sorted_suffixes), lcp_lengths)
    )


def test_reports_maximal_run_once_at_first_occurrence(spark):
    texts = ["xabcdefy", "abcdefz", "wabcdef", "pq", "rpq", "fa"]
    docs = create_documents_df(spark, list(enumerate(map("\n".join, texts))))
    with session_settings(spark, MULTI_PARTITION_SETTINGS):
        assert sorted(collect_tuples(lines.find_repeated_runs(docs))) == [
            (0, 1, 6, 3),
            (3, 0, 2, 2),
        ]


def test_ignores_blank_lines_and_padding_and_keeps_runs_below_min_lines(spark):
    texts = ["a\nb\nc", "new\n a \n\nb\r\nc\n\nend", "a\nb\nother", None]
    deduped_df = lines.delete_repeated_runs(
        create_documents_df(spark, list(enumerate(texts))), min_lines=3
    )
    expected = [(0, texts[0], 0), (1, "new\nend", 3), (2, texts[2], 0), (3, None, 0)]
    assert (
        sorted(collect_tuples(deduped_df.drop("runs_deleted", "longest_run")))
        == expected
    )


def test_deduplicates_single_lines_and_one_line_documents(spark, tmp_path):
    # The boilerplate is synthetic test data.
    banner = "subscribe to our newsletter."
    cases = [
        (f"a\n{banner}\nb", f"a\n{banner}\nb", 0, 0, 0),
        (f"c\n {banner}\r\n\nd", "c\nd", 1, 1, 1),
        (random_sentence(0), random_sentence(0), 0, 0, 0),
        (random_sentence(0), "", 1, 1, 1),
        (f"e\nf\ne\ng\n{banner}", "e\nf\ng", 2, 2, 1),
        (f"h\na\n{banner}\nb", "h", 3, 1, 3),
    ]
    docs = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    with session_settings(spark, MULTI_PARTITION_SETTINGS):
        actual = sorted(
            collect_tuples(queries.texts_without_repeated_lines(spark, str(tmp_path)))
        )
    assert actual == [
        (doc_id, *expected) for doc_id, (_, *expected) in enumerate(cases)
    ]


def test_rejects_zero_min_lines(spark):
    with pytest.raises(ValueError, match="at least one line"):
        lines.delete_repeated_runs(create_documents_df(spark, []), min_lines=0)
