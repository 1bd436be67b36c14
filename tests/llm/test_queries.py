"""Test the queries on the sample corpus."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from tokenizers import Tokenizer

from hailstone.llm import queries
from hailstone.llm.bpe import DEFAULT_TOKENIZER
from hailstone.llm.cli import main
from tests.compare import collect_tuples
from tests.llm.corpus import reference_shingles, words_of


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    """Return the text of each sample document, keyed and ordered by ``doc_id``."""
    docs = pd.read_parquet(f"{sample}/documents.parquet")
    return docs.set_index("doc_id").sort_index().text.fillna("").to_dict()


def test_additional_rules_keep_high_quality_and_reject_low_quality_documents(
    spark, sample
):
    verdicts = queries.rule_verdicts(spark, sample).toPandas()
    assert not verdicts.kept[verdicts.base_failed].any()
    labelled = verdicts[~verdicts.base_failed].merge(
        pd.read_parquet(f"{sample}/labels.parquet")
    )
    keep_rates = labelled.groupby("quality").kept.mean()
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.5


def test_token_digests_match_reference_tokenizer(spark, sample, texts):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    rows = queries.token_digests(spark, sample).collect()
    assert len(rows) == len(texts)
    for doc_id, *actual in rows:
        token_ids = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        assert actual == [
            len(token_ids),
            digest(" ".join(map(str, token_ids))),
            digest(decoded),
        ]


def test_components_match_unfiltered_similarity_join(spark, sample, texts):
    sets = {doc_id: reference_shingles(text, 4) for doc_id, text in texts.items()}
    inverted_index, roots = defaultdict(list), {}
    for doc_id, shingles in sets.items():
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        merged_roots = {doc_id} | {
            roots[other_id]
            for other_id, overlap in overlaps.items()
            if 100 * overlap >= 85 * (len(shingles) + len(sets[other_id]) - overlap)
        }
        roots[doc_id] = doc_id
        roots = {
            member: min(merged_roots) if root in merged_roots else root
            for member, root in roots.items()
        }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    actual = sorted(collect_tuples(queries.near_duplicate_components(spark, sample)))
    assert actual == [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in texts]


def test_line_dedup_keeps_only_first_occurrences(spark, sample, texts):
    result_df = queries.texts_without_repeated_lines(spark, sample)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    seen = set()
    for doc_id, text in texts.items():
        lines, deleted_indices = [
            line.strip() for line in text.split("\n") if words_of(line)
        ], set()
        for i, line in enumerate(lines):
            deleted_indices |= {i} if line in seen else set()
            seen.add(line)
        kept_lines = [line for i, line in enumerate(lines) if i not in deleted_indices]
        assert words_of(rows_by_id[doc_id].text) == words_of(" ".join(kept_lines))
        assert rows_by_id[doc_id].lines_deleted == len(deleted_indices)


def test_removes_long_duplicate_passages_and_leaves_unique_documents_unchanged(
    spark, sample, texts
):
    def hash_ngrams(text: str, width: int) -> set[int]:
        return {
            hash(ngram)
            for ngram in reference_shingles(text, width)
            if len(ngram) == width
        }

    result_df = queries.texts_without_repeated_passages(spark, sample)
    deduped_texts = dict(collect_tuples(result_df.select("doc_id", "text").fillna("")))
    seen = set()
    for doc_id, text in texts.items():
        short_ngrams = hash_ngrams(text, 10)
        assert seen.isdisjoint(hash_ngrams(deduped_texts[doc_id], 50))
        assert deduped_texts[doc_id] == text or not seen.isdisjoint(short_ngrams)
        seen.update(short_ngrams, hash_ngrams(text, 50))


def test_replaces_all_pii_and_leaves_other_documents_unchanged(spark, sample, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|[\da-fA-F]{16,}"
    )
    for row in queries.surrogate_texts(spark, sample).fillna("").collect():
        entities = [
            match
            for match in pii_pattern.findall(texts[row.doc_id])
            if not match.isalpha()
        ]
        assert not any(entity in row.text for entity in entities)
        assert entities or row.text == texts[row.doc_id]


def test_cli_writes_query_result(spark, sample, texts, tmp_path):
    main(["rule_verdicts", sample, "--output", f"{tmp_path}/verdicts"])
    assert sorted(pd.read_parquet(tmp_path / "verdicts").doc_id) == list(texts)
