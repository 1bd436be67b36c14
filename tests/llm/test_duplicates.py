"""Test document, line and passage deduplication with brute-force references and injected duplicates."""

import random
from itertools import combinations

import pytest

from hailstone.llm import jaccard, lines, passages
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    brute_force_components,
    random_sentence,
    reference_shingles,
    words_of,
)


def test_components_match_brute_force_with_oversized_groups(spark):
    rng = random.Random(1)
    near_duplicates = [
        replace_words(random_sentence(n % 3), *rng.sample(range(80), n % 4))
        for n in range(90)
    ]
    texts = [*EDGE_CASE_TEXTS, *near_duplicates]
    sets = [reference_shingles(text, 4) for text in texts]
    component_ids = brute_force_components(sets, 85)
    docs = create_documents_df(spark, list(enumerate(texts)))
    result_df = jaccard.similar_components(docs, words=4, percent=85, block_sets=8)
    assert sorted(collect_tuples(result_df)) == [
        (n, len(sets[n]), component_ids[n]) for n in range(len(texts))
    ]


def test_similarity_join_returns_all_similar_pairs_of_distinct_sets(spark):
    texts = [replace_words(random_sentence(n % 2), n // 2 * 7) for n in range(12)] + [
        random_sentence(0),
        random_sentence(0),
        random_sentence(9),
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    pairs_df, members_df = jaccard.find_similar_pairs(docs, block_sets=3)
    set_id_by_doc = dict(collect_tuples(members_df))
    sets = [reference_shingles(text, 5) for text in texts]
    expected = {
        tuple(sorted([set_id_by_doc[a], set_id_by_doc[b]]))
        for a, b in combinations(range(len(texts)), 2)
        if sets[a] != sets[b]
        and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    assert expected and sorted(collect_tuples(pairs_df)) == sorted(expected)
    assert set_id_by_doc[12] == set_id_by_doc[13]


@pytest.mark.parametrize("min_lines", [1, 2])
def test_deletes_only_later_occurrences_of_repeated_runs(spark, min_lines):
    rng = random.Random(2)
    texts = [rng.choices("abcdefghijklmnop", k=rng.randint(1, 12)) for _ in range(50)]
    texts += [texts[0], ["z"] * 19, ["unique", *texts[3], "single"]]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        deleted_indices = set()
        for start in range(len(text) - min_lines + 1):
            run = tuple(text[start : start + min_lines])
            deleted_indices |= (
                set(range(start, start + min_lines)) if run in seen else set()
            )
            seen.add(run)
        kept_lines = [line for i, line in enumerate(text) if i not in deleted_indices]
        deleted_runs = "".join(
            " x"[i in deleted_indices] for i in range(len(text))
        ).split()
        longest_run = max(map(len, deleted_runs), default=0)
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(deleted_indices),
                len(deleted_runs),
                longest_run,
            )
        )
    docs = create_documents_df(spark, list(enumerate(map("\n".join, texts))))
    assert (
        sorted(collect_tuples(lines.delete_repeated_runs(docs, min_lines))) == expected
    )


def test_removes_only_duplicate_passages_from_later_documents(spark):
    passage = random_sentence(0, 120)
    texts = [
        f"{random_sentence(1)}\n{passage}",
        f"{passage}\n{random_sentence(2)}",
        f"{random_sentence(3)}\n{replace_words(passage, 40, 80)}",
        f"{random_sentence(4)} {passage} {random_sentence(5)}",
        random_sentence(6),
        random_sentence(6),
    ]
    expected = [
        texts[0],
        random_sentence(2),
        random_sentence(3),
        f"{random_sentence(4)} {random_sentence(5)}",
        random_sentence(6),
        "",
    ]
    deduped_df = passages.remove_repeated_passages(
        create_documents_df(spark, list(enumerate(texts)))
    )
    rows = sorted(deduped_df.collect())
    assert [words_of(row.text) for row in rows] == list(map(words_of, expected))
    sources = [[span.source for span in row.removed] for row in rows]
    assert sources == [[], [0], [0], [0], [], [4]]
    methods = [passages.METHOD_BITS[name] for name in ("paragraph", "inset")]
    assert [rows[n].removed[0].methods for n in (2, 3)] == methods


def test_removes_paragraphs_that_brute_force_links_to_an_earlier_document(spark):
    rng = random.Random(4)
    paragraphs = [
        replace_words(
            random_sentence(rng.randrange(12), 70),
            *rng.sample(range(70), rng.randrange(4)),
        )
        for _ in range(180)
    ]
    component_ids = brute_force_components(
        [reference_shingles(paragraph, 5) for paragraph in paragraphs], 80
    )
    expected = [
        "" if component_ids[n] // 3 < n // 3 else text
        for n, text in enumerate(paragraphs)
    ]
    docs = create_documents_df(
        spark, [(n, "\n".join(paragraphs[3 * n : 3 * n + 3])) for n in range(60)]
    )
    deduped_df = passages.remove_repeated_passages(
        docs, recall=0.99999, inset_words=999, block_sets=4
    )
    assert [words_of(row.text) for row in sorted(deduped_df.collect())] == [
        words_of(" ".join(expected[3 * n : 3 * n + 3])) for n in range(60)
    ]
    assert 12 < len(set(component_ids)) < len(set(paragraphs))
