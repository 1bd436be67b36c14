"""Test quality rule metrics against a pure-Python reference implementation."""

import random
from collections import Counter

from hailstone.llm import rules
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_sentence,
    words_of,
)


def counted(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts(spark):
    rng, fragments = random.Random(3), [
        "a ",
        "b ",
        "é# ",
        "🙂",
        "\n",
        "\n",
        "\t",
        "<|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=size)) for size in range(100)],
    ]
    ledger_df = rules.rule_ledger(
        create_documents_df(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    metrics_df = ledger_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert collect_tuples(metrics_df) == list(map(counted, texts))


def test_computes_policies_and_ablations_from_same_ledger(spark):
    texts = [
        random_sentence(0),
        random_sentence(1, 10),
        random_sentence(2).upper(),
        random_sentence(3, 10).upper(),
    ]
    ledger_df = rules.rule_ledger(create_documents_df(spark, list(enumerate(texts))))
    for policy, expected_ids in [
        (rules.BASE_POLICY, {0, 2}),
        (rules.STANDARD_POLICY, {0}),
    ]:
        verdicts = rules.apply_policy(ledger_df, policy).collect()
        assert {row.doc_id for row in verdicts if row.kept} == expected_ids
    ablations = {
        row.rule: (row.failed, row.decided)
        for row in rules.compute_rule_ablations(ledger_df).collect()
    }
    assert ablations["too_few_words"] == ablations["mostly_capitals"] == (2, 1)
    assert ablations["many_symbols"] == (0, 0)
