"""Rule-based quality filtering, with results stored as a ledger of failure bitmasks.

Texts are scanned once. The ledger table stores each document's metrics and one bit per failed
rule. A policy is a mask over those bits, so changing the policy or measuring a rule's impact reads
only the ledger, never the texts. Everything uses built-in SQL functions, and computing the metrics
requires no shuffle.

A word is a run of characters other than space and U+0009 to U+000D. Null and empty texts have no
words and fail ``too_few_words``. Each row is evaluated independently and without truncation, in
O(n log n) time for n words, so rows with null ids and duplicate rows each get their own entry.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.llm.support.corpus import sanitize_text
from hailstone.llm.support.expressions import let, evaluate_once
from hailstone.sources.literal import create_literal_df
from hailstone.sources.scratch import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WINDOW_WORDS = 3


def _exceeds_percent(
    numerator: str, percent: int, denominator: str
) -> Callable[[], Column]:
    return lambda: 100 * F.col(numerator) > percent * F.col(denominator)


def _below_percent(
    numerator: str, percent: int, denominator: str
) -> Callable[[], Column]:
    return lambda: 100 * F.col(numerator) < percent * F.col(denominator)


# Failure condition per rule. A rule's index is its bit in stored ledgers, so only append new rules.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 50,
    "repeated_words": _exceeds_percent("n_repeat_words", 50, "n_words"),
    "many_symbols": _exceeds_percent("n_symbols", 10, "n_words"),
    "few_letters": _below_percent("n_letters", 60, "word_chars"),
    "mostly_capitals": _exceeds_percent("n_capitals", 50, "n_letters"),
    "short_words": _below_percent("word_chars", 200, "n_words"),
    "long_words": _exceeds_percent("word_chars", 1500, "n_words"),
    "broken_encoding": _exceeds_percent("n_broken", 1, "word_chars"),
    "mostly_duplicate_lines": _exceeds_percent("n_dup_lines", 70, "n_lines"),
    "some_duplicate_lines": _exceeds_percent("n_dup_lines", 30, "n_lines"),
    "unfinished_lines": _below_percent("n_finished_lines", 50, "n_lines"),
    "too_many_words": lambda: F.col("n_words") > 100_000,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger entries passing all of the policy's rules."""
        return F.col("failed_rules").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("1-base", ("too_few_words", "repeated_words"))
STANDARD_POLICY = Policy(
    "2-standard",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "few_letters",
        "mostly_capitals",
        "short_words",
        "long_words",
        "broken_encoding",
        "mostly_duplicate_lines",
    ),
)
STRICT_POLICY = Policy(
    "3-strict",
    (
        *STANDARD_POLICY.rules,
        "some_duplicate_lines",
        "unfinished_lines",
        "too_many_words",
    ),
)


def rule_ledger(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Materialize and return each row's ``doc_id``, metrics and ``failed_rules`` bitmask.

    The ledger is written as Parquet to ``output``, which must not already exist, or to shared
    scratch storage by default.
    """
    ledger = _evaluate_rules(docs).withColumn("doc_id", F.col("row.doc_id")).drop("row")
    ledger = ledger.select("doc_id", *ledger.columns[:-1])
    if output is None:
        return materialize(ledger, "ledger")
    ledger.write.parquet(output)
    return docs.sparkSession.read.parquet(output)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the rejection ``reasons`` and the ``policy`` version as columns."""
    reasons = [F.when(_failed_any_rule(RULE_BITS[name]), name) for name in policy.rules]
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "reasons": F.concat_ws(",", *reasons),
            "policy": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute the impact of toggling each rule. Returns one row per rule, even for empty input.

    ``failed`` counts the documents that fail the rule. ``decided`` and ``decided_words`` cover the
    subset that passes the rest of the policy: these would be kept if an ``enforced`` rule were
    disabled, or rejected if an unenforced rule were enabled. ``implies`` is the bitmask of rules
    that all failing documents also fail, which helps identify redundant rules.
    """
    counts_by_mask = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    other_rules_mask = F.bitwise_not("bit").bitwiseAND(policy.mask)
    rule_stats = (
        counts_by_mask.withColumn(
            "bit", F.explode(F.lit(list(RULE_BITS.values())).cast("array<bigint>"))
        )
        .where(_failed_any_rule(F.col("bit")))
        .groupBy("bit")
        .agg(
            F.sum("documents").alias("failed"),
            F.sum(
                F.when(~_failed_any_rule(other_rules_mask), F.col("documents"))
            ).alias("decided"),
            F.sum(F.when(~_failed_any_rule(other_rules_mask), F.col("words"))).alias(
                "decided_words"
            ),
            F.bit_and("failed_rules").alias("implies"),
        )
    )
    rules = create_literal_df(
        ledger.sparkSession,
        [(name, bit, name in policy.rules) for name, bit in RULE_BITS.items()],
        "rule string, bit bigint, enforced boolean",
    )
    return (
        rules.join(rule_stats, "bit", "left")
        .select(*rules.columns, *rule_stats.columns[1:])
        .fillna(0)
    )


def filter_passing_documents(
    docs: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules run inline, so there is no shuffle."""
    return _evaluate_rules(docs).where(policy.keeps()).select("row.*")


def _failed_any_rule(mask: Column | int) -> Column:
    return F.col("failed_rules").bitwiseAND(mask) != 0


def _evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its metrics and failure bitmask."""
    with_metrics = docs.select(
        F.struct("*").alias("row"),
        evaluate_once(let(sanitize_text(), _compute_text_metrics)).alias(
            "measurements"
        ),
    ).select("row", "measurements.*")
    bits = [
        F.when(fails(), RULE_BITS[name]).otherwise(0).cast("long")
        for name, fails in RULES.items()
    ]
    return with_metrics.withColumn("failed_rules", reduce(operator.add, bits))


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column, joined_words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(joined_words),
            "n_symbols": _count_chars_excluding(joined_words, "[^#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_letters": F.length(joined_words)
            - _count_chars_excluding(joined_words, r"[\p{L}\p{M}]"),
            "n_capitals": _count_chars_excluding(joined_words, r"\P{Lu}"),
            "n_broken": F.length(joined_words)
            - F.length(F.replace(joined_words, F.lit("�"))),
            "n_lines": F.size(lines),
            "n_finished_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(
        all_words,
        lambda words: let(
            F.struct(
                non_blank_lines.alias("lines"), F.array_join(words, "").alias("packed")
            ),
            lambda parts: build_metrics(words, parts["lines"], parts["packed"]),
        ),
    )


def _count_chars_excluding(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _has_terminal_punctuation(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r\"')”»"))
    return reduce(operator.or_, [trimmed.endswith(mark) for mark in ".!?…。"])


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so each n-gram is first encoded as a long
    with its hash in the high 32 bits and its position in the low 32 bits. Only n-grams that share a
    hash are then compared by their actual words.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def encode_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, ngram_size)
        )

    ngram_size = F.lit(_WINDOW_WORDS)
    codes = F.transform(F.sequence(F.lit(0), F.size(words) - ngram_size), encode_ngram)
    candidates = _filter_duplicates_by_key(codes, lambda code: F.shiftright(code, 32))
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    return F.when(
        F.size(words) > ngram_size,
        let(F.sort_array(duplicates["start"]), count_covered_words),
    ).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
