"""Small corpora and reference implementations for the operator tests. All texts are synthetic."""

import random
import re
import string
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.compare import create_df

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_sentence(seed: int, num_words: int = 80) -> str:
    """Generate a sentence of random words that shares no passage with those of other seeds."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeinorstl", k=rng.randint(3, 7))) for _ in range(num_words)
    )
    return " ".join(words) + "."


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions replaced."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = words_of((text or "").translate(_ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_components(sets: list[set], percent: int) -> list[int]:
    """Label each set with its connected component's lowest index, by all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            merged_labels = {labels[a], labels[b]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return labels


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "ONE",
    "İstanbul ΟΔΟΣ é 日本語 🙂 it's 1234 <|endoftext|>\x00\x1c\x85end",
    "x" * 5_000,
    "again and again " * 400,
    random_sentence(1000, 12_000),
]

# Also includes a duplicate row, an ID with two different texts, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, random_sentence(20)),
    (20, random_sentence(20)),
    (20, random_sentence(21)),
    (None, "a b"),
]
