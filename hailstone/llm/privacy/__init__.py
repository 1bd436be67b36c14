"""Replacing personal data and secrets with keyed surrogates.

A surrogate is of the same kind as what it replaces and is written the same way: a card number keeps
its grouping and passes the Luhn check, and a woman's name in Cyrillic becomes another. It is drawn
from an HMAC of the entity, so it cannot be traced back without the key.

- Coreference: all mentions of an entity get one surrogate throughout the corpus, however they are
  formatted or inflected. A person who has a title in one document is recognized in all others, and
  a bare first name or surname in any document that gives the name in full (see ``persons``).
- Distinctness: no two entities share a surrogate, and none gets a value that is an entity of the
  corpus. A draw that collides is drawn again.

Everything here is built from SQL functions. Mentions are rows with the offsets of their bytes, so
the work is linear in a text however many it holds. Texts are read in full, and one without an
entity, null or empty ones included, is returned as it is. Null ids and repeated rows are treated
like any other, and no documents give no rows. Originals are stored only while the operator runs.
"""

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.llm.privacy import identifiers, names, persons
from hailstone.llm.privacy.kinds import dispatch_by_kind
from hailstone.llm.support.corpus import (
    DOC_KEY,
    Workspace,
    wrap_with_key,
    unwrap_documents,
    sanitize_text,
    join_edits,
)
from hailstone.llm.support.expressions import let, evaluate_once, splice_spans
from hailstone.sources.scratch import Scratch

KINDS = (*identifiers.KINDS, *names.KINDS)

_ENTITY_KEY = ["kind", "value"]
_DRAWS_PER_ROUND = 8
_MAX_ROUNDS = 32

# So many characters around a word decide whether it is a name.
_CONTEXT_LENGTH = 40


def replace_with_surrogates(
    docs: DataFrame, key: str, report: bool = True, known_names: DataFrame | None = None
) -> DataFrame:
    """Every row with its new ``text``. ``report`` adds ``n_replaced`` and their ``entity_kinds``.

    ``known_names`` adds to the common names a table of any size, with a ``name`` and its ``kind``:
    ``female_name``, ``male_name``, ``given_name`` or ``surname``.

    The result depends on ``key``, and on the rest of the corpus where that names a person or draws
    collide. Anyone who can read the job's query plans can use the key, so protect its event logs.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    with Workspace(docs.sparkSession) as scratch:
        mentions = scratch.keep(find_mentions(docs, scratch, known_names))
        surrogates = assign_surrogates(
            mentions.select(*_ENTITY_KEY).distinct(), key, scratch
        )
        written = dispatch_by_kind(
            KINDS, lambda kind: kind.render(F.col("surface"), F.col("surrogate"))
        )
        edits = (
            mentions.join(surrogates, _ENTITY_KEY)
            .select(
                *DOC_KEY,
                F.struct("begin", "end", "kind", written.alias("written")).alias(
                    "edit"
                ),
            )
            .groupBy(*DOC_KEY)
            .agg(F.sort_array(F.collect_list("edit")).alias("edits"))
        )
        edits = scratch.result(edits, "surrogates")

    found = F.col("edits")
    rebuilt = splice_spans(sanitize_text("row.text"), found, "written")
    changes = {"text": F.when(found.isNull(), F.col("row.text")).otherwise(rebuilt)}
    if report:
        changes["n_replaced"] = F.coalesce(F.array_size(found), F.lit(0))
        changes["entity_kinds"] = F.concat_ws(
            ",", F.sort_array(F.array_distinct(found["kind"]))
        )
    return unwrap_documents(join_edits(docs, edits), **changes)


def find_mentions(
    docs: DataFrame, scratch: Scratch, known_names: DataFrame | None = None
) -> DataFrame:
    """Each mention's document, ``begin`` and ``end``, ``surface``, ``kind`` and ``value``."""
    lexicon = scratch.keep(names.build_lexicon(docs.sparkSession, known_names))
    spans = scratch.keep(
        persons.annotate_word_runs(_extract_candidate_spans(docs), lexicon)
    )
    is_word = F.col("is_word")
    people = persons.find_name_mentions(spans.where(is_word), scratch)
    others = identifiers.classify_identifier_mentions(spans.where(~is_word))
    return people.union(others.select(people.columns))


def assign_surrogates(entities: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Give each distinct ``kind`` and ``value`` a ``surrogate`` of its own.

    In each round the entities still without one make several draws. A value that is taken goes to
    nobody, and a contested one to the earliest draw. Each entity keeps the first draw that it wins.
    This raises an error if a format runs out of unused values, rather than merge two entities.
    """
    settled = []
    pending = entities
    draws = range(1)
    drawn = _make_surrogate_generator(key)
    taken = entities.select(F.col("value").alias("surrogate"))
    for _ in range(_MAX_ROUNDS):
        claims = drawn(pending, draws).unionByName(taken, allowMissingColumns=True)
        winners = (
            claims.groupBy("surrogate")
            .agg(F.min(F.struct("draw", *_ENTITY_KEY)).alias("winner"))
            .select("surrogate", "winner.*")
            .where(F.col("draw").isNotNull())
        )
        outcome = scratch.keep(
            winners.unionByName(pending, allowMissingColumns=True)
            .groupBy(*_ENTITY_KEY)
            .agg(F.min_by("surrogate", "draw").alias("surrogate"))
        )
        settled.append(outcome.where(F.col("surrogate").isNotNull()))
        pending = outcome.where(F.col("surrogate").isNull()).select(*_ENTITY_KEY)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        taken = taken.union(settled[-1].select("surrogate"))
        draws = range(draws.stop, draws.stop + _DRAWS_PER_ROUND)
    raise RuntimeError(f"no unused surrogate is left for some {pending.first().kind}")


def _extract_candidate_spans(docs: DataFrame) -> DataFrame:
    """Every identifier, and every capitalized word of a text that may hold a name, in its place."""

    def of_text(text: Column) -> Column:
        with_words = _extract_matches(
            text, f"{identifiers.PATTERN}|{persons.NAME_WORD_PATTERN}"
        )
        return F.when(text.rlike(persons.NAME_HINT_PATTERN), with_words).otherwise(
            _extract_matches(text, identifiers.PATTERN)
        )

    size = F.octet_length("surface")
    is_word = F.col("is_word")
    end = (
        F.sum(F.col("gap") + size)
        .over(Window.partitionBy(*DOC_KEY).orderBy("place"))
        .cast("int")
    )
    return (
        wrap_with_key(docs.select("doc_id", "text"))
        .select(
            *DOC_KEY,
            evaluate_once(let(sanitize_text("row.text"), of_text)).alias("matches"),
        )
        .dropna(subset="matches")
        .dropDuplicates(DOC_KEY)
        .select(*DOC_KEY, F.posexplode("matches").alias("place", "match"))
        .select(*DOC_KEY, "place", "match.*")
        .withColumns(
            {
                "end": end,
                "is_word": F.col("surface").rlike(f"^{persons.NAME_WORD_PATTERN}$"),
            }
        )
        .withColumns(
            {side: F.when(is_word, F.col(side)) for side in ("before", "after")}
        )
        .withColumn("begin", F.col("end") - size)
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    """Each match, the ``gap`` of bytes since the last, and some text ``before`` and ``after``."""

    def between(gaps: Column, found: Column) -> Column:
        return F.transform(
            found,
            lambda surface, number: F.struct(
                surface.alias("surface"),
                F.octet_length(gaps[number]).alias("gap"),
                F.right(gaps[number], F.lit(_CONTEXT_LENGTH)).alias("before"),
                F.left(gaps[number + 1], F.lit(_CONTEXT_LENGTH // 4)).alias("after"),
            ),
        )

    def located(found: Column) -> Column:
        return F.when(
            F.size(found) > 0, let(F.split(text, pattern), lambda g: between(g, found))
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def _make_surrogate_generator(key: str) -> Callable[[DataFrame, range], DataFrame]:
    """A function that gives entities a ``surrogate`` for each of some draws."""
    seed = evaluate_once(
        hmac_sha256(key, F.concat_ws("\n", "draw", *_ENTITY_KEY).cast("binary"))
    )
    invented = dispatch_by_kind(
        KINDS, lambda kind: kind.invent(*map(F.col, ("value", "seed", "draw")))
    )
    return lambda entities, draws: (
        entities.withColumn("draw", F.explode(F.lit(list(draws))))
        .withColumn("seed", seed)
        .withColumn("surrogate", invented)
        .drop("seed")
    )


def hmac_sha256(key: str, message: Column) -> Column:
    """The HMAC of RFC 2104 of a binary column, in hex."""
    secret = key.encode()
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
