"""Detection of person names among capitalized words, and classification of each name part.

Consecutive capitalized words form a run. Within a run, a name starts after a title, at a first name
in the lexicon, before a surname in the lexicon, or at a bigram found in the corpus-wide table of
persons. Each mention is classified by its position in the name, so the same word can be a first
name in one mention and a surname in another. A standalone word resolves to its nearest occurrence
within a full name in the same document.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hailstone.llm.privacy import names
from hailstone.llm.privacy.dates import MONTH_PATTERN
from hailstone.llm.privacy.names import FEMALE, MALE, SURNAME, UNISEX
from hailstone.llm.support.bloom import build_bloom_predicate
from hailstone.llm.support.corpus import DOC_KEY
from hailstone.sources.scratch import Scratch

# Title patterns, keyed by the kind of first name they imply.
_TITLES = {
    FEMALE: "Frau|Madame|Miss|Mlle|Mme|MRS|Mrs|Ms|Señora|Sra|Srta|[Гг]оспож(?:[аеиу]|ой)|г-ж[аеиу]"
    "|[Κκ]υρίας?",
    MALE: "Herrn?|Monsieur|MR|Mr|Señor|Sir|Sr|[Гг]осподин(?:[аеу]|ом)?|г-н[ау]?|[Κκ]ύριος?",
    UNISEX: "Dr|Mx|Prof",
}
_TITLE_PATTERN = "|".join(_TITLES.values())

# Stopwords that terminate a name even when capitalized.
_STOPWORD_PATTERN = "(?i:and|for|from|has|is|of|the|was|with|(?:mon|tues|wednes|thurs|fri|satur|sun)day)"

# Initials and particles allowed between the words of a name. These are not replaced.
_NAME_CONNECTOR_PATTERN = (
    r"(?:\p{Lu}\. ?){0,2}"
    r"(?:(?:bin|d[aeiu]|del|della|dos|ibn|ter|van|von) (?:(?:de[nr]?|la|los) )?|al-|d['’])?"
)

_CAPITALIZED_PATTERN = (
    r"(?:O['’])?(?:\p{Lu}[\p{Ll}\p{M}]++(?:-?\p{Lu}[\p{Ll}\p{M}]++)?+"
    r"|\p{Lu}{2,19}+(?:-\p{Lu}{2,19}+)?+)(?![\p{L}\d])"
)
_WORD_START_PATTERN = r"(?=[^a-z ])(?<!\p{L})"

# A word that may be part of a name.
NAME_WORD_PATTERN = rf"{_WORD_START_PATTERN}(?!(?:{_TITLE_PATTERN}|{_STOPWORD_PATTERN})(?!\p{{L}})){_CAPITALIZED_PATTERN}"

# Prefilter: a text with no match has no multi-word run or title, so it cannot contain a name.
NAME_HINT_PATTERN = rf"{_WORD_START_PATTERN}(?:{_CAPITALIZED_PATTERN}|(?:{_TITLE_PATTERN})\.?) {_NAME_CONNECTOR_PATTERN}\p{{Lu}}"

# Context indicating that a month name refers to the month rather than a person.
_BEFORE_MONTH_PATTERN = (
    r"(?i)(?:\b(?:during|early|every|in|last|late|mid|next|since|this|until"
    r"|(?:end|month|\d+\w\w) of)|\d(?:\w\w)?)[ -]\z"
)
_AFTER_MONTH_PATTERN = r"^(?:,? \d| (?:I|we|you)\b)"

# A name extends to the end of its run if at most this many words remain, otherwise by one word.
_MAX_TRAILING_NAME_WORDS = 3

# A bigram is not a person if its ratio of non-name to name occurrences exceeds this threshold.
_UNNAMED_PER_NAMED = 50

_BIGRAM_KEY = ["stem", "next"]


def find_name_mentions(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the words that are part of a name, with their ``kind`` and ``value``.

    ``words`` should be materialized output of :func:`annotate_word_runs`.
    """
    person_matches = words.join(find_known_persons(words, scratch), _BIGRAM_KEY).select(
        *DOC_KEY, "place", "person"
    )
    person_matches = scratch.keep(person_matches)
    if (has_person := build_bloom_predicate("doc", person_matches)) is not None:
        words = words.where(F.col("has_name") | has_person)
    person_overrides = {
        "opens": F.col("opens") | F.col("person").isNotNull(),
        "title": F.coalesce(F.nullif("title", F.lit(UNISEX)), "person"),
    }
    classified_words = _assign_name_roles(
        words.join(person_matches, [*DOC_KEY, "place"], "left").withColumns(
            person_overrides
        )
    )

    role, surface = F.col("role"), F.col("surface")
    stem_window = Window.partitionBy(*DOC_KEY, "stem").orderBy("begin")
    unbounded_window = stem_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nearest_role = F.coalesce(
        _forward_fill(role, stem_window), F.first(role, True).over(unbounded_window)
    )
    is_month = surface.rlike(f"^{MONTH_PATTERN}$") & (
        F.col("before").rlike(_BEFORE_MONTH_PATTERN)
        | F.col("after").rlike(_AFTER_MONTH_PATTERN)
    )
    adjusted_surface = F.when(
        role["gender"] == MALE, names.strip_feminine_ending(surface)
    ).otherwise(surface)
    return (
        classified_words.withColumn(
            "role", F.coalesce(role, F.when(~is_month, nearest_role))
        )
        .where(role.isNotNull())
        .select(
            *DOC_KEY,
            "begin",
            "end",
            adjusted_surface.alias("surface"),
            "role.kind",
            F.expr("stem AS value"),
        )
    )


def find_known_persons(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the first ``stem`` of each name in the corpus, paired with each possible ``next`` stem.

    ``person`` is the gender implied by the name's titles, or unisex if they conflict or imply none.
    Bigrams that almost always occur without evidence of a name, such as place names, are excluded.
    """
    gender = F.nullif("name.title", F.lit(UNISEX))
    consensus_gender = F.when(F.min(gender) == F.max(gender), F.min(gender)).otherwise(
        UNISEX
    )
    name_bigrams = scratch.keep(
        _assign_name_roles(words.where("has_name"))
        .where(F.col("role").isNotNull() & (F.col("name.place") != F.col("place")))
        .groupBy(F.col("name.stem").alias("stem"), F.col("stem").alias("next"))
        .agg(consensus_gender.alias("person"), F.count("*").alias("named"))
    )
    non_name_counts = (
        words.where(~F.col("opens"))
        .join(name_bigrams, _BIGRAM_KEY)
        .groupBy(*_BIGRAM_KEY, "named")
        .count()
    )
    false_positives = non_name_counts.where(
        F.col("count") > _UNNAMED_PER_NAMED * F.col("named")
    )
    return scratch.keep(
        name_bigrams.drop("named").join(false_positives, _BIGRAM_KEY, "left_anti")
    )


def annotate_word_runs(spans: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each word's ``run``, the ``next`` stem in that run, its ``title`` and an ``opens`` flag.

    ``opens`` marks the start of a name, and ``has_name`` is true if the document contains any.
    """
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("place")
    before = F.col("before")
    position = F.col("place")
    listed_kind = F.col("listed")
    continues_run = before.rlike(rf"^ {_NAME_CONNECTOR_PATTERN}\z") & F.lag(
        "is_word"
    ).over(doc_window)
    title_cases = [
        F.when(
            before.rlike(
                rf"(?<!\p{{L}})(?:{title})\.? (?:(?:{_TITLE_PATTERN})\.? )*{_NAME_CONNECTOR_PATTERN}\z"
            ),
            kind,
        )
        for kind, title in _TITLES.items()
    ]
    has_next = F.lead("continues").over(doc_window)
    starts_sentence = before.rlike(r"(?:^|[.!?:\n])[^\p{L}\d,]*\z") & ~F.col(
        "continues"
    )
    precedes_surname = (
        listed_kind.isNull()
        & (F.lead(listed_kind).over(doc_window) == SURNAME)
        & ~starts_sentence
    )
    opens_name = F.col("title").isNotNull() | (
        has_next & ((listed_kind != SURNAME) | precedes_surname)
    )
    return (
        spans.withColumn("stem", F.when(F.col("is_word"), names.stem(F.col("surface"))))
        .join(lexicon, "stem", "left")
        .withColumns(
            {
                "continues": continues_run.eqNullSafe(True),
                "title": F.coalesce(*title_cases),
            }
        )
        .withColumns(
            {
                "run": _forward_fill(F.when(~F.col("continues"), position), doc_window),
                "next": F.when(has_next, F.lead("stem").over(doc_window)),
                "opens": opens_name.eqNullSafe(True),
            }
        )
        .withColumn("has_name", F.bool_or("opens").over(Window.partitionBy(*DOC_KEY)))
    )


def _assign_name_roles(words: DataFrame) -> DataFrame:
    """Add ``name``, the first word of the current name, and a ``role`` for words in that name."""
    run_window = Window.partitionBy(*DOC_KEY, "run").orderBy("place")
    opens_name = F.col("opens")
    position = F.col("place")
    first_name_kind = F.nullif("listed", F.lit(SURNAME))
    gender = F.coalesce(
        F.nullif("title", F.lit(UNISEX)), first_name_kind, F.lit(UNISEX)
    ).alias("gender")
    is_first_word = opens_name & ~F.lag(opens_name, 1, False).over(run_window)
    last_open_position = _forward_fill(F.when(opens_name, position), run_window)
    is_near_run_end = (
        F.max(position).over(Window.partitionBy(*DOC_KEY, "run")) - last_open_position
        <= _MAX_TRAILING_NAME_WORDS
    )
    kind = (
        F.when(~opens_name | F.col("next").isNull(), SURNAME)
        .when(F.col("begins"), F.col("name.gender"))
        .otherwise(F.coalesce(first_name_kind, "name.gender"))
    )
    first_word = F.struct(position, "stem", "title", gender)
    role = F.struct(kind.alias("kind"), "name.gender")
    return (
        words.repartition(*DOC_KEY)
        .withColumn("begins", is_first_word)
        .withColumn(
            "name", _forward_fill(F.when(F.col("begins"), first_word), run_window)
        )
        .withColumn(
            "role", F.when((position - last_open_position <= 1) | is_near_run_end, role)
        )
    )


def _forward_fill(value: Column, window: WindowSpec) -> Column:
    return F.last(value, True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
