"""Stemming and surrogate generation for personal names in Latin, Cyrillic and Greek scripts.

Each word consists of a stem and an ending that marks grammatical case and, for surnames, gender.
The stem identifies the entity. Its surrogate is a stem with the same declension that takes each
mention's original ending, so all inflections of a name map to the same person and spouses still
share a surname.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.llm.privacy.kinds import EntityKind, seeded_choice
from hailstone.llm.support.expressions import let
from hailstone.sources.literal import create_literal_df

FEMALE = "female_name"
MALE = "male_name"
UNISEX = "given_name"
SURNAME = "surname"


@dataclass(frozen=True)
class Script:
    """Data for detecting and generating names in one script. Word lists are space-separated."""

    letters: str
    syllables: str
    consonants: str
    common: dict[str, str]
    """Common names by kind."""
    suffixes: dict[str, str]
    """Suffixes of synthetic stems by kind, used unless the original's declension requires another."""


# The last entry is also the fallback for all other scripts.
SCRIPTS = (
    Script(
        letters=r"\p{IsCyrillic}",
        syllables="бо ва ве го да до за ка ко ла ле ма ми но ра ро са се та то",
        consonants="в л м н р",
        common={
            FEMALE: "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана "
            "Татьяна Юлия",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Игорь Михаил Николай Павел Пётр "
            "Сергей",
            SURNAME: "Иванов Кузнецов Петров Попов Смирнов Соколов",
        },
        suffixes={
            FEMALE: "лан мил слав",
            MALE: "дим мир слав тон",
            SURNAME: "вич ненко нец",
        },
    ),
    Script(
        letters=r"\p{IsGreek}",
        syllables="βα γα δη θε κα κο λα λι μα μι νι πα πε ρα ρο σα στα τα φω χα",
        consonants="λ μ ν ρ τ",
        common={
            FEMALE: "Αικατερίνη Βασιλική Γεωργία Ειρήνη Ελένη Μαρία Σοφία",
            MALE: "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
            SURNAME: "Οικονόμου Παπαδάκης Παπαδόπουλος",
        },
        suffixes={FEMALE: "λεν νθ ριν", MALE: "κλ λαμπ νδρ", SURNAME: "δακ λιδ πουλ"},
    ),
    Script(
        letters=r"\p{L}",
        syllables="ba be ca co da de fa fe ga ha la le li ma me mo na ra re ro sa se ta te va wi",
        consonants="l m n r t",
        common={
            FEMALE: "Aisha Alice Amanda Amelia Ana Angela Ann Anna Anne Ava Barbara Camille Carmen "
            "Carol Catherine Charlotte Chloe Claire Claudia Elena Elizabeth Emily Emma Fatima "
            "Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Louise Lucía "
            "Margaret Maria María Marie Mary Mia Monika Nancy Nathalie Olivia Patricia Petra Priya "
            "Sabine Sandra Sarah Sofia Sophie Susan Ursula Zoe",
            MALE: "Ahmed Andreas Andrew Anthony Antonio Benjamin Bob Brian Carlos Charles "
            "Christopher Daniel David Edward Ethan François George Hans Henry Jacob Jacques James "
            "Javier John José Joseph Juan Jürgen Kevin Klaus Liam Lucas Luis Manuel Matthew "
            "Michael Michel Miguel Mohammed Nicolas Noah Oliver Omar Pablo Paul Pedro Peter "
            "Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang",
            UNISEX: "Alex Casey Chris Dominique Jamie Leslie Riley Sasha",
            SURNAME: "Anderson Carter Chen Davis Dubois García González Johnson Khan Lopez Miller "
            "Müller Nguyen Patel Robinson Rodriguez Rossi Schmidt Singh Smith Thompson Wang "
            "Williams Wilson",
        },
        suffixes={
            FEMALE: "lina nette rissa ssia tha vella",
            MALE: "bert dric lando mund nald vin",
            UNISEX: "den lyn ren ry",
            SURNAME: "ford ley man nez rton son tti well",
        },
    ),
)

# Inflectional endings of Slavic and Greek names, lowercased and without accents.
_ENDING_PATTERN = (
    r"(?<=..)(?:(?<=..[oe]v)a|(?<=sk)[aiy]"
    r"|(?<=[сц]к)(?:ий|ого|ому|ими?|ая|ую|их|ие)|ыми?|ых|о[йм]|(?<=[аеиь])е[йм]|[аеийуыьюя]"
    r"|ο[ισυ]?|[αη]σ?|ε)$"
)

# The final letters of a stem, which determine its declension.
_DECLENSION_PATTERN = r"(?<=..)(?:[oe]v|sk|[ое]в|ин|[сц]к|[аеиьгкх]|ι)$"

_MAX_REAL_NAME_DRAWS = 4
_GREEK_VOWELS = "αεηιουω"
_STRESSED_VOWELS = "άέήίόύώ"


def stem(word: Column) -> Column:
    """Return the normalized stem shared by all inflections and spellings of a name."""
    return F.regexp_replace(
        F.regexp_replace(_fold_case_and_accents(word), _ENDING_PATTERN, ""),
        "^павл$",
        "павел",
    )


def build_lexicon(spark: SparkSession, known_names: DataFrame | None) -> DataFrame:
    """Build a lookup table from the ``stem`` of each common or known name to its ``listed`` kind.

    A stem listed under multiple kinds is treated as a unisex first name.
    """
    name_lists = [entry for script in SCRIPTS for entry in script.common.items()]
    names_df = create_literal_df(spark, name_lists, "kind string, names string")
    names_df = names_df.select(F.explode(F.split("names", " ")).alias("name"), "kind")
    if known_names is not None:
        is_valid_kind = F.col("kind").isin(FEMALE, MALE, UNISEX, SURNAME)
        names_df = names_df.union(
            known_names.select("name", "kind").where(is_valid_kind)
        )
    kind = F.when(F.min("kind") == F.max("kind"), F.min("kind")).otherwise(UNISEX)
    return names_df.groupBy(stem(F.col("name")).alias("stem")).agg(kind.alias("listed"))


def strip_feminine_ending(word: Column) -> Column:
    """Convert a man's surname that only looks feminine, such as Casanova, to its masculine form."""
    return F.regexp_replace(word, r"(?i)(?<=..[oe]v|sk)a$", "")


def _fold_case_and_accents(word: Column) -> Column:
    return F.translate(
        F.lower(F.upper(word)), f"ёς{_STRESSED_VOWELS}", f"еσ{_GREEK_VOWELS}"
    )


def _generate_name(value: Column, seed: Column, draw: Column, kind: str) -> Column:
    """Generate a stem, trying real first names on early draws, then ever longer synthetic ones."""

    def generate_for_script(script: Script, declension: Column) -> Column:
        steps = F.sequence(
            F.lit(1), (draw / 3).cast("int") + (2 if kind == SURNAME else 1)
        )
        syllables = F.transform(
            steps, lambda step: seeded_choice(script.syllables.split(), seed, step)
        )
        default_suffix = seeded_choice(
            script.suffixes.get(kind, script.suffixes[MALE]).split(), seed, 0
        )
        declension_suffix = F.concat(
            seeded_choice(script.consonants.split(), seed, 0), declension
        )
        suffix = F.when(declension == "", default_suffix).otherwise(declension_suffix)
        synthetic_stem = F.concat(F.array_join(syllables, ""), suffix)
        if kind == SURNAME or kind not in script.common:
            return synthetic_stem

        def keep_if_eligible(real_stem: Column) -> Column:
            same_declension = (
                F.regexp_extract(real_stem, _DECLENSION_PATTERN, 0) == declension
            )
            return F.when(same_declension & (draw < _MAX_REAL_NAME_DRAWS), real_stem)

        return F.coalesce(
            let(
                stem(seeded_choice(script.common[kind].split(), seed, 0)),
                keep_if_eligible,
            ),
            synthetic_stem,
        )

    def dispatch_by_script(declension: Column) -> Column:
        script_cases = [
            F.when(value.rlike(s.letters), generate_for_script(s, declension))
            for s in SCRIPTS
        ]
        return F.coalesce(*script_cases)

    return let(F.regexp_extract(value, _DECLENSION_PATTERN, 0), dispatch_by_script)


def _inflect_like_mention(surface: Column, value: Column) -> Column:
    """Apply the mention's ending and capitalization to a stem, accenting a Greek stem's last vowel."""
    last_vowel_pattern = f"[{_GREEK_VOWELS}][^{_GREEK_VOWELS}]*$"
    word = F.concat(
        F.regexp_replace(value, last_vowel_pattern, ""),
        F.translate(
            F.regexp_extract(value, last_vowel_pattern, 0),
            _GREEK_VOWELS,
            _STRESSED_VOWELS,
        ),
        F.replace(
            F.regexp_extract(_fold_case_and_accents(surface), _ENDING_PATTERN, 0),
            F.lit("σ"),
            F.lit("ς"),
        ),
    )
    return F.when(surface == F.upper(surface), F.upper(word)).otherwise(F.initcap(word))


KINDS = tuple(
    EntityKind(kind, partial(_generate_name, kind=kind), stem, _inflect_like_mention)
    for kind in (FEMALE, MALE, UNISEX, SURNAME)
)
