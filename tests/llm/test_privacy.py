"""Test PII pseudonymization. All addresses, numbers, names and keys here are synthetic."""

import hmac
import re
from datetime import datetime
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from hailstone.llm import privacy, queries
from hailstone.llm.privacy import names
from hailstone.llm.support.corpus import Workspace
from tests.compare import create_df, collect_tuples
from tests.llm.corpus import create_documents_df, random_sentence

PII_FORMAT_PATTERNS = {
    "kim.34@mail7.example.com": r"\S+@\S+\.\w+",
    "+1 (974) 555-3436": r"\+\d \(\d{3}\) \d{3}-\d{4}",
    "97.51.17.173": r"\d+\.\d+\.\d+\.\d+",
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "Mary Smith": r"[A-Z][a-z]+ [A-Z][a-z]+",
    "Ольга Иванова": r"[А-Я][а-яё]+[ая] [А-Я][а-яё]+а",
}


def pseudonymize_texts(spark, texts: list[str], key: str) -> list[str]:
    result_df = privacy.replace_with_surrogates(
        create_documents_df(spark, list(enumerate(texts))), key
    )
    return [row.text for row in sorted(result_df.collect())]


def test_surrogates_preserve_format_and_coreference_and_depend_on_key(spark):
    texts = [
        *PII_FORMAT_PATTERNS,
        *[f"see {entity} here" for entity in PII_FORMAT_PATTERNS],
        random_sentence(0),
    ]
    *pseudonymized, non_pii_text = pseudonymize_texts(spark, texts, "one key")
    assert non_pii_text == random_sentence(0)
    for (entity, pattern), standalone, embedded in zip(
        PII_FORMAT_PATTERNS.items(),
        pseudonymized,
        pseudonymized[len(PII_FORMAT_PATTERNS) :],
    ):
        assert standalone != entity and re.fullmatch(pattern, standalone)
        assert embedded == f"see {standalone} here"
    assert not set(pseudonymized) & set(pseudonymize_texts(spark, texts, "another key"))


def test_entity_variants_share_one_valid_surrogate(spark):
    texts = [
        "4111 1111 1111 1111",
        "4111111111111111",
        "DE89 3704 0044 0532 0130 00",
        "kim@example.org",
        "KIM@EXAMPLE.ORG",
        "Mr. John Baker came. Baker told JOHN.",
    ]
    spaced_card, card, iban, email, upper_email, name_text = pseudonymize_texts(
        spark, texts, "one key"
    )
    assert spaced_card.replace(" ", "") == card != texts[1]
    luhn_digits = "".join(str(int(digit) * (2 - i % 2)) for i, digit in enumerate(card))
    assert sum(map(int, luhn_digits)) % 10 == 0
    rotated_iban = (iban[4:] + iban[:4]).replace(" ", "")
    assert (
        iban != texts[2]
        and int("".join(str(int(char, 36)) for char in rotated_iban)) % 97 == 1
    )
    assert email.upper() == upper_email != texts[4]
    first_name, last_name = re.match(r"Mr\. (\w+) (\w+)", name_text).groups()
    assert first_name != "John" and last_name != "Baker"
    assert (
        name_text
        == f"Mr. {first_name} {last_name} came. {last_name} told {first_name.upper()}."
    )


def test_surrogates_are_unique_and_disjoint_from_originals(spark):
    addresses = [
        f"8.{a}.{b}.{c}" for a in range(8) for b in range(8) for c in range(1, 9)
    ]
    surrogates = set(pseudonymize_texts(spark, addresses, "one key"))
    assert len(surrogates) == len(addresses) and not surrogates & set(addresses)


def test_hmac_sha256_matches_stdlib(spark):
    digest = (
        spark.range(1).select(privacy.hmac_sha256("key", F.lit(b"text"))).first()[0]
    )
    assert digest == hmac.new(b"key", b"text", "sha256").hexdigest()


# Input text -> expected output pattern. A placeholder in braces must match the same surrogate everywhere.
PERSON_NAME_TEMPLATES = {
    "Mrs. Jordan Lee and Mr. Michael Jordan": "Mrs. {f1} {s1} and Mr. {m1} {s2}",
    "Mr. Paul Thomas met Thomas Miller": "Mr. {m2} {s3} met {m3} {s4}",
    "Mr. Paul Thomas came. Thomas saw Thomas Miller. THOMAS left": (
        "Mr. {m2} {s3} came. {s3} saw {m3} {s4}. (?i:{m3}) left"
    ),
    "Mr. Casanova and Mrs. Casanova": "Mr. {s5} and Mrs. {s5}a",
    "Mr. John van der Berg; later van der Berg": "Mr. {m4} van der {s6}; later van der {s6}",
    "Yesterday John F. Miller came": r"Yesterday {m4} F\. {s4} came",
    "Mary Ann Louise Smith": "{f2} {f3} {f4} {s7}",
    "Zoe Carter, Liam Nguyen and Xiomara Smith": "{f5} {s8}, {m5} {s9} and {u1} {s7}",
    "Иван Иванов и Ольга Иванова. Я видел Ивана Иванова с Ольгой": (
        "{r1} {r2} и {r3}а {r2}а. Я видел {r1}а {r2}а с {r3}ой"
    ),
    "Ο Νίκος Παπαδάκης και το σπίτι του Νίκου": "Ο {g1}ος {g2}ης και το σπίτι του {g1}ου",
    "Mrs. May left in May 2010, on 3 May. May said no": (
        "Mrs. {s10} left in May 2010, on 3 May. {s10} said no"
    ),
    "Frau Dr. Ysolde Quill": "Frau Dr. {f6} {s11}",
    "Ysolde Quill wrote. Quill signed": "{f6} {s11} wrote. {s11} signed",
    "Mr. New York": "Mr. {m6} {s12}",
    "New York, " * 60: "New York, " * 60,
    "Quill And Ink, New York, May, Jordan": "Quill And Ink, New York, May, Jordan",
    "Mary Smith Wins Another Great Prize": "{f2} {s7} Wins Another Great Prize",
}


def is_latin_name(word: str, kind: str) -> bool:
    latin = names.SCRIPTS[-1]
    return word in latin.common[kind].split() or word.endswith(
        tuple(latin.suffixes[kind].split())
    )


def test_name_surrogates_preserve_name_part_gender_and_coreference(spark):
    template = "\n".join(PERSON_NAME_TEMPLATES.values())
    seen = set()

    def to_regex_group(placeholder: re.Match) -> str:
        is_new = placeholder[1] not in seen
        seen.add(placeholder[1])
        return rf"(?P<{placeholder[1]}>\w+)" if is_new else f"(?P={placeholder[1]})"

    result = "\n".join(
        pseudonymize_texts(spark, list(PERSON_NAME_TEMPLATES), "one key")
    )
    match = re.fullmatch(re.sub(r"\{(\w+)\}", to_regex_group, template), result)
    assert match, result
    surrogates = match.groupdict()
    assert len(set(surrogates.values())) == len(surrogates)
    assert set(surrogates.values()).isdisjoint(
        re.findall(r"\w+", " ".join(PERSON_NAME_TEMPLATES))
    )
    kind_by_prefix = {
        "f": names.FEMALE,
        "m": names.MALE,
        "u": names.UNISEX,
        "s": names.SURNAME,
    }
    script_patterns = {"r": "[А-Я][а-я]+", "g": "[Α-Ω][α-ωά-ώ]+"}
    for placeholder, surrogate in surrogates.items():
        if placeholder[0] in script_patterns:
            assert re.fullmatch(script_patterns[placeholder[0]], surrogate)
        else:
            assert is_latin_name(surrogate, kind_by_prefix[placeholder[0]]) or (
                placeholder == "s5" and surrogate.endswith("ov")
            )


IDENTIFIER_PATTERNS = {
    "at 221B Baker Street, upstairs": r"at [1-9]\d\d[A-Z] [A-Z][a-z]{4} Street, upstairs",
    "in der Lindenstraße 12 wohnt": r"in der [A-Z][a-z]{5}straße [1-9]\d wohnt",
    "au 12 rue de la Paix": r"au [1-9]\d rue de la [A-Z][a-z]{3}",
    "born on 29 February 1984.": r"born on (\d\d? [A-Z][a-z]+ 198\d)\.",
    "DOB: 1984-02-29": r"DOB: (198\d-\d\d-\d\d)",
    "geboren am 31.02.1990": r"geboren am \d\d\.\d\d\.19\d\d",
    "call 555 123 4567 now": r"call \d{3} \d{3} \d{4} now",
    "host 2001:db8::1 is up": r"host \d{4}:[a-f]{2}\d::\d is up",
    "password: hunter2, then": r"password: [a-z]{6}\d, then",
    "-----BEGIN EC PRIVATE KEY-----\nTWFkZSB1cA+/\nbm90IGEga2V5==\n-----END EC PRIVATE KEY-----": (
        r"-----BEGIN EC PRIVATE KEY-----\n\w{10}\+/\n\w{12}==\n-----END EC PRIVATE KEY-----"
    ),
}
NON_PII_TEXTS = [
    "on 1984-02-29 at 10:30:15",
    "std::map and a::b",
    "1 100 200 3000 4",
    "password: ***",
]


def test_preserves_format_of_addresses_birth_dates_and_secrets(spark):
    pseudonymized = pseudonymize_texts(
        spark, [*IDENTIFIER_PATTERNS, *NON_PII_TEXTS], "one key"
    )
    assert pseudonymized[len(IDENTIFIER_PATTERNS) :] == NON_PII_TEXTS and set(
        pseudonymized
    ).isdisjoint(IDENTIFIER_PATTERNS)
    matches = [
        re.fullmatch(pattern, text)
        for pattern, text in zip(IDENTIFIER_PATTERNS.values(), pseudonymized)
    ]
    assert all(matches), pseudonymized
    long_date, iso_date = (match[1] for match in matches if match.groups())
    assert datetime.strptime(long_date, "%d %B %Y") == datetime.fromisoformat(iso_date)


def test_collision_resolution_in_small_domain_matches_reference(spark):
    # 40 of the 100 two-digit codes are in use, so many first-attempt candidates collide.
    codes = [f"{number:02}" for number in range(40)]
    entities_df = create_df(
        spark, [("national_id", code) for code in codes], "kind string, value string"
    )
    candidates = privacy._make_surrogate_generator("one key")(
        entities_df, range(200)
    ).select("draw", "value", "surrogate")
    candidates, expected = sorted(collect_tuples(candidates)), {}
    for start, stop in pairwise([0, *range(1, 200, 8)]):
        taken = {*codes, *expected.values()}
        pending = set(codes) - set(expected)
        for attempt, value, surrogate in candidates:
            if start <= attempt < stop and value in pending and surrogate not in taken:
                taken.add(surrogate)
                expected.setdefault(value, surrogate)
    assert (
        sum(
            expected[value] != candidate
            for attempt, value, candidate in candidates
            if attempt == 0
        )
        > 10
    )
    with Workspace(spark) as scratch:
        result_df = privacy.assign_surrogates(entities_df, "one key", scratch)
        assert dict(collect_tuples(result_df.drop("kind"))) == expected
    assert len({*codes, *expected.values()}) == 2 * len(codes)


def test_fifty_thousand_full_names_get_distinct_surrogates(spark):
    words = [
        "".join(letters).title() for letters in product("bdgkmp", "aeiou", repeat=3)
    ]
    first_names = words[:250]
    last_names = words[1000:1200]
    known_names_df = create_df(
        spark,
        [(first, names.FEMALE) for first in first_names],
        "name string, kind string",
    )
    full_names = [f"{first} {last}" for first in first_names for last in last_names]
    docs = create_documents_df(spark, [(1, "\n".join(full_names))])
    (row,) = privacy.replace_with_surrogates(
        docs, "one key", known_names=known_names_df
    ).collect()
    assert row.n_replaced == 100_000 and len(set(row.text.split("\n"))) == 50_000
    assert set(row.text.split()).isdisjoint([*first_names, *last_names])


def test_missing_key_is_randomized_and_empty_key_is_rejected(spark, monkeypatch):
    monkeypatch.delenv(queries.SURROGATE_KEY_VARIABLE, raising=False)
    with pytest.warns(UserWarning, match=queries.SURROGATE_KEY_SETTING):
        assert queries.get_surrogate_key(spark) != queries.get_surrogate_key(spark)
    with pytest.raises(ValueError, match="secret key"):
        privacy.replace_with_surrogates(create_documents_df(spark, []), "")
