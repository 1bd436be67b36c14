"""Entities detected by their format or a preceding label: addresses, numbers, dates and secrets."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.llm.privacy import dates
from hailstone.llm.privacy.kinds import (
    EntityKind,
    dispatch_by_kind,
    choice,
    seeded_choice,
)
from hailstone.llm.support.expressions import let

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_KEY_PREFIXES = r"AKIA|gh[pousr]_|sk-|xox[bp]-"
_HEXTET = r"\p{XDigit}{1,4}+"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++"

# Street type keywords by language.
_ENGLISH_STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Street|St|Terrace|Way"
)
_FRENCH_STREET_TYPES = "allée|avenue|boulevard|chemin|impasse|place|quai|rue"
_GERMAN_STREET_TYPES = "allee|gasse|platz|strasse|straße|weg"
_SPANISH_STREET_TYPES = "Avenida|Calle|Paseo|Plaza"
_ARTICLES = "de[ls]?|du|l[ae]s?"

# Regex per entity kind. Any 16 digits match as a card, since a mistyped number is still sensitive.
_FORMATS = {
    "email": r"[\p{L}\d][\p{L}\d._%+-]{0,127}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    "card": r"\d{16}|(?:\d{4}[ -]){3}\d{4}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
    r"|(?<!\d )\d{3} \d{3} \d{4}(?! \d)|\+\d{1,3}(?: \(\d{1,4}\))?(?:[ .-]?\d){7,12}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d[A-Z\d]{0,2})?",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}"
    rf"|(?=\p{{XDigit}}{{0,3}}\d)\p{{XDigit}}{{4}}:(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}}",
    "street": rf"\d{{1,5}}+[A-Z]? (?:(?:{_NAME_PATTERN}|\d{{1,3}}(?:st|nd|rd|th)) ){{1,3}}"
    rf"(?:{_ENGLISH_STREET_TYPES})"
    rf"|\d{{1,4}}+,? (?:{_FRENCH_STREET_TYPES}) (?:(?:{_ARTICLES}) ){{0,2}}{_NAME_PATTERN}(?:[ -]{_NAME_PATTERN}){{0,2}}",
}

# Addresses where the street name precedes the house number.
_STREET_FIRST_PATTERN = (
    rf"(?:(?:{_SPANISH_STREET_TYPES}) (?:(?:{_ARTICLES}) ){{0,2}}{_NAME_PATTERN}(?: {_NAME_PATTERN})?,?"
    rf"|{_NAME_PATTERN}(?<={_GERMAN_STREET_TYPES})) \d{{1,4}}[a-z]?"
)

# Entities identified by a preceding label, as (label regex, kind, value regex).
_LABELLED_FORMATS = (
    (
        r"(?i:born(?: on)?|birth(?:day| ?date)|date of birth|dob|geboren am|née? le):? ",
        "birth_date",
        dates.PATTERN,
    ),
    (
        r"(?i:pass(?:phrase|wd|wor[dt])|pwd)[\"']? ?[:=] ?[\"']?",
        "secret",
        r"(?=[^\s\"']{0,127}[\p{L}\d])[^\s\"']*[^\s\"'.,;]",
    ),
    (
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----",
        "secret",
        r"(?:[^-]|-(?!----))++(?=-----END)",
    ),
)
_SECRET_PATTERN = (
    r"(?=[\w+/-]{16})"
    rf"(?:(?<=(?i:token|key|secret|password)[\"']? ?[:=] ?[\"']?)|(?={_KEY_PREFIXES}))"
    r"(?=[A-Za-z_+/-]*+\d|[A-Z]{20})[\w+/-]++"
    r"|(?<=[\"'])\p{XDigit}{32,}+(?=[\"'])"
)
_LABELLED_PATTERN = "|".join(
    f"{label}(?:{pattern})" for label, _, pattern in _LABELLED_FORMATS
)

# For performance, lookaheads reject most words by their first letters before any format is tried.
PATTERN = (
    rf"(?<![A-Za-z\d])(?:(?=(?i:b[io]r|d[ao][bt]|geb|né|p[aw][ds]|--))(?:{_LABELLED_PATTERN})"
    rf"|(?![A-Za-z]{{0,15}}+[ ,\n])(?:{'|'.join([*_FORMATS.values(), _SECRET_PATTERN])})"
    rf"|(?=\p{{Lu}})(?<!\p{{L}}){_STREET_FIRST_PATTERN})(?![A-Za-z\d])"
)

# Substitution alphabets: each character is replaced by one from the same alphabet.
_HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")
_ALPHABETS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    "абвгдежзийклмнопрстуфхцчшщыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)


def classify_identifier_mentions(spans: DataFrame) -> DataFrame:
    """Add ``kind`` and ``value`` to spans matching ``PATTERN``, and strip any leading label."""
    surface, label = F.col("surface"), F.col("label")
    label_pattern = "|".join(pattern for pattern, _, _ in _LABELLED_FORMATS)
    kind_cases = [
        *[
            F.when(label.rlike(f"^{pattern}"), kind)
            for pattern, kind, _ in _LABELLED_FORMATS
        ],
        *[
            F.when(surface.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in _FORMATS.items()
        ],
        F.when(surface.rlike(f"^{_STREET_FIRST_PATTERN}$"), "street").otherwise(
            "secret"
        ),
    ]
    mention_columns = {
        "kind": F.coalesce(*kind_cases),
        "begin": F.col("begin") + F.octet_length(label),
        "surface": F.substr(surface, F.length(label) + 1),
    }
    return (
        spans.withColumn("label", F.regexp_extract(surface, f"^(?:{label_pattern})", 0))
        .withColumns(mention_columns)
        .withColumn(
            "value", dispatch_by_kind(KINDS, lambda kind: kind.canonical(surface))
        )
    )


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.array_remove(F.split(text, ""), ""), func), "")


def _randomize_characters(
    text: Column, seed: Column, alphabets: tuple[str, ...] = _ALPHABETS
) -> Column:
    """Randomize each letter and digit within its alphabet, falling back to Latin for other letters."""

    def substitute(character: Column, index: Column) -> Column:
        substitutions = [
            F.when(F.lit(a).contains(character), seeded_choice(a, seed, index))
            for a in alphabets
        ]
        fallback = F.when(
            character.rlike(r"\p{L}"),
            seeded_choice(string.ascii_lowercase, seed, index),
        )
        return F.coalesce(*substitutions, fallback, character)

    return _map_characters(text, substitute)


def _strip_separators(surface: Column) -> Column:
    return F.regexp_replace(surface, r"[^A-Z\d]", "")


def _format_like_mention(surface: Column, value: Column) -> Column:
    """Format the value like the mention, filling from the right to preserve any country code."""

    def substitute(character: Column, index: Column) -> Column:
        num_remaining = F.length(_strip_separators(F.substr(surface, index + 1)))
        should_replace = (_strip_separators(character) != "") & (
            num_remaining <= F.length(value)
        )
        return F.when(
            should_replace, F.substr(value, -num_remaining, F.lit(1))
        ).otherwise(character)

    return _map_characters(surface, substitute)


def _match_case(surface: Column, value: Column) -> Column:
    def apply_case(character: Column, index: Column) -> Column:
        is_upper = F.substr(surface, index + 1, F.lit(1)).rlike(r"\p{Lu}")
        return F.when(is_upper, F.upper(character)).otherwise(character)

    mixed_case = _map_characters(value, apply_case)
    return F.when(surface == F.upper(surface), F.upper(value)).otherwise(mixed_case)


def _retry_padding(draw: Column) -> Column:
    return F.repeat(F.lit("x"), (draw / 16).cast("int"))


def _generate_email(value: Column, seed: Column, draw: Column) -> Column:
    """Generate an email address with the same top-level domain.

    Later draws are padded so that short addresses do not run out of unused values.
    """
    padded = F.concat(_retry_padding(draw), value)
    tld = F.regexp_extract(value, r"\.[^.]+$", 0)
    return F.concat(
        _randomize_characters(F.regexp_replace(padded, r"\.[^.]+$", ""), seed), tld
    )


def _generate_card_number(value: Column, seed: Column, draw: Column) -> Column:
    """Generate a card number with the same first (network) digit and a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    def append_check_digit(payload: Column) -> Column:
        terms = F.transform(F.split(F.reverse(payload), ""), luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    middle_digits = _randomize_characters(F.substr(value, F.lit(3)), seed)
    return let(F.concat(F.left(value, F.lit(1)), middle_digits), append_check_digit)


def _generate_iban(value: Column, seed: Column, draw: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country_code = F.left(value, F.lit(2))

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    def build_iban(account: Column) -> Column:
        characters = F.split(F.concat(account, country_code, F.lit("00")), "")
        check_digits = 98 - F.aggregate(characters, F.lit(0), update_remainder)
        return F.concat(
            country_code, F.lpad(check_digits.cast("string"), 2, "0"), account
        )

    return let(_randomize_characters(F.substr(value, F.lit(5)), seed), build_iban)


def _generate_ipv4(value: Column, seed: Column, draw: Column) -> Column:
    """Generate a unicast IPv4 address."""
    max_octets = (223, 254, 254, 254)
    return F.concat_ws(
        ".",
        *[
            1 + choice(seed, index, max_octet)
            for index, max_octet in enumerate(max_octets)
        ],
    )


def _generate_secret(value: Column, seed: Column, draw: Column) -> Column:
    """Generate a secret, preserving any issuer prefix and hex encoding.

    Later draws are padded so that short passwords do not run out of unused values.
    """
    prefix = F.regexp_extract(value, f"^(?:{_KEY_PREFIXES})", 0)
    body = F.concat(F.substr(value, F.length(prefix) + 1), _retry_padding(draw))
    hex_body = F.when(
        body.rlike(r"^\p{XDigit}+$"), _randomize_characters(body, seed, _HEX_ALPHABETS)
    )
    return F.concat(prefix, hex_body.otherwise(_randomize_characters(body, seed)))


def _generate_street_address(value: Column, seed: Column, draw: Column) -> Column:
    """Generate an address with the same street type and no leading zero in the house number."""
    keywords = "|".join(
        [_ENGLISH_STREET_TYPES, _FRENCH_STREET_TYPES, _SPANISH_STREET_TYPES, _ARTICLES]
    ).lower()
    preserved_pattern = rf"(?:(?<!\p{{L}})(?:{keywords})|{_GERMAN_STREET_TYPES}|(?<=\d)(?:st|nd|rd|th))(?!\p{{L}})"

    def randomize_segment(segment: Column, index: Column) -> Column:
        preserved_token = F.get(
            F.regexp_extract_all(value, F.lit(preserved_pattern), 0), index
        )
        return F.concat_ws(
            "",
            _randomize_characters(segment, F.concat(seed, index.cast("string"))),
            preserved_token,
        )

    address = F.array_join(
        F.transform(F.split(value, preserved_pattern), randomize_segment), ""
    )
    return F.regexp_replace(address, r"\b0", "1")


def _generate_hex_digits(value: Column, seed: Column, draw: Column) -> Column:
    return _randomize_characters(value, seed, _HEX_ALPHABETS)


def _extract_national_number(surface: Column) -> Column:
    """Return the digits of a phone number, excluding any country code."""
    return _strip_separators(
        F.regexp_replace(surface, r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)", "")
    )


KINDS = (
    EntityKind("email", _generate_email, F.lower, _match_case),
    EntityKind("card", _generate_card_number, _strip_separators, _format_like_mention),
    EntityKind("ipv4", _generate_ipv4),
    EntityKind(
        "national_id", _generate_hex_digits, _strip_separators, _format_like_mention
    ),
    EntityKind(
        "phone", _generate_hex_digits, _extract_national_number, _format_like_mention
    ),
    EntityKind("iban", _generate_iban, _strip_separators, _format_like_mention),
    EntityKind("ipv6", _generate_hex_digits, F.lower, _match_case),
    EntityKind("street", _generate_street_address, F.lower, _match_case),
    EntityKind("secret", _generate_secret),
    dates.KIND,
)
