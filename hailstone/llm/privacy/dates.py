"""Surrogates for dates of birth: valid dates, rendered in the format of each mention."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailstone.llm.privacy.kinds import EntityKind, choice

_MONTHS = "January,February,March,April,May,June,July,August,September,October,November,December"
MONTH_PATTERN = f"(?:{_MONTHS.replace(',', '|')})"

# Supported formats as (regex, capture group order, Spark datetime pattern).
_DATE_FORMATS = (
    (r"(\d{4})-(\d\d)-(\d\d)", "ymd", "yyyy-MM-dd"),
    (r"(0?\d|1[0-2])/(\d\d?)/(\d{4})", "mdy", "MM/dd/yyyy"),
    (r"(\d\d)/(\d\d?)/(\d{4})", "dmy", "dd/MM/yyyy"),
    (r"(\d\d?)\.(\d\d?)\.(\d{4})", "dmy", "dd.MM.yyyy"),
    (rf"(\d\d?) ({MONTH_PATTERN}) (\d{{4}})", "dmy", "d MMMM yyyy"),
    (rf"({MONTH_PATTERN}) (\d\d?),? (\d{{4}})", "mdy", "MMMM d, yyyy"),
)
PATTERN = "|".join(pattern for pattern, _, _ in _DATE_FORMATS)


def _normalize_date(surface: Column) -> Column:
    def parse_date(pattern: str, order: str) -> Column:
        year, month, day = (
            F.regexp_extract(surface, pattern, order.index(part) + 1) for part in "ymd"
        )
        month = F.coalesce(month.try_cast("int"), F.find_in_set(month, F.lit(_MONTHS)))
        return F.concat_ws("-", year, month, day.cast("int"))

    anchored_formats = [(f"^{pattern}$", order) for pattern, order, _ in _DATE_FORMATS]
    return F.coalesce(
        *[
            F.when(surface.rlike(regex), parse_date(regex, order))
            for regex, order in anchored_formats
        ]
    )


def _shift_date(value: Column, seed: Column, draw: Column) -> Column:
    """Shift a date by up to a year, widening the range with each draw.

    An invalid date is treated as January 1 of its year.
    """
    date = F.coalesce(value.try_cast("date"), F.left(value, F.lit(4)).cast("date"))
    max_shift_days = 365 * (draw + 1)
    shifted = F.date_add(
        date, choice(seed, 0, 2**30) % (2 * max_shift_days + 1) - max_shift_days
    )
    return F.format_string(
        "%04d-%d-%d", F.year(shifted), F.month(shifted), F.day(shifted)
    )


def _format_like_mention(surface: Column, value: Column) -> Column:
    formatted_dates = [
        F.when(
            surface.rlike(f"^{pattern}$"),
            F.date_format(value.try_cast("date"), date_format),
        )
        for pattern, _, date_format in _DATE_FORMATS
    ]
    return F.coalesce(*formatted_dates, value)


KIND = EntityKind("birth_date", _shift_date, _normalize_date, _format_like_mention)
