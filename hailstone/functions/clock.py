"""Calendar and duration arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time
zone, which shifts any that fall in a daylight saving gap. The helpers here avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailstone.functions.values import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MONTHS_IN_YEAR = 12


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of all durations in query results."""
    return duration // MICROSECOND


def timestamp_ntz_literal(value: date | str) -> Column:
    """Create a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(MICROSECOND))


def epoch_micros(ts: ColumnOrName) -> Column:
    """Return the microseconds since 1970-01-01 in wall-clock time."""
    return elapsed_micros(timestamp_ntz_literal("1970-01-01"), ts)


def time_bucket(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the start of the ``width``-sized bucket containing ``ts``, as :func:`epoch_micros`."""
    return epoch_micros(ts) - F.pmod(epoch_micros(ts), F.lit(to_micros(width)))


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return to_calendar_date(ts).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(ts)
    )


def to_calendar_date(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(ts).cast("date")


def is_midnight(ts: ColumnOrName) -> Column:
    """Check whether a timestamp is exactly midnight, which is how phone bookings are recorded."""
    return as_column(ts) == to_calendar_date(ts).cast("timestamp_ntz")


def truncate_to_month(ts: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(to_calendar_date(ts), "month")


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates."""
    years = F.year(end) - F.year(start)
    return years * MONTHS_IN_YEAR + F.month(end) - F.month(start)


def month_series(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of the first day of each month from ``start`` to ``end``, inclusive."""
    offsets = F.sequence(F.lit(0), month_diff(start, end))
    return F.transform(
        offsets, lambda offset: F.add_months(truncate_to_month(start), offset)
    )


def month_numbers() -> Column:
    """Return an array of the month numbers 1 to 12."""
    return F.sequence(F.lit(1), F.lit(MONTHS_IN_YEAR))


def is_before_year(ts: ColumnOrName, year: int) -> Column:
    """Check whether ``ts`` precedes ``year``. Unlike ``year(ts) < year``, this allows pushdown."""
    return as_column(ts) < timestamp_ntz_literal(date(year, 1, 1))


def is_in_year(ts: ColumnOrName, year: int) -> Column:
    """Check whether ``ts`` falls in ``year``, using a range that allows predicate pushdown."""
    return ~is_before_year(ts, year) & is_before_year(ts, year + 1)


def zero_pad(number: ColumnOrName, digits: int) -> Column:
    """Format a month or year number as a zero-padded string, like ``'03'``."""
    return F.lpad(as_column(number).cast("string"), digits, "0")


def format_iso_month(date_col: ColumnOrName) -> Column:
    """Format a date as an ISO month, like ``'2014-02'``."""
    return F.concat(
        zero_pad(F.year(date_col), 4), F.lit("-"), zero_pad(F.month(date_col), 2)
    )


def format_report_month(date_col: ColumnOrName) -> Column:
    """Format a month for the spending reports, like ``'2014 2'``; null becomes a single space."""
    label = F.concat(
        F.year(date_col).cast("string"), F.lit(" "), F.month(date_col).cast("string")
    )
    return F.coalesce(label, F.lit(" "))
