"""Column helpers for sums, means and null defaults."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Data type of summed amounts. Spark widens the precision of a sum of sums, so those are cast back.
MONEY_TOTAL_TYPE = "decimal(22,2)"

# Below this amount, a double has enough precision to distinguish every cent.
MAX_EXACT_DOUBLE_AMOUNT = 1e13


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def fill_nulls_with_zero(*col_names: str) -> list[Column]:
    """Return the named columns with nulls replaced by zero."""
    return [F.zeroifnull(name).alias(name) for name in col_names]


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is zero."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator))


def mean_amount(amount: ColumnOrName) -> Column:
    """Compute the mean of a decimal column as a double. ``avg`` would limit it to six decimals."""
    return safe_divide(F.sum(amount), F.count(amount))


def compare_to_mean(
    value: ColumnOrName, total: ColumnOrName, count: ColumnOrName
) -> Column:
    """Return a number with the sign of ``value - total / count``; exact as it avoids division."""
    return as_column(value) * as_column(count) - as_column(total)


def money_sort_keys(total_col: str) -> dict[str, Column]:
    """Return two sort keys that give exactly the same order as ``total_col``, but sort faster.

    Spark allocates an object for every comparison of high-precision decimals. The first key is a
    double; the decimal tiebreaker is only populated for totals too large for a double to be exact.
    """
    approx_total = F.col(total_col).cast("double")
    return {
        "_rough": approx_total,
        "_exact": F.when(
            F.abs(approx_total) >= MAX_EXACT_DOUBLE_AMOUNT, F.col(total_col)
        ),
    }
