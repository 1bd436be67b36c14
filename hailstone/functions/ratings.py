"""Constants and column expressions for the rating scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailstone.functions.values import ColumnOrName, as_column

MIN_RATING = 0
MAX_RATING = 5

# Maps each ratings histogram column to the rating it counts, highest first.
RATING_BUCKETS = {f"r{value}": value for value in range(MAX_RATING, MIN_RATING - 1, -1)}


def is_valid_rating(rating: ColumnOrName) -> Column:
    """Check whether a rating is within the allowed range; null for a null rating."""
    return as_column(rating).between(MIN_RATING, MAX_RATING)


def rating_counts(rating: ColumnOrName) -> list[Column]:
    """Return aggregates that count ratings per bucket in a single pass; empty buckets are null."""
    return [
        F.sum(F.when(as_column(rating) == value, 1)).alias(bucket)
        for bucket, value in RATING_BUCKETS.items()
    ]


def clip_rating(estimate: Column) -> Column:
    """Clip an estimated rating to the rating scale, preserving nulls."""
    clipped = F.least(F.greatest(estimate, F.lit(MIN_RATING)), F.lit(MAX_RATING))
    return F.when(estimate.isNotNull(), clipped)
