"""The entity kind interface and the seeded random helpers used to generate surrogates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EntityKind:
    """Defines how one kind of entity is generated, normalized and rendered."""

    name: str
    invent: Callable[[Column, Column, Column], Column]
    """Generate a surrogate from the original value, a secret seed and the draw number."""
    canonical: Callable[[Column], Column] = lambda surface: surface
    """Normalize a surface form to the value shared by all mentions of the entity."""
    render: Callable[[Column, Column], Column] = lambda surface, value: value
    """Format a value to match a mention's surface form."""


def dispatch_by_kind(
    kinds: Sequence[EntityKind], build_expr: Callable[[EntityKind], Column]
) -> Column:
    """Select the expression that corresponds to each row's ``kind`` column."""
    return F.coalesce(
        *[F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in kinds]
    )


def choice(seed: Column, step: Column | int, upper_bound: int) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)``, determined by ``seed`` and ``step``."""
    return F.pmod(F.xxhash64(seed, F.lit(step)), F.lit(upper_bound)).cast("int")


def seeded_choice(options: Sequence[str], seed: Column, step: Column | int) -> Column:
    """Deterministically pick a word or character from ``options``, which must not contain spaces."""
    return F.split(F.lit(" ".join(options)), " ")[choice(seed, step, len(options))]
