"""Helpers for large column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer would inline a plain column, so inside a higher-order function it would be
    re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that later filters and projections do not re-evaluate it."""
    return F.explode_outer(F.array(value))


def splice_spans(
    text: Column, spans: Column, replacement_field: str | None = None
) -> Column:
    """Remove sorted ``[begin, end)`` byte spans from the text, in time linear in both inputs.

    If ``replacement_field`` is given, each span is replaced with the value of that field instead.
    """

    def splice(text_bytes: Column) -> Column:
        def build_segment(i: Column) -> Column:
            begin = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, i)["begin"], F.length(text_bytes))
            segment = F.substring(text_bytes, begin + 1, end - begin).cast("string")
            return (
                F.concat_ws("", segment, F.get(spans, i)[replacement_field])
                if replacement_field
                else segment
            )

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(spans)), build_segment), ""
        )

    return let(text.cast("binary"), splice)
