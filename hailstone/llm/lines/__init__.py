"""Deleting repeated runs of lines, found with a suffix array over line ids.

Each document is a sequence of line ids. Suffixes that begin with the same ``min_lines`` lines are
neighbours in the suffix array and form one interval of its longest-common-prefix values. The
earliest suffix of an interval is the original, and the run that each later one shares is deleted.
So a line goes exactly if it lies in a run of ``min_lines`` or more that also starts earlier, in the
same document or in one with a smaller id. By default a run of one line is deleted too, since a line
is often a whole paragraph or footer. Everything here is built from SQL functions.

Lines end at a line feed and are compared, by a 128-bit hash, without the white space around them.
Blank lines neither count nor interrupt a run, and go with the line before them. A null text stays
null, and a text that is deleted in full becomes empty. Rows equal in id and text are one document
and get the same result. Rows that share only an id are ordered by a hash of their text, and null
ids come last. No documents give no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.llm.lines.suffix_array import (
    add_rank,
    build_suffix_array,
    compute_suffix_ranks,
)
from hailstone.llm.support.corpus import (
    DOC_KEY,
    Workspace,
    wrap_with_key,
    unwrap_documents,
    join_edits,
)
from hailstone.llm.support.expressions import let
from hailstone.llm.support.ordering import with_previous_non_null
from hailstone.operators.skew import skew_join_totals
from hailstone.sources.scratch import Scratch

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = 1, report: bool = True
) -> DataFrame:
    """Every row with its new ``text``.

    ``report`` adds ``lines_deleted``, blank ones aside, the unbroken ``runs_deleted`` that those
    form, and the lines of the ``longest_run``.
    """
    with Workspace(docs.sparkSession) as scratch:
        copies = _find_duplicate_run_starts(docs, min_lines, scratch).where(
            F.col("at") > F.col("original")
        )
        runs = copies.groupBy(*DOC_KEY).agg(
            F.collect_list(F.struct("line", "shared")).alias("runs")
        )
        doomed = runs.select(
            *DOC_KEY, let(F.sort_array("runs"), _expand_runs_to_lines).alias("doomed")
        )
        doomed = scratch.result(doomed, "deleted-lines")
    text, lines = F.col("row.text"), F.col("doomed")
    changes = {
        "text": F.when(lines.isNull(), text).otherwise(_remove_lines(text, lines))
    }
    if report:
        changes["lines_deleted"] = F.zeroifnull(F.array_size(lines))
        changes["runs_deleted"] = F.zeroifnull(F.array_size(_run_lengths(lines)))
        changes["longest_run"] = F.zeroifnull(F.array_max(_run_lengths(lines)))
    return unwrap_documents(join_edits(docs, doomed), **changes)


def find_repeated_runs(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """The maximal runs that repeat, one row for each interval that cannot be extended backwards.

    ``doc_id`` and ``line``, counted from 0 without blank lines, locate the first of the ``copies``.
    ``n_lines`` is how far all of them agree.
    """
    with Workspace(docs.sparkSession) as scratch:
        same_before = (F.min("before") == F.max("before")) & (
            F.count("before") == F.count("*")
        )
        intervals = (
            _find_duplicate_run_starts(docs, min_lines, scratch)
            .groupBy("original")
            .agg(
                F.min_by("doc_id", "at").alias("doc_id"),
                F.min_by("line", "at").alias("line"),
                F.min("shared").alias("n_lines"),
                F.count("*").alias("copies"),
                same_before.alias("extends"),
            )
        )
        return scratch.result(
            intervals.where("NOT extends").drop("original", "extends"), "runs"
        )


def _find_duplicate_run_starts(
    docs: DataFrame, min_lines: int, scratch: Scratch
) -> DataFrame:
    """Each line that starts a repeated run, the run's ``shared`` length, and its ``original``."""
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    lines = scratch.keep(
        _build_repeated_segments(_find_repeated_lines(docs, scratch), min_lines)
    )
    suffixes = compute_suffix_ranks(lines.select("at", "stop", "span", "rank"), scratch)

    # An interval is named after a place of the suffix that opens it.
    opens = F.col("common") < min_lines
    name = F.when(opens, F.col("first"))
    slots = build_suffix_array(suffixes, scratch).where(F.col("length") >= min_lines)
    slots = with_previous_non_null(slots, ["ranks"], name, "interval")
    slots = scratch.keep(slots.withColumn("interval", F.coalesce(name, "interval")))
    intervals = slots.groupBy("interval").agg(
        F.min("first").alias("original"),
        F.min(F.when(~opens, F.col("common"))).alias("depth"),
    )
    # Equal suffixes share one slot and are an inner interval of their own.
    slots = skew_join_totals(slots, intervals, "interval").where(
        "copies > 1 OR depth IS NOT NULL"
    )
    shared = F.coalesce(F.when(F.col("at") == F.col("first"), F.col("depth")), "length")
    return (
        suffixes.join(slots.select("ranks", "first", "original", "depth"), "ranks")
        .select("at", "original", shared.cast("int").alias("shared"))
        .join(lines, "at")
    )


def _find_repeated_lines(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The lines that occur more than once in the corpus, each with its id as ``rank``."""

    def hashed(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
        )

    trimmed = F.array_remove(
        F.transform(F.split("row.text", "\n"), _trim_whitespace), ""
    )
    lines = scratch.keep(
        wrap_with_key(docs)
        .select(*DOC_KEY, "row.doc_id", F.transform(trimmed, hashed).alias("hashes"))
        .dropDuplicates(DOC_KEY)
        .select(*DOC_KEY, "doc_id", F.posexplode("hashes").alias("line", "hash"))
        .select(*DOC_KEY, "doc_id", "line", "hash.*")
    )
    repeated = (
        lines.groupBy("high", "low").count().where(F.col("count") > 1).drop("count")
    )
    return lines.join(add_rank(repeated), ["high", "low"]).drop("high", "low")


def _build_repeated_segments(lines: DataFrame, min_lines: int) -> DataFrame:
    """Lay unbroken stretches of repeated lines out in corpus order, as the strings to index.

    No repeat reaches across a line that occurs once, so nothing is lost by ending a string there.
    """
    in_document = Window.partitionBy(*DOC_KEY).orderBy("line")
    stretch = Window.partitionBy(*DOC_KEY, F.col("at") - F.col("line"))
    return (
        lines.repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY, "line")
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("before", F.lag("rank").over(in_document))
        .withColumns(
            {"stop": F.max("at").over(stretch) + 1, "span": F.count("*").over(stretch)}
        )
        .withColumn("before", F.when(F.expr("stop - at < span"), F.col("before")))
        .where(F.col("span") >= min_lines)
    )


def _trim_whitespace(line: Column) -> Column:
    return F.trim(line, F.lit(_WHITESPACE_CHARS))


def _expand_runs_to_lines(runs: Column) -> Column:
    """The lines of sorted runs. Each stops where the next starts, since that covers its rest."""

    def own_lines(run: Column, index: Column) -> Column:
        stop = F.least(run["line"] + run["shared"], F.get(runs, index + 1)["line"])
        return F.sequence(run["line"], stop - 1)

    return F.flatten(F.transform(runs, own_lines))


def _run_lengths(lines: Column) -> Column:
    """The lengths of the runs of consecutive numbers among sorted ``lines``."""

    def if_last(line: Column, index: Column) -> Column:
        return F.when(~F.get(lines, index + 1).eqNullSafe(line + 1), index + 1)

    def lengths(stops: Column) -> Column:
        return F.transform(
            stops, lambda stop, run: stop - F.coalesce(F.get(stops, run - 1), zero)
        )

    zero = F.lit(0)
    return let(F.filter(F.transform(lines, if_last), F.isnotnull), lengths)


def _remove_lines(text: Column, doomed: Column) -> Column:
    """The text without the lines of these numbers, which count only lines that are not blank."""

    def rebuild(lines: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(lines) - 1)

        def deleted(filled: Column) -> Column:
            def with_blanks(number: Column) -> Column:
                stop = F.coalesce(F.get(filled, number + 1), F.size(lines))
                return F.sequence(filled[number], stop - 1)

            return F.flatten(F.transform(doomed, with_blanks))

        gone = let(
            F.filter(places, lambda place: _trim_whitespace(lines[place]) != ""),
            deleted,
        )
        kept = F.transform(F.array_except(places, gone), lambda place: lines[place])
        return F.array_join(kept, "\n")

    return let(F.split(text, "\n"), rebuild)
