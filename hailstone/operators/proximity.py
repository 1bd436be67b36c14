"""Spatial and temporal proximity joins that avoid all-pairs comparison."""

from collections.abc import Collection, Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.clock import to_micros
from hailstone.functions.geo import (
    EARTH_RADIUS_MILES,
    great_circle_miles,
    has_finite_coordinates,
)
from hailstone.operators.facts import union_by_name
from hailstone.operators.skew import find_hot_keys, skew_join_totals
from hailstone.operators.time_tiles import TimeTiles
from hailstone.operators.timeline import Timeline
from hailstone.sources.scratch import Scratch

ROUTE_KEYS = ["source", "destination"]
ROUTE_BUCKET_KEYS = [*ROUTE_KEYS, "bucket"]

# Grid cells are this many miles wider than the search radius, so rounding cannot drop a neighbour.
_CELL_MARGIN = 0.001


def find_nearby_places(places_df: DataFrame, radius_miles: float) -> DataFrame:
    """Pair each ``place`` with every ``neighbour`` within ``radius_miles``, including itself.

    The distance is returned as ``miles``. Places without finite coordinates are dropped.

    Places are indexed on a 3D grid with cells as wide as the radius, and only those in the same or
    adjacent cells are compared. Unlike a latitude/longitude grid, this has no discontinuity at the
    antimeridian or the poles.
    """
    lon = F.radians("location.lon")
    lat = F.radians("location.lat")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    scale = EARTH_RADIUS_MILES / (radius_miles + _CELL_MARGIN)
    cells_df = places_df.where(has_finite_coordinates("location")).select(
        "name",
        "location",
        *[F.floor(value * scale).alias(axis) for axis, value in axes.items()],
    )
    offsets = F.lit([list(offset) for offset in product((-1, 0, 1), repeat=len(axes))])
    adjacent_cells_df = cells_df.withColumn("step", F.explode(offsets)).select(
        F.col("name").alias("neighbour"),
        F.col("location").alias("there"),
        *[
            (F.col(axis) + F.col("step")[index]).alias(axis)
            for index, axis in enumerate(axes)
        ],
    )
    distance = great_circle_miles("location", "there").alias("miles")
    pairs_df = cells_df.join(adjacent_cells_df, list(axes)).select(
        "name", "neighbour", distance
    )
    return pairs_df.where(F.col("miles") <= radius_miles).withColumnRenamed(
        "name", "place"
    )


def with_nearby_open_intervals(
    probes_df: DataFrame,
    intervals_df: DataFrame,
    neighbours_df: DataFrame,
    max_duration: timedelta,
    scratch: Scratch,
) -> DataFrame:
    """Count the intervals open near each probe, dropping probes with no match.

    Adds the count as ``spells``, plus the ``id`` and ``miles`` of the nearest interval. Distance
    ties go to the smaller id. A probe is a distinct ``place`` and ``instant``. An interval has an
    ``id`` and a ``place``, covers ``[since, until)`` and lasts at most ``max_duration``.

    Probes and intervals are partitioned by time tile, and probes fan out to the places in
    ``neighbours_df`` only after the shuffle. Probes in or shortly after a hotspot are distributed
    across all tasks instead.
    """
    probe_time = F.col("instant")
    start = F.col("since")
    last_open = F.col("until") - 1
    probes_df = probes_df.dropna()
    max_duration_micros = to_micros(max_duration)
    tiles = TimeTiles(
        probes_df.select("place", probe_time).union(
            intervals_df.select("place", start)
        ),
        max_duration,
    )
    near_hotspot = tiles.crowded(probe_time - max_duration_micros, probe_time)
    non_hotspot_dfs = probes_df.where(~near_hotspot), intervals_df.where(
        ~tiles.crowded(start)
    )
    matches_df = _match_intervals_by_tile(
        *non_hotspot_dfs, _build_neighbour_index(neighbours_df, scratch), tiles
    )
    if not tiles.crowds:
        return matches_df
    hotspot_df = intervals_df.where(
        tiles.crowded(start - max_duration_micros, last_open)
    )
    hotspot_df = hotspot_df.withColumnRenamed("place", "neighbour")
    nearest = F.min(F.struct("miles", "least_id"))
    return matches_df.union(
        _match_intervals_by_slice(
            probes_df.where(near_hotspot).join(neighbours_df, "place"),
            hotspot_df,
            "neighbour",
            max_duration,
        )
        .groupBy("place", "instant")
        .agg(F.sum("spells"), nearest["least_id"], nearest["miles"])
    )


def _match_intervals_by_tile(
    probes_df: DataFrame, intervals_df: DataFrame, index_df: DataFrame, tiles: TimeTiles
) -> DataFrame:
    """Match probes to open intervals by joining on nearby places within each time tile."""
    probe_time = F.col("instant")
    start = F.col("since")
    last_open = F.col("until") - 1
    tiled_probes_df = tiles.dealt(
        probes_df, tiles.tile(probe_time), index_df.drop("number")
    ).select(
        "tile",
        "place",
        probe_time,
        tiles.bucket(probe_time).alias("bucket"),
        F.inline(F.arrays_zip("around", "miles")),
    )
    tiled_intervals_df = (
        tiles.dealt(
            _encode_places(intervals_df, index_df, "place"),
            tiles.touched(start, last_open),
        )
        .withColumn(
            "bucket",
            F.explode(F.sequence(tiles.bucket(start), tiles.bucket(last_open))),
        )
        .withColumnRenamed("place", "around")
    )
    return (
        tiled_probes_df.join(
            tiled_intervals_df.hint("shuffle_hash"), ["tile", "bucket", "around"]
        )
        .where(probe_time.between(start, last_open))
        .groupBy("tile", "place", "instant", "miles")
        .agg(F.count("*").alias("spells"), F.min("id").alias("id"))
        .groupBy("tile", "place", "instant")
        .agg(F.sum("spells"), F.min_by("id", "miles"), F.min("miles"))
        .drop("tile")
        .toDF("place", "instant", "spells", "id", "miles")
    )


def _match_intervals_by_slice(
    probes_df: DataFrame, intervals_df: DataFrame, key: str, max_duration: timedelta
) -> DataFrame:
    """Aggregate the intervals that share a probe's ``key`` and are open at its ``instant``.

    An interval has an ``id``, covers ``[since, until)`` and lasts at most ``max_duration``. Each
    probe yields zero or more partial aggregates, with an interval count (``spells``) and their
    ``least_id``. Together these count each open interval exactly once.

    Probe-interval pairs are never generated. Each interval is split at its coarsest power-of-two
    boundary, so one segment is a suffix of an aligned time block and the other a prefix of the
    next. A forward or backward running aggregate over a block then resolves all of its probes.
    Skewed blocks are sorted in slices across all tasks.
    """
    max_level = to_micros(max_duration).bit_length()
    direction = F.col("_side")
    level = F.col("_level")
    probe_time = F.col("instant")

    def block_index(time: Column, bits: Column) -> Column:
        return F.call_function("shiftright", time, bits)

    split_level = F.least(
        F.length(F.bin(F.col("since").bitwiseXOR(F.col("until")))) - 1, F.lit(max_level)
    )
    endpoint = F.when(direction == 1, F.col("since")).otherwise(F.col("until"))
    segments_df = intervals_df.withColumns(
        {"_level": split_level, "_side": F.explode(F.lit([1, -1]))}
    ).select(
        key,
        level,
        direction,
        block_index(endpoint, level).alias("_block"),
        F.when(direction == 1, endpoint).otherwise(1 - endpoint).alias("_position"),
        F.col("id").alias("_id"),
    )
    top_level_block = block_index(F.col("_block"), max_level - level).alias("_era")
    bucketed_probes_df = probes_df.withColumn(
        "_era", block_index(probe_time, F.lit(max_level))
    )
    start_blocks_df = intervals_df.select(
        key, block_index(F.col("since"), F.lit(max_level))
    )
    hot_keys = find_hot_keys(
        bucketed_probes_df.select(key, "_era").union(start_blocks_df),
        key,
        F.col("_era"),
    )
    probe_levels_df = bucketed_probes_df.join(
        segments_df.select(key, top_level_block, level, direction).distinct(),
        [key, "_era"],
    )
    probe_events_df = probe_levels_df.withColumns(
        {"_block": block_index(probe_time, level), "_position": direction * probe_time}
    )
    events_df = union_by_name(
        [segments_df.withColumn("_one", F.lit(1).cast("long")), probe_events_df]
    )
    timeline = Timeline(
        events_df.withColumn("_is_probe", probe_time.isNotNull()),
        [key, "_level", "_side", "_block"],
        ["_position", "_is_probe", "_id"],
        hot_keys,
    )
    running_aggs = {"spells": (F.sum, "_one"), "least_id": (F.min, "_id")}
    matched_df = timeline.with_running(running_aggs).where("_is_probe AND spells > 0")
    return matched_df.select(*probes_df.columns, *running_aggs)


def match_nearby_events(
    events_df: DataFrame, neighbours_df: DataFrame, max_gap: timedelta, scratch: Scratch
) -> DataFrame:
    """Count ``matches`` per event ``id``, with the closest match's ``partner_id`` and time ``gap``.

    An event has an ``instant``, and a ``source`` and ``destination`` from ``neighbours_df``. Two
    events match if they are at most ``max_gap`` apart and both their sources and their
    destinations are neighbours. Ties on the gap go to the smaller id.

    Events are partitioned by time tile and fan out to nearby places only after the shuffle. Events
    within ``max_gap`` of a hotspot are distributed across all tasks and resolved with running
    sums, without generating pairs.
    """
    event_time = F.col("instant")
    max_gap_micros = to_micros(max_gap)
    tiles = TimeTiles(events_df.withColumnRenamed("source", "place"), max_gap)
    near_hotspot = tiles.crowded(
        event_time - max_gap_micros, event_time + max_gap_micros
    )
    index_df = _build_neighbour_index(neighbours_df, scratch)
    matches_df = _match_events_by_tile(
        events_df.where(~tiles.crowded(event_time)),
        ~near_hotspot,
        index_df,
        tiles,
        max_gap_micros,
    )
    if not tiles.crowds:
        return matches_df
    hotspot_df = events_df.where(
        tiles.crowded(event_time - 2 * max_gap_micros, event_time + 2 * max_gap_micros)
    )
    return matches_df.union(
        _match_events_in_hotspots(
            hotspot_df, near_hotspot, neighbours_df, max_gap, scratch
        )
    )


def _build_neighbour_index(neighbours_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Give each ``place`` an id (``number``) and list neighbour ids (``around``) and ``miles``."""
    places_df = neighbours_df.select("place").distinct()
    place_ids_df = scratch.keep(
        places_df.withColumn("number", F.monotonically_increasing_id())
    )
    pairs_df = neighbours_df.join(place_ids_df.toDF("neighbour", "around"), "neighbour")
    adjacency_df = pairs_df.groupBy("place").agg(
        F.collect_list(F.struct("around", "miles")).alias("near")
    )
    index_df = place_ids_df.join(adjacency_df, "place")
    return scratch.keep(index_df.select("place", "number", "near.around", "near.miles"))


def _encode_places(df: DataFrame, index_df: DataFrame, *place_cols: str) -> DataFrame:
    """Replace the place names in ``place_cols`` with their numeric ids."""
    for place_col in place_cols:
        place_ids_df = index_df.select(F.col("place").alias(place_col), "number")
        df = (
            df.join(place_ids_df, place_col)
            .drop(place_col)
            .withColumnRenamed("number", place_col)
        )
    return df


def _match_events_by_tile(
    events_df: DataFrame,
    is_probe: Column,
    index_df: DataFrame,
    tiles: TimeTiles,
    max_gap_micros: int,
) -> DataFrame:
    """Match events satisfying ``is_probe`` by joining on nearby sources within each time tile."""
    encoded_df = _encode_places(events_df, index_df, *ROUTE_KEYS)
    event_time = F.col("instant")
    window_start = event_time - max_gap_micros
    window_end = event_time + max_gap_micros
    lookup_dfs = [
        index_df.select("number", "around").toDF(key, f"near_{key}")
        for key in ROUTE_KEYS
    ]
    probes_df = (
        tiles.dealt(encoded_df.where(is_probe), tiles.tile(event_time), *lookup_dfs)
        .withColumn(
            "bucket",
            F.explode(F.sequence(tiles.bucket(window_start), tiles.bucket(window_end))),
        )
        .withColumn("start", F.explode("near_source"))
    )
    candidates_df = (
        tiles.dealt(encoded_df, tiles.touched(window_start, window_end))
        .select("tile", tiles.bucket(event_time), *ROUTE_KEYS, "instant", "id")
        .toDF("tile", "bucket", "start", "end", "then", "other")
    )
    gap = F.abs(F.col("then") - event_time)
    partner_gap = F.when(F.col("other") != F.col("id"), gap)
    return (
        probes_df.join(candidates_df.hint("shuffle_hash"), ["tile", "bucket", "start"])
        .where(
            (gap <= max_gap_micros) & F.array_contains("near_destination", F.col("end"))
        )
        .groupBy("tile", "id")
        .agg(
            (F.count("*") - 1).alias("matches"),
            F.min_by(
                "other", _gap_and_id_sort_key(events_df, partner_gap, max_gap_micros)
            ).alias("partner_id"),
            F.min(partner_gap).alias("gap"),
        )
        .drop("tile")
    )


def _gap_and_id_sort_key(
    events_df: DataFrame, gap: Column, max_gap_micros: int
) -> Column:
    """Pack ``gap`` and ``other`` into a numeric sort key; a struct would force a sort aggregate."""
    min_id, max_id = (
        bound or 0 for bound in events_df.agg(F.min("id"), F.max("id")).first()
    )
    id_range = max_id - min_id + 1
    key_type = (
        "bigint" if (max_gap_micros + 1) * id_range < 1 << 63 else "decimal(38,0)"
    )
    return gap.cast(key_type) * F.lit(str(id_range)).cast(key_type) + (
        F.col("other").cast(key_type) - min_id
    )


def _match_events_in_hotspots(
    events_df: DataFrame,
    is_probe: Column,
    neighbours_df: DataFrame,
    max_gap: timedelta,
    scratch: Scratch,
) -> DataFrame:
    """Match events satisfying ``is_probe``, grouping those with the same route and instant."""
    group_key = F.struct(*ROUTE_KEYS, "instant").alias("moment")
    bucket = F.call_function("div", F.col("instant"), F.lit(to_micros(max_gap) + 1))
    group_stats_df = events_df.groupBy(group_key).agg(F.min("id"), F.count("*"))
    groups_df = scratch.keep(group_stats_df.toDF("moment", "id", "weight"))
    weighted_df = groups_df.select("moment.*", "id", "weight").withColumn(
        "bucket", bucket
    )
    bucket_pairs_df = scratch.keep(_find_candidate_buckets(weighted_df, neighbours_df))
    probe_buckets_df = weighted_df.where(is_probe).join(
        bucket_pairs_df, ROUTE_BUCKET_KEYS
    )
    probes_df = probe_buckets_df.select(
        "other.*", "instant", F.col("id").alias("asker")
    )
    hot_keys = find_hot_keys(
        bucket_pairs_df.select("other.*", "count"), *ROUTE_BUCKET_KEYS, weight="count"
    )
    matches_df = _match_events_by_slice(
        probes_df, weighted_df, ROUTE_BUCKET_KEYS, max_gap, hot_keys
    ).withColumnRenamed("asker", "id")
    members_df = (
        events_df.where(is_probe)
        .select(F.col("id").alias("member"), group_key)
        .join(groups_df, "moment")
    )
    return _with_nearest_matches(members_df.select("member", "id"), matches_df)


def _find_candidate_buckets(
    events_df: DataFrame, neighbours_df: DataFrame
) -> DataFrame:
    """Pair each non-empty route and time bucket with every ``other`` that may contain a match.

    The result size is bounded by the places and the time range, regardless of the number of
    events. ``count`` is the number of events that will probe the other bucket.
    """
    buckets_df = events_df.groupBy(*ROUTE_BUCKET_KEYS).count()
    other_cols = ["other_source", "other_destination", "other_bucket"]
    source_pairs_df, destination_pairs_df = (
        neighbours_df.drop("miles").toDF(key, f"other_{key}") for key in ROUTE_KEYS
    )
    other_key = F.struct(
        *[F.col(f"other_{name}").alias(name) for name in ROUTE_BUCKET_KEYS]
    )
    return (
        buckets_df.join(source_pairs_df, "source")
        .withColumn(
            "other_bucket", F.explode(F.expr("sequence(bucket - 1, bucket + 1)"))
        )
        .join(
            buckets_df.select(*ROUTE_BUCKET_KEYS).toDF(*other_cols),
            ["other_source", "other_bucket"],
        )
        .join(destination_pairs_df, destination_pairs_df.columns, "left_semi")
        .select(*ROUTE_BUCKET_KEYS, "count", other_key.alias("other"))
    )


def _with_nearest_matches(members_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Join group-level matches back to each event. A group's ``id`` is its smallest event id.

    Events in the same group also match each other, with a gap of zero.
    """
    is_first = F.col("member") == F.col("id")
    duplicates_by_group = members_df.where(~is_first).groupBy("id")
    duplicate_stats_df = duplicates_by_group.agg(
        F.min("member").alias("second"), F.count("*").alias("twins")
    )
    peer_id = F.when(is_first, F.col("second")).otherwise(F.col("id"))
    zero_gap_match = F.struct(F.lit(0).cast("long").alias("gap"), peer_id.alias("id"))
    partner = F.least("nearest", F.when(peer_id.isNotNull(), zero_gap_match))
    return skew_join_totals(
        members_df, matches_df.join(duplicate_stats_df, "id", "left"), "id"
    ).select(
        "member",
        (F.col("total") + F.zeroifnull("twins")).alias("matches"),
        partner["id"].alias("partner_id"),
        partner["gap"].alias("gap"),
    )


def _match_events_by_slice(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    hot_keys: Collection,
) -> DataFrame:
    """Return the ``total`` weight and ``nearest`` of the other events in range of each ``asker``.

    An event has ``keys``, an ``instant`` that is unique per key, an ``id`` and a ``weight``.
    ``asker`` is the id of the probing event, which has one probe with its ``instant`` for each
    value of ``keys`` to search. ``nearest`` is the minimum ``(gap, id)``, or null if no other event
    is within ``max_gap``.

    Probe-event pairs are never generated. The timeline is scanned forwards and backwards, and in
    both directions a probe sorts just before its own event. The total is the difference of a
    running sum across the ``max_gap`` window, and the nearest event is the last one scanned. Keys
    that start with a value in ``hot_keys`` are sorted in slices across all tasks.
    """
    direction = F.col("_side")
    sign = F.col("_sign")
    position = F.col("_position")
    max_gap_micros = to_micros(max_gap)

    def explode_directions(df: DataFrame, tiebreak_col: str) -> DataFrame:
        tiebreaker = F.when(direction > 0, F.col(tiebreak_col)).otherwise(
            F.bitwise_not(tiebreak_col)
        )
        exploded_df = df.withColumn("_side", F.explode(F.lit([1, -1])))
        return exploded_df.withColumns(
            {"_position": direction * F.col("instant"), "_tie": tiebreaker}
        )

    directed_events_df = explode_directions(events_df, "id").select(
        *keys,
        direction,
        position,
        "_tie",
        "weight",
        F.struct(position, "id").alias("_event"),
    )
    signed_probes_df = explode_directions(probes_df, "asker").withColumn(
        "_sign", F.explode(F.lit([1, -1]))
    )
    window_bounds_df = signed_probes_df.select(
        *keys,
        direction,
        F.when(sign > 0, position)
        .otherwise(position - max_gap_micros)
        .alias("_position"),
        # Null at the window's far bound, so that it sorts before all events at the same instant.
        F.when(sign > 0, F.col("_tie")).alias("_tie"),
        "asker",
        sign,
    )
    timeline = Timeline(
        union_by_name([directed_events_df, window_bounds_df]),
        [*keys, "_side"],
        ["_position", "_tie", "weight"],
        hot_keys,
    )
    gap = position - F.col("_last._position")
    nearest = F.when(
        (sign > 0) & (gap <= max_gap_micros), F.struct(gap.alias("gap"), "_last.id")
    )
    return (
        timeline.with_running(
            {"_so_far": (F.sum, "weight"), "_last": (F.max, "_event")}
        )
        .where(sign.isNotNull())
        .groupBy("asker")
        .agg(
            F.sum(sign * F.zeroifnull("_so_far")).alias("total"),
            F.min(nearest).alias("nearest"),
        )
    )
