"""Tests for the intermediate datasets and smaller reports, with hand-computed expected values.

All names and rides are synthetic, and every stage row is duplicated to exercise deduplication.
"""

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from hailstone.catalog import QUERIES
from hailstone.plans.rides import STAGE_COLUMN_RENAMES
from tests.fleet import ABSENT, MICROS_PER_HOUR, MICROS_PER_MINUTE, Fleet, to_datetime

APPROX_MILES_PER_DEGREE = approx(69.093182)
UNSERVED_RIDE_FIELDS = {"driver": ABSENT, "pickup": ABSENT, "dropoff": ABSENT}


@pytest.fixture
def answer(fleet, run):
    """Return a function that duplicates stage rows, runs a named query and sorts nulls last."""

    def run_query_sorted(name: str) -> list[tuple]:
        for stage in STAGE_COLUMN_RENAMES:
            fleet.rows[stage] *= 2
        return sorted(
            run(QUERIES[name]),
            key=lambda row: [(value is None, value) for value in row],
        )

    return run_query_sorted


def add_trip(fleet: Fleet, start: str, end: str, **ride_kwargs) -> int:
    """Add a May 2014 ride, with start and end given as day and time, e.g. ``01 23:30``."""
    return fleet.ride(f"2014-05-{start}", dropoff=f"2014-05-{end}", **ride_kwargs)


def may_date(day: int) -> date:
    return date(2014, 5, day)


def add_places(fleet: Fleet) -> None:
    """Add places A and B one degree apart across the antimeridian, and C with a null longitude."""
    fleet.place("A", 179.5, 0.0)
    fleet.place("B", -179.5, 0.0)
    fleet.place("C", None, 0.0)


def test_daily_driving_groups_trips_by_dropoff_date(fleet, answer):
    add_trip(fleet, "01 23:00", "02 01:00")
    add_trip(fleet, "02 00:30", "02 01:30")
    add_trip(fleet, "03 10:00", "03 09:00")
    add_trip(fleet, "09 10:00", "09 14:00")
    add_trip(fleet, "04 10:00", "04 14:00", pickup=ABSENT)
    daily_rows = [
        (1, may_date(2), 3 * MICROS_PER_HOUR),
        (1, may_date(3), -MICROS_PER_HOUR),
        (1, may_date(9), 4 * MICROS_PER_HOUR),
    ]
    assert answer("daily_driving") == daily_rows
    lag_values = [
        (None, None, None),
        (3 * MICROS_PER_HOUR, None, -4 * MICROS_PER_HOUR),
        (None, 3 * MICROS_PER_HOUR, None),
    ]
    assert answer("day_over_day_driving") == [
        row + lags for row, lags in zip(daily_rows, lag_values)
    ]


def test_long_day_windows_overlap_and_exclude_days_of_exactly_twelve_hours(
    fleet, answer
):
    for day, hours in enumerate([13, 14, 15, 16, 12, 13, 13], start=1):
        add_trip(fleet, f"0{day} 00:00", f"0{day} {hours}:00")
    assert answer("long_day_windows") == [
        (
            1,
            may_date(1),
            13 * MICROS_PER_HOUR,
            14 * MICROS_PER_HOUR,
            15 * MICROS_PER_HOUR,
        ),
        (
            1,
            may_date(2),
            14 * MICROS_PER_HOUR,
            15 * MICROS_PER_HOUR,
            16 * MICROS_PER_HOUR,
        ),
    ]


def test_short_breaks_use_inclusive_bounds_and_never_cross_midnight(fleet, answer):
    for start, end in [("08:00", "09:00"), ("08:30", "09:00"), ("09:15", "10:00")]:
        add_trip(fleet, f"01 {start}", f"01 {end}")
    add_trip(fleet, "01 10:00", "01 11:00")
    add_trip(fleet, "01 11:15:00.000001", "01 23:59")
    add_trip(fleet, "02 00:01", "02 00:30", gave=4)
    assert answer("short_breaks") == [
        (1, may_date(1), gap * MICROS_PER_MINUTE) for gap in (0, 15, 15)
    ]
    fleet.driver(1)
    fleet.driver(2)
    assert answer("publish_ride_views") == [
        (1, 6, 2, 0, 4, 3, 0, may_date(5), 4.0, None),
        (2, 0, 0, 0, 0, 0, 0, None, None, None),
    ]


def test_adjacent_trips_do_not_overlap_but_merge_into_one_driving_stretch(
    fleet, answer
):
    add_trip(fleet, "01 23:30", "01 23:40")
    add_trip(fleet, "01 23:00", "02 01:00")
    add_trip(fleet, "02 01:00", "02 02:00")
    add_trip(fleet, "02 02:15", "02 02:15")
    add_trip(fleet, "02 02:31", "02 02:32")
    add_trip(fleet, "02 00:30", "01 23:35")
    assert answer("overlapping_trips") == [(1, 1, 2, 10 * MICROS_PER_MINUTE)]
    assert answer("unbroken_driving_stretches") == [
        (
            1,
            to_datetime("2014-05-01 23:00"),
            to_datetime("2014-05-02 02:15"),
            4,
            190 * MICROS_PER_MINUTE,
        ),
        (
            1,
            to_datetime("2014-05-02 02:31"),
            to_datetime("2014-05-02 02:32"),
            1,
            MICROS_PER_MINUTE,
        ),
    ]


def test_peak_concurrency_includes_overnight_rides_and_treats_dropoff_as_exclusive(
    fleet, answer
):
    add_trip(fleet, "01 23:00", "02 09:00")
    add_trip(fleet, "02 08:00", "02 10:00")
    add_trip(fleet, "02 09:00", "02 09:30")
    add_trip(fleet, "02 08:30", "02 08:30")
    assert answer("peak_concurrent_rides") == [
        (may_date(1), 1, 1, to_datetime("2014-05-01 23:00")),
        (may_date(2), 2, 2, to_datetime("2014-05-02 08:00")),
    ]


def test_early_period_ends_four_days_after_first_ride(fleet, answer):
    for time, rating in [
        ("01 23:00", ABSENT),
        ("04 23:59", 2),
        ("05 00:00", 0),
        ("08 00:00", 9),
    ]:
        fleet.ride(f"2014-05-{time}", gave=rating)
    for time in ("01 08:00", "01 09:00"):
        fleet.ride(f"2014-05-{time}", driver=2, gave=5)
    fleet.ride("2014-05-02", driver=3, gave=None)
    fleet.ride("2014-05-03", driver=3)
    assert answer("driver_cutoffs") == [(1, may_date(5)), (3, may_date(6))]
    assert answer("early_late_ratings") == [(1, 2.0, 9.0), (3, None, None)]
    fleet.ride("2014-05-07", driver=2, gave=5)
    assert answer("driver_learning_curve") == [
        (None, 0, 2, 5, 3.0),
        (None, 1, 1, 1, 9.0),
    ]


def test_period_totals_are_null_without_billed_rides(fleet, answer):
    fleet.client(1)
    fleet.client(2)
    for day, amount in [("2012-01-01", 30), ("2013-12-31", -5), ("2014-01-01", None)]:
        fleet.ride(day, amount=amount, dropoff=ABSENT)
    fleet.ride("2015-06-01")
    fleet.ride("2016-01-01", amount=9)
    assert answer("client_period_totals") == [(1, 25, 1, None), (2, None, None, None)]


def test_monthly_average_is_per_billed_ride_and_orphan_rows_have_blank_month(
    fleet, answer
):
    for client_id, amount in [(1, 10), (1, 10), (2, 40), (3, ABSENT)]:
        fleet.ride("2014-02-03", client=client_id, amount=amount)
    fleet.ride("2014-02-03", amount=1000, dropoff=ABSENT)
    fleet.ride("2014-10-03", amount=None)
    fleet.ride(client=ABSENT, amount=7)
    assert answer("monthly_average_fare") == [
        (" ", 7.0),
        ("2014 10", None),
        ("2014 2", 20.0),
    ]
    assert answer("client_monthly_spend") == [
        (1, "2014 10", None, None, "below"),
        (1, "2014 2", 20, 20.0, "at or above"),
        (2, "2014 2", 40, 20.0, "at or above"),
        (3, "2014 2", None, 20.0, "below"),
        (None, " ", 7, 7.0, "at or above"),
    ]


def test_ride_spanning_new_year_counts_in_request_year_and_lists_dropoff_year(
    fleet, answer
):
    fleet.client(1)
    fleet.ride("2012-12-31 23:50", dropoff="2013-01-01 00:10")
    fleet.ride("2014-12-31 23:50", dropoff="2015-01-01 00:10")
    fleet.ride("2014-06-01", client=99)
    assert answer("client_year_rides") == [
        (1, "2013", 0),
        (1, "2014", 1),
        (1, "2015", 0),
    ]


def test_year_round_clients_require_completed_ride_in_every_month(fleet, answer):
    for month in range(1, 13):
        fleet.ride(f"2014-{month:02}-01")
        fleet.ride(
            f"2014-{month:02}-01", client=2, dropoff=ABSENT if month == 7 else None
        )
    fleet.ride("2014-03-31")
    assert answer("year_round_clients") == [(1, 2014, 13, 1)]


def test_cohort_retention_includes_inactive_months(fleet, answer):
    for client_id, day in [
        (1, "2013-12-31"),
        (2, "2013-12-01"),
        (1, "2014-02-01"),
        (3, "2014-02-28"),
    ]:
        fleet.ride(day, client=client_id)
    fleet.ride("2014-01-15", client=3, dropoff=ABSENT)
    december = date(2013, 12, 1)
    assert answer("cohort_retention") == [
        (december, 0, 2, 2, 1.0),
        (december, 1, 2, 0, 0.0),
        (december, 2, 2, 1, 0.5),
        (date(2014, 2, 1), 0, 1, 1, 1.0),
    ]


def test_lifetime_summary_uses_completed_rides_and_breaks_destination_ties_by_name(
    fleet, answer
):
    fleet.client(1)
    fleet.client(2)
    for day, destination in enumerate(["a", "Z", None, None], start=1):
        fleet.ride(f"2014-05-0{day}", destination=destination, amount=day)
    fleet.ride("2014-05-09", destination="a", amount=50, dropoff=ABSENT)
    assert answer("client_lifetime_summary") == [
        (1, 5, 4, 10, to_datetime("2014-05-01"), to_datetime("2014-05-04"), "Z"),
        (2, 0, 0, 0, None, None, None),
    ]


def test_rides_between_known_places_aggregate_non_null_miles_and_amounts(fleet, answer):
    add_places(fleet)
    fleet.ride("2014-01-31")
    fleet.ride("2014-02-01", destination="C", amount=8)
    fleet.ride("2015-01-01", amount=3)
    fleet.ride("2014-01-31", destination="b", amount=100)
    assert answer("ride_endpoints") == [
        (1, to_datetime("2014-01-31"), "A", 179.5, 0.0, "B", -179.5, 0.0, 1, None),
        (2, to_datetime("2014-02-01"), "A", 179.5, 0.0, "C", None, 0.0, 1, 8),
        (3, to_datetime("2015-01-01"), "A", 179.5, 0.0, "B", -179.5, 0.0, 1, 3),
    ]
    assert answer("driver_month_totals") == [
        (1, "01", APPROX_MILES_PER_DEGREE, None),
        (1, "02", None, 8),
    ]
    assert answer("route_mileage") == [
        ("A", "B", APPROX_MILES_PER_DEGREE, 2, approx(138.186364), 3.0),
        ("A", "C", None, 1, None, 8.0),
    ]
    assert answer("approx_heavy_routes") == [
        ("A", "B", 2),
        ("A", "C", 1),
        ("A", "b", 1),
    ]


def test_route_deltas_zero_fill_missing_years_and_distinguish_null_from_empty_string(
    fleet, answer
):
    fleet.ride("2014-12-31", source=None, amount=5)
    fleet.ride("2015-01-01", source="")
    fleet.ride("2016-01-01", amount=5)
    assert answer("route_year_deltas") == [
        ("", "B", 0, 0, 1, 0, 1, 0),
        (None, "B", 1, 5, 0, 0, -1, -5),
    ]


def test_round_trip_counts_once_per_place_and_inactive_months_are_zero_filled(
    fleet, answer
):
    add_places(fleet)
    fleet.ride("2013-12-31", destination="A")
    fleet.ride("2013-12-01", client=2, destination=None, **UNSERVED_RIDE_FIELDS)
    fleet.ride("2014-02-01", source="A ")
    assert answer("place_traffic") == [
        ("A", 2, 1, 2, 2),
        ("B", 0, 1, 1, 1),
        ("C", 0, 0, 0, 0),
    ]
    assert answer("place_month_grid") == [
        (name, month, 2 if (name, month) == ("A", "2013-12") else 0)
        for name in "ABC"
        for month in ("2013-12", "2014-01", "2014-02")
    ]


def test_one_way_origins_exclude_clients_with_null_destination(fleet, answer):
    for source, destination in [
        ("A", "B"),
        ("A", "C"),
        ("B", "C"),
        ("", "a"),
        (None, "C"),
    ]:
        fleet.ride(source=source, destination=destination)
    fleet.ride(client=2, source="X", destination="A")
    fleet.ride(client=2, source="Y", destination=None)
    assert answer("one_way_origins") == [(1, "", 1), (1, "A", 2)]


def test_wait_percentiles_are_not_interpolated(fleet, answer):
    add_places(fleet)
    for pickup_time in ("12:00", "12:02", "12:08", "12:30", "11:59"):
        fleet.ride("2014-05-01 12:00", pickup=f"2014-05-01 {pickup_time}")
    assert answer("pickup_wait_percentiles") == [
        ("A", 4, 2 * MICROS_PER_MINUTE, 30 * MICROS_PER_MINUTE, 30 * MICROS_PER_MINUTE)
    ]


def test_top_earning_drivers_use_dense_rank(fleet, answer):
    for driver_id, amount in enumerate([9, 9, 0, -1, -2, None], start=1):
        fleet.ride("2014-05-31", driver=driver_id, amount=amount)
    ranked_rows = [(1, 9, 1), (2, 9, 1), (3, 0, 2), (4, -1, 3)]
    assert answer("top_earning_drivers") == [(may_date(1), *row) for row in ranked_rows]


def test_ride_stages_are_counted_independently(fleet, answer):
    fleet.driver(1, True)
    fleet.driver(2)
    add_trip(fleet, "01 23:00", "02 01:00", amount=20, gave=5)
    add_trip(fleet, "02 10:00", "02 11:00", pickup=ABSENT, got=None)
    fleet.ride("2014-05-03", dropoff=ABSENT, amount=4, gave=2)
    fleet.ride("2014-05-04", driver=ABSENT, amount=None)
    assert answer("driver_scorecard") == [
        (1, True, 3, 2, 1, 2 * MICROS_PER_HOUR, 20, 3.5),
        (2, None, 0, 0, 0, 0, 0, None),
    ]
    assert answer("ride_funnel_monthly") == [(may_date(1), 4, 3, 3, 3, 3, 2, 1, 0.75)]
    assert answer("billing_reconciliation") == [
        (2, "unbilled", to_datetime("2014-05-02 11:00"), None),
        (3, "no_dropoff", None, 4),
        (4, "no_amount", to_datetime("2014-05-04"), None),
    ]


def test_input_profile_counts_raw_rows_and_distinguishes_null_from_empty_string(
    fleet, answer
):
    for source in ("A", "a", "", None):
        fleet.ride(source=source)
    add_places(fleet)
    profile = {row[:2]: row[2:] for row in answer("input_profile")}
    assert profile["request", "source"] == (8, 2, 3)
    assert (profile["place", "location.lon"], profile["billed", "amount"]) == (
        (3, 1, 2),
        (0, 0, 0),
    )


def test_empty_miles_are_measured_between_same_day_trips(fleet, answer):
    add_places(fleet)
    for time, source in zip(["01 08:00", "01 09:00", "01 10:00", "02 08:00"], "AACA"):
        add_trip(fleet, time, time, source=source)
    assert answer("empty_miles_between_trips") == [
        (1, 4, 2, 1, APPROX_MILES_PER_DEGREE)
    ]


def test_unrated_pairs_exclude_pairs_with_rating_row_and_include_null_driver(
    fleet, answer
):
    fleet.ride("2014-05-01")
    fleet.ride("2014-05-02", gave=None)
    fleet.ride("2014-05-03", driver=2, got=5)
    fleet.ride("2014-05-04", **UNSERVED_RIDE_FIELDS)
    fleet.ride("2014-05-05", **UNSERVED_RIDE_FIELDS)
    assert answer("unrated_client_driver_pairs") == [
        (1, 2, 1, to_datetime("2014-05-03")),
        (1, None, 2, to_datetime("2014-05-05")),
    ]


def test_rating_rings_are_transitive_and_distinguish_client_ids_from_driver_ids(
    fleet, answer
):
    for client_id, driver_id in [(1, 7), (1, 8), (2, 8), (7, 9)] * 2 + [(2, 9)]:
        fleet.ride(client=client_id, driver=driver_id, gave=5, got=5)
    fleet.ride(client=2, driver=9, gave=5, got=4)
    assert answer("mutual_rating_rings") == [
        ("client", 1, 7, 4),
        ("client", 2, 7, 4),
        ("client", 7, 9, 2),
        ("driver", 7, 7, 4),
        ("driver", 8, 7, 4),
        ("driver", 9, 9, 2),
    ]


def test_track_record_uses_exact_one_year_lookback_and_excludes_current_ride(
    fleet, answer
):
    fleet.ride(
        "2014-05-01 13:00", dropoff="2014-05-01 12:00", amount=10.5, gave=4, got=9
    )
    fleet.ride("2014-05-01 12:00", dropoff="2014-06-01", driver=2, gave=1, got=3)
    fleet.ride("2015-05-01 12:00", dropoff=ABSENT)
    fleet.ride("2015-05-01 12:00:00.000001", **UNSERVED_RIDE_FIELDS)
    assert answer("track_record_at_request") == [
        (1, 1, 1, 0, 0, None, 0, None),
        (2, 1, 2, 0, 0, None, 0, None),
        (3, 1, 1, 2, Decimal("10.5"), 3.0, 1, 4.0),
        (4, 1, None, 1, 0, 3.0, None, None),
    ]
