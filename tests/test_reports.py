"""Hand-computed tests for the boundary conditions and edge cases of the ten standard reports.

All names, addresses and rides are synthetic.
"""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from hailstone.plans.clients import activity, spending
from hailstone.plans.drivers import earnings, trips, workload
from hailstone.plans.ratings import clients, drivers
from tests.fleet import ABSENT, MICROS_PER_HOUR, MICROS_PER_MINUTE, Fleet

MILES_PER_DEGREE = 69.093182


def add_shifts(
    fleet: Fleet, num_days: int, resume: str = "12:40", end: str = "19:00"
) -> None:
    """Add two trips on each of ``num_days`` consecutive days: 06:00-12:30 and ``resume``-``end``."""
    for day in range(1, num_days + 1):
        for pickup, dropoff in (("06:00", "12:30"), (resume, end)):
            fleet.ride(
                pickup=f"2014-05-0{day} {pickup}", dropoff=f"2014-05-0{day} {dropoff}"
            )


def test_active_months_counts_completed_rides_and_groups_unmatched_rides(fleet, run):
    fleet.client(1, "one@example.com")
    fleet.client(2)
    for day in ("2014-01-05", "2014-01-20", "2015-01-05"):
        fleet.ride(day)
    fleet.ride("2014-02-01", dropoff=ABSENT)
    fleet.ride(client=ABSENT)
    fleet.ride(client=99)
    assert run(activity.client_active_months) == [
        (1, "one@example.com", 2),
        (None, None, 0),
    ]
    assert run(activity.client_active_months_all) == [
        (1, "one@example.com", 2),
        (2, None, 0),
    ]


def test_declining_clients_threshold_boundaries(fleet, run):
    histories = [(500.01, 10, 1), (500, 2, 1), (600, 11, 1), (600, 2, 0), (600, 2, 2)]
    for client, (prior_spend, rides_2014, rides_2015) in enumerate(histories, start=1):
        fleet.client(client, surname="Doe")
        fleet.ride("2013-12-31 23:59:59.999999", client=client, amount=prior_spend)
        for day in ["2014-01-01"] * rides_2014 + ["2015-01-01"] * rides_2015:
            fleet.ride(day, client=client, amount=None, dropoff=ABSENT)
    declining = (1, "Doe", "unknown", Decimal("500.01"), 9)
    lapsed = (4, "Doe", "unknown", Decimal(600), 2)
    assert run(spending.declining_clients) == [declining]
    assert sorted(run(spending.declining_clients_with_lapsed)) == [declining, lapsed]
    relaxed_result = run(spending.declining_clients, min_billed=499, max_rides=11)
    assert {row[0] for row in relaxed_result} == {1, 2, 3}


@pytest.mark.parametrize(
    ("days", "resume", "end", "rows"),
    [
        (3, "12:40", "19:00", 3),
        (4, "12:40", "19:00", 8),
        (3, "12:40", "18:10", 0),
        (3, "12:45", "19:00", 3),
        (3, "12:46", "19:00", 0),
    ],
    ids=[
        "three days",
        "four days",
        "exactly twelve hours",
        "break at limit",
        "break over limit",
    ],
)
def test_overworked_drivers_repeats_rows_per_short_break(
    fleet, run, days, resume, end, rows
):
    add_shifts(fleet, days, resume, end)
    assert len(run(workload.overworked_drivers)) == rows


def test_overworked_drivers_combines_one_break_from_each_day(fleet, run):
    add_shifts(fleet, 3)
    fleet.ride(pickup="2014-05-02 20:00", dropoff="2014-05-02 20:30")
    fleet.ride(pickup="2014-05-03 23:00", dropoff="2014-05-04 11:50")
    first = (1, "2014-05-01", 39 * MICROS_PER_HOUR)
    second = (1, "2014-05-02", 39 * MICROS_PER_HOUR)
    expected = {
        (*first, minutes * MICROS_PER_MINUTE): 3 for minutes in (30, 80, 260, 310)
    }
    assert Counter(run(workload.overworked_drivers)) == expected | {(*second, None): 12}
    summary = [(*first, 330 * MICROS_PER_MINUTE), (*second, 320 * MICROS_PER_MINUTE)]
    assert sorted(run(workload.overworked_drivers_summary)) == summary


def test_overworked_drivers_with_custom_thresholds(fleet, run):
    add_shifts(fleet, 2, resume="13:00", end="15:00")
    thresholds = {"days": 2, "hours": 8, "break_minutes": 30}
    row = (1, "2014-05-01", 17 * MICROS_PER_HOUR, MICROS_PER_HOUR)
    assert run(workload.overworked_drivers, **thresholds) == [row, row]
    assert run(workload.overworked_drivers_summary, **thresholds) == [row]


def test_driver_breaks_handles_overlaps_zero_length_trips_and_midnight(fleet, run):
    for pickup, dropoff in [
        ("01 10:00", "01 11:00"),
        ("01 10:30", "01 10:45"),
        ("01 12:00", "01 12:00"),
        ("01 12:20", "01 23:55"),
        ("02 00:05", "02 00:30"),
    ]:
        fleet.ride(pickup=f"2014-05-{pickup}", dropoff=f"2014-05-{dropoff}")
    gaps = {1: 60, 2: 75, 3: 20}
    expected = [
        (trip, 1, date(2014, 5, 1), gap * MICROS_PER_MINUTE)
        for trip, gap in gaps.items()
    ]
    assert sorted(run(trips.driver_breaks)) == expected


def test_driver_improvement_excludes_ride_exactly_at_cutoff(fleet, run):
    fleet.driver(1, trained=True)
    fleet.driver(2, trained=False)
    for time, rating in [
        ("01 09:00", 2),
        ("04 23:59", 4),
        ("05 00:00", 1),
        ("05 00:01", 5),
    ]:
        fleet.ride(f"2014-01-{time}", gave=rating)
    fleet.ride("2014-01-01 00:00", driver=2, gave=3)
    fleet.ride("2014-01-01 10:00", driver=2, gave=3)
    assert run(drivers.driver_improvement) == [(True, 1, 3.0, 5.0)]
    relaxed_result = run(drivers.driver_improvement, early_days=5, min_days=1)
    assert relaxed_result == [(False, 1, 3.0, None), (True, 1, 3.0, None)]


def test_monthly_spend_compares_to_mean_fare_and_sorts_months_as_strings(fleet, run):
    for client in (1, 2, 3):
        fleet.client(client)
    for client, amount in [(1, 10), (1, 10), (2, 40)]:
        fleet.ride("2014-02-01", client=client, amount=amount)
    fleet.ride("2014-10-01", dropoff=ABSENT, amount=5)
    assert run(spending.monthly_spend_comparison) == [
        *[(client, "2014 10", 0, "below") for client in (1, 2, 3)],
        (3, "2014 2", 0, "below"),
        (1, "2014 2", 20, "at or above"),
        (2, "2014 2", 40, "at or above"),
    ]


def test_frequent_riders_returns_top_and_bottom_k(fleet, run):
    for client in range(8):
        fleet.client(client)
        for _ in range(client):
            fleet.ride(client=client)
    assert run(activity.frequent_riders) == [(n, "2014", n) for n in (7, 6, 5, 2, 1, 0)]
    assert run(activity.frequent_riders_per_year, k=1) == [
        (7, "2014", 7),
        (0, "2014", 0),
    ]


def test_ride_spanning_new_year_lists_dropoff_year_but_counts_in_request_year(
    fleet, run
):
    fleet.client(1)
    fleet.ride("2014-12-31 23:50", dropoff="2015-01-01 00:10")
    assert run(activity.frequent_riders) == [(1, "2015", 0)]


def test_histogram_requires_top_rating_and_sorts_null_buckets_first(fleet, run):
    for driver, ratings in {1: [5, 5, 4], 2: [5, 5, 6, None], 3: [4]}.items():
        fleet.driver(driver)
        for rating in ratings:
            fleet.ride(driver=driver, gave=rating)
    assert [row[:3] for row in run(drivers.ratings_histogram)] == [
        (2, 2, None),
        (1, 2, 1),
    ]
    assert [row[0] for row in run(drivers.ratings_histogram_all_drivers)] == [3, 2, 1]


def test_reciprocity_averages_can_cover_different_rides(fleet, run):
    fleet.ride(gave=5, got=4)
    fleet.ride(got=2)
    fleet.ride(gave=0)
    fleet.ride(client=2, got=3)
    assert run(clients.rating_reciprocity) == [(1, 2.0, 2), (2, None, 1)]
    assert run(clients.rating_reciprocity_paired) == [(1, 1.0, 1)]


def test_consistent_raters_excludes_client_with_undispatched_request(fleet, run):
    fleet.client(3)
    for client in (1, 2):
        fleet.ride(client=client, gave=None)
        fleet.ride(client=client)
    fleet.ride(client=2, driver=ABSENT, dropoff=ABSENT)
    assert run(clients.consistent_raters) == [(1, None)]
    assert sorted(run(clients.consistent_raters_completed)) == [(1, None), (2, None)]


def test_year_over_year_returns_twelve_months_per_driver(fleet, run):
    fleet.place("A", 0, 0)
    fleet.place("B", 0, 1)
    fleet.driver(1)
    fleet.driver(2)
    fleet.ride("2014-03-01", amount=10)
    fleet.ride("2015-03-01", amount=15)
    fleet.ride("2015-03-02")
    fleet.ride("2015-03-03", destination="b", amount=99)
    rows = run(earnings.driver_year_over_year)
    assert [row[:2] for row in rows] == [
        (d, f"{m:02}") for d in (1, 2) for m in range(1, 13)
    ]
    one_trip_miles = pytest.approx(MILES_PER_DEGREE)
    two_trip_miles = pytest.approx(2 * MILES_PER_DEGREE)
    assert [row for row in rows if any(row[2:])] == [
        (1, "03", one_trip_miles, 10, two_trip_miles, 15, 5, one_trip_miles)
    ]
    assert run(earnings.driver_year_over_year, base=2013, other=2014)[2][2:] == (
        (0, 0, one_trip_miles, 10, 10, one_trip_miles)
    )
