"""Tests for the follow-up analyses to the standard reports, with hand-computed expected values.

All places and rides are synthetic.
"""

from datetime import date

from pytest import approx

from hailstone.plans.clients import contacts, retention, spending
from hailstone.plans.drivers import shifts, workload
from hailstone.plans.places import routes, traffic
from hailstone.plans.ratings import drivers
from hailstone.plans.service import audits
from tests.fleet import ABSENT, MICROS_PER_HOUR, MICROS_PER_MINUTE, to_datetime


def test_rolling_window_flags_overnight_shift_missed_by_calendar_days(fleet, run):
    fleet.ride(pickup="2014-05-01 16:00", dropoff="2014-05-01 23:00")
    fleet.ride(pickup="2014-05-02 00:00", dropoff="2014-05-02 07:00")
    fleet.ride(pickup="2014-05-03 00:00", dropoff="2014-05-03 07:00")
    assert run(workload.long_day_streaks) == []
    assert run(shifts.long_rolling_days) == [
        (1, date(2014, 5, 2), 14 * MICROS_PER_HOUR)
    ]


def test_utilization_counts_overlaps_once_and_excludes_rest_periods(fleet, run):
    for start, end in [(6, 9), (7, 8), (10, 11), (20, 22)]:
        fleet.ride(
            pickup=f"2014-05-01 {start:02}:00", dropoff=f"2014-05-01 {end:02}:00"
        )
    assert run(shifts.driver_utilization) == [
        (1, date(2014, 5, 1), 4, 2, 6 * MICROS_PER_HOUR, MICROS_PER_HOUR, 6 / 7)
    ]


def test_return_curve_accounts_for_censored_clients(fleet, run):
    for client_id, days in {1: [1, 3], 2: [4, 9], 3: [6]}.items():
        for day in days:
            fleet.ride(f"2014-05-0{day}", client=client_id)
    assert sorted(run(retention.client_return_curve)) == [
        (2, 4, 1, 0.25),
        (5, 2, 1, 0.625),
    ]


def test_clients_with_equal_spend_share_a_decile(fleet, run):
    for client_id, amount in enumerate([10, 10, 20, 60, 0, -5, None]):
        fleet.ride(client=client_id, amount=amount)
    assert sorted(run(spending.client_spend_deciles)) == [
        (2014, 1, 2, 10, 20, 0.2),
        (2014, 6, 1, 20, 20, 0.2),
        (2014, 8, 1, 60, 60, 0.6),
    ]


def test_training_effect_compares_rating_gains_of_trained_and_untrained_drivers(
    fleet, run
):
    for driver_id, (trained, late_rating) in enumerate(
        [(True, 5), (True, 3), (False, 2), (False, 2)]
    ):
        fleet.driver(driver_id, trained)
        fleet.ride("2014-05-01", driver=driver_id, gave=1)
        fleet.ride("2014-06-01", driver=driver_id, gave=late_rating)
    assert run(drivers.training_effect) == [approx((2, 2, 3, 1, 2, 1))]


def test_billings_bridge_components_sum_to_total_change(fleet, run):
    fares_by_destination = {
        "kept": ([10], [12, 12, 12]),
        "new": ([], [7]),
        "lost": ([4], []),
    }
    for destination, yearly_fares in fares_by_destination.items():
        for day, amounts in zip(
            ["2014-05-01", "2015-05-01"], yearly_fares, strict=True
        ):
            for amount in amounts:
                fleet.ride(day, destination=destination, amount=amount)
    assert run(routes.billings_bridge) == [("A", 29, 7, -4, 20, 6)]


def test_place_name_is_suggested_only_for_unambiguous_match(fleet, run):
    for name in ("Old Mill", "Quay", "QUAY"):
        fleet.place(name, 0, 0)
    fleet.ride(source=" old  mill", destination=" old  mill")
    fleet.ride(source="quay", destination="Quay")
    fleet.ride(source="nowhere", destination=None)
    assert sorted(run(traffic.unmatched_place_names)) == [
        (" old  mill", 1, 1, "Old Mill"),
        ("nowhere", 1, 0, None),
        ("quay", 1, 2, None),
    ]


def test_trips_are_clipped_to_rolling_24_hour_window(fleet, run):
    fleet.ride(pickup="2014-05-01 01:00", dropoff="2014-05-01 12:00")
    fleet.ride(pickup="2014-05-01 02:00", dropoff="2014-05-01 08:00")
    fleet.ride(pickup="2014-05-02 09:00", dropoff="2014-05-02 11:00")
    assert run(shifts.long_rolling_days) == []
    assert sorted(run(shifts.long_rolling_days, hours=0)) == [
        (1, date(2014, 5, 1), 11 * MICROS_PER_HOUR),
        (1, date(2014, 5, 2), 3 * MICROS_PER_HOUR),
    ]


def test_short_rests_reports_long_shift_when_rest_is_too_short_to_end_it(fleet, run):
    for driver_id, resume_time in [(1, "02:30"), (2, "05:00"), (3, "07:00")]:
        fleet.ride(
            driver=driver_id, pickup="2014-05-01 12:00", dropoff="2014-05-01 23:00"
        )
        fleet.ride(
            driver=driver_id,
            pickup=f"2014-05-02 {resume_time}",
            dropoff="2014-05-02 13:00",
        )
    assert sorted(run(shifts.short_rests)) == [
        (
            1,
            to_datetime("2014-05-01 12:00"),
            to_datetime("2014-05-02 13:00"),
            None,
            "long_shift",
        ),
        (
            2,
            to_datetime("2014-05-02 05:00"),
            to_datetime("2014-05-02 13:00"),
            6 * MICROS_PER_HOUR,
            "short_rest",
        ),
    ]


def test_implausible_speeds_flags_nonzero_distance_with_zero_duration(fleet, run):
    fleet.place("A", 0.0, 0.0)
    fleet.place("B", 0.0, 1.0)
    for dropoff_time in ("12:00", "12:30", "13:00", "11:00"):
        fleet.ride("2014-05-01 12:00", dropoff=f"2014-05-01 {dropoff_time}")
    fleet.ride(destination="A")
    expected_miles = approx(69.093, abs=0.001)
    assert sorted(run(audits.implausible_speeds)) == [
        (1, 1, expected_miles, 0, None),
        (2, 1, expected_miles, 30 * MICROS_PER_MINUTE, approx(138.186, abs=0.001)),
    ]


def test_churn_is_null_for_incomplete_month(fleet, run):
    for client_id, months in {1: [1, 2], 2: [1, 3], 3: [2]}.items():
        for month in months:
            fleet.ride(f"2014-0{month}-06", client=client_id)
    assert sorted(run(retention.client_growth_accounting)) == [
        (date(2014, 1, 1), 2, 2, 0, 0, 0),
        (date(2014, 2, 1), 2, 1, 1, 0, 1),
        (date(2014, 3, 1), 1, 0, 0, 1, None),
    ]


def test_phone_and_advance_bookings_are_not_counted_as_long_waits(fleet, run):
    fleet.ride("2014-05-03 11:53", pickup="2014-05-03 12:00", gave=5)
    fleet.ride("2014-05-03 11:55", pickup="2014-05-03 12:00", gave=4)
    fleet.ride("2014-05-03 10:30", pickup="2014-05-03 12:00", gave=1)
    fleet.ride("2014-05-03 00:00", pickup="2014-05-03 12:00", gave=4)
    fleet.ride("2014-05-01 09:00", pickup="2014-05-03 12:00", gave=5)
    assert sorted(run(drivers.ratings_by_wait)) == [
        ("advance", None, 1, 5.0, 1.0),
        ("immediate", 5, 2, 4.5, 0.5),
        ("immediate", 60, 1, 1.0, 0.0),
        ("phone", None, 1, 4.0, 0.0),
    ]


def test_phone_bookings_are_duplicates_only_if_pickup_times_are_close(fleet, run):
    for pickup in ("2014-05-01 08:00", "2014-05-01 18:00", "2014-05-01 18:10", ABSENT):
        fleet.ride("2014-05-01 00:00", pickup=pickup, amount=7)
    fleet.ride("2014-05-02 09:00", amount=8)
    fleet.ride("2014-05-02 09:15")
    assert sorted(run(audits.double_bookings)) == [
        (3, 2, 1, "A", "B", 10 * MICROS_PER_MINUTE, 7, 7),
        (6, 5, 1, "A", "B", 15 * MICROS_PER_MINUTE, None, 8),
    ]


def test_account_with_most_rides_is_primary_for_shared_email(fleet, run):
    for client_id, email in enumerate(
        ["a@example.com", " A@Example.com", "b@example.com", "", ""]
    ):
        fleet.client(client_id, email)
    fleet.ride(client=1)
    assert sorted(run(contacts.shared_email_accounts)) == [
        ("a@example.com", 0, 0, 2, 1),
        ("a@example.com", 1, 1, 2, 1),
    ]


def test_hourly_balance_counts_departures_by_pickup_and_arrivals_by_dropoff(fleet, run):
    fleet.place("A", 0.0, 0.0)
    for _ in range(2):
        fleet.ride("2014-05-01 08:50", dropoff="2014-05-01 09:10")
    fleet.ride(
        "2014-05-02 07:50", dropoff="2014-05-02 08:10", source="B", destination="A"
    )
    assert run(traffic.place_hourly_balance) == [("A", 8, 2, 1, -1)]
