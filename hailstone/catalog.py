"""Registry of the queries and jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hailstone.jobs import erasure, exports, incremental, ingest, reports
from hailstone.jobs.activity import refresh_activity
from hailstone.models import (
    anomalies,
    demand,
    lapse,
    quotes,
    ratings,
    recommendations,
    segments,
)
from hailstone.plans.clients import activity, contacts, retention, spending
from hailstone.plans.drivers import earnings, shifts, trips, workload
from hailstone.plans.places import flow, matching, routes, traffic
from hailstone.plans.ratings import clients, drivers, rings
from hailstone.plans.service import (
    audits,
    published,
    quality,
    records,
    sketches,
    volume,
)
from hailstone.sources import tables
from hailstone.streaming import lifecycle, totals

Query = Callable[..., DataFrame]

QUERIES_BY_SUBJECT: dict[str, list[Query]] = {
    "clients": [
        activity.client_active_months,
        activity.client_active_months_all,
        activity.client_year_rides,
        activity.frequent_riders,
        activity.frequent_riders_per_year,
        activity.year_round_clients,
        activity.dormant_clients,
        retention.cohort_retention,
        retention.client_growth_accounting,
        retention.client_return_curve,
        contacts.shared_email_accounts,
        spending.client_period_totals,
        spending.declining_clients,
        spending.declining_clients_with_lapsed,
        spending.monthly_average_fare,
        spending.client_monthly_spend,
        spending.monthly_spend_comparison,
        spending.client_lifetime_summary,
        spending.client_spend_deciles,
    ],
    "drivers": [
        trips.driver_trips,
        trips.driver_breaks,
        trips.short_breaks,
        trips.overlapping_trips,
        trips.unbroken_driving_stretches,
        trips.peak_concurrent_rides,
        workload.daily_driving,
        workload.day_over_day_driving,
        workload.long_day_windows,
        workload.long_day_streaks,
        workload.overworked_drivers,
        workload.overworked_drivers_summary,
        shifts.short_rests,
        shifts.long_rolling_days,
        shifts.driver_utilization,
        earnings.driver_month_totals,
        earnings.driver_year_over_year,
        earnings.top_earning_drivers,
        earnings.driver_scorecard,
        earnings.empty_miles_between_trips,
    ],
    "ratings": [
        drivers.ratings_histogram,
        drivers.ratings_histogram_all_drivers,
        drivers.driver_cutoffs,
        drivers.early_late_ratings,
        drivers.driver_improvement,
        drivers.training_effect,
        drivers.driver_learning_curve,
        drivers.ratings_by_wait,
        clients.rating_reciprocity,
        clients.rating_reciprocity_paired,
        clients.consistent_raters,
        clients.consistent_raters_completed,
        clients.unrated_client_driver_pairs,
        rings.mutual_rating_rings,
    ],
    "places": [
        routes.ride_endpoints,
        routes.route_mileage,
        routes.route_year_deltas,
        routes.billings_bridge,
        routes.approx_heavy_routes,
        traffic.place_month_grid,
        traffic.place_traffic,
        traffic.one_way_origins,
        traffic.unmatched_place_names,
        traffic.place_hourly_balance,
        traffic.pickup_wait_percentiles,
        flow.place_flow_rank,
        matching.nearest_idle_driver,
        matching.poolable_rides,
    ],
    "service": [
        volume.service_totals,
        volume.named_view_session,
        published.publish_ride_views,
        volume.requests_by_calendar,
        volume.ride_funnel_monthly,
        volume.fares_above_average,
        records.track_record_at_request,
        sketches.approx_monthly_active_users,
        sketches.approx_trailing_year_clients,
        sketches.approx_fare_percentiles,
        tables.table_inventory,
        quality.input_profile,
        quality.billing_reconciliation,
        quality.ride_integrity_check,
        audits.double_bookings,
        audits.implausible_speeds,
    ],
    "jobs": [
        exports.load_text_exports,
        ingest.ingest_ride_tables,
        ingest.bucket_ride_tables,
        ingest.ride_facts_table,
        reports.run_all_reports,
        incremental.merge_driver_month_totals,
        refresh_activity,
        erasure.erase_closed_rides,
    ],
    "streams": [
        lifecycle.stream_driver_trips,
        lifecycle.stream_ride_status,
        lifecycle.stream_unserved_requests,
        totals.stream_hourly_requests,
        totals.stream_client_monthly_spend,
        totals.stream_driver_month_totals,
        totals.stream_ratings_histogram,
        totals.stream_overwork_alerts,
    ],
    "models": [
        quotes.fare_estimate,
        quotes.trip_time_estimate,
        anomalies.fare_anomalies,
        ratings.adjusted_driver_ratings,
        ratings.rating_prediction,
        recommendations.driver_recommendations,
        lapse.client_lapse_risk,
        segments.client_segments,
        demand.place_demand_forecast,
    ],
}

QUERIES: dict[str, Query] = {
    query.__name__: query
    for queries in QUERIES_BY_SUBJECT.values()
    for query in queries
}
