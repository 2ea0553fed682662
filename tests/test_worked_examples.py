"""Tests comparing reports on small synthetic datasets with hand-calculated results."""

import json
from datetime import date
from math import inf, nan

import pytest

from tests.support import assert_same_rows, at, collect_sorted, make_trip, write_tables
from tripyard.plans.api.authors import author_language_catalog
from tripyard.plans.quality import filings, identity, values
from tripyard.plans.reports import demand, routes, zones
from tripyard.plans.warehouse import corrections, maintenance, staging

LOOKUPS = {
    "taxi_zones": [(1, "North", "Quay"), (23, "South", "Mill")],
    "payment_lookup": [(1, "card"), (2, "cash")],
}
# The default trip goes from zone 1 to 23 between these times on a Wednesday (fare 12, tip 3).
START = at("2025-01-15 08:00")
END = at("2025-01-15 08:10")
JANUARY = "yellow_tripdata_2025-01.parquet"
MARCH = "yellow_tripdata_2025-03.parquet"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, yellow=(), **extra_tables: job(
        spark,
        write_tables(tmp_path, {"yellow_trips": yellow, **LOOKUPS, **extra_tables}),
    )


def test_hourly_payment_mix(run):
    card_trips = [
        make_trip(),
        make_trip(fare_amount=8.0, tip_amount=1.0),
        make_trip(tip_amount=-1.0),
        make_trip(fare_amount=inf),
    ]
    non_card_trips = [
        make_trip(payment_type=code, pickup="2025-01-19 23:59") for code in (2, 9, None)
    ]
    assert collect_sorted(
        run(
            demand.hourly_payment_mix,
            [*card_trips, *non_card_trips, make_trip(pickup=None)],
        )
    ) == [
        ("yellow", 3, 8, 4, 0, 0, 0.2),
        ("yellow", 7, 23, 0, 1, 2, None),
    ]


def test_zone_daily_trend(run):
    days = ["2024-12-31", "2025-01-01", "2025-01-01", "2025-01-02", "2025-01-08"]
    rows = collect_sorted(
        run(demand.zone_daily_trend, [make_trip(pickup=day) for day in days])
    )
    assert len(rows) == 2 * 334
    assert [rows[day][2:] for day in (0, 1, 6, 7, 8)] == [
        (2, 2.0, None),
        (1, 1.5, None),
        (0, 3 / 7, None),
        (1, 2 / 7, -1),
        (0, 1 / 7, -1),
    ]


def test_peak_trips_in_progress(run):
    intervals = [
        (START, 10),
        (END, 10),
        ("2025-01-15 08:15", 1000),
        (START, 0),
        (START, None),
    ]
    rows = collect_sorted(
        run(
            demand.peak_trips_in_progress,
            [make_trip("yellow", *interval) for interval in intervals],
        )
    )
    assert len(rows) == 365
    assert [row[1:] for row in rows[14:17]] == [
        (2, at("2025-01-15 08:15")),
        (1, at("2025-01-16")),
        (0, at("2025-01-17")),
    ]


def test_refund_matching(run):
    trips = [
        make_trip(total_amount=total)
        for total in (15.0, -15.0, -15.001, 7.0, 7.0, -7.0, 9.0, -inf)
    ]
    assert [row[6:] for row in collect_sorted(run(filings.refund_matching, trips))] == [
        (7.0, 1, 2, 0),
        (15.0, 2, 1, 1),
    ]


def test_late_filed_trips(run):
    pickups = [START, START, "2024-11-30", "2025-02-01", None]
    result = run(
        filings.late_filed_trips,
        [make_trip(pickup=time, month="2025-01") for time in pickups],
    )
    assert [row[2:] for row in collect_sorted(result)] == [
        (None, 1, 0.2),
        (-1, 1, 0.2),
        (0, 2, 0.4),
        (2, 1, 0.2),
    ]


def test_total_amount_check(run):
    trips = [make_trip(total_amount=total) for total in (15.004, 16.0, 12.5, nan)]
    result = run(
        values.total_amount_check, [*trips, make_trip(vendor_id=None, extra=nan)]
    )
    assert collect_sorted(result) == [
        (JANUARY, None, 1, 0, 0.0, 0.0, True),
        (JANUARY, 2, 3, 2, -1.5, 2.5, False),
    ]


def test_route_fare_outliers(run):
    eligible_route_trips = [
        make_trip(fare_amount=fare)
        for fare in (9.0, 10.0, 11.0, 11.0, 11.0, 12.0, 18.0, 18.01, -1.0)
    ]
    low_volume_route_trips = [
        make_trip(fare_amount=fare, do_location_id=1) for fare in [10.0] * 6 + [999.0]
    ]
    assert collect_sorted(
        run(routes.route_fare_outliers, eligible_route_trips + low_volume_route_trips)
    ) == [(1, 23, START, 2, 18.01, 18.0)]


def test_top_routes_by_month(run):
    trips = [
        make_trip(do_location_id=zone_id) for zone_id in (23, 23, None, *range(30, 44))
    ]
    rows = collect_sorted(run(routes.top_routes_by_month, trips))
    assert rows[0] == ("yellow", date(2025, 1, 1), 1, 1, 23, "Quay", "Mill", 2, 1 / 8)
    assert [row[2:] for row in rows[1:]] == [
        (rank, 1, 28 + rank, "Quay", None, 1, 1 / 16) for rank in range(2, 11)
    ]


def test_monthly_zone_revenue(run):
    later_trips = [
        make_trip(pickup="2025-02-01", total_amount=-5.0, tip_amount=nan),
        make_trip(pickup="2025-04-01"),
    ]
    assert [
        row[1:]
        for row in collect_sorted(
            run(zones.monthly_zone_revenue, [make_trip(), make_trip(), *later_trips])
        )
    ] == [
        (date(2025, 1, 1), 1, "North", "Quay", 2, 24.0, 6.0, 30.0, None),
        (date(2025, 2, 1), 1, "North", "Quay", 1, 12.0, None, -5.0, -35.0),
        (date(2025, 4, 1), 1, "North", "Quay", 1, 12.0, 3.0, 15.0, None),
    ]


def test_borough_flow_subtotals(run):
    assert collect_sorted(
        run(
            zones.borough_flow_subtotals,
            [make_trip(), make_trip(do_location_id=99, total_amount=nan)],
        )
    ) == [
        (0, None, None, None, 2, 15.0),
        (1, "yellow", None, None, 2, 15.0),
        (2, "yellow", "North", None, 2, 15.0),
        (3, "yellow", "North", None, 1, None),
        (3, "yellow", "North", "South", 1, 15.0),
    ]


def test_late_trip_report_repair(run):
    on_time_trips = [make_trip(pickup=f"2025-01-0{day}") for day in (1, 2, 3)]
    late_trips = [
        make_trip("yellow", time, month="2025-02")
        for time in ("2025-01-02", "2025-01-03 09:00", "2025-01-04")
    ]
    assert [
        row[1:]
        for row in collect_sorted(
            run(corrections.late_trip_report_repair, on_time_trips + late_trips)
        )
    ] == [
        (1, 1, "kept"),
        (1, 1, "rebuilt"),
        (1, 2, "rebuilt"),
        (0, 1, "added"),
    ]


def test_trip_quarantine_split(run):
    violations = [
        {"pu_location_id": 99},
        {"minutes": -1},
        {"fare_amount": -1.0},
        {"vendor_id": None},
    ]
    trips = [make_trip(fare_amount=nan), make_trip(minutes=0)]
    overrides = {}
    for violation in violations:
        trips.append(make_trip(**(overrides := overrides | violation)))
    assert dict(
        collect_sorted(run(values.trip_quarantine_split, trips), "verdict", "row_count")
    ) == {
        "clean": 2,
        "unknown_zone": 1,
        "ends_before_start": 1,
        "negative_value": 1,
        "missing_key": 1,
    }


def test_trip_key_uniqueness(run):
    trips = [
        make_trip(),
        make_trip(trip_distance=3.0),
        make_trip(trip_distance=nan, fare_amount=1.0),
        make_trip(minutes=None),
    ]
    assert collect_sorted(run(identity.trip_key_uniqueness, trips)) == [
        *(("green", key, 0, 0, 0, 0, True) for key in ("declared", "route", "staging")),
        ("yellow", "declared", 3, 1, 2, 3, False),
        ("yellow", "route", 3, 2, 1, 2, False),
        ("yellow", "staging", 2, 2, 0, 1, True),
    ]


def test_duplicate_trip_clusters(run):
    linked_trips = [
        make_trip(),
        make_trip(month="2025-02", fare_amount=20.0),
        make_trip(month="2025-03", fare_amount=20.0, trip_distance=9.0),
    ]
    unlinked_trips = [make_trip(vendor_id=None, fare_amount=nan)] * 2
    result = run(identity.duplicate_trip_clusters, linked_trips + unlinked_trips)
    assert collect_sorted(result) == [(START, END, 3, JANUARY, MARCH, 12.0, 20.0)]


def test_author_language_catalog(run):
    books = [
        {"key": "a", "author_key": ["old"], "language": ["de"]},
        {
            "key": "a",
            "author_key": ["x", "x", 7],
            "language": [" EN", "en"],
            "first_publish_year": 1990,
        },
        {
            "key": "b",
            "author_key": ["x", "y"],
            "language": ["en"],
            "first_publish_year": "1900",
        },
        {"key": "c", "author_key": ["x"]},
    ]
    result = run(
        author_language_catalog, book_pages=[(1, "x", 0, json.dumps({"docs": books}))]
    )
    assert collect_sorted(result) == [("x", "en", 2, 1990), ("y", "en", 1, None)]


def test_live_trips_view_preserves_very_large_fares(run):
    result = run(
        maintenance.live_trips_view,
        [make_trip(fare_amount=fare) for fare in (1e25, 5.0, inf, nan)],
    )
    assert_same_rows(result.collect(), [(START.date(), "yellow", 4, 1e25)])


def test_staging_truncates_fractional_counts_and_preserves_large_integers(run):
    green = [make_trip("green", minutes=5, passenger_count=1.5)]
    result = run(
        staging.staging_trips_refresh,
        [make_trip(passenger_count=2**53 + 1)],
        green_trips=green,
    )
    assert collect_sorted(result, "passenger_count") == [(1,), (2**53 + 1,)]
