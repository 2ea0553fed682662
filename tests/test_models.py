"""Tests for model accuracy on held-out trips and for the absence of data leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import at, collect_sorted, make_trip, write_tables
from tripyard.duckdb_sql import DURATION_MINUTES_SQL, TRIPS_CTE
from tripyard.plans.models.anomalies import trip_anomaly_scores
from tripyard.plans.models.duration import trip_duration_model
from tripyard.plans.models.forecast import zone_demand_forecast
from tripyard.plans.models.rhythms import (
    cluster_profiles,
    run_kmeans,
    zone_demand_clusters,
)
from tripyard.plans.models.tariff import fare_regression
from tripyard.plans.models.tipping import generous_tip_classifier
from tripyard.session import create_local_dataframe


@pytest.fixture(scope="module")
def trips(duck):
    return duck.execute(
        f"WITH {TRIPS_CTE} SELECT *, {DURATION_MINUTES_SQL} AS minutes FROM trips"
    ).df()


def test_fare_regression_matches_least_squares_fit(spark, data_dir, trips):
    valid_trips = trips.query(
        "0 < fare_amount <= 500 & 0 < trip_distance <= 100 & 1 <= minutes <= 180"
    )
    results = fare_regression(spark, data_dir).collect()
    assert len(results) == 2
    for fleet, *actual in results:
        fleet_trips = valid_trips[valid_trips.taxi_type == fleet]
        features = np.column_stack(
            [np.ones(len(fleet_trips)), fleet_trips.trip_distance, fleet_trips.minutes]
        )
        fares = fleet_trips.fare_amount.to_numpy()
        is_train = (fleet_trips.pickup_datetime < "2025-10-01").to_numpy()
        coefficients = np.linalg.lstsq(features[is_train], fares[is_train])[0]
        rmse = np.sqrt(
            np.mean((features[~is_train] @ coefficients - fares[~is_train]) ** 2)
        )
        assert actual == pytest.approx(
            [is_train.sum(), (~is_train).sum(), *coefficients, rmse], rel=1e-9
        )


def test_fare_coefficients_are_null_when_distance_and_duration_are_collinear(
    spark, tmp_path
):
    train_rows = [
        make_trip(minutes=3 * n, trip_distance=0.7 * n, fare_amount=4.0 + n)
        for n in range(1, 9)
    ]
    holdout_rows = [make_trip("green", "2025-10-01")]
    input_dir = write_tables(
        tmp_path, {"yellow_trips": train_rows, "green_trips": holdout_rows}
    )
    assert collect_sorted(fare_regression(spark, input_dir)) == [
        ("yellow", 8, 0, None, None, None, None)
    ]


def test_duration_model_beats_median_baseline(spark, data_dir, trips):
    valid_trips = trips.query("taxi_type == 'yellow' and 1 <= minutes <= 180")
    valid_trips = valid_trips.dropna(subset=["pu_location_id", "do_location_id"])
    train = valid_trips[valid_trips.pickup_datetime < "2025-10-01"]
    scored = trip_duration_model(spark, data_dir).toPandas()
    assert len(scored) == len(valid_trips) - len(train)
    assert (scored.predicted_minutes > 0).all()
    mae = (scored.predicted_minutes - scored.actual_minutes).abs().mean()
    assert mae < 0.75 * (train.minutes.median() - scored.actual_minutes).abs().mean()


def test_generous_tippers_get_higher_probabilities(spark, data_dir, trips):
    scored = generous_tip_classifier(spark, data_dir).toPandas()
    holdout = trips.query("taxi_type == 'yellow' & payment_type == 1")
    holdout = holdout.query("0 < fare_amount < inf & 0 <= tip_amount < inf")
    holdout = holdout[holdout.pickup_datetime >= "2025-10-01"]
    holdout = holdout.assign(
        generous=5 * (holdout.tip_amount * 100).round()
        >= (holdout.fare_amount * 100).round()
    )
    columns = ["pickup_datetime", "fare_amount", "generous"]
    assert sorted(scored[columns].values.tolist()) == sorted(
        holdout[columns].values.tolist()
    )
    assert scored.probability.between(0, 1).all()
    num_positive = scored.generous.sum()
    num_negative = (~scored.generous).sum()
    rank_sum = scored.probability.rank()[scored.generous].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) > 0.6


@pytest.mark.parametrize("model", [trip_duration_model, generous_tip_classifier])
@pytest.mark.parametrize("training_trips", [0, 1, 6])
def test_predictions_handle_unseen_locations_without_target_leakage(
    spark, tmp_path, model, training_trips
):
    train_rows = [
        make_trip(minutes=5 + n, tip_amount=float(n), pu_location_id=n)
        for n in range(training_trips)
    ]
    holdout_rows = [
        make_trip(
            pickup="2025-10-02",
            minutes=9 * n,
            tip_amount=n,
            total_amount=n,
            pu_location_id=999,
        )
        for n in (1.0, 8.0)
    ]
    rows_by_table = {
        "yellow_trips": train_rows + holdout_rows,
        "payment_lookup": [(1, "card")],
    }
    input_dir = write_tables(tmp_path, rows_by_table)
    first, second = (row[-1] for row in model(spark, input_dir).collect())
    assert first == second
    assert np.isfinite(first) if training_trips else first is None


def test_forecast_beats_zone_mean_baseline(spark, given_tables):
    input_dir = given_tables / "sf0.1"
    forecast = zone_demand_forecast(spark, str(input_dir)).toPandas()
    pickup_counts = []
    for fleet, time_col in (
        ("yellow", "tpep_pickup_datetime"),
        ("green", "lpep_pickup_datetime"),
    ):
        in_history = (pc.field(time_col) >= at("2025-01-01")) & (
            pc.field(time_col) < at("2025-11-03")
        )
        history = pq.read_table(
            Path(input_dir, f"{fleet}_trips.parquet"), filters=in_history
        )
        pickup_counts.append(history["pu_location_id"].to_pandas().value_counts())
    hourly_means = pickup_counts[0].add(pickup_counts[1], fill_value=0) / (306 * 24)
    baseline = forecast.location_id.map(hourly_means).fillna(0)
    assert len(forecast) == 265 * 168 and (forecast.forecast_trips >= 0).all()
    mse = ((forecast.forecast_trips - forecast.actual_trips) ** 2).mean()
    assert mse < 0.9 * ((baseline - forecast.actual_trips) ** 2).mean()


def test_forecast_follows_weekly_seasonality_and_ignores_holdout_week(spark, tmp_path):
    monday_trips = [make_trip(pickup=f"2025-10-{day} 08:30") for day in (20, 27)]
    rows_by_table = {
        "yellow_trips": [*monday_trips, make_trip(pickup="2025-11-04 09:00")],
        "taxi_zones": [(1,), (2,)],
    }
    forecast = zone_demand_forecast(
        spark, write_tables(tmp_path, rows_by_table), start="2025-10-20"
    )
    assert collect_sorted(forecast.where("actual_trips + forecast_trips > 0")) == [
        (1, at("2025-11-03 08:00"), 0, 1.0),
        (1, at("2025-11-04 09:00"), 1, 0.0),
    ]


def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir, duck, trips):
    zones = [
        row[0] for row in duck.execute("SELECT location_id FROM taxi_zones").fetchall()
    ]
    pickups = trips[trips.pu_location_id.isin(zones)].dropna(subset="pickup_datetime")
    counts = pd.crosstab(pickups.pu_location_id, pickups.pickup_datetime.dt.hour)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        zone_demand_clusters(spark, data_dir)
        .toPandas()
        .set_index("location_id")
        .sort_index()
    )

    centroids = profiles.groupby(result.cluster_id.to_numpy()).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result.total_trips.to_dict() == counts.sum(axis=1).to_dict()
    clusters = result.groupby("cluster_id").groups.values()
    assert list(centroids.index) == [min(members) for members in clusters]
    assert len(centroids) == 4
    assert list(centroids.index[distances.argmin(axis=1)]) == list(result.cluster_id)
    assert result.centre_distance.to_numpy() == pytest.approx(distances.min(axis=1))


def test_identical_profiles_share_a_cluster_even_with_fewer_than_k_clusters(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0])]
    profiles = create_local_dataframe(
        spark, rows, "location_id bigint, profile array<double>"
    )
    assert collect_sorted(cluster_profiles(profiles, 4)) == [
        (1, 1, 0.0),
        (2, 2, 0.0),
        (3, 1, 0.0),
    ]


def test_no_cluster_is_empty_when_nearly_all_profiles_are_equal(spark):
    shares = [0.5] * 60 + [0.0, 0.01, 0.9, 1.0]
    rows = [(zone, [share, 1 - share]) for zone, share in enumerate(shares)]
    profiles = create_local_dataframe(
        spark, rows, "location_id bigint, profile array<double>"
    )
    first, second = (
        collect_sorted(cluster_profiles(profiles.repartition(n), 4)) for n in (1, 5)
    )
    assert first == second and len({cluster for _, cluster, _ in first}) == 4


def test_injected_anomalies_are_flagged_and_anomaly_rate_stays_low(
    spark, given_tables, tmp_path
):
    # Synthetic meter faults, identified by vendor IDs that no other trip uses.
    faults = {
        101: {},
        102: {"fare_amount": 900.0},
        103: {"trip_distance": 4000.0},
        104: {"minutes": -30},
        105: {"minutes": 3000},
    }
    injected_trips = [
        make_trip(vendor_id=vendor, **fault) for vendor, fault in faults.items()
    ]
    input_dir = write_tables(
        tmp_path, {"yellow_trips": injected_trips}, given_tables / "sf0.01"
    )
    scored = trip_anomaly_scores(spark, input_dir).toPandas()

    files = given_tables.glob("sf0.01/*_trips.parquet")
    base_row_count = sum(pq.read_metadata(file).num_rows for file in files)
    assert len(scored) == base_row_count + len(injected_trips)
    flagged = scored[scored.vendor_id > 100].set_index("vendor_id").is_anomaly.to_dict()
    assert flagged == {vendor: bool(fault) for vendor, fault in faults.items()}
    assert scored.is_anomaly.mean() < 0.05


def test_empty_cluster_is_reseeded_at_farthest_profile(spark):
    profiles = create_local_dataframe(
        spark, [([x],) for x in (0.0, 1.0, 5.0, 30.0)], "profile array<double>"
    )
    assignments = run_kmeans(profiles, [[9.0], [500.0], [9.0]], 3)
    assert [centroid for _, centroid in collect_sorted(assignments)] == [
        [0.5],
        [0.5],
        [5.0],
        [30.0],
    ]
