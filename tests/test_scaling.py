"""Scalability tests covering scan pruning, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tripyard.dataset import all_trips, read_input
from tripyard.fleets import GREEN
from tripyard.operators import frames
from tripyard.periods import Interval
from tripyard.plans.api import searches, trip_feeds
from tripyard.plans.quality import filings, identity, values
from tripyard.plans.reports import demand, estimates, routes, trips, zones
from tripyard.plans.warehouse.corrections import filter_to_affected_dates
from tripyard.plans.warehouse.staging import stage_trips
from tripyard.storage import strategies
from tripyard.storage.table import Layout, Table
from tripyard.streaming.messages import decode

EXPECTED_SHUFFLES = {
    trips.longest_trips: 0,
    trips.first_trips: 0,
    trips.trips_with_zones: 0,
    trips.trips_on_date: 1,
    trips.dedup_by_route_and_fare: 1,
    demand.hourly_payment_mix: 1,
    estimates.approx_fare_quantiles: 1,
    filings.refund_matching: 1,
    values.green_column_profile: 1,
    values.total_amount_check: 1,
    values.raw_value_checks: 2,
    routes.top_routes_by_month: 2,
    zones.borough_flow_subtotals: 2,
    zones.least_frequent_zones: 2,
}

NUM_ROWS = 90_000


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "report", EXPECTED_SHUFFLES, ids=lambda report: report.__name__
)
def test_report_runs_in_jvm_with_expected_shuffle_count(spark, data_dir, report):
    operators = get_plan_operators(report(spark, data_dir))
    assert operators.count("Exchange") == EXPECTED_SHUFFLES[report]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", " ".join(operators))


def test_trips_on_date_prunes_columns_and_pushes_down_time_filter(spark, data_dir):
    plan = get_physical_plan(trips.trips_on_date(spark, data_dir))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-11-15" in plan


def test_staging_pushes_down_time_filter_and_deduplicates_before_single_shuffle(
    spark, data_dir
):
    payments = read_input(spark, data_dir, "payment_lookup")
    march = Interval.of("2025-03-01", "2025-04-01")
    staged = stage_trips(all_trips(spark, data_dir), payments, march)
    assert (
        len(
            re.findall(
                r"LessThan\(.pep_pickup_datetime,2025-04-01", get_physical_plan(staged)
            )
        )
        == 2
    )
    operators = [
        op for op in get_plan_operators(staged) if op in ("SortAggregate", "Exchange")
    ]
    assert operators == ["SortAggregate", "Exchange", "SortAggregate"]


def test_affected_dates_filter_is_pushed_down(spark, data_dir):
    history = all_trips(spark, data_dir)
    incoming = history.where(
        "CAST(pickup_datetime AS DATE) IN ('2025-03-04', '2025-03-05', '2025-08-01')"
    )
    pushed_filters = re.search(
        "PushedFilters: .*",
        get_physical_plan(filter_to_affected_dates(history, incoming)),
    )[0]
    assert re.findall(r"2025-(\d\d-\d\d)", pushed_filters) == [
        "03-04",
        "03-06",
        "08-01",
        "08-02",
    ]


def test_all_candidate_keys_are_checked_in_one_scan_per_fleet(spark, data_dir):
    assert (
        get_plan_operators(identity.trip_key_uniqueness(spark, data_dir)).count("Scan")
        == 2
    )


def test_filtering_decoded_messages_does_not_reparse_fields(spark, data_dir):
    decoded = decode(read_input(spark, data_dir, "green_messages"), GREEN)
    plan = get_physical_plan(decoded.where("reason IS NULL AND tip_amount > 0"))
    assert plan.count("StructField(tip_amount") == 1


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    small_df = spark.range(10)
    large_df = spark.range(11)
    assert frames.broadcast_if_small(small_df) is not small_df
    assert frames.broadcast_if_small(large_df) is large_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key.

    Its session lowers the AQE size thresholds so that a small input triggers skew handling.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return session.range(0, NUM_ROWS, 1, 8).select(
        key, F.md5(F.col("id").cast("string")).alias("text")
    )


def test_hot_key_is_split_when_merging_large_batch(skewed, tmp_path, monkeypatch):
    monkeypatch.setattr(strategies, "MAX_BROADCAST_ROWS", 0)
    table = Table(skewed.sparkSession, tmp_path)
    table.replace(skewed.where("key BETWEEN 1 AND 300"))
    new_rows = strategies.find_new_rows(table, skewed, ["key"])
    partition_ids = new_rows.withColumn("task", F.spark_partition_id()).toPandas().task
    assert len(partition_ids) == NUM_ROWS - 200
    assert partition_ids.value_counts().max() < NUM_ROWS / 10


def test_distinct_versions_deduplicates_before_single_shuffle(skewed, data_dir):
    versions = identity.distinct_versions(all_trips(skewed.sparkSession, data_dir))
    operators = get_plan_operators(versions)
    assert (
        operators.index("SortAggregate") < operators.index("Exchange")
        and operators.count("Exchange") == 1
    )


def test_skewed_partition_is_written_by_multiple_tasks(skewed, tmp_path):
    table = Table(skewed.sparkSession, tmp_path, Layout("key % 30"))
    table.replace(skewed)
    assert len(list(tmp_path.glob("data/part=0/*.parquet"))) >= 4
    assert len(list(tmp_path.glob("data/*/*.parquet"))) < 21 * 8


@pytest.mark.parametrize("key", ["feed_id", "search_id"])
def test_feed_and_search_pages_use_skew_join_despite_downstream_aggregation(
    skewed, key
):
    pages = skewed.select(
        F.col("key").alias(key), F.abs(F.hash("text")).alias("page_no")
    )
    if key == "feed_id":
        status_columns = {
            "status": F.lit("completed"),
            "stop_page": F.lit(2**30) + F.col(key),
        }
        joined = trip_feeds._filter_loadable_pages(
            pages,
            pages.sparkSession.range(NUM_ROWS).toDF(key).withColumns(status_columns),
        )
    else:
        first_pages = pages.sparkSession.range(NUM_ROWS).select("id", F.lit(0))
        parsed = pages.union(first_pages).toDF(key, "page_offset")
        joined = searches._with_pagination_stats(
            parsed.withColumns({"num_found": F.lit(9), "docs": F.lit([1])}), 100
        )
    totals = joined.groupBy(key).agg(F.sum(joined.columns[1]))
    totals.collect()
    assert "skew=true" in get_physical_plan(totals)
