"""Trips and revenue by zone and borough.

Trips are aggregated by location id before joining the zone lookup, which keeps the join small.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.dataset import all_trips, read_input
from tripyard.fleets import ROUTE_COLUMNS
from tripyard.functions.money import cents, cents_to_dollars, money_sum
from tripyard.functions.times import truncate_to_month
from tripyard.sources.sql import run_sql
from tripyard.storage.table import create_scratch_table
from tripyard.zones import with_zone

TRIPS_PER_ZONE_STATEMENT = """
    WITH pickups AS (
        SELECT pu_location_id, count(*) AS trips
        FROM yellow_trips
        WHERE tpep_pickup_datetime >= CAST(:start AS TIMESTAMP_NTZ)
            AND tpep_pickup_datetime < CAST(:end AS TIMESTAMP_NTZ)
        GROUP BY pu_location_id
    )
    SELECT zone_name, sum(trips) AS total_trips
    FROM pickups LEFT JOIN taxi_zones ON pu_location_id = location_id
    GROUP BY zone_name"""


def sql_trips_per_zone(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01",
    end: str = "2025-12-01",
) -> DataFrame:
    """Count yellow pickups per zone name in [`start`, `end`) using parameterised SQL.

    Locations that share a name are grouped together. Unnamed locations are grouped under null.
    """
    tables = {
        name: read_input(spark, data_dir, name)
        for name in ("yellow_trips", "taxi_zones")
    }
    return run_sql(
        spark, TRIPS_PER_ZONE_STATEMENT, tables, {"start": start, "end": end}
    )


def least_frequent_zones(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the zone names with the fewest yellow pickups, breaking ties by name.

    Zones with no pickups are omitted. Trips without a zone name are grouped under null.
    """
    pickup_counts = (
        read_input(spark, data_dir, "yellow_trips").groupBy("pu_location_id").count()
    )
    zones = read_input(spark, data_dir, "taxi_zones")
    return (
        with_zone(pickup_counts, zones, "pu_location_id", zone_name="zone_name")
        .groupBy("zone_name")
        .agg(F.sum("count").alias("total_trips"))
        .orderBy("total_trips", F.asc_nulls_last("zone_name"))
        .limit(top)
    )


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and its month-over-month change per fleet, month and pickup location.

    The change is null if the previous calendar month had no trips.
    """
    amount_columns = ("fare_amount", "tip_amount", "total_amount")
    monthly_totals = (
        all_trips(spark, data_dir)
        .filter(F.isnotnull("pickup_datetime"))
        .groupBy(
            "taxi_type",
            truncate_to_month("pickup_datetime").alias("pickup_month"),
            "pu_location_id",
        )
        .agg(
            F.count("*").alias("total_trips"),
            *(money_sum(name).alias(name) for name in amount_columns),
        )
    )
    zone_window = Window.partitionBy("taxi_type", "pu_location_id").orderBy(
        "pickup_month"
    )
    is_consecutive = F.lag("pickup_month").over(zone_window) == F.add_months(
        "pickup_month", -1
    )
    change = cents_to_dollars(
        cents("total_amount") - F.lag(cents("total_amount")).over(zone_window)
    )
    zones = read_input(spark, data_dir, "taxi_zones")
    enriched = with_zone(
        monthly_totals,
        zones,
        "pu_location_id",
        borough="borough",
        zone_name="zone_name",
    )

    report = create_scratch_table(spark, "zone-revenue")
    report.replace(
        enriched.select(
            "taxi_type",
            "pickup_month",
            "pu_location_id",
            "borough",
            "zone_name",
            "total_trips",
            *amount_columns,
            F.when(is_consecutive, change).alias("revenue_change"),
        )
    )
    return report.read()


def borough_flow_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and revenue between boroughs, with subtotals per pickup borough and fleet.

    `depth` is 0 for the grand total and distinguishes subtotals from rows with an unknown borough.
    """
    routes = (
        all_trips(spark, data_dir)
        .groupBy("taxi_type", *ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips"), F.sum(cents("total_amount")).alias("cents"))
    )
    zones = read_input(spark, data_dir, "taxi_zones")
    routes = with_zone(routes, zones, "pu_location_id", pickup_borough="borough")
    routes = with_zone(routes, zones, "do_location_id", dropoff_borough="borough")
    rollup_columns = ["taxi_type", "pickup_borough", "dropoff_borough"]
    subtotals = routes.rollup(*rollup_columns).agg(
        (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("trips").alias("total_trips"),
        cents_to_dollars(F.sum("cents")).alias("total_amount"),
    )
    return subtotals.select("depth", *rollup_columns, "total_trips", "total_amount")
