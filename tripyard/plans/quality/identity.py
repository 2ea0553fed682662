"""Audits of how well candidate keys and fingerprints uniquely identify trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import read_fleet_trips
from tripyard.fleets import DECLARED_KEY, FLEETS, ROUTE_KEY, STAGING_KEY, YELLOW
from tripyard.functions.columns import all_not_null
from tripyard.functions.fingerprint import fingerprint, fingerprint_fields
from tripyard.operators.checks import key_uniqueness
from tripyard.operators.components import connected_components
from tripyard.operators.frames import union_by_name, with_finite
from tripyard.storage.scratch import materialize

CANDIDATE_KEYS = {"declared": DECLARED_KEY, "staging": STAGING_KEY, "route": ROUTE_KEY}

_TIME_COLUMNS = ["pickup_datetime", "dropoff_datetime"]
_KEY_COLUMNS = list(dict.fromkeys(STAGING_KEY + ROUTE_KEY))


def trip_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw rows for each fleet and candidate key.

    Trips have no ID, so this shows how many rows deduplicating on each candidate key would remove.
    """
    return union_by_name(
        key_uniqueness(read_fleet_trips(spark, data_dir, fleet), CANDIDATE_KEYS).select(
            F.lit(fleet.name).alias("taxi_type"), "*"
        )
        for fleet in FLEETS
    )


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprints shared by different yellow trips, which could cause a load to drop one.

    A fingerprint concatenates its fields without a separator, so a trip from 1 to 23 collides with
    one from 12 to 3. Exact duplicates count as one variant and are not reported.
    """
    fields = {
        f"text_{index}": field
        for index, field in enumerate(fingerprint_fields(*_TIME_COLUMNS))
    }
    # Trips that share a fingerprint have the same concatenated string; only field lengths differ.
    field_lengths = F.concat_ws(" ", *map(F.octet_length, fields))
    trips = (
        read_fleet_trips(spark, data_dir, YELLOW)
        .withColumns(fields)
        .select(
            fingerprint(*fields).alias("unique_row_id"),
            field_lengths.alias("cuts"),
            "source_file",
        )
    )
    # Both sets stay small at any group size: field lengths and source files have low cardinality.
    fingerprint_counts = trips.groupBy("unique_row_id").agg(
        F.size(F.collect_set("cuts")).cast("bigint").alias("variants"),
        F.count("*").alias("row_count"),
        F.size(F.collect_set("source_file")).cast("bigint").alias("file_count"),
    )
    return fingerprint_counts.filter(F.col("variants") > 1)


def duplicate_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate yellow trips, including chains of corrections that no single key detects.

    Two rows are linked if they match on the staging key or the route key; nulls never match.
    A cluster is a connected component of two or more rows.
    """
    versions = _find_duplicate_candidates(
        distinct_versions(read_fleet_trips(spark, data_dir, YELLOW))
    )
    keys = F.array_compact(F.array(_key_value(STAGING_KEY), _key_value(ROUTE_KEY)))
    node_keys = versions.select(
        F.col("node").alias("source"), F.explode(keys).alias("key")
    )
    # Link each version to the lowest node with its key: one edge per version rather than per pair.
    min_nodes = node_keys.groupBy("key").agg(
        F.min("source").alias("target"), F.count("*").alias("size")
    )
    edges = node_keys.join(
        materialize(min_nodes.filter(F.col("size") > 1), "firsts"), "key"
    )

    labelled = versions.join(connected_components(edges), "node", "left")
    clusters = labelled.groupBy(
        *_TIME_COLUMNS, F.coalesce("component", "node").alias("cluster")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.min("first_file").alias("first_file"),
        F.max("last_file").alias("last_file"),
        F.min("fare_amount").alias("min_fare"),
        F.max("fare_amount").alias("max_fare"),
    )
    return clusters.filter(F.col("row_count") > 1).drop("cluster")


def distinct_versions(trips: DataFrame) -> DataFrame:
    """Return one row per trip version, partially aggregating duplicates before the shuffle."""
    rows = with_finite(
        trips.select(*_KEY_COLUMNS, "source_file"), "trip_distance", "fare_amount"
    )
    rows = rows.filter(all_not_null(*STAGING_KEY) | all_not_null(*ROUTE_KEY))
    return rows.groupBy(*_KEY_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )


def _find_duplicate_candidates(versions: DataFrame) -> DataFrame:
    """Return versions whose pickup and dropoff times occur in multiple rows, with a `node` ID."""
    versions = materialize(versions, "versions")
    duplicate_times = (
        versions.groupBy(*_TIME_COLUMNS)
        .agg(F.sum("copies").alias("rows"))
        .filter("rows > 1")
    )
    candidates = versions.join(
        materialize(duplicate_times, "repeated"), _TIME_COLUMNS, "left_semi"
    )
    nodes = candidates.withColumn("node", F.monotonically_increasing_id())
    return materialize(nodes, "contested", superseding=versions)


def _key_value(key: tuple[str, ...]) -> Column:
    """Return the key as a struct whose schema fits either key, or null if a key column is null."""
    fields = (
        F.when(F.lit(name in key), F.col(name)).alias(name) for name in _KEY_COLUMNS
    )
    return F.when(all_not_null(*key), F.struct(*fields))
