"""Graph analytics with zones as nodes and trips as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import all_trips, read_input
from tripyard.functions.times import whole_seconds_between
from tripyard.operators.communities import modularity_communities
from tripyard.operators.graphs import page_rank, shortest_paths
from tripyard.operators.quantiles import values_at

_EDGE_KEY = ["source", "target"]


def _zone_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "taxi_zones").withColumnRenamed(
        "location_id", "node"
    )


def _trips_between_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose pickup (`source`) and dropoff (`target`) are both in the zone lookup."""
    nodes = _zone_nodes(spark, data_dir).select("node")
    column_mapping = {"pu_location_id": "source", "do_location_id": "target"}
    trips = all_trips(spark, data_dir).withColumnsRenamed(column_mapping)
    return trips.filter(F.col("source").isin(nodes) & F.col("target").isin(nodes))


def _trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _trips_between_zones(spark, data_dir)
        .groupBy(*_EDGE_KEY)
        .agg(F.count("*").alias("weight"))
    )


def zone_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank over pickup-to-dropoff edges weighted by trip count.

    Unlike a dropoff count, PageRank gives more weight to trips from highly ranked zones. The
    scores sum to 1.
    """
    scores = page_rank(
        _zone_nodes(spark, data_dir), _trip_counts(spark, data_dir), damping
    )
    return scores.toDF("location_id", "score")


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths between zones, using median route duration as edge cost.

    This gives a travel time even for pairs with no direct trip. `legs` is the number of edges in
    the path. Unreachable pairs are omitted.
    """
    seconds = whole_seconds_between("pickup_datetime", "dropoff_datetime")
    durations = (
        _trips_between_zones(spark, data_dir)
        .select(*_EDGE_KEY, seconds.alias("seconds"))
        .filter((F.col("source") != F.col("target")) & (F.col("seconds") >= 1))
    )
    edges = values_at(
        durations, _EDGE_KEY, "seconds", {"cost": lambda n: F.ceil(n / 2)}
    )
    paths = shortest_paths(_zone_nodes(spark, data_dir), edges)
    return paths.toDF("from_location_id", "to_location_id", "travel_seconds", "legs")


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone communities, with modularity at least as high as grouping by borough.

    A community is a service area that contains most of its trips, identified by its lowest location
    id. `trips` counts the trips between a zone and other zones, in either direction.
    """
    zones = _zone_nodes(spark, data_dir).withColumnRenamed("borough", "group")
    communities = modularity_communities(zones, _trip_counts(spark, data_dir))
    return communities.toDF("location_id", "trips", "community_id")
