"""Cluster zones by their hourly demand profiles."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import all_trips, read_input
from tripyard.storage.scratch import materialize

_HOURS = range(24)

# Lloyd's algorithm runs until the centroids converge, which takes a few dozen iterations.
_MAX_ITERATIONS = 1000
_CONVERGENCE_TOLERANCE = 1e-9

_ZONES_PER_TASK = 100_000


def hourly_profiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's `total_trips` and `profile`, its share of pickups by hour of day."""
    is_known_zone = F.col("pu_location_id").isin(zones.select("location_id"))
    pickups = (
        trips.filter(F.isnotnull("pickup_datetime") & is_known_zone)
        .groupBy("pu_location_id", F.hour("pickup_datetime"))
        .count()
        .toDF("location_id", "hour", "trips")
    )
    hourly_counts = (
        F.sum(F.when(F.col("hour") == hour, F.col("trips")).otherwise(0))
        for hour in _HOURS
    )
    profile = F.array(*(count / F.sum("trips") for count in hourly_counts))
    return pickups.groupBy("location_id").agg(
        F.sum("trips").alias("total_trips"), profile.alias("profile")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster the profiles, replacing `profile` with `cluster_id` and `centre_distance`.

    `cluster_id` is the lowest location ID in the cluster. No cluster is empty, and there are fewer
    than `num_clusters` only if there are fewer distinct profiles.
    """
    assigned = _assign_clusters(materialize(profiles, "profiles"), num_clusters)
    cluster_ids = assigned.groupBy("centre").agg(
        F.min("location_id").alias("cluster_id")
    )
    labelled = assigned.join(cluster_ids, "centre").withColumn(
        "centre_distance", _distance(F.col("centre"))
    )
    return labelled.drop("centre", "profile")


def _distance(centroid: Column) -> Column:
    diffs = F.zip_with("profile", centroid, lambda share, mean: share - mean)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    zone_count, distinct_count = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    if distinct_count <= num_clusters:
        return profiles.withColumn("centre", F.col("profile"))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # Initial centroids are sampled by position, so fix partitioning and order for reproducibility.
    partitioned = points.repartition(zone_count // _ZONES_PER_TASK + 1, "location_id")
    partitioned = partitioned.sortWithinPartitions("location_id")
    model = KMeans(
        k=num_clusters, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE, seed=0
    ).fit(partitioned)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return run_kmeans(profiles, centroids, num_clusters)


def run_kmeans(
    profiles: DataFrame, centroids: list[list[float]], num_clusters: int
) -> DataFrame:
    """Add each profile's `centre`, updating `centroids` until they converge with no empty cluster.

    An empty cluster is reinitialised at the profile farthest from its centroid. Like every other
    step, this lowers the sum of squared distances, so the algorithm terminates.
    """
    means = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(len(centroids[0])))
    )
    for _ in range(_MAX_ITERATIONS):
        candidates = F.transform(
            F.lit(centroids), lambda c: F.struct(_distance(c), c.alias("centre"))
        )
        assigned = profiles.withColumn("centre", F.array_min(candidates)["centre"])
        outlier = F.max(F.struct(_distance(F.col("centre")), "profile")).alias(
            "outlier"
        )
        clusters = sorted(
            assigned.groupBy("centre").agg(means.alias("mean"), outlier).collect()
        )
        centroids = [cluster.mean for cluster in clusters]
        if len(clusters) < num_clusters:
            centroids.append(max(cluster.outlier for cluster in clusters).profile)
        elif all(
            math.dist(cluster.centre, cluster.mean) <= _CONVERGENCE_TOLERANCE
            for cluster in clusters
        ):
            break
    return assigned


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Return each zone's k-means cluster by hourly pickups and its distance to the centroid.

    Counts are normalised to shares, so zones cluster by demand pattern, such as nightlife or
    commuting, rather than by volume.
    """
    zones = read_input(spark, data_dir, "taxi_zones")
    return cluster_profiles(
        hourly_profiles(all_trips(spark, data_dir), zones), num_clusters
    )
