"""Zone lookups by location ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_zone(
    df: DataFrame, zones: DataFrame, location_column: str, **columns: str
) -> DataFrame:
    """Left-join zone attributes on `location_column`, each given as `new_name="zone column"`.

    Attributes are null for a null or unknown location. The join has no broadcast hint: Spark
    estimates the lookup table's size from its files and broadcasts it when it is small enough.
    """
    attributes = (F.col(source).alias(name) for name, source in columns.items())
    lookup_df = zones.select(F.col("location_id").alias(location_column), *attributes)
    return df.join(lookup_df, location_column, "left")


def with_area(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `area`, a coarse route category: the borough pair, or "one zone" for same-zone routes."""
    enriched_df = with_zone(routes, zones, "pu_location_id", _from="borough")
    enriched_df = with_zone(enriched_df, zones, "do_location_id", _to="borough")
    borough_pair = F.array_join(F.array("_from", "_to"), " to ", "unknown")
    is_same_zone = F.col("pu_location_id") == F.col("do_location_id")
    area = F.when(is_same_zone, "one zone").otherwise(borough_pair)
    return enriched_df.withColumn("area", area).drop("_from", "_to")
