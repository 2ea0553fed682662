"""Taxi fleet definitions, file naming conventions and shared columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import ColumnOrName, as_column
from tripyard.periods import Month

ROUTE_COLUMNS = ("pu_location_id", "do_location_id")

# Trips have no unique ID, so these composite keys identify them instead.
DECLARED_KEY = ("pickup_datetime", "dropoff_datetime", "vendor_id")
STAGING_KEY = (*DECLARED_KEY, "trip_distance")
ROUTE_KEY = ("pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS, "fare_amount")


@dataclass(frozen=True)
class Fleet:
    """A taxi fleet with its own file prefix and timestamp column names."""

    name: str
    pickup: str
    dropoff: str

    def file_name(self, month: Month, extension: str) -> str:
        """Return this fleet's file name for a month."""
        return f"{self.name}_tripdata_{month}.{extension}"

    def to_common(self, trips_df: DataFrame) -> DataFrame:
        """Standardise the timestamp column names and add `taxi_type`."""
        column_mapping = {
            self.pickup: "pickup_datetime",
            self.dropoff: "dropoff_datetime",
        }
        return trips_df.withColumnsRenamed(column_mapping).withColumn(
            "taxi_type", F.lit(self.name)
        )


YELLOW = Fleet("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN = Fleet("green", "lpep_pickup_datetime", "lpep_dropoff_datetime")
FLEETS = (YELLOW, GREEN)
TAXI_TYPES = tuple(fleet.name for fleet in FLEETS)


def fleet_named(taxi_type: str) -> Fleet:
    """Look up the fleet for a job's `taxi_type` argument."""
    if taxi_type not in TAXI_TYPES:
        raise ValueError(f"unknown taxi type {taxi_type!r}; choose from {TAXI_TYPES}")
    return FLEETS[TAXI_TYPES.index(taxi_type)]


def file_month(file_name: ColumnOrName) -> Column:
    """Extract the month start date from a monthly Parquet file name; null for any other name."""
    pattern = rf"^(?:{'|'.join(TAXI_TYPES)})_tripdata_(\d{{4}}-\d\d)\.parquet\z"
    return F.regexp_extract(file_name, pattern, 1).try_cast("date")


def source_file_matches_pickup_month(pickup: ColumnOrName) -> Column:
    """Check whether `source_file` matches the pickup month, as it does for nearly all trips."""
    pickup_date = as_column(pickup).cast("date").cast("string")
    return F.col("source_file").contains(F.substring(pickup_date, 1, len("yyyy-MM")))
