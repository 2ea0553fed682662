"""Input table schemas and readers. Each table is a file or directory named `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import FLEETS, Fleet
from tripyard.operators.frames import union_by_name

MESSAGE_SCHEMA = (
    "shard_id bigint, msg_offset bigint, arrived_at timestamp_ntz, payload string"
)

SCHEMAS = {
    "yellow_trips": """
        source_file string, vendor_id bigint, tpep_pickup_datetime timestamp_ntz,
        tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double,
        ratecode_id bigint, store_and_fwd_flag string, pu_location_id bigint,
        do_location_id bigint, payment_type bigint, fare_amount double, extra double,
        mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
        total_amount double, congestion_surcharge double""",
    "green_trips": """
        source_file string, vendor_id bigint, lpep_pickup_datetime timestamp_ntz,
        lpep_dropoff_datetime timestamp_ntz, store_and_fwd_flag string, ratecode_id bigint,
        pu_location_id bigint, do_location_id bigint, passenger_count double,
        trip_distance double, fare_amount double, extra double, mta_tax double,
        tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double,
        total_amount double, payment_type bigint, trip_type double,
        congestion_surcharge double""",
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "csv_headers": "file_name string, header_text string",
    "yellow_messages": MESSAGE_SCHEMA,
    "green_messages": MESSAGE_SCHEMA,
    "trip_pages": "feed_id bigint, page_no bigint, http_status int, body string",
    "book_pages": "search_id bigint, search_text string, page_offset bigint, body string",
    "book_deliveries": "record_id bigint, delivery_no bigint, body string",
    "taxi_zones": "location_id bigint, borough string, zone_name string, service_zone string",
    "payment_lookup": "payment_type_id bigint, payment_type_name string",
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_fleet_trips(spark: SparkSession, data_dir: str, fleet: Fleet) -> DataFrame:
    """Read one fleet's trips with `taxi_type` and standardised timestamp column names."""
    return fleet.to_common(read_input(spark, data_dir, f"{fleet.name}_trips"))


def all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both fleets' trips, with `taxi_type` and standardised timestamp column names."""
    return union_by_name(read_fleet_trips(spark, data_dir, fleet) for fleet in FLEETS)


def row_position_hash() -> Column:
    """Hash each row's Parquet file path and row index.

    The hash distinguishes exact duplicates and is stable across task retries, so it is a safe salt.
    """
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")
