"""Load both fleets' monthly files, untransformed, into a single raw-layer table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.fleets import (
    GREEN,
    TAXI_TYPES,
    YELLOW,
    Fleet,
    source_file_matches_pickup_month,
    fleet_named,
)
from tripyard.operators.frames import common_schema, conform_to_schema, union_by_name
from tripyard.periods import Interval
from tripyard.session import create_local_dataframe
from tripyard.sources.trip_files import (
    MonthlyFile,
    TripSource,
    group_by_fleet,
    list_expected_files,
    report_missing_files,
    with_source_file,
)
from tripyard.storage.strategies import evolve_schema
from tripyard.storage.table import Layout, Table

LINEAGE_SCHEMA = "taxi_type string, source_file string"
RAW_SCHEMA = f"""
    {LINEAGE_SCHEMA}, vendor_id bigint, tpep_pickup_datetime timestamp_ntz,
    tpep_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double,
    ratecode_id bigint, store_and_fwd_flag string, pu_location_id bigint, do_location_id bigint,
    payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double,
    tolls_amount double, improvement_surcharge double, total_amount double,
    congestion_surcharge double, lpep_pickup_datetime timestamp_ntz,
    lpep_dropoff_datetime timestamp_ntz, ehail_fee double, trip_type double"""


def raw_layout(grain: str = "month") -> Layout:
    """Partition by pickup time, not file, so range queries find late-arriving trips without a full scan."""
    return Layout(f"coalesce({YELLOW.pickup}, {GREEN.pickup})", grain)


def append_raw_trips(
    source: TripSource,
    raw_table: Table,
    window: Interval,
    taxi_types: Iterable[str] = TAXI_TYPES,
) -> list[MonthlyFile]:
    """Append all rows of each file whose month overlaps the window, and return the missing files.

    Rows are not deduplicated, so appending a file twice stores it twice. The table schema evolves
    to fit the files: new columns are added and existing types are widened.
    """
    expected_files = list_expected_files(taxi_types, window.months())
    found_files = source.find(expected_files)
    raw_table.create_if_absent(RAW_SCHEMA)
    dfs = [
        df
        for fleet, files in group_by_fleet(found_files).items()
        for df in _read_raw_trips(source, fleet, [file.name() for file in files])
    ]
    if dfs:
        evolve_schema(raw_table, common_schema(df.schema for df in dfs))
        raw_table.append(
            union_by_name(conform_to_schema(df, raw_table.schema) for df in dfs),
            clustered=_can_skip_shuffle(raw_table),
        )
    return report_missing_files(expected_files, found_files)


def reload_raw_trips(
    source: TripSource, raw_table: Table, taxi_types: Iterable[str] = TAXI_TYPES
) -> None:
    """Overwrite the raw table with all files in the source."""
    dfs = [create_local_dataframe(raw_table.spark, [], RAW_SCHEMA)]
    dfs += (
        df
        for name in taxi_types
        for df in _read_raw_trips(source, fleet_named(name), None)
    )
    schema = common_schema(df.schema for df in dfs)
    raw_table.replace(
        union_by_name(conform_to_schema(df, schema) for df in dfs),
        clustered=_can_skip_shuffle(raw_table),
    )


def _can_skip_shuffle(raw_table: Table) -> Column | bool:
    """Return a predicate for rows that can be written without a shuffle.

    Late-arriving trips need a shuffle, or each task would write small files across partitions.
    """
    partitioned_by_pickup = raw_table.layout and raw_table.layout.grain
    return (
        source_file_matches_pickup_month(F.expr(raw_table.layout.source))
        if partitioned_by_pickup
        else True
    )


def _read_raw_trips(
    source: TripSource, fleet: Fleet, file_names: Sequence[str] | None
) -> list[DataFrame]:
    dfs = map(with_source_file, source.read_unchanged(fleet, file_names))
    return [df.withColumn("taxi_type", F.lit(fleet.name)) for df in dfs]


def with_common_times(raw_trips: DataFrame) -> DataFrame:
    """Add `pickup_datetime` and `dropoff_datetime` by coalescing the fleet-specific columns."""
    return raw_trips.withColumns(
        {
            "pickup_datetime": F.coalesce(YELLOW.pickup, GREEN.pickup),
            "dropoff_datetime": F.coalesce(YELLOW.dropoff, GREEN.dropoff),
        }
    )
