"""Ingest monthly files with schema drift into the data lake, then into a single raw table."""

from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tripyard.fleets import TAXI_TYPES
from tripyard.functions.money import money_sum
from tripyard.operators.frames import snake_case_columns
from tripyard.periods import Interval
from tripyard.plans.ingestion.lake import TripLake, land_parquet
from tripyard.plans.ingestion.raw import LINEAGE_SCHEMA, append_raw_trips
from tripyard.session import create_local_dataframe, map_concurrently
from tripyard.sources.trip_files import MonthlyFile, TripSource
from tripyard.storage.scratch import materialize
from tripyard.storage.table import Layout, Table

_FILE_KEY = ("taxi_type", "source_file")
_COLUMN_STATS_TYPE = (
    "struct<column_name string, raw_type string, filled bigint, total double>"
)


def _open_layers(spark: SparkSession, destination: str) -> tuple[TripLake, Table]:
    raw_table = Table(spark, f"{destination}/raw_trips", Layout("source_file"))
    return TripLake(spark, f"{destination}/lake"), raw_table


def load_through_lake(
    spark: SparkSession,
    source: TripSource,
    start: str,
    end: str,
    destination: str,
    taxi_types: Sequence[str] = TAXI_TYPES,
) -> list[MonthlyFile]:
    """Land and verify a date range's files, append them to `raw_trips`, and return missing files.

    No schema is declared up front. The lake preserves each file's column names and types. The raw
    table matches columns by snake_case name, adds new columns and widens types that differ.
    """
    interval, (lake, raw_table) = Interval.of(start, end), _open_layers(
        spark, destination
    )
    for year, months_in_year in groupby(interval.months(), lambda month: month.year):
        months = [month.month for month in months_in_year]
        land_files = partial(
            land_parquet,
            spark,
            source,
            year=year,
            destination=lake.folder,
            months=months,
        )
        map_concurrently(spark, land_files, taxi_types)
    raw_table.create_if_absent(LINEAGE_SCHEMA)
    return append_raw_trips(lake, raw_table, interval, taxi_types)


def account_for_columns(spark: SparkSession, destination: str) -> DataFrame:
    """Return the landed type, raw type, non-null count and sum per loaded file and raw column."""
    lake, raw_table = _open_layers(spark, destination)
    column_stats = [
        _column_stats(field)
        for field in raw_table.schema
        if field.name not in _FILE_KEY
    ]
    stats_array = (
        F.array(*column_stats).cast(f"array<{_COLUMN_STATS_TYPE}>").alias("accounts")
    )
    file_stats = (
        raw_table.read()
        .groupBy(*_FILE_KEY)
        .agg(F.count("*").alias("row_count"), stats_array)
    )
    file_stats = materialize(file_stats, "accounts")

    def read_landed_types(file: Row) -> tuple[str, str, dict[str, str]]:
        return *file, dict(snake_case_columns(lake.open(file.source_file)).dtypes)

    type_rows = map_concurrently(
        spark, read_landed_types, file_stats.select(*_FILE_KEY).collect()
    )
    landed_types = create_local_dataframe(
        spark, type_rows, f"{LINEAGE_SCHEMA}, types map<string, string>"
    )
    return (
        file_stats.join(landed_types, list(_FILE_KEY))
        .select("*", F.inline("accounts"))
        .withColumn("landed_type", F.col("types")[F.col("column_name")])
        .select(
            *_FILE_KEY,
            "column_name",
            "landed_type",
            "raw_type",
            "row_count",
            "filled",
            "total",
        )
    )


def _column_stats(field: StructField) -> Column:
    name, dtype = field.name, field.dataType
    total = (
        money_sum(F.col(name).cast("double"))
        if isinstance(dtype, NumericType)
        else F.lit(None)
    )
    return F.struct(
        F.lit(name), F.lit(dtype.simpleString()), F.count(name), total
    ).cast(_COLUMN_STATS_TYPE)
