"""Land a year of monthly files in a data lake and verify their integrity.

The lake is partitioned by `taxi_type`, `year` and `month`. All months are copied in one job. Each
is then read back and reconciled with its source by row count and checksum, and only mismatched
months are retried.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import SCHEMAS, read_input
from tripyard.fleets import FLEETS, TAXI_TYPES, fleet_named
from tripyard.functions.columns import ColumnOrName
from tripyard.functions.money import money_sum
from tripyard.functions.naming import snake_case
from tripyard.operators.frames import union_by_name
from tripyard.periods import Month, months_of
from tripyard.session import create_local_dataframe, map_concurrently
from tripyard.sources.csv_files import (
    CsvFolder,
    compute_lines_per_part,
    write_csv_parts,
)
from tripyard.sources.trip_files import (
    FILE_NAME_COLUMN,
    MonthlyFile,
    TripArchive,
    TripFolder,
    TripSource,
    list_expected_files,
    report_missing_files,
)
from tripyard.storage import files
from tripyard.storage.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
ALL_MONTHS = tuple(range(1, 13))

_HASH_BITS = 22


class LandingError(Exception):
    """Raised when a month cannot be copied and verified within the allowed attempts."""


class TripLake(TripFolder):
    """Parquet data landed in a lake, addressed by its original file names."""

    def names(self) -> list[str]:
        def list_partitions(folder: str) -> dict[int, str]:
            names = files.list_names(self.spark, folder)
            return {int(name.partition("=")[2]): f"{folder}/{name}" for name in names}

        return [
            MonthlyFile(fleet, Month(year, month)).name()
            for fleet in FLEETS
            for year, folder in list_partitions(
                f"{self.folder}/taxi_type={fleet.name}"
            ).items()
            for month in list_partitions(folder)
        ]

    def path_of(self, name: str) -> str:
        taxi_type, _, suffix = name.split("_")
        month = Month.parse(suffix.removesuffix(".parquet"))
        return (
            f"{self.folder}/taxi_type={taxi_type}/year={month.year}/month={month.month}"
        )


class _LandingJob(ABC):
    """Base job for one fleet and year. Subclasses implement the copy and totals for a format."""

    # Schema of the last three result columns, and the last column's value for a missing month.
    result_columns: str
    missing_measure: int | None

    def __init__(
        self, spark: SparkSession, taxi_type: str, year: int, destination: str
    ) -> None:
        self.spark = spark
        self.fleet = fleet_named(taxi_type)
        self.folder = f"{destination}/taxi_type={taxi_type}/year={year}"
        self.files = {
            month.month: MonthlyFile(self.fleet, month) for month in months_of(year)
        }

    @abstractmethod
    def source_totals(self) -> DataFrame:
        """Return `rows` and `checksum` for each `month` in the source."""

    @abstractmethod
    def copy(self, months: list[int], row_count: int) -> None:
        """Overwrite the given month partitions. `row_count` is their total number of rows."""

    @abstractmethod
    def lake_totals(self, months: list[int]) -> DataFrame:
        """Return `rows`, `checksum` and the reported `measure` for the given months in the lake."""

    def run(self, attempts: int, months: Sequence[int] = ALL_MONTHS) -> DataFrame:
        """Land the requested months that exist in the source, and return each month's status."""
        self.files = {month: self.files[month] for month in months}
        expected = {totals.month: totals for totals in self.source_totals().collect()}
        report_missing_files(
            self.files.values(), [self.files[month] for month in expected]
        )
        landed = self._land(expected, attempts)

        def get_status(month: int) -> tuple:
            if month not in landed:
                return "missing", 0, 0, self.missing_measure
            return (
                "landed",
                expected[month].rows,
                landed[month].rows,
                landed[month].measure,
            )

        rows = [
            (self.fleet.name, str(file.month), *get_status(n))
            for n, file in self.files.items()
        ]
        schema = (
            f"taxi_type string, file_month string, status string, {self.result_columns}"
        )
        return create_local_dataframe(self.spark, rows, schema)

    def _land(self, expected: dict[int, Row], attempts: int) -> dict[int, Row]:
        verified: dict[int, Row] = {}
        last_error = None
        for attempt in range(1, attempts + 1):
            pending = sorted(expected.keys() - verified.keys())
            if not pending:
                break
            try:
                self.copy(pending, sum(expected[month].rows for month in pending))
                for actual in self.lake_totals(pending).collect():
                    source = expected[actual.month]
                    if (actual.rows, actual.checksum) == (source.rows, source.checksum):
                        verified[actual.month] = actual
            except (PySparkException, Py4JJavaError) as error:
                logger.warning(
                    "landing attempt %d of %d failed: %s", attempt, attempts, error
                )
                last_error = error
        if failed := sorted(expected.keys() - verified.keys()):
            months = ", ".join(
                f"{self.fleet.name} {self.files[month].month}" for month in failed
            )
            raise LandingError(
                f"not intact after {attempts} attempts: {months}"
            ) from last_error
        return verified


def _row_hash(*columns: ColumnOrName) -> Column:
    """Hash a row for an order-independent checksum that can sum trillions of rows without overflow."""
    return F.shiftright(F.xxhash64(*columns), 64 - _HASH_BITS)


def _month_from_file_name(file_name_column: str) -> Column:
    """Extract the month number, assuming a valid monthly file name."""
    return F.substring(F.substring_index(file_name_column, "-", -1), 1, 2).try_cast(
        "int"
    )


class _ParquetLandingJob(_LandingJob):
    result_columns = "source_rows bigint, landed_rows bigint, landed_amount double"
    missing_measure = None

    def __init__(
        self,
        spark: SparkSession,
        source: TripSource,
        taxi_type: str,
        year: int,
        destination: str,
    ) -> None:
        super().__init__(spark, taxi_type, year, destination)
        self.source = source
        self.lake = TripLake(spark, destination)

    def source_totals(self) -> DataFrame:
        dfs = self._source_rows(self.source.find(list(self.files.values())))
        empty_df = create_local_dataframe(self.spark, [], "month int")
        return union_by_name(map(self._totals, dfs or [empty_df])).drop("measure")

    def copy(self, months: list[int], row_count: int) -> None:
        for df in self._source_rows(self.files[month] for month in months):
            writer = df.write.partitionBy("month").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.folder, mode="overwrite")

    def lake_totals(self, months: list[int]) -> DataFrame:
        """Compute each month's totals using its stored schema rather than the expected one."""
        file_names = [self.files[month].name() for month in months]
        dfs = self.lake.read_unchanged(self.fleet, file_names)
        return union_by_name(self._totals(_with_month(df)) for df in dfs)

    def _source_rows(self, monthly_files: Iterable[MonthlyFile]) -> list[DataFrame]:
        dfs = self.source.read_unchanged(
            self.fleet, [file.name() for file in monthly_files]
        )
        return [_with_month(df) for df in dfs]

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        """Compute monthly totals. The checksum covers column names and types as well as values."""
        amount_columns = [
            name for name in df.columns if snake_case(name) == "total_amount"
        ]
        amount = F.col(amount_columns[0]) if amount_columns else F.lit(None)
        return df.groupBy("month").agg(
            F.count("*").alias("rows"),
            F.sum(_row_hash(F.xxhash64(F.lit(df.schema.simpleString())), "*")).alias(
                "checksum"
            ),
            money_sum(amount.try_cast("double")).alias("measure"),
        )


def _with_month(df: DataFrame) -> DataFrame:
    return df.select("*", _month_from_file_name(FILE_NAME_COLUMN).alias("month")).drop(
        FILE_NAME_COLUMN
    )


class _CsvLandingJob(_LandingJob):
    result_columns = "source_lines bigint, landed_lines bigint, landed_bytes bigint"
    missing_measure = 0

    def __init__(
        self,
        lines: DataFrame,
        headers: DataFrame,
        taxi_type: str,
        year: int,
        destination: str,
    ) -> None:
        super().__init__(lines.sparkSession, taxi_type, year, destination)
        self.lines = lines
        self.headers = headers

    def source_totals(self) -> DataFrame:
        totals = (
            self._of_months(self.lines, self.files)
            .groupBy("month")
            .agg(
                F.count("*").alias("rows"),
                F.sum(_row_hash("line_text")).alias("checksum"),
            )
        )
        return (
            self._of_months(self.headers, self.files)
            .join(totals, "month", "left")
            .fillna(0)
        )

    def copy(self, months: list[int], row_count: int) -> None:
        write_csv_parts(
            self._of_months(self.lines, months).drop("month"),
            self._of_months(self.headers, months),
            self.folder,
            ["month"],
            lines_per_part=compute_lines_per_part(self.spark, row_count),
        )

    def lake_totals(self, months: list[int]) -> DataFrame:
        """Compute monthly totals, excluding each file's header. `measure` is the byte count."""
        lake = self.spark.read.text(files.escape_glob(self.folder))
        # Gzip is not splittable: one task reads each file in order, so its header has the lowest ID.
        lines = lake.filter(F.col("month").isin(months)).select(
            "month",
            "value",
            "_metadata.file_path",
            F.monotonically_increasing_id().alias("serial"),
        )
        line = F.col("value")
        metrics = {
            "rows": F.lit(1),
            "checksum": _row_hash(line),
            "measure": F.octet_length(line),
        }
        per_file = lines.groupBy("month", "file_path").agg(
            *(
                (F.sum(expr) - F.min_by(expr, "serial")).alias(name)
                for name, expr in metrics.items()
            )
        )
        return per_file.groupBy("month").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    def _of_months(self, df: DataFrame, months: Iterable[int]) -> DataFrame:
        file_names = [self.files[month].name("csv") for month in months]
        filtered = df.filter(F.col("file_name").isin(file_names))
        return filtered.withColumn("month", _month_from_file_name("file_name"))


def land_parquet(
    spark: SparkSession,
    source: TripSource,
    taxi_type: str,
    year: int,
    destination: str,
    attempts: int = MAX_ATTEMPTS,
    months: Sequence[int] = ALL_MONTHS,
) -> DataFrame:
    """Land a year of a fleet's Parquet files, preserving each file's schema and values."""
    return _ParquetLandingJob(spark, source, taxi_type, year, destination).run(
        attempts, months
    )


def land_csv_gzip(
    lines: DataFrame,
    headers: DataFrame,
    taxi_type: str,
    year: int,
    destination: str,
    attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Land a year of a fleet's CSV files as gzip, copying every line unparsed."""
    return _CsvLandingJob(lines, headers, taxi_type, year, destination).run(attempts)


def land_csv_folder(
    source: CsvFolder, taxi_type: str, year: int, destination: str
) -> DataFrame:
    """Land a year of a fleet's CSV files from a folder as gzip, copying every line unparsed."""
    available_names = source.names()
    expected_names = (
        file.name("csv") for file in list_expected_files([taxi_type], months_of(year))
    )
    file_names = [name for name in expected_names if name in available_names]
    headers = create_local_dataframe(
        source.spark, source.headers(file_names).items(), SCHEMAS["csv_headers"]
    )
    return land_csv_gzip(
        source.lines(file_names), headers, taxi_type, year, destination
    )


def lake_landing_parquet(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Land a year of both fleets' Parquet files, returning a status row per fleet and month.

    A month without a file is reported as missing and does not block the others.
    """
    source = TripArchive(spark, data_dir)
    lake_path = create_scratch_folder(spark, "lake")

    def land_fleet(taxi_type: str) -> DataFrame:
        return land_parquet(spark, source, taxi_type, year, lake_path)

    return union_by_name(map_concurrently(spark, land_fleet, TAXI_TYPES))


def lake_landing_csv_gzip(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Land a year of both fleets' CSV files as gzip, returning a status row per fleet and month.

    The lake preserves the raw text, including malformed lines, so that it can be reparsed later.
    """
    lines, headers = (
        read_input(spark, data_dir, name) for name in ("csv_lines", "csv_headers")
    )
    lake_path = create_scratch_folder(spark, "lake")

    def land_fleet(taxi_type: str) -> DataFrame:
        return land_csv_gzip(lines, headers, taxi_type, year, lake_path)

    return union_by_name(map_concurrently(spark, land_fleet, TAXI_TYPES))
