"""Monthly Parquet trip data, stored as separate files or consolidated into one table per fleet."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.dataset import SCHEMAS, read_input
from tripyard.fleets import Fleet, fleet_named
from tripyard.operators.frames import (
    common_schema,
    conform_to_schema,
    snake_case_columns,
    union_by_name,
)
from tripyard.periods import Month
from tripyard.session import create_local_dataframe, map_concurrently
from tripyard.storage import files

logger = logging.getLogger(__name__)

FILE_NAME_COLUMN = "_file_name"


class MonthlyFile(NamedTuple):
    """A trip file identified by fleet and month."""

    fleet: Fleet
    month: Month

    def name(self, extension: str = "parquet") -> str:
        return self.fleet.file_name(self.month, extension)


def list_expected_files(
    taxi_types: Iterable[str], months: Sequence[Month]
) -> list[MonthlyFile]:
    """List the expected files for the given taxi types and months."""
    return [
        MonthlyFile(fleet_named(name), month) for name in taxi_types for month in months
    ]


def group_by_fleet(
    monthly_files: Iterable[MonthlyFile],
) -> dict[Fleet, list[MonthlyFile]]:
    """Group monthly files by fleet."""
    grouped = defaultdict(list)
    for file in monthly_files:
        grouped[file.fleet].append(file)
    return dict(grouped)


def report_missing_files(
    expected: Iterable[MonthlyFile], found: Iterable[MonthlyFile]
) -> list[MonthlyFile]:
    """Return the expected files that were not found, logging a warning for each."""
    existing = set(found)
    missing = [file for file in expected if file not in existing]
    for file in missing:
        logger.warning("there is no %s file for %s", file.fleet.name, file.month)
    return missing


class TripSource(Protocol):
    """A source of monthly trip files."""

    def find(self, expected: Sequence[MonthlyFile]) -> list[MonthlyFile]:
        """Return the expected files that exist in this source."""

    def read(self, fleet: Fleet, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named files of a fleet (all by default), including a `source_file` column."""

    def read_unchanged(
        self, fleet: Fleet, names: Sequence[str] | None = None
    ) -> list[DataFrame]:
        """Like `read`, but return one raw DataFrame per schema, with `FILE_NAME_COLUMN` added."""


@dataclass(frozen=True)
class TripFolder:
    """A folder with one Parquet file, or folder of part files, per fleet and month.

    Files may differ in their columns, column naming (`VendorID`), order and numeric types. `read`
    casts the declared columns to their types and keeps all others. A corrupt file fails the job.
    """

    spark: SparkSession
    folder: str

    def names(self) -> list[str]:
        """List the names of the files currently in the folder."""
        return files.list_source_names(self.spark, self.folder)

    def path_of(self, name: str) -> str:
        """Return the path of the named file."""
        return f"{self.folder}/{name}"

    def open(self, name: str) -> DataFrame:
        """Read a single file with its original schema."""
        reader = self.spark.read.option("ignoreCorruptFiles", False)
        return reader.parquet(files.escape_glob(self.path_of(name)))

    def find(self, expected: Sequence[MonthlyFile]) -> list[MonthlyFile]:
        existing = set(self.names())
        return [file for file in expected if file.name() in existing]

    def read(self, fleet: Fleet, names: Sequence[str] | None = None) -> DataFrame:
        declared_df = create_local_dataframe(
            self.spark, [], SCHEMAS[f"{fleet.name}_trips"]
        )
        source_dfs = [with_source_file(df) for df in self.read_unchanged(fleet, names)]
        extra_schema = common_schema(
            df.drop(*declared_df.columns).schema for df in source_dfs
        )
        schema = StructType(declared_df.schema.fields + extra_schema.fields)
        return union_by_name(
            conform_to_schema(df, schema) for df in source_dfs or [declared_df]
        )

    def read_unchanged(
        self, fleet: Fleet, names: Sequence[str] | None = None
    ) -> list[DataFrame]:
        if names is None:
            names = [
                name
                for name in self.names()
                if fnmatchcase(name, f"{fleet.name}_*.parquet")
            ]
        dfs_by_schema = defaultdict(list)
        for name, df in zip(
            names, map_concurrently(self.spark, self.open, names), strict=True
        ):
            dfs_by_schema[df.schema.simpleString()].append(
                df.withColumn(FILE_NAME_COLUMN, F.lit(name))
            )
        return [union_by_name(dfs) for dfs in dfs_by_schema.values()]


def with_source_file(unchanged: DataFrame) -> DataFrame:
    """Rename `read_unchanged` columns to snake case, with the file name as `source_file`."""
    return snake_case_columns(
        unchanged.drop("source_file").withColumnRenamed(FILE_NAME_COLUMN, "source_file")
    )


@dataclass(frozen=True)
class TripArchive:
    """A source backed by the `yellow_trips` and `green_trips` tables, which track `source_file`."""

    spark: SparkSession
    data_dir: str

    def find(self, expected: Sequence[MonthlyFile]) -> list[MonthlyFile]:
        if not expected:
            return []
        source_files = union_by_name(
            self.read(fleet, [file.name() for file in fleet_files]).select(
                F.lit(fleet.name).alias("taxi_type"), "source_file"
            )
            for fleet, fleet_files in group_by_fleet(expected).items()
        )
        existing = set(map(tuple, source_files.distinct().collect()))
        return [file for file in expected if (file.fleet.name, file.name()) in existing]

    def read(self, fleet: Fleet, names: Sequence[str] | None = None) -> DataFrame:
        trips = read_input(self.spark, self.data_dir, f"{fleet.name}_trips")
        return (
            trips
            if names is None
            else trips.filter(F.col("source_file").isin(list(names)))
        )

    def read_unchanged(
        self, fleet: Fleet, names: Sequence[str] | None = None
    ) -> list[DataFrame]:
        return [
            self.read(fleet, names).withColumn(FILE_NAME_COLUMN, F.col("source_file"))
        ]
