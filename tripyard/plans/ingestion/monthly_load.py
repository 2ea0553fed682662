"""Idempotent loads of monthly CSV files into one table per fleet.

Each line is fingerprinted and inserted unless that fingerprint was loaded from an earlier file.
Existing rows are never updated, and reloading a file inserts nothing.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import Fleet, fleet_named
from tripyard.functions.fingerprint import fingerprint, fingerprint_fields
from tripyard.operators.dedup import prefer_lowest, deduplicate_by_key
from tripyard.operators.frames import union_by_name
from tripyard.periods import Month
from tripyard.plans.ingestion.csv_formats import positional_format
from tripyard.session import create_local_dataframe, map_concurrently, run_concurrently
from tripyard.sources.csv_files import CsvFolder, get_rejected_lines
from tripyard.sources.trip_files import (
    MonthlyFile,
    group_by_fleet,
    list_expected_files,
    report_missing_files,
)
from tripyard.storage.scratch import materialize
from tripyard.storage.strategies import insert_new_rows
from tripyard.storage.table import Layout, Table

_KEY = ("unique_row_id",)
_COUNT_COLUMNS = ("rejected", "skipped", "inserted")
_LOAD_AUDIT_SCHEMA = (
    "file_name string, rejected bigint, skipped bigint, inserted bigint"
)


@dataclass(frozen=True)
class MonthlyLoader:
    """Loads the files in `source` into tables under `destination`.

    `strict` fails the load on an invalid line instead of writing it to the quarantine table.
    `drop_repeats` also deduplicates by fingerprint within each file.
    `separator` delimits the fingerprint fields and must not change between loads of a table.
    """

    spark: SparkSession
    source: str
    destination: str
    strict: bool = False
    drop_repeats: bool = False
    separator: str = ""
    grain: str = "month"

    def trips(self, fleet: Fleet) -> Table:
        """Return the fleet's trips table. Rows with the same fingerprint share a partition."""
        partition_spec = Layout(
            f"coalesce({fleet.pickup}, {fleet.dropoff})", self.grain
        )
        return Table(
            self.spark, f"{self.destination}/{fleet.name}_tripdata", partition_spec
        )

    def quarantine(self, fleet: Fleet) -> Table:
        """Return the fleet's table of lines rejected by the latest load of each file."""
        return Table(
            self.spark, f"{self.destination}/{fleet.name}_rejects", Layout("file_name")
        )

    def ledger(self, fleet: Fleet) -> Table:
        """Return the fleet's audit table, with line counts for each fully backfilled file."""
        return Table(self.spark, f"{self.destination}/{fleet.name}_backfilled")

    def load_month(self, taxi_type: str, year: int, month: int) -> None:
        """Load one month's file, which must exist."""
        fleet = fleet_named(taxi_type)
        self.load_files(fleet, [fleet.file_name(Month(year, month), "csv")])

    def load_files(self, fleet: Fleet, file_names: Sequence[str]) -> DataFrame:
        """Load files in one batch, equivalent to loading them sequentially in name order.

        Returns all parsed lines, both valid and rejected.
        """
        csv_format = positional_format(fleet)
        row_id = fingerprint(
            *fingerprint_fields(fleet.pickup, fleet.dropoff), separator=self.separator
        )
        lines = CsvFolder(self.spark, self.source).read(
            file_names, csv_format, unique_row_id=row_id
        )
        rejected = get_rejected_lines(lines, strict=self.strict)
        trips = lines.filter(F.isnull("reason")).select(
            "unique_row_id", F.col("file_name").alias("filename"), *csv_format.columns
        )
        run_concurrently(
            self.spark,
            lambda: insert_new_rows(
                self.trips(fleet), self._first_copies(trips, file_names), _KEY
            ),
            lambda: self.quarantine(fleet).overwrite_partitions(rejected, file_names),
        )
        return lines

    def _first_copies(self, trips: DataFrame, file_names: Sequence[str]) -> DataFrame:
        if self.drop_repeats:
            return deduplicate_by_key(trips, _KEY, prefer=[prefer_lowest("filename")])
        return _deduplicate_across_files(trips) if len(file_names) > 1 else trips

    def backfill(
        self, taxi_types: Iterable[str], start_month: Month, end_month: Month
    ) -> DataFrame:
        """Load the months in an inclusive range that are not yet backfilled, and report line counts.

        Returns one row per fleet and month with its status (`loaded` or `missing`) and the number
        of lines `rejected`, `skipped` as duplicates of an earlier month, and `inserted`.
        """
        expected_files = list_expected_files(taxi_types, start_month.through(end_month))
        available_names = CsvFolder(self.spark, self.source).names()
        found_files = [
            file for file in expected_files if file.name("csv") in available_names
        ]
        report_missing_files(expected_files, found_files)

        def backfill_fleet(fleet: Fleet) -> DataFrame:
            return self._catch_up(
                fleet, [file for file in found_files if file.fleet == fleet]
            )

        audit_records = union_by_name(
            map_concurrently(self.spark, backfill_fleet, group_by_fleet(expected_files))
        )
        expected_months = create_local_dataframe(
            self.spark,
            [
                (file.fleet.name, str(file.month), file.name("csv"))
                for file in expected_files
            ],
            "taxi_type string, file_month string, file_name string",
        )
        return expected_months.join(audit_records, "file_name", "left").select(
            "taxi_type",
            "file_month",
            F.when(F.isnull("inserted"), "missing").otherwise("loaded").alias("status"),
            *(F.coalesce(column, F.lit(0)).alias(column) for column in _COUNT_COLUMNS),
        )

    def _catch_up(self, fleet: Fleet, files: list[MonthlyFile]) -> DataFrame:
        """Load and record the files not yet in the fleet's audit table, and return its contents."""
        audit_table = self.ledger(fleet)
        audit_table.create_if_absent(_LOAD_AUDIT_SCHEMA)
        completed_names = {
            row.file_name for row in audit_table.read().select("file_name").collect()
        }
        pending_names = [
            file.name("csv")
            for file in files
            if file.name("csv") not in completed_names
        ]
        if pending_names:
            lines = self.load_files(fleet, pending_names)
            # Count stored rows rather than this run's inserts, so a retry gives the same counts
            # after a failure between the insert and the audit write.
            stored_trips = (
                self.trips(fleet).read().filter(F.col("filename").isin(pending_names))
            )
            audit_table.append(_line_counts(pending_names, lines, stored_trips))
        return audit_table.read()


def _deduplicate_across_files(trips: DataFrame) -> DataFrame:
    """Drop rows whose fingerprint appears in an earlier file. Duplicates within a file are kept."""
    duplicate_keys = (
        trips.groupBy(F.col("unique_row_id").alias("resent_id"))
        .agg(
            F.min("filename").alias("first_file"), F.max("filename").alias("last_file")
        )
        .filter(F.col("first_file") < F.col("last_file"))
    )
    is_later_duplicate = (F.col("unique_row_id") == F.col("resent_id")) & (
        F.col("filename") > F.col("first_file")
    )
    return trips.join(
        materialize(duplicate_keys, "resent"), is_later_duplicate, "left_anti"
    )


def _line_counts(
    file_names: list[str], lines: DataFrame, stored_trips: DataFrame
) -> DataFrame:
    status_flags = union_by_name(
        [
            create_local_dataframe(
                lines.sparkSession, [(name,) for name in file_names], "file_name string"
            ),
            lines.select("file_name", F.isnull("reason").alias("is_good")),
            stored_trips.select(
                F.col("filename").alias("file_name"), F.lit(True).alias("is_stored")
            ),
        ]
    )
    return status_flags.groupBy("file_name").agg(
        F.count_if(~F.col("is_good")).alias("rejected"),
        (F.count_if("is_good") - F.count("is_stored")).alias("skipped"),
        F.count("is_stored").alias("inserted"),
    )
