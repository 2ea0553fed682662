"""Load monthly CSV files, matching columns by header name, and audit the rejected lines."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.dataset import read_input
from tripyard.fleets import GREEN, YELLOW, Fleet, fleet_named
from tripyard.functions.columns import evaluate_once
from tripyard.functions.csv_fields import FieldType, parse_line
from tripyard.operators.frames import (
    MAX_BROADCAST_ROWS,
    repartition_if_few_splits,
    union_by_name,
)
from tripyard.periods import Month
from tripyard.plans.ingestion.csv_formats import named_format
from tripyard.session import run_concurrently
from tripyard.sources.csv_files import (
    CsvFolder,
    CsvFormat,
    group_files_by_header,
    get_rejected_lines,
)
from tripyard.sources.trip_files import (
    MonthlyFile,
    list_expected_files,
    report_missing_files,
)
from tripyard.storage.scratch import materialize
from tripyard.storage.table import Table, create_scratch_table

_LINES_PER_CHUNK = 1000


def ingest_csv_months(
    source: CsvFolder,
    year: int,
    months: Iterable[int],
    target: Table,
    quarantine: Table,
    *,
    taxi_type: str = "green",
    strict: bool = False,
) -> list[MonthlyFile]:
    """Overwrite `target` with a fleet's CSV files for the given months, and return the missing files.

    If every file is missing, the load fails and `target` is left unchanged.
    """
    available_names = source.names()
    expected_files = list_expected_files(
        [taxi_type], [Month(year, month) for month in months]
    )
    found_files = [
        file for file in expected_files if file.name("csv") in available_names
    ]
    if not found_files:
        raise FileNotFoundError(
            f"{source.path} has none of the {taxi_type} files asked for"
        )
    file_names = [file.name("csv") for file in found_files]
    ingest_csv_files(
        source, file_names, fleet_named(taxi_type), target, quarantine, strict=strict
    )
    return report_missing_files(expected_files, found_files)


def ingest_csv_files(
    source: CsvFolder,
    file_names: Sequence[str],
    fleet: Fleet,
    target: Table,
    quarantine: Table,
    *,
    strict: bool = False,
) -> None:
    """Overwrite `target` with the files' valid lines and `quarantine` with the invalid ones.

    `row_index` is a line's position among the valid lines of its file. Empty lines are skipped.
    With `strict`, an invalid line fails the load before either table is modified.
    """
    csv_format = named_format(fleet)
    parsed = source.read(file_names, csv_format)
    rejected = get_rejected_lines(
        parsed.filter(F.col("reason") != "empty_line"), strict=strict
    )
    run_concurrently(
        target.spark,
        lambda: target.replace(
            index_valid_lines(parsed).select(
                "file_name", "row_index", *csv_format.columns
            )
        ),
        lambda: quarantine.replace(rejected),
    )


def index_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines with a `row_index`, computed without sorting them.

    Line numbers are contiguous and start at 2, so the index can be derived from each chunk's
    invalid line numbers and the count of invalid lines in earlier chunks.
    """
    is_invalid = F.isnotnull("reason")
    line_no = F.col("line_no")
    chunked = parsed.withColumn("chunk", F.floor(line_no / _LINES_PER_CHUNK))
    running_invalid_count = F.sum(F.size("bad")).over(
        Window.partitionBy("file_name").orderBy("chunk")
    )
    invalid_line_nos = F.collect_list(F.when(is_invalid, line_no)).alias("bad")
    chunks = chunked.groupBy("file_name", "chunk").agg(invalid_line_nos)
    chunks = materialize(
        chunks.withColumn("bad_so_far", running_invalid_count), "bad-lines"
    )
    if chunks.select(F.explode_outer("bad")).count() <= MAX_BROADCAST_ROWS:
        chunks = F.broadcast(chunks)
    preceding_invalid_count = F.col("bad_so_far") - F.size(
        F.filter("bad", lambda x: x > line_no)
    )
    valid_lines = chunked.filter(~is_invalid).join(chunks, ["file_name", "chunk"])
    return valid_lines.withColumn("row_index", line_no - 2 - preceding_invalid_count)


def find_rejected_lines(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return the lines of either fleet's files that a typed load would reject, with the reason."""
    columns = {**named_format(YELLOW).columns, **named_format(GREEN).columns}
    combined_format = CsvFormat(columns, by_name=True, undeclared=FieldType.DECIMAL)

    def find_rejects_for_header(header: str | None, file_names: list[str]) -> DataFrame:
        parsed = parse_line(F.col("line_text"), combined_format.fields(header), header)
        file_lines = repartition_if_few_splits(
            lines.filter(F.col("file_name").isin(file_names)), "file_name", "line_no"
        )
        return get_rejected_lines(
            file_lines.withColumn("line", evaluate_once(parsed)).select("*", "line.*")
        )

    return union_by_name(
        find_rejects_for_header(header, file_names)
        for header, file_names in group_files_by_header(headers).items()
    )


def csv_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarantine table of all invalid CSV lines, with the reason and the failing column.

    Run it before a load to preview rejections, or to tell a vendor what to fix.
    """
    headers_by_file = dict(read_input(spark, data_dir, "csv_headers").collect())
    quarantine = create_scratch_table(spark, "csv-rejects")
    quarantine.replace(
        find_rejected_lines(read_input(spark, data_dir, "csv_lines"), headers_by_file)
    )
    return quarantine.read()
