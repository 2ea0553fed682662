"""Line-based CSV reading and writing, so that every line can be traced to its source.

A *file* is either a single physical file or a folder of part files that share the same header.
Either may be compressed.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from csv import reader as csv_reader
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import evaluate_once
from tripyard.functions.csv_fields import Field, FieldType, parse_line
from tripyard.functions.naming import snake_case, snake_case_names
from tripyard.operators.frames import broadcast_if_small, union_by_name
from tripyard.session import core_count
from tripyard.storage import files
from tripyard.storage.scratch import materialize

REJECT_COLUMNS = ("file_name", "line_no", "line_text", "reason", "bad_column")

MIN_LINES_PER_PART = 50_000
MAX_LINES_PER_PART = 2_000_000

_GZIP_SUFFIX = ".gz"


class MalformedRecordsError(Exception):
    """Raised when a load in strict mode encounters a malformed line."""


@dataclass(frozen=True)
class CsvFormat:
    """A CSV schema whose columns are mapped to fields by position or by header name.

    When mapping by name, columns missing from the header are null, and fields that are not in the
    schema are still validated against the `undeclared` type.
    """

    columns: Mapping[str, FieldType]
    by_name: bool = False
    undeclared: FieldType = FieldType.TEXT

    def fields(self, header: str | None) -> list[Field]:
        """Return the typed fields of `header`, or the declared columns in order if it is None."""
        if header is None:
            return [Field(*column) for column in self.columns.items()]
        names = next(csv_reader([header]), None) or [""]
        return [
            Field(name, self.columns.get(snake_case(name), self.undeclared))
            for name in names
        ]


def group_files_by_header(headers: Mapping[str, str]) -> dict[str | None, list[str]]:
    """Group file names by header line. Return a single empty group if there are no files."""
    groups = defaultdict(list)
    for name, header in headers.items():
        groups[header].append(name)
    return dict(groups) or {None: []}


def parse_lines(
    lines: DataFrame, csv_format: CsvFormat, header: str | None = None
) -> DataFrame:
    """Parse valid lines into typed columns, and set `reason` and `bad_column` on malformed ones.

    Raises `ValueError` if two header fields have the same name in snake case.
    """
    fields = csv_format.fields(header)
    columns = snake_case_names(field.name for field in fields)
    values_by_name = {
        column: F.col("_parsed.values")[str(i)] for i, column in enumerate(columns)
    }
    typed_columns = (
        values_by_name.get(name, F.lit(None)).cast(field_type.spark_type).alias(name)
        for name, field_type in csv_format.columns.items()
    )
    parsed = evaluate_once(parse_line(F.col("line_text"), fields, header))
    return lines.withColumn("_parsed", parsed).select(
        *lines.columns, "_parsed.reason", "_parsed.bad_column", *typed_columns
    )


@dataclass(frozen=True)
class CsvFolder:
    """A folder of CSV files with headers, identified by file name without any `.gz` suffix."""

    spark: SparkSession
    path: str

    def names(self) -> list[str]:
        """List the names of the files currently in the folder."""
        return list(self._stored())

    def headers(self, names: Sequence[str]) -> dict[str, str]:
        """Return the header line of each named file."""
        return dict(zip(names, map(self._header, self._paths(names)), strict=True))

    def lines(self, names: Sequence[str]) -> DataFrame:
        """Return `file_name`, `line_no` and `line_text` per line, excluding the header (line 1)."""
        numbered = self._numbered(materialize(self._scan(names), "csv"))
        return numbered.select("file_name", "line_no", "line_text")

    def read(
        self, names: Sequence[str], csv_format: CsvFormat, **derived: Column
    ) -> DataFrame:
        """Read and parse files with `parse_lines`, keeping `line_text` only for malformed lines.

        Decompression, parsing and the `derived` columns are computed in a single pass. Downstream
        actions read a materialized columnar copy.
        """
        groups = (
            group_files_by_header(self.headers(names))
            if csv_format.by_name
            else {None: names}
        )
        parsed = union_by_name(
            parse_lines(self._scan(group), csv_format, header)
            for header, group in groups.items()
        )
        parsed = parsed.withColumn(
            "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
        )
        numbered = self._numbered(materialize(parsed.withColumns(derived), "csv"))
        return numbered.select(*REJECT_COLUMNS, *csv_format.columns, *derived)

    def _scan(self, names: Sequence[str]) -> DataFrame:
        """Read all lines, including headers, with their part file, split offset and ordering ID."""
        paths = self._paths(names)
        gzip_paths = [
            p
            for p in paths
            if p.endswith(_GZIP_SUFFIX) and files.is_file(self.spark, p)
        ]
        lines = self._text([path for path in paths if path not in gzip_paths])
        # Gzip is not splittable, so one task decompresses each file. Rebalance to parse in parallel.
        return (
            lines.union(self._text(gzip_paths).hint("rebalance", "_serial"))
            if gzip_paths
            else lines
        )

    def _text(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.text([files.escape_glob(path) for path in paths]).select(
            F.col("_metadata.file_path").alias("_part"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_serial"),
            F.col("value").alias("line_text"),
        )

    def _numbered(self, lines: DataFrame) -> DataFrame:
        """Drop each part file's header and assign line numbers from per-split line counts."""
        split_keys = ["_part", "_split"]
        stored_name = files.extract_entry_name(self.spark, self.path, "_part")
        header_count = (F.col("_split") == 0).cast("int")
        file_window = Window.partitionBy("file_name").orderBy(
            F.length("_part"), *split_keys
        )
        running_total = F.sum("lines").over(file_window)
        split_offsets = (
            lines.groupBy(*split_keys)
            .agg(
                (F.count("*") - header_count).alias("lines"),
                (F.min("_serial") + header_count).alias("_first"),
            )
            .withColumn(
                "file_name", F.regexp_replace(stored_name, rf"\{_GZIP_SUFFIX}\z", "")
            )
            .select(
                *split_keys,
                "file_name",
                "_first",
                (running_total - F.col("lines")).alias("_before"),
            )
        )
        index_in_split = F.col("_serial") - F.col("_first")
        return (
            lines.join(
                broadcast_if_small(materialize(split_offsets, "splits")), split_keys
            )
            .filter(index_in_split >= 0)
            .withColumn("line_no", F.col("_before") + index_in_split + 2)
        )

    def _stored(self) -> dict[str, str]:
        stored_names = files.list_source_names(self.spark, self.path)
        return {
            name.removesuffix(_GZIP_SUFFIX): f"{self.path}/{name}"
            for name in stored_names
        }

    def _paths(self, names: Sequence[str]) -> list[str]:
        paths_by_name = self._stored()
        if missing := [name for name in names if name not in paths_by_name]:
            raise FileNotFoundError(f"{self.path} has no {', '.join(missing)}")
        return [paths_by_name[name] for name in names]

    def _header(self, path: str) -> str:
        part = (
            path
            if files.is_file(self.spark, path)
            else files.find_any_entry(self.spark, path)
        )
        return files.read_first_line(self.spark, part) if part else ""


def get_rejected_lines(parsed: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return malformed lines with their rejection reasons. With `strict`, raise if any exist."""
    rejected = parsed.filter(F.isnotnull("reason")).select(*REJECT_COLUMNS)
    if strict and (row := rejected.orderBy("file_name", "line_no").first()):
        location = f" in {row.bad_column}" if row.bad_column else ""
        raise MalformedRecordsError(
            f"{row.file_name}, line {row.line_no}: {row.reason}{location}"
        )
    return rejected


def compute_lines_per_part(spark: SparkSession, total_lines: int) -> int:
    """Compute the lines per part file that would use all cores, clamped to the part size limits."""
    lines_per_core = total_lines // core_count(spark)
    return min(max(lines_per_core, MIN_LINES_PER_PART), MAX_LINES_PER_PART)


def write_csv_parts(
    lines: DataFrame,
    targets: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    *,
    lines_per_part: int = MAX_LINES_PER_PART,
) -> None:
    """Write raw lines as gzip files, overwriting only the affected partitions under `path`.

    `lines` has `file_name`, `line_no` and `line_text`. `targets` has one row per output file, with
    `file_name`, `header_text` and the `partition_columns`. Gzip is not splittable, so each file is
    written as multiple parts that can be read in parallel. Each part starts with the header, and
    parts are numbered in line order.
    """
    blocks = lines.withColumn("block", F.floor(F.col("line_no") / lines_per_part))
    running_total = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    part_index = F.floor((running_total - F.col("count")) / lines_per_part)
    # The write plan has one row per block of lines and assigns each part file to its own task.
    write_plan = materialize(
        targets.join(blocks.groupBy("file_name", "block").count(), "file_name", "left")
        .withColumn("part", part_index)
        .withColumn(
            "task", F.dense_rank().over(Window.orderBy("file_name", "part")) - 1
        ),
        "parts",
    )
    headers = write_plan.select(
        *partition_columns, "task", F.col("header_text").alias("line_text")
    ).distinct()
    data_lines = blocks.join(write_plan, ["file_name", "block"]).select(
        *headers.columns, "line_no"
    )
    (
        data_lines.unionByName(headers, allowMissingColumns=True)
        .repartitionById(max(headers.count(), 1), "task")
        .sortWithinPartitions(*partition_columns, F.asc_nulls_first("line_no"))
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .options(
            partitionOverwriteMode="dynamic", compression="gzip", maxRecordsPerFile=0
        )
        .mode("overwrite")
        .text(path)
    )
