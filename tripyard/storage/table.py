"""A folder-based Parquet table, written with Spark's native append and partition overwrite.

    <path>/data/         plain Parquet, in `part=<label>` folders if the table is partitioned
    <path>/table.json    the schema and partition spec
    <path>/pending.json  points to the staging folder of an in-progress rewrite

Plain Parquet has no locking, so a table supports only one writer at a time.
"""

import json
import secrets
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripyard.periods import Interval
from tripyard.session import map_concurrently
from tripyard.storage import files
from tripyard.storage.scratch import TempFolder, create_scratch_folder

_PARTITION_COLUMN = "part"
_NULL_PARTITION = "none"
_SINGLE_PARTITION = "all"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"

# Length of the "yyyy-MM-dd HH:mm:ss" prefix that identifies a period at each grain.
GRAIN_WIDTHS = {"year": 4, "month": 7, "day": 10, "hour": 13}


@dataclass(frozen=True)
class Layout:
    """Partitions a table by a SQL expression, truncated to a time `grain` if one is given."""

    source: str
    grain: str | None = None

    def __post_init__(self) -> None:
        if self.grain and self.grain not in GRAIN_WIDTHS:
            raise ValueError(
                f"unknown grain {self.grain!r}; choose from {list(GRAIN_WIDTHS)}"
            )

    def label(self) -> Column:
        """Return an expression for each row's partition label."""
        value = F.expr(self.source)
        if self.grain:
            # Dates are faster to format than timestamps.
            time_value = value if self.grain == "hour" else value.cast("date")
            label_expr = F.substring(
                time_value.cast("string"), 1, GRAIN_WIDTHS[self.grain]
            )
        else:
            label_expr = F.nullif(value.cast("string"), F.lit(""))
        return F.coalesce(label_expr, F.lit(_NULL_PARTITION))

    def label_of(self, value: object) -> str:
        """Return the partition label for a value."""
        return str(value)[: GRAIN_WIDTHS.get(self.grain)]


class Table:
    """A Parquet table with a stored schema and an optional partition spec.

    `layout` applies when the table is created or replaced; otherwise the stored spec is used.
    An unpartitioned table behaves as a single partition. Writes rebalance rows to produce
    well-sized files per partition. To skip that shuffle for already clustered data, set `clustered`
    to True for all rows, or to a predicate that selects the clustered ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.data_path = f"{self.path}/data"
        self._wanted_layout = layout
        self._definition: dict | None = None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        if self._definition is None:
            pending = self._read_json("pending.json") or {}
            self._definition = pending.get("definition") or self._read_json(
                "table.json"
            )
        return self._definition is not None

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(self._definition["schema"])

    @property
    def layout(self) -> Layout | None:
        if not self.exists():
            return self._wanted_layout
        stored_layout = self._definition["layout"]
        return Layout(**stored_layout) if stored_layout else None

    def create_if_absent(self, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._store(self._described(parsed_schema, self.layout))

    def add_columns(self, schema: StructType) -> None:
        """Add any columns of `schema` missing from the table. They are null in existing rows."""
        self.create_if_absent(schema)
        self.recover()
        if new_fields := [
            field for field in schema if field.name not in self.schema.names
        ]:
            self._store(
                self._described(
                    StructType(self.schema.fields + new_fields), self.layout
                )
            )

    def has_files(self) -> bool:
        """Return whether the table has data files or a pending write."""
        return bool(
            files.find_any_entry(self.spark, self.data_path)
            or self._read_json("pending.json")
        )

    def partitions(self, candidates: Collection[str] | None = None) -> set[str]:
        """Return existing partition labels, checking only `candidates` if they are given."""
        roots = [self.data_path]
        if pending := self._read_json("pending.json"):
            roots.append(f"{self.path}/{pending['folder']}")
        return {label for root in roots for label in self._folders(root, candidates)}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition labels of the rows in `df`."""
        if not self.layout:
            return {_SINGLE_PARTITION}
        return {row[0] for row in df.select(self._label()).distinct().collect()}

    def rows_per_partition(self, df: DataFrame) -> dict[str, int]:
        """Count the rows in `df` by partition label."""
        return dict(df.groupBy(self._label()).count().collect())

    def within(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter `df` to the rows that belong to the given partitions."""
        return df.filter(self._label().isin(list(partitions)))

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by partition label, splitting large partitions across tasks."""
        if not self.layout:
            return df
        return (
            df.withColumn(_PARTITION_COLUMN, self._label())
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def partitions_in(self, *intervals: Interval) -> set[str]:
        """Return the labels of existing partitions that may overlap any of the intervals."""
        layout = self.layout
        if not (layout and layout.grain):
            return self.partitions()
        bounds = [
            (layout.label_of(interval.start), layout.label_of(interval.last))
            for interval in intervals
        ]
        return {
            label
            for label in self.partitions()
            if any(lower <= label <= upper for lower, upper in bounds)
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        pending = self._read_json("pending.json")
        if not pending:
            return self._scan(self.data_path, partitions)
        selected_partitions = self.partitions(partitions)
        committed_df = self._scan(
            self.data_path, selected_partitions.difference(pending["outdated"])
        )
        return committed_df.unionByName(
            self._scan(f"{self.path}/{pending['folder']}", selected_partitions)
        )

    def read_during(self, *intervals: Interval) -> DataFrame:
        """Read the partitions that may overlap any of the intervals."""
        return self.read(self.partitions_in(*intervals))

    def append(self, df: DataFrame, *, clustered: bool | Column = False) -> None:
        """Append `df` without reading the existing rows."""
        self.create_if_absent(df.schema)
        self.recover()
        self._write(df, self.data_path, "append", clustered)

    def replace(self, df: DataFrame, *, clustered: bool | Column = False) -> None:
        """Replace the schema and all rows. If computing `df` fails, the table is unchanged."""
        self.stage_replacement(df, clustered=clustered)()

    def stage_replacement(
        self, df: DataFrame, *, clustered: bool | Column = False
    ) -> Callable[[], None]:
        """Write `df` to a staging folder and return a callback that commits the replacement."""
        self.recover()
        new_table = Table(self.spark, self.path)
        new_table._definition = self._described(
            df.schema, self._wanted_layout or self.layout
        )
        staging_folder = new_table._stage(df, clustered)

        def commit() -> None:
            self._definition = new_table._definition
            self._swap(
                staging_folder,
                self._folders(self.data_path),
                definition=self._definition,
            )

        return commit

    def truncate(self) -> None:
        """Delete all rows and keep the schema."""
        self.replace(self._scan(self.data_path, ()))

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        *,
        clustered: bool | Column = False,
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate the rest of `partitions`.

        `df` must not read from this table; use `rewrite_partitions` in that case.
        """
        self.create_if_absent(df.schema)
        self.recover()
        self._overwrite(df, partitions, clustered)

    def rewrite_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        *,
        clustered: bool | Column = False,
    ) -> None:
        """Like `overwrite_partitions`, for a DataFrame derived from this table after `recover`.

        Partitions are swapped one at a time, so a crash midway would lose data. The new contents
        are therefore staged in full first. From then on readers use the staged files, and the next
        writer completes the swap if this one is interrupted.
        """
        staging_folder = self._stage(df, clustered)
        self._swap(staging_folder, {*partitions, *self._folders(staging_folder.path)})

    def recover(self) -> None:
        """Complete any pending write: truncate outdated partitions and move in the staged files."""
        if not (pending := self._read_json("pending.json")):
            return
        if pending["outdated"]:
            is_full_replace = "definition" in pending
            outdated_folders = self._folders(
                self.data_path, pending["outdated"]
            ).values()
            map_concurrently(
                self.spark,
                self._empty,
                [self.data_path] if is_full_replace else outdated_folders,
            )
            self._note(pending | {"outdated": []})
        files.move_entries(
            self.spark, f"{self.path}/{pending['folder']}", self.data_path
        )
        if "definition" in pending:
            self._store(pending["definition"])
        self._note({})

    def _stage(self, df: DataFrame, clustered: bool | Column) -> TempFolder:
        staging_folder = TempFolder(self.spark, self.path, "staged")
        try:
            self._write(df, staging_folder.path, "append", clustered)
        except Exception:
            staging_folder.remove()
            raise
        return staging_folder

    def _swap(
        self,
        staging_folder: TempFolder,
        outdated_partitions: Collection[str],
        **metadata: dict,
    ) -> None:
        self._note(
            {
                "folder": staging_folder.name,
                "outdated": sorted(outdated_partitions),
                **metadata,
            }
        )
        self.recover()
        staging_folder.remove()

    def _note(self, pending: dict) -> None:
        files.write_text_file(
            self.spark, f"{self.path}/pending.json", json.dumps(pending)
        )

    def _label(self) -> Column:
        return self.layout.label() if self.layout else F.lit(_SINGLE_PARTITION)

    def _read_json(self, name: str) -> dict | None:
        text = files.read_text_file(self.spark, f"{self.path}/{name}")
        return json.loads(text) if text else None

    def _described(self, schema: StructType, layout: Layout | None) -> dict:
        if not self.exists() and files.find_any_entry(self.spark, self.data_path):
            raise FileExistsError(
                f"{self.data_path} holds files that belong to no table"
            )
        return {
            "schema": schema.toNullable().jsonValue(),
            "layout": layout and asdict(layout),
        }

    def _store(self, definition: dict) -> None:
        self._definition = definition
        files.make_folder(self.spark, self.data_path)
        files.write_text_file(
            self.spark, f"{self.path}/table.json", json.dumps(definition)
        )

    def _folders(
        self, root: str, candidates: Collection[str] | None = None
    ) -> dict[str, str]:
        """Map partition labels to their folders under `root`, optionally limited to `candidates`."""
        if not self.layout:
            folders = (
                {_SINGLE_PARTITION: root}
                if files.find_any_entry(self.spark, root)
                else {}
            )
        elif candidates is None:
            names = files.list_names(self.spark, root)
            folders = {
                unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")): f"{root}/{name}"
                for name in names
            }
        else:
            get_folder_name = partial(
                files.partition_folder, self.spark, _PARTITION_COLUMN
            )
            paths = (
                (label, f"{root}/{get_folder_name(label)}") for label in candidates
            )
            return {
                label: path for label, path in paths if files.exists(self.spark, path)
            }
        return {
            label: path
            for label, path in folders.items()
            if candidates is None or label in candidates
        }

    def _scan(self, root: str, partitions: Collection[str] | None) -> DataFrame:
        schema = self.schema
        if partitions is not None:
            paths = sorted(self._folders(root, partitions).values())
            return self.spark.read.schema(schema).parquet(
                *map(files.escape_glob, paths)
            )
        partition_fields = (
            [StructField(_PARTITION_COLUMN, StringType())] if self.layout else []
        )
        reader = self.spark.read.schema(StructType(schema.fields + partition_fields))
        return reader.parquet(files.escape_glob(root)).to(schema)

    def _write(
        self, df: DataFrame, root: str, mode: str, clustered: bool | Column
    ) -> None:
        """Write `df` in `append` mode, or in `static` or `dynamic` partition overwrite mode."""
        schema = self.schema
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(
                f"{self.path} has the columns {schema.names}, not {df.columns}"
            )
        if isinstance(clustered, Column):
            unclustered_df = df.filter(~clustered.eqNullSafe(True))
            df = df.filter(clustered).union(self.cluster(unclustered_df))
        elif not clustered:
            df = self.cluster(df)
        df = df.to(schema)
        if self.layout:
            writer = df.withColumn(_PARTITION_COLUMN, self._label()).write.partitionBy(
                _PARTITION_COLUMN
            )
        else:
            writer = df.write
        if mode == "append":
            # With the default attempt ID, this job would also commit task output left by a killed job.
            writer.option(_ATTEMPT_ID_KEY, secrets.randbits(31)).parquet(
                root, mode="append"
            )
        else:
            writer.option("partitionOverwriteMode", mode).parquet(
                root, mode="overwrite"
            )

    def _overwrite(
        self, df: DataFrame, partitions: Collection[str], clustered: bool | Column
    ) -> None:
        if not self.layout:
            self._write(df, self.data_path, "static", clustered)
            return
        folders = self._folders(self.data_path, partitions).values()
        old_files = {
            folder: files.find_any_entry(self.spark, folder) for folder in folders
        }
        self._write(df, self.data_path, "dynamic", clustered)
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        for folder, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                self._empty(folder)

    def _empty(self, folder: str) -> None:
        """Truncate one partition or the whole table by overwriting it with an empty DataFrame."""
        if folder == self.data_path:
            self._write(self._scan(folder, ()), folder, "static", clustered=True)
        else:
            self._scan(folder, ()).write.parquet(folder, mode="overwrite")


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at `path`, falling back to plain Parquet if no table exists there."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def create_scratch_table(
    spark: SparkSession, name: str, layout: Layout | None = None
) -> Table:
    """Return a table in a new scratch folder that is deleted when the application exits."""
    return Table(spark, create_scratch_folder(spark, name), layout)
