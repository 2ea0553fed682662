"""Write strategies for loading incoming rows into a table.

Each strategy reads and rewrites only the affected partitions. Key-based strategies therefore
require partitioning derived from the key, so that equal keys share a partition. They evaluate
`rows` more than once, so expensive inputs should be cached or materialized.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.functions.columns import all_of
from tripyard.operators.frames import (
    MAX_BROADCAST_ROWS,
    common_schema,
    conform_to_schema,
    join_null_safe,
)
from tripyard.periods import Interval
from tripyard.storage.table import Table

# Takes the existing and incoming rows for a key, as structs, and returns the column updates.
Merge = Callable[[Column, Column], dict[str, Column]]


def find_new_rows(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in the table, using null-safe equality.

    If few incoming rows fall in existing partitions, their key hashes are broadcast to avoid
    shuffling the table. Otherwise both the existing keys and the incoming rows are shuffled.
    """
    table.recover()
    affected_partitions, overlap_count = _get_partition_overlap(table, rows)
    if not affected_partitions:
        return rows
    existing_keys_df = table.read(affected_partitions).select(*keys)
    if overlap_count <= MAX_BROADCAST_ROWS:
        hashes_df = (
            table.within(rows, affected_partitions)
            .select(F.xxhash64(*keys).alias("_hash"))
            .distinct()
        )
        existing_keys_df = existing_keys_df.join(
            F.broadcast(hashes_df), F.xxhash64(*keys) == F.col("_hash"), "left_semi"
        )
    return _anti_join_keys(rows, existing_keys_df)


def insert_new_rows(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows returned by `find_new_rows`, leaving existing rows unchanged."""
    table.append(find_new_rows(table, rows, keys))


def _get_partition_overlap(table: Table, rows: DataFrame) -> tuple[set[str], int]:
    """Return the existing partitions that `rows` fall in and their total incoming row count."""
    incoming_counts = table.rows_per_partition(rows) if table.has_files() else {}
    affected_partitions = table.partitions(incoming_counts)
    return affected_partitions, sum(
        incoming_counts[label] for label in affected_partitions
    )


def _anti_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys_df`, using null-safe equality.

    Keys are deduplicated before the shuffle, and adaptive query execution splits skewed partitions.
    """
    return join_null_safe(rows, keys_df.distinct(), keys_df.columns, "left_anti")


def upsert(
    table: Table, rows: DataFrame, keys: Sequence[str], merge: Merge | None = None
) -> None:
    """Update existing rows and insert new ones, matching keys with null-safe equality.

    Keys must be unique in `rows`. For matched rows, `merge` can compute columns from the existing
    and incoming versions; all other columns take the incoming value, even if it is null.
    """
    table.recover()
    if not table.has_files():
        table.append(rows)
    elif affected_partitions := table.partitions_of(rows):
        table.rewrite_partitions(
            _merged(table.read(affected_partitions), rows, keys, merge),
            affected_partitions,
        )


def _merged(
    existing_df: DataFrame, rows: DataFrame, keys: Sequence[str], merge: Merge | None
) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    join_condition = all_of(F.equal_null(old[key], new[key]) for key in keys)
    joined_df = existing_df.select(F.struct("*").alias("old")).join(
        rows.select(F.struct("*").alias("new")), join_condition, "full"
    )
    updates = merge(old, new) if merge else {}

    def merge_column(name: str) -> Column:
        unmatched_value = F.when(new.isNull(), old[name]).when(old.isNull(), new[name])
        return unmatched_value.otherwise(updates.get(name, new[name])).alias(name)

    return joined_df.select(*map(merge_column, rows.columns))


def delete_insert(table: Table, rows: DataFrame, key: str) -> None:
    """Delete the existing rows whose `key` occurs in `rows`, then insert all of `rows`.

    As in SQL, null keys never match. If few incoming rows fall in existing partitions, their keys
    are broadcast to avoid shuffling the existing rows.
    """
    table.recover()
    affected_partitions, overlap_count = _get_partition_overlap(table, rows)
    if not affected_partitions:
        table.append(rows)
        return
    keys_df = (
        table.within(rows, affected_partitions).select(key).filter(F.isnotnull(key))
    )
    if overlap_count <= MAX_BROADCAST_ROWS:
        retained_df = table.read(affected_partitions).join(
            F.broadcast(keys_df.distinct()), key, "left_anti"
        )
        table.rewrite_partitions(
            table.cluster(rows).unionByName(retained_df),
            affected_partitions,
            clustered=True,
        )
    else:
        retained_df = _anti_join_keys(table.read(affected_partitions), keys_df)
        table.rewrite_partitions(rows.unionByName(retained_df), affected_partitions)


def replace_where(
    table: Table, rows: DataFrame, outdated: Column, partitions: Collection[str]
) -> None:
    """Delete the rows in `partitions` that match the `outdated` predicate, and insert `rows`.

    `partitions` must include every existing partition that `rows` fall in.
    """
    table.recover()
    if not partitions:
        table.append(rows)
        return
    retained_df = table.read(partitions).filter(~outdated.eqNullSafe(True))
    table.rewrite_partitions(
        table.cluster(rows).unionByName(retained_df), partitions, clustered=True
    )


def refresh_interval(
    table: Table, rows: DataFrame, column: str, interval: Interval
) -> None:
    """Replace the rows whose date or timestamp `column` falls within the interval.

    An incoming row outside the interval fails the write before any existing data changes. Reruns
    would never delete such a row, so each one would add a duplicate.
    """
    in_interval = interval.contains(column)
    out_of_range_error = F.raise_error(
        f"a new row's {column} lies outside {interval.start} to {interval.end}"
    )
    rows = rows.withColumn(
        column, F.when(in_interval, F.col(column)).otherwise(out_of_range_error)
    )

    layout = table.layout
    if not (layout and layout.grain and layout.source == column):
        replace_where(table, rows, in_interval, table.partitions())
        return
    affected_partitions = table.partitions_in(interval)
    if affected_partitions & {
        layout.label_of(interval.before),
        layout.label_of(interval.end),
    }:
        replace_where(table, rows, in_interval, affected_partitions)
    else:
        # These partitions are replaced in full, so staging is unnecessary.
        table.overwrite_partitions(rows, affected_partitions)


def evolve_schema(table: Table, schema: StructType) -> None:
    """Evolve the table's schema to accept rows of `schema`, preserving existing data.

    Adding columns only changes metadata. Widening a column's type rewrites the table once, since
    Parquet files must be read with the types they were written with.
    """
    table.add_columns(schema)
    widened_schema = common_schema([table.schema, schema])
    if widened_schema.simpleString() != table.schema.simpleString():
        table.replace(conform_to_schema(table.read(), widened_schema), clustered=True)


def truncate_reload(table: Table, rows: DataFrame) -> None:
    """Truncate and reload an existing table, matching columns to its schema by name."""
    table.replace(conform_to_schema(rows, table.schema))
