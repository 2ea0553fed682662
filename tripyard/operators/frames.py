"""DataFrame helpers for schema alignment, unions, joins and repartitioning."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DatetimeType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripyard.functions.columns import all_of
from tripyard.functions.naming import snake_case_names
from tripyard.functions.numbers import finite_or_null, whole_number
from tripyard.session import core_count

# Limits a broadcast to 200 MB, assuming at most 200 bytes per row.
MAX_BROADCAST_ROWS = 1_000_000

_FLOAT_TYPES = ("float", "double")
_WIDEST_TYPES = {
    IntegralType: LongType(),
    NumericType: DoubleType(),
    DatetimeType: TimestampNTZType(),
    DataType: StringType(),
}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def snake_case_columns(rows: DataFrame) -> DataFrame:
    """Rename all columns to snake case, and fail if two names collide."""
    return rows.toDF(*snake_case_names(rows.columns))


def with_finite(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN and infinite values with null in the given columns."""
    return rows.withColumns({name: finite_or_null(name) for name in columns})


def nan_to_null(rows: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null. Non-floating-point columns are unchanged."""
    if rows.schema[name].dataType.typeName() in _FLOAT_TYPES:
        return F.nanvl(name, F.lit(None))
    return F.col(name)


def conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select exactly the columns in `schema`, matched by name and cast to its types.

    Missing columns are filled with null. Floating-point values cast to an integer type are
    truncated, and become null if they are not finite or overflow 64 bits.
    """
    dtypes = dict(rows.dtypes)

    def conform_column(field: StructField) -> Column | str:
        if dtypes.get(field.name) == field.dataType.simpleString():
            return field.name
        value = F.col(field.name) if field.name in dtypes else F.lit(None)
        if dtypes.get(field.name) in _FLOAT_TYPES and isinstance(
            field.dataType, IntegralType
        ):
            value = whole_number(value)
        return value.cast(field.dataType).alias(field.name)

    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return rows.select(*map(conform_column, fields))


def common_schema(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, promoting conflicting types to the widest in their family, or to string."""
    dtypes: dict[str, DataType] = {}
    for field in (field for schema in schemas for field in schema):
        dtypes[field.name] = _common_type(
            dtypes.get(field.name, NullType()), field.dataType
        )
    return StructType([StructField(name, dtype) for name, dtype in dtypes.items()])


def _common_type(*dtypes: DataType) -> DataType:
    known = [dtype for dtype in dtypes if dtype != NullType()] or dtypes
    if known[0] == known[-1]:
        return known[0]
    families = (
        family for family in _WIDEST_TYPES if all(isinstance(t, family) for t in known)
    )
    return _WIDEST_TYPES[next(families)]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns from `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(F.equal_null(key, alias) for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised lookup table if it is within the row limit.

    This avoids shuffling the other side of the join even when the lookup slightly exceeds Spark's
    auto-broadcast threshold. Larger lookups use a shuffle join, where Spark splits skewed keys.
    """
    return F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def has_few_splits(rows: DataFrame) -> bool:
    """Return whether a scan has fewer than two splits per core and so may leave cores idle.

    Large inputs have several splits per core. One per core is not enough, because Spark creates
    that many even for a small file whose rows may all be in a single row group.
    """
    return rows.rdd.getNumPartitions() < 2 * core_count(rows.sparkSession)


def repartition_if_few_splits(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition across all cores ahead of expensive processing if the scan has too few splits."""
    return (
        rows.repartition(core_count(rows.sparkSession), *by)
        if has_few_splits(rows)
        else rows
    )
