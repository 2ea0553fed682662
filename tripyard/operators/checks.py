"""Data-quality checks, declared per table and column and run together in one pass.

Checks only count violations. They do not filter rows, and a failing check does not stop the others
from running. NaN is treated as null, and nulls only fail the `not_null` check.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripyard.functions.columns import all_not_null
from tripyard.operators.frames import nan_to_null
from tripyard.session import create_local_dataframe

logger = logging.getLogger(__name__)

CHECK_RESULT_SCHEMA = """
    table_name string, check_name string, column_name string, rows_checked bigint,
    violations bigint, passed boolean"""


class CheckFailedError(Exception):
    """Raised when a table fails a required check."""


@dataclass(frozen=True)
class ColumnCheck:
    """A column-level check: `per_row` evaluates each value and `violations` aggregates them."""

    name: str
    column: str
    per_row: Callable[[Column], Column]
    violations: Callable[[Column], Column] = F.count_if


@dataclass(frozen=True)
class QueryCheck:
    """A check that reports one violation unless a scalar SQL query returns `expected`.

    Use the `{table}` placeholder in the query to refer to the table being checked.
    """

    name: str
    query: str
    expected: bool | int | float | str
    column: str | None = None


Check = ColumnCheck | QueryCheck


def not_null(column: str) -> Check:
    """Build a check that counts nulls as violations."""
    return ColumnCheck("not_null", column, F.isnull)


def unique(column: str) -> Check:
    """Build a check that counts duplicates after the first occurrence as violations."""
    return ColumnCheck(
        "unique",
        column,
        lambda value: value,
        lambda col: F.count(col) - F.count_distinct(col),
    )


def non_negative(column: str) -> Check:
    """Build a check that counts negative values as violations."""
    return ColumnCheck("non_negative", column, lambda value: value < 0)


def positive(column: str) -> Check:
    """Build a check that counts zero and negative values as violations."""
    return ColumnCheck("positive", column, lambda value: value <= 0)


def accepted_values(column: str, values: Collection | DataFrame) -> Check:
    """Build a check that values appear in a collection or a single-column lookup table."""
    accepted = values if isinstance(values, DataFrame) else list(values)

    def is_invalid(value: Column) -> Column:
        return F.when(value.isin(accepted), False).otherwise(value.isNotNull())

    return ColumnCheck("accepted_values", column, is_invalid)


def run_checks(
    table_name: str,
    df: DataFrame,
    checks: Sequence[Check],
    written_df: DataFrame | None = None,
) -> DataFrame:
    """Return one result row per check, with `rows_checked`, `violations` and `passed`.

    After an incremental write, pass `written_df` to limit column checks to the changed data, so
    their cost scales with the batch rather than the full table. Query checks always use `df`.
    """
    by_alias = {f"check_{index}": check for index, check in enumerate(checks)}
    column_checks = {
        alias: c for alias, c in by_alias.items() if isinstance(c, ColumnCheck)
    }
    totals = (
        (df if written_df is None else written_df)
        .select(
            *(
                c.per_row(nan_to_null(df, c.column)).alias(alias)
                for alias, c in column_checks.items()
            )
        )
        .agg(
            F.count("*").alias("rows_checked"),
            *(
                check.violations(F.col(alias)).alias(alias)
                for alias, check in column_checks.items()
            ),
        )
    )
    totals = totals.withColumns(
        {
            alias: _query_violations(df, check)
            for alias, check in by_alias.items()
            if isinstance(check, QueryCheck)
        }
    )
    structs = (
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).cast("string").alias("column_name"),
            "rows_checked",
            F.col(alias).alias("violations"),
        )
        for alias, check in by_alias.items()
    )
    results = totals.select(
        F.lit(table_name).alias("table_name"), F.inline(F.array(*structs))
    )
    return results.withColumn("passed", F.col("violations") == 0)


def _query_violations(df: DataFrame, check: QueryCheck) -> Column:
    actual = df.sparkSession.sql(check.query, table=df).scalar()
    if not isinstance(check.expected, str):
        # Compare as doubles so that a result of true matches an expected 1, and vice versa.
        return (~actual.cast("double").eqNullSafe(float(check.expected))).cast("bigint")
    return (~actual.eqNullSafe(check.expected)).cast("bigint")


def report_checks(
    table_name: str,
    df: DataFrame,
    checks: Sequence[Check],
    written_df: DataFrame | None = None,
) -> list[Row]:
    """Run the checks eagerly, then log and return the results."""
    outcomes = run_checks(table_name, df, checks, written_df).collect()
    for outcome in outcomes:
        logger.log(
            logging.INFO if outcome.passed else logging.WARNING,
            _format_check_result(outcome),
        )
    return outcomes


def require_checks(table_name: str, df: DataFrame, checks: Sequence[Check]) -> None:
    """Run the checks eagerly and raise `CheckFailedError` if any of them fails."""
    failed = [
        outcome
        for outcome in report_checks(table_name, df, checks)
        if not outcome.passed
    ]
    if failed:
        raise CheckFailedError("; ".join(map(_format_check_result, failed)))


def _format_check_result(outcome: Row) -> str:
    qualified_name = ".".join(filter(None, (outcome.table_name, outcome.column_name)))
    summary = f"{outcome.violations} violations in {outcome.rows_checked} rows"
    return f"{outcome.check_name} on {qualified_name}: {summary}"


def key_uniqueness(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Check each named composite key for uniqueness in one scan, skipping keys with a null part."""
    columns = list(dict.fromkeys(name for key in keys.values() for name in key))

    def build_key_struct(key_name: str, key: Sequence[str]) -> Column:
        fields = (
            F.when(F.lit(name in key), F.col(name)).alias(name) for name in columns
        )
        return F.when(
            all_not_null(*key), F.struct(F.lit(key_name).alias("key_name"), *fields)
        )

    key_counts = (
        df.select(*(nan_to_null(df, name).alias(name) for name in columns))
        .select(F.inline(F.array(*starmap(build_key_struct, keys.items()))))
        .filter(F.isnotnull("key_name"))
        .groupBy("key_name", *columns)
        .count()
    )
    zero_counts = create_local_dataframe(
        df.sparkSession, [(name, 0) for name in keys], "key string, count bigint"
    )
    rows_checked = F.sum("count")
    distinct_keys = F.count_if(F.col("count") > 0)
    return (
        key_counts.select("key_name", "count")
        .union(zero_counts)
        .groupBy("key_name")
        .agg(
            rows_checked.alias("rows_checked"),
            distinct_keys.alias("distinct_keys"),
            (rows_checked - distinct_keys).alias("violations"),
            F.max("count").alias("largest_group"),
            (rows_checked == distinct_keys).alias("passed"),
        )
    )
