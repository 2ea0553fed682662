"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return _reduce_balanced(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return _reduce_balanced(or_, list(conditions) or [F.lit(False)])


def _reduce_balanced(
    operator: Callable[[Column, Column], Column], terms: list[Column]
) -> Column:
    """Reduce as a balanced tree, since chaining hundreds of terms overflows Catalyst's stack."""
    mid = len(terms) // 2
    if not mid:
        return terms[0]
    return operator(
        _reduce_balanced(operator, terms[:mid]), _reduce_balanced(operator, terms[mid:])
    )


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(F.isnotnull(column) for column in columns)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters and projections reuse its value.

    Predicate pushdown inlines a projected expression into every pushed filter, which would parse
    the same text several times. Catalyst does not push down filters on a generator's output.
    """
    return F.explode(F.array(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once however often `body` references it."""
    return F.get(F.transform(F.array(value), body), 0)
