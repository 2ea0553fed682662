"""Money arithmetic that is independent of row order.

Input amounts are dollars stored as doubles, so their sum varies slightly with partitioning.
Whole cents stored as doubles sum exactly up to 90 trillion dollars, and unlike decimals they
stay on the fast path of Spark's hash aggregate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.columns import ColumnOrName
from tripyard.functions.numbers import finite_or_null

_STEPS_PER_CENT = 2.0**20


def cents(amount: ColumnOrName) -> Column:
    """Convert dollars to cents, removing floating-point error; null if not finite.

    Rounding to about a millionth of a cent makes whole and half cents exact while preserving
    genuine fractional cents.
    """
    return F.rint(finite_or_null(amount) * (100 * _STEPS_PER_CENT)) / _STEPS_PER_CENT


def whole_cents(amount: ColumnOrName) -> Column:
    """Convert dollars to whole cents, rounding half away from zero; null if not finite."""
    return F.round(cents(amount))


def cents_to_dollars(amount_in_cents: ColumnOrName) -> Column:
    """Convert cents to dollars, rounding half away from zero to a whole cent."""
    return F.round(amount_in_cents) / 100


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the finite amounts in a group and round to cents; null if there are none."""
    return cents_to_dollars(F.sum(cents(amount)))
