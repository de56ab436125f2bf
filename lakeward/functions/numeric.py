"""Amount expressions: rounding to a declared precision, blanking invalid amounts, exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fit_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Rounds to ``scale`` places, halves away from zero, and casts to ``decimal(precision, scale)``.

    A value whose rounded absolute value does not fit becomes NULL instead of failing the job.
    """
    return F.round(_col(c), scale).try_cast(DecimalType(precision, scale))


def round_amount(c: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """An amount stored at its declared precision: rounded, halves away from zero; NULL if too large."""
    return fit_decimal(c, precision, scale)


def null_if_negative(c: ColumnOrName) -> Column:
    """NULL for an amount below zero; zero and positive amounts stay."""
    c = _col(c)
    return F.when(c < 0, F.lit(None)).otherwise(c)


def non_negative(c: ColumnOrName) -> Column:
    """The amount when it is zero or more, else NULL: the part that counts in a loss or cover sum."""
    c = _col(c)
    return F.when(c >= 0, c)


def clean_amount(c: ColumnOrName, precision: int, scale: int = 2) -> Column:
    """A curated amount: NULL when negative or NULL, otherwise rounded to the declared precision."""
    return fit_decimal(null_if_negative(c), precision, scale)


def exact_difference(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a - b`` of two ``decimal(38,18)`` amounts with all 18 places; it must be below 10^19.

    Spark's own subtraction makes room for one more digit in front and drops the last place, so whole and
    fractional parts are subtracted apart.
    """
    def parts(c: Column) -> tuple[Column, Column]:
        fraction = c % F.lit(1).cast("decimal(1,0)")
        return (c - fraction).cast("decimal(20,0)"), fraction

    (whole_a, fraction_a), (whole_b, fraction_b) = parts(_col(a)), parts(_col(b))
    return ((whole_a - whole_b).cast("decimal(19,0)") + (fraction_a - fraction_b).cast("decimal(19,18)")).cast(DecimalType(38, 18))


def round_sum(c: ColumnOrName, scale: int = 2, zero_if_null: bool = True) -> Column:
    """Rounds an exact decimal sum at the end to ``decimal(38, scale)``, halves away from zero."""
    r = F.round(_col(c), scale).cast(DecimalType(38, scale))
    return F.coalesce(r, F.lit(0).cast(DecimalType(38, scale))) if zero_if_null else r
