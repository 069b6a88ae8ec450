"""Arithmetic and aggregate expressions. Empty sums return 0, and division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    hll_sketch_agg,
    lit,
    try_divide,
    when,
    xxhash64,
)

from duesight.functions import ColumnOrName, as_column
from duesight.sources.schemas import MONEY_TOTAL

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace nulls in ``value`` with 0 of the same type."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``."""
    return coalesce_zero(
        F.sum(value if where is None else when(where, as_column(value)))
    )


def money_total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum rupee amounts as exact decimals over the rows matching ``where``."""
    return total(amount, where).cast(MONEY_TOTAL)


def money_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left`` minus ``right``, cast to ``MONEY_TOTAL``."""
    return (as_column(left) - as_column(right)).cast(MONEY_TOTAL)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient. Operands are cast to double because decimal division has limited scale."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``."""
    return ratio(as_column(part) * 100, whole)


def rounded_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return a percentage rounded half-even to two places. Money is scaled to whole paise so ties stay exact."""
    return bround(percent(as_column(part) * 100, as_column(whole) * 100), 2)


def change_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(as_column(current) - as_column(previous), previous)


def coalesce_false(condition: Column) -> Column:
    """Replace nulls in ``condition`` with false."""
    return coalesce(condition, lit(False))


def varies(value: ColumnOrName) -> Column:
    """Check whether a group has more than one distinct non-null value, without a distinct count."""
    return coalesce_false(F.min(value) != F.max(value))


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch, hashing them first to support any type."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), SKETCH_PRECISION
    )
