"""Operators for combining and reshaping aggregated metrics into reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    grouping,
    inline,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    when,
)

from duesight.functions.times import Period
from duesight.operators.skew import get_shuffle_partitions


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, with each one's name in a leading ``label_col`` column."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def side_by_side(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames that have one row per key and disjoint metric columns, in a single shuffle.

    Keys are null-safe. Without keys, single-row DataFrames are combined into one wide row.
    """
    unioned = union_by_name(dfs)
    metrics = [column for column in unioned.columns if column not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.max(metric).alias(metric) for metric in metrics)
    )


def explode_rows(
    df: DataFrame, keep_cols: Sequence[str], row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Explode each row into one row per spec. Each of ``row_specs`` maps output columns to expressions or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.select(*keep_cols, inline(array(*structs)))


def aggregate_to_rows(
    df: DataFrame, keys: Sequence[str], row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Like :func:`explode_rows` for aggregates: one pass emits every row for each group, including empty ones."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*structs).alias("_rows"))
        .select(*keys, inline("_rows"))
    )


def rollup_by_period(
    df: DataFrame, period: str, dimension: str, level: str, metrics: Sequence[Column]
) -> DataFrame:
    """Aggregate per period, overall (labelled ``ALL``) and by ``dimension`` (labelled ``level``); null is a group."""
    level_label = when(grouping(dimension) == 1, "ALL").otherwise(level).alias("level")
    grouped = df.groupingSets([[period], [period, dimension]], period, dimension).agg(
        level_label, *metrics
    )
    return grouped.select(period, "level", dimension, *grouped.columns[3:])


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row by its positive count in ``count_col``, then drop that column.

    Large counts are first split into chunks and repartitioned, so no single task has to emit all the copies.
    """
    chunk_starts = sequence(
        lit(0).cast("bigint"), col(count_col) - 1, lit(chunk).cast("bigint")
    )
    chunks = df.withColumn("_start", explode(chunk_starts)).repartition(
        get_shuffle_partitions(df), *df.columns, "_start"
    )
    size = least(col(count_col) - col("_start"), lit(chunk)).cast("int")
    return chunks.withColumn("_start", explode(sequence(lit(1), size))).drop(
        count_col, "_start"
    )


def fill_missing_periods(series: DataFrame, period: Period) -> DataFrame:
    """Add a row of nulls for each period missing between the first and last of a one-row-per-period series."""
    next_period = lead(period).over(Window.orderBy(period))
    if period == "day":
        span_length = datediff(next_period, period)
        shifted_period = date_add(period, col("_offset"))
    else:
        span_length = F.round(months_between(next_period, period)).cast("int")
        shifted_period = add_months(period, "_offset")
    spans = series.withColumn("_length", coalesce(span_length, lit(1)))
    metrics = [
        when(col("_offset") == 0, col(name)).alias(name)
        for name in series.columns
        if name != period
    ]
    offsets = explode(sequence(lit(0), col("_length") - 1))
    return spans.withColumn("_offset", offsets).select(
        shifted_period.alias(period), *metrics
    )


def previous(metric: str, period: str) -> Column:
    """Return the previous period's ``metric``. The series must have one row per period and no gaps."""
    return lag(metric).over(Window.orderBy(period))
