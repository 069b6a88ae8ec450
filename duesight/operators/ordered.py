"""Order-dependent operators that avoid a window over an entire table or hot key.

Rows are range-partitioned into *segments* of similar size and materialized, which fixes the boundaries.
Each segment is processed independently, then adjusted with a summary of the preceding segments. There is
one segment per shuffle partition, so those summaries stay small enough to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from duesight.functions import ColumnOrName
from duesight.functions.measures import coalesce_zero
from duesight.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_on_keys,
    get_shuffle_partitions,
)
from duesight.sources.storage import materialize

_SEGMENT = "_segment"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``column`` over a key's preceding rows, or its following rows if ``ahead`` is set."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False

    def over(
        self, column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate ``column`` over the preceding rows (following if ``ahead``), excluding the current row."""
        window = Window.partitionBy(*partition_by).orderBy(
            *map(desc if self.ahead else asc, order_by)
        )
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def greatest_before(column: str) -> RunningAggregate:
    """Return a running maximum over all preceding rows."""
    return RunningAggregate(column, F.max, greatest)


def min_following(column: str) -> RunningAggregate:
    """Return a running minimum over all following rows."""
    return RunningAggregate(column, F.min, least, ahead=True)


def sum_preceding(column: str) -> RunningAggregate:
    """Return a running sum over all preceding rows."""
    return RunningAggregate(
        column, F.sum, lambda local, carry: coalesce(local + carry, local, carry)
    )


def _assign_segments(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a segment id and a ``_slot`` that is consecutive within each segment, sorted by ``order_by``."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        partitioned.withColumns(
            {_SEGMENT: spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )


def _count_preceding_rows(keys: Sequence[str], order_by: str) -> Column:
    return coalesce_zero(sum_preceding("_size").over("_size", keys, [order_by]))


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by ``order_by``, which must uniquely identify each row."""
    segments = _assign_segments(df, order_by)
    sizes = segments.groupBy(_SEGMENT).agg(
        count("*").alias("_size"), F.min("_slot").alias("_first_slot")
    )
    offsets = sizes.select(
        _SEGMENT,
        (_count_preceding_rows([], _SEGMENT) + 1 - col("_first_slot")).alias("_shift"),
    )
    row_number = col("_slot") + col("_shift")
    return segments.join(broadcast(offsets), _SEGMENT).select(
        *df.columns, row_number.alias(output_col)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per key, averaging the middle two values for an even count.

    Spark's built-in exact median holds all of a group's values in one task. Here only the one or two
    segments that contain the midpoint are ranked.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_size"))
    )
    segments = _assign_segments(value_counts, [*keys, value_col])
    contains_median = col("_all").between(
        2 * col("_before"), 2 * (col("_before") + col("_size"))
    )
    median_segments = (
        segments.groupBy(*keys, _SEGMENT)
        .agg(F.sum("_size").alias("_size"))
        .withColumns(
            {
                "_before": _count_preceding_rows(keys, _SEGMENT),
                "_all": F.sum("_size").over(Window.partitionBy(*keys)),
            }
        )
        .filter(contains_median)
        .drop("_size")
    )
    return (
        join_on_keys(
            segments, median_segments, [*keys, _SEGMENT], "inner", null_safe=True
        )
        .withColumn(
            "_before",
            col("_before") + _count_preceding_rows([*keys, _SEGMENT], value_col),
        )
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def _with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return df.withColumns(
        {name: agg.over(agg.column, keys, order_by) for name, agg in aggregates.items()}
    )


def with_segmented_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates sorted by ``order_by``, for keys of any size. Empty ``keys`` means the whole table.

    Only a key that crosses a segment boundary needs a carry, so at most two per segment are broadcast.
    """
    segments = _assign_segments(df, [*keys, *order_by]).drop("_slot")
    carry_cols = {name: f"_carry_{name}" for name in aggregates}
    carries = (
        segments.groupBy(*keys, _SEGMENT)
        .agg(
            *(
                agg.aggregate(agg.column).alias(carry_cols[name])
                for name, agg in aggregates.items()
            )
        )
        .withColumns(
            {
                carry_cols[name]: agg.over(carry_cols[name], keys, [_SEGMENT])
                for name, agg in aggregates.items()
            }
        )
        .withColumn("_segments", count("*").over(Window.partitionBy(*keys)))
        .filter(col("_segments") > 1)
    )
    partitioned = segments.repartitionById(get_shuffle_partitions(df), col(_SEGMENT))
    windowed = _with_window_aggregates(
        partitioned, [*keys, _SEGMENT], order_by, aggregates
    )
    return (
        join_on_keys(windowed, broadcast(carries), [*keys, _SEGMENT], null_safe=True)
        .withColumns(
            {
                name: agg.combine(col(name), col(carry_cols[name]))
                for name, agg in aggregates.items()
            }
        )
        .drop(_SEGMENT, "_segments", *carry_cols.values())
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order_by``, using segments for hot keys and a window for the rest."""
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return _with_window_aggregates(df, keys, order_by, aggregates)
    non_hot_rows = _with_window_aggregates(
        df.filter(~hot.is_hot()), keys, order_by, aggregates
    )
    return non_hot_rows.unionByName(
        with_segmented_aggregates(df.filter(hot.is_hot()), keys, order_by, aggregates)
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Sequence[RunningAggregate],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add to each probe row the aggregates of its key's events up to its time, named after their input columns.

    Both sides must have ``keys`` and ``time_col``. The time bound is inclusive, and a null key or time
    matches nothing. Probes and events are unioned into one sorted timeline to avoid a range join. A
    hot key's events are pre-aggregated per timestamp, and its timeline is then processed in segments.
    """
    aggs_by_col = {agg.column: agg for agg in aggregates}
    events = events.select(*keys, time_col, *aggs_by_col).filter(
        expr(" AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, time_col]))
    )
    # Events have a null _probe, so they sort first. The hash lets probes with the same timestamp span segments.
    tagged_probes = probes.withColumn("_probe", xxhash64(*probes.columns))
    order_by = [time_col, "_probe"]
    timeline = tagged_probes.unionByName(events, allowMissingColumns=True)
    hot = find_hot_keys(timeline, keys) if hot is None else hot
    if hot:
        events_by_time = events.filter(hot.is_hot()).groupBy(time_col, *keys)
        aggregated_events = events_by_time.agg(
            *(agg.aggregate(name).alias(name) for name, agg in aggs_by_col.items())
        )
        hot_timeline = tagged_probes.filter(hot.is_hot()).unionByName(
            aggregated_events, allowMissingColumns=True
        )
        windowed = _with_window_aggregates(
            timeline.filter(~hot.is_hot()), keys, order_by, aggs_by_col
        ).unionByName(
            with_segmented_aggregates(hot_timeline, keys, order_by, aggs_by_col)
        )
    else:
        windowed = _with_window_aggregates(timeline, keys, order_by, aggs_by_col)
    return windowed.filter(col("_probe").isNotNull()).drop("_probe")
