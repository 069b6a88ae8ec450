"""Deduplication and record version selection.

These operators use aggregates rather than ranking windows: rows are partially aggregated before the shuffle,
so a key or duplicate group of any size shuffles one row per task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from duesight.functions import ColumnOrName
from duesight.operators.selection import split_by_candidate_keys
from duesight.operators.skew import HotKeys, salted_lookup_join


def _alias_aggregates(aggregates: Mapping[str, Column] | None) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in (aggregates or {}).items()]


def deduplicate_keep_first(
    df: DataFrame, columns: Sequence[str], also: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with its lowest ``load_seq``. Nulls compare equal.

    ``also`` maps output names to additional aggregates over each duplicate group.
    """
    return df.groupBy(*columns).agg(
        F.min("load_seq").alias("load_seq"), *_alias_aggregates(also)
    )


def count_occurrences(df: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with its row count in ``occurrences``."""
    return df.groupBy(*columns).agg(F.count("*").alias("occurrences"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once, including null. Only that column is shuffled."""
    return count_occurrences(df, [key]).filter(col("occurrences") > 1).select(key)


def count_occurrences_by_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`count_occurrences`, for wide, mostly unique, materialized rows: prefilters on duplicate hashes."""
    hashed = df.select(*columns, xxhash64(*columns).alias("_hash"))
    unique_rows, duplicate_candidates = split_by_candidate_keys(
        hashed, find_duplicate_keys(hashed, "_hash")
    )
    return count_occurrences(duplicate_candidates, columns).union(
        unique_rows.select(*columns, lit(1))
    )


def with_first_occurrence(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    output_col: str,
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``: the minimum of the unique ``order_by`` column among rows with equal ``columns``.

    Pass ``reference_df`` to search a superset of ``df``.
    """
    reference_df = df if reference_df is None else reference_df
    groups = reference_df.groupBy(*columns).agg(
        F.min(order_by).alias(output_col), F.count("*").alias("occurrences")
    )
    duplicates = groups.filter(col("occurrences") > 1).drop("occurrences")
    return salted_lookup_join(
        df, duplicates, columns, [order_by], null_safe=True
    ).withColumn(output_col, coalesce(output_col, order_by))


def completeness(columns: Sequence[str]) -> Column:
    """Count how many of ``columns`` are non-null in each row."""
    return sum(col(column).isNotNull().cast("int") for column in columns)


def earliest_first() -> Column:
    """Return a ranking expression for :func:`top_row_per_key` that prefers the lowest ``load_seq``."""
    return bitwise_not("load_seq")


def top_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[ColumnOrName],
    value_cols: Sequence[str],
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the ``value_cols`` of the row with the greatest ``rank_by`` for each key. Nulls rank lowest.

    All values come from the same row. ``also`` maps output names to additional aggregates over the key's rows.
    """
    top_row = max_by(struct(*value_cols), struct(*rank_by)).alias("_best")
    return (
        df.groupBy(*keys)
        .agg(top_row, *_alias_aggregates(also))
        .select(*keys, "_best.*", *(also or ()))
    )


@dataclass(frozen=True)
class KeyReuseCounts:
    """Key reuse metrics: a row count and distinct counts of selected columns for each key."""

    key: str
    rows: str
    distinct: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """The names of the count columns."""
        return [self.rows, *self.distinct]

    def count(self, versions: DataFrame, hot: HotKeys) -> DataFrame:
        """Compute the counts for each key that occurs more than once in the deduplicated ``versions``.

        Exact distinct counts multiply the rows they shuffle, so unique keys are filtered out first.
        That filter needs a window, so it is skipped when there are hot keys.
        """
        if not hot:
            is_duplicate_key = F.count(self.key).over(Window.partitionBy(self.key)) > 1
            versions = versions.withColumn("_repeats", is_duplicate_key).filter(
                "_repeats"
            )
        return self.count_any_size(versions)

    def count_any_size(self, versions: DataFrame) -> DataFrame:
        """Like :meth:`count`, but uses only aggregates, so it handles skew without knowing which keys are hot."""
        return (
            versions.groupBy(self.key)
            .agg(*_alias_aggregates(self.aggregates()))
            .filter(col(self.rows) > 1)
        )

    def aggregates(self, small_keys: bool = False) -> dict[str, Column]:
        """Return the count aggregates by name; null for a null key. ``small_keys`` uses a one-pass ``collect_set``."""
        has_key = col(self.key).isNotNull()

        def count_distinct_values(column: str) -> Column:
            value = when(has_key, col(column))
            return (
                size(collect_set(value)).cast("bigint")
                if small_keys
                else count_distinct(value)
            )

        counts = {
            self.rows: F.count("load_seq"),
            **{
                name: count_distinct_values(column)
                for name, column in self.distinct.items()
            },
        }
        return {name: when(has_key, count) for name, count in counts.items()}

    def alone(self) -> dict[str, Column]:
        """Return the count expressions by name for a row whose key is unique."""
        has_key = col(self.key).isNotNull()
        not_null_flags = {
            self.rows: has_key,
            **{name: col(column).isNotNull() for name, column in self.distinct.items()},
        }
        return {
            name: when(has_key, flag.cast("bigint"))
            for name, flag in not_null_flags.items()
        }

    def attach(self, target: DataFrame, counts: DataFrame, hot: HotKeys) -> DataFrame:
        """Join the counts to ``target``. Unique keys derive them from their own row; null keys get null."""
        has_key = col(self.key).isNotNull()
        return salted_lookup_join(
            target, counts, [self.key], ["load_seq"], hot=hot
        ).withColumns(
            {
                name: when(has_key, coalesce(name, fallback))
                for name, fallback in self.alone().items()
            }
        )
