"""Hot key detection and salted joins for skewed data.

A catch-all account, a placeholder reference or a null id can make up a third of a table. Aggregates tolerate
that skew because of partial aggregation before the shuffle. Joins and windows do not, so they use
:func:`find_hot_keys` to decide which keys to split.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    try_element_at,
    xxhash64,
)

from duesight.functions import unique_column_name

MIN_BUCKETS = 256
MAX_BUCKETS = 16_384
TASK_INPUT_BYTES = 16 * 2**20
_UNKNOWN_SIZE = 2**63 - 1

# Holds the session's original broadcast threshold while ``small_broadcasts`` has lowered it.
_SESSION_THRESHOLD_KEY = "spark.duesight.sessionBroadcastThreshold"


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash buckets of a key, each with the number of slices (salt values) needed to balance it."""

    keys: Sequence[str]
    buckets: int = MIN_BUCKETS
    slices_by_bucket: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.slices_by_bucket)

    def bucket(self) -> Column:
        """Return the hash bucket of a row's key."""
        return pmod(xxhash64(*self.keys), lit(self.buckets)).cast("int")

    def slices(self) -> Column:
        """Return the number of salt values for a row's key."""
        map_entries = ", ".join(
            f"{bucket}, {slices}"
            for bucket, slices in sorted(self.slices_by_bucket.items())
        )
        return coalesce(
            try_element_at(expr(f"map({map_entries})"), self.bucket()), lit(1)
        )

    def is_hot(self) -> Column:
        """Return whether a row's key is in a hot bucket; never null."""
        return self.slices() > 1 if self else lit(False)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Count rows per hash bucket of ``keys`` and return the buckets with more than twice the mean count.

    This reads only the key columns and collects at most ``MAX_BUCKETS`` counts, regardless of table
    size. Input small enough for one task is treated as having no hot keys and is not scanned.
    """
    return find_hot_keys_per_key_set(df, keys)[0]


def find_hot_keys_per_key_set(df: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """Like :func:`find_hot_keys`, for several key sets of one table in a single scan."""
    if fits_broadcast_threshold(df):
        return [HotKeys(keys) for keys in key_sets]
    num_buckets = min(max(4 * get_shuffle_partitions(df), MIN_BUCKETS), MAX_BUCKETS)
    bucketed = df.select(
        posexplode(array(*(HotKeys(keys, num_buckets).bucket() for keys in key_sets)))
    )
    bucket_counts = bucketed.groupBy(*bucketed.columns).count().collect()
    mean_count = max(
        sum(count for *_, count in bucket_counts) / len(key_sets) / num_buckets, 1
    )
    slices_per_key_set: list[dict[int, int]] = [{} for _ in key_sets]
    for key_set_index, bucket, count in bucket_counts:
        if count > 2 * mean_count:
            slices_per_key_set[key_set_index][bucket] = math.ceil(count / mean_count)
    return [
        HotKeys(keys, num_buckets, slices_by_bucket)
        for keys, slices_by_bucket in zip(key_sets, slices_per_key_set)
    ]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    saved_threshold = spark.conf.get(_SESSION_THRESHOLD_KEY, None)
    return int(
        saved_threshold
        or spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the broadcast thresholds to limit memory use in a job with many joins on ids.

    Spark estimates a table's size from the compressed files, but an id column takes dozens of times that as a hash
    table. Inside this context, an estimated size must be far below the session's threshold, and a size measured at a
    shuffle well below it. The explain mode is set to simple, since plan descriptions are kept in the same memory.
    """
    threshold = _get_broadcast_threshold(spark)
    adaptive_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    settings = {
        _SESSION_THRESHOLD_KEY: threshold,
        "spark.sql.autoBroadcastJoinThreshold": threshold // 128,
        adaptive_key: spark.conf.get(adaptive_key, None) or threshold // 4,
        "spark.sql.ui.explainMode": "simple",
    }
    is_nested = spark.conf.get(_SESSION_THRESHOLD_KEY, None) is not None
    original_settings = (
        {} if is_nested else {name: spark.conf.get(name, None) for name in settings}
    )
    try:
        for name in original_settings:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether every input of ``df`` is known to be within the session's broadcast threshold."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    return all(size <= threshold for size in _estimate_input_sizes(df))


def _estimate_input_sizes(df: DataFrame) -> Iterator[int]:
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        int(inputs.apply(i).computeStats().sizeInBytes()) for i in range(inputs.size())
    )


def estimate_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or more if input per task would exceed ``TASK_INPUT_BYTES``."""
    known_bytes = sum(
        size for size in _estimate_input_sizes(df) if size < _UNKNOWN_SIZE
    )
    return max(get_shuffle_partitions(df), math.ceil(known_bytes / TASK_INPUT_BYTES))


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the left column order. With ``null_safe``, null keys match each other."""
    right_aliases = {
        key: unique_column_name(f"_right_{key}", left, right) for key in keys
    }
    equality_op = " <=> " if null_safe else " = "
    condition = expr(
        " AND ".join(
            f"`{key}`{equality_op}`{alias}`" for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key, salting the keys that are hot in ``df``.

    Rows in a hot bucket are salted with a hash of ``salt_cols``, which should distinguish them, and the
    bucket's lookup rows are replicated once per salt value. The number of salt values is proportional to
    bucket size, so the lookup table grows by a small constant factor regardless of skew. The salt is
    deterministic, so a retried task partitions its rows the same way.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Pass ``hot`` if it is already computed,
    or is cheaper to compute on the raw table that ``df`` derives from.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return join_on_keys(df, lookup_df, keys, how, null_safe)
    salt = unique_column_name("_salt", df, lookup_df)
    salted = df.withColumn(salt, pmod(xxhash64(*salt_cols), hot.slices()).cast("int"))
    replicated = lookup_df.withColumn(salt, explode(sequence(lit(0), hot.slices() - 1)))
    return join_on_keys(salted, replicated, [*keys, salt], how, null_safe).drop(salt)


def with_membership(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    salt_cols: Sequence[str],
    null_safe: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the flag ``output_col``: whether the row's key appears in ``keys_df``. Duplicate keys cause no fan-out."""
    flagged_keys = keys_df.select(*keys).distinct().withColumn(output_col, lit(True))
    joined = salted_lookup_join(
        df, flagged_keys, keys, salt_cols, null_safe=null_safe, hot=hot
    )
    return joined.withColumn(output_col, col(output_col).isNotNull())


def apply_per_key(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, HotKeys], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply ``transform``, a chain of aggregates and joins that treats each key independently, with few shuffles.

    Non-hot keys are repartitioned once, and every step reuses that partitioning. Hot and null keys would
    overload a single task, so they are processed separately, with each step pre-aggregating or salting them.
    """
    if fits_broadcast_threshold(df):
        return transform(df, HotKeys([key]))
    hot = find_hot_keys(df, [key]) if hot is None else hot
    is_null_or_hot = col(key).isNull() | hot.is_hot()
    return transform(
        df.filter(~is_null_or_hot).repartition(key), HotKeys([key])
    ).unionByName(transform(df.filter(is_null_or_hot), hot))
