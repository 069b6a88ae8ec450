"""Filtering a large table by a much smaller set of keys, without shuffling the large table.

The keys are summarised in a blocked Bloom filter (Putze, Sanders and Singler, 2007): each sets three bits
in one of ``FILTER_WORDS`` 64-bit words. A broadcast row costs far more memory than a word, so words are packed
into blocks, and a filter takes a few megabytes regardless of the key count. The false positive rate grows with
the number of keys, so exact results require a join on the rows that pass the filter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, get, lit, shiftright

from duesight.operators.skew import (
    fits_broadcast_threshold,
    join_on_keys,
    salted_lookup_join,
)
from duesight.sources.storage import materialize, materialize_all

FILTER_WORDS = 2**19
_BLOCK_BITS = 4


def _bloom_address(keys: Sequence[str]) -> tuple[Column, Column, Column]:
    """Return a key's block index, its word index within the block, and its bitmask within the word."""
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word = expr(f"int({hash_sql} & {FILTER_WORDS - 1})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    return shiftright(word, _BLOCK_BITS), word.bitwiseAND(2**_BLOCK_BITS - 1), bitmask


def _build_bloom_filter(keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    words_sql = ", ".join(
        f"bit_or(if(word = {word}, bits, 0L))" for word in range(2**_BLOCK_BITS)
    )
    addresses = keys_df.select(*_bloom_address(keys)).toDF("_block", "word", "bits")
    return addresses.groupBy("_block").agg(expr(f"array({words_sql})").alias("_words"))


def _probe(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return predicates for whether a Bloom filter row is the key's block and whether the key's bits are set."""
    block, word, bitmask = _bloom_address(keys)
    return block == col("_block"), get("_words", word).bitwiseAND(bitmask).eqNullSafe(
        bitmask
    )


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    matches_block, has_bits = _probe(keys)
    return df.join(
        broadcast(_build_bloom_filter(keys_df, keys)), matches_block & has_bits, how
    )


def filter_by_key_range(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is null or between the minimum and maximum in ``keys_df``. Small inputs are not filtered.

    The bounds are pushed down to the Parquet reader, so for a table sorted by key it reads only the pages in range.
    """
    if fits_broadcast_threshold(df):
        return df
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    return df.filter(col(key).between(lit(min_key), lit(max_key)) | col(key).isNull())


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows for the keys in ``keys_df`` and for any false positives. Use only where extra keys are harmless."""
    return (
        df
        if fits_broadcast_threshold(df)
        else _apply_bloom_filter(df, keys_df, keys, "left_semi")
    )


def semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Return exactly the rows of ``df`` whose key appears in ``keys_df``, using null-safe equality."""
    distinct_keys = keys_df.select(*keys).distinct()
    return salted_lookup_join(
        prefilter_by_keys(df, keys_df, keys),
        distinct_keys,
        keys,
        salt_cols,
        "left_semi",
        null_safe=True,
    )


def anti_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose key is not in ``keys_df`` (null-safe). Keys in ``df`` must be unique."""

    def exact_anti_join(candidates: DataFrame) -> DataFrame:
        return join_on_keys(
            candidates, keys_df.select(*keys), keys, "left_anti", null_safe=True
        )

    if fits_broadcast_threshold(df):
        return exact_anti_join(df)
    return _apply_bloom_filter(df, keys_df, keys, "left_anti").unionByName(
        exact_anti_join(_apply_bloom_filter(df, keys_df, keys, "left_semi"))
    )


def split_by_candidate_keys(
    df: DataFrame, *key_dfs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that match none of ``key_dfs`` and materialized candidate rows.

    The columns of each of ``key_dfs`` form its null-safe key. The candidates include every matching row and
    may include false positives. This lets most of a table skip processing that only matching rows need.
    """
    if fits_broadcast_threshold(df):
        return df.limit(0), df
    bloom_filters = materialize_all(
        *(_build_bloom_filter(keys_df, keys_df.columns) for keys_df in key_dfs)
    )
    flagged = df.withColumn("_apart", lit(False))
    for keys_df, bloom_filter in zip(key_dfs, bloom_filters):
        matches_block, has_bits = _probe(keys_df.columns)
        is_candidate = (col("_apart") | has_bits).alias("_apart")
        flagged = flagged.join(broadcast(bloom_filter), matches_block, "left").select(
            *df.columns, is_candidate
        )
    return flagged.filter("NOT _apart").drop("_apart"), materialize(
        flagged.filter("_apart").drop("_apart")
    )
