"""Column expressions and DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

import json
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    from_json,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
)

from duesight.functions import ColumnOrName, unique_column_name
from duesight.operators.skew import salted_lookup_join


def coalesce_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return regexp_extract_all(coalesce_empty(text), lit(pattern), 0)


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. A single-character split is twice as fast as a regex split."""
    normalized = coalesce_empty(text)
    for whitespace in "\t\n\v\f\r":
        normalized = replace(normalized, lit(whitespace), lit(" "))
    return array_remove(split(normalized, " "), "")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly or in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def typed_literal(value: object, dtype: str) -> Column:
    """Convert nested Python data to a single literal of type ``dtype``."""
    return from_json(lit(json.dumps(value)), dtype)


def meets_min_ratio(count, total, min_ratio: float):
    """Check ``count >= min_ratio * total`` using exact integer arithmetic, on columns or arrays of counts."""
    fraction = Fraction(min_ratio).limit_denominator(1_000_000)
    return count * fraction.denominator >= total * fraction.numerator


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_col = unique_column_name("_record", df)
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_lookup_fields(
    df: DataFrame,
    join_key: str,
    lookup_df: DataFrame,
    salt_by: str,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Join ``join_key`` to the first column of ``lookup_df`` and add the fields of ``build_fields(entry)``.

    ``entry`` is the matching lookup row, or null if there is none. The join is null-safe and hot keys are salted.
    """
    entry_col = unique_column_name("_entry", df)
    entries = lookup_df.select(
        col(lookup_df.columns[0]).alias(join_key), struct("*").alias(entry_col)
    )
    joined_df = salted_lookup_join(df, entries, [join_key], [salt_by], null_safe=True)
    return expand_struct(joined_df, build_fields(col(entry_col))).drop(entry_col)
