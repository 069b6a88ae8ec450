"""Load raw CSV files into typed staging tables without filtering or deduplicating any rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    current_timestamp,
    lit,
    map_concat,
    map_contains_key,
    size,
    struct,
    when,
)

from duesight.functions.times import to_naive_utc, parse_timestamp
from duesight.operators.reshape import aggregate_to_rows, union_with_label
from duesight.plans.features.agents import SESSION_TIMES
from duesight.sources.csv_files import CsvSource, parse_as, require_sources
from duesight.sources.schemas import CORE_TABLES, SCHEMAS, TEXT
from duesight.sources.storage import run_concurrently, publish_all

STAGED_TABLES = (*CORE_TABLES, "agent_sessions")

# Strings treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NULL")


def cast_to_schema(
    raw_df: DataFrame, table: str, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Cast raw string columns to the table's schema. Missing values and failed casts become null.

    Lossy casts, such as dropping a time zone offset or a third decimal place, also count as failures. Rows with a
    failed cast have ``cast_failed_flag`` set and keep the original string in the ``failed_text`` map.
    """

    def cast_column(name: str, value: Column) -> Column:
        return (
            parse_timestamp(value)
            if name in SESSION_TIMES
            else parse_as(value, SCHEMAS[table][name])
        )

    def capture_failed_cast(name: str) -> Column:
        original = col("original")[name]
        entry = when(
            col(name).isNull() & original.isNotNull(), create_map(lit(name), original)
        )
        return entry.otherwise(create_map().cast("map<string,string>"))

    raw_values = {
        name: when(~col(name).isin(*missing_tokens), col(name))
        for name in SCHEMAS[table]
    }
    typed_df = raw_df.select(
        *(cast_column(name, value).alias(name) for name, value in raw_values.items()),
        struct(*(value.alias(name) for name, value in raw_values.items())).alias(
            "original"
        ),
        "source_file",
    )
    parsed_columns = [
        name
        for name, dtype in SCHEMAS[table].items()
        if dtype != TEXT or name in SESSION_TIMES
    ]
    return (
        typed_df.withColumn(
            "failed_text", map_concat(*map(capture_failed_cast, parsed_columns))
        )
        .withColumn("cast_failed_flag", size("failed_text") > 0)
        .withColumn("staged_at", to_naive_utc(current_timestamp()))
        .drop("original")
    )


def validate_staged(staged_df: DataFrame, table: str) -> DataFrame:
    """Count the missing values, failed casts and valid values in each source column."""

    def build_column_stats(name: str) -> dict[str, object]:
        cast_failed = map_contains_key("failed_text", name)
        return {
            "column_name": name,
            "staged_rows": count("*"),
            "missing_values": count_if(col(name).isNull() & ~cast_failed),
            "failed_casts": count_if(col(name).isNull() & cast_failed),
            "valid_values": count(name),
        }

    return aggregate_to_rows(staged_df, [], map(build_column_stats, SCHEMAS[table]))


def stage_files(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    tables: Sequence[str] = STAGED_TABLES,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Create or replace one typed staging table per CSV source, and return the validation report."""
    paths = require_sources(spark, raw_dir, tables)
    sources = run_concurrently(
        spark, {table: partial(CsvSource, spark, path) for table, path in paths.items()}
    )
    typed = {
        table: cast_to_schema(source.declared_text(table), table, missing_tokens)
        for table, source in sources.items()
    }
    staged = publish_all(spark, typed, staging_dir)
    return union_with_label(
        "dataset", {table: validate_staged(df, table) for table, df in staged.items()}
    )
