"""Profiling of keys, missing values, categories and timestamps in the raw feeds. Rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
)

from duesight.functions.measures import (
    distinct_sketch,
    coalesce_zero,
    rounded_percent,
    total,
    varies,
)
from duesight.functions.times import hours_between, local_to_utc
from duesight.operators.ordered import exact_median
from duesight.operators.reshape import aggregate_to_rows, union_with_label, side_by_side
from duesight.policy import CORRECTION_DAYS
from duesight.sources.schemas import CORE_TABLES, business_columns, id_column
from duesight.sources.tables import RawTables, Tables

# The fields that joins, contact and attribution depend on.
IMPORTANT_FIELDS = {
    "accounts": ("borrower_id",),
    "borrowers": ("email", "phone"),
    "call_attempts": ("vendor_id",),
    "calls": ("agent_id",),
    "field_visits": ("scheduled_at",),
    "payments": ("payment_reference",),
}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
LAG_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def _count_nulls(column: str) -> Column:
    return count_if(col(column).isNull())


def profile_keys(raw: Tables) -> DataFrame:
    """Return exact counts of rows, distinct IDs and null IDs for each core table."""
    return union_with_label(
        "entity",
        {
            table: raw[table].agg(
                count("*").alias("raw_rows"),
                count_distinct(id_column(table)).alias("unique_ids"),
                _count_nulls(id_column(table)).alias("null_ids"),
            )
            for table in CORE_TABLES
        },
    )


def profile_missing_values(raw: Tables) -> DataFrame:
    """Count nulls in each of ``IMPORTANT_FIELDS``. Empty strings and placeholders do not count as missing."""

    def build_null_metrics(field: str) -> dict[str, object]:
        return {
            "field": field,
            "missing": _count_nulls(field),
            "missing_pct": rounded_percent(_count_nulls(field), count("*")),
        }

    profiles = {
        table: aggregate_to_rows(raw[table], [], map(build_null_metrics, fields))
        for table, fields in IMPORTANT_FIELDS.items()
    }
    return union_with_label("dataset", profiles)


def count_categories(raw: Tables) -> DataFrame:
    """Count rows per call time zone (including null) and per non-null account and promise status."""

    def count_values(df: DataFrame, field: str) -> DataFrame:
        values = df.select(lit(field).alias("field"), col(field).alias("value"))
        return values.groupBy("field", "value").agg(count("*").alias("row_count"))

    status_counts = {
        table: count_values(raw[table].filter(col("status").isNotNull()), "status")
        for table in ("account_status_history", "promises_to_pay")
    }
    return union_with_label(
        "dataset", {"calls": count_values(raw["calls"], "timezone"), **status_counts}
    )


def profile_status_history(history: DataFrame) -> DataFrame:
    """Return one row counting history rows, accounts covered, and accounts with multiple events or statuses."""
    account_stats = history.groupBy("account_id").agg(
        count("*").alias("events"), varies("status").alias("changed")
    )
    has_account_id = col("account_id").isNotNull()
    return account_stats.agg(
        total("events").alias("history_rows"),
        count_if(has_account_id).alias("accounts_represented"),
        count_if(has_account_id & (col("events") > 1)).alias(
            "accounts_with_several_events"
        ),
        count_if(has_account_id & col("changed")).alias(
            "accounts_with_several_statuses"
        ),
    )


def profile_timestamps(raw: Tables) -> DataFrame:
    """Summarize each event feed's time range, null timestamps, and signed lag from event time to recording time."""
    timestamp_columns = {
        "calls": (local_to_utc("event_at", "timezone"), "ingestion_at"),
        "payments": (col("event_at"), "ingestion_at"),
        "account_status_history": (col("event_at"), "recorded_at"),
    }
    lags = {
        table: raw[table]
        .select(event_time.alias("happened"), col(recorded_column).alias("recorded"))
        .withColumn("lag", hours_between("happened", "recorded"))
        for table, (event_time, recorded_column) in timestamp_columns.items()
    }
    base_metrics = {
        "raw_rows": count("*"),
        "missing_event_times": _count_nulls("happened"),
        "missing_recording_times": _count_nulls("recorded"),
        "first_event_at": F.min("happened"),
        "last_event_at": F.max("happened"),
        "recorded_early": count_if(col("lag") < 0),
        "min_lag_hours": F.min("lag"),
    }
    agg_exprs = [
        *(metric.alias(name) for name, metric in base_metrics.items()),
        F.max("lag").alias("max_lag_hours"),
    ]
    summaries = union_with_label(
        "dataset", {table: df.agg(*agg_exprs) for table, df in lags.items()}
    )
    medians = exact_median(
        union_with_label("dataset", lags), ["dataset"], "lag", "median_lag_hours"
    )
    return side_by_side(["dataset"], summaries, medians).select(
        "dataset", *base_metrics, "median_lag_hours", "max_lag_hours"
    )


def estimate_distinct_values(raw: Tables) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column, in one pass per table."""

    def build_column_metrics(column: str) -> dict[str, object]:
        estimate = coalesce_zero(hll_sketch_estimate(distinct_sketch(column)))
        return {
            "column_name": column,
            "row_count": count("*"),
            "null_count": _count_nulls(column),
            "approx_distinct": least(estimate, count(column)),
        }

    profiles = {
        table: aggregate_to_rows(
            raw[table], [], map(build_column_metrics, business_columns(table))
        )
        for table in CORE_TABLES
    }
    return union_with_label("dataset", profiles)


def estimate_arrival_lag(payments: DataFrame) -> DataFrame:
    """Compute approximate quantiles of ingestion lag in hours and exact late-arrival counts per provider."""
    lags = payments.filter(col("event_at").isNotNull()).withColumn(
        "lag", hours_between("event_at", "ingestion_at")
    )
    quantiles = percentile_approx(
        "lag", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return lags.groupBy("provider_id").agg(
        count("*").alias("row_count"),
        count_if(col("lag") > 24 * CORRECTION_DAYS).alias("over_30_days"),
        *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
    )


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key uniqueness in the core tables, showing whether row counts can be used as entity counts."""
    return profile_keys(RawTables(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null rates for the fields needed for joins, contact and attribution."""
    return profile_missing_values(RawTables(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of each time zone and status in the raw feeds, without normalizing values."""
    return count_categories(RawTables(spark, data_dir))


def status_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts showing that the status history is an event log rather than a current-state snapshot."""
    return profile_status_history(RawTables(spark, data_dir)["account_status_history"])


def timestamp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event time with recording time for each feed."""
    return profile_timestamps(RawTables(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every core column as an inexpensive way to spot broken keys."""
    return estimate_distinct_values(RawTables(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment ingestion lag per provider, to help size the correction window."""
    return estimate_arrival_lag(RawTables(spark, data_dir)["payments"])
