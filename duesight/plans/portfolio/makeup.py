"""Portfolio composition and contact coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from duesight.functions.measures import money_total, ratio, rounded_percent
from duesight.operators.reshape import aggregate_to_rows, explode_rows
from duesight.plans.golden.events import get_valid_recoveries
from duesight.sources.tables import RawTables, Tables

DIMENSIONS = ("risk_segment", "loan_type")
ACTIVITY_FEEDS = {"CALLED": "calls", "ATTEMPTED": "call_attempts"}


def unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot ``dimensions`` into rows, with the column name in ``dimension`` and its value in ``segment``."""
    other_columns = [column for column in df.columns if column not in dimensions]
    return explode_rows(
        df,
        other_columns,
        ({"dimension": name, "segment": col(name)} for name in dimensions),
    )


def compute_segment_mix(
    accounts: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute each segment's account count and its share of accounts with a non-null value in that dimension."""
    dimension_total = F.sum("account_count").over(Window.partitionBy("dimension"))
    return (
        unpivot_dimensions(accounts, dimensions)
        .filter(col("segment").isNotNull())
        .groupBy("dimension", "segment")
        .agg(count("*").alias("account_count"))
        .withColumn("share_pct", rounded_percent("account_count", dimension_total))
    )


def compute_coverage(raw: Tables) -> DataFrame:
    """Compute account count, mean days past due and recovery by whether accounts were ever called or attempted."""
    recovery_totals = (
        get_valid_recoveries(raw)
        .groupBy("account_id")
        .agg(F.sum("amount").alias("paid"))
    )
    accounts = raw["accounts"].join(recovery_totals, "account_id", "left")
    for activity, table in ACTIVITY_FEEDS.items():
        reached_accounts = (
            raw[table].select("account_id").distinct().withColumn(activity, lit(True))
        )
        accounts = accounts.join(reached_accounts, "account_id", "left")

    def build_cohort_row(activity: str, reached: bool) -> dict[str, object]:
        in_cohort = col(activity).isNotNull() == reached
        return {
            "activity": activity,
            "reached": reached,
            "account_count": count_if(in_cohort),
            "mean_dpd": avg(when(in_cohort, col("dpd"))),
            "recovery": money_total("paid", in_cohort),
        }

    cohort_rows = (
        build_cohort_row(activity, reached)
        for activity in ACTIVITY_FEEDS
        for reached in (True, False)
    )
    return aggregate_to_rows(accounts, [], cohort_rows).withColumn(
        "recovery_per_account", ratio("recovery", "account_count")
    )


def portfolio_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report portfolio composition by risk segment and by loan type."""
    return compute_segment_mix(RawTables(spark, data_dir)["accounts"])


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for selection bias: reached and unreached accounts differ, so they do not form a natural experiment."""
    return compute_coverage(RawTables(spark, data_dir))
