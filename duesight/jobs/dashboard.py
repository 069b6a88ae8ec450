"""Build reports from a stored golden layer, without rerunning cleaning or reading the raw core sources."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit

from duesight.functions.measures import money_total, total
from duesight.functions.rules import is_answered, promise_counts
from duesight.functions.times import truncate_to_period
from duesight.operators.reshape import union_by_name
from duesight.operators.skew import salted_lookup_join, small_broadcasts
from duesight.plans.attribution.models import (
    attribute_to_latest_touch,
    find_hot_accounts,
)
from duesight.plans.attribution.timeline import (
    build_touch_timeline,
    get_deduplicated_touches,
)
from duesight.plans.features.accounts import build_account_features
from duesight.plans.features.agents import measure_productivity, valid_sessions
from duesight.plans.golden.audit import build_golden_tables
from duesight.plans.golden.events import valid_recoveries
from duesight.plans.metrics.financial import unit_cost
from duesight.plans.portfolio.eligibility import count_eligible, build_month_calendar
from duesight.policy import AS_OF, METRIC_VERSION
from duesight.sources.storage import (
    new_scratch_path,
    publish,
    publish_all,
    require_distinct_folders,
)
from duesight.sources.tables import RawTables, Tables, read_golden_layer

OTHER_FEEDS = (
    "account_status_history",
    "call_attempts",
    "message_events",
    "field_visits",
    "promises_to_pay",
    "agent_sessions",
)
DIMENSIONS = ("risk_segment", "loan_type", "state")
# Every metric is additive across dimensions, so a dashboard can derive rates for any filter selection.
METRICS = {
    "eligible_accounts": total,
    "eligible_outstanding": money_total,
    "recovery": money_total,
    "attributed_recovery": money_total,
    "total_calls": total,
    "answered_calls": total,
    "attempted_accounts": total,
    "ptp_accounts": total,
    "kept_ptps": total,
    "broken_ptps": total,
    "cost": money_total,
}


def _aggregate_monthly_activity(tables: Tables, attributed: DataFrame) -> DataFrame:
    """Aggregate each feed's metrics by account and month, which leaves few rows even for hot accounts."""

    def aggregate_monthly(
        df: DataFrame, timestamp_col: str, *aliased_aggs: Column, **metrics: Column
    ) -> DataFrame:
        metric_aggs = (metric.alias(name) for name, metric in metrics.items())
        return df.groupBy("account_id", truncate_to_period(timestamp_col, "month")).agg(
            *aliased_aggs, *metric_aggs
        )

    calls = tables["calls"]
    attributed_amount = money_total("amount", col("touched_at").isNotNull())
    account_indicator = col("account_id").isNotNull().cast("int")
    # Calls are the largest feed, so compute their cost and counts in a single pass.
    is_touch = col("account_id").isNotNull() & col("event_at_utc").isNotNull()
    counts = {"total_calls": count("*"), "answered_calls": count_if(is_answered())}
    calls_with_channel = calls.withColumn("channel", lit("CALL"))
    return union_by_name(
        [
            aggregate_monthly(
                attributed,
                "paid_at",
                recovery=money_total("amount"),
                attributed_recovery=attributed_amount,
            ),
            aggregate_monthly(
                calls_with_channel,
                "event_at_utc",
                **counts,
                cost=money_total(unit_cost(), is_touch),
            ),
            aggregate_monthly(
                tables["call_attempts"],
                "event_at",
                attempted_accounts=account_indicator,
            ),
            aggregate_monthly(
                tables["promises_to_pay"].distinct(),
                "created_at",
                *promise_counts(),
                ptp_accounts=account_indicator,
            ),
            aggregate_monthly(
                get_deduplicated_touches(tables, calls.limit(0)),
                "touched_at",
                cost=money_total(unit_cost()),
            ),
        ]
    )


def build_dashboard(tables: Tables, attributed: DataFrame) -> DataFrame:
    """Aggregate ``METRICS`` by month and ``DIMENSIONS`` from the golden tables, other feeds and attributed payments.

    Covers the months spanned by golden payments. Events with null or unknown accounts get all-null dimensions.
    """
    states = tables["borrowers"].select("borrower_id", "state")
    accounts = salted_lookup_join(
        tables["accounts"], states, ["borrower_id"], ["account_id"]
    )
    calendar = build_month_calendar(tables["payments"])
    activity = _aggregate_monthly_activity(tables, attributed).join(
        accounts.select("account_id", *DIMENSIONS), "account_id", "left"
    )
    return (
        union_by_name(
            [
                activity,
                count_eligible(
                    accounts, tables["account_status_history"], calendar, *DIMENSIONS
                ),
            ]
        )
        .groupBy("month", *DIMENSIONS)
        .agg(*(agg_func(name).alias(name) for name, agg_func in METRICS.items()))
        .filter(greatest(*(col(name) != 0 for name in METRICS)))
        .join(calendar, "month", "left_semi")
    )


def report_from_golden(
    spark: SparkSession,
    golden_dir: str,
    feeds_dir: str,
    output_dir: str,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write attribution, account and agent features, and the dashboard from a golden layer; return the dashboard.

    The input is the layer produced by ``build_golden_files``, as CSV or Parquet, and is never modified.
    A missing table or column fails the job before anything is written.
    """
    require_distinct_folders(spark, golden_dir, output_dir)
    feeds = RawTables(spark, feeds_dir)
    tables = read_golden_layer(spark, golden_dir) | {
        feed: feeds[feed] for feed in OTHER_FEEDS
    }
    calls = tables["calls"]
    touches = build_touch_timeline(
        calls, tables["message_events"], tables["field_visits"]
    )
    attributed = attribute_to_latest_touch(
        valid_recoveries(tables["payments"]), touches, hot=find_hot_accounts(tables)
    )
    attributed = publish(attributed, output_dir, "latest_touch_attribution")
    sessions = valid_sessions(tables["agent_sessions"])
    reports = {
        "account_features": build_account_features(tables, calls, attributed, as_of),
        "agent_productivity": measure_productivity(
            tables["agents"], sessions, calls, attributed, as_of
        ),
        "dashboard": build_dashboard(tables, attributed).withColumn(
            "metric_version", lit(METRIC_VERSION)
        ),
    }
    with small_broadcasts(spark):
        return publish_all(spark, reports, output_dir)["dashboard"].drop(
            "metric_version"
        )


def dashboard_from_golden(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the golden layer for a data directory, then build the dashboard from it."""
    output_dir = output_dir or new_scratch_path(spark, "dashboard")
    golden = {
        f"golden_{table}": df
        for table, df in build_golden_tables(RawTables(spark, data_dir)).items()
    }
    publish_all(spark, golden, f"{output_dir}/golden")
    return report_from_golden(
        spark, f"{output_dir}/golden", data_dir, f"{output_dir}/reports"
    )
