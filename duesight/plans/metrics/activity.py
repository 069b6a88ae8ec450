"""Collection activity metrics: volume trends, contact rates, vendor performance and funnel conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, hour, lit, row_number

from duesight.functions.measures import (
    change_pct,
    money_total,
    coalesce_zero,
    ratio,
    total,
)
from duesight.functions.rules import call_counts, is_answered
from duesight.functions.times import day_of, month_of
from duesight.operators.reshape import (
    fill_missing_periods,
    previous,
    side_by_side,
    union_by_name,
    rollup_by_period,
)
from duesight.operators.skew import (
    find_hot_keys,
    fits_broadcast_threshold,
    salted_lookup_join,
    estimate_partitions,
)
from duesight.plans.attribution.models import build_attribution
from duesight.plans.golden.events import (
    call_events,
    get_valid_recoveries,
    with_utc_time,
)
from duesight.sources.schemas import TIME
from duesight.sources.tables import RawTables, Tables

# Maps each monthly activity metric to its percent-change column.
ACTIVITY_CHANGES = {
    "call_count": "call_change_pct",
    "attempt_count": "attempt_change_pct",
    "ptps_created": "ptp_change_pct",
    "recovery": "recovery_change_pct",
}
# Grouping columns for each aggregation level, ordered by the cube's grouping id.
VENDOR_GROUPING_SETS = {
    "VENDOR_CAMPAIGN": ("vendor_id", "campaign_id"),
    "VENDOR": ("vendor_id",),
    "CAMPAIGN": ("campaign_id",),
    "ALL": (),
}


def compute_activity_trend(raw: Tables) -> DataFrame:
    """Compute monthly recovery and distinct call, attempt and promise counts, with month-over-month changes."""
    metric_specs = {
        "call_count": (call_events(raw["calls"]), "event_at_utc", count("*")),
        "attempt_count": (raw["call_attempts"].distinct(), "event_at", count("*")),
        "ptps_created": (raw["promises_to_pay"].distinct(), "created_at", count("*")),
        "recovery": (get_valid_recoveries(raw), "paid_at", money_total("amount")),
    }
    monthly_metrics = (
        events.groupBy(month_of(time_column).alias("month")).agg(agg_expr.alias(name))
        for name, (events, time_column, agg_expr) in metric_specs.items()
    )
    return (
        fill_missing_periods(
            side_by_side(["month"], *monthly_metrics).filter(col("month").isNotNull()),
            "month",
        )
        .withColumns({name: coalesce_zero(name) for name in metric_specs})
        .withColumns(
            {
                change_column: change_pct(name, previous(name, "month"))
                for name, change_column in ACTIVITY_CHANGES.items()
            }
        )
    )


def compute_contact_rate(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the share of golden calls answered per UTC month, overall and by account risk segment."""
    per_account = (
        calls.filter(col("event_at_utc").isNotNull())
        .groupBy("account_id", month_of("event_at_utc").alias("month"))
        .agg(*call_counts())
        .join(accounts.select("account_id", "risk_segment"), "account_id", "left")
    )
    totals = [
        F.sum("call_count").alias("total_calls"),
        F.sum("answered_calls").alias("answered_calls"),
    ]
    rollup = rollup_by_period(per_account, "month", "risk_segment", "SEGMENT", totals)
    return rollup.withColumn("contact_rate", ratio("answered_calls", "total_calls"))


def compare_vendors_and_campaigns(
    calls: DataFrame, attributed_payments: DataFrame
) -> DataFrame:
    """Aggregate calls, contacts and call-attributed recovery by vendor and campaign, with all subtotals.

    At each level, one row per account is flagged in each group. Summing the flags gives the distinct account count,
    so no task has to hold a set of account ids in memory.
    """
    cube_columns = VENDOR_GROUPING_SETS["VENDOR_CAMPAIGN"]
    account_calls = calls.groupBy(*cube_columns, "account_id").agg(*call_counts())
    account_calls = account_calls.repartition(
        1 if fits_broadcast_threshold(calls) else estimate_partitions(calls),
        "account_id",
    )
    for level in ("ALL", "VENDOR", "VENDOR_CAMPAIGN", "CAMPAIGN"):
        group_by = VENDOR_GROUPING_SETS[level]
        order_by = [column for column in cube_columns if column not in group_by]
        is_first = (
            row_number().over(
                Window.partitionBy("account_id", *group_by).orderBy(*order_by)
            )
            == 1
            if order_by
            else True
        )
        account_calls = account_calls.withColumn(
            level, (col("account_id").isNotNull() & is_first).cast("int")
        )
    call_recoveries = attributed_payments.filter(col("channel") == "CALL").select(
        "vendor_id", "campaign_id", "amount"
    )
    sum_exprs = (
        total(name).alias(name)
        for name in ("call_count", "answered_calls", "amount", *VENDOR_GROUPING_SETS)
    )
    vendor_campaign_totals = (
        union_by_name([account_calls, call_recoveries])
        .groupBy(*cube_columns)
        .agg(*sum_exprs, count("amount").alias("payments"))
    )
    grouping_id = F.grouping_id().cast("int")
    metrics = {
        "call_count": total("call_count"),
        "answered_calls": total("answered_calls"),
        "contact_rate": ratio(total("answered_calls"), total("call_count")),
        "accounts_called": array(*map(total, VENDOR_GROUPING_SETS))[grouping_id],
        "attributed_payments": total("payments"),
        "associated_recovery": money_total("amount"),
    }
    return (
        vendor_campaign_totals.cube(*cube_columns)
        .agg(
            grouping_id.alias("grouping"),
            *(agg_expr.alias(name) for name, agg_expr in metrics.items()),
        )
        .select(
            lit(list(VENDOR_GROUPING_SETS))[col("grouping")].alias("level"),
            *cube_columns,
            *metrics,
        )
    )


def summarise_local_hours(calls: DataFrame) -> DataFrame:
    """Aggregate golden calls by time zone, local date and hour, also counting calls whose UTC date differs."""
    return (
        calls.filter(col("event_at").isNotNull())
        .groupBy(
            "timezone",
            day_of("event_at").alias("local_date"),
            hour("event_at").alias("local_hour"),
        )
        .agg(
            *call_counts(),
            ratio(count_if(is_answered()), count("*")).alias("contact_rate"),
            count_if(col("event_at_utc").isNull()).alias("unconverted_calls"),
            count_if(day_of("event_at_utc") != day_of("event_at")).alias(
                "other_utc_date_calls"
            ),
            F.min("event_at_utc").alias("first_call_utc"),
        )
    )


def compute_funnel(raw: Tables) -> DataFrame:
    """Count accounts per month at each funnel stage: targeted, attempted, contacted, promised and paid.

    An account reaches a stage at its earliest matching event in the month that is at or after the time it
    reached the previous stage. Stages therefore cannot be skipped, and each step joins events to one row
    per account and month.
    """
    join_keys = ["account_id", "month"]
    stages = {
        "attempted": ("call_attempts", raw["call_attempts"], "event_at"),
        "contacted": (
            "calls",
            with_utc_time(raw["calls"].filter(is_answered())),
            "event_at_utc",
        ),
        "promised": ("promises_to_pay", raw["promises_to_pay"], "created_at"),
        "paid": ("payments", get_valid_recoveries(raw), "paid_at"),
    }
    stage_accounts = (
        raw["daily_targeting"]
        .filter("account_id IS NOT NULL AND target_date IS NOT NULL")
        .groupBy("account_id", month_of("target_date").alias("month"))
        .agg(F.min("target_date").cast(TIME).alias("passed_at"))
    )
    stage_counts = [
        stage_accounts.groupBy("month").agg(count("passed_at").alias("targeted"))
    ]
    for stage, (table, events, time_column) in stages.items():
        event_times = events.select(
            "account_id",
            month_of(time_column).alias("month"),
            col(time_column).alias("at"),
        )
        hot_keys = find_hot_keys(raw[table], ["account_id"])
        # Hot accounts are salted by timestamp. Deduplicate first, since equal timestamps get the same salt.
        joined = salted_lookup_join(
            event_times.distinct() if hot_keys else event_times,
            stage_accounts,
            join_keys,
            ["at"],
            "inner",
            hot=hot_keys,
        )
        stage_accounts = (
            joined.filter("at >= passed_at")
            .groupBy(*join_keys)
            .agg(F.min("at").alias("passed_at"))
        )
        stage_counts.append(
            stage_accounts.groupBy("month").agg(count("passed_at").alias(stage))
        )
    return (
        side_by_side(["month"], *stage_counts)
        .fillna(0)
        .withColumn("conversion_rate", ratio("paid", "targeted"))
    )


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly collection activity and recovery, to assess whether activity explains recovery growth."""
    return compute_activity_trend(RawTables(spark, data_dir))


def contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly share of calls answered, overall and by risk segment."""
    raw = RawTables(spark, data_dir)
    return compute_contact_rate(call_events(raw["calls"]), raw["accounts"])


def vendor_campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare telephony vendors and campaigns by call volume, contact rate and associated recovery."""
    raw = RawTables(spark, data_dir)
    return compare_vendors_and_campaigns(
        call_events(raw["calls"]), build_attribution(raw)
    )


def local_time_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call activity by local date and hour, for operations scheduled in local time."""
    return summarise_local_hours(call_events(RawTables(spark, data_dir)["calls"]))


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly account drop-off at each funnel stage from targeting to payment."""
    return compute_funnel(RawTables(spark, data_dir))
