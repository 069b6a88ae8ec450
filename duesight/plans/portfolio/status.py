"""Account status timelines derived from an unordered status history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from duesight.functions.measures import money_total
from duesight.functions.rules import is_collectable
from duesight.operators.dedup import top_row_per_key
from duesight.operators.ordered import min_following, with_running_aggregates
from duesight.operators.skew import find_hot_keys
from duesight.sources.tables import RawTables

# The latest event determines the status. Ties are broken by latest recorded_at, then by greatest status.
STATUS_ORDER_COLUMNS = ("event_at", "recorded_at", "status")


def get_valid_status_events(history: DataFrame) -> DataFrame:
    """Return history rows with a non-null account ID, status and event time."""
    return history.filter(
        "account_id IS NOT NULL AND status IS NOT NULL AND event_at IS NOT NULL"
    )


def build_status_intervals(history: DataFrame) -> DataFrame:
    """Build one validity interval per account and event time, ending at the next event.

    Consecutive intervals with the same status are not merged.
    """
    events = get_valid_status_events(history)
    changes = top_row_per_key(
        events,
        ["account_id", "event_at"],
        STATUS_ORDER_COLUMNS,
        ["status", "recorded_at"],
    )
    hot_keys = find_hot_keys(events, ["account_id"])
    return with_running_aggregates(
        changes,
        ["account_id"],
        ["event_at"],
        {"valid_to": min_following("event_at")},
        hot_keys,
    ).select(
        "account_id",
        col("event_at").alias("valid_from"),
        "valid_to",
        "status",
        "recorded_at",
        col("valid_to").isNull().alias("is_current"),
    )


def current_status(history: DataFrame) -> DataFrame:
    """Return the current status of each account. Uses a single aggregation, so it also supports streaming input."""
    return top_row_per_key(
        get_valid_status_events(history),
        ["account_id"],
        STATUS_ORDER_COLUMNS,
        STATUS_ORDER_COLUMNS,
    ).select(
        "account_id",
        "status",
        col("event_at").alias("status_since"),
        "recorded_at",
        is_collectable("status").alias("is_collectable"),
    )


def compare_master_status(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate account counts and balances by master status and current history status, including nulls."""
    latest_status = current_status(history).select(
        "account_id", col("status").alias("history_status")
    )
    return (
        accounts.join(latest_status, "account_id", "left")
        .groupBy(col("status").alias("master_status"), "history_status")
        .agg(
            count("*").alias("account_count"),
            money_total("outstanding_amount").alias("outstanding_amount"),
        )
        .withColumn(
            "collectability_differs",
            is_collectable("master_status") != is_collectable("history_status"),
        )
    )


def status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the account master with the status history, showing mismatches and the balances affected."""
    raw = RawTables(spark, data_dir)
    return compare_master_status(raw["accounts"], raw["account_status_history"])


def account_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history as validity intervals for point-in-time lookups."""
    return build_status_intervals(RawTables(spark, data_dir)["account_status_history"])
