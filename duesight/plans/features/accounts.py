"""Targeting features for accounts and borrowers.

Every feed is aggregated to one row per account before any join. The joins are therefore one-to-one and
reuse the partitioning of the aggregates, regardless of skew in the events per account.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from duesight.functions.measures import money_total, coalesce_zero, ratio
from duesight.functions.rules import resolved_promise_count, is_answered, promise_counts
from duesight.functions.times import (
    SECONDS_PER_DAY,
    day_of,
    timestamp_literal,
    seconds_between,
)
from duesight.plans.attribution.models import build_channel_attribution
from duesight.plans.golden.entities import canonical_borrowers
from duesight.plans.golden.events import call_events, get_valid_recoveries
from duesight.policy import AS_OF
from duesight.sources.schemas import MONEY, MONEY_TOTAL, TEXT, TIME
from duesight.sources.storage import publish
from duesight.sources.tables import RawTables, Tables

PORTFOLIO_FEATURES = {
    "risk_segment": TEXT,
    "loan_type": TEXT,
    "dpd": "int",
    "outstanding_amount": MONEY,
    "principal_amount": MONEY,
    "status": TEXT,
}
CALLING_FEATURES = {
    "call_count": "bigint",
    "answered_call_count": "bigint",
    "attempt_count": "bigint",
    "contact_rate": "double",
    "last_call_at": TIME,
    "days_since_last_call": "int",
}
MESSAGING_FEATURES = {
    "sms_event_count": "bigint",
    "whatsapp_event_count": "bigint",
    "last_sms_at": TIME,
    "last_whatsapp_at": TIME,
    "digital_engagement_flag": "boolean",
}
PROMISE_FEATURES = {
    "ptps_created": "bigint",
    "kept_ptps": "bigint",
    "broken_ptps": "bigint",
    "ptp_rate": "double",
    "ptp_kept_rate": "double",
}
FEATURE_SCHEMA = {
    "account_id": TEXT,
    **PORTFOLIO_FEATURES,
    **CALLING_FEATURES,
    **MESSAGING_FEATURES,
    **PROMISE_FEATURES,
    "successful_payment_count": "bigint",
    "successful_recovery": MONEY_TOTAL,
    "days_from_last_interaction_to_payment": "double",
}
BORROWER_FEATURE_SCHEMA = {
    "borrower_id": TEXT,
    "city": TEXT,
    "state": TEXT,
    "borrower_profile_conflict_flag": "boolean",
    "account_count": "bigint",
    "outstanding_amount": MONEY_TOTAL,
    "max_dpd": "int",
    "call_count": "bigint",
    "attempt_count": "bigint",
    "ptps_created": "bigint",
    "successful_recovery": MONEY_TOTAL,
    "last_call_at": TIME,
    "attempts_per_account": "double",
    "contact_rate": "double",
}


def before(events: DataFrame, time_col: str, as_of: date) -> DataFrame:
    """Return the events strictly before ``as_of``, excluding those with a null timestamp."""
    return events.filter(col(time_col) < timestamp_literal(as_of))


def with_activity(
    owners: DataFrame,
    events: DataFrame,
    key: str,
    totals: list[Column],
    *others: Column,
) -> DataFrame:
    """Aggregate ``events`` by ``key`` and left join onto ``owners``. Without events, ``totals`` are 0 and ``others`` null."""
    activity = events.groupBy(key).agg(*totals, *others)
    total_cols = activity.columns[1 : 1 + len(totals)]
    return owners.join(activity, key, "left").withColumns(
        {name: coalesce_zero(name) for name in total_cols}
    )


def with_attempts(
    accounts: DataFrame, attempts: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the number of distinct dial attempts."""
    distinct_attempts = before(attempts, "event_at", as_of).distinct()
    return with_activity(
        accounts, distinct_attempts, "account_id", [count("*").alias("attempt_count")]
    )


def with_calling(accounts: DataFrame, calls: DataFrame, as_of: datetime) -> DataFrame:
    """Add the count, contact rate and recency of golden calls, both inbound and outbound."""
    counts = [
        count("*").alias("call_count"),
        count_if(is_answered()).alias("answered_call_count"),
    ]
    last_call_at = F.max("event_at_utc").alias("last_call_at")
    return with_activity(
        accounts,
        before(calls, "event_at_utc", as_of),
        "account_id",
        counts,
        last_call_at,
    ).withColumns(
        {
            "contact_rate": ratio("answered_call_count", "call_count"),
            "days_since_last_call": datediff(
                day_of(timestamp_literal(as_of)), day_of("last_call_at")
            ),
        }
    )


def with_messaging(
    accounts: DataFrame, messages: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the count and latest timestamp of distinct messages on each digital channel."""
    sent_at = {
        channel: when(col("channel") == channel.upper(), col("event_at"))
        for channel in ("sms", "whatsapp")
    }
    counts = [
        count(event_time).alias(f"{channel}_event_count")
        for channel, event_time in sent_at.items()
    ]
    last_sent_at = [
        F.max(event_time).alias(f"last_{channel}_at")
        for channel, event_time in sent_at.items()
    ]
    is_engaged = (col("sms_event_count") > 0) | (col("whatsapp_event_count") > 0)
    distinct_messages = before(messages, "event_at", as_of).distinct()
    features = with_activity(
        accounts, distinct_messages, "account_id", counts, *last_sent_at
    )
    return features.withColumn("digital_engagement_flag", is_engaged)


def with_promises(
    accounts: DataFrame, promises: DataFrame, as_of: datetime
) -> DataFrame:
    """Add counts of distinct promises made, kept and broken, and their rates. Requires :func:`with_attempts` first."""
    counts = [count("*").alias("ptps_created"), *promise_counts()]
    rates = {
        "ptp_rate": ratio("ptps_created", "attempt_count"),
        "ptp_kept_rate": ratio("kept_ptps", resolved_promise_count()),
    }
    distinct_promises = before(promises, "created_at", as_of).distinct()
    return with_activity(accounts, distinct_promises, "account_id", counts).withColumns(
        rates
    )


def with_payments(
    accounts: DataFrame, attributed: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the count and total amount of recoveries, and the mean days from last touch to payment."""
    totals = [
        count("*").alias("successful_payment_count"),
        money_total("amount").alias("successful_recovery"),
        count("touched_at").alias("touched_payment_count"),
    ]
    mean_seconds = ratio(
        F.sum(seconds_between("touched_at", "paid_at")), count("touched_at")
    )
    days_to_payment = (mean_seconds / SECONDS_PER_DAY).alias(
        "days_from_last_interaction_to_payment"
    )
    return with_activity(
        accounts,
        before(attributed, "paid_at", as_of),
        "account_id",
        totals,
        days_to_payment,
    )


def build_account_features(
    raw: Tables, calls: DataFrame, attributed: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Build one feature row per account from the raw feeds, golden ``calls`` and ``attributed`` payments."""
    return (
        raw["accounts"]
        .transform(with_calling, calls, as_of)
        .transform(with_attempts, raw["call_attempts"], as_of)
        .transform(with_messaging, raw["message_events"], as_of)
        .transform(with_promises, raw["promises_to_pay"], as_of)
        .transform(with_payments, attributed, as_of)
        .select(*FEATURE_SCHEMA)
    )


def build_borrower_features(raw: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Build borrower features from the raw feeds."""
    recovery_aggs = [money_total("amount").alias("successful_recovery")]
    accounts = (
        raw["accounts"]
        .transform(with_calling, call_events(raw["calls"]), as_of)
        .transform(with_attempts, raw["call_attempts"], as_of)
        .transform(with_promises, raw["promises_to_pay"], as_of)
        .transform(
            with_activity,
            before(get_valid_recoveries(raw), "paid_at", as_of),
            "account_id",
            recovery_aggs,
        )
    )
    return roll_up_to_borrowers(canonical_borrowers(raw["borrowers"]), accounts)


def roll_up_to_borrowers(borrowers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate account features per golden borrower. Ownership comes only from the account master."""
    totals = [
        count("*").alias("account_count"),
        *(
            money_total(name).alias(name)
            for name in ("outstanding_amount", "successful_recovery")
        ),
        *(
            F.sum(name).alias(name)
            for name in (
                "call_count",
                "answered_call_count",
                "attempt_count",
                "ptps_created",
            )
        ),
    ]
    max_aggs = [
        F.max("dpd").alias("max_dpd"),
        F.max("last_call_at").alias("last_call_at"),
    ]
    rates = {
        "attempts_per_account": ratio("attempt_count", "account_count"),
        "contact_rate": ratio("answered_call_count", "call_count"),
    }
    aggregated = with_activity(borrowers, accounts, "borrower_id", totals, *max_aggs)
    return aggregated.withColumns(rates).select(*BORROWER_FEATURE_SCHEMA)


def collection_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return call features per account: calls, answers, attempts, contact rate and recency."""
    raw = RawTables(spark, data_dir)
    call_features = with_calling(raw["accounts"], call_events(raw["calls"]), as_of)
    return with_attempts(call_features, raw["call_attempts"], as_of).select(
        "account_id", *CALLING_FEATURES
    )


def digital_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return SMS and WhatsApp messaging features per account."""
    raw = RawTables(spark, data_dir)
    return with_messaging(
        raw["accounts"].select("account_id"), raw["message_events"], as_of
    )


def ptp_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return promise-to-pay counts and rates per account."""
    raw = RawTables(spark, data_dir)
    attempt_features = with_attempts(raw["accounts"], raw["call_attempts"], as_of)
    return with_promises(attempt_features, raw["promises_to_pay"], as_of).select(
        "account_id", *PROMISE_FEATURES
    )


def payment_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each account's successful payment totals and mean days from last interaction to payment."""
    raw = RawTables(spark, data_dir)
    return with_payments(
        raw["accounts"].select("account_id"), build_channel_attribution(raw), as_of
    )


def account_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build and publish the feature layer: one wide row of targeting features per account."""
    raw = RawTables(spark, data_dir)
    features = build_account_features(
        raw, call_events(raw["calls"]), build_channel_attribution(raw), as_of
    )
    return publish(features, output_dir, "account_features")


def borrower_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return targeting features per borrower, with geography and the identity-conflict flag."""
    return build_borrower_features(RawTables(spark, data_dir), as_of)
