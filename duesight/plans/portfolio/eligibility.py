"""The eligible portfolio, which is the denominator of every recovery metric.

An account is eligible in a month if it opened before the month ended and was not paid, closed or written
off when the month began. It can lose and regain eligibility.

Events are pre-aggregated to one entry per account and month, so per-account arrays are bounded by the
number of months rather than by event volume. Joins are one-to-one on ``account_id``, and the account-month
panel is exploded after the joins and never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from duesight.functions import ColumnOrName, as_column
from duesight.functions.measures import (
    coalesce_false,
    money_total,
    coalesce_zero,
    total,
)
from duesight.functions.rules import is_collectable
from duesight.functions.times import month_of, calendar_months_between
from duesight.operators.reshape import side_by_side
from duesight.plans.golden.events import get_valid_recoveries
from duesight.plans.portfolio.status import (
    STATUS_ORDER_COLUMNS,
    get_valid_status_events,
)
from duesight.sources.tables import RawTables, Tables


def build_month_calendar(payments: DataFrame) -> DataFrame:
    """Return one ``month`` row for each calendar month from the earliest raw payment to the latest."""
    date_range = payments.agg(
        month_of(F.min("event_at")).alias("first"), F.max("event_at").alias("last")
    )
    offsets = explode(sequence(lit(0), calendar_months_between("first", "last")))
    return date_range.select("first", offsets.alias("offset")).select(
        add_months("first", "offset").alias("month")
    )


def explode_by_month(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode each row into one row per calendar ``month`` without shuffling ``df``."""
    months = calendar.agg(collect_list("month")).scalar()
    return (
        df.withColumn("months", months)
        .withColumn("month", explode("months"))
        .drop("months")
    )


def collect_status_changes(
    history: DataFrame, output_column: str = "changes", as_known: bool = False
) -> DataFrame:
    """Collect the last status event of each month into an array per account.

    With ``as_known``, an event's month is taken from the later of ``event_at`` and ``recorded_at``.
    """
    events = get_valid_status_events(history)
    if as_known:
        events = events.filter(col("recorded_at").isNotNull())
    effective_at = greatest("event_at", "recorded_at") if as_known else col("event_at")
    return (
        events.groupBy("account_id", month_of(effective_at).alias("seen_in"))
        .agg(F.max(struct(*STATUS_ORDER_COLUMNS)).alias("event"))
        .groupBy("account_id")
        .agg(collect_list(struct("event", "seen_in")).alias(output_column))
    )


def opening_status(month: ColumnOrName = "month", changes: str = "changes") -> Column:
    """Return the status at the start of ``month`` from :func:`collect_status_changes` output, or null if none."""
    prior_changes = F.filter(
        changes, lambda change: change["seen_in"] < as_column(month)
    )
    return array_max(prior_changes)["event"]["status"]


def is_eligible(month: ColumnOrName = "month", changes: str = "changes") -> Column:
    """Check an account's eligibility in ``month`` using :func:`collect_status_changes` output. Never null."""
    return coalesce_false(month_of("opened_at") <= as_column(month)) & is_collectable(
        opening_status(month, changes)
    )


def with_status_changes(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Add the ``changes`` column required by :func:`is_eligible`."""
    return accounts.join(collect_status_changes(history), "account_id", "left")


def aggregate_monthly_recoveries(recoveries: DataFrame) -> DataFrame:
    """Compute ``valid_payments`` and ``recovery`` per account and month, skipping null accounts and dates."""
    return (
        recoveries.filter(col("account_id").isNotNull() & col("paid_at").isNotNull())
        .groupBy("account_id", month_of("paid_at").alias("month"))
        .agg(
            count("*").alias("valid_payments"), money_total("amount").alias("recovery")
        )
    )


def with_payment_ledger(accounts: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Add the ``ledger`` map, keyed by month, required by :func:`monthly_ledger_value`."""
    entry = struct("month", struct("valid_payments", "recovery"))
    by_account = aggregate_monthly_recoveries(recoveries).groupBy("account_id")
    return accounts.join(
        by_account.agg(map_from_entries(collect_list(entry)).alias("ledger")),
        "account_id",
        "left",
    )


def monthly_ledger_value(
    month: ColumnOrName = "month", figure: str = "recovery"
) -> Column:
    """Return the account's ``recovery`` or ``valid_payments`` in ``month``, or 0 if it made no payments."""
    return coalesce_zero(try_element_at("ledger", as_column(month))[figure])


def eligible_months(
    accounts: DataFrame, history: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per account for each calendar ``month`` in which it is eligible."""
    return (
        explode_by_month(with_status_changes(accounts, history), calendar)
        .filter(is_eligible())
        .drop("changes")
    )


def eligible_totals() -> list[Column]:
    """Return aggregate expressions for ``eligible_accounts`` and ``eligible_outstanding`` over panel rows."""
    return [
        count("*").alias("eligible_accounts"),
        money_total("outstanding_amount").alias("eligible_outstanding"),
    ]


def count_eligible(
    accounts: DataFrame, history: DataFrame, calendar: DataFrame, *group_by: str
) -> DataFrame:
    """Compute ``eligible_accounts`` and ``eligible_outstanding`` by month and ``group_by`` without building the panel.

    Totals are cumulative sums of deltas: +1 when an account becomes eligible and -1 when it becomes ineligible.
    The cost per account therefore scales with its status changes rather than the number of months.
    """
    effective_months = transform(
        "changes", lambda change: add_months(change["seen_in"], 1)
    )
    transition_months = array_union(
        array(month_of("opened_at")), coalesce(effective_months, array())
    )
    delta = is_eligible("since").cast("int") - is_eligible(
        add_months("since", -1)
    ).cast("int")
    monthly_deltas = (
        with_status_changes(accounts, history)
        .withColumn("since", explode(transition_months))
        .withColumn("step", delta)
        .groupBy("since", *group_by)
        .agg(
            F.sum("step").alias("step"),
            money_total(col("step") * col("outstanding_amount")).alias("amount"),
        )
    )
    deltas_to_date = (
        explode_by_month(monthly_deltas, calendar)
        .filter(col("since") <= col("month"))
        .groupBy("month", *group_by)
    )
    return deltas_to_date.agg(
        total("step").alias("eligible_accounts"),
        money_total("amount").alias("eligible_outstanding"),
    )


def build_eligible_panel(raw: Tables, recoveries: DataFrame) -> DataFrame:
    """Return one row per eligible account and report month, with account attributes and monthly payment totals."""
    accounts = with_payment_ledger(raw["accounts"], recoveries)
    return eligible_months(
        accounts, raw["account_status_history"], build_month_calendar(raw["payments"])
    ).select(
        "account_id",
        "month",
        "risk_segment",
        "loan_type",
        "outstanding_amount",
        monthly_ledger_value(figure="valid_payments").alias("valid_payments"),
        monthly_ledger_value().alias("recovery"),
    )


def restate_eligibility(
    accounts: DataFrame, history: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compare eligibility as known at the start of each month with eligibility from the full status history."""
    accounts_with_changes = with_status_changes(accounts, history).join(
        collect_status_changes(history, "known_changes", as_known=True),
        "account_id",
        "left",
    )
    eligible_as_known = col("known")
    eligible_final = col("final")
    counts = (
        explode_by_month(accounts_with_changes, calendar)
        .groupBy(
            "month",
            is_eligible(changes="known_changes").alias("known"),
            is_eligible().alias("final"),
        )
        .count()
        .groupBy("month")
        .agg(
            total("count", eligible_as_known).alias("eligible_as_known"),
            total("count", eligible_final).alias("eligible_final"),
            total("count", eligible_as_known & ~eligible_final).alias(
                "wrongly_included"
            ),
            total("count", eligible_final & ~eligible_as_known).alias(
                "wrongly_excluded"
            ),
        )
    )
    return side_by_side(["month"], calendar, counts).fillna(0)


def eligible_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account-month panel of accounts eligible for collection."""
    raw = RawTables(spark, data_dir)
    return build_eligible_panel(raw, get_valid_recoveries(raw))


def eligibility_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving status records changed each month's eligible portfolio."""
    raw = RawTables(spark, data_dir)
    return restate_eligibility(
        raw["accounts"],
        raw["account_status_history"],
        build_month_calendar(raw["payments"]),
    )
