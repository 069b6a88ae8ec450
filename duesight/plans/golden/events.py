"""Golden calls and payments.

Each has two forms. The *canonical* table includes all counts and flags. Reports only need the deduplicated
rows, so they use :func:`call_events` and :func:`winning_payments`, which require one shuffle.

An event with unique keys and a borrower that matches the account master needs no deduplication or lookup.
The key columns are therefore shuffled first, and full rows are shuffled only for conflict *candidates*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from duesight.functions.measures import coalesce_false
from duesight.functions.rules import is_valid_recovery
from duesight.functions.times import local_to_utc
from duesight.operators.dedup import (
    KeyReuseCounts,
    top_row_per_key,
    completeness,
    earliest_first,
    deduplicate_keep_first,
    find_duplicate_keys,
)
from duesight.operators.selection import split_by_candidate_keys
from duesight.operators.skew import (
    HotKeys,
    find_hot_keys_per_key_set,
    find_hot_keys,
    fits_broadcast_threshold,
    salted_lookup_join,
    apply_per_key,
)
from duesight.sources.schemas import GOLDEN_SCHEMAS, business_columns
from duesight.sources.storage import materialize
from duesight.sources.tables import RawTables, Tables

CALL_ID_REUSE = KeyReuseCounts(
    "call_id",
    "call_id_rows",
    {
        "call_accounts": "account_id",
        "call_times": "event_at",
        "call_agents": "agent_id",
        "call_statuses": "call_status",
    },
)
PAYMENT_ID_REUSE = KeyReuseCounts(
    "payment_id",
    "payment_id_rows",
    {
        "payment_accounts": "account_id",
        "payment_times": "event_at",
        "payment_statuses": "payment_status",
    },
)
REFERENCE_REUSE = KeyReuseCounts(
    "payment_reference",
    "reference_row_count",
    {"reference_account_count": "account_id"},
)

# Call and payment columns used by most reports.
CALL_FACT_COLUMNS = ("account_id", "event_at_utc", "call_status")
PAYMENT_FACT_COLUMNS = ("account_id", "event_at", "amount", "payment_status")


def _with_master_borrower(
    events: DataFrame, accounts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    borrower_lookup = accounts.select(
        "account_id", col("borrower_id").alias("master_borrower_id")
    )
    return salted_lookup_join(
        events, borrower_lookup, ["account_id"], ["load_seq"], hot=hot_keys
    )


def resolve_borrower(
    events: DataFrame, accounts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Resolve each event's borrower from the account master where available, and record the rule applied."""
    return _with_resolution_columns(_with_master_borrower(events, accounts, hot_keys))


def _find_unmatched_borrower_links(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the events' account-borrower pairs not found in the master, including all pairs with a null."""
    join_keys = ["account_id", "borrower_id"]
    return (
        events.select(*join_keys)
        .distinct()
        .join(accounts.select(*join_keys).hint("merge"), join_keys, "left_anti")
    )


def _with_confirmed_borrower(events: DataFrame) -> DataFrame:
    return _with_resolution_columns(
        events.withColumn("master_borrower_id", col("borrower_id"))
    )


def _with_resolution_columns(events: DataFrame) -> DataFrame:
    master_id = col("master_borrower_id")
    raw_id = col("raw_borrower_id")
    renamed = events.withColumnRenamed("borrower_id", "raw_borrower_id")
    return renamed.withColumns(
        {
            "borrower_id": coalesce(master_id, raw_id),
            "borrower_resolution_rule": when(
                master_id.isNull(), "raw_event_borrower"
            ).otherwise("account_master"),
            "borrower_id_mismatch_flag": coalesce_false(master_id != raw_id),
            "account_missing_flag": master_id.isNull(),
        }
    ).drop("master_borrower_id")


def with_utc_time(calls: DataFrame) -> DataFrame:
    """Add ``event_at_utc``, which is null if the local time does not map to exactly one UTC time."""
    return calls.withColumn("event_at_utc", local_to_utc("event_at", "timezone"))


def call_events(calls: DataFrame) -> DataFrame:
    """Return distinct calls with their UTC time, retaining reused ids, null ids and calls without an agent."""
    columns = business_columns("calls")
    unique_calls, candidates = split_by_candidate_keys(
        calls.select(*columns, "load_seq"), find_duplicate_keys(calls, "call_id")
    )
    return with_utc_time(
        deduplicate_keep_first(candidates, columns).unionByName(unique_calls)
    )


def canonical_calls(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return distinct calls with ``call_id`` reuse counts and resolved borrowers."""

    def deduplicate_and_count_reuse(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        events = deduplicate_keep_first(df, business_columns("calls"))
        return CALL_ID_REUSE.attach(
            events, CALL_ID_REUSE.count(events, hot_keys), hot_keys
        )

    flags = {
        "call_id_conflict_flag": coalesce_false(col("call_id_rows") > 1),
        "event_timezone_present_flag": col("timezone").isNotNull(),
    }
    calls = calls.select(*business_columns("calls"), "load_seq")
    clean_calls, candidates = split_by_candidate_keys(
        calls,
        find_duplicate_keys(calls, "call_id"),
        _find_unmatched_borrower_links(calls, accounts),
    )
    hot_ids, hot_accounts = find_hot_keys_per_key_set(
        candidates, ["call_id"], ["account_id"]
    )
    resolved = resolve_borrower(
        apply_per_key(candidates, "call_id", deduplicate_and_count_reuse, hot_ids),
        accounts,
        hot_accounts,
    )
    passthrough = _with_confirmed_borrower(clean_calls).withColumns(
        CALL_ID_REUSE.alone()
    )
    return (
        with_utc_time(resolved.unionByName(passthrough))
        .withColumns(flags)
        .select(*GOLDEN_SCHEMAS["calls"])
    )


def payment_completeness() -> Column:
    """Count how many of a payment's eight fields other than ``payment_id`` are populated."""
    return completeness(business_columns("payments")[1:])


def payment_version_order() -> list[Column]:
    """Return the version ranking keys: highest completeness, then latest event, then earliest received."""
    return [col("completeness"), col("event_at"), earliest_first()]


def with_completeness_score(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``completeness``, counting the borrower as populated if the account master can supply it.

    Only rows with an account but no borrower need the lookup, so all others bypass the join.
    """
    scored = payments.withColumn("completeness", payment_completeness())
    needs_lookup = col("borrower_id").isNull() & col("account_id").isNotNull()
    rescored = _with_master_borrower(scored.filter(needs_lookup), accounts).withColumn(
        "completeness", col("completeness") + completeness(["master_borrower_id"])
    )
    return scored.filter(~needs_lookup).unionByName(rescored.drop("master_borrower_id"))


def winning_payments(
    payments: DataFrame,
    accounts: DataFrame,
    columns: Sequence[str] = PAYMENT_FACT_COLUMNS,
) -> DataFrame:
    """Return ``columns`` from the top-ranked version of each ``payment_id``, treating null ids as one group.

    Exact duplicates need no separate pass: they tie in rank, and the first one received is kept.
    """
    return top_row_per_key(
        with_completeness_score(payments, accounts),
        ["payment_id"],
        payment_version_order(),
        columns,
    )


def valid_recoveries(best_versions: DataFrame) -> DataFrame:
    """Filter top-ranked payments to valid recoveries, returning ``payment_id, account_id, paid_at, amount``."""
    return best_versions.filter(is_valid_recovery()).select(
        "payment_id", "account_id", col("event_at").alias("paid_at"), "amount"
    )


def get_valid_recoveries(raw: Tables) -> DataFrame:
    """Deduplicate the raw payments and return the valid recoveries."""
    return valid_recoveries(winning_payments(raw["payments"], raw["accounts"]))


def get_distinct_payment_versions(payments: DataFrame) -> DataFrame:
    """Remove exact duplicates, keeping every distinct version of each payment."""
    return deduplicate_keep_first(payments, business_columns("payments"))


def select_best_payment_versions(
    payments: DataFrame,
    accounts: DataFrame,
    hot_ids: HotKeys | None = None,
    hot_accounts: HotKeys | None = None,
) -> DataFrame:
    """Select each id's top-ranked version in one pass, adding golden columns that depend only on that id's rows."""

    def select_top_versions(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        versions = deduplicate_keep_first(df, df.drop("load_seq").columns).withColumn(
            "completeness", payment_completeness()
        )
        value_columns = df.drop("payment_id").columns
        count_exprs = PAYMENT_ID_REUSE.aggregates(small_keys=not hot_keys)
        return top_row_per_key(
            versions,
            ["payment_id"],
            payment_version_order(),
            value_columns,
            count_exprs,
        )

    resolved = resolve_borrower(
        payments.select(*business_columns("payments"), "load_seq"),
        accounts,
        hot_accounts,
    )
    return _with_payment_flags(
        apply_per_key(resolved, "payment_id", select_top_versions, hot_ids)
    )


def _with_payment_flags(best_versions: DataFrame) -> DataFrame:
    return best_versions.withColumns(
        {
            "payment_id_conflict_flag": coalesce_false(col("payment_id_rows") > 1),
            "is_valid_recovery": is_valid_recovery(),
            "event_at_utc": col("event_at"),
        }
    )


def flag_reference_collisions(
    best_versions: DataFrame, payments: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add reference reuse counts and a collision flag to ``best_versions``, using all versions in ``payments``."""
    counts = REFERENCE_REUSE.count_any_size(
        get_distinct_payment_versions(
            payments.filter(col("payment_reference").isNotNull())
        )
    )
    hot_keys = (
        find_hot_keys(payments, ["payment_reference"]) if hot_keys is None else hot_keys
    )
    return _with_collision_flag(
        REFERENCE_REUSE.attach(
            best_versions.drop(*REFERENCE_REUSE.columns), counts, hot_keys
        )
    )


def _with_collision_flag(payments_with_counts: DataFrame) -> DataFrame:
    has_collision = coalesce_false(col("reference_account_count") > 1)
    return payments_with_counts.withColumn(
        "payment_reference_collision_flag", has_collision
    ).select(*GOLDEN_SCHEMAS["payments"])


def canonical_payments(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per payment id. The payment reference is checked for reuse but is not a deduplication key."""
    payments = payments.select(*business_columns("payments"), "load_seq")
    duplicate_keys = (
        find_duplicate_keys(payments, "payment_id"),
        find_duplicate_keys(payments, "payment_reference").dropna(),
    )
    clean_payments, candidates = split_by_candidate_keys(
        payments, *duplicate_keys, _find_unmatched_borrower_links(payments, accounts)
    )
    *hot_key_sets, hot_references = find_hot_keys_per_key_set(
        candidates, ["payment_id"], ["account_id"], ["payment_reference"]
    )
    best_versions = select_best_payment_versions(candidates, accounts, *hot_key_sets)
    best_versions = (
        best_versions
        if fits_broadcast_threshold(candidates)
        else materialize(best_versions)
    )
    passthrough = _with_confirmed_borrower(clean_payments).withColumns(
        PAYMENT_ID_REUSE.alone() | REFERENCE_REUSE.alone()
    )
    flagged = flag_reference_collisions(best_versions, candidates, hot_references)
    return flagged.unionByName(_with_collision_flag(_with_payment_flags(passthrough)))


def golden_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct call events in UTC, with reused ids flagged and borrowers resolved from the account master."""
    raw = RawTables(spark, data_dir)
    return canonical_calls(raw["calls"], raw["accounts"])


def golden_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete version of each payment, with conflict, collision and validity flags."""
    raw = RawTables(spark, data_dir)
    return canonical_payments(raw["payments"], raw["accounts"])
