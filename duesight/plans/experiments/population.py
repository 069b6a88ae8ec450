"""Treatment and control populations of the past pilot, and randomised assignment for a new one."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, pmod, when, xxhash64

from duesight.functions.measures import money_total
from duesight.functions.rules import dpd_band, is_large_balance
from duesight.functions.times import timestamp_literal, month_of
from duesight.operators.ordered import with_row_number
from duesight.operators.skew import salted_lookup_join
from duesight.plans.experiments.evidence import PilotEvents
from duesight.plans.features.accounts import before, with_activity
from duesight.plans.golden.entities import canonical_borrowers
from duesight.plans.golden.events import (
    get_valid_recoveries,
    valid_recoveries,
    with_utc_time,
)
from duesight.plans.portfolio.eligibility import is_eligible, with_status_changes
from duesight.policy import AS_OF, PILOT_CUTOVER
from duesight.sources.storage import publish
from duesight.sources.tables import RawTables, Tables

NUMERIC_COVARIATES = ("dpd", "outstanding_amount", "prior_calls", "prior_recovery")
CATEGORICAL_COVARIATES = ("risk_segment", "loan_type", "state")
RANDOMISATION_STRATA = (
    "risk_segment",
    "loan_type",
    "dpd_band",
    "large_balance",
    "was_called",
    "has_paid",
)


def is_treated() -> Column:
    """Return whether the row is in the treatment ``arm``."""
    return col("arm") == "TREATMENT"


def arm_conditions() -> dict[str, Column]:
    """Return each arm's filter condition, keyed by the prefix of its metric columns."""
    return {"treated": is_treated(), "control": ~is_treated()}


def _arm_label(treated: Column) -> Column:
    return when(treated, "TREATMENT").otherwise("CONTROL").alias("arm")


def get_eligible_accounts(
    accounts: DataFrame, status_history: DataFrame, as_of: date
) -> DataFrame:
    """Return the accounts opened before ``as_of`` that are eligible in that month."""
    candidates = with_status_changes(
        before(accounts, "opened_at", as_of), status_history
    )
    return candidates.filter(is_eligible(month_of(timestamp_literal(as_of)))).drop(
        "changes"
    )


def get_accounts_with_state(raw: Tables) -> DataFrame:
    """Return the accounts with their golden borrower's ``state``, which is null if no borrower matches."""
    states = canonical_borrowers(raw["borrowers"]).select("borrower_id", "state")
    return salted_lookup_join(raw["accounts"], states, ["borrower_id"], ["account_id"])


def get_pilot_members(
    raw: Tables, cutover: date = PILOT_CUTOVER, accounts: DataFrame | None = None
) -> DataFrame:
    """Return the accounts open at the cutover and targeted on or after it, each with its ``arm``.

    An account is treated if the new strategy targeted it at least once. Accounts that closed later are
    retained, because excluding them would remove the pilot's successful outcomes.
    """
    targeted = raw["daily_targeting"].filter(col("target_date") >= lit(cutover))
    assignments = targeted.groupBy("account_id").agg(
        _arm_label(bool_or(col("strategy") == "NEW"))
    )
    accounts = raw["accounts"] if accounts is None else accounts
    return get_eligible_accounts(accounts, raw["account_status_history"], cutover).join(
        assignments, "account_id"
    )


def build_pilot_population(
    raw: Tables, cutover: date = PILOT_CUTOVER, events: PilotEvents | None = None
) -> DataFrame:
    """Return the pilot accounts with their pre-cutover covariates and post-cutover recovery."""
    events = events or PilotEvents(raw)
    is_pre_cutover = col("paid_at") < timestamp_literal(cutover)
    recovery_aggs = [
        money_total("amount", is_pre_cutover).alias("prior_recovery"),
        money_total("amount", ~is_pre_cutover).alias("post_recovery"),
    ]
    prior_calls = before(events.calls, "event_at_utc", cutover)
    return (
        get_pilot_members(raw, cutover, get_accounts_with_state(raw))
        .select(
            "account_id",
            "arm",
            "dpd",
            "risk_segment",
            "loan_type",
            "outstanding_amount",
            "state",
        )
        .transform(
            with_activity, prior_calls, "account_id", [count("*").alias("prior_calls")]
        )
        .transform(
            with_activity, valid_recoveries(events.winners), "account_id", recovery_aggs
        )
    )


def randomise_arms(raw: Tables, seed: int, as_of: datetime = AS_OF) -> DataFrame:
    """Split all accounts into two arms whose sizes differ by at most one in every stratum.

    Accounts are sorted by stratum and then by a seeded hash, and assigned to alternating arms.
    A random parity per stratum determines which arm starts, and so which gets the extra account if the count is odd.
    """
    calls = before(with_utc_time(raw["calls"]), "event_at_utc", as_of)
    recoveries = before(get_valid_recoveries(raw), "paid_at", as_of)
    strata = (
        raw["accounts"]
        .transform(with_activity, calls, "account_id", [count("*").alias("calls")])
        .transform(
            with_activity, recoveries, "account_id", [count("*").alias("payments")]
        )
        .withColumns(
            {
                "dpd_band": dpd_band(),
                "large_balance": is_large_balance(),
                "was_called": col("calls") > 0,
                "has_paid": col("payments") > 0,
            }
        )
        .select("account_id", *RANDOMISATION_STRATA)
    )
    ranked = with_row_number(
        strata,
        [*RANDOMISATION_STRATA, xxhash64(lit(seed), "account_id"), "account_id"],
        "place",
    )
    treatment_parity = pmod(xxhash64(lit(seed), *RANDOMISATION_STRATA), lit(2))
    return ranked.select(
        *strata.columns, _arm_label(col("place") % 2 == treatment_parity)
    )


def pilot_population(
    spark: SparkSession, data_dir: str, cutover: date = PILOT_CUTOVER
) -> DataFrame:
    """Return the accounts exposed to the new targeting strategy and their controls, with covariates and outcome."""
    return build_pilot_population(RawTables(spark, data_dir), cutover)


def assign_pilot_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Assign balanced treatment and control arms for a new pilot, and publish them with their seed."""
    assignments = randomise_arms(RawTables(spark, data_dir), seed, as_of).withColumn(
        "seed", lit(seed)
    )
    return publish(assignments, output_dir, "pilot_groups").drop("seed")
