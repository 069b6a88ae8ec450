"""Treatment effect and uncertainty estimates for the pilot."""

import math
from datetime import date
from itertools import accumulate
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    percentile,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    var_pop,
    var_samp,
    when,
    xxhash64,
)

from duesight.functions.measures import (
    coalesce_false,
    money_total,
    percent,
    ratio,
    total,
)
from duesight.functions.rules import call_counts, promise_counts
from duesight.functions.times import (
    timestamp_literal,
    calendar_months_between,
    to_hours,
)
from duesight.operators.reshape import (
    aggregate_to_rows,
    explode_rows,
    side_by_side,
    union_by_name,
)
from duesight.operators.skew import get_shuffle_partitions
from duesight.plans.experiments.evidence import PilotEvents
from duesight.plans.experiments.matching import arm_sizes, matching_weight, stratum
from duesight.plans.experiments.population import (
    arm_conditions,
    build_pilot_population,
    get_pilot_members,
)
from duesight.plans.features.accounts import with_activity
from duesight.plans.features.agents import valid_sessions
from duesight.plans.golden.events import get_valid_recoveries
from duesight.plans.metrics.financial import unit_cost
from duesight.policy import BREAK_EVEN_UPLIFT_PCT, PILOT_CUTOVER, SCENARIOS
from duesight.sources.storage import materialize
from duesight.sources.tables import RawTables, Tables

_EXTRA_RESAMPLES = 20


def estimate_incremental_recovery(
    population: DataFrame, break_even_pct: float = BREAK_EVEN_UPLIFT_PCT
) -> DataFrame:
    """Estimate the difference in mean ``post_recovery`` (treated minus control) for ``ALL`` and ``MATCHED`` accounts.

    Weights are constant within a stratum, so the count, mean and variance per stratum and arm are sufficient.
    This avoids joining the weights back to the accounts.
    """
    outcomes = {
        arm: when(in_arm, col("post_recovery").cast("double"))
        for arm, in_arm in arm_conditions().items()
    }
    stratum_stats = materialize(
        population.groupBy(stratum()).agg(
            *arm_sizes(),
            *(avg(outcome).alias(f"{arm}_mean") for arm, outcome in outcomes.items()),
            *(
                var_pop(outcome).alias(f"{arm}_variance")
                for arm, outcome in outcomes.items()
            ),
        )
    )
    weights = {
        "ALL": {arm: lit(1.0) for arm in outcomes},
        "MATCHED": {arm: matching_weight(lit(arm == "treated")) for arm in outcomes},
    }

    def weighted_count(cohort: str, arm: str) -> Column:
        return weights[cohort][arm] * col(f"{arm}_accounts")

    def weighted_mean(cohort: str, arm: str) -> Column:
        return ratio(
            F.sum(weighted_count(cohort, arm) * col(f"{arm}_mean")),
            F.sum(weighted_count(cohort, arm)),
        )

    def build_row(cohort: str) -> dict[str, object]:
        row: dict[str, object] = {"population": cohort}
        for arm, weight in weights[cohort].items():
            mean_sq_deviation = (
                col(f"{arm}_variance")
                + (col(f"{arm}_mean") - col(f"overall.{cohort}_{arm}")) ** 2
            )
            row[f"{arm}_accounts"] = total(f"{arm}_accounts", weight > 0)
            row[f"{arm}_mean"] = weighted_mean(cohort, arm)
            row[f"{arm}_error"] = ratio(
                F.sum(weight * weighted_count(cohort, arm) * mean_sq_deviation),
                F.sum(weighted_count(cohort, arm)) ** 2,
            )
        return row

    overall_means = stratum_stats.agg(
        struct(
            *(
                weighted_mean(cohort, arm).alias(f"{cohort}_{arm}")
                for cohort in weights
                for arm in outcomes
            )
        )
    )
    difference = col("treated_mean") - col("control_mean")
    uplift = percent(difference, "control_mean")
    return aggregate_to_rows(
        stratum_stats.withColumn("overall", overall_means.scalar()),
        [],
        map(build_row, weights),
    ).select(
        "population",
        "treated_accounts",
        "control_accounts",
        "treated_mean",
        "control_mean",
        difference.alias("difference"),
        sqrt(col("treated_error") + col("control_error")).alias("standard_error"),
        uplift.alias("uplift_pct"),
        (difference * col("treated_accounts")).alias("incremental_total"),
        coalesce_false(uplift > break_even_pct).alias("beats_break_even"),
    )


def compare_secondary_outcomes(
    raw: Tables,
    cutover: date = PILOT_CUTOVER,
    members: DataFrame | None = None,
    evidence: PilotEvents | None = None,
) -> DataFrame:
    """Compare contact, promise-to-pay, cost and productivity rates between arms, on or after the cutover.

    Agents serve both arms, so their logged hours are allocated in proportion to each arm's share of all calls.
    """

    def filter_post_cutover(events: DataFrame, time_col: str) -> DataFrame:
        return events.filter(col(time_col) >= timestamp_literal(cutover))

    def aggregate_by_account(
        events: DataFrame, time_col: str, *aggs: Column
    ) -> DataFrame:
        return filter_post_cutover(events, time_col).groupBy("account_id").agg(*aggs)

    members = get_pilot_members(raw, cutover) if members is None else members
    evidence = evidence or PilotEvents(raw)
    calls = filter_post_cutover(evidence.calls, "event_at_utc")
    has_agent = col("agent_id").isNotNull()
    recovery_aggs = [
        money_total("amount").alias("recovery"),
        money_total("amount", has_agent).alias("agent_recovery"),
    ]
    activity = union_by_name(
        [
            aggregate_by_account(calls, "event_at_utc", *call_counts()),
            aggregate_by_account(
                raw["call_attempts"], "event_at", lit(1).alias("attempted")
            ),
            aggregate_by_account(
                raw["promises_to_pay"].distinct(),
                "created_at",
                lit(1).alias("promised"),
                *promise_counts(),
            ),
            aggregate_by_account(
                evidence.touches, "touched_at", money_total(unit_cost()).alias("cost")
            ),
            aggregate_by_account(evidence.attributed, "paid_at", *recovery_aggs),
        ]
    )
    arm_aggs = [
        struct(
            *(total(name, in_arm).alias(name) for name in activity.columns[1:])
        ).alias(arm)
        for arm, in_arm in arm_conditions().items()
    ]
    sessions = filter_post_cutover(
        valid_sessions(raw["agent_sessions"]), "login_at"
    ).filter(has_agent)
    totals = side_by_side(
        [],
        activity.join(members.select("account_id", "arm"), "account_id").agg(*arm_aggs),
        calls.agg(F.count("*").alias("all_calls")),
        sessions.agg(to_hours(total("session_seconds")).alias("all_hours")),
    )

    def compute_rates(arm_totals: Column) -> dict[str, Column]:
        allocated_hours = col("all_hours") * ratio(
            arm_totals["call_count"], "all_calls"
        )
        return {
            "contact_rate": ratio(
                arm_totals["answered_calls"], arm_totals["call_count"]
            ),
            "ptp_rate": ratio(arm_totals["promised"], arm_totals["attempted"]),
            "ptp_kept_rate": ratio(
                arm_totals["kept_ptps"],
                arm_totals["kept_ptps"] + arm_totals["broken_ptps"],
            ),
            "cost_per_rupee_recovered": ratio(
                arm_totals["cost"], arm_totals["recovery"]
            ),
            "recovery_per_agent_hour": ratio(
                arm_totals["agent_recovery"], allocated_hours
            ),
        }

    treated = compute_rates(col("treated"))
    control = compute_rates(col("control"))
    rows = (
        {"metric": name, "treated_value": treated[name], "control_value": control[name]}
        for name in treated
    )
    return explode_rows(totals, [], rows).withColumn(
        "difference", col("treated_value") - col("control_value")
    )


def estimate_diff_in_diff(
    members: DataFrame,
    recoveries: DataFrame,
    cutover: date = PILOT_CUTOVER,
    months: int = 4,
) -> DataFrame:
    """Estimate the difference-in-differences in monthly recovery over ``months`` before and after the cutover.

    ``pretrend_slope`` is the pre-cutover trend in the difference between arms. The effect can be interpreted
    as causal only if that slope is near 0 (the parallel trends assumption).
    """
    month_offset = calendar_months_between(lit(cutover), "paid_at")
    pre_month_cols = [f"month_{i}" for i in range(months)]
    recovery_aggs = [
        money_total("amount", month_offset == i - months).alias(name)
        for i, name in enumerate(pre_month_cols)
    ]
    recovery_aggs.append(
        money_total("amount", month_offset.between(-months, -1)).alias("pre")
    )
    recovery_aggs.append(
        money_total("amount", month_offset.between(0, months - 1)).alias("post")
    )
    monthly_change = (col("post") - col("pre")).cast("double") / months
    arm_filters = arm_conditions()

    def arm_mean(column: str, arm: str) -> Column:
        return ratio(total(column, arm_filters[arm]), count_if(arm_filters[arm]))

    def mean_diff(column: str) -> Column:
        return arm_mean(column, "treated") - arm_mean(column, "control")

    centred_months = [i - (months - 1) / 2 for i in range(months)]
    slope = ratio(
        sum(x * mean_diff(name) for x, name in zip(centred_months, pre_month_cols)),
        lit(sum(x * x for x in centred_months)),
    )
    variance = sum(
        ratio(var_samp(when(in_arm, monthly_change)), count_if(in_arm))
        for in_arm in arm_filters.values()
    )
    return with_activity(
        members.select("account_id", "arm"), recoveries, "account_id", recovery_aggs
    ).agg(
        *arm_sizes(),
        *(
            (arm_mean(period, arm) / months).alias(f"{arm}_{period}")
            for arm in arm_filters
            for period in ("pre", "post")
        ),
        ((mean_diff("post") - mean_diff("pre")) / months).alias("effect"),
        sqrt(variance).alias("standard_error"),
        slope.alias("pretrend_slope"),
    )


def _poisson_inverse_cdf(uniform: Column) -> Column:
    """Convert a uniform value to a Poisson(1) count by inverse transform sampling, up to double precision."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(18)))
    draws = when(uniform < cdf[0], 0)
    for count, threshold in enumerate(cdf[1:], start=1):
        draws = draws.when(uniform < threshold, count)
    return draws.otherwise(len(cdf))


def bootstrap_uplift(
    population: DataFrame,
    resamples: int = 1000,
    seed: int = 1,
    break_even_pct: float = BREAK_EVEN_UPLIFT_PCT,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the difference in mean recovery and the probability of exceeding break-even.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): when an arm is sampled with replacement, each
    account's draw count is approximately Poisson. Deriving that count from a hash of the seed, account and
    resample computes all resamples in one pass, independent of row order, with each task emitting one row per
    resample. A resample that leaves a small arm empty is replaced by an extra one, and the ``resamples``
    column reports how many were used.
    """
    arm_filters = arm_conditions()
    population = materialize(population.select("account_id", "arm", "post_recovery"))
    valid_fraction = math.prod(
        1 - math.exp(-max(size, 1)) for size in population.agg(*arm_sizes()).first()
    )
    total_resamples = math.ceil((resamples + _EXTRA_RESAMPLES) / valid_fraction**2)
    accounts = population.select(
        xxhash64(lit(seed), "account_id").alias("key"),
        *(in_arm.alias(arm) for arm, in_arm in arm_filters.items()),
        expr("post_recovery DIV 10000").alias("ten_thousands"),
        (col("post_recovery") % 10000 * 100).cast("bigint").alias("paise"),
    ).repartition(get_shuffle_partitions(population), "key")
    uniform = shiftrightunsigned(xxhash64("key", "resample"), 11) / 2.0**53
    # Resample 0 includes every account exactly once, so it gives the observed difference.
    is_observed = col("resample") == 0

    def arm_mean(arm: str) -> Column:
        """Compute the arm's mean recovery, weighted by draw count.

        Amounts are summed as two integers, which is exact in any order and much faster than high-precision decimals.
        """
        high_sum, low_sum = (
            total(col("draws") * col(part), col(arm))
            for part in ("ten_thousands", "paise")
        )
        return ratio(
            high_sum * 10000.0 + low_sum / 100, total("draws", col(arm))
        ).alias(arm)

    resample_means = (
        accounts.withColumn("resample", explode(sequence(lit(0), lit(total_resamples))))
        .withColumn("uniform", uniform)
        .withColumn(
            "draws",
            when(is_observed, 1).otherwise(_poisson_inverse_cdf(col("uniform"))),
        )
        .groupBy("resample")
        .agg(*map(arm_mean, arm_filters))
    )
    difference = col("treated") - col("control")
    exceeds_break_even = col("treated") > col("control") * (1 + break_even_pct / 100)
    valid_resamples = (
        resample_means.filter(difference.isNotNull())
        .orderBy("resample")
        .limit(resamples + 1)
    )
    return valid_resamples.agg(
        F.max(when(is_observed, difference)).alias("difference"),
        percentile(when(~is_observed, difference), 0.025).alias("lower_bound"),
        percentile(when(~is_observed, difference), 0.975).alias("upper_bound"),
        avg(when(~is_observed, exceeds_break_even.cast("int"))).alias(
            "break_even_chance"
        ),
        coalesce(F.sum((~is_observed).cast("int")), lit(resamples))
        .cast("int")
        .alias("resamples"),
    )


def estimate_sample_size(
    population: DataFrame, significance: float = 0.05, power: float = 0.8
) -> DataFrame:
    """Estimate the accounts per arm that a two-sided test needs to detect each scenario and break-even uplift.

    The mean and variance come from the past pilot's control arm. ``detectable`` indicates whether that
    pilot's arms were large enough to detect the uplift.
    """
    control_outcome = when(
        arm_conditions()["control"], col("post_recovery").cast("double")
    )
    stats = population.agg(
        *arm_sizes(),
        avg(control_outcome).alias("mean"),
        var_samp(control_outcome).alias("variance"),
    )
    z = NormalDist().inv_cdf(1 - significance / 2) + NormalDist().inv_cdf(power)
    standard_error = sqrt(
        ratio("variance", "treated_accounts") + ratio("variance", "control_accounts")
    )
    min_detectable_pct = percent(z * standard_error, "mean")

    def build_row(scenario: str, uplift_pct: float) -> dict[str, object]:
        sample_size = ratio(
            2 * z**2 * col("variance"), (col("mean") * uplift_pct / 100) ** 2
        )
        return {
            "scenario": scenario,
            "uplift_pct": float(uplift_pct),
            "accounts_per_arm": ceil(sample_size),
            "smallest_detectable_pct": min_detectable_pct,
            "detectable": coalesce_false(min_detectable_pct <= uplift_pct),
        }

    uplifts = {**SCENARIOS, "Break-even": BREAK_EVEN_UPLIFT_PCT}
    return explode_rows(
        stats,
        [],
        (build_row(scenario, uplift_pct) for scenario, uplift_pct in uplifts.items()),
    )


def incremental_recovery(
    spark: SparkSession, data_dir: str, cutover: date = PILOT_CUTOVER
) -> DataFrame:
    """Estimate the pilot's primary outcome, incremental recovery per eligible account, and compare it with break-even."""
    return estimate_incremental_recovery(
        build_pilot_population(RawTables(spark, data_dir), cutover)
    )


def pilot_secondary_outcomes(
    spark: SparkSession, data_dir: str, cutover: date = PILOT_CUTOVER
) -> DataFrame:
    """Compare contact, promise-to-pay, productivity and cost metrics between the pilot arms."""
    return compare_secondary_outcomes(RawTables(spark, data_dir), cutover)


def diff_in_diff(
    spark: SparkSession, data_dir: str, cutover: date = PILOT_CUTOVER
) -> DataFrame:
    """Estimate the targeting effect, adjusted for baseline differences between the arms."""
    raw = RawTables(spark, data_dir)
    return estimate_diff_in_diff(
        get_pilot_members(raw, cutover), get_valid_recoveries(raw), cutover
    )


def uplift_bootstrap(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = 1
) -> DataFrame:
    """Estimate the uncertainty in incremental recovery without assuming normally distributed payments."""
    return bootstrap_uplift(
        build_pilot_population(RawTables(spark, data_dir)), resamples, seed
    )


def pilot_sample_size(
    spark: SparkSession, data_dir: str, significance: float = 0.05, power: float = 0.8
) -> DataFrame:
    """Estimate the sample size a controlled experiment needs to support the investment decision."""
    return estimate_sample_size(
        build_pilot_population(RawTables(spark, data_dir)), significance, power
    )
