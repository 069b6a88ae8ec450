"""Pilot guardrails: assumption checks, complaint rates and the rollout decision."""

import operator
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    grouping,
    isnull,
    lit,
    sqrt,
    struct,
    when,
)

from duesight.functions.measures import coalesce_false, money_total, ratio, total
from duesight.functions.times import (
    days,
    timestamp_literal,
    month_of,
    calendar_months_between,
)
from duesight.operators.ordered import as_of_join, greatest_before
from duesight.operators.reshape import aggregate_to_rows, union_by_name
from duesight.operators.selection import prefilter_by_keys
from duesight.operators.skew import salted_lookup_join
from duesight.plans.attribution.timeline import TOUCH_SCHEMA, get_raw_touches
from duesight.plans.experiments.effects import (
    compare_secondary_outcomes,
    estimate_diff_in_diff,
    estimate_incremental_recovery,
)
from duesight.plans.experiments.evidence import PilotEvents
from duesight.plans.experiments.population import (
    arm_conditions,
    build_pilot_population,
    get_pilot_members,
)
from duesight.plans.portfolio.eligibility import is_eligible, with_status_changes
from duesight.policy import ATTRIBUTION_DAYS, BREAK_EVEN_UPLIFT_PCT, PILOT_CUTOVER
from duesight.sources.storage import materialize, materialize_all, publish
from duesight.sources.tables import RawTables, Tables

# Maps each assumption violation indicator to the denominator column for its rate.
INDICATOR_DENOMINATORS = {
    "eligibility_exits": "eligible_months",
    "other_channels": "touches",
    "incomplete_calls": "calls",
    "incomplete_payments": "payments",
    "late_payments": "payments",
    "duplicate_payments": "payments",
}
Z_SCORE_THRESHOLD = 3

COMPLAINT_GROUPING_SETS = {
    "ALL": (),
    "CHANNEL": ("channel",),
    "VENDOR": ("vendor_id",),
    "ARM": ("arm",),
    "DETAIL": ("channel", "vendor_id", "arm"),
}

# Maps each criterion to the comparison that its value and threshold must satisfy.
DECISION_CRITERIA: dict[str, Callable[[Column, Column], Column]] = {
    "incremental_recovery": operator.gt,
    "break_even": operator.gt,
    "recovery_per_account": operator.gt,
    "stable_data": operator.le,
    "cost_per_rupee_recovered": operator.le,
    "complaint_rate": operator.le,
    "contact_rate": operator.ge,
    "ptp_rate": operator.ge,
    "ptp_kept_rate": operator.ge,
    "recovery_per_agent_hour": operator.ge,
    "attribution_coverage": operator.ge,
}


def _count_indicators(
    raw: Tables, evidence: PilotEvents, cutover: date, months: int
) -> DataFrame:
    """Count each indicator's numerator and denominator per account, before and after the cutover (``is_post``)."""

    def count_by_period(df: DataFrame, time_col: str, **counts: Column) -> DataFrame:
        month_offset = calendar_months_between(lit(cutover), time_col)
        grouped = df.filter(month_offset.between(-months, months - 1)).groupBy(
            "account_id", (month_offset >= 0).alias("is_post")
        )
        return grouped.agg(*(count.alias(name) for name, count in counts.items()))

    def count_any_null(*columns: str) -> Column:
        return count_if(array_contains(array(*map(isnull, columns)), True))

    month_spine = array(
        *(
            add_months(month_of(lit(cutover)), offset)
            for offset in range(-months, months)
        )
    )
    account_months = with_status_changes(
        raw["accounts"], raw["account_status_history"]
    ).withColumn("month", explode(month_spine))
    exit_count = count_if(~is_eligible(add_months("month", 1)))
    row_count = F.count("*")
    calls = evidence.calls
    non_call_count = count_if(col("channel") != "CALL")
    return union_by_name(
        [
            count_by_period(
                account_months.filter(is_eligible()),
                "month",
                eligible_months=row_count,
                eligibility_exits=exit_count,
            ),
            count_by_period(
                evidence.touches,
                "touched_at",
                touches=row_count,
                other_channels=non_call_count,
            ),
            count_by_period(
                calls,
                "event_at_utc",
                calls=row_count,
                incomplete_calls=count_any_null("agent_id", "borrower_id"),
            ),
            count_by_period(
                raw["payments"],
                "event_at",
                payments=row_count,
                incomplete_payments=count_any_null(
                    "borrower_id", "amount", "payment_reference"
                ),
                late_payments=count_if(col("ingestion_at") > col("event_at") + days(1)),
                duplicate_payments=row_count,
            ),
            # Every raw payment was counted as a duplicate above, so subtract the deduplicated count.
            count_by_period(
                evidence.winners, "event_at", duplicate_payments=-row_count
            ),
        ]
    )


def check_assumptions(
    raw: Tables,
    members: DataFrame,
    cutover: date = PILOT_CUTOVER,
    months: int = 4,
    evidence: PilotEvents | None = None,
) -> DataFrame:
    """Compute each indicator's rate per arm over ``months`` before and after the cutover.

    An indicator is flagged if its change differs between arms by more than three standard errors. In that case
    the arms differ in more than targeting, and the estimated treatment effect may be confounded.
    """
    period_filters = {"pre": ~col("is_post"), "post": col("is_post")}
    group_filters = {
        f"{arm}_{period}": in_arm & in_period
        for arm, in_arm in arm_conditions().items()
        for period, in_period in period_filters.items()
    }

    def build_row(indicator: str) -> dict[str, object]:
        denominators = {
            name: total(INDICATOR_DENOMINATORS[indicator], in_group)
            for name, in_group in group_filters.items()
        }
        rates = {
            name: ratio(total(indicator, in_group), denominators[name])
            for name, in_group in group_filters.items()
        }
        variance = sum(
            ratio(rate * (1 - rate), denominators[name]) for name, rate in rates.items()
        )
        return {"indicator": indicator, **rates, "standard_error": sqrt(variance)}

    indicator_counts = _count_indicators(
        raw, evidence or PilotEvents(raw), cutover, months
    )
    indicator_counts = indicator_counts.join(
        members.select("account_id", "arm"), "account_id"
    )
    differential_change = (col("treated_post") - col("treated_pre")) - (
        col("control_post") - col("control_pre")
    )
    return aggregate_to_rows(
        indicator_counts, [], map(build_row, INDICATOR_DENOMINATORS)
    ).select(
        "indicator",
        *group_filters,
        differential_change.alias("differential_change"),
        "standard_error",
        coalesce_false(
            F.abs(differential_change) > Z_SCORE_THRESHOLD * col("standard_error")
        ).alias("is_flagged"),
    )


def link_complaints(
    complaints: DataFrame, touches: DataFrame, window_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Join each complaint to the latest ``touch`` for the same account and channel within the window.

    Complaints are deduplicated, and those with a null account or timestamp are dropped.
    """
    join_keys = ["account_id", "channel"]
    valid_complaints = complaints.distinct().dropna(subset=["account_id", "event_at"])
    touch_struct = struct(*list(TOUCH_SCHEMA)[1:])
    events = touches.select(
        *join_keys, col("touched_at").alias("event_at"), touch_struct.alias("touch")
    )
    events = materialize(prefilter_by_keys(events, complaints, join_keys))
    linked = as_of_join(
        valid_complaints, events, join_keys, "event_at", [greatest_before("touch")]
    )
    in_window = col("touch.touched_at") >= col("event_at") - days(window_days)
    return linked.withColumn("touch", when(in_window, col("touch")))


def compute_complaint_rates(
    raw: Tables,
    members: DataFrame,
    cutover: date = PILOT_CUTOVER,
    evidence: PilotEvents | None = None,
) -> DataFrame:
    """Compute complaints per thousand touches before and after the cutover for each of ``COMPLAINT_GROUPING_SETS``.

    Complaints have no vendor, so it is taken from the linked touch. Accounts outside the pilot have a null arm.
    """

    def count_by_period(df: DataFrame, time_col: str, *counts: Column) -> DataFrame:
        period = (
            when(col(time_col) < timestamp_literal(cutover), "PRE")
            .otherwise("POST")
            .alias("period")
        )
        return df.groupBy("account_id", period, "channel", "vendor_id").agg(*counts)

    evidence = evidence or PilotEvents(raw)
    linked = link_complaints(raw["complaints"], get_raw_touches(raw)).withColumn(
        "vendor_id", col("touch.vendor_id")
    )
    unlinked_count = count_if(col("touch").isNull()).alias("unlinked_complaints")
    count_dfs = [
        count_by_period(
            evidence.touches, "touched_at", F.count("*").alias("touch_count")
        ),
        count_by_period(
            linked, "event_at", F.count("*").alias("complaint_count"), unlinked_count
        ),
    ]
    dimensions = COMPLAINT_GROUPING_SETS["DETAIL"]
    grouping_flags = array(*(grouping(column) == 1 for column in dimensions))
    level_labels = (
        when(grouping_flags == lit([c not in keys for c in dimensions]), name)
        for name, keys in COMPLAINT_GROUPING_SETS.items()
    )
    count_cols = ("touch_count", "complaint_count", "unlinked_complaints")
    return (
        union_by_name(count_dfs)
        .join(members.select("account_id", "arm"), "account_id", "left")
        .groupingSets(
            [["period", *keys] for keys in COMPLAINT_GROUPING_SETS.values()],
            "period",
            *dimensions,
        )
        .agg(
            coalesce(*level_labels).alias("level"),
            *(total(name).alias(name) for name in count_cols),
        )
        .select("period", "level", *dimensions, *count_cols)
        .withColumn(
            "complaints_per_thousand",
            ratio(1000 * col("complaint_count"), "touch_count"),
        )
    )


def evaluate_pilot(
    raw: Tables,
    cutover: date = PILOT_CUTOVER,
    break_even_pct: float = BREAK_EVEN_UPLIFT_PCT,
) -> DataFrame:
    """Evaluate each of ``DECISION_CRITERIA`` against its threshold. The decision is ``SCALE`` only if all pass.

    Guardrails use the treated arm's metric as the value and the control arm's as the threshold. A criterion
    fails if its value or threshold is null.
    """

    def build_criteria(
        df: DataFrame, **criteria: tuple[Column, Column | float]
    ) -> DataFrame:
        rows = (
            {
                "criterion": name,
                "value": value.cast("double"),
                "threshold": lit(threshold).cast("double"),
            }
            for name, (value, threshold) in criteria.items()
        )
        return aggregate_to_rows(df, [], rows)

    def compute_by_arm(metric_fn: Callable[[Column], Column]) -> tuple[Column, ...]:
        return tuple(map(metric_fn, arm_conditions().values()))

    def get_complaint_rate(in_arm: Column) -> Column:
        return F.max(when(in_arm, col("complaints_per_thousand")))

    def compute_coverage(in_arm: Column) -> Column:
        return ratio(
            money_total("amount", in_arm & col("touched_at").isNotNull()),
            money_total("amount", in_arm),
        )

    evidence = PilotEvents(raw)
    evidence.store()
    population = materialize(build_pilot_population(raw, cutover, evidence))
    attributed = evidence.attributed
    assumptions = check_assumptions(raw, population, cutover, evidence=evidence)
    outcomes = compare_secondary_outcomes(raw, cutover, population, evidence)
    matched_effect = estimate_incremental_recovery(population).filter(
        col("population") == "MATCHED"
    )
    complaint_rates = compute_complaint_rates(
        raw, population, cutover, evidence
    ).filter("period = 'POST' AND level = 'ARM'")
    post_recoveries = salted_lookup_join(
        attributed.filter(col("paid_at") >= timestamp_literal(cutover)),
        population,
        ["account_id"],
        ["payment_id"],
    )
    uplift = F.max("uplift_pct")
    criteria_dfs = materialize_all(
        build_criteria(
            matched_effect,
            incremental_recovery=(F.max("difference"), 0),
            break_even=(uplift, break_even_pct),
        ),
        build_criteria(
            estimate_diff_in_diff(population, attributed, cutover),
            recovery_per_account=(F.max("effect"), 0),
        ),
        build_criteria(assumptions, stable_data=(count_if("is_flagged"), 0)),
        build_criteria(
            complaint_rates, complaint_rate=compute_by_arm(get_complaint_rate)
        ),
        build_criteria(
            post_recoveries, attribution_coverage=compute_by_arm(compute_coverage)
        ),
        outcomes.drop("difference").toDF("criterion", "value", "threshold"),
    )
    value = col("value")
    threshold = col("threshold")
    checks = (
        when(col("criterion") == name, compare(value, threshold))
        for name, compare in DECISION_CRITERIA.items()
    )
    decision = when(bool_and("passed").over(Window.partitionBy()), "SCALE").otherwise(
        "HOLD"
    )
    return (
        union_by_name(criteria_dfs)
        .withColumn("passed", coalesce_false(coalesce(*checks)))
        .withColumn("decision", decision)
    )


def pilot_assumption_checks(
    spark: SparkSession, data_dir: str, cutover: date = PILOT_CUTOVER
) -> DataFrame:
    """Check whether eligibility, channel mix or data quality changed more in one pilot arm than in the other."""
    raw = RawTables(spark, data_dir)
    return check_assumptions(raw, get_pilot_members(raw, cutover), cutover)


def complaint_rate(
    spark: SparkSession, data_dir: str, cutover: date = PILOT_CUTOVER
) -> DataFrame:
    """Compute complaints per thousand touches by channel, vendor and pilot arm, before and after the cutover."""
    raw = RawTables(spark, data_dir)
    return compute_complaint_rates(raw, get_pilot_members(raw, cutover), cutover)


def pilot_scale_decision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: date = PILOT_CUTOVER,
) -> DataFrame:
    """Decide whether to roll out the new targeting strategy and publish the decision with its criteria."""
    return publish(
        evaluate_pilot(RawTables(spark, data_dir), cutover),
        output_dir,
        "pilot_scale_decision",
    )
