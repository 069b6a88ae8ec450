"""Models that rank accounts for collection by payment propensity and by uplift from the new strategy."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from duesight.functions.measures import money_total, coalesce_zero, ratio
from duesight.functions.rules import dpd_band, is_answered
from duesight.functions.times import (
    SECONDS_PER_DAY,
    days,
    in_range,
    timestamp_literal,
    month_of,
    seconds_between,
)
from duesight.operators.ordered import with_row_number
from duesight.operators.reshape import union_by_name
from duesight.plans.experiments.learning import (
    Encoder,
    fit_encoder,
    log_scale,
    predict_amount,
    predict_probability,
    fit_covariate_encoder,
)
from duesight.plans.experiments.population import (
    get_accounts_with_state,
    is_treated,
    get_eligible_accounts,
    get_pilot_members,
)
from duesight.plans.features.accounts import before, with_activity
from duesight.plans.golden.events import call_events, get_valid_recoveries
from duesight.plans.portfolio.eligibility import build_month_calendar
from duesight.policy import AS_OF, PILOT_CUTOVER, SCORING_MONTH
from duesight.sources.storage import materialize, materialize_all
from duesight.sources.tables import RawTables, Tables

# Lookback windows, in days, for the activity features computed alongside an account's lifetime rates.
LOOKBACK_WINDOWS = (7, 30, 90, 180)

ROLLOUT_WAVES = 10
# The local hours of each call slot, and the prior weight (in calls) given to the portfolio's answer rate.
CALL_SLOTS = {"MORNING": (8, 11), "AFTERNOON": (12, 16), "EVENING": (17, 20)}
SLOT_PRIOR_CALLS = 5


def _materialize_calls_and_recoveries(raw: Tables) -> tuple[DataFrame, DataFrame]:
    calls = call_events(raw["calls"]).select(
        "account_id", "event_at", "event_at_utc", "call_status"
    )
    return materialize_all(calls, get_valid_recoveries(raw))


def _in_lookback_window(time_col: str, as_of: date, window_days: int) -> Column:
    return (col(time_col) >= timestamp_literal(as_of) - days(window_days)) & (
        col(time_col) < timestamp_literal(as_of)
    )


def _months_before(as_of: date, event_time: Column) -> Column:
    return seconds_between(event_time, timestamp_literal(as_of)).cast("double") / (
        30 * SECONDS_PER_DAY
    )


def with_history_features(
    accounts: DataFrame, calls: DataFrame, recoveries: DataFrame, as_of: date
) -> DataFrame:
    """Add point-in-time features from the calls and recoveries strictly before ``as_of``.

    The ``prior_`` features cover the account's whole history. They are rates per 30 days observed, starting 30
    days before its first event, so that they are comparable across dates. The others measure recent activity.
    """
    call_aggs = {"prior_calls": count("*"), "prior_answers": count_if(is_answered())}
    payment_aggs = {
        "prior_payments": count("*"),
        "prior_recovery": money_total("amount"),
    }
    lifetime_cols = [*call_aggs, *payment_aggs]
    for window_days in LOOKBACK_WINDOWS:
        call_aggs[f"calls_{window_days}"] = count_if(
            _in_lookback_window("event_at_utc", as_of, window_days)
        )
        call_aggs[f"answers_{window_days}"] = count_if(
            _in_lookback_window("event_at_utc", as_of, window_days) & is_answered()
        )
        payment_aggs[f"payments_{window_days}"] = count_if(
            _in_lookback_window("paid_at", as_of, window_days)
        )
        payment_aggs[f"recovery_{window_days}"] = money_total(
            "amount", _in_lookback_window("paid_at", as_of, window_days)
        )
    payment_aggs["payment_freshness"] = exp(-_months_before(as_of, F.max("paid_at")))
    for events, time_col, aggs in (
        (calls, "event_at_utc", call_aggs),
        (recoveries, "paid_at", payment_aggs),
    ):
        agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
        first_event_at = F.min(time_col).alias(time_col)
        accounts = with_activity(
            accounts,
            before(events, time_col, as_of),
            "account_id",
            agg_exprs,
            first_event_at,
        )
    months_observed = 1 + coalesce_zero(
        _months_before(as_of, least("event_at_utc", "paid_at"))
    )
    return accounts.withColumns(
        {name: ratio(name, months_observed) for name in lifetime_cols}
    ).drop("event_at_utc", "paid_at")


def _with_outcome(
    accounts: DataFrame, recoveries: DataFrame, condition: Column
) -> DataFrame:
    """Add ``post_recovery``, the sum of the recoveries matching ``condition``."""
    outcome = money_total("amount").alias("post_recovery")
    return with_activity(
        accounts, recoveries.filter(condition), "account_id", [outcome]
    )


def build_payment_examples(
    raw: Tables, calls: DataFrame, recoveries: DataFrame, month: date
) -> DataFrame:
    """Return accounts open at the start of a report month, with point-in-time features and that month's ``paid`` label."""
    is_report_month = (
        build_month_calendar(raw["payments"])
        .filter(col("month") == lit(month))
        .exists()
    )
    accounts = get_eligible_accounts(
        raw["accounts"], raw["account_status_history"], month
    ).filter(is_report_month)
    base_features = accounts.select(
        "account_id", "risk_segment", "loan_type", "dpd", "outstanding_amount"
    )
    in_month = month_of("paid_at") == lit(month)
    examples = _with_outcome(
        with_history_features(base_features, calls, recoveries, month),
        recoveries,
        in_month,
    )
    return examples.withColumn("paid", col("post_recovery") > 0).drop("post_recovery")


def rank_by_propensity(raw: Tables, month: date = SCORING_MONTH) -> DataFrame:
    """Train on the month before ``month``, and rank ``month``'s accounts by predicted payment probability.

    ``paid`` is the actual outcome in ``month``. It is included for evaluation and is never used in training.
    """
    month = month.replace(day=1)
    calls, recoveries = _materialize_calls_and_recoveries(raw)
    training, scoring = materialize_all(
        build_payment_examples(
            raw, calls, recoveries, (month - timedelta(days=1)).replace(day=1)
        ),
        build_payment_examples(raw, calls, recoveries, month),
    )
    numeric_features = [
        *map(
            log_scale,
            training.drop("account_id", "risk_segment", "loan_type", "paid").columns,
        )
    ]
    categorical_features = [
        "risk_segment",
        "loan_type",
        dpd_band(),
        col("outstanding_amount").isNull(),
    ]
    encode = fit_encoder(training, numeric_features, categorical_features)
    scored = predict_probability(
        encode(training), col("paid"), encode(scoring), "score"
    )
    order_by = [desc("score"), "account_id"]
    ranked = with_row_number(
        scored.select("account_id", "score", "paid"), order_by, "priority_rank"
    )
    return ranked.select("account_id", "score", "priority_rank", "paid")


def _compute_residuals(pilot: DataFrame) -> tuple[DataFrame, Encoder]:
    """Compute the treatment (``exposure``) and outcome (``surprise``) residuals after regressing on the covariates.

    Also return the effect model's ``features`` and their encoder. That model uses only log-scaled amounts,
    as it would otherwise predict extreme effects for the largest accounts.
    """
    encoded = fit_covariate_encoder(pilot)(pilot)
    encoded = predict_probability(encoded, is_treated(), encoded, "propensity")
    encoded = predict_amount(
        encoded, col("post_recovery"), encoded, "expected_recovery"
    )
    treatment_residual = (is_treated().cast("double") - col("propensity")).alias(
        "exposure"
    )
    outcome_residual = (col("post_recovery") - col("expected_recovery")).alias(
        "surprise"
    )
    encode = fit_covariate_encoder(pilot, plain_amounts=False)
    return (
        materialize(
            encode(encoded.drop("features")).select(
                "account_id", "features", treatment_residual, outcome_residual
            )
        ),
        encode,
    )


def _fit_predict_effect(residuals: DataFrame, scoring: DataFrame) -> DataFrame:
    pseudo_outcome = ratio("surprise", "exposure")
    return predict_amount(
        residuals, pseudo_outcome, scoring, "expected_uplift", col("exposure") ** 2
    ).drop("features")


def _cross_fit(
    residuals: DataFrame,
    fit_predict: Callable[[DataFrame, DataFrame], DataFrame],
    split_salt: str,
) -> DataFrame:
    """Score each of two folds with a model fitted on the other. ``split_salt`` determines the fold assignment."""
    in_first_fold = xxhash64(lit(split_salt), "account_id") < 0
    return materialize(
        union_by_name(
            fit_predict(residuals.filter(~in_fold), residuals.filter(in_fold))
            for in_fold in (in_first_fold, ~in_first_fold)
        )
    )


def _fit_predict_shrunk_effect(residuals: DataFrame, scoring: DataFrame) -> DataFrame:
    """Predict uplift with shrinkage towards the average effect. ``scoring`` is not used in training.

    Recovery is noisy enough that an unshrunk model finds spurious effects. Deviations from the mean prediction
    are therefore scaled by the out-of-sample calibration slope minus two standard errors, clipped to [0, 1].
    """
    held_out = _cross_fit(residuals, _fit_predict_effect, "shrinkage")
    prediction = col("expected_uplift")
    weight = col("exposure") ** 2
    residual_product = col("exposure") * col("surprise")
    weighted_means = (
        coalesce_zero(ratio(F.sum(value), F.sum(weight)))
        for value in (residual_product, weight * prediction)
    )
    average_effect, mean_prediction = held_out.agg(*weighted_means).first()
    covariance_term = residual_product * (prediction - mean_prediction)
    slope_lower_bound = ratio(
        F.sum(covariance_term) - 2 * sqrt(F.sum(covariance_term**2)),
        F.sum(weight * (prediction - mean_prediction) ** 2),
    )
    shrinkage_factor = min(
        max(held_out.agg(coalesce_zero(slope_lower_bound)).first()[0], 0.0), 1.0
    )
    return _fit_predict_effect(residuals, scoring).withColumn(
        "expected_uplift",
        average_effect + shrinkage_factor * (prediction - mean_prediction),
    )


def _with_uplift_bands(scored: DataFrame, bands: int) -> DataFrame:
    """Add ``priority_rank`` by descending expected uplift, and its quantile ``band`` from 1 to ``bands``."""
    ranked = with_row_number(
        scored, [desc("expected_uplift"), "account_id"], "priority_rank"
    )
    band = (
        floor(
            ratio((col("priority_rank") - 1) * bands, ranked.agg(count("*")).scalar())
        )
        + 1
    )
    return ranked.withColumn("band", band.cast("int"))


def predict_uplift(pilot: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``expected_uplift``, the conditional average treatment effect on ``post_recovery``.

    Uses the R-learner of Nie and Wager (2021). Treatment and outcome are first predicted from the
    covariates, and the effect is fitted to their residuals. This removes the selection bias of a pilot
    whose arms were assigned based on those same covariates.
    """
    residuals, encode = _compute_residuals(pilot)
    return _fit_predict_shrunk_effect(residuals, encode(candidates))


def calibrate_uplift(pilot: DataFrame, bands: int = 5) -> DataFrame:
    """Compare the mean prediction with the observed effect in each band of predicted uplift.

    Each of two folds is scored by the :func:`predict_uplift` model, fitted and shrunk on the other. The observed
    effect is the slope of ``surprise`` on ``exposure``, with a heteroskedasticity-robust standard error.
    """
    held_out = _cross_fit(
        _compute_residuals(pilot)[0], _fit_predict_shrunk_effect, "calibration"
    )
    residual_product = col("exposure") * col("surprise")
    weight = col("exposure") ** 2
    slope = ratio(F.sum(residual_product), F.sum(weight))
    variance_numerator = (
        F.sum(residual_product**2)
        - 2 * slope * F.sum(residual_product * weight)
        + slope**2 * F.sum(weight**2)
    )
    return (
        _with_uplift_bands(held_out, bands)
        .groupBy("band")
        .agg(
            count("*").alias("account_count"),
            avg("expected_uplift").alias("predicted_uplift"),
            slope.alias("observed_uplift"),
            ratio(sqrt(greatest(variance_numerator, lit(0.0))), F.sum(weight)).alias(
                "standard_error"
            ),
        )
    )


def with_best_call_slot(accounts: DataFrame, calls: DataFrame) -> DataFrame:
    """Add the local time slot in which each account is most likely to answer.

    Account answer rates are smoothed towards the portfolio's, so that a single call does not dominate.
    """
    slot_counts, overall_rates = [], []
    for slot, (first_hour, last_hour) in CALL_SLOTS.items():
        in_slot = hour("event_at").between(first_hour, last_hour)
        call_count = count_if(in_slot)
        answer_count = count_if(in_slot & is_answered())
        slot_counts += [
            call_count.alias(f"{slot}_calls"),
            answer_count.alias(f"{slot}_answers"),
        ]
        overall_rates.append(coalesce_zero(ratio(answer_count, call_count)).alias(slot))

    def score_slot(slot: str) -> Column:
        smoothed_answers = col(f"{slot}_answers") + SLOT_PRIOR_CALLS * col(
            f"overall.{slot}"
        )
        smoothed_rate = ratio(smoothed_answers, col(f"{slot}_calls") + SLOT_PRIOR_CALLS)
        return struct(smoothed_rate.alias("rate"), lit(slot).alias("slot"))

    return (
        with_activity(accounts, calls, "account_id", slot_counts)
        .withColumn("overall", calls.agg(struct(*overall_rates)).scalar())
        .select(
            *accounts.columns,
            greatest(*map(score_slot, CALL_SLOTS))["slot"].alias("best_call_slot"),
        )
    )


def _build_pilot_examples(
    raw: Tables, calls: DataFrame, recoveries: DataFrame, cutover: date, as_of: datetime
) -> DataFrame:
    """Build the uplift training set: pilot accounts with their pre-cutover features and post-cutover recovery."""
    members = with_history_features(
        get_pilot_members(raw, cutover, get_accounts_with_state(raw)),
        calls,
        recoveries,
        cutover,
    )
    return _with_outcome(members, recoveries, in_range("paid_at", cutover, as_of))


def plan_rollout(
    raw: Tables, cutover: date = PILOT_CUTOVER, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the accounts open at ``as_of`` by the new strategy's expected uplift in rupees, estimated from the pilot.

    Accounts with positive uplift are recommended ``NEW`` and get a ``rollout_wave``, which is their portfolio
    decile by descending uplift. The others keep the ``PREVIOUS`` strategy.
    """
    calls, recoveries = _materialize_calls_and_recoveries(raw)
    eligible = get_eligible_accounts(
        get_accounts_with_state(raw), raw["account_status_history"], as_of
    )
    pilot, candidates = materialize_all(
        _build_pilot_examples(raw, calls, recoveries, cutover, as_of),
        with_best_call_slot(
            with_history_features(eligible, calls, recoveries, as_of),
            before(calls, "event_at_utc", as_of),
        ),
    )
    scored = predict_uplift(pilot, candidates).select(
        "account_id", "expected_uplift", "best_call_slot"
    )
    has_positive_uplift = col("expected_uplift") > 0
    return _with_uplift_bands(scored, ROLLOUT_WAVES).select(
        "account_id",
        "expected_uplift",
        "priority_rank",
        when(has_positive_uplift, "NEW")
        .otherwise("PREVIOUS")
        .alias("recommended_strategy"),
        when(has_positive_uplift, col("band")).alias("rollout_wave"),
        "best_call_slot",
    )


def payment_propensity_targeting(
    spark: SparkSession, data_dir: str, month: date = SCORING_MONTH
) -> DataFrame:
    """Rank a month's accounts by their predicted probability of paying in that month."""
    return rank_by_propensity(RawTables(spark, data_dir), month)


def uplift_targeting(
    spark: SparkSession,
    data_dir: str,
    cutover: date = PILOT_CUTOVER,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Recommend a strategy, rollout wave and call slot for each eligible account."""
    return plan_rollout(RawTables(spark, data_dir), cutover, as_of)


def uplift_calibration(
    spark: SparkSession,
    data_dir: str,
    cutover: date = PILOT_CUTOVER,
    as_of: datetime = AS_OF,
    bands: int = 5,
) -> DataFrame:
    """Report predicted and observed uplift per band on held-out pilot accounts, to validate the model's ranking."""
    raw = RawTables(spark, data_dir)
    return calibrate_uplift(
        materialize(
            _build_pilot_examples(
                raw, *_materialize_calls_and_recoveries(raw), cutover, as_of
            )
        ),
        bands,
    )
