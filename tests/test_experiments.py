"""Tests for randomisation, resampling and models, using brute-force baselines, known effects and holdout data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, stddev

from duesight.plans.experiments.effects import (
    bootstrap_uplift,
    estimate_incremental_recovery,
)
from duesight.plans.experiments.learning import fit_encoder
from duesight.plans.experiments.matching import (
    match_nearest,
    propensity_score_matching,
    rake,
)
from duesight.plans.experiments.population import (
    NUMERIC_COVARIATES,
    RANDOMISATION_STRATA,
    assign_pilot_groups,
    randomise_arms,
)
from duesight.plans.experiments.targeting import (
    calibrate_uplift,
    payment_propensity_targeting,
    predict_uplift,
    uplift_targeting,
    with_best_call_slot,
    with_history_features,
)
from duesight.plans.golden.events import call_events, get_valid_recoveries
from duesight.sources.storage import materialize
from duesight.sources.tables import RawTables
from tests.support import (
    index_by_key,
    make_call_row,
    day,
    run_reference_sql,
    paid,
    sample_dir,
    values,
    write_feeds,
)


def make_synthetic_pilot(spark, size, seed, gain=500, noise=200):
    """Generate synthetic pilot accounts with risk segment as a confounder.

    High-risk accounts pay less, are treated more often, and are the only ones with a treatment effect (``gain``).
    """
    rng = np.random.default_rng(seed)
    is_high_risk = rng.random(size) < 0.5
    is_treated = rng.random(size) < np.where(is_high_risk, 0.75, 0.25)
    outcome = (
        np.where(is_high_risk, 1000, 3000)
        + gain * (is_high_risk & is_treated)
        + rng.normal(0, noise, size)
    )
    columns = {
        "account_id": [f"A{i}" for i in range(size)],
        "arm": np.where(is_treated, "TREATMENT", "CONTROL"),
        "dpd": pa.array(rng.integers(0, 180, size), mask=rng.random(size) < 0.05),
        "risk_segment": np.where(is_high_risk, "HIGH", "LOW"),
        "loan_type": rng.choice(["AUTO", "HOME"], size),
        "outstanding_amount": rng.integers(-100, 200_000, size),
        "state": pa.nulls(size, pa.string()),
        "prior_calls": rng.integers(1, 9, size),
        "prior_recovery": rng.integers(1, 9000, size),
        "post_recovery": outcome,
    }
    accounts = spark.createDataFrame(pa.table(columns))
    return materialize(
        accounts.withColumn("post_recovery", col("post_recovery").cast("decimal(28,2)"))
    )


def area_under_curve(score, label):
    positives = label.sum()
    return (score.rank()[label].sum() - positives * (positives + 1) / 2) / (
        positives * (~label).sum()
    )


def test_arm_assignment_is_balanced_random_and_stored_with_seed(spark, tmp_path):
    assignments = assign_pilot_groups(
        spark, sample_dir("sf0.1"), str(tmp_path), seed=7
    ).toPandas()
    assignments = assignments.sort_values("account_id").assign(
        side=lambda df: np.where(df.arm == "TREATMENT", 1, -1)
    )
    strata = assignments.groupby(list(RANDOMISATION_STRATA), dropna=False).side
    assert strata.sum().abs().max() <= 1
    assert 0.4 < (strata.diff().dropna() == 0).mean() < 0.6
    assert values(
        spark.read.parquet(str(tmp_path / "pilot_groups.parquet"))
        .select("seed")
        .distinct()
    ) == [(7,)]


def test_arm_assignment_depends_on_seed_but_not_row_order(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    shuffled = {**raw, "accounts": raw["accounts"].repartition(5)}
    assignments = values(randomise_arms(raw, seed=1))
    assert len(assignments) == raw["accounts"].count()
    assert (
        assignments
        == values(randomise_arms(shuffled, seed=1))
        != values(randomise_arms(raw, seed=2))
    )


def test_matching_recovers_effect_reversed_by_confounding(spark):
    effects = index_by_key(
        estimate_incremental_recovery(make_synthetic_pilot(spark, 6000, seed=1)),
        "population",
    )
    assert effects["ALL"]["difference"] < 0
    assert effects["MATCHED"]["difference"] == pytest.approx(0.75 * 500, abs=25)


def test_raking_matches_hand_calculated_weights(spark):
    # One control per stratum. Of 12 treated accounts, 9 are high-risk and 8 have an auto loan, so a control's weight
    # is 12 * segment share * loan type share. No treated account is in the South, so that control's weight is 0.
    strata = [
        (segment, loan, None) for segment in ("HIGH", "LOW") for loan in ("AUTO", None)
    ] + [("LOW", None, "South")]
    treated = [strata[0]] * 8 + [strata[1]] + [strata[3]] * 3
    columns = dict(zip(("risk_segment", "loan_type", "state"), zip(*strata, *treated)))
    columns |= {
        "account_id": range(17),
        "arm": ["CONTROL"] * 5 + ["TREATMENT"] * 12,
        "dpd": [0] * 17,
    }
    weights = [
        weight
        for _, weight in values(
            rake(spark.createDataFrame(pa.table(columns))), "account_id", "weight"
        )
    ]
    assert weights == pytest.approx([6, 3, 2, 1, 0] + [1] * 12)


def test_category_levels_get_unique_feature_indices(spark):
    df = spark.range(700).selectExpr("nullif(id, 0) AS first", "id AS second")
    indices = [
        index
        for row in fit_encoder(df, [], df.columns)(df).collect()
        for index in row.features.indices
    ]
    assert len(set(indices)) == len(indices) == 1400


def test_history_features_include_prior_calls_of_any_age(spark, tmp_path):
    calls = [make_call_row("old", "2025-08-06"), make_call_row("too new", "2026-08-01")]
    raw = RawTables(
        spark, write_feeds(tmp_path, accounts=[{"account_id": "A"}], calls=calls)
    )
    features = with_history_features(
        raw["accounts"],
        call_events(raw["calls"]),
        get_valid_recoveries(raw),
        day("2026-08-01"),
    )
    assert values(features, "prior_calls", "calls_180") == [(pytest.approx(1 / 13), 0)]


def test_no_accounts_are_scored_outside_reporting_period(spark, tmp_path):
    accounts = [{"account_id": "A", "opened_at": "2026-01-01"}]
    data_dir = write_feeds(
        tmp_path, accounts=accounts, payments=[paid("last", "2026-06-30")]
    )
    assert values(payment_propensity_targeting(spark, data_dir)) == []


def test_bootstrap_uses_reported_resample_count_for_tiny_arms(spark):
    query = "VALUES ('A', 'TREATMENT', 10.00), ('B', 'CONTROL', 4.00) AS accounts(account_id, arm, post_recovery)"
    assert values(bootstrap_uplift(spark.sql(query))) == [(6.0, 6.0, 6.0, 1.0, 1000)]


def test_bootstrap_matches_naive_resampling(spark):
    population = make_synthetic_pilot(spark, 1500, seed=2)
    accounts = population.toPandas()
    rng = np.random.default_rng(3)
    treated, control = (
        accounts.post_recovery[accounts.arm == arm].astype(float)
        for arm in ("TREATMENT", "CONTROL")
    )
    treated_means, control_means = (
        rng.choice(arm, (10_000, len(arm))).mean(axis=1) for arm in (treated, control)
    )
    differences = treated_means - control_means
    threshold_pct = 100 * (treated.mean() / control.mean() - 1) + 1

    result = values(bootstrap_uplift(population, break_even_pct=threshold_pct))
    difference, lower, upper, probability, resamples = result[0]
    assert (difference, resamples) == (
        pytest.approx(treated.mean() - control.mean()),
        1000,
    )
    assert [lower, upper] == pytest.approx(
        np.percentile(differences, [2.5, 97.5]), abs=differences.std() / 2
    )
    assert probability == pytest.approx(
        (treated_means > control_means * (1 + threshold_pct / 100)).mean(), abs=0.07
    )
    assert (
        values(
            bootstrap_uplift(population.repartition(3), break_even_pct=threshold_pct)
        )
        == result
    )


def test_bootstrap_returns_nulls_for_single_arm(spark):
    controls = make_synthetic_pilot(spark, 50, seed=4).where("arm = 'CONTROL'")
    assert values(bootstrap_uplift(controls)) == [(None, None, None, None, 1000)]


@pytest.mark.usefixtures("as_if_large")
def test_nearest_control_matches_brute_force_search(spark):
    rng = np.random.default_rng(5)
    accounts = pd.DataFrame(
        {
            "account_id": [f"A{i}" for i in range(600)],
            "arm": rng.choice(["TREATMENT", "CONTROL"], 600, p=[0.9, 0.1]),
            "score": rng.integers(0, 129, 600) / 128,
        }
    )
    controls = list(accounts[accounts.arm == "CONTROL"].itertuples())

    def find_nearest(account):
        return min(
            (abs(control.score - account.score), control.account_id)
            for control in controls
        )[1]

    expected = {
        row.account_id: find_nearest(row) if row.arm == "TREATMENT" else None
        for row in accounts.itertuples()
    }
    matched = match_nearest(spark.createDataFrame(pa.table(accounts)))
    assert dict(values(matched, "account_id", "matched_control_id")) == expected


def test_propensity_matching_balances_covariates(spark):
    data_dir = sample_dir("sf0.1")
    matched = propensity_score_matching(spark, data_dir).toPandas()
    covariates = (
        run_reference_sql("pilot_population", data_dir)
        .to_pandas()
        .set_index("account_id")[list(NUMERIC_COVARIATES)]
    )
    covariates = covariates.astype(float)
    treated = matched[matched.arm == "TREATMENT"]
    mean_differences = (
        covariates.loc[treated.account_id].mean()
        - covariates.loc[treated.matched_control_id].mean()
    )
    assert sorted(matched.account_id) == sorted(covariates.index)
    assert matched.score.mean() == pytest.approx(len(treated) / len(matched), abs=0.02)
    assert (mean_differences.abs() < 0.1 * covariates.std()).all()


def test_payment_scores_outperform_dpd_baseline_on_holdout_month(spark):
    data_dir = sample_dir("sf0.1")
    accounts = pq.read_table(
        f"{data_dir}/accounts.parquet", columns=["account_id", "dpd", "opened_at"]
    ).to_pandas()
    panel = (
        run_reference_sql("eligible_portfolio", data_dir).to_pandas().merge(accounts)
    )
    panel = panel[panel.opened_at < pd.to_datetime(panel.month)].set_index("account_id")
    july, august = (
        panel[panel.month == day(month)] for month in ("2026-07-01", "2026-08-01")
    )

    ranked = payment_propensity_targeting(spark, data_dir).toPandas()
    ranked = ranked.sort_values(
        ["score", "account_id"], ascending=[False, True]
    ).set_index("account_id")
    assert ranked.paid.to_dict() == (august.valid_payments > 0).to_dict()
    assert list(ranked.priority_rank) == list(range(1, len(august) + 1))
    assert ranked.score.mean() == pytest.approx(
        (july.valid_payments > 0).mean(), abs=0.05
    )
    baseline_auc = area_under_curve(
        -august.dpd.fillna(np.inf), august.valid_payments > 0
    )
    assert area_under_curve(ranked.score, ranked.paid) > baseline_auc + 0.02


def test_uplift_model_recovers_segment_effects_on_holdout_accounts(spark):
    scored = predict_uplift(
        make_synthetic_pilot(spark, 6000, seed=6),
        make_synthetic_pilot(spark, 1000, seed=7),
    )
    means = dict(values(scored.groupBy("risk_segment").avg("expected_uplift")))
    assert means == {
        "HIGH": pytest.approx(500, abs=60),
        "LOW": pytest.approx(0, abs=60),
    }


def test_uplift_model_does_not_overfit_noise(spark):
    pilot = make_synthetic_pilot(spark, 6000, seed=9, gain=0, noise=10_000)
    (uplift_stddev,) = (
        predict_uplift(pilot, pilot).agg(stddev("expected_uplift")).first()
    )
    assert uplift_stddev < 500


def test_calibration_shows_true_effect_in_top_band_but_not_bottom(spark):
    top, _, bottom = bands = values(
        calibrate_uplift(make_synthetic_pilot(spark, 6000, seed=8), bands=3)
    )
    assert [band[:2] for band in bands] == [(1, 2000), (2, 2000), (3, 2000)]
    for (*_, observed, std_error), true_effect in ((top, 500), (bottom, 0)):
        assert 5 < std_error < 25 and abs(observed - true_effect) < 4 * std_error


def test_rollout_plan_ranks_every_open_account(spark, odd_dir):
    plan = uplift_targeting(spark, odd_dir).toPandas().sort_values("priority_rank")
    assert (
        len(plan)
        and plan.account_id.is_unique
        and list(plan.priority_rank) == list(range(1, len(plan) + 1))
    )
    assert (
        plan.expected_uplift.is_monotonic_decreasing
        and plan.rollout_wave.dropna().is_monotonic_increasing
    )
    assert (
        list(plan.recommended_strategy == "NEW")
        == list(plan.expected_uplift > 0)
        == list(plan.rollout_wave.notna())
    )


def test_call_slot_defaults_to_portfolio_best_when_account_history_is_sparse(
    spark, tmp_path
):
    call_counts = {
        ("crowd", "09", "ANSWERED"): 60,
        ("crowd", "09", "BUSY"): 40,
        ("crowd", "18", "BUSY"): 100,
        ("regular", "18", "ANSWERED"): 20,
        ("lucky", "18", "ANSWERED"): 1,
    }
    calls = [
        make_call_row(
            None, f"2026-03-01 {hour}:00", account_id=account, call_status=status
        )
        for (account, hour, status), count in call_counts.items()
        for _ in range(count)
    ]
    accounts = [
        {"account_id": account} for account in ("regular", "lucky", "never called")
    ]
    raw = RawTables(spark, write_feeds(tmp_path, accounts=accounts, calls=calls))
    slots = dict(
        values(
            with_best_call_slot(raw["accounts"], raw["calls"]),
            "account_id",
            "best_call_slot",
        )
    )
    assert slots == {
        "regular": "EVENING",
        "lucky": "MORNING",
        "never called": "MORNING",
    }


def test_accounts_are_scored_with_single_class_training_data(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        accounts=[{"account_id": "A", "opened_at": "2026-01-01"}],
        daily_targeting=[
            {"account_id": "A", "target_date": "2026-05-01", "strategy": "NEW"}
        ],
        payments=[paid("first", "2026-06-01"), paid("last", "2026-08-01")],
    )
    assert values(propensity_score_matching(spark, data_dir)) == [
        ("A", "TREATMENT", 1.0, None)
    ]
    assert values(payment_propensity_targeting(spark, data_dir)) == [
        ("A", 0.0, 1, True)
    ]
