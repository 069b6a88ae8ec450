"""Covariate balancing for the pilot. The new strategy went to riskier accounts, so the raw arms are not comparable."""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_if,
    from_json,
    least,
    lit,
    sqrt,
    struct,
    to_json,
    var_samp,
    when,
)

from duesight.functions.measures import ratio, total
from duesight.functions.rules import dpd_band, is_large_balance
from duesight.operators.ordered import (
    greatest_before,
    min_following,
    with_segmented_aggregates,
)
from duesight.operators.reshape import aggregate_to_rows, explode_rows, union_by_name
from duesight.operators.skew import salted_lookup_join
from duesight.plans.experiments.learning import (
    predict_probability,
    fit_covariate_encoder,
)
from duesight.plans.experiments.population import (
    CATEGORICAL_COVARIATES,
    NUMERIC_COVARIATES,
    arm_conditions,
    build_pilot_population,
    is_treated,
)
from duesight.sources.storage import materialize
from duesight.sources.tables import RawTables

RAKING_COVARIATES = (*CATEGORICAL_COVARIATES, "dpd_band")
RAKING_ITERATIONS = 20
# Raking sends one factor per level to every task, so covariates above this cardinality are rejected.
MAX_RAKING_LEVELS = 100_000


def stratum() -> Column:
    """Return the coarsened pre-treatment covariates as a struct, which serves as a null-safe join key."""
    return struct(
        *CATEGORICAL_COVARIATES,
        dpd_band().alias("dpd_band"),
        is_large_balance().alias("large_balance"),
        (col("prior_calls") > 0).alias("was_called"),
        (col("prior_recovery") > 0).alias("has_paid"),
    ).alias("stratum")


def arm_sizes() -> list[Column]:
    """Return the aggregate expressions for ``treated_accounts`` and ``control_accounts``."""
    return [
        count_if(in_arm).alias(f"{arm}_accounts")
        for arm, in_arm in arm_conditions().items()
    ]


def matching_weight(treated: Column) -> Column:
    """Return an account's weight from its stratum's :func:`arm_sizes`, or 0 if either arm is empty."""
    has_both_arms = (col("treated_accounts") > 0) & (col("control_accounts") > 0)
    return (
        when(~has_both_arms, 0.0)
        .when(treated, 1.0)
        .otherwise(ratio("treated_accounts", "control_accounts"))
    )


def match_coarsened_exact(population: DataFrame) -> DataFrame:
    """Apply coarsened exact matching (Iacus, King and Porro, 2012), giving both arms equal total weight per stratum."""
    strata = population.groupBy(stratum()).agg(*arm_sizes())
    weight = matching_weight(is_treated())
    return salted_lookup_join(
        population.select("*", stratum()), strata, ["stratum"], ["account_id"]
    ).select(
        *population.columns,
        col("treated_accounts").alias("stratum_treated"),
        col("control_accounts").alias("stratum_controls"),
        (weight > 0).alias("matched"),
        weight.alias("weight"),
    )


def _numeric_moments(matched: DataFrame) -> DataFrame:
    def build_moments_row(covariate: str) -> dict[str, object]:
        moments: dict[str, object] = {"covariate": covariate}
        for arm, in_arm in arm_conditions().items():
            value = when(in_arm, col(covariate).cast("double"))
            moments[f"{arm}_mean"] = avg(value)
            moments[f"{arm}_variance"] = var_samp(value)
            moments[f"matched_{arm}_mean"] = ratio(
                F.sum(value * col("weight")), total("weight", value.isNotNull())
            )
        return moments

    return aggregate_to_rows(matched, [], map(build_moments_row, NUMERIC_COVARIATES))


def _level_moments(matched: DataFrame) -> DataFrame:
    """Compute the moments of each categorical level's indicator from counts, without one-hot encoding."""
    aggs = {
        f"{arm}_accounts": count_if(in_arm) for arm, in_arm in arm_conditions().items()
    }
    aggs |= {
        f"{arm}_weight": total("weight", in_arm)
        for arm, in_arm in arm_conditions().items()
    }
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    levels = (
        explode_rows(
            matched,
            ["arm", "weight"],
            (
                {"covariate": name, "level": col(name)}
                for name in CATEGORICAL_COVARIATES
            ),
        )
        .filter(col("level").isNotNull())
        .groupBy("covariate", "level")
        .agg(*agg_exprs)
        .withColumn("all", matched.agg(struct(*agg_exprs)).scalar())
    )
    moments = {}
    for arm in arm_conditions():
        arm_size = col(f"all.{arm}_accounts")
        proportion = ratio(f"{arm}_accounts", arm_size)
        moments[f"{arm}_mean"] = proportion
        moments[f"{arm}_variance"] = (
            proportion * (1 - proportion) * ratio(arm_size, arm_size - 1)
        )
        moments[f"matched_{arm}_mean"] = ratio(f"{arm}_weight", f"all.{arm}_weight")
    return levels.select(
        "covariate", "level", *(expr.alias(name) for name, expr in moments.items())
    )


def compute_covariate_balance(matched: DataFrame) -> DataFrame:
    """Compute each covariate's standardised mean difference before and after matching, using the unweighted pooled SD."""
    pooled_stddev = sqrt((col("treated_variance") + col("control_variance")) / 2)
    return union_by_name([_numeric_moments(matched), _level_moments(matched)]).select(
        "covariate",
        "level",
        "treated_mean",
        "control_mean",
        "matched_treated_mean",
        "matched_control_mean",
        ratio(col("treated_mean") - col("control_mean"), pooled_stddev).alias(
            "smd_before"
        ),
        ratio(
            col("matched_treated_mean") - col("matched_control_mean"), pooled_stddev
        ).alias("smd_after"),
    )


def _count_treated_by_level(cells: DataFrame, covariate: str) -> dict[str, int]:
    """Count treated accounts per covariate level. Levels are JSON-encoded so that null is a level too."""
    level_counts = (
        cells.groupBy(to_json(array(covariate)))
        .sum("treated_accounts")
        .take(MAX_RAKING_LEVELS + 1)
    )
    if len(level_counts) > MAX_RAKING_LEVELS:
        raise ValueError(
            f"{covariate} has over {MAX_RAKING_LEVELS} levels; coarsen it before raking"
        )
    return dict(level_counts)


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def rake(population: DataFrame, iterations: int = RAKING_ITERATIONS) -> DataFrame:
    """Weight the controls by iterative proportional fitting to match the treated arm's marginal distributions.

    A control's weight is the product of one factor per covariate, looked up by level. The contingency table
    therefore stays unchanged on the cluster, and each step only aggregates it and updates one covariate's factors.
    """
    accounts = population.withColumn("dpd_band", dpd_band()).select(
        "account_id", "arm", *RAKING_COVARIATES
    )
    cells = materialize(accounts.groupBy(*RAKING_COVARIATES).agg(*arm_sizes()))
    target_marginals = {
        covariate: _count_treated_by_level(cells, covariate)
        for covariate in RAKING_COVARIATES
    }
    level_indices = {
        f"{covariate}_level": array_position(
            _array_literal(list(levels), "string"), to_json(array(covariate))
        )
        - 1
        for covariate, levels in target_marginals.items()
    }
    cells = materialize(cells.withColumns(level_indices))
    factors = {
        covariate: [1.0] * len(levels) for covariate, levels in target_marginals.items()
    }
    factor_exprs = dict.fromkeys(RAKING_COVARIATES, lit(1.0))
    for covariate in RAKING_COVARIATES * iterations:
        weighted_count = F.sum(
            col("control_accounts") * math.prod(factor_exprs.values())
        )
        control_marginal = dict(
            cells.groupBy(f"{covariate}_level").agg(weighted_count).collect()
        )
        for level, treated_count in enumerate(target_marginals[covariate].values()):
            factors[covariate][level] *= (
                treated_count / control_marginal[level]
                if control_marginal[level]
                else 0.0
            )
        factor_exprs[covariate] = _array_literal(factors[covariate], "double")[
            col(f"{covariate}_level")
        ]
    weights = cells.select(
        *RAKING_COVARIATES, math.prod(factor_exprs.values()).alias("weight")
    )
    return salted_lookup_join(
        accounts, weights, RAKING_COVARIATES, ["account_id"], null_safe=True
    ).select(
        "account_id",
        "arm",
        when(is_treated(), 1.0).otherwise(col("weight")).alias("weight"),
    )


def match_nearest(scored: DataFrame) -> DataFrame:
    """Match each treated account to the nearest control by ``score``, breaking ties by smallest id.

    The nearest control has the same score, or is the next one below or above. A single scan of the distinct
    scores finds these three candidates, which avoids pairwise comparisons.
    """
    control = when(~is_treated(), struct("score", "account_id"))
    scores = scored.groupBy("score").agg(F.min(control).alias("level"))
    neighbours = with_segmented_aggregates(
        scores,
        [],
        ["score"],
        {"below": greatest_before("level"), "above": min_following("level")},
    )

    def build_candidate(side: str) -> Column:
        distance = F.abs(col(f"{side}.score") - col("score")).alias("distance")
        return when(
            col(side).isNotNull(),
            struct(distance, col(f"{side}.account_id").alias("id")),
        )

    nearest_id = least(*map(build_candidate, ("level", "below", "above")))["id"]
    matched = salted_lookup_join(
        scored,
        neighbours.select("score", nearest_id.alias("nearest")),
        ["score"],
        ["account_id"],
    )
    return matched.select(
        *scored.columns, when(is_treated(), col("nearest")).alias("matched_control_id")
    )


def match_on_propensity(population: DataFrame) -> DataFrame:
    """Estimate propensity scores from pre-treatment covariates and apply nearest-neighbour matching."""
    encoded = fit_covariate_encoder(population)(population)
    scored = predict_probability(encoded, is_treated(), encoded, "score")
    return match_nearest(scored.select("account_id", "arm", "score"))


def _materialize_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(build_pilot_population(RawTables(spark, data_dir)))


def match_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coarsened exact matching weight for every pilot account."""
    matched = match_coarsened_exact(_materialize_population(spark, data_dir))
    return matched.select(
        "account_id", "arm", "stratum_treated", "stratum_controls", "matched", "weight"
    )


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pre-treatment covariate balance between the arms, before and after matching."""
    return compute_covariate_balance(
        match_coarsened_exact(_materialize_population(spark, data_dir))
    )


def raked_control_weights(
    spark: SparkSession, data_dir: str, iterations: int = RAKING_ITERATIONS
) -> DataFrame:
    """Reweight all controls to resemble the treated arm, for cases where exact matching would drop too many."""
    return rake(_materialize_population(spark, data_dir), iterations)


def propensity_score_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each treated account with the control that has the closest propensity score."""
    return match_on_propensity(_materialize_population(spark, data_dir))
