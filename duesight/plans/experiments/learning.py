"""Spark ML linear models with feature encoding that handles nulls and unseen categories."""

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p, sqrt, to_json, when

from duesight.functions import ColumnOrName, as_column
from duesight.functions.measures import coalesce_zero
from duesight.functions.rules import dpd_band
from duesight.plans.experiments.population import (
    CATEGORICAL_COVARIATES,
    NUMERIC_COVARIATES,
)

Encoder = Callable[[DataFrame], DataFrame]


def log_scale(value: ColumnOrName) -> Column:
    """Apply ``log1p`` to a long-tailed amount, clipping negative values to 0 and preserving nulls."""
    value = as_column(value).cast("double")
    return log1p(when(value < 0, 0.0).otherwise(value))


def fit_encoder(
    train_df: DataFrame,
    numeric_cols: Sequence[Column],
    categorical_cols: Sequence[ColumnOrName],
) -> Encoder:
    """Fit on ``train_df`` and return a function that adds a ``features`` vector with one-hot encoded categories.

    Numeric nulls are imputed as 0, a null category is its own level, and levels unseen in training have no effect.
    """
    numeric = {
        f"_number_{i}": coalesce_zero(column.cast("double"))
        for i, column in enumerate(numeric_cols)
    }
    categorical = {
        f"_category_{i}": to_json(array(column))
        for i, column in enumerate(categorical_cols)
    }
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical]
        for suffix in ("index", "indicator")
    )
    stages = [
        StringIndexer(
            inputCols=list(categorical),
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=False),
        VectorAssembler(inputCols=[*numeric, *one_hot_cols], outputCol="features"),
    ]
    model = Pipeline(stages=stages).fit(train_df.withColumns(numeric | categorical))
    return lambda df: model.transform(df.withColumns(numeric | categorical)).select(
        *df.columns, "features"
    )


def fit_covariate_encoder(population: DataFrame, plain_amounts: bool = True) -> Encoder:
    """Fit an encoder on the pre-treatment covariates only.

    Numeric covariates are log-transformed. If ``plain_amounts`` is true, their untransformed values are included too.
    """
    numeric_cols = [
        *map(log_scale, NUMERIC_COVARIATES),
        *map(col, NUMERIC_COVARIATES if plain_amounts else ()),
    ]
    return fit_encoder(
        population,
        numeric_cols,
        [*CATEGORICAL_COVARIATES, dpd_band(), col("outstanding_amount").isNull()],
    )


def _get_constant_prediction(labelled_df: DataFrame) -> float | None:
    """Return the label value if it is constant, 0 if there are no labels, or ``None`` if the labels vary."""
    min_label, max_label = labelled_df.agg(F.min("_label"), F.max("_label")).first()
    return (min_label or 0.0) if min_label == max_label else None


def predict_probability(
    train_df: DataFrame, label: Column, scoring_df: DataFrame, output_col: str
) -> DataFrame:
    """Fit a logistic regression on a boolean ``label`` and add the predicted probability to ``scoring_df``."""
    labelled_df = train_df.select("features", label.cast("double").alias("_label"))
    constant = _get_constant_prediction(labelled_df)
    if constant is not None:
        return scoring_df.withColumn(output_col, lit(constant))
    model = LogisticRegression(
        labelCol="_label", regParam=1e-3, tol=1e-5, maxIter=100
    ).fit(labelled_df)
    return model.transform(scoring_df).select(
        *scoring_df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def predict_amount(
    train_df: DataFrame,
    label: Column,
    scoring_df: DataFrame,
    output_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Fit a weighted ridge regression on ``label`` and add the prediction to ``scoring_df``."""
    weight = lit(1.0) if weight is None else weight
    labelled_df = train_df.select(
        "features", label.cast("double").alias("_label"), weight.alias("_weight")
    )
    labelled_df = labelled_df.filter(col("_label").isNotNull() & (col("_weight") > 0))
    constant = _get_constant_prediction(labelled_df)
    if constant is not None:
        return scoring_df.withColumn(output_col, lit(constant))
    # Spark divides regParam by the label's standard deviation, so scale by its RMS to keep the penalty unit-independent.
    label_rms = labelled_df.agg(
        sqrt(F.sum(col("_weight") * col("_label") ** 2) / F.sum("_weight"))
    ).first()[0]
    ridge = LinearRegression(
        labelCol="_label",
        weightCol="_weight",
        predictionCol=output_col,
        regParam=0.05 * label_rms,
    )
    return ridge.fit(labelled_df).transform(scoring_df)
