"""Generalised linear models whose predictions are plain column expressions.

Spark ML fits the model. The coefficients then become a literal array that rows index into, so scoring a
table of any size needs no feature vectors and stays within whole-stage codegen.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pedalflow.sources.scratch import materialize

_INVERSE_LINKS = {
    "poisson": F.exp,
    "binomial": lambda log_odds: 1 / (1 + F.exp(-log_odds)),
}


def fit_glm(
    df: DataFrame,
    family: str,
    factors: Mapping[str, int],
    numeric_cols: Sequence[str] = (),
    reg_param: float = 1e-4,
) -> Column:
    """Fit a GLM to the `label` column, weighted by `weight`, and return an expression for the predicted mean.

    `family` is poisson or binomial. `factors` maps each zero-indexed categorical column to its number of levels,
    and `numeric_cols` lists the numeric features. A small L2 penalty keeps the coefficients of rare levels finite.
    If the label is constant, the prediction is that constant. If the input is empty, it is null.
    """
    encoded_cols = [f"{factor}_levels" for factor in factors]
    annotated_df = df.select(
        "label",
        "weight",
        *numeric_cols,
        *(
            F.col(factor).alias(
                factor,
                metadata={"ml_attr": {"type": "nominal", "num_vals": num_levels}},
            )
            for factor, num_levels in factors.items()
        ),
    )
    feature_pipeline = Pipeline(
        stages=[
            OneHotEncoder(
                inputCols=list(factors), outputCols=encoded_cols, dropLast=False
            ),
            VectorAssembler(
                inputCols=[*encoded_cols, *numeric_cols], outputCol="features"
            ),
        ]
    )
    label_stats = Observation()
    train_df = (
        feature_pipeline.fit(annotated_df)
        .transform(annotated_df)
        .select("label", "weight", "features")
    )
    train_df = materialize(
        train_df.observe(label_stats, F.min("label"), F.max("label"))
    )
    min_label, max_label = label_stats.get.values()
    if min_label == max_label:
        return F.lit(min_label).cast("double")

    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=reg_param, tol=0.01
    ).fit(train_df)
    coefficients = model.coefficients.toArray()
    linear_predictor = F.lit(model.intercept)
    for factor, num_levels in factors.items():
        linear_predictor += F.lit(coefficients[:num_levels])[F.col(factor)]
        coefficients = coefficients[num_levels:]
    for col_name, coefficient in zip(numeric_cols, coefficients, strict=True):
        linear_predictor += F.col(col_name) * float(coefficient)
    return _INVERSE_LINKS[family](linear_predictor)


def bucketize(value: str, splits: Sequence[float]) -> Column:
    """Return the bucket index: the number of splits at or below the value, or len(splits) + 1 for null."""
    bucket_sql = " + ".join(f"int({value} >= {split}D)" for split in splits)
    return F.expr(f"coalesce({bucket_sql}, {len(splits) + 1})")
