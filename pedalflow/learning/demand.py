"""Regression models that predict ride demand from weather and calendar features."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pedalflow.learning.glm import fit_glm
from pedalflow.operators.trips import is_known_rider_type
from pedalflow.schemas import RIDER_TYPES
from pedalflow.sources.scratch import materialize
from pedalflow.sources.tables import small_table

DAILY_FEATURES = (
    "avg_temp_c",
    "total_precip_mm",
    "avg_wind_kmh",
    "is_weekend",
    "is_holiday",
)
HOLDOUT_INTERVAL_DAYS = 5

# Features count as linearly dependent if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-11


def held_out(time_col: str) -> Column:
    """Return whether a date is in the holdout set, which is excluded from training and used for evaluation."""
    return F.expr(f"day(CAST({time_col} AS DATE)) % {HOLDOUT_INTERVAL_DAYS} = 0")


def fit_daily_regression(daily_mart: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log rides on daily weather and calendar features for each rider type.

    Spark aggregates the mart to one row of means and covariances per rider type, from which the fit is solved
    exactly. Coefficients are null if the solution is not unique, for example in a period without a holiday.
    """
    variables = [*(f"double({feature})" for feature in DAILY_FEATURES), "ln(rides)"]
    pairs = combinations_with_replacement(variables, 2)
    moments = (
        daily_mart.where(is_known_rider_type())
        .dropna(subset=list(DAILY_FEATURES))
        .groupBy("member_casual")
        .agg(
            F.count("*").alias("days"),
            F.array(*(F.expr(f"avg({variable})") for variable in variables)).alias(
                "means"
            ),
            F.array(*(F.expr(f"covar_pop({a}, {b})") for a, b in pairs)).alias(
                "covariances"
            ),
        )
    )
    moments_by_type = {row.member_casual: row for row in moments.collect()}
    rows = []
    for rider_type in RIDER_TYPES:
        days = moments_by_type[rider_type].days if rider_type in moments_by_type else 0
        coefficients, r_squared = (
            _solve_least_squares(moments_by_type[rider_type]) if days else ({}, None)
        )
        rows += [
            (rider_type, term, coefficients.get(term), days, r_squared)
            for term in ("intercept", *DAILY_FEATURES)
        ]
    schema = "member_casual string, term string, coefficient double, days bigint, r_squared double"
    return small_table(daily_mart.sparkSession, rows, schema)


def _solve_least_squares(moments: Row) -> tuple[dict[str, float], float | None]:
    size = len(moments.means)
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = moments.covariances
    covariance = upper + np.triu(upper, 1).T
    feature_cov = covariance[:-1, :-1]
    feature_target_cov = covariance[:-1, -1]
    target_variance = covariance[-1, -1]

    std_devs = np.sqrt(feature_cov.diagonal())
    if not std_devs.all():
        return {}, None
    correlation = feature_cov / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlation).min() < _RANK_TOLERANCE:
        return {}, None
    slopes = np.linalg.solve(correlation, feature_target_cov / std_devs) / std_devs
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    r_squared = (
        slopes @ feature_target_cov / target_variance if target_variance else None
    )
    return {
        "intercept": intercept,
        **dict(zip(DAILY_FEATURES, slopes, strict=True)),
    }, r_squared


def predict_hourly_rides(hourly_series: DataFrame) -> DataFrame:
    """Predict rides for each hour with weather data, using a Poisson model trained without the holdout days.

    Each rider type has its own hourly profiles for workdays and non-workdays, scaled by multiplicative month,
    weekday and weather effects.
    """
    is_casual = "int(member_casual = 'casual')"
    trip_date = "CAST(trip_hour AS DATE)"
    factors = {
        "curve_point": (
            f"48 * {is_casual} + 24 * int(is_weekend OR is_holiday) + hour(trip_hour)",
            96,
        ),
        "month": (f"12 * {is_casual} + month({trip_date}) - 1", 24),
        "weekday": (f"7 * {is_casual} + weekday({trip_date})", 14),
    }
    # Clip readings to a plausible range so that a faulty one cannot produce an extreme prediction.
    scaled_temp = "least(greatest(temp_c, -40), 50) / 10"
    weather_features = {
        "warmth": scaled_temp,
        "warmth_squared": f"pow({scaled_temp}, 2)",
        "wet": "double(precip_mm > 0)",
        "rainfall": "log1p(least(greatest(precip_mm, 0), 100))",
        "wind": "least(greatest(wind_kmh, 0), 120) / 10",
    }
    covariates = weather_features | {
        f"casual_{name}": f"{is_casual} * {expr}"
        for name, expr in weather_features.items()
    }

    features = materialize(
        hourly_series.dropna(subset=["temp_c", "precip_mm", "wind_kmh"])
    ).select(
        "*",
        held_out("trip_hour").alias("held_out"),
        *(F.expr(level).alias(name) for name, (level, _) in factors.items()),
        *(F.expr(expr).alias(name) for name, expr in covariates.items()),
    )
    training = features.where("NOT held_out").selectExpr(
        "*", "double(rides) AS label", "1D AS weight"
    )
    prediction = fit_glm(
        training,
        "poisson",
        {name: size for name, (_, size) in factors.items()},
        list(covariates),
    )
    return features.select(
        "trip_hour",
        "member_casual",
        "rides",
        "held_out",
        F.coalesce(prediction, F.lit(0.0)).alias("expected_rides"),
    )
