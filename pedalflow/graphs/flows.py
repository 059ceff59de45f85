"""Stationary distribution of bikes across stations, computed as PageRank over the observed trips.

A bike follows one of its station's departures with a fixed probability, and otherwise teleports to a random station.
The stationary shares are proportional to the stock that accumulates if every station receives one new bike per step
and bikes that follow no trip are removed. This module computes that stock with one join and aggregation per step.
"""

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pedalflow.operators.routes import route_counts
from pedalflow.sources.scratch import Passes, materialize

STEPS_PER_PASS = 8
_STOCK_COLUMNS = [f"stock_{step}" for step in range(STEPS_PER_PASS + 1)]
_DELTA_EXPRS = [f"({after} - {before})" for before, after in pairwise(_STOCK_COLUMNS)]


def compute_flow_equilibrium(
    trips: DataFrame, follow_probability: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each station's stationary share of the bikes, within the relative `tolerance`.

    Once a step changes no station's stock by more than e bikes, every stock has a relative error of at most e,
    which gives a provable convergence criterion.
    """
    if not 0 <= follow_probability < 1:
        raise ValueError("follow_probability must be at least 0 and below 1.")
    routes = materialize(route_counts(trips))
    endpoints = routes.selectExpr(
        "stack(2, start_station_id, rides, 0L, end_station_id, 0L, rides) AS (station_id, outgoing, incoming)"
    )
    stations = endpoints.groupBy("station_id").agg(
        F.sum("outgoing").alias("departures"), F.sum("incoming").alias("arrivals")
    )
    route_transitions = routes.join(
        stations, F.expr("start_station_id = station_id")
    ).selectExpr(
        "station_id",
        "end_station_id AS target",
        f"{follow_probability}D * rides / departures AS probability",
    )
    # Zero-probability self-loops keep stations without arrivals from being dropped.
    transitions = materialize(
        route_transitions.union(stations.selectExpr("station_id", "station_id", "0D"))
    )

    stocks = stations.select(
        "station_id", F.lit(1 / (1 - follow_probability)).alias("stock")
    )
    max_delta, passes = float("inf"), Passes()
    while max_delta > tolerance / (2 + tolerance):
        stocks, max_delta = _run_extrapolation_pass(stocks, transitions, passes)
    share = F.col("stock") / stocks.agg(F.sum("stock")).scalar()
    return stations.join(
        stocks.select("station_id", share.alias("bike_share")), "station_id"
    )


def _run_extrapolation_pass(
    stocks: DataFrame, transitions: DataFrame, passes: Passes
) -> tuple[DataFrame, float]:
    """Run several power iteration steps, then combine the iterates with weights that minimize the residual.

    This is reduced rank extrapolation. It is used only if its residual is no larger than the last plain step's, so
    it never slows convergence. Returns the new stocks and the maximum absolute delta that produced them.
    """
    iterates = stocks.toDF("station_id", _STOCK_COLUMNS[0])
    for _ in range(STEPS_PER_PASS):
        iterates = _run_power_step(iterates, transitions)
    observation = Observation()
    dot_products = ", ".join(
        f"coalesce(sum({a} * {b}), 0)"
        for a, b in combinations_with_replacement(_DELTA_EXPRS, 2)
    )
    iterates = passes.advance(
        iterates.observe(observation, F.expr(f"array({dot_products}) AS products"))
    )

    candidate_weights = [
        _solve_extrapolation_weights(observation.get["products"]),
        np.eye(STEPS_PER_PASS)[-1],
    ]
    residuals = (
        F.abs(_weighted_sum(weights, _DELTA_EXPRS)) for weights in candidate_weights
    )
    norms = iterates.agg(
        *(F.array(F.sum(residual), F.max(residual)) for residual in residuals)
    ).first()
    (_, max_delta), weights = min(
        zip(norms, candidate_weights, strict=True), key=lambda pair: pair[0][0] or 0
    )
    return (
        iterates.select(
            "station_id", _weighted_sum(weights, _STOCK_COLUMNS[1:]).alias("stock")
        ),
        max_delta or 0,
    )


def _run_power_step(iterates: DataFrame, transitions: DataFrame) -> DataFrame:
    """Append the next iterate as a stock column. Earlier columns are carried forward by each station's self-loop."""
    stock_cols = iterates.columns[1:]
    return (
        transitions.join(iterates, "station_id")
        .groupBy(F.col("target").alias("station_id"))
        .agg(
            *(
                F.expr(f"max(if(target = station_id, {column}, NULL)) AS {column}")
                for column in stock_cols
            ),
            F.expr(
                f"1 + sum({stock_cols[-1]} * probability) AS {_STOCK_COLUMNS[len(stock_cols)]}"
            ),
        )
    )


def _solve_extrapolation_weights(dot_products: list[float]) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the residual norm, given the deltas' pairwise dot products."""
    upper = np.zeros((STEPS_PER_PASS, STEPS_PER_PASS))
    upper[np.triu_indices(STEPS_PER_PASS)] = dot_products
    gram = (upper + np.triu(upper, 1).T) / (upper.max() or 1)
    weights = np.linalg.solve(
        gram + 1e-14 * np.eye(STEPS_PER_PASS), np.ones(STEPS_PER_PASS)
    )
    return weights / weights.sum()


def _weighted_sum(weights: np.ndarray, terms: list[str]) -> Column:
    return F.expr(
        " + ".join(
            f"{weight}D * {term}" for weight, term in zip(weights, terms, strict=True)
        )
    )
