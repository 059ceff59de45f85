"""Queries that return estimates from sketches or fitted models."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.learning import demand, rider_type, station_kinds
from pedalflow.operators import sketches
from pedalflow.plans.models import Models
from pedalflow.queries import insights
from pedalflow.sources.tables import read_input
from pedalflow.sources.warehouse import Warehouse


def approximate_rider_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rider summary with an approximate median."""
    return sketches.approximate_rider_summary(Models(spark, folder)["stg_trips"])


def duration_quantiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily trip duration sketches, and return monthly and overall percentiles computed from them alone."""
    daily_sketches = sketches.daily_duration_sketches(
        Models(spark, folder)["stg_trips"]
    )
    return sketches.duration_quantiles(
        Warehouse(spark, output).publish("duration_sketches", daily_sketches)
    )


def distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct routes and start stations per rider type, by month and overall."""
    return sketches.distinct_routes(Models(spark, folder)["stg_trips"])


def distinct_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each raw file's row count with its approximate distinct rides, as a cheap check for duplicate loads."""
    return sketches.distinct_rides(read_input(spark, folder, "raw_trips"))


def daily_demand_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effects of temperature, rain, wind, weekends and holidays on daily demand per rider type."""
    return demand.fit_daily_regression(Models(spark, folder)["fct_daily_demand"])


def expected_hourly_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly ride counts predicted from weather and calendar features, alongside the actual counts."""
    return demand.predict_hourly_rides(insights.hourly_series(spark, folder))


def casual_rider_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each trip was made by a casual rider, including trips with an unknown rider type."""
    return rider_type.score_trips(Models(spark, folder)["int_trips_enriched"])


def station_usage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group stations into four clusters by the start hours of their trips."""
    return station_kinds.cluster_stations_by_usage(Models(spark, folder).movements())
