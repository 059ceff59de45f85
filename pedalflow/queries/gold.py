"""Gold-layer queries: the four marts, their components, and the build that publishes them."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators import marts
from pedalflow.plans.build import build_models, model_sizes, register_views
from pedalflow.plans.models import Models
from pedalflow.sources.warehouse import Warehouse


def _publish_model(
    name: str, spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    return Warehouse(spark, output).publish(name, Models(spark, folder).derive(name))


def daily_demand(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite and return the mart of daily rides per rider type with the day's weather and holiday flag."""
    return _publish_model("fct_daily_demand", spark, folder, output)


def daypart_demand(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite and return the mart of rides per date, rider type and daypart with that daypart's weather."""
    return _publish_model("fct_daypart_demand", spark, folder, output)


def hourly_pattern(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite and return the sorted mart of rides per hour of day, rider type and weekend flag."""
    return _publish_model("fct_hourly_pattern", spark, folder, output)


def rider_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite and return the mart of rides, mean and median duration and weekend share per rider type."""
    return _publish_model("fct_rider_summary", spark, folder, output)


def built_models(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build all layers from the raw tables, register the models as views, and return the size of each."""
    models = Models(spark, folder, Warehouse(spark, output))
    build_models(models)
    register_views(models)
    return model_sizes(models)


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return each date's holiday flag and its weather, aggregated over the hours with at least one ride."""
    mart = Models(spark, folder)["fct_daily_demand"]
    return mart.select("trip_date", *marts.DAILY_WEATHER, "is_holiday").distinct()


def daily_ride_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rides per date and rider type."""
    return marts.daily_rides(Models(spark, folder)["stg_trips"])


def trips_with_daypart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enriched trips, each tagged as morning, afternoon, evening or overnight."""
    return marts.with_daypart(Models(spark, folder)["int_trips_enriched"])


def daypart_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather per date and daypart, aggregated over the hours with at least one ride."""
    mart = Models(spark, folder)["fct_daypart_demand"]
    return mart.select("trip_date", "daypart", *marts.DAYPART_WEATHER).distinct()


def daypart_ride_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rides per date, rider type and daypart."""
    return marts.daily_rides(
        marts.with_daypart(Models(spark, folder)["stg_trips"]), "daypart"
    )


def demand_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ride counts and ride time by month, rider type, bike type and weekend flag, with all subtotals."""
    return marts.demand_rollup(Models(spark, folder)["stg_trips"])
