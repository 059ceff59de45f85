"""Analytical queries on the marts: ridership patterns and the effects of weather and the calendar on demand."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators import durations, occupancy, riders, timeline, weather_effects
from pedalflow.plans.models import Models


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rider type's three busiest hours on weekdays and at weekends."""
    return riders.peak_hours(Models(spark, folder)["fct_hourly_pattern"])


def hourly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly ride counts as a share of each rider type's rides."""
    return riders.hourly_share(Models(spark, folder)["fct_hourly_pattern"])


def rider_differentiators(spark: SparkSession, folder: str) -> DataFrame:
    """Rank hour, weekend, holiday, duration and weather by how well they distinguish the rider types."""
    models = Models(spark, folder)
    return riders.rider_differentiators(
        models["stg_trips"], models["stg_weather"], models["stg_holidays"]
    )


def distance_and_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip distance and speed by rider type and bike type."""
    return riders.distance_and_speed(Models(spark, folder)["stg_trips"])


def duration_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the skew in ride duration for each rider type by comparing the mean with the median."""
    return durations.duration_skew(Models(spark, folder)["duration_rides"])


def duration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact duration percentiles and long-ride outliers by rider type, bike type and weekend flag."""
    return durations.duration_distribution(Models(spark, folder)["stg_trips"])


def weather_response(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean daily rides per rider type across temperature and precipitation buckets."""
    return weather_effects.weather_response(Models(spark, folder)["fct_daily_demand"])


def daypart_weather_response(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the effect of weather on demand across dayparts."""
    return weather_effects.daypart_weather_response(
        Models(spark, folder)["fct_daypart_demand"]
    )


def matched_rain_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of rain on demand by comparing wet hours with matched dry hours."""
    return weather_effects.matched_rain_effect(hourly_series(spark, folder))


def rain_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Measure riding time spent in rain, using every hour that a trip overlaps."""
    models = Models(spark, folder)
    return weather_effects.rain_exposure(models["stg_trips"], models["stg_weather"])


def calendar_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean daily rides per rider type on holidays, weekends and workdays."""
    return timeline.calendar_effect(Models(spark, folder)["fct_daily_demand"])


def holiday_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each holiday's ride count with the same weekday in the surrounding weeks."""
    models = Models(spark, folder)
    return timeline.holiday_lift(models.stored("hourly_rides"), models["stg_holidays"])


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled hourly time series of rides with weather and calendar columns."""
    models = Models(spark, folder)
    return timeline.hourly_series(
        models.stored("hourly_rides"), models["stg_weather"], models["stg_holidays"]
    )


def rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing seven-day ride totals, week-on-week growth and each rider type's share."""
    return timeline.rolling_weekly_rides(Models(spark, folder).stored("hourly_rides"))


def unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return dates with anomalous ride counts relative to comparable nearby dates, with weather for context."""
    models = Models(spark, folder)
    return timeline.detect_anomalous_days(
        models.stored("fct_daily_demand"), models["stg_holidays"]
    )


def peak_bikes_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of bikes in concurrent use on each date."""
    return occupancy.peak_bikes_in_use(Models(spark, folder).movements())
