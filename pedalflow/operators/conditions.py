"""Clean weather and holiday data and join it to trips.

These joins use no broadcast hints. Spark broadcasts either table when it is small enough, and otherwise uses
a shuffle join and splits the partitions of skewed hours or dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import clock
from pedalflow.functions.parsing import parse_number, parse_time
from pedalflow.schemas import WEATHER_METRICS

WEATHER_COLUMNS = tuple(WEATHER_METRICS.values())
ENRICHED_COLUMNS = (
    "ride_id",
    "rideable_type",
    "member_casual",
    "started_at",
    "ended_at",
    "trip_duration_min",
    "trip_date",
    "trip_hour",
    "day_of_week",
    "is_weekend",
    "start_station_name",
    "start_station_id",
    "station_missing",
    "geo_bad",
    *WEATHER_COLUMNS,
    "is_holiday",
    "holiday_name",
)


def clean_weather(raw: DataFrame) -> DataFrame:
    """Parse weather readings and keep the most recently ingested one for each valid timestamp.

    A null ingestion time counts as the latest, and ties go to the lowest values. Deduplicating by aggregation tells
    Spark that the join key is unique, so it eliminates the weather join from queries that use no weather column.
    """
    parsed = raw.select(
        parse_time("weather_time").alias("weather_hour"),
        F.expr("TIMESTAMP_NTZ '1970-01-01' - _ingested_at AS staleness"),
        *(
            parse_number(metric).alias(column)
            for metric, column in WEATHER_METRICS.items()
        ),
    )
    tie_breakers = ", ".join(
        f"{column} IS NULL, {column}" for column in WEATHER_COLUMNS
    )
    return (
        parsed.where("weather_hour IS NOT NULL")
        .groupBy("weather_hour")
        .agg(F.expr(f"min(struct(staleness, {tie_breakers})) AS reading"))
        .select("weather_hour", *(f"reading.{column}" for column in WEATHER_COLUMNS))
    )


def clean_holidays(raw: DataFrame) -> DataFrame:
    """Deduplicate holidays by valid date, keeping the minimum trimmed name. Dates without a name are retained."""
    return (
        raw.groupBy(parse_time("holiday_date").cast("date").alias("holiday_date"))
        .agg(F.min(F.trim("holiday_name")).alias("holiday_name"))
        .where("holiday_date IS NOT NULL")
    )


def join_weather(
    df: DataFrame, weather: DataFrame, hour: str = "trip_hour"
) -> DataFrame:
    """Left join weather metrics on an exact `hour` match, preserving the row count. Unmatched rows get nulls."""
    return df.join(weather, F.expr(f"{hour} = weather_hour"), "left").drop(
        "weather_hour"
    )


def join_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Left join holidays on trip_date to add is_holiday and holiday_name, preserving the row count."""
    joined = df.join(holidays, F.expr("trip_date = holiday_date"), "left")
    return joined.selectExpr(
        *df.columns, "holiday_date IS NOT NULL AS is_holiday", "holiday_name"
    )


def join_weather_and_holidays(
    df: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Left join weather on trip_hour and holidays on trip_date."""
    return join_holidays(join_weather(df, weather), holidays)


def enrich_trips(
    trips: DataFrame, weather: DataFrame, holidays: DataFrame, *carried: str
) -> DataFrame:
    """Enrich each trip with the weather for its start hour and the holiday for its start date."""
    return join_weather_and_holidays(trips, weather, holidays).selectExpr(
        *ENRICHED_COLUMNS, *carried
    )


def join_weather_as_of(
    trips: DataFrame, weather: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """As-of join each trip to the latest complete reading at or before its start, up to `max_age_hours` old.

    Each reading is exploded into the few hourly buckets it can match and is valid until the next reading's
    timestamp. Each trip then matches at most one row in an equi-join on its hour, which avoids sorting
    the trips.
    """
    hour_offset = F.explode(F.sequence(F.lit(0), F.lit(max_age_hours))).alias(
        "hours_later"
    )
    hour_window = Window.partitionBy("served_hour").orderBy("weather_hour")
    readings = (
        weather.dropna(subset=["temp_c", "precip_mm"])
        .select("weather_hour", "temp_c", "precip_mm", hour_offset)
        .withColumn(
            "served_hour",
            clock.hour_start(clock.epoch_hours("weather_hour") + F.col("hours_later")),
        )
        .withColumn("replaced_at", F.lead("weather_hour").over(hour_window))
    )
    join_condition = F.expr(f"""
        trip_hour = served_hour
        AND started_at >= weather_hour AND started_at <= weather_hour + INTERVAL '{max_age_hours}' HOUR
        AND (replaced_at IS NULL OR started_at < replaced_at)
    """)
    return trips.join(readings, join_condition, "left").selectExpr(
        "ride_id",
        "started_at",
        "weather_hour",
        "temp_c",
        "precip_mm",
        "coalesce(weather_hour < trip_hour, false) AS bridged",
    )
