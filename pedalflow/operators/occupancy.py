"""Intraday running balances of bikes in use and bikes at each station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import bands, clock
from pedalflow.operators.stations import station_events


def daily_balance_extremes(
    deltas: DataFrame, keys: list[str], sum_col: str, slice_seconds: int
) -> DataFrame:
    """Compute the daily extremes of a running sum of `change`, ordered by `instant` and reset to 0 each day.

    Returns, per key and day: the net change, the minimum and maximum balance after any timestamp, the earliest
    timestamp of the maximum, and the sum of `sum_col`. Changes with the same timestamp are applied together.

    To avoid sorting a whole day in one task, running sums are first computed within time buckets of `slice_seconds`.
    Each bucket is aggregated to one row, so the daily window only needs a running sum over buckets.
    """

    def running_sum(*partition_cols: str, order_col: str) -> Column:
        window = Window.partitionBy(*keys, *partition_cols).orderBy(order_col)
        return F.sum("change").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    sum_exprs = (F.sum("change").alias("change"), F.sum(sum_col).alias(sum_col))
    bucket_stats = (
        deltas.groupBy(*keys, "instant")
        .agg(*sum_exprs)
        .withColumn("day", clock.date_of("instant"))
        .withColumn("slice", F.floor(clock.epoch_seconds("instant") / slice_seconds))
        .withColumn("balance", running_sum("day", "slice", order_col="instant"))
        .groupBy(*keys, "day", "slice")
        .agg(
            *sum_exprs,
            F.min("balance").alias("lowest"),
            F.max("balance").alias("highest"),
            F.expr("min(struct(-balance, instant)).instant AS highest_at"),
        )
    )
    return (
        bucket_stats.withColumn(
            "opening", running_sum("day", order_col="slice") - F.col("change")
        )
        .groupBy(*keys, "day")
        .agg(
            *sum_exprs,
            F.expr("min(opening + lowest) AS lowest"),
            F.expr("max(opening + highest) AS highest"),
            F.expr(
                "min(struct(-opening - highest, highest_at)).highest_at AS highest_at"
            ),
        )
    )


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """The most trips under way at one instant of each date, when that was, and those carried over midnight.

    A clean trip crosses at most 24 hour boundaries, and so at most one midnight. It is started afresh there,
    which makes every date independent of the dates before it.
    """
    events_expr = """
        stack(3, started_at, 1, 0,
                 nullif(ended_at, midnight), -1, 0,
                 if(ended_at > midnight, midnight, NULL), 1, 1) AS (instant, change, carried_over)
    """
    next_midnight = F.date_add("trip_date", 1).cast("timestamp_ntz")
    deltas = (
        trips.withColumn("midnight", next_midnight)
        .selectExpr(events_expr)
        .where("instant IS NOT NULL")
    )
    return daily_balance_extremes(
        deltas, [], "carried_over", slice_seconds=60
    ).selectExpr(
        "day AS ride_date",
        "highest AS peak_trips",
        "highest_at AS peak_at",
        "carried_over",
    )


def rebalancing_need(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needed at the start of a day to serve that day's trips."""
    deltas = station_events(trips).selectExpr(
        "station_id",
        "seen_at AS instant",
        "if(is_departure, -1, 1) AS change",
        "int(is_departure) AS departures",
    )
    return daily_balance_extremes(
        deltas, ["station_id"], "departures", slice_seconds=clock.SECONDS_PER_HOUR
    ).selectExpr(
        "station_id",
        "day AS flow_date",
        "departures",
        "departures + change AS arrivals",
        "change AS net_flow",
        "greatest(-lowest, 0) AS bikes_needed",
        "greatest(highest, 0) AS docks_needed",
    )


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Compute net bike flow per station and daypart, separately for weekdays and weekends.

    net_per_day is averaged over active_days, the number of weekdays or weekend days with any activity at the station.
    """
    keys = ("station_id", "is_weekend")
    day_number = F.dense_rank().over(Window.partitionBy(*keys).orderBy("day"))
    return (
        station_events(trips)
        .groupBy(
            "station_id",
            clock.date_of("seen_at").alias("day"),
            bands.daypart("seen_at").alias("daypart"),
        )
        .agg(
            F.count_if("is_departure").alias("departures"),
            F.count_if(~F.col("is_departure")).alias("arrivals"),
        )
        .withColumn("is_weekend", clock.is_weekend("day"))
        .withColumn("day_number", day_number.cast("long"))
        .withColumn("active_days", F.max("day_number").over(Window.partitionBy(*keys)))
        .groupBy(*keys, "daypart", "active_days")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
        .withColumn("net_per_day", F.expr("(arrivals - departures) / active_days"))
    )
