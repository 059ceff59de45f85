"""Route aggregations. A route is an ordered pair of stations, including round trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.operators.trips import has_station, is_known_rider_type, trip_month
from pedalflow.sources.scratch import materialize

ROUTE = ("start_station_id", "end_station_id")


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Keep trips that have both a start and an end station."""
    return trips.where(has_station(*ROUTE))


def route_counts(trips: DataFrame) -> DataFrame:
    """Count rides per route."""
    return (
        filter_trips_with_route(trips).groupBy(*ROUTE).agg(F.count("*").alias("rides"))
    )


def top_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` busiest routes per month and rider type, with the ride count in the opposite direction.

    Both directions of a station pair are aggregated in one row to avoid a self-join.
    Spark applies the rank limit within each task before the window shuffle.
    """
    keys = ("trip_month", "member_casual")
    pair_stats = (
        filter_trips_with_route(trips.where(is_known_rider_type()))
        .withColumn("upward", F.expr("start_station_id <= end_station_id"))
        .groupBy(
            trip_month(),
            "member_casual",
            F.least(*ROUTE).alias("low"),
            F.greatest(*ROUTE).alias("high"),
        )
        .agg(
            F.expr("count_if(upward) AS up"),
            F.expr("count_if(NOT upward) AS down"),
            F.expr("avg(if(upward, trip_duration_min, NULL)) AS up_minutes"),
            F.expr("avg(if(upward, NULL, trip_duration_min)) AS down_minutes"),
        )
    )
    output_cols = (*ROUTE, "rides", "avg_duration_min", "return_rides")
    unpivot_expr = f"""
        stack(2, low, high, up, up_minutes, if(low = high, up, down),
                 high, low, down, down_minutes, up) AS ({", ".join(output_cols)})
    """
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("rides"), *ROUTE)
    )
    return (
        pair_stats.selectExpr(*keys, unpivot_expr)
        .where("rides > 0")
        .select(*keys, rank.alias("route_rank"), *output_cols)
        .where(F.col("route_rank") <= top_n)
    )


def frequent_routes(trips: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return routes with at least 1 / `share_denominator` of trips, with their ride count and the total over all routes.

    Counting routes needs only a small, pre-aggregated shuffle compared with cleaning the trips, so the counts
    are exact and no sketch is needed.
    """
    routes = materialize(route_counts(trips))
    total = routes.agg(F.sum("rides")).scalar()
    return routes.withColumn("total_trips", total).where(
        f"rides * {share_denominator} >= total_trips"
    )
