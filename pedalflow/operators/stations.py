"""Station dimension and metrics, derived from trips because there is no station reference table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import clock
from pedalflow.functions.geo import in_service_area
from pedalflow.operators.conditions import join_holidays
from pedalflow.operators.ranks import exact_median
from pedalflow.operators.trips import has_station, is_known_rider_type
from pedalflow.sources.scratch import materialize

COMMUTE_HOURS = (7, 8, 16, 17)

# Bin width in degrees (about 1 cm). The service area spans six million bins and each bin holds up to fourteen million
# distinct doubles, which bounds both stages of the median regardless of a station's trip count.
COORDINATE_BIN = 1e-7

# Maps each station event field to its source expressions: (departure, arrival).
STATION_EVENT_FIELDS = {
    "station_id": ("start_station_id", "end_station_id"),
    "other_id": ("end_station_id", "start_station_id"),
    "station_name": ("start_station_name", "end_station_name"),
    "lat": ("start_lat", "end_lat"),
    "lng": ("start_lng", "end_lng"),
    "seen_at": ("started_at", "ended_at"),
    "is_departure": ("true", "false"),
}


def station_events(trips: DataFrame, *extra_fields: str) -> DataFrame:
    """Unpivot trips into station departures and arrivals with station_id, seen_at, is_departure and `extra_fields`."""
    fields = ("station_id", "seen_at", "is_departure", *extra_fields)
    departure_exprs, arrival_exprs = zip(
        *(STATION_EVENT_FIELDS[field] for field in fields), strict=True
    )
    unpivot_expr = F.stack(
        F.lit(2), *map(F.expr, departure_exprs + arrival_exprs)
    ).alias(*fields)
    return trips.select(unpivot_expr).where(has_station("station_id"))


def _most_frequent_name() -> Column:
    """Aggregate to the non-empty station name with the highest count `n`, breaking ties lexicographically."""
    return F.expr(
        "min(if(station_name != '', struct(-n, station_name), NULL)).station_name AS station_name"
    )


def counts_and_positions(
    trips: DataFrame, group_col: str, *agg_exprs: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute event counts `n` per station and `group_col`, and station positions, in a single scan of the trips.

    The counts include any additional `agg_exprs`. A position is the median lat and lng of the station's events
    within the service area; stations with no such events have no position row.
    """
    has_valid_coords = in_service_area("lat", "lng")
    group_cols = (group_col, "lat", "lng")
    counts = materialize(
        station_events(trips, *group_cols)
        .withColumns(
            {
                "lat": F.when(has_valid_coords, F.col("lat")),
                "lng": F.when(has_valid_coords, F.col("lng")),
            }
        )
        .groupingSets(
            [("station_id", column) for column in group_cols], "station_id", *group_cols
        )
        .agg(
            (F.grouping(group_col) == 0).alias("by_trait"),
            F.count("*").alias("n"),
            *agg_exprs
        )
    )
    coordinates = counts.selectExpr(
        "station_id", "lat IS NOT NULL AS is_lat", "coalesce(lat, lng) AS value", "n"
    )
    medians = exact_median(
        coordinates.where("value IS NOT NULL"), ["station_id", "is_lat"], COORDINATE_BIN
    )
    positions = medians.groupBy("station_id").agg(
        F.expr("max(if(is_lat, median, NULL)) AS lat"),
        F.expr("max(if(is_lat, NULL, median)) AS lng"),
    )
    return counts.where("by_trait").drop("by_trait", "lat", "lng"), positions


def station_directory(trips: DataFrame) -> DataFrame:
    """Return each station's most frequent name, median position in the service area, traffic and first/last event."""
    name_counts, positions = counts_and_positions(
        trips,
        "station_name",
        F.count_if("is_departure").alias("departures"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    return (
        name_counts.groupBy("station_id")
        .agg(
            _most_frequent_name(),
            F.sum("departures").alias("departures"),
            F.expr("sum(n - departures) AS arrivals"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(positions, "station_id", "left")
        .select(
            "station_id",
            "station_name",
            "lat",
            "lng",
            "departures",
            "arrivals",
            "first_seen",
            "last_seen",
        )
    )


def name_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names. A new version starts when the day's most frequent name changes."""
    station_window = Window.partitionBy("station_id").orderBy("valid_from")
    valid_to = F.lead("valid_from").over(station_window)
    return (
        station_events(trips, "station_name")
        .where("station_name != ''")
        .groupBy(
            "station_id", clock.date_of("seen_at").alias("valid_from"), "station_name"
        )
        .agg(F.count("*").alias("n"))
        .groupBy("station_id", "valid_from")
        .agg(_most_frequent_name())
        .withColumn("previous_name", F.lag("station_name").over(station_window))
        .where("NOT station_name <=> previous_name")
        .select(
            "station_id",
            F.row_number().over(station_window).alias("version_no"),
            "station_name",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def rider_mix(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute each station's departures and commute share by rider type, and rank stations by casual commutes."""
    is_commute = F.hour("started_at").isin(*COMMUTE_HOURS) & F.expr(
        "NOT is_weekend AND NOT is_holiday"
    )
    station_counts = materialize(
        join_holidays(
            trips.where(is_known_rider_type() & has_station("start_station_id")),
            holidays,
        )
        .withColumns(
            {"casual": F.col("member_casual") == "casual", "commute": is_commute}
        )
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            F.expr("count_if(NOT casual) AS member_rides"),
            F.expr("count_if(casual) AS casual_rides"),
            F.expr("count_if(commute AND NOT casual) AS member_commutes"),
            F.expr("count_if(commute AND casual) AS casual_commutes"),
        )
    )
    # Rank only distinct counts: N trips yield at most about sqrt(2N) of them, regardless of the number of stations.
    preceding_window = Window.orderBy(F.desc("casual_commutes")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1).cast("int")
    ranks = (
        station_counts.groupBy("casual_commutes")
        .count()
        .select("casual_commutes", rank.alias("commute_rank"))
    )
    return station_counts.join(ranks, "casual_commutes").selectExpr(
        "station_id",
        "member_rides",
        "casual_rides",
        "casual_rides / (member_rides + casual_rides) AS casual_share",
        "casual_commutes",
        "try_divide(member_commutes, member_rides) AS member_commute_share",
        "try_divide(casual_commutes, casual_rides) AS casual_commute_share",
        "commute_rank",
    )
