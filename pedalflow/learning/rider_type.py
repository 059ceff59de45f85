"""Classify trips as casual or member from their time, location, duration and weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.bands import COLD_BELOW_C, MILD_BELOW_C
from pedalflow.learning.demand import held_out
from pedalflow.learning.glm import bucketize, fit_glm
from pedalflow.operators.trips import has_station, is_known_rider_type
from pedalflow.sources.scratch import materialize

BIKE_TYPES = ["classic_bike", "electric_bike", "docked_bike"]
DURATION_SPLITS_MIN = (3, 5, 7, 10, 14, 20, 30, 45, 70, 120)

# Bucket splits for the difference between a station's casual share and the citywide share, and the number of
# average trips added to every station as a smoothing prior so that small samples cannot produce extreme values.
STATION_BIAS_SPLITS = (-0.15, -0.08, -0.03, 0.03, 0.08, 0.15)
STATION_BIAS_PRIOR_TRIPS = 50


def score_trips(enriched_df: DataFrame) -> DataFrame:
    """Predict each trip's probability of being casual, using a logistic regression fitted on the train split.

    All features are bucketed, so training uses one weighted row per combination of buckets and its cost is
    independent of the number of trips.
    """
    bike_index = F.coalesce(
        F.array_position(F.lit(BIKE_TYPES), F.col("rideable_type")).cast("int"),
        F.lit(0),
    )
    factors = {
        "curve_point": (
            F.expr("24 * int(is_weekend OR is_holiday) + hour(started_at)"),
            48,
        ),
        "duration": (
            bucketize("trip_duration_min", DURATION_SPLITS_MIN),
            len(DURATION_SPLITS_MIN) + 2,
        ),
        "bike": (bike_index, len(BIKE_TYPES) + 1),
        "warmth": (bucketize("temp_c", (COLD_BELOW_C, MILD_BELOW_C)), 4),
        "wet": (F.expr("if(precip_mm > 0, 1, 0)"), 2),
    }
    split = F.when(
        is_known_rider_type(), F.when(held_out("trip_date"), "test").otherwise("train")
    ).otherwise("unlabelled")
    trips_df = materialize(
        enriched_df.select(
            "ride_id",
            "member_casual",
            "start_station_id",
            split.alias("split"),
            *(level.alias(name) for name, (level, _) in factors.items()),
        )
    ).withColumn(
        "train_label",
        F.expr("if(split = 'train', int(member_casual = 'casual'), NULL)"),
    )
    trips_df = _with_station_bias(trips_df)

    cardinalities = {name: size for name, (_, size) in factors.items()} | {
        "leaning": len(STATION_BIAS_SPLITS) + 2
    }
    train_df = (
        trips_df.where("split = 'train'")
        .groupBy(*cardinalities)
        .agg(
            F.avg("train_label").alias("label"),
            F.count("*").cast("double").alias("weight"),
        )
    )
    p_casual = F.coalesce(fit_glm(train_df, "binomial", cardinalities), F.lit(0.5))
    return trips_df.select(
        "ride_id", "member_casual", "split", p_casual.alias("p_casual")
    )


def _with_station_bias(trips_df: DataFrame) -> DataFrame:
    """Add a bucketed target encoding of the start station, leaving out each training trip's own label."""
    station_counts_df = materialize(
        trips_df.where(has_station("start_station_id"))
        .groupBy("start_station_id")
        .agg(
            F.count("train_label").alias("labelled"),
            F.sum("train_label").alias("casual"),
        )
    )
    city_share = (
        station_counts_df.agg(F.try_divide(F.sum("casual"), F.sum("labelled"))).first()[
            0
        ]
        or 0.0
    )
    other_trips_sql = "labelled - int(train_label IS NOT NULL)"
    excess_casual_sql = (
        f"casual - coalesce(train_label, 0) - ({other_trips_sql}) * {city_share}D"
    )
    # Dockless trips bypass the join: they have no match and would all land in one skewed partition.
    is_docked = has_station("start_station_id").eqNullSafe(True)
    return (
        trips_df.where(is_docked)
        .join(station_counts_df, "start_station_id")
        .unionByName(trips_df.where(~is_docked), allowMissingColumns=True)
        .withColumn(
            "leaning",
            F.expr(
                f"({excess_casual_sql}) / ({other_trips_sql} + {STATION_BIAS_PRIOR_TRIPS})"
            ),
        )
        .withColumn("leaning", bucketize("leaning", STATION_BIAS_SPLITS))
    )
