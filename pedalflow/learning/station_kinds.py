"""Cluster stations by departure time into usage types, such as commuter, leisure and night stations."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.concurrency import run_concurrently
from pedalflow.operators.trips import has_station
from pedalflow.sources.scratch import materialize

PROFILE_DIMENSIONS = 48


def build_usage_profiles(trips_df: DataFrame, min_departures: int) -> DataFrame:
    """Compute each station's distribution of departures over the 24 weekday hours and the 24 weekend hours."""
    slot = F.expr("24 * int(is_weekend) + hour(started_at) AS slot")
    return (
        trips_df.where(has_station("start_station_id"))
        .groupBy(F.col("start_station_id").alias("station_id"), slot)
        .agg(F.count("*").alias("n"))
        .groupBy("station_id")
        .agg(
            F.sum("n").alias("departures"),
            F.expr("map_from_entries(collect_list(struct(slot, n))) AS by_slot"),
        )
        .where(F.col("departures") >= min_departures)
        .selectExpr(
            "station_id",
            "departures",
            f"transform(sequence(0, {PROFILE_DIMENSIONS - 1}), slot -> coalesce(by_slot[slot], 0) / departures) AS profile",
        )
    )


def cluster_stations_by_usage(
    trips_df: DataFrame, k: int = 4, min_departures: int = 20, n_init: int = 4
) -> DataFrame:
    """Return the 1-based cluster ID and centroid distance of each station with at least `min_departures` departures.

    K-means runs to convergence from `n_init` seeds. The best model has the most non-empty clusters, then the lowest cost.
    """
    profiles_df = materialize(build_usage_profiles(trips_df, min_departures))
    # Spark's k-means fails if it finds fewer initial centroids than clusters. Each initialisation step finds one.
    k = profiles_df.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles_df.selectExpr(
            "station_id", "departures", "1 AS cluster_id", "0D AS distance"
        )
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=k, initSteps=k, seed=seed, tol=1e-9, maxIter=300, predictionCol="cluster"
        ).fit(features_df)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    best_model = max(
        run_concurrently(trips_df.sparkSession, fit_kmeans, range(n_init)),
        key=score_model,
    )
    centroid = F.array(*map(F.lit, best_model.clusterCenters()))[F.col("cluster")]
    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    return best_model.transform(features_df).select(
        "station_id",
        "departures",
        (F.col("cluster") + 1).alias("cluster_id"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
