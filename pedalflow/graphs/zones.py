"""Modularity-based community detection that groups stations into zones with mostly internal trips.

Every station starts in its own zone. Iterative joins then move stations to their most strongly connected zone,
and merge pairs of zones that are each other's best match. Only the modularity of each iteration is collected.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pedalflow.operators.stations import counts_and_positions
from pedalflow.operators.trips import has_station
from pedalflow.sources.scratch import Passes, materialize

GRID_CELLS_PER_DEGREE = 10


class _Zoning(NamedTuple):
    ties: DataFrame  # station_id, its degree and zone, other_zone, and the trips between the station and other_zone
    volumes: DataFrame  # zone, and the sum of its stations' weighted degrees
    modularity: float


def compute_rebalancing_zones(trips: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Return each station's zone, its trip count to and from other stations, and its intra-zone trip count.

    Modularity is never lower than that of a grid baseline, and merging any two zones would raise it by
    less than `min_gain`. The number of zones is determined by the trip data alone.
    """
    pair_counts, positions = counts_and_positions(trips, "other_id")
    edges = materialize(
        pair_counts.where(has_station("other_id") & F.expr("other_id != station_id"))
    )
    degrees = edges.groupBy("station_id").agg(F.sum("n").alias("degree"))
    stations = materialize(degrees.join(positions, "station_id", "left"))
    optimizer = _ZoningOptimizer(edges, min_gain)

    grid_cell = F.concat_ws(
        " ", *(F.floor(F.col(axis) * GRID_CELLS_PER_DEGREE) for axis in ("lat", "lng"))
    )
    best = optimizer.improve(
        optimizer.assess(
            stations.selectExpr("station_id", "degree", "station_id AS zone")
        )
    )
    baseline = optimizer.assess(
        stations.select("station_id", "degree", grid_cell.alias("zone"))
    )
    if baseline.modularity > best.modularity:
        best = optimizer.improve(baseline)

    members = best.ties.groupBy("station_id", "zone").agg(
        F.sum("trips").alias("station_trips"),
        F.expr("sum(if(zone = other_zone, trips, 0)) AS inside_trips"),
    )
    zone_ids = best.ties.groupBy("zone").agg(F.min("station_id").alias("zone_id"))
    return members.join(zone_ids, "zone").select(
        "station_id", "station_trips", "zone_id", "inside_trips"
    )


class _ZoningOptimizer:
    """Evaluates and optimizes zone assignments for one graph. Assignments have columns (station_id, degree, zone)."""

    def __init__(self, edges: DataFrame, min_gain: float):
        self._edges = edges
        self._min_gain = min_gain
        self._trip_ends = float(edges.agg(F.sum("n")).first()[0] or 1)
        self._passes = Passes()

    def assess(self, assignments: DataFrame) -> _Zoning:
        """Count the trips between each station and each zone, then compute zone volumes and modularity."""
        assignments = self._passes.store(assignments)
        observation = Observation()
        station_zone_trips = self._passes.store(
            self._edges.join(
                assignments.selectExpr("station_id AS other_id", "zone AS other_zone"),
                "other_id",
            )
            .groupBy("station_id", "other_zone")
            .agg(F.sum("n").alias("trips"))
            .join(assignments, "station_id")
        )
        zone_modularity = (
            F.col("inside") / self._trip_ends - (F.col("volume") / self._trip_ends) ** 2
        )
        volumes = self._passes.store(
            station_zone_trips.groupBy("zone")
            .agg(
                F.sum("trips").alias("volume"),
                F.expr("sum(if(zone = other_zone, trips, 0)) AS inside"),
            )
            .observe(observation, F.sum(zone_modularity).alias("modularity"))
            .drop("inside")
        )
        return _Zoning(
            station_zone_trips, volumes, observation.get["modularity"] or 0.0
        )

    def improve(self, zoning: _Zoning) -> _Zoning:
        """Move stations while the modularity gain is large, then merge zones.

        Repeats until merging gains less than `min_gain`.
        """
        for iteration in count():
            self._passes.keep_only(zoning.ties, zoning.volumes)
            moved = self.assess(self._moved(zoning, iteration))
            gain = moved.modularity - zoning.modularity
            zoning = moved if gain > 0 else zoning
            if gain < 10 * self._min_gain:
                merged = self.assess(self._merged(zoning))
                if merged.modularity - zoning.modularity < self._min_gain:
                    break
                zoning = merged
        return zoning

    def _moved(self, zoning: _Zoning, iteration: int) -> DataFrame:
        """Assign each station to the neighbouring zone with the highest modularity gain, holding the others fixed.

        Synchronous updates can oscillate indefinitely, so each iteration skips about a quarter of the stations.
        """
        others_volume = F.expr("volume - if(zone = other_zone, degree, 0)")
        gain = F.col("trips") - F.col("degree") / self._trip_ends * others_volume
        best_move = F.max(
            F.struct(gain.alias("surplus"), F.expr("zone = other_zone"), "other_zone")
        )
        should_move = (
            F.pmod(F.xxhash64("station_id", F.lit(iteration)), F.lit(4)) > 0
        ) & (best_move["surplus"] > 0)
        return (
            zoning.ties.join(zoning.volumes.toDF("other_zone", "volume"), "other_zone")
            .groupBy("station_id", "degree")
            .agg(
                F.when(should_move, best_move["other_zone"])
                .otherwise(F.min("zone"))
                .alias("zone")
            )
        )

    def _merged(self, zoning: _Zoning) -> DataFrame:
        """Merge zone pairs that are mutual best matches by modularity gain. This always includes the best pair."""
        pair = F.sort_array(F.array("zone", "other_zone"))
        gain = (
            F.col("trips")
            - F.col("volume").cast("double") * F.col("other_volume") / self._trip_ends
        )
        mutual_pairs = (
            zoning.ties.where("zone != other_zone")
            .groupBy("zone", "other_zone")
            .agg(F.sum("trips").alias("trips"))
            .join(zoning.volumes, "zone")
            .join(zoning.volumes.toDF("other_zone", "other_volume"), "other_zone")
            .where(gain > 0)
            .groupBy("zone")
            .agg(F.max_by(pair, F.struct(gain, F.xxhash64(pair), pair)).alias("pair"))
            .groupBy("pair")
            .count()
            .where("count = 2")
        )
        merges = mutual_pairs.selectExpr("pair[1] AS zone", "pair[0] AS heir")
        members = zoning.ties.select("station_id", "degree", "zone").distinct()
        return members.join(merges, "zone", "left").selectExpr(
            "station_id", "degree", "coalesce(heir, zone) AS zone"
        )
