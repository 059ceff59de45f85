"""Match trip start coordinates to the nearest station using an equi-join on a spatial grid.

Each grid cell keeps only the candidate stations that could be nearest to some point in it. The candidate set stays
small regardless of station density, so a trip is never compared with every nearby station.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.city import LATITUDE_RANGE
from pedalflow.functions.geo import EARTH_RADIUS_KM, distance_km
from pedalflow.sources.scratch import materialize

CELLS_PER_RADIUS = 4
_CELL = ["cell_y", "cell_x"]


class _Grid:
    """Spatial grid sized so `CELLS_PER_RADIUS` cells span more than the radius anywhere in the service area."""

    def __init__(self, radius_m: float):
        cell_size_m = (radius_m + 1) / CELLS_PER_RADIUS
        min_cos_lat, max_cos_lat = sorted(
            math.cos(math.radians(latitude)) for latitude in LATITUDE_RANGE
        )
        self.height = math.degrees(cell_size_m / (EARTH_RADIUS_KM * 1000))
        self.width = self.height / min_cos_lat
        self.diagonal_m = (
            math.hypot(cell_size_m, cell_size_m * max_cos_lat / min_cos_lat) + 1
        )

    def cell(self, lat_col: str, lng_col: str) -> tuple[Column, Column]:
        return F.floor(F.col(lat_col) / self.height), F.floor(
            F.col(lng_col) / self.width
        )

    def centre(self) -> dict[str, Column]:
        return {
            "centre_lat": (F.col("cell_y") + 0.5) * self.height,
            "centre_lng": (F.col("cell_x") + 0.5) * self.width,
        }


def _candidates(stations: DataFrame, grid: _Grid) -> DataFrame:
    """Return the candidate nearest stations for each grid cell.

    A station is pruned if its distance to the cell centre exceeds the minimum by more than the cell diagonal, since
    it cannot be nearest to any point in the cell. Co-located stations are deduplicated, keeping the smallest id.
    """
    cell_y, cell_x = (
        F.explode(F.sequence(idx - CELLS_PER_RADIUS, idx + CELLS_PER_RADIUS))
        for idx in grid.cell("lat", "lng")
    )
    nearby_stations = materialize(
        stations.where("lat IS NOT NULL")
        .groupBy("lat", "lng")
        .agg(F.min(F.struct("station_id", "station_name")).alias("station"))
        # Repartition before exploding: Spark does not anticipate the fan-out and would use a single task.
        .repartition(
            stations.sparkSession.sparkContext.defaultParallelism, "lat", "lng"
        )
        .withColumn("cell_y", cell_y)
        .withColumn("cell_x", cell_x)
        .withColumns(grid.centre())
        .select(
            *_CELL,
            "lat",
            "lng",
            "station",
            (distance_km(*grid.centre(), "lat", "lng") * 1000).alias("away_m"),
        )
    )
    closest = nearby_stations.groupBy(_CELL).agg(F.min("away_m").alias("closest_m"))
    candidates = nearby_stations.join(closest, _CELL).where(
        F.col("away_m") <= F.col("closest_m") + grid.diagonal_m
    )
    return materialize(candidates.drop("away_m", "closest_m"))


def fill_nearest_station(
    trips: DataFrame, stations: DataFrame, radius_m: float = 250
) -> DataFrame:
    """Find the nearest station within `radius_m`, if any, for each trip with a missing station name."""
    grid = _Grid(radius_m)
    has_valid_coords = F.col("geo_bad").eqNullSafe(False)
    cell_y, cell_x = grid.cell("start_lat", "start_lng")
    trips_to_match = trips.where("station_missing").withColumns(
        {
            "cell_y": F.when(has_valid_coords, cell_y),
            "cell_x": F.when(has_valid_coords, cell_x),
        }
    )
    distance_cm = F.floor(
        distance_km("start_lat", "start_lng", "lat", "lng") * 100_000 + 0.5
    )
    outcome = (
        F.when(F.isnotnull("nearest"), "matched")
        .when(has_valid_coords, "too_far")
        .otherwise("no_position")
    )
    return (
        trips_to_match.where(has_valid_coords)
        .join(_candidates(stations, grid), _CELL, "left")
        .unionByName(
            trips_to_match.where(~has_valid_coords).drop(*_CELL),
            allowMissingColumns=True,
        )
        .withColumn("distance_m", distance_cm / 100)
        .groupBy("ride_id", "geo_bad")
        .agg(
            F.min(
                F.when(
                    F.col("distance_m") <= radius_m, F.struct("distance_m", "station")
                )
            ).alias("nearest")
        )
        .select(
            "ride_id",
            "nearest.station.*",
            "nearest.distance_m",
            outcome.alias("outcome"),
        )
    )
