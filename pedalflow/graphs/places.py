"""Entity resolution for station ids and hotspot clustering for grid cells."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.geo import in_service_area
from pedalflow.graphs.components import label_components
from pedalflow.operators.stations import station_events
from pedalflow.sources.scratch import materialize
from pedalflow.sources.tables import small_table

CELL_MICRODEGREES = 2000

# A cell is dense if it has at least DENSE_MIN_TRIPS dockless arrivals and 1 / DENSE_SHARE_DENOMINATOR of the total.
DENSE_MIN_TRIPS = 2
DENSE_SHARE_DENOMINATOR = 1000

Cell = tuple[int, int]


def resolve_station_identities(trips: DataFrame) -> DataFrame:
    """Group station ids that are transitively connected by shared names, compared case-insensitively.

    Each id is linked only to the smallest id with the same name, which yields the same components as linking
    every pair.
    """
    names = materialize(
        station_events(trips, "station_name")
        .groupBy("station_id", "station_name")
        .agg(F.count_if("is_departure").alias("departures"))
    )
    normalized_names = names.where("station_name != ''").select(
        "station_id", F.lower("station_name").alias("name")
    )
    min_id_per_name = normalized_names.groupBy("name").agg(
        F.min("station_id").alias("first_id")
    )
    edges = normalized_names.join(min_id_per_name, "name").select(
        "station_id", "first_id"
    )

    stations = names.groupBy("station_id").agg(F.sum("departures").alias("departures"))
    members = label_components(stations, "station_id", edges).withColumnRenamed(
        "component", "group_id"
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("departures").alias("group_departures")
    )
    return members.join(groups, "group_id").select(
        "station_id", "group_id", "group_size", "group_departures"
    )


def find_dockless_hotspots(trips: DataFrame) -> DataFrame:
    """Find grid cells with many dockless arrivals and cluster adjacent ones into hotspots.

    The density threshold allows at most `DENSE_SHARE_DENOMINATOR` such cells, regardless of the trip count. So
    once Spark has aggregated the trips, the dense cells can be clustered on the driver without another job.
    """
    cell_keys = ["cell_y", "cell_x"]
    cell_counts = materialize(
        trips.where(
            F.expr("coalesce(end_station_id, '') = ''")
            & in_service_area("end_lat", "end_lng")
        )
        .groupBy(
            F.expr(f"floor(round(end_lat * 1e6) / {CELL_MICRODEGREES}) AS cell_y"),
            F.expr(f"floor(round(end_lng * 1e6) / {CELL_MICRODEGREES}) AS cell_x"),
        )
        .agg(F.count("*").alias("trips"))
    )
    total = cell_counts.agg(F.sum("trips")).first()[0] or 0
    dense_cells = cell_counts.where(
        f"trips >= {DENSE_MIN_TRIPS} AND trips * {DENSE_SHARE_DENOMINATOR} >= {total}"
    )
    root_by_cell = label_connected_cells(
        {tuple(row) for row in dense_cells.select(cell_keys).collect()}
    )
    hotspots = small_table(
        trips.sparkSession,
        [(*cell, *root) for cell, root in root_by_cell.items()],
        "cell_y bigint, cell_x bigint, hotspot_y bigint, hotspot_x bigint",
    )
    hotspot_window = Window.partitionBy("hotspot_y", "hotspot_x")
    return dense_cells.join(hotspots, cell_keys).withColumns(
        {
            "hotspot_cells": F.count("*").over(hotspot_window),
            "hotspot_trips": F.sum("trips").over(hotspot_window),
        }
    )


def label_connected_cells(cells: set[Cell]) -> dict[Cell, Cell]:
    """Map each cell to the smallest cell in its connected component. Cells sharing a side or corner are adjacent."""
    root_by_cell = {}
    for root in sorted(cells):
        frontier = [root]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in cells and cell not in root_by_cell:
                root_by_cell[cell] = root
                frontier += product((y - 1, y, y + 1), (x - 1, x, x + 1))
    return root_by_cell
