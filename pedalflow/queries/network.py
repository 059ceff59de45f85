"""Network queries: stations, routes and bike rebalancing."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.graphs import flows, places, zones
from pedalflow.operators import nearest, occupancy, routes, stations
from pedalflow.operators.trips import TYPED_COLUMNS
from pedalflow.plans.models import Models


def station_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's most common name, location, traffic and active dates."""
    return stations.station_directory(Models(spark, folder)["stg_trips"])


def station_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's name history as versions with effective dates."""
    return stations.name_history(Models(spark, folder).movements())


def station_rider_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's rider mix, including casual departures during commute hours."""
    models = Models(spark, folder)
    return stations.rider_mix(models["stg_trips"], models["stg_holidays"])


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest known station for each trip with a missing station."""
    trips = Models(spark, folder).stored(
        "stg_trips", *TYPED_COLUMNS, "station_missing", "geo_bad"
    )
    return nearest.fill_nearest_station(trips, stations.station_directory(trips))


def station_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the station ids that refer to the same physical station across id and name changes."""
    return places.resolve_station_identities(Models(spark, folder).movements())


def dockless_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous areas with many dockless trip ends, as candidate sites for new stations."""
    return places.find_dockless_hotspots(Models(spark, folder)["stg_trips"])


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten routes by ride count for members and for casual riders."""
    return routes.top_routes(Models(spark, folder)["stg_trips"])


def frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of trips."""
    return routes.frequent_routes(Models(spark, folder).movements()).withColumnRenamed(
        "rides", "approx_rides"
    )


def rebalancing_need(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of bikes and free docks that each station needed at the start of each day."""
    return occupancy.rebalancing_need(Models(spark, folder).movements())


def station_tides(spark: SparkSession, folder: str) -> DataFrame:
    """Return net bike flow by station and daypart, for planning recurring rebalancing routes."""
    return occupancy.station_net_flow(Models(spark, folder).movements())


def flow_equilibrium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the steady-state distribution of bikes under the observed flows."""
    return flows.compute_flow_equilibrium(Models(spark, folder).movements())


def rebalancing_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations into zones with mostly internal trips, so each zone can be rebalanced independently."""
    return zones.compute_rebalancing_zones(Models(spark, folder)["stg_trips"])
