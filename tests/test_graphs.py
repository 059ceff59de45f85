"""Test the graph algorithms against simple reference implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from pedalflow.graphs.components import label_components
from pedalflow.graphs.flows import compute_flow_equilibrium
from pedalflow.graphs.zones import compute_rebalancing_zones
from pedalflow.operators.nearest import fill_nearest_station
from pedalflow.operators.trips import clean_trips
from pedalflow.queries import network
from pedalflow.sources.tables import small_table
from tests.support import query_expected_rows, frame, get_sorted_rows, trip


def get_routes(folder: str) -> list[tuple[str, str]]:
    return list(
        filter(
            all,
            get_sorted_rows(
                query_expected_rows(folder, "clean_trips"),
                "start_station_id",
                "end_station_id",
            ),
        )
    )


def test_connected_components_handle_long_chains_hubs_and_isolated_nodes(spark):
    chain = Random(3).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((999, spoke) for spoke in range(400, 700)),
        (350, 350),
        (5, chain[0]),
    ]
    nodes_df = small_table(
        spark, [(node,) for node in (*chain, 350, *range(400, 700), 999)], "node int"
    )
    components_df = label_components(
        nodes_df, "node", small_table(spark, edges, "a int, b int")
    )
    assert get_sorted_rows(components_df.groupBy("component").count()) == [
        (0, 300),
        (350, 1),
        (400, 301),
    ]


def assert_stationary_distribution(actual_df, routes):
    stations = sorted({station for route in routes for station in route})
    trip_counts = np.zeros((len(stations), len(stations)))
    for (start, end), count in Counter(routes).items():
        trip_counts[stations.index(start), stations.index(end)] = count
    damped_probs = (
        0.85 * trip_counts / np.maximum(trip_counts.sum(axis=1, keepdims=True), 1)
    )
    transition_matrix = damped_probs + (
        1 - damped_probs.sum(axis=1, keepdims=True)
    ) / len(stations)

    ids, departures, arrivals, shares = map(list, zip(*get_sorted_rows(actual_df)))
    assert (ids, departures, arrivals) == (
        stations,
        list(trip_counts.sum(axis=1)),
        list(trip_counts.sum(axis=0)),
    )
    assert shares == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 512)[0], rel=0.001
    )
    assert sum(shares) == pytest.approx(1)


def test_flow_equilibrium_on_city_dataset(spark, city):
    assert_stationary_distribution(
        network.flow_equilibrium(spark, city), get_routes(city)
    )


@pytest.mark.parametrize(
    "routes",
    [
        pytest.param([("a", "a")], id="one station"),
        pytest.param([("hub", f"dead end {i}") for i in range(30)], id="dead ends"),
        pytest.param(
            [*pairwise(map(str, range(40))), ("39", "38")], id="a chain into a trap"
        ),
    ],
)
def test_flow_equilibrium_on_edge_case_graphs(spark, routes):
    trips_df = small_table(
        spark, routes, "start_station_id string, end_station_id string"
    )
    assert_stationary_distribution(compute_flow_equilibrium(trips_df), routes)


def modularity(route_counts: Counter, zone_by_station: dict) -> float:
    intra_zone_trips = sum(
        count
        for (start, end), count in route_counts.items()
        if zone_by_station[start] == zone_by_station[end]
    )
    zone_degrees = Counter()
    for route, count in route_counts.items():
        for station in route:
            zone_degrees[zone_by_station[station]] += count
    return intra_zone_trips / route_counts.total() - sum(
        (count / zone_degrees.total()) ** 2 for count in zone_degrees.values()
    )


@pytest.mark.parametrize("tables", ["city", "awkward"])
def test_zone_modularity_meets_grid_baseline_and_is_not_improved_by_merging(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    route_counts = Counter(
        route for route in get_routes(folder) if route[0] != route[1]
    )
    actual = network.rebalancing_zones(spark, folder).collect()
    zone_by_station = {row.station_id: row.zone_id for row in actual}
    assert sorted(row.station_id for row in actual) == sorted(
        {station for route in route_counts for station in route}
    )
    for row in actual:
        incident_routes = {
            route: count
            for route, count in route_counts.items()
            if row.station_id in route
        }
        assert row.station_trips == sum(incident_routes.values())
        assert row.inside_trips == sum(
            count
            for (a, b), count in incident_routes.items()
            if zone_by_station[a] == zone_by_station[b]
        )
        assert row.zone_id == min(
            station for station, zone in zone_by_station.items() if zone == row.zone_id
        )

    directory = get_sorted_rows(
        query_expected_rows(folder, "station_directory"), "station_id", "lat", "lng"
    )
    grid_cells = {
        station: lat and (np.floor(lat * 10), np.floor(lng * 10))
        for station, lat, lng in directory
    }
    actual_modularity = modularity(route_counts, zone_by_station)
    assert actual_modularity >= modularity(route_counts, grid_cells)
    for target_zone, source_zone in combinations(set(zone_by_station.values()), 2):
        merged = {
            station: target_zone if zone == source_zone else zone
            for station, zone in zone_by_station.items()
        }
        assert modularity(route_counts, merged) <= actual_modularity + 1e-12


@pytest.mark.parametrize(("groups", "bridges"), [(2, 0), (100, 99)])
def test_zone_count_depends_on_trips_not_geography(spark, groups, bridges):
    routes = [
        (f"{group} {a}", f"{group} {b}")
        for group in range(groups)
        for a, b in combinations(range(4), 2)
    ] * 20
    routes += [(f"{group} 0", f"{group + 1} 1") for group in range(bridges)]
    raw_rows = [
        trip(str(i), start_station_id=a, end_station_id=b)
        for i, (a, b) in enumerate(routes)
    ]
    zones_df = compute_rebalancing_zones(
        clean_trips(frame(spark, "raw_trips", raw_rows))
    )
    expected = [
        (f"{group} {station}", f"{group} 0")
        for group in range(groups)
        for station in range(4)
    ]
    assert get_sorted_rows(zones_df, "station_id", "zone_id") == sorted(expected)


@pytest.mark.parametrize("station_count", [12, 600])
def test_nearest_station_matches_brute_force_search(spark, station_count):
    rng = np.random.default_rng(station_count)
    station_coords, start_coords = (
        rng.uniform((42.08, -87.43), (42.1, -87.4), (size, 2))
        for size in (station_count, 3000)
    )
    stations_df = small_table(
        spark,
        [
            (station_id, "name", *position)
            for station_id, position in enumerate(station_coords)
        ],
        "station_id int, station_name string, lat double, lng double",
    )
    trips_df = small_table(
        spark,
        [
            (ride_id, *position, True, False)
            for ride_id, position in enumerate(start_coords)
        ],
        "ride_id int, start_lat double, start_lng double, station_missing boolean, geo_bad boolean",
    )

    def to_cartesian(positions):
        lat, lng = np.radians(positions).T
        return 6_371_000 * np.stack(
            [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1
        )

    distances_m = np.linalg.norm(
        to_cartesian(start_coords)[:, None] - to_cartesian(station_coords), axis=2
    ).round(2)
    expected = [
        (ride_id, int(row.argmin()) if row.min() <= 250 else None)
        for ride_id, row in enumerate(distances_m)
    ]
    assert (
        get_sorted_rows(
            fill_nearest_station(trips_df, stations_df), "ride_id", "station_id"
        )
        == expected
    )
