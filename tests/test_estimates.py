"""Test sketches against exact values, and models against reference fits and holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalflow.learning import demand, rider_type, station_kinds
from pedalflow.operators.trips import clean_trips
from pedalflow.plans.models import Models
from pedalflow.queries import estimates, insights
from pedalflow.schemas import RIDER_TYPES
from tests.support import (
    assert_tables_equal,
    query_expected_rows,
    frame,
    get_sorted_rows,
    make_trip_on,
)


@pytest.fixture(scope="module", params=["city", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trips(folder):
    clean_pdf = query_expected_rows(folder, "clean_trips").to_pandas()
    return clean_pdf.assign(
        trip_month=[day.replace(day=1) for day in clean_pdf.trip_date]
    )


def group_by_month_and_overall(trips: pd.DataFrame) -> dict:
    labelled_trips = trips[trips.member_casual.isin(RIDER_TYPES)]
    overall = {
        (rider, None): group for rider, group in labelled_trips.groupby("member_casual")
    }
    return dict(iter(labelled_trips.groupby(["member_casual", "trip_month"]))) | overall


def assert_rank_within_error(
    values: pd.Series, estimate: float, rank: float, tolerance: float
):
    assert (values <= estimate).mean() >= rank - tolerance and (
        values < estimate
    ).mean() <= rank + tolerance


def test_approximate_summary_has_median_within_tolerance_and_other_columns_exact(
    spark, folder, trips
):
    actual = estimates.approximate_rider_summary(spark, folder).toArrow()
    expected = query_expected_rows(folder, "rider_summary")
    assert_tables_equal(
        actual.drop_columns("approx_median_min"),
        expected.drop_columns("median_duration_min"),
    )
    for rider, estimate in get_sorted_rows(
        actual, "member_casual", "approx_median_min"
    ):
        rider_mask = (
            trips.member_casual.isna()
            if rider is None
            else trips.member_casual == rider
        )
        assert_rank_within_error(
            trips.trip_duration_min[rider_mask], estimate, 0.5, 0.001
        )


def test_quantiles_from_stored_daily_sketches(spark, warehouse, folder, trips):
    groups = group_by_month_and_overall(trips)
    actual = estimates.duration_quantiles(spark, folder, warehouse.root).collect()
    assert {row[:2]: row.trips for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        for percentile in (50, 90, 95):
            assert_rank_within_error(
                groups[row[:2]].trip_duration_min,
                row[f"p{percentile}_min"],
                percentile / 100,
                0.01,
            )
    daily_groups = trips[trips.member_casual.isin(RIDER_TYPES)].groupby(
        ["trip_date", "member_casual"]
    )
    assert warehouse.read("duration_sketches").count() == daily_groups.ngroups


def test_distinct_route_estimates_are_within_tolerance(spark, folder, trips):
    trips_with_route = trips[
        (trips.start_station_id.fillna("") != "")
        & (trips.end_station_id.fillna("") != "")
    ]
    groups = group_by_month_and_overall(trips_with_route)
    actual = estimates.distinct_routes(spark, folder).collect()
    assert {row[:2]: row.trips for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        group = groups[row[:2]]
        expected = (
            group.groupby(["start_station_id", "end_station_id"]).ngroups,
            group.start_station_id.nunique(),
        )
        assert (row.approx_routes, row.approx_start_stations) == pytest.approx(
            expected, rel=0.02, abs=1
        )


def test_distinct_ride_estimates_are_within_tolerance(spark, folder):
    raw_pdf = pd.read_parquet(f"{folder}/raw_trips.parquet")
    ids_by_file = dict(iter(raw_pdf.groupby("source_file").ride_id)) | {
        None: raw_pdf.ride_id
    }
    actual = estimates.distinct_rides(spark, folder).collect()
    assert {row.source_file: row.rows_with_id for row in actual} == {
        name: ids.count() for name, ids in ids_by_file.items()
    }
    for row in actual:
        assert row.approx_rides == pytest.approx(
            ids_by_file[row.source_file].nunique(), rel=0.02, abs=1
        )
        assert row.suspect == (row.rows_with_id >= 1.5 * row.approx_rides)


def test_regression_matches_numpy_least_squares(spark, folder):
    daily_pdf = (
        query_expected_rows(folder, "daily_demand")
        .to_pandas()
        .dropna(subset=list(demand.DAILY_FEATURES))
    )
    actual = estimates.daily_demand_regression(spark, folder).toArrow().to_pandas()
    for rider in RIDER_TYPES:
        days = daily_pdf[daily_pdf.member_casual == rider].assign(intercept=1)
        fit = actual[actual.member_casual == rider]
        target = np.log(days.rides)
        coefficients, (rss,), _, _ = np.linalg.lstsq(
            days[list(fit.term)].astype(float), target
        )
        assert list(fit.coefficient) == pytest.approx(list(coefficients), abs=1e-9)
        assert list(fit.r_squared) == pytest.approx(
            [1 - rss / target.var(ddof=0) / len(days)] * 6
        )
        assert set(fit.days) == {len(days)}


@pytest.mark.parametrize("is_holiday", ["false", "is_weekend"])
def test_regression_returns_nulls_when_rank_deficient(spark, awkward, is_holiday):
    daily_df = Models(spark, awkward)["fct_daily_demand"].withColumn(
        "is_holiday", F.expr(is_holiday)
    )
    assert set(
        get_sorted_rows(
            demand.fit_daily_regression(daily_df), "coefficient", "r_squared"
        )
    ) == {(None, None)}


def test_hourly_model_outperforms_mean_baseline_on_holdout(spark, city):
    series_df = insights.hourly_series(spark, city)
    predictions = demand.predict_hourly_rides(series_df).toArrow()
    features = (
        query_expected_rows(city, "hourly_series")
        .to_pandas()
        .dropna()
        .drop(columns="rides")
    )
    rows = predictions.to_pandas().merge(features, validate="1:1")
    assert len(rows) == len(features) and (rows.expected_rides >= 0).all()
    assert (rows.held_out == (rows.trip_hour.dt.day % 5 == 0)).all()

    group_keys = [
        rows.member_casual,
        rows.trip_hour.dt.hour,
        rows.is_weekend | rows.is_holiday,
    ]
    baseline = rows.rides.where(~rows.held_out).groupby(group_keys).transform("mean")
    errors = [
        ((predicted - rows.rides)[rows.held_out] ** 2).sum()
        for predicted in (rows.expected_rides, baseline)
    ]
    assert errors[0] <= 0.8 * errors[1]

    perturbed_df = series_df.withColumn(
        "rides", F.when(demand.held_out("trip_hour"), 999).otherwise(F.col("rides"))
    )
    assert_tables_equal(
        demand.predict_hourly_rides(perturbed_df).drop("rides"),
        predictions.drop_columns("rides"),
    )


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_classifier_outperforms_duration_baseline_on_holdout(spark, city):
    enriched_df = Models(spark, city).stored("int_trips_enriched")
    scores = rider_type.score_trips(enriched_df).toArrow()
    rows = scores.to_pandas().merge(
        enriched_df.drop("member_casual").toArrow().to_pandas(), validate="1:1"
    )
    assert len(rows) == enriched_df.count() and rows.p_casual.between(0, 1).all()
    assert ((rows.split == "unlabelled") == ~rows.member_casual.isin(RIDER_TYPES)).all()

    holdout = rows[rows.split == "test"]
    is_casual = holdout.member_casual == "casual"
    assert (
        compute_roc_auc(holdout.p_casual, is_casual)
        >= compute_roc_auc(holdout.trip_duration_min, is_casual) + 0.03
    )
    assert holdout.p_casual.mean() == pytest.approx(is_casual.mean(), abs=0.05)

    perturbed_label = F.when(demand.held_out("trip_date"), "casual").otherwise(
        F.col("member_casual")
    )
    rescored_df = rider_type.score_trips(
        enriched_df.withColumn("member_casual", perturbed_label)
    )
    assert_tables_equal(
        rescored_df.select("ride_id", "p_casual"),
        scores.select(["ride_id", "p_casual"]),
    )


def test_predictions_are_in_range_for_edge_case_rows(spark, awkward):
    assert all(
        0 <= p <= 1
        for (p,) in get_sorted_rows(
            estimates.casual_rider_scores(spark, awkward), "p_casual"
        )
    )
    assert all(
        0 <= n < 100
        for (n,) in get_sorted_rows(
            estimates.expected_hourly_rides(spark, awkward), "expected_rides"
        )
    )


def test_stations_are_assigned_to_nearest_centroid(spark, city):
    trips = (
        query_expected_rows(city, "clean_trips")
        .to_pandas()
        .query("start_station_id != ''")
    )
    counts = pd.crosstab(
        trips.start_station_id, [trips.is_weekend, trips.started_at.dt.hour]
    )
    counts = counts[counts.sum(axis=1) >= 20]
    ids, departures, clusters, distances = map(
        np.array, zip(*get_sorted_rows(estimates.station_usage_clusters(spark, city)))
    )
    assert (list(ids), list(departures)) == (
        list(counts.index),
        list(counts.sum(axis=1)),
    )

    profiles = counts.to_numpy() / departures[:, None]
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in (1, 2, 3, 4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(centroid_distances.argmin(axis=1) + 1) == list(clusters)
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("hours", [[8], [8, 8, 17], [8] * 30 + [9, 10, 11]])
def test_uses_all_clusters_unless_too_few_distinct_profiles(spark, hours):
    rows = [
        make_trip_on(str(n), "2022-01-05", hour, start_station_id=f"station {n}")
        for n, hour in enumerate(hours)
    ]
    clusters_df = station_kinds.cluster_stations_by_usage(
        clean_trips(frame(spark, "raw_trips", rows)), min_departures=1
    )
    assert set(get_sorted_rows(clusters_df, "cluster_id", "distance")) == {
        (n + 1, 0.0) for n in range(len(set(hours)))
    }
