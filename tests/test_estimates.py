"""Tests that sketches and models meet their accuracy bounds and do not leak future data."""

import math
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.analytics import sketches
from kerbline.models import demand, sites, tariff, unusual_rides, weak_cycles
from kerbline.queries import earnings, models, operations
from kerbline.queries.catalog import load_sql
from kerbline.schemas import RIDE_SCHEMA
from kerbline.sources.data_folder import DataFolder
from kerbline.sources.tables import create_local_df
from tests.support.compare import run_sql
from tests.support.tables import ride, collect_rows, write_data_folder

SPLIT_TIME = datetime(2025, 4, 14, tzinfo=UTC)


@pytest.fixture
def sample(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(params=["sample", "awkward_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


def run_sql_to_pandas(name, data_dir):
    return run_sql(load_sql(name), data_dir).to_pandas()


def frame(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    "query",
    [
        operations.approx_active_vehicles,
        earnings.approx_ride_quantiles,
        models.impute_missing_amounts,
        models.deployment_sites,
        models.forecast_cell_demand,
        models.predict_weak_cycles,
        models.score_unusual_rides,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_data_folder(tmp_path)).collect() == []


def test_active_vehicle_estimates_are_within_five_percent(spark, any_data):
    rides = run_sql_to_pandas("shared/ride_facts", any_data).dropna(
        subset=["vehicle_id", "utc_start"]
    )
    dates = rides.utc_start.dt.date
    result = collect_rows(operations.approx_active_vehicles(spark, any_data))
    assert {day: count for day, count, *_ in result} == dates.value_counts().to_dict()
    for day, _, *estimates in result:
        for days, estimate in zip([1, 7, 28], estimates, strict=True):
            exact_count = rides.vehicle_id[
                dates.between(day - timedelta(days - 1), day)
            ].nunique()
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_daily_sketches_merge_over_any_date_range(spark):
    rides = [
        ride(f"r{day}", vehicle, 24 * day, None)
        for day, vehicle in enumerate(["", "v", "v", "w"])
    ]
    activity = sketches.build_daily_activity(create_local_df(spark, rides, RIDE_SCHEMA))
    start = rides[0][2].date()
    assert sketches.estimate_active_vehicles(activity, start, start + timedelta(2)) == 2
    assert (
        sketches.estimate_active_vehicles(
            activity, start + timedelta(9), start + timedelta(9)
        )
        == 0
    )


def test_ride_quantile_rank_error_is_within_half_a_percent(spark, any_data):
    rides = run_sql_to_pandas("shared/ride_facts", any_data).dropna(subset="utc_start")
    weeks = rides.utc_start.dt.to_period("W").dt.start_time.dt.date
    columns = {"amount": "gross_amount", "minutes": "minutes", "km": "distance"}
    result = collect_rows(earnings.approx_ride_quantiles(spark, any_data))
    assert (
        sum(row[2] for row in result)
        == np.isfinite(rides[list(columns.values())].values).sum()
    )
    for week, metric, n, *estimates in result:
        values = sorted(filter(math.isfinite, rides[columns[metric]][weeks == week]))
        assert n == len(values)
        for q, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n), n)
            assert values[low - 1] - 1e-9 <= estimate <= values[high - 1] + 1e-9


def test_imputes_valid_amounts_for_null_and_holdout_rides(spark, any_data):
    rides = DataFolder(spark, any_data).rides
    expected_df = rides.where(
        F.isnull("gross_amount") | (F.col("time_ride_start") >= SPLIT_TIME)
    )
    result = frame(models.impute_missing_amounts(spark, any_data))
    assert sorted(result.ride_id) == [
        ride_id for (ride_id,) in collect_rows(expected_df, "ride_id")
    ]
    assert result.estimated_amount.between(0, 1e9).all()


def test_imputation_outperforms_median_baseline_on_holdout(spark, sample):
    rides = run_sql_to_pandas("shared/ride_facts", sample)
    inliers = rides.query("0 < minutes <= 120 and 0 <= gross_amount <= 100")
    median = inliers.gross_amount[inliers.time_ride_start < SPLIT_TIME].median()
    holdout = frame(models.impute_missing_amounts(spark, sample)).merge(
        inliers[["ride_id"]]
    )
    mae = (holdout.estimated_amount - holdout.gross_amount).abs().mean()
    assert mae < 0.6 * (holdout.gross_amount - median).abs().mean()


def test_holdout_amounts_do_not_leak_into_estimates(spark, sample):
    rides = DataFolder(spark, sample).rides
    inflated = F.col("gross_amount") * F.when(
        F.col("time_ride_start") < SPLIT_TIME, 1
    ).otherwise(3)
    before, after = (
        dict(
            collect_rows(
                tariff.impute_missing_amounts(df, SPLIT_TIME),
                "ride_id",
                "estimated_amount",
            )
        )
        for df in (rides, rides.withColumn("gross_amount", inflated))
    )
    assert after == pytest.approx(before)


def test_site_clusters_converge_near_ride_start_points(spark, any_data):
    points = run_sql_to_pandas("shared/ride_facts", any_data).query("good_start")
    points = points[["start_lat", "start_lng"]].to_numpy()
    result = frame(models.deployment_sites(spark, any_data)).sort_values(
        ["site_lat", "site_lng"]
    )
    sq_dists = (
        (points[:, None] - result[["site_lat", "site_lng"]].to_numpy()) ** 2
    ).sum(axis=2)
    nearest_site = sq_dists.argmin(axis=1)
    costs = sq_dists.min(axis=1)

    assert list(result.site_no) == list(range(1, len(result) + 1))
    assert len(result) <= 50 and result.rides.min() > 0
    assert list(result.rides) == list(np.bincount(nearest_site))
    clusters = (points[nearest_site == site] for site in range(len(result)))
    assert (
        sum(((c - c.mean(axis=0)) ** 2).sum() for c in clusters) >= 0.99 * costs.sum()
    )
    assert np.median(np.sqrt(costs)) <= 0.018


def test_clustering_handles_few_distinct_points_and_single_site(spark):
    locations = [(1.0, 1.0), (1.0, 1.0), (4.0, 7.0), (0.0, 0.0)]
    rows = [
        ride(f"r{i}", "v", 0, 1, points=location * 2)
        for i, location in enumerate(locations)
    ]
    rides = create_local_df(spark, rows, RIDE_SCHEMA)
    assert collect_rows(sites.find_deployment_sites(rides)) == [
        (1, 1.0, 1.0, 2),
        (2, 4.0, 7.0, 1),
    ]
    assert collect_rows(sites.find_deployment_sites(rides, max_sites=1)) == [
        (1, 2.0, 3.0, 3)
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample):
    rides = run_sql_to_pandas("shared/ride_facts", sample).dropna(
        subset=["start_cell", "utc_start"]
    )
    keys = [
        (*cell.values(), day)
        for cell, day in zip(rides.start_cell, rides.utc_start.dt.date)
    ]
    counts, split = Counter(keys), date(2025, 4, 21)
    result = collect_rows(models.forecast_cell_demand(spark, sample))

    cells = {key[:2] for key in keys if key[2] < split}
    expected_keys = sorted(
        (*cell, split + timedelta(days)) for cell in cells for days in range(7)
    )
    assert [row[:4] for row in result] == [(*key, counts[key]) for key in expected_keys]
    squared_error = sum((forecast - actual) ** 2 for *_, actual, forecast in result)
    baseline_errors = (
        counts[*cell, day - timedelta(7)] - actual for *cell, day, actual, _ in result
    )
    assert squared_error < 0.75 * sum(error**2 for error in baseline_errors)


def test_holdout_rides_do_not_leak_into_forecast(spark, any_data):
    rides = DataFolder(spark, any_data).rides
    with_holdout, without_holdout = (
        {
            row[:3]: row[4]
            for row in collect_rows(demand.forecast_cell_demand(df, SPLIT_TIME.date()))
        }
        for df in (rides, rides.where(F.col("time_ride_start") < SPLIT_TIME))
    )
    assert with_holdout == pytest.approx(without_holdout)
    assert all(0 <= forecast < math.inf for forecast in with_holdout.values())


def test_weak_cycle_labels_match_reference_sql(slicing_spark, awkward_data):
    cycles = run_sql_to_pandas("cycle_performance", awkward_data).dropna(
        subset="time_pickup"
    )
    holdout = cycles[cycles.time_deployment >= datetime(2025, 4, 7, tzinfo=UTC)]
    result = collect_rows(models.predict_weak_cycles(slicing_spark, awkward_data))
    expected = zip(holdout.deployment_task_id, holdout.vehicle_id, holdout.rides < 5)
    assert [row[:3] for row in result] == sorted(expected)
    assert all(0 <= row[3] <= 1 for row in result)


def test_weak_cycle_auc_exceeds_threshold(spark, sample_data):
    result = frame(models.predict_weak_cycles(spark, str(sample_data / "sf0.1")))
    n_pos = result.is_weak.sum()
    n_neg = (~result.is_weak).sum()
    u_statistic = (
        result.weak_score.rank()[result.is_weak].sum() - n_pos * (n_pos + 1) / 2
    )
    assert u_statistic / (n_pos * n_neg) > 0.65


def test_rides_at_or_after_cycle_start_do_not_leak_into_score(spark, sample):
    data = DataFolder(spark, sample)
    cycles = run_sql_to_pandas("cycle_performance", sample).dropna(subset="time_pickup")
    cutoff = cycles.time_deployment[
        cycles.time_deployment > SPLIT_TIME + timedelta(2)
    ].min()

    def score_cycles(rides):
        predictions = weak_cycles.predict_weak_cycles(
            rides, data.deployments, data.pickups, SPLIT_TIME
        )
        started_cycles = frame(predictions).merge(
            cycles[cycles.time_deployment <= cutoff]
        )
        return dict(zip(started_cycles.deployment_task_id, started_cycles.weak_score))

    rides_before_cutoff = data.rides.where(
        F.col("time_ride_start") < cutoff.to_pydatetime()
    )
    assert (
        {}
        != score_cycles(data.rides)
        == pytest.approx(score_cycles(rides_before_cutoff))
    )


def test_injected_anomalies_score_high_with_expected_main_factor(spark, sample):
    # Synthetic rides: a typical ride in the largest town, then one anomaly per factor.
    typical_points = (48.31, 3.42, 48.32, 3.44)
    injected_rides = [
        ride("ordinary", "v", 16, 16.2, 4.0, typical_points),
        ride("price", "v", 16, 16.2, 300.0, typical_points),
        ride("duration", "v", 16, 76, 850.0, (48.31, 3.42, 48.36, 3.49)),
        ride("distance", "v", 16, 19, 44.0, (48.31, 3.42, 48.9, 3.42)),
        ride("place", "v", 16, 16.2, 3.6, (10.0, 10.0, 10.01, 10.01)),
    ]
    rides = DataFolder(spark, sample).rides.union(
        create_local_df(spark, injected_rides, RIDE_SCHEMA)
    )
    result = frame(unusual_rides.score_unusual_rides(rides)).set_index("ride_id")
    percentile_rank = result.unusual_score.rank(pct=True)
    assert percentile_rank["ordinary"] < 0.25
    for factor, *_ in injected_rides[1:]:
        assert (result.main_factor[factor], percentile_rank[factor] > 0.9) == (
            factor,
            True,
        )


def test_every_ride_gets_a_finite_score(spark, any_data):
    result = frame(models.score_unusual_rides(spark, any_data))
    assert (
        result.ride_id.nunique()
        == len(result)
        == DataFolder(spark, any_data).rides.count()
    )
    assert result.unusual_score.between(0, 1e6).all()
