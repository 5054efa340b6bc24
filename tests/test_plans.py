"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from hourcast.operators import features as ft
from hourcast.plans import series, training_data
from hourcast.plans.common import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_series_takes_two_exchanges(spark, small_dir):
    # one for the hourly aggregate, one by station shared by grid, fill and calendar
    plan = _plan(series.gap_fill(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2


def test_only_hours_with_readings_are_sorted_and_filled(spark, small_dir):
    plan = _plan(series.gap_fill(spark, small_dir))
    added = plan.index("Generate explode")  # steps further up in the plan would see the empty hours too
    assert plan.index("Window [") > added and plan.index("Sort [") > added


def test_windows_reuse_the_station_partitioning(spark, small_dir):
    plan = _plan(ft.sliding_windows(training_data.station_features(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning") == 2


def test_cutting_windows_sorts_no_hours_again(spark, small_dir):
    features = training_data.station_features(spark, small_dir)
    sorts = _plan(ft.split_chronological(features)).count("Sort [")
    assert _plan(ft.sliding_windows(features)).count("Sort [") == sorts
    assert _plan(ft.persistence_pairs(features)).count("Sort [") == sorts


def test_top_k_per_station_is_a_grouped_limit(spark, small_dir):
    plan = _plan(series.latest_readings(spark, small_dir))
    assert "WindowGroupLimit" in plan
    assert plan.count("Exchange hashpartitioning") == 1
