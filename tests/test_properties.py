"""Property checks on generated readings: gap-free grids, idempotent fills, stable partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourcast.operators import features as ft
from hourcast.operators import hourly
from hourcast.schemas import READINGS

START = dt.datetime(2024, 3, 9)

reading = st.tuples(
    st.integers(min_value=0, max_value=96 * 60),  # minutes after START, over four days incl. a DST change
    st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-60, max_value=70)),
    st.one_of(st.none(), st.floats(min_value=-5, max_value=105, allow_nan=False)),
    st.sampled_from([(1.0, 2.0), (1.5, 2.0), (None, 2.0)]),
)

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(START + dt.timedelta(minutes=m), t, h, lat, lon) for m, t, h, (lat, lon) in rows]
    return spark.createDataFrame(data, READINGS)


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=40))
def test_grid_is_gap_free_and_fill_idempotent(spark, rows):
    df = _frame(spark, rows)
    grid = hourly.hourly_grid(df)
    stats = grid.groupBy("latitude", "longitude").agg(
        F.count("*").alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")
    ).collect()
    for r in stats:
        assert r.n == int((r.hi - r.lo).total_seconds() // 3600) + 1
    once = hourly.fill_gaps(grid)
    twice = hourly.fill_gaps(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # a series with any value has no nulls left after filling
    left = once.groupBy("latitude", "longitude").agg(
        F.count("temperature").alias("t"), F.count("*").alias("n"), F.max("temperature").alias("any_t")
    ).collect()
    assert all(r.t == r.n for r in left if r.any_t is not None)


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=40))
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = _frame(spark, rows)
    a = hourly.hourly_features(df.repartition(1))
    b = hourly.hourly_features(df.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@SETTINGS
@given(st.lists(reading, min_size=30, max_size=60))
def test_unscaling_undoes_standardization(spark, rows):
    feats = hourly.hourly_features(_frame(spark, rows))
    stats = ft.with_scaler_stats(ft.split_chronological(feats)).filter(F.col("hour_mean").isNotNull())
    back = stats.select(
        "temperature", "temperature_mean", "temperature_scale",
        (F.element_at(ft.standardized(stats), 1) * F.col("temperature_scale") + F.col("temperature_mean")).alias("back"),
    ).filter(F.col("temperature").isNotNull())
    for r in back.collect():
        assert abs(r.back - r.temperature) <= 1e-4 * max(1.0, abs(r.temperature))
