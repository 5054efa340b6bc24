"""Hourly series and readings reports against their DuckDB statements."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourcast.operators import hourly
from hourcast.operators import readings as rd
from hourcast.plans import series
from hourcast.plans.common import load
from tests.compare import assert_same_rows

CASES = [
    ("hourly_means", series.hourly_means, series.HOURLY_MEANS_SQL),
    ("hourly_grid", series.hourly_grid, series.HOURLY_GRID_SQL),
    ("gap_fill", series.gap_fill, series.GAP_FILL_SQL),
    ("hourly_features", series.hourly_features, series.HOURLY_FEATURES_SQL),
    ("clean_hourly_features", series.clean_hourly_features, series.CLEAN_HOURLY_FEATURES_SQL),
    ("single_series_features", series.single_series_features, series.SINGLE_SERIES_FEATURES_SQL),
    ("recent_hours", series.recent_hours, series.RECENT_HOURS_SQL),
    ("gap_report", series.gap_report, series.GAP_REPORT_SQL),
    ("station_inventory", series.station_inventory, series.STATION_INVENTORY_SQL),
    ("duplicate_readings", series.duplicate_readings, series.DUPLICATE_READINGS_SQL),
    ("readings_quality", series.readings_quality, series.READINGS_QUALITY_SQL),
    ("latest_conditions", series.latest_conditions, series.LATEST_CONDITIONS_SQL),
    ("series_order", series.series_order, series.SERIES_ORDER_SQL),
    ("latest_readings", series.latest_readings, series.LATEST_READINGS_SQL),
    ("readings_repair", series.readings_repair, series.READINGS_REPAIR_SQL),
    ("stray_timestamps", series.stray_timestamps, series.STRAY_TIMESTAMPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, duck_small, name, job, sql):
    actual = job(spark, small_dir).toPandas()
    expected = duck_small.sql(sql).df()
    assert_same_rows(actual, expected[list(actual.columns)] if set(actual.columns) == set(expected.columns) else expected)


def test_resample_fill_calendar_edge_case(spark):
    # one station crossing from Sunday into Monday, with nulls in both measures
    rows = [
        (dt.datetime(2024, 1, 7, 22, 10), None, 40.0, 1.0, 2.0),
        (dt.datetime(2024, 1, 7, 23, 5), 10.0, 50.0, 1.0, 2.0),
        (dt.datetime(2024, 1, 7, 23, 45), 14.0, None, 1.0, 2.0),
        (dt.datetime(2024, 1, 8, 2, 0), 20.0, 80.0, 1.0, 2.0),
    ]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, temperature double, humidity double, latitude double, longitude double")
    out = hourly.hourly_features(df).orderBy("ts").collect()
    got = [(r.ts, r.temperature, r.humidity, r.hour, r.dow) for r in out]
    assert got == [
        (dt.datetime(2024, 1, 7, 22), 12.0, 40.0, 22, 6),
        (dt.datetime(2024, 1, 7, 23), 12.0, 50.0, 23, 6),
        (dt.datetime(2024, 1, 8, 0), 12.0, 50.0, 0, 0),
        (dt.datetime(2024, 1, 8, 1), 12.0, 50.0, 1, 0),
        (dt.datetime(2024, 1, 8, 2), 20.0, 80.0, 2, 0),
    ]
    recent = hourly.recent_history(hourly.hourly_features(df), hours=2).collect()
    assert sorted(r.ts.hour for r in recent) == [0, 1, 2]


def test_fill_is_idempotent_and_all_null_stays_null(spark):
    rows = [(dt.datetime(2024, 1, 1, h), None, float(h), 0.0, 0.0) for h in (0, 3)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, temperature double, humidity double, latitude double, longitude double")
    once = hourly.gap_filled(df)
    twice = hourly.fill_gaps(once)
    a = sorted(tuple(r) for r in once.collect())
    b = sorted(tuple(r) for r in twice.select(*once.columns).collect())
    assert a == b
    assert all(r.temperature is None for r in once.collect())
    assert [r.humidity for r in once.orderBy("ts").collect()] == [0.0, 0.0, 0.0, 3.0]


def test_grid_independent_of_session_time_zone(spark, small_dir):
    before = series.hourly_grid(spark, small_dir).count()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = series.hourly_grid(spark, small_dir).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


READING = "timestamp timestamp_ntz, temperature double, humidity double, latitude double, longitude double"


def test_repair_keeps_every_row_somewhere(spark):
    t, nan = dt.datetime(2024, 5, 1, 12, 0), float("nan")
    once = [(t, 1.0, 2.0, 3.0, 4.0), (t, 1.5, 2.0, 3.0, 4.0)]
    bad = [(None, 1.0, 2.0, 3.0, 4.0), (t, 61.0, nan, 3.0, 4.0), (t, nan, 2.0, 3.0, 4.0), (t, -50.0, 101.0, 3.0, 4.0)]
    rows = spark.createDataFrame(once + once[:1] * 11 + bad * 2, READING)
    kept, removed = rd.repair(rows, copies_at_once=3)
    assert sorted(map(tuple, kept.collect())) == once
    assert Counter(r.reason for r in removed.collect()) == {"copy": 11, "missing": 2, "temperature": 4, "humidity": 2}
    assert kept.union(removed.drop("reason")).exceptAll(rows).count() == 0 and rows.exceptAll(kept.union(removed.drop("reason"))).count() == 0
    again, nothing = rd.repair(kept)
    assert again.exceptAll(kept).count() == 0 and again.count() == 2 and nothing.count() == 0


def test_newest_features_are_the_last_of_the_whole_series(spark, small_dir):
    hour = lambda h, t, u, lat: (dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), t, u, lat, 1.0)
    nan = float("nan")
    made = [
        # empty hours at the start inherit older values, each measure from an hour of its own
        *[hour(0, 1.0, 50.0, 1.0), hour(0.5, 3.0, None, 1.0), hour(2, None, 60.0, 1.0), hour(3, nan, None, 1.0), hour(40, 9.0, 70.0, 1.0)],
        # nothing older: the first value counts backwards
        *[hour(0, None, nan, 2.0), hour(30, 5.0, None, 2.0), hour(35, None, 40.0, 2.0)],
        *[hour(0, 1.0, 1.0, 3.0), hour(22, 1.0, 1.0, 3.0)],  # 23 hours
        *[hour(0, 7.0, 1.0, None), hour(23, 8.0, 1.0, None)],  # 24 hours, no latitude
        (None, 1.0, 1.0, 1.0, 1.0),
    ]
    for readings in (spark.createDataFrame(made, READING), load(spark, small_dir, "readings")):
        features = hourly.hourly_features(readings)
        newest = Window.partitionBy("latitude", "longitude").orderBy(F.desc("ts"))
        whole = features.withColumn("k", F.row_number().over(newest)).withColumn("n", F.count("*").over(Window.partitionBy("latitude", "longitude")))
        want = whole.filter("k <= 24 and n >= 24").drop("k", "n")
        assert_same_rows(hourly.newest_features(readings).toPandas(), want.toPandas())
