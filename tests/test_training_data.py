"""Model inputs and registry reports against their DuckDB statements, plus worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast.operators import features as ft
from hourcast.plans import models, training_data
from tests.compare import assert_same_rows

CASES = [
    ("chronological_split", training_data.chronological_split, training_data.CHRONOLOGICAL_SPLIT_SQL),
    ("scaler_fit", training_data.scaler_fit, training_data.SCALER_FIT_SQL),
    ("history_check", training_data.history_check, training_data.HISTORY_CHECK_SQL),
    ("persistence_baseline", training_data.persistence_baseline, training_data.PERSISTENCE_BASELINE_SQL),
    ("current_model", models.current_model, models.CURRENT_MODEL_SQL),
    ("registry_audit", models.registry_audit, models.REGISTRY_AUDIT_SQL),
    ("metrics_by_version", models.metrics_by_version, models.METRICS_BY_VERSION_SQL),
    ("version_stamp", models.version_stamp, models.VERSION_STAMP_SQL),
    ("prediction_history", models.prediction_history, models.PREDICTION_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, duck_small, name, job, sql):
    actual = job(spark, small_dir).toPandas()
    expected = duck_small.sql(sql).df()
    cols = [c for c in actual.columns if c in expected.columns]
    assert set(cols) == set(expected.columns)
    assert_same_rows(actual[cols], expected[cols], rel=1e-7, abs_tol=1e-7)


def _series(spark, values, start=dt.datetime(2024, 1, 1)):
    rows = [(start + dt.timedelta(hours=i), float(v), 50.0, 0.0, 0.0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ts timestamp_ntz, temperature double, humidity double, latitude double, longitude double").withColumn(
        "hour", F.hour("ts")
    ).withColumn("dow", F.weekday("ts"))


def test_scaler_uses_population_deviation(spark):
    split = _series(spark, [1, 2, 3, 4]).withColumn("split", F.lit("train"))
    rows = {r.feature: r for r in ft.fit_scalers(split).collect()}
    assert rows["temperature"].mean == pytest.approx(2.5)
    assert rows["temperature"].scale == pytest.approx(1.118034, rel=1e-6)
    constant = _series(spark, [5, 5, 5]).withColumn("split", F.lit("train"))
    stats = ft.with_scaler_stats(constant).collect()
    assert all(r.temperature_scale == 1.0 and (r.temperature - r.temperature_mean) / r.temperature_scale == 0.0 for r in stats)


def test_windows_follow_steps_and_horizon(spark):
    df = _series(spark, [1, 2, 3, 4, 5, 6]).withColumn("split", F.lit("train"))
    df = df.withColumn("_v", F.array("temperature"))
    got = sorted((list(r.x), list(r.y)) for r in ft.cut_windows(df, "_v", "temperature", steps=3, horizon=2).collect())
    assert got == [([1.0, 2.0, 3.0], [4.0, 5.0]), ([2.0, 3.0, 4.0], [5.0, 6.0])]


@pytest.mark.parametrize("hours,train,val,tw,vw", [(120, 96, 24, 72, 0), (121, 96, 25, 72, 1)])
def test_split_window_counts(spark, hours, train, val, tw, vw):
    feats = _series(spark, range(hours))
    split = ft.split_chronological(feats)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts.get("train", 0) == train and counts.get("validation", 0) == val
    windows = ft.sliding_windows(feats)
    wc = {r.split: r["count"] for r in windows.groupBy("split").count().collect()}
    assert wc.get("train", 0) == tw and wc.get("validation", 0) == vw


def test_error_summary_worked_case(spark):
    df = spark.createDataFrame([(0.0, 0.0, 10.0, 11.0), (0.0, 0.0, 12.0, 12.0), (0.0, 0.0, 14.0, 11.0)],
                               "latitude double, longitude double, actual double, predicted double")
    rows = {r.latitude: r for r in ft.error_summary(df).collect()}
    assert rows[0.0].mae == pytest.approx(1.333333, rel=1e-6)
    assert rows[0.0].mse == pytest.approx(3.333333, rel=1e-6)
    assert rows[0.0].rmse == pytest.approx(1.825742, rel=1e-6)
    assert rows[None].windows == 3
