"""Scoring, forecasting and training checked against brute-force and held-out results."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import features as ft
from hourcast.operators import network as nw
from hourcast.operators import registry as reg
from hourcast.plans import models
from tests.compare import assert_same_rows


def _loop_forecast(params, x):
    """One window at a time, straight from the LSTM equations, in float64."""
    K = params["lstm/kernel"].astype(np.float64)
    R = params["lstm/recurrent_kernel"].astype(np.float64)
    b = params["lstm/bias"].astype(np.float64)
    u = R.shape[0]
    h = np.zeros(u)
    c = np.zeros(u)

    def sig(a):
        return 1.0 / (1.0 + np.exp(-a))

    for t in range(x.shape[0]):
        z = x[t] @ K + h @ R + b
        i, f, g, o = z[:u], z[u : 2 * u], z[2 * u : 3 * u], z[3 * u :]
        c = sig(f) * c + sig(i) * np.tanh(g)
        h = sig(o) * np.tanh(c)
    a = np.maximum(h @ params["dense/kernel"] + params["dense/bias"], 0.0)
    return float((a @ params["dense_1/kernel"] + params["dense_1/bias"])[0])


def test_network_keeps_inputs_not_all_gates_of_every_step():
    params, x = nw.init_params(3), np.random.default_rng(3).normal(size=(512, 24, 4)).astype(np.float32)
    tracemalloc.start()
    found = nw.forward(params, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8e6  # the gates' inputs of all 24 steps alone take 12.6 MB, more than a core's cache
    np.testing.assert_allclose(found[:20, 0], [_loop_forecast(params, w) for w in x[:20]], atol=1e-5)


def test_score_windows_matches_loop(spark, small_dir):
    registry = models.given_registry(spark, small_dir)
    path = reg.current_model(registry).collect()[0]["path"]
    params = reg.load_weights(registry, path)
    g = reg.global_scalers(registry, path)
    scored = models.score_windows(spark, small_dir).filter("split = 'validation'").orderBy("latitude", "ts").limit(40)
    windows = ft.sliding_windows(models.station_features(spark, small_dir)).select("latitude", "longitude", "ts", "x")
    joined = scored.join(windows, ["latitude", "longitude", "ts"]).collect()
    assert len(joined) == 40
    mean = np.array([g[("X", f)][0] for f in reg.SCALER_FEATURES])
    scale = np.array([g[("X", f)][1] for f in reg.SCALER_FEATURES])
    ym, ys = g[("y", "temperature")]
    for r in joined:
        x = (np.array(r.x).reshape(24, 4) - mean) / scale
        expected = _loop_forecast(params, x) * ys + ym
        assert r.predicted == pytest.approx(expected, rel=1e-3, abs=0.01)
        assert r.path == path


def test_next_hour_forecast_needs_24_hours(spark, small_dir):
    out = models.next_hour_forecast(spark, small_dir).collect()
    hist = {(r.latitude, r.longitude): r.hours for r in models.station_features(spark, small_dir).groupBy("latitude", "longitude").agg(F.count("*").alias("hours")).collect()}
    assert {(r.latitude, r.longitude) for r in out} == {k for k, v in hist.items() if v >= 24}
    for r in out:
        assert r.predicted_temperature_next_hour == pytest.approx(round(r.predicted_temperature, 2), abs=0.0051)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in nw.init_params(1, units=5, dense=3).items()}
    x = rng.normal(size=(4, 6, 4))
    y = rng.normal(size=(4, 1))
    _, g = nw.loss_and_grads(p, x, y)
    for k in p:
        idx = tuple(rng.integers(0, s) for s in p[k].shape)
        e = 1e-3
        up = {a: b.copy() for a, b in p.items()}
        up[k][idx] += e
        dn = {a: b.copy() for a, b in p.items()}
        dn[k][idx] -= e
        num = (nw.loss_and_grads(up, x, y)[0] - nw.loss_and_grads(dn, x, y)[0]) / (2 * e)
        assert num == pytest.approx(g[k][idx], rel=1e-3, abs=1e-6)


def _seasonal(spark, stations=3, hours=1440):
    """Three synthetic stations: daily and weekly cycles plus small deterministic noise."""
    t = F.col("t")
    s = F.col("s")
    noise = (F.abs(F.xxhash64("s", "t")) % 10_000) / 10_000.0 * 0.6 - 0.3
    base = spark.range(stations).withColumnRenamed("id", "s").crossJoin(spark.range(hours).withColumnRenamed("id", "t"))
    return base.select(
        (F.lit(36.0) + s.cast("double")).alias("latitude"),
        F.lit(10.0).alias("longitude"),
        F.timestamp_add("HOUR", t, F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00'")).alias("ts"),
        (15 + 2 * s + 8 * F.sin(2 * math.pi * (t - 9) / 24) + 3 * F.sin(2 * math.pi * t / 168) + noise).alias("temperature"),
        (60 - 20 * F.sin(2 * math.pi * (t - 9) / 24)).alias("humidity"),
    ).withColumn("hour", F.hour("ts")).withColumn("dow", F.weekday("ts"))


def test_pooled_error_with_a_station_of_null_coordinates(spark):
    rows = [(None, None, 1.0, 3.0), (1.0, 2.0, 5.0, 5.0), (1.0, 2.0, 5.0, None)]
    scored = spark.createDataFrame(rows, "latitude double, longitude double, actual double, predicted double")
    assert ft.pooled_error(scored) == (2, 1.0, pytest.approx(math.sqrt(2)))


def test_versions_in_groups_compare_alike(spark, small_dir, monkeypatch):
    whole = models.version_comparison(spark, small_dir).toPandas()
    assert len(whole) > 2 and sorted(whole["rank"])[0] == 1 and (whole.rmse >= whole.mae).all()
    monkeypatch.setattr(models, "VERSIONS_AT_ONCE", 3)
    assert_same_rows(models.version_comparison(spark, small_dir).toPandas(), whole, rel=1e-6)
