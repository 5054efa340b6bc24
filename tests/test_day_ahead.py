"""Forecasts of a whole day equal forecasts made hour by hour."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import hourly
from hourcast.operators import network as nw
from hourcast.operators import registry as reg
from hourcast.plans import models
from hourcast.plans.common import load


def test_day_ahead_equals_a_plain_loop(spark, small_dir):
    out = models.day_ahead_forecast(spark, small_dir).toPandas()
    first = {(r.latitude, r.longitude): r for r in models.next_hour_forecast(spark, small_dir).collect()}
    assert len(out) == 24 * len(first) and set(out.lead) == set(range(1, 25))
    for r in out[out.lead == 1].itertuples():
        same = first[r.latitude, r.longitude]
        assert r.target_ts == same.target_ts and r.predicted_temperature == pytest.approx(same.predicted_temperature, abs=0.01)

    # the station with the fewest past forecasts, one window at a time
    lat, lon = out[out.past_forecasts > 0].sort_values("past_forecasts")[["latitude", "longitude"]].iloc[0]
    at = (F.col("latitude") == float(lat)) & (F.col("longitude") == float(lon))
    registry = models.given_registry(spark, small_dir)
    path = reg.current_model(registry).head().path
    params, g = reg.load_weights(registry, path), reg.global_scalers(registry, path)
    assert reg.station_scalers(registry, path).isEmpty()
    mean, scale = (np.array([g["X", f][i] for f in hourly.FEATURES]) for i in (0, 1))
    y_mean, y_scale = g["y", "temperature"]
    rows = models.station_features(spark, small_dir).filter(at).orderBy("ts").toPandas()
    means = hourly.resample_hourly(load(spark, small_dir, "readings")).filter(at).toPandas()
    measured = dict(zip(means.ts, means.temperature))
    val = rows.iloc[int(0.8 * len(rows)) :]

    def day(hours):
        x, ts, made = hours[list(hourly.FEATURES)].to_numpy(float), hours.ts.iloc[-1], []
        for _ in range(24):
            ts += dt.timedelta(hours=1)
            made.append((ts, nw.forward(params, ((x - mean) / scale)[None].astype(np.float32))[0, 0] * y_scale + y_mean))
            x = np.vstack([x[1:], [made[-1][1], x[0, 1], ts.hour, ts.weekday()]])
        return made

    errors = [[] for _ in range(24)]
    for i in range(len(val) - 47):
        for lead, (ts, predicted) in enumerate(day(val.iloc[i : i + 24])):
            if not np.isnan(measured.get(ts, np.nan)):
                errors[lead].append(abs(predicted - measured[ts]))
    got = out[(out.latitude == lat) & (out.longitude == lon)].sort_values("lead")
    assert list(got.past_forecasts) == [len(e) for e in errors]
    assert list(got.past_mae) == pytest.approx([np.mean(e) for e in errors], rel=1e-3, abs=0.01)
    coming = day(rows.tail(24))
    assert list(got.target_ts) == [ts for ts, _ in coming]
    assert list(got.predicted_temperature) == pytest.approx([p for _, p in coming], rel=1e-3, abs=0.01)
