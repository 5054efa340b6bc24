"""Jobs over the model registry: resolve, audit, score, evaluate and forecast."""

from __future__ import annotations

import datetime as dt
import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast import STATION
from hourcast.functions.time import day_of_week, hour_of_day, one_hour, version_stamp as stamp_of
from hourcast.operators import features as ft
from hourcast.operators import registry as reg
from hourcast.operators import hourly, scoring, series_scoring
from hourcast.plans.common import load, qualified, snapshot, store
from hourcast.plans.training_data import FRACTION, HORIZON, STEPS, station_features
from hourcast.sources.tables import append_batch

ST = list(STATION)
#: Versions whose weights are sent to tasks together (about 80 KB each).
VERSIONS_AT_ONCE = 256


def given_registry(spark: SparkSession, tables_dir: str) -> reg.Registry:
    """The deployed registry in the input tables, read-only."""
    return reg.Registry(spark, tables_dir=tables_dir)


def working_registry(spark: SparkSession, tables_dir: str) -> reg.Registry:
    """The deployed registry layered under this deployment's writable registry store."""
    tag = hashlib.sha1(qualified(spark, tables_dir).encode()).hexdigest()[:10]
    return reg.Registry(spark, tables_dir=tables_dir, store_dir=store(spark, "registry", tag))


def current_model(spark: SparkSession, tables_dir: str, registry: reg.Registry | None = None) -> DataFrame:
    """The current version, its number of tensors and whether it is complete enough to load.

    The jobs that use a version read the input tables unless another
    ``registry`` is given; :func:`working_registry` has what training published too.
    """
    return reg.current_model(registry or given_registry(spark, tables_dir))


def registry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model path: publishes, tensors, scaler rows, metric rows, completeness, current."""
    return reg.audit(given_registry(spark, tables_dir))


def metrics_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published versions newest first with their latest logged error."""
    return reg.metrics_by_version(given_registry(spark, tables_dir))


def version_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged run's compact version id from its UTC time, and whether its path carries it."""
    m = load(spark, tables_dir, "model_metrics")
    v = stamp_of("saved_at")
    return m.select("path", "saved_at", v.alias("version"), F.col("path").endswith(F.concat(F.lit("model_"), v)).alias("matches_path"))


def _resolve(registry: reg.Registry) -> tuple[str, dict, dict, DataFrame]:
    cur = reg.current_model(registry).collect()
    if not cur or not cur[0]["loadable"]:
        raise ValueError(f"the current model cannot be loaded: {cur[0]['path'] if cur else 'none is published'}")
    path = cur[0]["path"]
    params, global_rows = reg.load_models(registry, [path])[path]
    return path, params, global_rows, reg.station_scalers(registry, path)


def _with_station_scalers(rows: DataFrame, per_station: DataFrame) -> DataFrame:
    """Hourly rows with their station's own scalers, if the version has any."""
    if per_station.limit(1).count():
        # a station's own scalers travel with its rows; the global ones with the weights
        per = per_station.select(*[F.col(k).alias(f"_s_{k}") for k in ST], *[c for c in per_station.columns if c not in ST])
        rows = rows.join(per, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in ST], "left").drop(*[f"_s_{k}" for k in ST])
    return rows


def scored_series(
    spark: SparkSession, tables_dir: str, rows: DataFrame, registry: reg.Registry | None = None
) -> DataFrame:
    """Every window within a ``split`` of the hourly ``rows``, scored with the current version, in °C."""
    path, params, global_rows, per_station = _resolve(registry or given_registry(spark, tables_dir))
    rows = _with_station_scalers(rows, per_station)
    out = series_scoring.score_series(spark, rows, params, ST, STEPS, HORIZON, global_rows=global_rows)
    return out.select(*ST, "split", "ts", "actual", "predicted", F.lit(path).alias("path"))


def scored_windows(
    spark: SparkSession,
    tables_dir: str,
    registry: reg.Registry | None = None,
    split: str | None = None,
    first_n: int | None = None,
) -> DataFrame:
    """Windows of every station scored with the current version, in °C.

    ``split`` and ``first_n`` (the first n windows per station in time order)
    select windows before scoring, so the network runs only where needed.
    """
    rows = ft.split_chronological(station_features(spark, tables_dir), ST, FRACTION)
    if split is not None:
        rows = rows.filter(F.col("split") == split)
    if first_n is not None:
        # the first n windows of a split need its first n + steps + horizon - 1 hours
        in_split = F.row_number().over(Window.partitionBy(*ST, "split").orderBy("ts"))
        rows = rows.withColumn("_k", in_split).filter(F.col("_k") < first_n + STEPS + HORIZON).drop("_k")
    return scored_series(spark, tables_dir, rows, registry)


def score_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window of every station scored with the current stored model."""
    return scored_windows(spark, tables_dir)


def forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current model's validation error per station and pooled over all stations."""
    val = scored_windows(spark, tables_dir, split=ft.VALIDATION)
    return ft.error_summary(val, ST)


def validation_trace(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """First ``n`` validation pairs per station in time order, for plotting."""
    val = scored_windows(spark, tables_dir, split=ft.VALIDATION, first_n=n)
    pos = F.row_number().over(Window.partitionBy(*ST).orderBy("ts"))
    return (
        val.withColumn("position", pos.cast("int"))
        .filter(F.col("position") <= n)
        .select(*ST, "position", "ts", "actual", "predicted")
    )


def model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled validation error of the current version, logged as a metrics row."""
    registry = given_registry(spark, tables_dir)
    cur = reg.current_model(registry).collect()
    if not cur:
        raise ValueError("no published model version")
    windows, mae, rmse = ft.pooled_error(scored_windows(spark, tables_dir, registry, split=ft.VALIDATION))
    path = cur[0]["path"]
    logged_at = reg.log_metrics(working_registry(spark, tables_dir), path, mae, rmse)
    schema = "path string, windows bigint, mae double, rmse double, logged_at timestamp_ntz"
    return spark.createDataFrame([(path, int(windows), mae, rmse, logged_at)], schema)


def version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete published version scored on the same validation windows, ranked by mae.

    Versions are scored in groups that a task can hold, with one pass over the
    validation windows for each group: a task standardizes, runs and unscales
    every version of the group and emits partial sums per version.
    """
    registry = given_registry(spark, tables_dir)
    published = registry.versions().select("path").distinct()
    complete = reg.completeness(registry).filter("complete").select("path")
    paths = sorted(r["path"] for r in published.join(complete, "path").collect())
    schema = "path string, windows bigint, mae double, rmse double, logged_mae double, rank int"
    if not paths:
        return spark.createDataFrame([], schema)
    split = ft.split_chronological(station_features(spark, tables_dir), ST, FRACTION)
    rows = split.filter(F.col("split") == ft.VALIDATION)
    groups = [paths[i : i + VERSIONS_AT_ONCE] for i in range(0, len(paths), VERSIONS_AT_ONCE)]
    if len(groups) > 1:
        rows = snapshot(spark, rows, "validation_hours")
    scored = []
    for group in groups:
        parts = series_scoring.window_partials(spark, rows, reg.load_models(registry, group), ST, STEPS, HORIZON)
        # written group by group, so that only one is in memory
        scored.append(snapshot(spark, parts, "version_errors") if len(groups) > 1 else parts)
    parts = functools.reduce(DataFrame.union, scored)
    totals = parts.groupBy("path").agg(F.sum("n").alias("windows"), F.sum("abs").alias("_a"), F.sum("sq").alias("_s"))
    totals = totals.filter(F.col("windows") > 0)
    out = totals.select(
        "path", "windows", (F.col("_a") / F.col("windows")).alias("mae"), F.sqrt(F.col("_s") / F.col("windows")).alias("rmse")
    ).join(reg.latest_metrics(registry).select("path", F.col("mae").alias("logged_mae")), "path", "left")
    # one row per version: the ranking window runs over a handful of rows
    return out.withColumn("rank", F.rank().over(Window.orderBy("mae")).cast("int")).select(
        "path", F.col("windows").cast("long"), "mae", "rmse", "logged_mae", "rank"
    )


def _forecast_frame(spark, rows: DataFrame, path, params, global_rows, per_station, keys) -> DataFrame:
    scored = scoring.attach_scalers(rows, global_rows, per_station, keys).withColumn("xs", scoring.standardize_x("x"))
    slim = scored.select(*keys, *[c for c in rows.columns if c not in keys and c != "x"], "xs", "y_mean", "y_scale")
    run = scoring.run_network(spark, slim, params, steps=STEPS)
    return run.withColumn("predicted_temperature", F.col("z") * F.col("y_scale") + F.col("y_mean")).withColumn(
        "path", F.lit(path)
    )


def _log_predictions(spark: SparkSession, tables_dir: str, forecasts: DataFrame, requested: dt.datetime) -> str:
    """Append forecasts, unrounded, to the prediction log as one batch (a failed write raises); its id."""
    log = forecasts.select(
        F.lit(requested).cast("timestamp").alias("pred_ts"),
        "predicted_temperature",
        *[c for c in ("latitude", "longitude", "target_ts", "path") if c in forecasts.columns],
    )
    batch = f"forecast-{requested:%Y%m%dT%H%M%S%f}"
    append_batch(log, store(spark, "predictions"), batch)
    return batch


def logged_station_forecasts(spark: SparkSession, tables_dir: str, registry: reg.Registry) -> tuple[DataFrame, str]:
    """Forecasts of :func:`next_hour_forecast`, and the id of their batch in the prediction log."""
    path, params, global_rows, per_station = _resolve(registry)
    last = hourly.newest_features(load(spark, tables_dir, "readings"), ST, STEPS)
    vec = F.struct("ts", ft.raw_vector().alias("v"))
    rows = last.groupBy(*ST).agg(F.sort_array(F.collect_list(vec)).alias("_w")).select(
        *ST,
        (F.element_at("_w", -1)["ts"] + one_hour()).alias("target_ts"),
        F.flatten(F.col("_w.v")).alias("x"),
    )
    out = _forecast_frame(spark, rows, path, params, global_rows, per_station, ST).select(
        *ST, "target_ts", "predicted_temperature", F.round("predicted_temperature", 2).alias("predicted_temperature_next_hour"), "path"
    )
    requested = dt.datetime.now(dt.timezone.utc)
    result = snapshot(spark, out, "next_hour_forecast")
    return result, _log_predictions(spark, tables_dir, result, requested)


def next_hour_forecast(spark: SparkSession, tables_dir: str, registry: reg.Registry | None = None) -> DataFrame:
    """Next-hour temperature for every station with 24 hourly rows, logged to the prediction log."""
    return logged_station_forecasts(spark, tables_dir, registry or given_registry(spark, tables_dir))[0]


def day_ahead_forecast(
    spark: SparkSession, tables_dir: str, registry: reg.Registry | None = None, leads: int = 24
) -> DataFrame:
    """Every station's next ``leads`` hours, with the mean error that such forecasts had at each lead.

    A forecast is an input of the next one, so errors grow with the lead.  The
    past ones start from every 24 validation hours that ``leads`` more follow,
    and count where the target hour has a temperature of its own.  The new
    forecasts are logged to the prediction log.
    """
    path, params, global_rows, per_station = _resolve(registry or given_registry(spark, tables_dir))
    readings = load(spark, tables_dir, "readings")
    grid = hourly.hourly_grid(readings, ST).withColumn("measured", F.col("temperature"))
    past = ft.split_chronological(hourly.add_calendar(hourly.fill_gaps(grid, ST)), ST, FRACTION).filter(F.col("split") == ft.VALIDATION)
    newest = hourly.newest_features(readings, ST, STEPS)
    last = newest.groupBy(*ST).agg(F.max("ts").alias("last"))
    coming = last.select(*ST, F.explode(F.sequence(F.col("last") + one_hour(), F.col("last") + F.make_dt_interval(F.lit(0), F.lit(leads)), one_hour())).alias("ts"))
    coming = newest.unionByName(hourly.add_calendar(coming), allowMissingColumns=True).withColumns({"split": F.lit("coming"), "measured": F.lit(None).cast("double")})
    columns = [*ST, "ts", *hourly.FEATURES, "split", "measured"]
    rows = _with_station_scalers(past.select(*columns).unionByName(coming.select(*columns)), per_station)
    parts = series_scoring.forecast_ahead(spark, rows, params, ST, STEPS, leads, global_rows=global_rows)
    ahead = F.col("split") == "coming"
    own = lambda c: F.max(F.when(ahead, F.col(c)))
    out = parts.groupBy(*ST, "lead").agg(
        own("target_ts").alias("target_ts"), own("predicted").alias("predicted_temperature"),
        F.sum("n").alias("past_forecasts"), F.sum("abs").alias("_abs"),
    ).filter("target_ts is not null")
    error = F.when(F.col("past_forecasts") > 0, F.col("_abs") / F.col("past_forecasts"))
    requested = dt.datetime.now(dt.timezone.utc)
    result = snapshot(
        spark,
        out.select(*ST, "lead", "target_ts", "predicted_temperature", "past_forecasts", error.alias("past_mae"), F.lit(path).alias("path")),
        "day_ahead_forecast",
    )
    _log_predictions(spark, tables_dir, result, requested)
    return result


def raw_window_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-hour temperature from the 24 newest raw rows of the whole table, not resampled."""
    schema = "predicted_temperature double, predicted_temperature_next_hour double"
    path, params, global_rows, _ = _resolve(given_registry(spark, tables_dir))
    readings = load(spark, tables_dir, "readings").filter(F.col("timestamp").isNotNull())
    order = [F.col(c).desc_nulls_last() for c in ("timestamp", "temperature", "humidity", "latitude", "longitude")]
    newest = readings.orderBy(*order).limit(STEPS)  # a top-k: partial per task, then merged
    row = newest.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    "timestamp", "temperature", "humidity", "latitude", "longitude",
                    F.array(F.col("temperature"), F.col("humidity"), hour_of_day("timestamp").cast("double"),
                            day_of_week("timestamp").cast("double")).alias("v"),
                )
            )
        ).alias("_w"),
    ).filter(F.col("_n") == STEPS)
    rows = row.select(F.flatten(F.col("_w.v")).alias("x"))
    out = _forecast_frame(spark, rows, path, params, global_rows, None, []).select(
        "predicted_temperature", F.round("predicted_temperature", 2).alias("predicted_temperature_next_hour")
    )
    collected = out.collect()  # at most one row
    requested = dt.datetime.now(dt.timezone.utc)
    result = spark.createDataFrame([tuple(r) for r in collected], schema)
    if collected:
        _log_predictions(spark, tables_dir, result.withColumn("path", F.lit(path)), requested)
    return result


def logged_forecasts(spark: SparkSession) -> DataFrame:
    """What the forecast jobs have written to the store's prediction log."""
    return spark.read.parquet(store(spark, "predictions"))


def prediction_history(spark: SparkSession, tables_dir: str, n: int = 100, log: DataFrame | None = None) -> DataFrame:
    """The ``n`` newest forecasts of ``log`` (the ``predictions`` table if not given), newest first, unrounded."""
    p = load(spark, tables_dir, "predictions") if log is None else log
    order = [F.col("pred_ts").desc(), F.col("predicted_temperature").desc()]
    top = p.orderBy(*order).limit(n)  # a top-k: partial per task, then merged
    # numbering runs over at most n rows
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), "pred_ts", "predicted_temperature")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

_COMPLETE = """
WITH t AS (
  SELECT path, tensor, min(CASE WHEN len("values") = list_product(shape) THEN 1 ELSE 0 END) AS ok
  FROM model_tensors GROUP BY path, tensor),
tp AS (SELECT path, count(*) AS tensors,
              count(*) FILTER (WHERE ok = 1 AND tensor IN ('lstm/kernel', 'lstm/recurrent_kernel', 'lstm/bias',
                'dense/kernel', 'dense/bias', 'dense_1/kernel', 'dense_1/bias')) AS good
       FROM t GROUP BY path),
sp AS (SELECT path, count(DISTINCT feature) FILTER (WHERE scaler = 'X' AND feature IN ('temperature', 'humidity', 'hour', 'dow')) AS x,
              count(*) FILTER (WHERE scaler = 'y' AND feature = 'temperature') AS y
       FROM model_scalers GROUP BY path)
SELECT coalesce(tp.path, sp.path) AS path, coalesce(tensors, 0) AS tensors,
       coalesce(good, 0) = 7 AND coalesce(x, 0) = 4 AND coalesce(y, 0) >= 1 AS complete
FROM tp FULL OUTER JOIN sp ON tp.path = sp.path
"""

CURRENT_MODEL_SQL = f"""
WITH c AS ({_COMPLETE}),
cur AS (SELECT path, saved_at FROM model_versions ORDER BY saved_at DESC, path DESC LIMIT 1)
SELECT cur.path, cur.saved_at, CAST(coalesce(c.tensors, 0) AS BIGINT) AS tensors, coalesce(c.complete, false) AS loadable
FROM cur LEFT JOIN c ON cur.path = c.path
"""

REGISTRY_AUDIT_SQL = f"""
WITH c AS ({_COMPLETE}),
paths AS (SELECT path FROM model_versions UNION SELECT path FROM model_tensors
          UNION SELECT path FROM model_scalers UNION SELECT path FROM model_metrics),
cur AS (SELECT path FROM model_versions ORDER BY saved_at DESC, path DESC LIMIT 1)
SELECT p.path,
  (SELECT count(*) FROM model_versions v WHERE v.path = p.path) AS publishes,
  (SELECT count(DISTINCT tensor) FROM model_tensors t WHERE t.path = p.path) AS tensors,
  (SELECT count(*) FROM model_scalers s WHERE s.path = p.path) AS scaler_rows,
  (SELECT count(*) FROM model_metrics m WHERE m.path = p.path) AS metric_rows,
  coalesce(c.complete, false) AS complete,
  p.path IN (SELECT path FROM cur) AS is_current
FROM paths p LEFT JOIN c ON p.path = c.path
"""

METRICS_BY_VERSION_SQL = """
WITH v AS (SELECT DISTINCT path, saved_at FROM model_versions),
m AS (SELECT path, arg_max(mae, saved_at) AS mae, arg_max(rmse, saved_at) AS rmse, count(*) AS logged
      FROM model_metrics GROUP BY path)
SELECT v.path, v.saved_at, m.mae, m.rmse, coalesce(m.logged, 0) AS logged,
       CAST(dense_rank() OVER (ORDER BY v.saved_at DESC) AS INTEGER) AS rank,
       dense_rank() OVER (ORDER BY v.saved_at DESC) = 1 AS is_current
FROM v LEFT JOIN m ON v.path = m.path
"""

VERSION_STAMP_SQL = """
SELECT path, saved_at, strftime(saved_at, '%Y%m%dT%H%M%SZ') AS version,
       ends_with(path, 'model_' || strftime(saved_at, '%Y%m%dT%H%M%SZ')) AS matches_path
FROM model_metrics
"""

PREDICTION_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pred_ts DESC, predicted_temperature DESC) AS INTEGER) AS position,
       pred_ts, predicted_temperature
FROM predictions ORDER BY pred_ts DESC, predicted_temperature DESC LIMIT 100
"""
