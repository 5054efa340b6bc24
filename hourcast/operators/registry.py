"""Model registry: versions, weights, scalers and metrics kept as tables.

A registry is four tables.  ``model_versions`` holds one pointer row per
publish (``path``, ``saved_at`` as a compact UTC id whose text order is time
order); the current version is the row with the greatest ``saved_at``.
``model_tensors`` holds each version's named weight arrays, ``model_scalers``
its feature scalers (global rows, and optionally per-station rows), and
``model_metrics`` one row per evaluation.

A registry may layer a read-only set of tables (an existing deployment)
under a writable store; reads see the union, publishes go to the store.
Publishing writes weights and scalers first and the pointer row last, so a
half-written version is never current.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.operators import network as nw
from hourcast.schemas import MODEL_METRICS, MODEL_SCALERS, MODEL_TENSORS, MODEL_VERSIONS
from hourcast.sources.tables import append_batch, table_exists

SCALER_FEATURES = ("temperature", "humidity", "hour", "dow")

# Largest model the driver will load into a broadcast, in float values.
MAX_MODEL_VALUES = 50_000_000

STATION_SCALERS = T.StructType(
    MODEL_SCALERS.fields
    + [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("per_station", T.BooleanType()),
    ]
)


class Registry:
    """The union of an optional read-only table folder and an optional writable store."""

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, store_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.store_dir = store_dir

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        parts = []
        if self.tables_dir:
            path = os.path.join(self.tables_dir, f"{name}.parquet")
            df = self.spark.read.parquet(path)
            parts.append(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns]))
        if self.store_dir:
            path = os.path.join(self.store_dir, name)
            if table_exists(self.spark, path):
                df = self.spark.read.parquet(path)
                parts.append(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def versions(self) -> DataFrame:
        return self._read("model_versions", MODEL_VERSIONS)

    def tensors(self) -> DataFrame:
        return self._read("model_tensors", MODEL_TENSORS)

    def scalers(self) -> DataFrame:
        df = self._read("model_scalers", STATION_SCALERS)
        for c, t in (("latitude", "double"), ("longitude", "double"), ("per_station", "boolean")):
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast(t))
        return df.withColumn("per_station", F.coalesce(F.col("per_station"), F.lit(False)))

    def metrics(self) -> DataFrame:
        return self._read("model_metrics", MODEL_METRICS)

    def _store_table(self, name: str) -> str:
        if not self.store_dir:
            raise ValueError("this registry has no writable store")
        return os.path.join(self.store_dir, name)


def completeness(registry: Registry) -> DataFrame:
    """Per path with tensors or scalers: distinct tensor names and whether it can be loaded.

    Loadable: all seven tensors exist with value counts matching their shapes,
    and the global scalers hold X rows for the four features and a y row for
    temperature.
    """
    t = registry.tensors().select(
        "path",
        "tensor",
        (F.size("values") == F.aggregate("shape", F.lit(1).cast("long"), lambda acc, s: acc * s)).alias("ok"),
    )
    per_tensor = t.groupBy("path", "tensor").agg(F.min(F.col("ok").cast("int")).alias("ok"))
    tensors = per_tensor.groupBy("path").agg(
        F.count(F.lit(1)).alias("tensors"),
        F.count(F.when(F.col("tensor").isin(*nw.TENSORS) & (F.col("ok") == 1), F.lit(1))).alias("_good"),
    )
    s = registry.scalers().filter(~F.col("per_station"))
    need_x = F.col("scaler") == "X"
    scalers = s.groupBy("path").agg(
        F.countDistinct(F.when(need_x & F.col("feature").isin(*SCALER_FEATURES), F.col("feature"))).alias("_x"),
        F.count(F.when((F.col("scaler") == "y") & (F.col("feature") == "temperature"), F.lit(1))).alias("_y"),
    )
    both = tensors.join(scalers, "path", "full_outer")
    complete = (F.coalesce(F.col("_good"), F.lit(0)) == len(nw.TENSORS)) & (
        F.coalesce(F.col("_x"), F.lit(0)) == len(SCALER_FEATURES)
    ) & (F.coalesce(F.col("_y"), F.lit(0)) >= 1)
    return both.select("path", F.coalesce(F.col("tensors"), F.lit(0)).cast("long").alias("tensors"), complete.alias("complete"))


def current_version(registry: Registry) -> DataFrame:
    """The pointer row with the greatest ``saved_at`` (at most one row)."""
    return registry.versions().orderBy(F.col("saved_at").desc(), F.col("path").desc()).limit(1)


def current_model(registry: Registry) -> DataFrame:
    """path, saved_at, tensors, loadable of the current version; no row without versions."""
    cur = current_version(registry)
    comp = completeness(registry)
    return cur.join(comp, "path", "left").select(
        "path",
        "saved_at",
        F.coalesce(F.col("tensors"), F.lit(0)).cast("long").alias("tensors"),
        F.coalesce(F.col("complete"), F.lit(False)).alias("loadable"),
    )


def audit(registry: Registry) -> DataFrame:
    """Every path in any registry table: publishes, tensors, scaler and metric rows, completeness."""
    pubs = registry.versions().groupBy("path").agg(F.count(F.lit(1)).alias("publishes"))
    tens = registry.tensors().groupBy("path").agg(F.countDistinct("tensor").alias("tensors"))
    scal = registry.scalers().groupBy("path").agg(F.count(F.lit(1)).alias("scaler_rows"))
    mets = registry.metrics().groupBy("path").agg(F.count(F.lit(1)).alias("metric_rows"))
    paths = (
        pubs.select("path")
        .union(tens.select("path"))
        .union(scal.select("path"))
        .union(mets.select("path"))
        .distinct()
    )
    comp = completeness(registry).select("path", "complete")
    cur = current_version(registry).select("path", F.lit(True).alias("_cur"))
    out = paths
    for df in (pubs, tens, scal, mets, comp, cur):
        out = out.join(df, "path", "left")
    return out.select(
        "path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("publishes", "tensors", "scaler_rows", "metric_rows")],
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
        F.coalesce(F.col("_cur"), F.lit(False)).alias("is_current"),
    )


def latest_metrics(registry: Registry) -> DataFrame:
    """Per path: mae and rmse of its latest metrics row, and its number of rows."""
    m = registry.metrics()
    return m.groupBy("path").agg(
        F.max_by(F.struct("mae", "rmse"), F.col("saved_at")).alias("_last"),
        F.count(F.lit(1)).alias("logged"),
    ).select("path", F.col("_last.mae").alias("mae"), F.col("_last.rmse").alias("rmse"), "logged")


def metrics_by_version(registry: Registry) -> DataFrame:
    """Published versions newest first with their latest logged error; rank 1 is current."""
    v = registry.versions().distinct()
    # one row per path; the pointer table is tiny (one row per publish)
    ranked = v.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("saved_at").desc())).cast("int"))
    out = ranked.join(latest_metrics(registry), "path", "left")
    return out.select(
        "path",
        "saved_at",
        "mae",
        "rmse",
        F.coalesce(F.col("logged"), F.lit(0)).cast("long").alias("logged"),
        "rank",
        (F.col("rank") == 1).alias("is_current"),
    )


def load_models(
    registry: Registry, paths: list[str]
) -> dict[str, tuple[dict[str, np.ndarray], dict[tuple[str, str], tuple[float, float]]]]:
    """Weights and global scalers of several versions, on the driver, in two small jobs.

    The total size is checked first: it is bounded by the number of versions
    times the fixed architecture, not by any data.
    """
    tensors = registry.tensors().filter(F.col("path").isin(paths) & F.col("tensor").isin(*nw.TENSORS))
    total = tensors.agg(F.sum(F.size("values"))).collect()[0][0] or 0
    if total > MAX_MODEL_VALUES:
        raise ValueError(f"{len(paths)} models hold {total} values, above the {MAX_MODEL_VALUES} limit")
    weights: dict[str, dict[str, np.ndarray]] = {p: {} for p in paths}
    for r in tensors.dropDuplicates(["path", "tensor"]).collect():
        weights[r["path"]][r["tensor"]] = np.asarray(r["values"], dtype=np.float32).reshape(tuple(r["shape"]))
    for p, params in weights.items():
        missing = [k for k in nw.TENSORS if k not in params]
        if missing:
            raise ValueError(f"model {p} lacks tensors {missing}")
    scalers: dict[str, dict[tuple[str, str], tuple[float, float]]] = {p: {} for p in paths}
    rows = (
        registry.scalers()
        .filter(F.col("path").isin(paths) & ~F.col("per_station"))
        .select("path", "scaler", "feature", "mean", "scale")
        .dropDuplicates(["path", "scaler", "feature"])
        .collect()
    )
    for r in rows:
        scalers[r["path"]][(r["scaler"], r["feature"])] = (float(r["mean"]), float(r["scale"]))
    return {p: (weights[p], scalers[p]) for p in paths}


def load_weights(registry: Registry, path: str) -> dict[str, np.ndarray]:
    """The seven weight arrays of one version, on the driver (size checked first)."""
    return load_models(registry, [path])[path][0]


def global_scalers(registry: Registry, path: str) -> dict[tuple[str, str], tuple[float, float]]:
    """{(scaler, feature): (mean, scale)} of a version's global rows (a handful of rows)."""
    rows = (
        registry.scalers()
        .filter((F.col("path") == path) & ~F.col("per_station"))
        .select("scaler", "feature", "mean", "scale")
        .dropDuplicates(["scaler", "feature"])
        .collect()
    )
    return {(r["scaler"], r["feature"]): (float(r["mean"]), float(r["scale"])) for r in rows}


def station_scalers(registry: Registry, path: str) -> DataFrame:
    """Per-station scaler rows of a version, wide: keys, <feature>_mean/_scale, y_mean/y_scale."""
    s = registry.scalers().filter((F.col("path") == path) & F.col("per_station"))
    aggs = []
    for f in SCALER_FEATURES:
        sel = (F.col("scaler") == "X") & (F.col("feature") == f)
        aggs += [F.max(F.when(sel, F.col("mean"))).alias(f"{f}_mean"), F.max(F.when(sel, F.col("scale"))).alias(f"{f}_scale")]
    ysel = (F.col("scaler") == "y") & (F.col("feature") == "temperature")
    aggs += [F.max(F.when(ysel, F.col("mean"))).alias("y_mean"), F.max(F.when(ysel, F.col("scale"))).alias("y_scale")]
    return s.groupBy("latitude", "longitude").agg(*aggs)


def scaler_rows(registry: Registry, path: str) -> tuple[list[tuple[str, str, float, float, int]], DataFrame]:
    """A version's scalers as :func:`publish` takes them: the global rows, and a table of the stations' own."""
    rows = registry.scalers().filter(F.col("path") == path)
    columns = ["scaler", "feature", "mean", "scale", "n_samples"]
    return (
        [tuple(r) for r in rows.filter(~F.col("per_station")).select(*columns).dropDuplicates(["scaler", "feature"]).collect()],
        rows.filter("per_station").select("latitude", "longitude", *columns),
    )


def next_saved_at(registry: Registry, now: dt.datetime | None = None) -> str:
    """A version id for now (UTC), moved past the newest existing id so ids stay unique."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = now.replace(microsecond=0)
    latest = registry.versions().agg(F.max("saved_at")).collect()[0][0]
    fmt = "%Y%m%dT%H%M%SZ"
    if latest:
        try:
            last = dt.datetime.strptime(latest, fmt)
            if stamp <= last:
                stamp = last + dt.timedelta(seconds=1)
        except ValueError:
            pass
    return stamp.strftime(fmt)


def publish(
    registry: Registry,
    params: dict[str, np.ndarray],
    global_rows: list[tuple[str, str, float, float, int]],
    per_station: DataFrame | None,
    root: str = "/models",
    saved_at: str | None = None,
) -> tuple[str, str]:
    """Write a new version's tensors and scalers, then its pointer row; return (path, saved_at).

    ``global_rows`` are (scaler, feature, mean, scale, n_samples);
    ``per_station`` has latitude, longitude, scaler, feature, mean, scale, n_samples.
    """
    spark = registry.spark
    saved_at = saved_at or next_saved_at(registry)
    path = f"{root.rstrip('/')}/model_{saved_at}"
    tensors = spark.createDataFrame(
        [(path, k, [int(s) for s in params[k].shape], [float(v) for v in params[k].ravel()]) for k in nw.TENSORS],
        MODEL_TENSORS,
    )
    append_batch(tensors, registry._store_table("model_tensors"), saved_at)
    g = spark.createDataFrame(
        [(path, s, f, float(m), float(sc), int(n), None, None, False) for s, f, m, sc, n in global_rows],
        STATION_SCALERS,
    )
    if per_station is not None:
        ps = per_station.select(
            F.lit(path).alias("path"), "scaler", "feature", "mean", "scale",
            F.col("n_samples").cast("long").alias("n_samples"), "latitude", "longitude",
            F.lit(True).alias("per_station"),
        )
        g = g.unionByName(ps)
    append_batch(g, registry._store_table("model_scalers"), saved_at)
    pointer = spark.createDataFrame([(path, saved_at)], MODEL_VERSIONS)
    append_batch(pointer, registry._store_table("model_versions"), saved_at)
    return path, saved_at


def log_metrics(registry: Registry, path: str, mae: float, rmse: float, logged_at: dt.datetime | None = None) -> dt.datetime:
    """Append one metrics row (UTC wall-clock time); a failed write raises."""
    logged_at = logged_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = registry.spark.createDataFrame([(logged_at, path, float(mae), float(rmse))], MODEL_METRICS)
    append_batch(row, registry._store_table("model_metrics"), f"{path.rsplit('/', 1)[-1]}-{logged_at:%Y%m%dT%H%M%S%f}")
    return logged_at
