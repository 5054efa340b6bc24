"""Jobs that prepare model inputs from the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import STATION
from hourcast.operators import features as ft
from hourcast.operators import hourly
from hourcast.plans.common import load, snapshot, store
from hourcast.plans.series import HOURLY_FEATURES_SQL
from hourcast.session import new_run_id

ST = list(STATION)
STEPS = 24
HORIZON = 1
FRACTION = 0.8


def station_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly features of every station from the readings table as stored (unvalidated)."""
    return hourly.hourly_features(load(spark, tables_dir, "readings"), ST)


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's hours numbered in time order; the first 80% train, the rest validate."""
    split = ft.split_chronological(station_features(spark, tables_dir), ST, FRACTION)
    return split.select(*ST, "ts", "position", "split")


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and feature: mean and population deviation over train hours, written as a table."""
    split = ft.split_chronological(station_features(spark, tables_dir), ST, FRACTION)
    scalers = ft.fit_scalers(split, ST)
    return snapshot(spark, scalers, "station_scalers").select(*ST, "feature", "mean", "scale")


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hourly row of a station with train hours, standardized into a float vector."""
    split = ft.split_chronological(station_features(spark, tables_dir), ST, FRACTION)
    stats = ft.with_scaler_stats(split, ST).filter(F.col("hour_mean").isNotNull())
    return stats.select(*ST, "ts", "split", ft.standardized(stats).alias("features"))


def sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscaled stride-1 windows (24 input hours, next-hour target) per station and split."""
    return ft.sliding_windows(station_features(spark, tables_dir), ST, STEPS, HORIZON, FRACTION).select(
        *ST, "split", "ts", "x", "y"
    )


def training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standardized training set end to end; scalers and windows written as tables."""
    # written once, so the scalers and the windows do not both recompute the hourly series
    feats = snapshot(spark, station_features(spark, tables_dir), "hourly_features")
    run = new_run_id("windows")
    split = ft.split_chronological(feats, ST, FRACTION)
    ft.fit_scalers(split, ST).write.mode("overwrite").parquet(store(spark, "tables", "station_scalers", f"snapshot={run}"))
    windows = ft.training_windows(feats, ST, STEPS, HORIZON, FRACTION)
    return snapshot(spark, windows, "training_windows").select(*ST, "split", "ts", "x", "y")


def history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: whether its hourly history suffices to train, retrain and forecast."""
    return ft.history_counts(station_features(spark, tables_dir), ST, STEPS, HORIZON, FRACTION)


def persistence_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Same as last hour' error on each station's validation windows, and pooled."""
    pairs = ft.persistence_pairs(station_features(spark, tables_dir), ST, STEPS, HORIZON, FRACTION)
    scored = pairs.filter(F.col("split") == ft.VALIDATION)
    return ft.error_summary(scored, ST).select(*ST, "windows", "mae", "rmse")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.



_SPLIT = f"""
SELECT *, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split FROM (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY ts) AS position,
         count(*) OVER (PARTITION BY latitude, longitude) AS n
  FROM ({HOURLY_FEATURES_SQL}) f)
"""

CHRONOLOGICAL_SPLIT_SQL = f"SELECT latitude, longitude, ts, position, split FROM ({_SPLIT}) s"

SCALER_FIT_SQL = f"""
SELECT latitude, longitude, feature, avg(v) AS mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM (
  SELECT latitude, longitude, unnest(['temperature', 'humidity', 'hour', 'dow']) AS feature,
         unnest([temperature, humidity, CAST(hour AS DOUBLE), CAST(dow AS DOUBLE)]) AS v
  FROM ({_SPLIT}) s WHERE split = 'train')
GROUP BY latitude, longitude, feature
"""

HISTORY_CHECK_SQL = f"""
SELECT latitude, longitude, hours, train_hours, val_hours, train_windows, val_windows,
       train_windows >= 1 AND val_windows >= 1 AS can_train,
       hours >= 35 AND train_windows >= 1 AND val_windows >= 1 AS can_retrain,
       hours >= 24 AS can_forecast
FROM (
  SELECT *, greatest(0, train_hours - 24) AS train_windows, greatest(0, val_hours - 24) AS val_windows FROM (
    SELECT latitude, longitude, count(*) AS hours, CAST(floor(0.8 * count(*)) AS BIGINT) AS train_hours,
           count(*) - CAST(floor(0.8 * count(*)) AS BIGINT) AS val_hours
    FROM ({HOURLY_FEATURES_SQL}) f GROUP BY latitude, longitude))
"""

_WINDOW_ENDS = f"""
SELECT latitude, longitude, split, ts, temperature,
       lag(temperature, 0) OVER w AS last_input,
       lead(temperature, 1) OVER w AS target,
       count(*) OVER (w ROWS BETWEEN 23 PRECEDING AND 1 FOLLOWING) AS span
FROM ({_SPLIT}) s
WINDOW w AS (PARTITION BY latitude, longitude, split ORDER BY ts)
"""

PERSISTENCE_BASELINE_SQL = f"""
WITH v AS (SELECT * FROM ({_WINDOW_ENDS}) e WHERE split = 'validation' AND span = 25),
per AS (SELECT latitude, longitude, count(*) AS windows, sum(abs(last_input - target)) AS a,
               sum((last_input - target) * (last_input - target)) AS q
        FROM v GROUP BY latitude, longitude)
SELECT latitude, longitude, windows, a / windows AS mae, sqrt(q / windows) AS rmse FROM per
UNION ALL
SELECT NULL, NULL, sum(windows), sum(a) / sum(windows), sqrt(sum(q) / sum(windows)) FROM per HAVING sum(windows) > 0
"""
