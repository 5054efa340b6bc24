"""Jobs that turn the readings table into hourly series and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast import STATION
from hourcast.functions.quality import is_valid
from hourcast.operators import hourly, readings as rd
from hourcast.plans.common import load, snapshot, store
from hourcast.session import new_run_id
from hourcast.sources.tables import append_batch

ST = list(STATION)


def hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's raw readings averaged into wall-clock hour buckets."""
    return hourly.resample_hourly(load(spark, tables_dir, "readings"), ST)


def hourly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means plus an empty row for every hour without readings, first to last bucket."""
    return hourly.hourly_grid(load(spark, tables_dir, "readings"), ST)


def gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly grid with each measure filled forward, then backward for leading gaps."""
    return hourly.gap_filled(load(spark, tables_dir, "readings"), ST)


def hourly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free hourly temperature, humidity, hour and weekday per station, written as a table."""
    return snapshot(spark, hourly.hourly_features(load(spark, tables_dir, "readings"), ST), "hourly_features")


def clean_hourly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly features built from valid readings only (complete and within range)."""
    valid = load(spark, tables_dir, "readings").filter(is_valid())
    return hourly.hourly_features(valid, ST)


def single_series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly features of all readings taken as one series, ignoring coordinates."""
    return hourly.hourly_features(load(spark, tables_dir, "readings"), keys=())


def recent_hours(spark: SparkSession, tables_dir: str, hours: int | None = 720) -> DataFrame:
    """Each station's last ``hours`` hours (inclusive bound) of the filled hourly series."""
    feats = hourly.hourly_features(load(spark, tables_dir, "readings"), ST)
    return hourly.recent_history(feats, ST, hours)


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive hours without any reading, per station."""
    grid = hourly.hourly_grid(load(spark, tables_dir, "readings"), ST)
    return hourly.gap_runs(grid, ST).select(*ST, "gap_start", "gap_end", "hours")


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: volume, null timestamps, time span, hours with data and coverage."""
    return rd.inventory(load(spark, tables_dir, "readings"), ST)


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings rows stored more than once, with their number of copies."""
    return rd.duplicate_rows(load(spark, tables_dir, "readings"))


def readings_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: incomplete, out-of-range and valid readings."""
    return rd.quality_by_day(load(spark, tables_dir, "readings"), ST)


def readings_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table without repeated, incomplete or out-of-range rows; removed rows go to quarantine with their reason."""
    kept, removed = rd.repair(load(spark, tables_dir, "readings"))
    append_batch(removed, store(spark, "quarantine_readings"), new_run_id("repair"))
    return snapshot(spark, kept, "repaired_readings")


def latest_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's newest valid reading."""
    return rd.latest_valid(load(spark, tables_dir, "readings"), ST)


def series_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings numbered per station by time; equal times share a position."""
    ranked = rd.time_rank(load(spark, tables_dir, "readings"), ST)
    return ranked.select(*ST, "timestamp", "temperature", "humidity", "position")


def latest_readings(spark: SparkSession, tables_dir: str, n: int = 24) -> DataFrame:
    """Each station's newest ``n`` raw readings, numbered oldest first."""
    newest = rd.newest_rows(load(spark, tables_dir, "readings"), n, ST)
    return newest.select(*ST, "position", "timestamp", "temperature", "humidity")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

HOURLY_MEANS_SQL = """
SELECT latitude, longitude, date_trunc('hour', "timestamp") AS ts,
       avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS temperature,
       avg(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END) AS humidity,
       count(*) AS n_rows
FROM readings WHERE "timestamp" IS NOT NULL
GROUP BY latitude, longitude, date_trunc('hour', "timestamp")
"""

HOURLY_GRID_SQL = f"""
WITH m AS ({HOURLY_MEANS_SQL}),
span AS (SELECT latitude, longitude, min(ts) AS lo, max(ts) AS hi FROM m GROUP BY latitude, longitude),
g AS (SELECT latitude, longitude, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM span)
SELECT g.latitude, g.longitude, g.ts, m.temperature, m.humidity, coalesce(m.n_rows, 0) AS n_rows
FROM g LEFT JOIN m
  ON g.latitude IS NOT DISTINCT FROM m.latitude AND g.longitude IS NOT DISTINCT FROM m.longitude
 AND g.ts = m.ts
"""

GAP_FILL_SQL = f"""
SELECT latitude, longitude, ts,
       coalesce(last_value(temperature IGNORE NULLS) OVER run, first_value(temperature IGNORE NULLS) OVER whole) AS temperature,
       coalesce(last_value(humidity IGNORE NULLS) OVER run, first_value(humidity IGNORE NULLS) OVER whole) AS humidity,
       n_rows
FROM ({HOURLY_GRID_SQL}) grid
WINDOW run AS (PARTITION BY latitude, longitude ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       whole AS (PARTITION BY latitude, longitude ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

HOURLY_FEATURES_SQL = f"""
SELECT latitude, longitude, ts, temperature, humidity,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dow
FROM ({GAP_FILL_SQL}) filled
"""

_STORED = 'FROM readings WHERE "timestamp" IS NOT NULL'
_VALID = (
    f"{_STORED} AND temperature IS NOT NULL AND humidity IS NOT NULL"
    " AND latitude IS NOT NULL AND longitude IS NOT NULL"
    " AND temperature BETWEEN -50 AND 60 AND humidity BETWEEN 0 AND 100"
    " AND NOT isnan(temperature) AND NOT isnan(humidity)"
)
CLEAN_HOURLY_MEANS_SQL = HOURLY_MEANS_SQL.replace(_STORED, _VALID)
CLEAN_HOURLY_FEATURES_SQL = HOURLY_FEATURES_SQL.replace(_STORED, _VALID)
READINGS_REPAIR_SQL = f'SELECT DISTINCT "timestamp", temperature, humidity, latitude, longitude {_VALID}'

SINGLE_SERIES_FEATURES_SQL = """
WITH m AS (
  SELECT date_trunc('hour', "timestamp") AS ts,
         avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS temperature,
         avg(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END) AS humidity
  FROM readings WHERE "timestamp" IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM m),
grid AS (SELECT g.ts, m.temperature, m.humidity FROM g LEFT JOIN m ON g.ts = m.ts)
SELECT ts,
       coalesce(last_value(temperature IGNORE NULLS) OVER run, first_value(temperature IGNORE NULLS) OVER whole) AS temperature,
       coalesce(last_value(humidity IGNORE NULLS) OVER run, first_value(humidity IGNORE NULLS) OVER whole) AS humidity,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dow
FROM grid
WINDOW run AS (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       whole AS (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

RECENT_HOURS_SQL = f"""
SELECT * EXCLUDE (latest) FROM (
  SELECT *, max(ts) OVER (PARTITION BY latitude, longitude) AS latest FROM ({HOURLY_FEATURES_SQL}) f)
WHERE ts >= latest - INTERVAL 720 HOUR
"""

GAP_REPORT_SQL = f"""
SELECT latitude, longitude, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS hours
FROM (
  SELECT *, epoch(ts) / 3600 - row_number() OVER (PARTITION BY latitude, longitude ORDER BY ts) AS island
  FROM ({HOURLY_GRID_SQL}) grid WHERE n_rows = 0)
GROUP BY latitude, longitude, island
"""

STATION_INVENTORY_SQL = """
SELECT latitude, longitude, count(*) AS rows,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamps,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT date_trunc('hour', "timestamp")) AS hours_with_data,
       coalesce(CAST((epoch(max(date_trunc('hour', "timestamp"))) - epoch(min(date_trunc('hour', "timestamp")))) / 3600 + 1 AS BIGINT), 0) AS span_hours,
       count(DISTINCT date_trunc('hour', "timestamp"))
         / nullif(coalesce((epoch(max(date_trunc('hour', "timestamp"))) - epoch(min(date_trunc('hour', "timestamp")))) / 3600 + 1, 0), 0) AS coverage
FROM readings GROUP BY latitude, longitude
"""

DUPLICATE_READINGS_SQL = """
SELECT "timestamp", temperature, humidity, latitude, longitude, count(*) AS copies
FROM readings GROUP BY ALL HAVING count(*) >= 2
"""

_VALID = """("timestamp" IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND temperature BETWEEN -50 AND 60 AND humidity BETWEEN 0 AND 100
  AND NOT isnan(temperature) AND NOT isnan(humidity))"""

READINGS_QUALITY_SQL = f"""
SELECT latitude, longitude, CAST("timestamp" AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE humidity IS NULL) AS null_humidity,
       count(*) FILTER (WHERE temperature IS NOT NULL AND (isnan(temperature) OR temperature NOT BETWEEN -50 AND 60)) AS bad_temperature,
       count(*) FILTER (WHERE humidity IS NOT NULL AND (isnan(humidity) OR humidity NOT BETWEEN 0 AND 100)) AS bad_humidity,
       count(*) FILTER (WHERE {_VALID}) AS valid
FROM readings GROUP BY 1, 2, 3
"""

LATEST_CONDITIONS_SQL = f"""
SELECT latitude, longitude, "timestamp", temperature, humidity FROM (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude
                               ORDER BY "timestamp" DESC, temperature DESC, humidity DESC) AS rn
  FROM readings WHERE {_VALID})
WHERE rn = 1
"""

SERIES_ORDER_SQL = """
SELECT latitude, longitude, "timestamp", temperature, humidity,
       rank() OVER (PARTITION BY latitude, longitude ORDER BY "timestamp") AS position
FROM readings WHERE "timestamp" IS NOT NULL
"""

LATEST_READINGS_SQL = """
SELECT latitude, longitude, CAST(count(*) OVER (PARTITION BY latitude, longitude) - rn + 1 AS INTEGER) AS position,
       "timestamp", temperature, humidity
FROM (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude
           ORDER BY "timestamp" DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST) AS rn
  FROM readings WHERE "timestamp" IS NOT NULL)
WHERE rn <= 24
"""

STRAY_GAP_HOURS = 720
STRAY_MAX_SHARE = 0.01


def stray_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolated islands of readings (under 1% of a station's rows, over 30 days from the rest).

    Reset clocks (a reading stamped 2000-01-01) or mistyped dates make the
    gap-free hourly series span decades of invented hours; this report lists
    them per station before they distort filling, splits and scalers.
    """
    return hourly.stray_islands(load(spark, tables_dir, "readings"), ST, STRAY_GAP_HOURS, STRAY_MAX_SHARE)


STRAY_TIMESTAMPS_SQL = """
WITH b AS (
  SELECT latitude, longitude, date_trunc('hour', "timestamp") AS ts, count(*) AS n_rows
  FROM readings WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3),
s AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) / 3600 - epoch(lag(ts) OVER w) / 3600 > 720 THEN 1 ELSE 0 END AS new_island
  FROM b WINDOW w AS (PARTITION BY latitude, longitude ORDER BY ts)),
t AS (SELECT *, sum(new_island) OVER (PARTITION BY latitude, longitude ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM s),
i AS (
  SELECT latitude, longitude, island, min(ts) AS island_start, max(ts) AS island_end,
         count(*) AS hours_with_data, sum(n_rows) AS rows
  FROM t GROUP BY latitude, longitude, island),
g AS (
  SELECT latitude, longitude, island_start, island_end, hours_with_data, CAST(rows AS BIGINT) AS rows,
         CAST(epoch(island_start) / 3600 - epoch(lag(island_end) OVER v) / 3600 AS BIGINT) AS gap_before,
         CAST(epoch(lead(island_start) OVER v) / 3600 - epoch(island_end) / 3600 AS BIGINT) AS gap_after,
         rows / sum(rows) OVER (PARTITION BY latitude, longitude) AS share
  FROM i WINDOW v AS (PARTITION BY latitude, longitude ORDER BY island))
SELECT * FROM g WHERE share < 0.01
"""
