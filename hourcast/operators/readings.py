"""Reports and orderings over the raw readings table.

The readings table holds one hot station with a large share of all rows, so
nothing here partitions raw rows by station alone: aggregates combine
map-side before their shuffle, top-k per station uses a grouped limit that
runs before the shuffle, and the running rank splits each station by day and
carries counts across days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast import STATION
from hourcast.functions.quality import READING_FIELDS, humidity_ok, is_valid, status, temperature_ok
from hourcast.functions.time import hour_start, ntz_epoch_hours


def duplicate_rows(readings: DataFrame) -> DataFrame:
    """Distinct rows stored at least twice, with their number of ``copies``.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    return (
        readings.groupBy(*READING_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def repair(readings: DataFrame, copies_at_once: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """(each distinct valid row once, every other row with its ``reason``); together they are the given rows.

    Surplus copies of a valid row have the reason ``copy``, invalid rows the
    first rule they break.  Copies are counted before the shuffle, and those
    of a row repeated very often are written out by several tasks.
    """
    fields = list(READING_FIELDS)
    rows = readings.select(*fields)
    counted = rows.filter(is_valid()).groupBy(*fields).agg(F.count(F.lit(1)).alias("n"))
    parts = counted.filter("n > 1").select(
        *fields, "n", F.posexplode(F.sequence(F.lit(1), F.col("n") - 1, F.lit(copies_at_once))).alias("part", "first")
    )
    more = F.sequence(F.col("first"), F.least(F.col("first") + copies_at_once, F.col("n")) - 1)
    copies = parts.repartition(*fields, "part").select(*fields, F.explode(more).alias("copy")).select(*fields, F.lit("copy").alias("reason"))
    return counted.select(*fields), rows.filter(~is_valid()).select(*fields, status().alias("reason")).unionByName(copies)


def quality_by_day(readings: DataFrame, keys: Sequence[str] = STATION) -> DataFrame:
    """Per series and calendar day: rows, missing measures, out-of-range measures, valid rows."""
    t, h = F.col("temperature"), F.col("humidity")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return readings.groupBy(*keys, F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        n(t.isNull()).alias("null_temperature"),
        n(h.isNull()).alias("null_humidity"),
        n(t.isNotNull() & ~temperature_ok()).alias("bad_temperature"),
        n(h.isNotNull() & ~humidity_ok()).alias("bad_humidity"),
        n(is_valid()).alias("valid"),
    )


def latest_valid(readings: DataFrame, keys: Sequence[str] = STATION) -> DataFrame:
    """Each series' newest valid row: greatest timestamp, then temperature, then humidity.

    A plain grouped ``max`` of a struct, so partial maxima are taken before
    the shuffle and a hot station is reduced map-side.
    """
    best = F.max(F.struct("timestamp", "temperature", "humidity")).alias("best")
    return (
        readings.filter(is_valid())
        .groupBy(*keys)
        .agg(best)
        .select(*keys, "best.timestamp", "best.temperature", "best.humidity")
    )


def time_rank(readings: DataFrame, keys: Sequence[str] = STATION, ts: str = "timestamp") -> DataFrame:
    """``position`` = 1 + number of the series' rows with a strictly earlier timestamp.

    Equal timestamps share a position, as SQL ``rank()`` does.  Ranking raw
    rows with one window per station would put a hot station in one task, so
    the rank is computed within (series, day) and offset by the number of the
    series' rows on earlier days, taken from a small per-day count table.
    """
    keys = list(keys)
    rows = readings.filter(F.col(ts).isNotNull()).withColumn("_day", F.to_date(ts))
    per_day = rows.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = (
        F.sum("_n").over(
            (Window.partitionBy(*keys) if keys else Window.partitionBy())
            .orderBy("_day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    renamed = [f"_k{i}" for i in range(len(keys))]
    offsets = per_day.select(
        *[F.col(k).alias(r) for k, r in zip(keys, renamed)],
        F.col("_day").alias("_oday"),
        F.coalesce(before, F.lit(0)).alias("_before"),
    )
    in_day = F.rank().over(Window.partitionBy(*keys, "_day").orderBy(ts))
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)] + [F.col("_day") == F.col("_oday")]
    return (
        rows.withColumn("_in_day", in_day)
        .join(offsets, on=cond, how="inner")
        .select(
            *readings.columns,
            (F.col("_before") + F.col("_in_day")).cast("long").alias("position"),
        )
    )


def newest_rows(
    readings: DataFrame,
    n: int = 24,
    keys: Sequence[str] = STATION,
    order: Sequence[str] = ("timestamp", "temperature", "humidity"),
) -> DataFrame:
    """The ``n`` newest rows per series, numbered oldest first by ``position``.

    Newest means greatest on ``order`` (descending, nulls last); rows with a
    null timestamp never count.  ``row_number <= n`` is planned as a grouped
    limit that keeps at most ``n`` rows per series in each task before the
    shuffle, so the cost does not depend on how many rows a station has.
    """
    keys = list(keys)
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(
        *[F.col(c).desc_nulls_last() for c in order]
    )
    ranked = readings.filter(F.col("timestamp").isNotNull()).withColumn("_rn", F.row_number().over(w))
    kept = ranked.filter(F.col("_rn") <= n)
    kept_n = F.count(F.lit(1)).over(Window.partitionBy(*keys) if keys else Window.partitionBy())
    return kept.withColumn("position", (kept_n - F.col("_rn") + 1).cast("int")).drop("_rn")


def inventory(readings: DataFrame, keys: Sequence[str] = STATION) -> DataFrame:
    """Per series: rows, null timestamps, first/last time, hours with data, span and coverage.

    Two aggregation levels, (series, hour) then series, so the distinct-hour
    count needs no global distinct and every level combines map-side.
    """
    keys = list(keys)
    per_hour = readings.groupBy(*keys, hour_start("timestamp").alias("_h")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    agg = per_hour.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.when(F.col("_h").isNull(), F.col("_rows")).otherwise(F.lit(0))).alias("null_timestamps"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.count("_h").alias("hours_with_data"),
        F.min("_h").alias("_h0"),
        F.max("_h").alias("_h1"),
    )
    span = F.coalesce(ntz_epoch_hours("_h1") - ntz_epoch_hours("_h0") + 1, F.lit(0)).cast("long")
    return agg.select(
        *keys,
        F.col("rows").cast("long").alias("rows"),
        F.col("null_timestamps").cast("long").alias("null_timestamps"),
        "first_ts",
        "last_ts",
        "hours_with_data",
        span.alias("span_hours"),
        F.when(span > 0, F.col("hours_with_data") / span).alias("coverage"),
    )
