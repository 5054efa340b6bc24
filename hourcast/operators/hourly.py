"""Raw readings to gap-free hourly series.

The pipeline is ``resample_hourly`` (one shuffle, with map-side partial
averages, so a busy station costs no more than its number of hours) followed
by ``complete_grid``, ``fill_gaps`` and ``add_calendar``, which share one
partitioning by station.  After resampling, a station's series is bounded by
its time span in hours, not by how many raw rows it had.

Every operator takes ``keys``: the columns naming a series.  The default is a
station, the exact (latitude, longitude) pair; ``keys=()`` treats all rows as
one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast import STATION
from hourcast.functions.quality import nan_to_null
from hourcast.functions.time import day_of_week, hour_of_day, hour_start, ntz_epoch_hours, one_hour

MEASURES = ("temperature", "humidity")
FEATURES = ("temperature", "humidity", "hour", "dow")


def _series_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("ts") if keys else Window.orderBy("ts")


def _whole_series(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def resample_hourly(readings: DataFrame, keys: Sequence[str] = STATION, ts: str = "timestamp") -> DataFrame:
    """Mean of each measure per series and wall-clock hour ``[h, h+1h)``, labelled ``h``.

    Rows without a timestamp are left out; every other row counts, repeats
    included.  NaN is skipped like null, each measure on its own; a bucket
    whose values are all missing gets null.  ``n_rows`` counts the bucket's rows.
    """
    keys = list(keys)
    return (
        readings.filter(F.col(ts).isNotNull())
        .groupBy(*keys, hour_start(ts).alias("ts"))
        .agg(
            F.avg(nan_to_null("temperature")).alias("temperature"),
            F.avg(nan_to_null("humidity")).alias("humidity"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def complete_grid(
    series: DataFrame,
    keys: Sequence[str] = STATION,
    measures: Sequence[str] = MEASURES,
    max_span_hours: int | None = None,
    carry: bool = False,
) -> DataFrame:
    """Add an empty row (null measures, ``n_rows`` 0) for every missing hour.

    With ``carry``, these rows repeat the measures of the hour before instead.

    Each bucket emits itself plus the empty hours up to the next bucket of
    its series, so the grid comes from one ordered pass with no join.  The
    whole span counts; ``max_span_hours`` turns a runaway span (one stray
    timestamp years away) into a clear failure instead of a huge output.
    """
    keys = list(keys)
    series = series.withColumn("_next", F.lead("ts").over(_series_window(keys)))
    nxt = F.col("_next")
    hours = F.when(nxt.isNull(), F.array(F.col("ts"))).otherwise(
        F.sequence(F.col("ts"), nxt - one_hour(), one_hour())
    )
    if max_span_hours is not None:
        gap = ntz_epoch_hours(nxt) - ntz_epoch_hours(F.col("ts"))
        hours = F.when(
            nxt.isNotNull() & (gap > max_span_hours),
            F.raise_error(F.lit(f"series gap exceeds max_span_hours={max_span_hours}")),
        ).otherwise(hours)
    exploded = series.select(*keys, "ts", *measures, "n_rows", F.explode(hours).alias("grid_ts"))
    own = F.col("grid_ts") == F.col("ts")
    return exploded.select(
        *keys,
        F.col("grid_ts").alias("ts"),
        *[F.col(m) if carry else F.when(own, F.col(m)).alias(m) for m in measures],
        F.when(own, F.col("n_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
    )


def fill_gaps(series: DataFrame, keys: Sequence[str] = STATION, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Fill each column forward with no gap limit, then backward for leading nulls.

    Forward: the last non-null value at or before the hour (a running frame).
    Backward: after the forward pass only leading nulls remain, and they all
    take the series' earliest non-null value, the first one of the whole
    partition; this avoids a quadratic frame from the current row to
    ``unboundedFollowing``.  An all-null column stays null.  Idempotent.
    """
    keys = list(keys)
    running = _series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = _series_window(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = {
        c: F.coalesce(
            F.last(F.col(c), ignorenulls=True).over(running),
            F.first(F.col(c), ignorenulls=True).over(whole),
        ).alias(c)
        for c in columns
    }
    # one projection, so each window specification is evaluated once for all columns
    return series.select(*[filled.get(c, F.col(c)) for c in series.columns])


def add_calendar(series: DataFrame) -> DataFrame:
    """Hour of day 0-23 and weekday with Monday 0, from the zoneless ``ts``."""
    return series.withColumn("hour", hour_of_day("ts")).withColumn("dow", day_of_week("ts"))


def hourly_grid(readings: DataFrame, keys: Sequence[str] = STATION, max_span_hours: int | None = None) -> DataFrame:
    return complete_grid(resample_hourly(readings, keys), keys, max_span_hours=max_span_hours)


def gap_filled(readings: DataFrame, keys: Sequence[str] = STATION, max_span_hours: int | None = None) -> DataFrame:
    """The hourly grid with :func:`fill_gaps` applied.

    An empty hour has what the last hour with readings has after filling, so
    only those are sorted and filled, before the empty ones are added.
    """
    return complete_grid(fill_gaps(resample_hourly(readings, keys), keys), keys, max_span_hours=max_span_hours, carry=True)


def hourly_features(readings: DataFrame, keys: Sequence[str] = STATION, max_span_hours: int | None = None) -> DataFrame:
    """Gap-free hourly ``temperature, humidity, hour, dow`` per series."""
    keys = list(keys)
    return add_calendar(gap_filled(readings, keys, max_span_hours)).select(
        *keys, "ts", "temperature", "humidity", "hour", "dow"
    )


def newest_features(readings: DataFrame, keys: Sequence[str] = STATION, hours: int = 24) -> DataFrame:
    """The last ``hours`` rows of :func:`hourly_features` for each series that has as many.

    Only these hours are built.  What an empty hour at their start inherits is
    the mean of the last earlier hour with a value, found by an aggregate per
    series and measure, so older readings are neither averaged nor sorted.
    """
    keys = list(keys)
    rows = readings.filter("timestamp is not null").select(
        *keys, hour_start("timestamp").alias("ts"), *[nan_to_null(m).alias(m) for m in MEASURES]
    )

    def of_series(df: DataFrame, per_series: DataFrame) -> DataFrame:
        other = per_series.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in per_series.columns if c not in keys])
        return df.join(other, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]).drop(*[f"_k_{k}" for k in keys])

    span = rows.groupBy(*keys).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    before = F.make_dt_interval(F.lit(0), F.lit(hours))  # to the hour before the first one kept
    span = span.filter(ntz_epoch_hours("_last") - ntz_epoch_hours("_first") >= hours - 1).select(*keys, (F.col("_last") - before).alias("_before"))
    known = of_series(rows, span).groupBy(*keys, "_before").agg(
        *[F.max(F.when(F.col(m).isNotNull() & (F.col("ts") <= F.col("_before")), F.col("ts"))).alias(f"_{m}_ts") for m in MEASURES]
    )
    kept = of_series(rows, known)
    needed = F.col("ts") > F.col("_before")
    for m in MEASURES:
        needed = needed | F.coalesce(F.col("ts") == F.col(f"_{m}_ts"), F.lit(False))
    own = lambda m: F.when((F.col("ts") > F.col("_before")) | (F.col("ts") == F.col(f"_{m}_ts")), F.col(m))
    # the values known before stand in the hour before the first one kept
    series = kept.filter(needed).groupBy(*keys, "_before", F.greatest("ts", "_before").alias("ts")).agg(
        *[F.avg(own(m)).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("n_rows")
    )
    start = known.select(*keys, "_before", F.col("_before").alias("ts"), *[F.lit(None).cast("double").alias(m) for m in MEASURES], F.lit(0).alias("n_rows"))
    series = series.unionByName(start).groupBy(*keys, "_before", "ts").agg(*[F.max(m).alias(m) for m in MEASURES], F.sum("n_rows").alias("n_rows"))
    filled = fill_gaps(complete_grid(series.drop("_before"), keys), keys)
    first = F.min("ts").over(_whole_series(keys))
    return (
        add_calendar(filled.withColumn("_first", first).filter(F.col("ts") > F.col("_first")))
        .select(*keys, "ts", *MEASURES, "hour", "dow")
    )


def recent_history(features: DataFrame, keys: Sequence[str] = STATION, hours: int | None = 720) -> DataFrame:
    """Keep hours at or after the series' latest hour minus ``hours`` (inclusive).

    Runs after filling, so the first kept hour may carry an older value.
    ``None`` or 0 keeps everything.
    """
    if not hours:
        return features
    latest = F.max("ts").over(_whole_series(list(keys)))
    bound = F.col("_latest") - F.make_dt_interval(F.lit(0), F.lit(int(hours)))
    return features.withColumn("_latest", latest).filter(F.col("ts") >= bound).drop("_latest")


def gap_runs(grid: DataFrame, keys: Sequence[str] = STATION) -> DataFrame:
    """Maximal runs of consecutive empty hours (``n_rows`` 0) per series.

    Uses the gaps-and-islands identity: within a run, epoch hour minus the
    row's rank among empty hours is constant.
    """
    keys = list(keys)
    empty = grid.filter(F.col("n_rows") == 0)
    rank = F.row_number().over(_series_window(keys))
    island = ntz_epoch_hours("ts") - rank
    return (
        empty.withColumn("island", island)
        .groupBy(*keys, "island")
        .agg(F.min("ts").alias("gap_start"), F.max("ts").alias("gap_end"), F.count(F.lit(1)).alias("hours"))
        .drop("island")
    )


def reading_islands(readings: DataFrame, keys: Sequence[str] = STATION, gap_hours: int = 720) -> DataFrame:
    """Per series, maximal runs of hour buckets with no gap longer than ``gap_hours``.

    Columns: keys, island_start, island_end, hours_with_data, rows,
    gap_before and gap_after (hours to the neighbouring island, null at the
    ends) and share (the island's part of the series' rows).  Works on hour
    buckets, so a series costs its number of distinct hours, and never
    expands the empty hours in between.
    """
    keys = list(keys)
    buckets = resample_hourly(readings, keys).select(*keys, "ts", "n_rows")
    w = _series_window(keys)
    h = ntz_epoch_hours("ts")
    starts = buckets.withColumn("_h", h).withColumn("_prev", F.lag("_h").over(w))
    starts = starts.withColumn(
        "_new", F.when(F.col("_prev").isNull() | (F.col("_h") - F.col("_prev") > gap_hours), 1).otherwise(0)
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = starts.withColumn("_island", F.sum("_new").over(running))
    islands = tagged.groupBy(*keys, "_island").agg(
        F.min("ts").alias("island_start"),
        F.max("ts").alias("island_end"),
        F.count(F.lit(1)).alias("hours_with_data"),
        F.sum("n_rows").alias("rows"),
    )
    iw = _series_window(keys).orderBy("_island") if keys else Window.orderBy("_island")
    total = F.sum("rows").over(_whole_series(keys))
    gap_before = ntz_epoch_hours("island_start") - ntz_epoch_hours(F.lag("island_end").over(iw))
    gap_after = ntz_epoch_hours(F.lead("island_start").over(iw)) - ntz_epoch_hours("island_end")
    return islands.select(
        *keys,
        "island_start",
        "island_end",
        "hours_with_data",
        F.col("rows").cast("long").alias("rows"),
        gap_before.alias("gap_before"),
        gap_after.alias("gap_after"),
        (F.col("rows") / total).alias("share"),
    )


def stray_islands(readings: DataFrame, keys: Sequence[str] = STATION, gap_hours: int = 720,
                  max_share: float = 0.01) -> DataFrame:
    """Islands holding under ``max_share`` of their series' rows, cut off by gaps over ``gap_hours``.

    Such islands are typically reset clocks or mistyped dates; each one
    stretches the gap-free hourly grid, and every window cut from it, across
    the whole gap.
    """
    return reading_islands(readings, keys, gap_hours).filter(F.col("share") < max_share)
