"""Model inputs from hourly features: split, scalers, standardization, windows.

All steps partition by series (and split), the same partitioning the hourly
pipeline already produced, so they add no shuffle of their own; a series is
bounded by its span in hours.  Windows multiply the data by ``steps``, so they
are cut last, after every filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from hourcast import STATION
from hourcast.operators.hourly import FEATURES

TRAIN = "train"
VALIDATION = "validation"


def _by_series(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def split_chronological(features: DataFrame, keys: Sequence[str] = STATION, fraction: float = 0.8) -> DataFrame:
    """Number hours per series from 1 in time order; the first ``floor(fraction * n)`` train."""
    keys = list(keys)
    position = F.row_number().over(_by_series(keys).orderBy("ts"))
    n = F.count(F.lit(1)).over(_by_series(keys))
    out = features.withColumn("position", position.cast("long")).withColumn("_n", n)
    split = F.when(F.col("position") <= F.floor(F.lit(fraction) * F.col("_n")), F.lit(TRAIN)).otherwise(
        F.lit(VALIDATION)
    )
    return out.withColumn("split", split).drop("_n")


def with_scaler_stats(split: DataFrame, keys: Sequence[str] = STATION, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Attach ``<c>_mean`` and ``<c>_scale`` fitted on the series' train rows only.

    The scale is the population standard deviation (divide by n); a zero
    scale becomes 1.  Series without train rows get null statistics.  The
    statistics are window aggregates over the series partition, so no join
    back is needed.
    """
    w = _by_series(list(keys))
    train = F.col("split") == TRAIN
    out = split
    for c in columns:
        mean = F.avg(F.when(train, F.col(c))).over(w)
        sd = F.stddev_pop(F.when(train, F.col(c))).over(w)
        out = out.withColumn(f"{c}_mean", mean).withColumn(
            f"{c}_scale", F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        )
    return out


def fit_scalers(split: DataFrame, keys: Sequence[str] = STATION, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Per series and feature: ``mean`` and ``scale`` over train rows, long format."""
    keys = list(keys)
    train = split.filter(F.col("split") == TRAIN)
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd")]
    wide = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_samples"), *aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.col(f"{c}_mean").alias("mean"),
                    F.when(F.col(f"{c}_sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}_sd")).alias("scale"),
                )
                for c in columns
            ]
        )
    ).alias("s")
    return wide.select(*keys, "n_samples", rows).select(*keys, "s.feature", "s.mean", "s.scale", "n_samples")


def standardized(stats: DataFrame, columns: Sequence[str] = FEATURES) -> Column:
    """``array<float>`` of ``(value - mean) / scale`` per feature, in order."""
    return F.array(*[(F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_scale") for c in columns]).cast("array<float>")


def _in_one_part(w: WindowSpec, back: int, ahead: int) -> Column:
    """Whether the rows from ``back`` before to ``ahead`` after are there and of the row's own split."""
    return (F.lag("split", back).over(w) == F.col("split")) & (F.lead("split", ahead).over(w) == F.col("split"))


def cut_windows(
    rows: DataFrame,
    vector: str,
    target: str,
    keys: Sequence[str] = STATION,
    steps: int = 24,
    horizon: int = 1,
    element_type: str = "double",
) -> DataFrame:
    """Stride-1 windows within each (series, split): ``steps`` input rows, then ``horizon`` targets.

    ``x`` is the flattened, time-major concatenation of ``vector`` over the
    input rows; ``y`` the next ``horizon`` values of ``target``; ``ts`` the
    last input hour.  Only complete windows are kept, so none crosses the
    split and a part of T hours gives ``max(0, T - steps - horizon + 1)``.

    The splits of a series follow each other in time, as those of
    :func:`split_chronological` do, so its hours stay in the order they have
    and no task sorts them again.
    """
    keys = list(keys)
    w = _by_series(keys).orderBy("ts")
    x = F.flatten(F.collect_list(F.col(vector)).over(w.rowsBetween(1 - steps, 0)))
    y = F.flatten(F.collect_list(F.array(F.col(target))).over(w.rowsBetween(1, horizon)))
    width = F.size(F.col(vector))
    whole = _in_one_part(w, steps - 1, horizon)
    out = rows.select(*keys, "split", "ts", x.alias("x"), y.alias("y"), width.alias("_w"), whole.alias("_whole"))
    return out.filter(F.col("_whole") & (F.size("x") == F.col("_w") * steps) & (F.size("y") == horizon)).select(
        *keys, "split", "ts", F.col("x").cast(f"array<{element_type}>").alias("x"),
        F.col("y").cast(f"array<{element_type}>").alias("y"),
    )


def raw_vector(columns: Sequence[str] = FEATURES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def sliding_windows(features: DataFrame, keys: Sequence[str] = STATION, steps: int = 24, horizon: int = 1,
                    fraction: float = 0.8) -> DataFrame:
    """Unscaled windows of the four features per series and split."""
    split = split_chronological(features, keys, fraction).withColumn("_v", raw_vector())
    return cut_windows(split, "_v", "temperature", keys, steps, horizon, "double")


def training_windows(features: DataFrame, keys: Sequence[str] = STATION, steps: int = 24, horizon: int = 1,
                     fraction: float = 0.8) -> DataFrame:
    """Standardized windows: ``x`` scaled features, ``y`` the scaled next temperatures (float)."""
    split = split_chronological(features, keys, fraction)
    # the hour column is never null, so a null hour mean marks a series without train rows
    stats = with_scaler_stats(split, keys).filter(F.col("hour_mean").isNotNull())
    rows = stats.withColumn("_v", standardized(stats)).withColumn(
        "_t", (F.col("temperature") - F.col("temperature_mean")) / F.col("temperature_scale")
    )
    return cut_windows(rows, "_v", "_t", keys, steps, horizon, "float")


def history_counts(features: DataFrame, keys: Sequence[str] = STATION, steps: int = 24, horizon: int = 1,
                   fraction: float = 0.8, retrain_extra: int = 10) -> DataFrame:
    """Per series: hours, split sizes, window counts and whether it can train, retrain and forecast."""
    keys = list(keys)
    counts = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("hours"))
    train_h = F.floor(F.lit(fraction) * F.col("hours")).cast("long")
    per_split = steps + horizon - 1
    out = counts.select(
        *keys,
        "hours",
        train_h.alias("train_hours"),
        (F.col("hours") - train_h).alias("val_hours"),
    )
    out = out.withColumn("train_windows", F.greatest(F.lit(0), F.col("train_hours") - per_split).cast("long"))
    out = out.withColumn("val_windows", F.greatest(F.lit(0), F.col("val_hours") - per_split).cast("long"))
    can_train = (F.col("train_windows") >= 1) & (F.col("val_windows") >= 1)
    return out.select(
        *keys, "hours", "train_hours", "val_hours", "train_windows", "val_windows",
        can_train.alias("can_train"),
        ((F.col("hours") >= steps + horizon + retrain_extra) & can_train).alias("can_retrain"),
        (F.col("hours") >= steps).alias("can_forecast"),
    )


def error_summary(scored: DataFrame, keys: Sequence[str] = STATION, predicted: str = "predicted",
                  actual: str = "actual") -> DataFrame:
    """Per series and pooled (null keys): windows, mae, mse, rmse, every window weighing the same.

    Windows without a forecast or an actual value count nowhere.

    The pooled row is computed from the per-series partial sums, so the raw
    rows are aggregated once.
    """
    keys = list(keys)
    e = F.col(predicted) - F.col(actual)
    per = scored.filter(e.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum(F.abs(e)).alias("_abs"),
        F.sum(e * e).alias("_sq"),
    )
    pooled = per.agg(
        F.sum("windows").alias("windows"), F.sum("_abs").alias("_abs"), F.sum("_sq").alias("_sq")
    ).filter(F.col("windows") > 0)
    pooled = pooled.select(*[F.lit(None).cast("double").alias(k) for k in keys], "windows", "_abs", "_sq")
    both = per.unionByName(pooled)
    return both.select(
        *keys,
        F.col("windows").cast("long").alias("windows"),
        (F.col("_abs") / F.col("windows")).alias("mae"),
        (F.col("_sq") / F.col("windows")).alias("mse"),
        F.sqrt(F.col("_sq") / F.col("windows")).alias("rmse"),
    )


def pooled_error(scored: DataFrame) -> tuple[int, float | None, float | None]:
    """(windows, mae, rmse) over all windows with a forecast and an actual value."""
    e = F.col("predicted") - F.col("actual")
    return tuple(scored.agg(F.count(e), F.avg(F.abs(e)), F.sqrt(F.avg(e * e))).head())


def measured_targets(scored: DataFrame, means: DataFrame, keys: Sequence[str] = STATION) -> DataFrame:
    """``scored`` rows whose target, the hour after ``ts``, has a temperature of its own in the hourly ``means``.

    The hours that a gap-free series fills in are no measurements to judge a forecast by.
    """
    own = means.filter("temperature is not null").select(
        *[F.col(k).alias(f"_m_{k}") for k in keys], (F.col("ts") - F.expr("interval 1 hour")).alias("_m_ts")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_m_{k}")) for k in keys]
    return scored.join(own, [F.col("ts") == F.col("_m_ts"), *same], "left_semi")


def stations_ahead(scored: DataFrame, baseline: DataFrame, means: DataFrame,
                   keys: Sequence[str] = STATION) -> tuple[int, int]:
    """(series, series that ``scored`` forecasts with a smaller mean error than ``baseline``), over measured hours."""
    both = measured_targets(scored, means, keys).select(*keys, "ts", "actual", "predicted")
    other = baseline.select(
        *[F.col(k).alias(f"_b_{k}") for k in keys], F.col("ts").alias("_b_ts"), F.col("predicted").alias("_b_predicted")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
    errors = both.join(other, [F.col("ts") == F.col("_b_ts"), *same]).groupBy(*keys).agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("one"),
        F.avg(F.abs(F.col("_b_predicted") - F.col("actual"))).alias("two"),
    )
    return tuple(errors.agg(F.count("*"), F.count_if(F.col("one") < F.col("two"))).head())


def scalers_wide(scalers: DataFrame, keys: Sequence[str] = STATION, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Long per-series scalers -> one row per series with ``<c>_mean/_scale`` and ``y_mean/y_scale``."""
    aggs = []
    for c in columns:
        sel = F.col("feature") == c
        aggs += [F.max(F.when(sel, F.col("mean"))).alias(f"{c}_mean"), F.max(F.when(sel, F.col("scale"))).alias(f"{c}_scale")]
    t = F.col("feature") == "temperature"
    aggs += [F.max(F.when(t, F.col("mean"))).alias("y_mean"), F.max(F.when(t, F.col("scale"))).alias("y_scale")]
    return scalers.groupBy(*keys).agg(*aggs)


def pooled_scalers(split: DataFrame, columns: Sequence[str] = FEATURES) -> list[tuple[str, str, float, float, int]]:
    """Global (scaler, feature, mean, scale, n_samples) rows over all series' train rows.

    A single aggregation whose result is a handful of numbers.
    """
    train = split.filter(F.col("split") == TRAIN)
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_m"), F.stddev_pop(c).alias(f"{c}_s")]
    r = train.agg(*aggs).collect()[0]
    rows = []
    for c in columns:
        s = r[f"{c}_s"]
        s = 1.0 if s is None or s == 0 else float(s)
        rows.append(("X", c, float(r[f"{c}_m"]) if r[f"{c}_m"] is not None else 0.0, s, int(r["n"])))
    t = next(x for x in rows if x[1] == "temperature")
    rows.append(("y", "temperature", t[2], t[3], t[4]))
    return rows


def persistence_pairs(features: DataFrame, keys: Sequence[str] = STATION, steps: int = 24, horizon: int = 1,
                      fraction: float = 0.8) -> DataFrame:
    """For every sliding window: the last input hour's temperature and the next hour's.

    The same windows as :func:`sliding_windows` (a window ends at a row with
    at least ``steps`` rows of its split so far and ``horizon`` more after
    it), found with two offsets instead of materializing the input arrays.
    """
    keys = list(keys)
    split = split_chronological(features, keys, fraction)
    w = _by_series(keys).orderBy("ts")
    rows = split.select(
        *keys,
        "split",
        "ts",
        _in_one_part(w, steps - 1, horizon).alias("_whole"),
        F.col("temperature").alias("predicted"),
        F.lead("temperature", 1).over(w).alias("actual"),
    )
    return rows.filter("_whole").drop("_whole")
