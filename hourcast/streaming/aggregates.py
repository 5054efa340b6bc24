"""Running aggregates over the live stream, kept current per micro-batch.

None of these keeps Spark state: each micro-batch is reduced to mergeable
partials (sums, counts, maxima) and folded into a stored table by key with
:class:`hourcast.streaming.merge.MergedTable`, so late records simply update
their (old) hour, nothing is dropped for lateness, and a replayed batch
changes nothing.  The hourly table and the status counts are partitioned by
day, so a batch rewrites only the days it touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.quality import nan_to_null
from hourcast.functions.time import hour_start, utc_day
from hourcast.operators import messages
from hourcast.streaming.merge import MAX, SUM, MergedTable

STATION = ["latitude", "longitude"]
HOURLY_VALUES = {"temperature_sum": SUM, "temperature_n": SUM, "humidity_sum": SUM, "humidity_n": SUM, "n_rows": SUM}


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Readings -> per (station, hour) sums and counts of each measure, with the hour's day."""
    t, h = nan_to_null("temperature"), nan_to_null("humidity")
    return (
        readings.filter(F.col("timestamp").isNotNull())
        .groupBy(*STATION, hour_start("timestamp").alias("ts"))
        .agg(
            F.sum(t).alias("temperature_sum"),
            F.count(t).alias("temperature_n"),
            F.sum(h).alias("humidity_sum"),
            F.count(h).alias("humidity_n"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .withColumn("day", F.to_date("ts"))
    )


def hourly_means_view(stored: DataFrame) -> DataFrame:
    """Stored partials -> latitude, longitude, ts, temperature, humidity, n_rows."""
    return stored.select(
        *STATION,
        "ts",
        (F.col("temperature_sum") / F.when(F.col("temperature_n") > 0, F.col("temperature_n"))).alias("temperature"),
        (F.col("humidity_sum") / F.when(F.col("humidity_n") > 0, F.col("humidity_n"))).alias("humidity"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def hourly_table(path: str) -> MergedTable:
    """The stored hourly partials, which :func:`hourly_partials` are merged into."""
    return MergedTable(path, [*STATION, "ts"], "day", HOURLY_VALUES)


def hourly_handler(path: str, first_batch: int = 0) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer: fold valid readings into the stored hourly partials."""
    table = hourly_table(path)
    return lambda batch, batch_id: table.merge(hourly_partials(messages.valid_readings(batch)), first_batch + batch_id)


def latest_handler(path: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer: keep each station's newest valid reading."""
    table = MergedTable(path, STATION, "bucket", {"best": MAX})

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = (
            messages.valid_readings(batch)
            .groupBy(*STATION)
            .agg(F.max(F.struct("timestamp", "temperature", "humidity")).alias("best"))
            .withColumn("bucket", F.pmod(F.xxhash64(*STATION), F.lit(64)))
        )
        table.merge(best, batch_id)

    return handle


def latest_view(stored: DataFrame) -> DataFrame:
    return stored.select(*STATION, "best.timestamp", "best.temperature", "best.humidity")


def status_handler(path: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer: add each batch's record counts per UTC broker day and status."""
    table = MergedTable(path, ["status"], "day", {"records": SUM})

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.groupBy(utc_day("broker_ts").alias("day"), "status").agg(F.count(F.lit(1)).alias("records")), batch_id)

    return handle


def status_view(stored: DataFrame) -> DataFrame:
    # a day has at most four statuses: the window runs over tiny groups
    total = F.sum("records").over(Window.partitionBy("day"))
    return stored.select("day", "status", F.col("records").cast("long").alias("records"), (F.col("records") / total).alias("share"))
