"""Silences of live stations: times without a valid record, kept current per micro-batch.

Time is cut into slots as long as the shortest silence, so no silence fits
into one.  A slot's first and last valid record are therefore all that has to
be kept of a station's valid records, and both merge in any order.  Other
records of the station are counted by their time, to tell a station that sends
nothing from one that sends only unusable readings.

All times are the broker's.  The newest record of any station is the clock, so
a silence is known while it lasts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.quality import STATUS_VALID
from hourcast.functions.time import utc_day
from hourcast.streaming.merge import MAX, MIN, SUM, MergedTable, read_merged

STATION = ["latitude", "longitude"]
MICROSECONDS_PER_MINUTE = 60_000_000


def _heard(path: str) -> MergedTable:
    """Per station and slot: the first and last valid record, and the others by ``rejected_at``."""
    return MergedTable(f"{path}/heard", [*STATION, "slot", "rejected_at"], "day", {"first": MIN, "last": MAX, "records": SUM})


def _stations(path: str) -> MergedTable:
    """Each station's last valid record, and its newest of any kind."""
    return MergedTable(f"{path}/stations", STATION, "bucket", {"last": MAX, "newest": MAX})


def _alerts(path: str) -> MergedTable:
    """Each silence that was open after a batch, with the first such batch."""
    return MergedTable(f"{path}/alerts", [*STATION, "silent_from"], "day", {"batch": MIN})


def _longer(since: Column, until: Column, minutes: int) -> Column:
    return F.unix_micros(until) - F.unix_micros(since) > minutes * MICROSECONDS_PER_MINUTE


def _newest(stations: DataFrame) -> Column:
    """The time of the newest record of all, as a constant."""
    return F.timestamp_micros(F.lit(stations.agg(F.unix_micros(F.max("newest"))).head()[0]).cast("long"))


def silence_handler(path: str, minutes: int = 60) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer: fold classified records into the tables at ``path``, then report open silences.

    One ``path`` always takes the same ``minutes``.  A replayed batch changes nothing.
    """
    heard, stations, alerts = _heard(path), _stations(path), _alerts(path)
    valid_at = F.when(F.col("status") == STATUS_VALID, F.col("broker_ts"))
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*STATION, "broker_ts", valid_at.alias("valid_at")).persist()
        try:
            slot = F.floor(F.unix_micros("broker_ts") / (minutes * MICROSECONDS_PER_MINUTE))
            rejected_at = F.when(F.col("valid_at").isNull() & placed, F.col("broker_ts"))
            heard.merge(
                batch.groupBy(*STATION, slot.alias("slot"), rejected_at.alias("rejected_at"), utc_day("broker_ts").alias("day")).agg(
                    F.min("valid_at").alias("first"), F.max("valid_at").alias("last"), F.count("*").alias("records")
                ),
                batch_id,
            )
            newest = batch.groupBy(*STATION).agg(F.max("valid_at").alias("last"), F.max("broker_ts").alias("newest"))
            stations.merge(newest.withColumn("bucket", F.pmod(F.xxhash64(*STATION), F.lit(16))), batch_id)
        finally:
            batch.unpersist()
        known = read_merged(batch.sparkSession, stations.path)
        silent = known.filter(_longer(F.col("last"), _newest(known), minutes))
        silent = silent.select(*STATION, F.col("last").alias("silent_from"), utc_day("last").alias("day"), F.lit(batch_id).cast("long").alias("batch"))
        alerts.merge(silent, batch_id)

    return handle


def reported_silences(spark: SparkSession, path: str) -> DataFrame:
    """(latitude, longitude, silent_from, batch): silences reported while they lasted, each once.

    One stays here if a record that arrives out of order shortens it later.
    """
    return read_merged(spark, _alerts(path).path).select(*STATION, "silent_from", "batch")


def silences(spark: SparkSession, path: str, minutes: int = 60) -> DataFrame:
    """All silences of more than ``minutes`` so far: (latitude, longitude, silent_from, silent_until, rejected).

    ``silent_until`` is null while a silence lasts.  ``rejected`` counts the
    station's records in between that were not valid.
    """
    own = Window.partitionBy(*STATION, "slot")
    rows = read_merged(spark, _heard(path).path)
    rows = rows.withColumns({"_first": F.min("first").over(own), "_last": F.max("last").over(own)})
    # a slot without valid records lies in a silence as a whole
    early = F.when(F.col("_first").isNull() | (F.col("rejected_at") < F.col("_first")), F.col("records")).otherwise(0)
    late = F.when(F.col("rejected_at") > F.col("_last"), F.col("records")).otherwise(0)
    slots = rows.groupBy(*STATION, "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum(early).alias("early"), F.sum(late).alias("late")
    )
    station = Window.partitionBy(*STATION)
    order = station.orderBy("slot")
    slots = slots.withColumns({"so_far": F.sum("early").over(order), "total": F.sum("early").over(station)}).filter("last is not null")
    until, by_then = F.lead("first").over(order), F.coalesce(F.lead("so_far").over(order), "total")
    found = slots.select(
        *STATION, F.col("last").alias("silent_from"), until.alias("silent_until"), (F.col("late") + by_then - F.col("so_far")).cast("long").alias("rejected")
    )
    newest = _newest(read_merged(spark, _stations(path).path))
    return found.filter(_longer(F.col("silent_from"), F.coalesce("silent_until", newest), minutes))
