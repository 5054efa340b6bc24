"""Topic records: decode, validate, and monitor the live message stream.

All operators here are row-local or aggregate by keys that include a time
bucket or the payload itself, so they work the same on a batch table and on
each micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import quality
from hourcast.functions.codec import MESSAGE_FIELDS, decoded_fields
from hourcast.functions.time import hour_start, ntz_epoch_seconds, one_hour, utc_day, utc_wall_clock

RECORD_ID = ("topic", "partition", "offset")


def decode_records(records: DataFrame, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """One row per record: ``keep`` columns then the five decoded reading fields."""
    return decoded_fields(records, "value", keep)


def classify_records(records: DataFrame) -> DataFrame:
    """Decode each record and give its validation ``status`` and its ``raw`` text.

    Columns: topic, partition, offset, status, the five fields, raw, and the
    broker ``timestamp`` as ``broker_ts``.
    """
    base = records.select(
        *RECORD_ID,
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("raw"),
        "value",
    )
    decoded = decoded_fields(base, "value", (*RECORD_ID, "broker_ts", "raw"))
    return decoded.select(*RECORD_ID, quality.status().alias("status"), *MESSAGE_FIELDS, "raw", "broker_ts")


def valid_readings(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == quality.STATUS_VALID).select(*MESSAGE_FIELDS)


def rejected(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") != quality.STATUS_VALID).select(
        *RECORD_ID, "status", "raw", "broker_ts"
    )


def status_by_day(classified: DataFrame) -> DataFrame:
    """Records per UTC broker day and status, with each status' share of the day."""
    counts = classified.groupBy(utc_day("broker_ts").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("records")
    )
    # a day has at most four statuses: the window runs over the aggregated rows
    day_total = F.sum("records").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("records") / day_total)


def lateness(classified: DataFrame) -> DataFrame:
    """Seconds from event time (read as UTC) to broker time, floored, for valid records."""
    valid = classified.filter(F.col("status") == quality.STATUS_VALID)
    broker_us = F.unix_micros("broker_ts")
    event_us = ntz_epoch_seconds("timestamp") * 1_000_000
    seconds = F.floor((broker_us - event_us) / F.lit(1_000_000)).cast("long")
    return valid.select(
        *RECORD_ID,
        "latitude",
        "longitude",
        F.col("timestamp").alias("event_time"),
        seconds.alias("lateness_seconds"),
    )


def repeated_payloads(records: DataFrame) -> DataFrame:
    """Payloads whose exact bytes were sent by two or more records."""
    return (
        records.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_broker_ts"),
            F.max("timestamp").alias("last_broker_ts"),
        )
        .filter(F.col("copies") >= 2)
        .select(F.col("value").cast("string").alias("value"), "copies", "first_broker_ts", "last_broker_ts")
    )


def late_hours(classified: DataFrame) -> DataFrame:
    """Station hours that valid records reached at or after the hour had closed."""
    valid = classified.filter(F.col("status") == quality.STATUS_VALID)
    hour = hour_start("timestamp")
    late = utc_wall_clock("broker_ts") >= hour + one_hour()
    return (
        valid.groupBy("latitude", "longitude", hour.alias("ts"))
        .agg(
            F.count(F.when(late, F.lit(1))).alias("late_records"),
            F.count(F.lit(1)).alias("all_records"),
            F.max(F.when(late, F.col("broker_ts"))).alias("last_arrival"),
        )
        .filter(F.col("late_records") > 0)
    )
