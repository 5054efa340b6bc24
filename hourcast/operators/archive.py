"""Hourly archive documents: unnest parallel arrays into readings, and audit files.

An archive document holds a station's coordinates and three arrays aligned
by position (times, temperatures, humidities).  Each document is parsed with
a declared schema; a file's rows are produced by one generator call, so the
work spreads over files and scales with their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import quality
from hourcast.functions.codec import parse_archive, with_parsed
from hourcast.functions.quality import READING_FIELDS
from hourcast.functions.time import hour_start, parse_local_datetime

ARRAYS = ("time", "temperature_2m", "relative_humidity_2m")


def parse_documents(files: DataFrame, body: str = "body", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """``keep`` columns plus ``doc``, the parsed document, or null when unreadable."""
    docs = with_parsed(files, keep, "doc", parse_archive(body))
    return docs.withColumn("readable", F.col("doc").isNotNull())


def unnest(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One reading per array position, stamped with the document's own coordinates.

    Positions run to the longest array; a shorter array pads with null.  A
    missing array (or an unreadable document) gives no rows, as do three
    empty arrays.  No validation or deduplication happens here.
    """
    h = F.col("doc.hourly")
    complete = h["time"].isNotNull() & h["temperature_2m"].isNotNull() & h["relative_humidity_2m"].isNotNull()
    zipped = F.when(
        complete, F.arrays_zip(h["time"].alias("t"), h["temperature_2m"].alias("v"), h["relative_humidity_2m"].alias("u"))
    )
    rows = documents.select(
        *keep,
        F.col("doc.latitude").alias("latitude"),
        F.col("doc.longitude").alias("longitude"),
        F.explode(zipped).alias("p"),
    )
    return rows.select(
        *keep,
        parse_local_datetime(F.col("p.t")).alias("timestamp"),
        F.col("p.v").alias("temperature"),
        F.col("p.u").alias("humidity"),
        "latitude",
        "longitude",
    )


def file_report(files: DataFrame) -> DataFrame:
    """Per file: station, array lengths, first/last parsable time, nulls, status, duplicate."""
    docs = parse_documents(files, keep=("file_name", "body"))
    h = F.col("doc.hourly")
    readable = F.col("readable")

    def length(name):
        return F.when(readable & h[name].isNotNull(), F.size(h[name]))

    times = F.transform(h["time"], lambda t: parse_local_datetime(t))

    def nulls(name):
        return F.coalesce(F.size(F.filter(h[name], lambda x: x.isNull())), F.lit(0))

    n_time, n_temp, n_hum = length("time"), length("temperature_2m"), length("relative_humidity_2m")
    status = (
        F.when(~readable, F.lit("unreadable"))
        .when(n_time.isNull() | n_temp.isNull() | n_hum.isNull(), F.lit("missing_array"))
        .when(n_time == 0, F.lit("empty"))
        .when((n_time != n_temp) | (n_time != n_hum), F.lit("misaligned"))
        .otherwise(F.lit("ok"))
    )
    report = docs.select(
        "file_name",
        F.sha2(F.col("body"), 256).alias("_digest"),
        F.when(readable, F.col("doc.latitude")).alias("latitude"),
        F.when(readable, F.col("doc.longitude")).alias("longitude"),
        n_time.cast("int").alias("n_time"),
        n_temp.cast("int").alias("n_temperature"),
        n_hum.cast("int").alias("n_humidity"),
        F.when(readable, F.array_min(times)).alias("first_time"),
        F.when(readable, F.array_max(times)).alias("last_time"),
        F.when(readable, nulls("temperature_2m") + nulls("relative_humidity_2m")).cast("long").alias("null_values"),
        status.alias("status"),
    )
    # the least other file with the same body: the first name of the digest
    # group, or the second one for the first file itself
    by_digest = Window.partitionBy("_digest").orderBy("file_name")
    first = F.first("file_name").over(by_digest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    second = F.nth_value("file_name", 2).over(by_digest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    dup = F.when(F.col("file_name") == first, second).otherwise(first)
    return report.withColumn("duplicate_of", dup).drop("_digest")


def overlap_with_readings(archive_rows: DataFrame, readings: DataFrame) -> DataFrame:
    """Per file: distinct archive hours, and how many of them the readings table already holds.

    Both sides are reduced to distinct (station, hour) keys before a
    shuffle join on them; the hour in the key keeps a busy station spread out.
    """
    a = (
        archive_rows.filter(F.col("timestamp").isNotNull())
        .select("file_name", "latitude", "longitude", hour_start("timestamp").alias("h"))
        .distinct()
    )
    held = (
        readings.filter(F.col("timestamp").isNotNull())
        .select(
            F.col("latitude").alias("r_lat"),
            F.col("longitude").alias("r_lon"),
            hour_start("timestamp").alias("r_h"),
        )
        .distinct()
        .withColumn("held", F.lit(1))
    )
    joined = a.join(
        held,
        (a["latitude"] == held["r_lat"]) & (a["longitude"] == held["r_lon"]) & (a["h"] == held["r_h"]),
        "left",
    )
    return joined.groupBy("file_name", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count("held").alias("overlap_hours"),
    )


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with their first failing ``rule``) under the live rules."""
    status = quality.status()
    tagged = rows.withColumn("rule", status)
    return (
        tagged.filter(F.col("rule") == quality.STATUS_VALID).drop("rule"),
        tagged.filter(F.col("rule") != quality.STATUS_VALID),
    )


def as_readings(rows: DataFrame) -> DataFrame:
    return rows.select(*READING_FIELDS)
