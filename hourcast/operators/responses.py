"""Current-conditions responses landed by the poller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.codec import encode_message, parse_response, with_parsed
from hourcast.functions.time import utc_day


def flatten_current(responses: DataFrame) -> DataFrame:
    """One reading message per response whose body is a JSON object, whatever its status.

    ``timestamp`` is ``current.time`` as text; measures come from ``current``;
    coordinates from the top level.  Missing fields give null; no validation.
    ``value`` is the message JSON with every key present.
    """
    r = F.col("_doc")
    flat = with_parsed(responses, ["fetched_at"], "_doc", parse_response("body")).filter(r.isNotNull()).select(
        "fetched_at",
        r["current"]["time"].alias("timestamp"),
        r["current"]["temperature_2m"].alias("temperature"),
        r["current"]["relative_humidity_2m"].alias("humidity"),
        r["latitude"].alias("latitude"),
        r["longitude"].alias("longitude"),
    )
    return flat.withColumn(
        "value", encode_message("timestamp", "temperature", "humidity", "latitude", "longitude")
    )


def failures_by_day(responses: DataFrame) -> DataFrame:
    """Per UTC day of ``fetched_at``: responses, error statuses, bodies unusable at each level."""
    r = F.col("_doc")
    obj = r.isNotNull()
    cur = r["current"]
    no_current = obj & cur.isNull()
    incomplete = obj & (
        cur.isNull()
        | cur["time"].isNull()
        | cur["temperature_2m"].isNull()
        | cur["relative_humidity_2m"].isNull()
        | r["latitude"].isNull()
        | r["longitude"].isNull()
    )

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    parsed = with_parsed(responses, ["fetched_at", "status"], "_doc", parse_response("body"))
    return parsed.groupBy(utc_day("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        n(F.col("status") != 200).alias("error_status"),
        n(~obj).alias("not_json"),
        n(no_current).alias("no_current"),
        n(incomplete).alias("incomplete"),
    )
