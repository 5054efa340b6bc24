"""Streaming jobs over the landed topic records.

Each job reads the topic-record table as a file stream (every record is new
to a fresh checkpoint), runs until the available records are drained, and
returns what its sink holds.  With a broker list, the same handlers run on
the Kafka source unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hourcast.plans.common import load, store
from hourcast.plans.ingest import VALIDATE_MESSAGES_SQL
from hourcast.session import new_run_id
from hourcast.sources.topic import read_topic_stream
from hourcast.streaming import aggregates as agg
from hourcast.streaming import ingest, outages
from hourcast.streaming.merge import read_merged

# A stream takes a plain path for a folder; a pattern, even of one name, may match a file or a folder.
TOPIC_TABLE = "topic_records.parque[t]"


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic-record table of ``tables_dir``, one file or a folder of them, as a stream source."""
    return read_topic_stream(spark, None, folder=os.path.join(tables_dir, TOPIC_TABLE))


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_into(spark: SparkSession, records: DataFrame, stream: str, checkpoint: str) -> DataFrame:
    """Run the ingest stream to the end of its input; return everything it appended."""
    readings = store(spark, "readings")
    q = ingest.start_ingest(records, readings, store(spark, "quarantine_messages"), checkpoint, stream)
    _drain(q)
    return ingest.stream_rows(spark, readings, stream)


def stream_ingest(
    spark: SparkSession, tables_dir: str, brokers: str | None = None, topic: str | None = None
) -> DataFrame:
    """Decode, validate and append live topic messages to the readings table, as a stream.

    With a Kafka broker list, all messages that ``topic`` holds are read instead of the landed ones.
    """
    stream = new_run_id("ingest")
    if brokers:
        records = read_topic_stream(spark, topic, brokers=brokers, starting_offsets="earliest")
    else:
        records = topic_stream(spark, tables_dir)
    return ingest_into(spark, records, stream, store(spark, "checkpoints", stream))


def _aggregate_stream(spark, tables_dir, kind, handler_factory):
    run = new_run_id(kind)
    table = store(spark, "streams", run, kind)
    classified = ingest.classify_stream(topic_stream(spark, tables_dir))
    q = ingest.run_stream(classified, handler_factory(table), store(spark, "checkpoints", run))
    _drain(q)
    return read_merged(spark, table)


def stream_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station hourly means of valid live messages, kept current per micro-batch."""
    return agg.hourly_means_view(_aggregate_stream(spark, tables_dir, "hourly", agg.hourly_handler))


def stream_latest_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's newest valid live reading, kept current per micro-batch."""
    return agg.latest_view(_aggregate_stream(spark, tables_dir, "latest", agg.latest_handler))


def stream_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live record counts per UTC broker day and validation status, with shares."""
    return agg.status_view(_aggregate_stream(spark, tables_dir, "status", agg.status_handler))


def hourly_series_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly means of readings, then live ingested rows merged in by key.

    The stored table is seeded from the readings table (batch 0); the ingest
    stream then folds each micro-batch's valid rows into only the hours it
    touches.
    """
    run = new_run_id("upsert")
    table = store(spark, "streams", run, "hourly")
    agg.hourly_table(table).merge(agg.hourly_partials(load(spark, tables_dir, "readings")), 0)
    classified = ingest.classify_stream(topic_stream(spark, tables_dir))
    q = ingest.run_stream(classified, agg.hourly_handler(table, first_batch=1), store(spark, "checkpoints", run))
    _drain(q)
    return agg.hourly_means_view(read_merged(spark, table))


def station_outages(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    """Times of over ``minutes`` in which a live station sent nothing, or only unusable readings.

    The stream also reports each silence while it lasts; see
    :func:`hourcast.streaming.outages.reported_silences`.
    """
    run = new_run_id("outages")
    tables = store(spark, "streams", run)
    classified = ingest.classify_stream(topic_stream(spark, tables_dir))
    _drain(ingest.run_stream(classified, outages.silence_handler(tables, minutes), store(spark, "checkpoints", run)))
    return outages.silences(spark, tables, minutes)


# DuckDB statement of the same result, over views named after the tables.
STATION_OUTAGES_SQL = f"""
WITH r AS (
  SELECT v.status, v.latitude, v.longitude, t."timestamp" AS broker_ts
  FROM ({VALIDATE_MESSAGES_SQL}) v JOIN topic_records t USING (topic, "partition", "offset")),
s AS (
  SELECT latitude, longitude, broker_ts AS silent_from,
         lead(broker_ts) OVER (PARTITION BY latitude, longitude ORDER BY broker_ts) AS silent_until
  FROM r WHERE status = 'valid'),
o AS (
  SELECT * FROM s
  WHERE epoch_us(coalesce(silent_until, (SELECT max("timestamp") FROM topic_records))) - epoch_us(silent_from) > 3600000000)
SELECT o.latitude, o.longitude, silent_from, silent_until, count(r.status) AS rejected
FROM o LEFT JOIN r ON r.status <> 'valid' AND r.latitude = o.latitude AND r.longitude = o.longitude
  AND r.broker_ts > silent_from AND (silent_until IS NULL OR r.broker_ts < silent_until)
GROUP BY ALL
"""
