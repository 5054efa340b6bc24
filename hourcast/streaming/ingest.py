"""The live ingest stream: decode, validate, and append to the readings table.

Micro-batches are written with ``foreachBatch``: valid readings to the
readings table and rejected records (status and raw text) to a quarantine
table, each as the partition of its stream and batch id, overwritten
dynamically.  A micro-batch replayed after a crash (written, but not yet
recorded in the checkpoint's commit log) therefore replaces its own rows
instead of adding them twice, and the checkpoint makes a restart read only
records after the committed offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourcast.operators import messages
from hourcast.sources.tables import BATCH_COL, append_batch, read_batches


def batch_tag(stream: str, batch_id: int) -> str:
    return f"{stream}-{batch_id:010d}"


def classify_stream(records: DataFrame) -> DataFrame:
    """Decode and classify a stream of topic records (stateless, per record)."""
    return messages.classify_records(records)


def run_stream(
    classified: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` stream; ``available_now`` drains what is there and stops."""
    w = classified.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def ingest_handler(readings_path: str, quarantine_path: str, stream: str) -> Callable[[DataFrame, int], None]:
    """The micro-batch writer: valid rows to readings, rejects to quarantine, both replay-safe."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(stream, batch_id)
        batch = batch.persist()
        try:
            append_batch(messages.valid_readings(batch), readings_path, tag)
            append_batch(messages.rejected(batch), quarantine_path, tag)
        finally:
            batch.unpersist()

    return handle


def start_ingest(
    records: DataFrame,
    readings_path: str,
    quarantine_path: str,
    checkpoint: str,
    stream: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Continuously append the valid readings of a topic-record stream to the readings table."""
    return run_stream(
        classify_stream(records),
        ingest_handler(readings_path, quarantine_path, stream),
        checkpoint,
        available_now=available_now,
    )


def stream_rows(spark: SparkSession, readings_path: str, stream: str) -> DataFrame:
    """Everything a stream has appended to the readings table, all of its batches."""
    return read_batches(spark, readings_path).filter(F.col(BATCH_COL).startswith(f"{stream}-")).drop(BATCH_COL)
