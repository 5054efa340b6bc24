"""The message topic: Kafka when a broker is given, or a folder of landed records.

Messages are unkeyed UTF-8 JSON.  With a broker list the Kafka source and
sink are used (the ``spark-sql-kafka`` package must be on the classpath);
without one, a folder stands in for the topic: records are Parquet files
with the Kafka record columns, read as a file stream in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.schemas import TOPIC_RECORDS
from hourcast.session import new_run_id
from hourcast.sources.tables import append_batch


def read_topic_stream(
    spark: SparkSession,
    topic: str | None,
    brokers: str | None = None,
    folder: str | None = None,
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming frame of topic records (Kafka record columns, ``value`` binary).

    A first start with Kafka skips earlier messages unless
    ``starting_offsets="earliest"``; a restart resumes from the checkpoint.
    """
    if brokers:
        if topic is None:
            raise ValueError("a topic is required with Kafka")
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
        )
    if folder is None:
        raise ValueError("either brokers or folder is required")
    reader = spark.readStream.schema(TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    return stream if topic is None else stream.filter(F.col("topic") == topic)


def publish_messages(
    values: DataFrame,
    topic: str,
    brokers: str | None = None,
    folder: str | None = None,
    batch_id: str | None = None,
) -> None:
    """Send each ``value`` (JSON text) as an unkeyed UTF-8 message to ``topic``.

    With a folder, the batch lands as records of the topic; writing the same
    ``batch_id`` again replaces that batch instead of sending it twice.
    Without a ``batch_id``, every call is a batch of its own.
    """
    payload = values.select(F.col("value").cast("binary").alias("value"))
    if brokers:
        (
            payload.write.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("topic", topic)
            .save()
        )
        return
    if folder is None:
        raise ValueError("either brokers or folder is required")
    records = payload.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.current_timestamp().alias("timestamp"),
    )
    append_batch(records, folder, batch_id or new_run_id("batch"))
