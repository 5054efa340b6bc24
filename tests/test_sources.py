"""Table sources and sinks: replay-safe appends, JDBC round trip, file-backed topic."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from hourcast.schemas import READINGS
from hourcast.sources.tables import append_batch, append_jdbc, read_batches, read_jdbc
from hourcast.sources.topic import publish_messages, read_topic_stream

ROWS = [
    (dt.datetime(2024, 1, 1, 0, 5), 10.0, 50.0, 1.0, 2.0),
    (dt.datetime(2024, 1, 1, 0, 5), 10.0, 50.0, 1.0, 2.0),
    (dt.datetime(2024, 1, 1, 1, 0), None, 55.0, 1.0, 2.0),
]


def test_append_batch_replaces_a_replayed_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="hourcast-append-"), "readings")
    df = spark.createDataFrame(ROWS, READINGS)
    append_batch(df, path, "b1")
    append_batch(df, path, "b1")
    assert read_batches(spark, path).count() == 3
    append_batch(df, path, "b2")
    assert read_batches(spark, path).count() == 6
    assert read_batches(spark, path, ["b2"]).count() == 3


def test_jdbc_round_trip_with_partitioned_read(spark):
    # an embedded, in-memory Derby database inside the Spark JVM: no server, no port
    url = "jdbc:derby:memory:hourcast_test;create=true"
    df = spark.createDataFrame(ROWS, READINGS).withColumn("id", F.monotonically_increasing_id())
    append_jdbc(df, url, "readings_test")
    append_jdbc(df, url, "readings_test")
    back = read_jdbc(spark, url, "readings_test", ["id", "temperature", "humidity"], "id", 0, 10, 2)
    assert back.count() == 6
    assert sorted(r.humidity for r in back.collect()) == [50.0, 50.0, 50.0, 50.0, 55.0, 55.0]


def test_folder_topic_publish_and_stream(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="hourcast-topic-"), "topic")
    values = spark.createDataFrame([('{"timestamp": "2024-01-01T00:00"}',), ("{}",)], "value string")
    publish_messages(values, "weather", folder=folder, batch_id="p1")
    publish_messages(values, "weather", folder=folder, batch_id="p1")
    stream = read_topic_stream(spark, "weather", folder=folder)
    q = stream.writeStream.format("memory").queryName("topic_probe").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.sql("select cast(value as string) v, key from topic_probe").collect()
    assert sorted(r.v for r in got) == ['{"timestamp": "2024-01-01T00:00"}', "{}"]
    assert all(r.key is None for r in got)


def test_archive_files_read_with_declared_schema(spark):
    import json

    from hourcast.operators import archive
    from hourcast.sources.archive import read_archive

    folder = tempfile.mkdtemp(prefix="hourcast-archive-")
    doc = {"latitude": 1.5, "longitude": 2.5, "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "temperature_2m": [3, None], "relative_humidity_2m": [70, 71]}}
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump(doc, f, indent=2)
    rows = archive.unnest(read_archive(spark, folder)).orderBy("timestamp").collect()
    assert [(r.temperature, r.humidity, r.latitude) for r in rows] == [(3.0, 70.0, 1.5), (None, 71.0, 1.5)]


def test_validation_steps(spark):
    from hourcast.operators.validation import drop_incomplete, filter_ranges, validate

    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), -50.0, 0.0, 1.0, 2.0), (dt.datetime(2024, 1, 1), 60.01, 50.0, 1.0, 2.0),
         (dt.datetime(2024, 1, 1), float("nan"), 50.0, 1.0, 2.0), (None, 10.0, 50.0, 1.0, 2.0)],
        READINGS,
    )
    assert drop_incomplete(df).count() == 3
    assert filter_ranges(df).count() == 2
    assert validate(df).count() == 1
