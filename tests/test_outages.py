"""Silences of live stations equal a plain query, whatever the order and size of batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hourcast.plans import streams
from hourcast.plans.common import load
from hourcast.streaming import outages
from tests.compare import assert_same_rows

CLASSIFIED = "status string, latitude double, longitude double, broker_ts timestamp"


def _at(minutes):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def _found(rows):
    minutes = lambda t: None if t is None else round((t.astimezone(dt.timezone.utc) - _at(0)).total_seconds() / 60)
    return sorted((r.latitude, minutes(r.silent_from), minutes(r.silent_until), r.rejected) for r in rows.collect())


def test_silences_equal_the_statement(spark, small_dir, duck_small):
    want = duck_small.execute(streams.STATION_OUTAGES_SQL).df()
    assert len(want) and want.rejected.sum() > 0
    assert_same_rows(streams.station_outages(spark, small_dir).toPandas(), want)


def test_batches_in_any_order_and_replayed(spark):
    rows = [
        ("valid", 1.0, 2.0, _at(10)),
        ("missing", 1.0, 2.0, _at(5)),  # before the station's first valid record
        ("humidity", 1.0, 2.0, _at(50)),  # in the slot where the silence starts
        ("missing", 1.0, 2.0, _at(70)),  # in a slot without valid records
        ("missing", 1.0, 2.0, _at(130)),
        ("valid", 1.0, 2.0, _at(140)),
        ("temperature", 1.0, 2.0, _at(145)),  # between valid records of one slot
        ("valid", 1.0, 2.0, _at(150)),
        ("valid", 1.0, 2.0, _at(210)),  # exactly an hour later
        ("missing", 1.0, None, _at(230)),
        ("valid", 3.0, 4.0, _at(200)),
        ("missing", 3.0, 4.0, _at(255)),
        ("missing", None, None, _at(261)),  # the newest record of all belongs to no station
    ]
    want = [(1.0, 10, 140, 3), (3.0, 200, None, 1)]
    make = lambda part: spark.createDataFrame(part, CLASSIFIED)
    for parts in ([rows], [rows[7:], rows[:7]], [rows[::3], rows[1::3], [], rows[2::3]]):
        path = tempfile.mkdtemp(prefix="hourcast-outages-")
        for i, part in enumerate(parts):
            for _ in range(2):
                outages.silence_handler(path)(make(part), i)
        assert _found(outages.silences(spark, path)) == want


def test_silence_is_reported_once_while_it_lasts(spark):
    path = tempfile.mkdtemp(prefix="hourcast-outages-")
    batches = [
        [("valid", 1.0, 2.0, _at(0)), ("valid", 3.0, 4.0, _at(30))],
        [("valid", 3.0, 4.0, _at(61))],
        [("valid", 3.0, 4.0, _at(100))],
        [("valid", 1.0, 2.0, _at(110))],
    ]
    seen = []
    for i, batch in enumerate(batches):
        outages.silence_handler(path)(spark.createDataFrame(batch, CLASSIFIED), i)
        seen.append([(r.latitude, r.batch) for r in outages.reported_silences(spark, path).collect()])
    assert seen == [[], [(1.0, 1)], [(1.0, 1)], [(1.0, 1)]]
    assert _found(outages.silences(spark, path)) == [(1.0, 0, 110, 0)]


def test_empty_topic(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="hourcast-topic-")
    load(spark, small_dir, "topic_records").limit(0).write.parquet(os.path.join(folder, "topic_records.parquet"))
    assert streams.station_outages(spark, folder).count() == 0
    assert streams.stream_hourly_means(spark, folder).count() == 0
