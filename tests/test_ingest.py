"""Message, archive and response jobs against their DuckDB statements, plus edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hourcast.functions.codec import decode_message
from hourcast.operators import archive, messages


BASE = {"timestamp": "2025-01-06T14:00", "temperature": 12.5, "humidity": 70, "latitude": 36.5, "longitude": 10.25}


def _msg(**change):
    m = dict(BASE)
    m.update(change)
    return json.dumps(m)


# Hand-made message bodies, some deliberately broken, to exercise decoding.
MESSAGE_CASES = [
    (_msg(), "valid"),
    (_msg(temperature=-50, humidity=0), "valid"),
    (_msg(temperature=60, humidity=100), "valid"),
    (_msg(latitude=999), "valid"),
    (_msg(extra="ignored"), "valid"),
    (_msg(temperature=60.01), "temperature"),
    (_msg(humidity=-0.5), "humidity"),
    (_msg(latitude=None), "missing"),
    (_msg(temperature="12.5"), "missing"),
    (_msg(temperature="NaN"), "temperature"),
    (_msg(timestamp="junk"), "missing"),
    (_msg(timestamp="2025-13-45T99:00"), "missing"),
    (_msg(timestamp="2025-01-06T14:00:30"), "valid"),
    ('{"timestamp": "2025-01-06T14:00", "temperature": NaN, "humidity": 70, "latitude": 1, "longitude": 2}', "temperature"),
    ("{oops", "missing"),
    ("", "missing"),
    ("null", "missing"),
    ("[]", "missing"),
    ("﻿" + _msg(), "missing"),
]


def test_message_rules(spark):
    rows = [("t", 0, i, dt.datetime(2025, 1, 6, 15), 0, None, body.encode()) for i, (body, _) in enumerate(MESSAGE_CASES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, key binary, value binary")
    got = {r.offset: r.status for r in messages.classify_records(df).collect()}
    assert got == {i: s for i, (_, s) in enumerate(MESSAGE_CASES)}
    whole = spark.createDataFrame([(b'{"humidity": 70}',)], "value binary").select(decode_message("value").alias("m"))
    assert whole.collect()[0].m.humidity == 70.0


def test_archive_edge_cases(spark):
    # made-up archive documents, one deliberately not JSON
    docs = [
        ("a", json.dumps({"latitude": 1.0, "longitude": 2.0, "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"], "temperature_2m": [1, 2, None], "relative_humidity_2m": [50, 60]}})),
        ("b", json.dumps({"latitude": 3.0, "longitude": 4.0, "hourly": {"time": ["2024-01-01T00:00"], "temperature_2m": [1.5]}})),
        ("c", json.dumps({"latitude": 5.0, "longitude": 6.0, "hourly": {"time": [], "temperature_2m": [], "relative_humidity_2m": []}})),
        ("d", "{not json"),
    ]
    files = spark.createDataFrame(docs, "file_name string, body string")
    rows = archive.unnest(archive.parse_documents(files), keep=("file_name",)).orderBy("timestamp").collect()
    assert [(r.file_name, r.temperature, r.humidity, r.latitude) for r in rows] == [
        ("a", 1.0, 50.0, 1.0),
        ("a", 2.0, 60.0, 1.0),
        ("a", None, None, 1.0),
    ]
    report = {r.file_name: r.status for r in archive.file_report(files).collect()}
    assert report == {"a": "misaligned", "b": "missing_array", "c": "empty", "d": "unreadable"}


def test_response_flattening(spark):
    # made-up poller responses, including error pages and an empty body
    bodies = [
        (200, json.dumps({"latitude": 1.0, "longitude": 2.0, "current": {"time": "2025-10-01T00:15", "temperature_2m": 3.5, "relative_humidity_2m": 80}})),
        (200, json.dumps({"latitude": None, "longitude": 2.0, "current": {"time": "2025-10-01T00:30", "temperature_2m": None}})),
        (500, json.dumps({"error": True, "reason": "made up for the test"})),
        (502, "<html>bad gateway</html>"),
        (200, ""),
    ]
    df = spark.createDataFrame([(dt.datetime(2025, 10, 1), s, b) for s, b in bodies], "fetched_at timestamp, status int, body string")
    from hourcast.operators.responses import failures_by_day, flatten_current

    flat = flatten_current(df).collect()
    assert len(flat) == 3
    values = [json.loads(r.value) for r in flat]
    assert all(set(v) == {"timestamp", "temperature", "humidity", "latitude", "longitude"} for v in values)
    f = failures_by_day(df).collect()[0]
    assert (f.responses, f.error_status, f.not_json, f.no_current, f.incomplete) == (5, 2, 2, 1, 2)


def test_text_around_a_json_object_is_not_a_message(spark):
    good = '{"temperature": 1.5}'
    texts = [good, f" {good}\n", f"{good} more", good + good, f"{good},{good}", f"[{good}]", "null", "", f"{good},{{}}] more", f'{good},{{"end of text":0}}] more']
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select(decode_message("value")["temperature"]).collect()
    assert [r[0] for r in rows] == [1.5, 1.5, *[None] * 8]
