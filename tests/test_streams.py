"""Streaming jobs equal their batch counterparts, and replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hourcast.operators import hourly, messages
from hourcast.operators import readings as rd
from hourcast.plans import streams
from hourcast.sources.topic import read_topic_stream
from hourcast.plans.common import load
from hourcast.streaming import aggregates as agg
from hourcast.streaming import ingest
from hourcast.streaming.merge import SUM, MergedTable, partition_folders, read_merged
from tests.compare import assert_same_rows


def _valid_live(spark, tables_dir):
    return messages.valid_readings(messages.classify_records(load(spark, tables_dir, "topic_records")))


def _same_bag(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_stream_ingest_equals_batch(spark, small_dir):
    _same_bag(streams.stream_ingest(spark, small_dir), _valid_live(spark, small_dir))


def test_topic_table_of_several_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="hourcast-topic-")
    load(spark, small_dir, "topic_records").repartition(3).write.parquet(os.path.join(folder, "topic_records.parquet"))
    _same_bag(streams.stream_ingest(spark, folder), _valid_live(spark, small_dir))


def test_replayed_batch_adds_nothing(spark, small_dir):
    work = tempfile.mkdtemp(prefix="hourcast-replay-")
    readings, quarantine = os.path.join(work, "readings"), os.path.join(work, "quarantine")
    batch = messages.classify_records(load(spark, small_dir, "topic_records"))
    handle = ingest.ingest_handler(readings, quarantine, "s")
    handle(batch, 0)
    handle(batch, 0)
    assert ingest.stream_rows(spark, readings, "s").count() == _valid_live(spark, small_dir).count()
    handle(batch, 1)
    assert ingest.stream_rows(spark, readings, "s").count() == 2 * _valid_live(spark, small_dir).count()


def test_stream_hourly_means_equal_batch(spark, small_dir):
    got = streams.stream_hourly_means(spark, small_dir).toPandas()
    want = hourly.resample_hourly(_valid_live(spark, small_dir)).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_stream_latest_and_counts_equal_batch(spark, small_dir):
    got = streams.stream_latest_conditions(spark, small_dir).toPandas()
    want = rd.latest_valid(_valid_live(spark, small_dir)).toPandas()
    assert_same_rows(got[list(want.columns)], want)
    counts = streams.stream_reject_counts(spark, small_dir).toPandas()
    batch = messages.status_by_day(messages.classify_records(load(spark, small_dir, "topic_records"))).toPandas()
    assert_same_rows(counts[list(batch.columns)], batch)


def test_upsert_equals_means_over_union(spark, small_dir):
    got = streams.hourly_series_upsert(spark, small_dir).toPandas()
    union = load(spark, small_dir, "readings").unionByName(_valid_live(spark, small_dir))
    want = hourly.resample_hourly(union).toPandas()
    assert_same_rows(got[list(want.columns)], want, rel=1e-9, abs_tol=1e-9)


def _files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merge_rewrites_only_touched_days(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="hourcast-merge-"), "hourly")
    table, live = agg.hourly_table(path), _valid_live(spark, small_dir)
    readings = load(spark, small_dir, "readings")
    table.merge(agg.hourly_partials(readings), 0)
    before = partition_folders(spark, path)
    files = {p: _files(f) for p, f in before.items()}
    day = live.agg(F.max(F.to_date("timestamp"))).head()[0]
    late = agg.hourly_partials(live.filter(F.to_date("timestamp") == day))
    table.merge(late, 1)
    after = partition_folders(spark, path)
    assert {p for p in after if after[p] != before.get(p)} == {str(day)}
    assert all(_files(after[p]) == files[p] for p in before if p != str(day))
    once = read_merged(spark, path).toPandas()
    table.merge(late, 1)
    agg.hourly_table(path).merge(late, 0)
    assert_same_rows(read_merged(spark, path).toPandas(), once)


@pytest.mark.parametrize("step", ["_write_partitions", "_write_version", "version without its mark", "_delete"])
def test_crash_while_merging_loses_no_hour(spark, monkeypatch, step):
    path = os.path.join(tempfile.mkdtemp(prefix="hourcast-crash-"), "counts")
    make = lambda: MergedTable(path, ["status"], "day", {"records": SUM})
    rows = lambda *r: spark.createDataFrame([(s, dt.date(2024, 1, d), n) for s, d, n in r], "status string, day date, records long")
    make().merge(rows(("valid", 1, 5), ("missing", 2, 1)), 0)
    update, table = rows(("valid", 1, 2), ("valid", 3, 4)), make()

    def crash(*_):
        raise RuntimeError("the job died")

    with monkeypatch.context() as patch:
        if step.startswith("_"):
            patch.setattr(table, step, crash)
            with pytest.raises(RuntimeError):
                table.merge(update, 1)
        else:
            table.merge(update, 1)
            os.remove(os.path.join(path, "versions", "batch=1", "_SUCCESS"))
    stored = lambda: {(r.status, r.day.day): r.records for r in read_merged(spark, path).collect()}
    old, new = {("valid", 1): 5, ("missing", 2): 1}, {("valid", 1): 7, ("missing", 2): 1, ("valid", 3): 4}
    assert stored() == (new if step == "_delete" else old)
    make().merge(update, 1)
    assert stored() == new


def test_hourly_stream_restart_after_crash_does_not_double_count(spark, small_dir):
    records = load(spark, small_dir, "topic_records")
    cut = records.selectExpr("percentile_approx(unix_micros(timestamp), 0.5)").first()[0]
    work = tempfile.mkdtemp(prefix="hourcast-restart-")
    landing, checkpoint = os.path.join(work, "landing"), os.path.join(work, "checkpoint")
    table = os.path.join(work, "hourly")
    groups = [records.filter(F.unix_micros("timestamp") <= cut), records.filter(F.unix_micros("timestamp") > cut)]
    for i, group in enumerate(groups):
        group.write.parquet(os.path.join(landing, f"group-{i}"))
        source = read_topic_stream(spark, None, folder=os.path.join(landing, "*"))
        q = ingest.run_stream(ingest.classify_stream(source), agg.hourly_handler(table), checkpoint)
        q.awaitTermination()
        if i == 0:
            # as if the job died after writing its last micro-batch but before committing it
            commits = os.path.join(checkpoint, "commits")
            last = max(int(f) for f in os.listdir(commits) if f.isdigit())
            for name in (str(last), f".{last}.crc"):
                if os.path.exists(os.path.join(commits, name)):
                    os.remove(os.path.join(commits, name))
    got = agg.hourly_means_view(read_merged(spark, table)).toPandas()
    want = hourly.resample_hourly(_valid_live(spark, small_dir)).toPandas()
    assert_same_rows(got[list(want.columns)], want)
