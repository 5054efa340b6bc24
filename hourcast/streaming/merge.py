"""Tables that batches of updates are merged into by key, whole versions at a time.

Running aggregates kept outside Spark's state store (hourly means, latest
conditions, status counts) are stored as mergeable partial values: sums and
counts, maxima or minima.  A batch reads and rewrites only the partitions with keys
that it touches.  Their new files lie beside the old ones, and a version, a
small table that names the folder of every partition, is written last.  A
version counts once it is complete, so a crash at any point leaves the one
before it whole, and a batch that the current version has changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUM = "sum"
MAX = "max"
MIN = "min"
COMBINE = {SUM: F.sum, MAX: F.max, MIN: F.min}

FOLDER = "_part"
VERSION = "batch="


def _file_system(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def current_version(spark: SparkSession, path: str) -> int | None:
    """The number of the last batch that the table at ``path`` holds; None if there is no table."""
    fs, at = _file_system(spark, f"{path}/versions")
    if not fs.exists(at):
        return None
    found = [str(s.getPath()) for s in fs.listStatus(at)]
    complete = [f for f in found if fs.exists(_file_system(spark, f"{f}/_SUCCESS")[1])]
    return max((int(f.rsplit(VERSION, 1)[1]) for f in complete), default=None)


def partition_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that the current version names for each partition, one entry for each."""
    version = current_version(spark, path)
    return {} if version is None else dict(map(tuple, spark.read.parquet(f"{path}/versions/{VERSION}{version}").collect()))


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the current version."""
    return spark.read.parquet(*partition_folders(spark, path).values())


class MergedTable:
    """The table at ``path``, with one row for each combination of ``keys``.

    ``partition`` is a column that follows from the keys, a date or a whole
    number.  ``values`` maps each value column to how it combines: ``"sum"``
    adds, ``"max"`` keeps the greater and ``"min"`` the smaller (structs compare field by field).
    """

    def __init__(self, path: str, keys: Sequence[str], partition: str, values: dict[str, str]):
        if unknown := set(values.values()) - set(COMBINE):
            raise ValueError(f"unknown ways to combine: {unknown}")
        self.path, self.keys, self.partition, self.values = path, list(keys), partition, values
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def merge(self, updates: DataFrame, batch: int) -> None:
        """Fold ``updates`` (one row per key) in as ``batch``; later batches have greater numbers."""
        spark = updates.sparkSession
        version = current_version(spark, self.path)
        if version is not None and version >= batch:
            return
        # written first: both the touched partitions and the join read it
        staged = os.path.join(self.path, "updates", uuid.uuid4().hex)
        updates.select(*self.keys, self.partition, *self.values).withColumn(FOLDER, F.col(self.partition).cast("string")).write.parquet(staged)
        new = spark.read.parquet(staged)
        before = partition_folders(spark, self.path)
        touched = [r[0] for r in new.select(FOLDER).distinct().collect()]
        replaced = {p: before[p] for p in touched if p in before}
        if replaced:
            new = new.unionByName(spark.read.parquet(*replaced.values()).withColumn(FOLDER, F.col(self.partition).cast("string")))
        combine = [COMBINE[how](c).alias(c) for c, how in self.values.items()]
        merged = new.groupBy(*self.keys, self.partition, FOLDER).agg(*combine)
        # a table without rows has an empty partition, for its columns
        after = before | (self._write_partitions(merged, touched) if touched or not before else {})
        self._write_version(spark, after, batch)
        self._delete(spark, [staged, *self._replaced])
        # whoever still reads the version before finds its files until the next batch
        self._replaced = [f for f in replaced.values() if f in self._made]
        self._made.update(after[p] for p in touched)

    def _write_partitions(self, merged: DataFrame, touched: list[str]) -> dict[str, str]:
        folder = os.path.join(self.path, "data", uuid.uuid4().hex)
        if not touched:
            merged.drop(FOLDER).write.parquet(folder)
            return {"": folder}
        merged.hint("rebalance", FOLDER).write.partitionBy(FOLDER).parquet(folder)
        return {p: f"{folder}/{FOLDER}={p}" for p in touched}

    def _write_version(self, spark: SparkSession, folders: dict[str, str], batch: int) -> None:
        rows = spark.createDataFrame(list(folders.items()), "part string, folder string")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/{VERSION}{batch}")

    def _delete(self, spark: SparkSession, folders: list[str]) -> None:
        """Delete folders that this object has written."""
        for folder in folders:
            fs, at = _file_system(spark, folder)
            fs.delete(at, True)
