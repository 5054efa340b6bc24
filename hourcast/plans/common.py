"""Helpers shared by the jobs: table loading and written snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hourcast.schemas import SCHEMAS
from hourcast.session import new_run_id, store_root
from hourcast.sources.tables import read_table


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, with its declared column types."""
    df = read_table(spark, tables_dir, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def store(spark: SparkSession, *parts: str) -> str:
    return os.path.join(store_root(spark), *parts)


def snapshot(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new snapshot of table ``name`` and read it back.

    The write materializes the result once (cutting lineage) and the
    returned frame reads the written files, so later actions do not
    recompute the job.
    """
    path = store(spark, "tables", name, f"snapshot={new_run_id()}")
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and full folder, whatever folder the job started in."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(at).toString()
