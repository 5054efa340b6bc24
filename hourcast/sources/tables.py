"""Tables as folders of Parquet, or JDBC tables, with replay-safe appends.

The readings table and the logs are append-only bags.  A plain append would
duplicate rows whenever a job or micro-batch is replayed, so every append is
tagged with a ``batch`` id and written with dynamic partition overwrite: the
same batch written twice leaves one copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if not name.endswith(".parquet") else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table ``<root>/<name>.parquet``, optionally projected."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def store_path(store: str, name: str) -> str:
    return os.path.join(store, name)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def append_batch(df: DataFrame, path: str, batch_id: str) -> None:
    """Append ``df`` as batch ``batch_id``; rewriting the same batch replaces it.

    The write overwrites only the ``batch=<id>`` partition, so a replayed
    batch (a restarted stream, a re-run backfill with the same id) adds
    nothing, while different batches accumulate.
    """
    (
        df.withColumn(BATCH_COL, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, batch_ids: list[str] | None = None) -> DataFrame:
    """Read an appended table, optionally only some batches (pruned by partition)."""
    df = spark.read.parquet(path)
    if batch_ids is not None:
        df = df.filter(F.col(BATCH_COL).isin(batch_ids))
    return df


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str],
    partition_column: str | None = None,
    lower: int | str | None = None,
    upper: int | str | None = None,
    partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in parallel ranges of ``partition_column``, projected.

    Zoneless database timestamps load as ``timestamp_ntz``.
    """
    opts = dict(properties or {})
    opts.update({"url": url, "dbtable": table, "preferTimestampNTZ": "true"})
    if partition_column is not None:
        opts.update(
            {
                "partitionColumn": partition_column,
                "lowerBound": str(lower),
                "upperBound": str(upper),
                "numPartitions": str(partitions),
            }
        )
    return spark.read.format("jdbc").options(**opts).load().select(*columns)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append to a database table, creating it when missing."""
    opts = dict(properties or {})
    opts.update({"url": url, "dbtable": table})
    df.write.format("jdbc").mode("append").options(**opts).save()
