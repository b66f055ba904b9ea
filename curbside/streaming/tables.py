"""Idempotent micro-batch outputs.

Every micro-batch writes into its own ``epoch=<id>`` folder with overwrite, so
a micro-batch that is retried after a failure replaces exactly what it wrote
before.  Versioned snapshots (``version=<n>``) hold state that is replaced as a
whole, such as the current fleet; readers take the newest complete version,
the one whose ``_SUCCESS`` marker the Parquet writer left after committing.
File checks go through Hadoop's file system API, so the same code works on
local disks and on shared cluster storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, path: str) -> list:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by: list | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/epoch={epoch}")


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch outputs below ``path`` (empty when there are none).

    ``schema`` may name partition columns, among them ``epoch``.
    """
    if not any(n.startswith("epoch=") for n in _children(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*spark.createDataFrame([], schema).columns)


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """The newest complete version; with ``below``, the newest older than that one."""
    done = [int(n.split("=", 1)[1]) for n in _children(spark, path)
            if n.startswith("version=") and _exists(spark, f"{path}/{n}/_SUCCESS")]
    return max((v for v in done if below is None or v < below), default=None)


def write_snapshot(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/version={version}")


def read_snapshot(spark: SparkSession, path: str, schema: str, version: int | None = None) -> DataFrame:
    v = latest_version(spark, path) if version is None else version
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={v}")


def read_before(spark: SparkSession, path: str, schema: str, version: int) -> DataFrame:
    """The state that ``version`` builds on, also when that version was written before and is retried."""
    before = latest_version(spark, path, below=version)
    return spark.createDataFrame([], schema) if before is None else read_snapshot(spark, path, schema, before)
