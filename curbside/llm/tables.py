"""Reading input tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.session import job_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` below ``root``: a Parquet file or a folder of them."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    The work before this point is done once, and a lost executor costs later
    steps only their own tasks.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
