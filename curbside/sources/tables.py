"""Declared schemas and readers of the raw input tables.

Schemas are declared, never inferred, so a batch read and a streaming read of
the same folder see the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

#: Landed broker records of the two topics, one row per delivery.
TRIP_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

#: Raw lines of historical trip CSV files.
TRIP_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

#: Export of the old available-cab index, one document per stored ping.
CAB_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("cab_id", T.StringType()),
    T.StructField("cab_location", POINT),
])

#: Export of the old assignment index.
ASSIGNMENT_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("cust_id", T.StringType()),
    T.StructField("cust_pickup_location", POINT),
    T.StructField("cust_dropoff_location", POINT),
    T.StructField("cab_id", T.StringType()),
    T.StructField("cab_location", POINT),
])

#: Request log of the web map front end.
MAP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("rider_id", T.StringType()),
    T.StructField("lat_text", T.StringType()),
    T.StructField("lon_text", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

SCHEMAS = {
    "trip_messages": TRIP_MESSAGES,
    "trip_files": TRIP_FILES,
    "cab_docs": CAB_DOCS,
    "assignment_docs": ASSIGNMENT_DOCS,
    "map_requests": MAP_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_stored(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """``columns`` (names and types) of a table that a job wrote in partitions.

    Such a table has no files, and so no schema of its own, if it got no rows;
    and Spark would otherwise guess the types of partition columns.
    """
    return spark.read.schema(columns).parquet(path).select(*T.StructType.fromDDL(columns).names)


#: Tables whose rows are parsed per row; worth spreading over every core.
PARSED_TABLES = {"trip_messages", "trip_files"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``root``.

    Parsing a landed table is CPU-bound.  When its files give fewer scan
    partitions than the cluster has cores (a small table written as a single
    row group), the rows are dealt round-robin over all cores first; a large
    table already splits into many partitions and is left alone.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    if name in PARSED_TABLES:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
