"""Landing, decoding and validating the raw broker records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.session import job_dir
from curbside.sources import messages as M
from curbside.sources.tables import read_stored, read_table

#: Columns of the landed trips table and the quarantine, as returned.
LANDED = ("topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, batch_id long, id string, "
          "pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double, total_amount decimal(10,2), "
          "reject_reason string")
LANDED_COLUMNS = [column.split()[0] for column in LANDED.split(", ")]


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_messages")


def decode_trip_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed record: 20 typed fields and a reject reason."""
    return M.decode_trip_messages(_raw(spark, root))


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: distinct records that decoding rejects, with raw value and reason."""
    return M.rejected_messages(_raw(spark, root))


def dedupe_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per broker record with the number of times it was delivered."""
    raw = _raw(spark, root)
    return (raw.groupBy(*M.RECORD_KEY, "kafka_ts", "msg_key", "value")
            .agg(F.count("*").cast("int").alias("copies")))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records and redelivered copies per topic and decode outcome."""
    raw = _raw(spark, root)
    copies = raw.groupBy(*M.RECORD_KEY).agg(F.count("*").alias("n"))
    decoded = M.decode_trip_messages(raw).select(
        *M.RECORD_KEY, F.coalesce("reject_reason", F.lit("clean")).alias("outcome"))
    return (decoded.join(copies, M.RECORD_KEY).groupBy("topic", "outcome")
            .agg(F.count("*").alias("records"), (F.sum("n") - F.count("*")).alias("copies")))


def cab_pings(spark: SparkSession, root: str) -> DataFrame:
    """Clean cab pings with arrival order ``seq`` and 2-second round ``batch_id``."""
    return M.cab_pings(_raw(spark, root))


def ride_requests(spark: SparkSession, root: str) -> DataFrame:
    """Clean ride requests with arrival order ``seq`` and 2-second round ``batch_id``."""
    return M.ride_requests(_raw(spark, root))


def land_records(decoded: DataFrame, out: str) -> None:
    """Write decoded records: clean ones to ``out/trips``, rejected ones to ``out/quarantine``.

    Both tables are partitioned by the hour of their rounds
    (:func:`curbside.sources.messages.round_hour`) and sorted by ``batch_id``
    inside it.  Each is overwritten as a whole, so nothing of an earlier run stays.
    """
    staged = decoded.withColumn("round_hour", M.round_hour(F.col("batch_id")))
    # a rebalance, unlike a repartition, lets several tasks write one busy hour
    staged.where(F.col("reject_reason").isNull()).drop("value") \
        .hint("rebalance", "round_hour").sortWithinPartitions("round_hour", "batch_id") \
        .write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("round_hour").parquet(os.path.join(out, "trips"))
    staged.where(F.col("reject_reason").isNotNull()).hint("rebalance", "round_hour") \
        .write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("round_hour").parquet(os.path.join(out, "quarantine"))


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """Both landed tables together, in the returned column layout."""
    trips, quarantine = (read_stored(spark, os.path.join(out, name), LANDED) for name in ("trips", "quarantine"))
    return trips.union(quarantine)


def ingest_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the raw records as a decoded trips table plus a quarantine of rejects.

    The quarantine keeps the raw ``value``.  Returns both tables together.
    """
    out = out or job_dir(spark, "ingest_messages")
    raw = _raw(spark, root)
    decoded = M.decoded_with_values(raw).withColumn("batch_id", M.round_of(F.col("kafka_ts")))
    land_records(decoded, out)
    return read_landed(spark, out)


#: Offsets are looked at in blocks of this many, so a busy partition's records spread over tasks.
OFFSET_BLOCK = 1 << 16


def landed_offset_runs(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of landed offsets per topic partition, with what is missing before each.

    Runs are found within blocks of offsets; only these runs, at least one per
    block, are then put together across a partition.
    """
    part = ["topic", "kafka_partition"]
    records = _raw(spark, root).groupBy(*part, "kafka_offset").agg(
        F.min("kafka_ts").alias("ts"), (F.count("*") - 1).alias("copies"))
    block = F.floor(F.col("kafka_offset") / OFFSET_BLOCK)
    # along a run, offsets and row numbers rise together
    run = F.col("kafka_offset") - F.row_number().over(Window.partitionBy(*part, block).orderBy("kafka_offset"))
    pieces = records.withColumn("block", block).withColumn("run", run).groupBy(*part, "block", "run").agg(
        F.min(F.struct("kafka_offset", "ts")).alias("start"), F.max(F.struct("kafka_offset", "ts")).alias("end"), F.sum("copies").alias("copies"))
    order = Window.partitionBy(*part).orderBy("start.kafka_offset")
    gap = F.col("start.kafka_offset") - F.coalesce(F.lag("end.kafka_offset").over(order), F.lit(-1)) - 1
    first = (gap > 0) | (F.row_number().over(order) == 1)
    runs = pieces.withColumn("gap", gap).withColumn("run", F.sum(first.cast("int")).over(order))
    return runs.groupBy(*part, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("gap").alias("missing_before"),
                                          F.sum("copies").alias("copies")).select(
        *part, F.col("start.kafka_offset").alias("first_offset"), F.col("end.kafka_offset").alias("last_offset"),
        F.col("start.ts").alias("first_ts"), F.col("end.ts").alias("last_ts"), "missing_before", "copies")
