"""Jobs over the exports of the old dispatcher's two indexes.

The old system kept one document per stored cab ping (stale positions were
never removed) and one per assignment (bulk retries repeated a whole
assignment under a new document ID).  These jobs compact, audit and migrate
those exports.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.geo import distance_mm
from curbside.functions.parse import epoch_bucket, utc_text_to_timestamp
from curbside.plans.common import pings
from curbside.session import job_dir
from curbside.sources.messages import ROUND_SECONDS
from curbside.sources.tables import read_stored, read_table


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def usable_point(lat: Column, lon: Column) -> Column:
    """Whether both coordinates are known, finite and in range; never null."""
    return F.coalesce(_finite(lat) & _finite(lon) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))


def _cab_docs(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "cab_docs")
    lat, lon = F.col("cab_location.lat"), F.col("cab_location.lon")
    return docs.select("doc_id", F.trim("cab_id").alias("cab_id"), F.col("cab_id").alias("stored_cab_id"),
                       lat.alias("lat"), lon.alias("lon"),
                       usable_point(lat, lon).alias("counts"),
                       utc_text_to_timestamp(F.col("doc_id")).alias("stored_at"))


def counting_cab_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the old cab index with a usable location, and when each was stored."""
    return _cab_docs(spark, root).where("counts").select("doc_id", "cab_id", "lat", "lon", "stored_at")


def compact_cab_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One current document per cab: its newest doc with a usable location.

    Overwrites the compacted fleet table in ``out`` and returns it.
    """
    docs = _cab_docs(spark, root).where("counts")
    newest = F.max_by(F.struct("doc_id", "lat", "lon"), F.struct("stored_at", "doc_id"))
    compact = docs.groupBy("cab_id").agg(newest.alias("d")).select("cab_id", "d.*")
    out = out or job_dir(spark, "compact_cab_index")
    compact.write.mode("overwrite").parquet(os.path.join(out, "fleet"))
    return spark.read.parquet(os.path.join(out, "fleet"))


def stale_cab_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents compaction drops: superseded positions and unusable locations."""
    docs = _cab_docs(spark, root)
    newest = F.max_by("doc_id", F.struct("stored_at", "doc_id"))
    kept = docs.where("counts").groupBy("cab_id").agg(newest.alias("kept_doc_id"))
    return (docs.join(kept, "cab_id", "left")
            .where(F.col("kept_doc_id").isNull() | (F.col("doc_id") != F.col("kept_doc_id")))
            .select("doc_id", "cab_id",
                    F.when(F.col("counts"), F.lit("superseded")).otherwise(F.lit("bad_location")).alias("reason"),
                    "kept_doc_id"))


def merge_pings_into_fleet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert live cab pings into the compacted fleet; the newest position wins.

    A MERGE written as a full outer join on ``cab_id``: cabs in both take the
    newer row (a ping at the same instant as the indexed document wins), cabs
    in one side are kept as they are.  The merged table is written to ``out``.
    """
    out = out or job_dir(spark, "merge_pings_into_fleet")
    base = compact_cab_index(spark, root, os.path.join(out, "compacted"))
    base = base.select("cab_id", F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"),
                       utc_text_to_timestamp(F.col("doc_id")).alias("b_at"))
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    live = (pings(spark, root).groupBy("cab_id")
            .agg(F.max_by(F.struct("lat", "lon", "kafka_ts"), order).alias("p"))
            .select("cab_id", F.col("p.lat").alias("p_lat"), F.col("p.lon").alias("p_lon"),
                    F.col("p.kafka_ts").alias("p_at")))
    both = base.join(live, "cab_id", "full")
    use_ping = F.col("p_at").isNotNull() & (F.col("b_at").isNull() | (F.col("p_at") >= F.col("b_at")))
    merged = both.select(
        "cab_id",
        F.when(use_ping, F.col("p_lat")).otherwise(F.col("b_lat")).alias("lat"),
        F.when(use_ping, F.col("p_lon")).otherwise(F.col("b_lon")).alias("lon"),
        F.when(use_ping, F.lit("ping")).otherwise(F.lit("index")).alias("source"),
        F.when(use_ping, F.col("p_at")).otherwise(F.col("b_at")).alias("updated_at"))
    merged.write.mode("overwrite").parquet(os.path.join(out, "fleet"))
    return spark.read.parquet(os.path.join(out, "fleet"))


def _assignment_docs(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "assignment_docs")
    at = utc_text_to_timestamp(F.col("doc_id"))
    return docs.select("doc_id", at.alias("assigned_at"),
                       epoch_bucket(at, ROUND_SECONDS).alias("batch_id"),
                       F.trim("cust_id").alias("cust_id"), F.trim("cab_id").alias("cab_id"),
                       "cust_pickup_location", "cust_dropoff_location", "cab_location",
                       F.col("cust_id").alias("stored_cust_id"), F.col("cab_id").alias("stored_cab_id"))


#: Columns that make two assignment documents copies of one assignment.
_COPY_KEY = ["cust_id", "cab_id", "cust_pickup_location", "cust_dropoff_location", "cab_location"]


def _with_original(docs: DataFrame) -> DataFrame:
    """Each doc with the earliest doc of its copy group.

    The originals come from a grouped minimum (partially aggregated before the
    shuffle) and are joined back with null-safe keys, so a group with a great
    many retries never lands in one window partition.
    """
    firsts = (docs.groupBy(*_COPY_KEY)
              .agg(F.min(F.struct("assigned_at", "doc_id")).alias("o"))
              .select(*[F.col(c).alias("_o_" + c) for c in _COPY_KEY],
                      F.col("o.doc_id").alias("original_doc_id")))
    cond = None
    for c in _COPY_KEY:
        e = docs[c].eqNullSafe(firsts["_o_" + c])
        cond = e if cond is None else cond & e
    return docs.join(firsts, cond).drop(*["_o_" + c for c in _COPY_KEY])


def import_assignment_docs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Migrate the old assignment export: flattened, timed, with distances, retries dropped.

    Writes the assignments table partitioned by ``batch_id`` to ``out``.
    """
    docs = _with_original(_assignment_docs(spark, root))
    kept = docs.where(F.col("doc_id") == F.col("original_doc_id"))
    rows = kept.select(
        "doc_id", "assigned_at", "batch_id", "cust_id",
        F.col("cust_pickup_location.lat").alias("pickup_lat"),
        F.col("cust_pickup_location.lon").alias("pickup_lon"),
        F.col("cust_dropoff_location.lat").alias("dropoff_lat"),
        F.col("cust_dropoff_location.lon").alias("dropoff_lon"),
        "cab_id", F.col("cab_location.lat").alias("cab_lat"), F.col("cab_location.lon").alias("cab_lon"))
    rows = rows.withColumn("dist_mm", distance_mm("pickup_lat", "pickup_lon", "cab_lat", "cab_lon"))
    out = out or job_dir(spark, "import_assignment_docs")
    path = os.path.join(out, "assignments")
    # rows of one round go into one file
    rows.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").parquet(path)
    return read_stored(spark, path, "doc_id string, assigned_at timestamp, batch_id long, cust_id string, pickup_lat double, "
                       "pickup_lon double, dropoff_lat double, dropoff_lon double, cab_id string, cab_lat double, cab_lon double, dist_mm long")


def retried_assignment_docs(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-retry copies of earlier assignment documents, with the original each repeats."""
    docs = _with_original(_assignment_docs(spark, root))
    return (docs.where(F.col("doc_id") != F.col("original_doc_id"))
            .select("doc_id", "original_doc_id", "cust_id", "cab_id"))


def latest_bookings(spark: SparkSession, root: str, cust_id: str | None = None) -> DataFrame:
    """Each rider's current booking: the cab of their newest assignment document."""
    docs = _assignment_docs(spark, root)
    if cust_id is not None:
        docs = docs.where(F.col("cust_id") == cust_id.strip())
    newest = F.max_by(F.struct("cab_id", "doc_id"), F.struct("assigned_at", "doc_id"))
    return docs.groupBy("cust_id").agg(newest.alias("b")).select("cust_id", "b.cab_id", "b.doc_id")


def booking_for(spark: SparkSession, root: str, cust_id: str = "guest") -> DataFrame:
    """One rider's booked cab, as the web page's booking poll asks for it."""
    return latest_bookings(spark, root, cust_id)


def overbooked_cabs(spark: SparkSession, root: str) -> DataFrame:
    """Cabs the old dispatcher gave to more than one rider within one 2-second round."""
    docs = _assignment_docs(spark, root)
    per_rider = docs.groupBy("batch_id", "cab_id", "cust_id").agg(F.count("*").alias("n"))
    return (per_rider.groupBy("batch_id", "cab_id")
            .agg(F.count("*").alias("riders"), F.sum("n").alias("docs"))
            .where(F.col("riders") > 1))


def latest_assignments(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` newest assignment documents, newest first."""
    docs = read_table(spark, root, "assignment_docs")
    at = utc_text_to_timestamp(F.col("doc_id"))
    top = docs.select("doc_id", "cust_id", "cab_id", at.alias("_at")).orderBy(
        F.desc("_at"), F.desc("doc_id")).limit(n)
    w = Window.orderBy(F.desc("_at"), F.desc("doc_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "doc_id", "cust_id", "cab_id")


def assignment_json(spark: SparkSession, root: str) -> DataFrame:
    """Each old assignment rendered as a JSON document for the web front end."""
    docs = read_table(spark, root, "assignment_docs")
    body = F.struct("cust_id", "cust_pickup_location", "cust_dropoff_location", "cab_id", "cab_location")
    return docs.select("doc_id", F.to_json(body).alias("json"))


def bookings_per_cab(spark: SparkSession, root: str) -> DataFrame:
    """Per cab: bookings, distinct riders and the time span, retries excluded."""
    docs = _with_original(_assignment_docs(spark, root))
    kept = docs.where(F.col("doc_id") == F.col("original_doc_id"))
    per_rider = kept.groupBy("cab_id", "cust_id").agg(
        F.count("*").alias("n"), F.min("assigned_at").alias("a"), F.max("assigned_at").alias("b"))
    return per_rider.groupBy("cab_id").agg(
        F.sum("n").alias("bookings"), F.count("*").alias("riders"),
        F.min("a").alias("first_at"), F.max("b").alias("last_at"))
