"""Load reports over broker time: rates, peaks and active users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.parse import bucket_start
from curbside.plans.common import messages, pings, requests
from curbside.sources.messages import CAB_TOPIC, RECORD_KEY, RIDER_TOPIC

#: Width of the rate windows, in seconds.
RATE_WINDOW_S = 5
#: Width of the active-user windows, in seconds.
ACTIVE_WINDOW_S = 300


def distinct_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per broker record (valid or not) with its topic and time."""
    return messages(spark, root).select(*RECORD_KEY, "kafka_ts").distinct()


def rate_per_window(records: DataFrame, seconds: int = RATE_WINDOW_S) -> DataFrame:
    """Records per (window, topic) and the per-second rate."""
    return (records.groupBy(bucket_start(F.col("kafka_ts"), seconds).alias("window_start"), "topic")
            .agg(F.count("*").alias("records"))
            .withColumn("per_second", F.col("records") / F.lit(float(seconds))))


def request_rate(spark: SparkSession, root: str) -> DataFrame:
    """Records per second on each topic, in 5-second windows of broker time."""
    return rate_per_window(distinct_records(spark, root))


def peak_throughput(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest one-second intervals of broker time across both topics."""
    recs = distinct_records(spark, root)
    per_s = recs.groupBy(bucket_start(F.col("kafka_ts"), 1).alias("second_start")).agg(
        F.count("*").alias("records"),
        F.sum(F.when(F.col("topic") == CAB_TOPIC, 1).otherwise(0)).cast("bigint").alias("cab_records"),
        F.sum(F.when(F.col("topic") == RIDER_TOPIC, 1).otherwise(0)).cast("bigint").alias("rider_records"))
    top = per_s.orderBy(F.desc("records"), "second_start").limit(n)
    w = Window.orderBy(F.desc("records"), "second_start")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "second_start", "records",
                      "cab_records", "rider_records")


def active_users_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active cabs and riders per 5-minute window of broker time.

    Counted exactly in two aggregation steps (distinct (window, id) pairs,
    then a count per window); both steps aggregate before shuffling, so no
    window or ID lands in a single task.
    """
    cabs = pings(spark, root).select(F.col("cab_id").alias("who"), "kafka_ts", F.lit("cab").alias("kind"))
    riders = requests(spark, root).select(F.col("cust_id").alias("who"), "kafka_ts",
                                          F.lit("rider").alias("kind"))
    both = cabs.unionByName(riders).select(
        bucket_start(F.col("kafka_ts"), ACTIVE_WINDOW_S).alias("window_start"), "kind", "who")
    pairs = both.distinct()
    return pairs.groupBy("window_start").agg(
        F.sum(F.when(F.col("kind") == "cab", 1).otherwise(0)).cast("bigint").alias("cabs"),
        F.sum(F.when(F.col("kind") == "rider", 1).otherwise(0)).cast("bigint").alias("riders"))


def requests_per_rider(spark: SparkSession, root: str) -> DataFrame:
    """Clean ride requests per rider with the first and last request time."""
    return requests(spark, root).groupBy("cust_id").agg(
        F.count("*").alias("requests"), F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"))
