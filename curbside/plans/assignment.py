"""One-round exclusive assignment of every clean ride request against the fleet.

All clean requests form one round against each cab's latest position.  Each
request's list is its ``k`` nearest cabs, fixed before any claim; requests in
arrival order take the first listed cab nobody earlier took.  The answer is
first come, first served and depends on ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.geo import point
from curbside.functions.lineage import cut_lineage
from curbside.operators import spatial
from curbside.operators.fleet import retire_booked as retire
from curbside.operators.matching import assign_in_order, without_taken
from curbside.plans.common import REQUEST_KEY, fleet, requests
from curbside.sources.messages import with_arrival_seq

#: List lengths compared by the k sweep.
SWEEP_KS = (1, 2, 3, 5, 10, 20)


def _ordered_requests(spark: SparkSession, root: str) -> DataFrame:
    """Clean requests with a materialised arrival ``seq``."""
    reqs = requests(spark, root).withColumn("topic", F.lit("ride-requests"))
    return cut_lineage(with_arrival_seq(reqs).drop("topic"))


def _assign(reqs: DataFrame, cabs: DataFrame, ks: tuple) -> DataFrame:
    """Won cab per (k, request) for every list length in ``ks``."""
    kmax = max(ks)
    # the same for every list length, so done once, before the lists are repeated per length
    cand = cut_lineage(without_taken(spatial.knn_join(reqs, cabs, kmax, ["seq"])))
    scoped = (cand.crossJoin(F.broadcast(reqs.sparkSession.createDataFrame([(k,) for k in ks], "k int")))
              .where(F.col("rank") <= F.col("k")))
    return assign_in_order(scoped, ["k"])


def assign_nearest_frame(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Every clean request with the cab it won (null when unmatched)."""
    reqs = _ordered_requests(spark, root)
    cabs = fleet(spark, root)
    won = _assign(reqs, cabs, (k,)).drop("k")
    return (reqs.join(won.withColumnRenamed("rank", "cab_rank"), "seq", "left")
            .join(cabs.select("cab_id", F.col("lat").alias("cab_lat"), F.col("lon").alias("cab_lon")),
                  "cab_id", "left"))


def assign_nearest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Exclusive greedy assignment in one round; see the module docstring."""
    return assign_nearest_frame(spark, root, k).select(
        *REQUEST_KEY, "cust_id", "cab_id", F.col("cab_rank").cast("int").alias("cab_rank"), "dist_mm")


def unmatched_riders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Requests the one-round assignment left without a cab."""
    return (assign_nearest_frame(spark, root, k).where(F.col("cab_id").isNull())
            .select(*REQUEST_KEY, "cust_id", "lat", "lon", "kafka_ts"))


def assignment_records(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Stored assignment document of each matched request, with nested points."""
    rows = assign_nearest_frame(spark, root, k).where(F.col("cab_id").isNotNull())
    return rows.select(*REQUEST_KEY, "cust_id",
                       point("lat", "lon").alias("cust_pickup_location"),
                       point("dropoff_lat", "dropoff_lon").alias("cust_dropoff_location"),
                       "cab_id", point("cab_lat", "cab_lon").alias("cab_location"), "dist_mm")


def retire_booked(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The fleet after the one-round assignment: booked cabs removed."""
    cabs = fleet(spark, root)
    booked = _assign(_ordered_requests(spark, root), cabs, (k,))
    return retire(cabs, booked).select("cab_id", "lat", "lon")


def assign_k_sweep(spark: SparkSession, root: str, ks: tuple = SWEEP_KS) -> DataFrame:
    """Matches and total distance of the one-round assignment for several ``k``.

    All list lengths are solved together: the candidate table carries ``k``
    as a key, so one run of proposal rounds serves every ``k``.
    """
    reqs = _ordered_requests(spark, root)
    won = _assign(reqs, fleet(spark, root), tuple(ks))
    total = reqs.count()
    per_k = won.groupBy("k").agg(F.count("*").alias("matched"), F.sum("dist_mm").alias("sum_dist_mm"))
    all_k = spark.createDataFrame([(k,) for k in ks], "k int")
    return (all_k.join(per_k, "k", "left")
            .select("k", F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                    (F.lit(total) - F.coalesce("matched", F.lit(0))).cast("bigint").alias("unmatched"),
                    F.coalesce("sum_dist_mm", F.lit(0)).cast("bigint").alias("sum_dist_mm")))
