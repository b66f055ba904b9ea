"""Exclusive greedy assignment of requests to their listed cabs.

Requests are served in arrival order; each takes the first cab on its fixed
list that no earlier request took.  Run sequentially this is a single pass,
but it can be computed in parallel by proposals (deferred acceptance with
every cab preferring earlier requests):

1. each request proposes to the best cab left on its list;
2. each cab is held by the earliest request proposing to it, and leaves the
   lists of all later ones: it can only ever move to a still earlier request;
3. a holder whom no earlier request lists has won its cab, and both leave;
4. repeat with the lists that are left, until no proposal is turned down.

At that point every request holds exactly what the sequential pass would give
it.  Each round reads only the requests still open and what is left of their
lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.lineage import cut_lineage


def _proposal_round(lists: DataFrame, scope: list) -> DataFrame:
    """What is left of ``lists`` after one round of proposals.

    ``won`` marks what the round before settled; those requests leave.  The
    result has ``won`` anew, ``best`` (the row was its request's proposal) and
    ``refused`` (and was turned down).
    """
    by_request = Window.partitionBy(*scope, "seq")
    proposed = (lists.withColumn("served", F.max("won").over(by_request)).where("not served")
                .withColumn("best", F.row_number().over(by_request.orderBy("rank")) == 1).drop("served", "won"))
    cabs = proposed.groupBy(*scope, "cab_id").agg(F.min(F.when(F.col("best"), F.col("seq"))).alias("holder"),
                                                  F.min("seq").alias("earliest"))
    later = F.coalesce(F.col("seq") > F.col("holder"), F.lit(False))
    won = F.col("best") & (F.col("seq") == F.col("holder")) & (F.col("holder") == F.col("earliest"))
    return (proposed.join(cabs, [*scope, "cab_id"])
            .withColumn("refused", F.col("best") & later).withColumn("won", won)
            .where(~later | F.col("refused")).drop("holder", "earliest"))


def without_taken(lists: DataFrame) -> DataFrame:
    """``lists`` without the cabs that are surely taken when their request comes.

    The earliest request that likes a cab best takes it, unless an earlier one
    did; either way no later request gets it.  Of a cab that very many requests
    list, few rows are left.
    """
    gone = lists.where("rank = 1").groupBy("cab_id").agg(F.min("seq").alias("_gone"))
    return lists.join(gone, "cab_id", "left").where("_gone is null or seq <= _gone").drop("_gone")


def assign_in_order(candidates: DataFrame, scope: list | None = None) -> DataFrame:
    """Serial-dictatorship assignment of ``candidates``.

    ``candidates`` has one row per (request, listed cab): ``seq`` (distinct
    per request, smaller is earlier), ``rank`` (1 = best), ``cab_id`` and
    ``dist_mm``.  ``scope`` columns (for example the list length ``k``) split
    the input into independent problems solved together.  Returns one row per
    scope, ``seq`` and won cab: ``cab_id``, ``rank``, ``dist_mm``.  Requests
    that win nothing are absent.
    """
    scope = scope or []
    columns = [*scope, "seq", "cab_id", "rank", "dist_mm"]
    lists = candidates.select(*columns, F.lit(False).alias("won"))
    assigned = None
    while True:
        lists = cut_lineage(_proposal_round(lists, scope))
        settled = lists.where("refused").isEmpty()
        won = lists.where("best" if settled else "won").select(*columns)
        assigned = won if assigned is None else assigned.union(won)
        if settled:
            return assigned
        lists = lists.where("not refused").select(*columns, "won")
