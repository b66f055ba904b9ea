"""Exact quantiles of very large groups, without sorting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.lineage import cut_lineage

#: Ranges into which each pass cuts what is left of a group's values.
RANGES = 4096


def exact_median(rows: DataFrame, group: str, value: str) -> DataFrame:
    """The ``ceil(n / 2)``-th smallest of the ``n`` values of each group, as ``group`` and ``median``.

    Every pass counts the values of :data:`RANGES` equal ranges and goes on with
    the one that holds the median, until all values left are equal.  Counts are
    added up before they are shuffled, so a group may hold most of all rows.
    Null values don't count.
    """
    rows = cut_lineage(rows.select(group, F.col(value).alias("_v")).where("_v is not null"))
    left = rows.groupBy(group).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.ceil(F.count("*") / 2).alias("_place"))
    order = Window.partitionBy(group).orderBy("_range")
    while True:
        left = cut_lineage(left)
        if left.where("_lo < _hi").isEmpty():
            return left.select(group, F.col("_lo").alias("median"))
        inside = rows.join(left, group).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        part = F.when(F.col("_lo") < F.col("_hi"), F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * RANGES)).otherwise(0)
        counts = inside.groupBy(group, "_place", part.alias("_range")).agg(
            F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count("*").alias("_n"))
        upto = counts.withColumn("_upto", F.sum("_n").over(order))
        left = upto.where((F.col("_upto") >= F.col("_place")) & (F.col("_upto") - F.col("_n") < F.col("_place"))).select(
            group, "_lo", "_hi", (F.col("_place") - F.col("_upto") + F.col("_n")).alias("_place"))
