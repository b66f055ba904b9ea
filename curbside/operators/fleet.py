"""Fleet state: where each cab is and which cabs are free."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_positions(pings: DataFrame) -> DataFrame:
    """Each cab's latest ping by ``(kafka_ts, kafka_partition, kafka_offset)``.

    A grouped ``max_by``: partial aggregation keeps one row per cab per
    partition before the shuffle, so a cab that pings very often costs no
    more than any other.
    """
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    best = F.max_by(F.struct("lat", "lon", "kafka_ts", "batch_id"), order)
    return pings.groupBy("cab_id").agg(best.alias("p")).select("cab_id", "p.*")


def retire_booked(fleet: DataFrame, bookings: DataFrame) -> DataFrame:
    """Fleet rows whose cab is not booked (an anti join on ``cab_id``)."""
    booked = bookings.where(F.col("cab_id").isNotNull()).select("cab_id")
    return fleet.join(booked, "cab_id", "left_anti")
