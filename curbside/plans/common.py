"""Inputs shared by the jobs: decoded pings, requests and the current fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.functions.lineage import cut_lineage
from curbside.operators.fleet import latest_positions
from curbside.sources.messages import cab_pings, ride_requests
from curbside.sources.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_messages")


def pings(spark: SparkSession, root: str) -> DataFrame:
    """Clean cab pings, decoded once and materialised (see :func:`requests`)."""
    return cut_lineage(cab_pings(messages(spark, root), with_seq=False))


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Clean ride requests, decoded once and materialised.

    Joins infer not-null filters on their keys; without a materialised copy
    Catalyst pushes those filters under the deduplicating aggregate into the
    scan, where the whole parse would be repeated inside the filter.
    """
    return cut_lineage(ride_requests(messages(spark, root), with_seq=False))


def fleet(spark: SparkSession, root: str) -> DataFrame:
    """Each cab's latest clean ping over the whole message table."""
    return latest_positions(pings(spark, root))


#: Identity of a ride request.
REQUEST_KEY = ["kafka_partition", "kafka_offset"]
