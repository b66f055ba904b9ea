"""The dispatch replay and the reports built on it.

``replay_dispatch`` plays the message table as 2-second rounds from an empty
fleet (see :mod:`curbside.plans.replay`) and writes three tables below its
output folder: ``assignments`` (one row per clean ride request, partitioned by
the hour of its round), ``fleet_history`` (every cab position with the rounds it was free,
from which the fleet after any round is read) and ``quarantine`` (rejected
records with their reason).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.parse import bucket_start
from curbside.operators.totals import running_total
from curbside.plans.common import messages, pings
from curbside.plans.replay import ASSIGNMENT_COLUMNS, ASSIGNMENTS, fleet_after, play_rounds
from curbside.plans.common import requests as clean_requests
from curbside.session import job_dir
from curbside.sources import messages as M
from curbside.sources.tables import read_stored, read_table

#: Round shown by default by ``fleet_at_batch``: 2026-03-02 12:00:00 UTC.
NOON_BATCH = 1772452800 // 2


def run_replay(spark: SparkSession, root: str, out: str | None = None, k: int = 10,
               stretch_rounds: int | None = None, last_round: int | None = None) -> str:
    """Replay the message table and write its tables; returns the output folder.

    With ``last_round``, later rounds are left out.  Every table is overwritten as a whole, so a rerun leaves the same rows.
    """
    out = out or job_dir(spark, "replay_dispatch")
    raw = messages(spark, root)
    kwargs = {} if stretch_rounds is None else {"stretch_rounds": stretch_rounds}
    wanted = F.lit(True) if last_round is None else F.col("batch_id") <= last_round
    result = play_rounds(M.cab_pings(raw, with_seq=False).where(wanted),
                         M.ride_requests(raw, with_seq=False).where(wanted), k=k, **kwargs)
    result.assignments.withColumn("round_hour", M.round_hour(F.col("batch_id"))) \
        .hint("rebalance", "round_hour").sortWithinPartitions("round_hour", "batch_id") \
        .write.mode("overwrite").partitionBy("round_hour").parquet(os.path.join(out, "assignments"))
    result.history.write.mode("overwrite").parquet(os.path.join(out, "fleet_history"))
    M.rejected_messages(raw).withColumn("batch_id", M.round_of(F.col("kafka_ts"))) \
        .write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return out


def _tables(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    return (read_stored(spark, os.path.join(out, "assignments"), ASSIGNMENTS),
            spark.read.parquet(os.path.join(out, "fleet_history")))


def replay_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Assignments and fleet history of a new replay."""
    return _tables(spark, run_replay(spark, root))


def replay_dispatch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per clean ride request with the cab it got in the replay (null if none)."""
    assignments, _ = _tables(spark, run_replay(spark, root, out))
    return assignments.select(*ASSIGNMENT_COLUMNS)


def replay_dispatch_stretches(spark: SparkSession, root: str) -> DataFrame:
    """How the parallel replay converges: per iteration, stretches played and cab flags that changed.

    The last iteration changes none.
    """
    raw = messages(spark, root)
    progress = play_rounds(M.cab_pings(raw, with_seq=False), M.ride_requests(raw, with_seq=False)).progress
    return spark.createDataFrame([(i, *step) for i, step in enumerate(progress, 1)],
                                 "iteration int, stretches_played long, changed_flags long")


def final_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Cabs still free after the last round, at their last ping."""
    _, history = _tables(spark, run_replay(spark, root))
    return fleet_after(history)


def fleet_at_batch(spark: SparkSession, root: str, batch_id: int = NOON_BATCH) -> DataFrame:
    """Cabs free right after round ``batch_id``; later rounds are not played."""
    _, history = _tables(spark, run_replay(spark, root, last_round=batch_id))
    return fleet_after(history, batch_id)


def _fleet_changes(history: DataFrame, unit) -> DataFrame:
    """By how much the fleet grows or shrinks in each ``unit`` of rounds."""
    ups = history.select(unit("batch_id").alias("batch_id"), F.lit(1).alias("change"))
    downs = history.where("until_batch is not null").select(unit("until_batch").alias("batch_id"), F.lit(-1).alias("change"))
    return ups.union(downs).groupBy("batch_id").agg(F.sum("change").alias("change"))


def dispatch_summary_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per round: pings, requests, matched, unmatched, pickup distance and fleet size after.

    The fleet grows by the positions that start in a round and shrinks by those
    that end there.
    """
    assignments, history = _tables(spark, run_replay(spark, root))
    reqs = assignments.groupBy("batch_id").agg(
        F.count("*").alias("requests"), F.count("cab_id").alias("matched"), F.sum("dist_mm").alias("sum_dist_mm"))
    pinged = pings(spark, root).groupBy("batch_id").agg(F.count("*").alias("pings"))
    rounds = (pinged.join(reqs, "batch_id", "full").join(_fleet_changes(history, F.col), "batch_id", "full")
              .fillna(0, ["pings", "requests", "matched", "sum_dist_mm", "change"]))
    return (running_total(rounds, "batch_id", "change", M.ROUNDS_PER_HOUR, "fleet_after")
            .where("pings > 0 or requests > 0")
            .select("batch_id", "pings", "requests", "matched", (F.col("requests") - F.col("matched")).alias("unmatched"),
                    "sum_dist_mm", "fleet_after"))


def match_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile pickup distance of matches, per hour."""
    assignments, _ = _tables(spark, run_replay(spark, root))
    hour = bucket_start(F.timestamp_seconds(F.col("batch_id") * 2), 3600)
    q = F.percentile_approx("dist_mm", [0.5, 0.9, 0.99], 10000)
    return (assignments.where(F.col("cab_id").isNotNull()).groupBy(hour.alias("hour_start"))
            .agg(F.count("*").alias("matched"), q.alias("q"))
            .select("hour_start", "matched", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def request_status(spark: SparkSession, root: str) -> DataFrame:
    """Every ride-request record: rejected with reason, booked with its cab, or unmatched."""
    raw = messages(spark, root)
    assignments, _ = _tables(spark, run_replay(spark, root))
    decoded = M.decode_trip_messages(raw).where(F.col("topic") == M.RIDER_TOPIC).select(
        "kafka_partition", "kafka_offset", F.col("id").alias("cust_id"), "reject_reason")
    got = assignments.select(F.col("req_partition").alias("kafka_partition"),
                             F.col("req_offset").alias("kafka_offset"), "batch_id", "cab_id")
    status = (F.when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
              .when(F.col("cab_id").isNotNull(), F.lit("booked")).otherwise(F.lit("unmatched")))
    return (decoded.join(got, ["kafka_partition", "kafka_offset"], "left")
            .select("kafka_partition", "kafka_offset", "cust_id", "batch_id", status.alias("status"),
                    F.col("reject_reason").alias("reason"), "cab_id"))


def web_booking_status(spark: SparkSession, root: str) -> DataFrame:
    """For every web booking click, whether the guest rider's request got a cab, and which.

    A booking click publishes a ride request for rider 'guest' at the clicked
    point.  Each click is matched to the first guest request at the same point
    (exact coordinate text) landed at or after the click, and reports that
    request's replay outcome: 'booked' with its cab, 'unmatched', or
    'not_received' when no such request reached the dispatcher, and
    'bad_point' for clicks whose point was unusable.
    """
    from curbside.plans.feeds import parsed_point
    clicks = read_table(spark, root, "map_requests").where(F.col("route") == "book")
    lat, lon, ok = parsed_point(F.col("lat_text"), F.col("lon_text"))
    clicks = clicks.select("request_id", "requested_at", F.coalesce("rider_id", F.lit("guest")).alias("rider"),
                           F.when(ok, lat).alias("lat"), F.when(ok, lon).alias("lon"), ok.alias("ok"))
    assignments, _ = _tables(spark, run_replay(spark, root))
    reqs = clean_requests(spark, root).select(
        F.col("kafka_partition").alias("req_partition"), F.col("kafka_offset").alias("req_offset"),
        "cust_id", F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"), "kafka_ts")
    outcome = reqs.join(assignments.select("req_partition", "req_offset", "cab_id", "dist_mm"),
                        ["req_partition", "req_offset"], "left")
    cand = clicks.where("ok").join(
        outcome, (F.col("rider") == F.col("cust_id")) & (F.col("lat") == F.col("r_lat"))
        & (F.col("lon") == F.col("r_lon")) & (F.col("kafka_ts") >= F.col("requested_at")))
    first = (cand.groupBy("request_id")
             .agg(F.min_by(F.struct("req_partition", "req_offset", "kafka_ts", "cab_id", "dist_mm"),
                           F.struct("kafka_ts", "req_partition", "req_offset")).alias("m")))
    status = (F.when(~F.col("ok"), F.lit("bad_point"))
              .when(F.col("m").isNull(), F.lit("not_received"))
              .when(F.col("m.cab_id").isNotNull(), F.lit("booked")).otherwise(F.lit("unmatched")))
    return (clicks.join(first, "request_id", "left")
            .select("request_id", "requested_at", F.col("rider").alias("cust_id"), status.alias("status"),
                    F.col("m.req_partition").alias("req_partition"),
                    F.col("m.req_offset").alias("req_offset"),
                    F.col("m.cab_id").alias("cab_id"), F.col("m.dist_mm").alias("dist_mm")))


#: Grid step, in degrees, of the unmatched-demand map (about 1 km in latitude).
HOTSPOT_STEP_DEG = 0.01


def unmatched_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Where supply ran out: per hour and ~1 km grid square, requests and unmatched ones.

    Only squares with at least one unmatched request in the hour appear.
    """
    assignments, _ = _tables(spark, run_replay(spark, root))
    step = F.lit(HOTSPOT_STEP_DEG)
    hour = bucket_start(F.timestamp_seconds(F.col("batch_id") * 2), 3600)
    cells = assignments.select(
        hour.alias("hour_start"),
        (F.floor(F.col("pickup_lat") / step) * step).alias("cell_lat"),
        (F.floor(F.col("pickup_lon") / step) * step).alias("cell_lon"),
        F.col("cab_id").isNull().cast("int").alias("missed"))
    return (cells.groupBy("hour_start", "cell_lat", "cell_lon")
            .agg(F.count("*").alias("requests"), F.sum("missed").cast("bigint").alias("unmatched"))
            .where(F.col("unmatched") > 0))


def cab_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per cab over the replay: clean pings, rides won, pickup distance driven and ping span."""
    assignments, _ = _tables(spark, run_replay(spark, root))
    rides = (assignments.where(F.col("cab_id").isNotNull()).groupBy("cab_id")
             .agg(F.count("*").alias("rides"), F.sum("dist_mm").alias("pickup_mm")))
    seen = pings(spark, root).groupBy("cab_id").agg(
        F.count("*").alias("pings"), F.min("kafka_ts").alias("first_ping_ts"),
        F.max("kafka_ts").alias("last_ping_ts"))
    return (seen.join(rides, "cab_id", "left")
            .select("cab_id", "pings", F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
                    F.coalesce("pickup_mm", F.lit(0)).cast("bigint").alias("pickup_mm"),
                    "first_ping_ts", "last_ping_ts"))


def fleet_size_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Supply curve: free cabs at the end of each minute, with that minute's requests and matches.

    Each fleet position adds one at its round and removes one at
    ``until_batch``; the running total of these changes is the fleet after the
    minute's last round.
    """
    assignments, history = _tables(spark, run_replay(spark, root))

    def minute(c):
        return F.floor(F.col(c) / F.lit(30))
    demand = assignments.groupBy(minute("batch_id").alias("batch_id")).agg(
        F.count("*").alias("requests"), F.count("cab_id").alias("matched"))
    rows = _fleet_changes(history, minute).join(demand, "batch_id", "full").fillna(0, ["change", "requests", "matched"])
    return running_total(rows, "batch_id", "change", 24 * 60, "fleet_after").select(
        F.timestamp_seconds(F.col("batch_id") * F.lit(60)).alias("minute_start"), "fleet_after", "requests", "matched")
