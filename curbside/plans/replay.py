"""Replay of the message table as 2-second dispatch rounds.

The rounds form a chain: what a request gets depends on every cab taken
before it.  The day is cut into stretches of ``stretch_rounds`` rounds that
are played in parallel, one ``applyInPandas`` group per stretch
(:func:`curbside.operators.rounds.play_stretch`).  A stretch needs the fleet
at its start: which cabs are known (each cab's latest ping before the stretch,
fixed by the data) and which of them are taken (decided by earlier stretches).

The job iterates on the taken flags.  Iteration ``i`` plays each stretch
from the flags that iteration ``i - 1`` left at its start (only stretches
whose starting flags changed are played again), and stops as soon as the
flags at the end of each stretch equal those the next stretch started from.  The recurrence has a single solution, so the stopping point is the
exact sequential answer; the first ``i`` stretches are exact after ``i``
iterations, so it never takes more iterations than there are stretches.
Each iteration is checkpointed to the shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from curbside.functions.lineage import cut_lineage
from curbside.operators.rounds import FLEET, INPUT_SCHEMA, OUTPUT_SCHEMA, PING, REQUEST, play_stretch

#: Rounds per stretch: two hours of 2-second rounds.  Longer stretches need
#: fewer iterations (a cab's state rarely outlives two hours without a new
#: ping); shorter ones spread over more cores.  On the test data two-hour
#: stretches converged in 4 iterations, one-hour stretches in 8.
DEFAULT_STRETCH_ROUNDS = 3600

#: Most pings and requests one stretch may hold.  Busier data gets shorter
#: stretches, so the work of one task stays bounded as the data grows.
MAX_STRETCH_EVENTS = 1_000_000

ASSIGNMENT_COLUMNS = ["req_partition", "req_offset", "batch_id", "cust_id", "pickup_lat",
                      "pickup_lon", "dropoff_lat", "dropoff_lon", "cab_id", "cab_lat", "cab_lon",
                      "dist_mm"]

#: The stored assignments: these columns, and the chosen cab's rank and ping.
ASSIGNMENTS = ("req_partition int, req_offset long, batch_id long, cust_id string, pickup_lat double, pickup_lon double, "
               "dropoff_lat double, dropoff_lon double, cab_id string, cab_lat double, cab_lon double, dist_mm long, "
               "cab_rank int, ping_partition int, ping_offset long")


@dataclass
class ReplayResult:
    """Outputs of a replay: one row per clean request, and the fleet history.

    Both are read from ``played``; whoever caches it can release it.
    """

    assignments: DataFrame
    history: DataFrame
    iterations: int
    played: DataFrame
    #: Per iteration, the stretches it played and the cabs whose starting flags it changed.
    progress: list[tuple[int, int]] = field(default_factory=list)


def _events(pings: DataFrame, requests: DataFrame, stretch_rounds: int) -> DataFrame:
    stretch = F.floor(F.col("batch_id") / F.lit(stretch_rounds)).cast("bigint")
    ping_rows = pings.select(
        stretch.alias("stretch"), F.lit(PING).alias("kind"), "batch_id",
        F.unix_micros("kafka_ts").alias("ts"), F.col("kafka_partition").alias("part"),
        F.col("kafka_offset").alias("off"), F.col("cab_id").alias("id"), "lat", "lon",
        F.lit(None).cast("double").alias("dropoff_lat"), F.lit(None).cast("double").alias("dropoff_lon"),
        F.lit(None).cast("boolean").alias("taken"))
    req_rows = requests.select(
        stretch.alias("stretch"), F.lit(REQUEST).alias("kind"), "batch_id",
        F.unix_micros("kafka_ts").alias("ts"), F.col("kafka_partition").alias("part"),
        F.col("kafka_offset").alias("off"), F.col("cust_id").alias("id"), "lat", "lon",
        "dropoff_lat", "dropoff_lon", F.lit(None).cast("boolean").alias("taken"))
    return ping_rows.unionByName(req_rows)


def _starting_fleets(ping_rows: DataFrame, last_stretch: int) -> DataFrame:
    """Each cab's latest ping before every stretch after its first ping.

    One row per (stretch, cab): the per-(cab, stretch) summary is small
    (bounded by cabs times stretches), so the per-cab window is cheap even for
    a cab that pings very often.
    """
    order = F.struct("ts", "part", "off")
    last = (ping_rows.groupBy("id", "stretch")
            .agg(F.max_by(F.struct("batch_id", "ts", "part", "off", "lat", "lon"), order).alias("p")))
    nxt = F.lead("stretch").over(Window.partitionBy("id").orderBy("stretch"))
    spans = last.withColumn("next_stretch", F.coalesce(nxt, F.lit(last_stretch + 1)))
    return (spans.where(F.col("next_stretch") > F.col("stretch"))
            .withColumn("stretch", F.explode(F.sequence(F.col("stretch") + 1, F.col("next_stretch"))))
            .where(F.col("stretch") <= last_stretch)
            .select("stretch", F.lit(FLEET).alias("kind"), F.col("p.batch_id").alias("batch_id"),
                    F.col("p.ts").alias("ts"), F.col("p.part").alias("part"),
                    F.col("p.off").alias("off"), "id", F.col("p.lat").alias("lat"),
                    F.col("p.lon").alias("lon"), F.lit(None).cast("double").alias("dropoff_lat"),
                    F.lit(None).cast("double").alias("dropoff_lon")))


def _play(events: DataFrame, fleets: DataFrame, taken: DataFrame, k: int, stretches: int) -> DataFrame:
    flags = taken.select("stretch", "id", F.lit(True).alias("taken"))
    start = (fleets.join(flags, ["stretch", "id"], "left")
             .withColumn("taken", F.coalesce("taken", F.lit(False))))
    rows = events.unionByName(start.select(*events.columns))
    # many more partitions than stretches, so that few tasks play two of them
    played = rows.repartition(4 * stretches, "stretch").groupBy("stretch").applyInPandas(lambda pdf: play_stretch(pdf, k), OUTPUT_SCHEMA)
    return played.where((F.col("row_kind") == "assign") | F.col("taken"))  # free cabs are the rule at the next start


def stretch_length(events: DataFrame) -> int:
    """Rounds per stretch: two hours, or fewer when the busiest hour is dense.

    Sized from the busiest hour's event count so that no stretch holds much
    more than ``MAX_STRETCH_EVENTS`` rows.
    """
    hour = F.floor(F.col("batch_id") / F.lit(1800))
    peak = events.groupBy(hour.alias("h")).count().agg(F.max("count").alias("m")).first()["m"] or 0
    if peak == 0:
        return DEFAULT_STRETCH_ROUNDS
    per_round = peak / 1800.0
    return int(max(30, min(DEFAULT_STRETCH_ROUNDS, MAX_STRETCH_EVENTS / per_round)))


def play_rounds(pings: DataFrame, requests: DataFrame, k: int = 10,
                stretch_rounds: int | None = None) -> ReplayResult:
    """Dispatch decoded pings and requests round by round from an empty fleet.

    ``pings``: kafka_partition, kafka_offset, cab_id, lat, lon, kafka_ts,
    batch_id.  ``requests``: kafka_partition, kafka_offset, cust_id, lat, lon,
    dropoff_lat, dropoff_lon, kafka_ts, batch_id.  ``stretch_rounds``
    defaults to :func:`stretch_length`.
    """
    # decoded once: the sizes, the rounds and the fleet history all read these rows
    events = cut_lineage(_events(pings, requests, 1))
    if stretch_rounds is None:
        stretch_rounds = stretch_length(events)
    events = events.withColumn("stretch", F.floor(F.col("batch_id") / F.lit(stretch_rounds)).cast("bigint"))
    pings = events.where(F.col("kind") == PING).select(
        F.col("id").alias("cab_id"), "batch_id", F.col("part").alias("kafka_partition"), F.col("off").alias("kafka_offset"),
        F.timestamp_micros("ts").alias("kafka_ts"), "lat", "lon")
    bounds = events.agg(F.max("stretch").alias("hi")).first()
    if bounds is None or bounds["hi"] is None:
        empty = events.sparkSession.createDataFrame([], OUTPUT_SCHEMA)
        return ReplayResult(_assignments(empty), _history(pings, empty), 0, empty)
    last_stretch = int(bounds["hi"])
    fleets = cut_lineage(_starting_fleets(events.where(F.col("kind") == PING), last_stretch))
    spark = events.sparkSession
    taken = spark.createDataFrame([], "stretch long, id string")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_stretches = events.select("stretch").distinct().count()
    iterations = 0
    played = None
    changed_stretches = {}
    progress = []
    while True:
        iterations += 1
        if played is None:
            played = cut_lineage(_play(events, fleets, taken, k, n_stretches))
        else:
            # Only stretches whose starting flags changed are played again.
            redo = F.col("stretch").isin(list(changed_stretches))
            fresh = _play(events.where(redo), fleets.where(redo), taken.where(redo), k, len(changed_stretches))
            played = cut_lineage(played.where(~redo).unionByName(fresh).coalesce(tasks))
        ends = (played.where((F.col("row_kind") == "state") & F.col("taken"))
                .select((F.col("stretch") + 1).alias("stretch"), F.col("cab_id").alias("id"))
                .where(F.col("stretch") <= last_stretch))
        ends = cut_lineage(ends)
        n_played = len(changed_stretches) or n_stretches
        changed_stretches = _changed_stretches(ends, taken)
        progress.append((n_played, sum(changed_stretches.values())))
        taken = ends
        if not changed_stretches:
            break
    return ReplayResult(_assignments(played), _history(pings, played), iterations, played, progress)


def play_at_once(pings: DataFrame, requests: DataFrame, k: int = 10) -> ReplayResult:
    """Like :func:`play_rounds`, for the few records of a micro-batch: one task plays all rounds in one pass."""
    events = _events(pings, requests, 1).withColumn("stretch", F.lit(0).cast("bigint"))
    played = events.groupBy("stretch").applyInPandas(lambda rows: play_stretch(rows, k), OUTPUT_SCHEMA).persist()
    return ReplayResult(_assignments(played), _history(pings, played), 1, played)


def _changed_stretches(a: DataFrame, b: DataFrame) -> dict[int, int]:
    """Stretches whose starting flags differ between two flag tables, with the number of cabs concerned.

    One aggregation; the result holds at most one value per stretch, so it is
    small enough to bring to the driver.
    """
    both = a.withColumn("_w", F.lit(1)).unionByName(b.withColumn("_w", F.lit(2)))
    diff = (both.groupBy("stretch", "id").agg(F.sum("_w").alias("_w"))
            .where(F.col("_w") != 3).groupBy("stretch").count())
    return {r["stretch"]: r["count"] for r in diff.orderBy("stretch").collect()}


def _assignments(played: DataFrame) -> DataFrame:
    return played.where(F.col("row_kind") == "assign").select(
        *ASSIGNMENT_COLUMNS, "cab_rank", "ping_partition", "ping_offset")


def _history(pings: DataFrame, played: DataFrame) -> DataFrame:
    """Fleet history: one row per cab position, with the rounds it was available.

    A position (a cab's last ping of a round) is in the fleet after every
    round from its own up to, not including, ``until_batch``: the round it was
    taken in, or the round of the cab's next ping, whichever comes first.  The
    fleet after round ``b`` is every position with
    ``batch_id <= b < until_batch``.
    """
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    per_round = (pings.groupBy("cab_id", "batch_id")
                 .agg(F.max_by(F.struct("kafka_partition", "kafka_offset", "lat", "lon", "kafka_ts"),
                               order).alias("p"))
                 .select("cab_id", "batch_id", "p.*"))
    nxt = F.lead("batch_id").over(Window.partitionBy("cab_id").orderBy("batch_id"))
    takes = (played.where((F.col("row_kind") == "assign") & F.col("cab_id").isNotNull())
             .select(F.col("ping_partition").alias("kafka_partition"),
                     F.col("ping_offset").alias("kafka_offset"),
                     F.col("batch_id").alias("taken_batch")))
    return (per_round.withColumn("next_ping_batch", nxt)
            .join(takes, ["kafka_partition", "kafka_offset"], "left")
            .withColumn("until_batch", F.least(F.col("taken_batch"), F.col("next_ping_batch"))))


def fleet_after(history: DataFrame, batch_id=None) -> DataFrame:
    """Available cabs after round ``batch_id`` (after the last round when None)."""
    if batch_id is None:
        live = F.col("until_batch").isNull()
    else:
        live = (F.col("batch_id") <= F.lit(batch_id)) & (
            F.col("until_batch").isNull() | (F.col("until_batch") > F.lit(batch_id)))
    return history.where(live).select("cab_id", "lat", "lon", "batch_id")
