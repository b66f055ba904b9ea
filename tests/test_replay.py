import datetime as dt

import brute
from pyspark.sql import functions as F

from curbside.plans import common
from curbside.plans.replay import fleet_after, play_rounds

LON = -73.99
BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def _frames(spark, pings, reqs):
    p = spark.createDataFrame(
        [(0, i, cab, lat, LON, BASE + dt.timedelta(seconds=2 * b, milliseconds=i), b)
         for i, (b, cab, lat) in enumerate(pings)],
        "kafka_partition int, kafka_offset long, cab_id string, lat double, lon double, "
        "kafka_ts timestamp, batch_id long")
    r = spark.createDataFrame(
        [(1, i, cust, lat, LON, None, None, BASE + dt.timedelta(seconds=2 * b, milliseconds=500 + i), b)
         for i, (b, cust, lat) in enumerate(reqs)],
        "kafka_partition int, kafka_offset long, cust_id string, lat double, lon double, "
        "dropoff_lat double, dropoff_lon double, kafka_ts timestamp, batch_id long")
    return p, r


def test_state_across_rounds(spark):
    # Rounds 0-3 with made-up cabs c1, c2 and riders r1-r4.
    pings = [(0, "c1", 40.7200), (0, "c2", 40.7220), (2, "c1", 40.7200), (2, "c1", 40.7300)]
    reqs = [(0, "r1", 40.7209), (1, "r2", 40.7199), (1, "r3", 40.7221), (2, "r4", 40.7301), (3, "r1", 40.7209)]
    p, r = _frames(spark, pings, reqs)
    res = play_rounds(p, r, k=10, stretch_rounds=1)
    got = {row.req_offset: (row.cab_id, row.dist_mm) for row in res.assignments.collect()}
    assert got == {0: ("c1", 100076), 1: ("c2", 233510), 2: (None, None), 3: ("c1", 11120), 4: (None, None)}
    assert fleet_after(res.history, 0).select("cab_id").collect() == [("c2",)]
    assert fleet_after(res.history).count() == 0


def test_replay_matches_sequential_loop(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    pings = common.pings(spark, root)
    reqs = common.requests(spark, root)
    res = play_rounds(pings, reqs, stretch_rounds=300)
    events = [dict(kind="ping", batch_id=x.batch_id, order=(x.kafka_ts, 0, x.kafka_partition, x.kafka_offset),
                   id=x.cab_id, lat=x.lat, lon=x.lon, key=None) for x in pings.collect()]
    events += [dict(kind="request", batch_id=x.batch_id, order=(x.kafka_ts, 1, x.kafka_partition, x.kafka_offset),
                    id=x.cust_id, lat=x.lat, lon=x.lon, key=(x.kafka_partition, x.kafka_offset))
               for x in reqs.collect()]
    want, fleet = brute.replay(events)
    got = {(x.req_partition, x.req_offset): (x.batch_id, x.cab_id, x.dist_mm) for x in res.assignments.collect()}
    assert got == {k: (v[0], v[1], v[4]) for k, v in want.items()}
    assert {x.cab_id for x in fleet_after(res.history).collect()} == set(fleet)
    booked = res.assignments.where(F.col("cab_id").isNotNull())
    assert booked.groupBy("batch_id", "cab_id").count().where("count > 1").count() == 0
