"""Every dispatch job on one short hand-made day whose answers are known.

Cabs and riders stand on one meridian; all of their positions, messages and
documents are made up for these tests.
"""

import json
from datetime import datetime, timedelta, timezone

import brute
import pytest
from pyspark.sql import functions as F

from curbside.plans import assignment, common, dispatch, ingest, legacy
from curbside.sources.messages import decode_trip_messages
from curbside.sources.tables import ASSIGNMENT_DOCS, CAB_DOCS, MAP_REQUESTS, TRIP_FILES, TRIP_MESSAGES

LON = -73.99
NOON = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)
ROUND = int(NOON.timestamp()) // 2


def _line(who, lat, drop="-73.98,40.75"):
    return f"{who},1,2026-03-02 11:00:00,2026-03-02 11:10:00,1,0.5,{LON},{lat},1,N,{drop},1,10,0.5,0.5,0,0,0.3,11.3\n"


def _message(topic, offset, second, value, partition=0):
    return topic, partition, offset, NOON + timedelta(seconds=second), None, value


PINGS = [_message("cab-pings", 0, 0, _line("a", 40.7)), _message("cab-pings", 1, 1, _line("b", 40.71)),
         _message("cab-pings", 2, 1, _line("e", 40.9)), _message("cab-pings", 0, 2, _line(" a ", 40.701), 1),
         _message("cab-pings", 3, 3, _line("c", 40.73)), _message("cab-pings", 4, 4, _line("d", 95)),
         _message("cab-pings", 1, 1, _line("b", 40.71))]  # delivered twice
REQUESTS = [_message("ride-requests", 0, 2, _line("r1", 40.7011)), _message("ride-requests", 1, 3, _line("r2", 40.7012, "x,")),
            _message("ride-requests", 2, 6, _line("r3", 40.7301)), _message("ride-requests", 3, 8, _line("guest", 40.7)),
            _message("ride-requests", 4, 10, _line("guest", 40.7)), _message("ride-requests", 5, 11, "r6,1"),
            _message("ride-requests", 6, 11, None)]
CABS = {"a": 40.701, "b": 40.71, "c": 40.73, "e": 40.9}
RIDERS = {0: ("r1", 40.7011), 1: ("r2", 40.7012), 2: ("r3", 40.7301), 3: ("guest", 40.7), 4: ("guest", 40.7)}


def _far(lat, cab):
    return brute.dist_mm(lat, LON, CABS[cab], LON)


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("day"))
    here, there = (40.7, LON), (40.75, -73.98)
    clicks = [(1, NOON + timedelta(seconds=7), "book", None, " 40.70", "-73.990 ", None),
              (2, NOON + timedelta(seconds=9), "book", "guest", "40.7", "-73.99", None),
              (3, NOON + timedelta(seconds=20), "book", None, "40.7", "-73.99", None),
              (4, NOON, "book", None, "40.7x", "-73.99", None), (5, NOON, "nearby", None, "40.7", "-73.99", None)]
    docs = [("2026-03-02 11:59:00.000000", "a", (40.6, LON)), ("2026-03-02 12:00:01.000000", "b ", (40.6, LON)),
            ("2026-03-02 12:30:00.000000", "c", (40.6, LON)), ("2026-03-01 10:00:00.000000", "z", (40.5, LON)),
            ("2026-03-01 11:00:00.000000", "z", None)]
    bookings = [("2026-03-01 10:00:00.000000", "r1", here, there, " b ", here), ("2026-03-01 10:00:01.000000", 'r"2', here, None, "b", here)]
    lines = [(1, "VendorID,tpep_pickup_datetime\n"), (2, _line("x", 40.74)[2:]), (3, _line("x", 40.75, "-73.99,40.75")[2:]),
             (4, _line("x", 40.74, "-73.98,91")[2:]), (5, _line("x", 40.74).replace(",0.5,-", ",,-")[2:])]
    for name, rows, schema in [("trip_messages", PINGS + REQUESTS, TRIP_MESSAGES), ("map_requests", clicks, MAP_REQUESTS), ("cab_docs", docs, CAB_DOCS),
                               ("assignment_docs", bookings, ASSIGNMENT_DOCS), ("trip_files", [("t.csv", *r) for r in lines], TRIP_FILES)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_pings_and_requests(spark, day):
    pings = ingest.cab_pings(spark, day).orderBy("seq").collect()
    assert [(r.kafka_partition, r.kafka_offset, r.cab_id, r.lat, r.lon, r.batch_id - ROUND) for r in pings] == [
        (0, 0, "a", 40.7, LON, 0), (0, 1, "b", 40.71, LON, 0), (0, 2, "e", 40.9, LON, 0), (1, 0, "a", 40.701, LON, 1), (0, 3, "c", 40.73, LON, 1)]
    requests = ingest.ride_requests(spark, day).orderBy("seq").collect()
    assert [(r.kafka_offset, r.cust_id, r.lat, r.dropoff_lat, r.dropoff_lon, r.batch_id - ROUND) for r in requests] == [
        (0, "r1", 40.7011, 40.75, -73.98, 1), (1, "r2", 40.7012, None, None, 1), (2, "r3", 40.7301, 40.75, -73.98, 3),
        (3, "guest", 40.7, 40.75, -73.98, 4), (4, "guest", 40.7, 40.75, -73.98, 5)]
    assert len({r.seq for r in pings}) == len(pings) and len({r.seq for r in requests}) == len(requests)


def test_one_round_takes_the_first_free_cab_of_each_list(spark, day):
    found = {r.kafka_offset: r for r in assignment.assign_nearest(spark, day, k=2).collect()}
    assert {o: (r.cust_id, r.cab_id, r.cab_rank, r.dist_mm) for o, r in found.items()} == {
        0: ("r1", "a", 1, _far(40.7011, "a")), 1: ("r2", "b", 2, _far(40.7012, "b")), 2: ("r3", "c", 1, _far(40.7301, "c")),
        3: ("guest", None, None, None), 4: ("guest", None, None, None)}
    missed = assignment.unmatched_riders(spark, day, k=2).withColumn("second", F.unix_seconds("kafka_ts")).collect()
    assert sorted((r.kafka_offset, r.cust_id, r.lat, r.lon, r.second - 2 * ROUND) for r in missed) == [(3, "guest", 40.7, LON, 8), (4, "guest", 40.7, LON, 10)]
    assert [tuple(r) for r in assignment.retire_booked(spark, day, k=2).collect()] == [("e", 40.9, LON)]
    records = {r.cust_id: r for r in assignment.assignment_records(spark, day, k=2).collect()}
    assert set(records) == {"r1", "r2", "r3"}
    assert tuple(records["r1"].cust_dropoff_location) == (40.75, -73.98) and tuple(records["r2"].cust_dropoff_location) == (None, None)
    assert tuple(records["r2"].cust_pickup_location) == (40.7012, LON) and tuple(records["r2"].cab_location) == (40.71, LON)


def test_longer_lists_match_more_riders(spark, day):
    found = {r.k: r for r in assignment.assign_k_sweep(spark, day).collect()}
    assert {k: (r.matched, r.unmatched) for k, r in found.items()} == {1: (2, 3), 2: (3, 2), 3: (3, 2), 5: (4, 1), 10: (4, 1), 20: (4, 1)}
    assert found[1].sum_dist_mm == _far(40.7011, "a") + _far(40.7301, "c")


def test_replay_reports(spark, day):
    status = {r.kafka_offset: tuple(r)[2:] for r in dispatch.request_status(spark, day).collect()}
    assert status == {0: ("r1", ROUND + 1, "booked", None, "a"), 1: ("r2", ROUND + 1, "booked", None, "b"), 2: ("r3", ROUND + 3, "booked", None, "c"),
                      3: ("guest", ROUND + 4, "booked", None, "e"), 4: ("guest", ROUND + 5, "unmatched", None, None),
                      5: (None, None, "rejected", "too_few_fields", None), 6: (None, None, "rejected", "too_few_fields", None)}
    near = sorted([_far(40.7011, "a"), _far(40.7012, "b"), _far(40.7301, "c"), _far(40.7, "e")])
    hours = dispatch.match_distance_quantiles(spark, day).withColumn("hour_start", F.unix_seconds("hour_start")).collect()
    assert [tuple(r) for r in hours] == [(2 * ROUND, 4, near[1], near[3], near[3])]
    summary = {r.batch_id - ROUND: tuple(r)[1:] for r in dispatch.dispatch_summary_by_batch(spark, day).collect()}
    assert summary == {0: (3, 0, 0, 0, 0, 3), 1: (2, 2, 2, 0, _far(40.7011, "a") + _far(40.7012, "b"), 2),
                       3: (0, 1, 1, 0, _far(40.7301, "c"), 1), 4: (0, 1, 1, 0, _far(40.7, "e"), 0), 5: (0, 1, 0, 1, 0, 0)}


def test_fleet_after_a_round(spark, day):
    at_noon = {tuple(r) for r in dispatch.fleet_at_batch(spark, day).collect()}
    assert at_noon == {("a", 40.7, LON, ROUND), ("b", 40.71, LON, ROUND), ("e", 40.9, LON, ROUND)}
    later = {tuple(r) for r in dispatch.fleet_at_batch(spark, day, ROUND + 2).collect()}
    assert later == {("c", 40.73, LON, ROUND + 1), ("e", 40.9, LON, ROUND)}


def test_newest_position_wins_in_the_merged_fleet(spark, day):
    merged = legacy.merge_pings_into_fleet(spark, day).withColumn("updated_at", F.unix_seconds("updated_at") - 2 * ROUND).collect()
    assert {tuple(r) for r in merged} == {("a", 40.701, LON, "ping", 2), ("b", 40.71, LON, "ping", 1), ("c", 40.6, LON, "index", 1800),
                                          ("e", 40.9, LON, "ping", 1), ("z", 40.5, LON, "index", -93600)}


def test_landing_again_leaves_nothing_of_the_run_before(spark, tmp_path):
    for second, offset in ((0, 7), (7200, 8)):  # no record is rejected, so the quarantine stays empty
        root = str(tmp_path / str(offset))
        spark.createDataFrame([_message("cab-pings", offset, second, _line("a", 40.7))], TRIP_MESSAGES).write.parquet(f"{root}/trip_messages.parquet")
        landed = ingest.ingest_messages(spark, root, str(tmp_path / "out")).collect()
        assert [(r.kafka_offset, r.batch_id, r.id, r.reject_reason) for r in landed] == [(offset, ROUND + second // 2, "a", None)]


@pytest.mark.parametrize("job", [assignment.retire_booked])
def test_each_topic_is_decoded_once(spark, day, monkeypatch, job):
    """Decoding takes much of the time of jobs over all requests and cabs."""
    decoded = []
    for name in ("cab_pings", "ride_requests"):
        def counted(*args, name=name, decode=getattr(common, name), **kwargs):
            decoded.append(name)
            return decode(*args, **kwargs)
        monkeypatch.setattr(common, name, counted)
    job(spark, day).collect()
    assert sorted(decoded) == ["cab_pings", "ride_requests"]
