import itertools

import brute

from curbside.operators import matching, spatial
from curbside.operators.matching import assign_in_order

LON = -73.99
# Three cabs and four riders on one meridian (invented positions).
CABS = [("c1", 40.7200, LON), ("c2", 40.7220, LON), ("c3", 40.7300, LON)]
RIDERS = [(1, 40.7209, LON), (2, 40.7199, LON), (3, 40.7221, LON), (4, 40.7301, LON)]
EXPECTED = {1: {1: "c1", 2: None, 3: "c2", 4: "c3"},
            2: {1: "c1", 2: "c2", 3: None, 4: "c3"},
            3: {1: "c1", 2: "c2", 3: "c3", 4: None}}


def _assign(spark, riders, cabs, k):
    r = spark.createDataFrame(riders, "seq long, lat double, lon double")
    c = spark.createDataFrame(cabs, "cab_id string, lat double, lon double")
    cand = spatial.knn_join(r, c, k, ["seq"])
    won = {row.seq: row.cab_id for row in assign_in_order(cand).collect()}
    return {s: won.get(s) for s, _, _ in riders}


def test_contention_depends_on_k(spark):
    for k, expected in EXPECTED.items():
        assert _assign(spark, RIDERS, CABS, k) == expected


def test_edge_cases(spark):
    assert _assign(spark, RIDERS, [], 3) == {s: None for s, _, _ in RIDERS}
    assert _assign(spark, [(1, 40.72, LON), (2, 40.72, LON)], [("b", 40.72, LON), ("a", 40.72, LON)], 1) == \
        {1: "a", 2: None}


def test_against_sequential_loop(spark):
    # Random riders and cabs around a few made-up hot spots, with ties.
    import random
    rnd = random.Random(7)
    spots = [(40.75, -73.98), (40.65, -73.78), (0.0, 0.0)]
    cabs = [(f"c{i}", *(round(v + rnd.gauss(0, 0.01), 3) for v in rnd.choice(spots))) for i in range(40)]
    riders = [(i, *(round(v + rnd.gauss(0, 0.01), 3) for v in rnd.choice(spots))) for i in range(120)]
    for k in (1, 3, 10):
        want = brute.greedy_one_round([(s, la, lo) for s, la, lo in riders], cabs, k)
        got = _assign(spark, riders, cabs, k)
        assert got == {s: (None if want[s] is None else want[s][0]) for s, _, _ in riders}
    assert len(list(itertools.islice(cabs, 3))) == 3


def test_later_rounds_read_fewer_rows(spark, monkeypatch):
    # request i lists cabs i - 1, i, ..., i + 3, so that each takes a cab that the next one wants most
    lists = [(i, rank, f"c{i + rank - 2:03}", 10 * rank) for i in range(1, 200) for rank in range(1, 6)]
    lists += [(i, rank, f"c{rank - 1:03}", rank) for i in range(200, 260) for rank in range(1, 6)]
    read = []
    monkeypatch.setattr(matching, "_proposal_round", lambda rows, scope, step=matching._proposal_round: (
        read.append(rows.count()) or step(rows, scope)))
    found = matching.assign_in_order(spark.createDataFrame(lists, "seq long, rank int, cab_id string, dist_mm long"))
    taken, want = set(), {}
    for seq, rank, cab, _ in sorted(lists):
        if seq not in want and cab not in taken:
            want[seq] = cab, rank
            taken.add(cab)
    assert {r.seq: (r.cab_id, r["rank"]) for r in found.collect()} == want
    assert all(later < earlier for earlier, later in zip(read, read[1:]))


def test_cabs_surely_taken_leave_the_lists(spark):
    # 50 riders like the same cab best and list another one second: only the first rider can get the first cab
    lists = [(i, rank, cab, rank) for i in range(50) for rank, cab in ((1, "a"), (2, "b"))]
    left = matching.without_taken(spark.createDataFrame(lists, "seq long, rank int, cab_id string, dist_mm long"))
    assert sorted((r.seq, r.cab_id) for r in left.collect() if r.cab_id == "a") == [(0, "a")]
    assert {r.seq: r.cab_id for r in matching.assign_in_order(left).collect()} == {0: "a", 1: "b"}
