import random

import brute
from pyspark.sql import functions as F

from curbside.operators import spatial


def _points(rnd, n, prefix):
    # Made-up points: a city cluster plus far, polar and date-line outliers.
    pts = []
    for i in range(n):
        r = rnd.random()
        if r < 0.8:
            lat, lon = 40.7 + rnd.gauss(0, 0.05), -73.95 + rnd.gauss(0, 0.05)
        elif r < 0.85:
            lat, lon = 0.0, 0.0
        elif r < 0.9:
            lat, lon = 89.99, rnd.uniform(-180, 180)
        elif r < 0.95:
            lat, lon = rnd.uniform(-1, 1), rnd.choice([179.9995, -179.9995])
        else:
            lat, lon = -73.95, 40.7
        pts.append((f"{prefix}{i}", lat, lon))
    return pts


def test_knn_and_radius_match_brute_force(spark):
    rnd = random.Random(3)
    cabs = _points(rnd, 60, "c")
    probes = _points(rnd, 80, "p")
    c = spark.createDataFrame(cabs, "cab_id string, lat double, lon double")
    p = spark.createDataFrame(probes, "pid string, lat double, lon double")
    ids = [x[0] for x in cabs]
    # Budget 0 forces the far-field step for probes still open at wide levels.
    for budget in (spatial.GLOBAL_PAIR_BUDGET, 0):
        got = spatial.knn_join(p, c, 5, ["pid"], first_cell_m=300.0, global_pair_budget=budget).collect()
        by = {}
        for r in got:
            by.setdefault(r.pid, []).append((r.rank, r.cab_id, r.dist_mm))
        for pid, lat, lon in probes:
            order, d = brute.knn(lat, lon, ids, [x[1] for x in cabs], [x[2] for x in cabs], 5)
            assert sorted(by[pid]) == [(i + 1, ids[o], dd) for i, (o, dd) in enumerate(zip(order, d))]
    pairs = spatial.radius_join(p, c, 2000.0, ["pid"]).select("pid", "cab_id").collect()
    want = {(pid, cid) for pid, la, lo in probes for cid, cla, clo in cabs
            if brute.dist_mm(la, lo, cla, clo) <= 2_000_000}
    assert {(r.pid, r.cab_id) for r in pairs} == want
    assert spatial.nearest_to_point(c, 40.7, -73.95, 3).count() == 3
    assert spatial.within_radius(c, 0.0, 0.0, 1.0).where(F.col("dist_mm") == 0).count() == \
        sum(1 for x in cabs if x[1] == 0.0 and x[2] == 0.0)


def test_radius_join_deals_a_crowded_cell_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(spatial, "PART_PAIRS", 50, raising=False)
    # Made-up points: everybody at one station, and one rider elsewhere.
    p = spark.createDataFrame([(i, 40.7, -73.9) for i in range(40)] + [(40, 10.0, 10.0)], "pid int, lat double, lon double")
    c = spark.createDataFrame([(f"c{i}", 40.7, -73.9001) for i in range(20)], "cab_id string, lat double, lon double")
    pairs = spatial.radius_join(p, c, 400.0, ["pid"]).select("pid", "cab_id", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.pid, r.cab_id) for r in pairs) == sorted((i, f"c{j}") for i in range(40) for j in range(20))
    assert len({r.task for r in pairs}) > 4
