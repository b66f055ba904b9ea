"""What-if runs of the dispatcher against plain loops over the same rows."""

import glob
import json
from datetime import datetime, timedelta

import brute
from pyspark.sql import functions as F

from curbside.operators.spatial import knn_join

EPOCH = datetime(1970, 1, 1)


def _event(kind, batch, order, who, lat, lon, key=None):
    return dict(kind=kind, batch_id=batch, order=order, id=who, lat=lat, lon=lon, key=key)


def test_requests_at_one_point_share_a_search(spark):
    cabs = spark.createDataFrame([(f"c{i}", 40.7 + i / 1000, -74.0) for i in range(30)], "cab_id string, lat double, lon double")
    points = [(0.0, 0.0)] * 500 + [(-0.0, 0.0), (40.7101, -74.0), (40.7101, -74.0), (None, 1.0)]
    probes = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, lat double, lon double")
    near = knn_join(probes, cabs, 3, ["id"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "cab_id"))).alias("near"))
    found = {r.id: [c.cab_id for c in r.near] for r in near.collect()}
    assert found == {i: ["c10", "c11", "c9"] if p[0] else ["c0", "c1", "c2"] for i, p in enumerate(points) if p[0] is not None}
