"""Corner cases where a nearly right grid, ranking or state table loses an answer."""

import os

import numpy as np

from curbside.operators.rounds import nearest_lists
from curbside.operators.spatial import knn_join, radius_join
from curbside.streaming import tables


def _points(spark, key, rows):
    return spark.createDataFrame(rows, f"{key} string, lat double, lon double")


def test_a_cab_on_the_date_line_is_found(spark):
    found = knn_join(_points(spark, "rider", [("r", 0.0, 170.0)]), _points(spark, "cab_id", [("c", 0.0, -180.0)]), 1, ["rider"])
    assert [r.cab_id for r in found.collect()] == ["c"]


def test_a_pair_at_exactly_the_radius_is_found(spark):
    found = radius_join(_points(spark, "rider", [("r", -8.993203637245382e-11, 0.0)]),
                        _points(spark, "cab_id", [("c", 0.0035972841528592436, 0.0)]), 400.0, ["rider"])
    assert [r.dist_mm for r in found.collect()] == [400_000]


def test_distance_outweighs_the_cab_id_in_a_large_fleet():
    # two free cabs of a fleet of 100,000: the nearer one has the last ID
    near, far = np.array([40.70001, 40.70002]), np.array([-73.9, -73.9])
    index, _ = nearest_lists(np.array([40.7]), np.array([-73.9]), near, far, np.array([99_999, 0]), 1)
    assert index.tolist() == [[0]]


def test_a_retried_version_builds_on_the_one_before(spark, tmp_path):
    path = os.path.join(tmp_path, "state")
    for version in (0, 1):
        tables.write_snapshot(spark.createDataFrame([(version,)], "v int"), path, version)
    assert [r.v for r in tables.read_before(spark, path, "v int", 1).collect()] == [0]
    assert tables.read_before(spark, path, "v int", 0).count() == 0
