from pyspark.sql import functions as F

from curbside.functions.geo import distance_mm

# (from, to, expected dist_mm): hand-computed haversine cases, R = 6,371,008.8 m.
CASES = [
    ((40.7519, -73.9812), (40.7713, -73.9577), 2927596),
    ((40.72, -73.99), (40.7235, -73.99), 389183),
    ((40.72, -73.99), (40.7237, -73.99), 411422),
    ((0.0, 179.999), (0.0, -179.999), 222390),
    ((89.999, 0.0), (89.999, 180.0), 222390),
    ((0.0, 0.0), (0.0, 180.0), 20015114442),
    ((40.730610, -73.935242), (0.0, 0.0), 8661584005),
]


def test_distance_cases(spark):
    rows = [(a[0], a[1], b[0], b[1], e) for a, b, e in CASES]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double, e long")
    got = df.select(distance_mm("lat1", "lon1", "lat2", "lon2").alias("d"), "e").collect()
    assert [r.d for r in got] == [r.e for r in got]


def test_distance_is_symmetric_and_null_safe(spark):
    df = spark.createDataFrame([(40.7, -73.9, 40.8, -74.0), (40.7, -73.9, None, -74.0)],
                               "lat1 double, lon1 double, lat2 double, lon2 double")
    got = df.select(distance_mm("lat1", "lon1", "lat2", "lon2").alias("a"),
                    distance_mm("lat2", "lon2", "lat1", "lon1").alias("b")).collect()
    assert got[0].a == got[0].b
    assert got[1].a is None and got[1].b is None


def test_zero_distance(spark):
    df = spark.createDataFrame([(40.7, -73.9)], "lat double, lon double")
    assert df.select(distance_mm("lat", "lon", "lat", "lon").alias("d")).first().d == 0
    assert df.select(F.lit(1)).count() == 1
