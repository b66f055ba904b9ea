"""Runs of landed offsets, on made-up records with gaps, copies and block borders."""

from pyspark.sql import functions as F

from curbside.plans import ingest


def _runs(rows):
    """Runs by walking through each partition's sorted offsets."""
    found = []
    for part in sorted({r[:2] for r in rows}):
        offsets, last = [r[2] for r in rows if r[:2] == part], -1
        for o in sorted(set(offsets)):
            if o != last + 1 or last < 0:
                found.append([*part, o, o, o - last - 1, 0])
            found[-1][3] = last = o
            found[-1][5] += offsets.count(o) - 1
    return sorted(map(tuple, found))


def test_runs_equal_a_walk_through_the_offsets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "OFFSET_BLOCK", 8)
    rows = [("a", 0, o) for o in [*range(0, 30), 32, 33, 40, 7, 7, 33]] + [("a", 1, 5), ("b", 0, 0), ("b", 0, 8), ("b", 0, 7), ("b", 0, 16)]
    table = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long").select(
        "*", F.timestamp_seconds("kafka_offset").alias("kafka_ts"), F.lit(None).cast("string").alias("msg_key"), F.lit("x").alias("value"))
    table.write.parquet(f"{tmp_path}/trip_messages.parquet")
    got = ingest.landed_offset_runs(spark, str(tmp_path))
    assert sorted(map(tuple, got.drop("first_ts", "last_ts").collect())) == _runs(rows)
    assert got.where("unix_seconds(first_ts) != first_offset or unix_seconds(last_ts) != last_offset").count() == 0
