import datetime as dt
from decimal import Decimal

from curbside.sources.messages import decode_records

# A trip line made up for this test: a rider ID, then the 19 trip fields.
SAMPLE = ("r1,1,2019-07-04 08:15:30,2019-07-04 08:41:02,2,3.25,-73.981200,40.751900, 1,N,"
          "-73.957700123456789,40.771300987654321,2,14.5,1,0.5,2.75,0,0.3,19.05")


def _decode(spark, values):
    rows = [("ride-requests", 0, i, dt.datetime(2026, 3, 2), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, "
                                     "kafka_ts timestamp, value string")
    return {r.kafka_offset: r for r in decode_records(df).collect()}


def test_sample_and_variants(spark):
    fields = SAMPLE.split(",")
    got = _decode(spark, [
        SAMPLE,
        SAMPLE + "\r\n",
        ",".join(fields[:19]),
        SAMPLE + ",extra," + "x" * 5000,
        ",".join(fields[:18]),
        "",
        None,
        " ," + ",".join(fields[1:]),
        ",".join(fields[:6] + ["NaN", "40.7"] + fields[8:]),
        ",".join(fields[:6] + ["0", "0"] + fields[8:]),
        ",".join(fields[:6] + ["-73.9", "95"] + fields[8:]),
        ",".join(fields[:2] + ["2019-13-01 00:00:00"] + fields[3:]),
    ])
    s = got[0]
    assert s.reject_reason is None and s.id == "r1" and s.rate_code == 1
    assert s.total_amount == Decimal("19.05") and s.fare_amount == Decimal("14.50")
    assert s.pickup_ts == dt.datetime(2019, 7, 4, 8, 15, 30) and s.store_and_fwd_flag == "N"
    assert got[1].reject_reason is None and got[1].total_amount == Decimal("19.05")
    assert got[2].reject_reason is None and got[2].total_amount is None
    assert got[3].reject_reason is None and got[3].total_amount == Decimal("19.05")
    for i in (4, 5, 6):
        assert got[i].reject_reason == "too_few_fields"
        assert got[i].id is None and got[i].pickup_lat is None
    assert got[7].reject_reason == "missing_id"
    assert got[8].reject_reason == "bad_pickup"
    assert got[9].reject_reason is None and got[9].pickup_lat == 0.0
    assert got[10].reject_reason == "bad_pickup"
    assert got[11].reject_reason is None and got[11].pickup_ts is None
