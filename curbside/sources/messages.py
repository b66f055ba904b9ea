"""Decoding of trip messages landed from the two broker topics.

A message value is one comma-separated line with no quoting: the entity ID
(cab on ``cab-pings``, rider on ``ride-requests``) followed by the 19 fields of
a yellow-cab trip row.  Decoding never fails a task: a record that cannot be
dispatched keeps a ``reject_reason`` and all typed columns null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.parse import (blank_to_null, epoch_bucket, to_double, to_int, to_money,
                                      to_timestamp_ntz)

CAB_TOPIC = "cab-pings"
RIDER_TOPIC = "ride-requests"

#: Identity of a broker record; redelivered copies share it.
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

#: Arrival order of records across both topics.
ARRIVAL_ORDER = ["kafka_ts", "topic", "kafka_partition", "kafka_offset"]

#: Seconds per dispatch round.
ROUND_SECONDS = 2

#: The 19 trip fields after the ID, in message order, with their parser.
TRIP_FIELDS = [
    ("vendor_id", "int"),
    ("pickup_ts", "ts"),
    ("dropoff_ts", "ts"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("pickup_lon", "double"),
    ("pickup_lat", "double"),
    ("rate_code", "int"),
    ("store_and_fwd_flag", "text"),
    ("dropoff_lon", "double"),
    ("dropoff_lat", "double"),
    ("payment_type", "int"),
    ("fare_amount", "money"),
    ("extra", "money"),
    ("mta_tax", "money"),
    ("tip_amount", "money"),
    ("tolls_amount", "money"),
    ("improvement_surcharge", "money"),
    ("total_amount", "money"),
]

TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]

_PARSERS = {
    "int": to_int,
    "double": to_double,
    "money": to_money,
    "ts": to_timestamp_ntz,
    "text": blank_to_null,
}

#: Characters stripped from both ends of a message line.
LINE_WHITESPACE = " \t\r\n"

#: Fewest fields a usable line can have (the total may be missing).
MIN_FIELDS = 19


def typed_trip_columns(fields: Column, first: int) -> list[Column]:
    """The 19 typed trip columns read from array ``fields`` starting at ``first``."""
    out = []
    for i, (name, kind) in enumerate(TRIP_FIELDS):
        raw = F.trim(F.get(fields, first + i))
        out.append(_PARSERS[kind](raw).alias(name))
    return out


#: Rounds per hour; output tables are partitioned by the hour of their rounds.
ROUNDS_PER_HOUR = 3600 // ROUND_SECONDS


def round_hour(batch_id: Column) -> Column:
    """Partition value of a round: the epoch hour it falls in.

    Tables keyed by round are partitioned by this hour rather than by the
    round itself: one folder per 2-second round would mean 43,200 folders a
    day of tiny files, while Parquet min/max statistics on ``batch_id`` still
    skip row groups inside an hour.
    """
    return F.floor(batch_id / F.lit(ROUNDS_PER_HOUR)).cast("bigint")


def round_of(ts: Column) -> Column:
    """Dispatch round of a broker time: ``floor(epoch seconds / 2)``."""
    return epoch_bucket(ts, ROUND_SECONDS)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode records into typed trip columns and a ``reject_reason``.

    Works row by row, so it runs on a stream as well as on a table, and keeps
    every input row (copies included) with all of its input columns.  All
    typed columns of a rejected row are null.  The parse is staged in
    separate projections so each field is split and cast once.
    """
    line = F.trim(F.col("value"), F.lit(LINE_WHITESPACE))
    staged = (records
              .withColumn("_f", F.split(line, ",", -1))
              .withColumn("_n", F.when(F.col("value").isNull(), F.lit(0)).otherwise(F.size("_f")))
              .withColumn("_id", F.trim(F.get(F.col("_f"), 0)))
              .withColumn("_lon", to_double(F.trim(F.get(F.col("_f"), 6))))
              .withColumn("_lat", to_double(F.trim(F.get(F.col("_f"), 7)))))
    lat, lon = F.col("_lat"), F.col("_lon")
    good_pickup = (lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0)
                   & lon.between(-180.0, 180.0))
    staged = staged.withColumn(
        "reject_reason",
        F.when(F.col("_n") < MIN_FIELDS, F.lit("too_few_fields"))
         .when(F.col("_id") == "", F.lit("missing_id"))
         .when(~good_pickup, F.lit("bad_pickup")))
    clean = F.col("reject_reason").isNull()
    cols = [F.when(clean, F.col("_id")).alias("id")]
    for c, name in zip(typed_trip_columns(F.col("_f"), 1), TRIP_COLUMNS):
        if name == "pickup_lon":
            c = lon
        elif name == "pickup_lat":
            c = lat
        cols.append(F.when(clean, c).alias(name))
    return staged.select(*records.columns, *cols, "reject_reason")


#: Reject reasons in the order of their codes; code 0 is a clean record.
REJECT_REASONS = ["too_few_fields", "missing_id", "bad_pickup"]


def distinct_records(decoded: DataFrame, columns: list) -> DataFrame:
    """One row per broker record of decoded rows, projected to ``columns``.

    Redelivered copies are identical, so grouping on the record's columns
    removes them; the hash aggregate collapses copies before the shuffle, so
    a record with a great many copies costs no more than one.  The reject
    reason comes out of the aggregate as ``max`` of a small code.  A filter
    on it therefore stays above the aggregate instead of being pushed into
    the scan, where Catalyst would repeat the whole parse for every field the
    condition mentions.
    """
    code = F.coalesce(F.array_position(F.array(*map(F.lit, REJECT_REASONS)), F.col("reject_reason")),
                      F.lit(0)).cast("int")
    keys = [c for c in columns if c != "reject_reason"]
    grouped = (decoded.select(*keys, code.alias("_code")).groupBy(*keys)
               .agg(F.max("_code").alias("_code")))
    reason = F.when(F.col("_code") > 0, F.element_at(F.array(*map(F.lit, REJECT_REASONS)),
                                                     F.col("_code")))
    return grouped.withColumn("reject_reason", reason).select(
        *[c if isinstance(c, str) else c for c in columns if c != "reject_reason"],
        "reject_reason")


DECODED_COLUMNS = (["topic", "kafka_partition", "kafka_offset", "kafka_ts", "id"]
                   + TRIP_COLUMNS + ["reject_reason"])


def decode_trip_messages(raw: DataFrame) -> DataFrame:
    """Every distinct landed record with its 20 typed fields and reject reason.

    Records are decoded first and deduplicated afterwards, so the shuffle
    carries typed columns rather than raw lines.
    """
    decoded = decode_records(raw.select(*RECORD_KEY, "kafka_ts", "value"))
    return distinct_records(decoded, DECODED_COLUMNS)


def decoded_with_values(raw: DataFrame) -> DataFrame:
    """Distinct records, decoded, keeping the raw ``value`` for the quarantine."""
    decoded = decode_records(raw.select(*RECORD_KEY, "kafka_ts", "value"))
    return distinct_records(decoded, DECODED_COLUMNS[:-1] + ["value", "reject_reason"])


def rejected_messages(raw: DataFrame) -> DataFrame:
    """Distinct records that decoding rejects, with their raw value."""
    decoded = decode_records(raw.select(*RECORD_KEY, "kafka_ts", "value"))
    return (distinct_records(decoded, [*RECORD_KEY, "kafka_ts", "value", "reject_reason"])
            .where(F.col("reject_reason").isNotNull()))


def clean_records(raw: DataFrame, topic: str, columns: list) -> DataFrame:
    """Distinct clean records of one topic, with the key, ``kafka_ts`` and ``columns``.

    ``columns`` are names or aliased expressions over the decoded columns.
    """
    decoded = decode_records(raw.where(F.col("topic") == topic)
                             .select(*RECORD_KEY, "kafka_ts", "value"))
    projected = decoded.select(*RECORD_KEY, "kafka_ts", *columns, "reject_reason")
    names = [c for c in projected.columns]
    return (distinct_records(projected, names).where(F.col("reject_reason").isNull())
            .drop("reject_reason"))


def with_arrival_seq(df: DataFrame) -> DataFrame:
    """Add ``seq``, a BIGINT increasing in arrival order.

    A range-partitioned sort followed by ``monotonically_increasing_id`` gives
    increasing, distinct values without gathering rows in one task.
    """
    return df.orderBy(*ARRIVAL_ORDER).withColumn("seq", F.monotonically_increasing_id())


def cab_pings(raw: DataFrame, with_seq: bool = True) -> DataFrame:
    """Clean cab pings: the trip's pickup point is the cab's position."""
    pings = (clean_records(raw, CAB_TOPIC, [F.col("id").alias("cab_id"),
                                            F.col("pickup_lat").alias("lat"),
                                            F.col("pickup_lon").alias("lon")])
             .withColumn("batch_id", round_of(F.col("kafka_ts"))))
    if with_seq:
        pings = with_arrival_seq(pings)
    return pings.select("kafka_partition", "kafka_offset", "cab_id", "lat", "lon", "kafka_ts",
                        "batch_id", *(["seq"] if with_seq else []))


def ride_requests(raw: DataFrame, with_seq: bool = True) -> DataFrame:
    """Clean ride requests with pickup and drop-off points."""
    reqs = (clean_records(raw, RIDER_TOPIC, [F.col("id").alias("cust_id"),
                                             F.col("pickup_lat").alias("lat"),
                                             F.col("pickup_lon").alias("lon"),
                                             "dropoff_lat", "dropoff_lon"])
            .withColumn("batch_id", round_of(F.col("kafka_ts"))))
    if with_seq:
        reqs = with_arrival_seq(reqs)
    return reqs.select("kafka_partition", "kafka_offset", "cust_id", "lat", "lon", "dropoff_lat",
                       "dropoff_lon", "kafka_ts", "batch_id", *(["seq"] if with_seq else []))
