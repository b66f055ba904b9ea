"""Spark queries against the DuckDB statements of what they return."""

import math

import duckdb
import pytest

from curbside.plans import expected_sql
from curbside.plans import ingest, legacy, traffic

QUERIES = {
    "decode_trip_messages": ingest.decode_trip_messages,
    "rejected_messages": ingest.rejected_messages,
    "reject_reason_counts": ingest.reject_reason_counts,
    "dedupe_redeliveries": ingest.dedupe_redeliveries,
    "requests_per_rider": traffic.requests_per_rider,
    "request_rate": traffic.request_rate,
    "peak_throughput": traffic.peak_throughput,
    "compact_cab_index": legacy.compact_cab_index,
    "stale_cab_docs": legacy.stale_cab_docs,
    "latest_bookings": legacy.latest_bookings,
    "booking_for": legacy.booking_for,
    "overbooked_cabs": legacy.overbooked_cabs,
    "latest_assignments": legacy.latest_assignments,
    "retried_assignment_docs": legacy.retried_assignment_docs,
    "bookings_per_cab": legacy.bookings_per_cab,
    "import_assignment_docs": legacy.import_assignment_docs,
    "active_users_per_window": traffic.active_users_per_window,
}


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "as_tuple"):
        return round(float(v), 2)
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_expected_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("trip_messages", "trip_files", "cab_docs", "assignment_docs", "map_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    cur = con.execute(expected_sql.ALL[name])
    cols = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    got = _rows(QUERIES[name](spark, root).select(*cols).collect())
    assert got == want
