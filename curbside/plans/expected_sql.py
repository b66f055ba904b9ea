"""DuckDB SQL stating what the queries return, used as cross-engine checks.

Each statement reads the raw tables as views named after them and returns
the same columns as the Spark query of the same name.  Decoding is written
once as a fragment (``DECODED``) that the other statements build on.  Only
queries whose result SQL can state exactly have an entry.
"""

from __future__ import annotations

_DEC = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _field(i: int) -> str:
    return f"trim(f[{i + 1}])"


def _dbl(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_DEC}') AND isfinite(TRY_CAST({x} AS DOUBLE)) "
            f"THEN TRY_CAST({x} AS DOUBLE) END)")


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _money(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_DEC}') THEN TRY_CAST({x} AS DECIMAL(10,2)) END)"


def _ts(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({x} AS TIMESTAMP) END)")


_KINDS = [("vendor_id", _int), ("pickup_ts", _ts), ("dropoff_ts", _ts), ("passenger_count", _int),
          ("trip_distance", _dbl), ("pickup_lon", _dbl), ("pickup_lat", _dbl), ("rate_code", _int),
          ("store_and_fwd_flag", lambda x: f"NULLIF({x}, '')"), ("dropoff_lon", _dbl),
          ("dropoff_lat", _dbl), ("payment_type", _int), ("fare_amount", _money), ("extra", _money),
          ("mta_tax", _money), ("tip_amount", _money), ("tolls_amount", _money),
          ("improvement_surcharge", _money), ("total_amount", _money)]

_REASON = (f"CASE WHEN value IS NULL OR len(f) < 19 THEN 'too_few_fields' "
           f"WHEN {_field(0)} = '' THEN 'missing_id' "
           f"WHEN {_dbl(_field(7))} IS NULL OR {_dbl(_field(6))} IS NULL "
           f"OR {_dbl(_field(7))} NOT BETWEEN -90 AND 90 OR {_dbl(_field(6))} NOT BETWEEN -180 AND 180 "
           f"THEN 'bad_pickup' END")

#: Every distinct landed record, decoded (all typed columns null when rejected).
DECODED = (
    "WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM trip_messages), "
    "s AS (SELECT *, CASE WHEN value IS NULL THEN []::VARCHAR[] "
    "ELSE string_split(trim(value, ' \t\r\n'), ',') END AS f FROM d), "
    f"r AS (SELECT *, {_REASON} AS reject_reason FROM s) "
    "SELECT topic, kafka_partition, kafka_offset, kafka_ts, "
    f"CASE WHEN reject_reason IS NULL THEN {_field(0)} END AS id, "
    + ", ".join(f"CASE WHEN reject_reason IS NULL THEN {fn(_field(i + 1))} END AS {name}"
                for i, (name, fn) in enumerate(_KINDS))
    + ", reject_reason, value FROM r")

_HAV = ("(2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0, "
        "pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        "* pow(sin(radians({lon2} - {lon1}) / 2), 2))))))")


def hav_m(lat1, lon1, lat2, lon2) -> str:
    return _HAV.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


def dist_mm(lat1, lon1, lat2, lon2) -> str:
    # least()/greatest() skip nulls, so a missing coordinate must give null explicitly.
    known = " AND ".join(f"{c} IS NOT NULL" for c in (lat1, lon1, lat2, lon2))
    return f"(CASE WHEN {known} THEN CAST(floor({hav_m(lat1, lon1, lat2, lon2)} * 1000 + 0.5) AS BIGINT) END)"


_ROUND = "CAST(floor(epoch_us(kafka_ts) / 2000000) AS BIGINT)"

PINGS = (f"SELECT kafka_partition, kafka_offset, id AS cab_id, pickup_lat AS lat, pickup_lon AS lon, "
         f"kafka_ts, {_ROUND} AS batch_id FROM ({DECODED}) WHERE topic = 'cab-pings' AND reject_reason IS NULL")
REQUESTS = (f"SELECT kafka_partition, kafka_offset, id AS cust_id, pickup_lat AS lat, pickup_lon AS lon, "
            f"dropoff_lat, dropoff_lon, kafka_ts, {_ROUND} AS batch_id FROM ({DECODED}) "
            f"WHERE topic = 'ride-requests' AND reject_reason IS NULL")
LATEST = (f"SELECT cab_id, arg_max(lat, (kafka_ts, kafka_partition, kafka_offset)) AS lat, "
          f"arg_max(lon, (kafka_ts, kafka_partition, kafka_offset)) AS lon, max(kafka_ts) AS kafka_ts, "
          f"arg_max(batch_id, (kafka_ts, kafka_partition, kafka_offset)) AS batch_id FROM ({PINGS}) GROUP BY cab_id")

_COLS = ("topic, kafka_partition, kafka_offset, kafka_ts, id, " + ", ".join(n for n, _ in _KINDS)
         + ", reject_reason")

KNN = (f"SELECT * FROM (SELECT r.kafka_partition, r.kafka_offset, r.cust_id, c.cab_id, "
       f"{dist_mm('r.lat', 'r.lon', 'c.lat', 'c.lon')} AS dist_mm FROM ({REQUESTS}) r, ({LATEST}) c) "
       f"QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY dist_mm, cab_id) <= 10")

_DOC_TS = "CAST(doc_id || 'Z' AS TIMESTAMPTZ)"
_GOOD_DOC = ("cab_location IS NOT NULL AND isfinite(cab_location.lat) AND isfinite(cab_location.lon) "
             "AND cab_location.lat BETWEEN -90 AND 90 AND cab_location.lon BETWEEN -180 AND 180")
COMPACT = (f"SELECT trim(cab_id) AS cab_id, arg_max(doc_id, {_DOC_TS}) AS doc_id, "
           f"arg_max(cab_location.lat, {_DOC_TS}) AS lat, arg_max(cab_location.lon, {_DOC_TS}) AS lon "
           f"FROM cab_docs WHERE {_GOOD_DOC} GROUP BY trim(cab_id)")
_ADOCS = (f"SELECT doc_id, {_DOC_TS} AS assigned_at, CAST(floor(epoch_us({_DOC_TS}) / 2000000) AS BIGINT) AS batch_id, "
          "trim(cust_id) AS cust_id, trim(cab_id) AS cab_id, cust_pickup_location, cust_dropoff_location, "
          "cab_location FROM assignment_docs")
_WITH_ORIGINAL = (f"SELECT a.*, first_value(doc_id) OVER (PARTITION BY cust_id, cab_id, cust_pickup_location, "
                  f"cust_dropoff_location, cab_location ORDER BY assigned_at, doc_id) AS original_doc_id FROM ({_ADOCS}) a")

_POINT = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_MAP = ("SELECT *, CASE WHEN regexp_full_match(trim(lat_text), " + _POINT + ") "
        "THEN TRY_CAST(trim(lat_text) AS DOUBLE) END AS plat, "
        "CASE WHEN regexp_full_match(trim(lon_text), " + _POINT + ") "
        "THEN TRY_CAST(trim(lon_text) AS DOUBLE) END AS plon FROM map_requests")

NEARBY = (f"WITH probes AS (SELECT request_id, requested_at, plat, plon FROM ({_MAP}) WHERE route = 'nearby' "
          f"AND plat BETWEEN -90 AND 90 AND plon BETWEEN -180 AND 180), "
          f"as_of AS (SELECT q.request_id, q.plat, q.plon, p.cab_id, "
          f"arg_max(p.lat, (p.kafka_ts, p.kafka_partition, p.kafka_offset)) AS cab_lat, "
          f"arg_max(p.lon, (p.kafka_ts, p.kafka_partition, p.kafka_offset)) AS cab_lon "
          f"FROM probes q JOIN ({PINGS}) p ON p.kafka_ts <= q.requested_at GROUP BY ALL) "
          f"SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY dist_mm, cab_id) AS INTEGER) "
          f"AS rank, cab_id, cab_lat, cab_lon, dist_mm FROM (SELECT *, {dist_mm('plat', 'plon', 'cab_lat', 'cab_lon')} "
          f"AS dist_mm FROM as_of) QUALIFY rank <= 10")

_ACTIVE = (f"SELECT to_timestamp(floor(epoch_us(kafka_ts) / 300000000) * 300) AS window_start, kind, who "
           f"FROM (SELECT kafka_ts, 'cab' AS kind, cab_id AS who FROM ({PINGS}) UNION ALL "
           f"SELECT kafka_ts, 'rider' AS kind, cust_id AS who FROM ({REQUESTS}))")

ALL = {
    "nearby_cabs_lookup": NEARBY,
    "active_users_per_window": (f"SELECT window_start, count(DISTINCT who) FILTER (WHERE kind = 'cab') AS cabs, "
                                f"count(DISTINCT who) FILTER (WHERE kind = 'rider') AS riders FROM ({_ACTIVE}) "
                                f"GROUP BY window_start"),
    "decode_trip_messages": f"SELECT {_COLS} FROM ({DECODED})",
    "rejected_messages": (f"SELECT topic, kafka_partition, kafka_offset, kafka_ts, value, reject_reason "
                          f"FROM ({DECODED}) WHERE reject_reason IS NOT NULL"),
    "reject_reason_counts": (f"SELECT d.topic, coalesce(reject_reason, 'clean') AS outcome, count(*) AS records, "
                             f"CAST(sum(n) - count(*) AS BIGINT) AS copies FROM ({DECODED}) d JOIN (SELECT topic, kafka_partition, "
                             f"kafka_offset, count(*) AS n FROM trip_messages GROUP BY ALL) c USING "
                             f"(topic, kafka_partition, kafka_offset) GROUP BY ALL"),
    "dedupe_redeliveries": ("SELECT topic, kafka_partition, kafka_offset, any_value(kafka_ts) AS kafka_ts, "
                            "any_value(msg_key) AS msg_key, any_value(value) AS value, CAST(count(*) AS INTEGER) "
                            "AS copies FROM trip_messages GROUP BY topic, kafka_partition, kafka_offset"),
    "latest_positions": LATEST,
    "nearest_cabs": (f"SELECT CAST(row_number() OVER (ORDER BY dist_mm, cab_id) AS INTEGER) AS rank, * FROM "
                     f"(SELECT cab_id, lat, lon, {dist_mm('40.730610', '-73.935242', 'lat', 'lon')} AS dist_mm "
                     f"FROM ({LATEST})) ORDER BY dist_mm, cab_id LIMIT 10"),
    "within_radius": (f"SELECT * FROM (SELECT cab_id, lat, lon, {dist_mm('40.72', '-73.99', 'lat', 'lon')} "
                      f"AS dist_mm FROM ({LATEST})) WHERE dist_mm <= 400000"),
    "knn_join": (f"SELECT kafka_partition, kafka_offset, CAST(row_number() OVER (PARTITION BY kafka_partition, "
                 f"kafka_offset ORDER BY dist_mm, cab_id) AS INTEGER) AS rank, cust_id, cab_id, dist_mm FROM ({KNN})"),
    "radius_join": (f"SELECT * FROM (SELECT r.kafka_partition, r.kafka_offset, r.cust_id, c.cab_id, "
                    f"{dist_mm('r.lat', 'r.lon', 'c.lat', 'c.lon')} AS dist_mm FROM ({REQUESTS}) r, ({LATEST}) c) "
                    f"WHERE dist_mm <= 400000"),
    "radius_counts": (f"SELECT r.kafka_partition, r.kafka_offset, any_value(r.cust_id) AS cust_id, "
                      f"count(c.cab_id) FILTER (WHERE {dist_mm('r.lat', 'r.lon', 'c.lat', 'c.lon')} <= 400000) "
                      f"AS cabs_in_radius FROM ({REQUESTS}) r, ({LATEST}) c GROUP BY ALL"),
    "requests_per_rider": (f"SELECT cust_id, count(*) AS requests, min(kafka_ts) AS first_ts, max(kafka_ts) AS "
                           f"last_ts FROM ({REQUESTS}) GROUP BY cust_id"),
    "request_rate": ("SELECT to_timestamp(floor(epoch_us(kafka_ts) / 5000000) * 5) AS window_start, topic, "
                     "count(*) AS records, count(*) / 5.0 AS per_second FROM (SELECT DISTINCT topic, "
                     "kafka_partition, kafka_offset, kafka_ts FROM trip_messages) GROUP BY ALL"),
    "peak_throughput": ("SELECT CAST(row_number() OVER (ORDER BY records DESC, second_start) AS INTEGER) AS rank, * "
                        "FROM (SELECT to_timestamp(floor(epoch_us(kafka_ts) / 1000000)) AS second_start, "
                        "count(*) AS records, count(*) FILTER (WHERE topic = 'cab-pings') AS cab_records, "
                        "count(*) FILTER (WHERE topic = 'ride-requests') AS rider_records FROM (SELECT DISTINCT "
                        "topic, kafka_partition, kafka_offset, kafka_ts FROM trip_messages) GROUP BY 1) "
                        "ORDER BY records DESC, second_start LIMIT 10"),
    "compact_cab_index": COMPACT,
    "stale_cab_docs": (f"SELECT d.doc_id, trim(d.cab_id) AS cab_id, CASE WHEN {_GOOD_DOC.replace('cab_location', 'd.cab_location')} "
                       f"THEN 'superseded' ELSE 'bad_location' END AS reason, k.doc_id AS kept_doc_id "
                       f"FROM cab_docs d LEFT JOIN ({COMPACT}) k ON trim(d.cab_id) = k.cab_id "
                       f"WHERE k.doc_id IS NULL OR d.doc_id <> k.doc_id"),
    "latest_bookings": (f"SELECT cust_id, arg_max(cab_id, (assigned_at, doc_id)) AS cab_id, "
                        f"arg_max(doc_id, (assigned_at, doc_id)) AS doc_id FROM ({_ADOCS}) GROUP BY cust_id"),
    "booking_for": (f"SELECT cust_id, arg_max(cab_id, (assigned_at, doc_id)) AS cab_id, "
                    f"arg_max(doc_id, (assigned_at, doc_id)) AS doc_id FROM ({_ADOCS}) WHERE cust_id = 'guest' "
                    f"GROUP BY cust_id"),
    "overbooked_cabs": (f"SELECT batch_id, cab_id, count(DISTINCT cust_id) AS riders, count(*) AS docs "
                        f"FROM ({_ADOCS}) GROUP BY ALL HAVING count(DISTINCT cust_id) > 1"),
    "latest_assignments": (f"SELECT CAST(row_number() OVER (ORDER BY {_DOC_TS} DESC, doc_id DESC) AS INTEGER) AS rank, "
                           f"doc_id, cust_id, cab_id FROM assignment_docs ORDER BY {_DOC_TS} DESC, doc_id DESC LIMIT 5"),
    "retried_assignment_docs": (f"SELECT doc_id, original_doc_id, cust_id, cab_id FROM ({_WITH_ORIGINAL}) "
                                f"WHERE doc_id <> original_doc_id"),
    "bookings_per_cab": (f"SELECT cab_id, count(*) AS bookings, count(DISTINCT cust_id) AS riders, "
                         f"min(assigned_at) AS first_at, max(assigned_at) AS last_at FROM ({_WITH_ORIGINAL}) "
                         f"WHERE doc_id = original_doc_id GROUP BY cab_id"),
    "import_assignment_docs": (f"SELECT doc_id, assigned_at, batch_id, cust_id, cust_pickup_location.lat AS pickup_lat, "
                               f"cust_pickup_location.lon AS pickup_lon, cust_dropoff_location.lat AS dropoff_lat, "
                               f"cust_dropoff_location.lon AS dropoff_lon, cab_id, cab_location.lat AS cab_lat, "
                               f"cab_location.lon AS cab_lon, "
                               f"{dist_mm('cust_pickup_location.lat', 'cust_pickup_location.lon', 'cab_location.lat', 'cab_location.lon')} "
                               f"AS dist_mm FROM ({_WITH_ORIGINAL}) WHERE doc_id = original_doc_id"),
    "nearest_cab_docs": (f"SELECT CAST(row_number() OVER (ORDER BY dist_mm, doc_id) AS INTEGER) AS rank, * FROM "
                         f"(SELECT doc_id, cab_id, {dist_mm('40.730610', '-73.935242', 'cab_location.lat', 'cab_location.lon')} "
                         f"AS dist_mm FROM cab_docs WHERE cab_location.lat IS NOT NULL AND cab_location.lon IS NOT NULL) "
                         f"ORDER BY dist_mm, doc_id LIMIT 10"),
    "parse_map_requests": ("SELECT request_id, requested_at, route, rider_id, "
                           "CASE WHEN ok THEN plat END AS lat, CASE WHEN ok THEN plon END AS lon, "
                           "CASE WHEN NOT ok THEN 'bad_point' END AS reject_reason FROM (SELECT *, "
                           "coalesce(plat BETWEEN -90 AND 90 AND plon BETWEEN -180 AND 180, false) AS ok FROM ("
                           + _MAP + "))"),
}
