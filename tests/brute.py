"""Brute-force, single-process versions of the dispatch rules.

They loop over plain Python and NumPy and serve only as expected answers for the
Spark jobs in the tests.
"""

from __future__ import annotations

import math

import numpy as np

R = 6371008.8


def dist_mm_np(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dphi = p2 - p1
    dl = np.radians(lon2) - np.radians(lon1)
    a = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    a = np.clip(a, 0.0, 1.0)
    m = 2.0 * R * np.arcsin(np.sqrt(a))
    return np.floor(m * 1000.0 + 0.5).astype(np.int64)


def dist_mm(lat1, lon1, lat2, lon2):
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in (lat1, lon1, lat2, lon2)):
        return None
    return int(dist_mm_np(np.array([lat1]), np.array([lon1]), np.array([lat2]), np.array([lon2]))[0])


def knn(req_lat, req_lon, cab_ids, cab_lat, cab_lon, k):
    """Indices of the k nearest cabs by (dist_mm, cab_id), and the distances."""
    if len(cab_ids) == 0:
        return [], []
    d = dist_mm_np(np.full(len(cab_ids), req_lat), np.full(len(cab_ids), req_lon),
                   np.asarray(cab_lat, dtype=float), np.asarray(cab_lon, dtype=float))
    order = sorted(range(len(cab_ids)), key=lambda i: (int(d[i]), cab_ids[i]))[:k]
    return order, [int(d[i]) for i in order]


def greedy_one_round(requests, cabs, k):
    """Serial dictatorship: requests (ordered) each take their first free listed cab.

    ``requests``: list of (key, lat, lon); ``cabs``: list of (cab_id, lat, lon).
    Returns {key: (cab_id, rank, dist_mm) or None}.
    """
    ids = [c[0] for c in cabs]
    lat = [c[1] for c in cabs]
    lon = [c[2] for c in cabs]
    lists = {}
    for key, rlat, rlon in requests:
        order, d = knn(rlat, rlon, ids, lat, lon, k)
        lists[key] = [(ids[i], r + 1, dd) for r, (i, dd) in enumerate(zip(order, d))]
    taken = set()
    out = {}
    for key, _, _ in requests:
        out[key] = None
        for cab, rank, dd in lists[key]:
            if cab not in taken:
                taken.add(cab)
                out[key] = (cab, rank, dd)
                break
    return out


def replay(events, k=10):
    """Multi-round dispatch.

    ``events``: iterable of dicts with keys kind ('ping'/'request'), batch_id,
    order (sortable arrival key), id, lat, lon, key.  Returns
    ({request key: (batch_id, cab_id, cab_lat, cab_lon, dist_mm) or (batch_id, None...)},
    fleet dict cab_id -> (lat, lon, batch_id)).
    """
    by_batch = {}
    for e in events:
        by_batch.setdefault(e["batch_id"], []).append(e)
    fleet = {}
    out = {}
    for b in sorted(by_batch):
        evs = sorted(by_batch[b], key=lambda e: e["order"])
        for e in evs:
            if e["kind"] == "ping":
                fleet[e["id"]] = (e["lat"], e["lon"], b)
        reqs = [e for e in evs if e["kind"] == "request"]
        if not reqs:
            continue
        cabs = [(c, v[0], v[1]) for c, v in fleet.items()]
        res = greedy_one_round([(e["key"], e["lat"], e["lon"]) for e in reqs], cabs, k)
        for e in reqs:
            r = res[e["key"]]
            if r is None:
                out[e["key"]] = (b, None, None, None, None)
            else:
                cab, _, dd = r
                out[e["key"]] = (b, cab, fleet[cab][0], fleet[cab][1], dd)
                del fleet[cab]
    return out, fleet
