import random

import numpy as np
import pandas as pd

from curbside.operators import neighbours
from curbside.operators.rounds import FLEET, PING, REQUEST, play_stretch


def _rows(seed):
    # Made-up stretch: a starting fleet, pings and requests over 40 rounds,
    # clustered in a city with a few far points.
    rnd = random.Random(seed)
    rows = []
    def pt():
        if rnd.random() < 0.05:
            return 0.0, 0.0
        return 40.7 + rnd.gauss(0, 0.03), -73.95 + rnd.gauss(0, 0.03)
    for i in range(60):
        la, lo = pt()
        rows.append((0, FLEET, 0, 0, 9, i, f"c{i:03d}", la, lo, None, None, rnd.random() < 0.2))
    off = 0
    for b in range(1, 41):
        for _ in range(rnd.randint(0, 4)):
            la, lo = pt()
            off += 1
            rows.append((0, PING, b, b * 10 + off, 1, off, f"c{rnd.randint(0, 80):03d}", la, lo, None, None, None))
        for _ in range(rnd.randint(0, 4)):
            la, lo = pt()
            off += 1
            rows.append((0, REQUEST, b, b * 10 + off, 2, off, f"r{off}", la, lo, 40.7, -73.9, None))
    return pd.DataFrame(rows, columns=["stretch", "kind", "batch_id", "ts", "part", "off", "id", "lat",
                                       "lon", "dropoff_lat", "dropoff_lon", "taken"])


def test_grid_index_gives_the_same_rounds_as_the_full_scan():
    for seed in range(5):
        rows = _rows(seed)
        plain = play_stretch(rows, k=3, grid_min_cabs=10 ** 9)
        grid = play_stretch(rows, k=3, grid_min_cabs=0)
        cols = ["row_kind", "req_offset", "cab_id", "dist_mm", "cab_rank", "taken"]
        a = plain[cols].astype(str).sort_values(cols).reset_index(drop=True)
        b = grid[cols].astype(str).sort_values(cols).reset_index(drop=True)
        assert a.equals(b)
        assert np.any(plain["row_kind"] == "assign")


def test_requests_are_compared_with_the_cabs_near_them_only(monkeypatch):
    # Made-up city of 20,000 cabs, most of them taken; 50 requests in each of 40 rounds.
    rnd = np.random.default_rng(1)
    n, asked = 20_000, 2_000
    rows = pd.DataFrame({"stretch": 0, "kind": FLEET, "batch_id": 0, "ts": 0, "part": 0, "off": range(n), "id": [f"c{i}" for i in range(n)],
                         "lat": rnd.normal(40.7, 0.05, n), "lon": rnd.normal(-73.9, 0.05, n), "taken": rnd.random(n) < 0.8})
    wanted = pd.DataFrame({"stretch": 0, "kind": REQUEST, "batch_id": 1 + np.arange(asked) // 50, "ts": range(asked), "part": 0,
                           "off": range(asked), "id": "r", "lat": rnd.normal(40.7, 0.05, asked),
                           "lon": rnd.normal(-73.9, 0.05, asked), "taken": None})
    compared = []
    monkeypatch.setattr(neighbours, "haversine_mm", lambda *points, mm=neighbours.haversine_mm: (
        compared.append(mm(*points)) or compared[-1]))
    played = play_stretch(pd.concat([rows, wanted]).assign(dropoff_lat=np.nan, dropoff_lon=np.nan))
    assert played["dist_mm"].notna().sum() == asked
    assert sum(found.size for found in compared) < 200 * asked


def test_a_crowded_place_does_not_make_the_whole_fleet_sorted_anew(monkeypatch):
    # Made-up city of 5,000 free cabs; every other one of 1,000 requests comes from the same station.
    rnd = np.random.default_rng(2)
    n, asked = 5_000, 1_000
    rows = pd.DataFrame({"stretch": 0, "kind": FLEET, "batch_id": 0, "ts": 0, "part": 0, "off": range(n), "id": [f"c{i}" for i in range(n)],
                         "lat": rnd.normal(40.7, 0.05, n), "lon": rnd.normal(-73.9, 0.05, n), "taken": False})
    station = np.arange(asked) % 2 == 0
    wanted = pd.DataFrame({"stretch": 0, "kind": REQUEST, "batch_id": 1 + np.arange(asked) // 5, "ts": range(asked), "part": 0,
                           "off": range(asked), "id": "r", "lat": np.where(station, 40.7, rnd.normal(40.7, 0.05, asked)),
                           "lon": np.where(station, -73.9, rnd.normal(-73.9, 0.05, asked)), "taken": None})
    rows = pd.concat([rows, wanted]).assign(dropoff_lat=np.nan, dropoff_lon=np.nan)
    plain = play_stretch(rows, grid_min_cabs=10 ** 9)
    sorted_anew = []
    monkeypatch.setattr(neighbours, "_first_cell_m", lambda *a, size=neighbours._first_cell_m: sorted_anew.append(1) or size(*a))
    pd.testing.assert_frame_equal(play_stretch(rows), plain)
    assert plain["cab_id"].notna().sum() == asked + n
    assert len(sorted_anew) < 15
