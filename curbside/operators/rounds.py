"""Round-by-round dispatch of one stretch of time, as a pandas helper.

This is the stateful core of the dispatcher.  Given the fleet at the start of
a stretch of rounds (each cab's latest position and whether it is taken) and
the stretch's pings and ride requests, it plays the rounds in order:

1. every cab that pings in the round becomes available at its last ping of
   the round;
2. each request of the round lists its ``k`` nearest available cabs once, by
   ``(dist_mm, cab_id)``;
3. requests in arrival order each take the first listed cab that no earlier
   request of the round took; a request whose list is used up is unmatched;
4. taken cabs leave the fleet until they ping again.

Spark calls it per stretch through ``applyInPandas``; the jobs in
:mod:`curbside.plans.replay` and :mod:`curbside.streaming.dispatcher` decide which
rows form a stretch and what its starting fleet is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from curbside.operators.neighbours import GRID_MIN_CABS, CabGrid, nearest_lists

__all__ = ["nearest_lists", "play_stretch"]

#: Row kinds of the input frame.
FLEET, PING, REQUEST = 0, 1, 2

#: Columns of the input frame.
INPUT_SCHEMA = ("stretch long, kind int, batch_id long, ts long, part int, off long, id string, "
                "lat double, lon double, dropoff_lat double, dropoff_lon double, taken boolean")

#: Columns of the output frame: one ``assign`` row per request and one
#: ``state`` row per cab in the fleet at the end of the stretch.
OUTPUT_SCHEMA = ("stretch long, row_kind string, batch_id long, req_partition int, req_offset long, "
                 "cust_id string, pickup_lat double, pickup_lon double, dropoff_lat double, "
                 "dropoff_lon double, cab_id string, cab_lat double, cab_lon double, dist_mm long, "
                 "cab_rank int, ping_partition int, ping_offset long, taken boolean")


_OUTPUT_TYPES = [tuple(c.split()) for c in OUTPUT_SCHEMA.split(", ")]
OUTPUT_COLUMNS = [name for name, _ in _OUTPUT_TYPES]


#: Of the free cabs, the share that the requests searched for together may take.
SHARE_AT_ONCE = 0.1

#: Of the requests searched for together, the share (and the number that is always allowed) that may be looked up again.
AGAIN_SHARE, AGAIN_AT_LEAST = 0.1, 100

#: How many times longer than needed the lists are, as earlier requests take some of the cabs.
SPARE = 2

#: In place of a cab: the list is too short to tell.
UNSURE = -2

NEVER = np.iinfo(np.int64).max


def _latest_pings(rows: pd.DataFrame) -> pd.DataFrame:
    """Each cab's last ping of each round, in order of rounds, with ``until``: the round of the cab's next ping."""
    last = rows.sort_values(["slot", "batch_id", "ts", "part", "off"]).drop_duplicates(["slot", "batch_id"], keep="last")
    following = last["batch_id"].shift(-1, fill_value=0)
    last = last.assign(until=following.where(last["slot"] == last["slot"].shift(-1), NEVER).astype("int64"))
    return last.sort_values("batch_id", kind="stable")


def _serve(cabs: CabGrid, lat, lon, rounds, k: int) -> tuple[list, list, list]:
    """Give each request the first cab on its list that nobody took.

    The lists are looked up together, as if nobody had taken any cab since the
    first round.  Cabs taken in earlier rounds are passed over and do not count.
    Where that uses up a list, the request is looked up again by itself among
    the cabs still free in its round.  When that has happened to too many, the
    answer ends before that request's round.  Returns the cab (-1: none), its
    rank and its distance per request.
    """
    found = cabs.nearest(lat, lon, k * SPARE, rounds)
    lists, dists = (part.tolist() for part in found)
    moments = rounds.tolist()
    again = AGAIN_AT_LEAST + int(len(lists) * AGAIN_SHARE)
    taken, got, ranks, mm = {}, [], [], []
    for i, now in enumerate(moments):
        cab, place, rank = _first_free(lists[i], taken, now, k)
        if cab == UNSURE:
            if not again:
                keep = i
                while keep and moments[keep - 1] == now:
                    keep -= 1
                if keep:
                    return got[:keep], ranks[:keep], mm[:keep]
            again = max(again - 1, 0)
            one = slice(i, i + 1)
            found = cabs.nearest(lat[one], lon[one], k, rounds[one])
            lists[i], dists[i] = (part[0].tolist() for part in found)
            cab, place, rank = _first_free(lists[i], taken, now, k)
        if cab >= 0:
            taken[cab] = now
            cabs.until[cab] = now + 1  # listed in this round still, but not in later ones
        got.append(cab)
        ranks.append(rank)
        mm.append(dists[i][place] if cab >= 0 else 0)
    return got, ranks, mm


def _first_free(listed: list, taken: dict, now: int, k: int) -> tuple[int, int, int]:
    """The first of a request's ``k`` nearest cabs that is not taken, its place and its rank.

    The cab is -1 if all are taken, and ``UNSURE`` if the list ends before ``k`` cabs were found.
    """
    rank = 1
    for place, cab in enumerate(listed):
        when = taken.get(cab)
        if when is None:
            return (cab, place, rank) if cab >= 0 else (-1, 0, 0)
        if when == now:
            rank += 1
            if rank > k:
                return -1, 0, 0
    return UNSURE, 0, 0


def _column(values, missing) -> pd.Series:
    return pd.Series(pd.arrays.IntegerArray(np.asarray(values, dtype=np.int64), np.asarray(missing, dtype=bool)))


def play_stretch(rows: pd.DataFrame, k: int = 10, grid_min_cabs: int = GRID_MIN_CABS) -> pd.DataFrame:
    """Play the rounds of one stretch; see the module docstring.

    The nearest cabs are looked up for the requests of several rounds at once,
    among the positions that are free in each request's round unless somebody
    takes them in between.  Going through the requests in order then settles who
    takes which.
    """
    stretch = int(rows["stretch"].iloc[0]) if len(rows) else 0
    cab_rows = rows[rows["kind"] != REQUEST]
    codes, names = pd.factorize(cab_rows["id"])
    names = np.asarray(names, dtype=object)
    by_name = np.argsort(names)
    slots = np.empty(len(names), dtype=np.int64)
    slots[by_name] = np.arange(len(names))
    names = names[by_name]
    cab_rows = cab_rows[["kind", "batch_id", "ts", "part", "off", "lat", "lon", "taken"]].assign(slot=slots[codes])
    cabs = pd.DataFrame({"lat": 0.0, "lon": 0.0, "part": 0, "off": 0, "until": NEVER}, index=range(len(names)))
    state = {name: cabs[name].to_numpy(copy=True) for name in cabs}
    present, free = np.zeros(len(names), dtype=bool), np.zeros(len(names), dtype=bool)

    fleet = cab_rows[cab_rows["kind"] == FLEET]
    pings = _latest_pings(cab_rows[cab_rows["kind"] == PING])
    ping = {name: pings[name].to_numpy() for name in ("slot", "batch_id", *state)}
    at = fleet["slot"].to_numpy()
    for name in ("lat", "lon", "part", "off"):
        state[name][at] = fleet[name].to_numpy()
    present[at], free[at] = True, ~fleet["taken"].to_numpy(dtype=bool)
    first_ping = pings.drop_duplicates("slot")
    state["until"][first_ping["slot"].to_numpy()] = first_ping["batch_id"].to_numpy()

    requests = rows[rows["kind"] == REQUEST].sort_values(["batch_id", "ts", "part", "off"], kind="stable")
    lat, lon, rounds = (requests[name].to_numpy() for name in ("lat", "lon", "batch_id"))
    round_end = np.searchsorted(rounds, rounds, "right")
    won = {name: [np.zeros(0, dtype=np.int64)] for name in ("slot", "rank", "mm", "part", "off")}
    won |= {name: [np.zeros(0)] for name in ("lat", "lon")}
    done = pinged = 0
    share = SHARE_AT_ONCE
    while done < len(requests) or pinged < len(pings):
        base = np.flatnonzero(free)
        if done < len(requests):
            end = round_end[min(done + int(len(base) * share), len(requests) - 1)]
            new = slice(pinged, np.searchsorted(ping["batch_id"], rounds[end - 1], "right"))
        else:
            end, new = done, slice(pinged, len(pings))
        spot = {name: np.concatenate((state[name][base], ping[name][new])) for name in state}
        slot = np.concatenate((base, ping["slot"][new]))
        since = np.concatenate((np.full(len(base), -NEVER), ping["batch_id"][new]))
        cabs = CabGrid(spot["lat"], spot["lon"], slot, since, spot["until"], grid_min_cabs)
        got, ranks, mm = _serve(cabs, lat[done:end], lon[done:end], rounds[done:end], k)
        share = min(share * 1.1, SHARE_AT_ONCE) if len(got) == end - done else share / 2
        got = np.array(got, dtype=np.int64)
        if len(got) < end - done:
            end = done + len(got)
            new = slice(pinged, np.searchsorted(ping["batch_id"], rounds[end - 1], "right"))
        if len(slot):
            won["slot"].append(np.where(got >= 0, slot[got], -1))
            for name in ("lat", "lon", "part", "off"):
                won[name].append(spot[name][got])
        else:
            won["slot"].append(got)
            for name in ("lat", "lon", "part", "off"):
                won[name].append(np.zeros(len(got), dtype=state[name].dtype))
        won["rank"].append(np.array(ranks, dtype=np.int64))
        won["mm"].append(np.array(mm, dtype=np.int64))
        taken = np.zeros(len(slot), dtype=bool)
        taken[got[got >= 0]] = True
        free[base[taken[:len(base)]]] = False
        # positions that no later ping of these rounds replaced
        last = np.flatnonzero(ping["until"][new] > (rounds[end - 1] if end > done or done < len(requests) else NEVER - 1))
        moved = ping["slot"][new][last]
        for name in state:
            state[name][moved] = ping[name][new][last]
        present[moved], free[moved] = True, ~taken[len(base) + last]
        done, pinged = end, new.stop

    won = {name: np.concatenate(parts) for name, parts in won.items()}
    none = won["slot"] < 0
    nobody = np.ones(len(requests), dtype=bool)
    assigned = pd.DataFrame({
        "stretch": stretch, "row_kind": "assign", "batch_id": _column(rounds, ~nobody),
        "req_partition": _column(requests["part"], ~nobody), "req_offset": _column(requests["off"], ~nobody),
        "cust_id": requests["id"].to_numpy(), "pickup_lat": lat, "pickup_lon": lon,
        "dropoff_lat": requests["dropoff_lat"].to_numpy(dtype=float), "dropoff_lon": requests["dropoff_lon"].to_numpy(dtype=float),
        "cab_id": np.where(none, None, names[won["slot"]]) if len(names) else None,
        "cab_lat": np.where(none, np.nan, won["lat"]), "cab_lon": np.where(none, np.nan, won["lon"]),
        "dist_mm": _column(won["mm"], none), "cab_rank": _column(won["rank"], none),
        "ping_partition": _column(won["part"], none), "ping_offset": _column(won["off"], none)})
    known = np.flatnonzero(present)
    all_known = np.zeros(len(known), dtype=bool)
    ends = pd.DataFrame({
        "stretch": stretch, "row_kind": "state", "cab_id": names[known], "cab_lat": state["lat"][known],
        "cab_lon": state["lon"][known], "ping_partition": _column(state["part"][known], all_known),
        "ping_offset": _column(state["off"][known], all_known), "taken": ~free[known]})
    kinds = {"string": "object", "long": "Int64", "int": "Int64", "double": "float64", "boolean": "boolean"}
    return pd.concat([part.reindex(columns=OUTPUT_COLUMNS).astype({name: kinds[kind] for name, kind in _OUTPUT_TYPES})
                      for part in (assigned, ends)], ignore_index=True)
