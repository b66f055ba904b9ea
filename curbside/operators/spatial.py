"""Spatial joins of probes (riders, map requests) against cabs.

All joins are exact unless their name says otherwise.  Cabs are placed on an
Earth-centred grid (see :mod:`curbside.functions.geo`), each cab row is
repeated for the 27 cells around it, and probes join on their own cell.  That
equi-join replaces the cross join a distance predicate would otherwise plan
as; each probe meets only the cabs near it.

The k-nearest join of plain points compares them with the cabs in and around
their tile of the map within one task (:mod:`curbside.operators.neighbours`), so that
no pairs are shuffled.

The k-nearest join widens the grid level by level.  At cell size ``s`` every
cab within ``s`` metres of a probe is a candidate, so a probe whose k-th
candidate is nearer than ``s`` has its exact answer and leaves; the rest try
again with cells four times larger.  The last level covers the whole globe, so
there is no distance cap.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from curbside.functions.geo import (EARTH_RADIUS_M, MAX_CHORD_M, cell_key, distance_mm, ecef,
                                    neighbour_keys)
from curbside.functions.lineage import cut_lineage
from curbside.operators.neighbours import nearest_lists

#: Growth of the cell size from one level of the k-nearest join to the next.
LEVEL_FACTOR = 4.0

#: Probe-cab pairs the k-nearest join may spend on its last, whole-globe
#: level.  When the probes still open times the cabs fit in this budget, the
#: join goes straight to that level instead of widening step by step.
GLOBAL_PAIR_BUDGET = 20_000_000

#: Cell size from which open probes are handled as far from every cab.
FAR_FIELD_M = 200_000.0

#: Most rows the far-field step broadcasts (cell representatives, cells).
FAR_FIELD_BROADCAST_ROWS = 200_000

#: Cabs that a tile of the k-nearest join holds on average, and the most points that a task should get at once on average.
TILE_CABS, TILE_POINTS = 200, 20_000

#: Most probe-cab pairs of a cell that one task of the radius join compares.
PART_PAIRS = 50_000_000

#: More than any distance on Earth, in millimetres.
MAX_MM = 1 << 60


def _cab_side(cabs: DataFrame, extra: list) -> DataFrame:
    x, y, z = ecef("lat", "lon")
    return cabs.select("cab_id", F.col("lat").alias("cab_lat"), F.col("lon").alias("cab_lon"),
                       *extra, x.alias("_cx"), y.alias("_cy"), z.alias("_cz"))


def _probe_side(probes: DataFrame, key: list, extra: list) -> DataFrame:
    x, y, z = ecef("lat", "lon")
    return probes.select(*key, F.col("lat").alias("_plat"), F.col("lon").alias("_plon"), *extra,
                         x.alias("_px"), y.alias("_py"), z.alias("_pz"))


def _pairs(probe_side: DataFrame, cab_side: DataFrame, size_m: float, join_keys: list,
           pair_filter: Column | None) -> DataFrame:
    """Probe-cab pairs whose cells touch at cell size ``size_m``, with dist_mm."""
    p = probe_side.withColumn("_cell", cell_key(F.col("_px"), F.col("_py"), F.col("_pz"), size_m))
    c = cab_side.withColumn("_cell", F.explode(neighbour_keys(F.col("_cx"), F.col("_cy"),
                                                              F.col("_cz"), size_m)))
    pairs = p.join(c, ["_cell", *join_keys])
    if pair_filter is not None:
        pairs = pairs.where(pair_filter)
    return pairs.withColumn("dist_mm", distance_mm("_plat", "_plon", "cab_lat", "cab_lon"))


def radius_join(probes: DataFrame, cabs: DataFrame, radius_m: float, key: list,
                cab_extra: list | None = None) -> DataFrame:
    """All (probe, cab) pairs with ``dist_mm <= radius_m * 1000``.

    One grid level with cells slightly larger than the radius, since distances
    are rounded to the millimetre: every pair within the radius shares or
    touches a cell, whatever the latitude or longitude.  The probes of a
    crowded cell are dealt over several tasks, which all get its cabs.
    """
    cab_extra = cab_extra or []
    size = max(float(radius_m) + 0.01, 10.0)
    p = _probe_side(probes, key, []).withColumn("_cell", cell_key(F.col("_px"), F.col("_py"), F.col("_pz"), size))
    c = _cab_side(cabs, cab_extra).withColumn("_cell", F.explode(neighbour_keys(F.col("_cx"), F.col("_cy"), F.col("_cz"), size)))
    n_pairs = F.col("_probes") * F.col("_cabs")
    cells = cut_lineage(p.groupBy("_cell").agg(F.count("*").alias("_probes")).join(
        c.groupBy("_cell").agg(F.count("*").alias("_cabs")), "_cell").select("_cell", n_pairs.alias("_pairs")))
    total = cells.agg(F.sum("_pairs")).first()[0] or 0
    # at most one such cell per PART_PAIRS pairs
    crowded = F.broadcast(cells.where(F.col("_pairs") > PART_PAIRS).select("_cell", F.ceil(F.col("_pairs") / PART_PAIRS).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    p = p.join(crowded, "_cell", "left").withColumn("_part", F.pmod(F.xxhash64(*key), parts)).drop("_parts")
    c = c.join(crowded, "_cell", "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts")
    # a stated number of partitions, as tasks would else be joined by the size of their input, not of their work
    tasks = max(int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(4 * total / PART_PAIRS))
    pairs = (p.repartition(tasks, "_cell", "_part").join(c.repartition(tasks, "_cell", "_part").hint("shuffle_hash"), ["_cell", "_part"])
             .withColumn("dist_mm", distance_mm("_plat", "_plon", "cab_lat", "cab_lon")))
    limit = int(math.floor(radius_m * 1000.0))
    return pairs.where(F.col("dist_mm") <= limit).select(
        *key, "cab_id", "cab_lat", "cab_lon", *cab_extra, "dist_mm")


def start_cell_m(cabs: DataFrame, k: int) -> float:
    """A first cell size at which a typical probe finds about ``k`` cabs nearby.

    Estimated from the cab count and the spread of their positions; only
    speed depends on it, never the answer.
    """
    row = cabs.agg(F.count("*").alias("n"),
                   F.percentile_approx("lat", [0.02, 0.98]).alias("la"),
                   F.percentile_approx("lon", [0.02, 0.98]).alias("lo")).first()
    n = row["n"] or 0
    if n == 0 or row["la"] is None:
        return 1000.0
    (la0, la1), (lo0, lo1) = row["la"], row["lo"]
    h = max((la1 - la0) * 111_195.0, 1.0)
    w = max((lo1 - lo0) * 111_195.0 * math.cos(math.radians((la0 + la1) / 2.0)), 1.0)
    # Twice the side of a square holding k cabs: a circle of that radius holds
    # about 4*pi*k cabs, so nearly every probe completes at the first level.
    side = 2.0 * math.sqrt(h * w * max(k, 1) / n)
    return min(max(side, 50.0), MAX_CHORD_M)


def knn_join(probes: DataFrame, cabs: DataFrame, k: int | Column, key: list,
             cab_extra: list | None = None, join_keys: list | None = None,
             pair_filter: Column | None = None, first_cell_m: float | None = None,
             approximate: bool = False, probe_extra: list | None = None,
             global_pair_budget: int = GLOBAL_PAIR_BUDGET) -> DataFrame:
    """Each probe's ``k`` nearest cabs by ``(dist_mm, cab_id)`` with 1-based ``rank``.

    ``probes`` needs ``key`` columns plus ``lat`` and ``lon``; ``cabs`` needs
    ``cab_id``, ``lat`` and ``lon``.  ``join_keys`` are extra columns both
    sides must share (such as a time bucket) and ``pair_filter`` a condition a
    pair must meet; cabs that fail it do not count for that probe.  A probe
    gets ``min(k, qualifying cabs)`` rows.  ``k`` may be a column of ``key``.
    A probe or cab may have several rows that differ in ``join_keys``, as long
    as each pair meets once.

    With ``approximate`` a probe accepts its first ``k`` candidates as soon as
    it has them, skipping the proof that no nearer cab lies outside the cells
    searched; results may then miss a few true neighbours.

    Probes at one point have the same neighbours, so each point is searched
    once, unless ``k``, ``join_keys``, ``pair_filter`` or ``probe_extra`` tell
    its probes apart.
    """
    cab_extra = cab_extra or []
    if isinstance(k, int) and not join_keys and pair_filter is None and not probe_extra:
        lists = _tile_search(probes.select("lat", "lon").distinct(), cabs, k, cab_extra, first_cell_m, approximate, global_pair_budget)
        return probes.select(*key, F.col("lat").alias("_plat"), F.col("lon").alias("_plon")).join(
            lists, ["_plat", "_plon"]).select(*key, F.inline("_near"))
    return _widening_search(probes, cabs, k, key, cab_extra, join_keys or [], pair_filter, first_cell_m, approximate,
                            probe_extra or [], global_pair_budget)


def _tile_lists(k: int, reach_mm: int | None, columns: list, kind: pa.DataType):
    """A function that lists the ``k`` nearest cabs of the points of one tile, from the cabs in and around it.

    Points with fewer cabs, or with their last one farther than ``reach_mm``, get no row.
    """
    def search(points: pa.Table, cabs: pa.Table) -> pa.Table:
        order = pc.rank(cabs["cab_id"], tiebreaker="first").to_numpy() if len(cabs) else []
        index, dist = nearest_lists(points["_plat"].to_numpy(), points["_plon"].to_numpy(), cabs["cab_lat"].to_numpy(),
                                    cabs["cab_lon"].to_numpy(), order, k)
        done = index[:, 0] >= 0
        if reach_mm is not None:
            done = (index[:, -1] >= 0) & (dist[:, -1] < reach_mm)
        index, dist = index[done], dist[done]
        listed = index >= 0
        rank = np.broadcast_to(np.arange(1, k + 1, dtype=np.int32), index.shape)[listed]
        found = cabs.select(columns).take(pa.array(index[listed])).combine_chunks()
        near = [pa.array(rank), *(found[name].combine_chunks() for name in columns), pa.array(dist[listed])]
        near = pa.StructArray.from_arrays([v.combine_chunks() if isinstance(v, pa.ChunkedArray) else v for v in near],
                                          fields=list(kind.value_type))
        ends = np.concatenate(([0], np.cumsum(listed.sum(axis=1)))).astype(np.int32)
        points = points.select(["_plat", "_plon"]).filter(pa.array(done))
        return points.append_column(pa.field("_near", kind), pa.ListArray.from_arrays(pa.array(ends), near, type=kind))
    return search


def _tile_search(points: DataFrame, cabs: DataFrame, k: int, cab_extra: list, first_cell_m: float | None, approximate: bool,
                 global_pair_budget: int) -> DataFrame:
    """The ``k`` nearest cabs of distinct points: one row per point, with the list ``_near``.

    The map is cut into tiles that hold about ``TILE_CABS`` cabs each.  A tile's
    points meet the cabs in and around it in one task, so only finished lists
    leave it, never the pairs compared.
    """
    spark = points.sparkSession
    cab_side = cut_lineage(_cab_side(cabs, cab_extra))
    n_cabs = cab_side.count()
    remaining = cut_lineage(_probe_side(points, [], []))
    left = remaining.count()
    size = first_cell_m or start_cell_m(cab_side.select(F.col("cab_lat").alias("lat"), F.col("cab_lon").alias("lon")), TILE_CABS) / 2
    columns = ["cab_id", "cab_lat", "cab_lon", *cab_extra]
    near = T.ArrayType(T.StructType([T.StructField("rank", T.IntegerType()), *(cab_side.schema[c] for c in columns),
                                     T.StructField("dist_mm", T.LongType())]))
    schema = T.StructType([*(remaining.schema[c] for c in ("_plat", "_plon")), T.StructField("_near", near)])
    out = []
    while left and n_cabs:
        final = size >= MAX_CHORD_M
        # a tile with very many points is dealt over several tasks
        parts = max(1, math.ceil(left * TILE_CABS / max(n_cabs, TILE_CABS) / TILE_POINTS))
        tile = cell_key(F.col("_px"), F.col("_py"), F.col("_pz"), size)
        probes = remaining.withColumn("_cell", tile).withColumn("_part", F.pmod(F.hash("_plat", "_plon"), F.lit(parts)))
        around = cab_side.withColumn("_cell", F.explode(neighbour_keys(F.col("_cx"), F.col("_cy"), F.col("_cz"), size)))
        around = around.join(probes.select("_cell", "_part").distinct(), "_cell").select(
            F.col("_cell").alias("_tile"), F.col("_part").alias("_to"), *columns)
        reach_mm = None if final else MAX_MM if approximate else int(size * 1000.0) - 1
        found = cut_lineage(probes.select("_cell", "_part", "_plat", "_plon").groupBy("_cell", "_part").cogroup(
            around.groupBy("_tile", "_to")).applyInArrow(_tile_lists(k, reach_mm, columns, to_arrow_type(near)), schema))
        out.append(found)
        if final:
            break
        remaining = cut_lineage(remaining.join(found, ["_plat", "_plon"], "left_anti"))
        left = remaining.count()
        size = min(size * LEVEL_FACTOR, MAX_CHORD_M)
        if left * n_cabs <= global_pair_budget:
            size = MAX_CHORD_M
        elif size >= FAR_FIELD_M:
            far = _far_field(remaining.withColumns({"_lat": F.col("_plat"), "_lon": F.col("_plon")}), cab_side, k, ["_lat", "_lon"],
                             cab_extra)
            if far is not None:
                out.append(far.groupBy(F.col("_lat").alias("_plat"), F.col("_lon").alias("_plon")).agg(
                    F.collect_list(F.struct("rank", *columns, "dist_mm")).alias("_near")))
                break
    return reduce(DataFrame.unionByName, out) if out else spark.createDataFrame([], schema)


def _widening_search(probes: DataFrame, cabs: DataFrame, k: int | Column, key: list, cab_extra: list, join_keys: list,
                     pair_filter: Column | None, first_cell_m: float | None, approximate: bool, probe_extra: list,
                     global_pair_budget: int) -> DataFrame:
    """The search of :func:`knn_join`, level by level."""
    cab_side = cut_lineage(_cab_side(cabs, cab_extra + join_keys))
    n_cabs = cab_side.count()
    remaining = _probe_side(probes, key, join_keys + probe_extra)
    size = first_cell_m or start_cell_m(cab_side.select(F.col("cab_lat").alias("lat"),
                                                        F.col("cab_lon").alias("lon")), k if isinstance(k, int) else 10)
    out = []
    by_probe = Window.partitionBy(*key)
    ordered = by_probe.orderBy("dist_mm", "cab_id")
    while True:
        final = size >= MAX_CHORD_M
        pairs = _pairs(remaining, cab_side, size, join_keys, pair_filter)
        reach_mm = int(size * 1000.0) - 1
        if not final and not approximate:
            # Only pairs nearer than the cell size can prove a probe complete;
            # a probe without k of them is redone at the next level anyway.
            pairs = pairs.where(F.col("dist_mm") < F.lit(reach_mm))
        ranked = (pairs.withColumn("rank", F.row_number().over(ordered))
                  .where(F.col("rank") <= k)
                  .withColumn("_found", F.count("*").over(by_probe))
                  .withColumn("_far", F.max("dist_mm").over(by_probe)))
        complete = F.col("_found") >= k
        if not approximate:
            complete = complete & (F.col("_far") < F.lit(reach_mm))
        if final:
            complete = F.lit(True)
        ranked = cut_lineage(ranked.withColumn("_done", complete))
        out.append(ranked.where("_done").select(*key, F.col("rank").cast("int").alias("rank"),
                                                "cab_id", "cab_lat", "cab_lon", *cab_extra,
                                                "dist_mm"))
        if final:
            break
        done_keys = ranked.where("_done").select(*key).distinct()
        remaining = cut_lineage(remaining.join(done_keys, key, "left_anti"))
        left = remaining.count()
        if left == 0:
            break
        size = min(size * LEVEL_FACTOR, MAX_CHORD_M)
        if left * n_cabs <= global_pair_budget:
            size = MAX_CHORD_M
        elif size >= FAR_FIELD_M and not join_keys and pair_filter is None:
            far = _far_field(remaining, cab_side, k, key, cab_extra)
            if far is not None:
                out.append(far)
                break
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def _far_field(remaining: DataFrame, cab_side: DataFrame, k: int, key: list,
                cab_extra: list) -> DataFrame | None:
    """Exact k nearest cabs of probes that are far from every cab.

    1. Cabs are put on the finest grid whose non-empty cells, times ``k``,
       fit the broadcast limit; each cell keeps ``k`` representatives.
    2. For each distinct probe location the ``k``-th nearest representative
       bounds the true ``k``-th distance from above (by at most a cell
       diagonal, since every cell holding a true neighbour contributes as
       many representatives as it has neighbours).
    3. Only cells whose box comes within that bound can hold a neighbour;
       their cabs are joined on the cell and ranked.

    Returns None when even the coarsest grid does not fit the limit.
    """
    spark = remaining.sparkSession
    sizes = [1000.0 * (LEVEL_FACTOR ** i) for i in range(12)]
    counts = cab_side.agg(*[F.approx_count_distinct(
        cell_key(F.col("_cx"), F.col("_cy"), F.col("_cz"), g)).alias(f"c{i}")
        for i, g in enumerate(sizes)]).first()
    fitting = [g for i, g in enumerate(sizes) if (counts[f"c{i}"] or 0) * k <= FAR_FIELD_BROADCAST_ROWS]
    if not fitting:
        return None
    g = fitting[0]
    idx = [F.floor(F.col(c) / F.lit(g)).cast("bigint").alias(n)
           for c, n in (("_cx", "_ix"), ("_cy", "_iy"), ("_cz", "_iz"))]
    keyed = cab_side.withColumn("_cell", cell_key(F.col("_cx"), F.col("_cy"), F.col("_cz"), g))
    reps = cut_lineage(keyed.withColumn("_r", F.row_number().over(
        Window.partitionBy("_cell").orderBy("cab_id"))).where(F.col("_r") <= k)
        .select(F.col("cab_lat").alias("_rlat"), F.col("cab_lon").alias("_rlon")))
    cells = cut_lineage(cab_side.select(*idx).distinct())
    if reps.count() > 2 * FAR_FIELD_BROADCAST_ROWS or cells.count() > 2 * FAR_FIELD_BROADCAST_ROWS:
        return None
    locs = remaining.select("_plat", "_plon", "_px", "_py", "_pz").distinct()
    d = distance_mm("_plat", "_plon", "_rlat", "_rlon")
    by_loc = Window.partitionBy("_plat", "_plon").orderBy("_d")
    bound = (locs.crossJoin(F.broadcast(reps)).withColumn("_d", d)
             .withColumn("_r", F.row_number().over(by_loc)).where(F.col("_r") == k)
             .select("_plat", "_plon", F.col("_d").alias("_u")))
    locs = cut_lineage(locs.join(bound, ["_plat", "_plon"], "left"))

    def gap(p, i):
        lo = F.col(i) * F.lit(g)
        return F.greatest(F.lit(0.0), lo - F.col(p), F.col(p) - (lo + F.lit(g)))
    chord_min = F.sqrt(gap("_px", "_ix") ** 2 + gap("_py", "_iy") ** 2 + gap("_pz", "_iz") ** 2)
    arc = F.least(F.col("_u") / F.lit(1000.0) + F.lit(1.0), F.lit(math.pi * EARTH_RADIUS_M))
    chord_u = F.lit(2.0 * EARTH_RADIUS_M) * F.sin(arc / F.lit(2.0 * EARTH_RADIUS_M))
    near_cells = (locs.crossJoin(F.broadcast(cells))
                  .where(F.col("_u").isNull() | (chord_min <= chord_u))
                  .select("_plat", "_plon", "_u", F.shiftleft(F.col("_ix") + F.lit(1 << 20), 42)
                          .alias("_a"), "_iy", "_iz")
                  .select("_plat", "_plon", "_u", (F.col("_a") + F.shiftleft(F.col("_iy") + F.lit(1 << 20), 21)
                                                   + F.col("_iz") + F.lit(1 << 20)).alias("_cell")))
    pairs = (near_cells.join(keyed, "_cell")
             .withColumn("dist_mm", distance_mm("_plat", "_plon", "cab_lat", "cab_lon"))
             .where(F.col("_u").isNull() | (F.col("dist_mm") <= F.col("_u"))))
    ranked = (pairs.withColumn("rank", F.row_number().over(
        Window.partitionBy("_plat", "_plon").orderBy("dist_mm", "cab_id"))).where(F.col("rank") <= k))
    ranked = cut_lineage(ranked.select("_plat", "_plon", "rank", "cab_id", "cab_lat", "cab_lon",
                                       *cab_extra, "dist_mm"))
    return (remaining.select(*key, "_plat", "_plon").join(ranked, ["_plat", "_plon"])
            .select(*key, F.col("rank").cast("int").alias("rank"), "cab_id", "cab_lat", "cab_lon",
                    *cab_extra, "dist_mm"))


def nearest_to_point(cabs: DataFrame, lat: float, lon: float, k: int) -> DataFrame:
    """The ``k`` cabs nearest one point, ranked by ``(dist_mm, cab_id)``.

    A global top-k: each partition keeps its own best ``k`` before the merge.
    """
    ranked = cabs.withColumn("dist_mm", distance_mm(F.lit(float(lat)), F.lit(float(lon)), "lat", "lon"))
    top = ranked.orderBy("dist_mm", "cab_id").limit(k)
    w = Window.orderBy("dist_mm", "cab_id")
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def within_radius(cabs: DataFrame, lat: float, lon: float, radius_m: float) -> DataFrame:
    """Cabs within ``radius_m`` of a point.

    A latitude/longitude box is tested first; it is a plain range filter
    that Parquet sources can push down before the exact distance test.
    """
    dlat = math.degrees(radius_m / EARTH_RADIUS_M) * 1.01 + 1e-9
    coslat = math.cos(math.radians(min(abs(lat) + dlat, 90.0)))
    box = (F.col("lat").between(lat - dlat, lat + dlat))
    if coslat > 1e-6:
        dlon = min(dlat / coslat, 360.0)
        if dlon < 180.0:
            lo, hi = lon - dlon, lon + dlon
            in_lon = F.col("lon").between(lo, hi)
            if lo < -180.0:
                in_lon = in_lon | (F.col("lon") >= lo + 360.0)
            if hi > 180.0:
                in_lon = in_lon | (F.col("lon") <= hi - 360.0)
            box = box & in_lon
    d = distance_mm(F.lit(float(lat)), F.lit(float(lon)), "lat", "lon")
    return (cabs.where(box).withColumn("dist_mm", d)
            .where(F.col("dist_mm") <= int(math.floor(radius_m * 1000.0))))


def distance_matrix(probes: DataFrame, cabs: DataFrame, key: list) -> DataFrame:
    """Every (probe, cab) pair with its distance in metres and millimetres.

    The output is quadratic by definition; it is the plain answer that the
    grid joins are checked against, not a plan to use at fleet scale.
    """
    from curbside.functions.geo import haversine_m
    p = probes.select(*key, F.col("lat").alias("_plat"), F.col("lon").alias("_plon"))
    c = cabs.select("cab_id", F.col("lat").alias("cab_lat"), F.col("lon").alias("cab_lon"))
    metres = haversine_m("_plat", "_plon", "cab_lat", "cab_lon")
    return (p.crossJoin(c).withColumn("dist_m", metres)
            .withColumn("dist_mm", F.floor(F.col("dist_m") * 1000.0 + 0.5).cast("bigint")))
