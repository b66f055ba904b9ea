"""Nearest cabs of many points at once, as a NumPy helper inside tasks.

The k-nearest join calls it for one tile of the map, the dispatcher for the
requests of a few rounds.  Cabs are sorted by Earth-centred grid cell, so the
cabs around a point are nine short runs of the sorted list.  A point whose
``k``-th cab is nearer than the cell size is done; the others try again with
larger cells, and the last step compares them with every cab.  The sorted lists
are kept, so that a later search for a single point reads only the cabs near it.
"""

from __future__ import annotations

import numpy as np

from curbside.functions.geo import EARTH_RADIUS_M, MAX_CHORD_M

#: Fleets at least this large are searched through a grid.
GRID_MIN_CABS = 500

#: Point-cab pairs compared at once, which bounds the memory of a search.
PAIRS_AT_ONCE = 2_000_000

#: Points left after a grid step are compared with every cab when that takes no more pairs than this, rather than
#: sort the cabs by larger cells for them.
FEW_PAIRS = 500_000

#: Points without enough cabs within this many of the first cells are compared with every cab.
GRID_REACH = 64

#: From a cell to the middle one of each run of three cells around it.
AROUND = np.array([(dx << 42) + (dy << 21) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])


def haversine_mm(lat1, lon1, lat2, lon2):
    """Great-circle distance in whole millimetres of points given in radians."""
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    metres = (2.0 * EARTH_RADIUS_M) * np.arcsin(np.sqrt(np.clip(a, 0.0, 1.0)))
    return np.floor(metres * 1000.0 + 0.5).astype(np.int64)


def _ecef(lat, lon):
    return (EARTH_RADIUS_M * np.cos(lat) * np.cos(lon), EARTH_RADIUS_M * np.cos(lat) * np.sin(lon),
            EARTH_RADIUS_M * np.sin(lat))


def _cells(xyz, size_m: float):
    x, y, z = (np.floor(axis / size_m).astype(np.int64) + (1 << 20) for axis in xyz)
    return (x << 42) + (y << 21) + z


def _first_cell_m(lat, lon, k: int) -> float:
    """A cell size that suits the crowded places, from the middle of the positions; only speed depends on it."""
    la, lo = np.percentile(lat, [10, 90]), np.percentile(lon, [10, 90])
    height = (la[1] - la[0]) * EARTH_RADIUS_M
    width = (lo[1] - lo[0]) * EARTH_RADIUS_M * np.cos(la.mean())
    return float(max(0.5 * np.sqrt(max(height, 1.0) * max(width, 1.0) * k / len(lat)), 20.0))


def _slices(sizes):
    """Runs of consecutive points that hold about ``PAIRS_AT_ONCE`` pairs each."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS_AT_ONCE)) + 1
    return zip(np.concatenate(([0], cuts)), np.concatenate((cuts, [len(sizes)])))


class CabGrid:
    """Cabs that are searched several times.

    With ``since`` and ``until`` per cab, a cab counts for the points with
    ``since <= moment < until`` only.  ``until`` may be changed between searches.
    """

    def __init__(self, lat, lon, order, since=None, until=None, grid_min_cabs: int = GRID_MIN_CABS):
        self.lat, self.lon = (np.radians(np.asarray(v, dtype=float)) for v in (lat, lon))
        self.order = np.asarray(order, dtype=np.int64)
        self.since, self.until = since, until
        self.ties = int(self.order.max()) + 1 if len(self.order) else 1
        self.by_grid = len(self.lat) >= grid_min_cabs
        self.xyz = _ecef(self.lat, self.lon)
        self.first_cell_m = None
        self.sorted = {}

    def _by_cell(self, size: float):
        """The cells of this size in order, and the cab in each."""
        if size not in self.sorted:
            cells = _cells(self.xyz, size)
            by_cell = np.argsort(cells, kind="stable")
            self.sorted[size] = cells[by_cell], by_cell.astype(np.int32)
        return self.sorted[size]

    def nearest(self, lat, lon, k: int, moment=None):
        """Each point's ``k`` nearest cabs by ``(dist_mm, order)``: their indices and distances.

        Both results have one row per point and ``k`` columns; an index of -1
        means that there are no more cabs.
        """
        n = len(self.lat)
        index, dist = np.full((len(lat), k), -1, dtype=np.int64), np.zeros((len(lat), k), dtype=np.int64)
        if not n or not len(lat):
            return index, dist
        lat, lon = (np.radians(np.asarray(v, dtype=float)) for v in (lat, lon))
        left, here = np.arange(len(lat)), _ecef(lat, lon)
        if self.by_grid:
            if self.first_cell_m is None:
                self.first_cell_m = _first_cell_m(self.lat, self.lon, k)
            size = self.first_cell_m
            while len(left) and size < min(self.first_cell_m * GRID_REACH, MAX_CHORD_M):
                left = self._search_cells(left, size, here, lat, lon, k, moment, index, dist)
                size *= 2.0
                if len(left) * n <= FEW_PAIRS and size not in self.sorted:
                    break
        for start, end in _slices(np.full(len(left), n)) if len(left) else ():
            self._search_all(left[start:end], here, lat, lon, k, moment, index, dist)
        return index, dist

    def _search_all(self, points, here, lat, lon, k, moment, index, dist):
        """Fill in ``points`` by comparing them with every cab."""
        # squared chords sort cabs as their distances do; only those up to the k-th one are measured
        chord = sum((there - axis[points, None]) ** 2 for there, axis in zip(self.xyz, here))
        if moment is not None:
            at = moment[points, None]
            chord[(self.since > at) | (self.until <= at)] = np.inf
        if chord.shape[1] > k:
            last = np.partition(chord, k - 1, axis=1)[:, k - 1:k]
            near = chord <= last + 0.01 * np.sqrt(last) + 1.0  # distances are rounded, so slightly longer chords may tie
        else:
            near = np.ones(chord.shape, dtype=bool)
        p, c = np.nonzero(near & (chord < np.inf))
        mm = haversine_mm(lat[points][p], lon[points][p], self.lat[c], self.lon[c])
        self._list(points, p, c, mm, k, index, dist)

    def _list(self, points, p, c, mm, k, index, dist, least: int = 0):
        """Write down the first ``k`` cabs of each point that has ``least``; returns how many each has."""
        found = np.bincount(p, minlength=len(points))
        order = np.lexsort((mm * self.ties + self.order[c], p))
        rank = np.arange(len(p)) - np.repeat(np.cumsum(found) - found, found)
        listed = (rank < k) & (found >= least)[p]
        order = order[listed]
        index[points[p[order]], rank[listed]] = c[order]
        dist[points[p[order]], rank[listed]] = mm[order]
        return found

    def _search_cells(self, left, size, here, lat, lon, k, moment, index, dist):
        """Fill in the points of ``left`` that have ``k`` cabs within ``size`` metres; returns the others."""
        cells, by_cell = self._by_cell(size)
        x, y, z = self.xyz
        own = _cells([axis[left] for axis in here], size)
        around = own[:, None] + AROUND
        first = np.searchsorted(cells, around - 1, "left")
        count = np.searchsorted(cells, around + 1, "right") - first
        per_point = count.sum(axis=1)
        open_ = []
        for start, end in _slices(per_point):
            runs, begin, points = count[start:end].ravel(), first[start:end].ravel(), left[start:end]
            p = np.repeat(np.arange(len(points)), per_point[start:end])
            c = by_cell[np.arange(len(p)) + np.repeat(begin - (np.cumsum(runs) - runs), runs)]
            if moment is not None:
                at = moment[points][p]
                alive = (self.since[c] <= at) & (at < self.until[c])
                p, c = p[alive], c[alive]
            # a chord is never longer than its arc
            near = ((x[c] - here[0][points][p]) ** 2 + (y[c] - here[1][points][p]) ** 2 + (z[c] - here[2][points][p]) ** 2) < size ** 2
            p, c = p[near], c[near]
            enough = np.bincount(p, minlength=len(points)) >= k
            p, c = p[enough[p]], c[enough[p]]
            mm = haversine_mm(lat[points][p], lon[points][p], self.lat[c], self.lon[c])
            sure = mm < int(size * 1000.0) - 1
            p, c, mm = p[sure], c[sure], mm[sure]
            found = self._list(points, p, c, mm, k, index, dist, least=k)
            open_.append(points[found < k])
        return np.concatenate(open_)


def nearest_lists(lat, lon, cab_lat, cab_lon, cab_order, k: int):
    """The ``k`` nearest cabs of each point, searched once; see :meth:`CabGrid.nearest`."""
    return CabGrid(cab_lat, cab_lon, cab_order).nearest(lat, lon, k)
