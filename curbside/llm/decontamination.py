"""Benchmark passages in documents, found by the q-gram lemma.

A text of m characters that differs from a benchmark item by at most k edits
still shares at least ``m + 1 - q * (k + 1)`` runs of q characters with it, all
close to one diagonal (the same shift between text and item).  So documents
are read once: regions with too few benchmark q-grams are passed over; in the
others, shared q-grams are counted per item in overlapping bands of diagonals;
and bands that reach the bound are aligned, within the band only.  Each item
gets the longest q with which a match still shares a fair part of its q-grams.

One edit can turn a short question into another, so short items are looked up
as they stand, by a hash of every stretch of their length that begins and ends
with a word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import text_arrays as ta
from curbside.llm.tables import read_table

#: Characters in the longest q-grams.
MAX_Q = 8
#: A match shares at least this part of an item's q-grams.
SHARED = 0.15
#: Most edits per character that leave a match recognisable.
MAX_ERROR = 0.4
#: Benchmark characters searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000
#: At most this many times ``5 ** q`` characters are searched for together: short q-grams are everywhere.
CHARS_PER_GRAM = 16
_LOWER = np.array([ord(chr(c).lower()) for c in range(256)], np.uint32)
#: Scripts without spaces between words (Thai to Lao, Burmese, Khmer, kana, Han): a word may begin at any character.
_UNSPACED = ((0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x3400, 0xA000), (0xF900, 0xFB00),
             (0x20000, 0x40000))
_FACTORS = [np.uint64(int(f) | 1) for f in ta.random_values(4, 23)]


def normalised(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points with Latin capitals lower-cased and white space as single spaces; new bounds; where each one was."""
    codes = np.where(codes < 256, _LOWER[np.minimum(codes, 255)], codes)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    keep = np.ones(len(codes), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[bounds[:-1][bounds[:-1] < len(codes)]] = True
    at = np.flatnonzero(keep)
    return np.where(space, 32, codes).astype(codes.dtype)[at], np.searchsorted(at, bounds), at


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of the ``q`` characters from each position on."""
    h, length = codes.astype(np.uint64), 1
    for factor in _FACTORS[:3]:
        step = min(length, q - length)  # two runs, which may overlap, make a longer one
        if step:
            h = h[:-step] * factor + h[step:] if len(h) > step else h[:0]
            length += step
    return h * _FACTORS[3]


def gram_length(chars: int, budget: int) -> int:
    """The longest q with which an item of ``chars`` characters and ``budget`` edits still shares enough q-grams."""
    return next(q for q in range(MAX_Q, 0, -1) if q == 1 or chars + 1 - q * (budget + 1) >= SHARED * chars)


def banded_alignment(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some stretch of ``text``, and that stretch's end.

    Only shifts (position in text less position in item) from ``low`` to
    ``high`` are tried.  More than ``budget`` edits count as ``budget + 1``.
    """
    shifts = np.arange(low, high + 1)
    far = budget + 1
    cost = np.where((shifts >= 0) & (shifts <= len(text)), 0, far)
    for i, char in enumerate(item):
        at = shifts + i  # the text position that this character meets at each shift
        meets = (at >= 0) & (at < len(text))
        same = np.where(meets, text[np.clip(at, 0, len(text) - 1)] == char, False)
        step = np.where(meets, cost + ~same, far)
        skipped = np.append(cost[1:], far) + 1  # the item's character is missing in the text
        step = np.minimum(step, np.where((at + 1 >= 0) & (at < len(text) + 1), skipped, far))
        cost = np.minimum(np.minimum.accumulate(step - shifts) + shifts, far)  # characters added in the text
        if cost.min() > budget:
            return far, 0
    ends = shifts + len(item)
    cost = np.where((ends >= 0) & (ends <= len(text)), cost, far)
    best = int(np.argmin(cost))
    return int(cost[best]), int(ends[best])


@cache
def _joined() -> np.ndarray:
    """By code point: whether it belongs to the same word as a neighbour of its kind."""
    table = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)])
    for first, end in _UNSPACED:
        table[first:end] = False
    return table


class _Phrases:
    """Short benchmark items, by length."""

    def __init__(self, ids: list[int], items: list[np.ndarray]):
        self.by_length = []
        lengths = np.array([len(c) for c in items], np.int64)
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            starts = np.arange(len(own)) * length
            hashes = self._hashes(np.concatenate([items[k] for k in own]), starts, starts + length)
            order = np.argsort(hashes, kind="stable")
            self.by_length.append((length, hashes[order], np.array(ids, object)[own[order]]))

    @staticmethod
    def _hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
        return ta.span_hashes(codes.astype(np.uint32).view(np.uint8), 4 * starts, 4 * ends, sums=sums)

    def search(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """``(row, item_id, start, end, 0)`` of every match in the rows."""
        if not self.by_length or not len(codes):
            return
        border = np.ones(len(codes) + 1, bool)
        inside = _joined()[codes]
        border[1:-1] = ~(inside[1:] & inside[:-1])
        border[bounds] = True
        begin = np.flatnonzero(border[:-1])
        row = np.searchsorted(bounds, begin, side="right") - 1
        sums = ta.hash_sums(codes.astype(np.uint32).view(np.uint8))
        for length, hashes, ids in self.by_length:
            fits = np.flatnonzero(begin + length <= bounds[row + 1])
            fits = fits[border[begin[fits] + length]]
            found = self._hashes(codes, begin[fits], begin[fits] + length, sums)
            left, right = (np.searchsorted(hashes, found, side=s) for s in ("left", "right"))
            for k in np.flatnonzero(right > left):
                start = int(begin[fits[k]]) - int(bounds[row[fits[k]]])
                for item_id in ids[left[k]:right[k]]:
                    yield int(row[fits[k]]), item_id, start, start + length, 0


class _Index:
    """Q-grams of some benchmark items, for one q."""

    def __init__(self, q: int, entries: list[tuple[int, np.ndarray, int]]):
        self.q = q
        self.ids, self.items, self.budgets = map(list, zip(*entries))
        self.needed = [len(c) + 1 - q * (budget + 1) for _, c, budget in entries]
        grams = [_qgrams(c, q) for c in self.items]
        self.grams = np.concatenate(grams)
        order = np.argsort(self.grams, kind="stable")
        self.grams = self.grams[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*map(np.arange, map(len, grams))]).astype(np.int64)[order]
        # eight or more places for each q-gram, so that few others pass
        bits = len(self.grams).bit_length() + 3
        self.shift = np.uint64(64 - bits)
        self.known = np.zeros(1 << bits, bool)
        self.known[self.grams >> self.shift] = True
        # in any match, some stretch of `window` characters holds at least `dense` known q-grams
        reach = np.array([len(c) + b for c, b in zip(self.items, self.budgets)])
        self.window, self.reach = int(reach.min()), int(reach.max())
        self.dense = int(min(np.ceil(n / np.ceil(r / self.window)) for n, r in zip(self.needed, reach)))

    def search(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """``(row, item, start, end, edits)`` of every match in the rows."""
        grams = _qgrams(codes, self.q)
        if not len(grams):
            return
        hit = self.known[grams >> self.shift]
        total = np.concatenate([[0], np.cumsum(hit, dtype=np.int32)])
        until = np.minimum(np.arange(len(grams)) + self.window, len(grams))
        dense = np.concatenate([[0], np.cumsum(total[until] - total[:-1] >= self.dense, dtype=np.int32)])
        at = np.flatnonzero(hit)
        near = dense[np.minimum(at + self.reach, len(grams))] > dense[np.maximum(at - self.window - self.reach, 0)]
        at = at[near]
        if not len(at):
            return
        left, right = (np.searchsorted(self.grams, grams[at], side=s) for s in ("left", "right"))
        number = right - left
        at = np.repeat(at, number)
        each = np.repeat(left - np.concatenate([[0], np.cumsum(number)[:-1]]), number) + np.arange(len(at))
        item, row = self.item[each], np.searchsorted(bounds, at, side="right") - 1
        width = np.array(self.budgets)[item] + 1
        shift = at - self.place[each] - bounds[row] + self.reach  # never negative
        band = shift // width
        keys = (row << 44) | (item << 24)  # a slice has fewer bands than 2**24
        keys = np.concatenate([keys | band, keys | np.maximum(band - 1, 0)])
        needed = np.array(self.needed)
        found, of, count = np.unique(keys, return_inverse=True, return_counts=True)
        left = np.flatnonzero((count >= needed[(found >> 24) & ((1 << 20) - 1)])[of])
        # a q-gram that repeats within a band counts once, in the text and in the item
        for places in (np.tile(at, 2), np.tile(self.place[each], 2)):
            pairs = np.unique(np.stack([keys[left], places[left]]), axis=1)
            found, count = np.unique(pairs[0], return_counts=True)
            few = found[count < needed[(found >> 24) & ((1 << 20) - 1)]]
            left = left[~np.isin(keys[left], few)]
        found = np.unique(keys[left])
        item = (found >> 24) & ((1 << 20) - 1)
        seen = set()
        for key, i in zip(found.tolist(), item.tolist()):
            row, budget, own = key >> 44, self.budgets[i], self.items[i]
            low = (key & ((1 << 24) - 1)) * (budget + 1) - self.reach
            text = codes[bounds[row]:bounds[row + 1]]
            start = max(low, 0)
            place = text[start:max(low + 2 * (budget + 1), 0) + len(own)].tobytes().find(own.tobytes())
            if place >= 0 and place % 4 == 0:  # as it stands
                edits, end = 0, start + place // 4 + len(own)
            else:
                edits, end = banded_alignment(own, text, low - budget, low + 2 * (budget + 1) + budget, budget)
            if edits <= budget and (row, i, end) not in seen:
                seen.add((row, i, end))
                _, back = banded_alignment(own[::-1], text[:end][::-1], 0, 2 * budget, budget) if edits else (0, len(own))
                yield row, i, end - back, end, edits


def _indexes(ids: list[int], texts: list[str], max_error: float, min_chars: int) -> tuple[list[_Index], _Phrases]:
    """Indexes of the items to find despite edits, and of those to find as they stand."""
    by_q: dict[int, list] = {}
    short_ids, short = [], []
    for item_id, text in zip(ids, texts):
        raw = code_points(text.strip())
        codes, _, _ = normalised(raw, np.array([0, len(raw)]))
        if len(codes) >= max(min_chars, 1):
            budget = int(max_error * len(codes) + 1e-9)
            by_q.setdefault(gram_length(len(codes), budget), []).append((item_id, codes, budget))
        elif len(codes):
            short_ids.append(item_id)
            short.append(codes)
    found = []
    for q, entries in sorted(by_q.items()):
        entries.sort(key=lambda e: len(e[1]))  # similar lengths make a sharper first filter
        ends = np.cumsum([len(codes) for _, codes, _ in entries]) // (CHARS_PER_GRAM * 5 ** q)
        found += [_Index(q, [entries[i] for i in np.flatnonzero(ends == part)]) for part in np.unique(ends)]
    return found, _Phrases(short_ids, short)


def _matches(indexes: list[_Index], phrases: _Phrases):
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for i, _, data, bounds in ta.slices(batch.column(1)):
                heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                raw = code_points(data.tobytes().decode("utf-8", "surrogatepass"))
                codes, rows, origin = normalised(raw, heads[bounds])
                found = [(r, index.ids[k], s, e, edits) for index in indexes for r, k, s, e, edits in index.search(codes, rows)]
                found += phrases.search(codes, rows)
                origin = np.append(origin, len(raw))
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array([i + r for r, *_ in found], pa.int64())),
                    pa.array([item_id for _, item_id, *_ in found], pa.int64()),
                    pa.array([int(origin[rows[r] + s] - heads[bounds[r]]) for r, _, s, _, _ in found], pa.int64()),
                    pa.array([int(origin[rows[r] + e - 1] + 1 - heads[bounds[r]]) for r, _, _, e, _ in found], pa.int64()),
                    pa.array([e for *_, e in found], pa.int32())], names=["doc_id", "item_id", "start", "end", "edits"])

    return matches


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, max_error: float = 0.1, min_chars: int = 40) -> DataFrame:
    """Places in documents that hold a whole benchmark item, give or take some edits.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Case of Latin letters and the kind and amount
    of white space don't matter.  Up to ``max_error`` edits (characters
    changed, added or missing) per character of the item are accepted, rounded
    down; at most 0.4, beyond which a ValueError is raised.  Items of fewer
    than ``min_chars`` characters are found as whole words and without edits
    only; null, empty and blank ones are not searched for.

    Returns one row per match: ``doc_id``, ``item_id``, ``start`` and ``end``
    in code points of the document, ``edits``.  Documents without a match,
    with null and empty ones among them, have no row.  Repeated documents and
    items each match for themselves.  The benchmark may have any size: each
    pass over the documents takes a block of it, of about 4 million characters.
    """
    if not 0 <= max_error <= MAX_ERROR:
        raise ValueError(f"max_error must lie between 0 and {MAX_ERROR}, not {max_error}")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(total) // BLOCK_CHARS
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        indexes = _indexes(rows["item_id"].to_pylist(), rows["text"].to_pylist(), max_error, min_chars)
        part = texts.mapInArrow(_matches(*indexes), "doc_id long, item_id long, start long, end long, edits int")
        found = part if found is None else found.union(part)
    return found


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of a ``benchmark`` item in ``documents``."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
