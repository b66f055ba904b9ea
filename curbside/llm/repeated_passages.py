"""Removal of passages that repeat anywhere in a corpus, found by recompression.

Recompression rewrites a word sequence in rounds: a run of one symbol becomes
one new symbol, then pairs of neighbours do, the left one from one half of the
alphabet and the right one from the other.  A new symbol is named by a hash of
what it stands for, so all tasks name equal runs and pairs alike without
exchanging a dictionary, and equal substrings get equal symbols everywhere
except near their ends.

For a window of words, the symbols that don't depend on anything outside it
are followed up the rounds.  Of the short sequences of high-level symbols left
inside, the one with the smallest name is the window's *anchor*.  Equal windows
have equal anchors, neighbouring windows mostly share one, and an anchor stands
for about a dozen words, so:

1. anchors are counted over the corpus; those seen once are done with;
2. windows around a repeated anchor are compared as one stretch of text;
3. only stretches that differ (around edits and at a passage's ends) are
   compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import text_arrays as ta
from curbside.llm.id_filter import IdFilter, id_filter, may_be_in
from curbside.llm.tables import read_table, stored

#: Rounds of replacement; the first also replaces runs.  In others, equal
#: neighbours just stay apart.
ROUNDS = 3
#: Neighbouring symbols that make an anchor, about a dozen words.
ANCHOR_SYMBOLS = 5
_PAIR = ta.random_values(2, 19) | np.uint64(1)


def _smallest(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position of the smallest value from each ``begin`` to ``end`` - 1; the first one if several are equal."""
    tables, step = [np.arange(len(values))], 1
    while 2 * step <= (end - begin).max(initial=1):
        left = tables[-1][:-step]
        right = tables[-1][step:]
        tables.append(np.where(values[right] < values[left], right, left))
        step *= 2
    level = np.frexp(end - begin)[1] - 1
    best = begin.copy()
    for k, table in enumerate(tables):
        own = np.flatnonzero(level == k)
        left, right = table[begin[own]], table[end[own] - (1 << k)]
        best[own] = np.where(values[right] < values[left], right, left)
    return best


def window_anchors(words: np.ndarray, first: np.ndarray, width: int
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every window of ``width`` words inside one row.

    ``words`` are word hashes of several rows, ``first`` each row's first
    word.  Returns each window's first word, its anchor's name and an integer
    that tells the anchor's occurrences apart.
    """
    n = len(words)
    ends = np.repeat(first[1:], np.diff(first))
    windows = np.flatnonzero(np.arange(n) + width <= ends)
    anchor, place = np.zeros(len(windows), np.uint64), np.zeros(len(windows), np.int64)
    names, starts = words, np.arange(n)
    fresh = np.zeros(n, bool)
    fresh[first[:-1][first[:-1] < n]] = True
    open_, a, b = np.arange(len(windows)), windows, windows + width  # symbols a to b - 1 are certain
    for level in range(ROUNDS):
        # stays the anchor if nothing certain is left after this round, as within one long run
        anchor[open_], place[open_] = names[a], starts[a] * 8 + level
        if level == 0:
            head = np.ones(len(names), bool)
            head[1:] = (names[1:] != names[:-1]) | fresh[1:]
            run = np.cumsum(head) - 1
            a, b = run[a] + 1, run[b - 1]  # a run at an edge may go on outside
            at = np.flatnonzero(head)
            length = np.diff(np.append(at, len(names))).astype(np.uint64)
            names = np.where(length > 1, ta.mix(names[at] + length * _PAIR[1]), names[at])
            starts, fresh = starts[at], fresh[at]
            inside = a < b
            open_, a, b = open_[inside], a[inside], b[inside]
        right = (ta.mix(names + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        a = a + right[a]  # may pair with a left neighbour outside
        b = b - ~right[b - 1]  # may pair with a right neighbour outside
        joined = np.zeros(len(names), bool)  # with the symbol before it
        joined[1:] = right[1:] & ~right[:-1] & ~fresh[1:]
        at = np.flatnonzero(~joined)
        follows = np.append(joined[1:], False)[at]
        symbol = np.cumsum(~joined) - 1
        inside = a < b
        open_, a, b = open_[inside], symbol[a[inside]], symbol[b[inside] - 1] + 1
        names = np.where(follows, ta.mix(names[at] * _PAIR[0] + names[np.minimum(at + 1, len(names) - 1)] * _PAIR[1]),
                         names[at])
        starts, fresh = starts[at], fresh[at]
    few = b - a < ANCHOR_SYMBOLS
    anchor[open_[few]], place[open_[few]] = names[a[few]], starts[a[few]] * 8 + ROUNDS
    open_, a, b = open_[~few], a[~few], b[~few]
    groups = ta.sequence_hashes(names, ANCHOR_SYMBOLS)
    best = _smallest(groups, a, b - ANCHOR_SYMBOLS + 1)
    anchor[open_], place[open_] = groups[best], starts[best] * 8 + ROUNDS + 1
    return windows, anchor, place


def _stretches(data: np.ndarray, bounds: np.ndarray, width: int):
    """Neighbouring windows with one anchor: first window's index, number, anchor name; and word hashes."""
    starts, ends, first = ta.word_spans(data, bounds)
    words = ta.span_hashes(data, starts, ends)
    windows, anchor, place = window_anchors(words, first, width)
    head = np.ones(len(windows), bool)
    head[1:] = (place[1:] != place[:-1]) | (windows[1:] != windows[:-1] + 1)
    at = np.flatnonzero(head)
    return words, first, windows, at, np.diff(np.append(at, len(windows))), anchor[at]


def _anchor_names(width: int):
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in ta.slices(batch.column(0)):
                found, count = np.unique(_stretches(data, bounds, width)[-1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count.astype(np.int64))],
                                                 names=["anchor", "n"])

    return names


def _shared_stretches(width: int, shared: IdFilter):
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, data, bounds in ta.slices(batch.column(1)):
                words, first, windows, at, count, anchor = _stretches(data, bounds, width)
                if not len(at):
                    continue
                keep = shared.may_hold(anchor.view(np.int64))
                at, count, anchor = at[keep], count[keep], anchor[keep]
                hashes = ta.sequence_hashes(words, width)
                begin = windows[at]
                row = np.searchsorted(first, begin, side="right") - 1
                # the stretch's text is settled by its first windows' hashes, every width words, and its last
                offsets = np.concatenate([[0], np.cumsum(count)])
                each = np.repeat(begin - offsets[:-1], count) + np.arange(offsets[-1])
                text = np.add.reduceat(ta.mix(hashes[each] + (each - np.repeat(begin, count)).astype(np.uint64)),
                                       offsets[:-1]) if len(at) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + i)), pa.array((begin - first[row]).astype(np.int32)),
                    pa.array(anchor.view(np.int64)), pa.array(text.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes[each].view(np.int64))),
                ], names=["doc_id", "start", "anchor", "stretch", "windows"])

    return stretches


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words in ``removed`` (start and end in turn) from ``text``."""
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for i, j, data, bounds in ta.slices(batch.column("text")):
            whole = data.tobytes()
            for k in range(i, j):
                words = whole[bounds[k - i]:bounds[k - i + 1]].split()  # at ASCII white space
                spans = batch.column("removed")[k].as_py() if "removed" in batch.schema.names else None
                n_words.append(len(words))
                if spans:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, spans[0::2], 1)
                    np.add.at(change, spans[1::2], -1)
                    words = [words[w] for w in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that occurs more than once.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    runs of anything but white space, compared as they stand.  A window counts
    as repeated when its words also start at any other place, in the same
    document or another; all windows are judged on the input, so no copy of a
    repeated passage stays.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the kept words joined by single spaces.  A null, empty or blank
    text gives zero words and an empty text; a text shorter than ``width``
    stays whole.  Rows need distinct ``doc_id``: rows that repeat one each lose
    what either should lose.  Rows without a ``doc_id`` lose nothing, though
    their passages count.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    names = docs.select("text").mapInArrow(_anchor_names(width), "anchor long, n long")
    shared = stored(names.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"),
                    "repeated-anchors")
    stretches = stored(docs.mapInArrow(_shared_stretches(width, id_filter(shared)),
                                       "doc_id long, start int, anchor long, stretch long, windows array<long>"),
                       "repeated-stretches")
    size = F.size("windows")
    texts = stored(stretches.groupBy("stretch").agg(F.count("*").alias("n"), F.min("anchor").alias("anchor")),
                   "repeated-stretch-counts")
    alike = (stretches.select("doc_id", "start", "stretch", size.alias("n_windows"))
             .join(texts.where("n > 1").select("stretch"), "stretch")
             .select("doc_id", "start", (F.col("start") + F.col("n_windows") + (width - 1)).alias("end")))

    # Anchors with several stretches, one of them seen once: compare single windows.
    mixed = (texts.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
             .where("kinds > 1 and least = 1").select("anchor"))
    apart = texts.join(mixed, "anchor", "left_semi").select("stretch", (F.col("n") == 1).alias("single"))
    windows = stored(stretches.join(apart, "stretch").select("doc_id", "start", "stretch", "single", "windows"),
                     "repeated-windows")
    one_each = windows.where("single").select("windows").union(
        windows.where("not single").groupBy("stretch").agg(F.first("windows").alias("windows")).select("windows"))
    again = one_each.select(F.explode("windows").alias("window")).groupBy("window").count().where("count > 1")
    rest = (windows.where("single").select("doc_id", "start", F.posexplode("windows").alias("at", "window"))
            .join(again.select("window"), "window", "left_semi")
            .select("doc_id", (F.col("start") + F.col("at")).alias("start"),
                    (F.col("start") + F.col("at") + width).alias("end")))
    removed = stored(alike.union(rest).where("doc_id is not null").groupBy("doc_id")
                     .agg(F.flatten(F.collect_list(F.array("start", "end"))).alias("removed")), "repeated-removed")

    # Only documents that lose words are shuffled to meet their spans.
    touched = may_be_in(F.col("doc_id"), id_filter(removed.select("doc_id")))
    schema = "doc_id long, n_words long, n_removed long, text string"
    whole = docs.where(~touched).mapInArrow(_clean, schema)
    cut = docs.where(touched).join(removed, "doc_id", "left").mapInArrow(_clean, schema)
    return whole.union(cut)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without passages of 35 words or more that occur twice: counts and a digest of what is kept."""
    return (remove_repeated_passages(read_table(spark, root, "documents"), width=35)
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
