"""Drawing the documents of a corpus that look most like a target collection.

Every run of words is a feature, and a feature's CRC-32 puts it into one of a
fixed number of buckets.  A bucket's gain is the logarithm of how much more
often it occurs in the target than in the corpus; a document weighs the mean
gain of its features.  Adding Gumbel noise to the weights and keeping the
highest sums draws documents without replacement, with chances proportional
to ``exp(weight / 1000)``.

CRCs are computed for many features at once: a task's distinct features are
grouped by their length in bytes, each group is a matrix of one row of bytes
per feature, and all CRCs of a group advance column by column.

Both collections are reduced to one count per bucket, so what tasks share does
not grow with the data.  Ranks come from a distributed sort, numbered within
its parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm import text_arrays as ta
from curbside.llm.tables import read_table, stored

#: Longer features are rare and hardly ever alike in length; each gets its CRC on its own.
MATRIX_BYTES = 256

#: Words are runs of digits, letters and all characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[48:58] = _BETWEEN[65:91] = _BETWEEN[97:123] = _BETWEEN[128:] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _byte_steps() -> np.ndarray:
    """What each value of the low byte adds to a CRC-32 (reflected polynomial)."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & np.uint32(1), step >> np.uint32(1) ^ np.uint32(0xEDB88320), step >> np.uint32(1))
    return step


_STEPS = _byte_steps()


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes of each span of ``data``."""
    lengths = ends - starts
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[group[0]]) if len(group) else 0
        if length > MATRIX_BYTES:
            found[group] = [zlib.crc32(data[starts[i]:ends[i]]) for i in group]
            continue
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in data[np.arange(length)[:, None] + starts[group]]:
            crc = _STEPS[(crc ^ column) & np.uint32(255)] ^ crc >> np.uint32(8)
        found[group] = ~crc
    return found


def feature_buckets(data: np.ndarray, bounds: np.ndarray, longest: int, buckets: int
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and row of every feature, and the number of words of each row.

    Features are the runs of 1 to ``longest`` words of one row, in lower case
    and joined by one space.
    """
    starts, ends, first = ta.word_spans(data, bounds, _BETWEEN)
    # Leave out what separates words, except for one byte, now a space: a run of words is then a single span.
    text, keep = _LOWER[data], ~_BETWEEN[data]
    gaps = ends[:-1][ends[:-1] < starts[1:]]
    text[gaps], keep[gaps] = 32, True
    moved = np.cumsum(keep) - keep
    begin = moved[starts]
    end = begin + ends - starts
    words = np.diff(first)
    row = np.repeat(np.arange(len(words)), words)
    last = np.repeat(first[1:], words)
    runs = [np.flatnonzero(np.arange(n, len(starts) + n) <= last) for n in range(1, longest + 1)]
    begins = np.concatenate([begin[i] for i in runs])
    ends = np.concatenate([end[i + n] for n, i in enumerate(runs)])
    text = text[keep]
    _, at, same = np.unique(ta.span_hashes(text, begins, ends), return_index=True, return_inverse=True)
    place = span_crcs(text, begins[at], ends[at]) % np.uint32(buckets)
    return place[same].astype(np.int64), np.concatenate([row[i] for i in runs]), words


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (one string column) each bucket holds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, bounds in ta.slices(batch.column(0)):
                total += np.bincount(feature_buckets(data, bounds, longest, buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the logarithm of each bucket's smoothed share of the target over that of the corpus."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray, longest: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.zeros(batch.num_rows, np.int64) for _ in range(3)]
            for i, j, data, bounds in ta.slices(batch.column(1)):
                place, row, words = feature_buckets(data, bounds, longest, len(gains))
                features = np.bincount(row, minlength=j - i)
                # sums stay far below 2**53, so they are exact as doubles
                total = np.bincount(row, gains[place], minlength=j - i).astype(np.int64)
                for column, values in zip(columns, (words, features, total // np.maximum(features, 1))):
                    column[i:j] = values
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return weigh


def _with_rank(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their place in ``order``, from 1, without gathering them in one task."""
    # the number's upper bits name the part of the sort, its lower 33 bits the row in it
    rows = stored(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "resampling-drawn")
    part = F.shiftright("at", 33)
    sizes = rows.groupBy(part.alias("part")).count()  # one row per task of the sort
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return (rows.withColumn("part", part).join(F.broadcast(offsets), "part")
            .withColumn("rank", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).drop("at", "part", "before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, the likelier the more they resemble ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other
    columns are ignored.  Features are runs of up to ``longest`` words.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features``,
    ``weight``, ``score`` (the weight plus noise that depends on ``seed`` and
    ``doc_id`` only) and ``rank``, the order of the draw from 1, null for
    documents that were not drawn.  A null text counts as empty, and a text
    without words weighs 0.  Rows without a ``doc_id`` have no score and are
    never drawn; repeated rows are drawn one by one.  An empty target gives
    every bucket its prior, and an empty corpus an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    gains = bucket_gains(bucket_counts(docs.select("text"), longest, buckets),
                         bucket_counts(target.select(F.col("text").cast("string")), longest, buckets))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / 4294967296)))
    scored = stored(docs.mapInArrow(_weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + noise), "resampling-scores")
    able = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    # Scores are whole numbers within a range that the logarithms bound, so this table stays small.
    levels = scored.where(able).groupBy("score").count().orderBy(F.desc("score")).toArrow()
    reached = np.cumsum(levels["count"].to_numpy())
    wanted = percent * int(reached[-1]) // 100 if len(reached) else 0
    lowest = levels["score"][int(np.searchsorted(reached, wanted))].as_py() if wanted else None
    columns = ["doc_id", "n_features", "weight", "score"]
    if lowest is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    near = able & (F.col("score") >= lowest)
    ranked = _with_rank(scored.where(near).select(*columns), F.desc("score"), "doc_id")
    rest = scored.where(~near).select(*columns, F.lit(None).cast("long").alias("rank"))
    return rest.union(ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of ``documents``, the likelier the more their words resemble those of ``benchmark``."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
