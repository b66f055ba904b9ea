"""Packing tokenised documents into training sequences of fixed capacity.

Only the number of pieces of each length decides how full sequences can get,
and there are no more lengths than a sequence has tokens.  So Spark counts the
lengths, a small plan is made from the counts alone, and each piece finds its
place from its length and its rank among pieces of that length.  The plan's
size doesn't depend on the number of documents.

The plan pairs large pieces first.  Of pieces longer than a third of the
capacity, no more than two fit together, so each, largest first, is matched
with the largest one that still fits beside it.  Smaller pieces then go,
largest first, where they leave the smallest gap.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.tables import read_table, stored

VOCABULARY, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters whose class no Unicode version has changed; other texts, and
#: those that may name a special token, take the slower tokenizer.
UNSETTLED = re.compile("<\\||[^\t\n\r\x20-\x7e¡-ɏΑ-ΡΣ-ϿЀ-ҁ‐-‧€]")
#: Pieces of one length, if shorter than a sequence, are ranked in this many groups.
RANK_GROUPS = 32


@cache
def _tokenizers(folder: str):
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return fast, Tokenizer.from_file(os.path.join(folder, VOCABULARY))


def token_ids(text: str, folder: str) -> np.ndarray:
    """Ids of ``text``; two implementations of one vocabulary, the faster where they surely agree."""
    fast, full = _tokenizers(folder)
    if UNSETTLED.search(text):
        return np.array(full.encode(text, add_special_tokens=False).ids, "<u4")
    return np.array(fast.encode_ordinary(text), "<u4")


def _pieces(folder: str, capacity: int, end_id: int, with_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], []]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", folder), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for k, start in enumerate(starts):
                    piece = ids[start:first if k == 0 else start + capacity]
                    row = (doc_id, k, start, len(piece), zlib.crc32(piece.tobytes()), piece if with_ids else None)
                    for column, value in zip(columns, row):
                        column.append(value)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            keep = 6 if with_ids else 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:keep], types)], names=names[:keep])

    return pieces


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces of each length go, from the number of pieces of each length.

    Returns rows ``(length, first_rank, sequence, offset, each)``: from that
    rank on, pieces of that length fill one sequence after another, ``each``
    of them side by side from ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    done = dict.fromkeys(left, 0)
    placed: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, number of sequences)
    opened = 0

    def place(length: int, sequence: int, offset: int, each: int, number: int) -> None:
        placed.append((length, done[length], sequence, offset, each))
        done[length] += number
        left[length] -= number

    def leave(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            gaps.setdefault(gap, []).append((sequence, number))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            other = next((n for n in large if n <= min(length, capacity - length) and left[n] > (n == length)), 0)
            number = left[length] // 2 if other == length else min(left[length], left[other]) if other else left[length]
            if other == length:
                place(length, opened, 0, 2, 2 * number)
            else:
                place(length, opened, 0, 1, number)
                if other:
                    place(other, opened, length, 1, number)
            leave(capacity - length - other, opened, number)
            opened += number

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g in gaps if g >= length), default=0)
            if gap:
                sequence, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
            else:
                gap, sequence = capacity, opened
                number = -(-left[length] // (capacity // length))
                opened += number
            each = gap // length
            full = min(number, left[length] // each)
            if full:
                place(length, sequence, capacity - gap, each, full * each)
                leave(gap - each * length, sequence, full)
            if full < number:
                rest = left[length]
                if rest:
                    place(length, sequence + full, capacity - gap, rest, rest)
                    leave(gap - rest * length, sequence + full, 1)
                    full += 1
                leave(gap, sequence + full, number - full)
    return np.array(sorted(placed), np.int64).reshape(-1, 5)


def _places(plan: np.ndarray):
    key = plan[:, 0] << 44 | plan[:, 1]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = plan[np.searchsorted(key, length << 44 | rank, side="right") - 1]
            step = rank - row[:, 1]
            at = [i for i, name in enumerate(batch.schema.names) if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in at), pa.array(row[:, 2] + step // row[:, 4]),
                 pa.array(row[:, 3] + step % row[:, 4] * length)],
                names=[*(batch.schema.names[i] for i in at), "sequence_id", "offset"])

    return places


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048, end_id: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise documents and pack them into few sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Each
    row's tokens are followed by ``end_id``.  Only a longer row is cut: into
    pieces of ``capacity`` tokens, of which the first takes the remainder.
    ``tokenizer_dir`` holds the vocabulary and defaults to the environment
    variable TOKENIZER_DIR.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``ids`` if asked for, ``sequence_id`` and ``offset``, its
    place in that sequence.  Pieces fill a sequence from 0 without gaps.  A
    null or empty text is one piece that holds ``end_id`` alone; repeated rows
    and rows without a ``doc_id`` are packed like others; an empty table gives
    an empty result.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    pieces = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .mapInArrow(_pieces(folder, capacity, end_id, with_ids), schema)
                    .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_GROUPS)).cast("int")),
                    "packing-pieces")
    # a full piece is a sequence of its own, so the many that long texts yield need no rank
    full = pieces.where(F.col("length") == capacity).drop("part").select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = pieces.where(F.col("length") < capacity)
    # at most capacity * RANK_GROUPS rows, however many documents there are
    groups = pieces.groupBy("length", "part").count().orderBy("length", "part").toArrow().to_pandas()
    counts = groups.groupby("length")["count"]
    groups["before"] = counts.cumsum() - groups["count"]
    plan = plan_packing({int(n): int(c) for n, c in counts.sum().items()}, capacity)
    before = docs.sparkSession.createDataFrame(groups[["length", "part", "before"]], "length long, part int, before long")
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = (pieces.withColumn("rank", rank.cast("long")).join(F.broadcast(before), ["length", "part"])
              .select(*[c for c in pieces.columns if c != "part"], (F.col("before") + F.col("rank") - 1).alias("rank")))
    return ranked.mapInArrow(_places(plan), schema + ", sequence_id long, offset long").union(full)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
