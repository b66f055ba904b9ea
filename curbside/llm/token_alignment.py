"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at
the same byte, the tokens before it cover the same bytes: they form a group,
the smallest unit that one vocabulary can express in the other.  The last
tokens of a group are linked, and counting links over a corpus tells which
tokens of the two vocabularies correspond.

A text is tokenised as a whole.  Shared ends before a space are anchors that
cut it into windows, mostly single words; as words recur, a window's alignment
is remembered under its token ids.

The counts of the most frequent links go to every task, at most a fixed number
of them; the many rare ones are joined.  No link is left out, and no join key
is hot, as keys that many documents share are frequent links.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.packing import RANKS, SPLIT, UNSETTLED, VOCABULARY
from curbside.llm.tables import read_table, stored

PIECES = "piece_bpe_32k.model"
#: Links whose counts every task receives: 16 bytes each.
FREQUENT = 1 << 18
#: Windows whose alignment a task remembers, and the most tokens of such a window.
REMEMBERED, WINDOW_TOKENS = 1 << 17, 64
#: Windows of one text that are looked up at once.
WINDOWS = 10_000
#: A pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 31


class Strings:
    """Byte strings by number, joined many at a time."""

    def __init__(self, strings: list[bytes]):
        self.lengths = np.array([len(s) for s in strings])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, numbers: np.ndarray) -> np.ndarray:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        return self.data[np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends + lengths, lengths)]


class Vocabulary:
    """Ids of a text in one vocabulary, and every id's bytes."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, Strings(tokens)
        self.spaced = np.array([t[:1] == b" " for t in tokens])


def _byte_letters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones as they are, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@cache
def byte_vocabulary(folder: str) -> Vocabulary:
    """The byte-level vocabulary; special tokens' names inside a text are plain text."""
    import tiktoken
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
    full.encode_special_tokens = True
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    letters = _byte_letters()
    tokens = [bytes(letters[c] for c in full.id_to_token(i)) for i in range(full.get_vocab_size())]

    def encode(text: str) -> list[int]:
        return full.encode(text, add_special_tokens=False).ids if UNSETTLED.search(text) else fast.encode_ordinary(text)

    return Vocabulary(encode, tokens)


@cache
def piece_vocabulary(folder: str) -> Vocabulary:
    """The vocabulary of pieces, which puts a space before a text by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        tokens.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
    return Vocabulary(lambda text: model.encode(text, num_threads=1), tokens)


@cache
def _names(folder: str) -> Strings:
    """Ids in decimal, each followed by what separates it from the next: first those of one kind, then of the other."""
    sizes = [len(v.spaced) for v in (byte_vocabulary(folder), piece_vocabulary(folder))]
    return Strings([b"%d%c" % (i, end) for size, last in zip(sizes, b"|;") for end in (44, last) for i in range(size)])


def _group_windows(windows: list[bytes], folder: str) -> list[tuple[bytes, bytes]]:
    """Of each window, its groups as text, and its links as 64-bit numbers.

    A window is a tuple of ids as 32-bit numbers: the first kind's tokens, then
    those of the second, as ``~id``, over the same bytes.
    """
    first, second = byte_vocabulary(folder), piece_vocabulary(folder)
    ids = np.frombuffer(b"".join(windows), np.int32)
    ids_a, ids_b = ids[ids >= 0], ~ids[ids < 0]
    ends_a, ends_b = np.cumsum(first.tokens.lengths[ids_a]), np.cumsum(second.tokens.lengths[ids_b])
    is_end = np.zeros((2, ends_a[-1] + 1), bool)
    is_end[0, ends_a] = is_end[1, ends_b] = True
    closes_a, closes_b = is_end[1, ends_a], is_end[0, ends_b]
    until_a, until_b = np.append(0, np.flatnonzero(closes_a) + 1), np.append(0, np.flatnonzero(closes_b) + 1)
    # the tokens of a group are written one kind after the other
    names, n, m = np.empty(len(ids), np.int64), len(first.spaced), len(second.spaced)
    names[np.arange(len(ids_a)) + until_b[np.cumsum(closes_a) - closes_a]] = ids_a + n * closes_a
    names[np.arange(len(ids_b)) + until_a[np.cumsum(closes_b) - closes_b + 1]] = ids_b + m * closes_b + 2 * n
    text = _names(folder).join(names).tobytes()
    links = (ids_a[closes_a].astype(np.int64) * PAIR + ids_b[closes_b]).tobytes()
    stops = np.cumsum([len(w) // 4 for w in windows])
    groups = 8 * np.cumsum(closes_a)[np.cumsum(ids >= 0)[stops - 1] - 1]
    ends, groups = np.cumsum(_names(folder).lengths[names])[stops - 1].tolist(), groups.tolist()
    return [(text[i:j], links[m:n]) for i, j, m, n in zip([0, *ends], ends, [0, *groups], groups)]


_remembered: dict[bytes, tuple[bytes, bytes]] = {}


def align_text(text: str, folder: str) -> tuple[int, int, bytes, np.ndarray] | None:
    """For a text after a space: tokens of each kind, groups as ``a1,a2|b1;a3|b2``, and links.

    None if either one's tokens don't spell the text.
    """
    if not text:
        return None
    first, second = byte_vocabulary(folder), piece_vocabulary(folder)
    spelled = (" " + text).encode()
    a, b = np.array(first.encode(" " + text)), np.array(second.encode(text))
    if first.tokens.join(a).tobytes() != spelled or second.tokens.join(b).tobytes() != spelled:
        return None
    starts_a = np.cumsum(first.tokens.lengths[a]) - first.tokens.lengths[a]
    starts_b = np.cumsum(second.tokens.lengths[b]) - second.tokens.lengths[b]
    # anchors: bytes where tokens of both kinds begin, each with a space
    spaced = np.zeros((2, len(spelled)), bool)
    spaced[0, starts_a[first.spaced[a]]] = spaced[1, starts_b[second.spaced[b]]] = True
    anchor = spaced.all(axis=0)
    anchor[0] = True
    # each window's ids of both kinds side by side
    cuts_a, cuts_b = np.append(np.flatnonzero(anchor[starts_a]), len(a)), np.append(np.flatnonzero(anchor[starts_b]), len(b))
    ids = np.empty(len(a) + len(b), np.int32)
    ids[np.arange(len(a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = a
    ids[np.arange(len(b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = ~b
    packed, bounds = ids.tobytes(), (4 * (cuts_a + cuts_b)).tolist()
    groups, links = [], []
    for k in range(0, len(bounds) - 1, WINDOWS):
        own = bounds[k:k + WINDOWS + 1]
        windows = [packed[i:j] for i, j in zip(own, own[1:])]
        new = [w for w in dict.fromkeys(windows) if w not in _remembered]
        if new:
            _remembered.update(zip(new, _group_windows(new, folder)))
        found = [_remembered[w] for w in windows]
        groups += [f[0] for f in found]
        links += [f[1] for f in found]
        if len(_remembered) > REMEMBERED:
            _remembered.clear()
        for w in new:
            if len(w) > 4 * WINDOW_TOKENS:
                _remembered.pop(w, None)
    return len(a), len(b), b"".join(groups)[:-1], np.frombuffer(b"".join(links), np.int64)


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<long>"


def _aligned(folder: str, with_groups: bool):
    schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups")), ("groups_sha256", pa.string()),
                        ("links", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("groups", pa.string())][:7 + with_groups])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # small parts, as the links of a text take more room than the text
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    aligned = align_text(text.as_py() or "", folder)
                    if aligned is None:
                        found.append((doc_id, 0, 0, 0, "", [], [], b""))
                        continue
                    a, b, groups, links = aligned
                    pairs, times = np.unique(links, return_counts=True)
                    found.append((doc_id, a, b, len(links), hashlib.sha256(groups).hexdigest(), pairs, times, groups))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return rows


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None, with_groups: bool = False) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) with both vocabularies and align the tokens.

    ``tokenizer_dir`` holds the vocabularies and defaults to the environment
    variable TOKENIZER_DIR.  Returns one row per row of ``docs``: ``doc_id``,
    the tokens of each kind ``n_a`` and ``n_b``, ``n_groups``,
    ``groups_sha256``, the document's distinct ``links`` (see :data:`PAIR`)
    with the ``times`` they occur, and the ``groups`` themselves if asked for.
    A null or empty text, and one that a vocabulary can't spell, has no tokens:
    zeros and empty values.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _aligned(tokenizer_dir or os.environ["TOKENIZER_DIR"], with_groups), _ALIGNED + ", groups string" * with_groups)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Every linked pair of ids over all rows of :func:`align_tokens`.

    Columns ``link``, ``n`` (how often it occurs) and ``best``: whether no
    other link of its second id occurs more often.
    """
    counts = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("l")).groupBy(F.col("l.links").alias("link")).agg(
        F.sum("l.times").alias("n"))
    # a second id has no more links than the first vocabulary has ids
    best = F.max("n").over(Window.partitionBy(F.pmod("link", F.lit(PAIR))))
    return counts.withColumn("best", F.col("n") == best)


def _add_frequent(links: np.ndarray, n: np.ndarray, best: np.ndarray):
    """Sums over a document's frequent links; its other links are handed on."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, times = batch.column("links"), batch.column("times").flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), own.value_lengths().to_numpy())
            own = own.flatten().to_numpy()
            at = np.minimum(np.searchsorted(links, own), max(len(links) - 1, 0))
            known = links[at] == own if len(links) else np.zeros(len(own), bool)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], row[known], times[known] * best[at[known]])
            np.add.at(sums[1], row[known], times[known] * n[at[known]])
            bounds = pa.array(np.append(0, np.cumsum(np.bincount(row[~known], minlength=batch.num_rows))), pa.int32())
            kept = [batch.column(c) for c in ("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sums[0]), pa.array(sums[1]), *(pa.ListArray.from_arrays(bounds, pa.array(v[~known])) for v in (own, times))],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum", "links", "times"])

    return rows


def rate_alignments(docs: DataFrame, tokenizer_dir: str | None = None, frequent: int = FREQUENT) -> DataFrame:
    """How well each document's alignment agrees with that of the whole corpus.

    One row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links that are their second id's most frequent
    one, ties included), ``count_sum`` (the links' corpus-wide counts, added
    up) and ``groups_sha256``.  Texts without tokens, see :func:`align_tokens`,
    have zeros and an empty digest.  Repeated rows count each time, rows
    without a ``doc_id`` like any other; an empty table gives an empty result.
    """
    aligned = stored(align_tokens(docs, tokenizer_dir).withColumn("row", F.monotonically_increasing_id()), "alignment-tokens")
    counts = stored(link_counts(aligned), "alignment-links")
    top = counts.orderBy(F.desc("n"), "link").limit(frequent).toArrow().sort_by("link")
    columns = [top[c].to_numpy() for c in ("link", "n", "best")]
    summed = stored(aligned.mapInArrow(_add_frequent(*columns), "row long, doc_id long, n_a long, n_b long, n_groups long, "
                                       "groups_sha256 string, n_best long, count_sum long, links array<long>, times array<long>"),
                    "alignment-sums")
    rare = (summed.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select("row", F.col("l.links").alias("link"), "l.times")
            .join(counts, "link").groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("rare_best"),
                                                     F.sum(F.col("times") * F.col("n")).alias("rare_sum")))
    return summed.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Token alignment of all ``documents`` between the byte-level vocabulary and that of pieces."""
    return rate_alignments(read_table(spark, root, "documents"))
