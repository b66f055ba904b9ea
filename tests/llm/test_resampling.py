"""Importance resampling against a plain version, on made-up texts with odd rows among them."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from curbside.llm.importance_resampling import MATRIX_BYTES, resample, span_crcs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _plain(docs, target, percent, min_words, longest, buckets, seed):
    """doc_id, n_features, weight, score and rank of every row, one by one."""
    counts = [Counter(zlib.crc32(f) % buckets for text in texts for f in _features(text, longest)[1])
              for texts in ([t for _, t in docs], target)]
    totals = [sum(c.values()) + buckets for c in counts]
    rows, able = [], []
    for doc_id, text in docs:
        words, features = _features(text, longest)
        gains = [math.floor(1000 * math.log((counts[1][b] + 1) * totals[0] / ((counts[0][b] + 1) * totals[1])))
                 for b in (zlib.crc32(f) % buckets for f in features)]
        weight, score = sum(gains) // len(gains) if gains else 0, None
        if doc_id is not None:
            h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if words >= min_words:
                able.append((-score, doc_id))
        rows.append((doc_id, len(features), weight, score))
    drawn = sorted(able)[:percent * len(able) // 100]
    left = {}
    for rank, key in enumerate(drawn, 1):
        left.setdefault(key[1], []).append(rank)
    return [(*r, left[r[0]].pop(0) if r[0] in left and left[r[0]] and r[3] is not None else None) for r in rows]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    words = ["the", "The", "élan", "x1", "straße", "日本", "Z", "q" * 40, "w" * (MATRIX_BYTES + 3)] + [f"w{i}" for i in range(60)]
    rows = [(i, rng.choice([" ", ", ", "\n", "@"]).join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(200)]
    return rows + [(900, None), (901, ""), (902, " .\x7f"), (903, "word " * 20_000), (904, "long" * 30_000), (None, "the w1 " * 30),
                   (5, rows[5][1]), (5, rows[5][1])]


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 35)])
def test_equals_the_plain_version(spark, docs, longest, percent):
    target = [docs[7][1], "the w1 w2 w3 straße", None, ""]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(table, wanted, percent, 10, longest, 500, 11)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {t for _, t in found.dtypes} == {"bigint"}
    expected = _plain(docs, target, percent, 10, longest, 500, 11)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_empty_tables(spark, docs):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert resample(nothing, table).count() == 0
    assert {r.rank is None for r in resample(table, nothing, 0).collect()} == {True}
    assert resample(table, nothing).where("rank is not null").count() == _drawn(docs)


def _drawn(docs):
    return 10 * sum(_features(t, 1)[0] >= 20 for i, t in docs if i is not None) // 100


def test_crcs_of_spans():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    starts = np.array([0, 0, 1, 7, 100, 100, 2500, 4999])
    ends = np.array([0, 1, 4, 10, 100 + MATRIX_BYTES, 101 + MATRIX_BYTES, 5000, 5000])
    assert span_crcs(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]
