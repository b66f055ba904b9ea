"""Toxicity scores for documents and their sentences, learned from document labels.

Labels say whether a document is toxic, not where.  Each document is a bag of
sentences; a sentence's score is a logistic model of its words, and a document
scores as its worst sentence does, or as a sentence without any learned word
if that is more.  Training this score against document labels teaches the
model which sentences give the offence.  Scores are not added up over
sentences, as any text would then be toxic if only it were long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import text_arrays as ta
from curbside.llm.tables import read_table

#: Word features are hashed into this many places.
PLACES = 1 << 20
#: Bytes of a word's beginning that count as features beside the whole word,
#: so that inflected forms share evidence.
STEMS = (4, 5, 6)
#: At most this many features get a weight, those with the clearest evidence.
MAX_FEATURES = 4096

_NOT_LETTERS = np.ones(256, bool)
_NOT_LETTERS[65:91] = _NOT_LETTERS[97:123] = _NOT_LETTERS[128:] = False
_SENTENCE_END = ta.byte_class(b".!?\n")


@dataclass
class ToxicityModel:
    """Weight of every feature place, and the score of a sentence without any."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature places of each word (a row per kind), and the sentences' first words, rows and first bytes."""
    starts, ends, first = ta.word_spans(data, bounds, _NOT_LETTERS)
    sums = ta.hash_sums(data, lower=True)
    places = np.zeros((1 + len(STEMS), len(starts)), np.int64)
    places[0] = (ta.span_hashes(data, starts, ends, sums=sums) & np.uint64(PLACES - 1)).astype(np.int64)
    for k, n in enumerate(STEMS, 1):
        stem = (ta.span_hashes(data, starts, np.minimum(starts + n, ends), sums=sums) + np.uint64(k)) & np.uint64(PLACES - 1)
        places[k] = np.where(ends - starts >= n, stem.astype(np.int64), places[0])
    row = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
    sentence = np.cumsum(_SENTENCE_END[data])[starts] + row
    heads = np.flatnonzero(np.diff(sentence, prepend=-1))
    return places, heads, row[heads], starts[heads]


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature: labelled documents that have it, and toxic ones among them."""
    counts = np.zeros((2, PLACES), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for i, _, data, bounds in ta.slices(batch.column("text")):
            places, heads, rows, _ = _features(data, bounds)
            row = np.repeat(rows, np.diff(np.append(heads, places.shape[1])))
            pairs = np.unique(row * PLACES + places)
            counts[0] += np.bincount(pairs % PLACES, minlength=PLACES)
            counts[1] += np.bincount(pairs % PLACES, toxic[pairs // PLACES + i], minlength=PLACES).astype(np.int64)
    found = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[0, found]), pa.array(counts[1, found])],
                                     names=["place", "n", "n_toxic"])


def _instances(chosen: np.ndarray):
    """Of each document with words, the sentences that have chosen features."""
    index = np.full(PLACES, -1, np.int32)
    index[chosen] = np.arange(len(chosen))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, bounds in ta.slices(batch.column("text")):
                places, heads, rows, _ = _features(data, bounds)
                found = index[places]
                bags: list[list[list[int]]] = [[] for _ in range(j - i)]
                hit = np.flatnonzero((found >= 0).any(axis=0))
                sentence = np.searchsorted(heads, hit, side="right") - 1
                for s in np.unique(sentence):
                    own = found[:, hit[sentence == s]].ravel() if len(hit) < 64 else found[
                        :, hit[np.searchsorted(sentence, s):np.searchsorted(sentence, s, side="right")]].ravel()
                    bags[rows[s]].append(own[own >= 0].tolist())
                worded = np.unique(rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column("toxic").take(pa.array(i + worded)),
                    pa.array([bags[k] for k in worded], pa.list_(pa.list_(pa.int32())))], names=["toxic", "sentences"])

    return rows


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _fit(toxic: np.ndarray, bags: list, n_features: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias that make the scores of the documents' worst sentences most likely to give the labels."""
    doc = np.array([d for d, sentences in enumerate(bags) for _ in sentences], np.int64)
    heads = np.flatnonzero(np.diff(doc, prepend=-1))
    flat = [s for sentences in bags for s in sentences]
    sentence = np.repeat(np.arange(len(flat)), [len(s) for s in flat])
    feature = np.array([f for s in flat for f in s], np.int64)
    weights, y = np.zeros(n_features + 1), toxic.astype(float)
    weights[-1] = -6.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, weights[feature], minlength=len(flat)) + weights[-1]
        worst = np.full(len(y), weights[-1])
        worst[doc[heads]] = np.maximum(np.maximum.reduceat(z, heads), weights[-1])
        slope = np.exp(-_softplus(-worst)) - y  # of the loss, by `worst`
        leads = z == worst[doc]
        each = slope[doc] * leads / np.maximum(np.bincount(doc, leads, minlength=len(y)), 1)[doc]
        gradient = np.append(np.bincount(feature, each[sentence], minlength=n_features), slope.sum()) / len(y)
        gradient[:-1] += 1e-5 * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> ToxicityModel:
    """Fit a model on documents (``doc_id``, ``text``) with labels (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_documents`` labelled documents are used, chosen by a hash of
    their ``doc_id``; the driver receives counts per feature and, of those
    documents, only sentences with features that matter.  Null labels and
    texts are left out, and of repeated labels one counts.  Without any toxic
    or any clean example, the model scores every text 0.
    """
    nothing = ToxicityModel(np.zeros(PLACES, np.float32), -40.0)
    wanted = (labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    # at most max_documents rows of two numbers are broadcast
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text").join(F.broadcast(wanted), "doc_id").select("toxic", "text")
    totals = wanted.agg(F.count("*"), F.sum("toxic")).first()
    if not totals[0] or not totals[1] or totals[1] == totals[0]:
        return nothing
    rate = totals[1] / totals[0]
    surprise = (F.col("n_toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    evidence = (texts.mapInArrow(_evidence, "place long, n long, n_toxic long").groupBy("place")
                .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
                .where("n_toxic >= 4").select("place", surprise.alias("surprise")).where("surprise > 4")
                .orderBy(F.desc("surprise"), "place").limit(MAX_FEATURES).toArrow())
    chosen = np.sort(evidence["place"].to_numpy())
    if not len(chosen):
        return nothing
    rows = texts.mapInArrow(_instances(chosen), "toxic int, sentences array<array<int>>").toArrow()
    weights, bias = _fit(rows["toxic"].to_numpy(), rows["sentences"].to_pylist(), len(chosen))
    table = np.zeros(PLACES, np.float32)
    table[chosen] = weights
    return ToxicityModel(table, bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A text column's ``score`` from 0 to 1 and its ``offending`` sentences, as a struct.

    Offending sentences are those more likely toxic than not.  A text without
    words, null included, scores 0.
    """
    @F.arrow_udf("score double, offending array<string>")
    def judged(texts: pa.Array) -> pa.Array:
        scores, sentences = [np.zeros(0)], []
        for i, j, data, bounds in ta.slices(texts):
            places, heads, rows, begin = _features(data, bounds)
            worst = np.full(j - i, -np.inf)
            offending: list[list[str]] = [[] for _ in range(j - i)]
            if len(heads):
                z = np.add.reduceat(model.weights[places].sum(axis=0, dtype=np.float64), heads) + model.bias
                np.maximum.at(worst, rows, np.maximum(z, model.bias))
                end = np.append(begin[1:], len(data))
                for s in np.flatnonzero(z >= 0):
                    text = data[begin[s]:min(end[s], bounds[rows[s] + 1])].tobytes()
                    offending[rows[s]].append(text.decode("utf-8", "replace").strip())
            scores.append(np.exp(-_softplus(-worst)))
            sentences += offending
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(sentences, pa.list_(pa.string()))],
                                          names=["score", "offending"])

    return judged(F.coalesce(text.cast("string"), F.lit("")))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    judged = toxicity(F.col("text"), train_toxicity(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), judged["score"].alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
