"""Language identification by rank-order profiles of character n-grams.

A language's profile lists the n-grams that occur most often in its texts, the
most frequent first.  A document's own list is compared to each profile: the
distance is how far, over all of the document's n-grams, places differ.  The
nearest profile names the language.

N-grams of up to three characters fit into one 64-bit number, so they are
counted exactly.  Spark adds up the counts of all texts; only the profiles, one
short list per language, reach the driver and the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm import text_arrays as ta
from curbside.llm.tables import read_table

#: N-grams in a profile.
PROFILE = 400
#: Answer for a text without letters.
UNDETERMINED = "und"
#: The best n-grams of a language are first chosen within this many groups of them.
GROUPS = 64
#: Characters whose n-grams are counted at once, which bounds a task's memory.
LETTERS = 1 << 19


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(letters: np.ndarray) -> np.ndarray:
    """The n-grams of one to three characters that begin before the last two of ``letters``.

    0 stands for the border of a word and is never in an n-gram's middle.
    """
    letters = letters.astype(np.int64)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    two = (a << np.int64(21) | b)[(a | b) > 0]
    three = (a << np.int64(42) | b << np.int64(21) | c)[(b > 0) & ((a | c) > 0)]
    # the two highest bits tell n-grams of different lengths apart
    return np.concatenate([a[a > 0], two | np.int64(1) << 62, three | np.int64(-1) << 63])


def _gram_counts(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of texts given as :func:`_row_letters` gives them, in order, and how often each occurs."""
    letters = np.concatenate([*parts, np.zeros(2, np.uint32)])
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(letters) - 2, LETTERS):
        new, times = np.unique(_grams(letters[start:start + LETTERS + 2]), return_counts=True)
        if len(grams):
            new, same = np.unique(np.concatenate([grams, new]), return_inverse=True)
            times = np.bincount(same, np.concatenate([counts, times])).astype(np.int64)
        grams, counts = new, times
    return grams, counts


def _row_letters(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and lower-case characters of each text, with one 0 between words and at both ends."""
    for i, _, data, bounds in ta.slices(pc.utf8_lower(column.cast(pa.large_string()))):
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        heads = np.append(0, np.cumsum((data & 0xC0) != 0x80))[bounds]
        points = np.where(_letters()[points], points, np.uint32(0))
        for row, (start, end) in enumerate(zip(heads[:-1], heads[1:]), i):
            own = np.zeros(end - start + 2, np.uint32)
            own[1:-1] = points[start:end]
            yield row, own[np.append(True, (own[1:] > 0) | (own[:-1] > 0))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[str, list[np.ndarray]] = {}
        languages = batch.column("lang").to_pylist()
        for row, letters in _row_letters(batch.column("text")):
            texts.setdefault(languages[row], []).append(letters)
        for language, parts in texts.items():
            grams, counts = _gram_counts(parts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                             names=["lang", "gram", "n"])


@dataclass
class LanguageProfiles:
    """Place of every n-gram in each language's list; ``length`` for n-grams that aren't on it."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    length: int


def learn_languages(docs: DataFrame, length: int = PROFILE) -> LanguageProfiles:
    """Profiles of all languages from every text of ``docs`` (``text``, ``lang``) that has both.

    What the driver receives is ``length`` n-grams per language, however many
    texts there are.
    """
    counts = (docs.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
              .mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    group = F.pmod(F.xxhash64("gram"), F.lit(GROUPS))
    order = [F.desc("n"), "gram"]
    best = (counts.withColumn("place", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
            .where(F.col("place") <= length)
            .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order)) - 1)
            .where(F.col("place") < length).toArrow())
    languages = sorted(set(best["lang"].to_pylist()))
    grams = np.unique(best["gram"].to_numpy())
    places = np.full((len(languages), len(grams) + 1), length, np.int64)
    rows = np.searchsorted(np.array(languages, object), best["lang"].to_pylist()) if languages else []
    places[rows, np.searchsorted(grams, best["gram"].to_numpy())] = best["place"].to_numpy()
    return LanguageProfiles(languages, grams, places, length)


def _nearest(letters: np.ndarray, profiles: LanguageProfiles) -> tuple[str, float]:
    """The language with the smallest out-of-place distance, and 1 less that distance's share of the greatest."""
    grams, counts = _gram_counts([letters])
    if not len(grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    order = np.argsort(-counts, kind="stable")[:profiles.length]
    counts = counts[order]
    own = np.searchsorted(-counts, -counts)  # n-grams that are equally frequent share a place
    at = np.searchsorted(profiles.grams, grams[order])
    at[profiles.grams[np.minimum(at, len(profiles.grams) - 1)] != grams[order]] = len(profiles.grams)
    places = profiles.places[:, at]
    distance = np.where(places < profiles.length, np.abs(places - own), profiles.length).sum(axis=1)
    best = int(distance.argmin())
    return profiles.languages[best], 1 - float(distance[best]) / (profiles.length * len(order))


def language(text: Column, profiles: LanguageProfiles) -> Column:
    """A text column's language ``lang`` and a ``score`` from 0 to 1, as a struct.

    A null text, one without letters, and any text when nothing was learned
    are ``und`` with score 0.  Of equally near languages the first by name
    counts.
    """
    @F.arrow_udf("lang string, score double")
    def named(texts: pa.Array) -> pa.Array:
        found = [(UNDETERMINED, 0.0)] * len(texts)
        for row, letters in _row_letters(texts):
            found[row] = _nearest(letters, profiles)
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          names=["lang", "score"])

    return named(F.coalesce(text.cast("string"), F.lit("")))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of all documents that is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of all ``documents``, learned from those outside the held-out quarter."""
    docs = read_table(spark, root, "documents")
    found = language(F.col("text"), learn_languages(docs.where(~held_out(F.col("doc_id")))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
