"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each document becomes the set of its distinct word shingles.  Two documents
are linked when the Jaccard similarity of their sets reaches a threshold, and
linked documents form components, of which one document is kept.

How the work is spread:

* Documents with equal sets are one class from the start, so a text that is
  repeated a million times costs one signature.
* MinHash bands put similar classes into common buckets.  Within a bucket
  every class is compared with the bucket's smallest member (its *centre*)
  only, never all with all.
* Classes that the centre doesn't connect are compared with a few *helpers*,
  other members of its buckets, which connects most of a large group of
  copies that each differ a little from the centre.
* Two classes of one bucket that are still in different groups are found by
  their unusual shingles: ordered with those that helpers share last, two
  similar sets must agree somewhere in a short prefix of that order.  An
  equi-join on (centre, shingle) therefore finds every remaining pair.
* Low bits of the minima, packed into longs, estimate each pair's similarity
  by bit counts; clear misses go before their full sets are compared.
* Pairs that remain are confirmed on the full sets.
* A centre's members are dealt over several tasks by the size of its buckets,
  so a large group of copies is no single task's work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import text_arrays as ta
from curbside.llm.components import connected_components
from curbside.llm.id_filter import IdFilter, id_filter
from curbside.llm.tables import read_table, stored

#: Minima per band, and the greatest probability that a pair just at the
#: threshold shares no band.
ROWS, MISSED = 6, 1 / 80_000
#: Low bits kept of each minimum, and packed fields in a long.
BITS, FIELDS = 2, 32
#: Pairs whose estimated similarity lies this far below the threshold are not
#: confirmed: five standard errors of the estimate.
MARGIN = 0.19
#: Members of a centre's buckets that its unconnected classes are compared with.
HELPERS = 8
#: Members of a bucket that one task takes, about.
PART = 256

SKETCH = ("doc_id long, n_shingles long, set_a long, set_b long, "
          "signature array<long>, bands array<long>")


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row; see :func:`near_duplicates`."""
    starts, ends, first = ta.word_spans(data, bounds)
    hashes = ta.span_hashes(data, starts, ends, lower=True)
    shingles = ta.sequence_hashes(hashes, words)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            sets.append(np.unique(shingles[a:b - words + 1]))
        elif b > a:
            sets.append(ta.sequence_hashes(hashes[a:b], int(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def band_count(percent: int) -> int:
    """Bands with which a pair at ``percent`` similarity is missed at most as often as ``MISSED``: 24 at 85, 38 at 80."""
    alike = (percent / 100) ** ROWS
    return 1 if alike >= 1 else math.ceil(math.log(MISSED) / math.log1p(-alike))


def _sketches(words: int, n_bands: int):
    n = ROWS * n_bands
    factors = (ta.random_values(n, 11) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shifts = (ta.random_values(n, 13) >> np.uint64(32)).astype(np.uint32)
    band_factors = ta.random_values(ROWS, 17) | np.uint64(1)
    longs = -(-n // FIELDS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, bounds in ta.slices(batch.column(1)):
                sets = shingle_sets(data, bounds, words)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                signature = np.zeros((j - i, longs), np.uint64)
                bands = np.zeros((j - i, n_bands), np.uint64)
                prints = np.zeros((2, j - i), np.uint64)
                if len(full):
                    flat = np.concatenate([sets[k] for k in full])
                    begin = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    prints[0, full] = np.add.reduceat(flat, begin)
                    prints[1, full] = np.add.reduceat(ta.mix(flat), begin)
                    narrow = (flat >> np.uint64(32)).astype(np.uint32)
                    minima = np.empty((n, len(full)), np.uint32)
                    for k in range(n):
                        np.minimum.reduceat(narrow * factors[k] + shifts[k], begin, out=minima[k])
                    for band in range(n_bands):
                        rows = minima[band * ROWS:(band + 1) * ROWS].astype(np.uint64)
                        bands[full, band] = ta.mix((rows * band_factors[:, None]).sum(axis=0) + np.uint64(band))
                    low = ta.mix(minima.astype(np.uint64)) & np.uint64((1 << BITS) - 1)
                    for k in range(n):
                        signature[full, k // FIELDS] |= low[k] << np.uint64(BITS * (k % FIELDS))
                rows = np.arange(j - i + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, j - i), pa.array(sizes, pa.int64()),
                    pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                    pa.ListArray.from_arrays(rows * longs, pa.array(signature.reshape(-1).view(np.int64))),
                    pa.ListArray.from_arrays(rows * n_bands, pa.array(bands.reshape(-1).view(np.int64))),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"])

    return sketch


def _sets(words: int, wanted: IdFilter):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch.column(0).to_numpy(zero_copy_only=False))))
            for i, j, data, bounds in ta.slices(batch.column(1)):
                found = shingle_sets(data, bounds, words)
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
                values = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(offsets, pa.array(values))],
                    names=["doc_id", "shingles"])

    return sets


def estimated_similarity(a: Column, b: Column, minima: int) -> Column:
    """Jaccard similarity from packed b-bit signatures, corrected for chance agreement.

    Two unequal minima still agree in ``BITS`` bits once in ``2**BITS``.
    """
    unequal = F.lit(0)
    for k in range(-(-minima // FIELDS)):
        x = a[k].bitwiseXOR(b[k])
        unequal += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    chance = 1 / 2 ** BITS
    return (1 - unequal / minima - chance) / (1 - chance)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A-Z are
    lower-cased and words are runs of anything but white space.  A document's
    set holds its distinct shingles of ``words`` consecutive words; a shorter
    document's whole word sequence is its one shingle.  Documents are linked
    when ``100 * |A and B| >= percent * |A or B|``.

    Returns one row for each document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (true for that document).  A null, empty or blank text has an
    empty set, is linked with nothing and is kept.  Rows that repeat a
    ``doc_id`` count as one document, with one of their texts.  Rows without
    a ``doc_id`` are left out; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.where("doc_id is not null")
    n_bands = band_count(percent)
    sketches = stored(docs.mapInArrow(_sketches(words, n_bands), SKETCH).dropDuplicates(["doc_id"]), "near-duplicate-sketches")
    known = sketches.where("n_shingles > 0")
    same = ["set_a", "set_b", "n_shingles"]
    classes = known.groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    members = known.select("doc_id", *same).join(classes, same).select("doc_id", "class_id")
    heads = stored(known.join(classes, same).where("doc_id = class_id")
                   .select("class_id", "n_shingles", "signature", "bands"), "near-duplicate-classes")

    buckets = heads.select("class_id", F.explode("bands").alias("bucket"))
    centres = (buckets.groupBy("bucket").agg(F.min("class_id").alias("centre"), F.count("*").alias("size"))
               .where("size > 1"))
    stars = stored(buckets.join(centres, "bucket").where("class_id > centre").groupBy("centre", "class_id")
                   .agg(F.max("size").alias("bucket_size")), "near-duplicate-stars")

    involved = stars.select(F.col("class_id").alias("doc_id")).union(stars.select("centre")).distinct()
    sets = stored(docs.mapInArrow(_sets(words, id_filter(involved)), "doc_id long, shingles array<long>")
                  .join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]).join(heads.select(F.col("class_id").alias("doc_id"), "signature"), "doc_id"),
                  "near-duplicate-sets")

    may_link = estimated_similarity(F.col("bits_a"), F.col("bits_b"), ROWS * n_bands) >= percent / 100 - MARGIN

    def paired(pairs: DataFrame, a: str, b: str) -> DataFrame:
        """``pairs`` with both classes' sets, sizes and signatures."""
        for key, end in ((a, "a"), (b, "b")):
            side = sets.select(F.col("doc_id").alias(key), F.col("shingles").alias(f"set_{end}"),
                               F.size("shingles").alias(f"size_{end}"), F.col("signature").alias(f"bits_{end}"))
            pairs = pairs.join(side, key)
        common = F.size(F.array_intersect("set_a", "set_b"))
        linked = 100 * common >= percent * (F.col("size_a") + F.col("size_b") - common)
        return pairs.withColumn("linked", F.when(may_link, linked).otherwise(False))

    tested = stored(paired(stars, "class_id", "centre").select("centre", "class_id", "linked", "bucket_size"),
                    "near-duplicate-tested")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The linked ones of ``pairs`` (a, b); signatures rule out clear misses before sets are fetched."""
        for end in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("doc_id").alias(end), F.col("signature").alias(f"bits_{end}")), end)
        return paired(pairs.where(may_link).select("a", "b"), "a", "b").where("linked").select("a", "b")

    def grouped(links: DataFrame) -> DataFrame:
        """Classes that share buckets with others than the centre, their group so far, and whether it is the centre's."""
        groups = stored(connected_components(links), "near-duplicate-groups")
        rows = tested.where("bucket_size > 2").withColumn(
            "part", F.pmod(F.xxhash64("class_id"), F.ceil(F.col("bucket_size") / PART)))
        for key in ("class_id", "centre"):
            side = groups.select(F.col("node").alias(key), F.col("component").alias(f"group_of_{key}"))
            rows = rows.join(side, key, "left").withColumn(f"group_of_{key}", F.coalesce(f"group_of_{key}", key))
        return (rows.withColumn("joined", F.col("group_of_class_id") == F.col("group_of_centre"))
                .select("centre", "part", "class_id", "joined", F.col("group_of_class_id").alias("group")))

    def ordered_pairs(x: str, y: str) -> list[Column]:
        return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]

    links = tested.where("linked").select(F.col("centre").alias("a"), F.col("class_id").alias("b"))
    helpers = (tested.where("bucket_size > 2").groupBy("centre", F.pmod(F.xxhash64("class_id"), F.lit(HELPERS)))
               .agg(F.min("class_id").alias("helper")).select("centre", "helper"))
    helped = grouped(links).where("not joined").join(helpers, "centre").where("class_id <> helper")
    links = stored(links.union(confirmed(helped.select(*ordered_pairs("class_id", "helper")).distinct())),
                   "near-duplicate-links")

    # Shingles that helpers share are common around a centre; a class's others come first.
    members_left = stored(grouped(links), "near-duplicate-members")
    unsettled = members_left.where("not joined").select("centre").distinct()
    common = (helpers.join(unsettled, "centre", "left_semi")
              .join(sets.select(F.col("doc_id").alias("helper"), F.explode("shingles").alias("shingle")), "helper")
              .groupBy("centre", "shingle").count().where("count > 1")
              .groupBy("centre").agg(F.collect_list("shingle").alias("common")))
    size = F.size("shingles")
    prefix = (size - F.ceil(size * percent / 100) + 1).cast("int")
    ordered = F.concat(F.array_except("shingles", "common"), F.array_intersect("shingles", "common"))
    unsettled_members = members_left.join(unsettled, "centre", "left_semi")
    # each part of a centre's members gets a copy of its common shingles
    common_by_part = unsettled_members.select("centre", "part").distinct().join(common, "centre")
    rare = (unsettled_members.join(sets.select(F.col("doc_id").alias("class_id"), "shingles"), "class_id")
            .join(common_by_part, ["centre", "part"], "left").withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
            .select("centre", "class_id", size.alias("size"), "joined", "group",
                    F.posexplode(F.slice(ordered, F.lit(1), prefix)).alias("place", "shingle")))
    left, right = rare.where("not joined").alias("l"), rare.alias("r")
    rest = (left.join(right, (F.col("l.centre") == F.col("r.centre")) & (F.col("l.shingle") == F.col("r.shingle"))
                      & (F.col("l.group") != F.col("r.group"))
                      & (F.col("r.joined") | (F.col("l.class_id") < F.col("r.class_id")))
                      # what can still be common from here on must reach the threshold
                      & ((100 + percent) * F.least(F.col("l.size") - F.col("l.place"), F.col("r.size") - F.col("r.place"))
                         >= percent * (F.col("l.size") + F.col("r.size"))))
            .select(*ordered_pairs("l.class_id", "r.class_id")).distinct())
    links = links.union(confirmed(rest))
    components = connected_components(links)
    found = (members.join(components, members.class_id == components.node, "left")
             .select("doc_id", F.coalesce("component", "class_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of all ``documents`` that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)
