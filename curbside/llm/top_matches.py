"""Exact k best matches by inner product: a Voronoi join of queries and vectors.

A sample of vectors, which grows with the table up to a bound, serves as pivots, and every vector belongs to its
nearest one's cell.  Of each cell only a summary is kept: its size and radius.
A query first searches part of its own cell, which gives a score that its k-th
best match can't fall below.  For any vector x of a cell with pivot p and
radius r, ``q . x <= q . p + |q| r``, so the query is then sent only to cells
whose bound reaches that score.  Large cells are split into blocks and queries
into groups, so a task never holds more than one block and one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.tables import read_table, stored

#: Vectors sampled as pivots: at least, and at most; vectors wanted in a cell.
PIVOTS, MOST_PIVOTS, CELL = 64, 4_096, 5_000
#: Vectors in a block and queries in a group.
BLOCK, GROUP = 20_000, 5_000
FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def _pieces(batches: Iterator[pa.RecordBatch], pivots: int) -> Iterator[pa.RecordBatch]:
    """``batches`` in pieces whose table of rows and pivots stays small."""
    size = max(1, (1 << 20) // pivots)
    for batch in batches:
        for begin in range(0, batch.num_rows, size):
            yield batch.slice(begin, size)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * (x @ pivots.T)
    return np.sqrt(np.maximum(square, 0))


def _assign(pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches, len(pivots)):
            distance = _distances(_matrix(batch.column(2), pivots.shape[1]), pivots)
            cell = distance.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance.min(axis=1))],
                names=["vec_id", "is_query", "vector", "cell", "distance"])
    return assign


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best matches of each query among ``vectors`` that reach its floor; ties go to the smaller id."""
    nothing = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    if queries.empty or vectors.empty:
        return nothing
    q, x = np.stack(queries["vector"]), np.stack(vectors.sort_values("vec_id")["vector"])
    ids = np.sort(vectors["vec_id"].to_numpy())
    if np.abs(q).max() * np.abs(x).max() * q.shape[1] >= 2 ** 53:  # doubles would round
        q, x = q.astype(np.int64), x.astype(np.int64)
    found = []
    for begin in range(0, len(q), 256):
        scores = (q[begin:begin + 256] @ x.T).astype(np.int64)
        for row, query_id, floor in zip(scores, queries["vec_id"].iloc[begin:], queries["floor"].iloc[begin:]):
            least = floor
            if len(row) > k + 1:  # the query itself may be among them
                least = max(least, np.partition(row, len(row) - k - 1)[len(row) - k - 1])
            at = np.flatnonzero((row >= least) & (ids != query_id))
            at = at[np.argsort(-row[at], kind="stable")[:k]]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at], "score": row[at]}))
    return pd.concat(found) if found else nothing


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of each query among all other vectors, by exact integer inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on its rows.  Each component x counts as ``floor(scale * x)``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores rank by smaller ``vec_id``.  A query has fewer rows only if there
    are fewer other vectors.  Vectors that are null, hold null or non-finite
    components, lack an id or differ in length from most others take no part;
    of rows that repeat a ``vec_id`` one counts.  An empty table gives an empty result.
    """
    values = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where("vec_id is not null and size(embedding) > 0").where(usable)
    length = known.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    spark = vectors.sparkSession
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = (known.where(F.size("embedding") == length["n"])
            .select(F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("is_query"), values.alias("vector"))
            .dropDuplicates(["vec_id"]))
    wanted = min(max(PIVOTS, length["count"] // CELL), MOST_PIVOTS)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).toArrow()["vector"].combine_chunks()
    pivots = np.unique(_matrix(sample, length["n"]), axis=0)
    cells = stored(rows.mapInArrow(_assign(pivots), "vec_id long, is_query boolean, vector array<double>, cell int, distance double"),
                   "voronoi-cells")

    # one row for each pivot
    summary = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius"),
                                        F.count_if("is_query").alias("queries")).toPandas()
    radius, blocks = np.full(len(pivots), -1.0), np.zeros(len(pivots), np.int64)
    radius[summary["cell"]], blocks[summary["cell"]] = summary["radius"], -(-summary["n"] // BLOCK)
    groups = max(1, -(-int(summary["queries"].sum()) // GROUP))

    number = F.element_at(F.array(*[F.lit(max(int(b), 1)) for b in blocks]), F.col("cell") + 1)
    data = cells.select("cell", F.pmod(F.xxhash64("vec_id"), number).cast("int").alias("block"), "vec_id", "vector")
    queries = cells.where("is_query").select("vec_id", "vector", "cell",
                                            F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int").alias("group"))

    def search(routed: DataFrame) -> DataFrame:
        """``routed`` queries name a cell, a block and a group each; only needed blocks are copied, once a group."""
        needed = routed.select("cell", "block", "group").distinct()
        copies = data.join(needed, ["cell", "block"])
        copies, routed = (df.toDF(*df.columns) for df in (copies, routed))  # both stem from one table
        return (routed.groupBy("cell", "block", "group").cogroup(copies.groupBy("cell", "block", "group"))
                .applyInPandas(lambda q, x: _best(q, x, k), FOUND))

    own = queries.select("vec_id", "vector", "cell", F.lit(0).alias("block"), "group", F.lit(-2.0 ** 62).cast("long").alias("floor"))
    first = stored(search(own), "voronoi-own-cells")
    floors = first.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches, len(pivots)):
            q = _matrix(batch.column(1), pivots.shape[1])
            bound = q @ pivots.T + np.linalg.norm(q, axis=1)[:, None] * radius
            floor = batch.column(4).to_numpy()
            row, cell = np.nonzero((bound * (1 + 1e-9 * np.sign(bound)) + 1 >= floor[:, None]) & (blocks > 0))
            block = np.concatenate([np.arange(blocks[c]) for c in cell]) if len(cell) else cell
            row, cell = np.repeat(row, blocks[cell]), np.repeat(cell, blocks[cell])
            new = (cell != batch.column(2).to_numpy()[row]) | (block > 0)
            row = pa.array(row[new])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(cell[new].astype(np.int32)),
                 pa.array(block[new].astype(np.int32)), batch.column(3).take(row), batch.column(4).take(row)],
                names=["vec_id", "vector", "cell", "block", "group", "floor"])

    with_floor = (queries.join(floors.select(F.col("query_id").alias("vec_id"), "floor"), "vec_id", "left")
                  .select("vec_id", "vector", "cell", "group", F.coalesce("floor", F.lit(-2.0 ** 62).cast("long")).alias("floor")))
    routed = with_floor.mapInArrow(route, "vec_id long, vector array<double>, cell int, block int, group int, floor long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))), 1, k)
    return (first.union(search(routed)).groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "match"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("match.vec_id").alias("vec_id"),
                    (-F.col("match.order")).alias("score")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every vector whose id is divisible by 50."""
    return top_matches(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
