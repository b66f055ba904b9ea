"""A Bloom filter of row ids, to drop most unwanted texts before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.text_arrays import mix

#: The filter never exceeds 2**26 bits, 8 MB, whatever the number of ids.
MAX_BITS_LOG2 = 26


@dataclass
class IdFilter:
    """May report an id that isn't in the set, never misses one that is."""

    bits: np.ndarray

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        hashed = mix(ids.astype(np.int64).view(np.uint64))
        place = hashed & np.uint64(len(self.bits) * 8 - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def id_filter(ids: DataFrame) -> IdFilter:
    """The filter of the first column of ``ids``, longs without nulls.

    Tasks send only the distinct places of the filter's bits, at most 8 to a
    byte of it, packed into longs by Spark.  With more ids than the size
    limit suits, the filter lets more rows pass; an exact join must follow.
    """
    log2 = min(MAX_BITS_LOG2, max(16, (16 * ids.count()).bit_length()))

    def places(batches):
        for batch in batches:
            hashed = mix(batch.column(0).to_numpy().astype(np.int64).view(np.uint64)) & np.uint64((1 << log2) - 1)
            yield pa.RecordBatch.from_arrays([pa.array((hashed >> np.uint64(6)).astype(np.int64)),
                                              pa.array((np.uint64(1) << (hashed & np.uint64(63))).view(np.int64))],
                                             names=["word", "bit"])

    rows = (ids.select(F.col(ids.columns[0]).cast("long")).mapInArrow(places, "word long, bit long")
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    words = np.zeros(1 << (log2 - 6), np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return IdFilter(words.view(np.uint8))


def may_be_in(column: Column, ids: IdFilter) -> Column:
    """Whether a long column's value may be among ``ids``; false for null."""
    @F.pandas_udf("boolean")
    def held(values: pd.Series) -> pd.Series:
        return pd.Series(ids.may_hold(values.to_numpy()))

    return column.isNotNull() & held(F.coalesce(column.cast("long"), F.lit(0)))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids`` (one column of that name).

    Only rows that the filter holds for possible members are shuffled.
    """
    ids = ids.where("doc_id is not null").distinct()
    may = may_be_in(F.col("doc_id"), id_filter(ids))
    return docs.where(~may).union(docs.where(may).join(ids, "doc_id", "left_anti").select(docs.columns))
