"""A training corpus in five steps, from raw documents to packed sequences.

Each stage takes the documents that its predecessor kept, as a table with the
columns of ``documents``, and returns the next table; the last returns where
each piece of a document lies in the training sequences.  :func:`run` stores
every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.decontamination import benchmark_matches
from curbside.llm.id_filter import without
from curbside.llm.near_duplicates import near_duplicates
from curbside.llm.packing import pack_documents
from curbside.llm.personal_data import redact_personal_data
from curbside.llm.tables import read_table, stored
from curbside.llm.toxicity import toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model learned from ``labels`` finds more likely toxic than not."""
    model = train_toxicity(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without(docs, stored(near_duplicates(docs).where("not kept").select("doc_id"), "corpus-copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    leaks = benchmark_matches(docs, read_table(spark, root, "benchmark"))
    return without(docs, stored(leaks.select("doc_id"), "corpus-leaks"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in each text by its kind, and count characters anew."""
    hidden = redact_personal_data(docs)
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark-decontamination", drop_benchmark_leaks),
    ("personal-data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
