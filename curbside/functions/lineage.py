"""Cutting lineage of iterative jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from curbside.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and forget its plan.

    Iterative jobs call this once per step so plans stay small and a lost
    executor resumes from the checkpoint files instead of from the start of
    the job.  The rows are cached while the checkpoint is written, so they are
    computed once rather than twice.
    """
    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
