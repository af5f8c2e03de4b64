"""Spreading CPU-heavy row work over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_tasks`` partitions if its scan yields fewer.

    Used before stored pages are parsed, which costs far more than reading them:
    a table stored as one large row group scans as one task, so its pages are
    spread over the cores first.  A large table already has more splits than
    cores and passes through untouched, with no shuffle.
    """
    want = min_tasks or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
