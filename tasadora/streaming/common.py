"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.history_load import _exists


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path`` read with ``schema``, or an empty one."""
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows under ``batch_id=<id>``, replacing that batch's earlier attempt.

    A restarted stream may run a batch again; overwriting its own partition
    keeps the sink exactly-once without a transactional table format.
    """
    from pyspark.sql import functions as F
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
