"""Answering chat updates as they stream in.

Each micro-batch of updates is answered with the batch job's own function.
The stream keeps the first delivery of each message as keyed state in its
checkpoint, so a redelivery is dropped without reading past answers, and a
batch costs the same however many came before.  The answers of a batch are
written under its batch id, so a batch that runs again after a restart
replaces its earlier answers instead of adding to them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.messages import GREETING, HELP, answer_messages, valid_deliveries
from .common import read_if_exists, write_batch

ANSWERS_SCHEMA = "request_id bigint, chat_id string, command string, text string, batch_id int"
UPDATES_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"


def answered(spark: SparkSession, answers_path: str) -> DataFrame:
    """The answers written so far (one row per request id)."""
    return read_if_exists(spark, answers_path, ANSWERS_SCHEMA)


def first_deliveries(updates: DataFrame) -> DataFrame:
    """The first valid delivery of each request id in a stream; ids of earlier batches are known from its state.

    Every row of a micro-batch has the same current time, so an id whose
    deliveries all have one time is new in its batch.
    """
    return (valid_deliveries(updates).where("request_id IS NOT NULL").withColumn("batch_at", F.current_timestamp())
            .groupBy("request_id")
            .agg(F.min(F.struct("received_at", "body", "request_id")).alias("first"),
                 F.min("batch_at").alias("first_batch"), F.max("batch_at").alias("last_batch"))
            .where("first_batch = last_batch")
            # Without the grouping key, by which the rows are sorted: Spark cannot persist a batch in that order.
            .select("first.*"))


def start_answer_stream(spark: SparkSession, landing: str, checkpoint: str, answers_path: str,
                        listings: DataFrame, history: DataFrame, rate: Column,
                        help_text: str = HELP, greeting: str = GREETING,
                        files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start answering the update files of ``landing`` into ``answers_path``."""

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept, so that the steps of the batch don't each run the stateful part again.
        fresh = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(answer_messages(fresh, listings, history, rate, help_text, greeting),
                        answers_path, batch_id)
        finally:
            fresh.unpersist()

    stream = (spark.readStream.schema(UPDATES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))
    writer = (first_deliveries(stream).writeStream.outputMode("update").foreachBatch(answer_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
