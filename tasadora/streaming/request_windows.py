"""Hourly request counts per command while chat updates stream in.

Event time is the message's own timestamp (seconds since the epoch, UTC).
A four-hour watermark bounds the state: redelivered updates are dropped
within it, and updates up to four hours late still count.  Counts are
emitted in update mode and written per batch, so the latest row per
(window, command) is the final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.clock import utc_wall_clock, valid_seconds
from ..functions.json_text import is_json
from ..operators.messages import command_of
from ..schemas import CHAT_UPDATE
from .common import read_if_exists, write_batch

UPDATES_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"
COUNTS_SCHEMA = "window_start timestamp_ntz, command string, requests bigint, batch_id int"


def request_events(updates: DataFrame) -> DataFrame:
    """Messages with a chat id, text and possible date, their event time and command (no aggregation)."""
    msg = F.from_json("body", CHAT_UPDATE)["message"]
    return (updates.where(is_json(F.col("body")))
            .select("request_id", msg["chat"]["id"].alias("chat_id"), msg["text"].alias("text"),
                    valid_seconds(msg["date"]).alias("date"))
            .where(F.col("chat_id").isNotNull() & F.col("text").isNotNull()
                   & F.col("date").isNotNull())
            .select("request_id", F.timestamp_seconds(F.col("date")).alias("event_time"),
                    command_of(F.col("text")).alias("command")))


def windowed_counts(events: DataFrame, lateness: str = "4 hours",
                    width: str = "1 hour") -> DataFrame:
    return (events.withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["request_id"])
            .groupBy(F.window("event_time", width), "command")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(utc_wall_clock(F.unix_seconds(F.col("window.start"))).alias("window_start"),
                    "command", "requests"))


def start_request_counts(spark: SparkSession, landing: str, checkpoint: str, out: str,
                         files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    stream = (spark.readStream.schema(UPDATES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))
    counts = windowed_counts(request_events(stream))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def final_counts(spark: SparkSession, out: str) -> DataFrame:
    """The last emitted count of every (window, command)."""
    rows = read_if_exists(spark, out, COUNTS_SCHEMA)
    latest = F.max_by(F.col("requests"), F.col("batch_id"))
    return rows.groupBy("window_start", "command").agg(latest.cast("bigint").alias("requests"))
