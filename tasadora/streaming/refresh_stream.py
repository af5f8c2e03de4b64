"""The listings refresh over stored pages streamed in fetch order.

Each micro-batch extracts and deduplicates its pages; a listing key
(operation, portal, url) already won by an earlier batch is dropped, so the
first-seen row wins across batches as it does in the batch refresh.
Winners and rejected pages are written under the batch id, which makes a
re-run batch replace its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark import StorageLevel

from ..operators.listings import dedup_by_url, extracted_listings, parse_all, quarantine_pages
from ..plans.refresh import reject_reason
from ..schemas import LISTING_COLUMNS, LISTING_SCHEMA
from .common import read_if_exists, write_batch

PAGES_SCHEMA = ("seq bigint, page int, operation string, kind string, url string, "
                "fetched_at timestamp_ntz, body string")


def _winners_schema() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LISTING_SCHEMA.fields) + \
        ", batch_id int"


def start_refresh_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                         files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start extracting the page files of ``landing``; winners go to ``out``/winners."""
    winners_path, rejects_path = f"{out}/winners", f"{out}/page_rejects"

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = (read_if_exists(spark, winners_path, _winners_schema())
                   .where(F.col("batch_id") != batch_id)
                   .select("operation", "page", "url"))
        parsed = {k: v.persist(StorageLevel.MEMORY_AND_DISK)
                  for k, v in parse_all(batch).items()}
        try:
            rows = dedup_by_url(extracted_listings(batch, parsed))
            rows = rows.where(reject_reason().isNull())
            new = rows.join(earlier, ["operation", "page", "url"], "left_anti")
            write_batch(new.select(*LISTING_COLUMNS), winners_path, batch_id)
            write_batch(quarantine_pages(batch, parsed), rejects_path, batch_id)
        finally:
            for frame in parsed.values():
                frame.unpersist()

    stream = (spark.readStream.schema(PAGES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))
    writer = (stream.writeStream.foreachBatch(refresh_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_snapshot(spark: SparkSession, out: str, stored: DataFrame) -> DataFrame:
    """The snapshot after the stream: its winners for the (operation, portal) pairs it
    produced rows for, the stored rows for every other pair."""
    winners = read_if_exists(spark, f"{out}/winners", _winners_schema()).select(*LISTING_COLUMNS)
    touched = winners.select("operation", "page").distinct()
    kept = stored.select(*LISTING_COLUMNS).join(touched, ["operation", "page"], "left_anti")
    return winners.unionByName(kept)
