"""Listings refresh: stored portal pages to a new live snapshot, one part per operation and portal.

Layout of a listings store folder:

* ``listings/run=<id>/operation=<op>/page=<portal>/`` the rows one job wrote.
  Folders are never changed.  A refresh writes those of the (operation, portal)
  pairs for which it extracted rows.
* ``versions/`` which folders make up the live snapshot.  A refresh publishes
  all its parts at once, at its end; a pair that yielded nothing keeps its
  previous rows.
* ``listing_rejects/`` rows the table cannot accept, with a reason.
* ``page_rejects/`` pages that yielded no listings, with a reason.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import StorageLevel

from ..operators.listings import dedup_by_url, extracted_listings, parse_all, quarantine_pages
from ..schemas import LISTING_COLUMNS, LISTING_SCHEMA
from ..session import ensure_checkpoint_dir
from ..sources.versions import Versions


class ListingsStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.listings_path = f"{self.root}/listings"
        self.versions = Versions(spark, f"{self.root}/versions")
        self.rejects_path = f"{self.root}/listing_rejects"
        self.page_rejects_path = f"{self.root}/page_rejects"

    def seed(self, stored: DataFrame) -> None:
        """Start the store from a stored snapshot, once."""
        if not self.versions.latest():
            self.versions.publish(self.write_parts(stored))

    def table(self) -> DataFrame:
        """The live snapshot as it is now; later refreshes do not change it."""
        folders = sorted(self.versions.parts().values())
        if not folders:
            return self.spark.createDataFrame([], LISTING_SCHEMA).select(*LISTING_COLUMNS)
        return (self.spark.read.schema(LISTING_SCHEMA).option("basePath", self.listings_path).parquet(*folders)
                .select(*LISTING_COLUMNS))

    def write_parts(self, rows: DataFrame) -> dict[str, str]:
        """Write rows in a folder of this run; returns the parts they make up, ready to be published."""
        run = f"{self.listings_path}/run={uuid.uuid4().hex}"
        rows.select(*LISTING_COLUMNS).write.partitionBy("operation", "page").parquet(run)
        written = self.spark.read.schema(LISTING_SCHEMA).parquet(run).select("operation", "page").distinct().collect()
        return {part_name(r.operation, r.page): f"{run}/operation={r.operation}/page={r.page}" for r in written}


def part_name(operation: str, portal: int) -> str:
    return f"{operation}/{portal}"


def reject_reason() -> Column:
    """Why a conformed row cannot enter the listings table, or NULL."""
    nulls = [F.when(F.col(c).isNull(), F.lit(c)) for c in LISTING_COLUMNS]
    null_cols = F.concat_ws(",", *nulls)
    return (F.when(null_cols != "", F.concat(F.lit("NULL in "), null_cols))
            .when(~F.col("operation").isin("SALE", "RENT"), F.lit("unknown operation")))


def write_listings(store: ListingsStore, rows: DataFrame) -> DataFrame:
    """Replace the parts of the snapshot for which there are acceptable rows; rejected rows go aside.

    Returns the rows written.  The input is checkpointed once so the
    extraction behind it runs once for both outputs.
    """
    ensure_checkpoint_dir(store.spark)
    checked = rows.select(*LISTING_COLUMNS, reject_reason().alias("reason")).checkpoint()
    good = checked.where(F.col("reason").isNull()).select(*LISTING_COLUMNS)
    parts = store.write_parts(good)
    (checked.where(F.col("reason").isNotNull())
     .withColumn("rejected_at", F.localtimestamp())
     .write.mode("append").parquet(store.rejects_path))
    store.versions.publish(parts)
    return good


def replace_source_snapshot(store: ListingsStore, new_rows: DataFrame, operation: str,
                            portal: int, allow_empty: bool = False) -> DataFrame:
    """Replace the rows of one operation and portal; all others stay.

    With no new rows the stored ones stay, unless ``allow_empty`` drops them.  Returns the listings table afterwards.
    """
    rows = new_rows.where((F.col("operation") == operation) & (F.col("page") == portal))
    ensure_checkpoint_dir(store.spark)
    rows = rows.select(*LISTING_COLUMNS).checkpoint()
    if not rows.isEmpty():
        store.versions.publish(store.write_parts(rows))
    elif allow_empty:
        store.versions.publish({part_name(operation, portal): None})
    return store.table()


def refresh_listings(store: ListingsStore, raw_pages: DataFrame) -> DataFrame:
    """Extract, quarantine, deduplicate and write a refresh; returns the whole new snapshot.

    Pages are parsed once per refresh: the parsed pages are kept in executor
    storage (memory, spilling to disk) while both the quarantine report and
    the listing rows are derived from them.  A lost executor only means its
    partitions are parsed again from the pages.
    """
    parsed = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in parse_all(raw_pages).items()}
    try:
        (quarantine_pages(raw_pages, parsed).withColumn("rejected_at", F.localtimestamp())
         .write.mode("append").parquet(store.page_rejects_path))
        write_listings(store, dedup_by_url(extracted_listings(raw_pages, parsed)))
    finally:
        for frame in parsed.values():
            frame.unpersist()
    return store.table()
