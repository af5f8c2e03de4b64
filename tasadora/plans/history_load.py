"""Incremental history load: pending files to history rows, idempotent on rerun.

Layout of a history store folder:

* ``history/load_file=<file name>/`` the rows appended from one file.  A file
  is always written with dynamic partition overwrite, so writing it again
  (after a crash between the write and the log entry, or on a rerun)
  replaces its rows instead of adding them twice.
* ``load_log/`` append-only (url, logged_at) entries of loaded files.
* ``waiting/batch_id=<id>/`` files that a stream read before the manifest named
  them (file_name, path); one that is logged by now waits no longer.

The history table is the stored history plus every ``load_file`` partition;
the load log is the stored log plus the store's own entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.history import clean_history
from ..schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from ..sources.history_files import pending_files, raw_rows_of, read_listing_csv
from ..session import ensure_checkpoint_dir


#: History rows with the file they come from, which names their partition.
APPENDED_SCHEMA = T.StructType([*HISTORY_SCHEMA, T.StructField("load_file", T.StringType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class HistoryStore:
    """The appended history partitions and the load log of one store folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.history_path = f"{self.root}/history"
        self.log_path = f"{self.root}/load_log"
        self.waiting_path = f"{self.root}/waiting"

    def appended(self) -> DataFrame:
        if not _exists(self.spark, self.history_path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA).withColumn(
                "load_file", F.lit(None).cast("string"))
        return self.spark.read.schema(APPENDED_SCHEMA).parquet(self.history_path)

    def log(self) -> DataFrame:
        if not _exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], "url string, logged_at timestamp_ntz")
        return self.spark.read.parquet(self.log_path)

    def waiting(self) -> DataFrame:
        """Files that landed before their manifest row; includes those loaded since."""
        if not _exists(self.spark, self.waiting_path):
            return self.spark.createDataFrame([], "file_name string, path string")
        return self.spark.read.schema("file_name string, path string").parquet(self.waiting_path)

    def add_waiting(self, files: DataFrame, batch_id: int) -> None:
        """Store the files of a batch that are not in the manifest, replacing an earlier attempt of the batch."""
        files.select("file_name", "path").write.mode("overwrite").parquet(f"{self.waiting_path}/batch_id={batch_id}")

    def history(self, stored: DataFrame) -> DataFrame:
        """The stored history rows plus every appended file's rows."""
        return stored.select(*HISTORY_COLUMNS).unionByName(
            self.appended().select(*HISTORY_COLUMNS))

    def full_log(self, stored_log: DataFrame) -> DataFrame:
        return stored_log.select("url", "logged_at").unionByName(self.log())

    def write_files(self, rows: DataFrame) -> None:
        """Write cleaned rows, replacing the partitions of the files they come from."""
        # Rows of a file meet in few tasks, so each file's partition gets few files; a large one is still split.
        (rows.hint("rebalance", "load_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_file").parquet(self.history_path))

    def append_log(self, urls: DataFrame, stored_log: DataFrame) -> DataFrame:
        """Log urls not yet logged, once each; returns the new entries."""
        new = (urls.select("url").distinct()
               .join(self.full_log(stored_log).select("url"), "url", "left_anti")
               .withColumn("logged_at", F.localtimestamp()))
        # The log is read to compute the new entries; cut that lineage before appending to it.
        ensure_checkpoint_dir(self.spark)
        new = new.checkpoint()
        new.write.mode("append").parquet(self.log_path)
        return new


def mark_loaded(store: HistoryStore, manifest: DataFrame, stored_log: DataFrame,
                urls: DataFrame | None = None) -> DataFrame:
    """Log the given urls (default: the pending files) and give every file's loaded flag."""
    if urls is None:
        urls = pending_files(manifest, store.full_log(stored_log)).select("url")
    store.append_log(urls, stored_log)
    logged = store.full_log(stored_log).select("url").distinct().withColumn("in_log", F.lit(True))
    return (manifest.join(logged, "url", "left")
            .select("url", F.when(F.col("in_log"), F.lit(True)).otherwise(F.col("loaded"))
                    .alias("loaded")))


def append_pending_files(store: HistoryStore, manifest: DataFrame, stored_log: DataFrame,
                         raw: DataFrame, repaired: bool = False) -> DataFrame:
    """Clean and append the rows of every pending file, then log the files.

    Returns the appended rows with their file as ``load_file``.  Nothing
    pending means nothing is written.  Order of effects: rows first (per-file
    overwrite), log second, so a stop at any point leaves a state a rerun
    completes without duplicates.
    """
    ensure_checkpoint_dir(store.spark)
    # One row per pending file; materialized once so the log read does not race the log write.
    pending = pending_files(manifest, store.full_log(stored_log)).checkpoint()
    if pending.isEmpty():
        return store.spark.createDataFrame([], APPENDED_SCHEMA)
    rows = raw_rows_of(raw, pending)
    cleaned = clean_history(rows, repaired=repaired, keep=["file_name"]) \
        .withColumnRenamed("file_name", "load_file")
    store.write_files(cleaned)
    store.append_log(pending.select("url"), stored_log)
    return store.appended().join(pending.select(F.col("file_name").alias("load_file")),
                                 "load_file", "left_semi")


def load_pending_files(store: HistoryStore, manifest: DataFrame, stored_log: DataFrame,
                       raw: DataFrame, repaired: bool = False) -> DataFrame:
    """Load the pending files from a table of raw rows; returns the appended history rows."""
    return append_pending_files(store, manifest, stored_log, raw, repaired).select(*HISTORY_COLUMNS)


def load_history_files(store: HistoryStore, manifest: DataFrame, stored_log: DataFrame, location: str,
                       name_from_folder: bool = False, repaired: bool = False) -> DataFrame:
    """Load the pending CSV files themselves; returns the appended rows with their ``file_name``.

    ``location`` is the path of a file with ``{name}`` for its manifest name.
    Only the names of pending files reach the driver, which must list them as
    paths; columns are bound by each file's header.  See ``read_listing_csv``
    for ``name_from_folder``.
    """
    names = pending_files(manifest, store.full_log(stored_log)).select("file_name").distinct().collect()
    raw = read_listing_csv(store.spark, [location.format(name=r.file_name) for r in names],
                           name_from_folder=name_from_folder)
    return append_pending_files(store, manifest, stored_log, raw, repaired).select(
        F.col("load_file").alias("file_name"), *HISTORY_COLUMNS)
