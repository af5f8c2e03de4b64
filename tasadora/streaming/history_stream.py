"""The incremental history load as a file stream.

New history files land in a folder; each trigger cleans the rows of the new
files that are pending in the manifest, writes them per file (dynamic
partition overwrite, so a re-run batch replaces its own rows) and logs the
files.  The stream checkpoint records which files were read, so a restart
reads no file twice, and the per-file overwrite makes a batch that ran
twice harmless.

A file may land before the manifest names it.  The stream never reads it again,
so its path is stored, and the file is loaded once its manifest row is there:
with the next trigger, or when the stream starts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.history import clean_history
from ..plans.history_load import HistoryStore
from ..schemas import RAW_USED_COLUMNS
from ..session import ensure_checkpoint_dir
from ..sources.history_files import ALL_TEXT, pending_files, read_listing_csv, scan_manifest

#: Bytes of files that one batch loads.
BATCH_SIZE = 4 << 30


def read_history_files(spark: SparkSession, landing: str, bytes_per_trigger: int = BATCH_SIZE,
                       partitioned_by_file: bool = False) -> DataFrame:
    """History CSV files as a stream with a fixed all-text schema and a ``file_name`` column.

    Files must share the header order of the schema; ``enforceSchema=False``
    makes Spark check each file's header against it.  ``file_name`` is the
    file's own name, or the ``file_name=<name>`` folder it sits in, and ``path``
    where it was read.  A batch takes files up to ``bytes_per_trigger``, one at
    least, so that many small files don't each cost a batch.
    """
    schema = ALL_TEXT
    if partitioned_by_file:
        schema = T.StructType(ALL_TEXT.fields + [T.StructField("file_name", T.StringType())])
    stream = (spark.readStream.schema(schema)
              .option("header", True).option("enforceSchema", False)
              .option("multiLine", True).option("escape", '"')
              .option("maxBytesPerTrigger", bytes_per_trigger)
              .csv(landing))
    if not partitioned_by_file:
        stream = stream.withColumn("file_name", F.col("_metadata.file_name"))
    return stream.select("file_name", F.col("_metadata.file_path").alias("path"), *RAW_USED_COLUMNS)


def load_waiting_files(store: HistoryStore, manifest: DataFrame, stored_log: DataFrame, repaired: bool = False,
                       partitioned_by_file: bool = False) -> None:
    """Load the files that landed before they were in the manifest and are pending in it now.

    Only the paths of these files reach the driver, which must list them to read them.
    """
    ready = store.waiting().join(pending_files(manifest, store.full_log(stored_log)), "file_name").distinct().collect()
    if ready:
        rows = read_listing_csv(store.spark, sorted({row.path for row in ready}), name_from_folder=partitioned_by_file)
        write_cleaned(store, rows, repaired)
        store.append_log(store.spark.createDataFrame([(row.url,) for row in ready], "url string"), stored_log)


def write_cleaned(store: HistoryStore, rows: DataFrame, repaired: bool) -> None:
    store.write_files(clean_history(rows, repaired=repaired, keep=["file_name"]).withColumnRenamed("file_name", "load_file"))


def start_history_stream(spark: SparkSession, landing: str, checkpoint: str, store: HistoryStore,
                         read_manifest: Callable[[], DataFrame], stored_log: DataFrame, repaired: bool = False,
                         partitioned_by_file: bool = False,
                         available_now: bool = True) -> StreamingQuery:
    """Start the load; with ``available_now`` it processes what has landed and stops.

    ``read_manifest`` is called for every batch, so that rows added since count.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        manifest = read_manifest()
        load_waiting_files(store, manifest, stored_log, repaired, partitioned_by_file)
        # Kept, so that the files are not parsed again for each use of their names.
        landed = batch.select("file_name", "path").distinct().checkpoint()
        known = scan_manifest(manifest, store.full_log(stored_log)).where("state != 'unknown'")
        store.add_waiting(landed.join(known, "file_name", "left_anti"), batch_id)
        pending = pending_files(manifest, store.full_log(stored_log))
        write_cleaned(store, batch.join(pending.select("file_name"), "file_name", "left_semi"), repaired)
        store.append_log(pending.join(landed, "file_name", "left_semi").select("url"), stored_log)

    load_waiting_files(store, read_manifest(), stored_log, repaired, partitioned_by_file)
    writer = (read_history_files(spark, landing, partitioned_by_file=partitioned_by_file)
              .writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
