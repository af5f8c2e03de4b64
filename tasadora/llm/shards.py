"""Shards of bounded size by extendible hashing, as files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, new_run_dir
from ..sources.tables import read_table

MAX_SHARD_BYTES = 64 * 1024 * 1024
#: Hash bits a document can be told apart by.
BITS = 63


def prefix(slot: Column, depth: Column) -> Column:
    """The first ``depth`` bits of a 63-bit hash."""
    return F.call_function("shiftrightunsigned", slot, (F.lit(BITS) - depth).cast("int"))


def shard_name(depth: Column, bits: Column) -> Column:
    """The hash bits of a shard as text, or ``all`` where nothing was split."""
    return F.when(depth == 0, "all").otherwise(F.lpad(F.bin(bits), depth, F.lit("0")))


def slot_of() -> Column:
    """The hash of a document; its text is hashed too, so rows that share an id can part."""
    return F.call_function("shiftrightunsigned", F.xxhash64("doc_id", "text"), F.lit(1))


def hashed_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, its hash ``slot`` and the bytes of its text."""
    return docs.select("doc_id", slot_of().alias("slot"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))


def shard_directory(sizes: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """The shards: ``depth``, ``bits`` (hash prefix of that length), ``shard_bytes``.

    A bucket that is over the limit is split on its next hash bit, others are
    left whole.  Sizes are summed once for a fine prefix and added up to every
    shorter one, so one pass settles all depths up to it; buckets still over
    the limit there take another pass over their own rows only.  What cannot
    be split, a single document or identical rows, stays one shard.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    low, high = 0, min(BITS, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + 4)
    rest, found = sizes.select("slot", "n_bytes"), None
    while True:
        fine = rest.groupBy(prefix(F.col("slot"), F.lit(high)).alias("fine")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.min("slot").alias("first"), F.max("slot").alias("last"))
        levels = (fine.select("*", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
                  .groupBy("depth", F.call_function("shiftrightunsigned", F.col("fine"), (F.lit(high) - F.col("depth"))).alias("bits"))
                  .agg(F.sum("n_bytes").alias("shard_bytes"),
                       (F.min("first") == F.max("last")).alias("single"))
                  .withColumn("fits", (F.col("shard_bytes") <= max_bytes) | F.col("single"))).checkpoint()
        split = levels.where(~F.col("fits")).select((F.col("depth") + 1).alias("depth"), F.col("bits").alias("parent"))
        shards = (levels.where("fits").withColumn("parent", F.call_function("shiftrightunsigned", F.col("bits"), F.lit(1)))
                  .join(split, ["depth", "parent"], "left_semi").select("depth", "bits", "shard_bytes"))
        if low == 0:
            shards = shards.union(levels.where("fits AND depth = 0").select("depth", "bits", "shard_bytes"))
        found = shards if found is None else found.union(shards)
        large = levels.where(~F.col("fits") & (F.col("depth") == high)).select(F.col("bits").alias("large"))
        if high == BITS or large.isEmpty():
            return found
        rest = rest.join(large, prefix(F.col("slot"), F.lit(high)) == F.col("large"), "left_semi")
        low, high = high, min(BITS, high + 8)


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """The shard of every row: ``doc_id``, ``n_bytes``, ``shard`` (its hash bits as text), ``shard_bytes``.

    NULL texts have no bytes.  An empty table has no shards.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = hashed_sizes(docs).checkpoint()
    directory = shard_directory(sizes, max_bytes).checkpoint()
    depths = [r[0] for r in directory.select("depth").distinct().collect()]
    return (sizes.select("*", F.explode(F.array(*[F.lit(d) for d in depths]).cast("array<int>")).alias("depth"))
            .withColumn("bits", prefix(F.col("slot"), F.col("depth")))
            .join(directory, ["depth", "bits"])
            .select("doc_id", "n_bytes", shard_name(F.col("depth"), F.col("bits")).alias("shard"), "shard_bytes"))


def write_shards(docs: DataFrame, folder: str, max_bytes: int = MAX_SHARD_BYTES) -> None:
    """Write every row to the Parquet files of its shard, below ``folder``/shard=<bits>.

    Texts are shuffled once, by the bits that all shards have in common in
    length.  The few shards below these bits come from the directory, so each
    shard is written by one task.  A column named ``shard`` gives way to the
    shard's name; an empty table leaves an empty folder.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    directory = shard_directory(hashed_sizes(docs), max_bytes).checkpoint()
    common = F.lit(directory.agg(F.min("depth")).first()[0] or 0)
    leaves = directory.groupBy(F.call_function(
        "shiftrightunsigned", "bits", (F.col("depth") - common).cast("int")).alias("_top")).agg(
            F.collect_list(F.struct("depth", "bits")).alias("_leaves"))
    leaf = F.filter("_leaves", lambda x: prefix(F.col("_slot"), x["depth"]) == x["bits"])[0]
    (docs.withColumn("_slot", slot_of()).withColumn("_top", prefix(F.col("_slot"), common)).repartition("_top")
     .join(leaves, "_top").withColumn("shard", shard_name(leaf["depth"], leaf["bits"]))
     .drop("_top", "_slot", "_leaves").write.partitionBy("shard").parquet(folder))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """What the shard files hold: ``doc_id``, ``n_bytes``, ``shard`` and the ``shard_bytes`` of all its rows."""
    rows = spark.read.schema("doc_id long, text string, shard string").parquet(folder).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")
    return rows.join(rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")), "shard").select(
        "doc_id", "n_bytes", "shard", "shard_bytes")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents, written as shards of at most 64 MB and listed from their files."""
    folder = new_run_dir(spark, "shards")
    write_shards(read_table(spark, root, "documents"), folder)
    return read_shards(spark, folder)
