"""Web archives: pages written as WARC records, and records read back by checked boundaries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, new_run_dir
from ..sources.tables import read_table
from .columns import same

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
#: Payloads from this size on are stored once; later equal ones refer to the first.
REVISIT_BYTES = 100
RECORDS_PER_FILE = 5000


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Pages with ``payload``, ``digest`` and ``refers_to``, the smallest page id with an equal payload.

    ``refers_to`` is NULL for that page itself and for payloads under 100 bytes.
    """
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    own = own.withColumn("digest", F.sha2("payload", 256))
    first = (own.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select(F.col("digest").alias("shared"), "first"))
    return (own.join(first, F.col("digest") == F.col("shared"), "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(~same(F.col("page_id"), F.col("first")), F.col("first")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str) -> None:
    """One WARC record per page, in gzipped files of a bounded number of records.

    A page that refers to another is a ``revisit`` record without payload.
    NULL html is an empty payload; a NULL id or url leaves its field empty.
    """
    again = F.col("refers_to").isNotNull()
    body = F.when(again, "").otherwise(F.col("payload"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), F.coalesce(value.cast("string"), F.lit("")), F.lit("\r\n"))

    record = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(again, F.concat(field("WARC-Refers-To", F.format_string("<urn:page:%d>", "refers_to")),
                               field("WARC-Payload-Length", F.octet_length("payload")))).otherwise(""),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.octet_length(body)), F.lit("\r\n"), body)
    (with_first_copies(pages).select(record.alias("value")).write.option("lineSep", END)
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def pieces_of(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every record mark, also at marks inside payloads, in file order by ``block`` and ``row``."""
    return (spark.read.option("lineSep", MAGIC).text(folder)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row"), "value"))


def header_of(value: Column) -> Column:
    return F.substring_index(value, END, 1)


def header_field(header: Column, name: str) -> Column:
    """A header field's value; NULL if it is missing or empty."""
    return F.nullif(F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*?)[ \t]*$", 1), F.lit(""))


def payload_of(value: Column) -> Column:
    """What stands between a record's header and its closing line breaks."""
    start = F.length(header_of(value)) + len(END)
    return F.substring(value, start + 1, F.length(value) - start - len(END))


def chained(candidates: pd.DataFrame) -> pd.DataFrame:
    """The true records of one file, and which pieces each of them spans.

    Every candidate names the place where its successor must start.  Pointers
    from the file's start are followed by jumps that double each round, and
    candidates off that chain, marks within payloads, are dropped.
    """
    candidates = candidates.sort_values(["block", "row"], ignore_index=True)
    size = candidates["size"].to_numpy(np.int64)
    # The first piece is what comes before the first mark.
    place = np.concatenate([[0], np.cumsum(size[:-1] + len(MAGIC))]) - len(MAGIC)
    total = place[-1] + len(MAGIC) + size[-1]
    after = place + len(MAGIC) + candidates["length"].to_numpy(np.int64)
    n = len(place)
    jump = np.searchsorted(place, after)
    broken = (after != total) & ((jump >= n) | (place[np.minimum(jump, n - 1)] != after))
    follow = np.append(np.where(broken | (jump <= np.arange(n)), n, jump), n)
    reached = np.zeros(n + 1, bool)
    if n > 1 and size[0] == 0:
        reached[1] = True
    hop = follow
    while True:
        more = reached.copy()
        more[hop[reached]] = True
        if (more == reached).all():
            break
        reached, hop = more, hop[hop]
    heads = np.flatnonzero(reached[:n] & ~broken)
    spans = follow[heads] - heads
    piece = np.repeat(heads, spans) + np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
    found = candidates.iloc[piece].copy()
    found["head"] = candidates["row"].to_numpy()[np.repeat(heads, spans)]
    found["pieces"] = np.repeat(spans, spans)
    return found[["file", "block", "row", "head", "pieces", "header", "digest"]]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of WARC files: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Tasks cut files at every record mark and note each candidate's length; a
    file's candidates, without their payloads, are then checked as a chain.
    Digests are those of the payloads read, for revisits the recorded ones.
    """
    ensure_checkpoint_dir(spark)
    value, header = F.col("value"), header_of(F.col("value"))
    length = F.octet_length(header) + 2 * len(END) + F.coalesce(
        header_field(header, "Content-Length").try_cast("long"), F.lit(-1 << 40))
    candidates = pieces_of(spark, folder).select(
        "file", "block", "row", F.octet_length(value).cast("long").alias("size"), length.alias("length"),
        header.alias("header"), F.sha2(payload_of(value), 256).alias("digest"))
    found = candidates.groupBy("file").applyInPandas(
        chained, "file string, block long, row long, head long, pieces long, header string, digest string").checkpoint()
    records = found.where("pieces = 1").select("header", "digest")
    cut = found.where("pieces > 1")
    if not cut.isEmpty():
        texts = cut.drop("header", "digest").join(pieces_of(spark, folder), ["file", "block", "row"])
        whole = texts.groupBy("file", "head").agg(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("block", "row", "value"))), lambda x: x["value"]), MAGIC).alias("value"))
        records = records.union(whole.select(header, F.sha2(payload_of(value), 256)))
    h = F.col("header")
    again = F.lower(header_field(h, "WARC-Type")) == "revisit"
    return records.select(
        F.regexp_extract(header_field(h, "WARC-Record-ID"), r"<urn:page:(-?\d+)>", 1).try_cast("long").alias("page_id"),
        header_field(h, "WARC-Target-URI").alias("url"),
        header_field(h, "WARC-Payload-Length").try_cast("long").alias("recorded"),
        header_field(h, "Content-Length").try_cast("long").alias("stored"),
        F.when(again, F.regexp_replace(header_field(h, "WARC-Payload-Digest"), "^sha256:", ""))
        .otherwise(F.col("digest")).alias("payload_digest"),
        header_field(h, "WARC-Type").alias("record_type"),
        F.regexp_extract(header_field(h, "WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1).try_cast("long").alias("refers_to"),
    ).select("page_id", "url", F.coalesce("recorded", "stored").alias("payload_bytes"), "payload_digest",
             "record_type", "refers_to")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The stored pages, written as archives in the shared folder and read back."""
    folder = new_run_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
