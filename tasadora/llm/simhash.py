"""Near-duplicates by SimHash: fingerprints a few bits apart are linked and grouped."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.shipping import ship_package
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .columns import same

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Members of a bucket that one task compares with each other; larger buckets are split in pairs of parts.
PART = 2048
SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        bits = np.unpackbits(hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, extra: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``extra`` columns and ``fp``, the fingerprint of the whole text, for every row."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return docs.select("doc_id", *extra, simhash("text").alias("fp"))


def within(differences: np.ndarray, radius: int) -> np.ndarray:
    """Which 64-bit differences have at most ``radius`` bits set.

    The differences are stored as 64 vertical planes, one for each bit, so one
    machine word holds that bit of 64 pairs.  Planes are added to bitwise
    counters with carry-save steps.  The counters start so that they overflow
    at ``radius + 1``, and a block ends early once all its pairs have overflowed.
    """
    near = np.zeros(len(differences), bool)
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    for at in range(0, len(differences), CHUNK):
        block = differences[at:at + CHUNK]
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1)
        planes = np.packbits(np.ascontiguousarray(bits.T), axis=1)
        counters = [np.full(planes.shape[1], 255 if start >> k & 1 else 0, np.uint8) for k in range(width)]
        over = np.zeros(planes.shape[1], np.uint8)
        for k, carry in enumerate(planes):
            for counter in counters:
                passed = counter & carry
                counter ^= carry
                carry = passed
            over |= carry
            if k % 8 == 7 and over.all() and (over == 255).all():
                break
        near[at:at + CHUNK] = np.unpackbits(~over)[:len(block)].astype(bool)
    return near


def bucket_links(bucket: np.ndarray, fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all near fingerprints of each bucket, without one for every near pair.

    ``bucket`` is sorted.  Step by step, each row is compared with the row that
    follows it 1, 2, 3, ... places later in its bucket.  Rows that earlier
    links already connect are not linked again.
    """
    root = np.arange(len(fps))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    step, at = 1, np.flatnonzero(bucket[1:] == bucket[:-1])
    while at.size:
        todo = at[root[at] != root[at + step]]
        near = todo[within(fps[todo] ^ fps[todo + step], radius)] if todo.size else todo
        for i in near.tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if near.size:
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
        step += 1
        at = at[at + step < len(fps)]
        at = at[bucket[at] == bucket[at + step]]
    return links


def fingerprint_links(prints: DataFrame, radius: int = MAX_DISTANCE, part: int = PART) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``radius`` bits apart.

    The 64 bits are cut in ``radius + 2`` blocks.  Two fingerprints that near
    agree in at least two whole blocks, so they meet in the bucket of those two
    blocks' bits.  Buckets with a single member are dropped; a bucket with more
    than ``part`` members is cut in parts, and each pair of parts is a bucket
    of its own, so no task holds more than two parts of a bucket.
    """
    edges = [64 * k // (radius + 2) for k in range(radius + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fp").distinct().select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)])).alias("key"))
    sizes = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("key", F.ceil(F.col("n") / part).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.xxhash64(
        F.col("key"), F.least(own, j), F.greatest(own, j)))
    buckets = keyed.join(sizes, "key").select(F.explode(pairs).alias("bucket"), "fp")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            ready = int(np.searchsorted(held.bucket.values, held.bucket.values[-1])) if len(held) else 0
            if ready:
                yield linked(held[:ready])
                held = held[ready:].reset_index(drop=True)
        if held is not None and len(held):
            yield linked(held)

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        fps = frame.fp.to_numpy(np.int64)
        at = np.array(bucket_links(frame.bucket.to_numpy(), fps.view(np.uint64), radius), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": fps[at[:, 0]], "b": fps[at[:, 1]]})

    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(compare, "a long, b long"))


def linked_fingerprints(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Every distinct fingerprint ``fp`` with its ``component``, the smallest fingerprint its links reach."""
    components = connected_components(fingerprint_links(prints, radius), "a", "b")
    known = prints.select("fp").distinct()
    return (known.join(components, known["fp"] == components["node"], "left")
            .select("fp", F.coalesce("component", "fp").alias("component")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = MAX_DISTANCE) -> DataFrame:
    """Every row's fingerprint and the smallest ``doc_id`` its links reach.

    Equal fingerprints are one node, so copies never multiply the links.  Texts
    that are NULL or hold no words have fingerprint 0 and are linked like any
    other.  A NULL ``doc_id`` is never the smallest, unless its group has no other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    placed = linked_fingerprints(prints, radius).join(first, "fp")
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = placed.join(smallest, "component").select("fp", "component_id")
    return (prints.join(by_print, "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest ``doc_id``.

    Groups are made of texts, not of ids: rows without an id or with a shared
    one stay unless their text is a near-duplicate.  Among equal ids the text
    with the smallest hash stays, and of repeated rows one; a row without an id
    stays only in a group without any.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    owner = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    prints = fingerprints(docs.select("doc_id", "text", text_hash.alias("text_hash")), extra=["text_hash"]).checkpoint()
    kept = (prints.groupBy("fp").agg(F.min(owner).alias("first")).join(linked_fingerprints(prints), "fp")
            .groupBy("component").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("id__"), F.col("first.text_hash").alias("hash__")))
    return (docs.withColumn("own_hash__", text_hash)
            .join(kept, same(docs["doc_id"], F.col("id__")) & (F.col("own_hash__") == F.col("hash__")), "left_semi")
            .dropDuplicates(["doc_id", "own_hash__"]).drop("own_hash__"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the stored documents."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
