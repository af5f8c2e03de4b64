"""Drawing the documents that look most like a target text collection.

Documents are weighed by how much more often their words and word pairs occur
in the target than in the corpus, and drawn at random in proportion to that.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.shipping import ship_package
from ..session import new_run_dir
from ..sources.tables import read_table
from .columns import id_as_text

BUCKETS = 10_000
#: Share of the documents with enough words that is drawn, in percent, and what is enough.
PERCENT = 25
MIN_WORDS = 20
SEED = 7
#: Bytes of a text that are cut into words at a time.
BLOCK = 1 << 20
LAST = (1 << 63) - 1

#: Letters in lower case, digits and all bytes of other characters stay; everything else parts words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def feature_buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of all words and pairs of neighboring words, a block of the text at a time."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)
    at, before = 0, []
    while at < len(data):
        end = data.find(b" ", at + BLOCK) if at + BLOCK < len(data) else -1
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        line = before + words
        found = words + list(map(b" ".join, zip(line, line[1:], strict=False)))
        yield np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % BUCKETS
        at, before = end, line[-1:]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket.

    Each task counts its own rows first, so it sends one row per bucket.
    """
    ship_package(texts.sparkSession)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for frame in frames:
            for text in frame["text"]:
                for found in feature_buckets(text):
                    total += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and corpus, rounded down."""
    s_all, t_all = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float((t + 1) * (s_all + BUCKETS)) / float((s + 1) * (t_all + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def luck(doc_id: str | None, seed: int = SEED) -> int:
    """A document's Gumbel noise in thousandths; the same at every run."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    ship_package(docs.sparkSession)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sums = [[sum(x) for x in zip((0, 0), *((len(b), int(gains[b].sum())) for b in feature_buckets(text)), strict=True)]
                    for text in frame["text"]]
            features = np.array([n for n, _ in sums], np.int64)
            weight = np.array([gain // n if n else 0 for n, gain in sums], np.int64)
            noise = np.array([luck(x, seed) for x in frame["doc_id"]], np.int64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": (features + 1) // 2, "n_features": features,
                                "weight": weight, "score": weight + noise})

    return (docs.select(id_as_text("doc_id"), "text")
            .mapInPandas(score, "doc_id string, n_words long, n_features long, weight long, score long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def smallest(rows: DataFrame, keys: list[Column], n: int) -> Column:
    """A condition that holds for exactly the ``n`` rows that come first by whole-number ``keys``.

    The limit of the first key is found by bisection: each step is a job that
    counts the rows up to a value.  Rows that tie at the limit are settled by
    the next key in the same way.  The keys together must tell all rows apart.
    """
    if n <= 0 or not keys:
        return F.lit(n > 0)
    key = keys[0]
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while low < high:
        middle = (low + high) // 2
        count = rows.where(key <= middle).count()
        if count == n:
            return key <= middle
        low, high = (low, middle) if count > n else (middle + 1, high)
    before = rows.where(key < low).count()
    return (key < low) | ((key == low) & smallest(rows.where(key == low), keys[1:], n - before))


def ranked(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """The rows with ``rank``, their place from 1 by ``keys``.

    Rows are spread by ranges of the keys and stored; a row's rank is its place
    in its own range plus the sizes of the ranges before, one number for each.
    """
    folder = new_run_dir(rows.sparkSession, "ranks")
    placed = (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("place__", F.monotonically_increasing_id()))
    placed.write.parquet(folder)
    placed = rows.sparkSession.read.schema(placed.schema).parquet(folder)
    part = F.shiftright("place__", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    first, starts = 1, {}
    for row in sizes:
        starts[row.part] = first
        first += row.n
    offsets = rows.sparkSession.createDataFrame(list(starts.items()) or [(0, 1)], "part__ long, first__ long")
    return (placed.join(F.broadcast(offsets), part == F.col("part__"))
            .withColumn("rank", F.col("first__") + F.col("place__").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("place__", "part__", "first__"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED) -> DataFrame:
    """Every document with its ``weight`` and ``score``, and a ``rank`` if it is drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    those with the highest scores, of equal ones those with smaller ids.  A
    document's weight is the mean gain of its words and word pairs; a random
    number fixed by its id is added, which makes this a draw without
    replacement in proportion to the weights.

    Texts that are NULL or hold no words have weight 0 and are never drawn.
    Rows without an id come last among equal scores; repeated rows are scored
    and drawn each on their own.  Other columns of the input are not read.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scores = scored(docs, gains, seed).withColumn("row__", F.monotonically_increasing_id())
    folder = new_run_dir(docs.sparkSession, "scores")
    scores.write.parquet(folder)
    scores = docs.sparkSession.read.schema(scores.schema).parquet(folder)
    able = F.col("n_words") >= min_words
    keys = [-F.col("score"), F.coalesce("doc_id", F.lit(LAST)), F.col("row__")]
    n = scores.where(able).count() * percent // 100
    drawn = able & smallest(scores.where(able), keys, n)
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return (ranked(scores.where(drawn), keys).select(columns)
            .union(scores.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(columns)))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the stored documents, drawn to look like the stored benchmark."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
