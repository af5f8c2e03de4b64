"""Phrases of two to four words whose words occur together more often than apart.

Every place of a text where a word starts points to a suffix of up to four
words.  Suffixes are brought together by their leading words and sorted by
multikey quicksort, whose equal parts are the occurrences of a phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.shipping import ship_package
from ..session import new_run_dir
from ..sources.tables import read_table

DEPTH = 4
MIN_COUNT = 30
#: A phrase is part of a longer one if that has this share of its occurrences, in percent.
PART_OF = 80
TOP = 2000
#: Words that one task counts at a time, and suffixes it groups at a time and on average sorts at a time.
COUNTED = 1 << 20
BLOCK = 1 << 18
GROUP = 1 << 19
#: Parts of this size are sorted at once instead of parted further.
SMALL = 4096
#: Bytes of a piece of text that are cut into words at a time.
LONG = 1 << 22
#: Leading words are looked at for splitting once they occur this often in a block.
COMMON = 8
#: At most this many leading words of two, and as many of three, are split up.
MAX_SPLIT = 300_000

#: Upper-case letters become lower-case; marks and line breaks that end a piece become line feeds.
PIECE_BYTES = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))


def pieces(text: str | None) -> Iterator[tuple[list[bytes], int]]:
    """The words between two marks, and how many of them start a suffix here.

    A long piece comes in parts; the last words of a part start the next one.
    """
    for piece in (text or "").encode("utf-8", "surrogatepass").translate(PIECE_BYTES).split(b"\n"):
        at, kept = 0, []
        while len(piece) - at > LONG and (end := piece.find(b" ", at + LONG)) > 0:
            words = kept + piece[at:end].split()
            own = max(0, len(words) - DEPTH + 1)
            yield words, own
            at, kept = end, words[own:]
        words = kept + piece[at:].split() if at else piece.split()
        if words:
            yield words, len(words)


class Block:
    """The words of many texts with their languages, and where suffixes start.

    A word's key is a 64-bit hash of the word and its language.
    """

    def __init__(self, words: list[bytes], spans: list[tuple[int, int, int]], langs: list[str]):
        size, own, lang = np.array(spans, np.int64).T
        self.left = np.repeat(np.cumsum(size), size) - np.arange(len(words))
        self.places = np.flatnonzero(self.left > np.repeat(size - own, size))
        salt = np.array([xxhash.xxh64_intdigest(x, 1) for x in langs], np.uint64)
        keys = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) + np.repeat(salt[lang], size)
        self.keys = np.maximum(keys, np.uint64(1))
        self.words, self.langs, self.lang = words, langs, np.repeat(lang, size)

    def suffixes(self, depth: int = DEPTH) -> np.ndarray:
        """Keys of the next ``depth`` words from every start; 0 after the end of a piece."""
        found = np.zeros((len(self.places), depth), np.uint64)
        padded = np.concatenate([self.keys, np.zeros(depth, np.uint64)])
        left = self.left[self.places]
        for k in range(depth):
            found[:, k] = np.where(left > k, padded[self.places + k], 0)
        return found


def blocks(frames: Iterator[pd.DataFrame], size: int) -> Iterator[Block]:
    """The texts of a task, about ``size`` words at a time."""
    langs: dict[str, int] = {}
    words: list[bytes] = []
    spans: list[tuple[int, int, int]] = []
    for frame in frames:
        for text, lang in zip(frame["text"], frame["lang"], strict=True):
            owner = langs.setdefault(lang, len(langs))
            for found, own in pieces(text):
                words += found
                spans.append((len(found), own, owner))
                if len(words) >= size:
                    yield Block(words, spans, list(langs))
                    words, spans = [], []
    if words:
        yield Block(words, spans, list(langs))


def mixed(words: np.ndarray) -> np.ndarray:
    """One hash for each row of word keys."""
    total = np.zeros(len(words), np.uint64)
    for k in range(words.shape[1]):
        total = (total ^ words[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``key``, ``word`` and ``n`` of every word, and ``key`` and ``n`` of leading words common in some block.

    The latter have no ``word``.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames, COUNTED):
            found, first, n = np.unique(block.keys[block.places], return_index=True, return_counts=True)
            first = block.places[first].tolist()
            yield pd.DataFrame({"lang": [block.langs[block.lang[k]] for k in first], "key": found.view(np.int64),
                                "word": [block.words[k].decode("utf-8", "surrogatepass") for k in first], "n": n})
            for depth in range(2, DEPTH):
                lead, n = np.unique(mixed(block.suffixes(depth)), return_counts=True)
                yield pd.DataFrame({"lang": None, "key": lead[n >= COMMON].view(np.int64), "word": None, "n": n[n >= COMMON]})

    return (texts.mapInPandas(count, "lang string, key long, word string, n long")
            .groupBy("lang", "key", "word").agg(F.sum("n").alias("n")))


def packed(words: np.ndarray, n: np.ndarray) -> bytes:
    """Suffixes and their numbers, word by word: words in order repeat themselves, which compresses well."""
    return zstandard.compress(words.T.tobytes() + n.tobytes(), 1)


def unpacked(parts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The rows and numbers of several packed groups."""
    words, n = [np.zeros((DEPTH, 0), np.uint64)], [np.zeros(0, np.uint32)]
    for data in map(zstandard.decompress, parts):
        size = len(data) // (8 * DEPTH + 4)
        words.append(np.frombuffer(data, np.uint64, DEPTH * size).reshape(DEPTH, size))
        n.append(np.frombuffer(data, np.uint32, size, 8 * DEPTH * size))
    return np.concatenate(words, axis=1).T, np.concatenate(n)


def grouped_suffixes(texts: DataFrame, groups: int, split: np.ndarray) -> DataFrame:
    """All suffixes packed by ``route``, a group of leading words; equal ones of a block are one entry with their number.

    A suffix goes where its first two words lead.  If those are among the very
    common ones to ``split``, their group gets their number only, and the
    suffix goes on by its first three words, then by all four.
    """
    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames, BLOCK):
            rest, n = counted(block.suffixes())
            for depth in range(2, DEPTH + 1):
                known = rest[:, depth - 1] != 0
                rest, n = rest[known], n[known]
                lead = mixed(rest[:, :depth])
                on = np.isin(lead, split) if depth < DEPTH else np.zeros(len(lead), bool)
                ends = rest[on]
                ends[:, depth:] = 0
                ends, total = counted(ends, n[on])
                entries, n_entries = np.concatenate([rest[~on], ends]), np.concatenate([n[~on], total])
                group = (mixed(entries[:, :depth]) % np.uint64(groups)).astype(np.int64)
                order = np.lexsort((entries[:, 1], entries[:, 0], group))
                group, entries, n_entries = group[order], entries[order], n_entries[order]
                cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist()
                if len(entries):
                    yield pd.DataFrame({"route": group[cuts[:-1]] * DEPTH + depth - 1,
                                        "suffixes": [packed(entries[a:b], n_entries[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]})
                rest, n = rest[on], n[on]

    return texts.mapInPandas(route, "route long, suffixes binary")


def counted(rows: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Equal rows joined to one, with their summed numbers."""
    n = np.ones(len(rows), np.uint32) if n is None else n
    if not len(rows):
        return rows, n
    order = np.argsort(mixed(rows))
    rows, n = rows[order], n[order]
    new = np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])
    return rows[new], np.add.reduceat(n, np.flatnonzero(new)).astype(np.uint32)


def frequent_phrases(words: np.ndarray, n: np.ndarray, shortest: int, least: int) -> tuple[list[np.ndarray], list[int]]:
    """Phrases that start at least ``least`` suffixes, from ``shortest`` words on, and their numbers.

    Multikey quicksort: suffixes are parted by one word in smaller, equal and
    larger; equal ones are parted further by the next word.  A part with fewer
    than ``least`` occurrences holds no frequent phrase and is left as it is.
    Small parts are put in order at once, which shows all their equal parts.
    """
    phrases, counts = [], []
    columns = [np.ascontiguousarray(words[:, k]) for k in range(DEPTH)]
    parts = [(np.arange(len(n)), 0)]
    n = n.astype(np.int64)
    while parts:
        at, depth = parts.pop()
        if int(n[at].sum()) < least:
            continue
        word = columns[depth][at]
        if len(at) <= SMALL:
            at = at[np.argsort(word)]
            word = columns[depth][at]
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            totals = np.add.reduceat(n[at], starts)
            ends = np.append(starts[1:], len(at))
            often = np.flatnonzero((totals >= least) & (word[starts] != 0))
            equal = [(at[starts[k]:ends[k]], int(totals[k])) for k in often.tolist()]
        else:
            pivot = word[len(word) // 2]
            same, smaller = word == pivot, word < pivot
            parts += [(at[smaller], depth), (at[~(smaller | same)], depth)]
            total = int(n[at[same]].sum())
            equal = [(at[same], total)] if pivot != 0 and total >= least else []
        for at, total in equal:
            if depth + 1 >= shortest:
                phrases.append(words[at[0], :depth + 1])
                counts.append(total)
            if depth + 1 < DEPTH:
                parts.append((at, depth + 1))
    return phrases, counts


def phrase_counts(texts: DataFrame, vocabulary: DataFrame, least: int) -> DataFrame:
    """``words`` (keys) and ``n`` of every phrase of two to four words with at least ``least`` occurrences."""
    total = vocabulary.where("word is not null").agg(F.sum("n")).first()[0] or 0
    groups = 1 + total // GROUP
    parts = min(2 * groups, MAX_SPLIT)
    common = vocabulary.where("word is null").where(F.col("n") > total / parts).select("key").collect()
    split = np.array([row.key for row in common], np.int64).view(np.uint64)

    def sort(route: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        phrases, counts = frequent_phrases(*unpacked(frame["suffixes"]), int(route[0]) % DEPTH + 1, least)
        return pd.DataFrame({"words": pd.Series([x.astype(np.int64).tolist() for x in phrases], dtype=object),
                             "n": np.array(counts, np.int64)})

    return grouped_suffixes(texts, groups, split).groupBy("route").applyInPandas(sort, "words array<long>, n long")


def parts_of(words: Column) -> Column:
    """All shorter phrases of two words or more within a phrase."""
    size = F.size(words)
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice(words, at, n))))


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of two to four words with ``a`` occurrences, cut in two parts that
    occur ``l`` and ``r`` times, scores ``2000000 * a / (l + r)``, rounded
    down; its weakest cut counts.  Phrases that mostly occur within one longer
    phrase are left out.  ``n`` is the number of words of the language.  Two
    words with the same hash would stop the job, so counts are never mixed up.

    NULL texts hold no words, a NULL language is ``und``, and repeated rows
    count each time.  Phrases do not cross punctuation or line breaks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    folder = new_run_dir(spark, "phrases")
    word_counts(texts).write.parquet(f"{folder}/words")
    vocabulary = spark.read.parquet(f"{folder}/words")
    phrase_counts(texts, vocabulary, least).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")
    vocabulary = vocabulary.where("word is not null")
    if vocabulary.groupBy("key").count().where("count > 1").limit(1).count():
        raise ValueError("two words share a hash key")

    longer = (phrases.where(F.size("words") > 2).select(F.explode(parts_of(F.col("words"))).alias("words"), "n")
              .groupBy("words").agg(F.max("n").alias("within")))
    own = (phrases.join(longer, "words", "left").where(F.coalesce(100 * F.col("within") < PART_OF * F.col("n"), F.lit(True)))
           .select("words", F.col("n").alias("a")))
    counts = phrases.union(vocabulary.where(F.col("n") >= least).select(F.array("key"), "n"))
    cuts = own.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    scores = (cuts.join(counts.toDF("first", "l"), F.slice("words", 1, F.col("k")) == F.col("first"))
              .join(counts.toDF("rest", "r"), F.slice("words", F.col("k") + 1, F.size("words")) == F.col("rest"))
              .withColumn("score", F.expr("cast(a AS decimal(20, 0)) * 2000000 div (l + r)"))
              .groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("words", "a", "cut.*", F.element_at("words", 1).alias("key")))
    by_lang = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = (scores.join(vocabulary.select("key", "lang"), "key")
            .withColumn("place", F.rank().over(by_lang)).where(F.col("place") <= top))
    spelled = (best.select("words", F.posexplode("words").alias("at", "key")).join(vocabulary.select("key", "word"), "key")
               .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .select("words", F.array_join("spelled.word", " ").alias("phrase")))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    return (best.join(spelled, "words").join(totals, "lang")
            .withColumn("rank", F.row_number().over(by_lang.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
            .where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language of the stored documents."""
    return collocations(read_table(spark, root, "documents"))
