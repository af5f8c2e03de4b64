"""Removal of long byte strings that a corpus has already held before."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table

#: Length of the strings that are removed when they occur again.
LENGTH = 100
#: Bytes of a trigger string.
TRIGGER = 32
#: Bytes a task parses at a time; longer texts are parsed in overlapping parts.
PART = 2_000_000

_draw = np.random.default_rng(7)
_BYTE = _draw.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = [int(x) | 1 for x in _draw.integers(1 << 62, 1 << 63, 8, dtype=np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32 and of the 64 bytes from each place, by doubling; places too near the end have none."""
    hashes = _BYTE[data]
    short = hashes
    for k in range(6):
        width = 1 << k
        hashes = hashes[:-width] * np.uint64(_STEP[k]) + mixed(hashes[width:])
        if width * 2 == TRIGGER:
            short = hashes
    return mixed(short), hashes


def phrases(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut a buffer in phrases: trigger hash, phrase hash, first string start and number of strings.

    ``first`` are the places where texts begin.  The trigger of a 100-byte
    string is its trigger-length piece with the smallest rolling hash, so
    equal strings have equal triggers at the same place, whatever surrounds
    them.  A phrase is the text of successive strings with one trigger;
    neighboring phrases overlap, so every string lies within one phrase.
    """
    short, long = rolling(data)
    place = np.arange(len(short), dtype=np.uint64)
    bits = np.uint64(max(1, int(len(short)).bit_length()))
    least = (short >> bits << bits) | place
    span = LENGTH - TRIGGER + 1
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    trigger = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ends = np.append(first[1:], len(data))
    fits = np.zeros(len(trigger) + 1, np.int8)
    whole = ends - first >= LENGTH
    fits[first[whole]] += 1
    fits[ends[whole] - LENGTH + 1] -= 1
    fits = np.cumsum(fits[:-1]).astype(bool)
    begins = fits.copy()
    begins[1:] &= (trigger[1:] != trigger[:-1]) | ~fits[:-1]
    start = np.flatnonzero(begins)
    stop = np.append(start[1:], len(trigger))
    count = np.minimum(stop, ends[np.searchsorted(first, start, "right") - 1] - LENGTH + 1) - start
    size = count + LENGTH - 1
    name = mixed(long[start] + mixed(long[start + (size - 64) // 2] + mixed(long[start + size - 64] + size.astype(np.uint64))))
    return short[trigger[start]], name, start, count


def buffers(texts: list[bytes], part: int = PART) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to buffers: bytes, places where parts begin, the text of each part and its offset there."""
    held: list[bytes] = []
    places: list[tuple[int, int, int]] = []
    size = 0
    for k, text in enumerate(texts):
        for at in range(0, max(1, len(text) - LENGTH + 1), part):
            piece = text[at:at + part + LENGTH - 1]
            if len(piece) < LENGTH:
                continue
            places.append((size, k, at))
            held.append(piece)
            size += len(piece)
            if size >= part:
                yield np.frombuffer(b"".join(held), np.uint8), *np.array(places).T
                held, places, size = [], [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), *np.array(places).T


#: Phrases of one trigger that a task compares; more are cut in parts, and each pair of parts is compared.
GROUP = 20_000
FOUND = "trigger long, id long, start long, count int, again boolean"
#: Stands for a NULL id.
NO_ID = -(1 << 63)


def parse(docs: DataFrame) -> DataFrame:
    """The parse of all texts: ``trigger``, ``name``, ``id``, ``start`` (byte) and ``count`` of each phrase.

    ``again`` marks phrases that repeat an earlier one of the same buffer, so a
    phrase found everywhere reaches its trigger's task once per buffer.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["id"].to_numpy(np.int64)
            for data, first, owner, offset in buffers([x.encode("utf-8", "surrogatepass") for x in frame["text"]]):
                trigger, name, start, count = phrases(data, first)
                own = np.searchsorted(first, start, "right") - 1
                owners, start = ids[owner[own]], start - first[own] + offset[own]
                order = np.lexsort((start, owners, name, trigger))
                fresh = np.ones(len(order), bool)
                fresh[1:] = (trigger[order[1:]] != trigger[order[:-1]]) | (name[order[1:]] != name[order[:-1]])
                leader = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
                again = np.zeros(len(order), bool)
                again[order] = (owners[order] != owners[leader]) | (start[order] != start[leader])
                yield pd.DataFrame({"trigger": trigger.view(np.int64), "name": name.view(np.int64),
                                    "id": owners, "start": start, "count": count, "again": again})

    return (docs.where(F.octet_length("text") >= LENGTH)
            .mapInPandas(run, "trigger long, name long, id long, start long, count int, again boolean"))


def dictionary(parsed: DataFrame) -> DataFrame:
    """What the dictionary of distinct phrases says about each phrase of the parse.

    ``again`` rows repeat an earlier equal phrase.  The others are the first
    of their kind and share a trigger with a different phrase, so they may
    still share strings with it.  All other phrases are unique and left out.
    Tasks read phrases in sorted order and hold one row of what came before.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            known = frame["again"]
            if known.any():
                yield frame.loc[known, ["trigger", "id", "start", "count", "again"]]
            frame = frame[~known].assign(sent=False)
            if not len(frame):
                continue
            if held is not None:
                frame = pd.concat([held, frame], ignore_index=True)
            trigger, name = frame["trigger"].to_numpy(), frame["name"].to_numpy()
            ids, start = frame["id"].to_numpy(), frame["start"].to_numpy()
            group = np.ones(len(frame), bool)
            group[1:] = trigger[1:] != trigger[:-1]
            fresh = group.copy()
            fresh[1:] |= name[1:] != name[:-1]
            leader = np.maximum.accumulate(np.where(fresh, np.arange(len(frame)), 0))
            again = ~fresh & ((ids != ids[leader]) | (start != start[leader]))
            group = np.cumsum(group) - 1
            kinds = np.bincount(group[fresh])
            shared = fresh & (kinds[group] > 1) & ~frame["sent"].to_numpy()
            yield frame.assign(again=again)[["trigger", "id", "start", "count", "again"]][again | shared]
            held = frame.iloc[[leader[-1]]]
            if kinds[-1] > 1:
                held = held.assign(sent=True)

    place = F.when(F.col("again"), F.xxhash64("id", "start")).otherwise(F.col("trigger"))
    return (parsed.repartition(place).sortWithinPartitions("trigger", "name", "id", "start")
            .mapInPandas(run, FOUND))


def string_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of the 100-byte string at each place in the order of the buffer's suffixes, by prefix doubling."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    ranks = np.unique(np.ascontiguousarray(words).view(">u8")[:, 0], return_inverse=True)[1].astype(np.uint64)
    for step in (8, 16, 32, LENGTH - 64):
        pairs = ranks[:-step] << np.uint64(32) | ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
    return ranks


def later_strings(texts: list[bytes], ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that also start earlier: row, first string in its text, number of strings."""
    sizes = np.array([len(x) for x in texts])
    ranks = string_ranks(np.frombuffer(b"".join(texts), np.uint8))
    begins = np.cumsum(sizes) - sizes
    counts = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rank, owner, place = ranks[begins[row] + within], ids[row], starts[row] + within
    order = np.lexsort((place, owner, rank))
    fresh = np.ones(len(order), bool)
    fresh[1:] = rank[order[1:]] != rank[order[:-1]]
    leader = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    later = np.zeros(len(order) + 1, bool)
    later[order] = (owner[order] != owner[leader]) | (place[order] != place[leader])
    joined = later[1:-1] & later[:-2] & (row[1:] == row[:-1])
    first = np.flatnonzero(later[:-1] & ~np.append(False, joined))
    last = np.flatnonzero(later[:-1] & ~np.append(joined, False))
    return row[first], within[first], last - first + 1


def shared_strings(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Repeated strings in phrases that differ as a whole: ``id``, ``start``, ``count``.

    The phrases' texts are gathered by trigger, and each task orders the
    suffixes of its phrases.  Triggers with very many phrases are cut in parts,
    and a task gets two of them, so every pair of phrases meets.
    """
    phrases_ = found.where(~F.col("again"))
    parts = phrases_.groupBy("trigger").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("parts"))
    wanted = (phrases_.join(parts, "trigger").groupBy("id")
              .agg(F.collect_list(F.struct("start", "count", "trigger", "parts")).alias("wanted")))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), 200):
                rows = []
                for row in frame[first:first + 200].itertuples(index=False):
                    data = row.text.encode("utf-8", "surrogatepass")
                    for x in row.wanted:
                        end = x["start"] + x["count"] + LENGTH - 1
                        if end <= len(data):
                            rows.append((x["trigger"], x["parts"], row.id, x["start"], data[x["start"]:end]))
                yield pd.DataFrame(rows, columns=["trigger", "parts", "id", "start", "data"])

    texts = (wanted.join(docs, "id").select("id", "text", "wanted")
             .mapInPandas(cut, "trigger long, parts int, id long, start long, data binary"))
    own = F.pmod(F.xxhash64("id", "start"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.xxhash64(
        F.col("trigger"), F.least(own, k), F.greatest(own, k)))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            if not len(frame):
                continue
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            ready = int(np.searchsorted(frame["bucket"].values, frame["bucket"].values[-1]))
            if ready:
                yield repeated(frame[:ready])
            held = frame[ready:].reset_index(drop=True)
        if held is not None:
            yield repeated(held)

    def repeated(frame: pd.DataFrame) -> pd.DataFrame:
        ids, starts = frame["id"].to_numpy(), frame["start"].to_numpy()
        row, first, count = later_strings(list(frame["data"]), ids, starts)
        return pd.DataFrame({"id": ids[row], "start": starts[row] + first, "count": count})

    return (texts.select(F.explode(pairs).alias("bucket"), "id", "start", "data")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(compare, "id long, start long, count int"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts as bytes without what the corpus held before: ``doc_id``, ``n_bytes``, ``kept``, ``n_spans``.

    A byte goes if a 100-byte string that covers it also starts earlier: in a
    document with a smaller id, or before in the same text.  Strings are judged
    on the input.  NULL texts are empty, a NULL id is the smallest, and rows
    that share an id are one document whose repetitions of itself stay.

    Texts are parsed in phrases at rolling-hash triggers.  Whole phrases that
    repeat are settled by the dictionary; only the rest is compared string by
    string in suffix order.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    folder = new_run_dir(spark, "phrases")
    dictionary(parse(texts)).write.parquet(folder)
    found = spark.read.schema(FOUND).parquet(folder)
    spans = (found.where("again").select("id", "start", "count").union(shared_strings(found, texts))
             .groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("spans")))

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), 500):
                rows = []
                for row in frame[first:first + 500].itertuples(index=False):
                    data = row.text.encode("utf-8", "surrogatepass")
                    kept, done, runs = [], 0, 0
                    for start, count in sorted((x["start"], x["count"]) for x in (row.spans if row.spans is not None else [])):
                        if start > done or not runs:
                            kept.append(data[done:start])
                            runs += 1
                        done = max(done, start + count + LENGTH - 1)
                    rows.append((row.id, len(data), b"".join([*kept, data[done:]]), runs))
                yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "kept", "n_spans"])

    return (texts.join(spans, "id", "left").select("id", "text", "spans")
            .mapInPandas(remove, "doc_id long, n_bytes long, kept binary, n_spans long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def repeats_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated strings leaves of the stored documents."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
