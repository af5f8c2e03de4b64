"""Personal data in text: fixed patterns with checks, and a trained tagger for what they miss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .columns import id_as_text
from .tagger import PAD, Tagger, classes_of

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Phone numbers without a country code: an area code in brackets or after a 0, or groups of 3, 3 and 4 digits.
NATIONAL = re.compile(r"(?<![0-9+])(?:(?:\([0-9]{2,5}\)|0[0-9]{1,4})(?:[\x20./-]{0,2}[0-9]{2,8}){1,4}"
                      r"|[0-9]{3}([\x20.-])[0-9]{3}\1[0-9]{4})(?![0-9])")
DATE = re.compile(r"[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])")
#: Labelled windows the tagger is trained on, at most; taken by hash from all documents.
TRAINING_WINDOWS = 3000
TRAINING_WIDTH = 96

Span = tuple[int, int, int]  # start, end, kind


def luhn(digits: str) -> bool:
    total = 0
    for k, x in enumerate(map(int, reversed(digits))):
        x *= 1 + k % 2
        total += x - 9 * (x > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` so that long runs of letters cost nothing extra."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def fits(value: str, kind: int) -> bool:
    """The check of an ip, card or international phone number."""
    if kind == 1:
        return all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in value.split(".")))
    digits = "".join(filter(str.isdigit, value))
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that match a pattern and pass its check, and those that fail the check."""
    good = [(a, b, 0) for a, b in emails(text)]
    bad = []
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        for found in pattern.finditer(text):
            (good if fits(found[0], kind) else bad).append((*found.span(), kind))
    return sorted(good, key=lambda s: (s[0], s[2])), bad


def tagged_spans(text: str, tags: np.ndarray, taken: list[Span]) -> list[Span]:
    """Runs of one tag that pass the check of their kind and lie apart from the accepted pattern spans."""
    if not tags.any():
        return []
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    busy = np.zeros(len(text) + 1, bool)
    for start, end, _ in taken:
        busy[start:end] = True
    added = []
    for start, end in zip(edges.tolist(), edges[1:].tolist(), strict=False):
        if not tags[start]:
            continue
        kind, value = int(tags[start]) - 1, text[start:end]
        if kind == 3:  # the whole number, also where the tagger missed its ends
            places = [x.span() for x in NATIONAL.finditer(text, max(0, start - 16), end + 16)
                      if x.start() < end and x.end() > start and not DATE.match(x[0])
                      and 7 <= sum(map(str.isdigit, x[0])) <= 15]
        else:
            place = start + len(value) - len(value.lstrip()), end - len(value) + len(value.rstrip())
            value = value.strip()
            right = ("@" in value[1:-1] if kind == 0 else bool(IP.fullmatch(value)) and fits(value, 1) if kind == 1
                     else fits(value, 2))
            places = [place] if right else []
        for start, end in places:
            if not busy[max(0, start - 1):end + 1].any():
                added.append((start, end, kind))
                busy[start:end] = True
    return added


def national(number: str) -> str:
    """An international phone number as it may be written within its country."""
    digits = "".join(filter(str.isdigit, number))[-9:]
    area, first, last = digits[:-7], digits[-7:-4], digits[-4:]
    return (f"({area}0) {first}-{last}", f"0{area} {first}0 {last}", f"0{area}1.{first}.{last}",
            f"{area}5-{first}-{last}")[int(last) % 4]


def labelled_windows(docs: DataFrame, limit: int = TRAINING_WINDOWS) -> pd.DataFrame:
    """Training windows around pattern spans and elsewhere: ``text`` and the span's place in it.

    Windows with a phone number are offered a second time with the number in a
    national format, which no pattern labels.  Each text offers its windows; those with the smallest hashes are taken, so
    the sample is the same however the table is partitioned.
    """
    def offer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame.text.dropna():
                good, _ = pattern_spans(text)
                for start, end, kind in good[:8]:
                    begin = max(0, start - (start * 7 + end) % (TRAINING_WIDTH // 2))
                    piece = text[begin:begin + TRAINING_WIDTH]
                    others = [s for s in good if s[0] < begin + TRAINING_WIDTH and s[1] > begin and s[:2] != (start, end)]
                    if not others and end - begin <= TRAINING_WIDTH:
                        rows.append((piece, start - begin, end - begin, kind + 1))
                        if kind == 3:
                            number = national(text[start:end])
                            piece = (text[begin:start] + number + text[end:end + TRAINING_WIDTH])[:TRAINING_WIDTH]
                            if start - begin + len(number) <= TRAINING_WIDTH:
                                rows.append((piece, start - begin, start - begin + len(number), kind + 1))
                begin = len(text) // 3
                if not any(s[0] < begin + TRAINING_WIDTH and s[1] > begin for s in good):
                    rows.append((text[begin:begin + TRAINING_WIDTH], 0, 0, 0))
            yield pd.DataFrame(rows, columns=["text", "start", "end", "tag"])

    offered = docs.select("text").mapInPandas(offer, "text string, start int, end int, tag int")
    rank = F.xxhash64("text", "start")
    found = (offered.where("tag > 0").orderBy(rank, "text").limit(limit * 2 // 3)
             .union(offered.where("tag = 0").orderBy(rank, "text").limit(limit // 3)))
    return found.toPandas()


def window_arrays(windows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags of labelled windows, padded to one width."""
    codes = np.full((len(windows), TRAINING_WIDTH), PAD, np.uint8)
    tags = np.zeros((len(windows), TRAINING_WIDTH), np.int64)
    for row, (text, start, end, tag) in enumerate(windows.itertuples(index=False)):
        codes[row, :len(text)] = classes_of(text)
        tags[row, start:end] = tag
    return codes, tags


def train_tagger(docs: DataFrame, limit: int = TRAINING_WINDOWS) -> Tagger:
    """A tagger fitted to the pattern spans of a bounded sample of windows.

    Without any labelled window the tagger finds nothing.
    """
    tagger = Tagger.fresh(len(KINDS) + 1)
    codes, tags = window_arrays(labelled_windows(docs, limit))
    if tags.any():
        tagger.fit(codes, tags)
    else:
        tagger.weights["bias"][0] = 1e4
    return tagger


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2])))


def _with_spans(docs: DataFrame, tagger: Tagger, make: Callable, schema: str, *columns: Column | str) -> DataFrame:
    """Run ``make(row, pattern spans, added spans)`` on every row; texts go through the tagger together."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), 500):
                part = frame[first:first + 500]
                texts = [x or "" for x in part["text"]]
                rows = []
                for row, text, tags in zip(part.itertuples(index=False), texts, shared.value.tag(texts), strict=True):
                    good, _ = pattern_spans(text)
                    rows.append(make(row, good, tagged_spans(text, tags, good)))
                yield pd.DataFrame(rows, columns=[x.split()[0] for x in schema.split(", ")])

    return docs.select(*columns).mapInPandas(run, schema)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Counts and places of personal data in every whole text; NULL texts are empty.

    ``n_*`` and ``base_sha256`` describe the pattern spans, ``spans`` holds
    these and the tagger's additions as ``kind:start:end`` in code points.
    """
    def report(row, good, added):
        counts = [sum(k == kind for _, _, k in good) for kind in range(len(KINDS))]
        return (row.doc_id, *counts,
                hashlib.sha256(written(good).encode()).hexdigest(), written(good + added))

    found = _with_spans(docs, tagger, report, "doc_id string, n_email long, n_ip long, n_card long, n_phone long, "
                       "base_sha256 string, spans string", id_as_text("doc_id"), "text")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span, or overlapping spans together, replaced by its kind in angle brackets."""
    parts, done = [], 0
    for start, end, kind in sorted(spans):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """The same rows with personal data in ``text`` replaced; texts without any are unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for first in range(0, len(texts), 500):
            part = [x or "" for x in texts[first:first + 500]]
            for text, tags in zip(part, shared.value.tag(part), strict=True):
                good, _ = pattern_spans(text)
                out.append(redact(text, good + tagged_spans(text, tags, good)))
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", F.when(F.col("text").isNotNull(), clean("text")))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the stored documents, with a tagger trained on them."""
    docs = read_table(spark, root, "documents")
    return find_personal_data(docs, train_tagger(docs))
