"""Token counts for the sections of documents that are encoded as a whole."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .columns import id_as_text

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of white space as long as the encoder takes in one piece; longer runs are encoded in parts.
GAP = re.compile(r"\s{100000}")


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class SectionCounter:
    """Encodes whole texts and gives every token to one of the text's sections."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.width = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self.width[rank] = len(token)

    def encode(self, text: str) -> list[int]:
        cuts = [0, *(found.end() for found in GAP.finditer(text)), len(text)]
        return [x for a, b in zip(cuts, cuts[1:], strict=False) for x in self.encoding.encode_ordinary(text[a:b])]

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First code point of each line, and the tokens it gets.

        A line reaches up to and including its line break.  Tokens spell the
        text byte by byte, so summed token lengths are their places.  A token
        on a border goes to the line that holds most of it, of equal parts to
        the earlier one.
        """
        data = text.encode("utf-8", "surrogatepass")
        raw = np.frombuffer(data, np.uint8)
        starts = np.concatenate([[0], np.flatnonzero(raw[:-1] == 10) + 1])
        ends = np.cumsum(self.width[self.encode(text)])
        begins = np.concatenate([[0], ends[:-1]])
        own = np.searchsorted(starts, begins, "right") - 1
        last = np.searchsorted(starts, ends - 1, "right") - 1
        borders = np.append(starts, len(raw))
        for k in np.flatnonzero(own != last).tolist():
            lines = np.arange(own[k], last[k] + 1)
            own[k] = lines[np.argmax(np.minimum(borders[lines + 1], ends[k]) - np.maximum(borders[lines], begins[k]))]
        points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        return points[starts], np.bincount(own, minlength=len(starts))


def section_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """One row per line of each text: ``doc_id``, ``section`` from 0, ``start``, ``n_tokens``.

    Each text is encoded once, so the counts of a document add up to its own
    count.  NULL and empty texts have no sections.  The rank file (about a
    megabyte) is read once and sent to the tasks.
    """
    with open(ranks or default_ranks(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = SectionCounter(shared.value)
        for frame in frames:
            for first in range(0, len(frame), 1000):
                part = frame[first:first + 1000]
                rows = [(k, *counter.count(x)) for k, x in enumerate(part["text"]) if x]
                if not rows:
                    continue
                sizes = [len(x[1]) for x in rows]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].take([x[0] for x in rows]).repeat(sizes).values,
                    "section": np.concatenate([np.arange(n) for n in sizes]),
                    "start": np.concatenate([x[1] for x in rows]),
                    "n_tokens": np.concatenate([x[2] for x in rows])})

    return (docs.select(id_as_text("doc_id"), "text")
            .mapInPandas(run, "doc_id string, section long, start long, n_tokens long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def document_section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens in each line of the stored documents."""
    return section_tokens(read_table(spark, root, "documents"))
