"""SentencePiece encoding and decoding with one Viterbi pass over all distinct words."""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .columns import id_as_text

SPACE = "▁"
#: A word with the spaces before it; a line break; spaces before a line break or the end.
WORD = re.compile(r" *[^ \n]+|\n| +")
#: Characters of texts whose words are encoded together; a longer text stands alone.
GROUP_CHARS = 8_000_000
#: Encoded words a task remembers; beyond that it starts anew.
MAX_WORDS = 400_000
#: Pairs of pieces a task remembers.
MAX_PAIRS = 1_000_000


class Pieces:
    """The pieces of a SentencePiece model with their scores, and how each id is spelled in bytes."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        self.bytes_of: list[bytes] = [b""] * size
        self.byte_ids: dict[int, int] = {}
        self.ids: dict[str, int] = {}
        for k in range(size):
            piece = source.id_to_piece(k)
            if source.is_byte(k):
                self.byte_ids[int(piece[1:-1], 16)] = k
                self.bytes_of[k] = bytes([int(piece[1:-1], 16)])
            elif not (source.is_control(k) or source.is_unknown(k) or source.is_unused(k)):
                self.ids[piece] = k
                self.bytes_of[k] = piece.replace(SPACE, " ").encode()
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte pieces, so texts could not be restored")
        if any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", p) for p in self.ids):
            raise ValueError("the model has pieces that cross words")
        scores = {p: source.get_score(k) for p, k in self.ids.items()}
        #: Merge ranks, where the model has these instead of log probabilities.
        self.ranks = scores if all(x == int(x) for x in scores.values()) else {}
        if self.ranks:
            scores = dict.fromkeys(scores, 0.0)
        self.fallback = min(scores.values()) - 10
        #: Scores of all pieces and of what begins one; the latter can only grow on.
        self.steps = {p[:k]: -math.inf for p in scores for k in range(1, len(p))} | scores
        #: Whether two pieces may follow each other, for the pairs met so far.
        self.pairs: dict[tuple[str, str], bool] = {}
        #: Ids of words as text has them, with spaces for marks, as the bytes of 32-bit numbers.
        self.known: dict[str, bytes] = {}

    def spell(self, text: str) -> list[int]:
        return [self.byte_ids[b] for b in text.encode("utf-8", "surrogatepass")]

    def merged(self, text: str) -> list[str]:
        """The pieces that merging leaves of a short text: best rank first, then leftmost."""
        rank, none = self.ranks.get, -math.inf
        parts = list(text)
        ranks = [rank(a + b, none) for a, b in pairwise(parts)]
        while ranks and (top := max(ranks)) > none:
            k = ranks.index(top)
            parts[k] += parts.pop(k + 1)
            del ranks[k]
            if k:
                ranks[k - 1] = rank(parts[k - 1] + parts[k], none)
            if k < len(ranks):
                ranks[k] = rank(parts[k] + parts[k + 1], none)
        return parts

    def follows(self, left: str, right: str) -> bool:
        """Whether merging keeps the border between two pieces (``left`` is empty at the start of a word)."""
        if len(self.pairs) > MAX_PAIRS:
            self.pairs.clear()
        kept = self.pairs[left, right] = self.merged(left + right) == [x for x in (left, right) if x]
        return kept

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """The best pieces of each word, by their summed scores.

        Sorted words are the depth-first order of their trie.  The forward
        scores of the path to the current node are kept, so a word only pays
        for the characters after the prefix it shares with the word before.
        Of equal sums the one with the longest last piece wins.  A character
        without a piece is spelled in bytes.

        In a model of merges all pieces score alike, but a piece may only
        follow one from which merging would keep it apart.  Merges on the two
        sides of a kept border don't affect each other, so exactly one path
        has such borders only: the result of merging the whole word.
        """
        step, fallback, found, before = self.steps.get, self.fallback, {}, ""
        merges, pair = bool(self.ranks), self.pairs.get
        room = max(map(len, words), default=0) + 1
        best, came, last = [0.0] * room, [0] * room, [""] * room
        open_: list[list[int]] = [[0]] * room  # for each place, where pieces that may still grow began
        for word in sorted(words):
            shared = 0
            for x, y in zip(word, before, strict=False):
                if x != y:
                    break
                shared += 1
            for end in range(shared + 1, len(word) + 1):
                top, start, piece = best[end - 1] + fallback, -1, word[end - 1]
                growing = []
                for k in open_[end - 1]:
                    part = word[k:end]
                    score = step(part)
                    if score is not None:
                        growing.append(k)
                        if best[k] + score > top:
                            if merges:
                                kept = pair((last[k], part))
                                if not (self.follows(last[k], part) if kept is None else kept):
                                    continue
                            top, start, piece = best[k] + score, k, part
                growing.append(end)
                best[end], came[end], last[end], open_[end] = top, start, piece, growing
            ids: list[int] = []
            end = len(word)
            while end:
                start = came[end]
                if start >= 0:
                    ids.append(self.ids[last[end]])
                    end = start
                else:
                    end -= 1
                    ids += reversed(self.spell(word[end]))
            found[word] = ids[::-1]
            before = word
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text; new distinct words of all texts are encoded together."""
        split = [[WORD.findall(x) for x in f" {text}".split(SPACE)] if text else [] for text in texts]
        if len(self.known) > MAX_WORDS:
            self.known = {}
        known = self.known
        new = {w.replace(" ", SPACE): w for w in set().union(*chain.from_iterable(split)) if w not in known}
        for marked, ids in self.encode_words(list(new)).items():
            known[new[marked]] = array("i", ids).tobytes()
        # A mark that the text itself holds is spelled in bytes, so it does not come back as a space.
        mark = np.array(self.spell(SPACE), np.int32).tobytes()
        return [np.frombuffer(mark.join([b"".join(map(known.__getitem__, words)) for words in parts]), np.int32)
                for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def grouped(texts: pd.Series, limit: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of at most ``limit`` characters or a single text."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def encode_texts(docs: DataFrame, model: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """The rows with a column of piece ids for the whole text; NULL and empty texts get an empty list.

    The model file (under a megabyte) is read once and sent to the tasks.
    """
    with open(model or default_model(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = Pieces(shared.value)
        for batch in batches:
            yield pd.Series([x for group in grouped(batch) for x in pieces.encode(group)], dtype=object)

    return docs.withColumn(ids, encode(text))


def decode_texts(tokens: DataFrame, model: str | None = None, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """The rows with the text that their ids spell; NULL ids give an empty text."""
    with open(model or default_model(), "rb") as file:
        shared = tokens.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = Pieces(shared.value)
        for batch in batches:
            yield pd.Series(["" if x is None else pieces.decode(x) for x in batch], dtype=object)

    return tokens.withColumn(text, decode(ids))


def encode_and_restore(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``token_ids`` of the whole text, and whether decoding them gives the text back.

    One task does both, so ids are checked where they are made.
    """
    with open(model or default_model(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(shared.value)
        for frame in frames:
            done = 0
            for group in grouped(frame["text"]):
                ids = pieces.encode(group)
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"][done:done + len(group)].values, "token_ids": ids,
                    "restored": [pieces.decode(x) == text for x, text in zip(ids, group, strict=True)]})
                done += len(group)

    return (docs.select(id_as_text("doc_id"), "text")
            .mapInPandas(run, "doc_id string, token_ids array<int>, restored boolean")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of the stored documents, and whether decoding them restores the text."""
    return encode_and_restore(read_table(spark, root, "documents")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "restored")
