"""The language of a text: first its family, then the language within the family.

Distant languages differ in most of their letter sequences, close relatives in
few.  So one classifier tells families apart and others, trained on relatives
only, tell the languages of a family apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.shipping import ship_package
from ..sources.tables import read_table
from .columns import id_as_text

#: Families by language code; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is fo af fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk tt",
    "indo-aryan": "hi ur bn mr gu pa ne",
    "dravidian": "ta te kn ml",
    "semitic": "ar he mt am",
    "austronesian": "id ms tl jv",
    "sinitic": "zh yue",
}

#: Texts to learn from, split evenly among the languages.
SAMPLE = 2000
FEATURES = 1 << 12
#: Bytes of a text whose letter sequences are counted at a time.
BLOCK = 1 << 20
UNKNOWN = "und"

#: Of ASCII only letters stay, as they come in lower case; all else is a gap.
LETTER_BYTES = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def letter_profile(text: str) -> np.ndarray:
    """Square roots of the shares of all sequences of two to four bytes, by hash bucket; a vector of length one."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass").translate(LETTER_BYTES), np.uint8)
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(data), BLOCK):
        part = data[at:at + BLOCK + 3].astype(np.uint32)
        codes = part
        for k in range(1, 4):
            codes = codes[:len(part) - k] * np.uint32(0x01000193) ^ part[k:]
            own = codes[:BLOCK] * np.uint32(0x9E3779B1) >> np.uint32(20)
            counts += np.bincount(own, minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


class Separator:
    """Linear support vector machines, one for each pair of classes; the class that wins most pairs holds."""

    def __init__(self, rows: np.ndarray, labels: list[str]):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        own = np.array([self.classes.index(x) for x in labels])
        self.planes = np.array([support_plane(rows[at], np.where(own[at] == a, 1.0, -1.0)) for a, b in self.pairs
                                for at in [np.flatnonzero((own == a) | (own == b))]], np.float32)

    def classify(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each row's class, and how sure that is, from 0 to 1."""
        votes = np.zeros((len(rows), len(self.classes)))
        weakest = np.full(votes.shape, np.inf)
        if self.pairs:
            margins = with_constant(rows) @ self.planes.T
            for k, (a, b) in enumerate(self.pairs):
                for winner, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                    votes[:, winner] += (margin > 0) + np.tanh(margin) / (4 * len(self.classes))
                    weakest[:, winner] = np.minimum(weakest[:, winner], margin)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-2 * weakest[np.arange(len(rows)), best]))


def with_constant(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1), np.float32)])


def support_plane(rows: np.ndarray, sides: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """The weights of a linear support vector machine with squared hinge loss, by dual coordinate descent.

    Both sides weigh the same, however many rows they have.
    """
    rows = with_constant(rows)
    share = np.where(sides > 0, (sides > 0).mean(), (sides < 0).mean())
    slack = share / cost
    scale = (rows ** 2).sum(axis=1) + slack
    pull, plane = np.zeros(len(rows)), np.zeros(rows.shape[1])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)).tolist():
            new = max(0.0, pull[i] - (sides[i] * float(rows[i] @ plane) - 1 + slack[i] * pull[i]) / scale[i])
            if new != pull[i]:
                plane += (new - pull[i]) * sides[i] * rows[i]
                pull[i] = new
    return plane


class LanguageModel:
    """A separator for families and one for the languages of each family."""

    def __init__(self, rows: np.ndarray, langs: list[str], families: dict[str, str] | None = None):
        known = {lang: name for name, members in (families or FAMILIES).items() for lang in members.split()}
        own = [known.get(lang, f"only {lang}") for lang in langs]
        self.families = Separator(rows, own) if langs else None
        self.members = {name: Separator(rows[at], [langs[i] for i in at]) for name in set(own)
                        for at in [[i for i, x in enumerate(own) if x == name]]}

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's language and a score from 0 to 1, the less sure one of both steps."""
        langs, scores = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
        if self.families is None:
            return langs, scores
        family, sure = self.families.classify(rows)
        for k in np.unique(family).tolist():
            at = np.flatnonzero(family == k)
            members = self.members[self.families.classes[k]]
            best, within = members.classify(rows[at])
            langs[at] = np.array(members.classes, object)[best]
            scores[at] = np.minimum(sure[at], within)
        return langs, scores


def learn_languages(labelled: DataFrame, sample: int = SAMPLE, families: dict[str, str] | None = None) -> LanguageModel:
    """A model of the languages in ``lang``, from ``sample`` texts at most, the same at every run.

    Only letter profiles of the sample (16 KB each) and one count for each
    language reach the driver.  Rows without a language, text or id are left out;
    of rows with the same id and language one is used.
    """
    ship_package(labelled.sparkSession)
    usable = labelled.where("doc_id is not null and lang is not null").where(has_letter("text"))
    counts = {row.lang: row.n for row in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel(np.zeros((0, FEATURES), np.float32), [], families)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / len(counts) / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20)

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: letter_profile(x).tobytes())

    rows = (usable.where(drawn).groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
            .select("doc_id", "lang", profile("text").alias("profile")).collect())
    rows.sort(key=lambda row: (row.lang, row.doc_id))
    profiles = np.array([np.frombuffer(row.profile, np.float32) for row in rows]).reshape(-1, FEATURES)
    return LanguageModel(profiles, [row.lang for row in rows], families)


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from the whole text alone.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """
    ship_package(docs.sparkSession)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame[at:at + 1000]
                langs, scores = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                known = np.flatnonzero(part["text"].notna())
                if len(known):
                    langs[known], scores[known] = model.predict(np.array([letter_profile(x) for x in part["text"].iloc[known]]))
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": langs, "score": scores})

    return (docs.select(id_as_text("doc_id"), F.when(has_letter("text"), F.col("text")).alias("text"))
            .mapInPandas(predict, "doc_id string, lang_pred string, score double")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def held_out(doc_id: str, folds: int = 4, fold: int = 2) -> Column:
    """Whether a row is kept out of training, by a checksum of its id; rows without an id are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every stored document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    model = learn_languages(docs.where(~held_out("doc_id")))
    return (identify_languages(docs, model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"))
