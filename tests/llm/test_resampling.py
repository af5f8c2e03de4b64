"""Importance resampling against a plain Python version, on texts made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasadora.llm import resampling


def plain_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(x.encode()) % 10000 for x in words + [" ".join(p) for p in zip(words, words[1:])]]


def plain_resample(docs, target):
    s = Counter(b for _, t in docs for b in plain_features(t)[1])
    t = Counter(b for x in target for b in plain_features(x)[1])
    s_all, t_all = sum(s.values()), sum(t.values())
    rows = []
    for i, text in docs:
        n, found = plain_features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 10000) / ((s[b] + 1) * (t_all + 10000)))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    rank = {id(r): k + 1 for k, r in enumerate(able[:25 * len(able) // 100])}
    return Counter((*r[:4], rank.get(id(r))) for r in rows)


def made_up_texts():
    draw = random.Random(3)
    vocabulary = ["Ab", "b1", "ñu", "É", "can't", "x_y", "日本", "de", "la", "of"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 60))) for _ in range(300)]
    rows = list(enumerate(texts)) + [(900, None), (901, ""), (902, " \t-- "), (903, "z" * 3000 + " end " * 4000)]
    return rows + [(5000, texts[1] * 3)] * 9


def test_draw_matches_plain_python(spark):
    rows = made_up_texts()
    target = ["la la of", None, "日本 de la Ab"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, rank string, score long")
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == plain_resample(rows, target)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c " * 20)] * 8, "doc_id long, text string")
    found = resampling.resample(docs, docs.select("text")).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2] and len(found) == 8
    assert resampling.resample(docs.where("false"), docs.where("false")).count() == 0


def test_blocks_hold_all_features(monkeypatch):
    text = "one two  three, four five six " * 50
    whole = np.concatenate(list(resampling.feature_buckets(text)))
    monkeypatch.setattr(resampling, "BLOCK", 7)
    parts = np.concatenate(list(resampling.feature_buckets(text)))
    assert sorted(whole) == sorted(parts) and len(whole) == 2 * 300 - 1


@pytest.mark.parametrize("n", [0, 1, 5, 17, 40])
def test_smallest_rows_are_exact_under_ties(spark, n):
    rows = spark.range(40).select((F.col("id") % 3 - 1).alias("a"), (F.col("id") % 5).alias("b"), "id")
    keys = [F.col("a"), F.col("b"), F.col("id")]
    first = [tuple(r) for r in rows.orderBy("a", "b", "id").limit(n).collect()]
    assert sorted(first) == sorted(map(tuple, rows.where(resampling.smallest(rows, keys, n)).collect()))
