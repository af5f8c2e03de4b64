"""Phrases against a plain Python version, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tasadora.llm import collocations


def plain_collocations(rows, least, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang] += len(words)
            counts.update((lang, words[i:i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    known = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    parts = {(lang, p[i:i + m]) for (lang, p), a in known.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
             if 100 * a >= 80 * counts[lang, p[i:i + m]]}
    found = {}
    for (lang, p), a in known.items():
        if (lang, p) not in parts:
            sides = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(sides))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, k + 1, p.decode(), -a, left, right, total[lang], -score)
            for lang, rows in found.items() for k, (score, a, p, left, right) in enumerate(sorted(rows)[:top])}


def made_up_rows():
    draw = random.Random(8)
    vocabulary = ["Ab", "b", "ñu", "É", "can't", "\x85x", "日本", "de", "la", "of"]
    rows = [(" ".join(draw.choices(vocabulary, range(1, 11), k=draw.randint(0, 60))).replace(" b ", draw.choice([" b. ", "\tb\n", "  "])),
             draw.choice(["en", "es", None])) for _ in range(400)]
    return rows + [(None, "en"), ("", "de"), ("...", None), ("new york city " * 500, "en"), (rows[0][0], rows[0][1])] * 2


@pytest.mark.parametrize("limits", [{}, {"COUNTED": 300, "BLOCK": 200, "GROUP": 300, "COMMON": 2, "SMALL": 2}])
def test_phrases_match_plain_python(spark, monkeypatch, limits):
    """Also with small blocks, where common leading words are split up."""
    for name, value in limits.items():
        monkeypatch.setattr(collocations, name, value)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, word string, n long")
    for top in (2000, 7):
        found = collocations.collocations(docs, least=12, top=top)
        assert {tuple(r) for r in found.collect()} == plain_collocations(rows, 12, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_texts_without_frequent_phrases(spark):
    """Most groups of suffixes then yield nothing."""
    docs = spark.createDataFrame([(" ".join(f"w{k}x{j}" for j in range(90)), "en") for k in range(50)], "text string, lang string")
    assert collocations.collocations(docs).count() == 0


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_long_pieces_come_in_parts(monkeypatch):
    text = "one two three four five " * 40
    whole = collocations.Block(*zip_spans(text), ["en"])
    monkeypatch.setattr(collocations, "LONG", 30)
    parts = collocations.Block(*zip_spans(text), ["en"])
    assert sorted(map(tuple, whole.suffixes())) == sorted(map(tuple, parts.suffixes())) and len(whole.places) == 200
    assert len(parts.words) > len(whole.words)


def zip_spans(text):
    found = list(collocations.pieces(text))
    return [w for words, _ in found for w in words], [(len(words), own, 0) for words, own in found]


@pytest.mark.parametrize("small", [1, 4096])
def test_equal_parts_are_counts(monkeypatch, small):
    monkeypatch.setattr(collocations, "SMALL", small)
    words = np.array([[1, 2, 3, 4]] * 3 + [[1, 2, 3, 5]] * 2 + [[1, 9, 0, 0], [7, 0, 0, 0]], np.uint64)
    phrases, counts = collocations.frequent_phrases(words, np.array([1, 1, 2, 1, 1, 5, 9], np.uint32), 2, 4)
    assert {tuple(map(int, p)): n for p, n in zip(phrases, counts)} == {(1, 2): 6, (1, 2, 3): 6, (1, 2, 3, 4): 4, (1, 9): 5}
