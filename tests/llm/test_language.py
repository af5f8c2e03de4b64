"""Language identification: held-out accuracy on stored documents, odd rows, and the classifier itself."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasadora.llm import language
from tasadora.sources.tables import read_table


@pytest.fixture(scope="module")
def predicted(spark, sf001):
    return language.document_languages(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id").toPandas()


def test_held_out_accuracy(predicted):
    unseen = predicted[predicted.held_out]
    assert set(unseen.doc_id) == {i for i in predicted.doc_id if zlib.crc32(str(i).encode()) % 4 == 2}
    right = unseen.lang_pred == unseen.lang
    assert right.mean() > 0.98 and right.groupby(unseen.lang).mean().min() > 0.95
    assert predicted.score.between(0, 1).all() and len(predicted) == predicted.doc_id.nunique()


def test_only_text_decides(spark, sf001):
    """Odd rows; the same text gets the same answer under any id and label."""
    docs = read_table(spark, sf001, "documents")
    model = language.learn_languages(docs, sample=200)
    text = docs.where("lang = 'fr'").orderBy(F.desc("n_chars")).first().text
    rows = [(1, text, "de"), (None, text, None), (2, None, "en"), (3, "", "en"), (4, "12 !? ½ \n", "en"), (4, text * 60, "x"), (5, "日本語", "en")]
    found = language.identify_languages(spark.createDataFrame(
        [(*r, "s", 0.5) for r in rows], "doc_id long, text string, lang string, lang_pred string, score double"), model)
    answers = sorted(((r.doc_id or 0, r.lang_pred) for r in found.collect()))
    assert answers[:-1] == [(0, "fr"), (1, "fr"), (2, "und"), (3, "und"), (4, "fr"), (4, "und")] and answers[-1][1] != "und"


def test_nothing_or_one_language_learned(spark):
    docs = spark.createDataFrame([(1, "uno dos", "es"), (2, "tres", "es"), (3, None, "en")], "doc_id long, text string, lang string")
    nothing = language.identify_languages(docs, language.learn_languages(docs.where("false")))
    assert {(r.lang_pred, r.score) for r in nothing.collect()} == {("und", 0.0)}
    one = language.identify_languages(docs, language.learn_languages(docs))
    assert {(r.doc_id, r.lang_pred, r.score) for r in one.collect()} == {(1, "es", 1.0), (2, "es", 1.0), (3, "und", 0.0)}


def test_profile_of_a_long_text_holds_every_sequence(monkeypatch):
    text = "ñandú y otros pájaros " * 30
    whole = language.letter_profile(text)
    monkeypatch.setattr(language, "BLOCK", 50)
    assert np.allclose(whole, language.letter_profile(text))


def test_relatives_are_told_apart_by_their_own_classifier():
    draw = np.random.default_rng(1)
    centre = {"en": (4, 0, 1), "de": (4, 0, -1), "fr": (-4, 1, 0), "es": (-4, -1, 0), "xx": (0, 9, 0)}
    langs = [lang for lang in centre for _ in range(60)]
    rows = np.array([centre[x] for x in langs]) + draw.normal(0, 0.2, (300, 3))
    model = language.LanguageModel(rows.astype(np.float32), langs)
    assert set(model.families.classes) == {"germanic", "romance", "only xx"}
    assert {k: v.classes for k, v in model.members.items()} == {"germanic": ["de", "en"], "romance": ["es", "fr"], "only xx": ["xx"]}
    assert (model.predict(rows.astype(np.float32))[0] == langs).all()
