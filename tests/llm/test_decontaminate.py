"""Benchmark questions in documents, against a plain Python version of the rules, on texts made up for the test."""

import random
import re
from collections import defaultdict

from tasadora.llm import decontaminate
from tests.llm.test_operators import prose


def words_of(text):
    joined = re.sub(r"(?<=\d)[.,:/](?=\d)", "_", text or "")
    return re.sub(r"[\W]+", " ", joined).split()


def shape_of(words, lowered):
    words = [w.lower() for w in words] if lowered else words
    shape = ["0" if re.search(r"\d", w) else w for w in words]
    shape = ["%" if k and shape[k - 1] == "0" and w in decontaminate.UNITS else w for k, w in enumerate(shape)]
    return shape if lowered else ["^" if w[0].isupper() else w for w in shape]


def plain_matches(text, asked):
    """Covered words and exactness by the documented rules, for questions whose values stay one to one."""
    doc, question = words_of(text), words_of(asked)
    covered, exact, whole = set(), False, len(question) >= 4 and any(
        [w.lower() for w in doc[i:i + len(question)]] == [w.lower() for w in question] for i in range(len(doc)))
    places, known = defaultdict(set), False
    for lowered in (False, True):
        a, b = shape_of(doc, lowered), shape_of(question, lowered)
        for j in range(len(b) - 7):
            if sum(x not in ("0", "%", "^") for x in b[j:j + 8]) >= 4:
                known = True
                for i in range(len(a) - 7):
                    if a[i:i + 8] == b[j:j + 8]:
                        places[i - j].add(j)
    for shift, at in places.items():
        own = {k for j in at for k in range(j, j + 8)}
        covered |= own
        exact |= len(own) >= len(question) / 2 and all(doc[k + shift].lower() == question[k].lower() for k in own)
    if not known:
        return (len(question), True) if whole else None
    return (len(covered), exact) if covered and len(covered) >= len(question) / 2 else None


def test_matches_agree_with_plain_python(spark):
    draw = random.Random(4)
    questions = [f"{prose(k, 5)} Anna buys {k + 3} kg of {prose(k + 50, draw.randint(1, 12))} for {k + 20} coins" for k in range(12)]
    questions += ["who was the first king of it", "what is 12 + 15 + 18 + 21 + 24 + 27", "add 12 and 15 and 18 and 21 and 24 and 27 and", "why so"]
    docs = []
    for k, asked in enumerate(questions):
        docs += [f"{prose(k, 30)} {asked} {prose(k + 1, 9)}", asked.upper(), asked.replace("Anna", "Maria"),
                 re.sub(r"\d+", lambda m: str(int(m[0]) + 100), asked), " ".join(asked.split()[:6]), f"{asked} and more {asked}",
                 asked.replace(" ", " , "), " ".join(asked.split()[3:])]
    docs += ["", None, " . ", prose(9, 3000)]
    expected = {(i, j): found for i, text in enumerate(docs) for j, asked in enumerate(questions) if (found := plain_matches(text, asked))}
    found = decontaminate.contaminated(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(questions)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (r.matched_words, r.exact) for r in found.collect()} == expected
    assert expected[0, 0][1] and expected[8 * 12, 12] == (7, True) and (8 * 14, 14) in expected and expected[8 * 14, 14][1]


def test_each_row_is_judged_by_its_own_text(spark):
    asked = "the seven small boats left the old harbour before the storm came over the hills"
    bench = spark.createDataFrame([(1, asked)], "item_id long, text string")
    rows = [(None, asked), (None, prose(1, 40)), (None, None), (5, asked.upper()), (5, prose(2, 40)), (6, asked)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    kept = decontaminate.drop_contaminated(docs, bench)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {rows[1], rows[2], rows[4]} and kept.columns == docs.columns


def test_hits_hold_only_the_words_of_their_window(spark):
    asked = prose(5, 30)
    docs = spark.createDataFrame([(1, prose(6, 500) + " " + asked)], "doc_id long, text string")
    questions = decontaminate.benchmark_questions(spark.createDataFrame([(7, asked)], "item_id long, text string"))
    texts = docs.selectExpr("doc_id", "0L AS text_hash", "text AS plain", "split(text, ' ') AS words")
    hits = decontaminate.window_hits(texts, decontaminate.benchmark_windows(questions))
    assert hits.columns == ["doc_id", "text_hash", "item", "shift", "hit"]
    assert {len(r.hit.words) for r in hits.collect()} == {decontaminate.WINDOW}
