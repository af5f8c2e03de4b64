"""SimHash fingerprints against a plain Python version, and which rows a filter keeps; texts are made up."""

import re

import pytest
import xxhash

from tasadora.llm import pii, simhash
from tests.llm.test_operators import prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b a b a b a b", "É Ñ\x85 x\x0by z", prose(1, 500)])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_rows_without_own_id_stay_unless_their_text_is_near(spark):
    a, b, c, d = (prose(k, 60) for k in range(4))
    rows = [(None, a), (None, b), (None, c), (5, d), (5, prose(9, 60)), (6, d), (None, d), (7, prose(10, 60)), (7, prose(10, 60))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string")
    kept = simhash.drop_near_duplicates(docs)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(0, a), (0, b), (0, c), (5, d), (5, prose(9, 60)), (7, prose(10, 60))])
    assert kept.columns == docs.columns


def test_long_runs_of_zeros_are_no_address():
    good, _ = pii.pattern_spans("0" * 5000 + "1.2.3.4 and " + "9" * 5000 + ".1.1.1 and 0.0.0.0")
    assert [kind for *_, kind in good] == [1, 1]
