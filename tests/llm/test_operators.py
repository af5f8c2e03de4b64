"""Corpus operators against plain Python versions, on texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasadora.llm import (decontaminate, main_text, pieces, pii, quality, repeats, shards, simhash, tagger,
                          token_counts, warc)
from tasadora.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, component_id string"
PHONE, CARD = "+44 20 7946 0958", "4111 1111 1111 1111"


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(n))


LONG = prose(1, 900)
#: Odd rows: NULLs, empty and blank texts, repeated rows and ids, a long text, copies, clashing columns.
ROWS = [(1, prose(2, 80)), (2, None), (3, ""), (4, " \n\t "), (5, LONG), (6, LONG + " end"), (7, LONG), (7, LONG),
        (None, "no id " * 60), (8, f"mail a.b@c.example.org or {PHONE}\nthen 10.0.0.1, {CARD}."), (9, "é▁ 日本 😀\n\n\n x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "a" if i else None, len(t or ""), "w", "c") for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def trained():
    """A tagger fitted to invented contact data in invented prose."""
    draw, rows = random.Random(5), []
    for k in range(900):
        kind = k % 3
        span = ["", f"{prose(k, 1)}@{prose(k + 1, 1)}.example.com", f"+{draw.randint(10, 99)} {draw.randint(10**8, 10**9)}"][kind]
        before = prose(k + 2, 12)[:draw.randint(5, 40)] + " "
        rows.append(((before + span + " " + prose(k + 3, 20))[:96], len(before), len(before) + len(span), [0, 1, 4][kind]))
    import pandas as pd
    codes, tags = pii.window_arrays(pd.DataFrame(rows))
    model = tagger.Tagger.fresh(5)
    model.fit(codes[:700], tags[:700], rounds=120)
    return model, codes[700:], tags[700:]


def test_text_measures_match_plain_python(docs):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        count, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i, x in enumerate(zip(words, words[1:], words[2:])):
            if count[x] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))
    extra = [(20, "a b c a b c\na b\na b\n"), (21, "x x x x"), (22, "x x x"), (23, "# $a <b>|&%*")]
    rows = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(extra, "doc_id long, text string"))
    found = Counter(tuple(r) for r in quality.text_measures(rows).collect())
    assert found == Counter((i, *expected(t)) for i, t in ROWS + extra)


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "All rights reserved by the example press, 2020."
    rows = [(k, f"{prose(k, 70)}\n{notice}", "h") for k in range(30)]
    rows += [(100 + k, LONG, "h") for k in range(30)] + [(200, "\n".join([notice] * 9), "h"), (201, notice + "\n" + prose(9, 70), "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality.apply_quality_rules(docs).collect()}
    assert set(kept) == {r[0] for r in rows} - {200}
    assert kept[3] == prose(3, 70) and kept[100] == LONG and notice in kept[201]


def test_notices_longer_than_all_other_lines_go(spark):
    notices = [prose(80 + k, 60) for k in range(3)]
    rows = [(k, "\n".join([*notices, *(prose(1000 * j + k, 12) for j in range(1, 30))]), "h") for k in range(30)]
    rows += [(100 + k, "\n".join([*notices, prose(k, 9)]), "h") for k in range(5)] + [(200 + k, LONG, "h") for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality.apply_quality_rules(docs).collect()}
    assert set(kept) == {*range(30), *range(200, 230)} and kept[200] == LONG
    assert kept[3].split("\n") == rows[3][1].split("\n")[3:]


def test_verdicts_do_not_depend_on_the_size_of_a_source(spark):
    def kept_lines(n):
        rows = [(k, "\n".join([prose(k, 60), *["Read on."] * (k % 40 == 0), *["All rights reserved."] * (k % 2)]), "h") for k in range(n)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return {r.doc_id: r.text.split("\n")[1:] for r in quality.apply_quality_rules(docs).collect()}
    small, large = kept_lines(100), kept_lines(1000)
    assert len(large) == 1000 and small == {k: large[k] for k in range(100)}
    assert large[40] == ["Read on."] and large[41] == []


def test_simhash_groups_match_all_pairs(spark, docs):
    texts = [prose(k % 40, 60 + k % 3) for k in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(
        docs.select(F.col("doc_id") + 1000, "text"))
    found = simhash.near_duplicate_groups(rows).collect()
    prints = np.array([int(r.fingerprint, 16) for r in found], np.uint64)
    least = np.array([2**60 if r.doc_id is None else r.doc_id for r in found])
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    while True:
        lower = np.where(near, least, 2**60).min(1)
        if (lower == least).all():
            break
        least = lower
    assert [r.component_id if r.component_id is not None else 2**60 for r in found] == least.tolist()


def test_large_buckets_are_compared_in_parts(spark):
    prints = [0b111 << k for k in range(60)] + [1 << k for k in range(60)]
    df = spark.createDataFrame([(x,) for x in prints], "fp long")
    from tasadora.operators.components import connected_components
    whole = connected_components(simhash.fingerprint_links(df), "a", "b")
    parts = connected_components(simhash.fingerprint_links(df, part=5), "a", "b")
    assert set(map(tuple, whole.collect())) == set(map(tuple, parts.collect())) and whole.count() == 120


def test_bit_planes_count_distances():
    draw = np.random.default_rng(0)
    x = np.bitwise_and.reduce(draw.integers(0, 2**63, (4, 3000), dtype=np.uint64))
    for radius in (0, 1, 2, 3, 6):
        assert (simhash.within(x, radius) == (np.bitwise_count(x) <= radius)).all()


def test_changed_questions_are_found(spark):
    asked = "If Anna buys 12 apples for 30 cents and gives 5 of them to Ben how many apples does Anna keep"
    changed = asked.replace("Anna", "Mila").replace("12", "17").replace("Ben", "Tom")
    mixed = changed.replace("Mila keep", "Zoe keep")
    bench = spark.createDataFrame([(1, asked), (2, None), (3, "too short"), (None, prose(50, 20))], "item_id long, text string")
    rows = [(1, f"{prose(3, 30)} {asked}. {prose(4, 30)}"), (2, f"{prose(5, 9)} {changed}?"), (3, prose(6, 200)),
            (4, None), (5, f"{prose(7, 9)} {mixed}"), (6, prose(50, 20)), (6, prose(50, 20))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.exact for r in decontaminate.contaminated(docs, bench).collect()}
    assert found[1, 1] and found[2, 1] is False and found[6, None]
    assert not {3, 4} & {k[0] for k in found}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()} >= {3, 4}


def test_questions_in_other_letter_case_are_found(spark):
    asked = "When Anna Maria Bell left Port Royal for New Haven on Monday Captain Low counted 12 crates of dry tea"
    bench = spark.createDataFrame([(1, asked)], "item_id long, text string")
    rows = [(1, f"{prose(3, 30)} {asked}".upper()), (2, f"{prose(4, 30)} {asked}".lower()), (3, prose(5, 50).upper()),
            (4, asked.upper().replace("12", "15"))]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.exact, r.matched_words) for r in found} == {(1, True, 20), (2, True, 20), (4, False, 20)}


def test_one_odd_value_does_not_hide_a_question(spark):
    names = "De " + prose(60, 14) + " De " + prose(61, 14)
    sums = "a farmer puts 3 red hens and 5 brown hens into one barn how many hens are there now"
    bench = spark.createDataFrame([(1, names), (2, sums)], "item_id long, text string")
    rows = [(1, names.replace(" De ", " La ")), (2, sums.replace("3", "4").replace("5", "4")), (3, names.replace("De ", "La ", 1))]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in found} == {(1, 1, False), (2, 2, False), (3, 1, False)}


def test_patterns_follow_their_checks():
    good, bad = pii.pattern_spans(f"x.y@a.example.com 1.2.3.4 1.2.3.400 or {CARD} or 4111111111111112 {PHONE} a@b")
    assert pii.written(good) == "email:0:17,ip:18:25,card:39:58,phone:79:95"
    assert bad
    assert pii.pattern_spans("a" * 300_000 + "@" * 1000)[0] == []


def test_tagger_slopes_and_held_out_accuracy(trained):
    model, codes, tags = trained
    found = model.decode(np.ascontiguousarray(codes.T)).T
    assert (found == tags).mean() > 0.98 and (found == tags)[tags > 0].mean() > 0.9
    exact = tagger.Tagger({k: v.astype(np.float64) for k, v in tagger.Tagger.fresh(5).weights.items()})
    few, right = np.ascontiguousarray(codes[:3, :9].T), np.ascontiguousarray(tags[:3, :9].T)
    _, slopes = exact.loss_and_slopes(few, right)
    for name in ("loop_ahead", "out_back", "steps", "bias"):
        place = (1,) * exact.weights[name].ndim
        losses = []
        for change in (1e-3, -2e-3):
            exact.weights[name][place] += change
            losses.append(exact.loss_and_slopes(few, right)[0])
        exact.weights[name][place] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(slopes[name][place], abs=1e-3)


def test_personal_data_is_found_and_redacted(docs, trained):
    found = {r.doc_id: r for r in pii.find_personal_data(docs, trained[0]).collect()}
    assert (found[8].n_email, found[8].n_ip, found[8].n_card, found[8].n_phone) == (1, 1, 1, 1)
    assert found[2].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r.text for r in pii.redact_personal_data(docs, trained[0]).collect()}
    assert clean[8] == "mail <EMAIL> or <PHONE>\nthen <IP>, <CARD>." and clean[5] == LONG and clean[2] is None


def test_national_phone_numbers_are_found(spark):
    """All contact data here is made up for the test."""
    draw = random.Random(8)
    known = [f"{prose(k, 20)} {prose(k, 1)}@{prose(k, 1)}.example.com {prose(k + 1, 25)} +{draw.randint(10, 99)} "
             f"{draw.randint(10, 99)} {draw.randint(1000, 9999)} {draw.randint(1000, 9999)} {prose(k + 2, 40)}" for k in range(600)]
    model = pii.train_tagger(spark.createDataFrame([(x,) for x in known], "text string"))
    numbers = ["(212) 555-0187", "020 7946 0958", "0171.555.0199"]
    held_out = [(k, f"{prose(900 + k, 30)} {numbers[k % 3]} {prose(950 + k, 30)}") for k in range(30)]
    others = [(100 + k, f"{prose(k, 30)} {x} {prose(k, 9)}") for k, x in enumerate(["01-02-2020", "4111111111111112", "1.2.3.400"])]
    docs = spark.createDataFrame(held_out + others, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.redact_personal_data(docs, model).collect()}
    assert sum(clean[k] == x.replace(numbers[k % 3], "<PHONE>") for k, x in held_out) >= 27
    assert all(clean[k] == x for k, x in others)


def test_pieces_are_the_best_and_restore_the_text(docs):
    with open(pieces.default_model(), "rb") as file:
        model = pieces.Pieces(file.read())

    def best(word):
        parts = list(word)
        while merges := [(model.ranks[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in model.ranks]:
            k = -max(merges)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [x for part in parts for x in ([model.ids[part]] if part in model.ids else model.spell(part))]
    words = ["▁the", "▁then", "▁there", "▁日本", "\n", "▁▁▁", "▁😀x"] + ["▁" + w for w in prose(8, 60).split()]
    assert model.encode_words(words) == {w: best(w) for w in words}
    back = pieces.decode_texts(pieces.encode_texts(docs)).collect()
    assert all(r.decoded == (r.text or "") for r in back) and len(back) == len(ROWS)
    both = pieces.encode_and_restore(docs).collect()
    assert all(r.restored for r in both)
    assert sorted((r.doc_id or 0, r.token_ids) for r in both) == sorted((r.doc_id or 0, r.token_ids) for r in back)


def test_section_counts_add_up(docs):
    with open(token_counts.default_ranks(), "rb") as file:
        counter = token_counts.SectionCounter(file.read())
    rows = token_counts.section_tokens(docs.where("doc_id <> 7")).collect()
    for doc_id, text in ROWS:
        own = sorted((r.section, r.start, r.n_tokens) for r in rows if r.doc_id == doc_id)
        if doc_id and doc_id != 7:
            assert sum(x[2] for x in own) == len(counter.encode(text or ""))
            assert [x[1] for x in own] == [0] * bool(text) + [m.end() for m in re.finditer("\n", text or "") if m.end() < len(text)]
    assert counter.count("a\n\n\nb")[1].sum() == len(counter.encode("a\n\n\nb"))


def test_shards_fit_and_hold_every_row(docs, empty):
    for limit in (1, 6000, 10**9):
        rows = shards.assign_shards(docs, limit).collect()
        assert len(rows) == len(ROWS)
        for shard in {r.shard for r in rows}:
            own = [r for r in rows if r.shard == shard]
            assert sum(r.n_bytes for r in own) == own[0].shard_bytes
            assert own[0].shard_bytes <= limit or len({(r.doc_id, r.n_bytes) for r in own}) == 1
    names = {r.shard for r in shards.assign_shards(docs, 6000).collect()}
    assert not any(a != b and b.startswith(a) for a in names for b in names)


def test_shard_files_hold_exactly_their_rows(spark, docs, empty):
    def rows(df):
        return Counter(tuple(r) for r in df.collect())
    for k, limit in enumerate((1, 6000, 10**9)):
        folder = new_run_dir(spark, f"shard-test-{k}")
        shards.write_shards(docs.withColumn("shard", F.lit("own")), folder, limit)
        assert rows(shards.read_shards(spark, folder)) == rows(shards.assign_shards(docs, limit))
        assert rows(spark.read.parquet(folder).select(docs.columns)) == rows(docs)
    folder = new_run_dir(spark, "shard-test-empty")
    shards.write_shards(empty, folder)
    assert shards.read_shards(spark, folder).count() == 0


def test_only_shards_over_the_limit_are_split(spark):
    docs = spark.createDataFrame([(k, "x" * (k % 90)) for k in range(400)], "doc_id long, text string")
    sizes = {r.shard: r.shard_bytes for r in shards.assign_shards(docs, 2000).collect()}
    assert len(sizes) > 8 and max(sizes.values()) <= 2000
    # Two shards that part at their last bit, and all shards below a longer one's sibling, are over the limit together.
    for name in sizes:
        assert sum(size for other, size in sizes.items() if other.startswith(name[:-1])) > 2000


def test_repeats_match_plain_python(spark, monkeypatch):
    base = prose(11, 400)
    rows = [(1, base), (2, base[:900] + "X" + base[900:]), (3, "a" * 500), (4, "ab" * 300), (5, None), (6, ""),
            (7, base[100:199]), (8, base[100:200]), (9, "é" * 200 + base[50:260]), (10, base[700:900] * 2), (None, base[:150])]
    seen, expected = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            gone[p:p + 100] |= data[p:p + 100] in seen
            seen.add(data[p:p + 100])
        expected[doc_id] = (len(data), np.frombuffer(data, np.uint8)[~gone].tobytes(), int((np.diff(gone, prepend=False) & gone).sum()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for group, part in ((20_000, 2_000_000), (2, 300)):
        monkeypatch.setattr(repeats, "GROUP", group)
        monkeypatch.setattr(repeats.buffers, "__defaults__", (part,))
        found = {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(docs).collect()}
        assert found == expected


def test_main_text_leaves_the_surroundings_out(spark):
    page = """<html><head><title>T</title><script>var x="<p>no</p>";</script></head><body><header>Site</header>
      <nav><ul><li><a href=/>Home</a></ul></nav><div class="wrap"><article><h1>A &amp; B</h1><p><b>First long
      paragraph of this text,<br>with a <a href=x>link</a>.<p>Short.<div class="ad">Buy</div><ul><li>one<li>two</ul>
      </article><aside>Side</aside><section id="comments"><p>Nice!</p></section></div><footer>&copy; x</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "<p>" * 4000 + "deep" + "<div>" * 4000), (4, "u", "plain < text")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\nFirst long paragraph of this text, with a link.\nShort.\none\ntwo", 2: "", 3: "",
                     None: "deep", 4: "plain < text"}


def test_names_of_wrappers_do_not_hide_the_article():
    one, two = prose(70, 60), prose(71, 50)
    ad = '<div class="ad">Buy</div>'
    pages = [f'<div class="with-sidebar"><article><p>{one}<p>{two}</article><div class="sidebar">Side</div></div>',
             f'<div class="elementor-widget-container"><p>{one}</p><p>{two}</p></div>{ad}',
             f'<div class="widget widget-text"><p>{one}</p></div>{ad}<div class="widget"><p>{two}</p></div>',
             f'<main><article><p>{one}<p>{two}</article><div id="comments"><article class="comment"><p>Nice!</article></div></main>']
    assert [main_text.Page(f"<body>{x}</body>").main_text() for x in pages] == [f"{one}\n{two}"] * 4


def test_archives_survive_record_marks_in_payloads(spark):
    fake = warc.MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    texts = ["<p>é</p>" * 50, None, "x" + fake + "tail", "<p>é</p>" * 50, fake, "short", "short", warc.MAGIC, "\r\n\r\n" * 3,
             "a" + warc.MAGIC * 3 + "b" * 200]
    rows = [(k, None if k == 2 else f"u{k}\n", x) for k, x in enumerate(texts)]
    folder = new_run_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
             for r in warc.read_archives(spark, folder).collect()}
    data = [(x or "").encode() for x in texts]
    assert found == {k: (len(x), hashlib.sha256(x).hexdigest(), "revisit" if k == 3 else "response", 0 if k == 3 else None)
                     for k, x in enumerate(data)}


def test_empty_tables_give_empty_results(spark, empty, trained):
    bench = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_run_dir(spark, "archive-empty")
    warc.write_archives(pages, folder)
    results = [quality.quality_report(empty), quality.apply_quality_rules(empty), simhash.near_duplicate_groups(empty),
               simhash.drop_near_duplicates(empty), decontaminate.contaminated(empty, bench), shards.assign_shards(empty),
               repeats.remove_repeats(empty), pieces.encode_texts(empty), token_counts.section_tokens(empty),
               pii.find_personal_data(empty, pii.train_tagger(empty)), main_text.extract_main_text(pages),
               warc.read_archives(spark, folder)]
    assert [x.count() for x in results] == [0] * len(results)


def test_pipeline_stages_keep_columns_and_good_texts(spark, docs):
    import corpus_pipeline
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns, name
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]
