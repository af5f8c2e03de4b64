"""Single odd inputs, all made up, must not stop a job or take good rows with them."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tasadora.functions.json_text import is_json
from tasadora.functions.numbers import decimal_to_float, decimal_to_int
from tasadora.functions.text_rules import bedrooms_from_rooms
from tasadora.operators import argenprop, fx, history, meli, messages, zonaprop
from tasadora.operators.components import connected_components
from tasadora.operators.listings import listing_address_groups
from tasadora.plans.history_load import HistoryStore, load_pending_files
from tasadora.schemas import LISTING_COLUMNS, LISTING_INT_COLUMNS
from tasadora.sources.tables import read_table

from .test_extraction import pages_df, posting, result_page

CARD = """<div class="listing__item"><a href="/x"><p class="card__price"><span class="card__currency">USD</span> {price}</p>
<p class="card__address">Calle 1</p><p class="card__title--primary">T</p>
<ul class="card__main-features">{features}</ul></a></div>"""


def card_page(price="100", features=""):
    return CARD.format(price=price, features=features)


def test_load_with_no_surviving_rows_returns_none(spark, sf001):
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="tasadora-sink-"))
    raw = read_table(spark, sf001, "raw_listings").withColumn("l2", F.lit("Another city"))
    manifest, log = read_table(spark, sf001, "manifest"), read_table(spark, sf001, "load_log")
    assert load_pending_files(store, manifest, log, raw).count() == 0
    assert store.log().count() == 1


def test_smallest_room_count_does_not_overflow(spark):
    df = spark.createDataFrame([(-2147483648,), (1,), (4,), (None,)], "rooms int")
    assert [r[0] for r in df.select(bedrooms_from_rooms(F.col("rooms"))).collect()] == [1, 1, 3, None]


def test_long_chains_are_one_group(spark):
    links = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links, "a", "b").collect()
    assert len(found) == 400 and {r.component for r in found} == {1}
    rows = [{"url": f"u{k // 2:03}", "page": k % 2, "operation": "SALE", "address": f"Calle {(k + 1) // 2}"} for k in range(200)]
    schema = ", ".join(f"{c} {'int' if c in LISTING_INT_COLUMNS else 'string'}" for c in LISTING_COLUMNS)
    df = spark.createDataFrame([tuple(r.get(c, 0 if c in LISTING_INT_COLUMNS else "") for c in LISTING_COLUMNS) for r in rows], schema)
    groups = listing_address_groups(df).collect()
    assert {(r.group_id, r.group_size) for r in groups} == {("u000", 200)}


def test_deeply_nested_pages_keep_their_cards(spark):
    body = "<div>" * 5000 + card_page() + "<b>" * 5000
    rows = argenprop.listings(pages_df(spark, [(1, 1, "SALE", "results", "https://a.test/l", body)])).collect()
    assert [r.price for r in rows] == [100]


def test_unclosed_items_are_separate_features(spark):
    body = card_page(features='<li><i class="icono-cantidad_ambientes"></i>3<li><i class="icono-cantidad_banos"></i>2')
    cls = dict((name, c) for c, name in argenprop.FEATURES)
    body = body.replace("icono-cantidad_ambientes", cls["rooms"]).replace("icono-cantidad_banos", cls["bathrooms"])
    row = argenprop.features(pages_df(spark, [(1, 1, "SALE", "results", "https://a.test/l", body)])).first()
    assert (row.rooms, row.bathrooms) == (3, 2)


def test_price_above_the_int_range_keeps_its_page(spark):
    rows = argenprop.listings(pages_df(spark, [(1, 1, "SALE", "results", "https://a.test/l", card_page("99.999.999.999"))]))
    assert [r.price for r in rows.collect()] == [0]


def test_reply_without_code_is_left_out(spark):
    item = {"permalink": "https://m.test/1", "price": 5, "currency_id": "ARS", "attributes": []}
    body = json.dumps([{"code": 200, "body": item}, {"body": {"error": "x"}}])
    pages = pages_df(spark, [(1, 2, "RENT", "items", "https://m.test", body), (2, 2, "RENT", "items", "https://m.test", body + " x")])
    assert [(r.seq, r.url) for r in meli.listings(pages).collect()] == [(1, "https://m.test/1")]


def test_text_after_the_postings_rejects_the_page(spark):
    good = result_page([posting("/p/1.html", [("Venta", 900, "USD")])])
    bad = good.replace('],"listCondominium"', '] stray,"listCondominium"')
    assert bad != good
    pages = pages_df(spark, [(1, 0, "SALE", "results", "https://z.test/a", good), (2, 0, "SALE", "results", "https://z.test/a", bad)])
    assert [r.seq for r in zonaprop.listings(pages).collect()] == [1]


def test_only_plain_decimals_are_numbers(spark):
    texts = ["3", " 70.75 ", "3d", "4f", "Infinity", "NaN", "1e400", "", None, "-2.9"]
    df = spark.createDataFrame([(x,) for x in texts], "x string")
    found = df.select(decimal_to_int(F.col("x")), decimal_to_float(F.col("x"))).collect()
    assert [r[0] for r in found] == [3, 70, None, None, None, None, None, None, None, -2]
    assert [r[1] for r in found][:8] == [3, 70.75, None, None, None, None, None, None]


def test_quotes_need_a_finite_number(spark):
    rows = [("2024-01-01", '{"blue":{"value_sell":900.5}}'), ("2024-01-02", '{"blue":{"value_sell":"Infinity"}}')]
    df = spark.createDataFrame(rows, "fetched_at string, body string").withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))
    assert fx.extract_fx_rate(df).first().rate == 900.5


def test_updates_with_repeated_keys_are_read(spark):
    body = '{"a":1,"a":2,"message":{"chat":{"id":7},"text":"/ayuda"}}'
    df = spark.createDataFrame([(1, body), (2, body + "}")], "request_id long, body string").withColumn(
        "received_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    assert [(r.request_id, r.text) for r in messages.extract_messages(df).collect()] == [(1, "/ayuda")]
    checks = spark.createDataFrame([("1 2",), ("",), (None,), ("[1]",)], "x string").select(is_json(F.col("x")))
    assert [r[0] for r in checks.collect()] == [False, False, False, True]


def broken(text):
    """Texts that a lenient parser would take for the given JSON."""
    return [text + "] junk", text + "} junk", text + " 1", text.replace('"', "'"), text[:-1], text.replace(":1", ":NaN")]


@pytest.mark.parametrize("clean", [
    lambda raw, manifest: history.clean_history(raw), lambda raw, manifest: history.history_load_audit(manifest, raw)])
def test_each_text_rule_runs_once(spark, sf001, clean):
    df = clean(read_table(spark, sf001, "raw_listings"), read_table(spark, sf001, "manifest"))
    assert df._jdf.queryExecution().optimizedPlan().toString().lower().count("regexp_extract(") <= 8
