"""Plans and steps whose memory or shuffles must not outgrow their input."""

import pyarrow as pa

from tasadora.operators.listings import parse_all
from tasadora.operators import argenprop


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_pages_are_read_a_few_at_once():
    page = {"seq": 1, "page": 1, "kind": "results", "url": "u", "operation": "SALE",
            "body": '<div class="listing__item"><a href="/x">x</a></div>'}
    parsed = list(argenprop._cards_of_pages([pa.RecordBatch.from_pylist([page] * 100)]))
    assert sum(b.num_rows for b in parsed) == 100
    assert max(b.num_rows for b in parsed) <= argenprop.PAGES_AT_ONCE


def test_number_texts_of_cards_come_from_one_parse(spark):
    """The page is made up for the test."""
    card = ('<div class="listing__item"><a href="/x">x</a><p class="card__price">$ 1.250</p><p class="card__expenses">+ 30</p>'
            '<ul class="card__main-features"><li><i class="icono-cantidad_ambientes"></i>3 amb</li><li><i class="b"></i>9</li></ul></div>')
    pages = spark.createDataFrame([(1, 1, "results", "u", "SALE", card)],
                                  "seq long, page int, kind string, url string, operation string, body string")
    texts = argenprop.texts_read_as_numbers(pages)
    assert plan_of(texts).count("MapInArrow") == 1
    assert sorted(map(tuple, texts.collect())) == [
        (1, "expenses", "+ 30"), (1, "other_feature", "9"), (1, "price", "$ 1.250"), (1, "rooms", "3 amb")]


def test_pages_read_as_one_split_are_parsed_on_all_cores(spark):
    pages = spark.createDataFrame([(1, 0, "SALE", "results", "https://x.test/1", None)],
                                  "seq bigint, page int, operation string, kind string, url string, body string").coalesce(1)
    cores = spark.sparkContext.defaultParallelism
    assert {portal: parsed.rdd.getNumPartitions() for portal, parsed in parse_all(pages).items()} == {0: cores, 1: cores, 2: cores}
