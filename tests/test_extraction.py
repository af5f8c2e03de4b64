"""Portal pages built in the test (all made up) extracted back into listing rows."""

import json

from tasadora.operators import argenprop, listings, meli, zonaprop

PAGES = "seq bigint, page int, operation string, kind string, url string, body string"


def posting(url, entries, features=None, label="BARRIO", name="Norte", parent="Centro",
            rtype="Departamento", address="Calle 1"):
    return {"url": url,
            "priceOperationTypes": [{"operationType": {"name": op},
                                     "prices": [{"amount": amt, "currency": cur}] if amt is not None else []}
                                    for op, amt, cur in entries],
            "expenses": {"amount": 5000.7},
            "mainFeatures": features if features is not None else
            {"CFT100": {"value": "70 m²"}, "CFT1": {"value": "3"}, "CFT9": {"value": "x"}},
            "realEstateType": {"name": rtype},
            "postingLocation": {"address": {"name": address},
                                "location": {"label": label, "name": name,
                                             "parent": {"name": parent}}}}


def result_page(postings):
    data = json.dumps({"listPostings": postings, "listCondominium": []}, separators=(",", ":"))
    return f'<html><script id="preloadedData">window.__STATE__ = {data};</script></html>'


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGES)


def test_zonaprop_price_follows_last_matching_entry(spark):
    body = result_page([posting("/p/1.html", [("Alquiler", 100, "ARS"), ("Venta", 900, "USD"),
                                              ("Alquiler temporal", 300, "ARS")])])
    rows = zonaprop.listings(pages_df(spark, [(1, 0, "RENT", "results", "https://z.test/a?x=1", body)]))
    r = rows.first()
    assert (r.price, r.currency, r.expenses) == (300, "ARS", 5000)
    assert (r.url, r.neighborhood, r.total_surf, r.rooms, r.covered_surf) == \
        ("https://z.test/p/1.html", "Norte", 70, 3, 0)
    sale = zonaprop.listings(pages_df(spark, [(1, 0, "SALE", "results", "https://z.test/a", body)]))
    assert (sale.first().price, sale.first().currency) == (900, "USD")


def test_zonaprop_bad_posting_fails_its_page(spark):
    good = [posting(f"/p/{i}.html", [("Venta", 100 + i, "USD")]) for i in range(19)]
    bad = posting(None, [("Venta", 1, "USD")])
    other = [posting("/q/1.html", [("Venta", 5, "USD")], label="ZONA")]
    df = pages_df(spark, [(1, 0, "SALE", "results", "https://z.test/a", result_page(good + [bad])),
                          (2, 0, "SALE", "results", "https://z.test/b", result_page(other)),
                          (3, 0, "SALE", "results", "https://z.test/c", "no markers here"),
                          (4, 0, "SALE", "results", "https://z.test/d", None)])
    assert [r.seq for r in zonaprop.listings(df).collect()] == [2]
    assert zonaprop.listings(df).first().neighborhood == "Centro"
    failed = {r.seq for r in zonaprop.failed_pages(df).collect()}
    assert failed == {1, 3, 4}
    assert zonaprop.postings(df).where("seq = 1").count() == 20


def test_zonaprop_empty_prices_on_matching_entry_fails_page(spark):
    body = result_page([posting("/p/1.html", [("Venta", None, None)])])
    df = pages_df(spark, [(1, 0, "SALE", "results", "https://z.test/a", body)])
    assert zonaprop.listings(df).count() == 0
    assert zonaprop.failed_pages(df).count() == 1
    rent = pages_df(spark, [(1, 0, "RENT", "results", "https://z.test/a", body)])
    row = zonaprop.listings(rent).first()
    assert (row.price, row.currency) == (0, "ARS")


CARD = """<div class="listing__item">
  <a href="/casa-en-venta-en-flores--17">
    <p class="card__price"><span class="card__currency">USD</span> 125.000
      <span class="card__expenses">+ $ 18.500 expensas</span></p>
    <h2 class="card__address">Calle Uno   100</h2>
    <p class="card__title--primary">Flores, Capital Federal</p>
    <ul class="card__main-features">
      <li><i class="icono-superficie_cubierta"></i> 80 m²</li>
      <li><i class="icono-cantidad_dormitorios"></i> 2 dorm.</li>
      <li><i class="icono-cantidad_dormitorios"></i> 3 dorm.</li>
      <li><i class="icono-antiguedad"></i> 20 años</li>
    </ul>
  </a>
</div>"""

UNPRICED = """<div class="listing__item"><a href="/ph-en-venta--2"><p class="card__price">
<span class="card__noprice">Consultar</span></p><h2 class="card__address">Calle &amp; Dos</h2>
<p class="card__title--primary">Sur</p><ul class="card__main-features"></ul></a></div>"""


def test_argenprop_card(spark):
    body = f"<html><body><div>{CARD}{UNPRICED}</div><br></body></html>"
    df = pages_df(spark, [(5, 1, "SALE", "results", "https://a.test/list?p=1", body)])
    rows = {r.pos: r for r in argenprop.listings(df).collect()}
    r = rows[0]
    assert (r.price, r.currency, r.expenses, r.neighborhood, r.covered_surf, r.bedrooms,
            r.total_surf, r.page, r.property_type) == \
        (125000, "USD", 18500, "Flores", 80, 3, 0, 1, "DEPARTAMENTO")
    assert (r.url, r.address) == ("https://a.test/casa-en-venta-en-flores--17", "Calle Uno 100")
    assert (rows[1].price, rows[1].currency, rows[1].address) == (0, "ARS", "Calle & Dos")
    repaired = {r.pos: r.property_type for r in argenprop.listings(df, type_from_url=True).collect()}
    assert repaired == {0: "CASA", 1: "PH"}
    cards = argenprop.cards(df).collect()
    assert cards[0].card.startswith('<div class="listing__item">') and cards[0].card.endswith("</div>")


def test_argenprop_card_without_address_fails_page(spark):
    broken = CARD.replace('<h2 class="card__address">Calle Uno   100</h2>', "")
    nested = f'<div class="listing__item">{CARD}</div>'
    df = pages_df(spark, [(1, 1, "SALE", "results", "https://a.test/l", f"<html>{CARD}{broken}</html>"),
                          (2, 1, "SALE", "results", "https://a.test/l", f"<html>{nested}</html>")])
    assert {r.seq for r in argenprop.failed_pages(df).collect()} == {1}
    assert argenprop.cards(df).where("seq = 2").count() == 1


def items_page(items):
    return json.dumps(items)


def item(permalink, price=1000.9, attrs=None):
    return {"permalink": permalink, "price": price, "currency_id": "USD",
            "location": {"neighborhood": {"name": "Oeste"}},
            "attributes": attrs if attrs is not None else
            [{"id": "ROOMS", "value_name": "2"}, {"id": "ROOMS", "value_name": "3"},
             {"id": "MAINTENANCE_FEE", "value_name": "99999999999 ARS"},
             {"id": "TOTAL_AREA", "value_name": None}]}


def test_meli_items(spark):
    good = items_page([{"code": 200, "body": item("https://m.test/1")},
                       {"code": 404, "body": {"message": "not found"}},
                       {"code": 200, "body": item("https://m.test/2", price=5)}])
    bad = items_page([{"code": 200, "body": item("https://m.test/3")},
                      {"code": 200, "body": {"permalink": "https://m.test/4", "price": 1,
                                             "currency_id": "ARS"}}])
    df = pages_df(spark, [(1, 2, "RENT", "items", "https://api.m.test/items?ids=1,2", good),
                          (2, 2, "RENT", "items", "https://api.m.test/items?ids=3,4", bad)])
    rows = {r.pos: r for r in meli.listings(df).collect()}
    assert set(rows) == {0, 2}
    assert (rows[0].price, rows[0].rooms, rows[0].expenses, rows[0].total_surf,
            rows[0].neighborhood, rows[0].address, rows[0].operation) == \
        (1000, 3, 0, 0, "Oeste", "", "RENT")
    assert [r.seq for r in meli.failed_pages(df).collect()] == [2]
    assert meli.ok_items(df).count() == 4


def test_dedup_keeps_first_seen(spark):
    a = result_page([posting("/p/1.html", [("Venta", 10, "USD")])])
    b = result_page([posting("/p/1.html", [("Venta", 20, "USD")]),
                     posting("/p/2.html", [("Venta", 30, "USD")])])
    df = pages_df(spark, [(2, 0, "SALE", "results", "https://z.test/a", b),
                          (1, 0, "SALE", "results", "https://z.test/a", a)])
    out = {r.url: r.price for r in listings.dedup_by_url(listings.extracted_listings(df)).collect()}
    assert out == {"https://z.test/p/1.html": 10, "https://z.test/p/2.html": 30}


def test_meli_id_batches(spark):
    body = json.dumps({"results": [{"id": f"ID{i}"} for i in range(50)]})
    df = pages_df(spark, [(1, 2, "RENT", "results", "https://m.test/s", body)])
    assert [r.n_ids for r in meli.id_batches(df).orderBy("batch").collect()] == [20, 20, 10]


def test_zonaprop_prices_and_features_per_posting(spark):
    body = result_page([posting("/p/1.html", [("Venta", 1999.9, "U$S")]),
                        posting("/p/2.html", [("Alquiler", 50, "ARS")], features={})])
    df = pages_df(spark, [(1, 0, "SALE", "results", "https://z.test/a", body)])
    prices = {r.pos: (r.price, r.currency, r.expenses) for r in zonaprop.prices(df).collect()}
    assert prices == {0: (1999, "USD", 5000), 1: (0, "ARS", 5000)}
    feats = {r.pos: (r.total_surf, r.rooms, r.garage) for r in zonaprop.features(df).collect()}
    assert feats == {0: (70, 3, 0), 1: (0, 0, 0)}


def test_meli_attributes_and_result_ids(spark):
    reply = json.dumps({"results": [{"id": "A"}, {"id": "B"}, {"id": "A"}]})
    items = json.dumps([{"code": 200, "body": item("https://m.test/1")}])
    df = pages_df(spark, [(1, 2, "RENT", "results", "https://m.test/s", reply),
                          (2, 2, "RENT", "items", "https://m.test/i", items)])
    assert [r.id for r in meli.result_ids(df).orderBy("pos").collect()] == ["A", "B", "A"]
    attrs = meli.attributes(df).first()
    assert (attrs.rooms, attrs.expenses, attrs.total_surf, attrs.garage) == (3, 0, 0, 0)


def test_argenprop_features_by_icon(spark):
    df = pages_df(spark, [(5, 1, "SALE", "results", "https://a.test/l", f"<html>{CARD}</html>")])
    r = argenprop.features(df).first()
    assert (r.covered_surf, r.bedrooms, r.total_surf, r.rooms) == (80, 3, 0, 0)
