"""Properties: filling never changes a stored value; batch search equals single search."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tasadora.operators import history, search
from tasadora.sources.tables import read_table

from .test_rules import raw_rows

texts = st.one_of(st.none(), st.text(alphabet="0123456789 ambñoturemsupficl.:,2", max_size=30))
values = st.one_of(st.none(), st.integers(0, 500).map(str),
                   st.floats(0, 500, allow_nan=False).map(lambda x: f"{x:.2f}"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(values, values, values, texts, texts), min_size=1, max_size=8))
def test_filling_keeps_stored_values(spark, rows):
    raw = raw_rows(spark, [{"id": str(i), "rooms": r, "bathrooms": b, "surface_total": s,
                            "title": t, "description": d}
                           for i, (r, b, s, t, d) in enumerate(rows)])
    filled = {r["id"]: r for r in history.impute_rooms(raw).collect()}
    cast = {r["id"]: r for r in history.cast_history(raw).collect()}
    for i, (r, _, _, _, _) in enumerate(rows):
        if r is not None:
            assert filled[str(i)]["rooms"] == cast[str(i)]["rooms"]


def test_batch_search_equals_single_search(spark, sf001):
    listings = read_table(spark, sf001, "listings")
    reqs = spark.createDataFrame([(1, "venta", "Villa Aurora", None, None, None, None),
                                  (2, "ALQUILER", None, 2, None, "ars", None)],
                                 "request_id bigint, operation string, neighborhood string, "
                                 "rooms int, price int, currency string, property_type string")
    batch = search.search_top_n(reqs, listings, limit=1000)
    one = search.search_listings(listings, "venta", "Villa Aurora")
    two = search.search_listings(listings, "alquiler", ambientes=2, moneda="ars")
    for rid, single in ((1, one), (2, two)):
        got = sorted(r.url for r in batch.where(F.col("request_id") == rid).collect())
        assert got == sorted(r.url for r in single.collect())


def test_price_model_is_positive_and_close_to_or_better_than_baseline(spark, sf001):
    from tasadora.operators import price_model
    hist = read_table(spark, sf001, "history")
    reqs = read_table(spark, sf001, "valuation_requests")
    preds = price_model.predict_requests(hist, reqs).collect()
    assert preds and all(p.predicted_usd > 0 for p in preds)
    ev = price_model.evaluate(hist)
    assert ev.holdout_rows > 0
    assert ev.model_mdape <= ev.baseline_mdape * 1.02


def test_live_market_summary_matches_brute_force(spark, sf001):
    from statistics import median_low

    from tasadora.operators import listings as L
    rows = read_table(spark, sf001, "listings").collect()
    got = {(r.operation, r.neighborhood, r.currency): r
           for r in L.live_market_summary(read_table(spark, sf001, "listings")).collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r.operation, r.neighborhood, r.currency), []).append(r)
    assert set(got) == set(groups)
    for key, members in groups.items():
        assert got[key].listings == len(members)
        prices = [m.price for m in members if m.price > 0]
        if prices:
            # the sketch is exact at this size: the lower median of the group
            assert got[key].median_price == median_low(prices)
        else:
            assert got[key].median_price is None
