"""Address groups and snapshot diffs on small listings built in the test (made up)."""

from tasadora.operators import listings as L
from tasadora.schemas import LISTING_COLUMNS, LISTING_INT_COLUMNS


def frame(spark, rows):
    def full(r):
        return tuple(r.get(c, 0 if c in LISTING_INT_COLUMNS else "") for c in LISTING_COLUMNS)
    schema = ", ".join(f"{c} {'int' if c in LISTING_INT_COLUMNS else 'string'}"
                       for c in LISTING_COLUMNS)
    return spark.createDataFrame([full(r) for r in rows], schema)


def test_groups_are_transitive_within_an_operation(spark):
    df = frame(spark, [
        {"url": "u3", "page": 0, "operation": "SALE", "address": "Calle  Uno 1"},
        {"url": "u2", "page": 1, "operation": "SALE", "address": "calle uno 1 "},
        {"url": "u2", "page": 2, "operation": "SALE", "address": "Av. Dos 2"},
        {"url": "u9", "page": 0, "operation": "SALE", "address": "AV. DOS 2"},
        {"url": "u1", "page": 0, "operation": "RENT", "address": "Calle Uno 1"},
        {"url": "u5", "page": 0, "operation": "SALE", "address": ""},
        {"url": "u6", "page": 1, "operation": "SALE", "address": ""},
    ])
    got = {(r.operation, r.page, r.url): (r.group_id, r.group_size)
           for r in L.listing_address_groups(df).collect()}
    assert got[("SALE", 0, "u3")] == ("u2", 4)
    assert got[("SALE", 1, "u2")] == ("u2", 4)
    assert got[("SALE", 2, "u2")] == ("u2", 4)
    assert got[("SALE", 0, "u9")] == ("u2", 4)
    assert got[("RENT", 0, "u1")] == ("u1", 1)
    assert got[("SALE", 0, "u5")] == ("u5", 1)
    assert got[("SALE", 1, "u6")] == ("u6", 1)


def test_snapshot_diff_statuses(spark):
    old = frame(spark, [{"url": "same", "operation": "SALE", "price": 5},
                        {"url": "gone", "operation": "SALE", "price": 7},
                        {"url": "moved", "operation": "SALE", "price": 9}])
    new = frame(spark, [{"url": "same", "operation": "SALE", "price": 5},
                        {"url": "moved", "operation": "SALE", "price": 8},
                        {"url": "fresh", "operation": "RENT", "price": 3}])
    got = {r.url: (r.status, r.old_price, r.new_price)
           for r in L.listings_snapshot_diff(old, new).collect()}
    assert got == {"gone": ("removed", 7, None), "moved": ("changed", 9, 8),
                   "fresh": ("added", None, 3)}


def test_run_summary_adds_up(spark, sf001):
    from tasadora.sources.tables import read_table
    rows = L.refresh_run_summary(read_table(spark, sf001, "raw_pages")).collect()
    assert rows
    for r in rows:
        assert r.duplicates == r.extracted - r.kept >= 0
        assert r.failed <= r.pages
