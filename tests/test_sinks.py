"""Writes: reruns, restarts and partition-scoped replacement, in a fresh folder per test."""

import os
import tempfile

import pytest

from tasadora.plans.history_load import HistoryStore, load_history_files, load_pending_files, mark_loaded
from tasadora.plans.refresh import ListingsStore, replace_source_snapshot, write_listings
from tasadora.schemas import LISTING_COLUMNS, RAW_USED_COLUMNS
from tasadora.sources.history_files import read_listing_csv
from tasadora.sources.tables import read_table
from tasadora.sources.versions import Versions


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="tasadora-sink-")


def test_history_load_is_idempotent(spark, sf001):
    manifest, log = read_table(spark, sf001, "manifest"), read_table(spark, sf001, "load_log")
    raw = read_table(spark, sf001, "raw_listings")
    store = HistoryStore(spark, fresh_dir())
    first = load_pending_files(store, manifest, log, raw).count()
    assert first > 0
    assert load_pending_files(store, manifest, log, raw).count() == 0
    assert store.appended().count() == first
    assert store.log().count() == 1


def test_history_load_after_crash_before_logging(spark, sf001):
    manifest, log = read_table(spark, sf001, "manifest"), read_table(spark, sf001, "load_log")
    raw = read_table(spark, sf001, "raw_listings")
    root = fresh_dir()
    store = HistoryStore(spark, root)
    load_pending_files(store, manifest, log, raw)
    expected = store.appended().count()
    # A second store sharing the written rows but not the log: as if the job stopped after writing.
    crashed = HistoryStore(spark, root)
    crashed.log_path = os.path.join(root, "other_log")
    again = load_pending_files(crashed, manifest, log, raw).count()
    assert again == expected
    assert crashed.appended().count() == expected


def test_mark_loaded_logs_once(spark, sf001):
    manifest, log = read_table(spark, sf001, "manifest"), read_table(spark, sf001, "load_log")
    store = HistoryStore(spark, fresh_dir())
    flags = {r.url: r.loaded for r in mark_loaded(store, manifest, log).collect()}
    again = {r.url: r.loaded for r in mark_loaded(store, manifest, log).collect()}
    assert flags == again
    assert store.log().count() == store.log().select("url").distinct().count()


def listing(spark, rows):
    return spark.createDataFrame(
        [tuple(r.get(c, 0 if c not in ("url", "property_type", "currency", "address",
                                       "neighborhood", "operation") else "x")
               for c in LISTING_COLUMNS) for r in rows],
        ", ".join(f"{c} {'int' if c in ('price', 'expenses', 'total_surf', 'covered_surf', 'rooms', 'bedrooms', 'bathrooms', 'garage', 'page') else 'string'}"
                  for c in LISTING_COLUMNS))


def test_refresh_touches_only_its_partitions(spark):
    store = ListingsStore(spark, fresh_dir())
    store.seed(listing(spark, [{"url": "old-sale-0", "operation": "SALE", "page": 0},
                               {"url": "old-rent-1", "operation": "RENT", "page": 1}]))
    written = write_listings(store, listing(spark, [
        {"url": "new-sale-0", "operation": "SALE", "page": 0},
        {"url": "bad", "operation": "LEASE", "page": 0}]))
    assert [r.url for r in written.collect()] == ["new-sale-0"]
    urls = sorted(r.url for r in store.table().collect())
    assert urls == ["new-sale-0", "old-rent-1"]
    assert spark.read.parquet(store.rejects_path).count() == 1


def test_replace_keeps_old_rows_unless_empty_is_allowed(spark):
    store = ListingsStore(spark, fresh_dir())
    store.seed(listing(spark, [{"url": "a", "operation": "SALE", "page": 2},
                               {"url": "b", "operation": "RENT", "page": 2}]))
    none = listing(spark, [{"url": "z", "operation": "SALE", "page": 0}])
    assert sorted(r.url for r in replace_source_snapshot(store, none, "RENT", 2).collect()) == ["a", "b"]
    after = replace_source_snapshot(store, none, "RENT", 2, allow_empty=True)
    assert sorted(r.url for r in after.collect()) == ["a"]
    new = listing(spark, [{"url": "c", "operation": "SALE", "page": 2}])
    assert sorted(r.url for r in replace_source_snapshot(store, new, "SALE", 2).collect()) == ["c"]


def test_readers_see_a_whole_snapshot(spark, monkeypatch):
    """A table opened before a refresh stays as it was, and a refresh that stops early changes nothing."""
    store = ListingsStore(spark, fresh_dir())
    store.seed(listing(spark, [{"url": "a", "operation": "SALE", "page": 0}, {"url": "b", "operation": "RENT", "page": 0}]))
    opened = store.table()
    new = listing(spark, [{"url": "c", "operation": "SALE", "page": 0}, {"url": "d", "operation": "RENT", "page": 0}])
    with monkeypatch.context() as stopped:
        stopped.setattr(store.versions, "publish", lambda parts: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write_listings(store, new)
    assert sorted(r.url for r in store.table().collect()) == ["a", "b"]
    write_listings(store, new)
    assert sorted(r.url for r in opened.collect()) == ["a", "b"]
    assert sorted(r.url for r in store.table().collect()) == ["c", "d"]


def test_versions_of_two_jobs_are_joined(spark, monkeypatch):
    """A job that finds its number taken applies its changes to the other job's version."""
    folder = fresh_dir() + "/versions"
    first, second = Versions(spark, folder), Versions(spark, folder)
    assert first.publish({"x": "x1", "y": "y1"}) == 1
    real, answers = first.latest, iter([1])
    assert second.publish({"y": "y2"}) == 2
    monkeypatch.setattr(first, "latest", lambda: next(answers, None) or real())
    assert first.publish({"x": None, "z": "z1"}) == 3
    assert second.parts() == {"y": "y2", "z": "z1"} and second.parts(1) == {"x": "x1", "y": "y1"}


def test_csv_columns_are_bound_by_name(spark):
    root = fresh_dir()
    cols = list(RAW_USED_COLUMNS)
    rows = {c: f"{c}-v" for c in cols}
    rows["description"] = "linea uno\nlinea dos"
    first = os.path.join(root, "a.csv")
    second = os.path.join(root, "b.csv")
    with open(first, "w", encoding="utf-8") as f:
        f.write(",".join(cols) + "\n" + ",".join(f'"{rows[c]}"' for c in cols) + "\n")
    rev = list(reversed(cols))
    with open(second, "w", encoding="utf-8") as f:
        f.write(",".join(rev) + "\n" + ",".join(f'"{rows[c]}"' for c in rev) + "\n")
    out = read_listing_csv(spark, [first, second]).collect()
    assert len(out) == 2
    for r in out:
        assert all(r[c] == rows[c] for c in cols)
    assert sorted(r.file_name for r in out) == ["a.csv", "b.csv"]


def test_history_files_are_loaded_once(spark):
    """Two pending files with made-up rows in different column orders; one of them has no row in scope."""
    folder, store = fresh_dir(), HistoryStore(spark, fresh_dir() + "/store")
    row = dict.fromkeys(RAW_USED_COLUMNS, "") | {
        "created_on": "2020-03-01", "l2": "Capital Federal", "l3": "Villa Aurora", "rooms": "3", "bedrooms": "2",
        "bathrooms": "1", "surface_total": "60", "surface_covered": "55", "price": "900", "currency": "USD",
        "title": "Una, dos", "description": "a\nb", "property_type": "Casa", "operation_type": "Venta"}
    for name, cols, place in (("a.csv", RAW_USED_COLUMNS, "Capital Federal"), ("b.csv", RAW_USED_COLUMNS[::-1], "Otra")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(",".join(cols) + "\n" + ",".join(f'"{(row | {"l2": place})[c]}"' for c in cols) + "\n")
    manifest = spark.createDataFrame([("u1", "a.csv", False), ("u2", "b.csv", False), ("u3", "c.csv", True)],
                                     "url string, file_name string, loaded boolean")
    log = spark.createDataFrame([], "url string, logged_at timestamp_ntz")
    first = load_history_files(store, manifest, log, folder + "/{name}").collect()
    assert [(r.file_name, r.neighborhood, r.price) for r in first] == [("a.csv", "Villa Aurora", 900)]
    assert load_history_files(store, manifest, log, folder + "/{name}").count() == 0
    assert store.appended().count() == 1 and sorted(r.url for r in store.log().collect()) == ["u1", "u2"]
