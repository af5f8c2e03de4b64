"""Streams on small files built in the test (made-up rows): restarts write nothing twice."""

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from tasadora.plans.history_load import HistoryStore
from tasadora.schemas import LISTING_SCHEMA, RAW_USED_COLUMNS
from tasadora.streaming.answer_stream import UPDATES_SCHEMA, answered, first_deliveries, start_answer_stream
from tasadora.streaming.common import run_available
from tasadora.streaming.history_stream import start_history_stream
from tasadora.streaming.request_windows import final_counts, start_request_counts


def write_csv(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(",".join(RAW_USED_COLUMNS) + "\n")
        for r in rows:
            f.write(",".join(f'"{r.get(c, "")}"' if r.get(c) is not None else ""
                             for c in RAW_USED_COLUMNS) + "\n")


ROW = {"created_on": "2020-01-02", "l2": "Capital Federal", "l3": "Norte", "rooms": "2",
       "bedrooms": "1", "bathrooms": "1", "surface_total": "50", "surface_covered": "45",
       "price": "1000", "currency": "USD", "title": "Depto", "description": "linea\nsegunda",
       "property_type": "PH", "operation_type": "Venta"}


def test_history_stream_restarts_without_duplicates(spark):
    root = tempfile.mkdtemp(prefix="tasadora-stream-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    manifest = spark.createDataFrame(
        [("u/a", "a.csv", False), ("u/b", "b.csv", False), ("u/c", "c.csv", True)],
        "url string, file_name string, loaded boolean")
    log = spark.createDataFrame([], "url string, logged_at timestamp_ntz")
    store = HistoryStore(spark, f"{root}/store")
    write_csv(landing, "a.csv", [ROW, dict(ROW, price="2000")])
    write_csv(landing, "c.csv", [ROW])
    run_available(start_history_stream(spark, landing, checkpoint, store, lambda: manifest, log))
    write_csv(landing, "b.csv", [dict(ROW, price="3000"), dict(ROW, l2="Otra")])
    for _ in range(2):
        run_available(start_history_stream(spark, landing, checkpoint, store, lambda: manifest, log))
    rows = sorted((r.load_file, r.price) for r in store.appended().collect())
    assert rows == [("a.csv", 1000), ("a.csv", 2000), ("b.csv", 3000)]
    assert sorted(r.url for r in store.log().collect()) == ["u/a", "u/b"]


def test_file_that_lands_before_its_manifest_row_is_loaded_later(spark):
    root = tempfile.mkdtemp(prefix="tasadora-stream-")
    landing, store = f"{root}/landing", HistoryStore(spark, f"{root}/store")
    files = [("u/a", "a.csv", False), ("u/n", "n.csv", None)]
    log = spark.createDataFrame([], "url string, logged_at timestamp_ntz")

    def run():
        run_available(start_history_stream(spark, landing, f"{root}/checkpoint", store, lambda: spark.createDataFrame(
            files, "url string, file_name string, loaded boolean"), log))
        return sorted((r.load_file, r.price) for r in store.appended().collect())

    for name, price in (("a.csv", "1000"), ("early.csv", "2000"), ("n.csv", "3000"), ("never.csv", "4000")):
        write_csv(landing, name, [dict(ROW, price=price)])
    assert run() == [("a.csv", 1000)]
    files.append(("u/e", "early.csv", False))
    assert run() == [("a.csv", 1000), ("early.csv", 2000)]
    files[1] = ("u/n", "n.csv", False)
    write_csv(landing, "b.csv", [ROW])
    assert run() == [("a.csv", 1000), ("early.csv", 2000), ("n.csv", 3000)]
    assert run() == [("a.csv", 1000), ("early.csv", 2000), ("n.csv", 3000)]
    assert sorted(r.url for r in store.log().collect()) == ["u/a", "u/e", "u/n"]


HISTORY = ("created_on date, neighborhood string, rooms int, bedrooms int, surface_covered float, bathrooms int, "
           "surface_total float, price int, currency string, property_type string, operation_type string")


def update(rid, text, received, date=None):
    body = {"update_id": rid, "message": {"chat": {"id": 7}, "text": text,
                                          "date": date or int(received.timestamp())}}
    return (rid, received, json.dumps(body))


def write_updates(spark, folder, rows):
    (spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string")
     .coalesce(1).write.mode("append").parquet(folder))


def test_answer_stream_answers_each_request_once(spark):
    root = tempfile.mkdtemp(prefix="tasadora-stream-")
    landing, checkpoint, out = f"{root}/landing", f"{root}/checkpoint", f"{root}/answers"
    listings = spark.createDataFrame(
        [("https://x.test/1", "PH", 100, "USD", 0, 50, 40, 2, 1, 1, "Calle", "Norte", 0, 0, "SALE")],
        "url string, property_type string, price int, currency string, expenses int, "
        "total_surf int, covered_surf int, rooms int, bedrooms int, bathrooms int, "
        "address string, neighborhood string, garage int, page int, operation string")
    history = spark.createDataFrame([], "created_on date, neighborhood string, rooms int, "
                                    "bedrooms int, surface_covered float, bathrooms int, "
                                    "surface_total float, price int, currency string, "
                                    "property_type string, operation_type string")
    t = datetime(2024, 3, 1, 10, 0, 0)
    write_updates(spark, landing, [update(1, "/buscar operacion=venta", t),
                                   update(2, "hola", t)])
    args = (listings, history, F.lit(1000.0))
    run_available(start_answer_stream(spark, landing, checkpoint, out, *args))
    write_updates(spark, landing, [update(1, "/buscar operacion=venta", t.replace(hour=11)),
                                   update(3, "/ayuda", t.replace(hour=12))])
    for _ in range(2):
        run_available(start_answer_stream(spark, landing, checkpoint, out, *args))
    got = {r.request_id: r.command for r in answered(spark, out).collect()}
    assert got == {1: "buscar", 2: "default", 3: "ayuda"}
    assert answered(spark, out).count() == 3


def test_answer_stream_knows_earlier_messages_from_its_state(spark):
    root = tempfile.mkdtemp(prefix="tasadora-stream-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    empty = [spark.createDataFrame([], schema) for schema in (LISTING_SCHEMA, HISTORY)]
    t = datetime(2024, 3, 1, 10, 0, 0)

    def answers(out):
        run_available(start_answer_stream(spark, landing, checkpoint, out, *empty, F.lit(1000.0)))
        return {r.request_id: r.command for r in answered(spark, out).collect()}

    # Of two deliveries in one batch the earlier counts; one without text counts for nothing.
    write_updates(spark, landing, [update(1, "hola", t.replace(minute=5)), update(1, "/ayuda", t), (2, t, "{}"), (3, t, None),
                                   update(4, "/buscar ambientes=x", t), update(None, "hola", t)])
    assert answers(f"{root}/first") == {1: "ayuda"}
    # Another folder: no earlier answer can be read, yet neither 1 nor the invalid request 4 is answered now.
    write_updates(spark, landing, [update(1, "hola", t), update(2, "hola", t), update(4, "hola", t), update(5, "/ayuda", t)])
    assert answers(f"{root}/second") == {2: "default", 5: "ayuda"}


def test_first_deliveries_are_found_without_python_workers(spark):
    root = tempfile.mkdtemp(prefix="tasadora-stream-")
    t = datetime(2024, 3, 1, 10, 0, 0)
    write_updates(spark, f"{root}/landing", [update(1, "hola", t)])
    plan = first_deliveries(spark.readStream.schema(UPDATES_SCHEMA).parquet(f"{root}/landing"))
    seen = (plan.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
            .foreachBatch(lambda batch, _: batch.count()).trigger(availableNow=True).start())
    run_available(seen)
    assert [x["operatorName"] for x in json.loads(seen.recentProgress[0].json)["stateOperators"]] == ["stateStoreSave"]


def test_request_windows_count_late_updates_once(spark):
    root = tempfile.mkdtemp(prefix="tasadora-stream-")
    landing, checkpoint, out = f"{root}/landing", f"{root}/checkpoint", f"{root}/counts"
    base = int(datetime(2024, 3, 1, 10, 0, 0).timestamp())
    t = datetime(2024, 3, 1, 10, 0, 0)
    write_updates(spark, landing, [update(1, "/ayuda", t, base + 60),
                                   update(2, "/ayuda", t, base + 120)])
    run_available(start_request_counts(spark, landing, checkpoint, out))
    write_updates(spark, landing, [update(1, "/ayuda", t, base + 60),
                                   update(3, "hola", t, base + 5 * 3600)])
    run_available(start_request_counts(spark, landing, checkpoint, out))
    write_updates(spark, landing, [update(4, "/ayuda", t, base + 3 * 3600 + 10)])
    run_available(start_request_counts(spark, landing, checkpoint, out))
    counts = {(r.window_start.hour, r.command): r.requests
              for r in final_counts(spark, out).collect()}
    assert counts[(10, "ayuda")] == 2
    assert counts[(15, "default")] == 1
    assert counts[(13, "ayuda")] == 1


def test_small_history_files_are_loaded_in_one_batch(spark):
    root = tempfile.mkdtemp(prefix="tasadora-stream-")
    names = [f"{k}.csv" for k in range(4)]
    for name in names:
        write_csv(f"{root}/landing", name, [ROW])
    manifest = spark.createDataFrame([(f"u/{n}", n, False) for n in names], "url string, file_name string, loaded boolean")
    log = spark.createDataFrame([], "url string, logged_at timestamp_ntz")
    store = HistoryStore(spark, f"{root}/store")
    query = start_history_stream(spark, f"{root}/landing", f"{root}/checkpoint", store, lambda: manifest, log)
    run_available(query)
    assert sorted(r.load_file for r in store.appended().collect()) == names
    assert {p.batchId for p in query.recentProgress if p.numInputRows} == {0}
