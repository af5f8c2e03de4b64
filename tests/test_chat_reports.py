"""Request funnel and new-listing alerts on chat turns and listings made up for the test."""

import datetime
import json

from pyspark.sql import functions as F

from tasadora.operators.chat_reports import new_listing_alerts, request_funnel
from tasadora.schemas import HISTORY_SCHEMA

from .test_listing_analyses import frame

DAY = 86400


def updates(spark, turns):
    rows = [(k, datetime.datetime(2024, 5, 9), json.dumps({"message": {"chat": {"id": chat}, "text": text} | (
        {} if date is None else {"date": date})})) for k, chat, date, text in turns]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, body string")


def test_funnel_counts_each_request_once(spark):
    live = frame(spark, [{"url": "a", "operation": "SALE", "neighborhood": "Norte"}])
    chats = updates(spark, [
        (1, "x", 10, "hola"), (2, "x", 20, "/ayuda"), (3, "x", 30, "/buscar ambientes=2"),
        (4, "x", 40, "/buscar operacion=venta, ubicacion=Norte"), (4, "x", 40, "/buscar operacion=venta, ubicacion=Norte"),
        (5, "x", 50, "/buscar operacion=venta, ubicacion=Sur"), (6, "x", 60, "/tasar ubicacion=Norte"),
        (7, "x", DAY, "/tasar ubicacion=Sur"), (8, "y", None, "hola"), (9, "y", 10**17, "hola"), (10, "y", -10**18, "hola")])
    history = spark.createDataFrame([(datetime.date(2020, 1, 1), "Norte", 3, 2, 50.0, 1, 60.0, 900, "ARS",
                                      "Casa", "Venta")], HISTORY_SCHEMA)
    got = {(r.chat_id, r.window_start.day): tuple(r)[2:] for r in
           request_funnel(chats, live, history, F.lit(1000.0)).collect()}
    assert got == {("x", 1): (6, 5, 3, 3, 2), ("x", 2): (1, 1, 1, 1, 0)}


def test_days_are_those_of_utc(spark):
    """In a session that runs three hours behind, a message at one o'clock stays on its day."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
    try:
        days = request_funnel(updates(spark, [(1, "x", 3 * DAY + 3600, "hola")]), frame(spark, []),
                              spark.createDataFrame([], HISTORY_SCHEMA), F.lit(1.0)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.window_start for r in days] == [datetime.datetime(1970, 1, 4)]


def test_alerts_follow_the_latest_search(spark):
    before = frame(spark, [{"url": "old", "operation": "SALE", "price": 5}])
    after = frame(spark, [{"url": "old", "operation": "SALE", "price": 6}]
                  + [{"url": f"n{k:02}", "operation": "SALE", "rooms": 2} for k in range(12)]
                  + [{"url": "r", "operation": "RENT"}])
    chats = updates(spark, [
        (1, "x", 10, "/buscar operacion=alquiler"), (2, "x", 20, "/buscar operacion=venta"),
        (9, "x", None, "/buscar operacion=alquiler"), (3, "y", 10, "/buscar operacion=alquiler"),
        (4, "z", 10, "/buscar operacion=alquiler"), (5, "z", 10, "/buscar operacion=venta, ambientes=7")])
    got = sorted((r.chat_id, r.request_id, r.matches, r.url) for r in new_listing_alerts(chats, before, after).collect())
    assert got == [("x", 2, 12, f"n{k:02}") for k in range(10)] + [("y", 3, 1, "r")]
