"""What chats asked for: how far their requests get, and new listings for their latest search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import utc_wall_clock, valid_seconds
from ..session import ensure_checkpoint_dir
from .messages import bind_request_args, extract_messages, messages_to_requests
from .search import count_matches, search_top_n
from .valuation import batch_valuation

SEARCH_FIELDS = ["operation", "neighborhood", "rooms", "price", "currency", "property_type"]


def request_funnel(updates: DataFrame, listings: DataFrame, history: DataFrame, rate: Column) -> DataFrame:
    """Per chat and UTC day: messages, commands, valid requests, answered ones, and those that found something.

    Each count includes only requests of the count before it.  The day is that
    of the message, however late it arrived.
    """
    ensure_checkpoint_dir(updates.sparkSession)
    texts = extract_messages(updates).where(valid_seconds(F.col("date")).isNotNull()).checkpoint()
    requests = messages_to_requests(texts)
    valid = bind_request_args(requests).where(F.col("status") == "ok").drop("status").checkpoint()
    searches = valid.where(F.col("command") == "buscar")
    found = search_top_n(searches, listings, 1).select("request_id", F.lit(True).alias("found"))
    searched = searches.select("request_id").join(found, "request_id", "left")
    valued = (batch_valuation(valid.where(F.col("command") == "tasar"), history, rate)
              .where(F.col("status").isin("ok", "none")).select("request_id", (F.col("status") == "ok").alias("found")))
    answered = searched.union(valued).select("request_id", F.lit(True).alias("answered"), "found")
    day = utc_wall_clock(F.col("date") - F.pmod("date", F.lit(86400)))
    return (texts.select("request_id", "chat_id", day.alias("window_start"))
            .join(requests.select("request_id", "command"), "request_id")
            .join(valid.select("request_id", F.lit(True).alias("valid")), "request_id", "left")
            .join(answered, "request_id", "left")
            .groupBy("chat_id", "window_start")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("command") != "default").alias("commands"),
                 F.count("valid").alias("valid"), F.count("answered").alias("answered"),
                 F.count_if("found").alias("fulfilled")))


def latest_searches(updates: DataFrame) -> DataFrame:
    """The latest valid search of each chat, by message date, then request id; a missing date is the oldest."""
    texts = extract_messages(updates)
    bound = bind_request_args(messages_to_requests(texts)).where("command = 'buscar' AND status = 'ok'")
    latest = F.max(F.struct("date", "request_id", *SEARCH_FIELDS)).alias("search")
    return (bound.join(texts.select("request_id", "chat_id", "date"), "request_id")
            .groupBy("chat_id").agg(latest)
            .select("chat_id", "search.request_id", *[f"search.{name}" for name in SEARCH_FIELDS]))


def new_listing_alerts(updates: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per chat the first ten new listings that match its latest search, and how many match in all.

    ``before`` and ``after`` are the live listings around a refresh.  A listing
    is new if its operation, portal and url were not there before.
    """
    ensure_checkpoint_dir(updates.sparkSession)
    searches = latest_searches(updates).checkpoint()
    fresh = after.join(before.select("operation", "page", "url"), ["operation", "page", "url"], "left_anti")
    return (searches.select("chat_id", "request_id")
            .join(count_matches(searches, fresh), "request_id")
            .join(search_top_n(searches, fresh).drop("rank"), "request_id")
            .select("chat_id", "request_id", "matches", "url", "page", "neighborhood", "rooms", "price",
                    "currency", "property_type"))
