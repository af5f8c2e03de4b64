"""Portal 2: JSON API replies (search replies and multi-get item replies).

Search replies list item ids; multi-get replies hold up to twenty items,
each with an HTTP-like ``code`` and a ``body``.  Replies are parsed with
``from_json`` and validated per page with array functions before exploding,
so a page with one unreadable item yields no rows and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_text import is_json
from ..functions.normalize import currency_code
from ..functions.numbers import digits_to_int, truncate_to_int
from ..schemas import MELI, MELI_ENVELOPE, MELI_ITEM, MELI_SEARCH
from .parallel import spread

# Attribute ids and the listing column each fills.
ATTRIBUTES = [("MAINTENANCE_FEE", "expenses"), ("TOTAL_AREA", "total_surf"),
              ("COVERED_AREA", "covered_surf"), ("ROOMS", "rooms"), ("BEDROOMS", "bedrooms"),
              ("FULL_BATHROOMS", "bathrooms"), ("PARKING_LOTS", "garage")]
BATCH_SIZE = 20


def _pages(raw_pages: DataFrame, kind: str) -> DataFrame:
    return raw_pages.where((F.col("page") == MELI) & (F.col("kind") == kind))


def result_ids(raw_pages: DataFrame) -> DataFrame:
    """One row per element of ``results`` of each valid search reply: seq, pos, id."""
    pages = _pages(raw_pages, "results").where(is_json(F.col("body")))
    reply = F.from_json("body", MELI_SEARCH)
    return (pages.select("seq", F.posexplode(reply["results"]).alias("pos", "r"))
            .select("seq", F.col("pos").cast("int"), F.col("r.id").alias("id")))


def id_batches(raw_pages: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Each search reply's ids in order, cut into comma-joined groups of ``size``."""
    pages = _pages(raw_pages, "results").where(is_json(F.col("body")))
    ids = F.transform(F.from_json("body", MELI_SEARCH)["results"], lambda r: r["id"])
    with_ids = pages.select("seq", ids.alias("ids")).where(F.size("ids") > 0)
    batches = F.sequence(F.lit(0), F.floor((F.size("ids") - 1) / size).cast("int"))
    return (with_ids.select("seq", "ids", F.explode(batches).alias("batch"))
            .select("seq", F.col("batch").cast("int"),
                    F.slice("ids", F.col("batch") * size + 1, F.lit(size)).alias("group"))
            .select("seq", "batch", F.array_join("group", ",").alias("ids"),
                    F.size("group").cast("int").alias("n_ids")))


def parsed_item_pages(raw_pages: DataFrame) -> DataFrame:
    """One row per multi-get reply: its elements as text, envelopes and parsed item bodies."""
    pages = spread(_pages(raw_pages, "items"))
    texts = F.when(is_json(F.col("body")), F.from_json("body", "array<string>"))
    return (pages.select("seq", "page", "kind", "url", "operation",
                         F.col("body").isNotNull().alias("fetched"), texts.alias("texts"))
            .withColumn("envelopes", F.transform("texts", lambda t: F.from_json(t, MELI_ENVELOPE)))
            .withColumn("items", F.transform("envelopes", lambda e: F.struct(
                e["code"].alias("code"), e["body"].alias("body"),
                F.from_json(e["body"], MELI_ITEM).alias("item")))))


def item_problem(e: Column) -> Column:
    """Why a code-200 item cannot be read, or NULL."""
    item = e["item"]
    return (F.when(~e["code"].eqNullSafe(F.lit(200)), F.lit(None).cast("string"))
            .when(item["permalink"].isNull(), F.lit("item without permalink"))
            .when(item["price"].isNull() | F.isnan(item["price"]), F.lit("item without price"))
            .when(item["currency_id"].isNull(), F.lit("item without currency_id"))
            .when(item["attributes"].isNull(), F.lit("item without attributes"))
            .when(F.exists(item["attributes"], lambda a: a["id"].isNull()),
                  F.lit("attribute without id")))


def page_problem() -> Column:
    reasons = F.filter(F.transform("items", item_problem), lambda r: r.isNotNull())
    return (F.when(F.col("texts").isNull(), F.lit("reply is not a JSON array"))
            .otherwise(F.try_element_at(reasons, F.lit(1))))


def ok_items(raw_pages: DataFrame) -> DataFrame:
    """One row per code-200 element of a multi-get reply: seq, pos in the array, body as JSON text."""
    pages = parsed_item_pages(raw_pages).where(F.col("texts").isNotNull())
    return (pages.select("seq", F.posexplode("items").alias("pos", "e"))
            .where(F.col("e.code") == 200)
            .select("seq", F.col("pos").cast("int"), F.col("e.body").alias("body")))


def _attribute_values(item: Column) -> dict[str, Column]:
    """Listing column -> number read from the last attribute with that id (absent gives 0)."""
    def value(attr_id: str) -> Column:
        last = F.try_element_at(F.filter(item["attributes"], lambda a: a["id"] == attr_id),
                                F.lit(-1))
        return digits_to_int(last["value_name"])
    return {name: value(attr_id).alias(name) for attr_id, name in ATTRIBUTES}


def _exploded_ok(raw_pages: DataFrame, valid_only: bool,
                 parsed: DataFrame | None = None) -> DataFrame:
    pages = parsed if parsed is not None else parsed_item_pages(raw_pages)
    pages = pages.where(F.col("texts").isNotNull())
    if valid_only:
        pages = pages.where(page_problem().isNull())
    return (pages.select("seq", "operation", F.posexplode("items").alias("pos", "e"))
            .where(F.col("e.code") == 200)
            .select("seq", F.col("pos").cast("int"), "operation", F.col("e.item").alias("item")))


def attributes(raw_pages: DataFrame) -> DataFrame:
    """Expenses and the six feature numbers of every code-200 item."""
    values = _attribute_values(F.col("item"))
    return _exploded_ok(raw_pages, False).select(
        "seq", "pos", *[values[name] for _, name in ATTRIBUTES])


def listings(raw_pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Rent listing rows (seq, pos and the 15 listing columns) of items on valid pages.

    ``parsed`` may pass :func:`parsed_item_pages` already computed, to parse once.
    """
    item = F.col("item")
    attrs = _attribute_values(item)
    return _exploded_ok(raw_pages, True, parsed).select(
        "seq", "pos",
        item["permalink"].alias("url"),
        F.lit("DEPARTAMENTO").alias("property_type"),
        truncate_to_int(item["price"]).alias("price"),
        currency_code(item["currency_id"]).alias("currency"),
        attrs["expenses"], attrs["total_surf"], attrs["covered_surf"], attrs["rooms"],
        attrs["bedrooms"], attrs["bathrooms"],
        F.coalesce(item["location"]["address_line"], F.lit("")).alias("address"),
        F.coalesce(item["location"]["neighborhood"]["name"], F.lit("")).alias("neighborhood"),
        attrs["garage"],
        F.lit(MELI).alias("page"), F.lit("RENT").alias("operation"))


def failed_pages(raw_pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Multi-get replies yielding no listings: seq, page, kind, url, reason."""
    pages = _pages(raw_pages, "items")
    parsed = parsed if parsed is not None else parsed_item_pages(pages)
    bad = (parsed.where("fetched")
           .select("seq", "page", "kind", "url", page_problem().alias("reason"))
           .where(F.col("reason").isNotNull()))
    missing = pages.where(F.col("body").isNull()).select(
        "seq", "page", "kind", "url", F.lit("fetch failed: no body").alias("reason"))
    return bad.unionByName(missing)


def texts_read_as_numbers(raw_pages: DataFrame) -> DataFrame:
    """Every attribute value text a number is read from: seq, field, text."""
    known = F.create_map(*[x for attr_id, name in ATTRIBUTES for x in (F.lit(attr_id), F.lit(name))])
    return (_exploded_ok(raw_pages, False)
            .select("seq", F.explode("item.attributes").alias("a"))
            .select("seq", known[F.col("a.id")].alias("field"), F.col("a.value_name").alias("text"))
            .where(F.col("field").isNotNull()))


def currency_texts(raw_pages: DataFrame) -> DataFrame:
    return _exploded_ok(raw_pages, False).select(F.col("item.currency_id").alias("text"))


# Reference SQL (DuckDB dialect) for the tests.
RESULT_IDS_SQL = """
WITH p AS (SELECT seq, body FROM raw_pages
           WHERE page = 2 AND kind = 'results' AND json_valid(body)),
r AS (SELECT seq, body,
             unnest(range(CAST(coalesce(json_array_length(body, '$.results'), 0) AS BIGINT))) AS pos
      FROM p)
SELECT seq, CAST(pos AS INTEGER) AS pos,
       json_extract_string(body, '$.results[' || pos || '].id') AS id
FROM r
"""
