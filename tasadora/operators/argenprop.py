"""Portal 1: listing cards in stored HTML result pages.

HTML is the one input Spark cannot parse, so each page goes once through
``mapInArrow`` (Arrow batches, one Python call per batch) and comes back as
one row per page holding its cards' raw strings.  Everything after that,
validation, digit reading, currency codes and the feature pivot, is built
from Spark expressions, and a page's cards are checked together with array
functions before they are exploded, so no step shuffles.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.html import listing_cards, seed_fields
from ..functions.normalize import currency_code, property_type_code
from ..functions.numbers import digits_to_int
from ..schemas import ARGENPROP
from .parallel import spread
from .shipping import ship_package
from .zonaprop import host_of

# Icon classes of card features and the listing column each fills.
FEATURES = [("icono-superficie_total", "total_surf"), ("icono-superficie_cubierta", "covered_surf"),
            ("icono-cantidad_ambientes", "rooms"), ("icono-cantidad_dormitorios", "bedrooms"),
            ("icono-cantidad_banos", "bathrooms"), ("icono-ambiente_cochera", "garage")]

_FEATURE = pa.struct([("cls", pa.string()), ("text", pa.string())])
_CARD = pa.struct([("html", pa.string()), ("has_link", pa.bool_()), ("href", pa.string()),
                   ("has_price", pa.bool_()), ("noprice", pa.bool_()), ("currency", pa.string()),
                   ("price_text", pa.string()), ("address", pa.string()), ("title", pa.string()),
                   ("expenses", pa.string()), ("features", pa.list_(_FEATURE))])
_PAGE = pa.schema([("seq", pa.int64()), ("page", pa.int32()), ("kind", pa.string()),
                   ("url", pa.string()), ("operation", pa.string()), ("error", pa.string()),
                   ("cards", pa.list_(_CARD))])
PAGE_DDL = (
    "seq bigint, page int, kind string, url string, operation string, error string, "
    "cards array<struct<html: string, has_link: boolean, href: string, "
    "has_price: boolean, noprice: boolean, currency: string, price_text: string, "
    "address: string, title: string, expenses: string, "
    "features: array<struct<cls: string, text: string>>>>")

_SEED = pa.schema([("seq", pa.int64()), ("h1", pa.string()), ("links", pa.list_(pa.string()))])
SEED_DDL = "seq bigint, h1 string, links array<string>"
#: Pages turned into Python objects at once; Arrow batches hold thousands of them.
PAGES_AT_ONCE = 16


def _few_at_once(batches):
    """The same rows in short batches, so that memory does not grow with the pages of a partition."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _cards_of_pages(batches):
    keys = ["seq", "page", "kind", "url", "operation"]
    for batch in _few_at_once(batches):
        rows = []
        for page in batch.to_pylist():
            row = {k: page[k] for k in keys}
            try:
                row.update(error=None, cards=listing_cards(page["body"]))
            except Exception as exc:  # a page the parser cannot read fails alone
                row.update(error=f"unparsable HTML: {exc}", cards=None)
            rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, schema=_PAGE)


def _seed_fields(batches):
    for batch in _few_at_once(batches):
        rows = []
        for seq, body in zip(batch.column("seq").to_pylist(), batch.column("body").to_pylist()):
            try:
                fields = seed_fields(body)
            except Exception:
                fields = {"h1": None, "links": None}
            rows.append({"seq": seq, **fields})
        yield pa.RecordBatch.from_pylist(rows, schema=_SEED)


def seed_texts(seed_pages: DataFrame) -> DataFrame:
    """First ``h1`` text and pagination link texts of stored seed pages (non-NULL bodies)."""
    ship_package(seed_pages.sparkSession)
    fetched = seed_pages.where(F.col("body").isNotNull()).select("seq", "body")
    return fetched.mapInArrow(_seed_fields, SEED_DDL)


def parsed_pages(raw_pages: DataFrame) -> DataFrame:
    """One row per fetched result page: seq, page, kind, url, operation, parse error, cards."""
    ship_package(raw_pages.sparkSession)
    pages = raw_pages.where((F.col("page") == ARGENPROP) & (F.col("kind") == "results")
                            & F.col("body").isNotNull())
    return spread(pages.select("seq", "page", "kind", "url", "operation", "body")).mapInArrow(
        _cards_of_pages, PAGE_DDL)


def card_problem(c: Column) -> Column:
    """Why a card cannot be read, or NULL."""
    return (F.when(~c["has_link"], F.lit("card without link"))
            .when(~c["has_price"], F.lit("card without price element"))
            .when(~c["noprice"] & c["currency"].isNull(), F.lit("priced card without currency"))
            .when(c["address"].isNull(), F.lit("card without address"))
            .when(c["title"].isNull(), F.lit("card without title"))
            .when(F.exists(c["features"], lambda f: f["cls"].isNull()),
                  F.lit("feature without icon")))


def page_problem() -> Column:
    reasons = F.filter(F.transform("cards", card_problem), lambda r: r.isNotNull())
    return F.coalesce(F.col("error"), F.try_element_at(reasons, F.lit(1)))


def cards(raw_pages: DataFrame) -> DataFrame:
    """One row per outermost listing card: seq, 0-based pos, the card's HTML."""
    return (parsed_pages(raw_pages).where(F.col("cards").isNotNull())
            .select("seq", F.posexplode("cards").alias("pos", "c"))
            .select("seq", F.col("pos").cast("int"), F.col("c.html").alias("card")))


def _feature_columns(c: Column) -> list[Column]:
    def value(cls: str) -> Column:
        last = F.try_element_at(F.filter(c["features"], lambda f: f["cls"] == cls), F.lit(-1))
        return digits_to_int(last["text"])
    return [value(cls).alias(name) for cls, name in FEATURES]


def features(raw_pages: DataFrame) -> DataFrame:
    """The six feature numbers of every card, keyed by the exact class of each item's icon."""
    return (parsed_pages(raw_pages).where(F.col("cards").isNotNull())
            .select("seq", F.posexplode("cards").alias("pos", "c"))
            .select("seq", F.col("pos").cast("int"), *_feature_columns(F.col("c"))))


def type_from_link(url: Column) -> Column:
    """The property type named by the first word of the listing link's path."""
    word = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^/?#-]*)", 1)
    return property_type_code(word)


def listings(raw_pages: DataFrame, type_from_url: bool = False,
             parsed: DataFrame | None = None) -> DataFrame:
    """Listing rows (seq, pos and the 15 listing columns) of the cards of valid pages.

    By default every card is typed DEPARTAMENTO, as this portal's stored
    listings always have been; ``type_from_url`` reads the type from the first
    word of the link's path instead.
    ``parsed`` may pass :func:`parsed_pages` already computed, to parse once.
    """
    pages = parsed if parsed is not None else parsed_pages(raw_pages)
    pages = pages.where(F.col("cards").isNotNull() & page_problem().isNull())
    c = F.col("c")
    url = F.concat(host_of(F.col("url")), c["href"])
    ptype = type_from_link(url) if type_from_url else F.lit("DEPARTAMENTO")
    feats = _feature_columns(c)
    return (pages.select("seq", "url", "operation", F.posexplode("cards").alias("pos", "c"))
            .select("seq", F.col("pos").cast("int"),
                    url.alias("url"), ptype.alias("property_type"),
                    F.when(c["noprice"], F.lit(0)).otherwise(digits_to_int(c["price_text"]))
                    .alias("price"),
                    F.when(c["noprice"], F.lit("ARS")).otherwise(currency_code(c["currency"]))
                    .alias("currency"),
                    digits_to_int(c["expenses"]).alias("expenses"),
                    feats[0], feats[1], feats[2], feats[3], feats[4],
                    c["address"].alias("address"),
                    F.substring_index(c["title"], ",", 1).alias("neighborhood"),
                    feats[5],
                    F.lit(ARGENPROP).alias("page"), "operation"))


def failed_pages(raw_pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Result pages yielding no listings: seq, page, kind, url, reason."""
    pages = raw_pages.where((F.col("page") == ARGENPROP) & (F.col("kind") == "results"))
    parsed = parsed if parsed is not None else parsed_pages(pages)
    bad = parsed.select("seq", "page", "kind", "url", page_problem().alias("reason")) \
        .where(F.col("reason").isNotNull())
    missing = pages.where(F.col("body").isNull()).select(
        "seq", "page", "kind", "url", F.lit("fetch failed: no body").alias("reason"))
    return bad.unionByName(missing)


def texts_read_as_numbers(raw_pages: DataFrame) -> DataFrame:
    """Every card text a number is read from: price, expenses and feature texts."""
    known = F.create_map(*[x for cls, name in FEATURES for x in (F.lit(cls), F.lit(name))])
    c = F.col("c")

    def entry(field: Column, text: Column) -> Column:
        return F.struct(field.alias("field"), text.alias("text"))
    # One array per card, so that the pages are parsed once.
    texts = F.concat(
        F.array_compact(F.array(F.when(~c["noprice"], entry(F.lit("price"), c["price_text"])),
                                F.when(c["expenses"].isNotNull(), entry(F.lit("expenses"), c["expenses"])))),
        F.transform(c["features"], lambda f: entry(F.coalesce(known[f["cls"]], F.lit("other_feature")), f["text"])))
    return (parsed_pages(raw_pages).where(F.col("cards").isNotNull())
            .select("seq", F.explode("cards").alias("c"))
            .select("seq", F.explode(texts).alias("e"))
            .select("seq", "e.field", "e.text"))


def currency_texts(raw_pages: DataFrame) -> DataFrame:
    return (parsed_pages(raw_pages).where(F.col("cards").isNotNull())
            .select(F.explode("cards").alias("c"))
            .where(~F.col("c.noprice") & F.col("c.has_price"))
            .select(F.col("c.currency").alias("text")))
