"""Portal 0: listing postings stored as JSON inside result pages.

A result page carries its postings as a JSON array between the markers
``{"listPostings":`` and ``,"listCondominium"``.  The array is cut out with
string functions and parsed with ``from_json`` once per page, so a page's
postings are validated together (one bad posting fails its whole page) with
array functions, before any row is exploded and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_text import is_json
from ..functions.normalize import currency_code, operation_code, property_type_code
from ..functions.numbers import digits_overflow, digits_to_int, truncate_to_int
from ..schemas import ZONAPROP, ZONAPROP_POSTING
from .parallel import spread

START = '{"listPostings":'
END = ',"listCondominium"'
# Feature keys of ``mainFeatures`` and the listing column each fills.
FEATURES = [("CFT100", "total_surf"), ("CFT101", "covered_surf"), ("CFT1", "rooms"),
            ("CFT2", "bedrooms"), ("CFT3", "bathrooms"), ("CFT7", "garage")]


def host_of(url: Column) -> Column:
    """Scheme and host of a URL: https://www.example.test."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def postings_array_text(body: Column) -> Column:
    """The text after the first start marker up to the first end marker after it, else NULL."""
    start = F.instr(body, START)
    rest = F.substr(body, start + len(START))
    end = F.instr(rest, END)
    return F.when((start > 0) & (end > 0), F.substr(rest, F.lit(1), end - 1))


def result_pages(raw_pages: DataFrame) -> DataFrame:
    return raw_pages.where((F.col("page") == ZONAPROP) & (F.col("kind") == "results"))


def parsed_pages(raw_pages: DataFrame) -> DataFrame:
    """One row per result page: seq, operation, url, the postings as text and parsed.

    Postings are parsed one by one from their text, so a mistyped field of
    one posting becomes NULL in that posting only, never the whole page.
    """
    pages = spread(result_pages(raw_pages))
    found = postings_array_text(F.col("body"))
    texts = F.when(is_json(found), F.from_json(found, "array<string>"))
    return (pages.select("seq", "page", "kind", "url", "operation",
                         F.col("body").isNotNull().alias("fetched"), texts.alias("texts"))
            .withColumn("postings",
                        F.transform("texts", lambda t: F.from_json(t, ZONAPROP_POSTING))))


def _matching(posting: Column, operation: Column) -> Column:
    return F.filter(posting["priceOperationTypes"],
                    lambda e: operation_code(e["operationType"]["name"]) == operation)


def posting_problem(p: Column, operation: Column) -> Column:
    """Why a posting cannot be read, or NULL."""
    location = p["postingLocation"]["location"]
    types = p["priceOperationTypes"]
    overflow = None
    for key, _ in FEATURES:
        check = digits_overflow(p["mainFeatures"][key]["value"])
        overflow = check if overflow is None else (overflow | check)
    return (F.when(p["url"].isNull(), F.lit("posting without url"))
            .when(types.isNull(), F.lit("posting without priceOperationTypes"))
            .when(F.exists(types, lambda e: e["operationType"]["name"].isNull()),
                  F.lit("price entry without operation name"))
            .when(p["realEstateType"]["name"].isNull(), F.lit("posting without realEstateType.name"))
            .when(location["label"].isNull(), F.lit("posting without location label"))
            .when((location["label"] == "BARRIO") & location["name"].isNull(),
                  F.lit("BARRIO location without name"))
            .when(F.exists(_matching(p, operation),
                           lambda e: F.coalesce(F.size(e["prices"]) < 1, F.lit(True))),
                  F.lit("matching price entry without prices"))
            .when(overflow, F.lit("feature number out of int range")))


def page_problem(pages: DataFrame) -> Column:
    """Why a parsed result page yields no listings, or NULL."""
    reasons = F.filter(F.transform("postings", lambda p: posting_problem(p, F.col("operation"))),
                       lambda r: r.isNotNull())
    return (F.when(F.col("texts").isNull(), F.lit("no postings array between the markers"))
            .otherwise(F.try_element_at(reasons, F.lit(1))))


def postings(raw_pages: DataFrame) -> DataFrame:
    """One row per posting of a parsable page: seq, 0-based pos and the posting as compact JSON."""
    return (parsed_pages(raw_pages).where(F.col("texts").isNotNull())
            .select("seq", F.posexplode("texts").alias("pos", "posting"))
            .select("seq", F.col("pos").cast("int"), "posting"))


def _exploded_valid(raw_pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    pages = parsed if parsed is not None else parsed_pages(raw_pages)
    good = pages.where(F.col("texts").isNotNull() & page_problem(pages).isNull())
    return good.select("seq", "url", "operation",
                       F.posexplode("postings").alias("pos", "p")).withColumn(
        "pos", F.col("pos").cast("int"))


def _price_columns() -> list[Column]:
    last = F.try_element_at(_matching(F.col("p"), F.col("operation")), F.lit(-1))
    first_price = F.try_element_at(last["prices"], F.lit(1))
    return [F.coalesce(truncate_to_int(first_price["amount"]), F.lit(0)).alias("price"),
            F.when(last.isNull(), F.lit("ARS"))
            .otherwise(currency_code(first_price["currency"])).alias("currency"),
            F.coalesce(truncate_to_int(F.col("p")["expenses"]["amount"]), F.lit(0)).alias("expenses")]


def _feature_columns() -> list[Column]:
    return [digits_to_int(F.col("p")["mainFeatures"][key]["value"]).alias(name)
            for key, name in FEATURES]


def prices(raw_pages: DataFrame) -> DataFrame:
    """Price, currency and expenses of each posting on a valid page, for the page's operation."""
    return _exploded_valid(raw_pages).select("seq", "pos", *_price_columns())


def features(raw_pages: DataFrame) -> DataFrame:
    """The six feature numbers of each posting on a parsable page."""
    pages = parsed_pages(raw_pages).where(F.col("texts").isNotNull())
    return (pages.select("seq", F.posexplode("postings").alias("pos", "p"))
            .select("seq", F.col("pos").cast("int"), *_feature_columns()))


def listings(raw_pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Listing rows (seq, pos and the 15 listing columns) of every posting on a valid page.

    ``parsed`` may pass :func:`parsed_pages` already computed, to parse once.
    """
    p = F.col("p")
    location = p["postingLocation"]["location"]
    neighborhood = F.when(location["label"] == "BARRIO", location["name"]).otherwise(
        F.coalesce(location["parent"]["name"], F.lit("")))
    feats = _feature_columns()
    return _exploded_valid(raw_pages, parsed).select(
        "seq", "pos",
        F.concat(host_of(F.col("url")), p["url"]).alias("url"),
        property_type_code(p["realEstateType"]["name"]).alias("property_type"),
        *_price_columns(), *feats[:5],
        F.coalesce(p["postingLocation"]["address"]["name"], F.lit("")).alias("address"),
        neighborhood.alias("neighborhood"), feats[5],
        F.lit(ZONAPROP).alias("page"), F.col("operation"))


def failed_pages(raw_pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Result pages yielding no listings: seq, page, kind, url, reason."""
    pages = result_pages(raw_pages)
    parsed = parsed if parsed is not None else parsed_pages(pages)
    bad = (parsed.where("fetched")
           .select("seq", "page", "kind", "url", page_problem(parsed).alias("reason"))
           .where(F.col("reason").isNotNull()))
    missing = pages.where(F.col("body").isNull()).select(
        "seq", "page", "kind", "url", F.lit("fetch failed: no body").alias("reason"))
    return bad.unionByName(missing)


def texts_read_as_numbers(raw_pages: DataFrame) -> DataFrame:
    """Every feature text a posting's numbers are read from: seq, field, text."""
    pages = parsed_pages(raw_pages).where(F.col("texts").isNotNull())
    entries = F.array(*[F.struct(F.lit(name).alias("field"),
                                 F.col("p")["mainFeatures"][key]["value"].alias("text"))
                        for key, name in FEATURES])
    return (pages.select("seq", F.explode("postings").alias("p"))
            .where(F.col("p").isNotNull())
            .select("seq", F.explode(entries).alias("e"))
            .where(F.col("e.text").isNotNull())
            .select("seq", "e.field", "e.text"))


def operation_texts(raw_pages: DataFrame) -> DataFrame:
    """Operation names of the postings' price entries, one row each."""
    pages = parsed_pages(raw_pages).where(F.col("texts").isNotNull())
    return (pages.select(F.explode("postings").alias("p"))
            .select(F.explode("p.priceOperationTypes").alias("e"))
            .select(F.col("e.operationType.name").alias("text")))


def type_texts(raw_pages: DataFrame) -> DataFrame:
    """Property type names of the postings."""
    pages = parsed_pages(raw_pages).where(F.col("texts").isNotNull())
    return (pages.select(F.explode("postings").alias("p"))
            .select(F.col("p.realEstateType.name").alias("text")))


def currency_texts(raw_pages: DataFrame) -> DataFrame:
    """Currency texts of the postings' prices."""
    pages = parsed_pages(raw_pages).where(F.col("texts").isNotNull())
    return (pages.select(F.explode("postings").alias("p"))
            .select(F.explode("p.priceOperationTypes").alias("e"))
            .select(F.explode("e.prices").alias("pr"))
            .select(F.col("pr.currency").alias("text")))
