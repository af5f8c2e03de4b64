"""Live listings: one schema for all portals, deduplication and snapshot analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from ..functions.normalize import (currency_code, operation_code, operation_spanish,
                                   property_type_code)
from ..functions.numbers import digits_to_int
from ..schemas import LISTING_COLUMNS, LISTING_INT_COLUMNS
from . import argenprop, meli, zonaprop

# Defaults of a conformed listing: numbers 0, texts empty, a flat priced in pesos.
DEFAULTS = {"property_type": "DEPARTAMENTO", "currency": "ARS"}


def conform_listing(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 15 listing columns with fixed defaults, so no column is NULL.

    ``keep`` carries extra columns (the extractors' ``seq`` and ``pos``).
    """
    cols = []
    for name in LISTING_COLUMNS:
        if name in LISTING_INT_COLUMNS:
            default = F.lit(0)
        else:
            default = F.lit(DEFAULTS.get(name, ""))
        source = F.col(name) if name in rows.columns else F.lit(None)
        cols.append(F.coalesce(source.cast("int" if name in LISTING_INT_COLUMNS else "string"),
                               default).alias(name))
    return rows.select(*(keep or []), *cols)


def parse_all(raw_pages: DataFrame) -> dict[int, DataFrame]:
    """Each portal's parsed result or item pages, keyed by portal code."""
    return {0: zonaprop.parsed_pages(raw_pages), 1: argenprop.parsed_pages(raw_pages),
            2: meli.parsed_item_pages(raw_pages)}


def extracted_listings(raw_pages: DataFrame, parsed: dict | None = None) -> DataFrame:
    """Conformed rows of every valid result or item page of the three portals, with seq and pos.

    ``parsed`` may pass :func:`parse_all` already computed, to parse once.
    """
    parsed = parsed or {}
    parts = [zonaprop.listings(raw_pages, parsed=parsed.get(0)),
             argenprop.listings(raw_pages, parsed=parsed.get(1)),
             meli.listings(raw_pages, parsed=parsed.get(2))]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return conform_listing(union, keep=["seq", "pos"])


def quarantine_pages(raw_pages: DataFrame, parsed: dict | None = None) -> DataFrame:
    """Result and item pages that yield no listings, with the reason."""
    parsed = parsed or {}
    return (zonaprop.failed_pages(raw_pages, parsed=parsed.get(0))
            .unionByName(argenprop.failed_pages(raw_pages, parsed=parsed.get(1)))
            .unionByName(meli.failed_pages(raw_pages, parsed=parsed.get(2))))


def dedup_by_url(extracted: DataFrame) -> DataFrame:
    """One row per (operation, page, url): the first seen by (seq, pos), kept whole.

    A grouped ``min_by`` with partial aggregation: each task keeps one
    candidate per key before the shuffle, so a repeated url costs one row
    per task, not one per copy.
    """
    row = F.struct(*[F.col(c) for c in LISTING_COLUMNS])
    first = F.min_by(row, F.struct("seq", "pos"))
    return (extracted.groupBy("operation", "page", "url").agg(first.alias("r"))
            .select(*[F.col("r")[c].alias(c) for c in LISTING_COLUMNS]))


def refresh_run_summary(raw_pages: DataFrame) -> DataFrame:
    """Per portal and operation: pages fetched, failed, listings extracted, kept, duplicates."""
    pages = raw_pages.where(F.col("kind").isin("results", "items"))
    keys = ["page", "operation"]
    counted = pages.groupBy(*keys).agg(F.count(F.lit(1)).alias("pages"))
    failed = (quarantine_pages(raw_pages).join(pages.select("seq", "operation"), "seq")
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("failed")))
    from ..session import ensure_checkpoint_dir
    ensure_checkpoint_dir(raw_pages.sparkSession)
    # Extracted once: both the extracted and the kept counts read these rows.
    extracted = extracted_listings(raw_pages).checkpoint()
    n_extracted = extracted.groupBy(*keys).agg(F.count(F.lit(1)).alias("extracted"))
    kept = dedup_by_url(extracted).groupBy(*keys).agg(F.count(F.lit(1)).alias("kept"))
    out = (counted.join(failed, keys, "left").join(n_extracted, keys, "left")
           .join(kept, keys, "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "page", "operation", F.col("pages").cast("bigint"),
        F.coalesce("failed", zero).alias("failed"),
        F.coalesce("extracted", zero).alias("extracted"),
        F.coalesce("kept", zero).alias("kept"),
        (F.coalesce("extracted", zero) - F.coalesce("kept", zero)).alias("duplicates"))


def texts_read_as_numbers(raw_pages: DataFrame) -> DataFrame:
    """Every text page extraction reads as a number, with its page, field and value."""
    seeds = raw_pages.where(F.col("page").isin(0, 1) & (F.col("kind") == "seed"))
    seed = argenprop.seed_texts(seeds)
    counts = (seed.where(F.col("h1").isNotNull())
              .select("seq", F.lit("result_count").alias("field"), F.col("h1").alias("text")))
    links = seed.select("seq", F.lit("page_link").alias("field"),
                        F.explode("links").alias("text"))
    seed_pages = seeds.select("seq", F.col("page").alias("portal"))
    counts = counts.join(seed_pages, "seq").where(F.col("portal") == 0).drop("portal")
    links = links.join(seed_pages, "seq").where(F.col("portal") == 1).drop("portal")
    parts = [zonaprop.texts_read_as_numbers(raw_pages), argenprop.texts_read_as_numbers(raw_pages),
             meli.texts_read_as_numbers(raw_pages), counts, links]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("seq", "field", "text", digits_to_int(F.col("text")).alias("value"))


def _distinct_texts(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def normalize_currency(raw_pages: DataFrame, search_requests: DataFrame) -> DataFrame:
    """Each distinct currency text of pages and requests with its code."""
    texts = _distinct_texts([zonaprop.currency_texts(raw_pages),
                             argenprop.currency_texts(raw_pages),
                             meli.currency_texts(raw_pages),
                             search_requests.select(F.col("currency").alias("text"))])
    return texts.select("text", currency_code(F.col("text")).alias("currency"))


def normalize_operation(raw_pages: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Each distinct operation text of history rows and portal price entries, as code and word."""
    texts = _distinct_texts([raw_listings.select(F.col("operation_type").alias("text")),
                             zonaprop.operation_texts(raw_pages)])
    code = operation_code(F.col("text"))
    return texts.select("text", code.alias("operation"), operation_spanish(code).alias("spanish"))


def normalize_property_type(raw_pages: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Each distinct property type text of history rows and portal postings with its code."""
    texts = _distinct_texts([raw_listings.select(F.col("property_type").alias("text")),
                             zonaprop.type_texts(raw_pages)])
    return texts.select("text", property_type_code(F.col("text")).alias("property_type"))


def distinct_listings_approx(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per portal and operation: exact row count and a HyperLogLog++ estimate of distinct urls."""
    return listings.groupBy("page", "operation").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("url", rsd).alias("urls"))


def listings_snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys (operation, page, url) whose set of distinct rows differs between two snapshots.

    Two aggregations and no join: distinct rows of both sides are grouped
    to find one-sided rows, then grouped by key.
    """
    sides = (old.select(*LISTING_COLUMNS).withColumn("side", F.lit(0))
             .unionByName(new.select(*LISTING_COLUMNS).withColumn("side", F.lit(1))))
    rows = sides.groupBy(*LISTING_COLUMNS).agg(F.min("side").alias("lo"), F.max("side").alias("hi"))
    per_key = rows.groupBy("operation", "page", "url").agg(
        F.max(F.when(F.col("lo") != F.col("hi"), 0).otherwise(1)).alias("one_sided"),
        F.max(F.when(F.col("lo") == 0, 1).otherwise(0)).alias("in_old"),
        F.max(F.when(F.col("hi") == 1, 1).otherwise(0)).alias("in_new"),
        F.min(F.when(F.col("lo") == 0, F.col("price"))).alias("old_price"),
        F.min(F.when(F.col("hi") == 1, F.col("price"))).alias("new_price"))
    status = (F.when((F.col("in_old") == 1) & (F.col("in_new") == 1), F.lit("changed"))
              .when(F.col("in_new") == 1, F.lit("added")).otherwise(F.lit("removed")))
    return (per_key.where(F.col("one_sided") == 1)
            .select("operation", "page", "url", status.alias("status"), "old_price", "new_price"))


def live_market_summary(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per operation, neighborhood and currency of the live snapshot: listings, median price
    and median price per m² (over listings with a known area), from mergeable quantile sketches.

    Zero prices (unpriced listings) are left out of both medians.
    """
    priced = F.when(F.col("price") > 0, F.col("price"))
    per_m2 = F.when((F.col("price") > 0) & (F.col("total_surf") > 0),
                    F.col("price") / F.col("total_surf"))
    return listings.groupBy("operation", "neighborhood", "currency").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx(priced, 0.5, accuracy).alias("median_price"),
        F.percentile_approx(per_m2, 0.5, accuracy).alias("median_price_m2"))


def address_key(address: Column) -> Column:
    """An address compared across portals: lower case, white space collapsed and trimmed."""
    return F.trim(F.lower(F.regexp_replace(address, r"\s+", " ")))


def listing_address_groups(listings: DataFrame) -> DataFrame:
    """Connected components of listings linked by a shared url or address within an operation.

    Each listing links its url to its address, so a url or an address that
    many listings share is one node, never all pairs of them.  A group is
    named by its smallest url; listings without an address still group by url.
    """
    def node(kind: str, value: Column) -> Column:
        return F.concat_ws("\n", F.lit(kind), "operation", value)

    address = address_key(F.col("address"))
    rows = listings.select("operation", "page", "url", node("url", F.col("url")).alias("by_url"),
                           F.when(address != "", node("address", address)).alias("by_address"))
    found = connected_components(rows, "by_url", "by_address")
    placed = (rows.select("operation", "page", "url", "by_url").distinct()
              .join(found, F.col("by_url") == F.col("node"), "left")
              .select("operation", "page", "url", F.coalesce("component", "by_url").alias("component")))
    groups = placed.groupBy("component").agg(F.min("url").alias("group_id"),
                                             F.count(F.lit(1)).alias("group_size"))
    return placed.join(groups, "component").select("operation", "page", "url", "group_id", "group_size")


# Reference SQL (DuckDB dialect) for the tests; exact distinct counts satisfy the estimate.
DISTINCT_LISTINGS_SQL = ("SELECT page, operation, count(*) AS rows, count(DISTINCT url) AS urls "
                         "FROM listings GROUP BY page, operation")
