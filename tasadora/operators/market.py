"""Valuations held against prices: live asking prices, and past sales as a test of the method."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import HISTORY_COLUMNS, LISTING_COLUMNS
from .fx import EXTRACT_FX_RATE_SQL
from .history import SALE
from .valuation import ESTIMATE_VALUE_REPAIRED_SQL, TOLERANCE, batch_valuation, rounded_mean, to_ars


def value_live_listings(listings: DataFrame, history: DataFrame, rate: Column) -> DataFrame:
    """Every live sale listing with an estimate from past sales, and its asking price as a share of that.

    Listings that agree in neighborhood, rooms, type and area are valued once.
    A ``ratio`` well below 1 marks a possible bargain.
    """
    fields = {"neighborhood": F.nullif("neighborhood", F.lit("")), "rooms": F.nullif("rooms", F.lit(0)),
              "property_type": F.lower(F.nullif("property_type", F.lit(""))),
              "surface_total": F.nullif("total_surf", F.lit(0))}
    request = F.struct(*[value.alias(name) for name, value in fields.items()])
    offers = (listings.where((F.col("operation") == "SALE") & (F.col("price") > 0))
              .select("url", "page", "price", "currency", request.alias("request"))
              .withColumn("request_id", F.to_json("request")))
    valued = batch_valuation(offers.select("request_id", "request.*").distinct(), history, rate, repaired=True)
    asking = to_ars(F.col("price").cast("bigint"), F.col("currency"), rate)
    return offers.join(valued, "request_id").select(
        "url", "page", "price", "currency", "status", F.col("ars").alias("estimate_ars"),
        F.col("usd").alias("estimate_usd"), asking.alias("asking_ars"),
        F.when(F.col("ars") > 0, asking / F.col("ars")).alias("ratio"))


def earlier_comparables(sales: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Count ``n`` and price sum ``total`` of the earlier comparable sales, for each kind of dwelling, area and day.

    Sales are first summed by kind, area and day.  Each day then looks up the
    running sums of every area within the tolerance, so the work grows with
    days and areas, not with pairs of sales.
    """
    kind = ["neighborhood", "currency", "rooms", "property_type"]
    days = (sales.groupBy(*kind, "surface_total", F.unix_date("created_on").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("bigint")).alias("total")))
    areas = days.select(*kind, "surface_total").distinct()
    bucket = F.floor(F.col("surface_total") / tolerance)
    around = areas.withColumn("bucket", F.explode(F.sequence(bucket - 2, bucket + 2)))
    other = areas.select(*kind, bucket.alias("bucket"), F.col("surface_total").alias("area"))
    near = around.join(other, [*kind, "bucket"]).where(
        F.col("area").between(F.col("surface_total") - tolerance, F.col("surface_total") + tolerance)).drop("bucket")
    sold = days.select(*kind, F.col("surface_total").alias("area"), "day",
                       F.lit(None).cast("float").alias("surface_total"), "n", "total")
    asked = days.drop("n", "total").join(near, [*kind, "surface_total"]).select(
        *kind, "area", "day", "surface_total", F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("total"))
    before = Window.partitionBy(*kind, "area").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    return (sold.union(asked)
            .select(*kind, "surface_total", "day", F.sum("n").over(before).alias("n"), F.sum("total").over(before).alias("total"))
            .where(F.col("surface_total").isNotNull())
            .groupBy(*kind, "surface_total", F.date_from_unix_date("day").alias("created_on"))
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0"))


def valuation_backtest(history: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """How far the mean of earlier comparable sales misses real prices, by neighborhood and currency.

    Only sales before the valued one count, so later sales never change an error.
    """
    sales = (history.where((F.col("operation_type") == SALE) & (F.col("price") > 0))
             .select(*HISTORY_COLUMNS).distinct())
    keys = ["neighborhood", "currency", "rooms", "property_type", "surface_total", "created_on"]
    estimate = rounded_mean("total", "n")
    return (sales.join(earlier_comparables(sales, tolerance), keys, "left")
            .withColumn("error", F.abs(estimate - F.col("price")) / F.col("price"))
            .groupBy("neighborhood", "currency")
            .agg(F.count(F.lit(1)).alias("sales"), F.count("error").alias("estimated"),
                 F.median("error").alias("median_error")))


def sale_price_index(history: DataFrame) -> DataFrame:
    """Monthly sale prices per m² of each neighborhood and currency, against those usual for the same dwellings.

    100 is the usual level.  As each sale is held against the mean of its own
    type and number of rooms, a month with many small flats doesn't look dear.
    Repeated loads of a sale count once.  Sales are summed by kind and month
    first; all later steps work on these sums.
    """
    area = F.col("surface_total").cast("double")
    month = F.trunc("created_on", "month")
    place = ["neighborhood", "currency"]
    sums = (history.where((F.col("operation_type") == SALE) & (F.col("price") > 0) & (area > 0) & (area < float("inf")))
            .select(*HISTORY_COLUMNS).distinct()
            .groupBy(*place, "property_type", "rooms", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price") / area).alias("total")))
    kind = Window.partitionBy(*place, "property_type", "rooms")
    usual = F.sum("total").over(kind) / F.sum("n").over(kind)
    months = (sums.withColumn("usual", usual * F.col("n")).where("month IS NOT NULL").groupBy(*place, "month")
              .agg(F.sum("n").alias("sales"), (100 * F.sum("total") / F.sum("usual")).alias("price_index")))
    year_before = Window.partitionBy(*place).orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    return months.withColumn("yearly_ratio", F.col("price_index") / F.first("price_index").over(year_before))


def rental_yield(listings: DataFrame, rate: Column, tolerance: int = TOLERANCE) -> DataFrame:
    """What each live sale listing would earn in rent a year, as a share of its price.

    The monthly rent is the median of live rentals in the same neighborhood with
    the same rooms and about the same area.  Rentals are counted by area and
    price, and each area is looked up once, so equal dwellings share the work.
    """
    ars = F.when(F.col("currency") == "ARS", F.col("price").cast("double")).otherwise(F.col("price") * rate)
    offers = (listings.select(*LISTING_COLUMNS).distinct()
              .where("price > 0 AND rooms > 0 AND total_surf > 0 AND neighborhood <> ''")
              .select("operation", "page", "url", "price", "currency", "neighborhood", "rooms",
                      F.col("total_surf").cast("bigint").alias("area"), ars.alias("ars")).where("ars IS NOT NULL"))
    dwelling = ["neighborhood", "rooms", "area"]
    sales = offers.where(F.col("operation") == "SALE")
    rentals = offers.where(F.col("operation") == "RENT").groupBy(*dwelling, "ars").agg(F.count(F.lit(1)).alias("n"))
    around = sales.select(*dwelling).distinct().select(
        "neighborhood", "rooms", F.col("area").alias("own"),
        F.explode(F.sequence(F.col("area") - tolerance, F.col("area") + tolerance)).alias("area"))
    rents = (around.join(rentals, dwelling).groupBy("neighborhood", "rooms", F.col("own").alias("area"))
             .agg(F.sum("n").alias("rentals"), F.percentile("ars", 0.5, F.col("n")).alias("monthly_rent")))
    return sales.join(rents, dwelling, "left").select(
        "page", "url", "price", "currency", F.coalesce("rentals", F.lit(0)).alias("rentals"), "monthly_rent",
        (12 * F.col("monthly_rent") / F.col("ars")).alias("gross_yield"))


# Reference SQL (DuckDB dialect) for the tests.
SALE_PRICE_INDEX_SQL = """
WITH sales AS (SELECT *, price / surface_total::DOUBLE AS m2, date_trunc('month', created_on)::DATE AS month
               FROM (SELECT DISTINCT * FROM history)
               WHERE operation_type = 'Venta' AND price > 0 AND surface_total > 0 AND isfinite(surface_total)),
normed AS (SELECT *, avg(m2) OVER (PARTITION BY neighborhood, currency, property_type, rooms) AS norm FROM sales),
months AS (SELECT neighborhood, currency, month, count(*) AS sales, 100 * sum(m2) / sum(norm) AS price_index
           FROM normed WHERE month IS NOT NULL GROUP BY ALL)
SELECT m.*, m.price_index / b.price_index AS yearly_ratio
FROM months m LEFT JOIN months b ON b.neighborhood IS NOT DISTINCT FROM m.neighborhood
  AND b.currency IS NOT DISTINCT FROM m.currency AND b.month + INTERVAL 1 YEAR = m.month
"""

RENTAL_YIELD_SQL = f"""
WITH fx AS (SELECT max(rate) AS rate FROM ({EXTRACT_FX_RATE_SQL})),
offers AS (SELECT row_number() OVER () AS id, o.*, CASE WHEN currency = 'ARS' THEN price ELSE price * fx.rate END AS ars
           FROM (SELECT DISTINCT * FROM listings) o CROSS JOIN fx
           WHERE price > 0 AND rooms > 0 AND total_surf > 0 AND neighborhood <> ''),
rents AS (SELECT s.id, count(r.id) AS rentals, median(r.ars) AS monthly_rent
          FROM offers s LEFT JOIN offers r ON r.operation = 'RENT' AND r.ars IS NOT NULL AND r.neighborhood = s.neighborhood
            AND r.rooms = s.rooms AND r.total_surf BETWEEN s.total_surf - 10 AND s.total_surf + 10
          WHERE s.operation = 'SALE' AND s.ars IS NOT NULL GROUP BY s.id)
SELECT page, url, price, currency, rentals, monthly_rent, 12 * monthly_rent / ars AS gross_yield
FROM offers JOIN rents USING (id)
"""

VALUE_LIVE_LISTINGS_SQL = f"""
WITH offers AS MATERIALIZED (
  SELECT row_number() OVER () AS request_id, url, page, price, currency, nullif(neighborhood, '') AS neighborhood,
         nullif(rooms, 0) AS rooms, nullif(property_type, '') AS property_type, nullif(total_surf, 0) AS surface_total
  FROM listings WHERE operation = 'SALE' AND price > 0),
valuation_requests AS (SELECT request_id, neighborhood, rooms, property_type, surface_total FROM offers),
valued AS ({ESTIMATE_VALUE_REPAIRED_SQL}),
fx AS (SELECT max(rate) AS rate FROM ({EXTRACT_FX_RATE_SQL})),
priced AS (SELECT o.*, v.status, v.ars, v.usd,
                  CASE WHEN currency = 'ARS' THEN price ELSE trunc(price * fx.rate)::BIGINT END AS asking_ars
           FROM offers o JOIN valued v USING (request_id) CROSS JOIN fx)
SELECT url, page, price, currency, status, ars AS estimate_ars, usd AS estimate_usd, asking_ars,
       CASE WHEN ars > 0 THEN asking_ars / ars END AS ratio
FROM priced
"""

VALUATION_BACKTEST_SQL = """
WITH sales AS (SELECT row_number() OVER () AS id, * FROM (
                 SELECT DISTINCT * FROM history WHERE operation_type = 'Venta' AND price > 0)),
valued AS (SELECT s.id, any_value(s.neighborhood) AS neighborhood, any_value(s.currency) AS currency,
                  any_value(s.price) AS price, count(c.id) AS n, sum(c.price) AS total
           FROM sales s LEFT JOIN sales c
             ON c.created_on < s.created_on AND c.neighborhood = s.neighborhood AND c.currency = s.currency
            AND c.rooms = s.rooms AND c.property_type = s.property_type
            AND c.surface_total BETWEEN s.surface_total - 10 AND s.surface_total + 10
           GROUP BY s.id),
errors AS (SELECT *, CASE WHEN n > 0 THEN abs((2 * total + n) // (2 * n) - price) / price::DOUBLE END AS error FROM valued)
SELECT neighborhood, currency, count(*) AS sales, count(error) AS estimated, median(error) AS median_error
FROM errors GROUP BY neighborhood, currency
"""
