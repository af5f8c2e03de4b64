"""Questions to the history of listing refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["operation", "page"]
LISTING = [*PAIR, "url"]


def numbered_refreshes(snapshots: DataFrame) -> DataFrame:
    """The refreshes of each portal and operation, numbered from 1: ``run_at``, ``run``, ``runs``.

    A pair has one row per refresh, a few hundred in years, so the window stays small.
    """
    pair = Window.partitionBy(*PAIR)
    return (snapshots.select(*PAIR, "run_at").distinct()
            .select("*", F.row_number().over(pair.orderBy("run_at")).cast("bigint").alias("run"),
                    F.count(F.lit(1)).over(pair).alias("runs")))


def stale_listings(listings: DataFrame, snapshots: DataFrame, n: int = 3) -> DataFrame:
    """Live listings that none of the last ``n`` refreshes of their portal and operation has seen.

    ``missed`` counts the refreshes since the listing was last seen, or all of them.
    """
    refreshes = numbered_refreshes(snapshots)
    pairs = refreshes.select(*PAIR, "runs").distinct()
    seen = snapshots.groupBy(*LISTING).agg(F.max("run_at").alias("run_at")).join(
        refreshes.drop("runs"), [*PAIR, "run_at"])
    missed = F.col("runs") - F.coalesce("run", F.lit(0))
    return (listings.select(*LISTING).distinct().join(pairs, PAIR).join(seen, LISTING, "left")
            .where(F.col("run").isNull() | (missed >= n))
            .select(*LISTING, F.col("run_at").alias("last_seen"), missed.cast("bigint").alias("missed")))


def listing_price_history(snapshots: DataFrame) -> DataFrame:
    """One row for each run of successive refreshes that hold a listing at one price and currency.

    A refresh without the listing ends the run.  If a refresh holds a listing
    several times, the smallest price, then currency, counts.
    """
    held = (snapshots.groupBy(*LISTING, "run_at").agg(F.min(F.struct("price", "currency")).alias("offer"))
            .join(numbered_refreshes(snapshots), [*PAIR, "run_at"]))
    listing = Window.partitionBy(*LISTING).orderBy("run")
    same = ((F.lag("run").over(listing) == F.col("run") - 1) & (F.lag("offer").over(listing) == F.col("offer")))
    spells = (held.withColumn("fresh", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
              .withColumn("spell", F.sum("fresh").over(listing))
              .groupBy(*LISTING, "spell", "offer", "runs")
              .agg(F.min("run_at").alias("first_seen"), F.max("run_at").alias("last_seen"),
                   F.count(F.lit(1)).alias("refreshes"), F.max("run").alias("last_run")))
    before = F.lag("offer").over(Window.partitionBy(*LISTING).orderBy("spell"))
    change = F.when(before["currency"] == F.col("offer.currency"),
                    F.col("offer.price").cast("bigint") - before["price"].cast("bigint"))
    return spells.select(*LISTING, "first_seen", "last_seen", "refreshes", "offer.price", "offer.currency",
                         change.alias("price_change"), (F.col("last_run") == F.col("runs")).alias("is_current"))


def time_on_market(snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    """The share of listings still online after each number of refreshes, by portal and operation.

    The live table is the latest refresh.  Listings still in it count as online
    up to then, not as gone (the Kaplan-Meier estimate).  Those of a pair's
    first refresh are left out, as nobody knows how long they were online.
    Listings are first counted by age, so later steps see a few hundred rows a pair.
    """
    runs = numbered_refreshes(snapshots)
    live = listings.select(*LISTING).distinct()
    latest = runs.groupBy(*PAIR).agg(F.max("runs").alias("stored")).join(
        live.select(*PAIR, F.lit(1).alias("live")).distinct(), PAIR, "left").select(
        *PAIR, (F.col("stored") + F.coalesce("live", F.lit(0))).alias("latest"))
    seen = snapshots.select(*LISTING, "run_at").distinct().join(runs, [*PAIR, "run_at"]).select(*LISTING, "run")
    now = live.join(latest, PAIR).select(*LISTING, F.col("latest").alias("run"))
    ages = (seen.union(now).groupBy(*LISTING).agg(F.min("run").alias("first"), F.max("run").alias("last"))
            .where("first > 1").join(latest, PAIR)
            .select(*PAIR, (F.least("last", F.col("latest") - 1) - F.col("first") + 1).alias("age"),
                    (F.col("last") < F.col("latest")).cast("bigint").alias("gone"))
            .where("age > 0").groupBy(*PAIR, "age").agg(F.count(F.lit(1)).alias("n"), F.sum("gone").alias("gone")))
    every = (ages.groupBy(*PAIR).agg(F.max("age").alias("oldest"))
             .select(*PAIR, F.explode(F.sequence(F.lit(1).cast("bigint"), "oldest")).alias("age")))
    pair = Window.partitionBy(*PAIR).orderBy("age")
    older = pair.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counted = every.join(ages, [*PAIR, "age"], "left").select(
        *PAIR, F.col("age").cast("int").alias("age"), F.sum("n").over(older).alias("at_risk"),
        F.coalesce("gone", F.lit(0)).alias("gone"))
    return counted.withColumn("share_online", F.product(1 - F.col("gone") / F.col("at_risk")).over(pair))


# Reference SQL (DuckDB dialect) for the tests.
TIME_ON_MARKET_SQL = """
WITH held AS (SELECT operation, page, url, run_at FROM listing_snapshots
              UNION SELECT operation, page, url, TIMESTAMP '9999-01-01' FROM listings),
runs AS (SELECT operation, page, run_at, row_number() OVER (PARTITION BY operation, page ORDER BY run_at) AS run,
                count(*) OVER (PARTITION BY operation, page) AS latest
         FROM (SELECT DISTINCT operation, page, run_at FROM held)),
online AS (SELECT operation, page, url, min(run) AS first, max(run) AS last, any_value(latest) AS latest
           FROM held JOIN runs USING (operation, page, run_at) GROUP BY ALL HAVING min(run) > 1),
days AS (SELECT operation, page, first, last, unnest(generate_series(first, least(last, latest - 1))) AS run FROM online),
counted AS (SELECT operation, page, (run - first + 1)::INT AS age, count(*) AS at_risk, count(*) FILTER (run = last) AS gone
            FROM days GROUP BY ALL)
SELECT *, product(1 - gone / at_risk) OVER (PARTITION BY operation, page ORDER BY age) AS share_online FROM counted
"""

STALE_LISTINGS_SQL = """
WITH refreshes AS (SELECT DISTINCT operation, page, run_at FROM listing_snapshots),
live AS (SELECT DISTINCT operation, page, url FROM listings),
seen AS (SELECT l.operation, l.page, l.url, max(s.run_at) AS last_seen
         FROM live l LEFT JOIN listing_snapshots s USING (operation, page, url) GROUP BY ALL)
SELECT s.operation, s.page, s.url, s.last_seen,
       count(*) FILTER (s.last_seen IS NULL OR r.run_at > s.last_seen) AS missed
FROM seen s JOIN refreshes r USING (operation, page)
GROUP BY ALL
HAVING s.last_seen IS NULL OR count(*) FILTER (r.run_at > s.last_seen) >= 3
"""

LISTING_PRICE_HISTORY_SQL = """
WITH refreshes AS (SELECT operation, page, run_at,
                          row_number() OVER (PARTITION BY operation, page ORDER BY run_at) AS run,
                          count(*) OVER (PARTITION BY operation, page) AS runs
                   FROM (SELECT DISTINCT operation, page, run_at FROM listing_snapshots)),
held AS (SELECT DISTINCT ON (operation, page, url, run_at) operation, page, url, run_at, price, currency
         FROM listing_snapshots ORDER BY operation, page, url, run_at, price, currency),
numbered AS (SELECT *, run - row_number() OVER (PARTITION BY operation, page, url, price, currency ORDER BY run) AS island
             FROM held JOIN refreshes USING (operation, page, run_at)),
spells AS (SELECT operation, page, url, price, currency, island, runs, min(run_at) AS first_seen,
                  max(run_at) AS last_seen, count(*) AS refreshes, max(run) AS last_run
           FROM numbered GROUP BY ALL)
SELECT operation, page, url, first_seen, last_seen, refreshes, price, currency,
       CASE WHEN lag(currency) OVER w = currency THEN price::BIGINT - lag(price) OVER w END AS price_change,
       last_run = runs AS is_current
FROM spells WINDOW w AS (PARTITION BY operation, page, url ORDER BY first_seen)
"""
