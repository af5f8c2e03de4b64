"""Exchange rates from stored quote replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json_text import is_json
from ..schemas import FX_QUOTE


def usable_quotes(fx_quotes: DataFrame) -> DataFrame:
    """Quotes that are valid JSON with a numeric ``blue.value_sell`` above 0, as (fetched_at, rate)."""
    rate = F.from_json("body", FX_QUOTE, {"allowNonNumericNumbers": "false"})["blue"]["value_sell"]
    return (fx_quotes
            .where(is_json(F.col("body")))
            .select("fetched_at", rate.alias("rate"))
            .where((F.col("rate") > 0) & (F.col("rate") < float("inf"))))


def extract_fx_rate(fx_quotes: DataFrame) -> DataFrame:
    """The latest usable rate as one row (fetched_at, rate); the largest rate on a tie; none gives no row."""
    latest = usable_quotes(fx_quotes).agg(F.max(F.struct("fetched_at", "rate")).alias("q"))
    return latest.where(F.col("q").isNotNull()).select("q.fetched_at", "q.rate")


def latest_rate(fx_quotes: DataFrame) -> Column:
    """The latest usable rate as a literal column (NULL without one).

    The rate is one number, so it is computed once by a one-row aggregate and
    inlined; every expression that uses it then reads a constant instead of
    re-running a subquery over the quotes.
    """
    row = extract_fx_rate(fx_quotes).first()
    return F.lit(row["rate"] if row is not None else None).cast("double")


def fx_rate_asof(updates: DataFrame, fx_quotes: DataFrame) -> DataFrame:
    """For each update (earliest ``received_at`` per request_id), the quote in force when it arrived.

    An as-of join bucketed by calendar day: an update first looks at the
    quotes of its own day up to its arrival time (an equi-join on the day,
    so no update is compared with the whole quote history), and otherwise
    takes the last quote of any earlier day.  The per-day table has one row
    per calendar day, so its running maximum is bounded by the calendar, not
    by the data.  Both quote tables are small by construction (a quote every
    few hours, a row per day), so Catalyst broadcasts them by its size
    estimate; if they were large it would plan shuffle joins instead.
    """
    quotes = (usable_quotes(fx_quotes).groupBy("fetched_at").agg(F.max("rate").alias("rate"))
              .withColumn("day", F.to_date("fetched_at")))
    arrivals = (updates.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
                .withColumn("day", F.to_date("received_at")))

    same_day = (arrivals.join(quotes.select("day", "fetched_at", "rate"), on="day")
                .where(F.col("fetched_at") <= F.col("received_at"))
                .groupBy("request_id")
                .agg(F.max(F.struct("fetched_at", "rate")).alias("same_day")))

    per_day = quotes.groupBy("day").agg(F.max(F.struct("fetched_at", "rate")).alias("last"))
    days = (arrivals.select("day").distinct().withColumn("last", F.lit(None).cast(
        per_day.schema["last"].dataType)).unionByName(per_day))
    ordinal = F.datediff("day", F.lit("1970-01-01").cast("date"))
    earlier = Window.orderBy(ordinal).rangeBetween(Window.unboundedPreceding, -1)
    prior = (days.withColumn("prior", F.max("last").over(earlier))
             .groupBy("day").agg(F.max("prior").alias("prior")))

    joined = (arrivals.join(same_day, "request_id", "left")
              .join(prior, "day", "left"))
    best = F.coalesce(F.col("same_day"), F.col("prior"))
    return joined.select("request_id", "received_at", best["fetched_at"].alias("quote_at"),
                         best["rate"].alias("rate"))


# Reference SQL (DuckDB dialect) for the tests.

USABLE_QUOTES_SQL = """
SELECT fetched_at, CAST(json_extract(body, '$.blue.value_sell') AS DOUBLE) AS rate
FROM fx_quotes
WHERE json_valid(body)
  AND json_type(json_extract(body, '$.blue.value_sell')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND CAST(json_extract(body, '$.blue.value_sell') AS DOUBLE) > 0
"""

EXTRACT_FX_RATE_SQL = f"""
WITH q AS ({USABLE_QUOTES_SQL})
SELECT fetched_at, max(rate) AS rate FROM q
WHERE fetched_at = (SELECT max(fetched_at) FROM q)
GROUP BY fetched_at
"""

FX_RATE_ASOF_SQL = f"""
WITH q AS (SELECT fetched_at, max(rate) AS rate FROM ({USABLE_QUOTES_SQL}) GROUP BY fetched_at),
u AS (SELECT request_id, min(received_at) AS received_at FROM updates GROUP BY request_id),
best AS (
  SELECT u.request_id, max(q.fetched_at) AS quote_at
  FROM u JOIN q ON q.fetched_at <= u.received_at GROUP BY u.request_id)
SELECT u.request_id, u.received_at, best.quote_at, q.rate
FROM u LEFT JOIN best USING (request_id) LEFT JOIN q ON q.fetched_at = best.quote_at
"""
