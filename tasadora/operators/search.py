"""Equality search over the live listings, one request or a whole table of them.

A request names an operation ('venta' or 'alquiler') and optionally a
neighborhood, room count, price, currency and property type; the answer is
the matching listings ordered by url, then portal, cut to the first ten.

Scale design.  A request that gives only the operation matches every
listing of that operation, so joining requests to listings and ranking
afterwards would emit requests x listings rows.  Instead the top ten are
computed on the listings side, once per request shape in use (which of the
five optional fields the request gives): a window partitioned by the
operation and the fields of the shape, limited to ten rows.  Spark plans
that as a partial per-task limit before the shuffle, so even the group
holding every sale sends at most ten rows per task.  Identical requests are
merged first, and the join back to requests is an equi-join on the shape
and its fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.normalize import request_operation

TOP_N = 10
# The optional request fields, their listing columns and bit in the request shape.
FIELDS = [("neighborhood", 1), ("rooms", 2), ("price", 4), ("currency", 8), ("property_type", 16)]
# What identical requests share, and the key of the listings that answer them.
SIGNATURE = ["op"] + [name for name, _ in FIELDS]
GROUP = ["op", "shape"] + ["k_" + name for name, _ in FIELDS]
RESULT_COLUMNS = ["neighborhood", "rooms", "price", "currency", "property_type", "url", "page"]
# Order of results within a request: url, then portal; the rest only makes ties deterministic.
ORDER = ["url", "page", "price", "currency", "property_type", "rooms", "neighborhood"]


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with the listings operation they select and upper-cased currency and type.

    ``op`` is NULL for an operation other than 'venta' or 'alquiler' (any
    case); such a request selects nothing.  ``valid`` is false when the
    operation is missing.
    """
    return requests.select(
        "request_id",
        request_operation(F.col("operation")).alias("op"),
        F.col("operation").isNotNull().alias("valid"),
        "neighborhood", "rooms", "price",
        F.upper("currency").alias("currency"),
        F.upper("property_type").alias("property_type"))


def _shape(prefix: str = "") -> Column:
    out = F.lit(0)
    for name, bit in FIELDS:
        out = out + F.when(F.col(prefix + name).isNotNull(), bit).otherwise(0)
    return out


def search_listings(listings: DataFrame, operacion: str, ubicacion: str | None = None,
                    ambientes: int | None = None, precio: int | None = None,
                    moneda: str | None = None, tipo: str | None = None) -> DataFrame:
    """Every listing matching one request, no limit.  Unknown operations give no rows."""
    op = {"venta": "SALE", "alquiler": "RENT"}.get((operacion or "").lower())
    cond = F.col("operation") == F.lit(op) if op else F.lit(False)
    for col, value in [("neighborhood", ubicacion), ("rooms", ambientes), ("price", precio),
                       ("currency", moneda.upper() if moneda is not None else None),
                       ("property_type", tipo.upper() if tipo is not None else None)]:
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    return listings.where(cond).select(*RESULT_COLUMNS)


def _shapes_in_use(sigs: DataFrame) -> list[int]:
    """The request shapes present: at most 32 small integers."""
    return sorted(r[0] for r in sigs.select("shape").distinct().collect())


def _asked_listings(sigs: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings once for each request shape in use, keyed by its fields, where some request asks for them.

    Catalyst broadcasts the request side when its estimated size is under the
    broadcast threshold, else it plans a shuffle join.
    """
    shapes = F.array(*[F.lit(s) for s in _shapes_in_use(sigs)]).cast("array<int>")
    shape = F.col("shape")
    keyed = listings.select(F.col("operation").alias("op"), *RESULT_COLUMNS).withColumn("shape", F.explode(shapes))
    for name, bit in FIELDS:
        keyed = keyed.withColumn("k_" + name, F.when(shape.bitwiseAND(bit) != 0, F.col(name)))
    wanted = sigs.select("op", "shape", *[F.col(name).alias("w_" + name) for name, _ in FIELDS])
    semi = [keyed["op"] == wanted["op"], keyed["shape"] == wanted["shape"]]
    semi += [keyed["k_" + name].eqNullSafe(wanted["w_" + name]) for name, _ in FIELDS]
    return keyed.join(wanted, semi, "left_semi")


def _to_requests(reqs: DataFrame, sigs: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    """``request_id`` and the given columns of what was found for the request's shape and fields."""
    cond = [sigs["op"] == found["op"], sigs["shape"] == found["shape"]]
    cond += [sigs[name].eqNullSafe(found["k_" + name]) for name, _ in FIELDS]
    per_sig = sigs.join(found, cond, "inner").select(
        *[sigs[c].alias("s_" + c) for c in SIGNATURE], *[found[c].alias("m_" + c) for c in columns])
    back = [reqs[c].eqNullSafe(per_sig["s_" + c]) for c in SIGNATURE]
    return reqs.join(per_sig, back, "inner").select("request_id", *[F.col("m_" + c).alias(c) for c in columns])


def _searches(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests that can match something, and their distinct signatures."""
    reqs = normalized_requests(requests).where(F.col("op").isNotNull() & F.col("valid"))
    return reqs, reqs.select(*SIGNATURE).distinct().withColumn("shape", _shape())


def search_top_n(requests: DataFrame, listings: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Per request: its first ``limit`` matches by (url, page), with rank 1..limit."""
    reqs, sigs = _searches(requests)
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(*ORDER))
    ranked = _asked_listings(sigs, listings).withColumn("rank", rank).where(F.col("rank") <= limit)
    return _to_requests(reqs, sigs, ranked, ["rank", *RESULT_COLUMNS])


def count_matches(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Per request with a match: how many listings match it."""
    reqs, sigs = _searches(requests)
    counts = _asked_listings(sigs, listings).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("matches"))
    return _to_requests(reqs, sigs, counts, ["matches"])


def batch_search(requests: DataFrame, listings: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Per request, its first ``limit`` matching listings (the columns of a search answer)."""
    return search_top_n(requests, listings, limit).select("request_id", *RESULT_COLUMNS)


def search_hit_rate(requests: DataFrame, listings: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Per requested neighborhood (NULL its own group): requests, valid ones and ones with hits."""
    hits = (search_top_n(requests, listings, limit).where(F.col("rank") == 1)
            .select("request_id", F.lit(1).alias("hit")))
    joined = requests.join(hits, "request_id", "left")
    return joined.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("operation").alias("valid"),
        F.count("hit").alias("with_hits"))


# Reference SQL (DuckDB dialect) for the tests.

_SQL_MATCHES = """
SELECT r.request_id, l.neighborhood, l.rooms, l.price, l.currency, l.property_type, l.url, l.page,
       row_number() OVER (PARTITION BY r.request_id
                          ORDER BY l.url, l.page, l.price, l.currency, l.property_type, l.rooms,
                                   l.neighborhood) AS rank
FROM search_requests r JOIN listings l
  ON l.operation = CASE lower(r.operation) WHEN 'venta' THEN 'SALE' WHEN 'alquiler' THEN 'RENT' END
 AND (r.neighborhood IS NULL OR l.neighborhood = r.neighborhood)
 AND (r.rooms IS NULL OR l.rooms = r.rooms)
 AND (r.price IS NULL OR l.price = r.price)
 AND (r.currency IS NULL OR l.currency = upper(r.currency))
 AND (r.property_type IS NULL OR l.property_type = upper(r.property_type))
"""

SEARCH_TOP_N_SQL = f"SELECT * FROM ({_SQL_MATCHES}) WHERE rank <= {TOP_N}"
BATCH_SEARCH_SQL = (f"SELECT request_id, neighborhood, rooms, price, currency, property_type, url, page "
                    f"FROM ({SEARCH_TOP_N_SQL})")
SEARCH_HIT_RATE_SQL = f"""
SELECT r.neighborhood, count(*) AS requests, count(r.operation) AS valid,
       count(h.request_id) AS with_hits
FROM search_requests r LEFT JOIN (SELECT DISTINCT request_id FROM ({SEARCH_TOP_N_SQL})) h
  USING (request_id)
GROUP BY r.neighborhood
"""


def search_listings_sql(operacion: str, ubicacion: str | None = None) -> str:
    op = {"venta": "SALE", "alquiler": "RENT"}.get(operacion.lower(), "NONE")
    nb = f" AND neighborhood = '{ubicacion}'" if ubicacion is not None else ""
    return (f"SELECT neighborhood, rooms, price, currency, property_type, url, page "
            f"FROM listings WHERE operation = '{op}'{nb}")
