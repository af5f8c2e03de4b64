"""Cleaning raw history rows into the stored history shape.

Raw rows arrive as text, exactly as the listing files hold them.  The loader
keeps the city's dwellings priced in USD or ARS, fills missing areas and room
counts from the listing text, types the numbers and drops incomplete rows.
Every step is a narrow projection or filter, so the whole cleaning runs in
one stage inside whole-stage code generation, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text_rules as R
from ..functions.staged import computed_once, one_row
from ..functions.numbers import decimal_to_float, decimal_to_int
from ..schemas import HISTORY_COLUMNS

CITY = "Capital Federal"
CURRENCIES = ["USD", "ARS"]
DWELLING_TYPES = ["Departamento", "PH", "Casa"]
SALE = "Venta"


def filter_scope(raw: DataFrame, city: str = CITY, currencies=CURRENCIES,
                 property_types=DWELLING_TYPES) -> DataFrame:
    """Rows of the city's dwellings with a price in an accepted currency.

    Comparisons are exact: 'capital federal', 'usd' or 'departamento' do not
    pass.  The price only has to be present; 'consultar' passes here.
    """
    return raw.where((F.col("l2") == city)
                     & F.col("currency").isin(list(currencies))
                     & F.col("price").isNotNull()
                     & F.col("property_type").isin(list(property_types)))


def flatten_description(raw: DataFrame) -> DataFrame:
    """Every line feed of ``description`` becomes one space; nothing else changes."""
    return raw.withColumn("description", F.translate("description", "\n", " "))


def _rules(repaired: bool):
    if repaired:
        return R.surface_repaired, R.bathrooms_repaired, R.rooms_repaired, R.bedrooms_repaired
    return R.surface, R.bathrooms, R.rooms, R.bedrooms


def read_texts(raw: DataFrame, repaired: bool = False) -> DataFrame:
    """Raw rows with ``*_text`` columns: each count or area as stored, or as a text rule reads it.

    Lower-casing and every rule run once per row; typing and checks read the results.
    """
    own = computed_once(raw, lower_title=F.lower("title"),
                        lower_description=F.lower(F.translate("description", "\n", " ")))
    texts = [F.col("lower_title"), F.col("lower_description")]
    names = ["surface_total", "bathrooms", "rooms", "bedrooms"]
    return computed_once(own, **{f"{name}_text": R.fill_text(F.col(name), rule, texts)
                                 for name, rule in zip(names, _rules(repaired))})


def filled_columns() -> dict[str, Column]:
    """Typed, gap-filled number columns of a row of :func:`read_texts`.

    A stored value is read as a decimal (unreadable gives NULL and is not
    filled); a NULL value is filled from the texts.  Bedrooms come from the
    room count whenever that is known, imputed rooms included, and from the
    text only otherwise.
    """
    rooms = decimal_to_int(F.col("rooms_text"))
    bedrooms = decimal_to_int(F.col("bedrooms_text"))
    return {
        "surface_total": decimal_to_float(F.col("surface_total_text")),
        "bathrooms": decimal_to_int(F.col("bathrooms_text")),
        "rooms": rooms,
        "bedrooms": F.when(F.col("bedrooms").isNotNull(), bedrooms).otherwise(
            F.coalesce(R.bedrooms_from_rooms(rooms), bedrooms)),
    }


def impute_surface(raw: DataFrame, repaired: bool = False) -> DataFrame:
    """``id`` and the total area after filling, truncated to int."""
    return read_texts(raw, repaired).select("id", decimal_to_int(F.col("surface_total_text")).alias("surface_total"))


def impute_bathrooms(raw: DataFrame, repaired: bool = False) -> DataFrame:
    """``id`` and the bathroom count after filling."""
    return read_texts(raw, repaired).select("id", filled_columns()["bathrooms"].alias("bathrooms"))


def impute_rooms(raw: DataFrame, repaired: bool = False) -> DataFrame:
    """``id`` and the room count after filling."""
    return read_texts(raw, repaired).select("id", filled_columns()["rooms"].alias("rooms"))


def impute_bedrooms(raw: DataFrame, repaired: bool = False) -> DataFrame:
    """``id``, the filled room count and the bedroom count derived from it or the text."""
    cols = filled_columns()
    return read_texts(raw, repaired).select("id", cols["rooms"].alias("rooms"), cols["bedrooms"].alias("bedrooms"))


def bedrooms_from_rooms(raw: DataFrame) -> DataFrame:
    """``id``, the stored room count and the bedroom count it implies."""
    rooms = decimal_to_int(F.col("rooms"))
    return raw.select("id", rooms.alias("rooms"),
                      R.bedrooms_from_rooms(rooms).alias("bedrooms"))


def cast_columns() -> dict[str, Column]:
    """Stored numbers typed: counts and price truncated to int, areas as float."""
    cols = {c: decimal_to_int(F.col(c)) for c in ["rooms", "bedrooms", "bathrooms", "price"]}
    cols.update({c: decimal_to_float(F.col(c)) for c in ["surface_total", "surface_covered"]})
    return cols


def cast_history(raw: DataFrame) -> DataFrame:
    """``id`` and the six numbers with their stored types, no filling."""
    cols = cast_columns()
    return raw.select("id", *[cols[c].alias(c) for c in
                              ["rooms", "bedrooms", "bathrooms", "price", "surface_total",
                               "surface_covered"]])


def created_on(col: Column) -> Column:
    """The listing date, read strictly as yyyy-MM-dd, else NULL."""
    return F.try_to_date(col, "yyyy-MM-dd")


def project_history(raw: DataFrame) -> DataFrame:
    """Date, neighborhood (l3 unchanged) and the three copied text columns."""
    return raw.select("id", created_on(F.col("created_on")).alias("created_on"),
                      F.col("l3").alias("neighborhood"), "operation_type", "currency",
                      "property_type")


def history_columns() -> dict[str, Column]:
    """All 11 history columns of a row of :func:`read_texts`, typed and filled."""
    cols = cast_columns()
    cols.update(filled_columns())
    cols.update({
        "created_on": created_on(F.col("created_on")),
        "neighborhood": F.col("l3"),
        "currency": F.col("currency"),
        "property_type": F.col("property_type"),
        "operation_type": F.col("operation_type"),
    })
    return {name: cols[name] for name in HISTORY_COLUMNS}


def complete() -> Column:
    """True when no history column is NULL or NaN."""
    out = F.lit(True)
    for name in HISTORY_COLUMNS:
        out = out & F.col(name).isNotNull()
    return out & ~F.isnan("surface_total") & ~F.isnan("surface_covered")


def drop_incomplete(history_rows: DataFrame) -> DataFrame:
    """Drop a row when any history column is NULL or NaN."""
    return history_rows.na.drop("any", subset=HISTORY_COLUMNS)


def typed_history_rows(raw: DataFrame, repaired: bool = False) -> DataFrame:
    """``id`` and the 11 history columns of every raw row, typed and filled, no scope filter."""
    return read_texts(raw, repaired).select("id", one_row(**history_columns()))


def clean_history(raw: DataFrame, repaired: bool = False, keep: list[str] | None = None,
                  **scope) -> DataFrame:
    """Raw rows to history rows: scope, fill, type, project, drop incomplete.

    ``keep`` names raw columns to carry along (the loader keeps ``file_name``).
    Repeated raw rows stay repeated: history is not deduplicated.
    """
    rows = read_texts(filter_scope(raw, **scope), repaired)
    return drop_incomplete(rows.select(*(keep or []), one_row(**history_columns())))


def history_load_audit(manifest: DataFrame, raw: DataFrame, repaired: bool = False) -> DataFrame:
    """Per manifest file: raw rows, rows in scope, rows kept and the in-scope rows missing each column.

    One pass over the raw rows with one aggregation keyed by file; partial
    aggregation runs before the shuffle, so a file holding a third of the
    rows still sends one partial row per task.
    """
    in_scope = (F.col("l2") == CITY) & F.col("currency").isin(CURRENCIES) \
        & F.col("price").isNotNull() & F.col("property_type").isin(DWELLING_TYPES)
    # Texts of rows out of scope are never searched.
    texts = {name: F.when(in_scope, F.col(name)) for name in ("title", "description")}
    rows = read_texts(raw.withColumns(texts), repaired).select(
        "file_name", F.coalesce(in_scope, F.lit(False)).alias("scoped"), one_row(**history_columns()))
    counted = ["created_on", "neighborhood", "surface_covered", "surface_total", "rooms",
               "bathrooms", "bedrooms", "price"]

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    per_file = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_if(F.col("scoped")).alias("in_scope"),
        count_if(F.col("scoped") & complete()).alias("kept"),
        *[count_if(F.col("scoped") & F.col(c).isNull()).alias(f"missing_{c}") for c in counted])
    files = manifest.select("file_name").distinct()
    out_cols = ["raw_rows", "in_scope", "kept"] + [f"missing_{c}" for c in counted]
    return files.join(per_file, "file_name", "left").select(
        "file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in out_cols])


def history_duplicate_loads(history: DataFrame) -> DataFrame:
    """Distinct history rows stored at least twice, with their number of copies."""
    return (history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def neighborhood_price_stats(history: DataFrame) -> DataFrame:
    """Row count, mean price and mean price per m² per neighborhood, type, operation and currency."""
    per_m2 = F.when(F.col("surface_total") > 0, F.col("price") / F.col("surface_total"))
    return history.groupBy("neighborhood", "property_type", "operation_type", "currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
        F.avg(per_m2).alias("mean_price_m2"))


def price_quantiles_approx(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of sale prices per neighborhood and currency.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    aggregation is partial before the shuffle and every returned value is an
    actual price of the group; with the default accuracy its rank error is
    at most 1/10000 of the group size.
    """
    sales = history.where(F.col("operation_type") == SALE)
    qs = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (sales.groupBy("neighborhood", "currency")
            .agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
            .select("neighborhood", "currency", "n",
                    F.col("q")[0].cast("int").alias("p25"),
                    F.col("q")[1].cast("int").alias("p50"),
                    F.col("q")[2].cast("int").alias("p75")))


# Reference SQL (DuckDB dialect) stating what the history queries return, used by
# the tests to check the Spark plans on the stored tables.


def _sql_int(x: str) -> str:
    d = f"try_cast({x} AS DOUBLE)"
    return (f"(CASE WHEN {d} > -2147483649 AND {d} < 2147483648 "
            f"THEN CAST(trunc({d}) AS INTEGER) END)")


def _sql_extract(t: str, pattern: str) -> str:
    return f"nullif(regexp_extract({t}, '{pattern}', 1), '')"


def _sql_rules(t: str, repaired: bool) -> dict[str, str]:
    label = f"(contains({t}, 'superficie total:') OR contains({t}, 'sup. total:'))"
    if repaired:
        return {
            "surface": f"coalesce({_sql_extract(t, r'(?:superficie total|sup\. total):\s*(\d+)')}, "
                       f"{_sql_extract(t, r'(\d+)\s*m')})",
            "bath": f"coalesce({_sql_extract(t, r'(\d+) baños?')}, "
                    f"{_sql_extract(t, r'baños:\s*(\d+)')}, "
                    f"CASE WHEN contains({t}, 'baño completo') THEN '1' END)",
            "rooms": f"coalesce(CASE WHEN contains({t}, 'mono') THEN '1' ELSE "
                     f"{_sql_extract(t, r'(\d+) amb')} END, {_sql_extract(t, r'ambientes:\s*(\d+)')})",
            "bed": f"coalesce({_sql_extract(t, r'(\d+) dormitorios?')}, "
                   f"{_sql_extract(t, r'dormitorios:\s*(\d+)')})",
        }
    return {
        "surface": f"(CASE WHEN NOT {label} THEN {_sql_extract(t, r'(\d+)\s*m\s*2?')} END)",
        "bath": _sql_extract(t, r"(\d+) baños?"),
        "rooms": f"(CASE WHEN contains({t}, 'mono') THEN '1' ELSE {_sql_extract(t, r'(\d+) amb')} END)",
        "bed": _sql_extract(t, r"(\d+) dormitorios?"),
    }


def _sql_filled(repaired: bool) -> str:
    """SELECT list fragment: typed, filled columns over texts t1 (title) and t2 (description)."""
    a, b = _sql_rules("t1", repaired), _sql_rules("t2", repaired)

    def fill(col: str, rule: str) -> str:
        return f"(CASE WHEN {col} IS NULL THEN coalesce({a[rule]}, {b[rule]}) ELSE {col} END)"

    rooms_i = _sql_int(fill("rooms", "rooms"))
    return (f"try_cast({fill('surface_total', 'surface')} AS FLOAT) AS f_surface_total, "
            f"{_sql_int(fill('bathrooms', 'bath'))} AS f_bathrooms, "
            f"{rooms_i} AS f_rooms, "
            f"(CASE WHEN bedrooms IS NOT NULL THEN {_sql_int('bedrooms')} ELSE coalesce("
            f"CASE WHEN {rooms_i} IS NOT NULL THEN greatest({rooms_i} - 1, 1) END, "
            f"{_sql_int(f'coalesce({a['bed']}, {b['bed']})')}) END) AS f_bedrooms")


_SQL_TEXTS = "lower(title) AS t1, lower(replace(description, chr(10), ' ')) AS t2"
_SQL_SCOPE = ("l2 = 'Capital Federal' AND currency IN ('USD', 'ARS') AND price IS NOT NULL "
              "AND property_type IN ('Departamento', 'PH', 'Casa')")
_SQL_DATE = ("(CASE WHEN regexp_full_match(created_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN CAST(try_strptime(created_on, '%Y-%m-%d') AS DATE) END)")


def _clean_history_sql(repaired: bool) -> str:
    return f"""
WITH t AS (SELECT *, {_SQL_TEXTS} FROM raw_listings WHERE {_SQL_SCOPE}),
f AS (SELECT *, {_sql_filled(repaired)} FROM t),
h AS (
  SELECT {_SQL_DATE} AS created_on, l3 AS neighborhood, f_rooms AS rooms, f_bedrooms AS bedrooms,
         try_cast(surface_covered AS FLOAT) AS surface_covered, f_bathrooms AS bathrooms,
         f_surface_total AS surface_total, {_sql_int('price')} AS price, currency, property_type,
         operation_type
  FROM f)
SELECT * FROM h
WHERE created_on IS NOT NULL AND neighborhood IS NOT NULL AND rooms IS NOT NULL
  AND bedrooms IS NOT NULL AND surface_covered IS NOT NULL AND NOT isnan(surface_covered)
  AND bathrooms IS NOT NULL AND surface_total IS NOT NULL AND NOT isnan(surface_total)
  AND price IS NOT NULL AND currency IS NOT NULL AND property_type IS NOT NULL
  AND operation_type IS NOT NULL
"""


CLEAN_HISTORY_SQL = _clean_history_sql(False)
CLEAN_HISTORY_REPAIRED_SQL = _clean_history_sql(True)

FILTER_SCOPE_SQL = f"""
SELECT id, file_name, l3, price, currency, property_type, operation_type
FROM raw_listings WHERE {_SQL_SCOPE}
"""

FLATTEN_DESCRIPTION_SQL = "SELECT id, title, replace(description, chr(10), ' ') AS description FROM raw_listings"

CAST_HISTORY_SQL = f"""
SELECT id, {_sql_int('rooms')} AS rooms, {_sql_int('bedrooms')} AS bedrooms,
       {_sql_int('bathrooms')} AS bathrooms, {_sql_int('price')} AS price,
       try_cast(surface_total AS FLOAT) AS surface_total,
       try_cast(surface_covered AS FLOAT) AS surface_covered
FROM raw_listings
"""

PROJECT_HISTORY_SQL = f"""
SELECT id, {_SQL_DATE} AS created_on, l3 AS neighborhood, operation_type, currency, property_type
FROM raw_listings
"""

IMPUTE_SURFACE_SQL = f"""
WITH t AS (SELECT *, {_SQL_TEXTS} FROM raw_listings)
SELECT id, {_sql_int(f"CASE WHEN surface_total IS NULL THEN coalesce({_sql_rules('t1', False)['surface']}, {_sql_rules('t2', False)['surface']}) ELSE surface_total END")} AS surface_total
FROM t
"""

IMPUTE_BATHROOMS_SQL = f"""
WITH t AS (SELECT *, {_SQL_TEXTS} FROM raw_listings), f AS (SELECT *, {_sql_filled(False)} FROM t)
SELECT id, f_bathrooms AS bathrooms FROM f
"""

IMPUTE_ROOMS_SQL = f"""
WITH t AS (SELECT *, {_SQL_TEXTS} FROM raw_listings), f AS (SELECT *, {_sql_filled(False)} FROM t)
SELECT id, f_rooms AS rooms FROM f
"""

IMPUTE_BEDROOMS_SQL = f"""
WITH t AS (SELECT *, {_SQL_TEXTS} FROM raw_listings), f AS (SELECT *, {_sql_filled(False)} FROM t)
SELECT id, f_rooms AS rooms, f_bedrooms AS bedrooms FROM f
"""

BEDROOMS_FROM_ROOMS_SQL = f"""
SELECT id, {_sql_int('rooms')} AS rooms,
       CASE WHEN {_sql_int('rooms')} IS NOT NULL THEN greatest({_sql_int('rooms')} - 1, 1) END AS bedrooms
FROM raw_listings
"""

HISTORY_DUPLICATE_LOADS_SQL = f"""
SELECT {', '.join(HISTORY_COLUMNS)}, count(*) AS copies
FROM history GROUP BY ALL HAVING count(*) >= 2
"""

NEIGHBORHOOD_PRICE_STATS_SQL = """
SELECT neighborhood, property_type, operation_type, currency, count(*) AS n,
       avg(CAST(price AS DOUBLE)) AS mean_price,
       avg(CASE WHEN surface_total > 0 THEN price / CAST(surface_total AS DOUBLE) END) AS mean_price_m2
FROM history GROUP BY ALL
"""

_SQL_PENDING = ("SELECT file_name FROM manifest WHERE loaded = false "
                "AND url NOT IN (SELECT url FROM load_log)")

LOAD_PENDING_FILES_SQL = CLEAN_HISTORY_SQL.replace(
    "FROM raw_listings WHERE", f"FROM raw_listings WHERE file_name IN ({_SQL_PENDING}) AND", 1)

APPEND_HISTORY_SQL = (f"SELECT {', '.join(HISTORY_COLUMNS)} FROM history UNION ALL "
                      f"SELECT * FROM ({LOAD_PENDING_FILES_SQL})")


def _history_load_audit_sql() -> str:
    missing = {
        "created_on": "created_on IS NULL", "neighborhood": "neighborhood IS NULL",
        "surface_covered": "(surface_covered IS NULL OR isnan(surface_covered))",
        "surface_total": "(surface_total IS NULL OR isnan(surface_total))",
        "rooms": "rooms IS NULL", "bathrooms": "bathrooms IS NULL",
        "bedrooms": "bedrooms IS NULL", "price": "price IS NULL",
    }
    kept = " AND ".join(f"NOT {cond}" for cond in missing.values()) + \
        " AND operation_type IS NOT NULL"
    counts = ", ".join(
        f"CAST(count(*) FILTER (WHERE in_scope AND {cond}) AS BIGINT) AS missing_{col}"
        for col, cond in missing.items())
    return f"""
WITH t AS (SELECT *, {_SQL_TEXTS}, ({_SQL_SCOPE}) AS in_scope FROM raw_listings),
f AS (SELECT *, {_sql_filled(False)} FROM t),
h AS (SELECT file_name, coalesce(in_scope, false) AS in_scope, operation_type,
             {_SQL_DATE} AS created_on,
             l3 AS neighborhood, f_rooms AS rooms, f_bedrooms AS bedrooms,
             try_cast(surface_covered AS FLOAT) AS surface_covered, f_bathrooms AS bathrooms,
             f_surface_total AS surface_total, {_sql_int('price')} AS price FROM f),
a AS (SELECT file_name, count(*) AS raw_rows,
             CAST(count(*) FILTER (WHERE in_scope) AS BIGINT) AS in_scope,
             CAST(count(*) FILTER (WHERE in_scope AND {kept}) AS BIGINT) AS kept, {counts}
      FROM h GROUP BY file_name)
SELECT m.file_name, coalesce(a.raw_rows, 0) AS raw_rows, coalesce(a.in_scope, 0) AS in_scope,
       coalesce(a.kept, 0) AS kept,
       {', '.join(f'coalesce(a.missing_{c}, 0) AS missing_{c}' for c in missing)}
FROM (SELECT DISTINCT file_name FROM manifest) m LEFT JOIN a USING (file_name)
"""


HISTORY_LOAD_AUDIT_SQL = _history_load_audit_sql()

DROP_INCOMPLETE_SQL = (CLEAN_HISTORY_SQL
                       .replace(f"FROM raw_listings WHERE {_SQL_SCOPE}", "FROM raw_listings", 1)
                       .replace(f"SELECT {_SQL_DATE} AS created_on",
                                f"SELECT id, {_SQL_DATE} AS created_on", 1))
