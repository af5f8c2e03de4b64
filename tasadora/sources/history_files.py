"""The file manifest, the load log and raw history files.

History arrives as CSV files listed in a manifest (``url, file_name,
loaded``).  Loaded files are recorded in an append-only log, so the loaded
state of a file is its manifest flag or its presence in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.staged import computed_once
from ..schemas import RAW_USED_COLUMNS
from ..session import ensure_checkpoint_dir
from .split_csv import block_quotes, csv_records, text_lines


def scan_manifest(manifest: DataFrame, load_log: DataFrame) -> DataFrame:
    """Every manifest file with its stored flag, whether it is logged, and its state."""
    logged = load_log.select("url").distinct().withColumn("logged", F.lit(True))
    joined = manifest.join(logged, "url", "left").withColumn(
        "logged", F.coalesce(F.col("logged"), F.lit(False)))
    state = (F.when(F.col("logged") | F.coalesce(F.col("loaded"), F.lit(False)), F.lit("loaded"))
             .when(F.col("loaded") == F.lit(False), F.lit("pending"))
             .otherwise(F.lit("unknown")))
    return joined.select("url", "file_name", "loaded", "logged", state.alias("state"))


def pending_files(manifest: DataFrame, load_log: DataFrame) -> DataFrame:
    """Manifest files whose flag is false and whose url is not logged: url, file_name."""
    return (manifest.where(F.col("loaded") == F.lit(False))
            .join(load_log.select("url"), "url", "left_anti")
            .select("url", "file_name"))


def raw_rows_of(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The raw rows of the given files (matched on ``file_name``), the 14 used columns as text."""
    return (raw.join(files.select("file_name").distinct(), "file_name", "left_semi")
            .select("file_name", *RAW_USED_COLUMNS))


ALL_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in RAW_USED_COLUMNS])


#: Records are parsed one by one; the parser's usual buffer of a million characters would be made for each.
CSV_OPTIONS = {"escape": '"', "multiLine": "true", "inputBufferSize": "4096"}


def column_names(header: str) -> list[str]:
    return [name.strip().strip('"') for name in header.split(",")]


def all_text(header: str) -> str:
    """The schema of a file with these columns, all of them text."""
    return ", ".join(f"`{name}` string" for name in column_names(header))


def read_listing_csv(spark: SparkSession, paths: list[str], name_from_folder: bool = False) -> DataFrame:
    """Raw history rows of CSV files, every column as text, columns bound by name.

    Files may order their columns differently, and values may hold line breaks
    inside quotes.  Large files are still read by many tasks, as the quotes
    before each block are counted first.  A file with an odd number of quotes
    is not well formed; one task reads it from the start.  Only the different
    header lines and the paths of such files reach the driver.

    ``file_name`` is the file's own name, or with ``name_from_folder`` the
    value of the ``file_name=<name>`` folder holding it.
    """
    if not paths:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("file_name", T.StringType())] + ALL_TEXT.fields))
    ensure_checkpoint_dir(spark)
    lines = text_lines(spark, paths)
    blocks = block_quotes(lines).checkpoint()
    name = F.url_decode(F.regexp_extract("path", r"file_name=([^/]+)/[^/]*$", 1)) if name_from_folder \
        else F.url_decode(F.replace("name", F.lit("+"), F.lit("%2B")))
    files = blocks.where("block = 0").select("path", name.alias("file_name"), "header", "odd")
    records = csv_records(lines, blocks).join(files.where("NOT odd"), "path")
    layouts = [row.header for row in files.select("header").distinct().collect()]
    parsed = computed_once(records, **{f"layout_{k}": F.when(F.col("header") == header, F.from_csv("record", all_text(header), CSV_OPTIONS))
                                       for k, header in enumerate(layouts)}) if layouts else records
    rows = parsed.select("file_name", *[F.coalesce(F.lit(None).cast("string"), *[
        F.col(f"layout_{k}")[name] for k, header in enumerate(layouts) if name in column_names(header)]).alias(name) for name in RAW_USED_COLUMNS])
    for file in files.where("odd").collect():
        whole = spark.read.schema(all_text(file.header)).options(header=True, enforceSchema=True, **CSV_OPTIONS).csv(file.path)
        rows = rows.unionByName(whole.withColumn("file_name", F.lit(file.file_name)), allowMissingColumns=True)
    return rows.select("file_name", *RAW_USED_COLUMNS)


# Reference SQL (DuckDB dialect) for the tests.

SCAN_MANIFEST_SQL = """
SELECT m.url, m.file_name, m.loaded, l.url IS NOT NULL AS logged,
       CASE WHEN l.url IS NOT NULL OR m.loaded THEN 'loaded'
            WHEN m.loaded = false THEN 'pending' ELSE 'unknown' END AS state
FROM manifest m LEFT JOIN (SELECT DISTINCT url FROM load_log) l USING (url)
"""

PENDING_FILES_SQL = """
SELECT url, file_name FROM manifest
WHERE loaded = false AND url NOT IN (SELECT url FROM load_log)
"""

SCAN_LISTING_CSV_SQL = f"""
SELECT file_name, {', '.join(RAW_USED_COLUMNS)} FROM raw_listings
WHERE file_name IN (SELECT file_name FROM manifest)
"""

MARK_LOADED_SQL = f"""
SELECT url, CASE WHEN url IN (SELECT url FROM load_log) OR url IN (SELECT url FROM ({PENDING_FILES_SQL}))
                 THEN true ELSE loaded END AS loaded
FROM manifest
"""
