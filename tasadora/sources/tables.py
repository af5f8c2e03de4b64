"""Reading the stored tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "manifest", "load_log", "raw_listings", "history", "raw_pages", "listings",
    "fx_quotes", "updates", "search_requests", "valuation_requests",
    "listing_snapshots",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored Parquet table of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))
