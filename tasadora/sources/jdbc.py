"""Manifest, load log and history tables kept in a relational database, over JDBC.

The jobs work on DataFrames, so a database-backed deployment reads its
manifest and log with these readers and appends cleaned history with the
writer; Spark partitions the read by a numeric column when one is given and
batches the inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8) -> DataFrame:
    """A database table as a DataFrame; range-partitioned when ``partition_column`` is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10000) -> None:
    """Append rows to a database table in batched inserts."""
    writer = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
