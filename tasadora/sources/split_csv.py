"""Reading large CSV files with line breaks inside quotes by many tasks.

Spark splits a text file anywhere, and whether a line break ends a record
depends on the quotes before it, back to the start of the file.  So one pass
counts the quotes of every block.  Their running sum tells each task whether
its block starts inside quotes, and with it where records start.  A record that
reaches over a block's end is put together from its parts, at most two a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.shipping import ship_package

PARTS = "path string, block long, line long, starts boolean, ends boolean, record string"


def text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of text files with their file, and the place in the file where their block starts."""
    return (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("name"),
                    F.col("_metadata.file_block_start").alias("block"), "value"))


def block_quotes(lines: DataFrame) -> DataFrame:
    """Per block, whether it starts inside quotes (``inside``), and whether its file has an odd number of quotes (``odd``).

    The first block of a file also gives the file's first line as ``header``.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counts = (lines.withColumn("n", F.monotonically_increasing_id()).groupBy("path", "name", "block")
              .agg(F.sum(quotes).alias("quotes"), F.min(F.when(F.col("block") == 0, F.struct("n", "value"))).alias("first")))
    file = Window.partitionBy("path")
    before = F.sum("quotes").over(file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    return counts.select("path", "name", "block", F.rtrim(F.col("first.value"), F.lit("\r")).alias("header"),
                         (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"), (F.sum("quotes").over(file) % 2 == 1).alias("odd"))


def cut_records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins the lines of each record; a part at a block's edge lacks its start, its end or both.

    Lines come in the order of the file.  A record that a batch leaves open
    goes on in the next one.
    """
    held: list[str] = []
    at, number, inside, starts = None, 0, False, True

    def part(ends: bool) -> tuple:
        record = (*at, number - len(held), starts, ends, "\n".join(held))
        held.clear()
        return record

    for frame in frames:
        rows = []
        odd = frame["value"].str.count('"').to_numpy() % 2 == 1
        for path, block, first, value, turns in zip(frame["path"], frame["block"], frame["inside"], frame["value"], odd, strict=True):
            if (path, block) != at:
                if held:
                    rows.append(part(False))
                at, number, inside, starts = (path, block), 0, first, not first
            held.append(value)
            number += 1
            inside ^= bool(turns)
            if not inside:
                rows.append(part(True))
                starts = True
        yield pd.DataFrame(rows, columns=["path", "block", "line", "starts", "ends", "record"])
    if held:
        yield pd.DataFrame([part(False)], columns=["path", "block", "line", "starts", "ends", "record"])


def csv_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """``path`` and ``record``, the text of each CSV record after the one that names a file's columns.

    Only the places of blocks that start inside quotes are sent to every task.
    """
    ship_package(lines.sparkSession)
    inside = F.broadcast(blocks.where("inside").select("path", "block", "inside"))
    parts = (lines.join(inside, ["path", "block"], "left").withColumn("inside", F.coalesce("inside", F.lit(False)))
             .select("path", "block", "value", "inside").mapInPandas(cut_records, PARTS))
    whole = parts.where("starts AND ends").select("path", "block", "line", "record")
    in_file = Window.partitionBy("path").orderBy("block", "line")
    joined = (parts.where("NOT (starts AND ends)").withColumn("owner", F.count_if("starts").over(in_file))
              .groupBy("path", "owner").agg(F.array_sort(F.collect_list(F.struct("block", "line", "record"))).alias("parts"))
              .select("path", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["line"].alias("line"),
                      F.array_join("parts.record", "\n").alias("record")))
    return (whole.union(joined).where("NOT (block = 0 AND line = 0)")
            .select("path", F.rtrim("record", F.lit("\r")).alias("record")).where("record != ''"))
