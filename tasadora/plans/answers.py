"""Answering stored chat updates into an answers table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ..operators.messages import GREETING, HELP, answer_messages


def write_answers(spark: SparkSession, path: str, updates: DataFrame, listings: DataFrame,
                  history: DataFrame, rate: Column, help_text: str = HELP,
                  greeting: str = GREETING) -> DataFrame:
    """Answer every request of ``updates`` and write the answers table at ``path``."""
    answers = answer_messages(updates, listings, history, rate, help_text, greeting)
    answers.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
