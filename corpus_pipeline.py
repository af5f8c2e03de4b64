"""From raw documents to token ids: quality, near-duplicates, benchmark leaks, personal data, tokens.

Each stage takes the documents its predecessor kept.  ``run`` writes them as
Parquet in the cluster's shared folder between stages, so an executor lost
late in the job costs no more than the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasadora.llm import decontaminate, pieces, pii, quality, simhash
from tasadora.session import new_run_dir
from tasadora.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines of the others."""
    return with_length(quality.apply_quality_rules(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts."""
    return with_length(pii.redact_personal_data(docs, pii.train_tagger(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the piece ids of every text."""
    return pieces.encode_texts(docs)


def with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, root, "documents")
    folder = new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, root)
        kept.write.parquet(f"{folder}/{k}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{k}")
    return docs
