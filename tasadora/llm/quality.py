"""Quality rules: measures of each text, and removal of lines that a host repeats everywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.staged import computed_once
from ..sources.tables import read_table
from .columns import same, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate if more distinct documents of one host than this hold it, and more than this share of them.
MAX_DOCUMENTS_PER_LINE = 20
MAX_SHARE_PER_LINE = 0.05
#: Documents are told apart by so many of their longest lines.
NAMING_LINES = 5
#: A document is depleted if boilerplate lines hold more than this share of its characters.
MAX_REMOVED_SHARE = 0.5


def text_measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every whole text, one row per input row.

    ``n_repeat_words`` counts words inside three-word windows that occur at
    least twice in the text: window hashes are sorted with their positions in
    the low bits, neighbors that agree in the high bits are compared in full,
    and the repeated windows' positions in text order give the words they cover.  NULL texts count as empty.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    own = computed_once(own, words=words_of(F.col("text")),
                        lines=F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    w = F.col("words")
    own = computed_once(own, bits=F.length(F.bin(F.size(w))).cast("int"), windows=F.when(F.size(w) > 3, F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))))
    h, bits = F.col("windows"), F.col("bits")
    own = computed_once(own, ordered=F.sort_array(F.transform(
        h, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long")))))
    s = F.col("ordered")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    own = computed_once(own, mask=mask, pairs=F.filter(
        F.sequence(F.lit(0), F.greatest(F.size(s) - 2, F.lit(0))),
        lambda k: F.call_function("shiftrightunsigned", F.get(s, k).bitwiseXOR(F.get(s, k + 1)), bits) == 0))

    def place(k: Column) -> Column:
        return F.get(s, k).bitwiseAND(F.col("mask")).cast("int")

    own = computed_once(own, places=F.sort_array(F.array_distinct(F.flatten(F.transform(
        F.filter("pairs", lambda k: F.get(h, place(k)) == F.get(h, place(k + 1))),
        lambda k: F.array(place(k), place(k + 1)))))))
    p = F.col("places")
    covered = F.aggregate(F.transform(p, lambda x, k: F.least(F.lit(3), F.get(p, k + 1) - x)),
                          F.lit(0), lambda total, n: total + n)
    return own.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def normalised_lines(text: Column) -> Column:
    """Lines in lower case, with every digit as 0."""
    return F.split(F.regexp_replace(F.lower(text), "[1-9]", "0"), "\n")


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                      max_documents: int = MAX_DOCUMENTS_PER_LINE,
                      max_share: float = MAX_SHARE_PER_LINE) -> DataFrame:
    """Per document the hashes of its boilerplate lines: ``doc_id``, ``lines``, ``removed_share``.

    A line is boilerplate if more than ``max_documents`` distinct documents of
    its host hold it, and more than ``max_share`` of them, so ordinary lines
    stay however large the host is.  Copies of a document are one document
    here, known for each line by the longest of its other lines, so a text
    copied a thousand times does not lose its content; duplicates are the
    business of deduplication.  Counts cover all documents
    and are combined before the shuffle.  A NULL host is a host of its own.
    Documents without such lines have no row.  Of rows that share an id the
    largest share of removed characters counts.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"),
                      normalised_lines(F.coalesce(text, F.lit(""))).alias("all"),
                      F.monotonically_increasing_id().alias("row"))
    own = computed_once(own, lines=F.transform("all", lambda x: F.struct(
        F.length(F.trim(x)).alias("size"), line_hash(x).alias("line"))))
    own = computed_once(own, longest=F.slice(F.sort_array(F.array_distinct("lines"), asc=False), 1, NAMING_LINES + 1)["line"],
                        total=F.aggregate("lines", F.lit(0), lambda n, x: n + x["size"]))
    whole = F.struct(F.lit(1).alias("size"), F.lit(None).cast("long").alias("line"))  # counts the host's documents
    lines = (own.select("doc_id", "host", "row", "longest", "total", F.explode(F.concat("lines", F.array(whole))).alias("x"))
             .where("x.size > 0").select("doc_id", "host", "row", "longest", "x.line",
                                         (F.col("x.size") / F.col("total")).alias("share")))
    others = F.slice(F.array_remove("longest", F.col("line")), 1, NAMING_LINES)
    content = F.xxhash64(F.when(F.col("line").isNull(), F.col("longest")).otherwise(others))
    of_host = F.max(F.when(F.col("line").isNull(), F.col("documents"))).over(Window.partitionBy("host"))
    common = (lines.select("host", "line", content.alias("content")).distinct()
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
              .where(F.col("documents") > max_documents).withColumn("of_host", of_host)
              .where(F.col("line").isNotNull() & (F.col("documents") > max_share * F.col("of_host")))
              .select(F.col("host").alias("common_host"), F.col("line").alias("common_line")))
    return (lines.join(common, same(F.col("host"), F.col("common_host")) & (F.col("line") == F.col("common_line")))
            .groupBy("doc_id", "row").agg(F.collect_set("line").alias("lines"), F.sum("share").alias("share"))
            .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"),
                                   F.max("share").alias("removed_share")))


def quality_report(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures, base rules and final verdict of every document.

    ``base_failed`` marks texts that are too short or mostly repeat themselves.
    ``kept`` is false for those and for documents of which boilerplate lines
    hold more than half of the text.
    """
    measures = text_measures(docs)
    common = boilerplate_lines(docs, host=host).select(F.col("doc_id").alias("common_id"), "removed_share")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    depleted = F.coalesce(F.col("removed_share") > MAX_REMOVED_SHARE, F.lit(False))
    return (measures.join(common, same(F.col("doc_id"), F.col("common_id")), "left")
            .select(*measures.columns, failed.alias("base_failed"), (~failed & ~depleted).alias("kept")))


def apply_quality_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, without their boilerplate lines, in the input's columns.

    If one of several rows with the same id fails, all of them go.
    """
    failed = quality_report(docs, host).where(~F.col("kept")).select(
        "doc_id", F.lit(True).alias("failed"), F.lit(None).cast("array<bigint>").alias("lines"))
    common = boilerplate_lines(docs, host=host).select("doc_id", F.lit(None).alias("failed"), "lines")
    decisions = (failed.union(common).groupBy(F.col("doc_id").alias("decided__"))
                 .agg(F.max("failed").alias("failed__"), F.first("lines", ignorenulls=True).alias("common__")))
    kept = (docs.join(decisions, same(docs["doc_id"], F.col("decided__")), "left")
            .where(F.col("failed__").isNull())
            .withColumn("even__", F.when(F.col("common__").isNotNull(), normalised_lines(F.col("text")))))
    rest = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(
        F.col("common__"), line_hash(F.get(F.col("even__"), i))))
    text = F.when(F.col("common__").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return kept.withColumn("text", text).select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality report of the stored documents, with their source as host."""
    return quality_report(read_table(spark, root, "documents"))
