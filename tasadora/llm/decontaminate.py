"""Finding benchmark questions in a corpus, also with their numbers, names or units exchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.staged import computed_once
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .columns import same

#: Words of a template window (a power of two), and how many of them must be plain words.
WINDOW = 8
PLAIN_WORDS = 4
#: Words of a window of questions that are only sought word for word (a power of two).
SHORT = 4
#: Share of a question's words that consistent windows must cover.
MIN_COVERAGE = 0.5
#: Benchmark windows up to this number are sent to every task (about 50 MB); more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

#: Units that count as exchangeable after a number.
UNITS = ("mm cm dm m km in ft yd mi mg g kg t lb oz ml cl dl l ms s sec min h hr hrs w kw v a hz khz mhz ghz "
         "seconds minutes hours days weeks months years meters metres kilometers kilometres miles feet inches "
         "grams kilograms pounds ounces liters litres gallons degrees percent dollars euros cents pounds").split()

NUMBER, NAME, UNIT = "0", "^", "%"


def plain_text(text: Column) -> Column:
    """Words parted by single spaces, without punctuation; ``1,250.5`` stays one word."""
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=\p{N})[.,:/](?=\p{N})", "_")
    return F.trim(F.regexp_replace(joined, r"[^\p{L}\p{M}\p{N}_]+", " "))


def without_numbers(plain: Column) -> Column:
    """The same words with a placeholder for every number."""
    return F.regexp_replace(plain, r"(?<![^ ])[^ \p{N}]*+\p{N}[^ ]*", NUMBER)


def without_units(numbered: Column) -> Column:
    """The same words with a placeholder for every unit after a number."""
    return F.regexp_replace(numbered, rf"{NUMBER} (?:{'|'.join(sorted(set(UNITS)))})(?= |$)", f"{NUMBER} {UNIT}")


def without_names(numbered: Column) -> Column:
    """The same words with a placeholder for every capitalised word."""
    return F.regexp_replace(numbered, r"(?<![^ ])\p{Lu}[^ ]*", NAME)


def as_written(numbered: Column) -> Column:
    """The words of a text's template: placeholders for numbers, units after a number and capitalised words."""
    return F.split(without_names(without_units(numbered)), " ")


def in_lower_case(numbered: Column) -> Column:
    """The words of the template of a text in lower case, which has no names."""
    return F.split(without_units(F.lower(numbered)), " ")


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda x: F.xxhash64(x))


def windows_at(texts: DataFrame, hashes: str, width: int) -> DataFrame:
    """One row for each place ``i`` of the word hashes, with ``window``, the hash of the ``width`` words there.

    Windows that reach beyond the last word are left out.
    """
    last = F.size(hashes) - width
    return (texts.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("i"))
            .withColumn("window", F.xxhash64(*[F.get(F.col(hashes), F.col("i") + k) for k in range(width)])))


def template_windows(texts: DataFrame) -> DataFrame:
    """The template windows of texts given by their ``plain`` words, one row each: ``window``, a hash, and ``at``.

    Each place has the window of the text as written and that of the text in
    lower case, marked ``lowered``.  The hashes of both follow each other in
    one array; windows that reach from one into the other are left out.
    """
    own = computed_once(texts, numbered=without_numbers(F.col("plain")))
    own = computed_once(own, hashes=F.concat(word_hashes(as_written(F.col("numbered"))), word_hashes(in_lower_case(F.col("numbered")))))
    count = (F.size("hashes") / 2).cast("int")
    return (windows_at(own, "hashes", WINDOW).where(F.col("i") % count <= count - WINDOW)
            .select(*texts.columns, "window", (F.col("i") % count).alias("at"), (F.col("i") >= count).alias("lowered")))


def benchmark_questions(benchmark: DataFrame) -> DataFrame:
    """Each wording of a question: ``item`` (a hash), ``item_id``, its ``plain`` text, its words and their templates."""
    own = benchmark.select("item_id", "text").distinct().select("item_id", F.xxhash64("item_id", "text").alias("item"), "text")
    own = computed_once(own, plain=plain_text(F.col("text")))
    return own.select("item_id", "item", "plain", F.split(F.lower("plain"), " ").alias("asked"),
                      as_written(without_numbers(F.col("plain"))).alias("shape"),
                      in_lower_case(without_numbers(F.col("plain"))).alias("low_shape"))


def benchmark_windows(questions: DataFrame) -> DataFrame:
    """Template windows of the questions that hold at least four plain words."""
    words = F.when(F.col("lowered"), F.col("low_shape")).otherwise(F.col("shape"))
    plain = F.size(F.filter(F.slice(words, F.col("at") + 1, WINDOW), lambda x: ~x.isin(NUMBER, NAME, UNIT)))
    return (template_windows(questions.select("item", "plain", "shape", "low_shape")).where(plain >= PLAIN_WORDS)
            .select("item", "window", F.col("at").alias("item_at")).distinct())


def small_enough(known: DataFrame) -> DataFrame:
    """The windows of a benchmark, marked to be sent to every task if they are few."""
    return F.broadcast(known) if known.count() <= BROADCAST_WINDOWS else known


def fitting_places(places: Column, slots: Column) -> Column:
    """The windows whose slots are filled consistently: each value of the question stands for one value.

    Where a value of the question meets several values, the one that costs the
    fewest windows holds, an unchanged one first among equals; windows with
    another value there are left out.  Different values may become equal.
    """
    fills = F.array_distinct(F.transform(slots, lambda s: F.struct(s["was"].alias("was"), s["now"].alias("now"))))
    torn = F.filter(fills, lambda f: F.exists(slots, lambda s: (s["was"] == f["was"]) & (s["now"] != f["now"])))
    costs = F.transform(torn, lambda f: F.struct(f["was"].alias("was"), F.array_intersect(places, F.flatten(F.transform(
        F.filter(slots, lambda s: (s["was"] == f["was"]) & (s["now"] != f["now"])),
        lambda s: F.sequence(s["i"] - (WINDOW - 1), s["i"])))).alias("lost"), (f["was"] != f["now"]).alias("changed"),
        f["now"].alias("now")))
    ranked = F.array_sort(F.transform(costs, lambda c: F.struct(
        c["was"].alias("was"), F.size(c["lost"]).alias("cost"), c["changed"].alias("changed"), c["now"].alias("now"),
        c["lost"].alias("lost"))))
    best = F.filter(ranked, lambda c, k: (k == 0) | (F.get(ranked, k - 1)["was"] != c["was"]))
    return F.array_except(places, F.flatten(F.transform(best, lambda c: c["lost"])))


def window_hits(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Each template window that a text, given by its ``plain`` text and ``words``, shares with a question.

    ``hit`` holds its place in the question and its own words only: grouping
    the hits keeps them in memory, and a whole text in each would fill it.
    """
    return (template_windows(texts).join(small_enough(known), "window")
            .select("doc_id", "text_hash", "item", (F.col("at") - F.col("item_at")).alias("shift"),
                    F.struct("item_at", F.slice("words", F.col("at") + 1, WINDOW).alias("words")).alias("hit")))


def template_matches(texts: DataFrame, questions: DataFrame, known: DataFrame) -> DataFrame:
    """Texts and questions with consistent windows in common: ``matched_words``, ``item_words`` and ``exact``."""
    owner = ["doc_id", "text_hash"]
    texts = computed_once(texts.select(*owner, "plain"), words=F.split("plain", " "))
    hits = window_hits(texts, known).groupBy(*owner, "item", "shift").agg(F.collect_set("hit").alias("hits"))
    found = (hits.select(*owner, "item", F.array_distinct("hits.item_at").alias("places"), F.array_distinct(F.flatten(F.transform(
                 "hits", lambda h: F.transform(h["words"], lambda x, k: F.struct((h["item_at"] + k).alias("i"), F.lower(x).alias("now")))))).alias("filled"))
             .join(questions.select("item", "item_id", "asked", "shape"), "item"))
    found = computed_once(found, slots=F.filter(F.transform("filled", lambda s: F.struct(
        s["i"].alias("i"), F.get(F.col("asked"), s["i"]).alias("was"), s["now"].alias("now"))), lambda s: (
        F.get(F.col("shape"), s["i"]).isin(NUMBER, NAME, UNIT) | (s["was"] != s["now"]))))
    found = computed_once(found, fitting=fitting_places(F.col("places"), F.col("slots"))).where(F.size("fitting") > 0)
    found = computed_once(found, covered=F.array_distinct(F.flatten(F.transform(
        "fitting", lambda p: F.sequence(p, p + WINDOW - 1)))), least=MIN_COVERAGE * F.size("asked"))
    unchanged = ~F.exists("slots", lambda s: s["was"] != s["now"]) & (F.size("covered") >= F.col("least"))
    return (found.withColumn("unchanged", unchanged).groupBy(*owner, "item_id", "item")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("matched_words"),
                 F.max(F.size("asked")).alias("item_words"), F.max("least").alias("least"), F.max("unchanged").alias("exact"))
            .where("matched_words >= least").select(*owner, "item_id", "matched_words", "item_words", "exact"))


def verbatim_matches(texts: DataFrame, questions: DataFrame) -> DataFrame:
    """Texts that hold all words of a question in a row; letter case and punctuation do not matter.

    A question of four words or more is known by windows of four words side by
    side, the last one at its end.
    """
    owner, size = ["doc_id", "text_hash"], F.size("asked")
    places = F.array_union(F.sequence(F.lit(0), size - SHORT, F.lit(SHORT)), F.array(size - SHORT))
    asked = computed_once(questions.where(size >= SHORT), hashes=word_hashes(F.col("asked")))
    known = (windows_at(asked, "hashes", SHORT).where(F.array_contains(places, F.col("i")))
             .select("item", "item_id", size.alias("item_words"), F.size(places).alias("parts"), F.col("i").alias("item_at"), "window"))
    windows = (windows_at(computed_once(texts, hashes=word_hashes(F.split(F.lower("plain"), " "))), "hashes", SHORT)
               .select(*owner, F.col("i").alias("at"), "window"))
    return (windows.join(small_enough(known), "window")
            .groupBy(*owner, "item_id", "item", "item_words", "parts", F.col("at") - F.col("item_at"))
            .agg(F.count_distinct("item_at").alias("found")).where("found = parts")
            .select(*owner, "item_id", F.col("item_words").alias("matched_words"), "item_words", F.lit(True).alias("exact")).distinct())


def matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Texts that hold a benchmark question; a text is known by its id and ``text_hash``."""
    ensure_checkpoint_dir(docs.sparkSession)
    questions = benchmark_questions(benchmark).checkpoint()
    known = benchmark_windows(questions).checkpoint()
    texts = computed_once(docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), "text"), plain=plain_text(F.col("text")))
    texts = texts.drop("text")
    found = template_matches(texts, questions, known)
    others = questions.join(known, "item", "left_anti").where(F.size("asked") >= SHORT)
    return found.union(verbatim_matches(texts, others)) if others.limit(1).count() else found


def text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark question, one row per document and question.

    Windows of eight words with placeholders for numbers, names and units are
    hash-joined, and so are windows in lower case with placeholders for numbers
    and units only, as names cannot be told by their capitals in a text written
    in one case.  On one alignment of document and question each value of the
    question stands for one value in the document; windows with another value
    there do not count.  The others must cover half of the question's words.
    ``exact`` says that they do so without a changed slot on one alignment;
    letter case does not matter.

    Questions without such a window, because they have four to seven words or
    hardly any plain ones, are found where all their words stand in a row.
    Shorter ones occur by chance and match nothing.

    Every window of every text takes part.  NULL or empty texts match nothing.
    Questions with the same id count as one question with several wordings, and
    documents with the same id as one document; those without an id share one
    row for each question.
    """
    return (matches(docs, benchmark).groupBy("doc_id", "item_id")
            .agg(F.max("matched_words").cast("long").alias("matched_words"), F.max("item_words").cast("long").alias("item_words"),
                 F.max("exact").alias("exact")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question; each row is judged by its own text."""
    found = matches(docs, benchmark).select(F.col("doc_id").alias("id__"), F.col("text_hash").alias("hash__")).distinct()
    return docs.join(found, same(docs["doc_id"], F.col("id__")) & (text_hash(docs["text"]) == F.col("hash__")), "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents that hold a question of the stored benchmark."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
