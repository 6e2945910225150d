"""Quality rules for documents, in Spark's own functions: repetition, and distance from the language's usual text.

A document's shares of character classes and of the language's commonest words
are compared with those of all text in the language.  The Jensen-Shannon
distance between the two is 0 for equal shares and 1 for disjoint ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qamine.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"

#: Characters that mark up or decorate text.
SYMBOL = r"[#*$%&|<>]"

#: Documents of fewer words fail, whatever else they hold.
MIN_WORDS = 20
#: Percentage of words in repeated windows above which a document fails.
MAX_REPEATED = 30
REPEAT_WINDOW = 8

#: Greatest distance of the character classes, and the fewest characters for which it says anything.
MAX_CHARACTER_DISTANCE, MIN_CHARACTERS = 0.3, 200
#: The same for the common words.
MAX_WORD_DISTANCE, MIN_DISTANCE_WORDS = 0.45, 100
COMMON_WORDS = 20
#: A text that should hold this many common words must also be nearer than this share of the distance without any.
MIN_EXPECTED_COMMON, ABSENT_SHARE = 20, 0.9
#: A language needs this many words in the corpus before its documents are compared with it.
MIN_LANGUAGE_WORDS = 10_000

#: Languages up to which the references are broadcast; more are joined by a shuffle.
BROADCAST_LANGUAGES = 10_000


def jensen_shannon(ours: Column, theirs: Column) -> Column:
    """The Jensen-Shannon distance of two arrays of shares, each summing to 1."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(ours, theirs, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda total, x: total + x) / 2))


def _measured(documents: DataFrame) -> DataFrame:
    """Words and character classes of each text; ``id`` columns pass through."""
    text = F.coalesce("text", F.lit(""))
    cut = documents.withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    cut = cut.withColumn("rest", F.regexp_replace(text, r"[\p{L}\p{M}]+", ""))
    cut = cut.withColumn("marks", F.regexp_replace("rest", r"[\x20\x09-\x0D]+", ""))
    cut = cut.withColumn("n_symbols", F.length(F.regexp_replace("marks", r"[^#*$%&|<>]+", "")).cast("long"))
    digits = F.length(F.regexp_replace("marks", r"[^0-9]+", ""))
    classes = F.array(
        F.length(text) - F.length("rest"), digits, F.col("n_symbols"), F.length("marks") - digits - F.col("n_symbols")
    )
    return cut.withColumn("classes", classes.cast("array<double>")).drop("rest")


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: n / total)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def language_references(documents: DataFrame) -> DataFrame:
    """Per language, over all its documents: shares of the character classes, the common words and their shares.

    ``absent_distance`` is the word distance of a text with none of the common words.

    Documents with a null language have a reference of their own.
    """
    language = F.coalesce("lang", F.lit("")).alias("language")
    measured = _measured(documents.select(language, "text"))
    classes = measured.groupBy("language").agg(
        *(F.sum(F.col("classes")[i]).alias(f"c{i}") for i in range(4)), F.sum(F.size("words")).alias("n_words")
    )
    counts = measured.select("language", F.explode("words").alias("word")).groupBy("language", "word").count()
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "word"))
    common = (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= COMMON_WORDS)
        .groupBy("language")
        .agg(F.sort_array(F.collect_list(F.struct("word", "count"))).alias("common"))
    )
    known = classes.where(F.col("n_words") >= MIN_LANGUAGE_WORDS).join(common, "language")
    known = known.withColumn("counts", F.array("c0", "c1", "c2", "c3"))
    word_shares = _shares(F.col("common")["count"], F.col("n_words"))
    known = known.withColumn("word_shares", F.concat(word_shares, F.array(1 - _sum(word_shares))))
    no_common = F.concat(F.transform("common", lambda _: F.lit(0.0)), F.array(F.lit(1.0)))
    return known.select(
        "language",
        _shares(F.col("counts"), _sum(F.col("counts"))).alias("class_shares"),
        F.col("common")["word"].alias("common_words"),
        "word_shares",
        _sum(word_shares).alias("common_share"),
        jensen_shannon(no_common, F.col("word_shares")).alias("absent_distance"),
    )


def _repeated_words(measured: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: the words in windows that the text holds twice or more."""
    size = REPEAT_WINDOW
    hashed = measured.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    hashed = hashed.withColumn(
        "windows",
        F.when(
            F.size("hashes") >= size,
            F.transform(F.sequence(F.lit(1), F.size("hashes") - (size - 1)), lambda i: F.xxhash64(F.slice("hashes", i, size))),
        ),
    )
    # most texts repeat no window, and need no sorting
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hashed = hashed.withColumn("ordered", F.when(repeats, ordered)).drop("hashes", "windows")
    found = F.filter(
        "ordered",
        lambda w, k: F.get("ordered", k - 1)["h"].eqNullSafe(w["h"]) | F.get("ordered", k + 1)["h"].eqNullSafe(w["h"]),
    )
    starts = F.array_sort(F.transform(found, lambda w: w["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda s, at: F.struct((s["n"] + at + size - F.greatest(s["upto"], at)).alias("n"), (at + size).alias("upto")),
    )["n"]
    return hashed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("ordered")


def judge_quality(documents: DataFrame) -> DataFrame:
    """Adds the struct column ``quality`` to the documents: what was measured, the distances and the verdict.

    A document is kept if it has at least ``MIN_WORDS`` words, at most
    ``MAX_REPEATED`` percent of them in repeated windows, and shares of
    character classes and common words near those of its language.  A distance
    is null, and no ground to reject, where the document or its language has
    too little text.  A null text has no words.  Other columns, whatever their
    names, and repeated rows are kept; a column named ``quality`` is replaced.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "quality")
    language_references(documents).write.parquet(folder)
    references = spark.read.parquet(folder)
    measured = _measured(
        documents.select(F.struct("*").alias("row"), "text", F.coalesce("lang", F.lit("")).alias("language"))
    )
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(WORD))
    measured = measured.withColumn("lines", lines)
    measured = _repeated_words(
        measured.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines", "text")
    )
    if references.count() <= BROADCAST_LANGUAGES:
        references = F.broadcast(references)
    n_words = F.size("words").cast("long")
    measured = measured.join(references, "language", "left").withColumn(
        "common_found", F.filter("words", lambda word: F.array_contains("common_words", word))
    )
    counts = F.transform(
        "common_words", lambda common: F.size(F.filter("common_found", lambda word: word == common)).cast("double")
    )
    measured = measured.withColumn("counts", F.concat(counts, F.array((n_words - F.size("common_found")).cast("double"))))
    class_distance = F.when(
        _sum(F.col("classes")) >= MIN_CHARACTERS,
        jensen_shannon(_shares(F.col("classes"), _sum(F.col("classes"))), F.col("class_shares")),
    )
    word_distance = F.when(
        n_words >= MIN_DISTANCE_WORDS, jensen_shannon(_shares(F.col("counts"), n_words), F.col("word_shares"))
    )
    absent_limit = F.when(n_words * F.col("common_share") >= MIN_EXPECTED_COMMON, ABSENT_SHARE * F.col("absent_distance"))
    measured = measured.select(
        "row",
        F.least(F.lit(MAX_WORD_DISTANCE), absent_limit).alias("word_limit"),
        n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        class_distance.alias("class_distance"),
        word_distance.alias("word_distance"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    usual = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= F.col("word_limit")
    )
    judged = measured.withColumn("base_failed", failed).withColumn("kept", ~failed & usual)
    others = [F.col("row")[name].alias(name) for name in documents.columns if name != "quality"]
    return judged.select(*others, F.struct(*(name for name in judged.columns if name not in ("row", "word_limit"))).alias("quality"))


def quality_report(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measures, ``base_failed`` and ``kept``; see ``judge_quality``."""
    return judge_quality(documents.select("doc_id", "text", "lang")).select("doc_id", "quality.*")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their columns unchanged."""
    read = ("text", "lang")
    others = F.struct(*(name for name in documents.columns if name not in read)).alias("others")
    judged = judge_quality(documents.select(*read, others))
    # A filter would make Spark measure every text again to decide it; a generator takes the verdict as it is.
    columns = (F.col(name) if name in read else F.col("others")[name].alias(name) for name in documents.columns)
    return judged.select(F.inline(F.when(F.col("quality.kept"), F.array(F.struct(*columns)))))
