"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qamine.llm import (
    archives,
    chats,
    decontaminate,
    importance,
    mixing,
    near_duplicates,
    phrases,
    quality,
    repeats,
    scoring,
    secrets,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold ten-word windows of benchmark items, and how many of their words those cover."""
    matched = decontaminate.benchmark_matches(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    items = F.col("match.item_ids")
    return matched.select(
        "doc_id",
        F.col("match.n_words").alias("n_words"),
        decontaminate.covered_words(F.col("match.spans")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("match.spans") > 0).alias("contaminated"),
    )


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back, and tells which pages are stored as revisits of an equal one.

    Pages carry no time of capture, so their numbers stand in for it, in seconds.
    """
    pages = _table(spark, source_dir, "pages")
    captures = archives.archive_pages(pages, captured_at=F.timestamp_seconds("page_id"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mix = mixing.mix_sources(_table(spark, source_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def _held_out() -> Column:
    """One document in five is kept from training, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 1


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probabilities of all documents, learned from four fifths of them."""
    scores = scoring.score_documents(_table(spark, source_dir, "documents"), training=~_held_out())
    return scores.select("doc_id", _held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and which ones they keep."""
    return quality.quality_report(_table(spark, source_dir, "documents"))


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold credentials, as text and as a digest of the findings by pattern."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in ("assign", "access", "hex")]
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probabilities of good quality and of toxicity for every document, learned from the labelled ones."""
    return toxicity.classify(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document; ``tokenizer`` is a vocabulary file, by default the byte-level one in TOKENIZER_DIR."""
    with open(tokenizer or token_counts.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    return token_counts.count_tokens(_table(spark, source_dir, "documents"), definition)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document lies in passages of 35 words or more that recur, and a digest of what remains."""
    cleaned = repeats.remove_repeats(_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are linked by nearly equal sets of three-word runs."""
    return near_duplicates.near_duplicate_components(_table(spark, source_dir, "documents"), shingle=3, percent=90)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations for chat training, and digests what is read back: all turns, and the texts to learn."""
    formatted = chats.format_conversations(conversations)
    read = formatted.select(
        "conv_id",
        "formatted",
        chats.read_turns("formatted").alias("turns"),
        F.array_join(chats.read_trained("formatted", "loss_spans"), "").alias("trained"),
    )
    listed = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents with 20 words or more, drawn by how much their word pairs are like the benchmark's."""
    return importance.resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, source_dir, "documents"))
