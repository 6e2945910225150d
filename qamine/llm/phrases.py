"""Finds phrases whose words keep company, by dynamic itemset counting over shards of the corpus.

Plain level-wise counting reads the corpus once per phrase length.  Here all
lengths are counted in the same scans.  The corpus is dealt into shards, which
are scanned in a cycle.  A longer phrase becomes active as soon as both
phrases that make it up (without its last word, without its first) have
reached the threshold in what was scanned so far, and it is counted until it
has seen each shard once.

Tasks learn what has reached the threshold from a table of bytes, by hash: the
scan from which on a phrase counts as reached, or 255.  Two phrases in one slot
only cause some counting in vain.  The table's size is fixed, so a larger
corpus makes it less selective, never wrong.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qamine.llm.text import chunks, hash_words, mix, window_hashes
from qamine.session import new_run_dir

#: Parts of the corpus that are scanned one after the other.
SHARDS = 4

#: Slots of the table of phrases that reached the threshold, a byte each.
SLOTS = 1 << 24

_NOT_REACHED = 255

#: Stands for the end of a piece of text among its words. The byte is in no UTF-8 text.
_END = b"\xff"

#: Lower-cases A-Z, and gives all characters that end a piece one code.
_CLEAN = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))

#: A phrase is keyed by its language and its words, with a line feed between them; words hold none.
_COUNTED = "phrase string, until byte, n long"


def piece_words(text: bytes | None) -> list[bytes]:
    """The words of a text, with an end mark after each piece.  Only spaces and tabs separate words."""
    return (text or b"").translate(_CLEAN).replace(b"\n", b" \xff ").split() + [_END]


def _by_language(hashes: np.ndarray, langs: list[bytes], sizes: np.ndarray | list[int]) -> np.ndarray:
    """Word hashes that differ by language; ``sizes`` tells how many words of each language follow each other.

    The line feed, which no word holds, keeps languages apart from words: Spanish
    "de" would otherwise equal German (de) "es".
    """
    return mix(hashes ^ np.repeat(hash_words([b"\n" + lang for lang in langs]), sizes))


def phrase_slots(keys: list[bytes], slots: int) -> np.ndarray:
    """The slots of phrases given by their keys."""
    by_length: dict[int, list[tuple[bytes, list[bytes]]]] = {}
    for key in keys:
        lang, _, phrase = key.rpartition(b"\n")
        words = phrase.split(b" ")
        by_length.setdefault(len(words), []).append((lang, words))
    found = [np.zeros(0, np.uint64)]
    for length, phrases in by_length.items():
        hashes = hash_words([word for _, words in phrases for word in words])
        hashes = _by_language(hashes, [lang for lang, _ in phrases], [length] * len(phrases))
        found.append(window_hashes(hashes, length)[::length])
    return np.unique(np.concatenate(found) % np.uint64(slots)).astype(np.int32)


class ShardCounter:
    """Counts the active phrases of a chunk of texts in one scan.

    ``reached`` holds per slot the scan from which on its phrases count as
    frequent.  Single words are active from the first scan on.
    """

    def __init__(self, reached: np.ndarray, scan: int, shards: int, longest: int):
        self.reached, self.scan, self.shards, self.longest = reached, scan, shards, longest

    def count(self, langs: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Batches of phrases with the last scan that counts them, and how often they occur here."""
        words: list[bytes] = []
        sizes = []
        for text in texts.cast(pa.binary()).to_pylist():
            found = piece_words(text)
            words += found
            sizes.append(len(found))
        names = langs.cast(pa.binary()).to_pylist()
        openings = [name + b"\n" for name in names]
        hashes = hash_words(words)
        ends = np.concatenate([[0], np.cumsum(hashes == hash_words([_END]))])
        hashes = _by_language(hashes, names, sizes)
        owners = np.repeat(np.arange(len(names)), sizes)
        since = np.zeros(len(words), np.uint8)
        for length in range(1, self.longest + 1):
            whole = window_hashes(hashes, length)
            inside = ends[length:] == ends[: len(whole)]
            if length > 1:
                since = np.maximum(since[:-1], since[1:])
            # As wider integers: a byte would overflow.
            active = np.flatnonzero(inside & (since <= self.scan) & (since.astype(np.int16) > self.scan - self.shards))
            if len(active):
                _, first, n = np.unique(whole[active], return_index=True, return_counts=True)
                at = active[first]
                keys = [openings[owner] + b" ".join(words[i : i + length]) for owner, i in zip(owners[at].tolist(), at.tolist(), strict=True)]
                until = (since[at] + self.shards - 1).astype(np.int8)
                yield pa.record_batch(
                    [pa.array(keys, pa.binary()).cast(pa.string()), pa.array(until), pa.array(n.astype(np.int64))],
                    names=["phrase", "until", "n"],
                )
            if length == self.longest or not (inside & (since <= self.scan)).any():
                break
            slots = (whole % np.uint64(len(self.reached))).astype(np.int32)
            since = np.where(inside, np.maximum(since, self.reached[slots]), np.uint8(_NOT_REACHED))


def _scan(shard: DataFrame, table: Broadcast, scan: int, shards: int, longest: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.frombuffer(zlib.decompress(table.value), np.uint8)
        counter = ShardCounter(reached, scan, shards, longest)
        for batch in batches:
            start = 0
            for texts in chunks(batch.column("text")):
                yield from counter.count(batch.column("lang").slice(start, len(texts)), texts)
                start += len(texts)

    return shard.select("lang", "text").mapInArrow(count, _COUNTED)


def _slots_of(phrases: DataFrame, slots: int) -> np.ndarray:
    """The slots of all phrases in the table, each once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(phrase_slots(batch.column(0).cast(pa.binary()).to_pylist(), slots))], names=["slot"])

    return phrases.select("phrase").mapInArrow(find, "slot int").distinct().toArrow()["slot"].to_numpy()


def count_phrases(
    documents: DataFrame, least: int = 100, longest: int = 5, shards: int = SHARDS, slots: int = SLOTS
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language, and each language's words.

    Returns (lang, phrase, length, n) and (lang, n).  Counts are of all
    occurrences within pieces of text, overlaps included.

    Each scan's counts are added to those of the phrases that still miss
    shards, and written to the shared folder.  The driver gets the slots of
    frequent phrases, ``slots`` numbers at most.
    """
    if shards * longest > np.iinfo(np.int8).max:
        raise ValueError("shards times longest must stay below 128")
    spark = documents.sparkSession
    folder = new_run_dir(spark, "phrases")
    lang, text = F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string")
    dealt = documents.select(lang.alias("lang"), text.alias("text"), (F.monotonically_increasing_id() % shards).alias("shard"))
    dealt.where("text IS NOT NULL").write.partitionBy("shard").parquet(f"{folder}/shards")
    corpus = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/shards")
    reached = np.full(slots, _NOT_REACHED, np.uint8)
    scan, last, pending, done = 0, 0, None, []
    while scan < last + shards:
        table = spark.sparkContext.broadcast(zlib.compress(reached.tobytes(), 1))
        counts = _scan(corpus.where(F.col("shard") == scan % shards), table, scan, shards, longest)
        if pending is not None:
            counts = counts.unionAll(pending)
        counts.groupBy("phrase", "until").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/scan-{scan}")
        table.destroy()
        totals = spark.read.schema(_COUNTED).parquet(f"{folder}/scan-{scan}")
        shorter = F.size(F.split(F.substring_index("phrase", "\n", -1), " ")) < longest
        frequent = _slots_of(totals.where((F.col("n") >= least) & shorter), slots)
        new = frequent[reached[frequent] == _NOT_REACHED]
        if len(new):
            last = scan + 1
            reached[new] = last
        pending = totals.where(F.col("until") > scan)
        done.append(totals.where(F.col("until") == scan))
        scan += 1
    phrase = F.substring_index("phrase", "\n", -1)
    lang = F.substring("phrase", F.lit(1), F.length("phrase") - F.length(phrase) - 1)
    named = [part.select(lang.alias("lang"), phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("length"), "n") for part in done]
    words = named[shards - 1].where("length = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return functools.reduce(DataFrame.unionAll, named).where(F.col("n") >= least), words


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _without_absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """Drops phrases that occur mostly inside one longer phrase."""
    words = F.split("phrase", " ")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("length") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: _joined(words, start, size)),
        )
    )
    longer = phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left")
    return kept.where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("n"))).drop("longer")


def cohesion(together: Column, total: Column, first: Column, rest: Column) -> Column:
    """Thousandths of how much commoner a phrase is than its two parts would make it by chance, rounded down.

    Products are decimals of 38 digits, so nothing is lost beyond 64 bits.
    """
    together, total, first, rest = (value.cast("decimal(17,0)") for value in (together, total, first, rest))
    return F.call_function("div", together * total * F.lit(1000).cast("decimal(4,0)"), first * rest)


def collocations(
    documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, absorbed_percent: int = 100, **counting: int
) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more than chance would have it.

    One row per language and rank: lang, rank, phrase, a, l, r, n and score.  a
    is how often the phrase occurs, l and r how often its two parts do, n the
    words of the language; the score is that of the phrase's weakest cut, the
    first of equals.  Phrases have 2 to ``longest`` words within one piece of
    text and occur ``least`` times or more.  A phrase is left out if one longer
    phrase around it occurs at least ``absorbed_percent`` percent as often.
    Equal scores go by a, then by the phrase.

    A null ``lang`` counts as ``und``, null and empty texts have no words, and
    repeated rows count again.  Only ``lang`` and ``text`` are read.  An empty
    table has no phrases.  ``counting`` goes to ``count_phrases``.
    """
    phrases, totals = count_phrases(documents, least, longest, **counting)
    words, cut = F.split("phrase", " "), F.col("cut")
    cuts = _without_absorbed(phrases.where("length > 1"), absorbed_percent).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))
    )
    cuts = cuts.select(
        "lang", "phrase", F.col("n").alias("a"), "cut", _joined(words, 1, cut).alias("first"), _joined(words, cut + 1, F.col("length")).alias("rest")
    )
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang")
    scored = cuts.withColumn("score", cohesion(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
