"""Finds long passages that recur in a corpus, with Aho-Corasick automata over short phrases of them.

1. From every window of ``window`` words, the four-word phrase with the
   smallest hash is its anchor.  Equal windows have equal anchors, so a window
   can only recur if its anchor does.  Spark counts the anchors of all texts
   and keeps those that recur.
2. A filter of bounded size holds the recurring anchors.  Those of a chunk of text
   that pass it are compiled to an automaton, through which the chunk is streamed.
   So texts are read once here, however many anchors recur in the corpus.
3. The windows around the places it finds are counted by a 64-bit hash of their words.
   Each window that is found only once reports its own place, so the many that
   do recur need not be sent back.  Anchors that pass the filter by chance are
   sorted out here, too.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qamine.llm.text import chunks, covered, hash_words, inside_one_text, list_array, mix, split_words, window_hashes
from qamine.session import new_run_dir

#: Bits of the largest filter (32 MB).  A fuller filter lets more windows through to be counted.
FILTER_BITS = 1 << 28

#: Words of a phrase; each goes into the automaton as two characters.
PHRASE = 4

_RUNS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())]))

def _automaton(phrases: np.ndarray) -> ahocorasick.Automaton:
    """An automaton that finds the given phrases."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    letters = phrases.astype(">u8").tobytes().decode("latin-1")
    for at in range(0, len(letters), 2 * PHRASE):
        automaton.add_word(letters[at : at + 2 * PHRASE])
    automaton.make_automaton()
    return automaton


class Windows:
    """The windows of a batch of texts, with each one's anchor."""

    def __init__(self, texts: pa.Array, window: int):
        words, self.starts = split_words(texts)
        self.hashes = hash_words(words)
        self.codes = (self.hashes >> np.uint64(48)).astype(np.uint16)
        self.at = np.flatnonzero(inside_one_text(self.starts, window))
        wide = self.codes.astype(np.uint64)
        count = max(len(words) - PHRASE + 1, 0)
        self.phrases = np.zeros(count, np.uint64)
        for word in range(PHRASE):
            self.phrases = (self.phrases << np.uint64(16)) | wide[word : word + count]
        self.anchors = np.zeros(0, np.int64)
        if len(self.at):
            order = np.lib.stride_tricks.sliding_window_view(mix(self.phrases), window - PHRASE + 1)
            self.anchors = order.argmin(axis=1)[self.at] + self.at


def recurring_phrases(texts: DataFrame, window: int) -> DataFrame:
    """The anchors that occur at two places or more, as signed numbers in the column ``phrase``."""

    def count(batches):
        for batch in batches:
            for part in chunks(batch.column(0)):
                found = Windows(part, window)
                phrases, n = np.unique(found.phrases[np.unique(found.anchors)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(n)], names=["phrase", "n"])

    counted = texts.select("text").mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    return counted.where("n > 1").select("phrase")


def _filter_places(phrases: np.ndarray, bits: int) -> np.ndarray:
    """The two bits of each phrase in a filter of ``bits`` bits, one row for each of the two."""
    first = mix(phrases)
    return np.stack([first, mix(first + np.uint64(1))]) % np.uint64(bits)


def phrase_filter(phrases: DataFrame, bits: int) -> np.ndarray:
    """A Bloom filter of all ``phrase`` values, as 64-bit words."""

    def place(batches):
        for batch in batches:
            places = _filter_places(batch.column(0).to_numpy().view(np.uint64), bits).ravel()
            masks = np.uint64(1) << (places % np.uint64(64))
            words = (places // np.uint64(64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(masks.view(np.int64))], names=["word", "mask"])

    placed = phrases.select("phrase").mapInArrow(place, "word long, mask long")
    found = placed.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(bits // 64 + 1, np.uint64)
    words[found["word"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return words


def _candidates(documents: DataFrame, recurring: np.ndarray, bits: int, window: int) -> DataFrame:
    """Streams each text through an automaton; returns the windows whose anchors it finds, as runs and hashes."""
    shared = documents.sparkSession.sparkContext.broadcast(recurring)

    def may_recur(phrases: np.ndarray) -> np.ndarray:
        places = _filter_places(phrases, bits)
        return (shared.value[places // np.uint64(64)] >> (places % np.uint64(64)) & np.uint64(1)).all(axis=0)

    @F.arrow_udf(T.StructType([T.StructField("runs", _RUNS), T.StructField("hashes", T.ArrayType(T.LongType()))]))
    def locate(texts: pa.Array) -> pa.Array:
        parts = []
        for part in chunks(texts):
            found = Windows(part, window)
            phrases = np.unique(found.phrases[np.unique(found.anchors)])
            phrases = phrases[may_recur(phrases)]
            letters = found.codes.astype(">u2").tobytes().decode("latin-1")
            matches = _automaton(phrases).iter(letters) if len(phrases) else ()
            ends = np.fromiter((end for end, _ in matches), np.int64)
            hit = np.zeros(len(found.codes) + 1, bool)
            hit[(ends[ends % 2 == 1] + 1) // 2 - PHRASE] = True
            at = found.at[hit[found.anchors]]
            of = np.searchsorted(found.starts, at, side="right") - 1
            opens = np.ones(len(at), bool)
            opens[1:] = (np.diff(at) > 1) | (np.diff(of) > 0)
            first = np.flatnonzero(opens)
            last = np.append(first[1:], len(at))[: len(first)] - 1
            local = (at - found.starts[of]).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(local[first]), pa.array(local[last])], names=["first", "last"])
            hashes = pa.array(window_hashes(found.hashes, window)[at].view(np.int64))
            size = len(part)
            parts.append(
                pa.StructArray.from_arrays(
                    [list_array(runs, np.bincount(of[first], minlength=size)), list_array(hashes, np.bincount(of, minlength=size))],
                    names=["runs", "hashes"],
                )
            )
        return pa.concat_arrays(parts)

    found = documents.select("doc_id", locate.asNondeterministic()("text").alias("c")).select("doc_id", "c.*")
    return found.where(F.size("hashes") > 0)


@F.arrow_udf(_RUNS)
def _without(runs: pa.Array, single: pa.Array) -> pa.Array:
    """Takes the windows with the given places in the runs out of them."""
    results = []
    for row, places in zip(runs.to_pylist(), single.to_pylist(), strict=True):
        at = np.concatenate([np.arange(run["first"], run["last"] + 1) for run in row])
        at = np.delete(at, places or [])
        opens = np.flatnonzero(np.diff(at, prepend=-9) > 1)
        lasts = at[np.append(opens[1:], len(at))[: len(opens)] - 1]
        results.append([{"first": int(a), "last": int(b)} for a, b in zip(at[opens], lasts, strict=True)])
    return pa.array(results, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))


def recurring_windows(documents: DataFrame, window: int = 35, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(doc_id, runs): for each document with recurring windows, the runs of the words at which they start.

    ``filter_bits`` bounds the filter of recurring phrases; it changes the cost, not the result.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "repeats")
    recurring_phrases(documents, window).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")
    bits = min(filter_bits, 16 * phrases.count() + 64)
    _candidates(documents, phrase_filter(phrases, bits), bits, window).write.parquet(f"{folder}/candidates")
    found = spark.read.parquet(f"{folder}/candidates")
    single = (
        found.select("doc_id", F.posexplode("hashes").alias("place", "hash"))
        .groupBy("hash")
        .agg(F.count("*").alias("n"), *(F.min(name).alias(name) for name in ("doc_id", "place")))
        .where("n = 1")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
    )
    kept = found.select("doc_id", "runs").join(single, "doc_id", "left").select("doc_id", _without("runs", "places").alias("runs"))
    return kept.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def remove_repeats(documents: DataFrame, window: int = 35, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``kept``, the remaining words joined by one space.

    Removes each word in a run of ``window`` words that also starts anywhere
    else, in the same document or another; all are judged on the texts as
    given.  Words are what white space separates, unchanged.  A null text has
    no words.  Ids must be unique; other columns are ignored.
    """

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, row in zip(texts.cast(pa.binary()).to_pylist(), runs.to_pylist(), strict=True):
            words = (text or b"").split()
            kept = words
            if row:
                first, last = np.array([(run["first"], run["last"]) for run in row]).T
                gone = covered(first, last + window, len(words))
                kept = [word for word, g in zip(words, gone.tolist(), strict=True) if not g]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        n_words, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
        columns = [pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, names=["n_words", "n_removed", "kept"])

    documents = documents.select("doc_id", "text")
    found = recurring_windows(documents, window, filter_bits)
    joined = documents.join(found, "doc_id", "left").select("doc_id", cut.asNondeterministic()("text", "runs").alias("c"))
    return joined.select("doc_id", "c.*")
