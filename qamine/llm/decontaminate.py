"""Finds passages of benchmark items in training documents, and removes the documents or the passages.

The windows of ten words of every item form a hash set that is broadcast to
the tasks.  A task hashes the windows of its documents, looks them up, and
compares the words of each hit with the item's, so a hash collision is never
reported.  Items beyond one broadcast's size are dealt into blocks.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qamine.llm.text import chunks, covered, inside_one_text, list_array, window_hashes

#: Words are runs of digits, letters and non-ASCII characters; A-Z counts as a-z.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Bytes of item text in one broadcast.
BLOCK_BYTES = 16 << 20

MATCH = "n_words long, spans array<struct<first: int, last: int>>, item_ids array<string>"


def to_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts in order, and where each text's words start (one more entry than texts)."""
    words: list[bytes] = []
    starts = [0]
    for text in texts.cast(pa.binary()).to_pylist():
        if text:
            words += text.translate(_TO_WORDS).split()
        starts.append(len(words))
    return words, np.array(starts, np.int64)


class ItemWindows:
    """The word windows of a block of benchmark items, by hash."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        names, numbers, starts = [], [], [0]
        for name, text in items:
            words = (text or "").encode().translate(_TO_WORDS).split()
            if words:
                names.append(name)
                numbers += [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words]
                starts.append(len(numbers))
        self.names = np.array(names, object)
        self.words, bounds = np.array(numbers, np.int64), np.array(starts, np.int64)
        self.values = np.random.default_rng(0).integers(1, 1 << 63, len(self.numbers) + 1, np.uint64)
        item_of = np.repeat(np.arange(len(names)), np.diff(bounds))
        sizes = np.diff(bounds)
        #: By window length: the sorted hashes, each one's first word, and its item.
        self.windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in {window, *sizes[sizes < window].tolist()} if names else ():
            hashes = window_hashes(self.values[self.words], length)
            whole = inside_one_text(bounds, length)
            if length < window:
                whole &= sizes[item_of[: len(whole)]] == length
            at = np.flatnonzero(whole)
            if len(at):
                at = at[np.argsort(hashes[at], kind="stable")]
                self.windows[length] = hashes[at], at, item_of[at]

    @functools.cached_property
    def filters(self) -> dict[int, np.ndarray]:
        """By window length: which values of a hash's first 22 bits occur."""
        found = {}
        for length, (hashes, _, _) in self.windows.items():
            found[length] = np.zeros(1 << 22, bool)
            found[length][hashes >> np.uint64(42)] = True
        return found

    def match(self, texts: pa.Array) -> pa.StructArray:
        """For each text: its number of words, the word ranges that items cover, and those items."""
        get = self.numbers.get
        found_words, bounds = to_words(texts)
        words = np.array([get(word, 0) for word in found_words], np.int64)
        values, found, owners = self.values[words], [], []
        text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
        for length, (hashes, first, item) in self.windows.items():
            seen = window_hashes(values, length)
            at = np.flatnonzero(self.filters[length][seen >> np.uint64(42)])
            low = np.searchsorted(hashes, seen[at])
            same = low < len(hashes)
            same[same] = hashes[low[same]] == seen[at[same]]
            at, low = at[same], low[same]
            steps = np.arange(length)
            same = text_of[at] == text_of[at + length - 1]
            same &= (words[at[:, None] + steps] == self.words[first[low][:, None] + steps]).all(axis=1)
            at, low = at[same], low[same]
            high = np.searchsorted(hashes, hashes[low], side="right")
            found.append(np.stack([at, at + length]))
            pairs = np.unique(np.stack([text_of[at], low, high]), axis=1)
            many = pairs[2] - pairs[1]
            inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            owners.append(np.stack([np.repeat(pairs[0], many), item[np.repeat(pairs[1], many) + inner]]))
        hits = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        hit = np.concatenate([covered(hits[0], hits[1], len(words)), [False]])
        edge = hit & np.concatenate([[True], ~hit[:-1]])
        edge[bounds[:-1]] |= hit[bounds[:-1]]
        begin = np.flatnonzero(edge)
        last = np.flatnonzero(hit[:-1] & (~hit[1:] | edge[1:]))
        of = text_of[begin]
        spans = pa.StructArray.from_arrays(
            [pa.array((begin - bounds[of]).astype(np.int32)), pa.array((last - bounds[of]).astype(np.int32))],
            names=["first", "last"],
        )
        pairs = np.unique(np.concatenate(owners, axis=1), axis=1) if owners else np.zeros((2, 0), np.int64)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(bounds)),
                list_array(spans, np.bincount(of, minlength=len(texts))),
                list_array(pa.array(self.names[pairs[1]], pa.string()), np.bincount(pairs[0], minlength=len(texts))),
            ],
            names=["n_words", "spans", "item_ids"],
        )


def _matcher(spark: SparkSession, items: DataFrame, window: int) -> Column:
    """A column of the matches of each document's text with a block of items."""
    block = ItemWindows([tuple(row) for row in items.collect()], window)
    shared = spark.sparkContext.broadcast(block)

    @F.arrow_udf(MATCH)
    def match(texts: pa.Array) -> pa.Array:
        parts = [shared.value.match(part) for part in chunks(texts)]
        return pa.concat_arrays(parts) if parts else shared.value.match(texts)

    return match.asNondeterministic()("text")


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Adds the column ``match`` to the documents: words, spans covered by benchmark windows, and their items.

    A window is ``window`` consecutive words of an item; an item of fewer words
    is one window.  Spans are the first and last word's position.  Null or
    empty texts match nothing, nor do null or empty items; an item without an
    id still covers words but is not listed.  Rows and columns of the documents
    are kept as they are; one named ``match`` is replaced.

    Item texts of up to ``block_bytes`` are broadcast at once.  A larger
    benchmark is dealt into blocks, each matched in a pass of its own, and the
    documents' ids, which must then be unique, bring the passes together.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = -(-total // block_bytes) or 1
    if blocks == 1:
        return _listed(documents.withColumn("match", _matcher(spark, items, window)))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    passes = [
        documents.select("doc_id", _matcher(spark, items.where(block == number), window).alias("match"))
        for number in range(blocks)
    ]
    merged = (
        functools.reduce(DataFrame.unionAll, passes)
        .groupBy("doc_id")
        .agg(
            F.max("match.n_words").alias("n_words"),
            F.flatten(F.collect_list("match.spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("match.item_ids"))).alias("item_ids"),
        )
        .select("doc_id", F.struct("n_words", "spans", "item_ids").alias("match"))
    )
    return _listed(documents.drop("match").join(merged, "doc_id"))


def _listed(matched: DataFrame) -> DataFrame:
    """Leaves out items without an id, and sorts the rest as text."""
    named = F.array_sort(F.array_distinct(F.filter("match.item_ids", lambda name: name.isNotNull())))
    return matched.withColumn("match", F.col("match").withField("item_ids", named))


def covered_words(spans: Column) -> Column:
    """How many words the spans cover, each word once even where spans of several passes overlap."""
    state = F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("upto")),
        lambda s, span: F.struct(
            (s["n"] + F.greatest(F.lit(0), span["last"] - F.greatest(s["upto"], span["first"] - 1))).alias("n"),
            F.greatest(s["upto"], span["last"]).alias("upto"),
        ),
    )
    return state["n"]


@F.arrow_udf(T.StringType())
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if text and cuts:
            places = [found.span() for found in _WORD.finditer(text)]
            for start, end in sorted(((places[c["first"]][0], places[c["last"]][1]) for c in cuts), reverse=True):
                text = text[:start] + text[max(start, end) :]
        cleaned.append(text)
    return pa.array(cleaned, pa.string())


def decontaminate(documents: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = 10) -> DataFrame:
    """Removes what a benchmark would leak: whole ``documents`` with a match, or only the matching ``spans``.

    Columns stay as they are.  Documents without a match, null texts included,
    are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    others = F.struct(*(name for name in documents.columns if name != "text")).alias("others")
    matched = benchmark_matches(documents.select("doc_id", "text", others), benchmark, window)
    if remove == "documents":
        kept = matched.where(F.size("match.spans") == 0)
    else:
        kept = matched.withColumn("text", _without_spans("text", "match.spans"))
    return kept.select(*(F.col("text") if name == "text" else F.col("others")[name].alias(name) for name in documents.columns))
