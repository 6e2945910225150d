"""Log-probabilities of whole documents, by word counts and by a gated recurrent network.

The counts of all training documents give the first score and the vocabulary.
The network learns in Spark's tasks: in each round every task trains on a share of
its documents, and the tasks' weights are averaged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qamine.llm import gated_model as model
from qamine.llm.text import chunks, hash_words, split_words
from qamine.session import new_run_dir

#: A document's end; no word holds a line feed.
END = b"\n"

#: Rounds of training, after each of which the tasks' weights are averaged; every training document is in one of them.
ROUNDS = 3

#: Bytes of text that a task reads side by side.
READ_BYTES = 24 << 20

SCORED = "n_tokens long, n_known long, logs double, network double"


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every token of the texts, each text's end included, and where each text starts."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    end = hash_words([END])[0]
    for part in chunks(texts):
        words, bounds = split_words(pa.array([t and t.lower() for t in part.cast(pa.binary()).to_pylist()], pa.binary()))
        hashes.append(np.insert(hash_words(words), bounds[1:], end))
        starts.append(bounds[1:] + np.arange(1, len(bounds)) + starts[-1][-1])
    return np.concatenate(hashes), np.concatenate(starts)


def token_counts(texts: DataFrame) -> DataFrame:
    """(token, n) for every token of the column ``text``; a token is the signed hash of its word."""

    def count(batches):
        for batch in batches:
            for part in chunks(batch.column(0), READ_BYTES):
                tokens, n = np.unique(tokens_of(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n)], names=["token", "n"])

    return texts.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


class Vocabulary:
    """All tokens of the training documents with their counts, and the numbers that the network knows them by."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], counts[order]
        ranked = np.lexsort((self.tokens, -self.counts))
        self.numbers = np.empty(len(tokens), np.int32)
        self.numbers[ranked] = np.arange(len(ranked))
        self.word_counts = np.zeros(model.WORDS)
        self.word_counts[: len(ranked)] = self.counts[ranked[: model.WORDS]]
        self.total, self.distinct = int(counts.sum()), len(tokens)
        #: Tokens without weights of their own, half a count added for each; the last one stands for all unseen ones.
        others = np.append(self.counts[ranked[model.WORDS :]], 0) + 0.5
        self.levels, self.other = model.nested_classes(others), others.sum()
        self.width = self.levels[0].shape[1]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts (0 if unseen), output numbers and input numbers of tokens."""
        distinct, places = np.unique(hashes, return_inverse=True)
        counts, numbers = np.zeros(len(distinct), np.int64), np.full(len(distinct), max(self.distinct, model.WORDS))
        if self.distinct:
            at = np.minimum(np.searchsorted(self.tokens, distinct), self.distinct - 1)
            seen = self.tokens[at] == distinct
            counts[seen], numbers[seen] = self.counts[at[seen]], self.numbers[at[seen]]
        other = model.WORDS + (distinct % np.uint64(model.INPUTS_PER_CLASS * self.width)).astype(np.int64)
        return counts[places], numbers[places], np.where(numbers < model.WORDS, numbers, other)[places]


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Fetches all tokens with their counts."""
    held = counts.toArrow()
    return Vocabulary(held["token"].to_numpy().view(np.uint64), held["n"].to_numpy())


def train_network(texts: DataFrame, shared) -> np.ndarray:
    """The network's weights after ``ROUNDS`` rounds, which together cover every document of ``texts`` (doc_id, text)."""
    weights = model.packed(model.untrained(shared.value.word_counts, shared.value.other, shared.value.width))
    for number in range(ROUNDS):
        given = texts.sparkSession.sparkContext.broadcast(weights)

        def learn(batches, given=given):
            weights, n = model.unpacked(given.value, shared.value.width), 0
            for batch in batches:
                for part in chunks(batch.column(0), READ_BYTES):
                    hashes, starts = tokens_of(part)
                    _, numbers, inputs = shared.value.look_up(hashes)
                    weights, n = model.train(weights, numbers, inputs, starts, shared.value.levels), n + len(hashes)
            if n:
                flat = model.packed(weights).astype(np.float64) * n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat))), pa.array(flat), pa.array(np.full(len(flat), n))], names=["place", "weight", "n"]
                )

        chosen = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number).select("text")
        learned = chosen.mapInArrow(learn, "place long, weight double, n long").groupBy("place")
        learned = learned.agg((F.sum("weight") / F.sum("n")).alias("weight")).toPandas()
        if len(learned):
            weights = learned.sort_values("place")["weight"].to_numpy()
    return weights


def _scores(shared, weights) -> Column:
    @F.arrow_udf(SCORED)
    def score(texts: pa.Array) -> pa.Array:
        known, parts = shared.value, []
        network = model.unpacked(weights.value, known.width)
        for part in chunks(texts, READ_BYTES):
            hashes, starts = tokens_of(part)
            counts, numbers, inputs = known.look_up(hashes)
            of = np.repeat(np.arange(len(part)), np.diff(starts))
            columns = [
                np.diff(starts),
                np.bincount(of, counts > 0, minlength=len(part)).astype(np.int64),
                np.bincount(of, np.log10(counts + 0.5), minlength=len(part)),
                model.log_likelihoods(network, numbers, inputs, starts, known.levels) / np.log(10),
            ]
            parts.append(pa.StructArray.from_arrays([*map(pa.array, columns)], names=["n_tokens", "n_known", "logs", "network"]))
        return pa.concat_arrays(parts)

    return score.asNondeterministic()("text")


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """One row per document with log10 probabilities of its whole text.

    ``training`` tells which documents to learn from.  Columns: doc_id,
    n_tokens (words with A-Z as a-z, and the end), n_known (tokens that occur in
    training documents), train_tokens, base_score by the training counts alone,
    and score by the network, which predicts every word from what came before.
    All distinct training tokens are held in the driver and in each task, at
    about 30 bytes each.  A null text is an empty one.  Ids must be
    unique; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "scoring")
    learned = documents.where(training).select("doc_id", "text")
    known = vocabulary(token_counts(learned))
    shared = spark.sparkContext.broadcast(known)
    weights = spark.sparkContext.broadcast(train_network(learned, shared))
    documents.select("doc_id", _scores(shared, weights).alias("s")).select("doc_id", "s.*").write.parquet(folder)
    everything = known.total + 0.5 * (known.distinct + 1)
    return spark.read.parquet(folder).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(everything))).alias("base_score"),
        F.col("network").alias("score"),
    )
