"""Predicts categories of documents one after the other, each from the words and the earlier categories.

A linear model per category forms a chain.  While training, a later model sees
the earlier categories' probabilities as models that had not seen the document
predicted them (out-of-fold), so it learns how far to trust them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qamine.llm.decontaminate import to_words
from qamine.llm.text import chunks, hash_words, list_array

#: Labelled documents that the models learn from, at most; the rest of the labels is not needed.
MAX_LABELLED = 10_000
FOLDS = 3

#: A word counts as a feature if its frequency in the two classes differs by so many standard errors, in so many documents.
LEAST_DEVIATION, LEAST_DOCUMENTS = 4.0, 5

#: Order of the chain: low quality tells something about toxicity.
CATEGORIES = ("quality", "toxic")


class Model(NamedTuple):
    """A logistic model: sorted word hashes with a weight each, weights of the earlier categories, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probabilities(self, rows: np.ndarray, hashes: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Of each row of ``earlier``; ``hashes`` are the distinct words of the documents ``rows``."""
        total = earlier @ self.earlier + self.bias
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            total = total + np.bincount(rows[known], self.weights[at[known]], minlength=len(earlier))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit(rows: np.ndarray, hashes: np.ndarray, earlier: np.ndarray, labels: np.ndarray, chosen: np.ndarray) -> Model:
    """Fits a model to the ``chosen`` documents by Newton's method, after picking the words that tell the classes apart."""
    inner = chosen[rows]
    words, codes = np.unique(hashes[inner], return_inverse=True)
    of, n = rows[inner], chosen.sum()
    positive = labels & chosen
    share = positive.sum() / max(n, 1)
    seen, hits = np.bincount(codes, minlength=len(words)), np.bincount(codes, positive[of], minlength=len(words))
    spread = np.sqrt(np.maximum(seen * share * (1 - share) * (1 - seen / max(n, 1)), 1e-9))
    deviation = np.where(seen >= LEAST_DOCUMENTS, np.abs(hits - seen * share) / spread, 0)
    picked = np.sort(np.argsort(-deviation, kind="stable")[:500])
    picked = picked[deviation[picked] >= LEAST_DEVIATION]
    place = np.full(len(words), -1)
    place[picked] = np.arange(len(picked))
    matrix = np.zeros((len(labels), len(picked) + earlier.shape[1] + 1))
    used = place[codes] >= 0
    matrix[of[used], place[codes[used]]] = 1
    matrix[:, len(picked) : -1] = earlier
    matrix[:, -1] = 1
    x, y = matrix[chosen], labels[chosen]
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], 1.0)
    penalty[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return Model(words[picked], weights[: len(picked)], weights[len(picked) : -1], float(weights[-1]))


def train_chain(rows: np.ndarray, hashes: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> tuple[list[Model], np.ndarray]:
    """One model per column of ``labels`` and the out-of-fold probabilities of each.

    ``rows`` and ``hashes`` pair documents with their distinct words; ``folds``
    deals the documents out.
    """
    models, held_out = [], np.zeros((len(labels), 0))
    for category in range(labels.shape[1]):
        wanted, found = labels[:, category], np.zeros(len(labels))
        for fold in np.unique(folds):
            model = _fit(rows, hashes, held_out, wanted, folds != fold)
            found[folds == fold] = model.probabilities(rows, hashes, held_out)[folds == fold]
        models.append(_fit(rows, hashes, held_out, wanted, np.ones(len(labels), bool)))
        held_out = np.column_stack([held_out, found])
    return models, held_out


def best_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """The probability from which on calling documents positive gives the best F1 score, at least a half."""
    order = np.argsort(-probabilities, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(labels.sum(), 1))
    return max(0.5, float(probabilities[order][np.argmax(f1)])) if len(order) else 0.5


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, word hash) of each text's distinct words, sorted."""
    words, starts = to_words(texts)
    of = np.repeat(np.arange(len(texts)), np.diff(starts))
    pairs = np.empty(len(words), [("text", np.int64), ("word", np.uint64)])
    pairs["text"], pairs["word"] = of, hash_words(words)
    pairs = pairs[np.lexsort((pairs["word"], pairs["text"]))]
    new = np.ones(len(pairs), bool)
    new[1:] = pairs[1:] != pairs[:-1]
    return pairs["text"][new], pairs["word"][new]


@F.arrow_udf(T.ArrayType(T.LongType()))
def _word_column(texts: pa.Array) -> pa.Array:
    parts = [(distinct_words(part), len(part)) for part in chunks(texts)]
    values = np.concatenate([words for (_, words), _ in parts]) if parts else np.zeros(0, np.uint64)
    counts = [np.bincount(of, minlength=n) for (of, _), n in parts]
    return list_array(pa.array(values.view(np.int64)), np.concatenate(counts) if counts else np.zeros(0, np.int64))


def classify(
    documents: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """One row per document: doc_id, ``p_<category>`` for each category, and ``<last category>`` as a boolean.

    ``labels`` holds doc_id and a 0/1 column per category; rows with a null
    label are not used.  The models learn from at most ``max_labelled`` of
    them, picked by a hash of the id, and score all documents.  Without usable
    labels every probability is a half and nothing is called positive.  Null
    texts have no words.  Other columns are ignored.
    """
    spark = documents.sparkSession
    usable = labels.select("doc_id", *categories).dropna()
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    learned = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).alias("fold"), *categories, _word_column("text").alias("words"))
        .toArrow()
    )
    hashes = [row.values.to_numpy().view(np.uint64) for row in learned["words"]]
    rows = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    truth = np.column_stack([learned[c].to_numpy() for c in categories]).astype(bool) if hashes else np.zeros((0, len(categories)), bool)
    models, held_out = train_chain(rows, np.concatenate([np.zeros(0, np.uint64), *hashes]), truth, learned["fold"].to_numpy())
    limit = best_threshold(held_out[:, -1], truth[:, -1])
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf(", ".join(f"p_{c} double" for c in categories))
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros((0, len(categories)))]
        for part in chunks(texts):
            of, words = distinct_words(part)
            chain = np.zeros((len(part), 0))
            for model in shared.value:
                chain = np.column_stack([chain, model.probabilities(of, words, chain)])
            found.append(chain)
        scores = np.concatenate(found)
        return pa.StructArray.from_arrays([pa.array(s) for s in scores.T], names=[f"p_{c}" for c in categories])

    scored = documents.select("doc_id", score.asNondeterministic()("text").alias("scores")).select("doc_id", "scores.*")
    positive = F.col(f"p_{categories[-1]}") >= limit if truth[:, -1].any() else F.lit(False)
    return scored.withColumn(categories[-1], positive)
