"""Pruning paths against trying every subtree of small trees."""

import random

import pytest
from pyspark.sql import functions as F

from qamine.operators.tree import ENTROPY, GINI
from qamine.plans.loading import new_store
from qamine.plans.trees import MIN_SAMPLES_SPLIT, fold_of, pruning_path
from test_trees import brute_tree


def subtrees(tree, path=""):
    """The leaves of every subtree that keeps the node at ``path``."""
    yield (path,)
    if tree[path]["feature"] is not None:
        for left in subtrees(tree, path + "L"):
            for right in subtrees(tree, path + "R"):
                yield left + right


class Pruned:
    def __init__(self, tree):
        self.tree, self.every = tree, []
        for leaves in subtrees(tree):
            cost = sum(tree[p]["n"] / tree[""]["n"] * tree[p]["impurity"] for p in leaves)
            self.every.append((cost, len(leaves), leaves))

    def at(self, alpha):
        least = min(cost + alpha * n for cost, n, _ in self.every)
        return min((n, cost, leaves) for cost, n, leaves in self.every if cost + alpha * n < least + 1e-11)

    def path(self):
        """(alpha, leaves, impurity, collapsed) from the full tree to the root."""
        before, alpha = {p for p, node in self.tree.items() if node["feature"] is None}, 0.0
        while True:
            n, cost, leaves = self.at(alpha)
            yield alpha, n, cost, sorted(set(leaves) - before)
            if n == 1:
                return
            before = set(leaves)
            alpha = round(min((c - cost) / (n - m) for c, m, _ in self.every if m < n), 12)

    def predict(self, alpha, point):
        path, leaves = "", self.at(alpha)[2]
        while path not in leaves:
            path += "L" if point[self.tree[path]["feature"]] <= self.tree[path]["threshold"] else "R"
        return int(self.tree[path]["n1"] > self.tree[path]["n0"])


@pytest.mark.parametrize(("seed", "levels", "size"), [(1, 5, 70), (2, 3, 60), (3, 1, 20)])
def test_path_equals_trying_all_subtrees(spark, seed, levels, size):
    rng = random.Random(seed)
    rows = []
    for user in range(size):
        a, b = rng.randrange(levels), rng.randrange(levels)
        rows.append((user, a, b, int(rng.random() < (0.8 if a > b else 0.3))))
    training = spark.createDataFrame(rows, "user_id long, a long, b long, label int")
    variants = [(2, GINI), (1, ENTROPY)]
    found = pruning_path(training, ["a", "b"], variants, new_store(spark, "test-pruning"), folds=3).collect()
    folds = {r.user_id: r.fold for r in training.select("user_id", fold_of(F.col("user_id"), 3).alias("fold")).collect()}
    for k, criterion in variants:
        def grown(fold, k=k, criterion=criterion):
            return Pruned(brute_tree([row[1:] for row in rows if folds[row[0]] != fold], k, criterion, MIN_SAMPLES_SPLIT))

        by_fold = {fold: grown(fold) for fold in range(3)}
        got = sorted((r for r in found if (r.features, r.criterion) == (str(k), criterion)), key=lambda r: r.alpha)
        expected = list(grown(None).path())
        assert [(r.n_leaves, r.collapsed) for r in got] == [(n, gone) for _, n, _, gone in expected]
        for row, (alpha, _, cost, _) in zip(got, expected, strict=True):
            assert (row.alpha, row.impurity) == pytest.approx((alpha, cost), abs=1e-11)
            hits = sum(by_fold[folds[user]].predict(alpha, point) == point[-1] for user, *point in rows)
            assert row.cv_accuracy == pytest.approx(hits / size)
