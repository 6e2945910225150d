"""Reputation tree jobs: training data from the activity matrix, exact trees, scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qamine.operators.activity import FEATURES_3, FEATURES_5, with_label
from qamine.operators.tree import (
    ENTROPY,
    GINI,
    TreeSpec,
    feature_importance,
    grow_forest,
    leaf_rules,
    pruning_steps,
    score,
    score_by_tree,
    training_vectors,
)
from qamine.plans.activity import matrix_view
from qamine.plans.loading import load_tables, new_store
from qamine.sources.tables import TableStore

# Activity profiles (posts, comments, badges) the three-feature job scores with each tree.
PROFILES_3 = ((5, 5, 5), (2, 6, 18), (6, 3, 10))
MIN_SAMPLES_SPLIT = 10
NODE_OUTPUT = ("criterion", "path", "depth", "feature", "threshold", "impurity", "n", "n0", "n1",
               "prediction", "is_leaf")
TABLES_3 = ("members", "posts", "comments", "badges")
# Cross-validation: number of folds, and the seed of the hash that assigns users to folds.
CV_FOLDS = 5
CV_SEED = 2017


def training_rows(spark: SparkSession, source_dir: str, store: TableStore,
                  features: Sequence[str] = FEATURES_3, load: bool = True) -> DataFrame:
    """Loads the tables the features need, defines the activity matrix view, adds the label."""
    if load:
        names = TABLES_3 if tuple(features) == FEATURES_3 else None
        if names:
            load_tables(spark, source_dir, store, names)
        else:
            load_tables(spark, source_dir, store)
    view = "reput_stat_matrix" if tuple(features) == FEATURES_3 else "reput_stat_matrix2"
    return with_label(matrix_view(store, view, features))


def _both_criteria(min_split: int = MIN_SAMPLES_SPLIT, max_depth: int | None = None) -> list[TreeSpec]:
    return [TreeSpec(GINI, GINI, min_split, max_depth), TreeSpec(ENTROPY, ENTROPY, min_split, max_depth)]


def fit_trees(training: DataFrame, features: Sequence[str], specs: Sequence[TreeSpec],
              store: TableStore, name: str) -> DataFrame:
    """Grows ``specs`` on the labelled training rows; the node table is stored as ``<name>_nodes``."""
    return grow_forest(training_vectors(training, features, "label"), specs, features, store, name)


def reputation_tree_nodes_3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact gini and entropy trees on posts, comments and badges, as node tables."""
    store = new_store(spark, "trees-3")
    training = training_rows(spark, source_dir, store, FEATURES_3)
    nodes = fit_trees(training, FEATURES_3, _both_criteria(), store, "reputation3")
    return nodes.select(*NODE_OUTPUT)


def score_profiles(spark: SparkSession, nodes: DataFrame, features: Sequence[str],
                   profiles: Sequence[Sequence[int]]) -> DataFrame:
    """Scores fixed feature profiles with every tree of a node table."""
    profile_df = spark.createDataFrame([tuple(int(v) for v in p) for p in profiles],
                                       ", ".join(f"{f} bigint" for f in features))
    parts = []
    for criterion in (GINI, ENTROPY):
        tree = nodes.where(F.col("criterion") == criterion)
        scored = score(profile_df, tree, features)
        parts.append(scored.select(
            F.lit(criterion).alias("criterion"), *features, "prediction",
            (F.lit(1.0) - F.col("p1")).alias("p0"), "p1"))
    return parts[0].unionByName(parts[1])


def reputation_trees_3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole job: load four tables, build three counts, fit both trees, score three profiles."""
    store = new_store(spark, "reputation-trees-3")
    return _reputation_trees_3(spark, source_dir, store)


def _reputation_trees_3(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    training = training_rows(spark, source_dir, store, FEATURES_3)
    nodes = fit_trees(training, FEATURES_3, _both_criteria(), store, "reputation3")
    return score_profiles(spark, nodes, FEATURES_3, PROFILES_3)


def reputation_trees_5(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Whole job: load six tables, build five counts per user, fit gini and entropy trees.

    With a ``store`` that already holds the four tables of the three-feature
    job, only post_history and votes are loaded.
    """
    store = store or new_store(spark, "reputation-trees-5")
    load_tables(spark, source_dir, store)
    training = training_rows(spark, source_dir, store, FEATURES_5, load=False)
    nodes = fit_trees(training, FEATURES_5, _both_criteria(), store, "reputation5")
    return nodes.select(*NODE_OUTPUT)


def score_users_tree_3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every training user scored by the stored gini tree: leaf, class and class-1 share."""
    store = new_store(spark, "score-users")
    training = training_rows(spark, source_dir, store, FEATURES_3)
    fit_trees(training, FEATURES_3, [TreeSpec(GINI, GINI, MIN_SAMPLES_SPLIT)], store, "reputation3")
    stored = store.read("reputation3_nodes").where(F.col("criterion") == GINI)
    scored = score(training, stored, FEATURES_3)
    return scored.select("user_id", *FEATURES_3, "label", "leaf_path", "prediction", "p1")


def tree_summary(nodes: DataFrame) -> DataFrame:
    """Per tree: rows, correctly classified training rows, accuracy, leaves, nodes and depth.

    A leaf classifies its majority-class rows correctly, so in-sample accuracy
    follows from the node table alone.
    """
    return nodes.groupBy("tree").agg(
        F.max(F.when(F.col("depth") == 0, F.col("n"))).alias("n_rows"),
        F.sum(F.when(F.col("is_leaf"), F.when(F.col("prediction") == 1, F.col("n1")).otherwise(F.col("n0"))))
        .alias("correct"),
        F.count_if(F.col("is_leaf")).alias("n_leaves"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.max("depth").alias("max_depth"),
    ).withColumn("accuracy", F.col("correct") / F.col("n_rows"))


def tree_training_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-sample accuracy and size of the four reputation trees (3 or 5 features, two criteria).

    The four trees grow as one forest; the three-feature trees see only the
    first three features of the five-count matrix, whose users and counts
    are those of the three-count matrix.
    """
    store = new_store(spark, "tree-accuracy")
    training = training_rows(spark, source_dir, store, FEATURES_5)
    specs = [TreeSpec(f"{k}|{c}", c, MIN_SAMPLES_SPLIT, None, k) for k in (3, 5) for c in (GINI, ENTROPY)]
    nodes = fit_trees(training, FEATURES_5, specs, store, "accuracy")
    summary = tree_summary(nodes)
    return summary.select(
        F.split("tree", r"\|").getItem(0).alias("features"),
        F.split("tree", r"\|").getItem(1).alias("criterion"),
        F.col("n_rows").cast("bigint"), F.col("correct").cast("bigint"),
        F.col("accuracy").cast("double"), F.col("n_leaves").cast("bigint"), F.col("max_depth").cast("int"),
    )


def tree_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each activity count drives the five-feature gini and entropy trees.

    One row per criterion and feature: the impurity decrease of the
    feature's splits per training row, and its share of the tree's total.
    """
    store = new_store(spark, "tree-importance")
    load_tables(spark, source_dir, store)
    training = training_rows(spark, source_dir, store, FEATURES_5, load=False)
    nodes = fit_trees(training, FEATURES_5, _both_criteria(), store, "importance")
    return feature_importance(nodes, FEATURES_5).select(
        F.col("tree").alias("criterion"), "feature",
        F.col("decrease").cast("double"), F.col("importance").cast("double"))


def tree_leaf_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every leaf of the three-feature gini and entropy trees as a readable rule with its class counts.

    For reviewing what the exact trees learned: each rule is the chain of
    feature bounds from the root, reduced to the tightest bound per feature.
    """
    store = new_store(spark, "tree-leaf-rules")
    training = training_rows(spark, source_dir, store, FEATURES_3)
    nodes = fit_trees(training, FEATURES_3, _both_criteria(), store, "rules3")
    return leaf_rules(nodes).select(F.col("tree").alias("criterion"), "leaf_path", "conditions", "rule",
                                    "n", "n0", "n1", "prediction")


def fold_of(key: Column, folds: int, seed: int = CV_SEED) -> Column:
    """A fold number in ``[0, folds)`` from a seeded hash of ``key``.

    The assignment depends only on the key, so it is the same on every run,
    partitioning and cluster size, and every row lands in exactly one fold.
    """
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(folds)).cast("int")


def _counted_by_fold(training: DataFrame, features: Sequence[str], folds: int, seed: int, key: str) -> DataFrame:
    """``(fold, features, label, users)``: a fold's equal rows as one, since trees can't tell them apart."""
    return training.groupBy(fold_of(F.col(key), folds, seed).alias("fold"), *features, "label").agg(
        F.count(F.lit(1)).alias("users"))


def cross_validated_accuracy(training: DataFrame, features: Sequence[str], variants: Sequence[tuple[int, str]],
                             store: TableStore, folds: int = CV_FOLDS, seed: int = CV_SEED,
                             key: str = "user_id", name: str = "cv") -> DataFrame:
    """K-fold cross-validated accuracy of exact trees, one row per ``(n_features, criterion)`` variant.

    Every row is held out exactly once.  The ``folds × variants`` trees grow
    as one forest: a row trains every tree except those of its own fold, so
    each level's histogram and split jobs serve all folds together.  Held-out
    rows are then scored by their own fold's trees and counted.
    """
    rows = store.scratch(f"{name}_rows", _counted_by_fold(training, features, folds, seed, key))
    per_fold = len(variants)
    specs = [TreeSpec(f"{f}|{k}|{c}", c, MIN_SAMPLES_SPLIT, None, k) for f in range(folds) for k, c in variants]
    all_trees = F.array(*[F.lit(i) for i in range(len(specs))])
    trains = F.filter(all_trees, lambda i: F.floor(i / per_fold) != F.col("fold"))
    vectors = training_vectors(rows.withColumn("tree", F.explode(trains)), features, "label", "tree", "users")
    nodes = grow_forest(vectors, specs, features, store, name)
    variant = F.explode(F.array(*[F.struct(F.lit(k).alias("n_features"), F.lit(c).alias("criterion"))
                                  for k, c in variants]))
    held_out = rows.select("*", variant.alias("v")).select(
        "*", F.concat_ws("|", F.col("fold").cast("string"), F.col("v.n_features").cast("string"),
                         F.col("v.criterion")).alias("_tree"))
    scored = score_by_tree(held_out, nodes, features, "_tree")
    hits = F.col("prediction") == F.col("label")
    by_fold = scored.groupBy("v", "fold").agg(
        F.sum("users").alias("n"), F.sum(F.when(hits, F.col("users")).otherwise(0)).alias("correct"))
    return by_fold.groupBy("v").agg(
        F.count(F.lit(1)).alias("folds_used"),
        F.sum("n").alias("n_rows"),
        F.sum("correct").alias("correct"),
        F.min(F.col("correct") / F.col("n")).alias("min_fold_accuracy"),
        F.max(F.col("correct") / F.col("n")).alias("max_fold_accuracy"),
    ).select(
        F.col("v.n_features").cast("int").alias("features"),
        F.col("v.criterion").alias("criterion"),
        F.col("folds_used").cast("int"),
        F.col("n_rows").cast("bigint"),
        F.col("correct").cast("bigint"),
        (F.col("correct") / F.col("n_rows")).cast("double").alias("accuracy"),
        F.col("min_fold_accuracy").cast("double"),
        F.col("max_fold_accuracy").cast("double"),
    )


def tree_cross_validated_accuracy(spark: SparkSession, source_dir: str, folds: int = CV_FOLDS,
                                  seed: int = CV_SEED) -> DataFrame:
    """Held-out accuracy of the gini and entropy reputation trees on 3 and 5 features.

    The in-sample figure of :func:`tree_training_accuracy` rewards
    memorising (unpruned trees fit nearly every row); this one estimates how
    well the trees predict users they have not seen, by ``folds``-fold
    cross-validation over users assigned to folds by a hash of their id.
    """
    store = new_store(spark, "tree-cv")
    training = training_rows(spark, source_dir, store, FEATURES_5)
    variants = [(k, c) for k in (3, 5) for c in (GINI, ENTROPY)]
    return cross_validated_accuracy(training, FEATURES_5, variants, store, folds, seed)


def pruning_path(training: DataFrame, features: Sequence[str], variants: Sequence[tuple[int, str]], store: TableStore,
                 folds: int = CV_FOLDS, seed: int = CV_SEED, key: str = "user_id", name: str = "pruning") -> DataFrame:
    """Cost-complexity pruning path of one tree per ``(n_features, criterion)`` variant, with held-out accuracy.

    One row per variant and alpha at which its pruned tree changes, from 0 on.
    ``cv_accuracy`` is the share of all rows that are predicted correctly by
    trees grown without their fold and pruned at the same alpha.  The variants'
    trees and those of all folds grow, and are pruned, as one forest.
    """
    rows = store.scratch(f"{name}_rows", _counted_by_fold(training, features, folds, seed, key))
    specs = [TreeSpec(f"{f}|{k}|{c}", c, MIN_SAMPLES_SPLIT, None, k) for f in ("all", *range(folds)) for k, c in variants]
    # Tree i belongs to fold i / variants - 1; the first ones train on every row.
    all_trees = F.array(*[F.lit(i) for i in range(len(specs))])
    trains = F.filter(all_trees, lambda i: F.floor(i / len(variants)) != F.col("fold") + 1)
    nodes = grow_forest(training_vectors(rows.withColumn("tree", F.explode(trains)), features, "label", "tree", "users"),
                        specs, features, store, name)
    held_by = F.explode(F.array(*[F.concat(F.col("fold").cast("string"), F.lit(f"|{k}|{c}")) for k, c in variants]))
    scored = score_by_tree(rows.select(*features, "label", "users", held_by.alias("_tree")), nodes, features, "_tree")
    held_out = scored.where(F.col("leaf_path").isNotNull()).groupBy(F.col("_tree").alias("tree"), "leaf_path").agg(
        *[F.sum(F.when(F.col("label") == k, F.col("users")).otherwise(0)).alias(f"n{k}") for k in (0, 1)])
    full, steps = pruning_steps(nodes, store, f"{name}_steps", held_out)
    changes = full.select("tree", F.lit(0.0).alias("alpha"), F.lit(None).cast("string").alias("path"), "leaves", "impurity", "hits")
    parts = F.split("tree", r"\|")
    main = parts[0] == "all"
    per_alpha = changes.unionByName(steps).groupBy(parts[1].alias("features"), parts[2].alias("criterion"), "alpha").agg(
        F.max(main).alias("_main"),
        F.sum(F.when(main, F.col("leaves"))).alias("leaves"),
        F.sum(F.when(main, F.col("impurity"))).alias("impurity"),
        F.sum(F.when(~main, F.col("hits"))).alias("hits"),
        F.array_sort(F.collect_list(F.when(main, F.col("path")))).alias("collapsed"),
    )
    so_far = Window.partitionBy("features", "criterion").orderBy("alpha")
    summed = per_alpha.select(
        "features", "criterion", "alpha",
        F.sum("leaves").over(so_far).alias("n_leaves"),
        F.greatest(F.sum("impurity").over(so_far), F.lit(0.0)).alias("impurity"),
        "collapsed",
        (F.coalesce(F.sum("hits").over(so_far), F.lit(0)) / F.lit(max(1, rows.agg(F.sum("users")).first()[0] or 0))).alias("cv_accuracy"),
        "_main",
    )
    return summed.where("_main").drop("_main")


def tree_pruning_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the four reputation trees shrink as leaves cost more, and how well each size predicts unseen users."""
    store = new_store(spark, "tree-pruning")
    training = training_rows(spark, source_dir, store, FEATURES_5)
    return pruning_path(training, FEATURES_5, [(k, c) for k in (3, 5) for c in (GINI, ENTROPY)], store)


def reputation_tree_depth5(spark: SparkSession, source_dir: str, max_depth: int = 5) -> DataFrame:
    """The exact five-feature gini tree with every node at ``max_depth`` made a leaf."""
    store = new_store(spark, "tree-depth5")
    training = training_rows(spark, source_dir, store, FEATURES_5)
    nodes = fit_trees(training, FEATURES_5, [TreeSpec(GINI, GINI, MIN_SAMPLES_SPLIT, max_depth)], store, "depth5")
    return nodes.select(*NODE_OUTPUT)


def tree_min_split_sweep(spark: SparkSession, source_dir: str, sizes: Sequence[int] = (2, 10, 50, 200)) -> DataFrame:
    """Size and training accuracy of the three-feature gini tree as the minimum split size varies."""
    store = new_store(spark, "min-split-sweep")
    training = training_rows(spark, source_dir, store, FEATURES_3)
    specs = [TreeSpec(str(m), GINI, m) for m in sizes]
    summary = tree_summary(fit_trees(training, FEATURES_3, specs, store, "sweep"))
    return summary.select(
        F.col("tree").cast("int").alias("min_split"),
        F.col("n_nodes").cast("bigint"), F.col("n_leaves").cast("bigint"),
        F.col("max_depth").cast("int"), F.col("accuracy").cast("double"),
    )


def reputation_tree_binned(spark: SparkSession, source_dir: str, max_depth: int = 5, max_bins: int = 32) -> DataFrame:
    """MLlib's binned gini tree (bounded depth, global bins) scored on its training users.

    The quick approximate model: thresholds come from at most ``max_bins``
    global bins per feature instead of every midpoint within each node.
    """
    store = new_store(spark, "tree-binned")
    training = training_rows(spark, source_dir, store, FEATURES_3)
    assembled = VectorAssembler(inputCols=list(FEATURES_3), outputCol="features").transform(
        training.select("user_id", *[F.col(f).cast("double").alias(f) for f in FEATURES_3], "label"))
    model = DecisionTreeClassifier(labelCol="label", featuresCol="features", impurity="gini",
                                   maxDepth=max_depth, maxBins=max_bins, seed=2017).fit(assembled)
    scored = model.transform(assembled)
    return scored.select(
        "user_id",
        *[F.col(f).cast("bigint").alias(f) for f in FEATURES_3],
        "label",
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability").getItem(1).alias("p1"),
    )
