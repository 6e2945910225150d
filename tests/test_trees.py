"""Exact trees: hand-worked cases, a brute-force recursive tree, and both scoring paths."""

import math

import pytest
from pyspark.sql import functions as F

from qamine.operators import tree as T
from qamine.operators.tree import ENTROPY, GINI, TreeSpec, grow_forest, score, score_by_tree, training_vectors
from qamine.plans import trees
from qamine.plans.loading import new_store


def fit(spark, rows, features, specs):
    schema = ", ".join(f"{f} bigint" for f in features) + ", label int"
    df = spark.createDataFrame(rows, schema)
    store = new_store(spark, "test-tree")
    nodes = grow_forest(training_vectors(df, features, "label"), specs, features, store, "t")
    return df, {(r["tree"], r["path"]): r for r in nodes.collect()}


def both():
    return [TreeSpec(GINI, GINI, 10), TreeSpec(ENTROPY, ENTROPY, 10)]


def test_exactly_ten_rows_split(spark):
    _, nodes = fit(spark, [(0, 0)] + [(4, 1)] * 9, ["a"], both())
    for c in (GINI, ENTROPY):
        assert nodes[(c, "")]["threshold"] == 2.0
        assert nodes[(c, "L")]["is_leaf"] and nodes[(c, "R")]["is_leaf"]
        assert (nodes[(c, "L")]["n0"], nodes[(c, "R")]["n1"]) == (1, 9)


def test_nine_rows_stay_one_leaf(spark):
    _, nodes = fit(spark, [(0, 0)] + [(4, 1)] * 8, ["a"], both())
    assert len(nodes) == 2
    root = nodes[(GINI, "")]
    assert root["is_leaf"] and (root["n0"], root["n1"]) == (1, 8)


def test_same_class_leaves_are_kept(spark):
    df, nodes = fit(spark, [(0, 0)] * 10 + [(1, 0)] * 6 + [(1, 1)] * 4, ["a"], both())
    assert nodes[(GINI, "")]["threshold"] == 0.5
    assert nodes[(GINI, "")]["impurity"] == pytest.approx(0.32)
    assert nodes[(ENTROPY, "")]["impurity"] == pytest.approx(0.721928, abs=1e-6)
    left, right = nodes[(GINI, "L")], nodes[(GINI, "R")]
    assert (left["n0"], left["n1"], right["n0"], right["n1"]) == (10, 0, 6, 4)
    assert left["prediction"] == 0 and right["prediction"] == 0


def test_xor_takes_zero_gain_split(spark):
    rows = [(0, 0, 0)] * 5 + [(0, 1, 1)] * 5 + [(1, 0, 1)] * 5 + [(1, 1, 0)] * 5
    _, nodes = fit(spark, rows, ["a", "b"], both())
    for c in (GINI, ENTROPY):
        assert len([k for k in nodes if k[0] == c]) == 7
        assert nodes[(c, "")]["feature"] == "a"


# A straightforward recursive CART used as the reference.
def _imp(c0, c1, crit):
    n = c0 + c1
    if n == 0:
        return 0.0
    if crit == GINI:
        return 1.0 - (c0 / n) ** 2 - (c1 / n) ** 2
    return -sum((c / n) * math.log2(c / n) for c in (c0, c1) if c > 0)


def brute_tree(rows, n_features, crit, min_split, max_depth=None, path="", out=None):
    out = {} if out is None else out
    c0 = sum(1 for r in rows if r[-1] == 0)
    c1 = len(rows) - c0
    node = {"n": len(rows), "n0": c0, "n1": c1, "impurity": _imp(c0, c1, crit), "feature": None, "threshold": None}
    best = None
    if len(rows) >= min_split and c0 and c1 and (max_depth is None or len(path) < max_depth):
        for f in range(n_features):
            values = sorted({r[f] for r in rows})
            for lo, hi in zip(values, values[1:]):
                t = (lo + hi) / 2
                left = [r for r in rows if r[f] <= t]
                right = [r for r in rows if r[f] > t]
                l0 = sum(1 for r in left if r[-1] == 0)
                r0 = sum(1 for r in right if r[-1] == 0)
                w = (len(left) * _imp(l0, len(left) - l0, crit) + len(right) * _imp(r0, len(right) - r0, crit)) / len(rows)
                cand = (round(w, 12), f, t)
                if best is None or cand < best:
                    best = cand
    out[path] = node
    if best is not None:
        _, f, t = best
        node["feature"], node["threshold"] = f, t
        brute_tree([r for r in rows if r[f] <= t], n_features, crit, min_split, max_depth, path + "L", out)
        brute_tree([r for r in rows if r[f] > t], n_features, crit, min_split, max_depth, path + "R", out)
    return out


@pytest.mark.parametrize("features", [("num_posts", "num_comments", "num_badges")])
def test_matches_recursive_tree_on_activity_data(spark, data_root, features):
    from qamine.plans.trees import training_rows
    store = new_store(spark, "test-brute")
    training = training_rows(spark, f"{data_root}/sf0.01", store, features)
    rows = [tuple(r[f] for f in features) + (r["label"],) for r in training.collect()]
    specs = [TreeSpec(GINI, GINI, 10), TreeSpec(ENTROPY, ENTROPY, 10), TreeSpec("g2", GINI, 2),
             TreeSpec("g5", GINI, 10, 5)]
    nodes = grow_forest(training_vectors(training, features, "label"), specs, features, store, "brute")
    got = {(r["tree"], r["path"]): r for r in nodes.collect()}
    for spec in specs:
        want = brute_tree(rows, len(features), spec.criterion, spec.min_samples_split, spec.max_depth)
        mine = {p: r for (t, p), r in got.items() if t == spec.name}
        assert set(mine) == set(want), spec
        for p, w in want.items():
            g = mine[p]
            assert (g["n"], g["n0"], g["n1"]) == (w["n"], w["n0"], w["n1"])
            assert g["impurity"] == pytest.approx(w["impurity"], abs=1e-12)
            assert g["is_leaf"] == (w["feature"] is None)
            if w["feature"] is not None:
                assert g["feature"] == features[w["feature"]] and g["threshold"] == w["threshold"]
        # Child counts add up to the parent's.
        for p, g in mine.items():
            if not g["is_leaf"]:
                assert mine[p + "L"]["n"] + mine[p + "R"]["n"] == g["n"]


def test_scoring_paths_agree(spark):
    rows = [(i % 7, (i * 3) % 5, int((i % 7) > 3)) for i in range(200)]
    df, _ = fit(spark, rows, ["a", "b"], [TreeSpec(GINI, GINI, 4)])
    store = new_store(spark, "test-score")
    nodes = grow_forest(training_vectors(df, ["a", "b"], "label"), [TreeSpec(GINI, GINI, 4)], ["a", "b"], store, "s")
    compiled = score(df, nodes, ["a", "b"]).select("a", "b", "leaf_path", "prediction", "p1")
    limit = T.COMPILE_LIMIT
    try:
        T.COMPILE_LIMIT = 0
        joined = score(df, nodes, ["a", "b"]).select("a", "b", "leaf_path", "prediction", "p1")
    finally:
        T.COMPILE_LIMIT = limit
    assert sorted(map(tuple, compiled.collect())) == sorted(map(tuple, joined.collect()))
    assert compiled.where(F.col("leaf_path").isNull()).count() == 0


def _walk(tree, point):
    path = ""
    while tree[path]["feature"] is not None:
        path += "L" if point[tree[path]["feature"]] <= tree[path]["threshold"] else "R"
    leaf = tree[path]
    return 1 if leaf["n1"] > leaf["n0"] else 0


@pytest.mark.parametrize("compile_limit", [T.COMPILE_LIMIT, 0])
def test_cross_validation_matches_recursive_trees(spark, data_root, compile_limit):
    from qamine.plans.trees import cross_validated_accuracy, fold_of, training_rows
    features = ("num_posts", "num_comments", "num_badges")
    store = new_store(spark, "test-cv")
    training = training_rows(spark, f"{data_root}/sf0.01", store, features)
    variants = [(3, GINI), (2, ENTROPY)]
    limit = T.COMPILE_LIMIT
    try:
        T.COMPILE_LIMIT = compile_limit
        got = {(r["features"], r["criterion"]): r
               for r in cross_validated_accuracy(training, features, variants, store, folds=3, seed=7).collect()}
    finally:
        T.COMPILE_LIMIT = limit
    rows = training.select(*features, "label", fold_of(F.col("user_id"), 3, 7).alias("fold")).collect()
    assert {r["fold"] for r in rows} == {0, 1, 2}
    for k, crit in variants:
        correct, per_fold = 0, []
        for f in range(3):
            train = [tuple(r[c] for c in features[:k]) + (r["label"],) for r in rows if r["fold"] != f]
            tree = brute_tree(train, k, crit, 10)
            test = [r for r in rows if r["fold"] == f]
            hits = sum(1 for r in test if _walk(tree, [r[c] for c in features[:k]]) == r["label"])
            correct += hits
            per_fold.append(hits / len(test))
        g = got[(k, crit)]
        assert (g["n_rows"], g["correct"], g["folds_used"]) == (len(rows), correct, 3)
        assert g["min_fold_accuracy"] == pytest.approx(min(per_fold))
        assert g["max_fold_accuracy"] == pytest.approx(max(per_fold))


def test_feature_importance_matches_recursive_tree(spark, data_root):
    from qamine.plans.trees import training_rows
    features = ("num_posts", "num_comments", "num_badges")
    store = new_store(spark, "test-importance")
    training = training_rows(spark, f"{data_root}/sf0.01", store, features)
    rows = [tuple(r[f] for f in features) + (r["label"],) for r in training.collect()]
    specs = [TreeSpec(GINI, GINI, 10), TreeSpec(ENTROPY, ENTROPY, 10)]
    nodes = grow_forest(training_vectors(training, features, "label"), specs, features, store, "imp")
    got = {(r["tree"], r["feature"]): r for r in T.feature_importance(nodes, features).collect()}
    for spec in specs:
        tree = brute_tree(rows, len(features), spec.criterion, 10)
        gain = [0.0] * len(features)
        for p, node in tree.items():
            if node["feature"] is not None:
                kids = tree[p + "L"], tree[p + "R"]
                gain[node["feature"]] += node["n"] * node["impurity"] - sum(k["n"] * k["impurity"] for k in kids)
        total = sum(gain)
        for i, f in enumerate(features):
            g = got[(spec.name, f)]
            assert g["decrease"] == pytest.approx(gain[i] / len(rows), abs=1e-12)
            assert g["importance"] == pytest.approx(gain[i] / total, abs=1e-12)
        assert sum(got[(spec.name, f)]["importance"] for f in features) == pytest.approx(1.0)


def test_leaf_rules_match_recursive_tree_paths(spark, data_root):
    from qamine.plans.trees import training_rows
    features = ("num_posts", "num_comments", "num_badges")
    store = new_store(spark, "test-rules")
    training = training_rows(spark, f"{data_root}/sf0.01", store, features)
    rows = [tuple(r[f] for f in features) + (r["label"],) for r in training.collect()]
    nodes = grow_forest(training_vectors(training, features, "label"), [TreeSpec(GINI, GINI, 10)], features,
                        store, "rules")
    got = {r["leaf_path"]: r for r in T.leaf_rules(nodes).collect()}
    tree = brute_tree(rows, len(features), GINI, 10)
    leaves = {p: node for p, node in tree.items() if node["feature"] is None}
    assert set(got) == set(leaves)
    for p, node in leaves.items():
        bounds = {}
        for i, step in enumerate(p):
            parent = tree[p[:i]]
            lo, hi = bounds.get(features[parent["feature"]], (None, None))
            t = parent["threshold"]
            if step == "L":
                hi = t if hi is None else min(hi, t)
            else:
                lo = t if lo is None else max(lo, t)
            bounds[features[parent["feature"]]] = (lo, hi)
        g = got[p]
        assert {c["feature"]: (c["lower"], c["upper"]) for c in g["conditions"]} == bounds
        assert (g["n"], g["n0"], g["n1"]) == (node["n"], node["n0"], node["n1"])
        # Every training row that satisfies the rule lands in this leaf.
        inside = [r for r in rows if all((lo is None or r[features.index(f)] > lo) and
                                         (hi is None or r[features.index(f)] <= hi)
                                         for f, (lo, hi) in bounds.items())]
        assert len(inside) == node["n"]


def test_single_leaf_tree_rule_is_true(spark):
    df = spark.createDataFrame([(0, 0)] + [(4, 1)] * 8, "a bigint, label int")
    store = new_store(spark, "test-rules-root")
    nodes = grow_forest(training_vectors(df, ["a"], "label"), both(), ["a"], store, "root")
    rules = {r["tree"]: r for r in T.leaf_rules(nodes).collect()}
    assert {r["rule"] for r in rules.values()} == {"TRUE"}
    assert all(r["conditions"] == [] and r["leaf_path"] == "" for r in rules.values())


@pytest.mark.parametrize("column", ["_tree", "tree", "which"])
def test_rows_keep_the_column_that_names_their_tree(spark, monkeypatch, column):
    monkeypatch.setattr(T, "COMPILE_LIMIT", 0)
    nodes = spark.createDataFrame(
        [("t", "", 0, "a", 0.5, 2, 1, 0, False), ("t", "L", 1, None, None, 1, 0, 0, True), ("t", "R", 1, None, None, 1, 1, 1, True)],
        "tree string, path string, depth int, feature string, threshold double, n long, n1 long, prediction int, is_leaf boolean")
    scored = score_by_tree(spark.range(2).select(F.col("id").alias("a"), F.lit("t").alias(column)), nodes, ["a"], column)
    assert sorted((r["a"], r[column], r["leaf_path"]) for r in scored.collect()) == [(0, "t", "L"), (1, "t", "R")]


@pytest.mark.parametrize("compile_limit", [T.COMPILE_LIMIT, 0])
def test_score_by_tree_picks_each_rows_tree(spark, compile_limit):
    rows = [(i % 7, (i * 3) % 5, int((i % 7) > 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, label int")
    specs = [TreeSpec("deep", GINI, 2), TreeSpec("stump", GINI, 2, 1)]
    store = new_store(spark, "test-score-by-tree")
    nodes = grow_forest(training_vectors(df, ["a", "b"], "label"), specs, ["a", "b"], store, "f")
    named = df.withColumn("which", F.when(F.col("a") < 3, F.lit("deep"))
                          .when(F.col("a") < 6, F.lit("stump")).otherwise(F.lit("absent")))
    limit = T.COMPILE_LIMIT
    try:
        T.COMPILE_LIMIT = compile_limit
        got = score_by_tree(named, nodes, ["a", "b"], "which").collect()
        singles = {name: {(r["a"], r["b"]): (r["leaf_path"], r["prediction"], r["p1"])
                          for r in score(df, nodes.where(F.col("tree") == name), ["a", "b"]).collect()}
                   for name in ("deep", "stump")}
    finally:
        T.COMPILE_LIMIT = limit
    assert len(got) == len(rows)
    for r in got:
        result = (r["leaf_path"], r["prediction"], r["p1"])
        if r["which"] == "absent":
            assert result == (None, None, None)
        else:
            assert result == singles[r["which"]][(r["a"], r["b"])]
            assert len(r["leaf_path"]) <= (1 if r["which"] == "stump" else 10)


def test_large_trees_take_one_join_for_several_levels(spark, monkeypatch):
    monkeypatch.setattr(T, "COMPILE_LIMIT", 0)
    depth = 30
    rows = [("t", "R" * i, i, "a", i + 0.5, 2, 1, 0, False) for i in range(depth)]
    rows += [("t", "R" * i + "L", i + 1, None, None, 1, i % 2, i % 2, True) for i in range(depth)]
    rows.append(("t", "R" * depth, depth, None, None, 1, 1, 1, True))
    nodes = spark.createDataFrame(rows, "tree string, path string, depth int, feature string, threshold double, n long, n1 long, prediction int, is_leaf boolean")
    scored = score(spark.range(depth + 5).select(F.col("id").alias("a")), nodes, ["a"])
    assert {r.a: r.leaf_path for r in scored.collect()} == {i: "R" * min(i, depth) + "L" * (i < depth) for i in range(depth + 5)}
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") <= depth // 8 + 2


def test_a_chain_of_1900_splits_is_scored(spark):
    depth = 1900
    rows = []
    for i in range(depth + 1):
        last = i == depth
        if not last:
            rows.append(("t", "R" * i, i, "a", i + 0.5, 2, 1, 0, False))
        rows.append(("t", "R" * depth if last else "R" * i + "L", i + (not last), None, None, 1, i % 2, i % 2, True))
    nodes = spark.createDataFrame(rows, "tree string, path string, depth int, feature string, threshold double, n long, n1 long, prediction int, is_leaf boolean")
    scored = score(spark.range(depth + 5).select(F.col("id").alias("a")), nodes, ["a"]).collect()
    assert len(scored) == depth + 5
    for r in scored:
        leaf = min(r.a, depth)
        assert (r.leaf_path, r.prediction) == ("R" * leaf + "L" * (leaf < depth), leaf % 2)


def test_scored_users_share_the_class_ratio_of_their_leaf(spark, data_root):
    scored = trees.score_users_tree_3(spark, f"{data_root}/sf0.001").collect()
    leaves = {}
    for row in scored:
        leaves.setdefault(row.leaf_path, []).append(row)
    assert len({r.user_id for r in scored}) == len(scored) and len(leaves) > 1
    for rows in leaves.values():
        share = sum(r.label for r in rows) / len(rows)
        assert all(abs(r.p1 - share) < 1e-12 and r.prediction == (share > 0.5) for r in rows)


def test_folds_count_equal_rows_instead_of_repeating_them(spark):
    from qamine.plans.trees import cross_validated_accuracy

    training = spark.range(400).selectExpr("id AS user_id", "id % 4 AS a", "int(id % 4 > 1) AS label")
    store = new_store(spark, "test-cv-counts")
    row = cross_validated_accuracy(training, ["a"], [(1, "gini")], store, folds=3).first()
    assert (row["n_rows"], row["correct"], row["folds_used"]) == (400, 400, 3)
    assert spark.read.parquet(store.path("cv_rows")).count() == 3 * 4
