"""Exact binary classification trees (CART) grown level by level on DataFrames.

The trees follow the classic CART rules with no pruning: a node is a leaf
when it has fewer than ``min_samples_split`` rows, holds one class, has no
feature with two distinct values, or sits at ``max_depth``.  Otherwise it
splits on the feature and threshold that minimise the row-weighted impurity
of its two children, even when that gains nothing.  Thresholds are midpoints
of adjacent distinct values within the node, a value equal to the threshold
goes left, and ties (to 12 decimals) go to the earlier feature, then the
lower threshold.

Growth follows the level-wise scheme of PLANET (Panda et al., VLDB 2009):

1. Training rows collapse to distinct ``(features, class counts)`` vectors.
2. Per level, ``posexplode`` the features and sum class counts by
   ``(tree, node, feature, value)`` - a partially aggregated shuffle.
3. A window over ``(tree, node, feature)`` ordered by value yields the left
   class counts of every threshold and the next value for its midpoint.
4. ``min_by`` picks each node's best split; the level's nodes are written.
5. Rows move to their children by a join on the node, and are written as the
   next level's input, which keeps every level's plan short and restartable.

Several trees (criteria, minimum sizes, depth limits, feature subsets) grow
together as one forest keyed by a tree id, so they share every level's jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from qamine.sources.tables import TableStore

GINI = "gini"
ENTROPY = "entropy"

NODE_COLUMNS = ("tree", "criterion", "path", "depth", "feature", "threshold", "impurity", "n", "n0", "n1",
                "prediction", "is_leaf")

# Trees with at most this many internal nodes are scored by one expression;
# larger trees are scored with joins.
COMPILE_LIMIT = 2000

# Levels of a tree that a row walks down per join.
BLOCK_LEVELS = 8


@dataclass(frozen=True)
class TreeSpec:
    """One tree of a forest."""

    name: str
    criterion: str = GINI
    min_samples_split: int = 10
    max_depth: int | None = None
    n_features: int | None = None  # use only the first n features; None means all

    def __post_init__(self):
        if self.criterion not in (GINI, ENTROPY):
            raise ValueError(f"criterion must be {GINI!r} or {ENTROPY!r}")
        if self.min_samples_split < 2:
            raise ValueError("min_samples_split must be at least 2")


def gini(c0: Column, c1: Column) -> Column:
    n = c0 + c1
    return F.when(n > 0, F.lit(1.0) - (c0 / n) * (c0 / n) - (c1 / n) * (c1 / n)).otherwise(F.lit(0.0))


def entropy(c0: Column, c1: Column) -> Column:
    n = c0 + c1

    def term(c):
        return F.when(c > 0, -(c / n) * F.log2(c / n)).otherwise(F.lit(0.0))

    return F.when(n > 0, term(c0) + term(c1)).otherwise(F.lit(0.0))


def _per_tree(specs: Sequence[TreeSpec], value) -> Column:
    """``value(spec)`` of each row's tree, with one branch per distinct value."""
    by_value: dict = {}
    for i, s in enumerate(specs):
        by_value.setdefault(value(s), []).append(i)
    last, *others = by_value
    expr = F.lit(last)
    for v in others:
        expr = F.when(F.col("tree").isin(by_value[v]), F.lit(v)).otherwise(expr)
    return expr


def impurity(specs: Sequence[TreeSpec], c0: Column, c1: Column) -> Column:
    is_gini = _per_tree(specs, lambda s: s.criterion == GINI)
    return F.when(is_gini, gini(c0, c1)).otherwise(entropy(c0, c1))


def training_vectors(rows: DataFrame, features: Sequence[str], label: str, tree: str | None = None,
                     count: str | None = None) -> DataFrame:
    """Distinct feature vectors with their class counts: ``(x, n0, n1)``.

    Features must be numeric and never NULL or NaN; the label is 0 or 1.
    With ``tree`` (a column of spec indexes), each row trains only that tree
    of the forest, and the output is ``(tree, x, n0, n1)``.  With ``count``,
    each row stands for as many as that column says.
    """
    bad = F.lit(False)
    for f in features:
        bad = bad | F.col(f).isNull() | F.isnan(F.col(f).cast("double"))
    x = F.array(*[F.col(f).cast("double") for f in features])
    keys = [F.col(tree).cast("int").alias("tree")] if tree is not None else []
    checked = rows.select(
        *keys,
        F.when(bad, F.raise_error(F.lit("tree features must not be NULL or NaN"))).otherwise(x).alias("x"),
        F.col(label).cast("int").alias("label"),
        (F.lit(1) if count is None else F.col(count)).cast("bigint").alias("count"),
    )
    return checked.groupBy(*(["tree"] if tree is not None else []), "x").agg(
        *[F.sum(F.when(F.col("label") == k, F.col("count")).otherwise(0)).alias(f"n{k}") for k in (0, 1)])


def _level_nodes(rows: DataFrame, specs: Sequence[TreeSpec], depth: int) -> DataFrame:
    """The nodes at ``depth``: class counts, impurity, best split and leaf flag."""
    exploded = rows.select("tree", "path", F.posexplode("x").alias("f", "v"), "n0", "n1")
    n_feat = _per_tree(specs, lambda s: s.n_features if s.n_features is not None else 1 << 30)
    exploded = exploded.where(F.col("f") < n_feat)
    hist = exploded.groupBy("tree", "path", "f", "v").agg(F.sum("n0").alias("c0"), F.sum("n1").alias("c1"))
    part = Window.partitionBy("tree", "path", "f")
    running = part.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = hist.select(
        "tree", "path", "f", "v",
        F.sum("c0").over(running).alias("l0"),
        F.sum("c1").over(running).alias("l1"),
        F.sum("c0").over(part).alias("t0"),
        F.sum("c1").over(part).alias("t1"),
        F.lead("v").over(part.orderBy("v")).alias("next_v"),
    )
    r0, r1 = F.col("t0") - F.col("l0"), F.col("t1") - F.col("l1")
    nl, nr = F.col("l0") + F.col("l1"), r0 + r1
    n = F.col("t0") + F.col("t1")
    weighted = (nl * impurity(specs, F.col("l0"), F.col("l1")) + nr * impurity(specs, r0, r1)) / n
    threshold = (F.col("v") + F.col("next_v")) / 2
    order = F.when(F.col("next_v").isNotNull(), F.struct(F.round(weighted, 12).alias("w"), "f", threshold.alias("t")))
    nodes = cand.groupBy("tree", "path").agg(
        F.max("t0").alias("n0"),
        F.max("t1").alias("n1"),
        F.min_by(F.struct(F.col("f"), threshold.alias("threshold")), order).alias("best"),
    )
    n_node = F.col("n0") + F.col("n1")
    min_split = _per_tree(specs, lambda s: s.min_samples_split)
    depth_cap = _per_tree(specs, lambda s: s.max_depth if s.max_depth is not None else 1 << 30)
    leaf = ((n_node < min_split) | (F.col("n0") == 0) | (F.col("n1") == 0) | F.col("best").isNull()
            | (F.lit(depth) >= depth_cap))
    return nodes.select(
        "tree", "path",
        F.lit(depth).alias("depth"),
        F.when(~leaf, F.col("best.f")).alias("feature_index"),
        F.when(~leaf, F.col("best.threshold")).alias("threshold"),
        impurity(specs, F.col("n0"), F.col("n1")).alias("impurity"),
        n_node.cast("bigint").alias("n"),
        F.col("n0").cast("bigint").alias("n0"),
        F.col("n1").cast("bigint").alias("n1"),
        F.when(F.col("n1") > F.col("n0"), 1).otherwise(0).alias("prediction"),
        leaf.alias("is_leaf"),
    )


def grow_forest(vectors: DataFrame, specs: Sequence[TreeSpec], features: Sequence[str],
                store: TableStore, name: str = "tree") -> DataFrame:
    """Grows every tree of ``specs`` on ``vectors`` (from :func:`training_vectors`).

    When ``vectors`` has a ``tree`` column (see :func:`training_vectors`),
    each vector trains only the tree with that index; otherwise every tree
    trains on every vector.

    Returns the node table ``NODE_COLUMNS`` (``tree`` is the spec name),
    stored as ``<name>_nodes``.  Each level's nodes and moved rows are
    written below the store's shared folder and read back, so no plan grows
    with the depth of the tree and a lost executor costs one level at most.
    The number of splits of a level is observed while its nodes are written,
    so deciding whether to go on costs no extra job.
    """
    if not specs:
        raise ValueError("at least one tree spec is needed")
    if "tree" in vectors.columns:
        trees = F.col("tree").cast("int")
    else:
        trees = F.explode(F.array(*[F.lit(i) for i in range(len(specs))]))
    rows = store.scratch(f"{name}_rows_0",
                         vectors.select(trees.alias("tree"), F.lit("").alias("path"), "x", "n0", "n1"))
    levels = []
    depth = 0
    while True:
        seen = Observation(f"{name}_level_{depth}_{uuid.uuid4().hex[:8]}")
        computed = _level_nodes(rows, specs, depth).observe(seen, F.count_if(~F.col("is_leaf")).alias("splits"))
        level = store.scratch(f"{name}_level_{depth}", computed)
        levels.append(level)
        if not seen.get["splits"]:
            break
        splits = level.where(~F.col("is_leaf")).select("tree", "path", "feature_index", "threshold")
        value = F.element_at("x", F.col("feature_index") + 1)
        moved = rows.join(splits, on=["tree", "path"]).select(
            "tree",
            F.concat("path", F.when(value <= F.col("threshold"), F.lit("L")).otherwise(F.lit("R"))).alias("path"),
            "x", "n0", "n1",
        )
        depth += 1
        rows = store.scratch(f"{name}_rows_{depth}", moved)
    all_levels = levels[0]
    for lv in levels[1:]:
        all_levels = all_levels.unionByName(lv)
    feature_names = F.array(*[F.lit(f) for f in features])
    tree_name = _per_tree(specs, lambda s: s.name)
    criterion = _per_tree(specs, lambda s: s.criterion)
    table = all_levels.select(
        tree_name.alias("tree"),
        criterion.alias("criterion"),
        "path",
        F.col("depth").cast("int").alias("depth"),
        F.when(F.col("feature_index").isNotNull(), F.element_at(feature_names, F.col("feature_index") + 1)).alias("feature"),
        F.col("threshold").cast("double").alias("threshold"),
        F.col("impurity").cast("double").alias("impurity"),
        "n", "n0", "n1",
        F.col("prediction").cast("int").alias("prediction"),
        "is_leaf",
    )
    return store.replace(f"{name}_nodes", table)


def feature_importance(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per tree and feature: the impurity decrease of the feature's splits, and its share.

    A split at a node of ``n`` rows removes ``n·impurity − Σ n_child·impurity_child``;
    ``decrease`` sums these over the feature's splits divided by the root's
    rows, and ``importance`` is the feature's share of the tree's total (0
    for a feature never split on, or when no split removes impurity).
    Children are found by their parent path, an equi-join on the node table.
    """
    weighted = F.col("n").cast("double") * F.col("impurity")
    parents = nodes.where(~F.col("is_leaf")).select("tree", "path", "feature", weighted.alias("_own"))
    children = (
        nodes.where(F.length("path") > 0)
        .groupBy("tree", F.expr("substring(path, 1, length(path) - 1)").alias("path"))
        .agg(F.sum(weighted).alias("_kids"))
    )
    roots = nodes.where(F.col("path") == "").select("tree", F.col("n").cast("double").alias("_root"))
    per_feature = (
        parents.join(children, on=["tree", "path"])
        .groupBy("tree", "feature")
        .agg(F.sum(F.col("_own") - F.col("_kids")).alias("_gain"))
    )
    grid = roots.select("tree", "_root", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    full = grid.join(per_feature, on=["tree", "feature"], how="left").withColumn(
        "_gain", F.coalesce("_gain", F.lit(0.0)))
    total = F.sum("_gain").over(Window.partitionBy("tree"))
    return full.select(
        "tree", "feature",
        (F.col("_gain") / F.col("_root")).alias("decrease"),
        F.when(total > 0, F.col("_gain") / total).otherwise(F.lit(0.0)).alias("importance"),
    )


def leaf_rules(nodes: DataFrame) -> DataFrame:
    """Each leaf as a rule: the bounds its path puts on each feature, with its class counts.

    A leaf's ancestors are the prefixes of its path, so the prefixes are
    exploded (one row per level) and joined to the split nodes on
    ``(tree, path)``; going left bounds the feature from above (``<=``),
    going right from below (``>``).  Per leaf and feature only the tightest
    bounds are kept.  ``rule`` renders them in feature-name order, and the
    root of a tree that never split gets the rule ``TRUE``.
    """
    leaves = nodes.where(F.col("is_leaf")).select("tree", "path", "n", "n0", "n1", "prediction")
    depth = F.length("path")
    steps = leaves.where(depth > 0).select(
        "tree", "path", F.explode(F.sequence(F.lit(0), depth - 1)).alias("_i"))
    splits = nodes.where(~F.col("is_leaf")).select(
        "tree", F.col("path").alias("_prefix"), "feature", "threshold")
    bounded = (
        steps.select("tree", "path",
                     F.expr("substring(path, 1, _i)").alias("_prefix"),
                     F.expr("substring(path, _i + 1, 1)").alias("_dir"))
        .join(splits, on=["tree", "_prefix"])
        .groupBy("tree", "path", "feature")
        .agg(F.max(F.when(F.col("_dir") == "R", F.col("threshold"))).alias("lower"),
             F.min(F.when(F.col("_dir") == "L", F.col("threshold"))).alias("upper"))
    )
    conditions = bounded.groupBy("tree", "path").agg(
        F.array_sort(F.collect_list(F.struct("feature", "lower", "upper"))).alias("conditions"))

    def render(c):
        low = F.concat(F.lit(" > "), c["lower"].cast("string"))
        high = F.concat(F.lit(" <= "), c["upper"].cast("string"))
        both = F.concat(c["lower"].cast("string"), F.lit(" < "), c["feature"], high)
        return (F.when(c["lower"].isNotNull() & c["upper"].isNotNull(), both)
                .when(c["lower"].isNotNull(), F.concat(c["feature"], low))
                .otherwise(F.concat(c["feature"], high)))

    rule = F.when(F.size("conditions") > 0, F.array_join(F.transform("conditions", render), " AND "))
    with_conditions = leaves.join(conditions, on=["tree", "path"], how="left").withColumn(
        "conditions", F.coalesce("conditions", F.array().cast(
            "array<struct<feature:string,lower:double,upper:double>>")))
    return with_conditions.select(
        "tree", F.col("path").alias("leaf_path"), "conditions",
        F.coalesce(rule, F.lit("TRUE")).alias("rule"),
        "n", "n0", "n1", "prediction",
    )


# ---------------------------------------------------------------------------
# Pruning
# ---------------------------------------------------------------------------

_COLLAPSES = "array<struct<alpha:double,path:string,leaves:bigint,impurity:double,hits:bigint>>"


def _own_collapse(events: Column, alone: Column, inside: Column) -> Column:
    """The collapses of a subtree, with that of its root as the last one.

    ``inside`` holds the sums over the subtree's leaves while nothing is pruned,
    ``alone`` the same values for its root as a leaf.  Collapses are applied in
    the order of alpha until the root as a leaf costs no more; those that would
    follow never show.
    """

    def due(state: Column) -> Column:
        gain = (alone["impurity"] - state["impurity"]) / (state["leaves"] - 1)
        return F.greatest(F.round(gain, 12), F.lit(0.0))

    def apply(state: Column, event: Column) -> Column:
        sums = [(state[name] + event[name]).alias(name) for name in ("leaves", "impurity", "hits")]
        after = F.struct(*sums, (state["kept"] + 1).alias("kept"), F.lit(False).alias("done"))
        return F.when(state["done"] | (due(state) <= event["alpha"]), state.withField("done", F.lit(True))).otherwise(after)

    start = F.struct(*[inside[name].alias(name) for name in ("leaves", "impurity", "hits")],
                     F.lit(0).alias("kept"), F.lit(False).alias("done"))

    def finish(state: Column) -> Column:
        changes = [(alone[name] - state[name]).alias(name) for name in ("leaves", "impurity", "hits")]
        own = F.struct(due(state).alias("alpha"), alone["path"].alias("path"), *changes)
        return F.concat(F.slice(events, 1, state["kept"]), F.array(own))

    return F.aggregate(events, start, apply, finish).cast(_COLLAPSES)


def pruning_steps(nodes: DataFrame, store: TableStore, name: str = "pruning",
                  held_out: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Cost-complexity pruning of every tree of a node table: full trees, and what collapses at which alpha.

    An alpha's subtree is the smallest of those with the least impurity plus
    alpha times leaves; impurity is the leaves' mean by training rows.  Returns
    the full trees' ``(tree, leaves, impurity, hits)``, and ``(tree, alpha,
    path, leaves, impurity, hits)``: a node that becomes a leaf at ``alpha``,
    and how this changes the tree's sums.  Alphas are rounded to 12 decimals.
    Nodes inside another that collapses no later never show.

    ``held_out`` may have rows ``(tree, leaf_path, n0, n1)`` of counted rows per
    leaf; ``hits`` are those that the tree predicts correctly.

    The trees are worked through from their deepest level upwards, all trees
    and nodes of a level at once.  A node hands up one entry per visible
    collapse below it.
    """
    sizes = nodes.where(F.col("path") == "").select("tree", F.col("n").alias("_all"))
    counted = nodes.join(sizes, on="tree").withColumn("_share", F.col("impurity") * F.col("n") / F.col("_all"))
    if held_out is None:
        counted = counted.withColumn("_hits", F.lit(0).cast("bigint"))
    else:
        # Each leaf's rows count for all nodes above it.
        above = held_out.select("tree", F.explode(F.sequence(F.lit(0), F.length("leaf_path"))).alias("_up"), "leaf_path", "n0", "n1")
        sums = above.groupBy("tree", F.expr("substring(leaf_path, 1, _up)").alias("path")).agg(
            F.sum("n0").alias("_h0"), F.sum("n1").alias("_h1"))
        hits = F.coalesce(F.when(F.col("prediction") == 1, F.col("_h1")).otherwise(F.col("_h0")), F.lit(0))
        counted = counted.join(sums, on=["tree", "path"], how="left").withColumn("_hits", hits.cast("bigint"))
    counted = store.scratch(f"{name}_counted", counted.select("tree", "path", "depth", "is_leaf", "_share", "_hits"))

    def sums_of(leaves, impurity, hits) -> Column:
        return F.struct(leaves.cast("bigint").alias("leaves"), impurity.alias("impurity"), hits.alias("hits"))

    below = None
    for depth in range(counted.agg(F.max("depth")).first()[0] or 0, -1, -1):
        level = counted.where(F.col("depth") == depth)
        done = level.where("is_leaf").select(
            "tree", "path", sums_of(F.lit(1), F.col("_share"), F.col("_hits")).alias("inside"), F.array().cast(_COLLAPSES).alias("events"))
        if below is not None:
            joined = below.groupBy("tree", F.expr(f"substring(path, 1, {depth})").alias("path")).agg(
                sums_of(F.sum("inside.leaves"), F.sum("inside.impurity"), F.sum("inside.hits")).alias("inside"),
                F.array_sort(F.flatten(F.collect_list("events"))).alias("events"))
            alone = F.struct("path", F.lit(1).cast("bigint").alias("leaves"), F.col("_share").alias("impurity"), F.col("_hits").alias("hits"))
            inner = level.where(~F.col("is_leaf")).join(joined, on=["tree", "path"])
            done = done.unionByName(inner.select(
                "tree", "path", "inside", _own_collapse(F.col("events"), alone, F.col("inside")).alias("events")))
        below = store.scratch(f"{name}_{depth}", done)
    return below.select("tree", "inside.*"), below.select("tree", F.inline("events"))


# ---------------------------------------------------------------------------
# Scoring
# ---------------------------------------------------------------------------

def _constants(values: Sequence, kind: str) -> Column:
    """A constant array; as one text it takes one call, however many values it has."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _compiled(nodes: list[dict], features: Sequence[str], tree: Column | None = None) -> Column:
    """``struct(leaf_path, prediction, p1)`` of the leaf that a row reaches.

    All nodes lie in flat arrays, and a loop follows the children's positions,
    so deep trees need no deep expression.  A leaf is its own child.  ``tree``
    names each row's tree, if there are several; other trees give NULLs.
    """
    if not nodes:  # grown from no rows
        return F.lit(None).cast("struct<leaf_path: string, prediction: int, p1: double>")
    place = {(r["tree"], r["path"]): i for i, r in enumerate(nodes, 1)}

    def child(i: int, r: dict, side: str) -> int:
        return i if r["is_leaf"] else place[r["tree"], r["path"] + side]

    left, right = (_constants([child(i, r, side) for i, r in enumerate(nodes, 1)], "int") for side in "LR")
    feature = _constants([1 if r["is_leaf"] else features.index(r["feature"]) + 1 for r in nodes], "int")
    threshold = _constants([0.0 if r["is_leaf"] else float(r["threshold"]) for r in nodes], "double")
    x = F.array(*[F.col(f).cast("double") for f in features])
    roots = {name: i for (name, path), i in place.items() if path == ""}
    root = F.lit(next(iter(roots.values())))
    if tree is not None:
        root = F.lit(None).cast("int")
        for name, i in roots.items():
            root = F.when(tree == name, F.lit(i)).otherwise(root)

    def step(node: Column, _: Column) -> Column:
        goes_left = F.element_at(x, F.element_at(feature, node)) <= F.element_at(threshold, node)
        return F.when(goes_left, F.element_at(left, node)).otherwise(F.element_at(right, node))

    steps = F.sequence(F.lit(1), F.lit(max(1, *(len(r["path"]) for r in nodes))))
    leaf = F.aggregate(steps, root, step)
    return F.struct(
        F.element_at(_constants([r["path"] for r in nodes], "string"), leaf).alias("leaf_path"),
        F.element_at(_constants([int(r["prediction"]) for r in nodes], "int"), leaf).alias("prediction"),
        F.element_at(_constants([r["n1"] / r["n"] if r["n"] else 0.0 for r in nodes], "double"), leaf).alias("p1"),
    )


_LEAF_FIELDS = {
    "leaf_path": ("_leaf.leaf_path", "string"),
    "prediction": ("_leaf.prediction", "int"),
    "p1": ("_leaf.p1", "double"),
}


def _unpack_leaf(df: DataFrame) -> DataFrame:
    return df.withColumns({k: F.col(src).cast(t) for k, (src, t) in _LEAF_FIELDS.items()}).drop("_leaf")


def _collect_small(nodes: DataFrame) -> list[dict] | None:
    """The node rows when the internal nodes number at most ``COMPILE_LIMIT``, else None."""
    internal = nodes.where(~F.col("is_leaf")).limit(COMPILE_LIMIT + 1).count()
    if internal > COMPILE_LIMIT:
        return None
    return [r.asDict() for r in nodes.select("tree", "path", "feature", "threshold", "n", "n1", "prediction",
                                             "is_leaf").collect()]


def score(df: DataFrame, nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Adds ``leaf_path``, ``prediction`` and ``p1`` from one tree's node table.

    A tree with at most ``COMPILE_LIMIT`` internal nodes, however deep, is
    walked within one expression, without a shuffle; a larger one with one join
    per ``BLOCK_LEVELS`` levels against the node table.
    """
    rows = _collect_small(nodes)
    if rows is not None:
        return _unpack_leaf(df.withColumn("_leaf", _compiled(rows, features)))
    return _score_by_joins(df, nodes, features)


def score_by_tree(df: DataFrame, nodes: DataFrame, features: Sequence[str], tree: str) -> DataFrame:
    """Like :func:`score`, but each row names the tree that scores it in column ``tree``.

    ``nodes`` may hold many trees (its ``tree`` column).  When all of them
    together have at most ``COMPILE_LIMIT`` internal nodes, rows walk them
    within one expression; otherwise they walk the trees with joins on
    ``(tree, path)``.  A row whose tree is not in ``nodes`` gets NULLs.
    """
    rows = _collect_small(nodes)
    if rows is None:
        return _score_by_joins(df, nodes.withColumnRenamed("tree", tree), features, [tree])
    return _unpack_leaf(df.withColumn("_leaf", _compiled(rows, features, F.col(tree))))


def _blocks(nodes: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """The split nodes, ``BLOCK_LEVELS`` levels of a subtree to a row, under the path of the subtree's root.

    Within its block a node is numbered as in a heap: the root is 1, and the
    children of node i are 2i and 2i + 1.  Parents come before their children.
    """
    top = F.length("path") - F.length("path") % BLOCK_LEVELS
    steps = F.translate(F.substring("path", top + 1, F.lit(BLOCK_LEVELS)), "LR", "01")
    node = F.struct(
        F.conv(F.concat(F.lit("1"), steps), 2, 10).cast("int").alias("at"),
        F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature")).cast("int").alias("feature"),
        "threshold",
    )
    splits = nodes.where(~F.col("is_leaf")).select(*keys, F.substring("path", F.lit(1), top).alias("leaf_path"), node.alias("node"))
    return splits.groupBy(*keys, "leaf_path").agg(F.array_sort(F.collect_list("node")).alias("_block"))


def _score_by_joins(df: DataFrame, nodes: DataFrame, features: Sequence[str],
                    keys: Sequence[str] = ()) -> DataFrame:
    """Walks each row down its tree with one join per block of levels; ``keys`` pick the tree."""
    x = F.array(*[F.col(f).cast("double") for f in features])
    walking = df.withColumn("_x", x).withColumn("leaf_path", F.lit(""))
    max_depth = nodes.agg(F.max("depth")).first()[0] or 0
    on = [*keys, "leaf_path"]
    blocks = _blocks(nodes, keys, features)

    def step(at: Column, node: Column) -> Column:
        goes_left = F.element_at("_x", node["feature"]) <= node["threshold"]
        return F.when(node["at"] != at, at).when(goes_left, 2 * at).otherwise(2 * at + 1)

    for top in range(0, int(max_depth), BLOCK_LEVELS):
        level = blocks.where(F.length("leaf_path") == top)
        # All rows start at the root, so they must not be dealt by their path.
        joined = walking.join(level if top else F.broadcast(level), on=on, how="left")
        walked = F.translate(F.substring(F.bin(F.aggregate("_block", F.lit(1), step)), 2, BLOCK_LEVELS), "01", "LR")
        walking = joined.withColumn("leaf_path", F.concat("leaf_path", F.coalesce(walked, F.lit("")))).drop("_block")
    leaves = nodes.where(F.col("is_leaf")).select(
        *keys,
        F.col("path").alias("leaf_path"),
        F.col("prediction").cast("int").alias("prediction"),
        (F.col("n1") / F.col("n")).cast("double").alias("p1"),
        F.lit(True).alias("_found"),
    )
    # A row whose tree is not in ``nodes`` never reaches a leaf: all NULL.
    return (
        walking.join(leaves, on=on, how="left")
        .withColumn("leaf_path", F.when(F.col("_found"), F.col("leaf_path")))
        .drop("_x", "_found")
    )
