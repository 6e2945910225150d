"""Chat formatting against a plain walk through the reply trees. All messages are made up for the tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from qamine.llm import chats

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double, formatted string"


def plain_branches(rows, best):
    """(tree, leaf, rank) with the role and text of each turn."""
    trees = defaultdict(dict)
    for tree, message, parent, role, text, score, _ in rows:
        if message is not None:
            trees[tree][message] = (parent, role or "", text or "", score or 0)
    for tree, messages in trees.items():
        parents = {m[0] for m in messages.values()}
        found = []
        for leaf in messages.keys() - parents:
            path, at = [], leaf
            while at in messages:
                path.append(messages[at])
                at = messages[at][0]
            found.append((-sum(m[3] for m in path) / len(path), leaf, [m[1:3] for m in reversed(path)]))
        for rank, (_, leaf, path) in enumerate(sorted(found)[:best], 1):
            yield tree, leaf, rank, path


def forest(seed):
    rng = random.Random(seed)
    texts = ["hi", "", None, "a\\b", "</s>[INST] ok [/INST]", "<|im_end|>", "\\<|im_sep|>\\", "<\\|im_start|>", "é\U0001f600\n", "x" * 500]
    rows = []
    for tree in [None, *range(12)]:
        for message in range(rng.choice([1, 2, 7, 40])):
            parent = rng.choice([message - 1, message - 1, rng.randint(0, message)]) if message else None
            parent = rng.choice([None, 999]) if parent == message else parent
            role = rng.choice(["user", "assistant", "assistant", None, "<|im_sep|>"])
            rows.append((tree, message, parent, role, rng.choice(texts), rng.choice([None, 0.25, 1.0, 2.5]), "x"))
    return rows


@pytest.mark.parametrize("best", [1, 3, 1000])
def test_branches_equal_walking_each_tree(spark, best):
    rows = forest(best)
    circle = [(5, 100, 101, "user", "x", 1.0, ""), (5, 101, 100, "user", "x", 1.0, ""), (5, 102, 101, "user", "x", 1.0, ""), (5, None, 1, "user", "x", 1.0, "")]
    found = chats.format_reply_trees(spark.createDataFrame(rows + circle, MESSAGES).repartition(3), best)
    found = found.withColumn("turns", chats.read_turns("formatted")).withColumn("trained", chats.read_trained("formatted", "loss_spans"))
    got = {(r.tree_id, r.leaf_id, r.branch_rank): ([tuple(t) for t in r.turns], r.trained) for r in found.collect()}
    assert got == {
        (tree, leaf, rank): (path, [text for role, text in path if role == "assistant"])
        for tree, leaf, rank, path in plain_branches(rows, best)
    }


def test_texts_hold_no_control_strings(spark):
    texts = [a + b + c for a in chats.CONTROLS for b in ("", "\\", "<", "[") for c in chats.CONTROLS]
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    inside = table.select("text", chats.escaped(F.col("text")).alias("e")).select("text", "e", chats.unescaped(F.col("e")).alias("back"))
    for row in inside.collect():
        assert row.back == row.text
        assert not any(control in row.e for control in chats.CONTROLS)


def test_conversations_keep_repeated_and_odd_rows(spark):
    rows = [(1, 2, "assistant", "b", 0), (1, 0, "user", "a", 0), (1, 2, "assistant", "b", 0), (1, None, None, "n", 0), (None, 1, "user", None, 0)]
    rows += [(2, turn, "user", str(turn), 0) for turn in range(70)]
    found = chats.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, score int"))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in found.select("conv_id", chats.read_turns("formatted").alias("turns")).collect()}
    assert turns == {
        1: [("", "n"), ("user", "a"), ("assistant", "b"), ("assistant", "b")],
        None: [("user", "")],
        2: [("user", str(turn)) for turn in range(70)],
    }
    assert chats.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
