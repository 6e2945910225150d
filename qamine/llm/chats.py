"""Formats conversations for chat training, from messages that reply to each other.

Messages form trees.  Each path from a first message to one without a reply is
a branch, and a branch becomes one text.  Branches are walked by doubling: a
round of self-joins lets every message see twice as far towards its root, so
the number of rounds grows with the logarithm of the longest branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qamine.session import new_run_dir

#: Mark the start of a turn's role, of its text, and the end of the turn.
TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings that tokenizers of chat models take for control tokens.
CONTROLS = (
    TURN_START,
    TEXT_START,
    TURN_END,
    "<|endoftext|>",
    "<|system|>",
    "<|user|>",
    "<|assistant|>",
    "<|eot_id|>",
    "<|start_header_id|>",
    "<|end_header_id|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)


def escaped(text: Column) -> Column:
    """The text with a backslash inside each control string and before each backslash."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return text


def unescaped(text: Column) -> Column:
    """Reverses ``escaped``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _walked(messages: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """What each message knows of its branch, and the number of the last round.

    Round k holds for each message the one 2^k steps above (``up``, null beyond
    the root), and the number and summed scores of the messages passed.
    Messages whose replies lead in a circle never reach a root.
    """
    spark = messages.sparkSession
    parents = messages.select(F.col("tree_id").alias("of_tree"), F.col("message_id").alias("parent_id")).distinct()
    known = (F.col("tree_id").eqNullSafe(F.col("of_tree"))) & (messages["parent_id"] == parents["parent_id"])
    orphans = F.col("of_tree").isNull() & parents["parent_id"].isNull()
    start = messages.join(parents, known, "left").select(
        "tree_id",
        "message_id",
        F.when(~orphans, messages["parent_id"]).alias("up"),
        F.lit(1).cast("long").alias("n"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
    )
    start.write.parquet(f"{folder}/0")
    size, number = spark.read.parquet(f"{folder}/0").count(), 0
    while True:
        now = spark.read.schema(start.schema).parquet(f"{folder}/{number}")
        if 1 << number > size or now.where("up IS NOT NULL").isEmpty():
            return now, number
        above = now.toDF("of_tree", "of_id", "further", "more_n", "more")
        moving = now.where("up IS NOT NULL").join(above, F.col("tree_id").eqNullSafe(F.col("of_tree")) & (F.col("up") == F.col("of_id")))
        moved = moving.select("tree_id", "message_id", "further", F.col("n") + F.col("more_n"), F.col("total") + F.col("more"))
        number += 1
        moved.unionAll(now.where("up IS NULL")).toDF(*now.columns).write.parquet(f"{folder}/{number}")


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of each tree: one row per branch and message, with the message's place from the end.

    Returns tree_id, leaf_id, branch_rank, message_id and back (0 for the last
    message).  Branches rank by the mean score of their messages; of equals,
    that with the smaller last message comes first.
    """
    spark = messages.sparkSession
    folder = new_run_dir(spark, "branches")
    walked, rounds = _walked(messages, folder)
    replied = spark.read.parquet(f"{folder}/0").where("up IS NOT NULL")
    replied = replied.select(F.col("tree_id").alias("of_tree"), F.col("up").alias("of_id"))
    leaves = walked.where("up IS NULL").join(
        replied, F.col("tree_id").eqNullSafe(F.col("of_tree")) & (F.col("message_id") == F.col("of_id")), "left_anti"
    )
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("n")), "message_id")
    chosen = leaves.withColumn("branch_rank", F.row_number().over(order)).where(F.col("branch_rank") <= best)
    found = chosen.select("tree_id", F.col("message_id").alias("leaf_id"), "branch_rank", "message_id", F.lit(0).cast("long").alias("back"))
    for number in reversed(range(rounds)):
        jumps = spark.read.parquet(f"{folder}/{number}").where("up IS NOT NULL")
        jumps = jumps.select(F.col("tree_id").alias("of_tree"), F.col("message_id").alias("of_id"), "up")
        above = found.join(jumps, F.col("tree_id").eqNullSafe(F.col("of_tree")) & (F.col("message_id") == F.col("of_id")))
        above = above.select("tree_id", "leaf_id", "branch_rank", "up", F.col("back") + (1 << number))
        found.unionAll(above).write.parquet(f"{folder}/branches-{number}")
        found = spark.read.parquet(f"{folder}/branches-{number}")
    return found


def format_reply_trees(messages: DataFrame, best: int = 1, trained_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """Each tree's ``best`` branches as texts for training.

    ``messages`` has tree_id, message_id, parent_id, role, text and score; its
    other columns are ignored.  Ids are unique within a tree.  Returns tree_id,
    leaf_id (a branch's last message), branch_rank, formatted, and loss_spans:
    the start and end, in characters of ``formatted``, of the texts to learn.
    These are the texts of ``trained_roles``.

    A null role or text counts as empty, and a null score as 0.  A message
    whose parent is null or missing opens a branch of its tree.  Rows without a
    message_id, and messages whose replies lead in a circle, belong to no
    branch.  A null tree_id is a tree like others.  A branch is put together in
    one task, since it becomes one value.
    """
    found = branches(messages.where("message_id IS NOT NULL"), best)
    role, text = (escaped(F.coalesce(F.col(name), F.lit(""))) for name in ("role", "text"))
    turns = messages.select(
        F.col("tree_id").alias("of_tree"),
        F.col("message_id").alias("of_id"),
        F.concat(F.lit(TURN_START), role, F.lit(TEXT_START)).alias("head"),
        text.alias("body"),
        F.coalesce(F.col("role").isin(*trained_roles), F.lit(False)).alias("trained"),
    )
    turns = found.join(turns, F.col("tree_id").eqNullSafe(F.col("of_tree")) & (F.col("message_id") == F.col("of_id")))
    branch = ["tree_id", "leaf_id", "branch_rank"]
    upto = Window.partitionBy(*branch).orderBy(F.desc("back"))
    end = F.sum(F.length("head") + F.length("body") + len(TURN_END)).over(upto) - len(TURN_END)
    placed = turns.withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.length("body"))
    span = F.when(F.col("trained"), F.struct("start", "end"))
    whole = placed.groupBy(*branch).agg(
        F.array_sort(F.collect_list(F.struct("end", F.concat("head", "body", F.lit(TURN_END)).alias("turn")))).alias("turns"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    )
    return whole.select(*branch, F.array_join("turns.turn", "").alias("formatted"), "loss_spans")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations without branches, as texts for training: conv_id, formatted and loss_spans.

    ``turns`` has conv_id, turn, role and text.  Each row replies to the one
    before it by turn; null turns come first, and equal turns are ordered by
    role and text.  Repeated rows are turns of their own.  Otherwise as
    ``format_reply_trees``.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    folder = new_run_dir(turns.sparkSession, "conversations")
    messages = turns.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text")
    messages.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).write.parquet(folder)
    chain = turns.sparkSession.read.parquet(folder).withColumn("score", F.lit(0.0))
    return format_reply_trees(chain).select(F.col("tree_id").alias("conv_id"), "formatted", "loss_spans")


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    parts = F.split(formatted, F.lit(r"\Q" + TURN_END + r"\E"))
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part: F.struct(
            unescaped(F.substring_index(F.replace(part, F.lit(TURN_START), F.lit("")), TEXT_START, 1)).alias("role"),
            unescaped(F.substring_index(part, TEXT_START, -1)).alias("text"),
        ),
    )


def read_trained(formatted: Column | str, spans: Column | str) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
