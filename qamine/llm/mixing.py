"""Mixes documents of several sources to target shares, by weighted sampling without replacement.

A source gives whole epochs of its documents while its target allows, and the
rest from the documents with the smallest exponential keys (Efraimidis and
Spirakis): the key's rate is the document's quality weight, so better documents
tend to come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qamine.session import new_run_dir

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)

#: Most epochs that a source may give.
MAX_EPOCHS = 3

WORD = r"[^\x20\x09-\x0D]+"


def letter_weight(text: Column | str) -> Column:
    """A quality weight from 0.1 to 1.1: the share of letters and digits in the text, and a little more."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    marks = F.length(F.regexp_replace(text, r"[\p{L}\p{M}\p{N}]+", ""))
    return 1.1 - F.coalesce(F.try_divide(marks, F.length(text)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds each source's ``target`` to a table of (source, source_size) with one row per source.

    The sources share the total size by weight.  None gets more than
    ``max_epochs`` times its own size; what it can't use goes to the others by
    weight, until no target is above its limit.  Sources are weighted in
    code-point order, a null source last.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("limit", F.col("source_size") * max_epochs)
    # Sources reach their limits in the order of limit / weight. Those from here on share what the earlier ones leave.
    reached = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    earlier, later = reached.rowsBetween(Window.unboundedPreceding, -1), reached.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    weighted = weighted.withColumn(
        "left", F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    ).withColumn("level", F.col("left") / F.sum("weight").over(later))
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    level = free.over(whole)["level"]
    target = F.least(F.col("limit").cast("double"), F.coalesce(level * F.col("weight"), F.col("limit").cast("double")))
    return weighted.select("source", "source_size", target.alias("target"))


def mix_sources(documents: DataFrame, weight: Column | None = None, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    One row per document: doc_id, source, size (words; a null text has none),
    source_size, target (its source's words in the mix), copies and taken
    (copies times size).  The last document of a source is taken if that brings
    the source nearer to its target.  ``weight`` is a positive quality weight,
    by default ``letter_weight``.  The draw depends only on ``seed``, the ids
    and the texts, so reruns agree.  Empty documents have no copies unless their
    source gives whole epochs.  Other columns are ignored.
    """
    spark = documents.sparkSession
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    keyed = documents.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(uniform) / (letter_weight("text") if weight is None else weight)).alias("key"),
    )
    folder = new_run_dir(spark, "mixing")
    keyed.write.parquet(f"{folder}/keyed")
    keyed = spark.read.parquet(f"{folder}/keyed")
    # Ranges of (source, key) of about equal size, each summed up on its own: no source is one task's work.
    ranges = keyed.repartitionByRange("source", "key", "doc_id").withColumn("range_no", F.spark_partition_id())
    ranges.write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    parts = ranges.groupBy("source", "range_no").agg(F.sum("size").alias("part"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part").alias("source_size")))
    before = F.sum("part").over(Window.partitionBy("source").orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("before", F.coalesce(before, F.lit(0)))
    known = parts.join(targets, parts["source"].eqNullSafe(targets["source"])).select(
        parts["source"].alias("of_source"), F.col("range_no").alias("of_range"), "before", "source_size", "target"
    )
    within = Window.partitionBy("range_no", "source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = summed.join(
        known, (F.col("range_no") == F.col("of_range")) & F.col("source").eqNullSafe(F.col("of_source"))
    )
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    budget = F.col("target") - epochs * F.col("source_size")
    chosen = (F.col("size") > 0) & (F.col("before") + F.col("inner") + F.col("size") / 2 < budget)
    copies = (epochs + chosen.cast("int")).cast("long")
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixed_documents(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The documents of the mix with their columns, and ``copies``: how often each is repeated.

    Ids must be unique.  A column that is already named ``copies`` is replaced.
    """
    mix = mix_sources(documents, seed=seed).where("copies > 0").select("doc_id", "copies")
    return documents.drop("copies").join(mix, "doc_id")
