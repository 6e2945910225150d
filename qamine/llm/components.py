"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamine.session import new_run_dir


def _starred(links: DataFrame, larger: bool) -> DataFrame:
    """Moves each node's larger, or smaller, neighbours to the smallest node that it sees."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    if larger:
        moved = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = both.join(smallest, "a").where("b < a")
        moved = moved.select("b", "low").unionAll(smallest.select("a", "low")).toDF("a", "b")
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose first two columns are the ends of a link.

    The component is its smallest node.  Alternating star steps shorten all
    paths, so the number of rounds grows with the logarithm of the longest one.
    Each round is written to the shared folder.  Loops and repeated links are
    allowed; a link with a null end is ignored.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    links = links.toDF("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    links.write.parquet(f"{folder}/0")
    nodes = spark.read.parquet(f"{folder}/0")
    links = nodes.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, number = None, 0
    while True:
        number += 1
        _starred(_starred(links, larger=True), larger=False).write.parquet(f"{folder}/{number}")
        links = spark.read.parquet(f"{folder}/{number}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == state:
            break
        state = now
    every = nodes.select("a").unionAll(nodes.select("b")).toDF("node").distinct()
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return every.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
