"""The three jobs of the export analysis in their fixed order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qamine.plans.loading import new_store
from qamine.plans.tags import tag_association
from qamine.plans.trees import _reputation_trees_3, reputation_trees_5


def run_all_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs tag association, then the three-feature and five-feature tree jobs; one row per job.

    The five-feature job reuses the four tables the three-feature job
    loaded.  A failing job stops the run (its exception propagates).
    """
    results = []
    rules = tag_association(spark, source_dir)
    results.append(("tag_association", 1, rules.count()))
    store = new_store(spark, "run-all-trees")
    scored = _reputation_trees_3(spark, source_dir, store)
    results.append(("reputation_trees_3", 2, scored.count()))
    nodes = reputation_trees_5(spark, source_dir, store)
    results.append(("reputation_trees_5", 3, nodes.count()))
    return spark.createDataFrame(results, "job string, run_order int, output_rows bigint")
