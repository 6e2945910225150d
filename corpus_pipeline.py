"""Turns raw documents into a training mix, stage by stage.

Each stage's result is written below the shared folder and read by the next, so
a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qamine.llm.decontaminate import decontaminate
from qamine.llm.mixing import mixed_documents
from qamine.llm.near_duplicates import keep_one_of_each
from qamine.llm.quality import keep_good_documents
from qamine.llm.secrets import redact_secrets
from qamine.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return keep_good_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with passages of the benchmark table."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chooses how often the training mix repeats each document; those it leaves out are dropped."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of ``<sf_dir>/documents.parquet``: its documents with ``copies``."""
    folder = new_run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
