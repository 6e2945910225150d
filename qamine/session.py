"""Session-level helpers: where a job may write, and how raw tables are read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from qamine.schema import SPECS


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    Stored tables, quarantine tables and stream checkpoints of a job run go
    below it, so that they survive the loss of any executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    return configured.rstrip("/")


def shared_checkpoints(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint()`` write below the shared folder; returns the folder."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = shared_dir(spark) + "/qamine-checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/qamine/{label}-{uuid.uuid4().hex[:16]}"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw export table stored as ``<source_dir>/<name>.parquet``.

    Only the columns the export is known to have are selected, so a later
    projection still prunes the Parquet scan.
    """
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    spec = SPECS.get(name)
    if spec is None:
        return df
    return df.select(*[f.name for f in spec.raw_schema.fields])
