"""Sinks for streaming queries: a keyed result table kept current by micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedTable:
    """A table with one current row per key, updated by the micro-batches of a stream.

    Each micro-batch writes the new values of the keys it touched into its
    own folder ``batch_id=<n>``; replaying a batch after a restart overwrites
    that folder with the same rows, so every batch is committed once.  The
    current table is the row of the latest batch per key, found with an
    aggregate (partial per task, never a whole key group in one place).
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: stores the rows of one micro-batch."""
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """The current row of every key."""
        try:
            with_batch = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
            log = self.spark.read.schema(with_batch).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], self.schema)
        others = [c for c in self.schema.fieldNames() if c not in self.key]
        latest = log.groupBy(*self.key).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_row"))
        return latest.select(*self.key, *[F.col("_row")[c].alias(c) for c in others])
