"""Managed tables of one database, kept below a folder the caller names.

A :class:`TableStore` plays the part of the source database: it creates its
database if absent, appends typed batches, replaces whole tables and serves
them back.  Tables are Parquet, optionally bucketed by their key so that later
joins on that key need not shuffle the stored side.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class TableStore:
    """Typed tables in one catalog database whose files live below ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "qamine_" + uuid.uuid4().hex[:12]
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.database):
            raise ValueError(f"database name must be an identifier: {self.database!r}")
        self.buckets = buckets
        location = self.root + "/warehouse"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)} LOCATION '{location}'")

    def qualified(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def _writer(self, df: DataFrame, key: str | None, mode: str):
        w = df.write.mode(mode).format("parquet")
        if key is not None and self.buckets:
            w = w.bucketBy(self.buckets, key).sortBy(key)
        return w

    def append(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Appends ``df``, creating the table if absent."""
        if not self.exists(name):
            return self.replace(name, df, key)
        self._writer(df, key, "append").saveAsTable(self.qualified(name))
        return self.read(name)

    def replace(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Replaces the whole table, whatever its earlier schema; creates it if absent.

        The new rows are written to a folder of their own before they take the
        name, so ``df`` may read the old table, and a run that stops while
        writing changes nothing and leaves nothing in a later run's way.  The
        old table's files stay for jobs that still read them.
        """
        fresh = f"{name}_{uuid.uuid4().hex[:12]}"
        writer = self._writer(df, key, "errorifexists").option("path", self.path(f"tables/{fresh}"))
        writer.saveAsTable(self.qualified(fresh))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"ALTER TABLE {self.qualified(fresh)} RENAME TO {self.qualified(name)}")
        return self.read(name)

    def insert_ignore(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Appends the rows of ``df`` whose key is not stored yet; stored rows win.

        ``df`` must hold at most one row per key.  Safe for one writer at a time.
        """
        if self.exists(name):
            stored_keys = self.read(name).select(key)
            df = df.join(stored_keys, on=key, how="left_anti")
        return self.append(name, df, key)

    def insert_new(self, name: str, df: DataFrame, key: str, label: str = "batch") -> DataFrame:
        """Like :meth:`insert_ignore`, but returns the rows actually inserted.

        The fresh rows are written once below the store first, so the
        returned DataFrame does not change when the table grows.
        """
        fresh = df
        if self.exists(name):
            fresh = df.join(self.read(name).select(key), on=key, how="left_anti")
        fresh = self.scratch(f"inserted_{name}_{label}", fresh)
        self.append(name, fresh, key)
        return fresh

    def create_view(self, name: str, sql_text: str) -> DataFrame:
        """A named view over this database's tables; ``{db}`` in the text names the database."""
        body = sql_text.format(db=_quote(self.database))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {body}")
        return self.read(name)

    def scratch(self, name: str, df: DataFrame) -> DataFrame:
        """Writes ``df`` as Parquet files below the store (no catalog entry) and reads it back.

        Used to cut the lineage of iterative jobs: the data is computed once,
        lives in the shared folder, and later steps start from the files.
        """
        target = self.path(name)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    def path(self, name: str) -> str:
        """A folder for files that are not catalog tables (exports, checkpoints)."""
        return f"{self.root}/files/{name}"
