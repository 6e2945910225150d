"""The five-count activity matrix kept current as batches of child rows arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamine.operators.activity import ACTIVITY_SOURCES, FEATURES_5, MIN_REPUTATION, count_by
from qamine.plans.activity import matrix_view
from qamine.sources.tables import TableStore


class IncrementalActivityMatrix:
    """A stored activity matrix updated from the rows each batch inserts.

    Only the newly inserted child rows are counted; their per-user deltas
    (one partially aggregated shuffle per batch) are added to the stored
    matrix, which is rewritten keyed by user.  Child tables are never
    rescanned.
    """

    def __init__(self, store: TableStore, name: str = "activity_matrix",
                 features: Sequence[str] = FEATURES_5, min_reputation: int | None = MIN_REPUTATION):
        self.store = store
        self.name = name
        self.features = tuple(features)
        self.min_reputation = min_reputation
        self.version = 0

    def build(self) -> DataFrame:
        """Computes the matrix from the tables stored so far."""
        view = matrix_view(self.store, f"{self.name}_view", self.features, self.min_reputation)
        return self.store.replace(self.name, view, key="user_id")

    def apply(self, inserted: Mapping[str, DataFrame]) -> DataFrame:
        """Adds the counts of freshly inserted rows (table name -> rows) to the stored matrix."""
        deltas = []
        for feature in self.features:
            table, column = ACTIVITY_SOURCES[feature]
            if table in inserted:
                part = count_by(inserted[table], column, "_d").withColumn("_f", F.lit(feature))
                deltas.append(part)
        if not deltas:
            return self.store.read(self.name)
        delta = deltas[0]
        for d in deltas[1:]:
            delta = delta.unionByName(d)
        wide = delta.groupBy("user_id").pivot("_f", list(self.features)).agg(F.sum("_d"))
        current = self.store.read(self.name)
        updated = current.join(wide.select("user_id", *[F.col(f).alias(f"_add_{f}") for f in self.features]),
                               on="user_id", how="left")
        updated = updated.select(
            "user_id", "reputation",
            *[(F.col(f) + F.coalesce(F.col(f"_add_{f}"), F.lit(0))).cast("bigint").alias(f) for f in self.features])
        self.version += 1
        staged = self.store.scratch(f"{self.name}_v{self.version}", updated)
        return self.store.replace(self.name, staged, key="user_id")
