"""One table's load: accepted rows and rejected lines, from raw rows and accepted parents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamine.operators.constraints import (
    duplicate_lines,
    enforce_foreign_keys,
    foreign_key_flags,
    prepare,
)
from qamine.schema import SPECS, TableSpec
from qamine.sources.tables import TableStore

MISSING_PARENT = "missing_parent"
DUPLICATE_KEY = "duplicate_key"

REJECT_COLUMNS = ("table_name", "line_no", "key_value", "reason", "missing_column")


def _parent_key_columns(spec: TableSpec) -> dict[str, str]:
    return {fk.parent: SPECS[fk.parent].key for fk in spec.foreign_keys}


def accepted_rows(raw: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame],
                  on_error: str = "null", store: TableStore | None = None) -> DataFrame:
    """The rows the database would gain by inserting ``raw`` into an empty table, or into that of ``store``.

    ``parents`` maps each parent table name to its accepted rows.
    """
    keys = prepare(raw, spec, on_error).select(spec.key, spec.order_column, *[fk.column for fk in spec.foreign_keys])
    winners = _first_lines(enforce_foreign_keys(keys, spec, parents, _parent_key_columns(spec)), spec)
    if store is not None and store.exists(spec.name):
        winners = winners.join(store.read(spec.name).select(spec.key), on=spec.key, how="left_anti")
        # Written first, so that Spark sees how few there are and leaves the texts where they lie.
        winners = store.scratch(f"new_{spec.name}", winners)
    return _rows_of(winners, prepare(raw, spec, on_error), spec).select(*spec.column_names)


def checked_lines(raw: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``(key, line number, missing_column)`` per line: only what the checks of keys and parents need.

    ``missing_column`` names the first foreign key without an accepted parent, else it is NULL.
    """
    narrow = prepare(raw, spec).select(spec.key, spec.order_column, *[fk.column for fk in spec.foreign_keys])
    flagged = foreign_key_flags(narrow, spec, parents, _parent_key_columns(spec))
    return flagged.select(spec.key, spec.order_column, "missing_column")


def winning_rows(raw: DataFrame, spec: TableSpec, checked: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Of each key that is not stored yet, the first line with all its parents, with the line's number.

    Winners are picked among ``checked`` lines (see :func:`checked_lines`).
    """
    winners = _first_lines(checked.where(F.col("missing_column").isNull()), spec)
    if stored is not None:
        winners = winners.join(stored.select(spec.key), on=spec.key, how="left_anti")
    return _rows_of(winners, prepare(raw, spec), spec)


def _first_lines(keys: DataFrame, spec: TableSpec) -> DataFrame:
    return keys.groupBy(spec.key).agg(F.min(spec.order_column).alias(spec.order_column))


def _rows_of(winners: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of the winning lines; texts are moved only here, once for all checks."""
    # Repeats of a line are identical, so any of them will do.
    return rows.join(winners, on=[spec.key, spec.order_column]).dropDuplicates([spec.key, spec.order_column])


def rejected_lines(raw: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct raw line the load does not accept, with the reason.

    A line fails with ``missing_parent`` when a foreign key (after defaults)
    has no accepted parent; ``missing_column`` names the first such column.
    Otherwise it fails with ``duplicate_key`` when an earlier surviving line
    holds the same key.  Verbatim repeats of an accepted line are not rejects.
    """
    key, order = spec.key, spec.order_column
    fk_columns = [fk.column for fk in spec.foreign_keys]
    rows = prepare(raw, spec).select(key, order, *fk_columns)
    if fk_columns:
        rows = foreign_key_flags(rows, spec, parents, _parent_key_columns(spec))
    else:
        rows = rows.withColumn("missing_column", F.lit(None).cast("string"))
    orphans = (
        rows.where(F.col("missing_column").isNotNull())
        .select(key, order, "missing_column")
        .distinct()
        .withColumn("reason", F.lit(MISSING_PARENT))
    )
    survivors = rows.where(F.col("missing_column").isNull()).select(key, order)
    duplicates = (
        duplicate_lines(survivors, key, order)
        .withColumn("missing_column", F.lit(None).cast("string"))
        .withColumn("reason", F.lit(DUPLICATE_KEY))
    )
    return (
        orphans.unionByName(duplicates)
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(order).cast("bigint").alias("line_no"),
            F.col(key).cast("bigint").alias("key_value"),
            "reason",
            "missing_column",
        )
    )
