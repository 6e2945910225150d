"""Constraint-aware loading: the source database's ignore-on-conflict insert as dataflow.

The steps run in this order, and the order changes results:

1. :func:`clean` - exact '' to NULL, CRLF to LF, integer and date text parsed.
2. :func:`fill_required` - NULL in a required column takes the column default.
3. :func:`truncate` - length-limited text keeps its first characters.
4. :func:`foreign_key_flags` / :func:`enforce_foreign_keys` - a row whose
   parent was not accepted is dropped and does not claim its key.
5. :func:`first_per_key` - per key, the surviving row with the smallest
   line number wins; verbatim repeats of a line count once.
6. :func:`insert_ignore` - rows already stored win over incoming ones.

Every step is a DataFrame transformation.  The per-key step is an aggregate
(``min_by``), so a key repeated on very many lines collapses map-side before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamine.functions.cleaning import (
    blank_to_null,
    normalize_newlines,
    parse_date_text,
    parse_datetime_text,
    parse_int_text,
    truncate_text,
)
from qamine.schema import DATE, DATETIME, INT, INT_TEXT, LONG, TEXT, TableSpec


def clean(raw: DataFrame, spec: TableSpec, on_error: str = "null") -> DataFrame:
    """Repairs raw values column by column and casts them to the spec's types.

    ``on_error='fail'`` makes malformed integer text fail the query instead of
    becoming NULL.
    """
    exprs = []
    for c in spec.columns:
        col = F.col(c.name)
        if c.kind == TEXT:
            e = normalize_newlines(blank_to_null(col))
        elif c.kind == INT_TEXT:
            e = parse_int_text(blank_to_null(col), on_error=on_error)
        elif c.kind == DATETIME:
            e = parse_datetime_text(col)
        elif c.kind == DATE:
            e = parse_date_text(col)
        elif c.kind in (INT, LONG):
            e = col
        else:
            raise ValueError(f"unknown column kind {c.kind!r}")
        exprs.append(e.cast(c.spark_type).alias(c.name))
    if spec.order_column not in spec.column_names:
        exprs.append(F.col(spec.order_column).cast("bigint").alias(spec.order_column))
    return raw.select(*exprs)


def fill_required(df: DataFrame, spec: TableSpec) -> DataFrame:
    """A NULL in a required column with a default takes that default; the row stays."""
    fills = {
        c.name: F.coalesce(F.col(c.name), F.lit(c.default).cast(c.spark_type))
        for c in spec.columns
        if c.required and c.default is not None
    }
    return df.withColumns(fills) if fills else df


def truncate(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Length-limited text keeps its first ``max_length`` characters."""
    cuts = {c.name: truncate_text(F.col(c.name), c.max_length) for c in spec.columns if c.max_length}
    return df.withColumns(cuts) if cuts else df


def prepare(raw: DataFrame, spec: TableSpec, on_error: str = "null") -> DataFrame:
    """Steps 1 to 3: the row as the database would try to insert it."""
    return truncate(fill_required(clean(raw, spec, on_error), spec), spec)


def _parent_keys(parent: DataFrame, parent_spec_key: str, alias: str) -> DataFrame:
    return parent.select(F.col(parent_spec_key).alias(alias))


def enforce_foreign_keys(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame],
                         parent_keys: Mapping[str, str]) -> DataFrame:
    """Keeps rows whose every foreign key matches an accepted parent key.

    Each check is a left-semi join on the key column only.  Parent keys are
    unique, so the join never multiplies rows; adaptive execution splits a
    skewed child partition (one very popular parent) across tasks.
    """
    for fk in spec.foreign_keys:
        keys = _parent_keys(parents[fk.parent], parent_keys[fk.parent], fk.column)
        df = df.join(keys, on=fk.column, how="left_semi")
    return df


def foreign_key_flags(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame],
                      parent_keys: Mapping[str, str]) -> DataFrame:
    """Adds ``missing_column``: the first foreign-key column (in table order) with no parent, else NULL."""
    flags = []
    for i, fk in enumerate(spec.foreign_keys):
        flag = f"_has_parent_{i}"
        keys = _parent_keys(parents[fk.parent], parent_keys[fk.parent], fk.column).withColumn(flag, F.lit(True))
        df = df.join(keys, on=fk.column, how="left")
        flags.append((fk.column, flag))
    missing = F.lit(None).cast("string")
    for column, flag in reversed(flags):
        missing = F.when(F.col(flag).isNull(), F.lit(column)).otherwise(missing)
    return df.withColumn("missing_column", missing).drop(*[f for _, f in flags])


def first_per_key(df: DataFrame, key: str, order_by: str = "line_no") -> DataFrame:
    """Per key, the row with the smallest ``order_by``.

    Rows that tie on ``order_by`` must be identical (verbatim repeats), so the
    result does not depend on which copy is seen first.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order_by)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def insert_ignore(existing: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows win: ``existing`` plus the rows of ``batch`` whose key is new.

    ``batch`` must already hold one row per key (see :func:`first_per_key`).
    """
    if existing is None:
        return batch
    fresh = batch.join(existing.select(key), on=key, how="left_anti")
    return existing.unionByName(fresh)


def duplicate_lines(df: DataFrame, key: str, order_by: str = "line_no") -> DataFrame:
    """Distinct lines that lose the key to an earlier line: ``(key, order_by)``.

    The first line per key is found with an aggregate (map-side combined), then
    joined back on the key alone.
    """
    firsts = df.groupBy(key).agg(F.min(order_by).alias("_first"))
    return (
        df.select(key, order_by)
        .join(firsts, on=key)
        .where(F.col(order_by) > F.col("_first"))
        .select(key, order_by)
        .distinct()
    )


def cascade_delete(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec],
                   table: str, doomed: DataFrame) -> dict[str, DataFrame]:
    """Removes the rows of ``table`` matching ``doomed`` and everything that references them.

    ``doomed`` holds the key column of ``table``.  Foreign keys cascade in
    dependency order; each removal is a left-anti join on key columns only.
    Returns the surviving rows of every table.
    """
    removed: dict[str, DataFrame] = {table: doomed.select(specs[table].key).distinct()}
    order = [n for n in specs if n in tables]
    for name in order:
        spec = specs[name]
        hits = []
        for fk in spec.foreign_keys:
            if fk.parent in removed:
                parent_key = specs[fk.parent].key
                gone = removed[fk.parent].select(F.col(parent_key).alias(fk.column))
                hits.append(tables[name].join(gone, on=fk.column, how="left_semi").select(spec.key))
        if hits and name != table:
            dropped = hits[0]
            for h in hits[1:]:
                dropped = dropped.unionByName(h)
            removed[name] = dropped.distinct()
    survivors = {}
    for name, df in tables.items():
        if name in removed:
            survivors[name] = df.join(removed[name], on=specs[name].key, how="left_anti")
        else:
            survivors[name] = df
    return survivors
