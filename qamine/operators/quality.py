"""Data-quality checks over raw export tables, before or instead of loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qamine.functions.cleaning import bad_integer_text, parse_date_text, parse_datetime_text
from qamine.schema import DATE, DATETIME, INT_TEXT, TEXT, VARCHAR_LENGTH, TableSpec

EMPTY = "empty"
NULL_REQUIRED = "null_required"
BAD_INTEGER = "bad_integer"
BAD_DATE = "bad_date"
TOO_LONG = "too_long"

LATENESS_BANDS = ((1, 7, "1-7"), (8, 30, "8-30"), (31, 365, "31-365"), (366, None, ">365"))


def distinct_lines(raw: DataFrame, order_column: str = "line_no") -> DataFrame:
    """One row per line number; copies of a line are identical, so any copy will do."""
    return raw.dropDuplicates([order_column])


def value_problems(lines: DataFrame, spec: TableSpec, kinds: Sequence[str] | None = None) -> DataFrame:
    """``(table_name, column_name, kind, n)`` counts of values a load must repair, n > 0 only.

    One global aggregate of conditional counts per table: map-side partial
    counts, then a single tiny merge.
    """
    wanted = set(kinds) if kinds else {EMPTY, NULL_REQUIRED, BAD_INTEGER, BAD_DATE, TOO_LONG}
    counts = []
    for c in spec.columns:
        col = F.col(c.name)
        is_text = isinstance(lines.schema[c.name].dataType, T.StringType)
        if EMPTY in wanted and is_text:
            counts.append((c.name, EMPTY, col == F.lit("")))
        if NULL_REQUIRED in wanted and c.required and c.default is not None:
            missing = col.isNull() | (col == F.lit("")) if is_text else col.isNull()
            counts.append((c.name, NULL_REQUIRED, missing))
        present = col.isNotNull() & (col != F.lit("")) if is_text else col.isNotNull()
        if BAD_INTEGER in wanted and c.kind == INT_TEXT:
            counts.append((c.name, BAD_INTEGER, present & bad_integer_text(col)))
        if BAD_DATE in wanted and c.kind in (DATETIME, DATE):
            parsed = parse_datetime_text(col) if c.kind == DATETIME else parse_date_text(col)
            counts.append((c.name, BAD_DATE, present & parsed.isNull()))
        if TOO_LONG in wanted and c.kind == TEXT and c.max_length:
            counts.append((c.name, TOO_LONG, F.char_length(col) > VARCHAR_LENGTH))
    if not counts:
        return lines.sparkSession.createDataFrame([], "table_name string, column_name string, kind string, n bigint")
    agg = lines.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{i}") for i, (_, _, cond) in enumerate(counts)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"), F.col(f"`{i}`").alias("n"))
        for i, (name, kind, _) in enumerate(counts)
    ]))
    return (
        agg.select(stacked.alias("s"))
        .select(F.lit(spec.name).alias("table_name"), "s.column_name", "s.kind", F.col("s.n").cast("bigint").alias("n"))
        .where(F.col("n") > 0)
    )


def duplicate_keys(lines: DataFrame, table: str, key: str, order_column: str = "line_no") -> DataFrame:
    """Key values held by two or more distinct lines, and whether those lines differ.

    Lines conflict when any column other than the line number differs (NULL
    equals NULL).  Comparing the smallest and largest row per key needs only
    two values per key after map-side aggregation, never the group's rows.
    """
    others = [c for c in lines.columns if c not in (order_column,)]
    row = F.struct(*[F.col(c) for c in others])
    grouped = lines.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(order_column).alias("first_line"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return grouped.where(F.col("n_lines") >= 2).select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("bigint").alias("key_value"),
        F.col("n_lines").cast("bigint"),
        F.col("first_line").cast("bigint"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def orphan_values(lines: DataFrame, table: str, column: str, parent_keys: DataFrame) -> DataFrame:
    """Lines (and distinct values) of ``column``, NULL read as 0, with no matching parent key."""
    values = lines.select(F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias("_v"))
    keys = parent_keys.select(F.col(parent_keys.columns[0]).cast("bigint").alias("_v"))
    orphans = values.join(keys, on="_v", how="left_anti")
    return orphans.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orphan_lines"),
        F.count_distinct("_v").cast("bigint").alias("n_orphan_values"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
             "n_orphan_lines", "n_orphan_values")


def late_lines(lines: DataFrame, time_col: str, chunks: int, order_column: str = "line_no") -> DataFrame:
    """Lines dated more than a day before the latest earlier line: ``(line_no, lateness_days)``.

    The running maximum over the whole file order is computed without a
    single-partition window: lines are cut into ``chunks`` contiguous ranges
    of line numbers, each range takes its running maximum in its own task,
    and the maxima of all earlier ranges (one row per range) are joined in.
    """
    dated = lines.select(order_column, F.col(time_col).cast("timestamp_ntz").alias("_t")).where(F.col("_t").isNotNull())
    bounds = dated.agg(F.min(order_column).alias("lo"), F.max(order_column).alias("hi")).first()
    if bounds["lo"] is None:
        return dated.select(order_column, F.lit(0).cast("bigint").alias("lateness_days")).limit(0)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, -(-(hi - lo + 1) // max(1, chunks)))
    chunked = dated.withColumn("_chunk", F.floor((F.col(order_column) - F.lit(lo)) / F.lit(width)).cast("bigint"))
    chunk_max = chunked.groupBy("_chunk").agg(F.max("_t").alias("_cmax"))
    before = chunk_max.select(
        "_chunk",
        F.max("_cmax").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_chunks"),
    )
    in_chunk = Window.partitionBy("_chunk").orderBy(order_column).rowsBetween(Window.unboundedPreceding, -1)
    with_prev = chunked.withColumn("_prev_in", F.max("_t").over(in_chunk)).join(F.broadcast(before), on="_chunk")
    latest_before = F.greatest(F.col("_prev_in"), F.col("_prev_chunks"))
    gap = F.timestamp_diff("MICROSECOND", F.col("_t"), latest_before)
    day = 86_400_000_000
    return (
        with_prev.select(order_column, gap.alias("_gap"))
        .where(F.col("_gap") > day)
        .select(order_column, F.floor(F.col("_gap") / F.lit(day)).cast("bigint").alias("lateness_days"))
    )


def lateness_band(days: F.Column) -> F.Column:
    expr = None
    for lo, hi, name in LATENESS_BANDS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
