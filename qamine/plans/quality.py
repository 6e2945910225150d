"""Data-quality, maintenance and approximate-statistics jobs over the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamine.functions.cleaning import parse_date_text, parse_datetime_text
from qamine.operators.constraints import cascade_delete
from qamine.operators.quality import (
    BAD_DATE,
    EMPTY,
    distinct_lines,
    duplicate_keys,
    late_lines,
    lateness_band,
    orphan_values,
    value_problems,
)
from qamine.plans.loading import ALL_TABLES, LOADED_TABLES_SQL, load_tables, new_store
from qamine.schema import DATE, LOAD_ORDER, QUESTION_POSTS, SPECS, TEXT
from qamine.session import read_raw

# Reputation at or below which cascade_delete_users removes a user.
DELETE_AT_OR_BELOW = 1
PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.02


def _union_all(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_values_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of values the loads must repair, per table, column and kind, over distinct lines."""
    parts = [value_problems(distinct_lines(read_raw(spark, source_dir, s.name)), s) for s in LOAD_ORDER]
    parts.append(value_problems(distinct_lines(read_raw(spark, source_dir, "question_posts")), QUESTION_POSTS,
                                kinds=(EMPTY, BAD_DATE)))
    return _union_all(parts)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values on two or more distinct lines of a raw table, and whether the lines conflict."""
    parts = []
    for name in ALL_TABLES + ("question_posts",):
        spec = SPECS[name]
        parts.append(duplicate_keys(distinct_lines(read_raw(spark, source_dir, name)), name, spec.key))
    return _union_all(parts)


def orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child lines whose foreign key (NULL read as 0) matches no accepted parent, per key column."""
    store = new_store(spark, "orphans")
    parents = load_tables(spark, source_dir, store, ["members", "posts"])
    parts = []
    for spec in LOAD_ORDER:
        if not spec.foreign_keys:
            continue
        lines = distinct_lines(read_raw(spark, source_dir, spec.name))
        for fk in spec.foreign_keys:
            keys = parents[fk.parent].select(SPECS[fk.parent].key)
            parts.append(orphan_values(lines, spec.name, fk.column, keys))
    return _union_all(parts)


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dated more than a day before an earlier line of the same export, by lateness band."""
    chunks = max(1, spark.sparkContext.defaultParallelism)
    parts = []
    for name in ("badges", "comments", "post_history", "votes"):
        spec = SPECS[name]
        column = spec.date_column
        parse = parse_date_text if spec.column(column).kind == DATE else parse_datetime_text
        lines = distinct_lines(read_raw(spark, source_dir, name)).select(
            "line_no", parse(F.col(column)).alias("_time"))
        late = late_lines(lines, "_time", chunks)
        parts.append(late.select(F.lit(name).alias("table_name"), lateness_band(F.col("lateness_days")).alias("band")))
    return _union_all(parts).groupBy("table_name", "band").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def cascade_delete_users(spark: SparkSession, source_dir: str, at_or_below: int = DELETE_AT_OR_BELOW) -> DataFrame:
    """Deletes users with reputation at or below ``at_or_below`` and everything that references them.

    The six tables after deletion are written to a new store; the loaded
    tables stay as they were.  Returns rows before, deleted and after per table.
    """
    loaded_store = new_store(spark, "cascade-before")
    loaded = load_tables(spark, source_dir, loaded_store)
    doomed = loaded["members"].where(F.col("reputation") <= at_or_below).select("uid")
    specs = {s.name: s for s in LOAD_ORDER}
    survivors = cascade_delete(loaded, specs, "members", doomed)
    after_store = new_store(spark, "cascade-after")
    after = {name: after_store.replace(name, df, specs[name].key) for name, df in survivors.items()}
    before_counts = _union_all([loaded[n].select(F.lit(n).alias("table_name")) for n in ALL_TABLES]) \
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_before"))
    after_counts = _union_all([after[n].select(F.lit(n).alias("table_name")) for n in ALL_TABLES]) \
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_after"))
    joined = before_counts.join(after_counts, on="table_name", how="left").withColumn(
        "rows_after", F.coalesce("rows_after", F.lit(0)))
    return joined.select(
        "table_name",
        F.col("rows_before").cast("bigint"),
        (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("rows_deleted"),
        F.col("rows_after").cast("bigint"),
    )


def reload_adds_nothing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the six tables twice into one store and counts what the second run added or changed."""
    store = new_store(spark, "reload")
    first = load_tables(spark, source_dir, store)
    snapshot = {name: store.scratch(f"snapshot_{name}", df) for name, df in first.items()}
    second = load_tables(spark, source_dir, store)
    rows = []
    for name in ALL_TABLES:
        key = SPECS[name].key
        # Long texts are compared by their digests.
        values = [F.sha2(c.name, 256).alias(c.name) if c.kind == TEXT and not c.max_length else c.name
                  for c in SPECS[name].columns]
        before, after = snapshot[name].select(*values), second[name].select(*values)
        changed = after.join(before.select(key), on=key, how="left_semi").exceptAll(before)
        rows.append((name, snapshot[name].count(), second[name].count(), changed.count()))
    return spark.createDataFrame(
        rows, "table_name string, rows_after_first bigint, rows_after_second bigint, changed_rows bigint")


def approx_distinct_commenters_per_post(spark: SparkSession, source_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct commenters per post from raw comments (HyperLogLog++, map-side merged)."""
    comments = read_raw(spark, source_dir, "comments").where(F.col("post_id").isNotNull())
    return comments.groupBy("post_id").agg(
        F.approx_count_distinct("user_info_id", rsd).cast("bigint").alias("approx_commenters"))


def reputation_quantiles_approx(spark: SparkSession, source_dir: str, percentiles=PERCENTILES) -> DataFrame:
    """Approximate reputation percentiles of loaded users (Greenwald-Khanna summaries, merged)."""
    store = new_store(spark, "reputation-quantiles")
    users = load_tables(spark, source_dir, store, ["members"])["members"]
    values = users.agg(F.percentile_approx("reputation", list(percentiles), 10000).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]).alias("p"), F.col("q").alias("value"))
    return values.select(F.explode(pairs).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").cast("int").alias("value"))


def approx_daily_active_users(spark: SparkSession, source_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct users acting per day across loaded posts, comments and revisions."""
    store = new_store(spark, "daily-active")
    t = load_tables(spark, source_dir, store, ["posts", "comments", "post_history"])
    acts = _union_all([
        t["posts"].select(F.col("owner_user_id").alias("user_id"), "creation_date"),
        t["comments"].select(F.col("user_info_id").alias("user_id"), "creation_date"),
        t["post_history"].select(F.col("user_info_id").alias("user_id"), "creation_date"),
    ]).where(F.col("creation_date").isNotNull())
    return acts.groupBy(F.to_date("creation_date").alias("activity_day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

def _lines_cte(table: str) -> str:
    return f"{table}_d AS (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY line_no) = 1)"


def _orphans_sql(table: str, column: str, parent: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(count(*) AS BIGINT) AS n_orphan_lines, CAST(count(DISTINCT v) AS BIGINT) AS n_orphan_values "
            f"FROM (SELECT coalesce({column}, 0) AS v FROM {table}_d) WHERE v NOT IN (SELECT {key} FROM {parent})")


ORPHAN_COUNTS_SQL = LOADED_TABLES_SQL.rstrip() + ",\n" + ",\n".join(
    _lines_cte(t) for t in ("posts", "badges", "comments", "post_history", "votes")) + "\n" + "\nUNION ALL ".join([
        _orphans_sql("posts", "owner_user_id", "members_l", "uid"),
        _orphans_sql("badges", "user_info_id", "members_l", "uid"),
        _orphans_sql("comments", "post_id", "posts_l", "pid"),
        _orphans_sql("comments", "user_info_id", "members_l", "uid"),
        _orphans_sql("post_history", "post_id", "posts_l", "pid"),
        _orphans_sql("post_history", "user_info_id", "members_l", "uid"),
        _orphans_sql("votes", "post_id", "posts_l", "pid"),
    ])

_DUP_COLUMNS = {
    "members": ("uid", "reputation, display_name, age, creation_date, last_access_date, website_url, location, about_me"),
    "posts": ("pid", "creation_date, body, owner_user_id, las_activity_date"),
    "badges": ("bid", "user_info_id, name, date"),
    "comments": ("cid", "post_id, score, creation_date, user_info_id"),
    "post_history": ("hid", "post_history_type_id, post_id, creation_date, user_info_id, text, comment"),
    "votes": ("vid", "post_id, vote_type_id, creation_date, user_info_id, bounty_amount"),
    "question_posts": ("id", "title, tags, creation_date"),
}

DUPLICATE_KEY_REPORT_SQL = "WITH " + ",\n".join(_lines_cte(t) for t in _DUP_COLUMNS) + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS n_lines, "
    f"CAST(min(line_no) AS BIGINT) AS first_line, count(DISTINCT ({k}, {cols})) > 1 AS conflicting "
    f"FROM {t}_d GROUP BY {k} HAVING count(*) >= 2"
    for t, (k, cols) in _DUP_COLUMNS.items())

CASCADE_DELETE_USERS_SQL = LOADED_TABLES_SQL.rstrip() + f""",
gone_users AS (SELECT uid FROM members_l WHERE reputation <= {DELETE_AT_OR_BELOW}),
gone_posts AS (SELECT pid FROM posts_l WHERE owner_user_id IN (SELECT uid FROM gone_users)),
counts AS (
  SELECT 'members' AS table_name, (SELECT count(*) FROM members_l) AS b,
         (SELECT count(*) FROM members_l WHERE uid NOT IN (SELECT uid FROM gone_users)) AS a
  UNION ALL SELECT 'posts', (SELECT count(*) FROM posts_l),
         (SELECT count(*) FROM posts_l WHERE pid NOT IN (SELECT pid FROM gone_posts))
  UNION ALL SELECT 'badges', (SELECT count(*) FROM badges_l),
         (SELECT count(*) FROM badges_l WHERE user_info_id NOT IN (SELECT uid FROM gone_users))
  UNION ALL SELECT 'comments', (SELECT count(*) FROM comments_l),
         (SELECT count(*) FROM comments_l WHERE user_info_id NOT IN (SELECT uid FROM gone_users)
                                           AND post_id NOT IN (SELECT pid FROM gone_posts))
  UNION ALL SELECT 'post_history', (SELECT count(*) FROM post_history_l),
         (SELECT count(*) FROM post_history_l WHERE user_info_id NOT IN (SELECT uid FROM gone_users)
                                               AND post_id NOT IN (SELECT pid FROM gone_posts))
  UNION ALL SELECT 'votes', (SELECT count(*) FROM votes_l),
         (SELECT count(*) FROM votes_l WHERE post_id NOT IN (SELECT pid FROM gone_posts)))
SELECT table_name, CAST(b AS BIGINT) AS rows_before, CAST(b - a AS BIGINT) AS rows_deleted,
       CAST(a AS BIGINT) AS rows_after FROM counts"""

RELOAD_ADDS_NOTHING_SQL = LOADED_TABLES_SQL.rstrip() + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_after_first, "
    f"CAST(count(*) AS BIGINT) AS rows_after_second, CAST(0 AS BIGINT) AS changed_rows FROM {t}_l"
    for t in ALL_TABLES)

_DT = "DATETIME"
_D = "DATE"
# Raw columns checked by the invalid-values report: (table, column, kinds, date layout).
_CHECKS = (
    ("members", "reputation", ("null_required",), None),
    ("members", "display_name", ("empty", "null_required", "too_long"), None),
    ("members", "age", ("empty", "bad_integer"), None),
    ("members", "creation_date", ("empty", "bad_date"), _DT),
    ("members", "last_access_date", ("empty", "bad_date"), _DT),
    ("members", "website_url", ("empty", "too_long"), None),
    ("members", "location", ("empty", "too_long"), None),
    ("members", "about_me", ("empty",), None),
    ("posts", "creation_date", ("empty", "bad_date"), _DT),
    ("posts", "body", ("empty", "null_required"), None),
    ("posts", "owner_user_id", ("null_required",), None),
    ("posts", "las_activity_date", ("empty", "bad_date"), _DT),
    ("badges", "user_info_id", ("null_required",), None),
    ("badges", "name", ("empty", "null_required", "too_long"), None),
    ("badges", "date", ("empty", "bad_date"), _DT),
    ("comments", "post_id", ("null_required",), None),
    ("comments", "score", ("null_required",), None),
    ("comments", "creation_date", ("empty", "bad_date"), _DT),
    ("comments", "user_info_id", ("null_required",), None),
    ("post_history", "post_history_type_id", ("null_required",), None),
    ("post_history", "post_id", ("null_required",), None),
    ("post_history", "creation_date", ("empty", "bad_date"), _DT),
    ("post_history", "user_info_id", ("null_required",), None),
    ("post_history", "text", ("empty",), None),
    ("post_history", "comment", ("empty",), None),
    ("votes", "post_id", ("null_required",), None),
    ("votes", "vote_type_id", ("null_required",), None),
    ("votes", "creation_date", ("empty", "bad_date"), _D),
    ("question_posts", "title", ("empty",), None),
    ("question_posts", "tags", ("empty",), None),
    ("question_posts", "creation_date", ("empty", "bad_date"), _DT),
)


def _check_sql(column: str, kind: str, layout: str | None, text: bool) -> str:
    from qamine.plans.loading import _age_sql, _date_sql, _datetime_sql
    present = f"({column} IS NOT NULL AND {column} <> '')"
    if kind == "empty":
        return f"{column} = ''"
    if kind == "null_required":
        return f"({column} IS NULL OR {column} = '')" if text else f"{column} IS NULL"
    if kind == "too_long":
        return f"length({column}) > 255"
    if kind == "bad_integer":
        return f"{present} AND ({_age_sql(column)}) IS NULL"
    if kind == "bad_date":
        parsed = _datetime_sql(column) if layout == _DT else _date_sql(column)
        return f"{present} AND ({parsed}) IS NULL"
    raise ValueError(kind)


_NUMERIC = {("members", "reputation"), ("posts", "owner_user_id"), ("badges", "user_info_id"),
            ("comments", "post_id"), ("comments", "score"), ("comments", "user_info_id"),
            ("post_history", "post_history_type_id"), ("post_history", "post_id"),
            ("post_history", "user_info_id"), ("votes", "post_id"), ("votes", "vote_type_id")}

INVALID_VALUES_REPORT_SQL = "WITH " + ",\n".join(
    _lines_cte(t) for t in ("members", "posts", "badges", "comments", "post_history", "votes", "question_posts")
) + "\nSELECT * FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{k}' AS kind, "
    f"CAST(count(*) FILTER (WHERE {_check_sql(c, k, layout, (t, c) not in _NUMERIC)}) AS BIGINT) AS n FROM {t}_d"
    for t, c, kinds, layout in _CHECKS for k in kinds
) + "\n) WHERE n > 0"


def _late_sql(table: str, column: str, layout: str) -> str:
    from qamine.plans.loading import _date_sql, _datetime_sql
    parsed = f"CAST(({_date_sql(column)}) AS TIMESTAMP)" if layout == _D else _datetime_sql(column)
    return f"""
  SELECT '{table}' AS table_name, date_diff('microsecond', t, prev) AS gap FROM (
    SELECT t, max(t) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM (SELECT line_no, {parsed} AS t FROM {table}_d) WHERE t IS NOT NULL)"""


LATE_ROWS_REPORT_SQL = "WITH " + ",\n".join(
    _lines_cte(t) for t in ("badges", "comments", "post_history", "votes")
) + ",\ngaps AS (" + "\n  UNION ALL".join([
    _late_sql("badges", "date", _DT), _late_sql("comments", "creation_date", _DT),
    _late_sql("post_history", "creation_date", _DT), _late_sql("votes", "creation_date", _D),
]) + """),
late AS (SELECT table_name, CAST(floor(gap / 86400000000) AS BIGINT) AS days FROM gaps WHERE gap > 86400000000)
SELECT table_name,
       CASE WHEN days <= 7 THEN '1-7' WHEN days <= 30 THEN '8-30' WHEN days <= 365 THEN '31-365' ELSE '>365' END
         AS band,
       CAST(count(*) AS BIGINT) AS n
FROM late GROUP BY 1, 2"""
