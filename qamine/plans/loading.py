"""Load jobs: raw export tables into typed, constraint-checked stored tables.

Tables load parents first (members, posts, then badges, comments,
post_history, votes).  Each accepted table is written to the store and read
back before its children check against it, so foreign-key checks run against
accepted rows only and every load starts from a short lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamine.operators.loading import (
    DUPLICATE_KEY,
    MISSING_PARENT,
    accepted_rows,
    checked_lines,
    rejected_lines,
    winning_rows,
)
from qamine.schema import LOAD_ORDER, SPECS, required_parents
from qamine.session import new_run_dir, read_raw
from qamine.sources.tables import TableStore

ALL_TABLES = tuple(s.name for s in LOAD_ORDER)


def new_store(spark: SparkSession, label: str) -> TableStore:
    """An empty store in a fresh folder below the shared folder."""
    return TableStore(spark, new_run_dir(spark, label))


def load_tables(spark: SparkSession, source_dir: str, store: TableStore,
                names: Sequence[str] = ALL_TABLES, on_error: str = "null") -> dict[str, DataFrame]:
    """Loads ``names`` and every parent they need into ``store``, parents first.

    Rows already stored win over incoming rows with the same key, so running
    the load again adds nothing.  Returns the stored tables by name.
    """
    loaded: dict[str, DataFrame] = {}
    for spec in required_parents(list(names)):
        raw = read_raw(spark, source_dir, spec.name)
        parents = {p: loaded[p] for p in spec.parents}
        loaded[spec.name] = store.append(spec.name, accepted_rows(raw, spec, parents, on_error, store), spec.key)
    return loaded


def load_batch(store: TableStore, batch: dict[str, DataFrame], label: str = "batch",
               on_error: str = "null") -> dict[str, DataFrame]:
    """Inserts one batch of raw rows per table into ``store``; stored rows win.

    ``batch`` maps table names to raw rows.  Tables are processed parents
    first; foreign keys are checked against everything stored so far.
    Returns the rows each table actually gained.
    """
    inserted: dict[str, DataFrame] = {}
    for spec in LOAD_ORDER:
        if spec.name not in batch:
            continue
        parents = {p: store.read(p) for p in spec.parents}
        accepted = accepted_rows(batch[spec.name], spec, parents, on_error=on_error)
        inserted[spec.name] = store.insert_new(spec.name, accepted, spec.key, label)
    return inserted


def load_delivery(store: TableStore, batch: dict[str, DataFrame], number: int) -> None:
    """Loads one of several deliveries; lines whose parent hasn't arrived wait for the next one.

    ``batch`` maps table names to raw rows; any table may be absent.  Lines
    without a parent go to the quarantine table ``held_<name>`` as they came.
    Each delivery tries them again as if they were part of it.  Stored rows are
    never replaced.  Beside its own columns a stored table has the line's
    number, ``arrived`` (the delivery that brought it) and ``accepted`` (the
    one that stored it).

    A delivery that stopped midway can be loaded again: what it stored stays,
    and a line leaves the quarantine only after it was stored or lost its key.
    """
    for spec in LOAD_ORDER:
        held_name, order = f"held_{spec.name}", spec.order_column
        held = store.read(held_name) if store.exists(held_name) else None
        if spec.name not in batch and held is None:
            continue
        parts = [held] if held is not None else []
        if spec.name in batch:
            parts.append(batch[spec.name].withColumn("arrived", F.lit(number)))
        lines = _union_all(parts)
        checked = store.scratch(f"checked_{spec.name}_{number}", checked_lines(lines, spec, {
            p: store.read(p) if store.exists(p) else store.spark.createDataFrame([], f"{SPECS[p].key} bigint") for p in spec.parents}))
        stored = store.read(spec.name) if store.exists(spec.name) else None
        rows = winning_rows(lines, spec, checked, stored)
        if held is None:
            arrived = rows.withColumn("arrived", F.lit(number))
        else:
            earlier = held.groupBy(order).agg(F.min("arrived").alias("arrived"))
            arrived = rows.join(earlier, on=order, how="left").withColumn("arrived", F.coalesce("arrived", F.lit(number)))
        store.append(spec.name, arrived.withColumn("accepted", F.lit(number)).select(
            *dict.fromkeys([*spec.column_names, order, "arrived", "accepted"])), spec.key)
        if spec.foreign_keys:
            # Written first, so that Spark sees how few there are and leaves the texts where they lie.
            waiting = store.scratch(f"waiting_{spec.name}_{number}",
                                    checked.where(F.col("missing_column").isNotNull()).select(order).distinct())
            store.replace(held_name, lines.join(waiting, on=order, how="left_semi").select(*lines.columns))


def delivery_log(store: TableStore) -> DataFrame:
    """``(table_name, key_value, line_no, arrived, accepted)`` for every row that deliveries stored."""
    return _union_all([
        store.read(spec.name).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).cast("bigint").alias("key_value"),
            F.col(spec.order_column).cast("bigint").alias("line_no"),
            "arrived", "accepted")
        for spec in LOAD_ORDER if store.exists(spec.name)
    ])


PROGRESS_TABLE = "load_progress"


def resumable_load(spark: SparkSession, source_dir: str, store: TableStore,
                   names: Sequence[str] = ALL_TABLES, on_table_done=None) -> dict[str, DataFrame]:
    """Loads the tables parents first, recording each finished table; safe to start again.

    A table recorded as finished is skipped on restart.  An unfinished table
    (absent, or partly written when the run stopped) is written again from
    scratch, replacing whatever was there, so no row is duplicated or lost.
    ``on_table_done(name)`` is called after each table is recorded.
    """
    done: set[str] = set()
    if store.exists(PROGRESS_TABLE):
        done = {r["table_name"] for r in store.read(PROGRESS_TABLE).select("table_name").collect()}
    loaded: dict[str, DataFrame] = {}
    for spec in required_parents(list(names)):
        if spec.name not in done:
            raw = read_raw(spark, source_dir, spec.name)
            parents = {p: loaded[p] for p in spec.parents}
            store.replace(spec.name, accepted_rows(raw, spec, parents), spec.key)
            mark = spark.range(1).select(F.lit(spec.name).alias("table_name"),
                                         F.current_timestamp().alias("finished_at"))
            store.append(PROGRESS_TABLE, mark)
            if on_table_done is not None:
                on_table_done(spec.name)
        loaded[spec.name] = store.read(spec.name)
    return loaded


def load_progress(store: TableStore) -> DataFrame:
    """``(table_name, row_count, completed)`` for the six tables of a store."""
    finished = store.read(PROGRESS_TABLE).select("table_name").distinct().withColumn("completed", F.lit(True)) \
        if store.exists(PROGRESS_TABLE) else None
    counts = _union_all([
        store.read(n).select(F.lit(n).alias("table_name")) for n in ALL_TABLES if store.exists(n)
    ]).groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    if finished is None:
        return counts.withColumn("completed", F.lit(False))
    return counts.join(finished, on="table_name", how="left").select(
        "table_name", "row_count", F.coalesce("completed", F.lit(False)).alias("completed"))


def load_one(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    store = new_store(spark, f"load-{name}")
    return load_tables(spark, source_dir, store, [name])[name]


def load_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed user table: not-null defaults, 255-character limits, first line per uid wins."""
    return load_one(spark, source_dir, "members")


def load_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed posts whose owner is an accepted user; first surviving line per pid wins."""
    return load_one(spark, source_dir, "posts")


def load_badges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed badge awards of accepted users; names cut to 255 characters."""
    return load_one(spark, source_dir, "badges")


def load_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed comments on accepted posts by accepted users."""
    return load_one(spark, source_dir, "comments")


def load_post_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed revision events on accepted posts by accepted users."""
    return load_one(spark, source_dir, "post_history")


def load_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed votes on accepted posts; the voter is not checked and may be NULL."""
    return load_one(spark, source_dir, "votes")


def rejects_for(spark: SparkSession, source_dir: str, loaded: dict[str, DataFrame],
                names: Sequence[str] = ALL_TABLES) -> DataFrame:
    """Rejected lines of ``names``, checked against the accepted parents in ``loaded``."""
    parts = []
    for name in names:
        spec = SPECS[name]
        raw = read_raw(spark, source_dir, name)
        parts.append(rejected_lines(raw, spec, {p: loaded[p] for p in spec.parents}))
    return _union_all(parts)


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of every raw line the six loads reject, with the reason.

    The rejected lines are written to a quarantine table beside the loaded ones.
    """
    store = new_store(spark, "load-rejects")
    loaded = load_tables(spark, source_dir, store)
    return store.replace("quarantine", rejects_for(spark, source_dir, loaded))


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One audit row per table: raw rows, distinct lines, accepted rows, rejects by reason."""
    store = new_store(spark, "load-summary")
    loaded = load_tables(spark, source_dir, store)
    rejects = store.replace("quarantine", rejects_for(spark, source_dir, loaded))
    by_reason = rejects.groupBy("table_name").agg(
        F.count_if(F.col("reason") == MISSING_PARENT).alias("rejected_missing_parent"),
        F.count_if(F.col("reason") == DUPLICATE_KEY).alias("rejected_duplicate_key"),
    )
    raw_lines = _union_all([
        read_raw(spark, source_dir, name).select(F.lit(name).alias("table_name"), "line_no")
        for name in ALL_TABLES
    ])
    raw_stats = raw_lines.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
    )
    accepted = _union_all([
        loaded[name].select(F.lit(name).alias("table_name")) for name in ALL_TABLES
    ]).groupBy("table_name").agg(F.count(F.lit(1)).alias("accepted"))
    return (
        raw_stats.join(accepted, on="table_name", how="left")
        .join(by_reason, on="table_name", how="left")
        .select(
            "table_name",
            F.col("raw_rows").cast("bigint"),
            F.col("distinct_lines").cast("bigint"),
            F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
            F.coalesce("rejected_missing_parent", F.lit(0)).cast("bigint").alias("rejected_missing_parent"),
            F.coalesce("rejected_duplicate_key", F.lit(0)).cast("bigint").alias("rejected_duplicate_key"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the load rules, over the raw tables
# registered under their own names.  Each ``*_l`` CTE holds one table's
# accepted rows; queries over loaded tables prepend ``LOADED_TABLES_SQL``.
# ---------------------------------------------------------------------------

_CRLF = "chr(13) || chr(10)"
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _text_sql(c: str, default: str | None = None, limit: int | None = None) -> str:
    e = f"replace(nullif({c}, ''), {_CRLF}, chr(10))"
    if default is not None:
        e = f"coalesce({e}, '{default}')"
    if limit is not None:
        e = f"left({e}, {limit})"
    return e


def _datetime_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}') "
        f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g') "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y/%m/%d %-H:%M') END"
    )


def _date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def _age_sql(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END"


def _first_line(cte: str, key: str, cols: str, where: str = "") -> str:
    cond = f" WHERE {where}" if where else ""
    return (f"SELECT {cols} FROM {cte}{cond} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY line_no) = 1")


CLEANED_TABLES_SQL = f"""
members_c AS (
  SELECT uid, coalesce(reputation, 0) AS reputation,
         {_text_sql('display_name', '', 255)} AS display_name,
         {_age_sql('age')} AS age,
         {_datetime_sql('creation_date')} AS creation_date,
         {_datetime_sql('last_access_date')} AS last_access_date,
         {_text_sql('website_url', None, 255)} AS website_url,
         {_text_sql('location', None, 255)} AS location,
         {_text_sql('about_me')} AS about_me, line_no
  FROM members),
posts_c AS (
  SELECT pid, {_datetime_sql('creation_date')} AS creation_date, {_text_sql('body', '')} AS body,
         coalesce(owner_user_id, 0) AS owner_user_id,
         {_datetime_sql('las_activity_date')} AS las_activity_date, line_no
  FROM posts),
badges_c AS (
  SELECT bid, coalesce(user_info_id, 0) AS user_info_id, {_text_sql('name', '', 255)} AS name,
         {_datetime_sql('date')} AS date, line_no
  FROM badges),
comments_c AS (
  SELECT cid, coalesce(post_id, 0) AS post_id, coalesce(score, 0) AS score,
         {_datetime_sql('creation_date')} AS creation_date, coalesce(user_info_id, 0) AS user_info_id, line_no
  FROM comments),
post_history_c AS (
  SELECT hid, coalesce(post_history_type_id, 0) AS post_history_type_id, coalesce(post_id, 0) AS post_id,
         {_datetime_sql('creation_date')} AS creation_date, coalesce(user_info_id, 0) AS user_info_id,
         {_text_sql('text')} AS text, {_text_sql('comment')} AS comment, line_no
  FROM post_history),
votes_c AS (
  SELECT vid, coalesce(post_id, 0) AS post_id, coalesce(vote_type_id, 0) AS vote_type_id,
         {_date_sql('creation_date')} AS creation_date, user_info_id, bounty_amount, line_no
  FROM votes)"""

LOADED_TABLES_SQL = f"""WITH {CLEANED_TABLES_SQL},
members_l AS ({_first_line('members_c', 'uid', 'uid, reputation, display_name, age, creation_date, last_access_date, website_url, location, about_me')}),
posts_l AS ({_first_line('posts_c', 'pid', 'pid, creation_date, body, owner_user_id, las_activity_date',
                         'owner_user_id IN (SELECT uid FROM members_l)')}),
badges_l AS ({_first_line('badges_c', 'bid', 'bid, user_info_id, name, date',
                          'user_info_id IN (SELECT uid FROM members_l)')}),
comments_l AS ({_first_line('comments_c', 'cid', 'cid, post_id, score, creation_date, user_info_id',
                            'post_id IN (SELECT pid FROM posts_l) AND user_info_id IN (SELECT uid FROM members_l)')}),
post_history_l AS ({_first_line('post_history_c', 'hid', 'hid, post_history_type_id, post_id, creation_date, user_info_id, text, comment',
                                'post_id IN (SELECT pid FROM posts_l) AND user_info_id IN (SELECT uid FROM members_l)')}),
votes_l AS ({_first_line('votes_c', 'vid', 'vid, post_id, vote_type_id, creation_date, user_info_id, bounty_amount',
                         'post_id IN (SELECT pid FROM posts_l)')})
"""

LOAD_MEMBERS_SQL = LOADED_TABLES_SQL + "SELECT * FROM members_l"
LOAD_POSTS_SQL = LOADED_TABLES_SQL + "SELECT * FROM posts_l"
LOAD_BADGES_SQL = LOADED_TABLES_SQL + "SELECT * FROM badges_l"
LOAD_COMMENTS_SQL = LOADED_TABLES_SQL + "SELECT * FROM comments_l"
LOAD_POST_HISTORY_SQL = LOADED_TABLES_SQL + "SELECT * FROM post_history_l"
LOAD_VOTES_SQL = LOADED_TABLES_SQL + "SELECT * FROM votes_l"

# Per table: (key, [(foreign-key column, parent accepted CTE, parent key)] in table order).
_REJECT_RULES = {
    "members": ("uid", []),
    "posts": ("pid", [("owner_user_id", "members_l", "uid")]),
    "badges": ("bid", [("user_info_id", "members_l", "uid")]),
    "comments": ("cid", [("post_id", "posts_l", "pid"), ("user_info_id", "members_l", "uid")]),
    "post_history": ("hid", [("post_id", "posts_l", "pid"), ("user_info_id", "members_l", "uid")]),
    "votes": ("vid", [("post_id", "posts_l", "pid")]),
}


def _rejects_sql(table: str) -> str:
    key, fks = _REJECT_RULES[table]
    missing = "CAST(NULL AS VARCHAR)"
    for col, parent, pkey in reversed(fks):
        missing = f"CASE WHEN {col} NOT IN (SELECT {pkey} FROM {parent}) THEN '{col}' ELSE {missing} END"
    return f"""
  SELECT '{table}' AS table_name, line_no, key_value, reason, missing_column FROM (
    SELECT DISTINCT line_no, {key} AS key_value, 'missing_parent' AS reason, missing_column
    FROM (SELECT *, {missing} AS missing_column FROM {table}_c) WHERE missing_column IS NOT NULL
    UNION ALL
    SELECT DISTINCT line_no, key_value, 'duplicate_key', CAST(NULL AS VARCHAR)
    FROM (SELECT line_no, {key} AS key_value, min(line_no) OVER (PARTITION BY {key}) AS first_line
          FROM (SELECT *, {missing} AS missing_column FROM {table}_c) WHERE missing_column IS NULL)
    WHERE line_no > first_line)"""


LOAD_REJECTS_SQL = LOADED_TABLES_SQL.rstrip() + ",\nrejects AS (" + "\n  UNION ALL".join(
    _rejects_sql(t) for t in ALL_TABLES) + ")\nSELECT * FROM rejects"

LOAD_SUMMARY_SQL = LOADED_TABLES_SQL.rstrip() + ",\nrejects AS (" + "\n  UNION ALL".join(
    _rejects_sql(t) for t in ALL_TABLES) + "),\n" + """raw_stats AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS raw_rows, count(DISTINCT line_no) AS distinct_lines, "
    f"(SELECT count(*) FROM {t}_l) AS accepted FROM {t}" for t in ALL_TABLES) + """)
SELECT r.table_name, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(distinct_lines AS BIGINT) AS distinct_lines,
       CAST(accepted AS BIGINT) AS accepted,
       CAST((SELECT count(*) FROM rejects j WHERE j.table_name = r.table_name AND reason = 'missing_parent') AS BIGINT)
         AS rejected_missing_parent,
       CAST((SELECT count(*) FROM rejects j WHERE j.table_name = r.table_name AND reason = 'duplicate_key') AS BIGINT)
         AS rejected_duplicate_key
FROM raw_stats r"""
