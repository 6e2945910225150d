"""Activity jobs over the loaded tables: feature matrices, per-post counts, boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qamine.operators.activity import (
    ACTIVITY_SOURCES,
    FEATURES_3,
    FEATURES_5,
    LABEL_REPUTATION,
    MIN_REPUTATION,
    activity_matrix,
    activity_view_sql,
    count_by,
    with_label,
)
from qamine.plans.loading import ALL_TABLES, LOADED_TABLES_SQL, load_tables, new_store
from qamine.sources.tables import TableStore


def matrix_view(store: TableStore, view: str, features, min_reputation=MIN_REPUTATION) -> DataFrame:
    """Defines the activity matrix as a named view over the store's loaded tables."""
    return store.create_view(view, activity_view_sql(features, min_reputation))


def activity_matrix_3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users above 110 reputation with their posts, comments and badges (0 when none)."""
    store = new_store(spark, "activity-matrix-3")
    load_tables(spark, source_dir, store, ["members", "posts", "comments", "badges"])
    return matrix_view(store, "reput_stat_matrix", FEATURES_3)


def activity_matrix_5(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users above 110 reputation with five activity counts (0 when none)."""
    store = new_store(spark, "activity-matrix-5")
    load_tables(spark, source_dir, store)
    return matrix_view(store, "reput_stat_matrix2", FEATURES_5)


def user_activity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five activity counts for every loaded user, whatever the reputation."""
    store = new_store(spark, "user-activity")
    load_tables(spark, source_dir, store)
    return matrix_view(store, "user_activity", FEATURES_5, min_reputation=None)


def label_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per side of the 180 reputation label among the training users (above 110)."""
    store = new_store(spark, "label-balance")
    users = load_tables(spark, source_dir, store, ["members"])["members"]
    training = with_label(users.where(F.col("reputation") > MIN_REPUTATION))
    counts = training.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    labels = spark.range(2).select(F.col("id").cast("int").alias("label"))
    both = labels.join(counts, on="label", how="left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy())
    return both.select(
        "label", "n",
        F.when(total > 0, F.col("n") / total).otherwise(F.lit(0.0)).cast("double").alias("share"),
    )


def activity_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and maximum of each activity count per reputation class."""
    matrix = with_label(activity_matrix_5(spark, source_dir))
    long = matrix.unpivot(["user_id", "label"], list(FEATURES_5), "feature", "value")
    return long.groupBy("label", "feature").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("value").cast("double").alias("mean_value"),
        F.max("value").cast("bigint").alias("max_value"),
    )


def post_engagement_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loaded post: comments, revision events, votes, up votes and down votes."""
    store = new_store(spark, "post-engagement")
    t = load_tables(spark, source_dir, store)
    votes = t["votes"].where(F.col("post_id").isNotNull()).groupBy(F.col("post_id").alias("pid")).agg(
        F.count(F.lit(1)).alias("num_votes"),
        F.count_if(F.col("vote_type_id") == 2).alias("up_votes"),
        F.count_if(F.col("vote_type_id") == 3).alias("down_votes"),
    )
    out = (
        t["posts"].select("pid", "owner_user_id")
        .join(count_by(t["comments"], "post_id", "num_comments", key="pid"), on="pid", how="left")
        .join(count_by(t["post_history"], "post_id", "num_post_histories", key="pid"), on="pid", how="left")
        .join(votes, on="pid", how="left")
    )
    counts = ["num_comments", "num_post_histories", "num_votes", "up_votes", "down_votes"]
    return out.select(
        "pid", "owner_user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def _ranked(df: DataFrame, order, limit: int) -> DataFrame:
    """The first ``limit`` rows by ``order`` with ``rank_no`` 1..limit.

    ``orderBy().limit()`` plans a per-partition top-k merged on one task, so
    only ``limit`` rows per partition ever move; the numbering window then runs
    over at most ``limit`` rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_posts_by_votes(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    """The ``limit`` loaded posts with the most accepted votes; ties by smaller pid."""
    store = new_store(spark, "top-posts")
    t = load_tables(spark, source_dir, store, ["posts", "votes"])
    counts = count_by(t["votes"], "post_id", "num_votes", key="pid")
    posts = t["posts"].select("pid").join(counts, on="pid", how="left").select(
        "pid", F.coalesce("num_votes", F.lit(0)).cast("bigint").alias("num_votes"))
    ranked = _ranked(posts, [F.col("num_votes").desc(), F.col("pid").asc()], limit)
    return ranked.select("rank_no", "pid", "num_votes")


def top_users_by_activity(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    """The ``limit`` loaded users with the most posts plus comments; ties by smaller id."""
    store = new_store(spark, "top-users")
    t = load_tables(spark, source_dir, store, ["members", "posts", "comments"])
    sources = {name: (t[ACTIVITY_SOURCES[name][0]], ACTIVITY_SOURCES[name][1])
               for name in ("num_posts", "num_comments")}
    users = activity_matrix(t["members"], sources, min_reputation=None)
    scored = users.select("user_id", "reputation",
                          (F.col("num_posts") + F.col("num_comments")).alias("activity"))
    ranked = _ranked(scored, [F.col("activity").desc(), F.col("user_id").asc()], limit)
    return ranked.select("rank_no", "user_id", "reputation", "activity")


def vote_counts_by_voter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted votes per voter id, one row for the anonymous NULL group; is_user marks real users."""
    store = new_store(spark, "votes-by-voter")
    t = load_tables(spark, source_dir, store, ["members", "votes"])
    counts = t["votes"].groupBy("user_info_id").agg(F.count(F.lit(1)).alias("n_votes"))
    users = t["members"].select(F.col("uid").alias("user_info_id"), F.lit(True).alias("is_user"))
    return counts.join(users, on="user_info_id", how="left").select(
        "user_info_id",
        F.col("n_votes").cast("bigint"),
        F.coalesce("is_user", F.lit(False)).alias("is_user"),
    )


# Activity count name -> the loaded column dating each counted row.
ACTIVITY_DATES = {
    "num_posts": "creation_date",
    "num_comments": "creation_date",
    "num_badges": "date",
    "num_post_histories": "creation_date",
    "num_votes": "creation_date",
}


def activity_matrix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five activity counts per training user (above 110 reputation) and calendar year.

    One row per user and year in which the user has at least one counted
    row; ``year`` is NULL for rows whose date is unknown, so summing a user's
    rows over the years gives that user's activity matrix counts.  All five
    tables are stacked as ``(user, year, count name)`` and counted in one
    aggregate, partially combined before its single shuffle; only then are
    the users joined, one row per (user, year).
    """
    store = new_store(spark, "activity-by-year")
    t = load_tables(spark, source_dir, store)
    events = None
    for name in FEATURES_5:
        table, column = ACTIVITY_SOURCES[name]
        part = t[table].where(F.col(column).isNotNull()).select(
            F.col(column).alias("user_id"),
            F.year(ACTIVITY_DATES[name]).alias("year"),
            F.lit(name).alias("activity"),
        )
        events = part if events is None else events.unionByName(part)
    counts = events.groupBy("user_id", "year").agg(
        *[F.count_if(F.col("activity") == name).cast("bigint").alias(name) for name in FEATURES_5])
    users = t["members"].where(F.col("reputation") > MIN_REPUTATION).select(
        F.col("uid").alias("user_id"), "reputation")
    return counts.join(users, on="user_id").select(
        "user_id", F.col("year").cast("int").alias("year"), "reputation", *FEATURES_5)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.
# ---------------------------------------------------------------------------

_COUNT_SOURCES = {
    "num_posts": ("posts_l", "owner_user_id"),
    "num_comments": ("comments_l", "user_info_id"),
    "num_badges": ("badges_l", "user_info_id"),
    "num_post_histories": ("post_history_l", "user_info_id"),
    "num_votes": ("votes_l", "user_info_id"),
}


def _matrix_sql(features, where: str = "WHERE u.reputation > 110") -> str:
    cols = ", ".join(
        f"CAST(coalesce((SELECT count(*) FROM {t} c WHERE c.{k} = u.uid), 0) AS BIGINT) AS {f}"
        for f, (t, k) in _COUNT_SOURCES.items() if f in features)
    return f"SELECT u.uid AS user_id, u.reputation, {cols} FROM members_l u {where}"


ACTIVITY_MATRIX_3_SQL = LOADED_TABLES_SQL + _matrix_sql(FEATURES_3)
ACTIVITY_MATRIX_5_SQL = LOADED_TABLES_SQL + _matrix_sql(FEATURES_5)
USER_ACTIVITY_COUNTS_SQL = LOADED_TABLES_SQL + _matrix_sql(FEATURES_5, where="")
LABEL_BALANCE_SQL = LOADED_TABLES_SQL + """
SELECT CAST(l.label AS INTEGER) AS label, CAST(count(u.uid) AS BIGINT) AS n,
       CAST(count(u.uid) AS DOUBLE) / nullif((SELECT count(*) FROM members_l WHERE reputation > 110), 0) AS share
FROM (SELECT unnest([0, 1]) AS label) l
LEFT JOIN members_l u ON u.reputation > 110 AND (CASE WHEN u.reputation > 180 THEN 1 ELSE 0 END) = l.label
GROUP BY l.label"""
ACTIVITY_BY_LABEL_SQL = LOADED_TABLES_SQL.rstrip() + ",\nm AS (" + _matrix_sql(FEATURES_5) + """),
long AS (
  SELECT CASE WHEN reputation > 180 THEN 1 ELSE 0 END AS label, feature, value
  FROM m UNPIVOT (value FOR feature IN (num_posts, num_comments, num_badges, num_post_histories, num_votes)))
SELECT CAST(label AS INTEGER) AS label, feature, CAST(count(*) AS BIGINT) AS users,
       CAST(avg(value) AS DOUBLE) AS mean_value, CAST(max(value) AS BIGINT) AS max_value
FROM long GROUP BY label, feature"""
POST_ENGAGEMENT_COUNTS_SQL = LOADED_TABLES_SQL + """
SELECT p.pid, p.owner_user_id,
  CAST((SELECT count(*) FROM comments_l c WHERE c.post_id = p.pid) AS BIGINT) AS num_comments,
  CAST((SELECT count(*) FROM post_history_l h WHERE h.post_id = p.pid) AS BIGINT) AS num_post_histories,
  CAST((SELECT count(*) FROM votes_l v WHERE v.post_id = p.pid) AS BIGINT) AS num_votes,
  CAST((SELECT count(*) FROM votes_l v WHERE v.post_id = p.pid AND v.vote_type_id = 2) AS BIGINT) AS up_votes,
  CAST((SELECT count(*) FROM votes_l v WHERE v.post_id = p.pid AND v.vote_type_id = 3) AS BIGINT) AS down_votes
FROM posts_l p"""
TOP_POSTS_BY_VOTES_SQL = LOADED_TABLES_SQL.rstrip() + """,
c AS (SELECT p.pid, CAST((SELECT count(*) FROM votes_l v WHERE v.post_id = p.pid) AS BIGINT) AS num_votes
      FROM posts_l p)
SELECT CAST(row_number() OVER (ORDER BY num_votes DESC, pid) AS INTEGER) AS rank_no, pid, num_votes
FROM c ORDER BY rank_no LIMIT 10"""
TOP_USERS_BY_ACTIVITY_SQL = LOADED_TABLES_SQL.rstrip() + ",\nm AS (" + _matrix_sql(FEATURES_3, where="") + """)
SELECT CAST(row_number() OVER (ORDER BY num_posts + num_comments DESC, user_id) AS INTEGER) AS rank_no,
       user_id, reputation, CAST(num_posts + num_comments AS BIGINT) AS activity
FROM m ORDER BY rank_no LIMIT 20"""
VOTE_COUNTS_BY_VOTER_SQL = LOADED_TABLES_SQL + """
SELECT v.user_info_id, CAST(count(*) AS BIGINT) AS n_votes,
       coalesce(v.user_info_id IN (SELECT uid FROM members_l), false) AS is_user
FROM votes_l v GROUP BY v.user_info_id"""
ACTIVITY_MATRIX_BY_YEAR_SQL = LOADED_TABLES_SQL.rstrip() + """,
ev AS (
  SELECT owner_user_id AS user_id, year(creation_date) AS yr, 1 AS p, 0 AS c, 0 AS b, 0 AS h, 0 AS v
  FROM posts_l WHERE owner_user_id IS NOT NULL
  UNION ALL SELECT user_info_id, year(creation_date), 0, 1, 0, 0, 0 FROM comments_l WHERE user_info_id IS NOT NULL
  UNION ALL SELECT user_info_id, year(date), 0, 0, 1, 0, 0 FROM badges_l WHERE user_info_id IS NOT NULL
  UNION ALL SELECT user_info_id, year(creation_date), 0, 0, 0, 1, 0 FROM post_history_l WHERE user_info_id IS NOT NULL
  UNION ALL SELECT user_info_id, year(creation_date), 0, 0, 0, 0, 1 FROM votes_l WHERE user_info_id IS NOT NULL)
SELECT u.uid AS user_id, CAST(e.yr AS INTEGER) AS year, u.reputation,
       CAST(sum(e.p) AS BIGINT) AS num_posts, CAST(sum(e.c) AS BIGINT) AS num_comments,
       CAST(sum(e.b) AS BIGINT) AS num_badges, CAST(sum(e.h) AS BIGINT) AS num_post_histories,
       CAST(sum(e.v) AS BIGINT) AS num_votes
FROM ev e JOIN members_l u ON u.uid = e.user_id
WHERE u.reputation > 110
GROUP BY u.uid, e.yr, u.reputation"""
