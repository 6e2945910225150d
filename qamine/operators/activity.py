"""Per-user activity counts: the feature matrix the reputation trees train on.

Each source table is aggregated to one row per user *before* it is joined to
the users, so the joins never multiply rows and every child table is shuffled
once, after map-side partial counting.  A very active user (or the anonymous
NULL group of votes) therefore costs one partial row per map task, not one
task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Activity count name -> (table, column holding the acting user).
ACTIVITY_SOURCES: dict[str, tuple[str, str]] = {
    "num_posts": ("posts", "owner_user_id"),
    "num_comments": ("comments", "user_info_id"),
    "num_badges": ("badges", "user_info_id"),
    "num_post_histories": ("post_history", "user_info_id"),
    "num_votes": ("votes", "user_info_id"),
}

FEATURES_3 = ("num_posts", "num_comments", "num_badges")
FEATURES_5 = FEATURES_3 + ("num_post_histories", "num_votes")

# Reputation above which a user enters the training data, and above which the label is 1.
MIN_REPUTATION = 110
LABEL_REPUTATION = 180


def count_by(df: DataFrame, column: str, name: str, key: str = "user_id") -> DataFrame:
    """``COUNT(*)`` per value of ``column``, as ``(key, name)``; NULL values are not counted."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(key))
        .agg(F.count(F.lit(1)).alias(name))
    )


def activity_matrix(users: DataFrame, sources: Mapping[str, tuple[DataFrame, str]],
                    min_reputation: int | None = MIN_REPUTATION,
                    user_key: str = "uid") -> DataFrame:
    """One row per user (reputation above ``min_reputation`` unless None) with zero-filled counts.

    ``sources`` maps a count name to ``(rows, user column)``.
    """
    base = users.select(F.col(user_key).alias("user_id"), "reputation")
    if min_reputation is not None:
        base = base.where(F.col("reputation") > min_reputation)
    out = base
    for name, (rows, column) in sources.items():
        out = out.join(count_by(rows, column, name), on="user_id", how="left")
    fills = {name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") for name in sources}
    return out.withColumns(fills).select("user_id", "reputation", *sources)


def activity_view_sql(features: Sequence[str], min_reputation: int | None = MIN_REPUTATION) -> str:
    """Spark SQL text of the activity matrix over a database's loaded tables.

    ``{db}`` stands for the database; counts are aggregated in derived tables
    and left-joined to the users, then NULL counts become 0.
    """
    where = f" WHERE reputation > {int(min_reputation)}" if min_reputation is not None else ""
    selects = ["u.uid AS user_id", "u.reputation"]
    joins = []
    for i, name in enumerate(features):
        table, column = ACTIVITY_SOURCES[name]
        selects.append(f"CAST(coalesce(c{i}.n, 0) AS BIGINT) AS {name}")
        joins.append(
            f"LEFT JOIN (SELECT {column} AS user_id, count(*) AS n FROM {{db}}.{table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column}) c{i} ON c{i}.user_id = u.uid"
        )
    return (
        f"SELECT {', '.join(selects)} "
        f"FROM (SELECT uid, reputation FROM {{db}}.members{where}) u "
        + " ".join(joins)
    )


def with_label(df: DataFrame, column: str = "reputation", above: int = LABEL_REPUTATION,
               name: str = "label") -> DataFrame:
    """1 when ``column`` is strictly above ``above``, else 0."""
    return df.withColumn(name, (F.col(column) > above).cast("int"))
