"""Approximate statistics against exact values computed by DuckDB."""

import oracle
from qamine.plans import loading, quality, tags


def test_distinct_commenters_within_bounds(spark, data_root):
    src = f"{data_root}/sf0.01"
    got = {r["post_id"]: r["approx_commenters"] for r in quality.approx_distinct_commenters_per_post(spark, src).collect()}
    _, exact = oracle.duckdb_rows(
        "SELECT post_id, count(DISTINCT user_info_id) FROM comments WHERE post_id IS NOT NULL GROUP BY post_id", src)
    exact = dict(exact)
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= max(1, 0.05 * v) for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= max(2, 0.15 * v) for k, v in exact.items())


def test_daily_active_users_within_bounds(spark, data_root):
    src = f"{data_root}/sf0.01"
    got = {r["activity_day"]: r["approx_users"] for r in quality.approx_daily_active_users(spark, src).collect()}
    sql = loading.LOADED_TABLES_SQL + """
    SELECT CAST(creation_date AS DATE) AS d, count(DISTINCT u) FROM (
      SELECT owner_user_id AS u, creation_date FROM posts_l UNION ALL
      SELECT user_info_id, creation_date FROM comments_l UNION ALL
      SELECT user_info_id, creation_date FROM post_history_l) WHERE creation_date IS NOT NULL GROUP BY 1"""
    exact = dict(oracle.duckdb_rows(sql, src)[1])
    assert set(got) == set(exact)
    assert sum(abs(got[k] - v) <= max(1, 0.05 * v) for k, v in exact.items()) >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= max(2, 0.15 * v) for k, v in exact.items())


def test_reputation_quantiles_within_rank_bounds(spark, data_root):
    src = f"{data_root}/sf0.01"
    _, loaded = oracle.duckdb_rows("SELECT reputation FROM (" + loading.LOAD_MEMBERS_SQL + ")", src)
    values = sorted(r[0] for r in loaded)
    n = len(values)
    for r in quality.reputation_quantiles_approx(spark, src).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and any(abs(k - r["p"] * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_hitters_within_bounds(spark, data_root):
    src = f"{data_root}/sf0.01"
    got = {r["tag"]: r["approx_n"] for r in tags.approx_tag_heavy_hitters(spark, src).collect()}
    _, exact_rows = oracle.duckdb_rows(tags._PARSED_TAGS_SQL + " SELECT tag, count(*) FROM line_tags GROUP BY tag", src)
    exact = dict(exact_rows)
    n = oracle.duckdb_rows("SELECT count(DISTINCT line_no) FROM question_posts", src)[1][0][0]
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.005 * n:
            assert t not in got
    assert all(abs(got[t] - exact[t]) <= 0.002 * n for t in got)
