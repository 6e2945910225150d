"""Every query that has reference SQL is compared with DuckDB over the same Parquet tables."""

import pytest

import oracle
from qamine.plans import activity, loading, quality, tags

CASES = [
    (loading, "load_members"), (loading, "load_posts"), (loading, "load_badges"), (loading, "load_comments"),
    (loading, "load_post_history"), (loading, "load_votes"), (loading, "load_rejects"), (loading, "load_summary"),
    (quality, "reload_adds_nothing"), (quality, "cascade_delete_users"), (quality, "invalid_values_report"),
    (quality, "duplicate_key_report"), (quality, "orphan_counts"), (quality, "late_rows_report"),
    (activity, "activity_matrix_3"), (activity, "activity_matrix_5"), (activity, "activity_matrix_by_year"), (activity, "user_activity_counts"),
    (activity, "label_balance"), (activity, "activity_by_label"), (activity, "post_engagement_counts"),
    (activity, "top_posts_by_votes"), (activity, "top_users_by_activity"), (activity, "vote_counts_by_voter"),
    (tags, "tag_vocabulary"), (tags, "question_baskets"), (tags, "tag_frequency"), (tags, "frequent_tag_itemsets"),
    (tags, "tag_association"), (tags, "tag_association_full_vocabulary"), (tags, "top_rules_by_lift"),
    (tags, "association_support_sweep"), (tags, "questions_with_tag"), (tags, "tag_matrix_long"),
    (tags, "tag_baskets_table_replace"), (tags, "tag_pair_counts"), (tags, "unknown_tags"), (tags, "user_tag_profiles"),
]


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, data_root, module, name, scale):
    source = f"{data_root}/{scale}"
    df = getattr(module, name)(spark, source)
    n = oracle.assert_same(df, getattr(module, name.upper() + "_SQL"), source)
    assert n > 0


def test_yearly_counts_add_up_to_the_matrix(spark, data_root):
    from pyspark.sql import functions as F
    source = f"{data_root}/sf0.01"
    yearly = activity.activity_matrix_by_year(spark, source)
    counts = list(activity.FEATURES_5)
    summed = yearly.groupBy("user_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
    matrix = activity.activity_matrix_5(spark, source)
    active = matrix.where(sum(F.col(c) for c in counts) > 0).select("user_id", *counts)
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, active.collect()))
    assert yearly.where(F.col("year").isNotNull()).count() > 0
