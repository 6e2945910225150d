"""Association mining on a hand-built tag file: vocabulary, literal matching, all rule splits."""

import pytest
from pyspark.sql import functions as F

from qamine.functions.tags import has_tag, parse_tags
from qamine.operators import tags as T
from qamine.operators.tags import baskets, question_lines, tag_pairs, vocabulary


def test_literal_tag_matching(spark):
    df = spark.createDataFrame([("<r><regression>",), ("<c++><.net>",), (None,), ("",), ("<R>",)], "tags string")
    rows = df.select(has_tag(F.col("tags"), "r").alias("r"), has_tag(F.col("tags"), "c++").alias("cpp"),
                     has_tag(F.col("tags"), ".net").alias("net")).collect()
    assert [tuple(r) for r in rows] == [(True, False, False), (False, True, True), (False, False, False),
                                        (False, False, False), (False, False, False)]


def test_parsed_tags_and_pairs(spark):
    df = spark.createDataFrame([("<b><a><b><>",), (None,), ("<x y>",)], "tags string")
    out = df.select(parse_tags(F.col("tags")).alias("t")).select("t", tag_pairs(F.col("t")).alias("p")).collect()
    assert sorted(out[0]["t"]) == ["a", "b"]
    assert [(p["tag_a"], p["tag_b"]) for p in out[0]["p"]] == [("a", "b")]
    assert out[1]["t"] == [] and out[1]["p"] == []
    assert out[2]["t"] == ["x y"]


def test_large_vocabulary_path_matches_inline(spark, data_root):
    from qamine.session import read_raw
    src = f"{data_root}/odd"
    vocab = vocabulary(read_raw(spark, src, "tag_names"), rows=None)
    lines = question_lines(read_raw(spark, src, "question_posts"))
    inline = baskets(lines, vocab)
    from qamine.operators import tags as T
    assert T.vocabulary_terms(vocab, limit=1) is None
    limit = T.INLINE_VOCABULARY_LIMIT
    try:
        T.INLINE_VOCABULARY_LIMIT = 1
        joined = T.baskets(lines, vocab)
    finally:
        T.INLINE_VOCABULARY_LIMIT = limit
    assert sorted(map(tuple, inline.collect())) == sorted(map(tuple, joined.collect()))


def _brute_rules(baskets_by_group, min_support, min_confidence):
    """Every rule of every group by exhaustive subset counting, with MLlib's ceil(minSupport × N) floor."""
    import math
    from collections import Counter
    from itertools import combinations
    out = {}
    for group, bs in baskets_by_group.items():
        n = len(bs)
        min_count = math.ceil(min_support * n)
        counts = Counter(sub for b in bs for k in range(1, len(b) + 1) for sub in combinations(b, k))
        freq = {s: c for s, c in counts.items() if c >= min_count}
        for s, c in freq.items():
            for k in range(1, len(s)):
                for a in combinations(s, k):
                    cons = tuple(x for x in s if x not in a)
                    conf = c / freq[a]
                    if conf >= min_confidence:
                        out[(group, a, cons)] = (c, conf, freq[a] / n, freq[cons] / freq[a],
                                                 n * conf / freq[cons], (c * n - freq[a] * freq[cons]) / n ** 2)
    return out


def test_rules_by_year_match_exhaustive_counting(spark, data_root):
    from qamine.functions.cleaning import parse_datetime_text
    from qamine.plans import tags as plans
    from qamine.session import read_raw
    source = f"{data_root}/odd"
    got = plans.association_rules_by_year(spark, source)
    lines = question_lines(read_raw(spark, source, "question_posts"), keep=("creation_date",))
    dated = lines.withColumn("year", F.year(parse_datetime_text(F.col("creation_date"))).cast("int"))
    rows = baskets(dated, plans._vocabulary(spark, source), keep=("year",)).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["year"], []).append(tuple(sorted(set(r["items"]))))
    assert None in groups and len(groups) > 2
    want = _brute_rules(groups, plans.MIN_SUPPORT, plans.MIN_CONFIDENCE)
    mine = {(r["year"], tuple(r["antecedent"]), tuple(r["consequent"])):
            (r["support"], r["confidence"], r["coverage"], r["strength"], r["lift"], r["leverage"])
            for r in got.collect()}
    assert set(mine) == set(want)
    for k, w in want.items():
        assert mine[k][0] == w[0]
        assert mine[k][1:] == pytest.approx(w[1:], rel=1e-12)


def test_wide_matrix_flags_literal_tags(spark, data_root):
    import pandas as pd
    from qamine.plans import tags as plans
    source = f"{data_root}/odd"
    wide = plans.tag_matrix_wide(spark, source)
    vocab = [r["tag"] for r in plans.tag_vocabulary(spark, source).collect()]
    assert wide.columns == ["line_no", "Id", *sorted(vocab)]
    raw = pd.read_parquet(f"{source}/question_posts.parquet").drop_duplicates("line_no")
    want = {int(r.line_no): (f"id {int(r.id)}", *[int(isinstance(r.tags, str) and f"<{t}>" in r.tags)
                                                   for t in sorted(vocab)])
            for r in raw.itertuples()}
    got = {r[0]: tuple(r[1:]) for r in wide.collect()}
    assert got == want


def test_rule_drift_summarises_the_yearly_rules(spark, data_root):
    from qamine.plans import tags as plans
    source = f"{data_root}/odd"
    yearly = {}
    for r in plans.association_rules_by_year(spark, source).where(F.col("year").isNotNull()).collect():
        yearly.setdefault((tuple(r["antecedent"]), tuple(r["consequent"])), []).append((r["year"], r["lift"]))
    drift = {(tuple(r["antecedent"]), tuple(r["consequent"])): r
             for r in plans.tag_rule_drift(spark, source).collect()}
    assert set(drift) == set(yearly)
    for k, pts in yearly.items():
        pts.sort()
        d = drift[k]
        assert (d["years_held"], d["first_year"], d["last_year"]) == (len(pts), pts[0][0], pts[-1][0])
        assert [x["year"] for x in d["lifts"]] == [y for y, _ in pts]
        assert [x["lift"] for x in d["lifts"]] == pytest.approx([v for _, v in pts])
        assert d["lift_change"] == pytest.approx(pts[-1][1] - pts[0][1])
        steps = [abs(b[1] - a[1]) for a, b in zip(pts, pts[1:])]
        assert d["max_lift_step"] == (pytest.approx(max(steps)) if steps else None)


def test_literal_tags_are_found_at_any_vocabulary_size(spark):
    lines = spark.createDataFrame([(1, 1, "<a<b>"), (2, 2, "<x>y>"), (3, 3, "<a><b>"), (4, 4, None), (5, 5, ">a<")], "line_no long, id long, tags string")
    vocab = spark.createDataFrame([(i, t) for i, t in enumerate(["a", "b", "a<b", "x", "x>y", "a><b"])], "position int, tag string")
    inline = T.baskets(lines, vocab, terms=["a", "b", "a<b", "x", "x>y", "a><b"])
    limit, T.INLINE_VOCABULARY_LIMIT = T.INLINE_VOCABULARY_LIMIT, 1
    try:
        joined = T.baskets(lines, vocab)
    finally:
        T.INLINE_VOCABULARY_LIMIT = limit
    found = {r["line_no"]: r["items"] for r in joined.collect()}
    assert found == {r["line_no"]: r["items"] for r in inline.collect()}
    assert found == {1: ["a<b", "b"], 2: ["x", "x>y"], 3: ["a", "a><b", "b"], 4: [], 5: []}
