"""Rules mined from a stored matrix, and tags suggested by rules."""

import random

import oracle
from qamine.plans import loading, tags
from qamine.session import new_run_dir


def test_rules_of_a_stored_matrix_equal_those_of_its_questions(spark):
    rng = random.Random(4)
    terms = ["r", "R", "Id", "c++", ' "a, b" ', "id", "é"]
    rows = [(i, i % 50, "".join(f"<{t}>" for t in rng.sample(terms, rng.randint(0, 4))) or None) for i in range(200)]
    lines = spark.createDataFrame(rows, "line_no long, id long, tags string").repartition(3)
    path = new_run_dir(spark, "matrix-test")
    tags.write_tag_matrix(lines, terms, path)
    found = {(tuple(r.antecedent), tuple(r.consequent)): (r.support, r.coverage) for r in tags.association_from_matrix(spark, path, 0.1, 0.3).collect()}
    carried = [{t for t in terms if f"<{t}>" in (text or "")} for _, _, text in rows]

    def count(items):
        return sum(set(items) <= basket for basket in carried)

    assert len(found) > 20
    for (left, right), (support, coverage) in found.items():
        assert (support, coverage) == (count(left + right), count(left) / 200)
    pairs = {((a,), (b,)) for a in terms for b in terms if a != b and count((a, b)) >= max(20, 0.3 * count((a,)))}
    assert pairs == {rule for rule in found if len(rule[0]) == len(rule[1]) == 1}


def test_suggestions_equal_applying_every_rule_to_every_line(spark, data_root):
    source = f"{data_root}/odd"
    rules = [r for r in tags.tag_association(spark, source).collect() if len(r.consequent) == 1]
    expected = {}
    for line in tags.question_baskets(spark, source).collect():
        for rule in rules:
            tag = rule.consequent[0]
            if set(rule.antecedent) <= set(line["items"]) and tag not in line["items"]:
                _, best, n = expected.get((line.line_no, tag), (None, 0, 0))
                expected[line.line_no, tag] = (line.id, max(best, rule.confidence), n + 1)
    found = tags.tag_suggestions(spark, source).collect()
    assert {(r.line_no, r.tag): (r.id, r.confidence, r.n_rules) for r in found} == expected
    assert len(found) == len(expected) > 100


def test_engagement_matches_sql(spark, data_root):
    source = f"{data_root}/odd"
    assert oracle.assert_same(tags.tag_engagement(spark, source), tags.TAG_ENGAGEMENT_SQL, source) > 20


def test_class_rules_count_within_their_class(spark, data_root):
    source = f"{data_root}/odd"
    reputation = {r.uid: r.reputation or 0 for r in loading.load_members(spark, source).collect()}
    owner = {r.pid: r.owner_user_id for r in loading.load_posts(spark, source).select("pid", "owner_user_id").collect()}
    carried = {0: [], 1: []}
    for line in tags.question_baskets(spark, source).collect():
        if line.id in owner:
            carried[int(reputation[owner[line.id]] > 180)].append(set(line["items"]))
    found = tags.tag_rules_by_reputation_class(spark, source).collect()
    assert {r.label for r in found} == {0, 1}
    for r in found:
        both = sum({*r.antecedent, *r.consequent} <= basket for basket in carried[r.label])
        left = sum(set(r.antecedent) <= basket for basket in carried[r.label])
        assert (r.support, r.confidence, r.coverage) == (both, both / left, left / len(carried[r.label]))


def test_exported_matrix_reads_back_as_the_wide_matrix(spark, data_root):
    wide = tags.tag_matrix_wide(spark, f"{data_root}/sf0.001").drop("line_no")
    read = tags.tag_matrix_csv_export(spark, f"{data_root}/sf0.001")
    assert sorted(read.columns) == sorted(wide.columns) and read.columns[0] == "Id"
    quoted = [f"`{name}`" for name in wide.columns]
    assert sorted(map(tuple, read.select(*quoted).collect())) == sorted(map(tuple, wide.select(*quoted).collect()))
