"""The load rules on a hand-built export: defaults, foreign keys, first line wins, reloads, deletes."""

import pytest
from pyspark.sql import functions as F

from fixtures import raw_table
from qamine.operators.activity import FEATURES_5
from qamine.operators.constraints import cascade_delete
from qamine.operators.loading import accepted_rows
from qamine.plans.activity import matrix_view
from qamine.plans.loading import ALL_TABLES, load_batch, load_tables, new_store
from qamine.schema import LOAD_ORDER, SPECS


@pytest.fixture(scope="module")
def batch(spark):
    n = None
    return {
        "members": raw_table(spark, "members", [
            {"uid": 1, "reputation": 110, "display_name": "a"}, {"uid": 2, "reputation": 111, "display_name": "b"},
            {"uid": 3, "reputation": 180, "display_name": "c"}, {"uid": 4, "reputation": 181, "display_name": ""},
            {"uid": 2, "reputation": 999, "display_name": "d"}]),
        "posts": raw_table(spark, "posts", [
            {"pid": 10, "owner_user_id": 2}, {"pid": 11, "owner_user_id": 2}, {"pid": 12, "owner_user_id": 99},
            {"pid": 13, "owner_user_id": n}, {"pid": 12, "owner_user_id": 3}, {"pid": 10, "owner_user_id": 4}]),
        "badges": raw_table(spark, "badges", [
            {"bid": 30, "user_info_id": 4}, {"bid": 31, "user_info_id": 4}, {"bid": 32, "user_info_id": 1}]),
        "comments": raw_table(spark, "comments", [
            {"cid": 20, "post_id": 10, "user_info_id": 3}, {"cid": 21, "post_id": 13, "user_info_id": 3},
            {"cid": 22, "post_id": 12, "user_info_id": 4}, {"cid": 23, "post_id": 10, "user_info_id": 99}]),
        "post_history": raw_table(spark, "post_history", [
            {"hid": 40, "post_id": 10, "user_info_id": 2}, {"hid": 41, "post_id": 13, "user_info_id": 2}]),
        "votes": raw_table(spark, "votes", [
            {"vid": 50, "post_id": 10, "user_info_id": 3}, {"vid": 51, "post_id": 10, "user_info_id": n},
            {"vid": 52, "post_id": 10, "user_info_id": 99}, {"vid": 53, "post_id": 77, "user_info_id": 3}]),
    }


@pytest.fixture(scope="module")
def loaded(spark, batch):
    store = new_store(spark, "test-load-rules")
    load_batch(store, batch, label="first")
    return store


def keys(df, key):
    return sorted(r[key] for r in df.select(key).collect())


def test_accepted_rows(loaded):
    members = loaded.read("members")
    assert keys(members, "uid") == [1, 2, 3, 4]
    assert members.where("uid = 2").first()["reputation"] == 111
    assert members.where("uid = 4").first()["display_name"] == ""
    posts = {r["pid"]: r["owner_user_id"] for r in loaded.read("posts").collect()}
    assert posts == {10: 2, 11: 2, 12: 3}
    assert keys(loaded.read("badges"), "bid") == [30, 31, 32]
    assert keys(loaded.read("comments"), "cid") == [20, 22]
    assert keys(loaded.read("post_history"), "hid") == [40]
    assert keys(loaded.read("votes"), "vid") == [50, 51, 52]


def test_activity_matrix(loaded):
    m = {r["user_id"]: tuple(r) for r in matrix_view(loaded, "m5", FEATURES_5).collect()}
    assert m == {
        2: (2, 111, 2, 0, 0, 1, 0),
        3: (3, 180, 1, 1, 0, 0, 1),
        4: (4, 181, 0, 1, 2, 0, 0),
    }


def test_loading_again_changes_nothing(spark, batch, loaded):
    before = {n: sorted(map(tuple, loaded.read(n).collect())) for n in ALL_TABLES}
    added = load_batch(loaded, batch, label="second")
    assert all(df.count() == 0 for df in added.values())
    after = {n: sorted(map(tuple, loaded.read(n).collect())) for n in ALL_TABLES}
    assert after == before


def test_cascade_delete(loaded):
    tables = {n: loaded.read(n) for n in ALL_TABLES}
    specs = {s.name: s for s in LOAD_ORDER}
    doomed = tables["members"].where("uid = 3").select("uid")
    left = cascade_delete(tables, specs, "members", doomed)
    assert keys(left["members"], "uid") == [1, 2, 4]
    assert keys(left["posts"], "pid") == [10, 11]
    assert keys(left["comments"], "cid") == []
    assert keys(left["votes"], "vid") == [50, 51, 52]
    again = cascade_delete(left, specs, "members", left["members"].where("uid = 3").select("uid"))
    assert all(again[n].count() == left[n].count() for n in ALL_TABLES)


def test_strict_load_fails_on_malformed_integer(spark, data_root):
    store = new_store(spark, "test-strict")
    with pytest.raises(Exception):
        load_tables(spark, f"{data_root}/odd", store, ["members"], on_error="fail")


def test_first_line_wins_over_repartitioning(spark, data_root):
    from qamine.operators.loading import accepted_rows
    from qamine.schema import MEMBERS
    from qamine.session import read_raw
    raw = read_raw(spark, f"{data_root}/odd", "members")
    a = accepted_rows(raw, MEMBERS, {})
    b = accepted_rows(raw.repartition(7, F.rand(1)), MEMBERS, {})
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_checks_of_keys_and_parents_leave_texts_where_they_are(spark, batch):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = accepted_rows(batch["post_history"], SPECS["post_history"], {p: batch[p] for p in ("members", "posts")})
        plan = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    moved = [part for part in plan.split("\n\n") if ") Exchange\n" in part and "comment#" in part]
    assert len(moved) == 1
