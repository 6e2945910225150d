"""Loading in deliveries: nothing is lost when children arrive before their parents."""

import pytest
from pyspark.sql import functions as F

from qamine.plans.loading import ALL_TABLES, delivery_log, load_delivery, load_tables, new_store
from qamine.schema import SPECS
from qamine.session import read_raw


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def whole(spark, source):
    """The keys that each table holds after one load of everything."""
    loaded = load_tables(spark, source, new_store(spark, "test-whole"))
    return {name: {r[0] for r in loaded[name].select(SPECS[name].key).collect()} for name in ALL_TABLES}


def test_children_before_parents(spark, source, whole):
    store = new_store(spark, "test-deliveries")
    raw = {name: read_raw(spark, source, name) for name in ALL_TABLES}
    early = {name: rows.where("line_no % 3 = 0") for name, rows in raw.items() if name != "members"}
    load_delivery(store, {"members": raw["members"].where("uid % 2 = 0"), **early}, 1)
    held = store.read("held_posts").count()
    late = {name: rows.where("line_no % 3 <> 0") for name, rows in raw.items() if name != "members"}
    load_delivery(store, {"members": raw["members"].where("uid % 2 <> 0"), **late}, 2)
    load_delivery(store, late, 2)  # once more, as after a stop
    log = delivery_log(store).collect()
    assert {(r.table_name, r.key_value) for r in log} == {(name, key) for name, keys in whole.items() for key in keys}
    assert len(log) == sum(map(len, whole.values()))
    waited = [r for r in log if r.arrived != r.accepted]
    assert waited and all((r.arrived, r.accepted) == (1, 2) and r.line_no % 3 == 0 for r in waited)
    assert 0 < store.read("held_posts").count() < held


def test_first_valid_line_wins_among_held_and_new(spark, source):
    store = new_store(spark, "test-held")
    posts = read_raw(spark, source, "posts").where("pid > 1").limit(1)
    member = read_raw(spark, source, "members").limit(1)

    def line(number, owner):
        return posts.withColumns({"pid": F.lit(7).cast("bigint"), "line_no": F.lit(number).cast("bigint"), "owner_user_id": F.lit(owner).cast("bigint")})

    members = [member.withColumn("uid", F.lit(uid).cast("bigint")) for uid in (1, 2)]
    load_delivery(store, {"members": members[0], "posts": line(5, 2).unionAll(line(3, 99))}, 1)
    assert delivery_log(store).where("table_name = 'posts'").count() == 0
    load_delivery(store, {"members": members[1], "posts": line(9, 1)}, 2)
    assert [tuple(r) for r in delivery_log(store).where("table_name = 'posts'").collect()] == [("posts", 7, 5, 1, 2)]
    assert [r.line_no for r in store.read("held_posts").collect()] == [3]


def test_held_lines_are_found_by_their_numbers_alone(spark, source):
    store = new_store(spark, "test-waiting")
    load_delivery(store, {"posts": read_raw(spark, source, "posts")}, 1)
    waiting = spark.read.parquet(store.path("waiting_posts_1"))
    assert waiting.columns == ["line_no"]
    assert waiting.count() == store.read("held_posts").select("line_no").distinct().count() > 0
