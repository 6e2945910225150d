"""Stored tables survive stopped runs, and later runs replace them."""

import pytest

from qamine.plans.tags import question_baskets, tag_baskets_table_replace
from qamine.session import new_run_dir
from qamine.sources.tables import TableStore


@pytest.fixture
def store(spark):
    return TableStore(spark, new_run_dir(spark, "tables"))


def test_half_written_folder_without_a_table_is_no_obstacle(spark, store):
    spark.range(3).write.parquet(f"{store.root}/warehouse/numbers")
    assert store.append("numbers", spark.range(5)).count() == 5
    assert store.append("numbers", spark.range(2)).count() == 7


def test_replacing_allows_another_schema_and_rows_of_the_old_table(spark, store):
    store.replace("numbers", spark.range(5))
    replaced = store.replace("numbers", store.read("numbers").selectExpr("cast(id AS string) AS name").where("id > 2"))
    assert sorted(r["name"] for r in replaced.collect()) == ["3", "4"]
    assert [t.name for t in spark.catalog.listTables(store.database)] == ["numbers"]


def test_failed_write_keeps_the_old_table(spark, store):
    store.replace("numbers", spark.range(5))
    with pytest.raises(Exception, match="made to fail"):
        store.replace("numbers", spark.range(3).selectExpr("raise_error('made to fail') AS id"))
    assert store.read("numbers").count() == 5


def test_second_run_replaces_the_baskets_of_the_first(spark, data_root):
    source = f"{data_root}/odd"
    first = tag_baskets_table_replace(spark, source).count()
    second = tag_baskets_table_replace(spark, source)
    assert second.count() == first == question_baskets(spark, source).count()
    assert [t.name for t in spark.catalog.listTables("qamine_baskets")] == ["question_baskets"]
