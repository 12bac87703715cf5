"""Stored-table versions and snapshot line numbers."""

import os
from cleanfit.sources.tables import TableStore


def test_replace_reads_newest_complete_version(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    store.replace("t", spark.range(3))
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5
    # a newer folder without _SUCCESS (a write that died midway) is ignored
    os.makedirs(f"{scratch_dir}/store/tables/t/v000009")
    assert store.read("t").count() == 5
    store.replace("t", spark.range(7))
    assert store.read("t").count() == 7


def test_append_matches_columns_by_name(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    store.replace("t", spark.createDataFrame([(1, "a")], "k long, v string"))
    store.append("t", spark.createDataFrame([("b", 2)], "v string, k long"))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]
