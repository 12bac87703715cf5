"""Catalog tables, listing histories and the clean customer table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cleanfit.plans import catalog, churn_table, listings
from cleanfit.sources import schemas as S
from cleanfit.sources.catalog import read_table, register_parquet, replace_table
from cleanfit.sources.tables import TableStore


def same(a, b):
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def test_catalog_tables_hold_what_the_file_jobs_give(spark, sf001):
    found = catalog.audit_catalog_tables(spark, sf001).collect()
    wide, clean = listings.current_wide(spark, sf001), listings.current_clean(spark, sf001)
    wanted = [
        (name, f.name, i, f.dataType.simpleString(), df.count(), df.where(F.col(f.name).isNull()).count())
        for name, df in (("flats_churn", wide), ("clean_flats_churn", clean))
        for i, f in enumerate(df.schema.fields, 1)
    ]
    assert [tuple(r) for r in found] == wanted
    assert found == catalog.audit_catalog_tables(spark, sf001).collect()


def test_unknown_column_leaves_the_clean_table(spark, sf001, scratch_dir):
    names = catalog.ListingTables(*(f"audit_test.{n}" for n in ("flats", "buildings", "wide", "clean")))
    store = TableStore(spark, scratch_dir)
    for name, path in ((names.flats, "flats"), (names.buildings, "buildings")):
        register_parquet(spark, name, f"{sf001}/{path}.parquet")
    catalog.build_table(store, names)
    before = catalog.clean_table(store, names).collect()
    with pytest.raises(ValueError, match="no_such_column"):
        catalog.clean_table(store, names, ("flat_id", "no_such_column"))
    assert read_table(spark, names.clean).collect() == before
    narrower = catalog.clean_table(store, names, ("flat_id", "build_id", "studio"))
    assert "studio" not in narrower.columns and "studio" not in read_table(spark, names.clean).columns


def test_replacing_a_table_with_rows_read_from_it(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    replace_table(store, "replaced_rows", spark.range(10))
    doubled = read_table(spark, "replaced_rows").unionAll(read_table(spark, "replaced_rows"))
    assert replace_table(store, "replaced_rows", doubled).count() == 20
    assert spark.sql("SELECT count(*) FROM replaced_rows").first()[0] == 20


def contracts(spark, rows):
    """Made-up contracts from (id, type, gender, end_date, target, monthly_charges)."""
    start, defaults = dt.date(2020, 1, 1), {f.name: None for f in S.USERS_CHURN.fields}
    named = [
        defaults | {"id": i, "customer_id": "0001-AAAAA", "begin_date": start, "type": kind, "gender": gender, "end_date": end, "target": target, "monthly_charges": charges}
        for i, kind, gender, end, target, charges in rows
    ]
    return spark.createDataFrame([tuple(r.values()) for r in named], S.USERS_CHURN)


def test_customer_spellings_repeats_and_contradictions(spark):
    end = dt.date(2021, 1, 1)
    users = contracts(spark, [
        (1, "One  year", "Female", None, 0, 5.0), (2, " one year\t", "Female", None, 0, 5.0), (3, "ONE YEAR", "male", None, 0, float("nan")),
        (4, "one year", "Male", None, 0, None), (5, " \n", "Male", end, 0, 1.0), (6, "Two", None, end, 1, 1.0), (7, "two", None, None, 1, 1.0),
    ])
    clean, quarantine = churn_table.clean_users(users)
    assert sorted((r.id, r.type, r.gender, r.monthly_charges) for r in clean.collect()) == [
        (1, "one year", "Female", 5.0), (3, "one year", "Male", None), (6, "Two", None, 1.0),
    ]
    assert {(r.id, r.type) for r in quarantine.collect()} == {(5, None), (7, "Two")}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_cleaning_customers_again_changes_nothing(spark, data_root, which):
    users = churn_table.read_users(spark, f"{data_root}/{which}")
    clean, quarantine = (df.persist() for df in churn_table.clean_users(users))
    again, more = churn_table.clean_users(clean)
    assert same(again, clean) and more.count() == 0
    assert clean.join(quarantine, "id", "left_semi").count() == 0
    both, rest = churn_table.clean_users(clean.unionByName(quarantine))
    assert same(both, clean) and same(rest, quarantine)


def test_old_versions_go_and_the_current_one_stays(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    for n in (1, 2, 3):
        store.replace("numbers", spark.range(n))
    assert len(store.remove_old("numbers")) == 2 and store.read("numbers").count() == 3
    assert store.remove_old("numbers") == []
    with pytest.raises(ValueError):
        store.remove_old("numbers", 0)
