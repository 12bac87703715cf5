"""What jobs store: it survives the session, interrupted writes and NULL metrics."""

import json

import pytest
from pyspark.sql import functions as F

from cleanfit.operators.quantiles import exact_quantiles
from cleanfit.plans import listings
from cleanfit.session import storage_root
from cleanfit.sources.tables import list_names, rename_path


def test_storage_root_stays_when_the_checkpoint_folder_is_set_again(spark):
    before, folder = storage_root(spark), spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(folder.rpartition("/")[0])
    assert spark.sparkContext.getCheckpointDir() != folder and storage_root(spark) == before


def test_rename_takes_the_place_of_a_file(spark, scratch_dir):
    for name, text in (("a", "new"), ("b", "old")):
        with open(f"{scratch_dir}/{name}", "w") as file:
            file.write(text)
    rename_path(spark, f"{scratch_dir}/a", f"{scratch_dir}/b")
    with open(f"{scratch_dir}/b") as file:
        assert file.read() == "new"


@pytest.mark.parametrize("hot", [10.0, 50_000.0])
def test_quantiles_of_a_value_that_fills_half_the_rows(spark, hot):
    value = F.when(F.col("id") % 2 == 0, F.lit(hot)).otherwise(F.col("id").cast("double"))
    rows = spark.range(20_000).select(value.alias("x"))
    found = exact_quantiles(rows, "x", [0.1, 0.25, 0.5, 0.9], max_bracket=50).first()
    wanted = rows.selectExpr("percentile(x, array(0.1, 0.25, 0.5, 0.9))").first()[0]
    assert list(found[1:]) == pytest.approx(wanted)


def test_exact_fences_store_and_cache_nothing(spark, sf001):
    folder = listings.store_for(spark, sf001).path("tables")

    def left_behind():
        tables = {name: list_names(spark, f"{folder}/{name}") for name in list_names(spark, folder)}
        return set(spark.sparkContext._jsc.getPersistentRDDs().keySet()), tables

    cached, tables = left_behind()
    assert listings.iqr_fences(spark, sf001).count() == 13
    # Datasets of earlier jobs may be freed meanwhile, but none may be added.
    after, same_tables = left_behind()
    assert after <= cached and same_tables == tables


def test_misspelt_column_in_a_recipe_is_an_error(spark, sf001):
    wide = listings.current_wide(spark, sf001)
    recipe = listings.Recipe("typo", ("buidl_id",), "first", None, None, False, False)
    with pytest.raises(ValueError, match="buidl_id"):
        listings.clean(wide, recipe)
