"""The listing jobs on named catalog tables instead of file paths."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfit.functions.columns import require_columns
from cleanfit.operators.keys import assert_dense_ids, assert_unique_key
from cleanfit.plans import listings as L
from cleanfit.session import dataset_root
from cleanfit.sources import schemas as S
from cleanfit.sources.catalog import read_table, register_parquet, replace_table
from cleanfit.sources.tables import TableStore


@dataclass(frozen=True)
class ListingTables:
    """Names of the source and target tables, each with its database if it has one."""

    flats: str = "flats"
    buildings: str = "buildings"
    wide: str = L.WIDE_TABLE
    clean: str = L.CLEAN_TABLE


def build_table(store: TableStore, tables: ListingTables) -> DataFrame:
    """Join the listings to their buildings and replace the wide table."""
    flats = read_table(store.spark, tables.flats, S.FLATS)
    wide = L.wide_listings(flats, read_table(store.spark, tables.buildings, S.BUILDINGS))
    assert_unique_key(wide, L.KEY, tables.wide)
    return replace_table(store, tables.wide, wide, S.WIDE_LISTINGS)


def clean_table(store: TableStore, tables: ListingTables, drop: Sequence[str] = (L.KEY, "build_id")) -> DataFrame:
    """Clean the wide table and replace the clean one.

    The columns in `drop` go before rows are compared, and so does flat_id, as the clean
    table has ids of its own. An unknown name is an error and leaves the clean table as it was.
    """
    wide = read_table(store.spark, tables.wide)
    require_columns(wide, drop)
    recipe = replace(L.LIVE, drop=tuple(c for c in drop if c != L.KEY))
    steps = L.clean_steps(wide, recipe)
    assert_dense_ids(steps.result, "id", tables.clean)
    stored = replace_table(store, tables.clean, steps.result)
    steps.priced.unpersist()
    return stored


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a catalog table: its place, type, and the table's rows and
    NULLs in it, counted in one pass."""
    rows = read_table(spark, name)
    fields = rows.schema.fields
    counts = rows.agg(F.count("*").alias("n"), *(F.count(F.when(F.col(f"`{f.name}`").isNull(), 1)).alias(f"null_{i}") for i, f in enumerate(fields)))
    columns = [
        F.struct(
            F.lit(name.rpartition(".")[2]).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("n").alias("n_rows"), F.col(f"null_{i}").alias("n_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*columns)))


def audit_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and clean the listings by table name, then describe both stored tables.

    The input files are made known to the catalog first, in a database of their own.
    """
    root = dataset_root(spark, data_dir)
    database = "listings_" + re.sub(r"\W", "_", root.rpartition("/")[2])
    names = {field: f"{database}.{name}" for field, name in vars(ListingTables()).items()}
    tables = ListingTables(**names)
    for name in (tables.flats, tables.buildings):
        register_parquet(spark, name, f"{data_dir.rstrip('/')}/{name.rpartition('.')[2]}.parquet")
    store = TableStore(spark, f"{root}/catalog")
    build_table(store, tables)
    clean_table(store, tables)
    return table_columns(spark, tables.wide).unionByName(table_columns(spark, tables.clean))
