"""Named catalog tables that a job can replace as a whole while others read them.

A catalog table here only points at a folder of Parquet files. A replacement writes the
rows to a new folder first and then points the table at it, so readers see the old rows
or the new ones, and a failed write changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cleanfit.sources.tables import TableStore


def quoted(name: str) -> str:
    """A table name, with or without its database, as SQL takes it."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def read_table(spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The catalog table's rows, conformed to the declared schema if one is given."""
    rows = spark.table(quoted(name))
    return rows.to(schema) if schema is not None else rows


def register_parquet(spark: SparkSession, name: str, path: str) -> None:
    """Make Parquet files that exist known to the catalog under `name`."""
    database, _, _ = name.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
    spark.sql(f"CREATE TABLE {quoted(name)} USING parquet LOCATION '{location}'")


def replace_table(store: TableStore, name: str, df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Write `df` under the store's root and let the catalog table `name` show it.

    The table is created if it doesn't exist. While its columns stay the same, one change
    of its location switches all readers over.
    """
    spark = store.spark
    path = store.replace(name.replace(".", "/"), df, schema)
    stored = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(quoted(name)).schema] == [(f.name, f.dataType) for f in stored]:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(quoted(name))
    else:
        register_parquet(spark, name, path)
    return read_table(spark, name)
