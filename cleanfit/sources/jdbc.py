"""Database tables over JDBC: partitioned reads and batched writes.

A read names a numeric partition column and its bounds so that Spark opens
``num_partitions`` connections, each scanning one key range, instead of pulling
the whole table through one connection. Writes insert in batches from every
partition. Connection settings (driver class, user, password, TLS options) go in
``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    r = spark.read.jdbc(url, query, properties=properties).first()
    return int(r["lo"] or 0), int(r["hi"] or 0)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table (or a parenthesised query with an alias) in parallel ranges."""
    props = {"fetchsize": str(fetch_size), **properties}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, partition_column, props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=num_partitions, properties=props,
    )


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append", batch_size: int = 10_000) -> None:
    """Insert rows in batches; ``mode='overwrite'`` with ``truncate`` keeps the
    table's declared schema and constraints."""
    props = {"batchsize": str(batch_size), **properties}
    if mode == "overwrite":
        props.setdefault("truncate", "true")
    df.write.jdbc(url, table, mode=mode, properties=props)


def index_as_column(df: DataFrame, index_col: str) -> DataFrame:
    """Keep a database key as an ordinary column (DataFrames have no row index)."""
    return df.select(index_col, *[F.col(c) for c in df.columns if c != index_col])
