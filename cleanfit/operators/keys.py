"""Key checks run before a load writes anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfit.sources.tables import KeyViolation


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row per offending key value: NULL (all NULL-key rows counted in one row)
    or a value carried by two or more rows. Empty when the key is sound."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
        .select(F.lit(table_name).alias("table_name"), F.col("key_value").cast("long"), "n_rows")
    )


def assert_unique_key(df: DataFrame, key: str, table_name: str) -> None:
    """Fail the load when ``key`` has a NULL or repeated value."""
    bad = key_violations(df, key, table_name).limit(5).collect()
    if bad:
        raise KeyViolation(
            f"{table_name}.{key} is not a key: "
            + ", ".join(f"{r.key_value}x{r.n_rows}" for r in bad)
        )


def assert_dense_ids(df: DataFrame, key: str, table_name: str) -> None:
    """Fail unless ``key`` is unique and runs 1..n without gaps."""
    assert_unique_key(df, key, table_name)
    r = df.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if r.n and (r.lo != 1 or r.hi != r.n):
        raise KeyViolation(f"{table_name}.{key} is not dense: {r.lo}..{r.hi} over {r.n} rows")
