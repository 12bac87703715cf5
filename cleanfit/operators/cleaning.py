"""Row-removal operators: deduplication, bounds, IQR fences and flag casting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanfit.functions.columns import is_boolean, numeric_columns
from cleanfit.operators.quantiles import approx_quantiles, column_quantiles

FENCE_SCHEMA = (
    "column_name string, n bigint, q1 double, q3 double, iqr double, "
    "lower_fence double, upper_fence double"
)


def keep_first(df: DataFrame, cols: Sequence[str], order_col: str) -> DataFrame:
    """One row per group of rows equal in ``cols`` (NULL equals NULL), represented
    by its smallest ``order_col``. A partial aggregation before the shuffle folds
    repeated rows map-side."""
    return df.groupBy(*cols).agg(F.min(order_col).alias(order_col)).select(order_col, *cols)


def keep_unique(df: DataFrame, cols: Sequence[str], order_col: str) -> DataFrame:
    """Remove every row that equals another row in ``cols`` (NULL equals NULL)."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias(order_col))
        .where(F.col("_n") == 1)
        .select(order_col, *cols)
    )


def duplicate_groups(df: DataFrame, cols: Sequence[str], order_col: str) -> DataFrame:
    """Groups of two or more rows equal in ``cols``: smallest key, size, all keys."""
    return (
        df.groupBy(*cols)
        .agg(
            F.min(order_col).alias("first_key"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_list(order_col)).alias("keys"),
        )
        .where(F.col("n_rows") >= 2)
        .select("first_key", "n_rows", "keys")
    )


def bounds_condition(col: str, low=None, high=None) -> Column:
    """Strict bounds ``low < col < high``; a NULL value fails."""
    cond = F.col(col).isNotNull()
    if low is not None:
        cond = cond & (F.col(col) > F.lit(low))
    if high is not None:
        cond = cond & (F.col(col) < F.lit(high))
    return cond


def iqr_fences(
    df: DataFrame, cols: Sequence[str] | None = None, *, k: float = 1.5, exact: bool = True, **kw
) -> DataFrame:
    """Quartiles and ``k``-IQR fences of each numeric column, one row per column.

    Exact quartiles of all columns come from the same three passes. For approximate ones the
    columns are unpivoted into one (column_name, value) relation.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], FENCE_SCHEMA)
    if exact:
        qs = column_quantiles(df, cols, [0.25, 0.75], ["q1", "q3"], **kw)
    else:
        long = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
            ).alias("_e")
        ).select("_e.column_name", "_e.v")
        qs = approx_quantiles(long, "v", [0.25, 0.75], ["column_name"], names=["q1", "q3"], **kw)
    iqr = F.col("q3") - F.col("q1")
    return qs.select(
        "column_name",
        F.col("n").cast("long").alias("n"),
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - k * iqr).alias("lower_fence"),
        (F.col("q3") + k * iqr).alias("upper_fence"),
    )


@dataclass(frozen=True)
class Fence:
    column: str
    lower: float | None
    upper: float | None


def collect_fences(fences: DataFrame) -> list[Fence]:
    """Fences as driver-side literals (one small row per column)."""
    return [Fence(r.column_name, r.lower_fence, r.upper_fence) for r in fences.collect()]


def fences_condition(fences: Sequence[Fence]) -> Column:
    """True when every column with non-NULL fences lies inside them, inclusive.

    A NULL value makes the condition NULL, so a filter drops the row. The fences
    are literals, so the condition is one conjunction pushed to the scan.
    """
    cond = F.lit(True)
    for f in fences:
        if f.lower is None or f.upper is None:
            continue
        cond = cond & F.col(f.column).between(F.lit(f.lower), F.lit(f.upper))
    return cond


def fence_violations(df: DataFrame, key: str, fences: Sequence[Fence]) -> DataFrame:
    """One row per (key, checked column) whose value is NULL, below or above its fences."""
    checks = []
    for f in fences:
        if f.lower is None or f.upper is None:
            continue
        v = F.col(f.column).cast("double")
        reason = (
            F.when(v.isNull(), F.lit("null"))
            .when(v < F.lit(f.lower), F.lit("below"))
            .when(v > F.lit(f.upper), F.lit("above"))
        )
        checks.append(F.struct(F.lit(f.column).alias("column_name"), reason.alias("reason"), v.alias("value")))
    if not checks:
        return df.sparkSession.createDataFrame([], f"{key} bigint, column_name string, reason string, value double")
    return (
        df.select(key, F.explode(F.array(*checks)).alias("_c"))
        .select(key, "_c.column_name", "_c.reason", "_c.value")
        .where(F.col("reason").isNotNull())
    )


def booleans_to_int(df: DataFrame) -> DataFrame:
    """Cast every boolean column to 0/1, keeping its position; NULL stays NULL."""
    casts = {f.name: F.col(f.name).cast("int") for f in df.schema.fields if is_boolean(f.dataType)}
    return df.withColumns(casts) if casts else df
