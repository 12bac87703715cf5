"""Column helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL_TYPES)


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, FRACTIONAL_TYPES)


def is_boolean(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.BooleanType)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def type_name(dtype: T.DataType) -> str:
    """SQL name of a type: int, bigint, double, string, boolean, ..."""
    return dtype.simpleString()


def columns_where(df: DataFrame, predicate, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the columns whose type satisfies ``predicate``, in table order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if predicate(f.dataType) and f.name not in skip]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Integer and floating columns (booleans excluded), in table order."""
    return columns_where(df, lambda t: is_integral(t) or is_fractional(t), exclude)


def nan_as_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def nan_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in every float or double column (or in ``cols``).

    Spark orders NaN above every number and counts it as a distinct value; the
    operators here follow SQL NULL rules instead, so NaN is turned into NULL on entry.
    """
    targets = [
        f.name
        for f in df.schema.fields
        if is_fractional(f.dataType) and (cols is None or f.name in cols)
    ]
    if not targets:
        return df
    return df.withColumns(
        {c: nan_as_null(c).cast(df.schema[c].dataType) for c in targets}
    )


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    """Fail on unknown names; ``DataFrame.drop`` would silently ignore them."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}; have {df.columns}")


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cols = list(cols)
    require_columns(df, cols)
    return df.drop(*cols)


def bucket_index(value: Column, splits: Sequence) -> Column:
    """Index of the range holding ``value`` given ascending split points.

    Range 0 is ``value < splits[0]``, range i is ``splits[i-1] <= value < splits[i]``,
    the last range is ``value >= splits[-1]``. Built as a balanced tree of CASE
    expressions, so it stays inside generated code and costs log2(len(splits))
    comparisons per row.
    """

    def build(lo: int, hi: int) -> Column:
        # ranges lo..hi inclusive; splits[lo..hi-1] separate them
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value < F.lit(splits[mid - 1]), build(lo, mid - 1)).otherwise(
            build(mid, hi)
        )

    return build(0, len(splits))
