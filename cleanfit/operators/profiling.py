"""Column profiles: describe, histograms, distinct counts and feature roles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanfit.functions.columns import (
    is_fractional,
    is_integral,
    is_string,
    nan_as_null,
    type_name,
)
from cleanfit.operators.quantiles import approx_quantiles, exact_quantiles


def unpivot_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form (keep..., column_name, v) with every column cast to double, NaN as NULL."""
    items = [
        F.struct(F.lit(c).alias("column_name"), nan_as_null(F.col(c).cast("double")).alias("v"))
        for c in cols
    ]
    return df.select(*keep, F.explode(F.array(*items)).alias("_e")).select(
        *keep, "_e.column_name", "_e.v"
    )


def describe(
    df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = (), *, exact: bool = True, **kw
) -> DataFrame:
    """count, mean, sample std, min, q25, q50, q75 and max of each column over its
    non-NULL values (NaN as NULL), one row per (group..., column)."""
    keys = [*group_cols, "column_name"]
    long = unpivot_values(df, cols, group_cols)
    moments = long.groupBy(*keys).agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quant = exact_quantiles if exact else approx_quantiles
    qs = quant(long, "v", [0.25, 0.5, 0.75], keys, names=["q25", "q50", "q75"], **kw).drop("n")
    std = F.when(F.col("count") >= 2, F.col("std"))
    return moments.join(qs, keys, "left").select(
        *keys,
        F.col("count").cast("long").alias("count"),
        "mean",
        std.alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def _edge(i: Column, lo: Column, hi: Column, b: Column) -> Column:
    """Edge i of b equal-width bins over [lo, hi]; edge b is exactly hi."""
    return F.when(i >= b, hi).otherwise(i * ((hi - lo) / b) + lo)


def _bin_of(v: Column, lo: Column, hi: Column, b: Column) -> Column:
    """Equal-width bin of ``v`` over [lo, hi] in b bins; the last bin is closed.

    The first guess from the scaled offset is corrected against the exact bin
    edges, so a value on an edge always opens its bin.
    """
    g0 = F.least(((v - lo) * (b / (hi - lo))).cast("long"), b - 1)
    g1 = F.when(v < _edge(g0, lo, hi, b), g0 - 1).otherwise(g0)
    g2 = F.when((v >= _edge(g1 + 1, lo, hi, b)) & (g1 != b - 1), g1 + 1).otherwise(g1)
    return F.when(hi == lo, F.lit(0)).otherwise(g2).cast("int")


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Bins of width min(2 IQR / n^(1/3), range / (log2 n + 1)), the latter when
    IQR is 0; ceil(range / width) of them, one for a constant column."""
    rng = hi - lo
    sturges = rng / (math.log2(n) + 1.0)
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    width = min(fd, sturges) if fd else sturges
    return int(math.ceil(rng / width)) if width else 1


def histogram(
    df: DataFrame, col: str, bins: int | str = "auto", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Equal-width histogram per group: (group..., bin, low, high, n_rows).

    ``bins="auto"`` chooses the bin count with ``auto_bin_count`` from exact
    quartiles. Empty bins are emitted; a constant column has one bin; NULLs are
    left out. Bin edges are min + i * (max - min) / b.
    """
    spark = df.sparkSession
    groups = list(group_cols)
    v = nan_as_null(F.col(col).cast("double"))
    data = df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull())
    stats = data.groupBy(*groups).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    empty = f"{''.join(g + ' bigint, ' for g in groups)}bin int, low double, high double, n_rows bigint"
    if not groups:
        st = stats.first()
        if st is None or not st._n:
            return spark.createDataFrame([], empty)
        if bins == "auto":
            q = exact_quantiles(data, "_v", [0.25, 0.75], names=["q1", "q3"]).first()
            n_bins = auto_bin_count(st._n, st._lo, st._hi, q.q1, q.q3)
        else:
            n_bins = int(bins)
        if st._hi == st._lo:
            n_bins = 1
        lo, hi, b = F.lit(st._lo), F.lit(st._hi), F.lit(n_bins).cast("long")
        counts = data.groupBy(_bin_of(F.col("_v"), lo, hi, b).alias("bin")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        all_bins = spark.range(0, n_bins).select(F.col("id").alias("_i"))
        out = all_bins.select(
            F.col("_i").cast("int").alias("bin"),
            _edge(F.col("_i"), lo, hi, b).alias("low"),
            _edge(F.col("_i") + 1, lo, hi, b).alias("high"),
        )
    else:
        if bins == "auto":
            raise ValueError("automatic bins are chosen for one column at a time")
        b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.lit(int(bins))).cast("long")
        stats = stats.withColumn("_b", b)
        st = stats.select(*[F.col(g).alias(f"_s_{g}") for g in groups], "_lo", "_hi", "_b")
        joined = data.join(st, [data[g].eqNullSafe(st[f"_s_{g}"]) for g in groups])
        counts = joined.groupBy(
            *groups, _bin_of(F.col("_v"), F.col("_lo"), F.col("_hi"), F.col("_b")).alias("bin")
        ).agg(F.count(F.lit(1)).alias("n_rows"))
        all_bins = stats.select(
            *groups, "_lo", "_hi", "_b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_b") - 1)).alias("_i")
        )
        out = all_bins.select(
            *groups,
            F.col("_i").cast("int").alias("bin"),
            _edge(F.col("_i"), F.col("_lo"), F.col("_hi"), F.col("_b")).alias("low"),
            _edge(F.col("_i") + 1, F.col("_lo"), F.col("_hi"), F.col("_b")).alias("high"),
        )
    cnt = counts.select(*[F.col(g).alias(f"_c_{g}") for g in groups], F.col("bin").alias("_c_bin"), "n_rows")
    cond = [out[g].eqNullSafe(cnt[f"_c_{g}"]) for g in groups] + [out["bin"] == cnt["_c_bin"]]
    return out.join(cnt, cond, "left").select(
        *groups, "bin", "low", "high", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def distinct_counts(df: DataFrame, table_name: str, approx_rsd: float | None = None) -> DataFrame:
    """Distinct non-NULL values and NULLs of every column (NaN as NULL).

    Exact counts use one aggregation; Spark expands it once per column and
    deduplicates each (column, value) map-side before the shuffle. With
    ``approx_rsd`` each column gets a HyperLogLog++ sketch instead: values are
    unpivoted to (column, 64-bit hash) so that every sketch is its own group row
    rather than one very wide aggregation buffer.
    """
    cols = df.columns

    def value(c: str) -> Column:
        if is_fractional(df.schema[c].dataType):
            # NaN counts as NULL; -0.0 + 0.0 is 0.0, so both zeros are one value
            return nan_as_null(F.col(c)) + F.lit(0.0)
        return F.col(c)

    nulls = df.agg(*[F.count(F.when(value(c).isNull(), 1)).alias(f"z{i}") for i, c in enumerate(cols)])
    null_rows = nulls.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"z{i}").cast("long").alias("n_null")) for i, c in enumerate(cols)])
        ).alias("_e")
    ).select("_e.*")
    if approx_rsd is None:
        d = df.agg(*[F.count_distinct(value(c)).alias(f"d{i}") for i, c in enumerate(cols)])
        dist = d.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("long").alias("n_distinct")) for i, c in enumerate(cols)])
            ).alias("_e")
        ).select("_e.*")
    else:
        items = [
            F.struct(F.lit(c).alias("column_name"), F.when(value(c).isNotNull(), F.xxhash64(value(c))).alias("h"))
            for c in cols
        ]
        long = df.select(F.explode(F.array(*items)).alias("_e")).select("_e.*")
        dist = long.groupBy("column_name").agg(F.approx_count_distinct("h", approx_rsd).cast("long").alias("n_distinct"))
    order = {c: i for i, c in enumerate(cols)}
    out = null_rows.join(dist, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        "n_null",
    )
    return out.withColumn("_o", F.element_at(F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))]), F.col("column_name"))).orderBy("_o").drop("_o")


def two_valued(df: DataFrame, cols: Sequence[str]) -> set[str]:
    """Which of the columns hold exactly two distinct non-NULL values; none may be floating.

    Such a column has no value between its smallest and its largest, so two scans without
    a shuffle tell, however many values the others hold.
    """
    if not cols:
        return set()
    ends = df.agg(*[f(c).alias(f"{end}{i}") for i, c in enumerate(cols) for end, f in (("lo", F.min), ("hi", F.max))]).first()
    bounds = {c: (ends[f"lo{i}"], ends[f"hi{i}"]) for i, c in enumerate(cols)}
    varied = [c for c, (lo, hi) in bounds.items() if lo != hi]
    if not varied:
        return set()
    inner = df.agg(*[F.count_if((F.col(c) > F.lit(bounds[c][0])) & (F.col(c) < F.lit(bounds[c][1]))) for c in varied]).first()
    return {c for c, n in zip(varied, inner) if not n}


def feature_roles(
    df: DataFrame,
    label: str | None,
    candidate: str,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Role of each column: 'label', 'binary' (a candidate with exactly two distinct
    non-NULL values), 'categorical' (other candidates), 'numeric' (floating
    columns) or 'unused'. ``candidate`` is 'integer' or 'string'.

    Roles follow the declared types, so a NULL never changes a column's role.
    """
    skip = set(exclude)
    cols = [c for c in df.columns if c not in skip]
    counts = {r.column_name: r.n_distinct for r in distinct_counts(df.select(*cols), "t").collect()}
    pick = is_integral if candidate == "integer" else is_string
    rows = []
    for c in cols:
        t = df.schema[c].dataType
        if c == label:
            role = "label"
        elif pick(t):
            role = "binary" if counts[c] == 2 else "categorical"
        elif is_fractional(t):
            role = "numeric"
        else:
            role = "unused"
        rows.append((c, type_name(t), int(counts[c]), role))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, data_type string, n_distinct bigint, role string"
    )


__all__ = [
    "describe",
    "distinct_counts",
    "feature_roles",
    "histogram",
    "two_valued",
    "unpivot_values",
]
