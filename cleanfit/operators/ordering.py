"""Order-dependent computations without a single-partition window.

A window without ``partitionBy`` moves every row to one task, and
``monotonically_increasing_id`` is neither dense nor stable across recomputation.
``ordered_prefix`` gives, for every row, the count (and optional sums) of the rows
of its group that come strictly before it in a global order:

1. Split points of the order column are taken once from an approximate quantile
   sketch and become literals, so a row's range is a pure function of its value
   and recomputation after a lost executor gives the same answer.
2. A window partitioned by (group, range) counts earlier rows inside the range.
   Each range holds about ``rows_per_range`` rows in total, so even a group holding
   a third of all rows is split into bounded partitions.
3. Totals per (group, range), a table of groups x ranges, are turned into
   offsets of earlier ranges and joined back.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanfit.functions.columns import bucket_index

DEFAULT_ROWS_PER_RANGE = 2_000_000
#: The same without group columns. A task sorts and buffers whole ranges, and small ones
#: spread evenly over tasks.
UNGROUPED_ROWS_PER_RANGE = 200_000
BROADCAST_ROWS = 200_000


MIN_ROWS_PER_RANGE = 10_000


def range_splits(df: DataFrame, order_col: str, n_rows: int, rows_per_range: int, spread: bool = False) -> list:
    """Ascending distinct split points cutting ``order_col`` into ranges of about
    ``rows_per_range`` rows. With ``spread`` (no group columns to parallelise
    on) there are also at least as many ranges as the session has cores when
    there are enough rows, so mid-sized inputs still run in parallel, and no range
    holds more than about ``UNGROUPED_ROWS_PER_RANGE`` rows."""
    wanted = math.ceil(n_rows / max(1, rows_per_range))
    n_ranges = max(1, wanted)
    if spread:
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_ranges = max(n_ranges, min(cores, n_rows // MIN_ROWS_PER_RANGE), math.ceil(n_rows / UNGROUPED_ROWS_PER_RANGE))
    if n_ranges == 1:
        return []
    pcts = [i / n_ranges for i in range(1, n_ranges)]
    # the sketch must resolve every split: rank error n / accuracy well below a range
    accuracy = max(10_000, 4 * n_ranges)
    row = df.agg(F.percentile_approx(order_col, pcts, accuracy).alias("s")).first()
    if row is None or row.s is None:
        return []
    return sorted({v for v in row.s if v is not None})


CASE_TREE_MAX_SPLITS = 32


def with_range_index(df: DataFrame, order_col: str, splits: list, out: str = "_rng") -> DataFrame:
    """Add the index of the range holding each row's ``order_col`` value.

    Up to ``CASE_TREE_MAX_SPLITS`` split points the index is a balanced CASE tree
    inside generated code. Beyond that, where the tree is too long to be compiled, a
    ``Bucketizer`` binary-searches one split array in the JVM. Both are pure functions
    of the value, so a recomputed partition gets the same ranges.
    """
    if not splits:
        return df.withColumn(out, F.lit(0))
    if len(splits) <= CASE_TREE_MAX_SPLITS:
        return df.withColumn(out, bucket_index(F.col(order_col), splits))
    from pyspark.ml.feature import Bucketizer

    # doubles keep the order of the keys (ties in double precision share a range,
    # which only makes that range hold them together)
    edges = sorted({float(v) for v in splits})
    tmp = f"{out}_key"
    keyed = df.withColumn(tmp, F.col(order_col).cast("double"))
    bucketed = Bucketizer(
        splits=[float("-inf"), *edges, float("inf")], inputCol=tmp, outputCol=out, handleInvalid="keep"
    ).transform(keyed)
    return bucketed.withColumn(out, F.col(out).cast("int")).drop(tmp)


def ordered_prefix(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    sums: Mapping[str, Column | str] | None = None,
    *,
    count_name: str = "n_before",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``count_name`` (rows of the same group strictly earlier in
    ``order_cols`` order) and, for each ``name -> expr`` in ``sums``, the sum of
    ``expr`` over those rows (0 when there are none).

    Ranges are cut on the first order column; rows equal in it share a range, so
    the order columns together should identify a row within its group.
    """
    sums = dict(sums or {})
    order_cols = list(order_cols)
    groups = list(group_cols)
    if n_rows is None:
        n_rows = df.count()
    splits = range_splits(df, order_cols[0], n_rows, rows_per_range, spread=not groups)
    tmp_cols = {f"_s{i}": (F.col(e) if isinstance(e, str) else e) for i, e in enumerate(sums.values())}
    data = with_range_index(df, order_cols[0], splits).withColumns({k: v.cast("double") for k, v in tmp_cols.items()})
    part = [*groups, "_rng"]

    w_in = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    inner = data.withColumn("_c_in", F.count(F.lit(1)).over(w_in))
    for k in tmp_cols:
        inner = inner.withColumn(f"{k}_in", F.coalesce(F.sum(k).over(w_in), F.lit(0.0)))

    if splits:
        totals = data.groupBy(*part).agg(
            F.count(F.lit(1)).alias("_c_tot"), *[F.sum(k).alias(f"{k}_tot") for k in tmp_cols]
        )
        w_rng = Window.partitionBy(*groups).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            *[F.col(c).alias(f"_o_{c}") for c in part],
            F.coalesce(F.sum("_c_tot").over(w_rng), F.lit(0)).alias("_c_off"),
            *[F.coalesce(F.sum(f"{k}_tot").over(w_rng), F.lit(0.0)).alias(f"{k}_off") for k in tmp_cols],
        )
        offsets = offsets.persist()
        if offsets.count() <= BROADCAST_ROWS:
            offsets = F.broadcast(offsets)
        cond = [inner[c].eqNullSafe(offsets[f"_o_{c}"]) for c in part]
        inner = inner.join(offsets, cond).drop(*[f"_o_{c}" for c in part])
    else:
        inner = inner.withColumn("_c_off", F.lit(0))
        for k in tmp_cols:
            inner = inner.withColumn(f"{k}_off", F.lit(0.0))

    out = inner.withColumn(count_name, (F.col("_c_off") + F.col("_c_in")).cast("long"))
    for k, name in zip(tmp_cols, sums):
        out = out.withColumn(name, F.col(f"{k}_off") + F.col(f"{k}_in"))
    drop = ["_rng", "_c_in", "_c_off", *tmp_cols]
    drop += [f"{k}_in" for k in tmp_cols] + [f"{k}_off" for k in tmp_cols]
    return out.drop(*drop)


def dense_rank_by(
    df: DataFrame,
    order_col: str,
    name: str = "id",
    *,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    n_rows: int | None = None,
) -> DataFrame:
    """Number the rows 1..n in ascending ``order_col`` (which must be unique)."""
    out = ordered_prefix(
        df, [order_col], count_name="_before", rows_per_range=rows_per_range, n_rows=n_rows
    )
    return out.withColumn(name, F.col("_before") + 1).drop("_before")
