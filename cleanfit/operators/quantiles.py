"""Exact and approximate quantiles that scale with the data.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's
memory. ``exact_quantiles`` instead narrows each wanted rank with approximate
quantile sketches (which merge map-side) until the bracket around it holds few
distinct values, then selects the exact order statistics inside the bracket:

1. One aggregation per group gives the count ``n`` and the number of distinct values.
2. While a bracket (the whole range at first) holds too many distinct values, these
   are cut into cells of about equally many distinct values, and the cells' counts tell
   which cells hold the wanted ranks. However often a value repeats, it fills one cell
   at most, so every pass shrinks the bracket by about ``grid / 2``.
3. When a bracket holds at most ``max_bracket`` distinct values, the values inside
   are grouped with their counts and a window over that bounded set finds the
   exact value at each rank.

Every pass is a partial-then-final aggregation, so no task ever holds a group's
values, and a value repeated on a third of all rows collapses to one grouped row.
Quantiles use linear interpolation: with sorted values v_0..v_(n-1), the
q-quantile is v_j + (h - j)(v_(j+1) - v_j), h = (n - 1) q, j = floor(h).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanfit.functions.columns import nan_as_null
from cleanfit.session import ensure_checkpoint_dir

_G = "_qgroup"
BROADCAST_ROWS = 200_000


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _join_groups(left: DataFrame, right: DataFrame, groups: list[str], how: str = "inner") -> DataFrame:
    """Join on the group columns with NULL equal to NULL (a NULL group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in groups else F.col(c) for c in right.columns])
    cond = [left[g].eqNullSafe(renamed[f"_r_{g}"]) for g in groups]
    return left.join(renamed, cond, how).drop(*[f"_r_{g}" for g in groups])


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    *,
    max_bracket: int = 500_000,
    grid: int = 64,
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value_col`` per group.

    Returns one row per group (groups whose values are all NULL included) with
    ``n`` (non-NULL count) and one double column per probability, named by
    ``names`` (default ``q0``, ``q1``, ...). NaN counts as NULL.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    if len(names) != len(probs):
        raise ValueError("one name per probability")
    ensure_checkpoint_dir(df.sparkSession)
    groups = list(group_cols) if group_cols else [_G]
    src = df if group_cols else df.withColumn(_G, F.lit(0))
    # every pass re-reads ``df`` through this narrow projection; callers persist
    # ``df`` when it is expensive to recompute
    base = src.select(*groups, nan_as_null(F.col(value_col).cast("double")).alias("_v"))

    # pass 1: counts, and distinct estimates that tell which groups need narrowing
    first = base.groupBy(*groups).agg(
        F.count("_v").alias("_n"), F.approx_count_distinct("_v").alias("_dist")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    shape = first.agg(
        F.count(F.lit(1)).alias("groups"), F.count(F.when(F.col("_dist") > max_bracket, 1)).alias("wide")
    ).first()
    n_wide = shape.wide
    pid_rows = F.array(
        *[F.struct(F.lit(i).alias("_pid"), F.lit(float(p)).alias("_p")) for i, p in enumerate(probs)]
    )
    h = (F.col("_n") - 1).cast("double") * F.col("_p")
    tg = (
        first.withColumn("_t", F.explode(pid_rows))
        .select(*groups, "_n", "_dist", "_t._pid", "_t._p")
        .withColumn("_h", h)
        .withColumn("_r1", F.floor("_h").cast("long") + 1)
        .withColumn("_r2", F.least(F.col("_r1") + 1, F.col("_n")))
        .withColumn("_w", F.col("_h") - F.floor("_h"))
        .withColumn("_lo", F.lit(None).cast("double"))
        .withColumn("_hi", F.lit(None).cast("double"))
        .withColumn("_below", F.lit(0).cast("long"))
        .drop("_p", "_h")
    )
    tg = tg.where(F.col("_n") > 0).persist(StorageLevel.MEMORY_AND_DISK)
    meta = first.select(*groups, "_n").persist(StorageLevel.MEMORY_AND_DISK)
    base = base.where(F.col("_v").isNotNull())

    keep = [*groups, "_pid", "_n", "_r1", "_r2", "_w"]
    while n_wide:
        done = tg.where(F.col("_dist") <= max_bracket)
        wide = tg.where(F.col("_dist") > max_bracket)
        # the bracket table is small; a reliable checkpoint keeps its plan from
        # growing with every pass
        new_tg = done.unionByName(_shrink(base, wide, groups, keep, grid, accuracy, n_wide * len(probs))).checkpoint(eager=True)
        tg.unpersist()
        tg = new_tg
        n_wide = tg.where(F.col("_dist") > max_bracket).count()

    exact = _select_in_brackets(base, tg, groups, keep, len(probs), shape.groups * len(probs), narrowed=bool(shape.wide))
    out = _join_groups(meta, exact, groups, "left").select(
        *groups, F.col("_n").alias("n"), *[F.col(f"_q{i}").alias(nm) for i, nm in enumerate(names)]
    )
    out = (out if group_cols else out.drop(_G)).checkpoint(eager=True)
    for cached in (first, tg, meta):
        cached.unpersist()
    return out


def _small_table(spark: SparkSession, rows: list[tuple], columns: dict[str, str]) -> DataFrame:
    """A few rows as literals, which no Python process has to make."""
    structs = [F.struct(*[F.lit(v).cast(t).alias(c) for v, (c, t) in zip(row, columns.items())]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], names: Sequence[str], guide_rows: int = 500_000) -> DataFrame:
    """Exact quantiles of whole columns: `column_name`, `n` and one double per probability.

    Gives what ``exact_quantiles`` gives for the columns' values as groups, without a row for
    each value. About ``guide_rows`` rows suggest a narrow range around each wanted rank. All
    rows are then counted below and within it, and only values within are grouped. If the
    counts show that a range misses its rank, the whole column takes its place, so the result
    is exact whatever was suggested. Callers persist ``df`` if it is expensive.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    values = df.select(*[nan_as_null(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)])
    found = values.agg(F.count(F.lit(1)).alias("rows"), *[F.count(f"v{i}").alias(f"n{i}") for i in range(len(cols))]).first()
    schema = "column_name string, n bigint, " + ", ".join(f"`{name}` double" for name in names)
    if not found.rows:
        return spark.createDataFrame([], schema)

    share = min(1.0, guide_rows / found.rows)
    filled = [i for i in range(len(cols)) if found[f"n{i}"]]

    def suggested(i: int) -> Column:
        """Values on both sides of each rank: six standard errors and the sketch's own error away."""
        margin = 3 / (share * found[f"n{i}"]) ** 0.5 + 0.002
        sides = [min(max(p + d, 0.0), 1.0) for p in probs for d in (-margin, margin)]
        return F.percentile_approx(f"v{i}", sides, 1000).alias(f"s{i}")

    guide = values.sample(share, seed=42) if share < 1 else values
    sides = guide.agg(*[suggested(i) for i in filled]).first() if filled else {}
    whole = [float("-inf"), float("inf")]
    ranges = {(i, j): sides[f"s{i}"][2 * j : 2 * j + 2] if sides[f"s{i}"] else whole for i in filled for j in range(len(probs))}
    counts = {}
    if ranges:
        below = [F.count_if(F.col(f"v{i}") < F.lit(low)).alias(f"b{i}_{j}") for (i, j), (low, _) in ranges.items()]
        up_to = [F.count_if(F.col(f"v{i}") <= F.lit(high)).alias(f"u{i}_{j}") for (i, j), (_, high) in ranges.items()]
        counts = values.agg(*below, *up_to).first()
    targets = []
    for (i, j), (low, high) in ranges.items():
        n = found[f"n{i}"]
        rank = (n - 1) * float(probs[j])
        first = int(rank) + 1
        second = min(first + 1, n)
        start = counts[f"b{i}_{j}"]
        if start >= first or counts[f"u{i}_{j}"] < second:
            low, high, start = *whole, 0
        targets.append((i, j, low, high, start, first, second, rank - int(rank)))

    def within(i: int) -> Column:
        return reduce(or_, [F.col(f"v{i}").between(F.lit(t[2]), F.lit(t[3])) for t in targets if t[0] == i], F.lit(False))

    near = F.array(*[F.when(within(i), F.struct(F.lit(i).alias("i"), F.col(f"v{i}").alias("v"))) for i in range(len(cols))])
    grouped = values.select(F.explode(near).alias("e")).where("e is not null").groupBy("e.i", "e.v").agg(F.count(F.lit(1)).alias("c"))
    if not targets:
        return spark.createDataFrame([(c, 0, *[None] * len(probs)) for c in cols], schema)
    types = ("int", "int", "double", "double", "bigint", "bigint", "bigint", "double")
    brackets = _small_table(spark, targets, dict(zip(("i", "j", "low", "high", "start", "first", "second", "w"), types)))
    running = Window.partitionBy("i", "j").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = grouped.join(F.broadcast(brackets), "i").where("v between low and high").withColumn("upto", F.col("start") + F.sum("c").over(running))

    def at(rank: str) -> Column:
        return F.max(F.when((F.col("upto") >= F.col(rank)) & (F.col("upto") - F.col("c") < F.col(rank)), F.col("v")))

    picked = {(r.i, r.j): r.a + r.w * (r.b - r.a) for r in ranked.groupBy("i", "j", "w").agg(at("first").alias("a"), at("second").alias("b")).collect()}
    rows = [(c, found[f"n{i}"], *[picked.get((i, j)) for j in range(len(probs))]) for i, c in enumerate(cols)]
    return _small_table(spark, rows, {"column_name": "string", "n": "bigint"} | dict.fromkeys(names, "double"))


def _select_in_brackets(base, tg, groups, keep, n_probs, n_targets, narrowed: bool) -> DataFrame:
    """Exact order statistics inside the final brackets.

    Values are grouped with their counts and a running count within each group
    (and bracket) locates each rank. When no bracket was narrowed, every value is
    counted once per group and all ranks are read in one aggregation; otherwise
    each value is counted once per bracket holding it.
    """
    if not narrowed:
        per_group = tg.groupBy(*groups).agg(
            *[F.max(F.when(F.col("_pid") == i, F.col(c))).alias(f"{c}{i}") for i in range(n_probs) for c in ("_r1", "_r2", "_w")]
        )
        vals = base.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        vals = vals.withColumn("_cum", F.sum("_c").over(w))
        vals = _join_groups(vals, _maybe_broadcast(per_group, n_targets), groups)

        def at(r):
            return (F.col("_cum") >= F.col(r)) & (F.col("_cum") - F.col("_c") < F.col(r))

        picked = vals.groupBy(*groups).agg(
            *[F.max(F.when(at(f"_r1{i}"), F.col("_v"))).alias(f"_a{i}") for i in range(n_probs)],
            *[F.max(F.when(at(f"_r2{i}"), F.col("_v"))).alias(f"_b{i}") for i in range(n_probs)],
            *[F.first(f"_w{i}").alias(f"_w{i}") for i in range(n_probs)],
        )
        return picked.select(
            *groups,
            *[(F.col(f"_a{i}") + F.col(f"_w{i}") * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(f"_q{i}") for i in range(n_probs)],
        )

    brackets = tg.select(*keep, "_lo", "_hi", "_below")
    joined = _join_groups(base, _maybe_broadcast(brackets, n_targets), groups)
    inside = (F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo"))) & (
        F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi"))
    )
    vals = (
        joined.where(inside)
        .groupBy(*groups, "_pid", "_v")
        .agg(
            F.count(F.lit(1)).alias("_c"),
            F.first("_below").alias("_below"),
            F.first("_r1").alias("_r1"),
            F.first("_r2").alias("_r2"),
            F.first("_w").alias("_w"),
        )
    )
    w = Window.partitionBy(*groups, "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    vals = vals.withColumn("_cum", F.col("_below") + F.sum("_c").over(w))

    def at(r: str):
        return (F.col("_cum") >= F.col(r)) & (F.col("_cum") - F.col("_c") < F.col(r))

    picked = vals.groupBy(*groups, "_pid").agg(
        F.max(F.when(at("_r1"), F.col("_v"))).alias("_v1"),
        F.max(F.when(at("_r2"), F.col("_v"))).alias("_v2"),
        F.first("_w").alias("_w"),
    )
    picked = picked.withColumn("_q", F.col("_v1") + F.col("_w") * (F.col("_v2") - F.col("_v1")))
    return picked.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_pid") == i, F.col("_q"))).alias(f"_q{i}") for i in range(n_probs)]
    )


def _shrink(base, brackets, groups, keep, grid, accuracy, n_rows) -> DataFrame:
    """Narrow each bracket to the one or two cells that hold its ranks.

    Cells are cut at quantiles of the distinct values, not of the rows, so a cell holds
    few distinct values whatever their frequencies.
    """
    joined = _join_groups(base, _maybe_broadcast(brackets.drop("_dist"), n_rows), groups)
    inside = (F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo"))) & (
        F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi"))
    )
    values = joined.where(inside).groupBy(*groups, "_pid", "_v").agg(F.count(F.lit(1)).alias("_c"))
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    edges = values.groupBy(*groups, "_pid").agg(
        F.percentile_approx("_v", [i / grid for i in range(1, grid)], accuracy).alias("_edges")
    )
    edges = _join_groups(brackets.select(*keep, "_below"), edges.withColumnRenamed("_pid", "_epid"), groups)
    edges = edges.where(F.col("_pid") == F.col("_epid")).drop("_epid").withColumnRenamed("_pid", "_tpid")
    cells = _join_groups(values, _maybe_broadcast(edges, n_rows), groups).where(F.col("_pid") == F.col("_tpid"))
    kept = [c for c in keep if c not in groups and c != "_pid"]
    cells = (
        cells.withColumn("_cell", F.size(F.filter("_edges", lambda e: e <= F.col("_v"))))
        .groupBy(*groups, "_pid", *kept, "_below", "_cell")
        .agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_d"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    )
    w = Window.partitionBy(*groups, "_pid").orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("_cum", F.col("_below") + F.sum("_c").over(w)).withColumn("_start", F.col("_cum") - F.col("_c"))
    out = (
        cells.where((F.col("_cum") >= F.col("_r1")) & (F.col("_start") < F.col("_r2")))
        .groupBy(*groups, "_pid", *kept)
        .agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.min("_start").alias("_below"), F.sum("_d").alias("_dist"))
        .checkpoint(eager=True)
    )
    values.unpersist()
    return out


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles: each result is an input value whose rank is within
    ``n / accuracy`` of the wanted rank. One mergeable sketch per group."""
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = nan_as_null(F.col(value_col).cast("double"))
    agg = df.groupBy(*group_cols).agg(
        F.count(v).alias("n"), F.percentile_approx(v, list(probs), accuracy).alias("_qs")
    )
    return agg.select(
        *group_cols, "n", *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)]
    )
