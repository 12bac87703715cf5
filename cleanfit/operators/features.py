"""Feature transforms: standardisation, one-hot indicators, target encoding and
class weights, in wide or long (key, feature, value) form.

Fitted statistics are small (one value per column, one row per category) and
are applied as literals or through a join; no transform collects data rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanfit.functions.columns import nan_as_null
from cleanfit.operators.ordering import DEFAULT_ROWS_PER_RANGE, MIN_ROWS_PER_RANGE, ordered_prefix, range_splits, with_range_index

MAX_ONE_HOT_CATEGORIES = 1_000
BROADCAST_ROWS = 200_000
#: Rows that a task sorts once for each encoded column.
ENCODED_ROWS_PER_RANGE = 1_000_000


# ---------------------------------------------------------------- scaling


@dataclass(frozen=True)
class ScaleStats:
    column: str
    mean: float | None
    std: float | None


def fit_standard_scaler(df: DataFrame, cols: Sequence[str]) -> list[ScaleStats]:
    """Mean and population standard deviation of each column over its non-NULL
    values (NaN as NULL), from one aggregation."""
    if not cols:
        return []
    aggs = []
    for i, c in enumerate(cols):
        v = nan_as_null(F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    r = df.agg(*aggs).first()
    return [ScaleStats(c, r[f"m{i}"], r[f"s{i}"]) for i, c in enumerate(cols)]


def scaled(stat: ScaleStats, src: Column | None = None) -> Column:
    """(x - mean) / std; 0 where std is 0; NULL (and NaN) stays NULL."""
    v = nan_as_null((src if src is not None else F.col(stat.column)).cast("double"))
    if stat.mean is None:
        return F.lit(None).cast("double")
    if not stat.std:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(stat.mean)) / F.lit(stat.std)


def standardize(df: DataFrame, cols: Sequence[str], stats: list[ScaleStats] | None = None) -> DataFrame:
    stats = stats if stats is not None else fit_standard_scaler(df, cols)
    return df.withColumns({s.column: scaled(s) for s in stats})


# ---------------------------------------------------------------- one-hot


def _category_label(v) -> str:
    if v is None:
        return "None"
    if isinstance(v, bool):
        return "True" if v else "False"
    return str(v)


def fit_one_hot(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Sorted categories of each column, NULL a category of its own (last).

    With exactly two categories the first is dropped, leaving one indicator.
    """
    out = {}
    for c in cols:
        vals = [r[0] for r in df.select(c).distinct().limit(MAX_ONE_HOT_CATEGORIES + 1).collect()]
        if len(vals) > MAX_ONE_HOT_CATEGORIES:
            raise ValueError(f"{c} has more than {MAX_ONE_HOT_CATEGORIES} categories")
        cats = sorted(v for v in vals if v is not None)
        if any(v is None for v in vals):
            cats.append(None)
        out[c] = cats[1:] if len(cats) == 2 else cats
    return out


def one_hot_features(categories: dict[str, list]) -> list[tuple[str, str, object]]:
    """(feature name, column, category) in column then category order."""
    return [(f"{c}_{_category_label(v)}", c, v) for c, cats in categories.items() for v in cats]


def indicator(col: str, value) -> Column:
    return F.col(col).eqNullSafe(F.lit(value)).cast("double")


def one_hot_long(df: DataFrame, key: str, categories: dict[str, list]) -> DataFrame:
    """(key, feature, value): 1.0 where the row's value is the category, else 0.0."""
    items = [
        F.struct(F.lit(name).alias("feature"), indicator(c, v).alias("value"))
        for name, c, v in one_hot_features(categories)
    ]
    return df.select(key, F.explode(F.array(*items)).alias("_e")).select(key, "_e.feature", "_e.value")


# ---------------------------------------------------------------- target encoding


def _categories_long(df: DataFrame, key: str, cols: Sequence[str], label: str | None) -> DataFrame:
    """(key, feature, cat[, y]): each column's value as text, so columns of any
    type share one relation; NULL stays NULL and is a category of its own."""
    items = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("cat")) for c in cols]
    keep = [key] + ([F.col(label).cast("double").alias("_y")] if label else [])
    return df.select(*keep, F.explode(F.array(*items)).alias("_e")).select(
        key, "_e.feature", "_e.cat", *(["_y"] if label else [])
    )


def label_mean(df: DataFrame, label: str) -> float:
    return df.agg(F.avg(F.col(label).cast("double"))).first()[0]


def ordered_target_encoding(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    label: str,
    *,
    prior: float | None = None,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """(key, feature, value) with value = (sum of the label over earlier rows of
    the same category + prior) / (their count + 1), rows in ``key`` order.

    A row's encoding uses only rows with a smaller key, so it never sees its own
    label. A category holding a third of all rows is still split into bounded
    window partitions by ``ordered_prefix``.
    """
    if prior is None:
        prior = label_mean(df, label)
    long = _categories_long(df, key, cols, label)
    n = df.count() * len(cols)
    enc = ordered_prefix(
        long, [key], ["feature", "cat"], {"_ysum": "_y"}, count_name="_cnt",
        rows_per_range=rows_per_range, n_rows=n,
    )
    value = (F.col("_ysum") + F.lit(prior)) / (F.col("_cnt") + 1)
    return enc.select(key, "feature", value.alias("value"))


def with_ordered_encodings(df: DataFrame, key: str, cols: Sequence[str], label: str, prefix: str = "te__") -> DataFrame:
    """``df`` with the values of ``ordered_target_encoding`` as columns, for a unique ``key``.

    Whole rows are shuffled once, by ranges of the key, however many columns are encoded:
    a range holds all that its own running totals need. What earlier ranges add is a
    small table of totals per range and category. Callers persist ``df`` if it is expensive.
    """
    prior = label_mean(df, label)
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    per_range = min(ENCODED_ROWS_PER_RANGE, max(MIN_ROWS_PER_RANGE, n // cores))
    ranged = with_range_index(df, key, range_splits(df, key, n, per_range))
    totals = _categories_long(ranged, "_rng", cols, label).groupBy("feature", "cat", "_rng")
    totals = totals.agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_s"))
    earlier = Window.partitionBy("feature", "cat").orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("feature", "cat", F.col("_rng").alias("_from"), *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_n", "_s")))
    offsets = offsets.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["feature"]: r["count"] for r in offsets.groupBy("feature").count().collect()}

    out = ranged.repartition("_rng")
    y = F.col(label).cast("double")
    for c in cols:
        before = Window.partitionBy("_rng", c).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumns({f"_n_{c}": F.count(F.lit(1)).over(before), f"_s_{c}": F.coalesce(F.sum(y).over(before), F.lit(0.0))})
    for c in cols:
        own = offsets.where(F.col("feature") == c).drop("feature")
        own = F.broadcast(own) if sizes.get(c, 0) <= BROADCAST_ROWS else own
        out = out.join(own, (F.col("_rng") == F.col("_from")) & F.col(c).cast("string").eqNullSafe(F.col("cat")))
        value = (F.col("_s") + F.col(f"_s_{c}") + F.lit(prior)) / (F.col("_n") + F.col(f"_n_{c}") + 1)
        out = out.withColumn(f"{prefix}{c}", value).drop("cat", "_from", "_n", "_s", f"_n_{c}", f"_s_{c}")
    return out.drop("_rng")


@dataclass
class TargetTotals:
    """Fitted per-category label sums and counts, and the prior."""

    totals: DataFrame  # feature, cat, s, n
    prior: float


def fit_target_totals(df: DataFrame, cols: Sequence[str], label: str) -> TargetTotals:
    prior = label_mean(df, label)
    long = _categories_long(df.withColumn("_k", F.lit(0)), "_k", cols, label)
    agg = long.groupBy("feature", "cat").agg(F.sum("_y").alias("s"), F.count(F.lit(1)).alias("n"))
    return TargetTotals(agg, prior)


def apply_target_totals(df: DataFrame, key: str, cols: Sequence[str], fitted: TargetTotals) -> DataFrame:
    """(key, feature, value): (s + prior) / (n + 1) for a category seen n >= 2
    times in training with label sum s; the prior for one seen once or never."""
    long = _categories_long(df, key, cols, None)
    t = fitted.totals.select(
        F.col("feature").alias("_tf"), F.col("cat").alias("_tc"), "s", "n"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    if t.count() <= BROADCAST_ROWS:
        t = F.broadcast(t)
    j = long.join(t, (long["feature"] == t["_tf"]) & long["cat"].eqNullSafe(t["_tc"]), "left")
    prior = F.lit(fitted.prior)
    value = F.when(F.col("n") >= 2, (F.col("s") + prior) / (F.col("n") + 1)).otherwise(prior)
    return j.select(key, "feature", value.alias("value"))


# ---------------------------------------------------------------- class weights


def balanced_weights(df: DataFrame, label: str) -> dict:
    """Largest class count divided by each class's count."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().limit(10_001).collect()}
    if len(counts) > 10_000:
        raise ValueError(f"{label} has too many classes for class weights")
    top = max(counts.values())
    return {c: top / m for c, m in counts.items()}


def weight_column(label: str, weights: dict) -> Column:
    expr = None
    for c, w in weights.items():
        cond = F.col(label).isNull() if c is None else F.col(label) == F.lit(c)
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return expr


# ---------------------------------------------------------------- long matrices


def positioned(parts: Sequence[DataFrame], key: str, feature_order: Sequence[str]) -> DataFrame:
    """Union long parts and number features 1..k in ``feature_order``."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pos = None
    for i, f in enumerate(feature_order, start=1):
        cond = F.col("feature") == F.lit(f)
        pos = F.when(cond, F.lit(i)) if pos is None else pos.when(cond, F.lit(i))
    return out.select(key, pos.cast("int").alias("position"), "feature", F.col("value").cast("double"))


def scaled_long(df: DataFrame, key: str, stats: list[ScaleStats]) -> DataFrame:
    items = [F.struct(F.lit(s.column).alias("feature"), scaled(s).alias("value")) for s in stats]
    return df.select(key, F.explode(F.array(*items)).alias("_e")).select(key, "_e.feature", "_e.value")


def passthrough_long(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    items = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]
    return df.select(key, F.explode(F.array(*items)).alias("_e")).select(key, "_e.feature", "_e.value")
