"""Small hand-computed cases for each operator: boundaries, NULLs, ties,
constant columns, and checks that results do not depend on partitioning."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanfit.operators import cleaning as C
from cleanfit.operators import features as FT
from cleanfit.operators.ordering import dense_rank_by, ordered_prefix, range_splits
from cleanfit.operators.profiling import feature_roles, histogram, two_valued
from cleanfit.operators.quantiles import approx_quantiles, column_quantiles, exact_quantiles


def test_keep_first_and_keep_none_treat_null_as_equal(spark):
    df = spark.createDataFrame([(1, 1, None), (2, 1, None), (3, 2, 5)], "k long, a int, b int")
    assert sorted(r.k for r in C.keep_first(df, ["a", "b"], "k").collect()) == [1, 3]
    assert [tuple(r) for r in C.keep_unique(df, ["a", "b"], "k").collect()] == [(3, 2, 5)]


def test_strict_price_bounds(spark):
    df = spark.createDataFrame([(99999,), (100000,), (999999999,), (1000000000,), (None,)], "price long")
    assert df.where(C.bounds_condition("price", 99999, None)).count() == 3
    assert df.where(C.bounds_condition("price", 99999, 1000000000)).count() == 2


def test_quartiles_and_fences(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "a int")
    r = C.iqr_fences(df, ["a"]).first()
    assert (r.q1, r.q3, r.lower_fence, r.upper_fence) == (1.75, 3.25, -0.5, 5.5)


def _filtered(spark, rows, schema, cols):
    df = spark.createDataFrame(rows, schema)
    fences = C.collect_fences(C.iqr_fences(df, cols))
    return df.where(C.fences_condition(fences)).count()


def test_fences_are_inclusive(spark):
    assert _filtered(spark, [(-1,), (2,), (3,), (4,), (7,)], "a int", ["a"]) == 5


def test_fences_are_fixed_before_filtering(spark):
    rows = list(zip([1, 2, 3, 4, 100], [1, 2, 3, 9, 10]))
    assert _filtered(spark, rows, "a int, b int", ["a", "b"]) == 4


def test_zero_iqr_integers_drop_the_odd_value(spark):
    assert _filtered(spark, [(0,), (0,), (0,), (0,), (1,)], "a int", ["a"]) == 4


def test_missing_values_fail_the_fences(spark):
    rows = [(1.0,), (2.0,), (3.0,), (None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "a double").select(F.nanvl("a", F.lit(None).cast("double")).alias("a"))
    fences = C.collect_fences(C.iqr_fences(df, ["a"]))
    assert df.where(C.fences_condition(fences)).count() == 3


def test_all_null_column_is_not_checked(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, None)], "a int, b double")
    fences = C.collect_fences(C.iqr_fences(df, ["a", "b"]))
    assert df.where(C.fences_condition(fences)).count() == 3


def test_feature_roles(spark):
    df = spark.createDataFrame(
        [(0, 7, 1, 0.0, 5), (1, 7, 2, 1.0, 6), (0, 7, 3, 0.0, 7)], "b int, c int, d int, x double, price long"
    )
    roles = {r.column_name: r.role for r in feature_roles(df, "price", "integer").collect()}
    assert roles == {"b": "binary", "c": "categorical", "d": "categorical", "x": "numeric", "price": "label"}


def test_histogram_two_bins_closed_last(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    rows = histogram(df, "v", 2).orderBy("bin").collect()
    assert [(r.bin, r.low, r.high, r.n_rows) for r in rows] == [(0, 0.0, 5.0, 1), (1, 5.0, 10.0, 2)]


def test_histogram_constant_column_has_one_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [tuple(r) for r in histogram(df, "v", "auto").collect()] == [(0, 3.0, 3.0, 2)]


def test_auto_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.lognormal(10, 1, 500), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    counts, edges = np.histogram(vals, bins="auto")
    rows = histogram(df, "v", "auto").orderBy("bin").collect()
    assert [r.n_rows for r in rows] == counts.tolist()
    assert np.allclose([r.low for r in rows], edges[:-1])


def test_standardize_population_std(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = FT.standardize(df, ["a", "b"]).collect()
    assert [round(r.a, 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r.b for r in rows] == [0.0, 0.0, 0.0]


def test_one_hot_drops_first_of_two(spark):
    df = spark.createDataFrame([(1, "No"), (2, "Yes"), (3, "Yes")], "id long, c string")
    cats = FT.fit_one_hot(df, ["c"])
    rows = FT.one_hot_long(df, "id", cats).orderBy("id").collect()
    assert [(r.feature, r.value) for r in rows] == [("c_Yes", 0.0), ("c_Yes", 1.0), ("c_Yes", 1.0)]


def test_one_hot_keeps_null_as_category(spark):
    df = spark.createDataFrame([(1, "No"), (2, "Yes"), (3, None)], "id long, c string")
    cats = FT.fit_one_hot(df, ["c"])
    assert [n for n, _, _ in FT.one_hot_features(cats)] == ["c_No", "c_Yes", "c_None"]


@pytest.mark.parametrize("rows_per_range", [10**9, 1])
def test_ordered_target_encoding(spark, rows_per_range):
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 0), (3, "a", 1), (4, "b", 0)], "id long, c string, y int")
    enc = FT.ordered_target_encoding(df, "id", ["c"], "y", rows_per_range=rows_per_range)
    assert [r.value for r in enc.orderBy("id").collect()] == [0.5, 0.75, 0.5, 0.5]


def test_fitted_target_encoding(spark):
    train = spark.createDataFrame([(1, "a", 1), (2, "a", 0), (3, "a", 1), (4, "b", 0)], "id long, c string, y int")
    new = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z")], "id long, c string")
    fitted = FT.fit_target_totals(train, ["c"], "y")
    out = FT.apply_target_totals(new, "id", ["c"], fitted).orderBy("id").collect()
    assert [r.value for r in out] == [0.625, 0.5, 0.5]


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "t int")
    w = FT.balanced_weights(df, "t")
    assert w == {0: 1.0, 1: 3.0}


@pytest.mark.parametrize("max_bracket", [40, 10**6])
def test_exact_quantiles_match_numpy(spark, max_bracket):
    rng = np.random.default_rng(11)
    rows = []
    for g in range(3):
        vals = np.concatenate([rng.normal(size=400).round(1), np.full(300 if g == 0 else 1, 2.0)])
        rows += [(g, float(v)) for v in vals]
    rows += [(1, None), (3, None), (None, 4.0), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    out = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["g"], max_bracket=max_bracket, grid=8)
    for r in out.collect():
        vals = np.array([v for g, v in rows if g == r.g and v is not None])
        got = [r.q0, r.q1, r.q2, r.q3, r.q4]
        if len(vals) == 0:
            assert r.n == 0 and got == [None] * 5
        else:
            assert np.allclose(got, np.quantile(vals, [0.0, 0.25, 0.5, 0.9, 1.0]))


def test_approx_quantiles_rank_error(spark):
    vals = list(range(1, 10001))
    random.Random(1).shuffle(vals)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = approx_quantiles(df, "v", [0.25, 0.75]).first()
    assert abs(r.q0 - 2500) <= 0.001 * 10000 + 1 and abs(r.q1 - 7500) <= 0.001 * 10000 + 1


@pytest.mark.parametrize("rows_per_range", [10**9, 7])
def test_ordered_prefix_matches_brute_force(spark, rows_per_range):
    rnd = random.Random(3)
    keys = rnd.sample(range(100000), 300)
    rows = [(k, rnd.choice(["a", "b", None]), rnd.randint(0, 5)) for k in keys]
    df = spark.createDataFrame(rows, "k long, c string, y int").repartition(4)
    out = ordered_prefix(df, ["k"], ["c"], {"ys": "y"}, rows_per_range=rows_per_range).collect()
    for r in out:
        before = [y for k, c, y in rows if c == r.c and k < r.k]
        assert r.n_before == len(before) and r.ys == sum(before)
    ranks = {r.k: r.id for r in dense_rank_by(df, "k", rows_per_range=rows_per_range).collect()}
    assert [ranks[k] for k in sorted(keys)] == list(range(1, 301))


def test_ordered_prefix_with_many_ranges_uses_the_bucketed_path(spark):
    rnd = random.Random(9)
    keys = rnd.sample(range(10**6), 2000)
    rows = [(k, rnd.choice(["x", "y"]), rnd.randint(0, 3)) for k in keys]
    df = spark.createDataFrame(rows, "k long, c string, y int")
    out = ordered_prefix(df, ["k"], ["c"], {"ys": "y"}, rows_per_range=5).collect()
    by_group = {}
    for k, c, y in sorted(rows):
        by_group.setdefault(c, []).append((k, y))
    expected = {}
    for c, items in by_group.items():
        total = 0
        for i, (k, y) in enumerate(items):
            expected[k] = (i, total)
            total += y
    assert all((r.n_before, r.ys) == expected[r.k] for r in out)


@pytest.mark.parametrize("guide_rows", [40, 10**6])
def test_column_quantiles_are_exact_whatever_guides_them(spark, guide_rows):
    rows = spark.range(3000).select(
        (F.xxhash64("id") % 100_000).alias("wide"),
        F.when(F.col("id") % 3 > 0, F.lit(5)).otherwise(F.col("id")).alias("repeated"),
        F.when(F.col("id") % 500 == 0, F.col("id") / 7).alias("rare"),
        F.lit(None).cast("double").alias("missing"),
    )
    found = {r.column_name: r for r in column_quantiles(rows, rows.columns, [0.25, 0.75], ["q1", "q3"], guide_rows=guide_rows).collect()}
    values = rows.toPandas().astype(float)
    for name in ("wide", "repeated", "rare"):
        assert found[name].n == values[name].count()
        assert (found[name].q1, found[name].q3) == pytest.approx(tuple(values[name].quantile([0.25, 0.75])), rel=1e-12)
    assert tuple(found["missing"])[1:] == (0, None, None)


def test_numbering_rows_cuts_ranges_that_a_task_can_hold(spark):
    splits = range_splits(spark.range(10_000), "id", 20_000_000, 2_000_000, spread=True)
    assert len(splits) == 99


def test_two_valued_columns_are_those_with_two_distinct_values(spark):
    rows = [(1, 5, None, 0, -1), (2, 5, None, 7, None), (1, None, None, 3, 9), (None, 5, None, 7, 9)]
    df = spark.createDataFrame(rows, "two int, one int, none int, three bigint, nulls int")
    assert two_valued(df, df.columns) == {"two", "nulls"}
    assert two_valued(df.where("false"), df.columns) == two_valued(df, []) == set()
