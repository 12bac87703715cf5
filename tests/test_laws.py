"""Laws the jobs promise: error bounds of approximate results, idempotent
merges and loads, byte-identical snapshots and refused re-appends."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from cleanfit.plans import listings
from cleanfit.sources import schemas as S


def _sorted_values(df, col):
    return sorted(v for (v,) in df.select(F.nanvl(F.col(col).cast("double"), F.lit(None))).collect() if v is not None)


def _rank_ok(vals, x, q):
    n = len(vals)
    ranks = [i + 1 for i, v in enumerate(vals) if v == x]
    return any(abs(r - q * n) <= 0.001 * n + 1 for r in ranks)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_approx_fences_rank_error(spark, data_root, which):
    d = f"{data_root}/{which}"
    priced = listings.clean_steps(listings.stored_wide(spark, d), listings.LIVE).priced
    for r in listings.approx_iqr_fences(spark, d).collect():
        vals = _sorted_values(priced, r.column_name)
        assert r.n == len(vals)
        if vals:
            assert _rank_ok(vals, r.q1, 0.25) and _rank_ok(vals, r.q3, 0.75)
            assert r.lower_fence == r.q1 - 1.5 * (r.q3 - r.q1)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_approx_profile_bounds(spark, data_root, which):
    d = f"{data_root}/{which}"
    exact = {r.column_name: r for r in listings.numeric_profile(spark, d).collect()}
    flats = listings.read_flats(spark, d)
    for r in listings.approx_numeric_profile(spark, d).collect():
        e = exact[r.column_name]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])
        assert math.isclose(r.mean, e.mean, rel_tol=1e-12) and math.isclose(r.std, e.std, rel_tol=1e-9)
        vals = _sorted_values(flats, r.column_name)
        for q, x in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, x, q)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, which):
    d = f"{data_root}/{which}"
    exact = {(r.table_name, r.column_name): r for r in listings.distinct_value_counts_exact(spark, d).collect()}
    for r in listings.approx_distinct_value_counts(spark, d).collect():
        e = exact[(r.table_name, r.column_name)]
        assert r.n_null == e.n_null and abs(r.n_distinct_approx - e.n_distinct) <= 0.05 * e.n_distinct


def test_approx_cleaning_keeps_inner_and_drops_outer(spark, sf001):
    wide = listings.stored_wide(spark, sf001)
    steps = listings.clean_steps(wide, listings.LIVE)
    priced = steps.priced.persist()
    kept = {r.flat_id for r in listings.approx_remove_iqr_outliers(spark, sf001).select("flat_id").collect()}
    cols = [f.column for f in steps.fences if f.lower is not None]
    inner, outer = {}, {}
    for c in cols:
        vals = _sorted_values(priced, c)
        n = len(vals)
        e = 0.001 + 1 / n

        def q(p):
            p = min(max(p, 0.0), 1.0)
            h = (n - 1) * p
            j = math.floor(h)
            return vals[j] + (h - j) * (vals[min(j + 1, n - 1)] - vals[j])

        inner[c] = (2.5 * q(0.25 + e) - 1.5 * q(0.75 - e), 2.5 * q(0.75 - e) - 1.5 * q(0.25 + e))
        outer[c] = (2.5 * q(0.25 - e) - 1.5 * q(0.75 + e), 2.5 * q(0.75 + e) - 1.5 * q(0.25 - e))
    for row in priced.collect():
        vals = {c: row[c] for c in cols}
        if all(v is not None and inner[c][0] <= v <= inner[c][1] for c, v in vals.items()):
            assert row.flat_id in kept
        if any(v is None or v < outer[c][0] or v > outer[c][1] for c, v in vals.items()):
            assert row.flat_id not in kept


def _file_digest(path):
    with open(path, "rb") as fh:
        return hashlib.sha256(fh.read()).hexdigest()


def test_snapshot_twice_gives_identical_bytes_and_reads_back(spark, sf001):
    listings.stored_clean(spark, sf001)
    path = listings.take_snapshot(spark, sf001)
    first = _file_digest(path.replace("file:", ""))
    path = listings.take_snapshot(spark, sf001)
    assert _file_digest(path.replace("file:", "")) == first
    back = listings.read_snapshot(spark, path)
    clean = listings.store_for(spark, sf001).read(listings.CLEAN_TABLE, S.CLEAN_LISTINGS)
    assert back.withColumnRenamed("line", "id").exceptAll(clean).count() == 0
    assert back.count() == clean.count()


def test_repeated_clean_load_is_idempotent(spark, sf001):
    a = listings.clean_listings(spark, sf001).collect()
    b = listings.clean_listings(spark, sf001).collect()
    assert sorted(a) == sorted(b)
