"""Listing and churn feature matrices against a brute-force pandas computation."""

import math

import pandas as pd

from cleanfit.plans import listings


def _scaled(s: pd.Series) -> pd.Series:
    sd = s.std(ddof=0)
    return (s - s.mean()) * 0.0 if not sd else (s - s.mean()) / sd


def _ordered_te(df: pd.DataFrame, key: str, col: str, label: str, prior: float) -> pd.Series:
    ordered = df.sort_values(key)
    grp = ordered[col].astype("object").where(ordered[col].notna(), "__null__")
    sums = ordered.groupby(grp, dropna=False)[label].cumsum() - ordered[label]
    counts = ordered.groupby(grp, dropna=False).cumcount()
    return pd.Series(((sums + prior) / (counts + 1)).values, index=ordered[key].values)


def _as_long(got) -> dict:
    return {(r[0], r.feature): (r.position, r.value) for r in got.collect()}


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_prepare_price_features(spark, sf001):
    got = _as_long(listings.prepare_price_features(spark, sf001))
    clean = listings.current_clean(spark, sf001).toPandas()
    ints = ["floor", "apartment", "rooms", "studio", "build_year", "build_type", "flats_count", "floors_total", "has_elevator"]
    binary = [c for c in ints if clean[c].nunique() == 2]
    cats = [c for c in ints if c not in binary]
    nums = ["kitchen_area", "living_area", "total_area", "latitude", "longitude", "ceiling_height"]
    order = binary + cats + nums
    for pos, c in enumerate(order, start=1):
        expect = clean[c].astype(float) if c in binary else _scaled(clean[c].astype(float))
        for i, v in zip(clean["id"], expect):
            p, val = got[(i, c)]
            assert p == pos and _close(None if pd.isna(v) else float(v), val)
    assert len(got) == len(clean) * len(order)


def test_notebook_b_features(spark, sf001):
    got = _as_long(listings.listing_features_notebook_b(spark, sf001))
    clean = listings.current_clean(spark, sf001).toPandas()
    ints = ["floor", "apartment", "rooms", "studio", "build_year", "build_type", "flats_count", "floors_total", "has_elevator"]
    cats = [c for c in ints if clean[c].nunique() != 2]
    nums = ["kitchen_area", "living_area", "total_area", "latitude", "longitude", "ceiling_height"]
    prior = clean["price"].astype(float).mean()
    clean["price"] = clean["price"].astype(float)
    for pos, c in enumerate(cats, start=1):
        te = _ordered_te(clean, "id", c, "price", prior)
        for i in clean["id"]:
            p, val = got[(i, c)]
            assert p == pos and math.isclose(val, te[i], rel_tol=1e-9)
    for pos, c in enumerate(nums, start=len(cats) + 1):
        for i, v in zip(clean["id"], _scaled(clean[c].astype(float))):
            p, val = got[(i, c)]
            assert p == pos and _close(None if pd.isna(v) else float(v), val)


def test_notebook_a_features(spark, sf001):
    got = _as_long(listings.listing_features_notebook_a(spark, sf001))
    rows = listings.clean_steps(listings.stored_wide(spark, sf001), listings.NOTEBOOK_A).result.toPandas()
    cands = ["floor", "apartment", "rooms", "build_year", "build_type", "flats_count", "floors_total", "has_elevator"]
    binary = [c for c in cands if rows[c].nunique() == 2]
    cats = [c for c in cands if c not in binary]
    nums = ["kitchen_area", "living_area", "total_area", "latitude", "longitude", "ceiling_height"]
    prior = rows["price"].astype(float).mean()
    rows["price"] = rows["price"].astype(float)
    names = []
    for c in binary:
        values = sorted(v for v in rows[c].dropna().unique())
        categories = values + ([None] if rows[c].isna().any() else [])
        kept = categories[1:] if len(categories) == 2 else categories
        for v in kept:
            label = "None" if v is None else ("True" if v is True else "False" if v is False else str(v))
            names.append((f"{c}_{label}", c, v))
    for pos, (name, c, v) in enumerate(names, start=1):
        for i, x in zip(rows["flat_id"], rows[c]):
            p, val = got[(i, name)]
            hit = pd.isna(x) if v is None else (not pd.isna(x) and x == v)
            assert p == pos and val == (1.0 if hit else 0.0)
    for pos, c in enumerate(cats, start=len(names) + 1):
        te = _ordered_te(rows, "flat_id", c, "price", prior)
        assert all(got[(i, c)][0] == pos and math.isclose(got[(i, c)][1], te[i], rel_tol=1e-9) for i in rows["flat_id"])
    assert len({f for _, f in got}) == len(names) + len(cats) + len(nums)


def test_ordered_encodings_as_columns(spark, monkeypatch):
    """The same values as one row per column gives, over several ranges, with one shuffle of the rows."""
    from cleanfit.operators import features as FT

    monkeypatch.setattr(FT, "MIN_ROWS_PER_RANGE", 50)
    rows = [(i * 7 % 1009, None if i % 11 == 0 else i % 5, i % 3, i * i % 97) for i in range(1, 1009)]
    df = spark.createDataFrame(rows, "id long, a int, b int, price long")
    wide = FT.with_ordered_encodings(df, "id", ["a", "b"], "price")
    found = {(r["id"], c): r[f"te__{c}"] for r in wide.collect() for c in ("a", "b")}
    expected = {(r["id"], r["feature"]): r["value"] for r in FT.ordered_target_encoding(df, "id", ["a", "b"], "price").collect()}
    assert found == expected and wide.columns == ["id", "a", "b", "price", "te__a", "te__b"]
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1
    physical = wide._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert physical.count("Exchange hashpartitioning") == 1
