"""DuckDB over the input tables and an order-insensitive row comparison."""

import math
import os

import duckdb

TABLES = ["flats", "buildings", "flat_changes", "users_churn", "price_predictions", "churn_predictions"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(got, expected, rel=1e-9):
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"{ra} vs {rb}"
            else:
                assert x == y, f"{ra} vs {rb}"
