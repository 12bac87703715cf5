"""DuckDB SQL stating what the listing jobs return, used as test oracles.

Each constant is a query over the input tables registered as views under their
names (flats, buildings, flat_changes, users_churn, ...).
"""

from __future__ import annotations

# Columns of the wide table compared by the recipes, and the checked numeric ones.
_WIDE_COLS = [
    "floor", "apartment", "kitchen_area", "living_area", "rooms", "studio", "total_area", "price",
    "build_year", "build_type", "latitude", "longitude", "ceiling_height", "flats_count",
    "floors_total", "has_elevator",
]
_FLAGS = ["apartment", "studio", "has_elevator"]


def _nan(expr: str) -> str:
    """NULL for NaN; the text test also catches NaN payloads ``isnan`` misses."""
    return f"CASE WHEN isnan({expr}) OR lower(CAST({expr} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {expr} END"


def _wide_cte(src: str = "flats") -> str:
    return f"""wide AS (
  SELECT f.id AS flat_id, f.floor, f.is_apartment AS apartment,
         {_nan('f.kitchen_area')} AS kitchen_area, {_nan('f.living_area')} AS living_area,
         f.rooms, f.studio, {_nan('f.total_area')} AS total_area, f.price,
         f.building_id AS build_id, b.build_year, b.building_type_int AS build_type,
         {_nan('b.latitude')} AS latitude, {_nan('b.longitude')} AS longitude,
         {_nan('b.ceiling_height')} AS ceiling_height, b.flats_count, b.floors_total, b.has_elevator
  FROM {src} f JOIN buildings b ON f.building_id = b.id
)"""


WIDE_CTE = _wide_cte()

BUILD_WIDE_LISTINGS = f"WITH {WIDE_CTE} SELECT * FROM wide"


def _recipe_ctes(
    drop: list[str], dedup: str, low: int | None, high: int | None, prefix: str | None = None
) -> tuple[str, list[str], list[str]]:
    cols = [c for c in _WIDE_COLS if c not in drop]
    checked = [c for c in cols if c not in _FLAGS]
    group = ", ".join(cols)
    having = "" if dedup == "first" else " HAVING count(*) = 1"
    bounds = ["price IS NOT NULL"]
    if low is not None:
        bounds.append(f"price > {low}")
    if high is not None:
        bounds.append(f"price < {high}")
    fences = ", ".join(
        f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in checked
    )
    conds = " AND ".join(
        f"({c}_q1 IS NULL OR p.{c} BETWEEN {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) AND {c}_q3 + 1.5 * ({c}_q3 - {c}_q1))"
        for c in checked
    )
    head = prefix if prefix is not None else f"WITH {WIDE_CTE}"
    ctes = f"""{head},
dedup AS (SELECT min(flat_id) AS flat_id, {group} FROM wide GROUP BY {group}{having}),
priced AS (SELECT * FROM dedup WHERE {' AND '.join(bounds)}),
fences AS (SELECT {fences} FROM priced),
kept AS (SELECT p.* FROM priced p, fences WHERE {conds})"""
    return ctes, cols, checked


def _as_int(cols: list[str], flags_to_int: bool) -> str:
    return ", ".join(f"CAST({c} AS INTEGER) AS {c}" if (flags_to_int and c in _FLAGS) else c for c in cols)


_LIVE, _LIVE_COLS, _LIVE_CHECKED = _recipe_ctes(["build_id"], "first", 99999, None)

CLEAN_LISTINGS = (
    _LIVE + f" SELECT CAST(row_number() OVER (ORDER BY flat_id) AS BIGINT) AS id, {_as_int(_LIVE_COLS, True)} FROM kept"
)

_DORMANT, _DORMANT_COLS, _ = _recipe_ctes(["build_id", "studio"], "none", 1100000, 500000000)
CLEAN_LISTINGS_DORMANT = _DORMANT + f" SELECT {', '.join(_DORMANT_COLS)} FROM kept"

_NB_A, _NB_A_COLS, _ = _recipe_ctes(["build_id", "studio"], "none", 800000, 500000000)
CLEAN_LISTINGS_NOTEBOOK_A = _NB_A + f" SELECT {', '.join(_NB_A_COLS)} FROM kept"

_NB_B, _NB_B_COLS, _ = _recipe_ctes(["build_id"], "none", 99999, None)
CLEAN_LISTINGS_NOTEBOOK_B = _NB_B + f" SELECT {_as_int(_NB_B_COLS, True)} FROM kept"

IQR_FENCES = _LIVE + " " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n,
       quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3,
       quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr,
       quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lower_fence,
       quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS upper_fence
FROM priced"""
    for c in _LIVE_CHECKED
)

CLEANING_REJECTS = _LIVE + """
SELECT flat_id, 'duplicate' AS stage FROM wide WHERE flat_id NOT IN (SELECT flat_id FROM dedup)
UNION ALL SELECT flat_id, 'price' FROM dedup WHERE flat_id NOT IN (SELECT flat_id FROM priced)
UNION ALL SELECT flat_id, 'outlier' FROM priced WHERE flat_id NOT IN (SELECT flat_id FROM kept)"""

APPLY_FITTED_FENCES = _LIVE + " SELECT w.flat_id, COALESCE(" + " AND ".join(
    f"({c}_q1 IS NULL OR w.{c} BETWEEN {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) AND {c}_q3 + 1.5 * ({c}_q3 - {c}_q1))"
    for c in _LIVE_CHECKED
) + ", false) AS passes FROM wide w, fences"


def _comparison(name: str, ctes: str) -> str:
    return ctes + f""" SELECT '{name}' AS recipe,
  (SELECT CAST(count(*) AS BIGINT) FROM wide) AS n_input,
  (SELECT CAST(count(*) AS BIGINT) FROM dedup) AS n_after_dedup,
  (SELECT CAST(count(*) AS BIGINT) FROM priced) AS n_after_price,
  (SELECT CAST(count(*) AS BIGINT) FROM kept) AS n_after_iqr,
  (SELECT CAST(sum(price) AS BIGINT) FROM kept) AS price_sum"""


CLEANING_RECIPE_COMPARISON = " UNION ALL ".join(
    f"SELECT * FROM ({_comparison(n, c)})"
    for n, c in [("live", _LIVE), ("dormant", _DORMANT), ("notebook_a", _NB_A), ("notebook_b", _NB_B)]
)

DUPLICATE_LISTING_GROUPS = f"""WITH {WIDE_CTE}
SELECT min(flat_id) AS first_flat_id, CAST(count(*) AS BIGINT) AS n_rows, list_sort(list(flat_id)) AS flat_ids
FROM wide GROUP BY {', '.join(c for c in _WIDE_COLS)} HAVING count(*) >= 2"""

_PROFILED = ["floor", "kitchen_area", "living_area", "rooms", "total_area", "price"]

NUMERIC_PROFILE = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT {_nan(f'CAST({c} AS DOUBLE)')} AS v FROM flats)"""
    for c in _PROFILED
)

PREVIEW_LISTINGS = """SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, *
FROM (SELECT * FROM flats ORDER BY id LIMIT 5)"""

LISTINGS_WITH_KNOWN_BUILDING = "SELECT * FROM flats WHERE building_id IN (SELECT id FROM buildings)"

ORPHAN_LISTINGS = """SELECT *, CASE WHEN building_id IS NULL THEN 'no_building_id' ELSE 'unknown_building' END AS reason
FROM flats WHERE building_id IS NULL OR building_id NOT IN (SELECT id FROM buildings)"""

CHECK_LISTING_KEYS = """SELECT 'flats' AS table_name, id AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM flats GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'buildings', id, CAST(count(*) AS BIGINT) FROM buildings GROUP BY id HAVING id IS NULL OR count(*) > 1"""

ASSIGN_KFOLD = _LIVE + """, clean AS (SELECT row_number() OVER (ORDER BY flat_id) AS id FROM kept),
sized AS (SELECT count(*) AS n FROM clean)
SELECT CAST(id AS BIGINT) AS id, CAST(CASE
  WHEN id - 1 < (n % 5) * (n // 5 + 1) THEN (id - 1) // (n // 5 + 1)
  ELSE (n % 5) + (id - 1 - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold
FROM clean, sized"""


def _distinct(table: str, cols_types: list[tuple[str, bool]]) -> str:
    parts = []
    for c, is_double in cols_types:
        v = _nan(c) if is_double else c
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(DISTINCT {v}) AS BIGINT) AS n_distinct, "
            f"CAST(count(*) - count({v}) AS BIGINT) AS n_null FROM {table}"
        )
    return " UNION ALL ".join(parts)


_FLATS_COLS = [
    ("id", False), ("building_id", False), ("floor", False), ("is_apartment", False), ("kitchen_area", True),
    ("living_area", True), ("rooms", False), ("studio", False), ("total_area", True), ("price", False),
]
_USERS_COLS = [
    ("id", False), ("customer_id", False), ("begin_date", False), ("end_date", False), ("type", False),
    ("paperless_billing", False), ("payment_method", False), ("monthly_charges", True), ("total_charges", True),
    ("internet_service", False), ("online_security", False), ("online_backup", False), ("device_protection", False),
    ("tech_support", False), ("streaming_tv", False), ("streaming_movies", False), ("gender", False),
    ("senior_citizen", False), ("partner", False), ("dependents", False), ("multiple_lines", False), ("target", False),
]

DISTINCT_COUNTS = _distinct("flats", _FLATS_COLS) + " UNION ALL " + _distinct("users_churn", _USERS_COLS)

_CHANGE_PAYLOAD = "building_id, floor, is_apartment, kitchen_area, living_area, rooms, studio, total_area, price"

UPSERT_LISTING_CHANGES = f"""WITH ch AS (SELECT DISTINCT * FROM flat_changes),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flat_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch
  ) WHERE rn = 1
)
SELECT f.* FROM flats f WHERE f.id NOT IN (SELECT flat_id FROM latest)
UNION ALL
SELECT flat_id AS id, {_CHANGE_PAYLOAD} FROM latest WHERE op <> 'delete'"""

_UPSERT_BODY = f"""ch AS (SELECT DISTINCT * FROM flat_changes),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flat_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch
  ) WHERE rn = 1
),
merged AS (
  SELECT f.* FROM flats f WHERE f.id NOT IN (SELECT flat_id FROM latest)
  UNION ALL SELECT flat_id AS id, {_CHANGE_PAYLOAD} FROM latest WHERE op <> 'delete'
)"""

_REFRESH, _, _ = _recipe_ctes(["build_id"], "first", 99999, None, prefix=f"WITH {_UPSERT_BODY}, {_wide_cte('merged')}")

REFRESH_CLEAN_LISTINGS = (
    _REFRESH + f" SELECT CAST(row_number() OVER (ORDER BY flat_id) AS BIGINT) AS id, {_as_int(_LIVE_COLS, True)} FROM kept"
)

_CLEAN_COLS = ", ".join(_LIVE_COLS)

LOAD_CLEAN_LISTINGS_UPSERT = f"""WITH stored AS ({CLEAN_LISTINGS}), new AS ({REFRESH_CLEAN_LISTINGS})
SELECT * FROM new UNION ALL SELECT * FROM stored WHERE id NOT IN (SELECT id FROM new)"""

SNAPSHOT_CLEAN_LISTINGS = f"SELECT id AS line, {_CLEAN_COLS} FROM ({CLEAN_LISTINGS})"

_WIDE_OUT = (
    "flat_id, floor, apartment, kitchen_area, living_area, rooms, studio, total_area, price, build_id, "
    "build_year, build_type, latitude, longitude, ceiling_height, flats_count, floors_total, has_elevator"
)

APPEND_NEW_LISTINGS = f"""WITH {WIDE_CTE},
ins AS (SELECT DISTINCT flat_id AS id, {_CHANGE_PAYLOAD} FROM (SELECT DISTINCT * FROM flat_changes) WHERE op = 'insert'),
{_wide_cte('ins').replace('wide AS', 'new_wide AS', 1)}
SELECT {_WIDE_OUT} FROM wide UNION ALL SELECT {_WIDE_OUT} FROM new_wide"""

CHANGE_FEED_DEDUP = """SELECT change_id, flat_id, op, timezone('UTC', changed_at) AS changed_at,
       timezone('UTC', ingested_at) AS ingested_at, building_id, floor, is_apartment, kitchen_area,
       living_area, rooms, studio, total_area, price
FROM (SELECT DISTINCT * FROM flat_changes)"""

LATE_CHANGE_QUARANTINE = """SELECT change_id, flat_id, timezone('UTC', changed_at) AS changed_at,
       timezone('UTC', ingested_at) AS ingested_at,
       (epoch_us(ingested_at) - epoch_us(changed_at)) / 1000000.0 AS delay_seconds
FROM (SELECT DISTINCT * FROM flat_changes)
WHERE (epoch_us(ingested_at) - epoch_us(changed_at)) / 1000000.0 > 86400"""

_STREAM_FENCES = " AND ".join(
    f"({c}_q1 IS NULL OR n.{c} BETWEEN {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) AND {c}_q3 + 1.5 * ({c}_q3 - {c}_q1))"
    for c in _LIVE_CHECKED
)

STREAM_CLEAN_NEW_LISTINGS = _LIVE + f""",
ins AS (SELECT DISTINCT flat_id AS id, {_CHANGE_PAYLOAD} FROM (SELECT DISTINCT * FROM flat_changes) WHERE op = 'insert'),
{_wide_cte('ins').replace('wide AS', 'new_wide AS', 1)}
SELECT n.flat_id, {', '.join(('CAST(n.' + c + ' AS INTEGER) AS ' + c) if c in _FLAGS else 'n.' + c for c in _LIVE_COLS)}
FROM new_wide n, fences WHERE n.price > 99999 AND {_STREAM_FENCES}"""

IQR_FENCES_BY_BUILDING_TYPE = _LIVE + """,
q AS (
  SELECT build_type, CAST(count(*) AS BIGINT) AS n, quantile_cont(price, 0.25) AS q1,
         quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
  FROM priced GROUP BY build_type
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.build_type, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       CAST((SELECT count(*) FROM priced p WHERE p.build_type IS NOT DISTINCT FROM f.build_type
              AND (p.price < f.lower_fence OR p.price > f.upper_fence)) AS BIGINT) AS n_outside
FROM f"""

OUTLIER_REASONS = _LIVE + " " + " UNION ALL ".join(
    f"""SELECT p.flat_id, '{c}' AS column_name,
       CASE WHEN p.{c} IS NULL THEN 'null'
            WHEN p.{c} < {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) THEN 'below' ELSE 'above' END AS reason,
       CAST(p.{c} AS DOUBLE) AS value
FROM priced p, fences
WHERE {c}_q1 IS NOT NULL AND (p.{c} IS NULL OR p.{c} < {c}_q1 - 1.5 * ({c}_q3 - {c}_q1)
                              OR p.{c} > {c}_q3 + 1.5 * ({c}_q3 - {c}_q1))"""
    for c in _LIVE_CHECKED
)


def _edge(i: str) -> str:
    return f"CASE WHEN ({i}) >= b THEN hi ELSE ({i}) * ((hi - lo) / b) + lo END"


def _bin_sql(v: str) -> str:
    g0 = f"least(CAST(trunc(({v} - lo) * (b / (hi - lo))) AS BIGINT), b - 1)"
    g1 = f"CASE WHEN {v} < {_edge(g0)} THEN {g0} - 1 ELSE {g0} END"
    g2 = f"CASE WHEN {v} >= {_edge('(' + g1 + ') + 1')} AND ({g1}) <> b - 1 THEN ({g1}) + 1 ELSE ({g1}) END"
    return f"CASE WHEN hi = lo THEN 0 ELSE {g2} END"


PRICE_HISTOGRAM_BY_ROOMS = f"""WITH clean AS ({CLEAN_LISTINGS}),
vals AS (SELECT rooms, CAST(price AS DOUBLE) AS v FROM clean WHERE price IS NOT NULL),
stats AS (SELECT rooms, min(v) AS lo, max(v) AS hi, CASE WHEN min(v) = max(v) THEN 1 ELSE 10 END AS b FROM vals GROUP BY rooms),
binned AS (SELECT s.rooms, {_bin_sql('x.v')} AS bin FROM vals x JOIN stats s ON x.rooms IS NOT DISTINCT FROM s.rooms),
counts AS (SELECT rooms, bin, count(*) AS n FROM binned GROUP BY rooms, bin),
bins AS (SELECT s.*, t.i FROM stats s, range(10) t(i) WHERE t.i < s.b)
SELECT bins.rooms, CAST(bins.i AS INTEGER) AS bin, {_edge('bins.i')} AS low, {_edge('bins.i + 1')} AS high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM bins LEFT JOIN counts c ON bins.rooms IS NOT DISTINCT FROM c.rooms AND bins.i = c.bin"""

PRICE_HISTOGRAM = f"""WITH clean AS ({CLEAN_LISTINGS}),
vals AS (SELECT CAST(price AS DOUBLE) AS v FROM clean WHERE price IS NOT NULL),
st AS (
  SELECT count(*) AS n, min(v) AS lo, max(v) AS hi,
         quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM vals
),
w AS (
  SELECT *, (hi - lo) / (log2(n) + 1.0) AS sturges, 2.0 * iqr * pow(n, -1.0 / 3.0) AS fd FROM st
),
stats AS (
  SELECT lo, hi, CASE WHEN hi = lo THEN 1
                      ELSE CAST(ceil((hi - lo) / (CASE WHEN fd > 0 THEN least(fd, sturges) ELSE sturges END)) AS BIGINT)
                 END AS b
  FROM w
),
binned AS (SELECT {_bin_sql('x.v')} AS bin FROM vals x, stats),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
bins AS (SELECT stats.*, t.i FROM stats, range((SELECT b FROM stats)) t(i))
SELECT CAST(bins.i AS INTEGER) AS bin, {_edge('bins.i')} AS low, {_edge('bins.i + 1')} AS high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM bins LEFT JOIN counts c ON bins.i = c.bin"""

_CLEAN_TYPES = [
    ("floor", "int"), ("apartment", "int"), ("kitchen_area", "double"), ("living_area", "double"),
    ("rooms", "int"), ("studio", "int"), ("total_area", "double"), ("price", "bigint"), ("build_year", "int"),
    ("build_type", "int"), ("latitude", "double"), ("longitude", "double"), ("ceiling_height", "double"),
    ("flats_count", "int"), ("floors_total", "int"), ("has_elevator", "int"),
]

LISTING_FEATURE_ROLES = f"WITH clean AS ({CLEAN_LISTINGS}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct, "
    + ("'label'" if c == "price" else "'numeric'" if t == "double" else f"CASE WHEN count(DISTINCT {c}) = 2 THEN 'binary' ELSE 'categorical' END")
    + " AS role FROM clean"
    for c, t in _CLEAN_TYPES
)

_PROFILED_WIDE = [
    "floor", "kitchen_area", "living_area", "rooms", "total_area", "price", "build_year", "build_type",
    "latitude", "longitude", "ceiling_height", "flats_count", "floors_total",
]


def _describe(stage: str, rel: str, c: str) -> str:
    return f"""SELECT '{stage}' AS stage, '{c}' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM {rel})"""


PROFILE_BEFORE_AFTER_CLEANING = f"WITH {WIDE_CTE}, clean AS ({CLEAN_LISTINGS}) " + " UNION ALL ".join(
    [_describe("before", "wide", c) for c in _PROFILED_WIDE] + [_describe("after", "clean", c) for c in _PROFILED_WIDE]
)

FENCE_STABILITY = _LIVE + """,
ranked AS (SELECT *, row_number() OVER (ORDER BY flat_id) - 1 AS pos, count(*) OVER () AS cnt FROM priced),
folded AS (
  SELECT *, CAST(CASE WHEN pos < (cnt % 5) * (cnt // 5 + 1) THEN pos // (cnt // 5 + 1)
                      ELSE (cnt % 5) + (pos - (cnt % 5) * (cnt // 5 + 1)) // (cnt // 5) END AS INTEGER) AS fold
  FROM ranked
) """ + " UNION ALL ".join(
    f"""SELECT fold, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n,
       quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lower_fence,
       quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS upper_fence,
       (SELECT {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) FROM fences) AS full_lower_fence,
       (SELECT {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) FROM fences) AS full_upper_fence
FROM folded GROUP BY fold"""
    for c in _LIVE_CHECKED
)

LISTING_PRICE_DRIFT = """WITH ch AS (SELECT DISTINCT * FROM flat_changes),
j AS (
  SELECT b.building_type_int AS build_type,
         CAST(date_trunc('month', timezone('UTC', c.changed_at)) AS DATE) AS month,
         CAST(c.price AS DOUBLE) AS price
  FROM ch c JOIN buildings b ON c.building_id = b.id
  WHERE c.op <> 'delete'
)
SELECT build_type, month, CAST(count(price) AS BIGINT) AS n,
       quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
FROM j GROUP BY build_type, month"""
