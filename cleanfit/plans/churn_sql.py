"""DuckDB SQL stating what the churn jobs return, used as test oracles.

Roles are computed from the data inside each statement: a text column with
exactly two distinct non-NULL values is binary, any other text column is
categorical.
"""

from __future__ import annotations

# Text columns of users_churn in table order (customer_id is an identifier).
_TEXT = [
    "type", "paperless_billing", "payment_method", "internet_service", "online_security", "online_backup",
    "device_protection", "tech_support", "streaming_tv", "streaming_movies", "gender", "partner", "dependents",
    "multiple_lines",
]
# Every users_churn column but the identifiers and dates, with its SQL type name.
_ROLE_COLUMNS = [
    ("type", "string"), ("paperless_billing", "string"), ("payment_method", "string"),
    ("monthly_charges", "double"), ("total_charges", "double"), ("internet_service", "string"),
    ("online_security", "string"), ("online_backup", "string"), ("device_protection", "string"),
    ("tech_support", "string"), ("streaming_tv", "string"), ("streaming_movies", "string"),
    ("gender", "string"), ("senior_citizen", "int"), ("partner", "string"), ("dependents", "string"),
    ("multiple_lines", "string"), ("target", "int"),
]


def _nan(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) OR lower(CAST({expr} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {expr} END"


_LONG = "long AS (" + " UNION ALL ".join(
    f"SELECT id, '{c}' AS feature, {i} AS col_pos, {c} AS cat, target FROM users_churn" for i, c in enumerate(_TEXT)
) + ")"
_ROLES = "roles AS (SELECT feature, count(DISTINCT cat) AS nd FROM long GROUP BY feature)"

CHURN_FEATURE_ROLES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST(count(DISTINCT {_nan(c) if t == 'double' else c}) AS BIGINT) AS n_distinct, "
    + (
        "'label'" if c == "target"
        else "'numeric'" if t == "double"
        else "'unused'" if t == "int"
        else f"CASE WHEN count(DISTINCT {c}) = 2 THEN 'binary' ELSE 'categorical' END"
    )
    + " AS role FROM users_churn"
    for c, t in _ROLE_COLUMNS
)

_ONE_HOT_CTES = f"""WITH {_LONG}, {_ROLES},
cats AS (SELECT DISTINCT l.feature, l.col_pos, l.cat FROM long l JOIN roles r ON l.feature = r.feature WHERE r.nd = 2),
ranked AS (
  SELECT feature, col_pos, cat,
         row_number() OVER (PARTITION BY feature ORDER BY cat NULLS LAST) AS rk,
         count(*) OVER (PARTITION BY feature) AS k
  FROM cats
),
kept AS (SELECT feature, col_pos, cat, rk FROM ranked WHERE NOT (k = 2 AND rk = 1))"""

CHURN_ONE_HOT = _ONE_HOT_CTES + """
SELECT l.id, k.feature || '_' || coalesce(k.cat, 'None') AS feature,
       CASE WHEN l.cat IS NOT DISTINCT FROM k.cat THEN 1.0 ELSE 0.0 END AS value
FROM long l JOIN kept k ON l.feature = k.feature"""

_ENCODED = f"""{_LONG}, {_ROLES},
encoded AS (SELECT l.* FROM long l JOIN roles r ON l.feature = r.feature WHERE r.nd <> 2),
prior AS (SELECT avg(target) AS p FROM users_churn)"""

CHURN_TARGET_ENCODING = f"""WITH {_ENCODED}
SELECT id, feature,
       (coalesce(sum(target) OVER w, 0) + p) / (count(*) OVER w + 1) AS value
FROM encoded, prior
WINDOW w AS (PARTITION BY feature, cat ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

APPLY_TARGET_ENCODING = f"""WITH {_LONG}, {_ROLES},
encoded AS (SELECT l.* FROM long l JOIN roles r ON l.feature = r.feature WHERE r.nd <> 2),
ranked AS (SELECT id, row_number() OVER (ORDER BY id) AS r, count(*) OVER () AS n FROM users_churn),
med AS (SELECT id AS m FROM ranked WHERE r = (n - 1) // 2 + 1),
prior AS (SELECT avg(target) AS p FROM users_churn WHERE id <= (SELECT m FROM med)),
tot AS (
  SELECT feature, cat, sum(target) AS s, count(*) AS n FROM encoded
  WHERE id <= (SELECT m FROM med) GROUP BY feature, cat
)
SELECT e.id, e.feature, CASE WHEN t.n >= 2 THEN (t.s + p) / (t.n + 1) ELSE p END AS value
FROM encoded e LEFT JOIN tot t ON e.feature = t.feature AND e.cat IS NOT DISTINCT FROM t.cat, prior"""

BALANCED_CLASS_WEIGHTS = """WITH c AS (SELECT target, count(*) AS m FROM users_churn GROUP BY target)
SELECT u.id, u.target, (SELECT max(m) FROM c) / c.m AS weight FROM users_churn u JOIN c ON u.target = c.target"""

ASSIGN_STRATIFIED_FOLDS = """WITH cls AS (SELECT target, count(*) AS m, min(id) AS first FROM users_churn GROUP BY target),
ord AS (
  SELECT target, m, coalesce(sum(m) OVER (ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
  FROM cls
),
pos AS (SELECT id, target, row_number() OVER (PARTITION BY target ORDER BY id) - 1 AS p FROM users_churn),
sizes AS (
  SELECT target, f, m // 5 + CASE WHEN ((f - s) % 5 + 5) % 5 < m % 5 THEN 1 ELSE 0 END AS size
  FROM ord, range(5) t(f)
),
bounds AS (SELECT target, f, sum(size) OVER (PARTITION BY target ORDER BY f) AS hi FROM sizes)
SELECT id, target, CAST(min(f) AS INTEGER) AS fold FROM pos JOIN bounds USING (target) WHERE p < hi GROUP BY id, target"""

# Text columns that hold categories, and the columns that tell contracts apart.
_CATEGORIES = (
    "type", "paperless_billing", "payment_method", "internet_service", "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies", "gender", "partner", "dependents", "multiple_lines",
)
_NUMBERS = ("monthly_charges", "total_charges")
_REST = ("customer_id", "begin_date", "end_date", "senior_citizen", "target")


def _tidied(column: str) -> str:
    return f"nullif(trim(regexp_replace({column}, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')), '') AS {column}"


def _spelling(column: str) -> str:
    return (
        f"spell_{column} AS (SELECT lower({column}) AS folded, {column} AS best FROM tidy WHERE {column} IS NOT NULL GROUP BY {column} "
        f"QUALIFY row_number() OVER (PARTITION BY lower({column}) ORDER BY count(*) DESC, {column}) = 1)"
    )


_NUMBER_COLUMNS = ", ".join(f"{_nan(c)} AS {c}" for c in _NUMBERS)
_COMPARED = ", ".join((*_CATEGORIES, *_NUMBERS, *_REST))
_SPELLED = ", ".join(f"spell_{c}.best AS {c}" for c in _CATEGORIES)

CLEAN_CHURN_USERS = f"""WITH tidy AS (SELECT id, {", ".join(map(_tidied, _CATEGORIES))}, {_NUMBER_COLUMNS}, {", ".join(_REST)} FROM users_churn),
{", ".join(map(_spelling, _CATEGORIES))},
unified AS (
  SELECT tidy.id, {_SPELLED}, {", ".join((*_NUMBERS, *_REST))} FROM tidy
  {" ".join(f"LEFT JOIN spell_{c} ON spell_{c}.folded = lower(tidy.{c})" for c in _CATEGORIES)}
),
contracts AS (SELECT min(id) AS id, {_COMPARED} FROM unified GROUP BY {_COMPARED})
SELECT id, customer_id, begin_date, end_date, type, paperless_billing, payment_method, monthly_charges, total_charges, internet_service,
       online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, gender, senior_citizen,
       partner, dependents, multiple_lines, target
FROM contracts WHERE (target = 1) = (end_date IS NOT NULL)"""
