"""DuckDB SQL stating what the evaluation jobs return, used as test oracles."""

REGRESSION_METRICS_BY_FOLD = """WITH d AS (SELECT DISTINCT * FROM price_predictions),
u AS (
  SELECT run_id, fold, CAST(price AS DOUBLE) AS y,
         CASE WHEN isnan(predicted) OR lower(CAST(predicted AS VARCHAR)) LIKE '%nan' THEN NULL ELSE predicted END AS p
  FROM d
),
a AS (
  SELECT run_id, fold, count(p) AS n, count(*) - count(p) AS n_skipped,
         sum((y - p) * (y - p)) AS ss_res,
         var_pop(CASE WHEN p IS NOT NULL THEN y END) * count(p) AS ss_tot,
         avg((y - p) * (y - p)) AS mse,
         avg(abs(y - p) / greatest(abs(y), pow(2, -52))) AS mape
  FROM u GROUP BY run_id, fold
)
SELECT run_id, fold, CAST(n AS BIGINT) AS n, CAST(n_skipped AS BIGINT) AS n_skipped,
       CASE WHEN n < 2 THEN NULL
            WHEN ss_tot = 0 THEN CASE WHEN ss_res = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - ss_res / ss_tot END AS r2,
       -mse AS neg_mse, sqrt(mse) AS rmse, -mape AS neg_mape
FROM a"""

CLASSIFICATION_METRICS_BY_FOLD = """WITH d AS (SELECT DISTINCT * FROM churn_predictions),
u AS (SELECT *, (score IS NOT NULL AND NOT isnan(score) AND lower(CAST(score AS VARCHAR)) NOT LIKE '%nan') AS used FROM d),
r AS (
  SELECT run_id, fold, target,
         rank() OVER (PARTITION BY run_id, fold ORDER BY score)
           + (count(*) OVER (PARTITION BY run_id, fold, score) - 1) / 2.0 AS avg_rank
  FROM u WHERE used
),
auc AS (
  SELECT run_id, fold,
         CASE WHEN sum(target) > 0 AND sum(1 - target) > 0 THEN
           (sum(CASE WHEN target = 1 THEN avg_rank END) - sum(target) * (sum(target) + 1) / 2.0)
             / (sum(target) * sum(1 - target)) END AS roc_auc
  FROM r GROUP BY run_id, fold
),
c AS (
  SELECT run_id, fold,
         count(*) FILTER (WHERE used) AS n,
         count(*) FILTER (WHERE used AND target = 1) AS n_pos,
         count(*) FILTER (WHERE NOT used) AS n_skipped,
         count(*) FILTER (WHERE used AND target = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE used AND target = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE used AND target = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE used AND target = 0 AND predicted = 0) AS tn
  FROM u GROUP BY run_id, fold
)
SELECT c.run_id, c.fold, CAST(n AS BIGINT) AS n, CAST(n_pos AS BIGINT) AS n_pos,
       CAST(n_skipped AS BIGINT) AS n_skipped,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
       auc.roc_auc,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2.0 END AS hard_auc
FROM c LEFT JOIN auc ON c.run_id = auc.run_id AND c.fold = auc.fold"""

CV_FOLD_SUMMARY = f"""SELECT run_id, CAST(count(*) FILTER (WHERE n > 0) AS BIGINT) AS n_folds,
       round_even(avg(r2), 3) AS test_r2,
       round_even(avg(neg_mse), 3) AS test_neg_mean_squared_error,
       round_even(avg(neg_mape), 3) AS test_neg_mean_absolute_percentage_error
FROM ({REGRESSION_METRICS_BY_FOLD}) GROUP BY run_id"""

CHURN_CV_SUMMARY = f"""SELECT run_id, CAST(count(*) FILTER (WHERE n > 0) AS BIGINT) AS n_folds,
       round_even(avg(f1), 2) AS test_f1, round_even(avg(roc_auc), 2) AS test_roc_auc
FROM ({CLASSIFICATION_METRICS_BY_FOLD}) GROUP BY run_id"""

CHOOSE_CHURN_THRESHOLD = """WITH d AS (SELECT DISTINCT * FROM churn_predictions),
u AS (SELECT run_id, target, score FROM d WHERE score IS NOT NULL AND lower(CAST(score AS VARCHAR)) NOT LIKE '%nan'),
c AS (
  SELECT t.run_id, t.score AS threshold,
         count(*) FILTER (WHERE u.score >= t.score AND u.target = 1) AS tp,
         count(*) FILTER (WHERE u.score >= t.score AND u.target <> 1) AS fp,
         count(*) FILTER (WHERE u.score < t.score AND u.target = 1) AS fn
  FROM (SELECT DISTINCT run_id, score FROM u) t JOIN u USING (run_id) GROUP BY t.run_id, t.score
),
f AS (
  SELECT run_id, threshold, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec
  FROM c
),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) AS place FROM f) WHERE place = 1),
h AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE score > 0.5 AND target = 1) AS tp,
         count(*) FILTER (WHERE score > 0.5) + count(*) FILTER (WHERE target = 1) AS marked
  FROM u GROUP BY run_id
)
SELECT r.run_id, coalesce(h.n, 0) AS n, threshold, f1, prec AS precision, rec AS recall,
       CASE WHEN marked IS NULL THEN NULL WHEN marked > 0 THEN 2 * tp / marked ELSE 0 END AS f1_at_half
FROM (SELECT DISTINCT run_id FROM d) r LEFT JOIN best USING (run_id) LEFT JOIN h USING (run_id)"""

PRICE_RESIDUALS_BY_SEGMENT = """
WITH p AS (SELECT DISTINCT * FROM price_predictions),
r AS (
    SELECT run_id, f.rooms, CASE WHEN isnan(predicted) THEN NULL ELSE p.price - predicted END AS residual
    FROM p LEFT JOIN flats f ON f.id = p.flat_id
)
SELECT run_id, rooms, count(residual) AS n, count(*) - count(residual) AS n_skipped,
    quantile_cont(residual, 0.25) AS q1, quantile_cont(residual, 0.5) AS median, quantile_cont(residual, 0.75) AS q3
FROM r GROUP BY run_id, rooms
"""
