"""Scoring of stored cross-validation predictions and their fold summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfit.operators.metrics import best_thresholds, classification_metrics, fold_means, regression_metrics
from cleanfit.operators.quantiles import exact_quantiles
from cleanfit.plans.listings import read_flats, store_for
from cleanfit.session import ensure_checkpoint_dir
from cleanfit.sources import schemas as S
from cleanfit.sources.snapshot import write_json_report
from cleanfit.sources.tables import read_input

RUN_FOLD = ["run_id", "fold"]


def price_metrics_by_fold(predictions: DataFrame) -> DataFrame:
    """R2, negated MSE, RMSE and negated MAPE per (run, fold); exact repeated
    rows (retried writes) count once."""
    return regression_metrics(predictions.distinct(), "price", "predicted", RUN_FOLD)


def churn_metrics_by_fold(predictions: DataFrame) -> DataFrame:
    """F1, ROC AUC from scores and from hard labels per (run, fold)."""
    return classification_metrics(predictions.distinct(), "target", "score", "predicted", RUN_FOLD)


def regression_metrics_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_metrics_by_fold(read_input(spark, data_dir, "price_predictions", S.PRICE_PREDICTIONS))


def classification_metrics_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_metrics_by_fold(read_input(spark, data_dir, "churn_predictions", S.CHURN_PREDICTIONS))


PRICE_SUMMARY = {
    "test_r2": "r2",
    "test_neg_mean_squared_error": "neg_mse",
    "test_neg_mean_absolute_percentage_error": "neg_mape",
}
CHURN_SUMMARY = {"test_f1": "f1", "test_roc_auc": "roc_auc"}


def cv_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold means per price run, rounded half to even to 3 places; written as
    one JSON object per run."""
    out = fold_means(regression_metrics_by_fold(spark, data_dir), ["run_id"], PRICE_SUMMARY, 3)
    store = store_for(spark, data_dir)
    write_json_report(out.orderBy("run_id"), store.path("reports", "price_cv_summary.json"))
    return out


def churn_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold means per churn run, rounded half to even to 2 places."""
    out = fold_means(classification_metrics_by_fold(spark, data_dir), ["run_id"], CHURN_SUMMARY, 2)
    store = store_for(spark, data_dir)
    write_json_report(out.orderBy("run_id"), store.path("reports", "churn_cv_summary.json"))
    return out


def choose_churn_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each churn run the score from which on labelling customers as leaving gives the
    best F1, beside the F1 of the fixed threshold that scoring uses."""
    predictions = read_input(spark, data_dir, "churn_predictions", S.CHURN_PREDICTIONS).distinct()
    return best_thresholds(predictions, "target", "score", ["run_id"])


def residual_quartiles(predictions: DataFrame, flats: DataFrame) -> DataFrame:
    """Quartiles of price minus prediction for each run and room count; exact repeated rows
    count once. Listings that are unknown or have no room count form a group of their own."""
    rooms = flats.select(F.col("id").alias("flat_id"), "rooms")
    rows = predictions.distinct().join(rooms, "flat_id", "left")
    rows = rows.select("run_id", "rooms", (F.col("price") - F.col("predicted")).alias("residual")).checkpoint()
    groups = ["run_id", "rooms"]
    quartiles = exact_quantiles(rows, "residual", [0.25, 0.5, 0.75], groups, names=["q1", "median", "q3"])
    sizes = rows.groupBy(F.col("run_id").alias("_run"), F.col("rooms").alias("_rooms")).agg(F.count("*").alias("rows"))
    same = quartiles["run_id"].eqNullSafe(sizes["_run"]) & quartiles["rooms"].eqNullSafe(sizes["_rooms"])
    return quartiles.join(sizes, same).select(*groups, "n", (F.col("rows") - F.col("n")).alias("n_skipped"), "q1", "median", "q3")


def price_residuals_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out price residuals by model run and room count, to see where a model is biased."""
    ensure_checkpoint_dir(spark)
    predictions = read_input(spark, data_dir, "price_predictions", S.PRICE_PREDICTIONS)
    return residual_quartiles(predictions, read_flats(spark, data_dir))
