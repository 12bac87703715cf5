"""Limits on what is broadcast and on what is handed to Python workers at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
#: Documents handed over at once. Spark's default of 10,000 makes batches of many megabytes.
BATCH_DOCUMENTS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Have the session hand whole documents to Python workers in small batches, which keeps
    the memory of both sides low. It stays set, since results are computed later."""
    rows = int(spark.conf.get(_BATCH_SETTING))
    if rows <= 0 or rows > BATCH_DOCUMENTS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_DOCUMENTS))


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table of a few narrow columns for broadcast if it has at most `rows` rows.

    A larger one is joined by shuffle. The rows are counted, so `df` should be stored.
    """
    return F.broadcast(df) if df.count() <= rows else df
