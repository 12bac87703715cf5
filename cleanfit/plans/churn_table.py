"""The clean customer table: one spelling per category, one row per contract, and no
label that contradicts the contract's dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfit.functions.columns import nan_to_null
from cleanfit.operators.cleaning import keep_first
from cleanfit.plans.churn import KEY, read_users
from cleanfit.plans.listings import store_for
from cleanfit.sources import schemas as S

CLEAN_USERS_TABLE = "clean_users_churn"
QUARANTINE_TABLE = "contradictory_users_churn"
#: Text columns that hold categories.
CATEGORIES = tuple(f.name for f in S.USERS_CHURN.fields if f.dataType.simpleString() == "string" and f.name != "customer_id")


def tidy_text(value: Column) -> Column:
    """White space cut at both ends and each run within turned into one space; empty
    text becomes NULL."""
    return F.nullif(F.btrim(F.regexp_replace(value, r"[ \t\n\x0B\f\r]+", " ")), F.lit(""))


def unify_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Give values that differ only in case their most frequent spelling, ties to the
    smallest by code point.

    Only spellings to be replaced are joined back, so a column written in one way
    throughout costs no join.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns))).alias("pair")
    counts = df.select(pairs).select("pair.*").where("value is not null").groupBy("column", "value").count()
    best = F.min(F.struct(-F.col("count"), F.col("value").alias("value")))["value"].alias("best")
    chosen = counts.groupBy("column", F.lower("value").alias("folded")).agg(best, F.collect_list("value").alias("values"))
    other = chosen.select("column", "best", F.explode("values").alias("value")).where("value != best").checkpoint()
    for column in [r[0] for r in other.select("column").distinct().collect()]:
        names = other.where(F.col("column") == column).select(F.col("value").alias(column), "best")
        df = df.join(names, column, "left").withColumn(column, F.coalesce("best", column)).select(*df.columns)
    return df


def clean_users(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean contracts and those whose label contradicts their end date.

    Rows equal in everything but the id are one contract, under its smallest id.
    """
    tidy = nan_to_null(users).withColumns({c: tidy_text(F.col(c)) for c in CATEGORIES})
    unified = unify_spellings(tidy, CATEGORIES)
    contracts = keep_first(unified, [c for c in users.columns if c != KEY], KEY).select(*users.columns)
    contradictory = F.coalesce((F.col("target") == 1) == F.col("end_date").isNull(), F.lit(False))
    return contracts.where(~contradictory), contracts.where(contradictory)


def clean_churn_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored clean customer table and its quarantine."""
    store = store_for(spark, data_dir)
    clean, quarantine = clean_users(read_users(spark, data_dir))
    store.replace(QUARANTINE_TABLE, quarantine, S.USERS_CHURN)
    store.replace(CLEAN_USERS_TABLE, clean, S.USERS_CHURN)
    return store.read(CLEAN_USERS_TABLE, S.USERS_CHURN)
