"""What the change feed does to the training data, listing by listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfit.operators.cleaning import booleans_to_int
from cleanfit.plans import listings as L
from cleanfit.plans.changes import merge_changes, read_changes
from cleanfit.session import ensure_checkpoint_dir


class CleanedListings:
    """Listings cleaned with the live recipe, under the smallest flat_id of equal rows."""

    def __init__(self, flats: DataFrame, buildings: DataFrame):
        self.flats = flats
        self.wide = L.wide_listings(flats, buildings)
        self.steps = L.clean_steps(self.wide, L.LIVE)
        self.rows = booleans_to_int(self.steps.fenced)

    def why_missing(self, keys: DataFrame) -> DataFrame:
        """For each flat_id that isn't among the clean rows, the step that it fell out at."""
        listed = self.flats.select(F.col("id").alias(L.KEY)).join(keys, L.KEY, "left_semi")
        rejected = L.rejected(self.wide, self.steps, L.LIVE).join(keys, L.KEY, "left_semi")
        joined = self.wide.select(L.KEY).join(keys, L.KEY, "left_semi").withColumn("in_wide", F.lit(True))
        found = keys.join(listed.withColumn("listed", F.lit(True)), L.KEY, "left").join(joined, L.KEY, "left").join(rejected, L.KEY, "left")
        reason = F.when(F.col("listed").isNull(), "absent").when(F.col("in_wide").isNull(), "no_building").otherwise(F.col("stage"))
        return found.select(L.KEY, reason.alias("reason"))


def differences(old: CleanedListings, new: CleanedListings) -> DataFrame:
    """Listings that only one of two clean tables has, or whose values differ, and why."""
    columns = [c for c in old.rows.columns if c != L.KEY]

    def side(cleaned: CleanedListings, name: str) -> DataFrame:
        return cleaned.rows.select(L.KEY, F.struct(*columns).alias(name))

    both = side(old, "old").join(side(new, "new"), L.KEY, "full")
    both = both.where(~F.col("old").eqNullSafe(F.col("new")))
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns)))
    found = both.select(
        L.KEY,
        status.alias("status"),
        F.when(status == "changed", changed).alias("changed_columns"),
        F.col(f"old.{L.PRICE}").alias("old_price"),
        F.col(f"new.{L.PRICE}").alias("new_price"),
    ).checkpoint()
    reasons = old.why_missing(found.where("status = 'added'").select(L.KEY)).unionAll(
        new.why_missing(found.where("status = 'removed'").select(L.KEY))
    )
    return found.join(reasons, L.KEY, "left").select(L.KEY, "status", "reason", "changed_columns", "old_price", "new_price")


def compare_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the clean listings before and after merging the change feed."""
    ensure_checkpoint_dir(spark)
    flats, buildings = L.read_flats(spark, data_dir), L.read_buildings(spark, data_dir)
    old = CleanedListings(flats, buildings)
    new = CleanedListings(merge_changes(flats, read_changes(spark, data_dir)), buildings)
    found = differences(old, new).checkpoint()
    old.steps.priced.unpersist()
    new.steps.priced.unpersist()
    return found
