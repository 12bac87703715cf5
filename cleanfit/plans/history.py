"""Every version of each listing with the time for which it held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanfit.plans import listings as L
from cleanfit.plans.changes import PAYLOAD, read_changes

HISTORY_TABLE = "listing_history"
#: DuckDB SQL for the same rows.
LISTING_HISTORY = """WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flat_id, changed_at ORDER BY change_id DESC) AS place FROM flat_changes
  ) WHERE place = 1
),
versions AS (
  SELECT flat_id, op, changed_at AS valid_from, building_id, floor, is_apartment, kitchen_area, living_area, rooms, studio, total_area, price FROM counted
  UNION ALL
  SELECT id, 'stored', NULL, building_id, floor, is_apartment, kitchen_area, living_area, rooms, studio, total_area, price FROM flats
),
ended AS (SELECT *, lead(valid_from) OVER (PARTITION BY flat_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM versions)
SELECT flat_id, CAST(valid_from AS TIMESTAMP) AS valid_from, CAST(valid_to AS TIMESTAMP) AS valid_to, building_id, floor, is_apartment, kitchen_area, living_area, rooms, studio, total_area, price
FROM ended WHERE op <> 'delete'"""


def version_history(flats: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version: `flat_id`, `valid_from`, `valid_to` and the listing's columns.

    The stored listing is the first version, with an open start. Every insert or update
    starts a version and ends the one before; a delete only ends it. Of changes at the same
    time the greatest change_id counts; redelivered copies count once.

    The end of a version is looked up within its day, and where the day has no later
    change, among the first changes of later days. So a listing with very many changes is
    spread over as many groups as it has days.
    """
    image = F.struct(*PAYLOAD, "op")
    counted = changes.groupBy("flat_id", "changed_at").agg(F.max_by(image, "change_id").alias("image"))
    counted = counted.withColumn("day", F.to_date("changed_at"))
    days = counted.groupBy("flat_id", "day").agg(F.min("changed_at").alias("first"))
    later = Window.partitionBy("flat_id").orderBy("day")
    days = days.select("flat_id", "day", "first", F.lead("first").over(later).alias("next_day"), F.lag("day").over(later).isNull().alias("is_first"))
    within = Window.partitionBy("flat_id", "day").orderBy("changed_at")
    ended = counted.withColumn("next", F.lead("changed_at").over(within)).join(days.drop("first", "is_first"), ["flat_id", "day"])
    changed = ended.where("image.op != 'delete'").select(
        "flat_id", F.col("changed_at").alias("valid_from"), F.coalesce("next", "next_day").alias("valid_to"), *(F.col(f"image.{c}").alias(c) for c in PAYLOAD)
    )
    firsts = days.where("is_first").select(F.col("flat_id").alias("id"), F.col("first").alias("valid_to"))
    stored = flats.join(firsts, "id", "left").select(F.col("id").alias("flat_id"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", *PAYLOAD)
    return stored.unionByName(changed)


def listings_as_of(history: DataFrame, time: Column | None = None) -> DataFrame:
    """The listings as they were at `time`, or as they are now."""
    if time is None:
        held = F.col("valid_to").isNull()
    else:
        held = (F.col("valid_from").isNull() | (F.col("valid_from") <= time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.where(held).select(F.col("flat_id").alias("id"), *PAYLOAD)


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all listings to its own table."""
    store = L.store_for(spark, data_dir)
    store.replace(HISTORY_TABLE, version_history(L.read_flats(spark, data_dir), read_changes(spark, data_dir)))
    return store.read(HISTORY_TABLE)
