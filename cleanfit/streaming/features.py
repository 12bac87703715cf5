"""Streaming jobs that keep features and statistics of the listings current."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cleanfit.functions.columns import nan_to_null
from cleanfit.operators.encoders import TargetTableModel, fit_target_table, saved_target_table
from cleanfit.plans import listings as L
from cleanfit.plans.changes import PAYLOAD
from cleanfit.sources.tables import TableStore, path_exists
from cleanfit.streaming.changes import RUN_AVAILABLE, StreamPaths, cleaning_fences, kept_inserts, read_feed, run_to_end

# ---------------------------------------------------------------- distinct counts

#: Sketches have 2^14 registers, for a standard error of 0.8 %; small counts are exact.
SKETCH_BITS = 14


def column_sketches(rows: DataFrame, columns: Sequence[str], month: Column) -> DataFrame:
    """A distinct-value sketch of every column for each `month`; NaN counts as NULL."""

    def text(name: str) -> Column:
        # Adding zero makes the two zeros of floating-point numbers one value.
        value = F.col(name) + F.lit(0.0) if dict(rows.dtypes)[name] in ("float", "double") else F.col(name)
        return value.cast("string")

    sketches = [F.hll_sketch_agg(text(c), SKETCH_BITS).alias(c) for c in columns]
    wide = nan_to_null(rows).groupBy(month.alias("month")).agg(*sketches)
    return wide.unpivot("month", list(columns), "column_name", "sketch")


class DistinctCounts:
    """Distinct counts by column and month of arrival, stored as mergeable sketches.

    Merging the same rows again changes nothing, so redelivered changes and batches that
    are replayed after a failure do no harm. The state has one sketch for each column and
    month, however many rows went in.
    """

    TABLE = "column_sketches"

    def __init__(self, store: TableStore):
        self.store = store

    def exists(self) -> bool:
        return self.store.exists(self.TABLE)

    def create(self, rows: DataFrame, columns: Sequence[str]) -> None:
        """Start from rows that were there before the first month."""
        self.store.replace(self.TABLE, column_sketches(rows, columns, F.lit(None).cast("date")).coalesce(1))

    def merge(self, rows: DataFrame, columns: Sequence[str], arrived: str) -> None:
        # Months are those of UTC, whatever the session's time zone.
        day = F.date_from_unix_date(F.floor(F.unix_seconds(arrived) / 86_400).cast("int"))
        new = column_sketches(rows, columns, F.trunc(day, "month"))
        both = self.store.read(self.TABLE).unionByName(new)
        merged = both.groupBy("month", "column_name").agg(F.hll_union_agg("sketch").alias("sketch"))
        self.store.replace(self.TABLE, merged.coalesce(1))

    def by_month(self) -> DataFrame:
        """The values of each column seen up to the end of each month."""
        so_far = Window.partitionBy("column_name").orderBy(F.asc_nulls_first("month"))
        seen = self.store.read(self.TABLE).withColumn("seen", F.hll_union_agg("sketch").over(so_far))
        return seen.where("month is not null").select("month", "column_name", F.hll_sketch_estimate("seen").alias("n_distinct_approx"))


def count_stream(stream: DataFrame, counts: DistinctCounts, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Merge the values of each batch of changes into the counts."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts.merge(batch.withColumnRenamed("flat_id", "id"), ["id", *PAYLOAD], "ingested_at")

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint)
    return query.trigger(**(trigger or RUN_AVAILABLE)).start()


def stream_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of every listing column, month by month, as the change
    feed adds values to those of the stored listings."""
    store = L.store_for(spark, data_dir)
    counts = DistinctCounts(TableStore(spark, store.path("streams", "stream_distinct_counts", "state")))
    if not counts.exists():
        counts.create(L.read_flats(spark, data_dir), ["id", *PAYLOAD])
    run_to_end(count_stream(read_feed(spark, data_dir), counts, StreamPaths(store, "stream_distinct_counts")))
    return counts.by_month()


# ---------------------------------------------------------------- building price level


def fit_building_prices(wide: DataFrame) -> TargetTableModel:
    """The price level of each building by its clean listings."""
    steps = L.clean_steps(wide, L.LIVE)
    buildings = wide.select(L.KEY, "build_id")
    rows = steps.fenced.select(L.KEY, L.PRICE).join(buildings, L.KEY)
    return fit_target_table(rows, "build_id", L.PRICE, "build_price")


def encode_stream(
    stream: DataFrame, buildings: DataFrame, fences: list, encoder: TargetTableModel, paths: StreamPaths, trigger: dict | None = None
) -> StreamingQuery:
    """Append the price level of its building to every insert that passes the cleaning."""
    kept = kept_inserts(stream, buildings, fences).select("change_id", L.KEY, "build_id")
    query = encoder.transform(kept).writeStream.format("parquet").option("path", paths.out)
    return query.option("checkpointLocation", paths.checkpoint).trigger(**(trigger or RUN_AVAILABLE)).start()


def stream_building_price_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each streamed new listing its building's price level.

    The encoder is fitted and saved when the stream first starts; every start loads it.
    """
    store = L.store_for(spark, data_dir)
    path = store.path("models", "building_price_encoder")
    if not path_exists(spark, f"{path}/values/_SUCCESS"):
        fit_building_prices(L.current_wide(spark, data_dir)).write().overwrite().save(path)
    paths = StreamPaths(store, "stream_building_price_encoding")
    fences = cleaning_fences(spark, data_dir)
    run_to_end(encode_stream(read_feed(spark, data_dir), L.read_buildings(spark, data_dir), fences, saved_target_table(spark, path), paths))
    return spark.read.schema("change_id long, flat_id long, build_id long, build_price double").parquet(paths.out)
