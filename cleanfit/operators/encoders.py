"""A target encoder for columns with any number of values: its totals are a table."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TargetTableModel(Model, MLWritable, MLReadable):
    """Adds `output`, the smoothed mean label of each row's value in `column`.

    `values` holds `code` and `value` for codes seen at least twice in training; all others,
    NULL included, get `prior`, the mean over all training rows. Values are joined, never
    held by the driver, so their number has no limit, and Spark broadcasts them only if they
    are small. It works on streams too. Saved, the model is a folder with its settings and
    the values as Parquet; it can be a stage of a pipeline.
    """

    def __init__(self, values: DataFrame | None = None, column: str = "", output: str = "", prior: float | None = None):
        super().__init__()
        self.values, self.column, self.output, self.prior = values, column, output, prior

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = self.values.select(F.col("code").alias("__code"), F.col("value").alias("__value"))
        joined = dataset.join(values, dataset[self.column] == F.col("__code"), "left")
        encoded = F.coalesce("__value", F.lit(self.prior).cast("double"))
        return joined.withColumn(self.output, encoded).drop("__code", "__value")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: TargetTableModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model = self.model
        settings = {"column": model.column, "output": model.output, "prior": model.prior}
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, extraMetadata={"settings": settings})
        model.values.write.parquet(f"{path}/values")


class _Reader(MLReader):
    def load(self, path: str) -> TargetTableModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = TargetTableModel(self.sparkSession.read.parquet(f"{path}/values"), **metadata["settings"])
        model._resetUid(metadata["uid"])
        return model


def fit_target_table(train: DataFrame, column: str, label: str, output: str) -> TargetTableModel:
    """Fit the encoder: a code with n >= 2 rows and label sum s gets (s + prior) / (n + 1)."""
    prior = train.agg(F.avg(label)).first()[0]
    totals = train.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("code")).agg(F.sum(label).alias("s"), F.count(label).alias("n"))
    smoothed = (F.col("s") + F.lit(prior).cast("double")) / (F.col("n") + 1)
    return TargetTableModel(totals.where("n >= 2").select("code", smoothed.alias("value")), column, output, prior)


def saved_target_table(spark: SparkSession, path: str) -> TargetTableModel:
    return TargetTableModel.read().session(spark).load(path)
