"""Encoders and distinct counts kept on streams, with restarts and redelivered changes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from cleanfit.operators.encoders import fit_target_table, saved_target_table


def test_encoder_of_a_million_codes_survives_saving(spark, scratch_dir):
    rows = spark.range(2_000_000).select((F.col("id") % 1_000_000).alias("code"), (F.col("id") % 7).cast("long").alias("y"))
    unit = Pipeline(stages=[fit_target_table(rows, "code", "y", "level")]).fit(rows)
    unit.write().save(f"{scratch_dir}/unit")
    found = PipelineModel.load(f"{scratch_dir}/unit").transform(spark.createDataFrame([(3,), (999_999,), (-1,), (None,)], "code long"))
    prior = sum(i % 7 for i in range(2_000_000)) / 2_000_000
    level = {r[0]: r[1] for r in found.collect()}

    def smoothed(code):
        return (code % 7 + (code + 1_000_000) % 7 + prior) / 3

    assert abs(level[3] - smoothed(3)) < 1e-9 and abs(level[999_999] - smoothed(999_999)) < 1e-9
    assert abs(level[-1] - prior) < 1e-9 and level[None] == level[-1]
