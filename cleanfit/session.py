"""Session settings and the shared storage folder used by the jobs."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE coalesces small shuffles and splits
# skewed join partitions at run time; UTC keeps timestamps stable across hosts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Spark's own subfolder of the checkpoint folder, a UUID.
_SESSION_FOLDER = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def build_session(master: str = "local[*]", app_name: str = "cleanfit", **conf) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, naming one under the warehouse if none is set."""
    d = checkpoint_dir(spark)
    if d:
        return d
    wh = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.sparkContext.setCheckpointDir(wh + "/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Root under which jobs store their tables, snapshots, models and stream state.

    It lies in the folder named for checkpoints, which all executors share. Spark adds
    a new random subfolder to that one in each session; the root stands beside it, so a
    later session finds what an earlier one stored.
    """
    folder = ensure_checkpoint_dir(spark).rstrip("/")
    parent, _, last = folder.rpartition("/")
    return (parent if _SESSION_FOLDER.fullmatch(last) else folder) + "/cleanfit"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Storage folder for the jobs run over one input folder.

    Each input folder gets its own subfolder, so runs over different inputs in one
    session never share stored tables.
    """
    norm = os.path.normpath(data_dir)
    tag = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{storage_root(spark)}/{tag}-{digest}"
