"""Stored tables on plain Parquet with whole-table replacement in one commit.

A stored table is a folder holding numbered versions ``v000001``, ``v000002`` ...
Each replacement writes a complete new version next to the old ones; Spark's
commit protocol writes ``_SUCCESS`` last, and readers take the newest version
that has it. So a job that reads a table and replaces it with a result derived
from it never overwrites the files it is reading, and a failed write leaves the
previous version current. Old versions are kept for the operator's retention
policy. Appends add files to the current version through Spark's commit protocol.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6,})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file, taking the place of an existing one in the same step."""
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, src)
    source, target = (jvm.org.apache.hadoop.fs.Path(fs.makeQualified(jvm.org.apache.hadoop.fs.Path(p)).toString()) for p in (src, dst))
    fs.mkdirs(target.getParent())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(source, target, options)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class KeyViolation(ValueError):
    """Raised when a load would store NULL or repeated keys."""


class TableStore:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _versions(self, name: str) -> list[int]:
        out = []
        for n in list_names(self.spark, self.table_path(name)):
            m = _VERSION.match(n)
            if m and path_exists(self.spark, f"{self.table_path(name)}/{n}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def _all_versions(self, name: str) -> list[int]:
        out = []
        for n in list_names(self.spark, self.table_path(name)):
            m = _VERSION.match(n)
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        v = self._versions(name)
        return f"{self.table_path(name)}/v{v[-1]:06d}" if v else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} is not stored under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def replace(self, name: str, df: DataFrame, schema: T.StructType | None = None) -> str:
        """Write ``df`` as the new current version of ``name``; returns its path.

        With ``schema`` the rows are first conformed to the declared schema (column
        order, types and nullability are checked by ``DataFrame.to``).
        """
        if schema is not None:
            df = df.to(schema)
        taken = self._all_versions(name)
        nxt = (taken[-1] + 1) if taken else 1
        path = f"{self.table_path(name)}/v{nxt:06d}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def remove_old(self, name: str, keep: int = 1) -> list[str]:
        """Delete all but the newest ``keep`` complete versions of a table and return their
        paths. Call it when no job reads them any more; unfinished writes are left alone."""
        if keep < 1:
            raise ValueError("the current version has to stay")
        old = [f"{self.table_path(name)}/v{v:06d}" for v in self._versions(name)[:-keep]]
        for path in old:
            fs, p = _fs(self.spark, path)
            fs.delete(p, True)
        return old

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name, to the current version."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} is not stored under {self.root}")
        stored = self.spark.read.parquet(path).schema
        df.select(*[df[f.name].cast(f.dataType) for f in stored.fields]).write.mode(
            "append"
        ).parquet(path)

    def path(self, *parts: str) -> str:
        """A folder under the root for files other than tables (models, snapshots)."""
        return "/".join([self.root, *parts])


def read_input(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the input table ``name`` (one Parquet file or folder) from ``data_dir``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
