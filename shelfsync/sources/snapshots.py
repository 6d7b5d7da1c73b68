"""Read snapshot tables with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfsync.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one snapshot table ``<folder>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_snapshot(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one exported snapshot (Parquet, or JSON lines from a client's export) with its fixed schema."""
    if fmt == "parquet":
        return spark.read.schema(TABLES[name]).parquet(path)
    if fmt == "json":
        return spark.read.schema(TABLES[name]).option("mode", "FAILFAST").json(path)
    raise ValueError(f"snapshot format must be parquet or json, not {fmt!r}")


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream, with the table's fixed schema.

    The table may be one file or a folder of part files. New part files are picked
    up as they arrive; the checkpoint of the consuming query records which were read.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern, the path may name a single file; a plain path must be a folder.
    return reader.parquet(os.path.join(folder, f"{name}.parque[t]"))


class Snapshot:
    """Lazy access to the tables of one snapshot folder.

    Each table is read at most once per Snapshot, so a job that uses a table in
    several branches plans a single scan of it (Spark reuses the exchange).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
