"""The shared checkpoint folder that streams and materialised states write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), which all executors must share."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints, streams and shared tables")
    return current


class Scratch:
    """The shared tables of one run, in a fresh folder below the checkpoint folder.

    ``close`` deletes that folder once the run has written its outputs.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = os.path.join(checkpoint_dir(spark), "tables", f"run-{uuid.uuid4().hex}")

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` once as Parquet and read it back.

        This cuts the lineage like ``checkpoint()``, but the read-back is a file
        scan: every consumer gets column pruning, filter pushdown and, on the
        partition columns, partition pruning. A frame that many plans share is
        then computed (and shuffled) once, and each plan reads only the columns
        and partitions it needs.
        """
        path = os.path.join(self.folder, f"{name}-{uuid.uuid4().hex}")
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*[f"`{c}`" for c in df.columns])

    def close(self) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def write_shared_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``Scratch.write`` for a result that is read after the function that made it has returned.

    Nobody closes its folder: it is scratch that belongs to the checkpoint folder.
    """
    return Scratch(df.sparkSession).write(df, name, partition_by)
