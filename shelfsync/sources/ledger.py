"""The versioned first-upload retry ledger: read the version before a run, write the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from shelfsync.schemas import RETRY_LEDGER
from shelfsync.sources.tables import replace_run


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All versions of the ledger at ``path``; an absent ledger reads as empty."""
    try:
        return spark.read.schema(RETRY_LEDGER).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], RETRY_LEDGER)
        raise


# A ledger kept as one JSON document: {cloud path: {"process_count": n, "upload_time": wait hours}}.
LEDGER_JSON = MapType(StringType(), StructType([
    StructField("process_count", LongType(), True), StructField("upload_time", LongType(), True),
]))


def import_json_ledger(spark: SparkSession, path: str, run_id: str, written_at=None) -> DataFrame:
    """A JSON ledger document as one ledger version under ``run_id``, ready for ``write_ledger``.

    The document is one JSON object, so each file is parsed whole by one task;
    its size is bounded by the files waiting in the upload queue. A document that
    does not parse, or an entry without a count or wait, fails the job instead
    of reading as an empty ledger.
    """
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.from_json("value", LEDGER_JSON).alias("m"))
    checked = parsed.select(F.when(F.col("m").isNull(), F.raise_error(F.lit(f"corrupt ledger document: {path}")))
                            .otherwise(F.col("m")).alias("m"))
    rows = checked.select(F.explode("m").alias("cloud_path", "v"))
    bad = F.col("v.process_count").isNull() | F.col("v.upload_time").isNull()
    return rows.select(
        F.lit(run_id).alias("run_id"), "cloud_path",
        F.when(bad, F.raise_error(F.concat(F.lit("corrupt ledger entry: "), F.col("cloud_path"))))
        .otherwise(F.col("v.process_count")).cast("long").alias("process_count"),
        F.col("v.upload_time").cast("long").alias("wait_hours"),
        (written_at if written_at is not None else F.current_timestamp()).alias("written_at"),
    )


def ledger_carry_over(ledger: DataFrame, run_id: str) -> DataFrame:
    """Rows of the latest version strictly before ``run_id``, validated.

    Versions at or after ``run_id`` are ignored, so a replayed run reads the same
    version again. The latest run id is looked up first, so only that version is
    read and judged. A null or negative count or wait in it fails the job when the
    rows are computed; it never yields rows.
    """
    version = ledger.filter(F.col("run_id") < F.lit(run_id)).agg(F.max("run_id")).first()[0]
    rows = ledger.filter(F.col("run_id") == F.lit(version).cast("string")).withColumn("version", F.col("run_id"))
    bad = (F.col("process_count").isNull() | F.col("wait_hours").isNull()
           | (F.col("process_count") < 0) | (F.col("wait_hours") < 0))
    checked = rows.filter(F.when(bad & (F.col("run_id") == F.lit(version).cast("string")), F.raise_error(
        F.concat(F.lit("corrupt retry ledger version "), F.col("version"), F.lit(": "),
                 F.coalesce(F.col("cloud_path"), F.lit("?"))))).otherwise(F.lit(True)))
    return checked.select("cloud_path", "process_count", "wait_hours", "version") \
        .dropDuplicates(["cloud_path"])


def next_ledger(advanced: DataFrame, run_id: str, written_at) -> DataFrame:
    """The ledger version a run writes: rows whose next count is set."""
    return advanced.filter(F.col("next_count").isNotNull()).select(
        F.lit(run_id).alias("run_id"), "cloud_path",
        F.col("next_count").alias("process_count"), F.col("next_wait").alias("wait_hours"),
        written_at.alias("written_at"),
    )


def write_ledger(version: DataFrame, path: str, run_id: str) -> None:
    """Write a version under its run_id partition, replacing only that partition.

    Writing the same run_id again leaves one copy; the version that was read is a
    different partition and is never touched.
    """
    replace_run(version.select("cloud_path", "process_count", "wait_hours", "written_at"), path, run_id)


# Reference SQL (DuckDB dialect) for the version read by the run 'r20240401T0000'.
LEDGER_CARRY_OVER_SQL = """
WITH v AS (SELECT max(run_id) AS version FROM retry_ledger WHERE run_id < 'r20240401T0000')
SELECT DISTINCT l.cloud_path, l.process_count, l.wait_hours, l.run_id AS version
FROM retry_ledger l JOIN v ON l.run_id = v.version
"""
