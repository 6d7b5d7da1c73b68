"""The writer for output tables that keep one partition per run (action plans, ledger versions, reports)."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame


def replace_run(df: DataFrame, path: str, run_id: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write the rows of one run to ``<path>/run_id=<run>``, in place of what that run wrote before.

    Only that folder is listed and written, so the cost does not grow with the
    number of earlier runs, and other runs are never touched.
    """
    if not re.fullmatch(r"[\w.\-]+", run_id):
        raise ValueError(f"a run id has letters, digits, '_', '.' and '-' only, not {run_id!r}")
    (df.drop("run_id").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by)
     .parquet(os.path.join(path, f"run_id={run_id}")))
