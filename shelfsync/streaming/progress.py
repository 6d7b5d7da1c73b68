"""Progress of a full link sync, hour by hour, from the stream of action results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.functions.paths import idiv
from shelfsync.functions.text import duration_text
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.sources.snapshots import read_stream
from shelfsync.streaming.runner import await_all, start_file_sink


def window_counts(results: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows per run, mode and tumbling window (aligned to whole UTC hours), each action once.

    Also keeps each window's least ts, from which a run's start is read.
    """
    return results.dropDuplicates(["action_id"]).groupBy("run_id", "mode", F.window("ts", policy.progress_window).alias("w")).agg(
        F.count(F.lit(1)).alias("done"), F.min("ts").alias("first_ts"))


def progress_report(counts: DataFrame, total: int) -> DataFrame:
    """done_so_far, percent of ``total`` and elapsed time per run, mode and window.

    ``counts`` is small (one row per run, mode and hour), so the running sums
    are plain window functions over it.
    """
    if total is None or total <= 0:
        raise ValueError("sync progress needs the library's file count, a positive total")
    run_w = Window.partitionBy("run_id")
    so_far = Window.partitionBy("run_id", "mode").orderBy("window_start") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = counts.select("run_id", "mode", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "done", "first_ts")
    return c.select(
        "run_id", "mode", "window_start", "window_end", "done",
        F.sum("done").over(so_far).cast("long").alias("done_so_far"),
        F.round(F.sum("done").over(so_far) / F.lit(float(total)) * 100, 4).alias("pct"),
        duration_text(_whole_seconds(F.col("window_end"), F.min("first_ts").over(run_w))).alias("elapsed"),
    )


def _whole_seconds(end, start):
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return idiv(F.unix_micros(end) - F.unix_micros(start), 1_000_000)


class SyncProgress:
    """Hourly sync progress from a checkpointed stream that takes ``link_results`` in, late rows included."""

    def __init__(self, spark: SparkSession, folder: str, root: str, policy: Policy = DEFAULT_POLICY):
        self.spark, self.folder, self.root, self.policy = spark, folder, root, policy

    def run(self, available_now: bool = True) -> "SyncProgress":
        results = read_stream(self.spark, self.folder, "link_results").select("action_id", "run_id", "mode", "ts")
        await_all(start_file_sink(results, self.root, "results", available_now))
        return self

    def report(self, total: int) -> DataFrame:
        results = self.spark.read.parquet(os.path.join(self.root, "results"))
        return progress_report(window_counts(results, self.policy), total)


# Reference SQL (DuckDB dialect): the progress report over link_results read in
# batch, with the library's accepted cloud files as the total.
SYNC_PROGRESS_SQL = """
WITH r AS (SELECT DISTINCT ON (action_id) * FROM link_results),
tot AS (
  SELECT count(*) AS total FROM (SELECT DISTINCT ON (path) * FROM file_listing)
  WHERE store = 'cloud' AND NOT is_dir AND size_bytes IS NOT NULL AND mtime IS NOT NULL AND inode IS NOT NULL
    AND mtime <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
),
w AS (SELECT run_id, mode, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*) AS done
      FROM r GROUP BY run_id, mode, window_start),
s AS (SELECT run_id, min(ts) AS t0 FROM r GROUP BY run_id),
x AS (
  SELECT w.run_id, w.mode, w.window_start, w.window_start + INTERVAL 1 HOUR AS window_end, w.done,
    sum(w.done) OVER (PARTITION BY w.run_id, w.mode ORDER BY w.window_start) AS so_far,
    (epoch_us(w.window_start + INTERVAL 1 HOUR) - epoch_us(s.t0)) // 1000000 AS secs
  FROM w JOIN s ON s.run_id = w.run_id
),
y AS (
  SELECT *, concat_ws(' ',
      CASE WHEN secs // 3600 > 0 THEN (secs // 3600) || '小时' END,
      CASE WHEN (secs % 3600) // 60 > 0 THEN ((secs % 3600) // 60) || '分钟' END,
      CASE WHEN secs % 60 > 0 THEN (secs % 60) || '秒' END) AS parts
  FROM x
)
SELECT run_id, mode, window_start, window_end, done, CAST(so_far AS BIGINT) AS done_so_far,
  round(so_far / total * 100, 4) AS pct, CASE WHEN parts = '' THEN '0秒' ELSE parts END AS elapsed
FROM y, tot
"""
