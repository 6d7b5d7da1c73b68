"""The first-upload retry ledger, kept up to date from a stream of reconcile observations.

Each reconcile run observes every queued file once. The ledger row of a file is the
fold of its observations in run order, one transition per run, exactly as the batch
``advance_ledger`` does run by run. Observations may arrive in any order and at any
time.

A run that sees a file in the cloud and not uploading always ends without a ledger row,
whatever came before. Older runs can't matter after it, so the stream forgets them: it keeps
the observations since the last such run, and a file that has left the queue costs one number.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from shelfsync.policy import ACTIVE_STATUSES, DEFAULT_POLICY, FAILED_STATUSES, Policy
from shelfsync.sources.snapshots import read_stream
from shelfsync.streaming.runner import await_all, start_file_sink, stateful_streams

LEDGER_ROW = "cloud_path string, process_count long, wait_hours long, exhausted boolean, last_run_seq long, revision long"
_ledger_row = Row("cloud_path", "process_count", "wait_hours", "exhausted", "last_run_seq", "revision")


def transition(row: Column, seen: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The ledger row after one run: ``listed``, ``count``, ``wait``, ``exhausted`` and ``run_seq``."""
    listed, count, wait = row["listed"], row["count"], row["wait"]
    active = F.coalesce(seen["status"].isin(*ACTIVE_STATUSES), F.lit(False))
    spent = listed & ~seen["in_cloud"] & ((count > policy.retry_max_count) | (wait > policy.retry_max_wait_hours))
    done = listed & seen["in_cloud"] & ~active
    nothing = F.lit(None).cast("long")

    def after(first: Column, more: Column, same: Column) -> Column:
        return F.when(spent, same).when(active & ~listed, first).when(active, more).when(done, nothing).otherwise(same)

    return F.struct(
        (spent | active | (listed & ~done)).alias("listed"),
        after(F.lit(0).cast("long"), count + 1, count).alias("count"),
        after(seen["base_wait_hours"], wait + policy.retry_increment_hours, wait).alias("wait"),
        spent.alias("exhausted"), seen["run_seq"].alias("run_seq"))


def track_retries(observations: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One ledger row per cloud path after its latest run."""
    runs = observations.dropDuplicates(["cloud_path", "run_seq"]).groupBy("cloud_path").agg(
        F.array_sort(F.collect_list(F.struct("run_seq", "status", "in_cloud", "base_wait_hours"))).alias("runs"))
    start = F.expr("named_struct('listed', false, 'count', CAST(NULL AS BIGINT), 'wait', CAST(NULL AS BIGINT), "
                   "'exhausted', false, 'run_seq', CAST(NULL AS BIGINT))")
    last = F.aggregate("runs", start, lambda row, seen: transition(row, seen, policy))
    return runs.select("cloud_path", last.alias("last")).select(
        "cloud_path", F.when(F.col("last.listed"), F.col("last.count")).alias("process_count"),
        F.when(F.col("last.listed"), F.col("last.wait")).alias("wait_hours"), "last.exhausted",
        F.col("last.run_seq").alias("last_run_seq"))


def exhausted_runs(observations: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every observed run of every cloud path, each once, with whether the file was ``exhausted`` at it."""
    runs = observations.dropDuplicates(["cloud_path", "run_seq"]).groupBy("cloud_path").agg(
        F.array_sort(F.collect_list(F.struct("run_seq", "status", "in_cloud", "base_wait_hours"))).alias("runs"))
    start = F.expr("named_struct('row', named_struct('listed', false, 'count', CAST(NULL AS BIGINT), 'wait', CAST(NULL AS BIGINT), "
                   "'exhausted', false, 'run_seq', CAST(NULL AS BIGINT)), 'past', CAST(array() AS ARRAY<BOOLEAN>))")
    # Each step notes what the step before it has found.
    steps = F.aggregate("runs", start, lambda at, seen: F.struct(
        transition(at["row"], seen, policy).alias("row"), F.concat(at["past"], F.array(at["row"]["exhausted"])).alias("past")),
        lambda at: F.concat(F.slice(at["past"], F.lit(2), F.size(at["past"])), F.array(at["row"]["exhausted"])))
    return runs.select("cloud_path", F.explode(F.arrays_zip("runs", steps.alias("exhausted"))).alias("run")).select(
        "cloud_path", "run.runs.run_seq", "run.runs.status", "run.runs.in_cloud", "run.exhausted")


def failed_requeues(observations: DataFrame, tasks: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Upload tasks that control put back or cancelled, but that a later run still shows under their old number.

    ``tasks`` has the task behind each observation, by ``run_seq`` and ``cloud_path``. A task that was put back comes
    again as a new one, so the old one must not return. Control leaves exhausted files alone; they don't count.
    """
    seen = exhausted_runs(observations, policy).join(tasks.dropDuplicates(["run_seq", "cloud_path"]), ["run_seq", "cloud_path"], "left")
    path = Window.partitionBy("cloud_path")
    seen = seen.withColumn("arrived", F.max(F.struct("run_seq", "in_cloud")).over(path)["in_cloud"]).filter("task_seq IS NOT NULL")
    again = F.max("run_seq").over(Window.partitionBy("cloud_path", "task_seq")) > F.col("run_seq")
    put_back = F.col("status").isin(*ACTIVE_STATUSES, *FAILED_STATUSES) & ~F.col("exhausted")
    return seen.withColumn("again", again).filter(put_back & F.col("again")).groupBy("cloud_path", "task_seq").agg(
        F.count("*").alias("failed"), F.min("run_seq").alias("first_run"), F.max("run_seq").alias("last_run"), F.first("arrived").alias("arrived"))


def fold_runs(runs: Iterable[tuple[bool, bool, int]], policy: Policy = DEFAULT_POLICY) -> tuple[int | None, int | None, bool]:
    """``transition`` over (uploading, in cloud, base wait) of each run in order: retries, hours to wait, exhausted."""
    count = wait = None
    exhausted = False
    for active, in_cloud, base in runs:
        exhausted = count is not None and not in_cloud and (
            count > policy.retry_max_count or wait > policy.retry_max_wait_hours)
        if exhausted:
            continue
        if active:
            count, wait = (0, base) if count is None else (count + 1, wait + policy.retry_increment_hours)
        elif in_cloud:
            count = wait = None
    return count, wait, exhausted


class LedgerKeeper(StatefulProcessor):
    """The ledger row of one cloud path, from its runs since the last one that ended without a row."""

    def __init__(self, policy: Policy):
        self.policy = policy

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.past = handle.getValueState("past", "forgotten long, revision long")
        self.runs = handle.getMapState("runs", "run_seq long", "active boolean, in_cloud boolean, base long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        forgotten, revision = tuple(self.past.get()) if self.past.exists() else (None, -1)
        known = {k[0]: tuple(v) for k, v in self.runs.iterator()}
        runs = dict(known)
        for row in rows:
            if forgotten is None or row["run_seq"] > forgotten:
                runs[row["run_seq"]] = (row["status"] in ACTIVE_STATUSES, row["in_cloud"], row["base_wait_hours"])
        if runs == known:
            return  # replays, or runs from before the last reset
        over = [run for run, (active, in_cloud, _) in runs.items() if in_cloud and not active]
        if over:
            forgotten = max(over)
            runs = {run: seen for run, seen in runs.items() if run > forgotten}
        for run in known.keys() - runs.keys():
            self.runs.removeKey((run,))
        for run, seen in runs.items():
            if known.get(run) != seen:
                self.runs.updateValue((run,), seen)
        self.past.update((forgotten, revision + 1))
        yield _ledger_row(key[0], *fold_runs((runs[run] for run in sorted(runs)), self.policy), max(runs, default=forgotten), revision + 1)

    def close(self) -> None:
        pass


class RetryTracker:
    """The retry ledger over the ``upload_observations`` stream, checkpointed under ``root``.

    A micro-batch reads and writes the state of the files it has news of, never earlier observations.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str, policy: Policy = DEFAULT_POLICY):
        self.spark, self.folder, self.root, self.policy = spark, folder, root, policy

    def start(self, available_now: bool = False) -> StreamingQuery:
        seen = read_stream(self.spark, self.folder, "upload_observations").select(
            "cloud_path", "run_seq", "status", "in_cloud", "base_wait_hours")
        rows = seen.groupBy("cloud_path").transformWithState(LedgerKeeper(self.policy), LEDGER_ROW, "Append", "None")
        with stateful_streams(self.spark, available_now):
            return start_file_sink(rows, self.root, "ledger", available_now)

    def run(self) -> "RetryTracker":
        """Take in all observations that are there, then stop."""
        await_all(self.start(available_now=True))
        return self

    def ledger(self) -> DataFrame:
        """The latest row of each cloud path."""
        rows = self.spark.read.schema(LEDGER_ROW).parquet(os.path.join(self.root, "ledger"))
        latest = F.max_by(F.struct("process_count", "wait_hours", "exhausted", "last_run_seq"), "revision")
        return rows.groupBy("cloud_path").agg(latest.alias("last")).select("cloud_path", "last.*")


def _fold_sql() -> str:
    def step(has: str, c: str, w: str) -> str:
        exhausted = f"({has} AND NOT o.in_cloud AND ({c} > 5 OR {w} > 100))"
        active = "coalesce(o.status IN ('Transfer', 'Inqueue'), false)"
        return f"""
    CASE WHEN {exhausted} THEN true WHEN NOT {has} AND {active} THEN true WHEN {has} AND {active} THEN true
         WHEN {has} AND o.in_cloud THEN false ELSE {has} END,
    CASE WHEN {exhausted} THEN {c} WHEN NOT {has} AND {active} THEN 0 WHEN {has} AND {active} THEN {c} + 1
         WHEN {has} AND o.in_cloud THEN NULL ELSE {c} END,
    CASE WHEN {exhausted} THEN {w} WHEN NOT {has} AND {active} THEN o.base_wait_hours
         WHEN {has} AND {active} THEN {w} + 4 WHEN {has} AND o.in_cloud THEN NULL ELSE {w} END,
    {exhausted}"""
    return f"""
WITH RECURSIVE obs AS (
  SELECT cloud_path, run_seq, status, in_cloud, base_wait_hours,
    row_number() OVER (PARTITION BY cloud_path ORDER BY run_seq) AS rn
  FROM (SELECT DISTINCT ON (cloud_path, run_seq) * FROM upload_observations)
),
fold(cloud_path, rn, run_seq, has, c, w, exhausted) AS (
  SELECT o.cloud_path, o.rn, o.run_seq, {step("false", "CAST(NULL AS BIGINT)", "CAST(NULL AS BIGINT)")}
  FROM obs o WHERE o.rn = 1
  UNION ALL
  SELECT o.cloud_path, o.rn, o.run_seq, {step("f.has", "f.c", "f.w")}
  FROM fold f JOIN obs o ON o.cloud_path = f.cloud_path AND o.rn = f.rn + 1
)
"""


# Reference SQL (DuckDB dialect): the ledger after each file's last run, folding
# the transitions over its observations in run order with a recursive query.
TRACK_RETRIES_SQL = f"""
{_fold_sql()}
SELECT cloud_path, CASE WHEN has THEN c END AS process_count, CASE WHEN has THEN w END AS wait_hours,
  exhausted, run_seq AS last_run_seq
FROM fold
QUALIFY rn = max(rn) OVER (PARTITION BY cloud_path)
"""

FAILED_REQUEUES_SQL = f"""
{_fold_sql()},
seen AS (
  SELECT o.*, f.exhausted, t.task_seq FROM obs o JOIN fold f USING (cloud_path, rn)
  JOIN (SELECT DISTINCT ON (run_seq, cloud_path) * FROM observed_tasks) t ON t.run_seq = o.run_seq AND t.cloud_path = o.cloud_path
)
SELECT s.cloud_path, s.task_seq, count(*) AS failed, min(s.run_seq) AS first_run, max(s.run_seq) AS last_run,
  (SELECT arg_max(in_cloud, run_seq) FROM obs o WHERE o.cloud_path = s.cloud_path) AS arrived
FROM seen s
WHERE status IN ('Transfer', 'Inqueue', 'Error', 'FatalError') AND NOT exhausted
  AND EXISTS (SELECT 1 FROM seen n WHERE n.cloud_path = s.cloud_path AND n.task_seq = s.task_seq AND n.run_seq > s.run_seq)
GROUP BY s.cloud_path, s.task_seq
"""
