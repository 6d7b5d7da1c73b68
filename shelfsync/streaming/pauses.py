"""Decide, while events stream in, which new uploads to pause.

A new file's upload task shows up shortly after the file. The stream keeps, for each cloud path, the
earliest task seen and the files that were created there. A file is told to be paused as soon as its task
appears, and given up when a timer runs out before that. Task events that arrive late still count: they correct
what was decided before. So the latest decision on each file does not depend on the order of arrival.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.sources.snapshots import read_stream
from shelfsync.streaming.runner import await_all, start_file_sink, stateful_streams
from shelfsync.streaming.watch import creation_events, route_events

DECISION = "event_id long, cloud_path string, action string, task_seq long, revision long"
_decision = Row("event_id", "cloud_path", "action", "task_seq", "revision")


class PauseDecider(StatefulProcessor):
    """Decisions on the files of one cloud path: ``wait``, then ``pause`` or ``give_up``, corrected when needed.

    Of all tasks of a path, the earliest one decides for every file: if it came too late, so did the others. Its state is
    therefore one task and one row per file, however many task events there are.
    """

    def __init__(self, wait_seconds: int):
        self.wait = wait_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.task = handle.getValueState("task", "ts long, task_seq long")
        self.files = handle.getMapState("files", "event_id long", "ts long, action string, task_seq long, revision long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        task = tuple(self.task.get()) if self.task.exists() else None
        files = {k[0]: tuple(v) for k, v in self.files.iterator()}
        known = dict(files)
        for row in rows:
            if row["event_id"] is None:
                task = min(task or (row["ts"], row["task_seq"]), (row["ts"], row["task_seq"]))
            else:
                files.setdefault(row["event_id"], (row["ts"], None, None, -1))
        if task:
            self.task.update(task)
        for event_id, (ts, action, task_seq, revision) in sorted(files.items()):
            if task and task[0] <= ts + self.wait * 1_000_000:
                decided = ("pause", task[1])
            elif action is None:
                decided = ("wait", None)
                self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.wait * 1000)
            else:
                decided = (action, task_seq)
            if decided != (action, task_seq):
                files[event_id] = (ts, *decided, revision + 1)
                yield _decision(event_id, key[0], *decided, revision + 1)
            if files[event_id] != known.get(event_id):
                self.files.updateValue((event_id,), files[event_id])

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = expiredTimerInfo.getExpiryTimeInMs()
        waiting = [(k[0], tuple(v)) for k, v in self.files.iterator() if v[1] == "wait"]
        others = [t for t in self.handle.listTimers() if t > now]
        if others:  # a younger file's timer decides for all that still wait by then
            return
        for event_id, (ts, _, _, revision) in waiting:
            self.files.updateValue((event_id,), (ts, "give_up", None, revision + 1))
            yield _decision(event_id, key[0], "give_up", None, revision + 1)

    def close(self) -> None:
        pass


class LivePauses:
    """The stream of pause decisions over ``fs_events`` and ``task_events``, checkpointed under ``root``."""

    def __init__(self, spark: SparkSession, folder: str, root: str, policy: Policy = DEFAULT_POLICY):
        self.spark, self.folder, self.root, self.policy = spark, folder, root, policy

    def start(self, available_now: bool = False) -> StreamingQuery:
        routes = route_events(creation_events(read_stream(self.spark, self.folder, "fs_events"), self.policy), policy=self.policy)
        files = routes.filter(F.col("route") == "pause_upload").select(
            F.col("target").alias("cloud_path"), F.unix_micros("ts").alias("ts"), "event_id", F.lit(None).cast("long").alias("task_seq"))
        tasks = read_stream(self.spark, self.folder, "task_events").select(
            F.col("dest_path").alias("cloud_path"), F.unix_micros("ts").alias("ts"), F.lit(None).cast("long").alias("event_id"), "task_seq")
        # Tasks of paths without a new file are kept too: the file's event may still be on its way.
        decisions = files.unionByName(tasks).groupBy("cloud_path").transformWithState(
            PauseDecider(self.policy.task_wait_seconds), DECISION, "Append", "ProcessingTime")
        with stateful_streams(self.spark, available_now):
            return start_file_sink(decisions, self.root, "pauses", available_now, every="1 second")

    def run(self) -> "LivePauses":
        """Take in all events that are there, then stop."""
        await_all(self.start(available_now=True))
        return self

    def log(self) -> DataFrame:
        """Every decision, corrections included; ``revision`` counts those on one event."""
        return self.spark.read.schema(DECISION).parquet(os.path.join(self.root, "pauses"))

    def decisions(self) -> DataFrame:
        """The latest decision on each event. Files that still waited when the stream ended are given up."""
        latest = F.max_by(F.struct("cloud_path", "action", "task_seq"), "revision").alias("last")
        return self.log().groupBy("event_id").agg(latest).select("event_id", "last.*").replace("wait", "give_up", "action")
