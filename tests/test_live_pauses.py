"""The running stream of pause decisions, and what the retry stream remembers. All events here are made up."""

import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from shelfsync.policy import DEFAULT_POLICY
from shelfsync.streaming.pauses import LivePauses
from shelfsync.streaming.retries import RetryTracker

NOW = datetime(2024, 3, 1, tzinfo=timezone.utc)


class Log:
    """A folder of event tables that grow by part files."""

    def __init__(self, *names):
        self.folder, self.parts = tempfile.mkdtemp(prefix="events-"), 0
        for name in names:
            os.mkdir(os.path.join(self.folder, f"{name}.parquet"))

    def add(self, name, rows):
        self.parts += 1
        hidden = os.path.join(self.folder, f"{name}.parquet", f"_part-{self.parts}")
        pq.write_table(pa.Table.from_pylist(rows), hidden, coerce_timestamps="us")
        os.rename(hidden, hidden.replace("_part", "part") + ".parquet")


def created(event_id, name):
    return {"event_id": event_id, "ts": NOW, "event_type": "created", "src_path": f"/mnt/pool/dl/hlink/a/b/{name}",
            "dest_path": None, "is_directory": False, "received_at": NOW}


def task(name, seq, after):
    return {"ts": NOW + timedelta(seconds=after), "task_seq": seq, "dest_path": f"/netdisk(acct01)/media/a/b/{name}", "status": "Inqueue"}


def test_files_are_paused_given_up_and_corrected_while_the_stream_runs(spark):
    log = Log("fs_events", "task_events")
    live = LivePauses(spark, log.folder, os.path.join(log.folder, "stream"), DEFAULT_POLICY.with_(task_wait_seconds=4))
    log.add("fs_events", [created(1, "one.mkv"), created(2, "two.mkv"), created(3, "three.mkv")])
    log.add("task_events", [task("one.mkv", 11, 3)])
    query = live.start()

    def until(event_id, *actions):
        end = time.time() + 90
        while time.time() < end and not query.exception():
            try:
                seen = [r["action"] for r in live.log().filter(f"event_id = {event_id}").orderBy("revision").collect()]
            except Exception:  # the sink's folder appears with its first batch
                seen = []
            if seen == list(actions):
                return
            time.sleep(0.5)
        raise AssertionError((event_id, seen, query.exception()))

    try:
        until(1, "pause")
        until(2, "wait", "give_up")  # no task came in time
        log.add("task_events", [task("two.mkv", 22, 4), task("three.mkv", 33, 5), task("one.mkv", 10, 2)])
        until(2, "wait", "give_up", "pause")  # its task was only reported late
        until(1, "pause", "pause")  # an earlier task turned up
    finally:
        query.stop()
    assert {tuple(r) for r in live.decisions().select("event_id", "action", "task_seq").collect()} == {
        (1, "pause", 10), (2, "pause", 22), (3, "give_up", None)}


def test_runs_before_a_finished_upload_are_forgotten(spark):
    log = Log("upload_observations")
    run = lambda seq, status, in_cloud: {"run_seq": seq, "ts": NOW, "cloud_path": "/c/a.mkv", "status": status, "in_cloud": in_cloud,
                                         "base_wait_hours": 5, "age_hours": 1}
    log.add("upload_observations", [run(s, "Transfer", False) for s in (1, 2, 3)])
    root = os.path.join(log.folder, "stream")
    tracker = RetryTracker(spark, log.folder, root).run()
    kept = lambda: spark.read.format("statestore").option("stateVarName", "runs").load(os.path.join(root, "_checkpoints", "ledger")).count()
    assert tuple(tracker.ledger().first()) == ("/c/a.mkv", 2, 13, False, 3) and kept() == 3
    log.add("upload_observations", [run(5, "Finish", True)])
    assert tuple(tracker.run().ledger().first()) == ("/c/a.mkv", None, None, False, 5) and kept() == 0
    log.add("upload_observations", [run(4, "Transfer", False), run(6, "Transfer", False)])  # run 4 comes late and can't matter
    assert tuple(tracker.run().ledger().first()) == ("/c/a.mkv", 0, 5, False, 6) and kept() == 1
