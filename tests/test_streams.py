"""Streams equal their batch meaning, in whatever order and batches the rows arrive."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfsync.streaming.progress import SyncProgress, window_counts
from shelfsync.streaming.retries import RetryTracker


def replay(table) -> dict:
    """The ledger after each file's last run, one run at a time."""
    runs = {}
    for r in table.to_pylist():
        runs.setdefault(r["cloud_path"], {})[r["run_seq"]] = r
    out = {}
    for path, by_run in runs.items():
        row, exhausted = None, False  # row: retries so far and hours to wait
        for seq in sorted(by_run):
            seen = by_run[seq]
            uploading = seen["status"] in ("Transfer", "Inqueue")
            exhausted = row is not None and not seen["in_cloud"] and (row[0] > 5 or row[1] > 100)
            if exhausted:
                continue
            if uploading:
                row = (row[0] + 1, row[1] + 4) if row else (0, seen["base_wait_hours"])
            elif seen["in_cloud"]:
                row = None
        out[path] = (*(row or (None, None)), exhausted, max(by_run))
    return out


def ledger(tracker) -> dict:
    return {r["cloud_path"]: (r["process_count"], r["wait_hours"], r["exhausted"], r["last_run_seq"])
            for r in tracker.run().ledger().collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_track_retries_equals_replay(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    table = pq.read_table(os.path.join(source, "upload_observations.parquet"))
    root = os.path.join(tempfile.mkdtemp(prefix="retries-"), "stream")
    assert ledger(RetryTracker(spark, source, root)) == replay(table)


class Arrivals:
    """A table stored as a folder of part files, of which the newer half arrives first."""

    def __init__(self, data_dir: str, name: str, by: str):
        self.folder = tempfile.mkdtemp(prefix="arrivals-")
        self.path = os.path.join(self.folder, f"{name}.parquet")
        table = pq.read_table(os.path.join(data_dir, "sf0.01", f"{name}.parquet")).sort_by(by)
        self.older, self.newer = table.slice(0, len(table) // 2), table.slice(len(table) // 2)
        os.mkdir(self.path)
        pq.write_table(self.newer, os.path.join(self.path, "part-1.parquet"))

    def rest(self) -> None:
        pq.write_table(self.older, os.path.join(self.path, "part-2.parquet"))


def test_older_runs_in_a_later_batch_count(spark, data_dir):
    arrivals = Arrivals(data_dir, "upload_observations", "run_seq")
    root = os.path.join(arrivals.folder, "stream")
    assert ledger(RetryTracker(spark, arrivals.folder, root)) == replay(arrivals.newer)
    arrivals.rest()
    # The restarted stream reads only the new file; the checkpoint records the first one.
    assert ledger(RetryTracker(spark, arrivals.folder, root)) == replay(pa.concat_tables([arrivals.older, arrivals.newer]))


def test_late_link_results_count(spark, data_dir):
    arrivals = Arrivals(data_dir, "link_results", "ts")
    progress = SyncProgress(spark, arrivals.folder, os.path.join(arrivals.folder, "stream")).run()
    arrivals.rest()
    done = sum(r["done"] for r in progress.run().report(1000).collect())
    whole = window_counts(spark.read.parquet(os.path.join(data_dir, "sf0.01", "link_results.parquet")))
    assert done == sum(r["done"] for r in whole.collect())
