"""The file state of one reconcile snapshot, built step by step and shared by every job.

Each property is a lazily built DataFrame; later steps reuse earlier ones, so a
job that needs several of them plans one scan of each input table.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.operators import inventory as inv
from shelfsync.operators import uploads as up
from shelfsync.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from shelfsync.sources.checkpoints import Scratch
from shelfsync.sources.ledger import ledger_carry_over
from shelfsync.sources.snapshots import Snapshot


def default_run_id(as_of: datetime) -> str:
    """Run ids sort in run order: 'r' + the run's UTC time as YYYYMMDDTHHMM."""
    return "r" + as_of.strftime("%Y%m%dT%H%M")


class FileStates:
    def __init__(self, snap: Snapshot, as_of: datetime = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY,
                 run_id: str | None = None, ledger: DataFrame | None = None,
                 link_mode: str | None = None, materialize: bool = False, rules: DataFrame | None = None):
        self.snap = snap
        self.as_of = as_of
        self.policy = policy
        self.run_id = run_id or default_run_id(as_of)
        self._ledger = ledger
        self.link_mode = link_mode or policy.part_link_mode
        self.materialize = materialize
        self.rules = rules  # a rule table that replaces the policy's upload waits
        self._scratch: Scratch | None = None

    def __enter__(self):
        return self

    def __exit__(self, *error: object) -> None:
        """Delete the shared tables once the outputs of the run are written."""
        if self._scratch:
            self._scratch.close()

    def _keep(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write a frame that many plans share once, when asked, and read it back.

        It goes to the session's shared checkpoint folder as Parquet, so the plans
        that follow read it instead of recomputing (and re-shuffling) the lineage,
        each with its own column and partition pruning, and a lost executor costs
        no recomputation from the inputs.
        """
        if self.materialize:
            self._scratch = self._scratch or Scratch(self.snap.spark)
            return self._scratch.write(df, name, partition_by)
        return df

    @cached_property
    def scan(self) -> DataFrame:
        df = inv.scan_inventory(self.snap.file_listing, self.as_of, self.policy)
        if self.materialize:
            # What no plan of a run reads is not written. Link targets, the only other strings, would
            # also have the listing sorted to drop its copies; without them it is hashed.
            df = df.select(*inv.SCAN_COLUMNS)
        return self._keep(df, "scan", ("store",))

    @cached_property
    def enriched(self) -> DataFrame:
        return inv.enrich_inventory(self.scan, self.as_of, self.policy)

    @cached_property
    def complete(self) -> DataFrame:
        return inv.drop_incomplete(self.enriched, self.policy)

    @cached_property
    def staged(self) -> DataFrame:
        """Accepted, complete staging files with paths, name audit, titles and kind."""
        df = self.complete.filter(F.col("store") == "staging")
        df = inv.map_paths(df, self.link_mode, self.policy)
        df = inv.audit_names(df)
        df = inv.extract_titles(df)
        return inv.classify_files(df, self.policy)

    @cached_property
    def marked(self) -> DataFrame:
        df = up.mark_in_cloud(self.staged, self.scan)
        return up.attach_upload_status(df, self.snap.upload_tasks, self.policy.task_match, self.policy)

    @cached_property
    def labelled(self) -> DataFrame:
        return up.label_files(self.marked)

    @cached_property
    def staging_folders(self) -> DataFrame:
        return inv.folder_sizes(self.scan, self.policy, stores=("staging",))

    @cached_property
    def waits(self) -> DataFrame:
        df = up.attach_group_wait(self.labelled, self.policy, self.rules)
        return up.attach_size_wait(df, self.staging_folders, self.policy, self.rules)

    @cached_property
    def ledger(self) -> DataFrame:
        src = self._ledger if self._ledger is not None else self.snap.retry_ledger
        return ledger_carry_over(src, self.run_id)

    @cached_property
    def advanced(self) -> DataFrame:
        """Every staged file with its ledger transition and subset flags (one row per path)."""
        df = up.with_subsets(up.advance_ledger(self.waits, self.ledger, self.policy), self.policy)
        # Only the inventory reports show these, and readable sizes are costly to derive.
        return self._keep(df.drop("size_readable", "age_minutes", "depth"), "file_state")

    @cached_property
    def routes(self) -> DataFrame:
        return up.route_files(self.advanced)

    def subset(self, name: str) -> DataFrame:
        return self.advanced.filter(F.col(f"in_{name}"))

    @cached_property
    def decided(self) -> DataFrame:
        """Every staged file with the upload-control decision its task would get."""
        return up.plan_upload_control(self.advanced)

    @cached_property
    def control(self) -> DataFrame:
        """Upload-control decisions for the uploading subset."""
        return self.decided.filter(F.col("in_uploading"))

    @cached_property
    def current(self) -> DataFrame:
        """Every staged file with its state and label after upload-control relabelling."""
        ctl = F.col("in_uploading")
        return (self.decided
                .withColumn("state", F.when(ctl, F.col("new_state")).otherwise(F.col("state")))
                .withColumn("label", F.when(ctl, F.col("new_label")).otherwise(F.col("label"))))
