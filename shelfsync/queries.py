"""Ready-made jobs over a snapshot folder: one function per report or plan.

Each function takes a SparkSession and the folder holding the snapshot tables
(``<folder>/<table>.parquet``) and returns the result as a DataFrame with fixed
columns. Defaults follow ``DEFAULT_POLICY``, an as-of time of 2024-04-01 00:00
UTC and the run id derived from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import audits as au
from shelfsync.operators import catalog as cat
from shelfsync.operators import history as hs
from shelfsync.operators import inventory as inv
from shelfsync.operators import links as lk
from shelfsync.operators import reports as rp
from shelfsync.operators import torrents as tr
from shelfsync.operators import uploads as up
from shelfsync.plans.reconcile import ReconcileRun
from shelfsync.plans.torrent_cleanup import TorrentCleanup
from shelfsync.sources.ledger import ledger_carry_over as _carry_over
from shelfsync.sources.snapshots import Snapshot

# Base URL written into .strm pointer files by the ready-made sync jobs.
STRM_BASE_URL = "http://media-gateway.local/d/media"


def _run(spark: SparkSession, folder: str, **kw) -> ReconcileRun:
    return ReconcileRun(Snapshot(spark, folder), **kw)


def _finish(spark: SparkSession, folder: str, result: Callable[[ReconcileRun], DataFrame]) -> DataFrame:
    """The result of a run whose plans share tables: it is checkpointed, and the shared tables are deleted."""
    with _run(spark, folder, materialize=True) as run:
        return result(run).checkpoint()


# inventory ---------------------------------------------------------------------
def scan_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).scan.select(*inv.SCAN_COLUMNS)


def enrich_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).enriched.select(*inv.ENRICH_COLUMNS)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).complete.select("path", "store", "ext")


def map_paths(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).staged.select("path", "cloud_path", "gateway_path", "mount_path",
                                             "symlink_path", "strm_path")


def extract_titles(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).staged.select("path", "title_raw", "title", "year", "tmdb_id")


def audit_names(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).staged.select("path", "name_ok", "meta_name")


def classify_files(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).staged.select("path", "kind", "program_type")


def sanitize_names(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    cloud = inv.accepted(r.scan, "cloud", files_only=True).select("path")
    return inv.sanitize_names(cloud, r.policy).select("path", "name", "target_name", "changed")


def folder_sizes(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return inv.folder_sizes(r.scan, r.policy)


# uploads -----------------------------------------------------------------------
def mark_in_cloud(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).marked.select("path", "cloud_path", "in_cloud")


def attach_upload_status(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).marked.select("path", "task_seq", "status")


def label_files(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).labelled.select("path", "state", "label")


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).routes


def plan_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).uploads


def attach_group_wait(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return up.attach_group_wait(r.staged, r.policy).select("path", "release_group", "group_wait_hours")


def attach_size_wait(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).waits.select("path", "basis_bytes", "size_wait_hours", "wait_hours")


def ledger_carry_over(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return _carry_over(r.snap.retry_ledger, r.run_id)


def advance_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).advanced.select("cloud_path", "next_count", "next_wait",
                                               "effective_wait_hours", "exhausted", "allow")


def plan_upload_control(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).control.select("path", "action", "counter", "new_state", "new_label")


def upload_control_run(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).upload_control


def queue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return up.queue_summary(Snapshot(spark, folder).upload_tasks)


def section_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rp.section_state_summary(_run(spark, folder).labelled)


def title_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return rp.title_completeness(_run(spark, folder).marked)


# links -------------------------------------------------------------------------
def plan_strm_sync(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return lk.plan_strm_sync(r.scan, STRM_BASE_URL, r.policy).select("source", "target", "action", "payload")


def plan_symlink_sync(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return lk.plan_symlink_sync(r.scan, r.policy).select("source", "target", "action", "link_to")


def orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link-tree files whose cloud source is gone, and dangling symlinks (a report; nothing is planned)."""
    r = _run(spark, folder)
    return lk.orphan_links(r.scan, r.policy)


def plan_incremental_links(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).links


def plan_purge(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).purge


def plan_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    return _finish(spark, folder, lambda r: r.cleanup)


def affected_titles(spark: SparkSession, folder: str) -> DataFrame:
    return _finish(spark, folder, lambda r: r.affected)


def link_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lk.link_summary(Snapshot(spark, folder).link_results)


def link_errors(spark: SparkSession, folder: str) -> DataFrame:
    return lk.link_errors(Snapshot(spark, folder).link_results)


# catalog -----------------------------------------------------------------------
def flatten_libraries(spark: SparkSession, folder: str) -> DataFrame:
    return cat.flatten_libraries(Snapshot(spark, folder).media_libraries)


def refresh_items(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).refresh_items


def match_movies(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).movie_matches


def match_series(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).series_matches


def resolve_refresh_targets(spark: SparkSession, folder: str) -> DataFrame:
    return _finish(spark, folder, lambda r: r.refresh_targets)


def plan_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _finish(spark, folder, lambda r: r.refresh.select("target"))


def library_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _finish(spark, folder, lambda r: r.refresh)


# torrents ----------------------------------------------------------------------
def hardlink_inventory(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return tr.hardlink_inventory(r.complete.filter(F.col("store") == "downloads"), r.scan, r.policy)


def match_hardlinks(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).hardlinks


def rollup_torrent_state(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).rollup


def plan_category_updates(spark: SparkSession, folder: str) -> DataFrame:
    return _finish(spark, folder, lambda r: r.category_updates)


def missing_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _finish(spark, folder, lambda r: r.missing_categories)


def torrent_labeling(spark: SparkSession, folder: str) -> DataFrame:
    return _finish(spark, folder, lambda r: r.torrent_labels)


def _cleanup(spark: SparkSession, folder: str) -> TorrentCleanup:
    snap = Snapshot(spark, folder)
    return TorrentCleanup(snap.torrents, snap.torrent_categories)


def plan_retention(spark: SparkSession, folder: str) -> DataFrame:
    return tr.plan_retention(Snapshot(spark, folder).torrents)


def plan_dead_torrents(spark: SparkSession, folder: str) -> DataFrame:
    return tr.plan_dead_torrents(Snapshot(spark, folder).torrents)


def unrecognized_torrents(spark: SparkSession, folder: str) -> DataFrame:
    return tr.unrecognized_torrents(Snapshot(spark, folder).torrents)


def unused_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _cleanup(spark, folder).unused


def retention_report(spark: SparkSession, folder: str) -> DataFrame:
    return _cleanup(spark, folder).report()


def torrent_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    return _cleanup(spark, folder).plan()


# reports and whole runs ------------------------------------------------------------
def storage_report(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return rp.storage_report(r.scan, r.snap.storage_accounts, r.policy)


def upload_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """When the waiting files become due for upload, and whether the cloud account has room for them."""
    r = _run(spark, folder)
    return rp.upload_forecast(r.advanced, r.snap.storage_accounts, r.policy)


def daily_storage_digest(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return rp.daily_storage_digest(r.scan, r.snap.storage_accounts, r.snap.upload_tasks, r.policy)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    return _finish(spark, folder, lambda r: r.run_report())


def write_action_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole plan of a reconcile run, with the day's torrent clean-up folded in."""
    return _finish(spark, folder, lambda r: r.action_plan(
        TorrentCleanup(r.snap.torrents, r.snap.torrent_categories).action_rows(), STRM_BASE_URL))


def reconcile_run(spark: SparkSession, folder: str) -> DataFrame:
    """The reconcile run's action plan: uploads, links, purges, clean-up, control, labels, refreshes."""
    return _finish(spark, folder, lambda r: r.action_plan(base_url=STRM_BASE_URL))


# history and audits --------------------------------------------------------------
def storage_trend(spark: SparkSession, folder: str) -> DataFrame:
    return hs.storage_trend(Snapshot(spark, folder).library_snapshots)


def library_changes(spark: SparkSession, folder: str) -> DataFrame:
    return hs.library_changes(Snapshot(spark, folder).library_snapshots)


def catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    snap = Snapshot(spark, folder)
    return au.catalog_audit(snap.file_listing, snap.catalog_items)


def misnamed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Media-server items whose name, year or TMDB id differs from their title folder's."""
    return au.misnamed_items(Snapshot(spark, folder).catalog_items)


def upload_wait_report(spark: SparkSession, folder: str) -> DataFrame:
    return au.upload_wait_report(Snapshot(spark, folder).upload_observations)


def cleanup_space(spark: SparkSession, folder: str) -> DataFrame:
    snap = Snapshot(spark, folder)
    return au.cleanup_space(snap.torrents, _cleanup(spark, folder).removed_hashes(), snap.file_listing)


def episode_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return au.episode_gaps(Snapshot(spark, folder).file_listing)


def preview_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload wait and torrent decision that the edited rules of ``policy_rules`` would change."""
    snap = Snapshot(spark, folder)
    rules, torrents = snap.policy_rules, snap.torrents
    return au.preview_rules(
        ReconcileRun(snap).waits, ReconcileRun(snap, rules=rules).waits,
        tr.plan_retention(torrents), tr.plan_retention(torrents, rules=rules),
        torrents.filter("state_group = 'downloading'"), tr.plan_dead_torrents(torrents), tr.plan_dead_torrents(torrents, rules=rules))


def library_file_count(spark: SparkSession, folder: str) -> int:
    """Files of the cloud library in the snapshot listing: the total a full sync works through."""
    scan = _run(spark, folder).scan
    return inv.accepted(scan, "cloud", files_only=True).count()


def failed_requeues(spark: SparkSession, folder: str) -> DataFrame:
    """Upload tasks that were put back and went on all the same."""
    from shelfsync.streaming.retries import failed_requeues as failed
    snap = Snapshot(spark, folder)
    return failed(snap.upload_observations, snap.observed_tasks)
