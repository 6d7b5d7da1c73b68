"""The ten-minute reconcile run and the jobs carved out of it.

``ReconcileRun`` extends the shared file state with every plan the run makes:
uploads, incremental links, purges, clean-up, upload control, torrent labels,
media-server refreshes and the run report. Nothing is executed; each plan is a
DataFrame, and ``action_plan`` gathers them into one table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions import paths as P
from shelfsync.operators import catalog as cat
from shelfsync.operators import links as lk
from shelfsync.operators import reports as rp
from shelfsync.operators import torrents as tr
from shelfsync.operators import uploads as up
from shelfsync.plans.action_plan import plan_rows
from shelfsync.plans.state import FileStates
from shelfsync.policy import STATE_PREFIX
from shelfsync.sources.ledger import next_ledger
from shelfsync.operators.inventory import accepted, as_of_lit


#: Torrents are deleted only while their category says so.
DELETABLE = "可删"


class ReconcileRun(FileStates):

    def require_cloud_listing(self) -> bool:
        """The run refuses an empty cloud listing: it would read as 'nothing uploaded'."""
        cloud = accepted(self.scan, "cloud")
        return cloud.limit(1).count() > 0

    # uploads -----------------------------------------------------------------
    @cached_property
    def uploads(self) -> DataFrame:
        # The shared file state holds every staged file with its cloud and queue flags.
        return up.plan_uploads(self.advanced)

    @cached_property
    def uploaded(self) -> DataFrame:
        return self.subset("uploaded")

    @cached_property
    def next_ledger(self) -> DataFrame:
        return next_ledger(self.advanced, self.run_id, as_of_lit(self.as_of))

    @cached_property
    def upload_control(self) -> DataFrame:
        """Per controlled task: the decision, plus a resume for each exhausted file."""
        ctl = self.control.select("path", "cloud_path", "status", "action", "counter", "new_state")
        exhausted = self.advanced.filter(F.col("exhausted")).select(
            "path", "cloud_path", "status", F.lit("resume").alias("action"),
            F.lit(None).cast("string").alias("counter"), F.col("state").alias("new_state"))
        return ctl.unionByName(exhausted)

    # links, purge and clean-up -------------------------------------------------
    @cached_property
    def links(self) -> DataFrame:
        return self._keep(lk.plan_incremental_links(self.uploaded, self.scan, self.link_mode, self.policy),
                          "links")

    @cached_property
    def purge(self) -> DataFrame:
        sent = (F.col("in_uploaded") & up.is_large(self.policy)) | F.col("in_uploading")
        targets = self.advanced.filter((F.col("state") == "rescrape") & sent).select("path").distinct()
        return self._keep(lk.plan_purge(targets, self.scan, self.policy), "purge")

    @cached_property
    def cleanup(self) -> DataFrame:
        return lk.plan_cleanup(self.uploaded, self.links, self.purge, self.scan, self.policy)

    @cached_property
    def affected(self) -> DataFrame:
        return rp.affected_titles(self.purge, self.links, self.current)

    # media-server refresh ------------------------------------------------------
    @cached_property
    def refresh_items(self) -> DataFrame:
        return cat.refresh_items(self.uploaded, self.policy.refresh_tree, self.policy)

    @cached_property
    def movie_matches(self) -> DataFrame:
        return cat.match_movies(self.refresh_items, self.snap.catalog_items, self.policy.use_tmdb)

    @cached_property
    def series_matches(self) -> DataFrame:
        return cat.match_series(self.refresh_items, self.snap.catalog_items)

    @cached_property
    def refresh_targets(self) -> DataFrame:
        return cat.resolve_refresh_targets(self.refresh_items, self.movie_matches, self.series_matches,
                                           self.snap.media_libraries)

    @cached_property
    def refresh(self) -> DataFrame:
        return cat.plan_refresh(self.refresh_targets)

    # torrent labels ------------------------------------------------------------
    @cached_property
    def hardlinks(self) -> DataFrame:
        return tr.match_hardlinks(self.scan, self.current, self.policy)

    @cached_property
    def rollup(self) -> DataFrame:
        return tr.rollup_torrent_state(self.hardlinks)

    @cached_property
    def category_updates(self) -> DataFrame:
        return tr.plan_category_updates(self.rollup, self.snap.torrents)

    @cached_property
    def missing_categories(self) -> DataFrame:
        return tr.missing_categories(self.category_updates, self.snap.torrent_categories)

    @cached_property
    def torrent_labels(self) -> DataFrame:
        """create_category rows (first) and set_category rows, one per change."""
        create = self.missing_categories.select(
            F.lit("create_category").alias("kind"), F.lit(None).cast("string").alias("item"),
            F.col("category").alias("value"))
        setc = self.category_updates.select(
            F.lit("set_category").alias("kind"), F.col("hash").alias("item"), F.col("new_category").alias("value"))
        return create.unionByName(setc)

    # report and plan -----------------------------------------------------------
    def run_report(self, hide_zero: bool | None = None) -> DataFrame:
        """Ordered run counters: scan, link, upload-control and category figures."""
        hide = self.policy.hide_zero_counters if hide_zero is None else hide_zero
        scan_counts = self.advanced.agg(
            F.count_if(~F.col("exhausted")).alias("files"),
            F.count_if(F.col("in_cloud") & ~F.col("exhausted")).alias("uploaded"),
        )
        uploading = self.routes.filter(F.col("subset") == "uploading").agg(F.count(F.lit(1)).alias("uploading"))
        ledger_rows = self.next_ledger.agg(F.count(F.lit(1)).alias("ledger_rows"))
        link_counts = self.links.agg(
            F.count_if((F.col("mode") == "slink") & (F.col("action") == "create")).alias("symlinks"),
            F.count_if((F.col("mode") == "strm") & (F.col("action") == "create")).alias("strm"),
            F.count_if(F.col("action") == "copy").alias("sidecars"),
            F.count_if(F.col("action") == "error").alias("errors"),
            F.count_if(F.col("action") == "skip").alias("skips"),
        )
        deletions = self.cleanup.agg(F.count(F.lit(1)).alias("deletions"))
        purged = self.purge.agg(F.count(F.lit(1)).alias("purged"))
        ctl = self.control.agg(*[F.count_if(F.col("counter") == c).alias(c)
                                 for c in ("scrap", "error", "pause", "reload", "resume")])
        cats = self.category_updates.agg(F.count(F.lit(1)).alias("category_updates"))
        one = scan_counts
        for part in (uploading, ledger_rows, link_counts, deletions, purged, ctl, cats):
            one = one.withColumn("_k", F.lit(1)).join(F.broadcast(part.withColumn("_k", F.lit(1))), "_k") \
                .drop("_k")
        names = ["files", "uploaded", "uploading", "ledger_rows", "symlinks", "strm", "deletions", "purged",
                 "sidecars", "errors", "skips", "scrap", "error", "pause", "reload", "resume",
                 "category_updates"]
        return rp.counters([(n, F.first(n)) for n in names], one, hide)

    def action_plan(self, extra: DataFrame | None = None, base_url: str | None = None) -> DataFrame:
        """Every intended side effect of this run, one row per (action, store, target).

        A purged file is not linked and has one deletion. The source of a pointer file
        is the text to write into it, the file's address below ``base_url``; without
        one it is the mounted path. ``extra`` holds the rows of another job, such as
        the torrent clean-up; it was decided on the old categories, so a torrent that
        this run labels as not deletable is taken out of it.
        """
        p = self.policy
        none = F.lit(None).cast("string")
        purged = self.purge.filter(F.col("store") == "staging").select(F.col("target").alias("path"))
        source = F.col("source")
        if base_url:
            pointer = (F.col("mode") == "strm") & (F.col("action") == "create")
            source = F.when(pointer, F.concat(F.lit(base_url.rstrip("/")), P.rel_of(source, p.roots.mount))).otherwise(source)
        deletions = self.cleanup.filter(F.col("kind") == "file").join(
            purged.withColumnRenamed("path", "target"), "target", "left_anti").select("store", "target", "kind") \
            .unionByName(self.cleanup.filter(F.col("kind") == "folder").select("store", "target", "kind"))
        parts = [
            self.purge.select(F.lit("purge").alias("action"), "store", "target", none.alias("source")),
            self.uploads.select("action", F.lit("cloud").alias("store"), "target", "source"),
            self.links.filter(F.col("action").isin("create", "copy")).join(purged, "path", "left_anti").select(
                "action", F.when(F.col("mode") == "slink", "symlink").otherwise("strm").alias("store"),
                "target", source.alias("source")),
            deletions.select(F.when(F.col("kind") == "file", "delete").otherwise("rmdir").alias("action"),
                                "store", "target", none.alias("source")),
            self.upload_control.filter(F.col("action") != "none").select(
                "action", F.lit("queue").alias("store"), F.col("cloud_path").alias("target"),
                none.alias("source")),
            self.torrent_labels.select(
                "kind", F.lit("torrents").alias("store"), F.coalesce(F.col("item"), F.col("value")).alias("target"),
                F.when(F.col("kind") == "set_category", F.col("value")).alias("source"),
            ).withColumnRenamed("kind", "action"),
            self.refresh.select(F.lit("refresh").alias("action"), F.lit("media_server").alias("store"),
                                "target", none.alias("source")),
        ]
        if extra is not None:
            kept = self.category_updates.filter(~F.col("new_category").contains(DELETABLE)).select(F.col("hash").alias("target"))
            parts.append(extra.join(kept, "target", "left_anti").select("action", "store", "target", "source"))
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return plan_rows(rows, self.run_id, p)


__all__ = ["ReconcileRun", "STATE_PREFIX"]


def _run_report_sql() -> str:
    from shelfsync.operators.links import _run_links_sql
    from shelfsync.operators.torrents import PLAN_CATEGORY_UPDATES_SQL
    counts = [
        ("files", "SELECT count(*) FROM subsets WHERE NOT exhausted"),
        ("uploaded", "SELECT count(*) FROM subsets WHERE in_cloud AND NOT exhausted"),
        ("uploading", "SELECT count(*) FROM subsets WHERE in_uploading"),
        ("ledger_rows", "SELECT count(*) FROM subsets WHERE next_count IS NOT NULL"),
        ("symlinks", "SELECT count(*) FROM incr WHERE mode = 'slink' AND action = 'create'"),
        ("strm", "SELECT count(*) FROM incr WHERE mode = 'strm' AND action = 'create'"),
        ("deletions", "SELECT (SELECT count(*) FROM cleaned_files) + (SELECT count(*) FROM emptied)"),
        ("purged", "SELECT count(*) FROM purge"),
        ("sidecars", "SELECT count(*) FROM incr WHERE action = 'copy'"),
        ("errors", "SELECT count(*) FROM incr WHERE action = 'error'"),
        ("skips", "SELECT count(*) FROM incr WHERE action = 'skip'"),
    ] + [(c, f"SELECT count(*) FROM controlled WHERE in_uploading AND counter = '{c}'")
         for c in ("scrap", "error", "pause", "reload", "resume")] + [
        ("category_updates", f"SELECT count(*) FROM ({PLAN_CATEGORY_UPDATES_SQL})"),
    ]
    rows = "\nUNION ALL ".join(f"SELECT {i + 1} AS pos, '{n}' AS counter, ({q}) AS value"
                               for i, (n, q) in enumerate(counts))
    return _run_links_sql() + rows


# Reference SQL (DuckDB dialect) for the run report of the default run.
RUN_REPORT_SQL = _run_report_sql()
