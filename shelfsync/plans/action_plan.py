"""The action-plan table: every intended side effect of a run as one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.sources.tables import replace_run

# Consumers apply phases in increasing order: an upload is cancelled before its file
# is purged; purges come before writes, so a purged target can be written again;
# folders before the files in them; categories are created before torrents are
# moved into them.
PHASES = {
    "cancel_purge": 1,
    "purge": 2,
    "mkdir": 3,
    "upload": 4, "create": 4, "copy": 4,
    "delete": 5,
    "rmdir": 6,
    "pause": 7, "resume": 7, "requeue_pause": 7, "give_up": 7,
    "create_category": 8,
    "set_category": 9,
    "delete_torrent": 10, "remove_category": 11,
    "refresh": 12,
}
WRITTEN = ("create", "copy")
PLAN_COLUMNS = ["run_id", "action_id", "phase", "action", "store", "target", "source", "uid", "gid",
                "file_mode"]


def plan_rows(rows: DataFrame, run_id: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stable ids, phases and wanted owner/mode for (action, store, target, source) rows.

    Rows repeating an (action, store, target) collapse to one, keeping the least
    source. The id is a hash of (run_id, action, store, target), so it is equal
    for equal rows and differs otherwise, whatever the partitioning.
    """
    phase = F.create_map(*[F.lit(x) for kv in PHASES.items() for x in kv])[F.col("action")]
    one = rows.groupBy("action", "store", "target").agg(F.min("source").alias("source"))
    written = F.col("action").isin(*WRITTEN)
    return one.select(
        F.lit(run_id).alias("run_id"),
        F.sha2(F.concat_ws("\u0001", F.lit(run_id), F.col("action"), F.coalesce(F.col("store"), F.lit("")),
                           F.col("target")), 256).alias("action_id"),
        F.coalesce(phase, F.lit(99)).cast("int").alias("phase"),
        "action", "store", "target", "source",
        F.when(written, F.lit(policy.owner_uid)).cast("long").alias("uid"),
        F.when(written, F.lit(policy.owner_gid)).cast("long").alias("gid"),
        F.when(written, F.lit(policy.file_mode)).cast("long").alias("file_mode"),
    )


def write_action_plan(plan: DataFrame, path: str, run_id: str) -> None:
    """Write a run's plan partitioned by run and action, replacing that run's earlier plan."""
    replace_run(plan.select(*PLAN_COLUMNS), path, run_id, ("action",))


def _plan_sql(with_torrent_cleanup: bool) -> str:
    from shelfsync.operators.catalog import PLAN_REFRESH_SQL
    from shelfsync.operators.links import PLAN_CLEANUP_SQL, PLAN_INCREMENTAL_LINKS_SQL, PLAN_PURGE_SQL
    from shelfsync.operators.torrents import TORRENT_CLEANUP_SQL, TORRENT_LABELING_SQL
    from shelfsync.operators.uploads import PLAN_UPLOADS_SQL, UPLOAD_CONTROL_RUN_SQL
    phases = " ".join(f"WHEN '{a}' THEN {p}" for a, p in PHASES.items())
    run = "'r20240401T0000'"
    cleanup = (f"""UNION ALL SELECT CASE kind WHEN 'category' THEN 'remove_category' ELSE 'delete_torrent' END,
    'torrents', item, NULL FROM ({TORRENT_CLEANUP_SQL}) WHERE decision IN ('delete', 'dead', 'remove_category')
    AND item NOT IN (SELECT item FROM ({TORRENT_LABELING_SQL}) WHERE kind = 'set_category' AND value NOT LIKE '%可删%')"""
               if with_torrent_cleanup else "")
    purged = f"(SELECT target FROM ({PLAN_PURGE_SQL}) WHERE store = 'staging')"
    return f"""
WITH parts AS (
  SELECT 'purge' AS action, store, target, NULL AS source FROM ({PLAN_PURGE_SQL})
  UNION ALL SELECT action, 'cloud', target, source FROM ({PLAN_UPLOADS_SQL})
  UNION ALL SELECT action, CASE mode WHEN 'slink' THEN 'symlink' ELSE 'strm' END, target,
      CASE WHEN mode = 'strm' AND action = 'create'
           THEN replace(source, '/mnt/pool/netdisk/media/', 'http://media-gateway.local/d/media/') ELSE source END
    FROM ({PLAN_INCREMENTAL_LINKS_SQL}) WHERE action IN ('create', 'copy') AND path NOT IN {purged}
  UNION ALL SELECT CASE kind WHEN 'file' THEN 'delete' ELSE 'rmdir' END, store, target, NULL FROM ({PLAN_CLEANUP_SQL})
    WHERE kind = 'folder' OR target NOT IN {purged}
  UNION ALL SELECT action, 'queue', cloud_path, NULL FROM ({UPLOAD_CONTROL_RUN_SQL}) WHERE action <> 'none'
  UNION ALL SELECT kind, 'torrents', coalesce(item, value), CASE WHEN kind = 'set_category' THEN value END
    FROM ({TORRENT_LABELING_SQL})
  UNION ALL SELECT 'refresh', 'media_server', target, NULL FROM ({PLAN_REFRESH_SQL})
  {cleanup}
),
one AS (SELECT action, store, target, min(source) AS source FROM parts GROUP BY action, store, target)
SELECT {run} AS run_id,
  sha256(concat_ws(chr(1), {run}, action, coalesce(store, ''), target)) AS action_id,
  CAST(coalesce(CASE action {phases} END, 99) AS INTEGER) AS phase, action, store, target, source,
  CASE WHEN action IN ('create', 'copy') THEN 1000 END AS uid,
  CASE WHEN action IN ('create', 'copy') THEN 100 END AS gid,
  CASE WHEN action IN ('create', 'copy') THEN 493 END AS file_mode
FROM one
"""


# The reconcile run's plan, and the plan written for a run with the day's torrent clean-up folded in.
RECONCILE_RUN_SQL = _plan_sql(False)
WRITE_ACTION_PLAN_SQL = _plan_sql(True)
