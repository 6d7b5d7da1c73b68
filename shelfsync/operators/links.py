"""Link trees: diff the cloud library against the symlink and strm trees, purge and clean up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions import paths as P
from shelfsync.operators.inventory import accepted, is_media, is_sidecar, sanitize_names
from shelfsync.policy import DEFAULT_POLICY, Policy


def listing_paths(scan: DataFrame, store: str, as_root: str | None = None,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct accepted entry paths of a store, optionally seen under another root."""
    df = accepted(scan, store).select("path")
    if as_root is not None:
        df = df.select(P.swap_root(F.col("path"), policy.roots.of_store(store), as_root).alias("path"))
    return df.distinct()


def tree_entries(scan: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``store`` and ``target`` of the listed entries in one pass, the cloud library seen under its mount."""
    cloud = F.col("store") == "cloud"
    return scan.select(
        F.when(cloud, "mount").otherwise(F.col("store")).alias("store"),
        F.when(cloud, P.swap_root(F.col("path"), policy.roots.cloud, policy.roots.mount)).otherwise(F.col("path"))
        .alias("target"))


def _sync_base(scan: DataFrame, policy: Policy) -> DataFrame:
    cloud = accepted(scan, "cloud", files_only=True).select("path")
    named = sanitize_names(cloud, policy)
    raw_rel = P.rel_of(F.col("path"), policy.roots.cloud)
    rel = F.concat(P.parent_of(raw_rel), F.lit("/"), F.col("target_name"))
    ext = P.ext_of(F.col("target_name"))
    return named.select(
        F.col("path").alias("source"), raw_rel.alias("raw_rel"), rel.alias("rel"),
        F.when(is_media(F.coalesce(ext, F.lit("")), policy), "media")
        .when(is_sidecar(F.coalesce(ext, F.lit("")), policy), "sidecar").otherwise("other").alias("kind"),
    )


def _claims(df: DataFrame) -> DataFrame:
    """``claimed``: another source that is linked or copied to the same target has a lesser path."""
    first = F.min(F.when(F.col("kind") != "other", F.col("source"))).over(Window.partitionBy("target"))
    return df.withColumn("claimed", F.coalesce(F.col("source") > first, F.lit(False)))


def _mark_listed(df: DataFrame, listing: DataFrame) -> DataFrame:
    lst = listing.select(F.col("path").alias("_lt"), F.lit(True).alias("_listed"))
    return df.join(lst, df["target"] == lst["_lt"], "left") \
        .withColumn("listed", F.coalesce(F.col("_listed"), F.lit(False))).drop("_lt", "_listed")


def plan_strm_sync(scan: DataFrame, base_url: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A .strm pointer per media file, a copy per sidecar; skips for existing or claimed targets.

    The payload is the base URL followed by the source's path below the cloud
    root, not percent-encoded. Other extensions are errors even when the target
    exists.
    """
    if not base_url:
        raise ValueError("plan_strm_sync needs a base_url for the pointer files")
    root = policy.roots.strm
    b = _sync_base(scan, policy)
    target = F.when(F.col("kind") == "media", P.replace_ext(F.concat(F.lit(root), F.col("rel")), "strm")) \
        .otherwise(F.concat(F.lit(root), F.col("rel")))
    df = _mark_listed(_claims(b.withColumn("target", target)), listing_paths(scan, "strm"))
    action = (F.when(F.col("kind") == "other", "error").when(F.col("listed"), "skip")
              .when(F.col("claimed"), "skip").when(F.col("kind") == "media", "create").otherwise("copy"))
    reason = (F.when(F.col("kind") == "other", "extension").when(F.col("listed"), "exists")
              .when(F.col("claimed"), "claimed"))
    return df.select(
        "source", "target", action.alias("action"),
        F.when(F.col("kind") == "media", F.concat(F.lit(base_url.rstrip("/")), F.col("raw_rel")))
        .alias("payload"),
        reason.alias("reason"),
    )


def plan_symlink_sync(scan: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A symlink per media file to its mounted copy, a copy per sidecar; existing targets skip first."""
    b = _sync_base(scan, policy)
    df = _mark_listed(_claims(b.withColumn("target", F.concat(F.lit(policy.roots.symlink), F.col("rel")))),
                      listing_paths(scan, "symlink"))
    action = (F.when(F.col("listed"), "skip").when(F.col("claimed"), "skip")
              .when(F.col("kind") == "media", "create").when(F.col("kind") == "sidecar", "copy")
              .otherwise("error"))
    reason = (F.when(F.col("listed"), "exists").when(F.col("claimed"), "claimed")
              .when(F.col("kind") == "other", "extension"))
    return df.select(
        "source", "target", action.alias("action"),
        F.when(F.col("kind") == "media", F.concat(F.lit(policy.roots.mount), F.col("raw_rel")))
        .alias("link_to"),
        reason.alias("reason"),
    )


def full_link_sync(scan: DataFrame, mode: str = "both", base_url: str | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Both tree diffs on one listing snapshot, one row per mode and source."""
    modes = policy.active_link_modes(mode)
    parts = []
    if "slink" in modes:
        parts.append(plan_symlink_sync(scan, policy).select(
            F.lit("slink").alias("mode"), "source", "target", "action", "reason",
            F.col("link_to").alias("payload")))
    if "strm" in modes:
        parts.append(plan_strm_sync(scan, base_url, policy).select(
            F.lit("strm").alias("mode"), "source", "target", "action", "reason", "payload"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_links(scan: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Files of the symlink and strm trees that no cloud file maps to any more, and dangling symlinks.

    The tree diffs never remove anything, so entries whose source left the
    library stay behind. This report lists them: reason 'no_source' for a tree
    file that is no cloud file's target (names sanitised as the sync writes
    them), else 'dangling' for a symlink whose link target is not on the mount.
    It plans nothing. Each tree file is looked up once among the targets and once on the mount.
    """
    r = policy.roots
    slink = F.concat(F.lit(r.symlink), F.col("rel"))
    strm = F.concat(F.lit(r.strm), F.col("rel"))
    strm = F.when(F.col("kind") == "media", P.replace_ext(strm, "strm")).otherwise(strm)
    # Both targets come from one row: the join's null test then reads the finished paths and doesn't derive them again.
    expected = _sync_base(scan, policy).select(F.explode(F.array(
        F.struct(F.lit("symlink").alias("store"), slink.alias("path")),
        F.struct(F.lit("strm").alias("store"), strm.alias("path")))).alias("_t")) \
        .select("_t.store", "_t.path").distinct().withColumn("_sourced", F.lit(True))
    mount = listing_paths(scan, "cloud", as_root=r.mount, policy=policy) \
        .select(F.col("path").alias("_mp"), F.lit(True).alias("_on_mount"))
    link = F.when(F.col("is_symlink"), F.col("link_target"))
    tree_files = accepted(scan, files_only=True).filter(F.col("store").isin("symlink", "strm")) \
        .select("store", "path", link.alias("_link"))
    # Files without a link target are spread by their own path, which is never on the mount.
    checked = tree_files.join(expected, ["store", "path"], "left") \
        .join(mount, F.coalesce("_link", "path") == F.col("_mp"), "left")
    reason = F.when(F.col("_sourced").isNull(), "no_source") \
        .when(F.col("_link").isNotNull() & F.col("_on_mount").isNull(), "dangling")
    return checked.select("store", "path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def plan_incremental_links(uploaded: DataFrame, scan: DataFrame, mode: str = "both",
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Symlink and strm entries for files uploaded in this run, one row per path and mode.

    ``uploaded`` holds the uploaded subset with map_paths and classify_files columns.
    """
    modes = policy.active_link_modes(mode)
    r = policy.roots
    mount = listing_paths(scan, "cloud", as_root=r.mount, policy=policy) \
        .select(F.col("path").alias("_mp"), F.lit(True).alias("_on_mount"))
    links = listing_paths(scan, "symlink").withColumn("_mode", F.lit("slink")).unionByName(
        listing_paths(scan, "strm").withColumn("_mode", F.lit("strm"))) \
        .select(F.col("path").alias("_lt"), "_mode", F.lit(True).alias("_listed"))
    rows = uploaded.select(
        "path", "kind", "mount_path",
        F.explode(F.array(*[F.struct(F.lit(m).alias("mode"),
                                     F.col("symlink_path" if m == "slink" else "strm_path").alias("target"))
                            for m in modes])).alias("_m"),
    ).select("path", "kind", "mount_path", "_m.mode", "_m.target")
    j = rows.join(mount, rows["mount_path"] == mount["_mp"], "left") \
        .join(links, (F.col("target") == F.col("_lt")) & (F.col("mode") == F.col("_mode")), "left")
    on_mount = F.coalesce(F.col("_on_mount"), F.lit(False))
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    action = (F.when(F.col("kind") == "other", "error").when(~on_mount, "error")
              .when(listed, "skip").when(F.col("kind") == "media", "create").otherwise("copy"))
    return j.select(
        "path", "mode", "target", action.alias("action"),
        F.when(action == "create", F.col("mount_path")).when(action == "copy", F.col("path"))
        .alias("source"),
        F.when((action == "copy") & (F.col("mode") == "slink"), F.col("mount_path")).alias("fallback_source"),
    )


def plan_purge(targets: DataFrame, scan: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Deletions for badly named uploaded files: mounted copy, links, pointers, sidecars, staged file.

    ``targets`` holds the staged paths to purge; each is mapped into the mount,
    symlink and strm trees. A candidate is planned only where it is in that tree's listing.
    """
    r = policy.roots
    trees = [("mount", False), ("symlink", False), ("strm", True)]
    cands = []
    for store, is_strm in trees:
        rel = P.rel_of(F.col("path"), r.staging)
        raw = F.concat(F.lit(r.of_store(store)), rel)
        stem = P.strip_ext(raw)
        main = F.concat(stem, F.lit(".strm")) if is_strm else raw
        cands.append(F.array(
            F.struct(F.lit(store).alias("store"), main.alias("target")),
            F.struct(F.lit(store).alias("store"), F.concat(stem, F.lit(".nfo")).alias("target")),
            F.struct(F.lit(store).alias("store"), F.concat(stem, F.lit("-thumb.jpg")).alias("target")),
        ))
    exploded = targets.select(F.explode(F.flatten(F.array(*cands))).alias("_c")).select("_c.*")
    listed = tree_entries(accepted(scan).filter(F.col("store").isin("cloud", "symlink", "strm")), policy)
    found = exploded.join(listed, ["store", "target"], "left_semi")
    staged = targets.select(F.lit("staging").alias("store"), F.col("path").alias("target"))
    return found.unionByName(staged).distinct().withColumn("needs_review", F.lit(True))


def plan_cleanup(uploaded: DataFrame, links: DataFrame, purge: DataFrame, scan: DataFrame,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Staged copies linked without error, and direct parents left with no surviving entry."""
    errs = links.filter(F.col("action") == "error").select("path").distinct()
    files = uploaded.select("path").distinct().join(errs, "path", "left_anti") \
        .select(F.lit("staging").alias("store"), F.col("path").alias("target"))
    deletions = files.unionByName(purge.select("store", "target")).distinct()
    # Every listed entry keeps its folder, also one that nothing is planned for.
    entries = tree_entries(scan.filter(F.col("store").isin("staging", "cloud", "symlink", "strm")), policy)
    survivors = entries.join(deletions, ["store", "target"], "left_anti") \
        .select("store", P.parent_of(F.col("target")).alias("folder")).distinct()
    candidates = deletions.select("store", P.parent_of(F.col("target")).alias("folder")).distinct()
    folders = candidates.join(survivors, ["store", "folder"], "left_anti") \
        .select("store", F.col("folder").alias("target"), F.lit("folder").alias("kind"))
    return files.withColumn("kind", F.lit("file")).unionByName(folders)


def link_summary(results: DataFrame) -> DataFrame:
    """Per run and mode: created, copied, skipped, errors and total outcomes."""
    o = F.col("outcome")
    return results.dropDuplicates(["action_id"]).groupBy("run_id", "mode").agg(
        F.count_if(o == "created").alias("created"), F.count_if(o == "copied").alias("copied"),
        F.count_if(o == "skipped").alias("skipped"), F.count_if(o == "error").alias("errors"),
        F.count(F.lit(1)).alias("total"),
    )


def link_errors(results: DataFrame) -> DataFrame:
    return results.filter(F.col("outcome") == "error").dropDuplicates(["action_id"]) \
        .select("action_id", "run_id", "mode", "target", "reason")


# Reference SQL (DuckDB dialect) over the snapshot tables, used to test the Spark operators.
LINK_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (action_id) * FROM link_results)
SELECT run_id, mode,
  count(*) FILTER (WHERE outcome = 'created') AS created, count(*) FILTER (WHERE outcome = 'copied') AS copied,
  count(*) FILTER (WHERE outcome = 'skipped') AS skipped, count(*) FILTER (WHERE outcome = 'error') AS errors,
  count(*) AS total
FROM r GROUP BY run_id, mode
"""

LINK_ERRORS_SQL = """
SELECT DISTINCT ON (action_id) action_id, run_id, mode, target, reason
FROM link_results WHERE outcome = 'error'
"""


def _sync_sql(tree_root: str, store: str) -> str:
    """Cloud files with rel (sanitised name), raw_rel, kind, target and the claim and listing tests."""
    from shelfsync.operators.inventory import AS_OF_SQL, SANITIZED_CLOUD_SQL
    from shelfsync.operators.uploads import _MEDIA_SQL
    sidecars = ("('nfo', 'jpg', 'jpeg', 'png', 'gif', 'webp', 'txt', 'md5', 'xml', 'srt', 'ass', 'sup', 'mp3', "
                "'aac', 'doc', 'docx', 'pdf', 'ssa', 'sub', 'vtt', 'smi', 'lrc')")
    strm = store == "strm"
    target = (f"CASE WHEN kind = 'media' THEN '{tree_root}' || regexp_replace(rel, '(?s)(/[^/]*?[^/])\\.[^./]*$', "
              f"'\\1') || '.strm' ELSE '{tree_root}' || rel END") if strm else f"'{tree_root}' || rel"
    return f"""
WITH {SANITIZED_CLOUD_SQL},
based AS (
  SELECT path AS source, substr(path, 23) AS raw_rel,
    regexp_extract(substr(path, 23), '(?s)^(.*)/[^/]*$', 1) || '/' || target_name AS rel,
    CASE WHEN regexp_matches(target_name, '(?s)^.+\\.[^.]*$')
         THEN lower(regexp_extract(target_name, '(?s)^.+\\.([^.]*)$', 1)) END AS ext
  FROM sanitized
),
kinds AS (
  SELECT *, CASE WHEN ext IN {_MEDIA_SQL} THEN 'media' WHEN ext IN {sidecars} THEN 'sidecar' ELSE 'other' END
    AS kind FROM based
),
targeted AS (SELECT *, {target} AS target FROM kinds),
listing AS (
  SELECT DISTINCT path FROM (SELECT DISTINCT ON (path) * FROM file_listing)
  WHERE store = '{store}' AND size_bytes IS NOT NULL AND mtime IS NOT NULL AND inode IS NOT NULL
    AND mtime <= {AS_OF_SQL}
),
diffed AS (
  SELECT t.*, l.path IS NOT NULL AS listed,
    coalesce(t.source > min(CASE WHEN t.kind <> 'other' THEN t.source END) OVER (PARTITION BY t.target), false)
      AS claimed
  FROM targeted t LEFT JOIN listing l ON l.path = t.target
)
"""


PLAN_STRM_SYNC_SQL = _sync_sql("/mnt/pool/link/strm", "strm") + """
SELECT source, target,
  CASE WHEN kind = 'other' THEN 'error' WHEN listed THEN 'skip' WHEN claimed THEN 'skip'
       WHEN kind = 'media' THEN 'create' ELSE 'copy' END AS action,
  CASE WHEN kind = 'media' THEN 'http://media-gateway.local/d/media' || raw_rel END AS payload
FROM diffed
"""

PLAN_SYMLINK_SYNC_SQL = _sync_sql("/mnt/pool/link/slink", "symlink") + """
SELECT source, target,
  CASE WHEN listed THEN 'skip' WHEN claimed THEN 'skip' WHEN kind = 'media' THEN 'create'
       WHEN kind = 'sidecar' THEN 'copy' ELSE 'error' END AS action,
  CASE WHEN kind = 'media' THEN '/mnt/pool/netdisk/media' || raw_rel END AS link_to
FROM diffed
"""


def _run_links_sql() -> str:
    from shelfsync.operators.inventory import AS_OF_SQL
    from shelfsync.operators.uploads import LABELLED_FILES_SQL, _CONTROL_SQL, _MEDIA_SQL, _staged_sql, _waits_sql
    sidecars = ("('nfo', 'jpg', 'jpeg', 'png', 'gif', 'webp', 'txt', 'md5', 'xml', 'srt', 'ass', 'sup', 'mp3', "
                "'aac', 'doc', 'docx', 'pdf', 'ssa', 'sub', 'vtt', 'smi', 'lrc')")
    strip = "regexp_replace({x}, '(?s)(/[^/]*?[^/])\\.[^./]*$', '\\1')"
    return f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}, {_waits_sql()}, {_CONTROL_SQL},
accepted AS (
  SELECT store, path FROM (SELECT DISTINCT ON (path) * FROM file_listing)
  WHERE size_bytes IS NOT NULL AND mtime IS NOT NULL AND inode IS NOT NULL AND mtime <= {AS_OF_SQL}
    AND store IN ('cloud', 'symlink', 'strm', 'staging')
    AND NOT (store = 'staging' AND NOT is_dir AND len(list_filter(string_split(path, '/'), lambda x: x <> '')) < 8)
),
listed AS (
  SELECT CASE store WHEN 'cloud' THEN 'mount' ELSE store END AS store,
    CASE store WHEN 'cloud' THEN '/mnt/pool/netdisk/media' || substr(path, 23) ELSE path END AS target
  FROM accepted
),
files AS (
  SELECT *, substr(path, 19) AS rel, '/mnt/pool/netdisk/media' || substr(path, 19) AS mount_path,
    CASE WHEN ext IN {_MEDIA_SQL} THEN 'media' WHEN ext IN {sidecars} THEN 'sidecar' ELSE 'other' END AS kind
  FROM current
),
modes AS (
  SELECT path, kind, mount_path, 'slink' AS mode, '/mnt/pool/link/slink' || rel AS target
  FROM files WHERE in_uploaded
  UNION ALL
  SELECT path, kind, mount_path, 'strm',
    CASE WHEN kind = 'media' THEN {strip.format(x="'/mnt/pool/link/strm' || rel")} || '.strm'
         ELSE '/mnt/pool/link/strm' || rel END
  FROM files WHERE in_uploaded
),
incr AS (
  SELECT m.path, m.mode, m.target,
    CASE WHEN m.kind = 'other' THEN 'error' WHEN mo.target IS NULL THEN 'error' WHEN l.target IS NOT NULL THEN 'skip'
         WHEN m.kind = 'media' THEN 'create' ELSE 'copy' END AS action, m.mount_path
  FROM modes m
  LEFT JOIN (SELECT DISTINCT target FROM listed WHERE store = 'mount') mo ON mo.target = m.mount_path
  LEFT JOIN (SELECT DISTINCT store, target FROM listed) l
    ON l.target = m.target AND l.store = CASE m.mode WHEN 'slink' THEN 'symlink' ELSE 'strm' END
),
purge_paths AS (
  SELECT DISTINCT path, rel FROM files
  WHERE state = 'rescrape' AND ((in_uploaded AND size_bytes > 10485760) OR in_uploading)
),
purge_cands AS (
  SELECT 'mount' AS store, '/mnt/pool/netdisk/media' || rel AS raw FROM purge_paths
  UNION ALL SELECT 'symlink', '/mnt/pool/link/slink' || rel FROM purge_paths
  UNION ALL SELECT 'strm', '/mnt/pool/link/strm' || rel FROM purge_paths
),
purge_targets AS (
  SELECT store, CASE WHEN store = 'strm' THEN {strip.format(x="raw")} || '.strm' ELSE raw END AS target
  FROM purge_cands
  UNION ALL SELECT store, {strip.format(x="raw")} || '.nfo' FROM purge_cands
  UNION ALL SELECT store, {strip.format(x="raw")} || '-thumb.jpg' FROM purge_cands
),
purge AS (
  SELECT DISTINCT p.store, p.target FROM purge_targets p
  WHERE EXISTS (SELECT 1 FROM listed l WHERE l.store = p.store AND l.target = p.target)
  UNION SELECT 'staging', path FROM purge_paths
),
cleaned_files AS (
  SELECT DISTINCT 'staging' AS store, path AS target FROM files
  WHERE in_uploaded AND path NOT IN (SELECT path FROM incr WHERE action = 'error')
),
deletions AS (SELECT * FROM cleaned_files UNION SELECT * FROM purge),
entries AS (
  SELECT CASE store WHEN 'cloud' THEN 'mount' ELSE store END AS store,
    CASE store WHEN 'cloud' THEN '/mnt/pool/netdisk/media' || substr(path, 23) ELSE path END AS target
  FROM file_listing WHERE store IN ('cloud', 'symlink', 'strm', 'staging')
),
survivors AS (
  SELECT DISTINCT l.store, regexp_extract(l.target, '(?s)^(.*)/[^/]*$', 1) AS folder FROM entries l
  WHERE NOT EXISTS (SELECT 1 FROM deletions d WHERE d.store = l.store AND d.target = l.target)
),
emptied AS (
  SELECT DISTINCT store, regexp_extract(target, '(?s)^(.*)/[^/]*$', 1) AS folder FROM deletions
  EXCEPT SELECT store, folder FROM survivors
)
"""


PLAN_INCREMENTAL_LINKS_SQL = _run_links_sql() + """
SELECT i.path, i.mode, i.target, i.action,
  CASE WHEN i.action = 'create' THEN i.mount_path WHEN i.action = 'copy' THEN i.path END AS source,
  CASE WHEN i.action = 'copy' AND i.mode = 'slink' THEN i.mount_path END AS fallback_source
FROM incr i
"""

PLAN_PURGE_SQL = _run_links_sql() + "SELECT store, target, true AS needs_review FROM purge"

PLAN_CLEANUP_SQL = _run_links_sql() + """
SELECT store, target, 'file' AS kind FROM cleaned_files
UNION ALL SELECT store, folder, 'folder' FROM emptied
"""

AFFECTED_TITLES_SQL = _run_links_sql() + """
SELECT DISTINCT f.cur_label AS label FROM files f
WHERE f.kind = 'media' AND (f.path IN (SELECT target FROM purge WHERE store = 'staging')
                            OR f.path IN (SELECT path FROM incr))
"""


FULL_LINK_SYNC_SQL = (
    "WITH s AS (" + PLAN_SYMLINK_SYNC_SQL.replace("SELECT source, target,", "SELECT source, target, kind, listed, "
                                                  "claimed,", 1) + "), "
    "t AS (" + PLAN_STRM_SYNC_SQL.replace("SELECT source, target,", "SELECT source, target, kind, listed, claimed,",
                                          1) + ")\n"
    """SELECT 'slink' AS mode, source, target, action,
  CASE WHEN listed THEN 'exists' WHEN claimed THEN 'claimed' WHEN kind = 'other' THEN 'extension' END AS reason
FROM s
UNION ALL
SELECT 'strm', source, target, action,
  CASE WHEN kind = 'other' THEN 'extension' WHEN listed THEN 'exists' WHEN claimed THEN 'claimed' END
FROM t
""")


ORPHAN_LINKS_SQL = _sync_sql("/mnt/pool/link/slink", "symlink") + """,
strm_t AS (
  SELECT CASE WHEN kind = 'media' THEN '/mnt/pool/link/strm' || regexp_replace(rel, '(?s)(/[^/]*?[^/])\\.[^./]*$',
              '\\1') || '.strm' ELSE '/mnt/pool/link/strm' || rel END AS path FROM kinds
),
expected AS (
  SELECT 'symlink' AS store, '/mnt/pool/link/slink' || rel AS path FROM kinds
  UNION SELECT 'strm', path FROM strm_t
),
tree AS (
  SELECT store, path, is_symlink, link_target FROM (SELECT DISTINCT ON (path) * FROM file_listing)
  WHERE store IN ('symlink', 'strm') AND NOT is_dir AND size_bytes IS NOT NULL AND mtime IS NOT NULL
    AND inode IS NOT NULL AND mtime <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
),
mount AS (
  SELECT DISTINCT '/mnt/pool/netdisk/media' || substr(path, 23) AS p FROM (SELECT DISTINCT ON (path) * FROM file_listing)
  WHERE store = 'cloud' AND size_bytes IS NOT NULL AND mtime IS NOT NULL AND inode IS NOT NULL
    AND mtime <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
),
flagged AS (
  SELECT t.*, NOT EXISTS (SELECT 1 FROM expected e WHERE e.store = t.store AND e.path = t.path) AS no_source
  FROM tree t
)
SELECT store, path, CASE WHEN no_source THEN 'no_source' ELSE 'dangling' END AS reason
FROM flagged
WHERE no_source
   OR (store = 'symlink' AND is_symlink AND link_target IS NOT NULL AND link_target NOT IN (SELECT p FROM mount))
"""
