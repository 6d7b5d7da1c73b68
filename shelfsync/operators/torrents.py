"""Torrent client: hard-link matching, category roll-ups, retention and clean-up decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions import paths as P
from shelfsync.functions.text import ASCII_LETTER, CJK
from shelfsync.operators import rules as R
from shelfsync.operators.inventory import accepted
from shelfsync.policy import DEFAULT_POLICY, STATE_TOKEN, Policy
from shelfsync.operators.uploads import _map_lit


def hardlink_inventory(downloads: DataFrame, scan: DataFrame,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per downloaded (device, inode): torrent name, path count, link count, still staged."""
    lvl = policy.downloads_title_level
    by_file = downloads.groupBy("device", "inode").agg(
        F.max(F.struct("path", P.level(P.segments(F.col("path")), lvl).alias("t"))).alias("_g"),
        F.count(F.lit(1)).alias("paths"), F.max("nlink").alias("nlink"),
    )
    staged = accepted(scan, "staging", files_only=True).select("device", "inode").distinct() \
        .withColumn("staged", F.lit(True))
    return by_file.join(staged, ["device", "inode"], "left").select(
        "device", "inode", F.col("_g.t").alias("torrent_name"), "paths", "nlink",
        F.coalesce(F.col("staged"), F.lit(False)).alias("staged"))


def match_hardlinks(scan: DataFrame, labelled: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pair hard-linked staged files with their downloads by (device, inode).

    ``labelled`` holds staged files with path, device, inode, nlink, state and label
    (the labels after upload-control relabelling). The greatest path wins on
    either side when several share a (device, inode).
    """
    lvl = policy.downloads_title_level
    dl = accepted(scan, "downloads", files_only=True).filter(F.col("nlink") > 1) \
        .groupBy("device", "inode").agg(
            F.max(F.struct("path", P.level(P.segments(F.col("path")), lvl).alias("t"))).alias("_d"))
    st = labelled.filter(F.col("nlink") > 1).groupBy("device", "inode").agg(
        F.max(F.struct("path", "state", "label")).alias("_s"))
    return dl.join(st, ["device", "inode"], "inner").select(
        "device", "inode", F.col("_d.t").alias("torrent_name"), F.col("_s.path").alias("staged_path"),
        F.col("_s.state").alias("state"), F.col("_s.label").alias("label"))


def rollup_torrent_state(matches: DataFrame) -> DataFrame:
    """One category label per torrent from the distinct labels of its files.

    A single label is kept. Otherwise the roll-up tokens of the states, sorted by
    code point and comma-joined, replace the prefix of the least non-metadata
    label's suffix. Token sets are bounded by the number of states, so the
    per-torrent arrays stay small however many files a torrent has.
    """
    token = _map_lit(STATE_TOKEN)[F.col("state")]
    suffix = F.when(F.col("state") != "metadata", F.regexp_extract(F.col("label"), r"(?s)^[^-]*(-.*)$", 1))
    g = matches.groupBy("torrent_name").agg(
        F.count_distinct("label").alias("_nl"), F.min("label").alias("_one"),
        F.array_join(F.array_sort(F.collect_set(token)), ",").alias("_tok"),
        F.min(suffix).alias("_suf"), F.count(F.lit(1)).alias("files"),
    )
    label = F.when(F.col("_nl") == 1, F.col("_one")).otherwise(
        F.concat(F.col("_tok"), F.coalesce(F.col("_suf"), F.lit(""))))
    return g.select("torrent_name", label.alias("label"), "files")


def plan_category_updates(rollup: DataFrame, torrents: DataFrame) -> DataFrame:
    """Seeding torrents whose lower-cased category differs from their rolled-up label."""
    seeding = torrents.filter(F.col("state_group") == "seeding")
    j = seeding.join(rollup, seeding["name"] == rollup["torrent_name"], "inner")
    return j.filter(F.lower(F.coalesce(F.col("category"), F.lit(""))) != F.col("label")).select(
        "hash", "name", F.col("category").alias("old_category"), F.col("label").alias("new_category"))


def missing_categories(updates: DataFrame, categories: DataFrame) -> DataFrame:
    """New labels that the client does not know yet (exact comparison)."""
    new = updates.select(F.col("new_category").alias("category")).distinct()
    return new.join(categories.select("category"), "category", "left_anti")


def plan_retention(torrents: DataFrame, policy: Policy = DEFAULT_POLICY, rules: DataFrame | None = None) -> DataFrame:
    """delete, hold (tracker's minimum seeding time) or suspect for deletable seeding torrents.

    A rule table replaces the policy's minimum seeding times.
    """
    t = torrents.filter((F.col("state_group") == "seeding") & F.col("category").contains("可删"))
    hours = P.idiv(F.col("seeding_time"), 3600)
    hold = F.lit(False)
    if rules is not None:
        t = t.join(R.seeding_days(t, rules), "hash", "left")
        hold = F.coalesce(hours < F.col("days") * 24, F.lit(False))
    for kw, days in policy.seed_holds if rules is None else ():
        hit = F.coalesce(F.col("tracker").contains(kw), F.lit(False)) \
            | F.coalesce(F.col("magnet_uri").contains(kw), F.lit(False))
        hold = hold | (hit & (hours < days * 24))
    fields = F.split(F.col("category"), "-", -1)
    fourth = F.try_element_at(fields, F.lit(4))
    suspect = (F.size(fields) < 4) | (fourth.rlike(ASCII_LETTER) & ~fourth.rlike(CJK))
    decision = F.when(hold, "hold").when(suspect, "suspect").otherwise("delete")
    return t.select("hash", "name", decision.alias("decision"))


def plan_dead_torrents(torrents: DataFrame, policy: Policy = DEFAULT_POLICY, rules: DataFrame | None = None) -> DataFrame:
    """Downloading torrents whose last tracker message holds a dead-torrent keyword.

    A rule table replaces the policy's keywords.
    """
    t = torrents.filter(F.col("state_group") == "downloading")
    msg = F.try_element_at(F.col("trackers"), F.lit(-1)).getField("msg")
    dead = F.lit(False)
    for kw in policy.dead_keywords:
        dead = dead | F.coalesce(msg.contains(kw), F.lit(False))
    if rules is None:
        t = t.filter(dead)
    else:
        t = t.withColumn("text", msg)
        t = t.join(R.dead_messages(t, rules), "text", "left_semi")
    return t.select(
        "hash", "name", P.idiv(F.col("size"), 1 << 30).cast("long").alias("size_gib"),
        F.round(F.col("progress") * 100, 2).alias("progress_pct"))


def unrecognized_torrents(torrents: DataFrame) -> DataFrame:
    """Seeding torrents with no category at all (NULL or empty; spaces count as a category)."""
    return torrents.filter((F.col("state_group") == "seeding")
                           & (F.col("category").isNull() | (F.col("category") == ""))) \
        .select("hash", "name")


def unused_categories(categories: DataFrame, torrents: DataFrame, removed: DataFrame) -> DataFrame:
    """Categories that no remaining torrent uses, once ``removed`` hashes are taken out."""
    remaining = torrents.join(removed.select("hash").distinct(), "hash", "left_anti") \
        .filter(F.col("category").isNotNull()).select("category").distinct()
    return categories.select("category").distinct().join(remaining, "category", "left_anti")


# Reference SQL (DuckDB dialect) over the snapshot tables, used to test the Spark operators.
UNRECOGNIZED_TORRENTS_SQL = """
SELECT hash, name FROM torrents
WHERE state_group = 'seeding' AND (category IS NULL OR category = '')
"""

PLAN_DEAD_TORRENTS_SQL = """
WITH t AS (SELECT *, trackers[len(trackers)].msg AS msg FROM torrents WHERE state_group = 'downloading')
SELECT hash, name, size // 1073741824 AS size_gib, round(progress * 100, 2) AS progress_pct
FROM t
WHERE len(trackers) > 0 AND msg IS NOT NULL AND (
  contains(msg, 'exist') OR contains(msg, 'anned') OR contains(msg, 'register') OR contains(msg, 'Dupe')
  OR contains(msg, 'Nuked') OR contains(msg, 'frozen') OR contains(msg, '音轨') OR contains(msg, '压制')
  OR contains(msg, '重新') OR contains(msg, '出错') OR contains(msg, '标错') OR contains(msg, '错误')
  OR contains(msg, '打包'))
"""

PLAN_RETENTION_SQL = """
WITH t AS (
  SELECT *, string_split(category, '-') AS f FROM torrents
  WHERE state_group = 'seeding' AND contains(category, '可删')
)
SELECT hash, name,
  CASE WHEN ((contains(tracker, 'chdbits') OR contains(magnet_uri, 'chdbits')) AND seeding_time // 3600 < 6 * 24)
         OR ((contains(tracker, 'btschool') OR contains(magnet_uri, 'btschool')) AND seeding_time // 3600 < 5 * 24)
       THEN 'hold'
       WHEN len(f) < 4 OR (regexp_matches(f[4], '[A-Za-z]') AND NOT regexp_matches(f[4], '[\\x{4E00}-\\x{9FFF}]'))
       THEN 'suspect'
       ELSE 'delete' END AS decision
FROM t
"""


def _hardlink_sql() -> str:
    from shelfsync.operators.inventory import AS_OF_SQL, ENRICHED_FILES_SQL
    return f"""
WITH {ENRICHED_FILES_SQL},
dl AS (
  SELECT e.path, f.device, f.inode, f.nlink,
    list_filter(string_split(e.path, '/'), lambda x: x <> '')[6] AS torrent
  FROM enriched e JOIN (SELECT DISTINCT ON (path) * FROM file_listing) f ON f.path = e.path
  WHERE e.store = 'downloads' AND (e.ext IS NULL OR e.ext <> '!qb')
),
staged AS (
  SELECT DISTINCT device, inode FROM (SELECT DISTINCT ON (path) * FROM file_listing)
  WHERE store = 'staging' AND NOT is_dir AND size_bytes IS NOT NULL AND mtime IS NOT NULL AND inode IS NOT NULL
    AND mtime <= {AS_OF_SQL} AND len(list_filter(string_split(path, '/'), lambda x: x <> '')) >= 8
)
SELECT d.device, d.inode, arg_max(d.torrent, d.path) AS torrent_name, count(*) AS paths,
  max(d.nlink) AS nlink, bool_or(s.device IS NOT NULL) AS staged
FROM dl d LEFT JOIN staged s ON s.device = d.device AND s.inode = d.inode
GROUP BY d.device, d.inode
"""


HARDLINK_INVENTORY_SQL = _hardlink_sql()


def _labeling_sql() -> str:
    from shelfsync.operators.inventory import AS_OF_SQL
    from shelfsync.operators.uploads import LABELLED_FILES_SQL, _CONTROL_SQL, _staged_sql, _waits_sql
    tokens = " ".join(f"WHEN '{s}' THEN '{t}'" for s, t in (
        ("rescrape", "刮削"), ("uploaded", "有删"), ("not_uploaded", "未上传"), ("paused", "暂停"),
        ("waiting", "等待"), ("preprocessing", "处理"), ("transferring", "进行"), ("queued", "排队")))
    return f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}, {_waits_sql()}, {_CONTROL_SQL},
dl AS (
  SELECT device, inode, arg_max(list_filter(string_split(path, '/'), lambda x: x <> '')[6], path) AS torrent_name
  FROM (SELECT DISTINCT ON (path) * FROM file_listing)
  WHERE store = 'downloads' AND NOT is_dir AND size_bytes IS NOT NULL AND mtime IS NOT NULL AND inode IS NOT NULL
    AND mtime <= {AS_OF_SQL} AND len(list_filter(string_split(path, '/'), lambda x: x <> '')) >= 7 AND nlink > 1
  GROUP BY device, inode
),
st AS (
  SELECT device, inode, max(path) AS staged_path, arg_max(cur_state, path) AS state,
    arg_max(cur_label, path) AS label
  FROM current WHERE nlink > 1 GROUP BY device, inode
),
matched AS (SELECT d.device, d.inode, d.torrent_name, s.staged_path, s.state, s.label FROM dl d JOIN st s
            ON s.device = d.device AND s.inode = d.inode),
tokened AS (
  SELECT *, CASE state {tokens} END AS token,
    CASE WHEN state <> 'metadata' THEN regexp_extract(label, '(?s)^[^-]*(-.*)$', 1) END AS suffix
  FROM matched
),
rollup AS (
  SELECT torrent_name, count(*) AS files,
    CASE WHEN count(DISTINCT label) = 1 THEN min(label)
         ELSE coalesce(array_to_string(list_sort(list_distinct(list(token) FILTER (WHERE token IS NOT NULL))), ','),
                       '') || coalesce(min(suffix), '') END AS label
  FROM tokened GROUP BY torrent_name
),
updates AS (
  SELECT t.hash, t.name, t.category AS old_category, r.label AS new_category
  FROM torrents t JOIN rollup r ON r.torrent_name = t.name
  WHERE t.state_group = 'seeding' AND lower(coalesce(t.category, '')) <> r.label
),
missing AS (
  SELECT DISTINCT new_category AS category FROM updates
  WHERE new_category NOT IN (SELECT category FROM torrent_categories)
)
"""


MATCH_HARDLINKS_SQL = _labeling_sql() + "SELECT * FROM matched"
ROLLUP_TORRENT_STATE_SQL = _labeling_sql() + "SELECT torrent_name, label, files FROM rollup"
PLAN_CATEGORY_UPDATES_SQL = _labeling_sql() + "SELECT * FROM updates"
MISSING_CATEGORIES_SQL = _labeling_sql() + "SELECT * FROM missing"
TORRENT_LABELING_SQL = _labeling_sql() + """
SELECT 'create_category' AS kind, NULL AS item, category AS value FROM missing
UNION ALL SELECT 'set_category', hash, new_category FROM updates
"""

_CLEANUP_SQL = f"""
WITH ret AS ({PLAN_RETENTION_SQL}),
dead AS ({PLAN_DEAD_TORRENTS_SQL}),
unrec AS ({UNRECOGNIZED_TORRENTS_SQL}),
removed AS (SELECT hash FROM ret WHERE decision = 'delete' UNION SELECT hash FROM dead),
unused AS (
  SELECT DISTINCT category FROM torrent_categories
  WHERE category NOT IN (SELECT category FROM torrents
                         WHERE category IS NOT NULL AND hash NOT IN (SELECT hash FROM removed))
)
"""

UNUSED_CATEGORIES_SQL = _CLEANUP_SQL + "SELECT category FROM unused"

TORRENT_CLEANUP_SQL = _CLEANUP_SQL + """
SELECT hash AS item, 'torrent' AS kind, decision FROM ret
UNION ALL SELECT hash, 'torrent', 'dead' FROM dead
UNION ALL SELECT hash, 'torrent', 'unrecognized' FROM unrec
UNION ALL SELECT category, 'category', 'remove_category' FROM unused
"""

RETENTION_REPORT_SQL = _CLEANUP_SQL + """
SELECT 1 AS pos, 'deleted' AS counter, (SELECT count(*) FROM ret WHERE decision = 'delete') AS value
UNION ALL SELECT 2, 'suspect', (SELECT count(*) FROM ret WHERE decision = 'suspect')
UNION ALL SELECT 3, 'dead', (SELECT count(*) FROM dead)
UNION ALL SELECT 4, 'unrecognized', (SELECT count(*) FROM unrec)
UNION ALL SELECT 5, 'categories_removed', (SELECT count(*) FROM unused)
"""
