"""Upload state of staged files: cloud presence, queue status, labels, waits and the retry ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.functions import paths as P
from shelfsync.functions.text import normalise_label
from shelfsync.operators import rules as R
from shelfsync.operators.inventory import accepted
from shelfsync.policy import (
    ACTIVE_STATUSES, DEFAULT_POLICY, FAILED_STATUSES, GIB, STATE_PREFIX, STATUS_STATE, Policy,
)


def _map_lit(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def mark_in_cloud(staged: DataFrame, scan: DataFrame) -> DataFrame:
    """in_cloud: the mapped cloud path is a listed cloud file (exact string equality)."""
    cloud = accepted(scan, "cloud", files_only=True).select(F.col("path").alias("cloud_path")) \
        .distinct().withColumn("_hit", F.lit(True))
    return staged.join(cloud, "cloud_path", "left") \
        .withColumn("in_cloud", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def _containing_tasks(staged: DataFrame, tasks: DataFrame, root: str) -> DataFrame:
    """``_k`` (a cloud path), ``task_seq`` and ``status`` of every task whose source or destination contains that path.

    A cloud path starts with ``root``. So from each place where a task's text has the root, only the pieces as long as
    some cloud path are hashed, and hashes are joined. The texts themselves then decide.
    """
    wanted = staged.select(F.col("cloud_path").alias("_k")).distinct()
    # One row; its array has at most as many numbers as the longest path has characters.
    lengths = wanted.agg(F.collect_set(F.length("_k")).alias("lengths"))
    text = F.col("text")
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.length(text) - len(root) + 1, F.lit(1))),
                      lambda i: F.substring(text, i, len(root)) == root)
    pieces = F.flatten(F.transform(starts, lambda i: F.transform(
        F.filter("lengths", lambda n: i + n - 1 <= F.length(text)), lambda n: F.xxhash64(F.substring(text, i, n)))))
    hashed = (tasks.select("task_seq", F.explode(F.array("source_path", "dest_path")).alias("text")).filter(text.contains(root))
              .join(F.broadcast(lengths), how="cross").select("task_seq", F.explode(F.array_distinct(pieces)).alias("_h")))
    likely = wanted.withColumn("_h", F.xxhash64("_k")).join(hashed, "_h").select("_k", "task_seq").distinct()
    holds = F.col("source_path").contains(F.col("_k")) | F.col("dest_path").contains(F.col("_k"))
    return likely.join(tasks, "task_seq").filter(holds).select("_k", "task_seq", "status")


def attach_upload_status(staged: DataFrame, tasks: DataFrame, match: str = "exact",
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """task_seq and status of the first task (least task_seq) matching each file's cloud path."""
    if match == "exact":
        keyed = tasks.select(F.col("dest_path").alias("_k"), "task_seq", "status")
    elif match == "contains":
        keyed = _containing_tasks(staged, tasks, policy.roots.cloud)
    else:
        raise ValueError(f"match must be exact or contains, not {match!r}")
    first = keyed.groupBy("_k").agg(F.min(F.struct("task_seq", "status")).alias("_t"))
    return (
        staged.join(first, staged["cloud_path"] == first["_k"], "left")
        .withColumn("task_seq", F.col("_t.task_seq"))
        .withColumn("status", F.col("_t.status"))
        .drop("_k", "_t")
    )


def state_label(state: Column, year: Column, subtype: Column, title: Column) -> Column:
    body = F.concat_ws("-", F.coalesce(year, F.lit("none")), F.coalesce(subtype, F.lit("none")),
                       F.coalesce(title, F.lit("none")))
    return F.when(state == "metadata", F.lit(STATE_PREFIX["metadata"])).otherwise(
        normalise_label(F.concat(_map_lit(STATE_PREFIX)[state], F.lit("-"), body)))


def swap_label_prefix(label: Column, state: Column) -> Column:
    """The label with its prefix (text before the first '-') swapped for ``state``'s."""
    return F.when(state == "metadata", F.lit(STATE_PREFIX["metadata"])).when(
        label.contains("-"),
        normalise_label(F.concat(_map_lit(STATE_PREFIX)[state],
                                 F.regexp_extract(label, r"(?s)^[^-]*(-.*)$", 1))),
    ).otherwise(label)


def label_files(df: DataFrame) -> DataFrame:
    """Lifecycle ``state`` and ``label`` of each staged file; the first rule that holds wins."""
    status_state = F.coalesce(_map_lit(STATUS_STATE)[F.col("status")], F.lit("not_uploaded"))
    state = (
        F.when(F.col("meta_name"), "metadata")
        .when(~F.col("name_ok"), "rescrape")
        .when(F.col("in_cloud"), "uploaded")
        .when(F.col("task_seq").isNotNull(), status_state)
        .otherwise("not_uploaded")
    )
    title = F.when(F.col("program_type") == "Movie", F.col("title")).otherwise(F.col("title_raw"))
    return df.withColumn("state", state).withColumn(
        "label", state_label(F.col("state"), F.col("year"), F.col("subtype"), title))


def is_large(policy: Policy = DEFAULT_POLICY) -> Column:
    return F.col("size_bytes") > policy.large_file_bytes


SUBSETS = ("uploaded", "uploading", "hardlinked")


def with_subsets(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Flags of the three overlapping work subsets; exhausted files are in none.

    uploaded: in the cloud; uploading: queued, media and large; hardlinked: nlink > 1.
    """
    live = ~F.coalesce(F.col("exhausted"), F.lit(False))
    return df.withColumns({
        "in_uploaded": live & F.col("in_cloud"),
        "in_uploading": live & F.col("task_seq").isNotNull() & (F.col("kind") == "media") & is_large(policy),
        "in_hardlinked": live & F.coalesce(F.col("nlink") > 1, F.lit(False)),
    })


def route_files(df: DataFrame) -> DataFrame:
    """(path, subset) rows from the subset flags of ``with_subsets``."""
    subsets = F.array(*[F.when(F.col(f"in_{s}"), F.lit(s)) for s in SUBSETS])
    return df.select("path", F.explode(F.array_compact(subsets)).alias("subset"))


def plan_uploads(df: DataFrame) -> DataFrame:
    """Upload rows for well-named files neither in the cloud nor queued, plus their cloud folders."""
    sel = df.filter(~F.col("in_cloud") & F.col("task_seq").isNull()
                    & (F.col("name_ok") | F.col("meta_name")))
    uploads = sel.select(F.lit("upload").alias("action"), F.col("cloud_path").alias("target"),
                         F.col("gateway_path").alias("source"))
    folders = sel.select(F.lit("mkdir").alias("action"), P.parent_of(F.col("cloud_path")).alias("target"),
                         F.lit(None).cast("string").alias("source")).distinct()
    return uploads.unionByName(folders)


def attach_group_wait(df: DataFrame, policy: Policy = DEFAULT_POLICY, rules: DataFrame | None = None) -> DataFrame:
    """First release group, in rule order, that is a case-sensitive substring of the name.

    A rule table replaces the policy's groups.
    """
    if rules is not None:
        found = R.group_waits(df, rules).select(F.col("text").alias("_name"), F.col("keyword").alias("release_group"),
                                                F.col("amount").alias("group_wait_hours"))
        return df.join(found, df["name"] == found["_name"], "left").drop("_name")
    group = F.lit(None).cast("string")
    hours = F.lit(None).cast("long")
    for g, h in reversed(policy.group_waits):
        hit = F.col("name").contains(g)
        group = F.when(hit, F.lit(g)).otherwise(group)
        hours = F.when(hit, F.lit(h).cast("long")).otherwise(hours)
    return df.withColumn("release_group", group).withColumn("group_wait_hours", hours)


def size_wait(basis: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Wait hours of the size band holding ``basis`` bytes; upper bounds are inclusive."""
    out = F.lit(policy.open_band_wait).cast("long")
    for upper_gib, hours in reversed(policy.size_bands):
        out = F.when(basis <= F.lit(int(upper_gib * GIB)), F.lit(hours).cast("long")).otherwise(out)
    return F.when(basis.isNull(), F.lit(None).cast("long")).otherwise(out)


def attach_size_wait(df: DataFrame, staging_folders: DataFrame,
                     policy: Policy = DEFAULT_POLICY, rules: DataFrame | None = None) -> DataFrame:
    """basis_bytes (a Movie's own size, a Series' parent-folder total), size wait, base wait.

    A rule table replaces the policy's size bands.
    """
    parents = staging_folders.select(F.col("folder").alias("_pf"), F.col("total_bytes").alias("_pb"))
    basis = F.when(F.col("program_type") == "Movie", F.col("size_bytes")).otherwise(F.col("_pb"))
    sized = df.join(parents, df["parent"] == parents["_pf"], "left").withColumn("basis_bytes", basis).drop("_pf", "_pb")
    if rules is None:
        sized = sized.withColumn("size_wait_hours", size_wait(F.col("basis_bytes"), policy))
    else:
        bands = R.size_waits(sized, rules).select(F.col("basis_bytes").alias("_size"), F.col("amount").alias("size_wait_hours"))
        sized = sized.join(bands, sized["basis_bytes"] == bands["_size"], "left").drop("_size")
    return sized.withColumn("wait_hours", F.coalesce("group_wait_hours", "size_wait_hours"))


def advance_ledger(df: DataFrame, ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Merge files with the earlier ledger: next row, effective wait, exhaustion and ``allow``.

    ``df`` holds cloud_path, in_cloud, status, wait_hours (the base wait) and
    age_hours; ``ledger`` holds cloud_path, process_count and wait_hours.
    """
    led = ledger.select(F.col("cloud_path").alias("_lp"), F.col("process_count").alias("_c"),
                        F.col("wait_hours").alias("_w"))
    j = df.join(led, df["cloud_path"] == led["_lp"], "left")
    has = F.col("_lp").isNotNull()
    active = F.coalesce(F.col("status").isin(*ACTIVE_STATUSES), F.lit(False))
    c, w, base = F.col("_c"), F.col("_w"), F.col("wait_hours")
    exhausted = has & ~F.col("in_cloud") & ((c > policy.retry_max_count) | (w > policy.retry_max_wait_hours))
    inc = policy.retry_increment_hours
    nul = F.lit(None).cast("long")
    next_count = (F.when(exhausted, c).when(~has & active, F.lit(0).cast("long"))
                  .when(has & active, c + 1).when(has & F.col("in_cloud"), nul)
                  .when(has, c).otherwise(nul))
    next_wait = (F.when(exhausted, w).when(~has & active, base).when(has & active, w + inc)
                 .when(has & F.col("in_cloud"), nul).when(has, w).otherwise(nul))
    eff = (F.when(exhausted, nul).when(~has & active, base).when(has & active, w + inc)
           .when(has, w).otherwise(base))
    return j.withColumns({
        "next_count": next_count, "next_wait": next_wait, "effective_wait_hours": eff,
        "exhausted": exhausted, "allow": F.col("age_hours") >= eff,
    }).drop("_lp", "_c", "_w")


def plan_upload_control(df: DataFrame) -> DataFrame:
    """Action, counter and new state per controlled upload task (first matching rule wins)."""
    st = F.col("status")
    allow = F.coalesce(F.col("allow"), F.lit(False))
    active = st.isin(*ACTIVE_STATUSES)
    rescrape = F.col("state") == "rescrape"
    def r(action, counter=None, state=None):
        return F.struct(F.lit(action).alias("a"), F.lit(counter).cast("string").alias("c"),
                        F.lit(state).cast("string").alias("s"))

    rule = (
        F.when(rescrape, r("cancel_purge", "scrap"))
        .when(st == "Finish", r("none", None, "uploaded"))
        .when(st.isin(*FAILED_STATUSES), r("requeue_pause", "error", "paused"))
        .when(allow & active, r("requeue_pause", "pause", "paused"))
        .when(allow & (st == "Pause"), r("resume", "resume", "preprocessing"))
        .when(allow, r("none"))
        .when(active, r("requeue_pause", "reload", "paused"))
        .when(st.isin("Preprocessing", "WaitingforPreprocessing"), r("pause", "pause", "paused"))
        .otherwise(r("none"))
    )
    relabel = (F.col("program_type") == "Movie") & (F.col("state") != "metadata") & F.col("_r.s").isNotNull()
    new_state = F.when(relabel, F.col("_r.s")).otherwise(F.col("state"))
    return df.withColumn("_r", rule).withColumns({
        "action": F.col("_r.a"),
        "counter": F.col("_r.c"),
        "new_state": new_state,
        "new_label": F.when(relabel, swap_label_prefix(F.col("label"), new_state)).otherwise(F.col("label")),
    }).drop("_r")


def queue_summary(tasks: DataFrame) -> DataFrame:
    """One row: total, paused, failed and active (all the rest) tasks."""
    st = F.col("status")
    return tasks.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(st == "Pause").alias("paused"),
        F.count_if(st.isin(*FAILED_STATUSES)).alias("failed"),
        F.count_if(~st.isin("Pause", *FAILED_STATUSES) | st.isNull()).alias("active"),
    )


# Reference SQL (DuckDB dialect) over the snapshot tables, used to test the Spark operators.
QUEUE_SUMMARY_SQL = """
SELECT count(*) AS total,
  count(*) FILTER (WHERE status = 'Pause') AS paused,
  count(*) FILTER (WHERE status IN ('Error', 'FatalError')) AS failed,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Pause', 'Error', 'FatalError')) AS active
FROM upload_tasks
"""


def _staged_sql() -> str:
    from shelfsync.operators.inventory import STAGED_FILES_SQL
    return STAGED_FILES_SQL


MARK_IN_CLOUD_SQL = f"""
WITH {_staged_sql()},
cloud AS (
  SELECT DISTINCT path FROM file_listing
  WHERE store = 'cloud' AND NOT is_dir AND size_bytes IS NOT NULL AND mtime IS NOT NULL AND inode IS NOT NULL
    AND mtime <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
SELECT s.path, '/netdisk(acct01)/media' || substr(s.path, 19) AS cloud_path, c.path IS NOT NULL AS in_cloud
FROM staged s LEFT JOIN cloud c ON c.path = '/netdisk(acct01)/media' || substr(s.path, 19)
"""

ATTACH_UPLOAD_STATUS_SQL = f"""
WITH {_staged_sql()},
first AS (SELECT dest_path, min(task_seq) AS task_seq FROM upload_tasks GROUP BY dest_path)
SELECT s.path, f.task_seq, t.status
FROM staged s
LEFT JOIN first f ON f.dest_path = '/netdisk(acct01)/media' || substr(s.path, 19)
LEFT JOIN upload_tasks t ON t.task_seq = f.task_seq
"""

ATTACH_GROUP_WAIT_SQL = f"""
WITH {_staged_sql()}
SELECT path,
  CASE WHEN contains(name, 'CMCT') THEN 'CMCT' WHEN contains(name, 'ADE') THEN 'ADE'
       WHEN contains(name, 'FRDS') THEN 'FRDS' WHEN contains(name, 'CHD') THEN 'CHD'
       WHEN contains(name, 'WiKi') THEN 'WiKi' WHEN contains(name, 'beAst') THEN 'beAst'
       WHEN contains(name, 'PTer') THEN 'PTer' WHEN contains(name, 'OurTV') THEN 'OurTV'
       WHEN contains(name, 'HHWEB') THEN 'HHWEB' END AS release_group,
  CAST(CASE WHEN contains(name, 'CMCT') THEN 8 WHEN contains(name, 'ADE') THEN 5
       WHEN contains(name, 'FRDS') THEN 5 WHEN contains(name, 'CHD') THEN 24
       WHEN contains(name, 'WiKi') THEN 10 WHEN contains(name, 'beAst') THEN 12
       WHEN contains(name, 'PTer') THEN 15 WHEN contains(name, 'OurTV') THEN 6
       WHEN contains(name, 'HHWEB') THEN 8 END AS BIGINT) AS group_wait_hours
FROM staged
"""


# The same rules in DuckDB's regular expressions: \p{Nd} for Unicode digits and
# the Unicode white-space set spelled out, as Java's (?U)\d and (?U)\s read them.
_WS_SQL = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_TITLE_SQL = (r"(?s)^(.*?)" + _WS_SQL + r"*\((\p{Nd}{4})\)" + _WS_SQL
              + r"*[\{\[](?:tmdbid|tmdb)[-=](\p{Nd}+)[\}\]]")
_MARKER_SQL = r"(?:S\p{Nd}+E\p{Nd}+|[\{\[](?:tmdbid|tmdb)[-=]\p{Nd}+[\}\]])"
_MEDIA_SQL = ("('mp4', 'mkv', 'm2ts', 'iso', 'wmv', '3gp', 'ts', 'flv', 'rm', 'rmvb', 'avi', 'mov', 'vob', "
              "'m4v', 'f4v', 'webm', 'mpg', 'mpeg', 'asf', 'asx', 'dat', 'flac', 'ape', 'wav')")

# Staged files with their name audit, titles, kind, cloud presence, first task and state.
LABELLED_FILES_SQL = f"""
named AS (
  SELECT *, segs[7] AS title_folder, segs[6] AS subtype,
    '/netdisk(acct01)/media' || substr(path, 19) AS cloud_path,
    regexp_matches(name, '^[A-Za-z.\\-]+$') AS meta_name,
    CASE WHEN regexp_matches(name, '(?s){_MARKER_SQL}')
         THEN regexp_matches(regexp_extract(name, '(?s)^(.*?) ?{_MARKER_SQL}', 1), '[\\x{{4E00}}-\\x{{9FFF}}]')
         ELSE false END AS name_ok,
    CASE WHEN ext IN {_MEDIA_SQL} AND size_bytes > 10485760 AND parent = title_path THEN 'Movie'
         ELSE 'Series' END AS program_type
  FROM staged
),
titled AS (
  SELECT *,
    CASE WHEN ok THEN regexp_extract(title_folder, '{_TITLE_SQL}', 1) END AS title_raw,
    CASE WHEN ok THEN regexp_extract(title_folder, '{_TITLE_SQL}', 2) END AS year,
    CASE WHEN ok THEN regexp_extract(title_folder, '{_TITLE_SQL}', 3) END AS tmdb_id
  FROM (SELECT *, NOT meta_name AND regexp_matches(title_folder, '{_TITLE_SQL}') AS ok FROM named)
),
cloud AS (
  SELECT DISTINCT path AS cp FROM file_listing
  WHERE store = 'cloud' AND NOT is_dir AND size_bytes IS NOT NULL AND mtime IS NOT NULL AND inode IS NOT NULL
    AND mtime <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
),
first_task AS (
  SELECT t.dest_path, t.task_seq, t.status FROM upload_tasks t
  JOIN (SELECT dest_path, min(task_seq) AS s FROM upload_tasks GROUP BY dest_path) f ON t.task_seq = f.s
),
marked AS (
  SELECT n.*, c.cp IS NOT NULL AS in_cloud, k.task_seq, k.status
  FROM titled n LEFT JOIN cloud c ON c.cp = n.cloud_path LEFT JOIN first_task k ON k.dest_path = n.cloud_path
),
labelled AS (
  SELECT *,
    CASE WHEN meta_name THEN 'metadata' WHEN NOT name_ok THEN 'rescrape' WHEN in_cloud THEN 'uploaded'
         WHEN task_seq IS NOT NULL THEN CASE status WHEN 'Pause' THEN 'paused'
              WHEN 'WaitingforPreprocessing' THEN 'waiting' WHEN 'Preprocessing' THEN 'preprocessing'
              WHEN 'Transfer' THEN 'transferring' WHEN 'Inqueue' THEN 'queued' WHEN 'Finish' THEN 'finishing'
              WHEN 'Error' THEN 'error' WHEN 'FatalError' THEN 'fatal' ELSE 'not_uploaded' END
         ELSE 'not_uploaded' END AS state
  FROM marked
)
"""

LABEL_FILES_SQL = f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}
SELECT path, state,
  CASE WHEN state = 'metadata' THEN '元数据' ELSE lower(replace(
    CASE state WHEN 'rescrape' THEN '请重新刮削' WHEN 'uploaded' THEN '已上传可删' WHEN 'not_uploaded' THEN '文件未上传'
      WHEN 'paused' THEN '上传暂停中' WHEN 'waiting' THEN '上传等待中' WHEN 'preprocessing' THEN '上传处理中'
      WHEN 'transferring' THEN '上传进行中' WHEN 'queued' THEN '上传排队中' WHEN 'finishing' THEN '上传结束中'
      WHEN 'error' THEN '上传失败了' WHEN 'fatal' THEN '上传出错了' END
    || '-' || coalesce(year, 'none') || '-' || coalesce(subtype, 'none') || '-'
    || coalesce(CASE WHEN program_type = 'Movie' THEN replace(title_raw, '-', '') ELSE title_raw END, 'none'),
    ' ', '')) END AS label
FROM labelled
"""

EXTRACT_TITLES_SQL = f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}
SELECT path, title_raw, replace(title_raw, '-', '') AS title, year, tmdb_id FROM labelled
"""

AUDIT_NAMES_SQL = f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}
SELECT path, name_ok, meta_name FROM labelled
"""

PLAN_UPLOADS_SQL = f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL},
sel AS (SELECT * FROM labelled WHERE NOT in_cloud AND task_seq IS NULL AND (name_ok OR meta_name))
SELECT 'upload' AS action, cloud_path AS target, '/local/dl/hlink' || substr(path, 19) AS source FROM sel
UNION ALL
SELECT DISTINCT 'mkdir', regexp_extract(cloud_path, '(?s)^(.*)/[^/]*$', 1), NULL FROM sel
"""


def _waits_sql() -> str:
    from shelfsync.operators.inventory import ENRICHED_FILES_SQL, FOLDER_SIZES_SQL
    groups = [("CMCT", 8), ("ADE", 5), ("FRDS", 5), ("CHD", 24), ("WiKi", 10), ("beAst", 12), ("PTer", 15),
              ("OurTV", 6), ("HHWEB", 8)]
    group = " ".join(f"WHEN contains(name, '{g}') THEN '{g}'" for g, _ in groups)
    hours = " ".join(f"WHEN contains(name, '{g}') THEN {h}" for g, h in groups)
    bands = [(1, 1), (5, 3), (10, 6), (20, 10), (30, 15), (50, 22), (70, 30), (300, 42), (900, 66)]
    band = " ".join(f"WHEN basis_bytes <= {g * (1 << 30)} THEN {h}" for g, h in bands)
    return f"""
{ENRICHED_FILES_SQL.replace("enriched AS (", "enriched_all AS (", 1)},
folder_totals AS (SELECT folder, total_bytes FROM ({FOLDER_SIZES_SQL}) WHERE store = 'staging'),
grouped AS (
  SELECT l.*, CASE {group} END AS release_group, CAST(CASE {hours} END AS BIGINT) AS group_wait_hours,
    CASE WHEN program_type = 'Movie' THEN l.size_bytes ELSE f.total_bytes END AS basis_bytes
  FROM labelled l LEFT JOIN folder_totals f ON f.folder = l.parent
),
waited AS (
  SELECT g.*, e.age_hours, CAST(CASE WHEN basis_bytes IS NULL THEN NULL {band} ELSE 100 END AS BIGINT)
    AS size_wait_hours
  FROM grouped g JOIN enriched_all e ON e.path = g.path
),
based AS (SELECT *, coalesce(group_wait_hours, size_wait_hours) AS wait_hours FROM waited),
led AS (
  SELECT l.cloud_path, l.process_count AS c, l.wait_hours AS lw FROM retry_ledger l
  JOIN (SELECT max(run_id) AS v FROM retry_ledger WHERE run_id < 'r20240401T0000') m ON l.run_id = m.v
),
joined AS (
  SELECT b.*, l.cloud_path IS NOT NULL AS has, l.c, l.lw,
    coalesce(b.status IN ('Transfer', 'Inqueue'), false) AS active
  FROM based b LEFT JOIN (SELECT DISTINCT * FROM led) l ON l.cloud_path = b.cloud_path
),
flagged AS (SELECT *, has AND NOT in_cloud AND (c > 5 OR lw > 100) AS exhausted FROM joined),
advanced AS (
  SELECT *,
    CASE WHEN exhausted THEN c WHEN NOT has AND active THEN 0 WHEN has AND active THEN c + 1
         WHEN has AND in_cloud THEN NULL WHEN has THEN c END AS next_count,
    CASE WHEN exhausted THEN lw WHEN NOT has AND active THEN wait_hours WHEN has AND active THEN lw + 4
         WHEN has AND in_cloud THEN NULL WHEN has THEN lw END AS next_wait,
    CASE WHEN exhausted THEN NULL WHEN NOT has AND active THEN wait_hours WHEN has AND active THEN lw + 4
         WHEN has THEN lw ELSE wait_hours END AS effective_wait_hours
  FROM flagged
),
subsets AS (
  SELECT *, age_hours >= effective_wait_hours AS allow,
    in_cloud AND NOT exhausted AS in_uploaded,
    task_seq IS NOT NULL AND ext IN {_MEDIA_SQL} AND size_bytes > 10485760 AND NOT exhausted AS in_uploading,
    coalesce(nlink > 1, false) AND NOT exhausted AS in_hardlinked
  FROM advanced
)
"""


ATTACH_SIZE_WAIT_SQL = f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}, {_waits_sql()}
SELECT path, basis_bytes, size_wait_hours, wait_hours FROM subsets
"""

ADVANCE_LEDGER_SQL = f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}, {_waits_sql()}
SELECT cloud_path, next_count, next_wait, effective_wait_hours, exhausted, allow FROM subsets
"""

ROUTE_FILES_SQL = f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}, {_waits_sql()}
SELECT path, 'uploaded' AS subset FROM subsets WHERE in_uploaded
UNION ALL SELECT path, 'uploading' FROM subsets WHERE in_uploading
UNION ALL SELECT path, 'hardlinked' FROM subsets WHERE in_hardlinked
"""

_PREFIX_SQL = """CASE {s} WHEN 'rescrape' THEN '请重新刮削' WHEN 'uploaded' THEN '已上传可删'
  WHEN 'not_uploaded' THEN '文件未上传' WHEN 'paused' THEN '上传暂停中' WHEN 'waiting' THEN '上传等待中'
  WHEN 'preprocessing' THEN '上传处理中' WHEN 'transferring' THEN '上传进行中' WHEN 'queued' THEN '上传排队中'
  WHEN 'finishing' THEN '上传结束中' WHEN 'error' THEN '上传失败了' WHEN 'fatal' THEN '上传出错了' END"""

# Labels and upload-control decisions of every staged file, and its state and
# label after the decision relabels it (only files of the uploading subset).
_CONTROL_SQL = f"""
labels AS (
  SELECT *, CASE WHEN state = 'metadata' THEN '元数据' ELSE lower(replace({_PREFIX_SQL.format(s="state")}
    || '-' || coalesce(year, 'none') || '-' || coalesce(subtype, 'none') || '-'
    || coalesce(CASE WHEN program_type = 'Movie' THEN replace(title_raw, '-', '') ELSE title_raw END, 'none'),
    ' ', '')) END AS label
  FROM subsets
),
decided AS (
  SELECT *,
    CASE WHEN state = 'rescrape' THEN 'cancel_purge' WHEN status = 'Finish' THEN 'none'
         WHEN status IN ('Error', 'FatalError') THEN 'requeue_pause'
         WHEN coalesce(allow, false) AND status IN ('Transfer', 'Inqueue') THEN 'requeue_pause'
         WHEN coalesce(allow, false) AND status = 'Pause' THEN 'resume'
         WHEN coalesce(allow, false) THEN 'none'
         WHEN status IN ('Transfer', 'Inqueue') THEN 'requeue_pause'
         WHEN status IN ('Preprocessing', 'WaitingforPreprocessing') THEN 'pause' ELSE 'none' END AS action,
    CASE WHEN state = 'rescrape' THEN 'scrap' WHEN status = 'Finish' THEN NULL
         WHEN status IN ('Error', 'FatalError') THEN 'error'
         WHEN coalesce(allow, false) AND status IN ('Transfer', 'Inqueue') THEN 'pause'
         WHEN coalesce(allow, false) AND status = 'Pause' THEN 'resume'
         WHEN coalesce(allow, false) THEN NULL
         WHEN status IN ('Transfer', 'Inqueue') THEN 'reload'
         WHEN status IN ('Preprocessing', 'WaitingforPreprocessing') THEN 'pause' END AS counter,
    CASE WHEN state = 'rescrape' THEN NULL WHEN status = 'Finish' THEN 'uploaded'
         WHEN status IN ('Error', 'FatalError') THEN 'paused'
         WHEN coalesce(allow, false) AND status IN ('Transfer', 'Inqueue') THEN 'paused'
         WHEN coalesce(allow, false) AND status = 'Pause' THEN 'preprocessing'
         WHEN coalesce(allow, false) THEN NULL
         WHEN status IN ('Transfer', 'Inqueue') THEN 'paused'
         WHEN status IN ('Preprocessing', 'WaitingforPreprocessing') THEN 'paused' END AS named_state
  FROM labels
),
relabelled AS (
  SELECT *, program_type = 'Movie' AND state <> 'metadata' AND named_state IS NOT NULL AS relabel FROM decided
),
controlled AS (
  SELECT *, CASE WHEN relabel THEN named_state ELSE state END AS new_state,
    CASE WHEN relabel AND named_state = 'metadata' THEN '元数据'
         WHEN relabel AND contains(label, '-') THEN lower(replace({_PREFIX_SQL.format(s="named_state")}
              || regexp_extract(label, '(?s)^[^-]*(-.*)$', 1), ' ', ''))
         ELSE label END AS new_label
  FROM relabelled
),
current AS (
  SELECT *, CASE WHEN in_uploading THEN new_state ELSE state END AS cur_state,
    CASE WHEN in_uploading THEN new_label ELSE label END AS cur_label
  FROM controlled
)
"""

PLAN_UPLOAD_CONTROL_SQL = f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}, {_waits_sql()}, {_CONTROL_SQL}
SELECT path, action, counter, new_state, new_label FROM controlled WHERE in_uploading
"""

UPLOAD_CONTROL_RUN_SQL = f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}, {_waits_sql()}, {_CONTROL_SQL}
SELECT path, cloud_path, status, action, counter, new_state FROM controlled WHERE in_uploading
UNION ALL
SELECT path, cloud_path, status, 'resume', NULL, state FROM controlled WHERE exhausted
"""
