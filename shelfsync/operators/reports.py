"""Reports: storage, queue, per-section and per-title states, and ordered run counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions import paths as P
from shelfsync.functions.text import readable_size
from shelfsync.operators.inventory import TITLE_PATTERN, accepted
from shelfsync.operators.uploads import (
    _MEDIA_SQL, _TITLE_SQL, LABELLED_FILES_SQL, _staged_sql, _waits_sql, is_large, queue_summary,
)
from shelfsync.policy import DEFAULT_POLICY, TIB, Policy


def counters(rows: list[tuple[str, Column]], source: DataFrame, hide_zero: bool = False) -> DataFrame:
    """Ordered (pos, counter, value) rows from one aggregate over ``source``.

    ``rows`` are aggregate expressions; a NULL value means the step is disabled.
    """
    agg = source.agg(*[c.cast("long").alias(f"_v{i}") for i, (_, c) in enumerate(rows)])
    out = agg.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("pos"), F.lit(n).alias("counter"), F.col(f"_v{i}").alias("value"))
        for i, (n, _) in enumerate(rows)])))
    if hide_zero:
        out = out.filter(F.col("value").isNull() | (F.col("value") != 0))
    return out


def _library_totals(scan: DataFrame) -> DataFrame:
    cloud = accepted(scan, "cloud")
    return cloud.agg(
        F.coalesce(F.sum(F.when(~F.col("is_dir"), F.col("size_bytes"))), F.lit(0)).cast("long")
        .alias("library_bytes"),
        F.count_if(~F.col("is_dir")).alias("library_files"),
        F.count_if(F.col("is_dir")).alias("library_folders"),
    )


def _holds_library(root: Column, policy: Policy) -> Column:
    lib = policy.roots.cloud
    r = F.regexp_replace(root, "/+$", "")
    return (F.lit(lib) == r) | F.lit(lib).startswith(F.concat(r, F.lit("/"))) | (r == "")


def storage_report(scan: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per account: whole TiB of total, used and free space, quota used, and library totals."""
    totals = _library_totals(scan).withColumn("_k", F.lit(1))
    acc = accounts.withColumn("_k", F.lit(1)).join(F.broadcast(totals), "_k")
    holds = _holds_library(F.col("root"), policy)
    return acc.select(
        "account_id",
        P.idiv(F.col("total_bytes"), TIB).alias("total_tib"),
        P.idiv(F.col("used_bytes"), TIB).alias("used_tib"),
        P.idiv(F.col("free_bytes"), TIB).alias("free_tib"),
        (F.col("quota_total") - F.col("quota_free")).alias("quota_used"),
        F.when(holds, F.col("library_bytes")).otherwise(F.lit(0)).cast("long").alias("library_bytes"),
        F.when(holds, F.col("library_files")).otherwise(F.lit(0)).cast("long").alias("library_files"),
        F.when(holds, F.col("library_folders")).otherwise(F.lit(0)).cast("long").alias("library_folders"),
    )


def daily_storage_digest(scan: DataFrame, accounts: DataFrame, tasks: DataFrame,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ordered (pos, name, value) text rows: space, quota, queue counts and library size."""
    acc = accounts.filter(_holds_library(F.col("root"), policy)).withColumn("_k", F.lit(1))
    # Both aggregates are global, so each is exactly one row and safe to broadcast.
    one = queue_summary(tasks).withColumn("_k", F.lit(1)).join(
        F.broadcast(_library_totals(scan).withColumn("_k", F.lit(1))), "_k")
    j = acc.join(F.broadcast(one), "_k")

    def num(c: Column) -> Column:
        return c.cast("string")

    rows = [
        ("used", readable_size(F.col("used_bytes"))),
        ("free", readable_size(F.col("free_bytes"))),
        ("quota_used", num(F.col("quota_total") - F.col("quota_free"))),
        ("quota_free", num(F.col("quota_free"))),
        ("tasks", num(F.col("total"))),
        ("paused", num(F.col("paused"))),
        ("active", num(F.col("active"))),
        ("failed", num(F.col("failed"))),
        ("library_size", readable_size(F.col("library_bytes"))),
        ("library_files", num(F.col("library_files"))),
        ("library_folders", num(F.col("library_folders"))),
    ]
    return j.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("pos"), F.lit(n).alias("name"), v.alias("value"))
        for i, (n, v) in enumerate(rows)])))


def section_state_summary(labelled: DataFrame) -> DataFrame:
    """Files and bytes per library section (subtype) and lifecycle state."""
    return labelled.groupBy("subtype", "state").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"))


def title_completeness(marked: DataFrame) -> DataFrame:
    """Per title folder: files, uploaded, missing and whether the whole title is uploaded."""
    g = marked.groupBy("title_path").agg(
        F.first("title_folder", ignorenulls=True).alias("_tf"),
        F.first("subtype", ignorenulls=True).alias("_st"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("in_cloud")).alias("uploaded"),
        F.count_if(~F.col("in_cloud")).alias("missing"),
        F.max(~(F.col("name_ok") | F.col("meta_name"))).alias("_bad"),
    )
    ok = F.col("_tf").rlike(TITLE_PATTERN)
    title = F.when(ok, F.regexp_replace(F.regexp_extract(F.col("_tf"), TITLE_PATTERN, 1), "-", ""))
    year = F.when(ok, F.regexp_extract(F.col("_tf"), TITLE_PATTERN, 2))
    return g.select(
        "title_path", F.coalesce(title, F.lit("未知")).alias("title"),
        F.coalesce(year, F.lit("未知")).alias("year"), F.coalesce(F.col("_st"), F.lit("剧集")).alias("subtype"),
        "files", "uploaded", "missing",
        F.when(F.col("_bad"), "rename").when(F.col("missing") > 0, "incomplete").otherwise("complete")
        .alias("completeness"),
    )


def affected_titles(purge: DataFrame, links: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct labels of media files that were purged or sent through linking."""
    paths = purge.filter(F.col("store") == "staging").select(F.col("target").alias("path")) \
        .unionByName(links.select("path")).distinct()
    media = current.filter(F.col("kind") == "media").select("path", "label")
    return media.join(paths, "path", "left_semi").select("label").distinct()


def upload_forecast(files: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per hour from now on: files and bytes that become due for upload, and the space that then remains.

    ``files`` are staged files after ``advance_ledger``. Files that no wait binds are due now: exhausted ones, small
    ones and those that aren't media. Each hard link counts, since each is uploaded. ``free_after`` falls below zero
    where the account is too small, and is null if no account has the cloud library's top folder as its root.
    """
    waits = ~F.coalesce("exhausted", F.lit(False)) & (F.col("kind") == "media") & is_large(policy)
    left = F.greatest(F.col("effective_wait_hours") - F.col("age_hours"), F.lit(0))
    due = (files.filter(~F.col("in_cloud") & (F.col("state") != "rescrape"))
           .groupBy(F.when(waits, left).otherwise(0).cast("long").alias("due_in_hours"))
           .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")))
    top = "/" + policy.roots.cloud.strip("/").split("/")[0]
    free = accounts.filter(F.col("root") == top).agg(F.min_by("free_bytes", "account_id").alias("free"))
    # One row for each hour of a wait is left here, so that one task can add them up.
    so_far = F.sum("bytes").over(Window.orderBy("due_in_hours"))
    return (due.withColumn("bytes_so_far", so_far).join(F.broadcast(free), how="cross")
            .select("due_in_hours", "files", "bytes", "bytes_so_far", (F.col("free") - F.col("bytes_so_far")).alias("free_after")))


# Reference SQL (DuckDB dialect) over the snapshot tables, used to test the Spark operators.
STORAGE_REPORT_SQL = """
WITH a AS (
  SELECT * FROM (SELECT DISTINCT ON (path) * FROM file_listing)
  WHERE store = 'cloud' AND size_bytes IS NOT NULL AND mtime IS NOT NULL AND inode IS NOT NULL
    AND mtime <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
),
t AS (
  SELECT CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT is_dir), 0) AS BIGINT) AS b,
    count(*) FILTER (WHERE NOT is_dir) AS f, count(*) FILTER (WHERE is_dir) AS d FROM a
),
acc AS (
  SELECT *, rtrim(root, '/') = '/netdisk(acct01)/media' OR rtrim(root, '/') = ''
    OR starts_with('/netdisk(acct01)/media', rtrim(root, '/') || '/') AS holds
  FROM storage_accounts
)
SELECT account_id, total_bytes // 1099511627776 AS total_tib, used_bytes // 1099511627776 AS used_tib,
  free_bytes // 1099511627776 AS free_tib, quota_total - quota_free AS quota_used,
  CASE WHEN holds THEN b ELSE 0 END AS library_bytes, CASE WHEN holds THEN f ELSE 0 END AS library_files,
  CASE WHEN holds THEN d ELSE 0 END AS library_folders
FROM acc, t
"""

SECTION_STATE_SUMMARY_SQL = f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}
SELECT subtype, state, count(*) AS files, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes
FROM labelled GROUP BY subtype, state
"""

TITLE_COMPLETENESS_SQL = f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL},
g AS (
  SELECT title_path, any_value(title_folder) AS tf, any_value(subtype) AS st, count(*) AS files,
    count(*) FILTER (WHERE in_cloud) AS uploaded, count(*) FILTER (WHERE NOT in_cloud) AS missing,
    bool_or(NOT (name_ok OR meta_name)) AS bad
  FROM labelled GROUP BY title_path
)
SELECT title_path,
  coalesce(CASE WHEN regexp_matches(tf, '{_TITLE_SQL}') THEN replace(regexp_extract(tf, '{_TITLE_SQL}', 1), '-', '')
           END, '未知') AS title,
  coalesce(CASE WHEN regexp_matches(tf, '{_TITLE_SQL}') THEN regexp_extract(tf, '{_TITLE_SQL}', 2) END, '未知') AS year,
  coalesce(st, '剧集') AS subtype, files, uploaded, missing,
  CASE WHEN bad THEN 'rename' WHEN missing > 0 THEN 'incomplete' ELSE 'complete' END AS completeness
FROM g
"""


def _readable_sql(col: str) -> str:
    """Readable size of an integer column, as ``readable_size``, in DuckDB."""
    k = (f"(CASE WHEN {col} > 1152921504606846976 THEN 6 WHEN {col} > 1125899906842624 THEN 5 "
         f"WHEN {col} > 1099511627776 THEN 4 WHEN {col} > 1073741824 THEN 3 WHEN {col} > 1048576 THEN 2 "
         f"WHEN {col} > 1024 THEN 1 ELSE 0 END)")
    m = f"(CAST({col} AS HUGEINT) * 100)"
    d = f"CAST(pow(1024, {k}) AS HUGEINT)"
    c = (f"({m} // {d} + CASE WHEN 2 * ({m} % {d}) > {d} OR (2 * ({m} % {d}) = {d} AND ({m} // {d}) % 2 = 1) "
         f"THEN 1 ELSE 0 END)")
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} <= 0 THEN '0 B' ELSE CAST({c} // 100 AS VARCHAR) "
            f"|| '.' || lpad(CAST({c} % 100 AS VARCHAR), 2, '0') || ' ' "
            f"|| ['B', 'KB', 'MB', 'GB', 'TB', 'PB', 'EB'][{k} + 1] END")


DAILY_STORAGE_DIGEST_SQL = f"""
WITH a AS (
  SELECT * FROM (SELECT DISTINCT ON (path) * FROM file_listing)
  WHERE store = 'cloud' AND size_bytes IS NOT NULL AND mtime IS NOT NULL AND inode IS NOT NULL
    AND mtime <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
),
lib AS (
  SELECT CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT is_dir), 0) AS BIGINT) AS b,
    count(*) FILTER (WHERE NOT is_dir) AS f, count(*) FILTER (WHERE is_dir) AS d FROM a
),
q AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE status = 'Pause') AS paused,
    count(*) FILTER (WHERE status IN ('Error', 'FatalError')) AS failed,
    count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Pause', 'Error', 'FatalError')) AS active
  FROM upload_tasks
),
acc AS (
  SELECT * FROM storage_accounts
  WHERE rtrim(root, '/') = '/netdisk(acct01)/media' OR rtrim(root, '/') = ''
    OR starts_with('/netdisk(acct01)/media', rtrim(root, '/') || '/')
),
j AS (SELECT * FROM acc, q, lib)
SELECT 1 AS pos, 'used' AS name, {_readable_sql("used_bytes")} AS value FROM j
UNION ALL SELECT 2, 'free', {_readable_sql("free_bytes")} FROM j
UNION ALL SELECT 3, 'quota_used', CAST(quota_total - quota_free AS VARCHAR) FROM j
UNION ALL SELECT 4, 'quota_free', CAST(quota_free AS VARCHAR) FROM j
UNION ALL SELECT 5, 'tasks', CAST(total AS VARCHAR) FROM j
UNION ALL SELECT 6, 'paused', CAST(paused AS VARCHAR) FROM j
UNION ALL SELECT 7, 'active', CAST(active AS VARCHAR) FROM j
UNION ALL SELECT 8, 'failed', CAST(failed AS VARCHAR) FROM j
UNION ALL SELECT 9, 'library_size', {_readable_sql("b")} FROM j
UNION ALL SELECT 10, 'library_files', CAST(f AS VARCHAR) FROM j
UNION ALL SELECT 11, 'library_folders', CAST(d AS VARCHAR) FROM j
"""

UPLOAD_FORECAST_SQL = f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}, {_waits_sql()},
due AS (
  SELECT size_bytes, CASE WHEN NOT exhausted AND ext IN {_MEDIA_SQL} AND size_bytes > 10485760
    THEN greatest(effective_wait_hours - age_hours, 0) ELSE 0 END AS due_in_hours
  FROM subsets WHERE NOT in_cloud AND state <> 'rescrape'
),
hours AS (SELECT due_in_hours, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes FROM due GROUP BY 1)
SELECT *, CAST((SELECT sum(size_bytes) FROM due WHERE due.due_in_hours <= hours.due_in_hours) AS BIGINT) AS bytes_so_far,
  (SELECT free_bytes FROM storage_accounts WHERE root = '/netdisk(acct01)' ORDER BY account_id LIMIT 1)
    - CAST((SELECT sum(size_bytes) FROM due WHERE due.due_in_hours <= hours.due_in_hours) AS BIGINT) AS free_after
FROM hours
"""
