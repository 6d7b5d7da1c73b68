"""Store listings: scan, enrich, classify and aggregate the files of each store."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.functions import paths as P
from shelfsync.functions.text import CJK, readable_size
from shelfsync.policy import DEFAULT_AS_OF, DEFAULT_POLICY, STORES, Policy

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000

# Title folder: shortest title, optional space, '(' four digits ')', optional space,
# then a TMDB tag '{' or '[', 'tmdb' or 'tmdbid', '-' or '=', digits, '}' or ']'.
# (?U) makes \d and \s Unicode-aware, (?s) lets '.' cross line breaks.
TITLE_PATTERN = r"(?sU)^(.*?)\s*\((\d{4})\)\s*[\{\[](?:tmdbid|tmdb)[-=](\d+)[\}\]]"
# Name marker: upper-case S<digits>E<digits>, or the TMDB tag.
MARKER = r"(?:S\d+E\d+|[\{\[](?:tmdbid|tmdb)[-=]\d+[\}\]])"
NAME_PREFIX_PATTERN = r"(?sU)^(.*?) ?" + MARKER
# A name made only of ASCII letters, '-' and '.': a metadata word like 'poster.jpg'.
META_NAME_PATTERN = r"^[A-Za-z.\-]+\z"


def as_of_micros(as_of: datetime) -> int:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return (as_of - _EPOCH) // timedelta(microseconds=1)


def as_of_lit(as_of: datetime) -> Column:
    return F.timestamp_micros(F.lit(as_of_micros(as_of)))


def scan_inventory(listing: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per distinct path with a ``reject_reason`` (NULL when accepted).

    Rejected rows stay in the output so they can be reported; later steps plan
    nothing for them. Repeated listing rows are copies and collapse to one.
    """
    segs = P.segments(F.col("path"))
    not_dir = ~F.coalesce(F.col("is_dir"), F.lit(False))
    reason = (
        F.when(~F.col("store").isin(*STORES) | F.col("store").isNull(), "bad_store")
        .when(F.col("size_bytes").isNull() | F.col("mtime").isNull() | F.col("inode").isNull(),
              "stat_failed")
        .when(F.col("mtime") > as_of_lit(as_of), "future_mtime")
        .when(not_dir & (F.col("store") == "staging")
              & (F.size(segs) < policy.staging_title_level + 1), "too_shallow")
        .when(not_dir & (F.col("store") == "downloads")
              & (F.size(segs) < policy.downloads_title_level + 1), "too_shallow")
    )
    # Rows equal in path are whole copies, so they share their store: keying the
    # de-duplication on (store, path) gives the same rows, and lets a consumer's
    # filter on store reach the Parquet scan instead of waiting behind the shuffle.
    return listing.dropDuplicates(["store", "path"]).withColumn("reject_reason", reason)


SCAN_COLUMNS = ["path", "store", "size_bytes", "mtime", "device", "inode", "nlink",
                "is_dir", "is_symlink", "reject_reason"]


def accepted(scan: DataFrame, store: str | None = None, files_only: bool = False) -> DataFrame:
    df = scan.filter(F.col("reject_reason").isNull())
    if store is not None:
        df = df.filter(F.col("store") == store)
    if files_only:
        df = df.filter(~F.col("is_dir"))
    return df


def enrich_inventory(scan: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accepted staging and downloads files with name, parent, ext, levels, age and size."""
    files = accepted(scan, files_only=True).filter(F.col("store").isin("staging", "downloads"))
    lvl = F.when(F.col("store") == "staging", F.lit(policy.staging_title_level)) \
        .otherwise(F.lit(policy.downloads_title_level))
    age_us = F.lit(as_of_micros(as_of)) - F.unix_micros(F.col("mtime"))
    segs = F.col("_segs")
    name = F.try_element_at(segs, F.lit(-1))
    # One projection for all derived columns keeps the plan (and its analysis) small.
    return files.withColumn("_segs", P.segments(F.col("path"))).withColumns({
        "name": name,
        "parent": P.parent_of(F.col("path")),
        "ext": P.ext_of(name),
        "depth": F.size(segs).cast("long"),
        "title_folder": F.try_element_at(segs, lvl),
        "title_path": F.when(F.size(segs) >= lvl,
                             F.concat(F.lit("/"), F.array_join(F.slice(segs, F.lit(1), lvl), "/"))),
        "subtype": F.try_element_at(segs, lvl - 1),
        "age_hours": P.idiv(age_us, F.lit(HOUR_US)),
        "age_minutes": P.idiv(age_us, F.lit(MINUTE_US)),
        "size_readable": readable_size(F.col("size_bytes")),
    }).drop("_segs")


ENRICH_COLUMNS = ["path", "store", "name", "parent", "ext", "depth", "title_folder",
                  "title_path", "subtype", "age_hours", "age_minutes", "size_readable"]


def drop_incomplete(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Leave out the download client's unfinished files (extension '!qB', any case)."""
    return enriched.filter(~F.col("ext").eqNullSafe(policy.incomplete_ext))


def is_media(ext: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return F.lower(ext).isin(*policy.media_ext)


def is_sidecar(ext: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return F.lower(ext).isin(*policy.sidecar_ext)


def map_paths(staged: DataFrame, mode: str = "both", policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Cloud, gateway, mount, symlink and strm paths of each staged file.

    A link path is NULL when its tree is not active in ``mode``. The strm path of a
    media file carries the extension 'strm'.
    """
    modes = policy.active_link_modes(mode)
    r = policy.roots
    rel = P.rel_of(F.col("path"), r.staging)
    strm = F.concat(F.lit(r.strm), rel)
    strm = F.when(is_media(F.coalesce(F.col("ext"), F.lit("")), policy), P.replace_ext(strm, "strm")) \
        .otherwise(strm)
    none = F.lit(None).cast("string")
    return staged.withColumns({
        "cloud_path": F.concat(F.lit(r.cloud), rel),
        "gateway_path": F.concat(F.lit(r.gateway), rel),
        "mount_path": F.concat(F.lit(r.mount), rel),
        "symlink_path": F.concat(F.lit(r.symlink), rel) if "slink" in modes else none,
        "strm_path": strm if "strm" in modes else none,
    })


def extract_titles(df: DataFrame, folder_col: str = "title_folder",
                   skip_col: str | None = "meta_name") -> DataFrame:
    """title_raw, title (hyphens removed), year and tmdb_id parsed from the title folder."""
    folder = F.col(folder_col)
    ok = folder.rlike(TITLE_PATTERN)
    if skip_col is not None:
        ok = ok & ~F.coalesce(F.col(skip_col), F.lit(False))
    raw = F.when(ok, F.regexp_extract(folder, TITLE_PATTERN, 1))
    return df.withColumns({
        "title_raw": raw,
        "title": F.regexp_replace(raw, "-", ""),
        "year": F.when(ok, F.regexp_extract(folder, TITLE_PATTERN, 2)),
        "tmdb_id": F.when(ok, F.regexp_extract(folder, TITLE_PATTERN, 3)),
    })


def audit_names(df: DataFrame) -> DataFrame:
    """name_ok: CJK text before the first episode or TMDB marker; meta_name: only letters, '-', '.'."""
    name = F.col("name")
    before = F.regexp_extract(name, NAME_PREFIX_PATTERN, 1)
    return df.withColumns({
        "name_ok": F.when(name.rlike("(?sU)" + MARKER), before.rlike(CJK)).otherwise(F.lit(False)),
        "meta_name": name.rlike(META_NAME_PATTERN),
    })


def classify_files(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """kind (media, sidecar, other) by extension; program_type Movie or Series."""
    ext = F.coalesce(F.col("ext"), F.lit(""))
    kind = F.when(is_media(ext, policy), "media").when(is_sidecar(ext, policy), "sidecar") \
        .otherwise("other")
    movie = is_media(ext, policy) & (F.col("size_bytes") > policy.large_file_bytes) \
        & (F.col("parent") == F.col("title_path"))
    return df.withColumns({"kind": kind, "program_type": F.when(movie, "Movie").otherwise("Series")})


def sanitize_names(cloud_files: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A safe target name for each cloud entry and whether it differs from the name.

    '/', '\\' and NUL become 'xd'. With a known extension, a stem longer than 245
    characters is cut to 245 and the extension lower-cased.
    """
    name = P.last_segment(F.col("path"))
    clean = F.regexp_replace(name, r"[/\\\x00]", "xd")
    has_dot = clean.rlike(r"(?s)^.*\.[^.]*$")
    stem = F.regexp_extract(clean, r"(?s)^(.*)\.[^.]*$", 1)
    ext = F.regexp_extract(clean, r"(?s)^.*\.([^.]*)$", 1)
    known = F.lower(ext).isin(*(policy.media_ext + policy.sidecar_ext))
    cut = has_dot & known & (F.length(stem) > 245)
    target = F.when(cut, F.concat(F.substring(stem, 1, 245), F.lit("."), F.lower(ext))) \
        .otherwise(clean)
    return (
        cloud_files.withColumn("name", name)
        .withColumn("target_name", target)
        .withColumn("changed", F.col("target_name") != F.col("name"))
    )


def folder_sizes(scan: DataFrame, policy: Policy = DEFAULT_POLICY,
                 stores: tuple[str, ...] = STORES) -> DataFrame:
    """Recursive bytes and file counts for every folder holding a file, per store.

    Sums are taken per direct parent first (partial aggregation before any
    shuffle), then each parent's total is spread to its ancestors from the store
    root down and summed again. A hot folder holding a third of all files is one
    row after the first step, so the ancestor spread never sees the skew.
    """
    files = accepted(scan, files_only=True).filter(~F.col("is_symlink")) \
        .filter(F.col("store").isin(*stores))
    parts = []
    for store in stores:
        root = policy.roots.of_store(store)
        parts.append((store, root))
    root_col = F.lit(None).cast("string")
    root_lvl = F.lit(None).cast("int")
    for store, root in parts:
        root_col = F.when(F.col("store") == store, F.lit(root.rstrip("/"))).otherwise(root_col)
        root_lvl = F.when(F.col("store") == store, F.lit(P.root_level(root))).otherwise(root_lvl)
    under = files.withColumn("_root", root_col).withColumn("_rl", root_lvl) \
        .filter(F.col("path").startswith(F.concat(F.col("_root"), F.lit("/"))))
    by_parent = (
        under.withColumn("_pseg", F.slice(P.segments(F.col("path")), F.lit(1),
                                          F.size(P.segments(F.col("path"))) - 1))
        .groupBy("store", "_rl", "_pseg")
        .agg(F.sum("size_bytes").alias("b"), F.count(F.lit(1)).alias("n"))
    )
    spread = by_parent.select(
        "store", "b", "n",
        F.explode(F.transform(
            F.sequence(F.col("_rl"), F.size(F.col("_pseg"))),
            lambda i: F.concat(F.lit("/"), F.array_join(F.slice(F.col("_pseg"), F.lit(1), i), "/")),
        )).alias("folder"),
    )
    return spread.groupBy("store", "folder").agg(
        F.sum("b").cast("long").alias("total_bytes"), F.sum("n").cast("long").alias("files"))


# Reference SQL (DuckDB dialect) over the snapshot tables, used to test the Spark
# operators: as_of is the default 2024-04-01 00:00 UTC.
AS_OF_SQL = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"

SCAN_INVENTORY_SQL = f"""
SELECT path, store, size_bytes, mtime, device, inode, nlink, is_dir, is_symlink,
  CASE WHEN store IS NULL OR store NOT IN ('downloads', 'staging', 'cloud', 'symlink', 'strm') THEN 'bad_store'
       WHEN size_bytes IS NULL OR mtime IS NULL OR inode IS NULL THEN 'stat_failed'
       WHEN mtime > {AS_OF_SQL} THEN 'future_mtime'
       WHEN NOT coalesce(is_dir, false) AND store = 'staging'
            AND len(list_filter(string_split(path, '/'), lambda x: x <> '')) < 8 THEN 'too_shallow'
       WHEN NOT coalesce(is_dir, false) AND store = 'downloads'
            AND len(list_filter(string_split(path, '/'), lambda x: x <> '')) < 7 THEN 'too_shallow'
  END AS reject_reason
FROM (SELECT DISTINCT ON (path) * FROM file_listing)
"""

# Accepted, complete staging files with their segments, name and extension.
STAGED_FILES_SQL = f"""
staged AS (
  SELECT path, size_bytes, nlink, device, inode, segs, segs[-1] AS name,
    regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) AS parent,
    CASE WHEN regexp_matches(segs[-1], '(?s)^.+\\.[^.]*$')
         THEN lower(regexp_extract(segs[-1], '(?s)^.+\\.([^.]*)$', 1)) END AS ext,
    '/' || array_to_string(segs[1:7], '/') AS title_path
  FROM (SELECT *, list_filter(string_split(path, '/'), lambda x: x <> '') AS segs
        FROM (SELECT DISTINCT ON (path) * FROM file_listing))
  WHERE store = 'staging' AND NOT is_dir AND size_bytes IS NOT NULL AND mtime IS NOT NULL
    AND inode IS NOT NULL AND mtime <= {AS_OF_SQL} AND len(segs) >= 8
    AND NOT coalesce(lower(regexp_extract(segs[-1], '(?s)^.+\\.([^.]*)$', 1)) = '!qb'
                     AND regexp_matches(segs[-1], '(?s)^.+\\.[^.]*$'), false)
)
"""

MAP_PATHS_SQL = f"""
WITH {STAGED_FILES_SQL}
SELECT path,
  '/netdisk(acct01)/media' || substr(path, 19) AS cloud_path,
  '/local/dl/hlink' || substr(path, 19) AS gateway_path,
  '/mnt/pool/netdisk/media' || substr(path, 19) AS mount_path,
  '/mnt/pool/link/slink' || substr(path, 19) AS symlink_path,
  CASE WHEN ext IN ('mp4', 'mkv', 'm2ts', 'iso', 'wmv', '3gp', 'ts', 'flv', 'rm', 'rmvb', 'avi', 'mov', 'vob',
                    'm4v', 'f4v', 'webm', 'mpg', 'mpeg', 'asf', 'asx', 'dat', 'flac', 'ape', 'wav')
       THEN '/mnt/pool/link/strm' || regexp_replace(substr(path, 19), '\\.[^./]*$', '.strm')
       ELSE '/mnt/pool/link/strm' || substr(path, 19) END AS strm_path
FROM staged
"""

CLASSIFY_FILES_SQL = f"""
WITH {STAGED_FILES_SQL},
k AS (
  SELECT path, size_bytes, parent, title_path,
    CASE WHEN ext IN ('mp4', 'mkv', 'm2ts', 'iso', 'wmv', '3gp', 'ts', 'flv', 'rm', 'rmvb', 'avi', 'mov', 'vob',
                      'm4v', 'f4v', 'webm', 'mpg', 'mpeg', 'asf', 'asx', 'dat', 'flac', 'ape', 'wav') THEN 'media'
         WHEN ext IN ('nfo', 'jpg', 'jpeg', 'png', 'gif', 'webp', 'txt', 'md5', 'xml', 'srt', 'ass', 'sup', 'mp3',
                      'aac', 'doc', 'docx', 'pdf', 'ssa', 'sub', 'vtt', 'smi', 'lrc') THEN 'sidecar'
         ELSE 'other' END AS kind
  FROM staged
)
SELECT path, kind,
  CASE WHEN kind = 'media' AND size_bytes > 10485760 AND parent = title_path THEN 'Movie' ELSE 'Series' END
    AS program_type
FROM k
"""

FOLDER_SIZES_SQL = f"""
WITH a AS (
  SELECT *, list_filter(string_split(path, '/'), lambda x: x <> '') AS segs,
    CASE store WHEN 'staging' THEN '/mnt/pool/dl/hlink' WHEN 'downloads' THEN '/mnt/pool/dl/qb'
               WHEN 'cloud' THEN '/netdisk(acct01)/media' WHEN 'symlink' THEN '/mnt/pool/link/slink'
               WHEN 'strm' THEN '/mnt/pool/link/strm' END AS root
  FROM (SELECT DISTINCT ON (path) * FROM file_listing)
  WHERE store IN ('downloads', 'staging', 'cloud', 'symlink', 'strm') AND NOT is_dir AND NOT is_symlink
    AND size_bytes IS NOT NULL AND mtime IS NOT NULL AND inode IS NOT NULL AND mtime <= {AS_OF_SQL}
    AND NOT (store = 'staging' AND len(list_filter(string_split(path, '/'), lambda x: x <> '')) < 8)
    AND NOT (store = 'downloads' AND len(list_filter(string_split(path, '/'), lambda x: x <> '')) < 7)
),
f AS (
  SELECT store, size_bytes,
    unnest(list_transform(range(len(list_filter(string_split(root, '/'), lambda x: x <> '')), len(segs)),
                          lambda i: '/' || array_to_string(segs[1:i], '/'))) AS folder
  FROM a WHERE starts_with(path, root || '/')
)
SELECT store, folder, CAST(sum(size_bytes) AS BIGINT) AS total_bytes, count(*) AS files
FROM f GROUP BY store, folder
"""

# Accepted, complete staging and downloads files with every enrichment column.
ENRICHED_FILES_SQL = f"""
acc AS (
  SELECT *, CASE store WHEN 'staging' THEN 7 ELSE 6 END AS lvl
  FROM (SELECT *, list_filter(string_split(path, '/'), lambda x: x <> '') AS segs
        FROM (SELECT DISTINCT ON (path) * FROM file_listing))
  WHERE store IN ('staging', 'downloads') AND NOT is_dir AND size_bytes IS NOT NULL AND mtime IS NOT NULL
    AND inode IS NOT NULL AND mtime <= {AS_OF_SQL}
),
sized AS (
  SELECT *, segs[-1] AS name,
    CASE WHEN size_bytes > 1152921504606846976 THEN 6 WHEN size_bytes > 1125899906842624 THEN 5
         WHEN size_bytes > 1099511627776 THEN 4 WHEN size_bytes > 1073741824 THEN 3
         WHEN size_bytes > 1048576 THEN 2 WHEN size_bytes > 1024 THEN 1 ELSE 0 END AS k
  FROM acc WHERE len(segs) >= lvl + 1
),
cents AS (
  SELECT *, m // d + CASE WHEN 2 * (m % d) > d OR (2 * (m % d) = d AND (m // d) % 2 = 1) THEN 1 ELSE 0 END AS c
  FROM (SELECT *, CAST(size_bytes AS HUGEINT) * 100 AS m,
          CAST(1 AS HUGEINT) * CAST(pow(1024, k) AS HUGEINT) AS d FROM sized)
),
enriched AS (
  SELECT path, store, name, regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) AS parent,
    CASE WHEN regexp_matches(name, '(?s)^.+\\.[^.]*$') THEN lower(regexp_extract(name, '(?s)^.+\\.([^.]*)$', 1))
    END AS ext,
    CAST(len(segs) AS BIGINT) AS depth, segs[lvl] AS title_folder,
    '/' || array_to_string(segs[1:lvl], '/') AS title_path, segs[lvl - 1] AS subtype,
    (epoch_us({AS_OF_SQL}) - epoch_us(mtime)) // 3600000000 AS age_hours,
    (epoch_us({AS_OF_SQL}) - epoch_us(mtime)) // 60000000 AS age_minutes,
    CASE WHEN size_bytes <= 0 THEN '0 B'
         ELSE CAST(c // 100 AS VARCHAR) || '.' || lpad(CAST(c % 100 AS VARCHAR), 2, '0') || ' '
              || ['B', 'KB', 'MB', 'GB', 'TB', 'PB', 'EB'][k + 1] END AS size_readable
  FROM cents
)
"""

ENRICH_INVENTORY_SQL = f"""
WITH {ENRICHED_FILES_SQL}
SELECT * FROM enriched
"""

DROP_INCOMPLETE_SQL = f"""
WITH {ENRICHED_FILES_SQL}
SELECT path, store, ext FROM enriched WHERE ext IS NULL OR ext <> '!qb'
"""

_KNOWN_EXT_SQL = ("('mp4', 'mkv', 'm2ts', 'iso', 'wmv', '3gp', 'ts', 'flv', 'rm', 'rmvb', 'avi', 'mov', 'vob', 'm4v', "
                  "'f4v', 'webm', 'mpg', 'mpeg', 'asf', 'asx', 'dat', 'flac', 'ape', 'wav', 'nfo', 'jpg', 'jpeg', "
                  "'png', 'gif', 'webp', 'txt', 'md5', 'xml', 'srt', 'ass', 'sup', 'mp3', 'aac', 'doc', 'docx', "
                  "'pdf', 'ssa', 'sub', 'vtt', 'smi', 'lrc')")

# Accepted cloud files with their safe target name.
SANITIZED_CLOUD_SQL = f"""
cloud_files AS (
  SELECT path, list_filter(string_split(path, '/'), lambda x: x <> '')[-1] AS name
  FROM (SELECT DISTINCT ON (path) * FROM file_listing)
  WHERE store = 'cloud' AND NOT is_dir AND size_bytes IS NOT NULL AND mtime IS NOT NULL AND inode IS NOT NULL
    AND mtime <= {AS_OF_SQL}
),
cleaned AS (
  SELECT *, regexp_matches(clean, '(?s)^.*\\.[^.]*$') AS has_dot,
    regexp_extract(clean, '(?s)^(.*)\\.[^.]*$', 1) AS stem, regexp_extract(clean, '(?s)^.*\\.([^.]*)$', 1) AS e
  FROM (SELECT *, replace(replace(replace(name, '/', 'xd'), '\\', 'xd'), chr(0), 'xd') AS clean FROM cloud_files)
),
sanitized AS (
  SELECT path, name,
    CASE WHEN has_dot AND lower(e) IN {_KNOWN_EXT_SQL} AND length(stem) > 245
         THEN substr(stem, 1, 245) || '.' || lower(e) ELSE clean END AS target_name
  FROM cleaned
)
"""

SANITIZE_NAMES_SQL = f"""
WITH {SANITIZED_CLOUD_SQL}
SELECT path, name, target_name, target_name <> name AS changed FROM sanitized
"""
