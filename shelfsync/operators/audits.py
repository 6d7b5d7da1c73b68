"""Audits of the library: catalog against files, upload waits, space that deletions free, missing episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions import paths as P
from shelfsync.operators.inventory import extract_titles, is_media
from shelfsync.operators.torrents import _CLEANUP_SQL, PLAN_DEAD_TORRENTS_SQL, PLAN_RETENTION_SQL
from shelfsync.operators.uploads import _MEDIA_SQL, _TITLE_SQL, ATTACH_SIZE_WAIT_SQL, attach_group_wait
from shelfsync.policy import DEFAULT_POLICY, Policy

#: Section, subtype and title folder lie between a store's root and the files of a title.
TITLE_DEPTH = 3


def listed_files(listing: DataFrame, *stores: str) -> DataFrame:
    """Every file that a store lists, also with unknown size or time: it exists."""
    return listing.filter(F.col("store").isin(*stores) & ~F.coalesce("is_dir", F.lit(False))).dropDuplicates(["store", "path"])


def preview_rules(waits: DataFrame, waits_after: DataFrame, retention: DataFrame, retention_after: DataFrame,
                  downloading: DataFrame, dead: DataFrame, dead_after: DataFrame) -> DataFrame:
    """``subject``, ``item``, ``before`` and ``after`` of every outcome that edited rules change.

    ``waits`` have ``path`` and ``wait_hours``, ``retention`` has ``hash`` and ``decision``; ``dead`` lists the dead ones
    of the ``downloading`` torrents.
    """
    def changes(subject: str, item: str, value: str, before: DataFrame, after: DataFrame) -> DataFrame:
        sides = [df.select(F.col(item).alias("item"), F.col(value).cast("string").alias(side)) for df, side in ((before, "before"), (after, "after"))]
        return sides[0].join(sides[1], "item").filter(~F.col("before").eqNullSafe(F.col("after"))).select(
            F.lit(subject).alias("subject"), "item", "before", "after")

    def health(listed: DataFrame) -> DataFrame:
        marked = downloading.select("hash").join(listed.select("hash", F.lit("dead").alias("health")), "hash", "left")
        return marked.fillna("alive", "health")

    return (changes("wait", "path", "wait_hours", waits, waits_after)
            .unionByName(changes("retention", "hash", "decision", retention, retention_after))
            .unionByName(changes("dead", "hash", "health", health(dead), health(dead_after))))


def catalog_audit(listing: DataFrame, items: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Titles that the media server misses, items without pointer files, and titles with several items."""
    root = policy.roots.strm
    level = P.root_level(root) + TITLE_DEPTH
    segs = P.segments(F.col("path"))
    pointers = (
        listed_files(listing, "strm")
        .filter(P.is_under(F.col("path"), root) & (F.size(segs) > level) & F.lower("path").endswith(".strm"))
        .groupBy(P.prefix_path(segs, level).alias("title_path")).agg(F.count("*").alias("pointers"))
    )
    path = F.regexp_replace("path", "/+$", "")
    held = (items.filter(path.startswith(root + "/")).groupBy(path.alias("title_path")).agg(F.count("*").alias("items")))
    both = pointers.join(held, "title_path", "full").na.fill(0, ["pointers", "items"])
    issues = F.array_compact(F.array(
        F.when(F.col("items") == 0, "missing"), F.when(F.col("pointers") == 0, "stale"), F.when(F.col("items") > 1, "doubled")))
    return both.select("title_path", F.explode(issues).alias("issue"), "pointers", "items")


def upload_wait_report(observations: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per release group and wait: files that reached the cloud, at once or by a first upload, and their mean age.

    A file's last observation counts, and whether any of them saw an upload begin; repeated rows change neither.
    """
    last = F.max_by(F.struct("in_cloud", "base_wait_hours", "age_hours"), "run_seq")
    files = observations.groupBy("cloud_path").agg(
        last.alias("last"), F.coalesce(F.bool_or(F.col("status").isin("Transfer", "Inqueue")), F.lit(False)).alias("uploaded"))
    named = attach_group_wait(files.withColumn("name", F.substring_index("cloud_path", "/", -1)), policy)
    arrived = F.coalesce("last.in_cloud", F.lit(False))
    return named.groupBy(F.coalesce("release_group", F.lit("none")).alias("release_group"),
                         F.col("last.base_wait_hours").alias("base_wait_hours")).agg(
        F.count("*").alias("files"), F.count_if(arrived).alias("arrived"),
        F.count_if(arrived & ~F.col("uploaded")).alias("instant"), F.count_if("uploaded").alias("first_uploads"),
        F.avg(F.when(arrived, F.col("last.age_hours"))).alias("avg_age_hours"))


def cleanup_space(torrents: DataFrame, removed: DataFrame, listing: DataFrame) -> DataFrame:
    """Bytes of each torrent in ``removed`` (hashes), and how many of them deleting all of these torrents frees.

    A file stays on disk while a hard link to it remains elsewhere. One that several torrents share counts as
    freed for the least hash, so the sum is the space gained.
    """
    gone = torrents.join(removed.select("hash").distinct(), "hash", "left_semi").dropDuplicates(["hash"])
    folder = F.concat(F.lit("/"), F.array_join(P.segments(F.concat_ws("/", "save_path", "name")), "/"))
    files = listed_files(listing, "downloads").filter("size_bytes IS NOT NULL AND inode IS NOT NULL AND nlink IS NOT NULL")
    held = (
        files.select("path", "device", "inode", "size_bytes", "nlink", F.explode(P.ancestors(P.segments(F.col("path")), 1)).alias("folder"))
        .join(gone.select("hash", folder.alias("folder")), "folder").drop("folder")
    )
    disk = held.groupBy("device", "inode").agg(
        F.max("size_bytes").alias("size"), F.min("hash").alias("least"),
        (F.count_distinct("path") >= F.max("nlink")).alias("freed"))
    own = held.groupBy("device", "inode", "hash").agg(F.count("*").alias("paths"))
    same = own["device"].eqNullSafe(disk["device"]) & (own["inode"] == disk["inode"])
    sums = own.join(disk, same).groupBy("hash").agg(
        F.sum("paths").alias("paths"), F.sum("size").alias("bytes"),
        F.sum(F.when(F.col("freed") & (F.col("hash") == F.col("least")), F.col("size"))).alias("freed_bytes"))
    return gone.select("hash").join(sums, "hash", "left").na.fill(0, ["paths", "bytes", "freed_bytes"])


def episode_gaps(listing: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Runs of episodes missing below the last one of each season; staged files count as present."""
    rel = F.coalesce(*[F.when(F.col("store") == s, P.rel_of(F.col("path"), policy.roots.of_store(s))) for s in ("cloud", "staging")])
    segs = P.segments(rel)
    name = F.try_element_at(segs, F.lit(-1))
    number = lambda i: F.regexp_extract(name, r"S([0-9]+)E([0-9]+)", i).try_cast("long")
    episodes = (
        listing.filter(F.col("store").isin("cloud", "staging") & ~F.coalesce("is_dir", F.lit(False)))
        .filter((F.size(segs) > TITLE_DEPTH) & is_media(P.ext_of(name), policy))
        .select(F.array_join(F.slice(segs, 1, TITLE_DEPTH), "/").alias("title"), number(1).alias("season"), number(2).alias("episode"))
        .filter("season IS NOT NULL AND episode > 0").distinct()
    )
    before = F.lag("episode", 1, 0).over(Window.partitionBy("title", "season").orderBy("episode"))
    return episodes.withColumn("before", before).filter("episode > before + 1").selectExpr(
        "title", "season", "before + 1 AS first_missing", "episode - 1 AS last_missing", "episode - before - 1 AS missing")


def misnamed_items(items: DataFrame) -> DataFrame:
    """Where a media-server item differs from its title folder: ``issue``, the ``expected`` and the ``found`` value.

    Refreshes look items up by name and year, so they miss such an item. Movies go by the title without hyphens,
    series by the title as written. If the folder's name has no title, year and TMDB id, that is the only issue.
    """
    folder = F.try_element_at(P.segments(F.col("path")), F.lit(-1))
    titled = extract_titles(
        items.filter(F.col("item_type").isin("Movie", "Series"))
        .select("item_id", "item_type", "name", "production_year", F.col("provider_ids")["Tmdb"].alias("tmdb"), folder.alias("folder")),
        "folder", skip_col=None)
    name = F.when(F.col("item_type") == "Movie", F.col("title")).otherwise(F.col("title_raw"))
    parsed = F.col("title_raw").isNotNull()

    def issue(holds: Column, kind: str, expected: Column, found: Column) -> Column:
        return F.when(holds, F.struct(F.lit(kind).alias("issue"), expected.cast("string").alias("expected"),
                                      found.cast("string").alias("found")))

    issues = F.array_compact(F.array(
        issue(~parsed, "folder", F.lit(None), F.col("folder")),
        issue(parsed & ~name.eqNullSafe(F.col("name")), "name", name, F.col("name")),
        issue(parsed & ~F.coalesce(F.col("production_year") == F.col("year").try_cast("int"), F.lit(False)), "year",
              F.col("year"), F.col("production_year")),
        issue(parsed & (F.col("tmdb") != F.col("tmdb_id")), "tmdb", F.col("tmdb_id"), F.col("tmdb"))))
    return titled.select("item_id", F.inline(issues))


# Reference SQL (DuckDB dialect) over the snapshot tables, used to test the Spark operators.
CATALOG_AUDIT_SQL = """
WITH p AS (
  SELECT regexp_extract(path, '(?s)^(/mnt/pool/link/strm/[^/]+/[^/]+/[^/]+)/.', 1) AS title_path, count(DISTINCT path) AS pointers
  FROM file_listing
  WHERE store = 'strm' AND NOT coalesce(is_dir, false) AND regexp_matches(path, '(?s)^/mnt/pool/link/strm/[^/]+/[^/]+/[^/]+/.')
    AND suffix(lower(path), '.strm')
  GROUP BY 1
),
i AS (
  SELECT rtrim(path, '/') AS title_path, count(*) AS items FROM catalog_items
  WHERE starts_with(rtrim(path, '/'), '/mnt/pool/link/strm/') GROUP BY 1
),
b AS (SELECT title_path, coalesce(pointers, 0) AS pointers, coalesce(items, 0) AS items FROM p FULL JOIN i USING (title_path))
SELECT title_path, 'missing' AS issue, pointers, items FROM b WHERE items = 0
UNION ALL SELECT title_path, 'stale', pointers, items FROM b WHERE pointers = 0
UNION ALL SELECT title_path, 'doubled', pointers, items FROM b WHERE items > 1
"""

UPLOAD_WAIT_REPORT_SQL = """
WITH last AS (SELECT DISTINCT ON (cloud_path) * FROM upload_observations ORDER BY cloud_path, run_seq DESC),
first AS (SELECT DISTINCT cloud_path FROM upload_observations WHERE status IN ('Transfer', 'Inqueue')),
f AS (
  SELECT last.*, cloud_path IN (SELECT cloud_path FROM first) AS uploaded,
    list_filter(['CMCT', 'ADE', 'FRDS', 'CHD', 'WiKi', 'beAst', 'PTer', 'OurTV', 'HHWEB'],
                lambda g: contains(split_part(cloud_path, '/', -1), g))[1] AS g
  FROM last
)
SELECT coalesce(g, 'none') AS release_group, base_wait_hours, count(*) AS files, count(*) FILTER (WHERE in_cloud) AS arrived,
  count(*) FILTER (WHERE in_cloud AND NOT uploaded) AS instant, count(*) FILTER (WHERE uploaded) AS first_uploads,
  avg(age_hours) FILTER (WHERE in_cloud) AS avg_age_hours
FROM f GROUP BY 1, 2
"""

CLEANUP_SPACE_SQL = _CLEANUP_SQL + """
, gone AS (
  SELECT DISTINCT hash, rtrim(save_path, '/') || '/' || name AS folder FROM torrents
  WHERE hash IN (SELECT hash FROM ret WHERE decision = 'delete') OR hash IN (SELECT hash FROM dead)
),
held AS (
  SELECT DISTINCT hash, path, coalesce(device, -1) AS device, inode, size_bytes, nlink
  FROM gone JOIN file_listing ON path = folder OR starts_with(path, folder || '/')
  WHERE store = 'downloads' AND NOT coalesce(is_dir, false)
    AND size_bytes IS NOT NULL AND inode IS NOT NULL AND nlink IS NOT NULL
),
disk AS (
  SELECT device, inode, max(size_bytes) AS size, count(DISTINCT path) >= max(nlink) AS freed, min(hash) AS least
  FROM held GROUP BY ALL
),
own AS (SELECT DISTINCT hash, size, device, inode, freed AND hash = least AS freed FROM held JOIN disk USING (device, inode))
SELECT hash, (SELECT count(DISTINCT path) FROM held WHERE held.hash = gone.hash) AS paths,
  CAST(coalesce((SELECT sum(size) FROM own WHERE own.hash = gone.hash), 0) AS BIGINT) AS bytes,
  CAST(coalesce((SELECT sum(size) FROM own WHERE own.hash = gone.hash AND freed), 0) AS BIGINT) AS freed_bytes
FROM gone
"""

EPISODE_GAPS_SQL = f"""
WITH f AS (
  SELECT regexp_replace(path, '^(/netdisk\\(acct01\\)/media|/mnt/pool/dl/hlink)/', '') AS rel, split_part(path, '/', -1) AS name
  FROM file_listing
  WHERE NOT coalesce(is_dir, false) AND (store = 'cloud' AND starts_with(path, '/netdisk(acct01)/media/')
    OR store = 'staging' AND starts_with(path, '/mnt/pool/dl/hlink/'))
),
e AS (
  SELECT DISTINCT array_to_string(string_split(rel, '/')[1:3], '/') AS title,
    TRY_CAST(regexp_extract(name, 'S([0-9]+)E([0-9]+)', 1) AS BIGINT) AS season,
    TRY_CAST(regexp_extract(name, 'S([0-9]+)E([0-9]+)', 2) AS BIGINT) AS episode
  FROM f WHERE len(string_split(rel, '/')) > 3 AND lower(regexp_extract(name, '(?s)^.+\\.([^.]*)$', 1)) IN {_MEDIA_SQL}
),
top AS (SELECT title, season, max(episode) AS top FROM e GROUP BY ALL),
missing AS (
  SELECT title, season, n FROM (SELECT title, season, unnest(range(1, top)) AS n FROM top)
  ANTI JOIN (SELECT title, season, episode AS n FROM e) USING (title, season, n)
),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY title, season ORDER BY n) AS run FROM missing)
SELECT title, season, min(n) AS first_missing, max(n) AS last_missing, count(*) AS missing FROM runs GROUP BY title, season, run
"""


# Reference SQL (DuckDB dialect): every keyword is tried on every text.
PREVIEW_RULES_SQL = f"""
WITH r AS (
  SELECT *, coalesce(up_to_bytes, 9223372036854775807) AS bound FROM policy_rules
  WHERE (kind = 'size_wait' OR keyword <> '') AND (kind = 'dead_message' OR amount >= 0)
),
w AS (SELECT path, regexp_extract(path, '([^/]+)/*$', 1) AS name, basis_bytes, wait_hours FROM ({ATTACH_SIZE_WAIT_SQL})),
g AS (SELECT path, r.amount FROM w JOIN r ON r.kind = 'group_wait' AND contains(name, keyword)
      QUALIFY row_number() OVER (PARTITION BY path ORDER BY priority, rule_id) = 1),
s AS (SELECT path, r.amount FROM w JOIN r ON r.kind = 'size_wait' AND basis_bytes <= bound
      QUALIFY row_number() OVER (PARTITION BY path ORDER BY bound, priority, rule_id) = 1),
days AS (SELECT hash, max(amount) AS days FROM torrents JOIN r ON r.kind = 'min_seeding'
           AND (contains(tracker, keyword) OR contains(magnet_uri, keyword)) GROUP BY hash),
t AS (SELECT *, string_split(category, '-') AS f FROM torrents WHERE state_group = 'seeding' AND contains(category, '可删')),
kept AS (
  SELECT hash, CASE WHEN seeding_time // 3600 < days * 24 THEN 'hold'
    WHEN len(f) < 4 OR (regexp_matches(f[4], '[A-Za-z]') AND NOT regexp_matches(f[4], '[\\x{{4E00}}-\\x{{9FFF}}]')) THEN 'suspect'
    ELSE 'delete' END AS decision
  FROM t LEFT JOIN days USING (hash)
),
d AS (
  SELECT hash, hash IN (SELECT hash FROM ({PLAN_DEAD_TORRENTS_SQL})) AS was,
    EXISTS (SELECT 1 FROM r WHERE kind = 'dead_message' AND contains(trackers[len(trackers)].msg, keyword)) AS now
  FROM torrents WHERE state_group = 'downloading'
),
changes AS (
  SELECT 'wait' AS subject, path AS item, CAST(wait_hours AS VARCHAR) AS before, CAST(coalesce(g.amount, s.amount) AS VARCHAR) AS after
  FROM w LEFT JOIN g USING (path) LEFT JOIN s USING (path)
  UNION ALL
  SELECT 'retention', hash, b.decision, kept.decision FROM ({PLAN_RETENTION_SQL}) b JOIN kept USING (hash)
  UNION ALL
  SELECT 'dead', hash, if(was, 'dead', 'alive'), if(now, 'dead', 'alive') FROM d
)
SELECT * FROM changes WHERE before IS DISTINCT FROM after
"""

MISNAMED_ITEMS_SQL = f"""
WITH i AS (
  SELECT *, list_filter(string_split(path, '/'), lambda x: x <> '')[-1] AS folder, provider_ids['Tmdb'] AS tmdb
  FROM catalog_items WHERE item_type IN ('Movie', 'Series')
),
t AS (
  SELECT *, regexp_extract(folder, '{_TITLE_SQL}', 1) AS raw, regexp_extract(folder, '{_TITLE_SQL}', 2) AS year,
    regexp_extract(folder, '{_TITLE_SQL}', 3) AS tmdb_id
  FROM i WHERE regexp_matches(folder, '{_TITLE_SQL}')
),
n AS (SELECT *, if(item_type = 'Movie', replace(raw, '-', ''), raw) AS title FROM t)
SELECT item_id, 'folder' AS issue, NULL AS expected, folder AS found FROM i WHERE item_id NOT IN (SELECT item_id FROM t)
UNION ALL SELECT item_id, 'name', title, name FROM n WHERE title IS DISTINCT FROM name
UNION ALL SELECT item_id, 'year', year, CAST(production_year AS VARCHAR) FROM n
  WHERE production_year IS DISTINCT FROM TRY_CAST(year AS INTEGER)
UNION ALL SELECT item_id, 'tmdb', tmdb_id, tmdb FROM n WHERE tmdb <> tmdb_id
"""
