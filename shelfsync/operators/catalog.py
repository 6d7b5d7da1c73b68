"""Media server: which catalog items or libraries to refresh for newly uploaded titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions import paths as P
from shelfsync.policy import DEFAULT_POLICY, Policy

ITEM_KEY = ["link_path", "name", "year"]
TIER_ORDER = {"item": 1, "library_ancestor": 2, "library_subtype": 3, "root": 4}


def flatten_libraries(libraries: DataFrame) -> DataFrame:
    """One row per library folder, preferring a set network path over the local path."""
    named = libraries.filter(F.col("name").isNotNull() & (F.col("name") != ""))
    return named.select("library_id", "name", F.posexplode("path_infos").alias("_pos", "_pi")).select(
        "library_id", "name", (F.col("_pos") + 1).cast("long").alias("pos"),
        F.when(F.col("_pi.network_path").isNotNull() & (F.col("_pi.network_path") != ""),
               F.col("_pi.network_path")).otherwise(F.col("_pi.path")).alias("path"))


def refresh_items(uploaded: DataFrame, tree: str = "strm", policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct titles of large uploaded media files, with the title folder in the refresh tree."""
    root = policy.roots.strm if tree == "strm" else policy.roots.symlink
    if tree not in ("strm", "slink"):
        raise ValueError(f"refresh tree must be strm or slink, not {tree!r}")
    files = uploaded.filter((F.col("kind") == "media") & (F.col("size_bytes") > policy.large_file_bytes)
                            & ~F.col("state").isin("metadata", "rescrape"))
    return files.select(
        F.col("program_type").alias("item_type"),
        F.when(F.col("program_type") == "Movie", F.col("title")).otherwise(F.col("title_raw")).alias("name"),
        "year", "tmdb_id", "subtype",
        P.swap_root(F.col("title_path"), policy.roots.staging, root).alias("link_path"),
    ).distinct()


def _year_ok(items_year, catalog_year):
    return items_year.isNull() | (catalog_year == items_year.try_cast("int"))


def match_movies(items: DataFrame, catalog: DataFrame, use_tmdb: bool = False) -> DataFrame:
    """All catalog movies matching each movie item: by TMDB id when asked and both have one,
    otherwise by exact name and, when the item has a year, that production year."""
    it = items.filter(F.col("item_type") == "Movie").select("name", "year", "link_path", "tmdb_id")
    cat = catalog.filter(F.col("item_type") == "Movie").select(
        F.col("name").alias("_cn"), F.col("production_year").alias("_cy"), "item_id",
        F.col("provider_ids").getItem("Tmdb").alias("_ct"))
    by_name = it.join(cat, it["name"] == cat["_cn"], "inner").filter(_year_ok(F.col("year"), F.col("_cy")))
    if use_tmdb:
        by_name = by_name.filter(F.col("tmdb_id").isNull() | F.col("_ct").isNull())
        by_id = it.filter(F.col("tmdb_id").isNotNull()).join(
            cat.filter(F.col("_ct").isNotNull()), F.col("tmdb_id") == F.col("_ct"), "inner")
        hits = by_name.select("name", "year", "link_path", "item_id").unionByName(
            by_id.select("name", "year", "link_path", "item_id"))
    else:
        hits = by_name.select("name", "year", "link_path", "item_id")
    return hits.distinct()


def match_series(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """The first catalog series (least item_seq) matching each series item by name and year."""
    it = items.filter(F.col("item_type") == "Series").select("name", "year", "link_path")
    cat = catalog.filter(F.col("item_type") == "Series").select(
        F.col("name").alias("_cn"), F.col("production_year").alias("_cy"), "item_id", "item_seq")
    j = it.join(cat, it["name"] == cat["_cn"], "inner").filter(_year_ok(F.col("year"), F.col("_cy")))
    return j.groupBy(*ITEM_KEY).agg(F.min_by("item_id", "item_seq").alias("item_id"))


def _library_folders(libraries: DataFrame) -> DataFrame:
    return libraries.select("library_id", "library_seq", F.explode("sub_folders").alias("_sf")) \
        .select("library_id", "library_seq", F.col("_sf.path").alias("folder")) \
        .filter(F.col("folder").isNotNull())


def resolve_refresh_targets(items: DataFrame, movies: DataFrame, series: DataFrame,
                            libraries: DataFrame) -> DataFrame:
    """Targets per item, first tier that yields: item ids, ancestor library, subtype library, root.

    A movie and a series of one folder are two items, each with its own tier.

    Every tier is an equi-join: a link path is exploded into its ancestors by
    whole segments, and library folders into the texts that follow each '/' or
    '\\', so no tier needs a cross or theta join. All candidates are unioned and
    one window per item keeps the lowest tier (and, for library tiers, the
    least library_seq), so the items are shuffled once.
    """
    item = [*ITEM_KEY, "item_type"]
    it = items.filter(F.col("name").isNotNull() & F.col("year").isNotNull()
                      & F.col("item_type").isNotNull()).select(*item, "subtype").distinct()
    zero = F.lit(0).cast("long")
    found = movies.withColumn("item_type", F.lit("Movie")).unionByName(series.withColumn("item_type", F.lit("Series")))
    hits = found.select(*item, F.col("item_id").alias("target")).distinct()
    tier1 = it.join(hits, item, "inner").select(*item, "target", F.lit(1).alias("_t"), zero.alias("_s"))

    folders = _library_folders(libraries)
    norm = F.regexp_replace(F.col("folder"), "/+$", "")
    lib_anc = folders.select("library_id", "library_seq",
                             F.when(norm == "", F.lit("/")).otherwise(norm).alias("_anc"))
    segs = P.segments(F.col("link_path"))
    anc = it.select(*item, F.explode(F.array_union(F.array(F.lit("/")), P.ancestors(segs, 1))).alias("_anc"))
    tier2 = anc.join(lib_anc, "_anc", "inner").select(
        *item, F.col("library_id").alias("target"), F.lit(2).alias("_t"), F.col("library_seq").alias("_s"))

    f = F.col("folder")
    seps = F.filter(F.sequence(F.lit(1), F.greatest(F.length(f), F.lit(1))),
                    lambda i: F.substring(f, i, 1).isin("/", "\\"))
    pieces = F.flatten(F.transform(seps, lambda p: F.transform(
        F.sequence(p + 1, F.greatest(F.length(f), p + 1)), lambda e: F.substring(f, p + 1, e - p))))
    lib_sub = folders.select("library_id", "library_seq", F.explode(pieces).alias("subtype")) \
        .filter(F.col("subtype") != "").distinct()
    tier3 = it.join(lib_sub, "subtype", "inner").select(
        *item, F.col("library_id").alias("target"), F.lit(3).alias("_t"), F.col("library_seq").alias("_s"))
    tier4 = it.select(*item, F.lit("/").alias("target"), F.lit(4).alias("_t"), zero.alias("_s"))

    cands = tier1.unionByName(tier2).unionByName(tier3).unionByName(tier4)
    best = F.min(F.struct("_t", "_s")).over(Window.partitionBy(*item))
    names = F.create_map(*[F.lit(x) for kv in TIER_ORDER.items() for x in kv[::-1]])
    return (
        cands.withColumn("_b", best)
        .filter((F.col("_t") == F.col("_b._t")) & (F.col("_s") == F.col("_b._s")))
        .select(*ITEM_KEY, "target", names[F.col("_t")].alias("tier"))
        .distinct()
    )


def plan_refresh(targets: DataFrame) -> DataFrame:
    """(target, tier) refresh calls: the single root when any item needs it, else each distinct target.

    The root test is a global aggregate of one row, broadcast back to the targets.
    """
    order = F.create_map(*[F.lit(x) for kv in TIER_ORDER.items() for x in kv])
    per = targets.groupBy("target").agg(F.min(order[F.col("tier")]).alias("_t"))
    flag = per.agg(F.max(F.col("target") == "/").alias("_has_root")).withColumn("_k", F.lit(1))
    names = F.create_map(*[F.lit(x) for kv in TIER_ORDER.items() for x in kv[::-1]])
    return (
        per.withColumn("_k", F.lit(1)).join(F.broadcast(flag), "_k")
        .filter(~F.col("_has_root") | (F.col("target") == "/"))
        .select("target", names[F.col("_t")].alias("tier"))
    )


# Reference SQL (DuckDB dialect) over the snapshot tables, used to test the Spark operators.
FLATTEN_LIBRARIES_SQL = """
SELECT library_id, name, CAST(pos AS BIGINT) AS pos,
  CASE WHEN pi.network_path IS NOT NULL AND pi.network_path <> '' THEN pi.network_path ELSE pi.path END AS path
FROM (SELECT library_id, name, unnest(path_infos) AS pi, generate_subscripts(path_infos, 1) AS pos
      FROM media_libraries WHERE name IS NOT NULL AND name <> '')
"""


def _refresh_sql() -> str:
    from shelfsync.operators.uploads import LABELLED_FILES_SQL, _MEDIA_SQL, _staged_sql, _waits_sql
    return f"""
WITH {_staged_sql()}, {LABELLED_FILES_SQL}, {_waits_sql()},
items AS (
  SELECT DISTINCT program_type AS item_type,
    CASE WHEN program_type = 'Movie' THEN replace(title_raw, '-', '') ELSE title_raw END AS name,
    year, tmdb_id, subtype, '/mnt/pool/link/strm' || substr(title_path, 19) AS link_path
  FROM subsets
  WHERE in_uploaded AND ext IN {_MEDIA_SQL} AND size_bytes > 10485760 AND state NOT IN ('metadata', 'rescrape')
),
movies AS (
  SELECT DISTINCT i.name, i.year, i.link_path, c.item_id
  FROM items i JOIN catalog_items c ON c.name = i.name
  WHERE i.item_type = 'Movie' AND c.item_type = 'Movie'
    AND (i.year IS NULL OR c.production_year = TRY_CAST(i.year AS INTEGER))
),
series AS (
  SELECT i.name, i.year, i.link_path, arg_min(c.item_id, c.item_seq) AS item_id
  FROM items i JOIN catalog_items c ON c.name = i.name
  WHERE i.item_type = 'Series' AND c.item_type = 'Series'
    AND (i.year IS NULL OR c.production_year = TRY_CAST(i.year AS INTEGER))
  GROUP BY i.name, i.year, i.link_path
),
it AS (
  SELECT DISTINCT link_path, name, year, item_type, subtype FROM items
  WHERE name IS NOT NULL AND year IS NOT NULL AND item_type IS NOT NULL
),
folders AS (
  SELECT library_id, library_seq, folder FROM (
    SELECT library_id, library_seq, unnest(sub_folders).path AS folder FROM media_libraries)
  WHERE folder IS NOT NULL
),
cands AS (
  SELECT it.link_path, it.name, it.year, it.item_type, h.item_id AS target, 1 AS t, CAST(0 AS BIGINT) AS s
  FROM it JOIN (SELECT *, 'Movie' AS item_type FROM movies UNION SELECT *, 'Series' FROM series) h
    ON h.item_type = it.item_type AND h.link_path = it.link_path AND h.name = it.name AND h.year IS NOT DISTINCT FROM it.year
  UNION ALL
  SELECT it.link_path, it.name, it.year, it.item_type, f.library_id, 2, f.library_seq
  FROM it JOIN (SELECT *, CASE WHEN rtrim(folder, '/') = '' THEN '/' ELSE rtrim(folder, '/') END AS norm
                FROM folders) f
    ON f.norm = '/' OR it.link_path = f.norm OR starts_with(it.link_path, f.norm || '/')
  UNION ALL
  SELECT it.link_path, it.name, it.year, it.item_type, f.library_id, 3, f.library_seq
  FROM it JOIN folders f ON it.subtype IS NOT NULL AND it.subtype <> ''
    AND (contains(f.folder, '/' || it.subtype) OR contains(f.folder, '\\' || it.subtype))
  UNION ALL
  SELECT link_path, name, year, item_type, '/', 4, 0 FROM it
),
resolved AS (
  SELECT DISTINCT link_path, name, year, target,
    CASE t WHEN 1 THEN 'item' WHEN 2 THEN 'library_ancestor' WHEN 3 THEN 'library_subtype' ELSE 'root' END AS tier,
    t
  FROM cands
  QUALIFY (t, s) = min((t, s)) OVER (PARTITION BY link_path, name, year, item_type)
),
per_target AS (SELECT target, min(t) AS t FROM resolved GROUP BY target),
refresh AS (
  SELECT target, CASE t WHEN 1 THEN 'item' WHEN 2 THEN 'library_ancestor' WHEN 3 THEN 'library_subtype'
                        ELSE 'root' END AS tier
  FROM per_target WHERE NOT EXISTS (SELECT 1 FROM per_target WHERE target = '/') OR target = '/'
)
"""


REFRESH_ITEMS_SQL = _refresh_sql() + "SELECT * FROM items"
MATCH_MOVIES_SQL = _refresh_sql() + "SELECT * FROM movies"
MATCH_SERIES_SQL = _refresh_sql() + "SELECT * FROM series"
RESOLVE_REFRESH_TARGETS_SQL = _refresh_sql() + "SELECT link_path, name, year, target, tier FROM resolved"
PLAN_REFRESH_SQL = _refresh_sql() + "SELECT target FROM refresh"
LIBRARY_REFRESH_SQL = _refresh_sql() + "SELECT target, tier FROM refresh"
