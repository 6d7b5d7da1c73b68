"""The cloud library over time: daily sizes of its sections, and what changed between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions import paths as P
from shelfsync.policy import DEFAULT_POLICY, Policy


def storage_trend(snapshots: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Files and bytes of each library section on each day with a snapshot, and the bytes added since the day before it.

    The last snapshot of a UTC day stands for the day. Sections that a day lacks get a row of zeros, so that
    a section that disappears shows as a loss.
    """
    rel = P.rel_of(F.col("path"), policy.roots.cloud)
    sections = (
        snapshots.filter(F.length(rel) > 1)
        .select("file_id", "taken_at", F.regexp_extract(rel, "^/([^/]*)/", 1).alias("section"),
                F.coalesce("size_bytes", F.lit(0)).alias("size"))
        .dropDuplicates(["file_id", "taken_at"])
        .groupBy("taken_at", "section").agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
        .withColumn("day", F.date_from_unix_date(F.floor(F.unix_micros("taken_at") / 86_400_000_000).cast("int")))
        .withColumn("last", F.max("taken_at").over(Window.partitionBy("day")))
        .filter("taken_at = last").select("day", "section", "files", "bytes")
        # A few rows a day, read three times below: the snapshots are scanned once.
        .checkpoint()
    )
    days = sections.agg(F.collect_set("day").alias("days")).withColumn("_k", F.lit(1))
    every = (sections.select("section").distinct().withColumn("_k", F.lit(1)).join(F.broadcast(days), "_k")
             .select("section", F.explode("days").alias("day")))
    before = F.lag("bytes").over(Window.partitionBy("section").orderBy("day"))
    return (every.join(sections, ["day", "section"], "left").na.fill(0, ["files", "bytes"])
            .select("day", "section", "files", "bytes", (F.col("bytes") - before).alias("bytes_added")))


def library_changes(snapshots: DataFrame) -> DataFrame:
    """Files added, removed, moved or resized between each snapshot and the one before it.

    All rows of a file meet once, in time order: a gap to the file's previous row means that it was added
    again, and a gap to its next row that it was removed.
    """
    order = Window.orderBy("taken_at")
    # One short row per snapshot, also after years of them.
    times = snapshots.select("taken_at").distinct().select(
        "taken_at", F.lag("taken_at").over(order).alias("before"), F.lead("taken_at").over(order).alias("after"))
    file = Window.partitionBy("file_id").orderBy("taken_at")
    seen = F.struct("taken_at", "path", "size_bytes")
    rows = (
        # Dealt by file alone, the rows need no second shuffle for the window.
        snapshots.select("file_id", "taken_at", "path", "size_bytes").repartition("file_id")
        .dropDuplicates(["file_id", "taken_at"]).join(F.broadcast(times), "taken_at")
        .withColumns({"old": F.lag(seen).over(file), "next": F.lead("taken_at").over(file)})
    )
    stayed = F.col("old.taken_at").eqNullSafe(F.col("before"))
    change = (F.when(~stayed, "added").when(F.col("old.path") != F.col("path"), "moved")
              .when(F.col("old.size_bytes") != F.col("size_bytes"), "resized"))
    text, size = F.lit(None).cast("string"), F.lit(None).cast("long")
    here = F.when(F.col("before").isNotNull() & change.isNotNull(), F.struct(
        F.col("taken_at"), change.alias("change"), F.when(stayed, F.col("old.path")).alias("old_path"), F.col("path"),
        F.when(stayed, F.col("old.size_bytes")).alias("old_size"), F.col("size_bytes").alias("size")))
    gone = F.when(F.col("after").isNotNull() & ~F.col("next").eqNullSafe(F.col("after")), F.struct(
        F.col("after").alias("taken_at"), F.lit("removed").alias("change"), F.col("path").alias("old_path"),
        text.alias("path"), F.col("size_bytes").alias("old_size"), size.alias("size")))
    return (rows.select("file_id", F.explode(F.array_compact(F.array(here, gone))).alias("c"))
            .select("c.taken_at", "file_id", "c.change", "c.old_path", "c.path", "c.old_size", "c.size"))


# Reference SQL (DuckDB dialect) over the snapshot tables, used to test the Spark operators.
STORAGE_TREND_SQL = """
WITH f AS (
  SELECT DISTINCT ON (file_id, taken_at) taken_at, CAST(taken_at AT TIME ZONE 'UTC' AS DATE) AS day,
    regexp_extract(path, '(?s)^/netdisk\\(acct01\\)/media/([^/]*)/', 1) AS section, coalesce(size_bytes, 0) AS size
  FROM library_snapshots WHERE starts_with(path, '/netdisk(acct01)/media/')
),
last AS (SELECT day, max(taken_at) AS taken_at FROM f GROUP BY day),
counted AS (SELECT f.* FROM f JOIN last USING (day, taken_at)),
every AS (SELECT * FROM (SELECT DISTINCT day FROM counted), (SELECT DISTINCT section FROM counted)),
t AS (
  SELECT day, section, count(size) AS files, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
  FROM every LEFT JOIN counted USING (day, section) GROUP BY day, section
)
SELECT *, bytes - lag(bytes) OVER (PARTITION BY section ORDER BY day) AS bytes_added FROM t
"""

LIBRARY_CHANGES_SQL = """
WITH f AS (SELECT DISTINCT ON (file_id, taken_at) * FROM library_snapshots),
t AS (SELECT taken_at, lag(taken_at) OVER (ORDER BY taken_at) AS before FROM (SELECT DISTINCT taken_at FROM f)),
older AS (SELECT t.taken_at, file_id, path, size_bytes FROM f JOIN t ON f.taken_at = t.before),
newer AS (SELECT t.taken_at, file_id, path, size_bytes FROM f JOIN t ON f.taken_at = t.taken_at WHERE before IS NOT NULL),
c AS (
  SELECT taken_at, file_id,
    CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed' WHEN o.path <> n.path THEN 'moved'
         WHEN o.size_bytes <> n.size_bytes THEN 'resized' END AS change,
    o.path AS old_path, n.path AS path, o.size_bytes AS old_size, n.size_bytes AS size
  FROM older o FULL JOIN newer n USING (taken_at, file_id)
)
SELECT * FROM c WHERE change IS NOT NULL
"""
