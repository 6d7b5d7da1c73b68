"""Find and drop training documents that contain passages of evaluation benchmarks.

Texts are compared as word sequences. Every run of ``WINDOW`` words of a benchmark item is a window;
a shorter item is one window of its own length. A document word inside any occurrence of a window
is hit, and a document is contaminated when its hit words make up a twentieth of it or more.

Two steps keep the scan cheap. A window of L words always covers one aligned run of L // 2 + 1 words,
so the first step looks up only the aligned runs of each document, about one hash per word, in the
broadcast set of benchmark runs. The second step compares whole windows, as text, and only for the
documents that the first one found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.common import KEY, ascii_lower, bind, read_corpus, with_text_key, without

WINDOW = 13
#: Benchmark runs are broadcast up to this number (16 bytes each); beyond it the join shuffles.
BROADCAST_RUNS = 4_000_000
#: Everything below U+0080 that is no digit and no lower-case letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _runs(seq: Column, size: int, step: int) -> Column:
    """Hashes of the runs of ``size`` words that start at every ``step``-th word."""
    starts = F.when(F.size(seq) >= size, F.sequence(F.lit(1), F.size(seq) - size + 1, F.lit(step))).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(size), F.slice(seq, i, size)))


def _windows(seq: Column, n: int) -> Column:
    """Every window of ``n`` words with the place where it starts."""
    starts = F.when(F.size(seq) >= n, F.sequence(F.lit(0), F.size(seq) - n)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(n).alias("n"),
                                                  F.concat_ws(" ", F.slice(seq, i + 1, n)).alias("window")))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``n`` (words), ``window`` (text) and the sorted ``items`` that hold it, one row per distinct window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("seq"))
    items = items.filter(F.size("seq") > 0).withColumn("n", F.least(F.size("seq"), F.lit(window)))
    texts = F.transform(F.sequence(F.lit(1), F.size("seq") - F.col("n") + 1),
                        lambda i: F.concat_ws(" ", F.slice("seq", i, F.col("n"))))
    return (items.select("item", "n", F.explode(F.array_distinct(texts)).alias("window"))
            .groupBy("n", "window").agg(F.collect_set("item").alias("items")))


def judge_texts(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct text of ``docs``: its key, ``n_words``, ``n_hit``, ``items`` and ``contaminated``."""
    texts = with_text_key(docs.select("text"))
    windows = benchmark_windows(benchmark, window)
    lengths = sorted(r["n"] for r in windows.select("n").distinct().collect())  # ``window`` values at most

    empty = F.array().cast("array<bigint>")
    aligned = bind(words(F.col("text")), lambda seq: F.struct(
        F.size(seq).alias("n_words"),
        F.array_distinct(F.concat(empty, *[_runs(seq, n // 2 + 1, n - n // 2) for n in lengths])).alias("runs")))
    scanned = (texts.select(*KEY, aligned.alias("scan"))
               .select(*KEY, "scan.n_words", F.explode_outer("scan.runs").alias("run")))
    seq = F.split("window", " ")
    known = windows.select(F.explode(F.concat(empty, *[
        F.when(F.col("n") == n, _runs(seq, n // 2 + 1, 1)).otherwise(empty) for n in lengths])).alias("run"))
    known = known.distinct().withColumn("known", F.lit(True))
    if known.limit(BROADCAST_RUNS + 1).count() <= BROADCAST_RUNS:
        known = F.broadcast(known)
    counted = (scanned.join(known, "run", "left").groupBy(*KEY)
               .agg(F.max("n_words").cast("long").alias("n_words"), F.max("known").alias("known")).checkpoint())

    suspects = texts.join(counted.filter("known").select(*KEY), KEY, "left_semi").dropDuplicates(KEY)
    spots = bind(words(F.col("text")), lambda seq: F.concat(*[_windows(seq, n) for n in lengths or [window]]))
    hits = (suspects.select(*KEY, F.explode(spots).alias("spot")).select(*KEY, "spot.*")
            .join(windows, ["n", "window"]))
    covered = F.aggregate(
        F.array_sort("spots"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")),
        lambda acc, x: F.struct(
            F.greatest(acc["end"], x["at"] + x["n"]).alias("end"),
            (acc["hit"] + F.greatest(F.lit(0), x["at"] + x["n"] - F.greatest(acc["end"], x["at"]))).alias("hit")),
        lambda acc: acc["hit"])
    judged = (hits.groupBy(*KEY)
              .agg(F.collect_list(F.struct("at", "n")).alias("spots"),
                   F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
              .select(*KEY, covered.cast("long").alias("n_hit"), F.array_sort("items").alias("items")))
    return counted.join(judged, KEY, "left").select(
        *KEY, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(20 * F.col("n_hit") >= F.col("n_words"), F.lit(False)).alias("contaminated"))


def measure_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to every row; text and columns so named go.

    Null and empty texts have no words and are clean. Copies and repeated rows get equal results.
    Benchmark items without words match nothing; an item without id counts for hits but is not
    listed. An empty benchmark leaves every document clean.
    """
    rows = without(with_text_key(docs), "text", "n_words", "n_hit", "items", "contaminated")
    return rows.join(judge_texts(docs, benchmark, window), KEY).drop(*KEY)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    dirty = judge_texts(docs, benchmark, window).filter("contaminated").select(*KEY)
    return with_text_key(docs).join(dirty, KEY, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of how many items."""
    found = measure_contamination(read_corpus(spark, folder, "documents").select("doc_id", "text"),
                                  read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
