"""Link documents whose sets of word shingles overlap by a given Jaccard similarity, without missing a pair.

Only distinct sets are compared. A set's hashes are dealt into ranges of the hash space. Two similar sets
differ in so few shingles that one of their first ranges must hold the same shingles in both, so each set
meets its partners in the lists of sets that share a range. Ranges hold several shingles, which keeps
sets that merely quote the same passage out of each other's lists.

Within a list, similar sets are found by a T-occurrence search over an inverted index. A partner must occur
in at least T of the lists of a set's shingles. As in DivideSkip, the few longest lists are set aside; the
short ones are merged by a heap, and what occurs often enough there is looked up in the long ones by
binary search.

Lists are searched together if they share their hub, the member that is in most lists: near copies meet in many
lists, but mostly under the same hubs. Members that a hub is found connected with need no search of their own,
which keeps large groups of near copies cheap.
"""

from __future__ import annotations

import heapq
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.common import KEY, read_corpus, release_memory, with_text_key
from shelfsync.llm.components import connected_components
from shelfsync.sources.checkpoints import Scratch

SHINGLE_WORDS = 4
PERCENT = 85
#: Shingles that a range holds on average, at the least set size of its class.
RANGE = 2.5
#: Weight of a binary search against a merge step when long lists are set aside.
PROBE = 0.003
#: Shingles that one search holds in memory at a time; crowded lists are cut into blocks of this size.
BLOCK = 200_000
#: A table of up to so many short rows is broadcast, a larger one is shuffled for its join.
BROADCAST_ROWS = 1_000_000
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles, A-Z lower-cased.

    A text with fewer words has one shingle, the whole sequence; a text without words has none. Two
    different shingles of one pair of documents share a hash with a chance below one in 10^10.
    """
    found = WORD.findall((text or "").encode().lower())
    if not found:
        return np.empty(0, dtype=np.uint64)
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1]) for a, b in zip([0, *ends], ends[min(words, len(found)) - 1:])]
    return np.unique(np.array(hashes, dtype=np.uint64))


def signatures(shingles: np.ndarray, percent: int = PERCENT) -> list[tuple[int, np.ndarray]]:
    """Numbers that sets with the given Jaccard similarity share, and how many of them a partner must share at least.

    A partner of a set of n shingles differs from it in at most ``apart`` of them, hence in as many ranges; all other
    ranges that are not empty hold the same shingles in both. A set that fills too few ranges adds its first single
    shingles, one of which such sets must share. Sets use the same ranges if their sizes lie between the same powers
    of two; a set just below a power has a second list, for partners of the next class.
    """
    n = len(shingles)
    if not n:
        return []
    apart = (100 - percent) * n // percent
    found, size = [], 1 << n.bit_length() - 1
    while 100 * n >= percent * size:
        ranges = np.uint64(max(1, int(size / RANGE)))
        at = (shingles >> np.uint64(32)) * ranges >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        marks = np.add.reduceat(shingles, starts)
        if len(starts) <= apart:
            marks = np.unique(np.append(marks, shingles[:n - -(-percent * n // 100) + 1]))
        found.append((max(1, len(starts) - apart), marks * np.uint64(2 * size + 1)))  # other classes, other numbers
        size *= 2
    return found


class ShingleIndex:
    """An inverted index over sets: for each shingle, the ascending positions of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.shingles, starts = np.unique(shingles[order], return_index=True)
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.bounds = np.append(starts, len(order))
        #: All lists in one ascending array, each entry with the place of its shingle: one search probes many lists.
        self.entries = np.repeat(np.arange(len(starts)), np.diff(self.bounds)) * len(sets) + self.owners

    def similar(self, query: np.ndarray, percent: int = PERCENT) -> list[int]:
        """The positions of all sets whose Jaccard similarity with ``query`` is at least ``percent`` / 100."""
        at = np.searchsorted(self.shingles, query)
        at = at[np.append(self.shingles, np.uint64(0))[at] == query]
        least = -(-percent * len(query) // 100)  # no partner shares fewer
        if len(at) < max(1, least):
            return []
        lengths = self.bounds[at + 1] - self.bounds[at]
        at = at[np.argsort(lengths, kind="stable")]
        aside = min(least - 1, int(least / (PROBE * float(np.log2(1 + lengths.max())) + 1)))
        short = [self.owners[self.bounds[i]:self.bounds[i + 1]].tolist() for i in at[:len(at) - aside]]
        merged = [(owner, sum(1 for _ in run)) for owner, run in groupby(heapq.merge(*short))]
        owners, shared = np.array(merged, dtype=np.int64).T
        sizes = self.sizes[owners]
        wanted = -(-percent * (len(query) + sizes) // (100 + percent))  # shared shingles that make the similarity
        left = aside
        for long in np.array_split(at[len(at) - aside:], -(-aside // 32) or 1):
            open_ = (shared + left >= wanted) & (100 * np.minimum(sizes, len(query)) >= percent * np.maximum(sizes, len(query)))
            owners, shared, sizes, wanted = owners[open_], shared[open_], sizes[open_], wanted[open_]
            asked = long[:, None] * len(self.sizes) + owners
            shared = shared + (self.entries[np.minimum(np.searchsorted(self.entries, asked), len(self.entries) - 1)] == asked).sum(axis=0)
            left -= len(long)
        return owners[shared >= wanted].tolist()


def link_members(hub: int, asking: list[int], sets: dict[int, np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect the similar ones of ``sets``, as far as one end is ``hub`` or among ``asking``.

    A set that is already connected with the hub does not search: links among these add nothing, and all others
    are found from their other end.
    """
    parent = {i: i for i in sets}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    ids, links = list(sets), []
    index = ShingleIndex(list(sets.values()))
    for own in [hub, *asking]:
        if own != hub and root(own) == root(hub):
            continue
        for other in index.similar(sets[own], percent):
            a, b = root(own), root(ids[other])
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((own, ids[other]))
    return links


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def search_hubs(members: DataFrame, texts: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar members (``hub``, ``id``, ``size``) of each hub, itself included.

    Members with more than ``block`` shingles are cut into a grid: each portion of them searches each block, with the
    hub in every cell, so no task holds them all.
    """
    held = members.groupBy("hub").agg(F.ceil(F.sum("size") / block).alias("blocks"))
    cut = members.join(held, "hub").select("hub", "id", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("own"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    is_hub = F.col("hub") == F.col("id")
    given = cut.select("hub", "id", "own", "blocks", F.explode(every).alias("portion")).select(
        "hub", "id", "portion", F.explode(F.when(is_hub, every).otherwise(F.array("own"))).alias("block"), F.lit(False).alias("asks"))
    asking = cut.filter(~is_hub).select("hub", "id", F.col("own").alias("portion"), F.explode(every).alias("block"), F.lit(True).alias("asks"))
    cells = given.unionByName(asking).groupBy("hub", "portion", "block", "id").agg(F.max("asks").alias("asks"))
    buckets = int((members.agg(F.sum("size")).first()[0] or 0) // block) + 1

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for (hub, _, _), cell in rows.groupby(["hub", "portion", "block"]):
            sets = {i: shingle_set(text, words) for i, text in zip(cell["id"], cell["text"])}
            links += link_members(hub, cell.loc[cell["asks"], "id"].tolist(), sets, percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    bucket = F.pmod(F.xxhash64("hub", "portion", "block"), F.lit(buckets)).alias("bucket")
    return cells.join(texts, "id").groupBy(bucket).applyInPandas(link, "a long, b long")


def _summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Of each document: its id, text key, number of shingles, a 128-bit digest of their set, and its signatures."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, needs, lists = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                for need, marks in [*signatures(shingles, percent), (0, shingles[:0]), (0, shingles[:0])][:2]:
                    needs.append(need)
                    lists.append(marks.view(np.int64))
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            offsets = pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())
            marks = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(lists) if lists else [], pa.int64()))
            classes = pa.StructArray.from_arrays([pa.array(needs, pa.int64()), marks], ["need", "marks"])
            pairs = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * 2, pa.int32()), classes)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch[KEY[0]], batch[KEY[1]], pa.array(sizes, pa.int64()),
                 pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), pairs],
                ["doc_id", *KEY, "size", "set_1", "set_2", "classes"])
        release_memory()

    rows = with_text_key(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return rows.mapInArrow(summarise, f"doc_id long, {KEY[0]} long, {KEY[1]} long, size long, set_1 long, set_2 long, "
                                      "classes array<struct<need:long,marks:array<long>>>").withColumn("row", F.monotonically_increasing_id())


def _hub_members(rows: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """``hub``, ``id`` and ``size``: the sets that may have a partner, with the one of them that shares most signatures."""
    marks = rows.select("row", F.explode("classes").alias("class")).select("row", "class.need", F.explode("class.marks").alias("mark"))
    repeated = scratch.write(marks.groupBy("mark").count().filter("count > 1").select("mark"), "repeated")
    lists = scratch.write(marks.join(repeated.hint("shuffle_hash"), "mark").join(sets.select(F.col("id").alias("row"), "size"), "row")
                          .select("mark", F.col("row").alias("id"), "size", "need"), "lists")
    # A set that shares fewer signatures with all others together than it must share with one has no partner.
    enough = lists.groupBy("id", "need").agg(F.count("*").alias("lists")).filter("lists >= need")
    shared = lists.join(enough, ["id", "need"])
    hubs = shared.groupBy("mark").agg(F.count("*").alias("members"), F.max(F.struct("lists", "id"))["id"].alias("hub"))
    return scratch.write(shared.join(hubs.filter("members > 1").select("mark", "hub"), "mark").select("hub", "id", "size").distinct(), "members")


def group_similar(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their shingle sets have a Jaccard similarity of ``percent`` / 100 or more;
    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the row's own included. Null,
    empty and blank texts have no shingles and are linked with nothing. Repeated rows and ids are
    treated as documents of their own; null ids never name a component unless all its ids are null. Other
    columns of ``docs`` are left out. The result is checkpointed.
    """
    scratch = Scratch(docs.sparkSession)
    try:
        rows = scratch.write(_summaries(docs, words, percent), "rows")
        sets = scratch.write(rows.filter("size > 0").groupBy("set_1", "set_2", "size").agg(
            F.min("row").alias("id"), F.min("doc_id").alias("first")), "sets")
        members = _hub_members(rows, sets, scratch)
        wanted = scratch.write(rows.join(members.select(F.col("id").alias("row")).distinct(), "row")
                               .select(*KEY, F.col("row").alias("id")), "wanted")
        texts = scratch.write(with_text_key(docs.select("text")).join(_small(wanted), KEY).groupBy("id").agg(
            F.first("text").alias("text")), "texts")
        roots = connected_components(search_hubs(members, texts, words, percent, block))
        placed = sets.join(roots, sets["id"] == roots["node"], "left").select("set_1", "set_2", "first", F.coalesce("root", "id").alias("root"))
        names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
        named = placed.join(names, "root").select("set_1", "set_2", "component_id")
        found = rows.filter("size > 0").join(named, ["set_1", "set_2"]).select("doc_id", "size", "component_id")
        empty = rows.filter("size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"))
        return found.unionByName(empty).withColumnRenamed("size", "n_shingles").checkpoint()
    finally:
        scratch.close()


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The number of shingles and the group of similar documents of every document."""
    return group_similar(read_corpus(spark, folder, "documents"))
