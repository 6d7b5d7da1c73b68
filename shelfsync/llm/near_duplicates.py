"""Near-duplicate documents by SimHash fingerprints, found through a Gray-order hierarchical index.

A fingerprint has 64 bits; bit i is set if it is set in over half of the document's shingle hashes.
Fingerprints that differ in few bits are linked, and linked documents form groups.

Only distinct fingerprints are compared. Two that differ in at most d bits agree on one of d + 1 blocks of
bits, so each fingerprint meets its candidates in the buckets of its blocks. A bucket sorts its
fingerprints by Gray rank, which puts similar ones side by side, and builds a tree over them: each node
holds the bits that all its members share and its parent does not. A search adds up the differences on
the way down and drops a whole subtree once they exceed d.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.common import KEY, read_corpus, with_text_key, without
from shelfsync.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints that one bucket aims at, and the most of one block value that stay together in a bucket.
BUCKET = 4096
FANOUT = 8
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text; zero if it has no words. A-Z are lower-cased, shingles count as often as they occur."""
    words = WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` as a signed long."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


class GrayIndex:
    """A search tree over distinct fingerprints in Gray order."""

    def __init__(self, prints: np.ndarray):
        rank = prints.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        self.prints = prints[np.argsort(rank)]
        shared = [(self.prints, ~self.prints)]  # from the leaves up: the bits that all members have set, and clear
        while len(shared[0][0]) > FANOUT:
            starts = np.arange(0, len(shared[0][0]), FANOUT)
            shared.insert(0, tuple(np.bitwise_and.reduceat(side, starts) for side in shared[0]))
        self.levels, above = [], None
        for ones, zeros in shared:
            known = ones | zeros
            own = known if above is None else known & ~above[np.arange(len(known)) // FANOUT]
            self.levels.append((ones, own))
            above = known

    def within(self, bits: int, chunk: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in ``prints`` that differ in at most ``bits`` bits, each once, in portions."""
        for start in range(0, len(self.prints), chunk):
            asked = np.arange(start, min(start + chunk, len(self.prints)))
            roots = len(self.levels[0][0])
            query, node = np.repeat(asked, roots), np.tile(np.arange(roots), len(asked))
            apart = np.zeros(len(query), dtype=np.uint8)
            for depth, (ones, own) in enumerate(self.levels):
                if depth:
                    query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    real = node < len(ones)
                    query, node, apart = query[real], node[real], apart[real]
                apart = apart + np.bitwise_count((self.prints[query] ^ ones[node]) & own[node])
                near = apart <= bits
                query, node, apart = query[near], node[near], apart[near]
            yield query[query < node], node[query < node]


def link_bucket(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``bits`` bits: one for each fingerprint that is not first of its group."""
    index = GrayIndex(prints)
    group = np.arange(len(prints))
    for left, right in index.within(bits):
        while True:
            a, b = group[left], group[right]
            apart = a != b
            if not apart.any():
                break
            np.minimum.at(group, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (group[group] != group).any():
                group = group[group]
    linked = np.flatnonzero(group != np.arange(len(group)))
    return index.prints[linked], index.prints[group[linked]]


def _split(free: int, parts: int) -> list[int]:
    """Masks that deal the set bits of ``free`` into ``parts`` blocks of neighbours."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    return [sum(block.tolist()) for block in np.array_split(np.array(bits, dtype=object), parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``print`` values within ``bits`` bits of each other.

    A block value that more than ``bucket`` fingerprints share is split again by blocks of the other
    bits, as often as needed. Each split fixes more bits, so a bucket can't outgrow its task.
    """
    spark = prints.sparkSession
    schema = "a long, b long"
    buckets = max(1, -(-prints.count() // bucket))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = link_bucket(rows["print"].drop_duplicates().to_numpy().view(np.uint64), bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    found = spark.createDataFrame([], schema)
    fixed_masks, open_rows = [0], prints.select("print", F.lit(0).cast("long").alias("fixed"))
    while fixed_masks:
        steps = [(f, f | block) for f in fixed_masks for block in _split(~f & (1 << 64) - 1, bits + 1)]
        finer = spark.createDataFrame([(_signed(f), _signed(g)) for f, g in steps], "fixed long, next long")
        rows = (open_rows.join(F.broadcast(finer), "fixed")
                .select("print", F.col("next").alias("fixed"), F.col("print").bitwiseAND(F.col("next")).alias("value")))
        free_bits = 64 - min(g.bit_count() for _, g in steps)
        crowded = rows.groupBy("fixed", "value").count().filter(F.col("count") > bucket).select("fixed", "value")
        fixed_masks = []
        if 1 << free_bits > bucket and not (crowded := crowded.checkpoint()).isEmpty():
            fixed_masks = [g for _, g in steps]
            open_rows = rows.join(crowded, ["fixed", "value"], "left_semi").select("print", "fixed").checkpoint()
            rows = rows.join(crowded, ["fixed", "value"], "left_anti")
        found = found.unionByName(
            rows.groupBy("fixed", F.pmod(F.xxhash64("value"), F.lit(buckets)).alias("bucket")).applyInPandas(link, schema))
    return found


def group_fingerprints(prints: DataFrame, bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """Add ``root``, the smallest fingerprint of its group, to every row of ``prints``; its ``print`` values are distinct."""
    roots = connected_components(link_fingerprints(prints, bits, bucket))
    return prints.join(roots, prints["print"] == roots["node"], "left").select(*prints.columns, F.coalesce("root", "print").alias("root"))


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS,
                          bucket: int = BUCKET) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` to every row of ``docs``; ``text`` is left out.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the row's own included.
    Null, empty and blank texts have fingerprint zero and are linked like any other. Repeated rows
    share a group; null ids never name one. Columns of the added names are replaced.
    """
    rows = docs.withColumn("_print", fingerprint(F.col("text"), shingle_words))
    rows = without(rows, "text", "fingerprint", "component_id").checkpoint()
    prints = rows.groupBy(F.col("_print").alias("print")).agg(F.min("doc_id").alias("first"))
    placed = group_fingerprints(prints, bits, bucket)
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(names, "root").select(F.col("print").alias("_print"), "component_id")
    return (rows.join(groups, "_print").withColumn("fingerprint", F.lower(F.lpad(F.hex("_print"), 16, "0")))
            .select(*[c for c in rows.columns if c != "_print"], "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Exactly one row of each near-duplicate group, the one with the smallest id, with its own columns.

    Rows without an id come last, and a hash of the text decides between texts that share an id or have none.
    Ids needn't be unique: a row is told by its id and its text, and of rows that repeat both, one stays.
    """
    rows = with_text_key(docs.select("doc_id", "text")).withColumn("print", fingerprint(F.col("text"), shingle_words))
    rows = rows.groupBy("print", "doc_id", *KEY).count().checkpoint()
    prints = rows.groupBy("print").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *KEY, "count")).alias("first"))
    stay = group_fingerprints(prints, bits).groupBy("root").agg(F.min("first").alias("first")).select("first.*").checkpoint()
    keyed = with_text_key(docs)

    def matching(chosen: DataFrame) -> DataFrame:
        same = keyed["doc_id"].eqNullSafe(chosen["doc_id"])
        for key in KEY:
            same &= keyed[key] == chosen[key]
        return keyed.join(chosen, same, "left_semi")

    single = matching(stay.filter("count = 1")).drop(*KEY)
    repeated = stay.filter("count > 1")
    if repeated.isEmpty():
        return single
    return single.unionByName(matching(repeated).dropDuplicates(["doc_id", *KEY]).drop(*KEY))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    return group_near_duplicates(read_corpus(spark, folder, "documents").select("doc_id", "text"))
