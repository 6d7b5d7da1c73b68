"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted to all vectors, in rounds: tasks assign parts to entries and add them up, and only
these sums, one row per entry, reach the driver. The nearest entry is found by an equal-average search. Entries are
sorted by the sum of their components. By the Cauchy-Schwarz inequality, the squared difference of two sums, divided
by the number of components, is at most the squared distance. So the search starts at the entries whose sums are closest to the
part's own and moves outwards until that bound exceeds the best distance on both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.common import read_corpus

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Components beyond this, after scaling, would overflow 64-bit distances.
LARGEST = 1 << 24


def nearest(entries: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each part's nearest entry (ties: the lower) and its squared distance; all whole numbers."""
    width = entries.shape[1]
    sums, wanted = entries.sum(axis=1), parts.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    entries, sums = entries[order], sums[order]
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(entries))
    middle = np.searchsorted(sums, wanted)
    sides = [(1, np.arange(len(parts)), middle), (-1, np.arange(len(parts)), middle - 1)]
    while sides:
        going = []
        for step, asked, at in sides:
            inside = (at >= 0) & (at < len(entries))
            asked, at = asked[inside], at[inside]
            gap = sums[at] - wanted[asked]
            near = -(-gap * gap // width) <= best[asked]  # only a bound strictly beyond the best distance ends a side
            asked, at = asked[near], at[near]
            apart = ((entries[at] - parts[asked]) ** 2).sum(axis=1)
            index = order[at]
            better = (apart < best[asked]) | ((apart == best[asked]) & (index < found[asked]))
            best[asked[better]], found[asked[better]] = apart[better], index[better]
            if len(asked):
                going.append((step, asked, at + step))
        sides = going
    return found, best


def _vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(batch), width)


def _bounds(width: int, parts: int) -> list[tuple[int, int]]:
    """Where each part starts and ends; the first parts are one longer if the width can't be divided evenly."""
    ends = np.cumsum([len(p) for p in np.array_split(np.arange(width), parts)]).tolist()
    return list(zip([0, *ends], ends))


def usable_vectors(df: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """``df`` with ``vector`` as whole numbers ``floor(scale * x)``, without the rows that can't be compressed.

    These are rows whose vector is null, empty, holds a null or non-finite component or one beyond 2^24 after scaling, or
    has another length than most.
    """
    whole = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(scale * x.cast("double")))
    fits = F.forall(F.col(f"`{vector}`"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(scale * x.cast("double")) < LARGEST))
    kept = df.filter(F.coalesce(fits & (F.size(f"`{vector}`") > 0), F.lit(False)))
    width = kept.groupBy(F.size(f"`{vector}`").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return kept.filter(F.size(f"`{vector}`") == (width["width"] if width else 0)).withColumn(vector, whole)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part from ``vectors`` (``vec_id``, ``vector`` of whole numbers), an array of entries each.

    A codebook starts as the parts of the vectors with the smallest ids (equal ids: the smallest vector first). Each round
    replaces every entry by the rounded-down mean of the parts nearest to it; entries without any stay.
    """
    first = np.array([r["vector"] for r in vectors.orderBy("vec_id", "vector").limit(entries).collect()], dtype=np.int64)
    if not len(first):
        return []
    width = first.shape[1]
    bounds = _bounds(width, parts)
    books = [first[:, a:b] for a, b in bounds]

    def sums_with(books: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros((len(b), b.shape[1] + 1), dtype=np.int64) for b in books]  # the last column counts
            for batch in batches:
                rows = _vectors(batch, width)
                for total, book, (a, b) in zip(totals, books, bounds):
                    chosen, _ = nearest(book, rows[:, a:b])
                    np.add.at(total, chosen, np.hstack([rows[:, a:b], np.ones((len(rows), 1), dtype=np.int64)]))
            for part, total in enumerate(totals):
                entry, place = np.nonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(entry), part)), pa.array(entry), pa.array(place),
                                                  pa.array(total[entry, place])], ["part", "entry", "place", "total"])
        return add_up

    for _ in range(rounds):
        added = vectors.select("vector").mapInArrow(sums_with(books), "part long, entry long, place long, total long")
        sums = [np.zeros((len(b), b.shape[1] + 1), dtype=np.int64) for b in books]
        for r in added.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
            sums[r["part"]][r["entry"], r["place"]] = r["total"]
        books = [np.where(s[:, -1:] > 0, s[:, :-1] // np.maximum(s[:, -1:], 1), book) for s, book in zip(sums, books)]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vectors`` with ``code`` (two hex digits for each part) and ``error``, the summed squared distances, for ``vector``."""
    others = [c for c in vectors.columns if c.lower() not in ("vector", "code", "error")]
    schema = vectors.select(*[F.col(f"`{c}`") for c in others]).schema.add("code", "string").add("error", "long")
    bounds = _bounds(sum(b.shape[1] for b in books), len(books)) if books else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _vectors(batch, bounds[-1][1])
            found = [nearest(book, rows[:, a:b]) for book, (a, b) in zip(books, bounds)]
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            codes = pa.array([row.tobytes().hex() for row in digits], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], codes, pa.array(sum(e for _, e in found))],
                                             [*others, "code", "error"])

    return vectors.select(*[F.col(f"`{c}`") for c in others], "vector").mapInArrow(encode, schema)


def codebooks_digest(books: list[np.ndarray]) -> str:
    """The SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, the error of all embeddings with its label, and a digest of the codebooks."""
    given = read_corpus(spark, folder, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    vectors = usable_vectors(given, "vector")
    books = fit_codebooks(vectors)
    coded = encode_vectors(vectors, books).checkpoint()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
