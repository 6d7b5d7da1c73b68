"""Encode texts as pieces of a public SentencePiece vocabulary, in several sampled ways at once, and decode them.

Every segmentation of a text has a probability. Give each one's log probability its own Gumbel noise: the
k highest are k distinct samples, drawn without replacement. There are far too many to list, so the search
is best-first over sets of them. A set fixes the first pieces and excludes some next ones. Its best
perturbed value can be drawn directly, given that it stays below the set it was split from. The best set
yields its best segmentation and splits into the sets that leave that one's path at each piece.

All randomness is a hash of the row's seed and the place in the search, so a row gets the same samples in
every run, on any machine and beside any other rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsync.llm.common import read_corpus, release_memory, without
from shelfsync.llm.language import MODEL, portions
from shelfsync.llm.lattice import Lattice, Vocabulary

SAMPLES = 2
#: Piece scores are ``-SHARPNESS * log(rank + FLATNESS)``: frequent pieces come first in the vocabulary.
SHARPNESS, FLATNESS = 1.0, 50.0
PORTION = 500_000


class Sample(NamedTuple):
    ids: np.ndarray
    log_prob: float
    inclusion: float


def piece_scores(vocabulary: Vocabulary) -> np.ndarray:
    """Log weights by rank in the vocabulary; single bytes without a piece come last."""
    rank = np.arange(vocabulary.size, dtype=float)
    rank[vocabulary.fallback] = vocabulary.size
    return -SHARPNESS * np.log(rank + FLATNESS)


def uniform(seed: np.ndarray, *steps: np.ndarray | int) -> np.ndarray:
    """Numbers between 0 and 1, a fixed function of the seed and the steps."""
    x = seed.astype(np.uint64)
    for step in steps:
        x = x + np.asarray(step).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return ((x >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def gumbel_below(log_mass: np.ndarray, limit: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """The highest perturbed value of a set with this log mass, given that it is below ``limit``."""
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(np.isneginf(log_mass), -np.inf, log_mass - np.log(np.exp(log_mass - limit) - np.log(noise)))


class Sampler:
    """Draws segmentations of a list of texts from one lattice."""

    def __init__(self, texts: list[str | None], scores: np.ndarray, vocabulary: Vocabulary):
        self.lattice = at = Lattice(texts, vocabulary)
        score = scores[at.piece]
        rest = at.rest(score)
        share = score + rest[at.end] - rest[at.start]
        chance = np.exp(share)
        likely_first = np.argsort(at.start - chance / 2)
        self.start, self.end, self.piece = at.start[likely_first], at.end[likely_first], at.piece[likely_first]
        self.log_share = share[likely_first]  # of each edge among those from its place
        self.head = np.concatenate([[0], np.cumsum(np.bincount(self.start, minlength=len(at.left)))])  # the first edge from each place
        sums = np.cumsum(chance[likely_first])
        self.upto = sums - np.concatenate([[0.0], sums])[self.head[self.start]]
        self.upto[self.head[1:][np.diff(self.head) > 0] - 1] = 2.0
        self.units = np.searchsorted(at.text, np.arange(len(texts) + 1))

    def log_others(self, edges: np.ndarray) -> np.ndarray:
        """The log share of all other edges from the same place."""
        place = self.start[edges]
        others = np.log(np.maximum(-np.expm1(self.log_share[edges]), 1e-300))
        return np.where(self.head[place + 1] - self.head[place] == 1, -np.inf, others)

    def walk(self, places: np.ndarray, seeds: np.ndarray, round_: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample a way from each place to its unit's end: the edges in order, and how many each place got."""
        active, at, steps = np.arange(len(places)), places, []
        counts = np.zeros(len(places), dtype=np.int64)
        while len(active):
            edge, wanted = self.head[at], uniform(seeds[active], round_ << 32 | len(steps))
            later = np.flatnonzero(wanted > self.upto[edge])
            while len(later):
                edge[later] += 1
                later = later[wanted[later] > self.upto[edge[later]]]
            steps.append((active, edge))
            counts[active] += 1
            at = self.end[edge]
            on = self.lattice.left[at] > 0
            active, at = active[on], at[on]
        first, edges = np.cumsum(counts) - counts, np.zeros(int(counts.sum()), dtype=np.int64)
        for step, (active, edge) in enumerate(steps):
            edges[first[active] + step] = edge
        return edges, counts


class Path:
    """An emitted segmentation, and the sets of segmentations that leave it at one of its edges.

    ``best`` holds the sets' best perturbed values as far as they have been drawn. They are drawn in
    portions: ``bound`` is what no set further on can exceed, so most of a long path is never looked at.
    """

    STEP = 512
    MOST_NOISE = 37.0  # -log(-log(u)) of the largest u below 1

    def __init__(self, sampler: Sampler, seed: np.ndarray, edges: np.ndarray, units: np.ndarray, value: float, since: int):
        self.sampler, self.seed, self.edges, self.units, self.value = sampler, seed, edges, units, value
        self.before = np.concatenate([[0.0], np.cumsum(sampler.log_share[edges])])
        self.best = np.full(since, -np.inf)  # sets that leave before ``since`` belong to an earlier path
        self.excluded: dict[int, list[int]] = {}

    @property
    def bound(self) -> float:
        return self.before[len(self.best)] + self.MOST_NOISE if len(self.best) < len(self.edges) else -np.inf

    def top(self) -> tuple[float, int]:
        """The best set's value, and at which edge it leaves the path."""
        while (best := self.best.max(initial=-np.inf)) < self.bound:
            Path.draw([self])
        return float(best), int(self.best.argmax()) if len(self.best) else 0

    @staticmethod
    def draw(paths: list[Path]) -> None:
        """Draw the next portion of values of each path, all in one go."""
        since = [len(p.best) for p in paths]
        upto = [min(a + Path.STEP, len(p.edges)) for a, p in zip(since, paths)]
        size = np.subtract(upto, since)
        if not size.any():
            return
        seeds, values = np.repeat(np.concatenate([p.seed for p in paths]), size), np.repeat([p.value for p in paths], size)
        edges, before = [np.concatenate([x[a:b] for x, a, b in zip(all_, since, upto)])
                         for all_ in ([p.edges for p in paths], [p.before for p in paths])]
        part = np.arange(len(edges)) + np.repeat(since - np.cumsum(size) + size, size)
        best = gumbel_below(before + paths[0].sampler.log_others(edges), values, uniform(seeds, part))
        for path, drawn in zip(paths, np.split(best, np.cumsum(size)[:-1])):
            path.best = np.concatenate([path.best, drawn])

    def leave(self, at: int, value: float) -> int:
        """Pick the edge by which the best segmentation of a set leaves the path, and take it out of the set."""
        s = self.sampler
        place = s.start[self.edges[at]]
        gone = self.excluded.setdefault(at, [int(self.edges[at])])
        left = np.setdiff1d(np.arange(s.head[place], s.head[place + 1]), gone)
        share = np.cumsum(np.exp(s.log_share[left] - s.log_share[left].max()))
        pick, again = uniform(np.repeat(self.seed, 2), at, len(gone), np.arange(2))
        edge = int(left[min(np.searchsorted(share, pick * share[-1]), len(left) - 1)])
        gone.append(edge)
        rest = left[left != edge]
        mass = self.before[at] + np.logaddexp.reduce(s.log_share[rest]) if len(rest) else -np.inf
        self.best[at] = gumbel_below(np.array(mass), np.array(value), np.array(again))
        return edge


def sample_segmentations(texts: list[str | None], seeds: np.ndarray, k: int, scores: np.ndarray, vocabulary: Vocabulary) -> list[list[Sample]]:
    """Up to ``k`` distinct segmentations of each text, best perturbed value first.

    ``inclusion`` is the probability that a segmentation is among the samples, given the best value left out.
    """
    s = Sampler(texts, scores, vocabulary)
    at = s.lattice
    seeds = seeds.astype(np.uint64)
    number = np.arange(len(at.unit)) - s.units[at.text]
    of_units = (uniform(seeds[at.text], number) * (1 << 62)).astype(np.uint64)
    of_paths = lambda i, n: (uniform(seeds[i:i + 1], -1 - n) * (1 << 62)).astype(np.uint64)

    edges, counts = s.walk(at.first[at.unit], of_units, 0)
    unit_of_edge = np.repeat(np.arange(len(at.unit)), counts)
    bounds = np.searchsorted(unit_of_edge, s.units)
    highest = -np.log(-np.log(uniform(seeds, -1)))  # the best perturbed value of all segmentations
    found = [[Path(s, of_paths(i, 1), edges[a:b], unit_of_edge[a:b], highest[i], 0)]
             for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]

    Path.draw([paths[-1] for paths in found])

    for round_ in range(1, k):
        going, starts, units = [], [], []
        for i, paths in enumerate(found):
            (value, leave), path = max(((p.top(), p) for p in paths), key=lambda x: x[0][0])
            if value == -np.inf:
                continue
            edge, unit = path.leave(leave, value), path.units[leave]
            later = np.arange(unit + 1, s.units[i + 1])
            inside = at.left[s.end[edge]] > 0
            starts.append(np.concatenate([[s.end[edge]] if inside else [], at.first[at.unit[later]]]).astype(np.int64))
            units.append(np.concatenate([[unit] if inside else [], later]).astype(np.int64))
            going.append((i, value, path, leave, edge, unit))
        if not going:
            break
        flat = np.concatenate(units)
        edges, counts = s.walk(np.concatenate(starts), of_units[flat], round_)
        unit_of_edge = np.repeat(flat, counts)
        bounds = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum([len(u) for u in units])])]
        for (i, value, path, leave, edge, unit), a, b in zip(going, bounds[:-1], bounds[1:]):
            found[i].append(Path(s, of_paths(i, 1 + round_), np.concatenate([path.edges[:leave], [edge], edges[a:b]]),
                                 np.concatenate([path.units[:leave], [unit], unit_of_edge[a:b]]), value, leave + 1))
        Path.draw([found[i][-1] for i, *_ in going])

    out = []
    for paths in found:
        left_out = max(p.top()[0] for p in paths)
        with np.errstate(over="ignore"):
            out.append([Sample(s.piece[p.edges], float(p.before[-1]), float(-np.expm1(-np.exp(p.before[-1] - left_out)))) for p in paths])
    return out


def decode(ids, vocabulary: Vocabulary) -> str:
    """The text that a sequence of piece ids spells, without the space that encoding put in front."""
    return b"".join([vocabulary.pieces[int(i)] for i in ids])[1:].decode()


def _spell(ids: pa.ListArray, vocabulary: Vocabulary) -> list[bytes | None]:
    """The bytes that each list of piece ids spells, the space in front included."""
    spelled = vocabulary.spelled.take(ids.values)
    joined = pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), spelled), pa.scalar(b"", pa.large_binary()))
    return [text if known else None for text, known in zip(joined.to_pylist(), ids.is_valid().to_pylist())]


def encode_documents(docs: DataFrame, vocabulary_file: str, k: int = SAMPLES, seed: int = 0, digest: bool = False) -> DataFrame:
    """Up to ``k`` distinct sampled segmentations of every row's whole ``text``, one row each.

    Adds ``sample`` (from 0), ``pieces`` (ids), ``log_prob`` and ``inclusion``; ``text`` and columns so named are
    left out. A null or empty text has one segmentation, without pieces; short texts may have fewer than ``k``.
    Rows are seeded by ``doc_id`` and ``seed``: repeated rows get equal samples, and so do equal texts
    without an id. With ``digest``, every sample is decoded again and ``text_sha256`` is the SHA-256 of what it spells.
    """
    vocabulary = Vocabulary(vocabulary_file)
    scores = piece_scores(vocabulary)

    rows = without(docs, "sample", "pieces", "log_prob", "inclusion", "text_sha256", "_seed").withColumn("_seed", F.xxhash64("doc_id", F.lit(seed)))
    kept = [c for c in rows.columns if c not in ("text", "_seed")]

    def encode_part(batch: pa.RecordBatch, texts: list[str | None], at: int) -> pa.RecordBatch:
        seeds = batch.column("_seed").to_numpy()[at:at + len(texts)]
        found = sample_segmentations(texts, seeds, k, scores, vocabulary)
        flat = [s for samples in found for s in samples]
        row = pa.array(np.repeat(np.arange(at, at + len(texts)), [len(samples) for samples in found]))
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(s.ids) for s in flat]), pa.int32()),
                                       pa.array(np.concatenate([s.ids for s in flat]), pa.int32()))
        sample = pa.array([i for samples in found for i in range(len(samples))], pa.int32())
        columns = [*[batch.column(c).take(row) for c in kept], sample, ids, pa.array([s.log_prob for s in flat]),
                   pa.array([s.inclusion for s in flat])]
        if digest:
            columns.append(pa.array([hashlib.sha256(text[1:]).hexdigest() for text in _spell(ids, vocabulary)], pa.string()))
        return pa.RecordBatch.from_arrays(columns, schema.names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in portions((t.as_py() for t in batch.column("text")), PORTION):
                yield encode_part(batch, texts, at)
                at += len(texts)
                release_memory()

    schema = T.StructType([*[rows.schema[c] for c in kept], T.StructField("sample", T.IntegerType()),
                           T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("log_prob", T.DoubleType()),
                           T.StructField("inclusion", T.DoubleType()), *[T.StructField("text_sha256", T.StringType())] * digest])
    return rows.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add the ``text`` that ``pieces`` spells to every row; a column so named is replaced. Null pieces spell null."""
    vocabulary = Vocabulary(vocabulary_file)
    rows = without(encoded, "text")

    def decode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _spell(batch.column(batch.schema.get_field_index("pieces")), vocabulary)
            text = pa.array([None if t is None else t[1:].decode() for t in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "text"])
            release_memory()

    return rows.mapInArrow(decode_all, T.StructType([*rows.schema, T.StructField("text", T.StringType())]))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document, each with a digest of the text that it decodes to."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return encode_documents(docs, vocabulary_file, digest=True)
