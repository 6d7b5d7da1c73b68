"""A convolutional text classifier for toxic documents, trained in numpy.

Words and their first letters are each hashed twice into small embedding tables: an unseen word can't pass
for a known one by chance, but an unseen form of a known stem is recognised.
Filters of several widths slide over the whole text, and each filter keeps its strongest response:
one insult in a long document counts as much as in a short one. Scores are shifted so that 0.5 is the best
threshold for the language that the text is written in, which a word table tells from the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.common import read_corpus, release_memory, without
from shelfsync.llm.language import held_out, portions
from shelfsync.llm.lattice import range_hashes

#: The classifier is fitted on up to this many labelled documents of each class.
SAMPLE = 1_000
BUCKETS, DIMENSIONS, WIDTHS, FILTERS = 1 << 16, 4, (1, 2, 3), 8
STEM_BYTES = 5
EPOCHS, BATCH, RATE = 12, 32, 0.02
LETTERS = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])


class Words:
    """The words of ``texts``: their ``buckets`` in each embedding table, and where each text's words start."""

    TABLES = 4

    def __init__(self, texts: list[str | None]):
        encoded = [(t or "").lower().encode() + b" " for t in texts]
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        letter = np.concatenate([[False], LETTERS[data]])
        starts, ends = np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(letter[:-1] & ~letter[1:])
        self.buckets = []
        for stop in (ends, np.minimum(ends, starts + STEM_BYTES)):
            hashes = range_hashes(data, starts, stop)
            hashes ^= hashes >> np.uint64(29)
            hashes *= np.uint64(0xBF58476D1CE4E5B9)
            self.buckets += [(hashes >> np.uint64(48)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.int64) % BUCKETS]
        self.bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) for t in encoded]))


@dataclass
class ToxicityModel:
    tables: list[np.ndarray]   # of embeddings, one for each hash
    filters: list[np.ndarray]  # of each width: width x embedding x filters
    shifts: list[np.ndarray]   # of each width, by filter
    weights: np.ndarray
    bias: float
    languages: np.ndarray      # word bucket x language log shares
    thresholds: np.ndarray     # the logit that separates the classes best, by language

    def responses(self, words: Words, start: int, end: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Embedded words of a range, padded at its end, and each width's filter responses."""
        x = np.zeros((end - start + max(WIDTHS) - 1, Words.TABLES * DIMENSIONS), dtype=np.float32)
        for i, (table, buckets) in enumerate(zip(self.tables, words.buckets)):
            x[:end - start, i * DIMENSIONS:(i + 1) * DIMENSIONS] = table[buckets[start:end]]
        n = end - start
        return x, [sum(x[j:j + n] @ w[j] for j in range(len(w))) + b for w, b in zip(self.filters, self.shifts)]

    def logits(self, words: Words) -> np.ndarray:
        out = np.full(len(words.bounds) - 1, self.bias)
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            if b > a:
                pooled = np.concatenate([r.max(axis=0) for r in self.responses(words, a, b)[1]])
                out[i] += np.maximum(pooled, 0) @ self.weights
        return out

    def language(self, words: Words) -> np.ndarray:
        sums = np.concatenate([np.zeros((1, self.languages.shape[1])), np.cumsum(self.languages[words.buckets[0]], axis=0, dtype=float)])
        return (sums[words.bounds[1:]] - sums[words.bounds[:-1]]).argmax(axis=1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        words = Words(texts)
        return 1 / (1 + np.exp(-np.clip(self.logits(words) - self.thresholds[self.language(words)], -30, 30)))


def fit(texts: list[str], toxic: np.ndarray, languages: list[str], rate: float, seed: int = 7) -> ToxicityModel:
    """Train on four fifths of the texts by stochastic gradients, and set the thresholds on the rest.

    ``rate`` is the share of toxic texts outside the sample, which may hold more of them.
    """
    rng = np.random.default_rng(seed)
    words, size = Words(texts), Words.TABLES * DIMENSIONS
    names = sorted(set(languages))
    own = np.array([names.index(x) for x in languages])
    word_language = np.repeat(own, np.diff(words.bounds))
    shares = np.stack([np.bincount(words.buckets[0][word_language == i], minlength=BUCKETS) for i in range(len(names))], axis=1) + 0.1
    shares = np.log(shares / shares.sum(axis=0)).astype(np.float32)
    normal = lambda *shape, scale: (rng.normal(size=shape) * scale).astype(np.float32)
    model = ToxicityModel([normal(BUCKETS, DIMENSIONS, scale=0.1) for _ in range(Words.TABLES)], [normal(w, size, FILTERS, scale=0.3) for w in WIDTHS],
                          [np.zeros(FILTERS, np.float32) for _ in WIDTHS], normal(FILTERS * len(WIDTHS), scale=0.3), 0.0,
                          shares, np.zeros(len(names)))
    order = rng.permutation(len(texts))
    learn, check = order[len(texts) // 5:], order[:len(texts) // 5]
    for table, buckets in zip(model.tables, words.buckets):
        table[:, 0] = _contrast(words, buckets, learn, toxic)
    for w in model.filters:
        w[:, ::DIMENSIONS] = np.abs(w[:, ::DIMENSIONS])
    model.weights = np.abs(model.weights)
    weight = np.where(toxic > 0, 0.5 / max(toxic.mean(), 1e-3), 0.5 / max(1 - toxic.mean(), 1e-3))
    seen = [np.full(t.shape, 1e-6, np.float32) for t in (*model.tables, *model.filters, *model.shifts, model.weights)]

    def step(i: int, table: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        seen[i][rows] += gradient**2
        table[rows] -= RATE * gradient / np.sqrt(seen[i][rows])

    for _ in range(EPOCHS):
        rng.shuffle(learn)
        for batch in np.array_split(learn, -(-len(learn) // BATCH)):
            rows = [[], []]
            by_filter, by_shift = [np.zeros_like(w) for w in model.filters], [np.zeros_like(b) for b in model.shifts]
            by_weight, by_bias = np.zeros_like(model.weights), 0.0
            for d in batch:
                a, b = words.bounds[d], words.bounds[d + 1]
                if a == b:
                    continue
                x, responses = model.responses(words, a, b)
                at = [r.argmax(axis=0) for r in responses]
                pooled = np.maximum(np.concatenate([r[p, np.arange(FILTERS)] for r, p in zip(responses, at)]), 0)
                error = (1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.bias, -30, 30))) - toxic[d]) * weight[d] / len(batch)
                by_weight += error * pooled
                by_bias += error
                back = error * model.weights * (pooled > 0)
                for k, (w, places) in enumerate(zip(model.filters, at)):
                    g = back[k * FILTERS:(k + 1) * FILTERS]
                    by_shift[k] += g
                    for j in range(len(w)):
                        by_filter[k][j] += x[places + j].T * g
                        inside = (places + j < b - a) & (g != 0)
                        rows[0].append(a + places[inside] + j)
                        rows[1].append((w[j] * g).T[inside])
            if rows[0]:
                where, gradient = np.concatenate(rows[0]), np.concatenate(rows[1])
                for i, buckets in enumerate(words.buckets):
                    known, position = np.unique(buckets[where], return_inverse=True)
                    total = np.zeros((len(known), DIMENSIONS), np.float32)
                    np.add.at(total, position, gradient[:, i * DIMENSIONS:(i + 1) * DIMENSIONS])
                    step(i, model.tables[i], total, known)
            for i, (table, gradient) in enumerate(zip([*model.filters, *model.shifts, model.weights], [*by_filter, *by_shift, by_weight]), Words.TABLES):
                step(i, table, gradient)
            model.bias -= RATE * float(by_bias)

    logits = model.logits(words)
    common = _threshold(logits[check], toxic[check], rate)
    for i in range(len(names)):
        mine = check[own[check] == i]
        model.thresholds[i] = _threshold(logits[mine], toxic[mine], rate) if 5 <= toxic[mine].sum() <= len(mine) - 5 else common
    return model


def _contrast(words: Words, buckets: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How much likelier each bucket's words occur in toxic texts, as log odds shrunk for rare words. Embeddings start from it."""
    counts = np.zeros((2, BUCKETS))
    for d in texts:
        counts[int(toxic[d]), np.unique(buckets[words.bounds[d]:words.bounds[d + 1]])] += 1
    clean, bad = counts
    sizes = np.bincount(toxic[texts].astype(int), minlength=2)
    odds = np.log((bad + 0.5) / (sizes[1] + 1)) - np.log((clean + 0.5) / (sizes[0] + 1))
    return (odds * (clean + bad) / (clean + bad + 5)).astype(np.float32)


def _threshold(logits: np.ndarray, toxic: np.ndarray, rate: float) -> float:
    """The middle of the gap between neighbouring logits with the fewest errors where ``rate`` of all texts are toxic."""
    if not len(logits):
        return 0.0
    order = np.argsort(logits)
    x, missed = logits[order], toxic[order] * rate / max(toxic.mean(), 1e-9)
    alarms = (1 - toxic[order]) * (1 - rate) / max(1 - toxic.mean(), 1e-9)
    wrong = np.concatenate([[0], np.cumsum(missed)]) + np.concatenate([np.cumsum(alarms[::-1])[::-1], [0]])
    edges = np.concatenate([[x[0] - 1], x, [x[-1] + 1]])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    widest = best[np.argmax(np.diff(edges)[best])]
    return float((edges[widest] + edges[widest + 1]) / 2)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *[model.scores(part) for part in portions(texts)]]))
            release_memory()

    return score(text)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """Fit the classifier on up to ``sample`` labelled documents of each class, picked by a hash of their id.

    Rows without id, text or label teach nothing. Without examples of both classes there is no model.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["doc_id"])
    picks = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)]
    rows = (docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).filter("text is not null")
            .join(F.broadcast(picks[0].union(picks[1])), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    toxic = np.array([r["toxic"] for r in rows], dtype=float)
    if len(set(toxic.tolist())) < 2:
        return None
    return fit([r["text"] for r in rows], toxic, [r["lang"] for r in rows], known.agg(F.avg((F.col("toxic") > 0).cast("int"))).first()[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to every row; columns so named are replaced.

    The score depends on the text alone. A null or empty text scores like one without any telling word;
    without a model every score is 0. Repeated rows get equal scores; an empty table stays empty.
    """
    rows = without(docs, "score", "predicted")
    rows = rows.withColumn("score", toxicity(F.col("text"), model) if model else F.lit(0.0))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a classifier fitted on the labels of four fifths of them."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(5, 0))
    labels = read_corpus(spark, folder, "labels").filter(~held_out(5, 0))
    model = train(docs.filter("not held_out"), labels)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")
