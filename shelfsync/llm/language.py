"""Tell the language of texts with unigram models over the pieces of a fixed public vocabulary.

A language gives every piece a probability. A text can be cut into pieces in many ways, and its
probability is the sum over all of them; the forward algorithm computes that sum without listing them.
Training counts each piece as often as it is expected in all segmentations of the sample texts, and
repeats that a few times with the probabilities so found.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.llm.common import read_corpus, release_memory, without
from shelfsync.llm.lattice import Lattice, Vocabulary

UNKNOWN = "und"
#: Documents of each language that the models are fitted on.
SAMPLE = 400
ROUNDS = 4
#: Expected count that every piece starts with in every language.
PRIOR = 0.1
#: Texts are scored in portions of about so many characters.
PORTION = 500_000
MODEL = "piece_bpe_32k.model"


@dataclass
class LanguageModels:
    """``scores[piece, language]`` are log probabilities."""

    languages: list[str]
    scores: np.ndarray
    vocabulary: Vocabulary

    def log_likelihoods(self, texts: list[str | None]) -> np.ndarray:
        """Of each text (rows) in each language (columns), over all segmentations."""
        lattice = Lattice(texts, self.vocabulary)
        units = lattice.rest(self.scores[lattice.piece])[lattice.first]
        return np.stack([np.bincount(lattice.text, units[lattice.unit, i], len(texts)) for i in range(len(self.languages))], axis=1)


def fit(texts: list[str], languages: list[str], vocabulary: Vocabulary, rounds: int = ROUNDS) -> LanguageModels:
    """Expectation maximisation of each language's piece probabilities over its texts."""
    names = sorted(set(languages))
    scores = np.zeros((vocabulary.size, len(names)))
    for i, name in enumerate(names):
        lattice = Lattice([t for t, own in zip(texts, languages) if own == name], vocabulary)
        often = np.repeat(np.bincount(lattice.unit, minlength=len(lattice.first)), lattice.last - lattice.first + 1)[lattice.start]
        unit_start = np.repeat(lattice.first, lattice.last - lattice.first + 1)[lattice.start]
        score = np.full((len(lattice.piece), 1), -np.log(vocabulary.size))
        for _ in range(rounds):
            rest, so_far = lattice.rest(score), lattice.so_far(score)
            expected = often * np.exp(so_far[lattice.start] + score + rest[lattice.end] - rest[unit_start])[:, 0]
            counts = np.bincount(lattice.piece, expected, vocabulary.size) + PRIOR
            scores[:, i] = np.log(counts / counts.sum())
            score = scores[lattice.piece, i:i + 1]
    return LanguageModels(names, scores, vocabulary)


def portions(texts: Iterable[str | None], size: int = PORTION) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``size`` characters."""
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text or "")
        if chars >= size:
            yield part
            part, chars = [], 0
    if part:
        yield part


def predict(text: Column, models: LanguageModels) -> Column:
    """``struct<lang_pred, score>`` with the likeliest language and its share of the likelihood."""
    @F.pandas_udf("lang_pred string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for part in portions(texts):
                found.append(models.log_likelihoods(part))
                release_memory()
            logs = np.concatenate(found) if found else np.zeros((0, len(models.languages)))
            top = logs.argmax(axis=1)
            share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"lang_pred": np.array(models.languages, dtype=object)[top], "score": share})

    return best(text)


def train(labelled: DataFrame, vocabulary_file: str, sample: int = SAMPLE) -> LanguageModels | None:
    """Fit the models on up to ``sample`` documents of each ``lang``, picked by a hash of their text.

    Rows without text or language teach nothing; if no row is left, there are no models.
    """
    usable = labelled.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("pick"))
    # The top ten bits of the hash cut each language into ranges. Their counts tell which ranges the sample lies in,
    # and only those are ranked.
    picks = usable.select("lang", "pick", F.shiftright("pick", 54).alias("range")).distinct().checkpoint()
    before = F.sum("count").over(Window.partitionBy("lang").orderBy("range")) - F.col("count")
    ranges = picks.groupBy("lang", "range").count().withColumn("before", before).filter(F.col("before") < sample)
    order = Window.partitionBy("lang").orderBy("pick")
    picks = (picks.join(F.broadcast(ranges.select("lang", "range")), ["lang", "range"], "left_semi")
             .withColumn("at", F.row_number().over(order)).filter(F.col("at") <= sample))
    rows = usable.join(F.broadcast(picks), ["lang", "pick"], "left_semi").dropDuplicates(["lang", "pick"]).collect()
    if not rows:
        return None
    return fit([r["text"] for r in rows], [r["lang"] for r in rows], Vocabulary(vocabulary_file))


def identify_language(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``; columns so named are replaced.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there are no
    models. Repeated rows get equal results; an empty table stays empty.
    """
    rows = without(docs, "lang_pred", "score")
    found = predict(F.col("text"), models) if models else F.lit(None).cast("struct<lang_pred:string,score:double>")
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(models is not None)
    rows = rows.withColumn("_found", found)
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != "_found"],
                       F.when(readable, F.col("_found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                       F.when(readable, F.col("_found.score")).otherwise(0.0).alias("score"))


def keep_identified(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The rows of ``docs`` that get a language, with their own columns.

    The score plays no part: it is low for short texts in any language, and near 1 for long ones even in
    a language without a model.
    """
    found = identify_language(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"), models)
    return found.filter(F.col("lang_pred") != UNKNOWN).select("row.*")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept for measuring: the CRC of its id falls on ``part`` of ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from models fitted on three quarters of them."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(4, 2))
    models = train(docs.filter("not held_out"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return identify_language(docs, models).select("doc_id", "held_out", "lang_pred", "score")
