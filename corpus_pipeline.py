"""Turn raw documents into token ids for language-model training.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written before the next stage reads
it. All but the last return documents with their own columns; ``folder`` holds the benchmark table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfsync.llm import contamination, language, near_duplicates, repeats, segmentation
from shelfsync.llm.common import read_corpus
from shelfsync.sources.checkpoints import Scratch


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that get a language, however short; texts without letters go."""
    models = language.train(docs.filter(~language.held_out(4, 2)), os.path.join(os.environ["TOKENIZER_DIR"], language.MODEL))
    return language.keep_identified(docs, models)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    return repeats.drop_repeats(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no evaluation benchmark has leaked into."""
    return contamination.drop_contaminated(docs, read_corpus(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled segmentations of every document."""
    return segmentation.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL))


STAGES = [
    ("known_languages", known_languages),
    ("distinct_documents", distinct_documents),
    ("without_repeats", without_repeats),
    ("without_benchmarks", without_benchmarks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``. Each result is written to the shared checkpoint folder until the next one is."""
    docs, before = read_corpus(spark, folder, "documents"), None
    for name, stage in STAGES:
        written = Scratch(spark)
        docs = written.write(stage(spark, docs, folder), name)
        if before:
            before.close()
        before = written
    return docs
