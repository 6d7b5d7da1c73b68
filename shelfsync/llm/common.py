"""Helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One corpus table, ``<folder>/<table>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, UPPER, UPPER.lower())


KEY = ["_text_key_1", "_text_key_2"]


def with_text_key(df: DataFrame, text: str = "text") -> DataFrame:
    """Add 128 bits that identify the text: two chained 64-bit hashes. Null counts as the empty text.

    What depends on the text alone is computed once per distinct text and joined back by this
    key, so copies cost nothing and repeated or missing document ids do no harm.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return df.withColumns({KEY[0]: F.xxhash64(whole), KEY[1]: F.xxhash64(F.lit(1), whole)})


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def release_memory() -> None:
    """Give freed memory back to the system. Python workers outlive their tasks and would keep it from other stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add, whatever their letter case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
