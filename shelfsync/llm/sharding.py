"""Place rows on shards through a lookup table that the shards fill in turns.

Each shard has its own preference order over the slots of a prime-sized table. The shards take
turns, and at its turn a shard claims the first free slot it prefers. Slots end up almost evenly
shared, and adding or removing one shard moves few slots between the others. Rows find their
shard in constant time: key hash modulo table size, then one look into the broadcast table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.common import read_corpus, without

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(128))
#: Rows of a shard that one task takes on, on average.
TASK_ROWS = 200_000


def fill_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for each slot. ``size`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, one at least")
    if size <= len(shards) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime above the number of shards")
    steps, at = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % size)
        steps.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    owner = [-1] * size
    free = size
    while free:
        for i, step in enumerate(steps):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step) % size
            owner[at[i]] = i
            free -= 1
            if not free:
                break
    return owner


def assign_shards(df: DataFrame, key: str, shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row of ``df``; columns of these names are replaced.

    Equal keys share a shard. A null key says nothing about where its row belongs, so such rows are
    spread by their other columns instead of piling up on one shard. An empty table stays empty.
    The broadcast table has ``size`` rows, whatever the size of ``df``.
    """
    spark = df.sparkSession
    names = list(shards)
    table = spark.createDataFrame([(slot, names[i]) for slot, i in enumerate(fill_slots(names, size))],
                                  "slot int, shard string")
    rows = without(df, "slot", "shard")
    others = [F.col(f"`{c}`").cast("string") for c, kind in rows.dtypes
              if c != key and not kind.startswith(("map", "variant"))] or [F.lit(0)]
    place = F.when(F.col(f"`{key}`").isNull(), F.xxhash64(*others)).otherwise(F.xxhash64(F.col(f"`{key}`")))
    return (rows.withColumn("slot", F.pmod(place, F.lit(size)).cast("int"))
            .join(F.broadcast(table), "slot")
            .select(*rows.columns, "slot", "shard"))


def move_to_shards(df: DataFrame, key: str, shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE, task_rows: int = TASK_ROWS) -> DataFrame:
    """``assign_shards``, with whole rows moved together: no partition holds rows of two shards.

    Every shard gets the same number of partitions, in the order of ``shards``: one, or more where it has over ``task_rows``
    rows on average. Within a shard, rows are spread by all their columns, so rows that share a key are too.
    """
    parts = max(1, -(-df.count() // (len(shards) * task_rows)))
    number = F.array_position(F.array(*[F.lit(s) for s in shards]), F.col("shard")) - 1
    spread = F.pmod(F.xxhash64(F.lit(1), *[F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]), F.lit(parts))
    placed = assign_shards(df, key, shards, size)
    return placed.repartitionById(len(shards) * parts, (number * parts + (spread if parts > 1 else 0)).cast("int"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with all its columns, on its training shard by its id."""
    return move_to_shards(read_corpus(spark, folder, "documents"), "doc_id")
