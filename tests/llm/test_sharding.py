import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfsync.llm.sharding import assign_shards, fill_slots, move_to_shards, shard_documents, SHARDS
from tests.llm.rows import SCHEMA, odd_documents


def test_slots_are_shared_evenly_and_few_move_when_a_shard_leaves():
    names = [f"s{i}" for i in range(10)]
    before, after = fill_slots(names, 5003), fill_slots(names[:-1], 5003)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.25 * 5003


def test_each_slot_goes_to_the_shard_whose_turn_it_was():
    assert set(fill_slots(["only"], 7)) == {0}
    with pytest.raises(ValueError):
        fill_slots(["a", "b"], 9)
    with pytest.raises(ValueError):
        fill_slots(["a", "a"], 7)


def test_rows_are_kept_and_equal_keys_meet(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    placed = assign_shards(docs, "doc_id", ["a", "b", "c"], 101)
    assert placed.columns == ["doc_id", "text", "Fingerprint", "n_hit", "slot", "shard"]
    assert placed.count() == docs.count()
    assert placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
    assert assign_shards(docs.limit(0), "doc_id").count() == 0


def test_missing_keys_do_not_pile_up(spark):
    rows = spark.range(3000).select(F.lit(None).cast("long").alias("key"), "id")
    assert assign_shards(rows, "key", ["a", "b", "c"], 101).groupBy("shard").count().agg(F.max("count")).first()[0] < 1300


def test_whole_documents_move_to_their_shard(spark, tmp_path):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).drop("slot")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = shard_documents(spark, str(tmp_path))
    assert placed.columns == [*docs.columns, "slot", "shard"]
    assert placed.select(docs.columns).exceptAll(docs).count() == 0 and placed.count() == docs.count()
    assert all(SHARDS[r["at"]] == r["shard"] for r in placed.select("shard", F.spark_partition_id().alias("at")).collect())


def test_a_large_shard_has_several_tasks(spark):
    rows = spark.range(400).select(F.lit(7).alias("key"), "id")
    placed = move_to_shards(rows, "key", ["a", "b"], 101, task_rows=50).withColumn("at", F.spark_partition_id()).collect()
    assert sorted(r["id"] for r in placed) == list(range(400))
    assert len({r["at"] for r in placed}) == 4 and {"ab"[r["at"] // 4] for r in placed} == {r["shard"] for r in placed}


def test_slots_follow_the_turns_of_the_shards():
    def preferences(name, size):
        digest = hashlib.sha256(name.encode()).digest()
        start, step = int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1
        return [(start + i * step) % size for i in range(size)]

    names, size = ["a", "b", "c"], 31
    owner = {}
    for turn in range(size):
        i = turn % len(names)
        owner[next(slot for slot in preferences(names[i], size) if slot not in owner)] = i
    assert fill_slots(names, size) == [owner[slot] for slot in range(size)]
