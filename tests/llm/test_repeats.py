import random
from collections import Counter

import numpy as np
import pytest

from shelfsync.llm import repeats as R
from tests.llm.rows import SCHEMA, odd_documents


def brute_force(texts, length):
    """(kept bytes, removed runs) of each text, from every string of ``length`` bytes."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((bytes(b for b, g in zip(d, gone) if not g), int((gone[1:] < gone[:-1]).sum())))
    return out


def corpus():
    rng = random.Random(4)
    letters = lambda n, of="abcdefghé ": "".join(rng.choice(of) for _ in range(n))
    shared = [letters(n) for n in (20, 21, 25, 45, 90)]
    texts = [d[1] for d in odd_documents(n=12)]
    texts += [letters(rng.randrange(40)) + rng.choice(shared) + letters(rng.randrange(40)) + rng.choice(shared) for _ in range(60)]
    texts += [letters(rng.randrange(80), "ab") for _ in range(40)] + ["a" * 70, "ab" * 50, "ab" * 9, shared[4][3:] + "!", shared[4][:-3]]
    return texts


@pytest.mark.parametrize("bucket", [20_000, 50, 3])
def test_equals_brute_force(spark, bucket):
    texts = corpus()
    frame = spark.createDataFrame([(i, t, "s", None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in R.remove_repeats(frame, 20, bucket=bucket).collect()}
    assert len(found) == len(texts)
    for i, (kept, runs) in enumerate(brute_force(texts, 20)):
        assert (bytes(found[i]["kept"]), found[i]["n_spans"]) == (kept, runs), texts[i]
        assert found[i]["n_bytes"] == len((texts[i] or "").encode())


def test_empty_and_lone_texts(spark):
    frame = spark.createDataFrame([(1, "x" * 100, "s", None, None)], SCHEMA)
    assert bytes(R.remove_repeats(frame, 200).first()["kept"]) == b"x" * 100
    assert R.remove_repeats(frame.limit(0)).count() == 0


def test_sort_orders_suffixes_and_survives_hash_collisions(monkeypatch):
    rng = random.Random(2)
    strings = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(200)]
    group = np.sort(np.array([rng.randrange(9) for _ in strings]))
    expected = sorted(range(200), key=lambda i: (group[i], strings[i], i))
    order, shared = R.Suffixes(strings, 12).sort(group)
    assert order.tolist() == expected
    colliding = R.Suffixes(strings, 12)
    colliding.prefix[:] = 0
    again, same = colliding.sort(group)
    assert [strings[i] for i in again] == [strings[i] for i in expected] and same.tolist() == shared.tolist()


def test_documents_over_two_hundred_bytes(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    found = {r["doc_id"]: r for r in R.repeated_passages(spark, sf0001).collect()}
    expected = brute_force([r["text"] for r in rows], 200)
    assert any(runs for _, runs in expected)
    for r, (kept, runs) in zip(rows, expected):
        got = found[r["doc_id"]]
        assert (got["n_bytes"] - got["n_removed"], got["n_spans"]) == (len(kept), runs)
