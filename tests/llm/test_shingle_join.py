import random
import re

import numpy as np
import pytest

from shelfsync.llm import shingle_join as J
from tests.llm.rows import SCHEMA, odd_documents, sentence


def plain_set(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def similar(a, b, percent=85):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def variants(seed, n=90):
    """Texts that drift apart from a few originals by single words, some of them around the similarity asked for."""
    rng = random.Random(seed)
    texts = [sentence(rng, size).split() for size in (1, 2, 5, 6, 7, 9, 12, 20, 33, 64, 128, 200)]
    for _ in range(n):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.randrange(2)] = [rng.choice("xyz")] * rng.randrange(2)
        texts.append(words or ["z"])
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_similar_sets_share_a_signature_and_are_found(percent):
    texts = variants(percent)
    plain, hashed = [plain_set(t) for t in texts], [J.shingle_set(t) for t in texts]
    assert [len(s) for s in hashed] == [len(s) for s in plain]
    marks = [[(need, set(numbers.tolist())) for need, numbers in J.signatures(s, percent)] for s in hashed]
    index = J.ShingleIndex(hashed)
    for i, own in enumerate(plain):
        partners = [j for j, other in enumerate(plain) if similar(own, other, percent)]
        assert index.similar(hashed[i], percent) == partners
        for j in partners:  # in a class of both, they share as many as either needs
            assert any(len(a & b) >= max(need, other) for need, a in marks[i] for other, b in marks[j])


def test_sets_that_fill_few_ranges_share_a_signature():
    crowded = np.arange(1, 41, dtype=np.uint64)  # made up: all hashes fall into the first range
    other = np.append(crowded[2:], np.uint64(1 << 63))
    (need, marks), (_, others) = J.signatures(crowded)[0], J.signatures(other)[0]
    assert need == 1 and set(marks.tolist()) & set(others.tolist())


@pytest.mark.parametrize("block", [J.BLOCK, 300])
def test_groups_equal_brute_force(spark, block):
    docs = odd_documents() + [(1000 + i, t, None, None, None) for i, t in enumerate(variants(7))]
    found = J.group_similar(spark.createDataFrame(docs, SCHEMA), block=block)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    sets = [plain_set(d[1]) for d in docs]
    root = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if root[i] != root[j] and similar(sets[i], sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    first = {r: min((d[0] for d, s in zip(docs, root) if s == r and d[0] is not None), default=None) for r in root}
    key = lambda t: (t[0] is None, t[0] or 0, t[1])
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(((d[0], len(s), first[r]) for d, s, r in zip(docs, sets, root)), key=key)


def test_empty_table(spark):
    assert J.group_similar(spark.createDataFrame([], SCHEMA)).count() == 0
