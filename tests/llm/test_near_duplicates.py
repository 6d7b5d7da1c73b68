import re

import numpy as np
import pytest
import xxhash

from shelfsync.llm import near_duplicates as N
from shelfsync.llm.components import connected_components
from tests.llm.rows import SCHEMA, odd_documents


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, bits=2):
    """The first member of each one's group, over all pairs."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


@pytest.fixture(scope="module")
def prints():
    """Fingerprints in clusters: chains of small steps around a few centres, and lone ones."""
    rng = np.random.default_rng(5)
    out = [0, (1 << 64) - 1, 3, 7]
    for _ in range(12):
        x = int(rng.integers(1 << 63))
        for _ in range(25):
            x ^= sum(1 << int(b) for b in rng.integers(64, size=rng.integers(1, 4)))
            out.append(x)
    return list(dict.fromkeys(out + [int(v) for v in rng.integers(1 << 63, size=100)]))


def test_index_finds_every_pair_once(prints):
    index = N.GrayIndex(np.array(prints, dtype=np.uint64))
    found = [(int(index.prints[a]), int(index.prints[b])) for left, right in index.within(2, chunk=50) for a, b in zip(left, right)]
    expected = {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    assert {frozenset(p) for p in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("bucket", [4096, 8])
def test_links_connect_the_same_groups_when_buckets_are_split(spark, prints, bucket):
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = N.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), 2, bucket)
    root = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = {}
    for p, r in zip(signed, groups(prints)):
        expected.setdefault(r, set()).add(p)
    found = {}
    for p in signed:
        found.setdefault(root.get(p, p), set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id * 7 % 201 a", "(id + 1) * 7 % 201 b")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(1, 201)}
    assert connected_components(chain.limit(0)).count() == 0


def test_documents_equal_brute_force(spark):
    docs = odd_documents()
    frame = spark.createDataFrame(docs, SCHEMA)
    found = N.group_near_duplicates(frame)
    assert found.columns == ["doc_id", "slot", "n_hit", "fingerprint", "component_id"]
    marks = [plain_simhash(d[1]) for d in docs]
    root = groups(marks)
    first = {r: min((d[0] for d, s in zip(docs, root) if s == r and d[0] is not None), default=None) for r in root}
    key = lambda t: (t[0] is None, t[0] or 0, t[1], t[2])
    assert sorted([(r["doc_id"], r["fingerprint"], r["component_id"]) for r in found.collect()], key=key) == sorted(
        [(d[0], f"{m:016x}", first[r]) for d, m, r in zip(docs, marks, root)], key=key)
    kept = N.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(first.values()))
    assert N.drop_near_duplicates(frame.limit(0)).count() == 0


def test_each_group_keeps_one_row_whatever_its_ids(spark):
    # Made-up texts of unrelated words; the same words in capitals are a near copy.
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(12)]
    rows = [(None, t) for t in texts[:6]] + [(None, texts[0]), (None, texts[1].upper())]  # groups without any id
    rows += [(7, texts[6]), (7, texts[7]), (7, texts[7])]  # one id on two texts, and a repeated row
    rows += [(1, texts[8]), (9, texts[8].upper()), (9, texts[9])]  # 9 stands for one group and is a copy in another
    rows += [(None, texts[10]), (3, texts[10].upper())]
    kept = N.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"].lower() for r in kept) == sorted(texts[:11])
    assert {(r["doc_id"], r["text"]) for r in kept if r["doc_id"] is not None} == {
        (7, texts[6]), (7, texts[7]), (1, texts[8]), (9, texts[9]), (3, texts[10].upper())}
