import hashlib
import re

import pytest

from shelfsync.llm.contamination import benchmark_contamination, drop_contaminated, measure_contamination
from tests.llm.rows import SCHEMA, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    seq, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        n = min(13, len(w))
        for window in {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else ():
            for i in range(len(seq) - n + 1):
                if tuple(seq[i:i + n]) == window:
                    hit.update(range(i, i + n))
                    found.add(item)
    return len(seq), len(hit), sorted(str(i) for i in found if i is not None), bool(hit) and 20 * len(hit) >= len(seq)


@pytest.fixture
def cases():
    docs = odd_documents(n=60)
    texts = [d[1] for d in docs if d[1] and len(words(d[1])) > 20]
    items = [(i, " ".join(words(t)[3:18 + i])) for i, t in enumerate(texts[:8])]
    items += [(10, " ".join(words(texts[9])[2:7])), (11, words(texts[10])[5]), (12, None), (13, " -- "), (None, items[0][1]),
              (0, items[0][1]), (14, " ".join(["again"] * 20))]
    docs += [(900, " ".join(["again"] * 40) + " end", None, None, None), (901, texts[0].replace(" ", ", ").upper(), None, None, None)]
    return docs, items


def test_equals_brute_force(spark, cases):
    docs, items = cases
    frame, bench = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = measure_contamination(frame, bench)
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found.collect())
    assert got == sorted((d[0] is None, d[0] or 0, *brute_force(d[1], items)) for d in docs)
    kept = drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert kept.count() == sum(not brute_force(d[1], items)[3] for d in docs)


def test_empty_tables(spark, cases):
    frame = spark.createDataFrame(cases[0], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert measure_contamination(frame, bench).filter("contaminated or n_hit > 0").count() == 0
    assert measure_contamination(frame.limit(0), bench).count() == 0


def test_job_over_the_corpus(spark, sf0001):
    bench = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = benchmark_contamination(spark, sf0001).collect()
    assert len(rows) == len(texts) and any(r["contaminated"] for r in rows)
    for r in [r for r in rows if r["n_hit"]] + rows[:20]:
        n, hit, items, dirty = brute_force(texts[r["doc_id"]], bench)
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (n, hit, len(items), dirty)
        assert r["items_sha256"] == hashlib.sha256(",".join(items).encode()).hexdigest()
