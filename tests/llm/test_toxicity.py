import random

import numpy as np

from shelfsync.llm import toxicity as T
from tests.llm.rows import SCHEMA, odd_documents, sentence

# Made-up stand-ins for insults.
INSULTS = ["zogwort", "blafnik", "murrgel"]


def example(rng, toxic, size=60):
    words = sentence(rng, rng.randrange(5, size)).split()
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS).upper() + "!")
    return " ".join(words)


def test_learns_from_labels_and_scores_the_text_alone(spark):
    rng = random.Random(3)
    rows = [(i, example(rng, i % 4 == 0), ["aa", "bb", None][i % 3], int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:3] for r in rows] + [(900, None, "aa")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(900, 1), (901, 1), (3, None)], "doc_id long, toxic int")
    model = T.train(docs, labels, 150)
    fresh = [(i, example(rng, i % 2, 4000 if i < 10 else 60), "s", None, None) for i in range(200)]
    found = T.score_toxicity(spark.createDataFrame(fresh + [(i, t, "s", None, None) for i, t in ((500, None), (501, ""), (502, "?!"))] + fresh[:1],
                                                   SCHEMA), model)
    rows = found.collect()
    assert len(rows) == 204 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in rows if r["doc_id"] < 200) >= 190
    assert len({r["score"] for r in rows if r["doc_id"] >= 500}) == 1


def test_without_both_classes_there_is_no_model(spark):
    docs = spark.createDataFrame(odd_documents(n=5), SCHEMA).selectExpr("*", "'aa' lang")
    assert T.train(docs, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")) is None
    assert {tuple(r) for r in T.score_toxicity(docs, None).select("score", "predicted").collect()} == {(0.0, 0)}
    assert T.score_toxicity(docs.limit(0), None).count() == 0


def test_threshold_weighs_errors_by_the_real_rate():
    logits, toxic = np.array([0.0, 1, 2, 3, 4, 5]), np.array([0.0, 0, 1, 0, 1, 1])
    assert T._threshold(logits, toxic, 0.1) == 3.5
    assert T._threshold(logits, toxic, 0.9) == 1.5


def test_corpus_ranking_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = T.document_toxicity(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    bad, clean = [np.array([r["score"] for r in rows if r["toxic"] == c]) for c in (1, 0)]
    assert (bad[:, None] > clean[None]).mean() > 0.97
