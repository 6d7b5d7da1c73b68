import itertools
import os
import random

import numpy as np
import pytest

from shelfsync.llm import language as L
from shelfsync.llm.lattice import Lattice, Vocabulary
from tests.llm.rows import SCHEMA, odd_documents

# Made-up words of two invented languages.
WORDS = {"xx": ["thent", "heron", "ing", "the", "wher"], "yy": ["schein", "der", "ung", "für", "keit"]}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], L.MODEL))


def text(rng, lang):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(rng.randrange(1, 40)))


def test_forward_sum_equals_all_segmentations(vocabulary):
    scores = np.random.default_rng(0).normal(-3, 1, (vocabulary.size, 2))
    for word in ("the", "é\n", "house 1"):
        data, total = b" " + word.encode(), 0
        for cuts in itertools.product([0, 1], repeat=len(data) - 1):
            edges = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(data)]
            parts = [data[a:b] for a, b in zip(edges, edges[1:])]
            if all(p in vocabulary.ids for p in parts):
                total = total + np.exp(sum(scores[vocabulary.ids[p]] for p in parts))
        found = L.LanguageModels(["a", "b"], scores, vocabulary).log_likelihoods([None, word, "", word + " " + word])
        assert np.allclose(found[1], np.log(total)) and not found[[0, 2]].any()


def test_lattice_holds_each_unit_once(vocabulary):
    lattice = Lattice(["the the the", "", "the"], vocabulary)
    assert len(lattice.first) == 1 and lattice.text.tolist() == [0, 0, 0, 2]


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    models = L.train(spark.createDataFrame(rows + [(500, None, "xx"), (501, "no language", None)], "doc_id long, text string, lang string"),
                     os.path.join(os.environ["TOKENIZER_DIR"], L.MODEL), 50)
    assert models.languages == ["xx", "yy"]
    fresh = [(i, text(rng, lang), lang, "kept", "old") for i, lang in enumerate(["xx", "yy"] * 50)]
    odd = [(200 + i, t, "und", "kept", None) for i, t in enumerate([None, "", " \n", "12 -- !", "…"])]
    frame = spark.createDataFrame(fresh + odd + fresh[:1], "doc_id long, text string, lang string, extra string, Score string")
    found = L.identify_language(frame, models)
    assert found.columns == ["doc_id", "text", "lang", "extra", "lang_pred", "score"]
    rows = found.collect()
    assert len(rows) == 106 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 104
    assert all(r["lang_pred"] == "und" for r in rows if r["doc_id"] >= 200)
    assert L.identify_language(frame.limit(0), models).count() == 0


def test_short_texts_are_kept_if_they_have_letters(spark, vocabulary):
    # Four invented languages that know no piece better than another, so no text scores above a quarter.
    models = L.LanguageModels(["aa", "bb", "cc", "dd"], np.full((vocabulary.size, 4), -10.0), vocabulary)
    docs = spark.createDataFrame([(1, "NASA"), (2, "OK"), (3, "GitHub"), (4, "12 -- !"), (5, None)], "doc_id long, text string")
    kept = L.keep_identified(docs, models)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 2, 3}


def test_without_examples_nothing_is_known(spark):
    docs = spark.createDataFrame(odd_documents(n=3), SCHEMA).selectExpr("*", "string(null) lang")
    assert L.train(docs, os.path.join(os.environ["TOKENIZER_DIR"], L.MODEL)) is None
    assert {tuple(r) for r in L.identify_language(docs, None).select("lang_pred", "score").collect()} == {("und", 0.0)}


def test_corpus_accuracy(spark, sf0001):
    truth = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "lang")
    rows = L.document_languages(spark, sf0001).join(truth, "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 20 and sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
