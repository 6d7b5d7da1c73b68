import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from shelfsync.llm import segmentation as S
from shelfsync.llm.language import MODEL
from shelfsync.llm.lattice import Vocabulary
from tests.llm.rows import SCHEMA, odd_documents


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def test_samples_are_distinct_and_follow_their_probabilities(vocabulary):
    n, scores = 20_000, 0.2 * S.piece_scores(vocabulary)  # flatter, so that many segmentations are common
    found = S.sample_segmentations(["theo"] * n, np.arange(n), 3, scores, vocabulary)
    first, log_prob, estimate = Counter(), {}, Counter()
    for samples in found:
        assert len({tuple(s.ids) for s in samples}) == 3
        first[tuple(samples[0].ids)] += 1
        for s in samples:
            log_prob[tuple(s.ids)] = s.log_prob
            estimate[tuple(s.ids)] += np.exp(s.log_prob) / s.inclusion / n
    assert abs(sum(np.exp(p) for p in log_prob.values()) - 1) < 1e-6  # every segmentation has come up
    for ids, p in log_prob.items():
        assert abs(first[ids] / n - np.exp(p)) < 0.015
        assert abs(estimate[ids] - np.exp(p)) < 0.03  # inclusion scores correct for the drawing without replacement


def test_all_segmentations_are_found_if_there_are_few(vocabulary):
    (a,), (empty,) = [S.sample_segmentations([t], np.array([1]), 50, S.piece_scores(vocabulary), vocabulary) for t in ("a", None)]
    assert len(a) == 2 and abs(sum(np.exp(s.log_prob) for s in a) - 1) < 1e-9 and all(s.inclusion == 1 for s in a)
    assert [(len(s.ids), s.log_prob, s.inclusion) for s in empty] == [(0, 0.0, 1.0)]


def test_round_trip_of_whole_texts_with_repeatable_samples(spark, vocabulary):
    docs = odd_documents(n=20) + [(800, "▁   𝄞\x00 \r\n<0x0A></s>  ", None, None, None), (801, "x" * 3000, None, None, None)]
    texts = {d[0]: d[1] or "" for d in docs if d[0] is not None}
    frame = spark.createDataFrame(docs, SCHEMA).selectExpr("*", "1 Sample")
    encode = lambda df: S.encode_documents(df, os.path.join(os.environ["TOKENIZER_DIR"], MODEL), 3)
    rows = encode(frame).collect()
    assert encode(frame).columns == ["doc_id", "slot", "Fingerprint", "n_hit", "sample", "pieces", "log_prob", "inclusion"]
    assert {r["doc_id"] for r in rows} == {d[0] for d in docs}
    for r in rows:
        if r["doc_id"] is not None:
            assert S.decode(r["pieces"], vocabulary) == texts[r["doc_id"]]
    alone = encode(frame.filter("doc_id = 5")).collect()
    assert {tuple(r["pieces"]) for r in alone} == {tuple(r["pieces"]) for r in rows if r["doc_id"] == 5} and len(alone) == 3
    assert encode(frame.limit(0)).count() == 0


def test_every_sample_of_a_table_is_decoded(spark, tmp_path):
    docs = [d for d in odd_documents(n=20) if d[0] is not None] + [(800, "▁   𝄞\x00 \r\n<0x0A></s>  ", None, None, None)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    digests = {d[0]: hashlib.sha256((d[1] or "").encode()).hexdigest() for d in docs}
    rows = S.encoded_documents(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} == set(digests) and all(r["text_sha256"] == digests[r["doc_id"]] for r in rows)


def test_texts_with_equal_hashes_stay_apart(vocabulary):
    # Made up: in these patterns of two letters, polynomial hashes modulo 2^64 are equal for any base.
    for a, b in ("ab", "on"):
        one = "".join(b if i.bit_count() % 2 else a for i in range(2048))
        other = one.translate(str.maketrans(a + b, b + a))
        for samples, text in zip(S.sample_segmentations([one, other, one], np.arange(3), 2, S.piece_scores(vocabulary), vocabulary), [one, other, one]):
            assert [S.decode(s.ids, vocabulary) for s in samples] == [text] * 2


def test_digests_are_those_of_the_texts(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    coded = S.encode_documents(docs, file, digest=True)
    texts = {(d[0], hashlib.sha256((d[1] or "").encode()).hexdigest()) for d in odd_documents()}
    assert {(r["doc_id"], r["text_sha256"]) for r in coded.select("doc_id", "text_sha256").collect()} == texts
