import os

import corpus_pipeline
from shelfsync.llm.lattice import Vocabulary
from shelfsync.llm.segmentation import MODEL, decode
from tests.llm.rows import odd_documents


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    # Made-up languages: "aa" and "bb" differ in their first word.
    docs = [(i, t, "aa", "s", len(t or "")) for i, t, *_ in odd_documents(n=30) if t is None or len(t) < 1000]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(0, docs.filter("doc_id = 7").first()["text"])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    at = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, str(tmp_path)).checkpoint()
        assert at.columns == docs.columns
        seen[name] = {r["doc_id"]: r["text"] for r in at.collect()}
    known, distinct, whole, clean = seen.values()
    assert all(known.values()) and len(known) >= 33
    assert {30, 31} & set(known) and not {30, 31} & set(distinct)
    assert set(whole) == set(distinct) and set(clean) == set(whole) - {7}
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    assert {(r["doc_id"], decode(r["pieces"], vocabulary)) for r in rows} == set(clean.items())


def test_empty_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id item_id", "text").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
