import random

import pytest

import corpus_pipeline
from tessera.sources.tables import read_table

from .rows import SCHEMA, words


def test_clean_documents_reach_the_mixture(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns[:len(docs.columns)] == docs.columns
    n = out.count()
    assert docs.count() / 4 < n < docs.count()
    assert out.join(docs.select("doc_id"), "doc_id", "left_anti").count() == 0


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables_and_odd_rows(spark, odd_dir, stage):
    docs = read_table(spark, odd_dir, "documents")
    assert stage(spark, docs.limit(0), odd_dir).count() == 0
    out = stage(spark, docs.selectExpr("*", "1 as row_key", "'x' as component_id", "2 as _id", "3 as _toxic", "4 as _matches"), odd_dir)
    assert out.columns[:len(docs.columns)] == docs.columns and out.count() > 0


def test_near_copies_leave_one_document(spark, small_dir):
    rng = random.Random(12)
    text, rows = words(rng, 400), []
    for i in range(21):
        copy = list(text)
        for at in rng.sample(range(400), 8 if i else 0):
            copy[at] = words(rng, 1)[0]
        rows.append((i, " ".join(copy), "site"))
    passage = words(rng, 80)
    rows += [(100 + i, " ".join(words(rng, 60) + passage), "site") for i in range(5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for stage in (corpus_pipeline.cut_repeated_passages, corpus_pipeline.keep_one_of_similar):
        docs = stage(spark, docs, small_dir)
    assert sorted(r["doc_id"] for r in docs.collect()) == [0, 100, 101, 102, 103, 104]
