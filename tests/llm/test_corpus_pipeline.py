"""Stages of the corpus pipeline on small rows; all texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    one, two, three, four = (" ".join(f"{name}{at}" for at in range(40)) for name in "abcd")
    rows = [(None, one), (5, one), (5, one), (5, two), (None, three), (None, three), (5, four), (3, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, one), (5, two), (None, three), (3, four)], key=str)


@pytest.mark.parametrize("judged", [[], [(1, 1, 0), (2, 0, 0)], [(1, 1, 1), (2, 0, 1)]], ids=["none", "clean only", "toxic only"])
def test_without_both_labels_no_document_is_rejected(spark, scratch, judged):
    texts = [" ".join(f"{name}{at}" for at in range(30)) for name in "abcdefgh"]
    docs = spark.createDataFrame([(at, text, "en", "s", len(text)) for at, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(judged, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {row.doc_id for row in packed.select("doc_id").collect()} == set(range(len(texts)))
