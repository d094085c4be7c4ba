"""The whole pipeline on a folder of documents, and its stages on rows made for the test."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as C


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw = spark.read.parquet(f"{root}/documents.parquet")
    docs, sizes = raw, [raw.count()]
    for name, stage in C.STAGES[:-1]:
        docs = stage(spark, docs, root)
        path = f"{spark.conf.get('spark.checkpoint.dir')}/{folder}-{name.replace(' ', '-')}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == list(C.COLUMNS)
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2
    packed = C.run(spark, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_secrets_are_blacked_out_and_copies_dropped(spark):
    # An invented password.
    rows = [(1, "my password=hunter2000 é", "en", "s", 24), (2, "My  PASSWORD=hunter2000 é", "en", "s", 25),
            (3, None, None, None, None), (4, "", None, None, 0), (5, "clean text here now", "en", "s", 19)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    clean = {r.doc_id: (r.text, r.n_chars) for r in C.black_out_secrets(spark, docs, "").collect()}
    assert clean[1] == ("my [SECRET] é", 13) and clean[5] == ("clean text here now", 19)
    assert sorted(r.doc_id for r in C.drop_near_duplicates(spark, docs, "").collect()) == [1, 3, 5]


def test_different_texts_that_share_an_id_are_kept(spark):
    texts = ["the red car leads the race", "rain falls on the empty stands", "a late stop for new tyres",
             "engines warm up before dawn"]
    rows = [(i, t, "en", "s", len(t)) for i, t in zip((None, None, 7, 7), texts, strict=True)]
    rows += [rows[0], (9, texts[0].upper(), "en", "s", 26), (None, None, "x", None, 0), (None, "x", None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text) for r in C.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(
        [(9, texts[0].upper()), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, None), (None, "x")], key=str)
