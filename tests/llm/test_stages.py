"""Stages of the corpus pipeline, and line templates, on made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from seqframe.llm import line_templates

DRAW = random.Random(8)
WORDS = ["".join(DRAW.choices("abcdefghijklmnop", k=6)) for _ in range(900)]


def prose(count):
    return " ".join(DRAW.choices(WORDS, k=count)) + "."


def test_only_like_sentences_recur(spark):
    begin, end = "In a statement released on Monday", "the company said it would not comment."
    different = [f"{begin} {' '.join(DRAW.choices(WORDS, k=12))} {end}" for _ in range(6)]
    like = [f"Click here to read all of the many comments that our {w} readers have left on this page about it today." for w in WORDS[:12]]
    rows = [(i, t, i) for i, t in enumerate([*different, *like])]
    df = spark.createDataFrame(rows, "doc_id long, text string, _id int")
    cut = {r.doc_id: r for r in line_templates.drop_recurring(df).collect()}
    assert all(cut[i].text == different[i] and cut[i]._id == i for i in range(6))
    assert sum(cut[i].n_dropped > 0 for i in range(6, 18)) >= 6


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    texts = [prose(60 + i) for i in range(40)]
    quote = prose(40)
    rows = [(i, t, "kept", 7, i) for i, t in enumerate(texts)]
    rows += [rows[3]] * 2 + [(100, texts[5], "copy", 7, 0), (101, None, "null", 7, 0), (102, "", "empty", 7, 0), (103, quote + " " + prose(20), "quote", 7, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, n_words int, _key long")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", quote)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def run(stage):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        return sorted(map(tuple, out.collect()), key=str)

    assert run(corpus_pipeline.keep_good_texts) == sorted(rows, key=str)
    assert run(corpus_pipeline.remove_benchmark_quotes) == sorted((r for r in rows if r[0] != 103), key=str)
    assert run(corpus_pipeline.keep_one_of_each_group) == sorted((r for r in {*rows} if r[0] != 100), key=str)
    assert len(run(corpus_pipeline.cut_boilerplate)) == len(rows)
    empty = docs.limit(0).withColumn("n_chars", F.lit(1))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
