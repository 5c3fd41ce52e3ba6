"""Stages of the corpus pipeline on tables whose ids repeat or are null."""

from __future__ import annotations

import random

from made_up import prose

import corpus_pipeline


def test_stages_decide_by_row(spark, scratch):
    rng = random.Random(4)
    copied, other, item = prose(rng, 60), prose(rng, 60), prose(rng, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def kept(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, scratch).collect()), key=str)

    rows = [(None, copied), (7, copied), (7, copied), (7, other), (3, copied), (8, None), (8, None)]
    assert kept(corpus_pipeline.keep_one_of_each_group, rows) == sorted([(3, copied), (7, other), (8, None), (8, None)], key=str)
    rows = [(None, item), (None, other), (7, item), (7, other)]
    assert kept(corpus_pipeline.drop_contaminated, rows) == sorted([(None, other), (7, other)], key=str)
    assert kept(corpus_pipeline.keep_one_of_each_group, []) == kept(corpus_pipeline.drop_contaminated, []) == []
