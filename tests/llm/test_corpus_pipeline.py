"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def sentence(seed: int, words: int = 40) -> str:
    return " ".join(random.Random(seed).choices("the and of that with from river stone light garden paper cloud".split(), k=words))


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, sentence(1), None), (2, "12 !?", None), (3, None, None), (4, "这是一个句子", None)]
    kept = corpus_pipeline.keep_identified(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 4]


def test_texts_far_from_every_language_go(spark):
    rows = [(i, sentence(i), "en") for i in range(50)] + [(50, sentence(50), None)]
    noise = "".join(random.Random(1).choices("qxzjvkwбгд", k=300))  # made up for the test
    kept = corpus_pipeline.keep_identified(spark, spark.createDataFrame([*rows, (51, noise, None)], SCHEMA), "").collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(51))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, sentence(1), "a"), (None, sentence(2), "b"), (3, sentence(3), "c"), (3, sentence(3), "c"),
            (5, sentence(4), "d"), (4, sentence(4), "d"), (None, sentence(4), "d")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    assert sorted((r["lang"], r["doc_id"]) for r in kept) == [("a", None), ("b", None), ("c", 3), ("d", 4)]
