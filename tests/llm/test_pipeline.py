"""Pipeline stages on rows whose ids are missing or repeated."""

from __future__ import annotations

import random

import corpus_pipeline

from .conftest import prose


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(8)
    a, b, c, d, e = (prose(rng, 80) for _ in range(5))
    rows = [(1, a), (1, a), (None, b), (2, c), (2, d), (None, e), (4, e), (3, e), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.near_dedup(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([(1, a), (None, b), (2, c), (2, d), (3, e), (None, None)], docs.schema).collect()))


def test_repeats_are_cut_from_their_own_row(spark):
    rng = random.Random(10)
    a, b, passage = (prose(rng, 60) for _ in range(3))
    docs = spark.createDataFrame([(1, passage), (2, f"{a}\n{passage}"), (2, b), (None, f"{passage}\n{b[:50]}")], "doc_id long, text string")
    left = {(r.doc_id, r.text) for r in corpus_pipeline.substring_dedup(spark, docs, "").collect()}
    assert {(1, passage), (2, b)} < left and len(left) == 4
    assert all(passage not in t for _, t in left - {(1, passage)})


def test_only_rows_that_repeat_an_item_are_dropped(spark, tmp_path):
    rng = random.Random(9)
    item, clean = prose(rng, 40), prose(rng, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, item), (5, item), (5, clean), (None, clean)], "doc_id long, text string")
    kept = corpus_pipeline.benchmark_decontamination(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([(5, clean), (None, clean)], docs.schema).collect()))
