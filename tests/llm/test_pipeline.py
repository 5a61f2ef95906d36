"""The whole pipeline over a small made-up table: what goes, what stays, and that all that stays is packed."""

from __future__ import annotations

import os

import pytest
from odd_documents import table, words
from pyspark.sql import functions as F

import corpus_pipeline


def test_copies_leaks_and_unreadable_texts_go_and_the_rest_is_packed(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    base = words(30, 200).split()
    clean = {k: words(100 + k, 80 + 40 * k) for k in range(1, 12)}
    near = {20: " ".join(base), 21: " ".join([*base[:100], "other", *base[101:]]), 22: " ".join(base[3:])}
    item = words(40, 45)
    gone = {30: None, 31: "", 32: " 12 34 ", 33: clean[5], 34: clean[5], 35: f"{words(41, 60)} {item} {words(42, 60)}"}
    rows = [*clean.items(), *near.items(), *gone.items()]
    table(spark, rows).withColumn("lang", F.lit("en")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Of equal texts the largest id stays, of near copies the smallest.
    assert {r.doc_id for r in pieces} == {*clean} - {5} | {34, 20}
    used: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 2048


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    docs = table(spark, [(k, words(k, 60)) for k in range(9)])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
