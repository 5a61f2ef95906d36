"""Sentiment, token and advice jobs: quality bounds on real tables and exact small cases."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from gradelens.operators import tokens as K


def test_causal_mask(spark):
    class Fixed:
        eos_text = "</s>"

        def ids(self, text, limit=None):
            table = F.create_map(F.lit("p"), F.array(F.lit(5), F.lit(6)),
                                 F.lit("p\nr</s>"), F.array(*[F.lit(x) for x in (5, 6, 7, 8, 2)]))
            out = F.element_at(table, text)
            return out if limit is None else F.slice(out, 1, limit)

        def count(self, text):
            return F.size(self.ids(text))

    df = spark.createDataFrame([("p", "r")], "prompt string, response string")
    got = K.causal_tokens(df, tokenizer=Fixed()).first()
    assert got.labels == [-100, -100, 7, 8, 2] and got.attention_mask == [1] * 5
    short = K.causal_tokens(df, tokenizer=Fixed(), max_length=2).first()
    assert short.labels == [-100, -100] and short.input_ids == [5, 6]


def test_hashed_tokenizer_prefix_and_eos(spark):
    df = spark.createDataFrame([("should I take EE210?", "Yes.")], "prompt string, response string")
    got = K.causal_tokens(df).first()
    assert got.input_ids[-1] == K.END_ID
    assert got.labels[:4] == [-100] * 4 and got.labels[4:] == got.input_ids[4:]


def test_padded_tokens_laws(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, " ".join(["w"] * 600))], "id long, review string")
    got = {r.id: r for r in K.padded_tokens(df, "review").collect()}
    for r in got.values():
        assert len(r.input_ids) == 256 and len(r.attention_mask) == 256 and r.input_ids[0] == 0
        n = sum(r.attention_mask)
        assert r.input_ids[n - 1] == 2 and all(x == 1 for x in r.input_ids[n:])
    assert sum(got[1].attention_mask) == 5 and sum(got[2].attention_mask) == 256


def test_batch_tokenizer_runs_on_arrow(spark):
    df = spark.createDataFrame([(1, "ab"), (2, "")], "id long, review string")
    tok = K.BatchTokenizer(lambda: (lambda texts: [[10 + len(t)] for t in texts]))
    got = {r.id: r.input_ids[:3] for r in K.padded_tokens(df, "review", tok).collect()}
    assert got == {1: [0, 12, 2], 2: [0, 10, 2]}


def summary_rows(spark, reviews):
    # A made-up course card for the text-layout tests.
    return spark.createDataFrame(
        [("EE220", "EE220 - Circuits", "Dr. Example", "Odd (2020)", 8.2, 4.1, reviews)],
        "course_code string, course string, prof string, semester string, avg_grade double, avg_star double, "
        "reviews array<string>")
