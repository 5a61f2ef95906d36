"""Properties of the jobs without fixed output, on the generated tables and the odd copy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gradelens.plans import questions
from gradelens.sources.tables import load_table
from tables import data_root

WHICH = ["sf0.01", "odd"]


def folder(which):
    return f"{data_root()}/{which}"


@pytest.mark.parametrize("which", WHICH)
def test_every_question_answered(spark, which):
    d = folder(which)
    asked = load_table(spark, d, "questions").select("query_id").distinct().count()
    for job in (questions.answer_questions, questions.answer_question_log):
        got = job(spark, d)
        assert got.select("query_id").distinct().count() == asked
        assert got.groupBy("query_id", "rank").count().where("count > 1").count() == 0
    labels = questions.classify_questions(spark, d)
    assert labels.count() == asked and labels.where(F.col("label").isNull()).count() == 0


@pytest.mark.parametrize("which", WHICH)
def test_stats_round_trip(spark, which):
    from gradelens.plans import grades

    d = folder(which)
    stored = {(r.course, r.professor): (r.average_grade, r.num_samples)
              for r in grades.load_stats_table(spark, d).collect()}
    computed = {(r.course_code or None, r.prof_name or None): (r.avg_grade, r.samples)
                for r in grades.build_course_stats(spark, d).collect()}
    assert stored == computed


@pytest.mark.parametrize("which", WHICH)
def test_resolution_equals_python_re(spark, which):
    import re

    import duckdb

    d = folder(which)
    got = {r.query_id: r.code for r in questions.resolve_course_codes(spark, d).collect()}
    con = duckdb.connect()
    catalogue = {r[0] for r in con.execute(
        f"SELECT DISTINCT upper(replace(course_code, ' ', '')) FROM '{d}/grade_sheets.parquet' "
        "WHERE coalesce(upper(replace(course_code, ' ', '')), '') <> ''").fetchall()}
    asked = con.execute(f"SELECT DISTINCT query_id, query FROM '{d}/questions.parquet'").fetchall()
    pattern = re.compile(r"\b[A-Z]{2,4}\s?[0-9]{2,3}[A-Z]?\b")
    want = {}
    for qid, text in asked:
        found = (re.sub(r"\s", "", m) for m in pattern.findall((text or "").upper()))
        want[qid] = next((c for c in found if c in catalogue), None)
    assert got == want
