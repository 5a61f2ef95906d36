"""Predicted difficulty, and joins that split one very frequent key over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gradelens.operators import questions as Q
from gradelens.operators import tendencies as T
from gradelens.operators.joins import join_spread
from gradelens.plans import grades
from rows import sheet, sheets_df


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_predictions_beat_the_mean_of_earlier_years(spark, which, request):
    data_dir = request.getfixturevalue(which)
    got = grades.predict_course_difficulty(spark, data_dir).toPandas()
    sheets = T.graded_sheets(spark.read.parquet(f"{data_dir}/grade_sheets.parquet")).toPandas()
    latest = sheets[sheets.year == sheets.year.max()]
    mean = sheets[sheets.year < sheets.year.max()].gpa.mean()
    assert sorted(got.id) == sorted(latest.id) and len(got) >= 30
    assert got.predicted_gpa.between(0, 10).all()
    assert (got.gpa - got.predicted_gpa).abs().mean() <= 0.6 * (latest.gpa - mean).abs().mean()


def test_unknown_courses_are_average_and_one_year_teaches_nothing(spark):
    rows = [sheet(1, "AB101", "t", "p", {"A": "1"}), sheet(2, "AB102", "t", None, {"B": "1"}),
            sheet(3, "ZZ999", "t", "new", {"F": "9"}), sheet(4, None, None, None, {"F": "9"})]
    past = T.graded_sheets(sheets_df(spark, rows))
    effects = T.fit_difficulty(past.where("id < 3"))
    got = {r.id: r.predicted_gpa for r in T.predict_difficulty(past, effects).collect()}
    assert got[3] == got[4] == 9.0 and got[1] > 9.0 > got[2]
    assert T.predict_difficulty(past, T.fit_difficulty(past.where("id < 0"))).count() == 0


def test_a_frequent_code_is_split_over_tasks(spark):
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold",
             "spark.sql.adaptive.coalescePartitions.enabled")
    before = {n: spark.conf.get(n, None) for n in names}
    try:
        for name, value in zip(names, ("-1", "-1", "false")):
            spark.conf.set(name, value)
        rows = spark.range(1000).select(F.col("id").alias("query_id"), F.lit("ESC101").alias("code"))
        table = spark.createDataFrame([("ESC101", 7), ("EE210", 8)], "code string, n int")
        joined = join_spread(rows, table, "code", "query_id").withColumn("task", F.spark_partition_id())
        assert joined.count() == 1000 and joined.where("n = 7").count() == 1000
        assert joined.select("task").distinct().count() > 4
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("job", [Q.extract_mentions, Q.label_questions, Q.label_questions_planner,
                                 lambda q: Q.resolve_course_codes(q, q.sparkSession.createDataFrame(
                                     [("ESC101",)], "course_code string"))])
def test_question_texts_are_not_shuffled(spark, tiny, job):
    """What enters each exchange holds no question text."""
    plan = job(spark.read.parquet(f"{tiny}/questions.parquet"))._jdf.queryExecution().executedPlan().toString()
    tree = plan.split("== Initial Plan ==")[-1].splitlines()
    below = [tree[i + 1] for i, line in enumerate(tree) if "Exchange hashpartitioning" in line]
    assert below and all("query#" not in line for line in below)


def test_results_can_be_subtracted_from_each_other(spark, tiny):
    labels = Q.label_questions(spark.read.parquet(f"{tiny}/questions.parquet"))
    assert labels.exceptAll(labels.where("query_id % 2 = 0")).count() == labels.where("query_id % 2 <> 0").count()
