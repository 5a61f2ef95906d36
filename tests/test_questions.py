"""Question cases: mentions, both rule sets, catalogue resolution and answers."""

from __future__ import annotations

from gradelens.operators import answers as A
from gradelens.operators import grades as G
from gradelens.operators import questions as Q
from rows import questions_df, sheets_df


def test_rule_set_a(spark):
    got = {r.query_id: (r.intent, r.code, r.threshold) for r in Q.label_questions(questions_df(spark)).collect()}
    assert got[1] == ("course_query", "MSE303", None)
    assert got[2] == ("course_query", "EE210", None)
    assert got[3] == ("course_query", "AE201A", None)
    assert got[4] == ("high_grade_courses", None, 8.0)
    assert got[5] == ("high_grade_courses", None, 10.0)
    assert got[6] == ("grade_count", None, None)
    assert got[7] == ("ai_ml_courses", None, None)
    assert got[8] == ("unknown", None, None)


def test_rule_set_b(spark):
    got = {r.query_id: (r.action, r.arg, r.threshold)
           for r in Q.label_questions_planner(questions_df(spark)).collect()}
    assert got[1] == ("get_course_info", "MSE303", None)
    assert got[2] == ("general", None, None)
    assert got[3] == ("get_top_courses", None, 201.0)
    assert got[4] == ("get_top_courses", None, 8.0)
    assert got[5] == ("get_top_courses", None, 10.0)
    assert got[7] == ("get_subject_courses", "AI", None)


def test_resolve_against_catalogue(spark):
    cat = G.course_catalogue(sheets_df(spark))
    got = {r.query_id: r.code for r in Q.resolve_course_codes(questions_df(spark), cat).collect()}
    assert got[1] == "MSE303" and got[2] == "EE210" and got[3] is None and got[8] == "MSE303"
    assert len(got) == 8


def test_repeated_questions_give_one_row(spark):
    df = questions_df(spark, [(1, "Should I take MSE303?"), (1, "Should I take MSE303?")])
    assert Q.extract_mentions(df).count() == 1


def test_mentions(spark):
    got = {r.query_id: (r.code, r.number) for r in Q.extract_mentions(questions_df(spark)).collect()}
    assert got[3] == ("AE201A", 201.0) and got[4] == (None, 8.0)


def test_lookup_exact_vs_substring(spark):
    from rows import sheet

    sheets = sheets_df(spark, [sheet(1, "EE100", "a", "P", {"A": "1"}), sheet(2, "SEE100", "b", "Q", {"B": "1"}),
                               sheet(3, "ee100 ", "c", "R", {"C": "1"})])
    stats = G.course_stats(sheets)
    qs = questions_df(spark, [(1, "about ee100 please")])
    exact = Q.course_lookup(qs, stats).first()
    assert exact.matches == 1 and exact.prof_name == "P"
    sub = Q.course_search(qs, stats).first()
    assert sub.matches == 3 and sub.course_code == "EE100"
    dist = {r.grade: r.students for r in Q.grade_distribution_substring(qs, sheets).collect()}
    assert dist == {"A": 1.0, "B": 1.0, "C": 1.0}


def test_every_question_answered(spark):
    sheets = sheets_df(spark)
    got = A.answer_questions(questions_df(spark), G.course_stats(sheets), sheets)
    rows = got.collect()
    assert {r.query_id for r in rows} == set(range(1, 9))
    by = {}
    for r in rows:
        by.setdefault(r.query_id, []).append(r)
    assert by[1][0].status == "ok" and by[3][0].status == "no_data" and by[3][0].course_code == "AE201A"
    assert by[6][0].status == "help" and by[8][0].status == "help"
    assert by[5][0].status == "ok" and [r.course_code for r in by[5]] == ["ee 210A"]


def test_classifier_always_chooses(spark):
    import datetime

    from gradelens.sources.tables import QUESTION_SCHEMA

    labels = spark.createDataFrame(
        [("high_avg", "courses ranked by the highest mean grade"),
         ("professors_high_grades", "instructors whose students receive high grades")], "label string, description string")
    ts = datetime.datetime(2024, 1, 1)
    qs = spark.createDataFrame([(1, ts, "s", "Professors who give high grades"), (2, ts, "s", ""),
                                (3, ts, "s", None)], QUESTION_SCHEMA)
    got = {r.query_id: r.label for r in A.classify_questions(qs, labels).collect()}
    assert got[1] == "professors_high_grades" and len(got) == 3


def test_classifier_with_callers_model(spark):
    import datetime

    from gradelens.sources.tables import QUESTION_SCHEMA

    labels = spark.createDataFrame([("a", "alpha"), ("b", "beta")], "label string, description string")
    ts = datetime.datetime(2024, 1, 1)
    qs = spark.createDataFrame([(1, ts, "s", "beta please"), (2, ts, "s", "nothing")], QUESTION_SCHEMA)

    def make_scorer():  # a stand-in model: 1 when the description's word is in the text
        return lambda texts, descs: [[float(d in t) for d in descs] for t in texts]

    got = {r.query_id: r.label for r in A.classify_questions(qs, labels, make_scorer).collect()}
    assert got == {1: "b", 2: "a"}
