"""Hand-computed grade cases: rounding, blanks, junk cells, ties and rankings."""

from __future__ import annotations

from pyspark.sql import functions as F

from gradelens.operators import grades as G
from gradelens.operators import rankings as R
from rows import sheets_df


def by(rows, key):
    return {getattr(r, key): r for r in rows}


def test_sheet_gpa_rounds_on_binary_value(spark):
    got = by(G.offering_gpa(sheets_df(spark)).collect(), "id")
    assert got[1].gpa == 9.0 and got[2].gpa == 7.0 and got[3].gpa == 5.0
    assert got[4].gpa == 7.67  # 307/40 is stored just below 7.675
    assert got[5].gpa is None and got[5].graded == 0.0
    assert got[6].gpa == 10.0  # the junk 'x' cell adds nothing


def test_half_even_tie_in_gpa(spark):
    from rows import sheet

    # 65/8 = 8.125 exactly in binary: half-even gives 8.12.
    rows = [sheet(1, "T", "t", "p", {"A": "3", "B": "3", "C+": "1", "D": "1"})]
    assert G.offering_gpa(sheets_df(spark, rows)).first().gpa == 8.12


def test_course_stats(spark):
    got = {(r.course_code, r.prof_name): (r.avg_grade, r.samples) for r in G.course_stats(sheets_df(spark)).collect()}
    assert got == {("MSE303", "P"): (8.0, 2), ("MSE303", "Q"): (5.0, 1), ("EE210", "Q"): (7.67, 1),
                   ("SEE624", "R"): (None, 1), ("ee 210A", "R"): (10.0, 1)}


def test_null_keys_group_as_empty(spark):
    from rows import sheet

    rows = [sheet(1, None, "t", None, {"A": "1"}), sheet(2, "", "t", "", {"B": "1"})]
    got = G.course_stats(sheets_df(spark, rows)).collect()
    assert len(got) == 1 and got[0].course_code == "" and got[0].prof_name == "" and got[0].samples == 2
    assert got[0].avg_grade == 9.0


def test_top_professors_mean_of_means(spark):
    got = R.top_professors(G.course_stats(sheets_df(spark))).collect()
    assert [(r.prof_name, round(r.avg_grade, 6)) for r in got] == [("R", 10.0), ("P", 8.0), ("Q", 6.335)]


def test_courses_above_and_subjects(spark):
    stats = G.course_stats(sheets_df(spark))
    above = [(r.course_code, r.prof_name) for r in R.courses_above(stats, 8.0).collect()]
    assert above == [("ee 210A", "R"), ("MSE303", "P")]
    code = [r.course_code for r in R.subject_by_code(stats).orderBy("rank").collect()]
    assert code[0] == "ee 210A" and code[-1] == "SEE624"
    title = [r.course_code for r in R.subject_by_title(stats, sheets_df(spark)).orderBy("rank").collect()]
    assert title[0] == "ee 210A" and title[-1] == "SEE624"


def test_grade_distribution_and_strict(spark):
    dist = {(r.course_code, r.grade): r.students for r in G.grade_distribution(sheets_df(spark)).collect()}
    mse = {g: n for (c, g), n in dist.items() if c == "MSE303"}
    assert mse == {"A*": 1, "A": 11, "B": 11, "C": 1, "F": 2, "X": 1}
    strict = {(r.course_code, r.grade) for r in G.grade_distribution(sheets_df(spark), strict=True).collect()}
    assert ("MSE303", "A") not in strict and ("MSE303", "B") in strict


def test_grade_share_sums_to_100(spark):
    shares = G.grade_share(sheets_df(spark)).groupBy("course_code").agg(F.sum("share").alias("s"),
                                                                       F.count("*").alias("n"))
    for r in shares.collect():
        assert abs(r.s - 100.0) <= 0.05 * r.n


def test_trimmed_distribution_requires_columns(spark):
    import pytest

    with pytest.raises(ValueError, match="n_x"):
        G.grade_distribution(sheets_df(spark).drop("n_x"), match="trim", keep_zero=True)


def test_validate_lists_bad_cells_in_order(spark):
    from rows import sheet

    rows = [sheet(1, "C1", "t", "p", {"A*": "x", "A": " 12 ", "B": "12.0", "C": "", "D": " ", "F": "N/A", "X": "?"})]
    got = G.validate_grade_sheets(sheets_df(spark, rows)).first()
    assert got.bad_grades == ["A*", "F", "X"] and got.bad_values == ["x", "N/A", "?"]


def test_grade_from_stats_is_first_row(spark):
    got = by(G.grade_from_stats(G.course_stats(sheets_df(spark))).collect(), "course_code")
    assert got["MSE303"].avg_grade == 8.0 and got["EE210A"].avg_grade == 10.0


def test_course_avg_grade_half_even(spark):
    from rows import sheet

    # GPAs 7.12 and 7.13 average to 7.125, which rounds half-even to 7.12.
    rows = [sheet(1, "C 1", "t", "p", {"A": "89", "F": "36"}), sheet(2, "c1", "t", "q", {"A": "713", "F": "287"})]
    gpas = sorted(r.gpa for r in G.offering_gpa(sheets_df(spark, rows)).collect())
    assert gpas == [7.12, 7.13]
    assert G.course_avg_grade(sheets_df(spark, rows)).first().avg_grade == 7.12


def test_normalize_codes_laws(spark):
    from rows import sheet

    rows = [sheet(i, c, "t", "p", {}) for i, c in enumerate(["ee 210A", "EE210A", " ee210a ", None])]
    got = G.normalize_codes(sheets_df(spark, rows)).collect()
    assert {r.code_compact for r in got if r.course_code} == {"EE210A"}
    assert [r for r in got if r.course_code is None][0].code_trim is None
