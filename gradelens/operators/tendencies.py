"""How departments and professors grade, and what newer offerings can be expected to give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.grades import GRADES, grade_cell, grade_points_sum, graded_count
from gradelens.functions.numbers import usable_count
from gradelens.functions.text import compact_code, nonempty, strip_ws
from gradelens.operators.grades import with_gpa
from gradelens.operators.joins import join_spread

# Averages that differ by less than this are the same.
SAME_GRADE = 0.000001
EFFECT_COLUMNS = ("kind", "key", "effect")


def sheet_year(year: str | Column = "year") -> Column:
    """The four digits that the year starts with ('2019-20' gives 2019), '' if there are none."""
    return F.coalesce(F.regexp_extract(strip_ws(year), r"^[0-9]{4}", 0), F.lit(""))


def department_grade_trends(sheets: DataFrame) -> DataFrame:
    """Sheets, students and mean grade of each department and year.

    The mean is taken over students, so large classes weigh more; it is NULL without graded students.
    """
    students = sum((F.coalesce(usable_count(grade_cell(g)), F.lit(0.0)) for g in GRADES), F.lit(0.0))
    department = F.coalesce(F.regexp_extract(compact_code("course_code"), "^[A-Z]*", 0), F.lit(""))
    return (sheets.select(department.alias("department"), sheet_year().alias("year"), students.alias("students"),
                          grade_points_sum().alias("points"), graded_count().alias("graded"))
            .groupBy("department", "year")
            .agg(F.count(F.lit(1)).alias("sheets"), F.sum("students").alias("students"),
                 F.try_divide(F.sum("points"), F.sum("graded")).alias("mean_grade")))


def professor_grading_tendency(sheets: DataFrame) -> DataFrame:
    """Each professor's mean sheet GPA against the usual one of the courses they teach.

    A course's usual grade covers all its sheets, whoever taught them. Sheets are summed per course
    and professor first, so both later steps read one row per pair.
    """
    pairs = (with_gpa(sheets).where(F.col("gpa_h").isNotNull())
             .groupBy(nonempty(compact_code("course_code")).alias("code"), "prof_name")
             .agg(F.sum("gpa_h").alias("sum_h"), F.count(F.lit(1)).alias("n"))
             .where(F.col("code").isNotNull()))
    usual = pairs.groupBy("code").agg((F.sum("sum_h") / (F.sum("n") * 100)).alias("usual"))
    taught = pairs.where(nonempty(F.col("prof_name")).isNotNull()).join(usual, "code")
    found = taught.groupBy("prof_name").agg(
        F.sum("n").alias("sheets"), (F.sum("sum_h") / (F.sum("n") * 100)).alias("avg_grade"),
        (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("usual_grade"))
    above = F.col("avg_grade") - F.col("usual_grade")
    return found.withColumn("tendency", F.when(F.abs(above) < SAME_GRADE, "typical")
                            .when(above > 0, "lenient").otherwise("strict"))


def graded_sheets(sheets: DataFrame) -> DataFrame:
    """Sheets with a GPA and a year: id, course_code (compact), prof_name, year, gpa."""
    return (with_gpa(sheets).select("id", compact_code("course_code").alias("course_code"), "prof_name",
                                    sheet_year().alias("year"), (F.col("gpa_h") / 100.0).alias("gpa"))
            .where(F.col("gpa").isNotNull() & (F.col("year") != "")))


def fit_difficulty(past: DataFrame, course_prior: float = 0.5, professor_prior: float = 1.0) -> DataFrame:
    """Learn how far each course, and then each professor, lies from the mean GPA of ``past``.

    Returns (kind, key, effect) rows: one ``base`` row with the mean, then the courses and the
    professors. Each effect is drawn towards zero as if it had that many more average sheets.
    """
    pairs = past.groupBy("course_code", "prof_name").agg(F.sum("gpa").alias("total"), F.count("gpa").alias("n"))
    base = pairs.agg((F.sum("total") / F.sum("n")).alias("base"))
    gaps = pairs.crossJoin(F.broadcast(base)).withColumn("gap", F.col("total") - F.col("n") * F.col("base"))
    courses = (gaps.where(F.col("course_code").isNotNull()).groupBy("course_code")
               .agg((F.sum("gap") / (F.sum("n") + course_prior)).alias("effect")))
    left = F.col("gap") - F.col("n") * F.coalesce("effect", F.lit(0.0))
    professors = (gaps.where(F.col("prof_name").isNotNull()).join(courses, "course_code", "left")
                  .groupBy("prof_name").agg((F.sum(left) / (F.sum("n") + professor_prior)).alias("effect")))
    return (base.where(F.col("base").isNotNull()).select(F.lit("base"), F.lit(""), "base")
            .union(courses.select(F.lit("course"), "course_code", "effect"))
            .union(professors.select(F.lit("professor"), "prof_name", "effect"))
            .toDF(*EFFECT_COLUMNS))


def predict_difficulty(offerings: DataFrame, effects: DataFrame) -> DataFrame:
    """Add ``predicted_gpa`` (0 to 10; the lower, the tougher); unknown courses and professors are average.

    Without a ``base`` row nothing was learnt, and no row is returned.
    """
    def of_kind(kind: str, key: str) -> DataFrame:
        return effects.where(F.col("kind") == kind).select(F.col("key").alias(key), F.col("effect").alias(kind))

    known = join_spread(offerings, of_kind("course", "course_code"), "course_code", "id")
    known = join_spread(known, of_kind("professor", "prof_name"), "prof_name", "id")
    base = effects.where(F.col("kind") == "base").select(F.col("effect").alias("base"))
    guess = F.col("base") + F.coalesce("course", F.lit(0.0)) + F.coalesce("professor", F.lit(0.0))
    return (known.crossJoin(F.broadcast(base))  # a single row
            .withColumn("predicted_gpa", F.least(F.lit(10.0), F.greatest(F.lit(0.0), guess)))
            .drop("base", "course", "professor"))
