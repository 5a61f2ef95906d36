"""Grade jobs over a data directory: each reads ``grade_sheets`` (and, where named,
``questions``) and returns the job's DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.operators import grades as G
from gradelens.operators import rankings as R
from gradelens.operators import tendencies as T
from gradelens.sources.results import new_result, newest, publish
from gradelens.sources.stats_csv import read_stats_table, write_stats_csv
from gradelens.sources.tables import GRADE_SHEETS, load_table, materialize, new_output_dir


def _sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, GRADE_SHEETS)


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.course_stats(_sheets(spark, data_dir))


def offering_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade-point average of each sheet, rounded half-even to 2 places."""
    return G.offering_gpa(_sheets(spark, data_dir))


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three spellings of each sheet's course code that the jobs match on."""
    return G.normalize_codes(_sheets(spark, data_dir))


def course_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct compact course codes, NULL and empty excluded."""
    return G.course_catalogue(_sheets(spark, data_dir))


def first_offering(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheet with the smallest id of each compact course code, with ``fields`` of it."""
    return G.first_offering(_sheets(spark, data_dir))


def course_avg_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sheet GPA per compact course code, rounded half-even to 2 places exactly."""
    return G.course_avg_grade(_sheets(spark, data_dir))


def grade_from_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each compact code's grade as the first stats row (by raw code, then professor) gives it."""
    return G.grade_from_stats(_stats(spark, data_dir))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per grade and course, summed over the course's sheets."""
    return G.grade_distribution(_sheets(spark, data_dir))


def grade_distribution_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade totals per course where any blank or unreadable cell zeroes that grade."""
    return G.grade_distribution(_sheets(spark, data_dir), strict=True)


def grade_distribution_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 13 grade totals per trimmed course code, zeros included, in chart order."""
    return G.grade_distribution(_sheets(spark, data_dir), match="trim", keep_zero=True,
                                order=G.CHART_ORDER)


def grade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of a course's students in each grade with a positive total, to 1 place."""
    return G.grade_share(_sheets(spark, data_dir))


def validate_grade_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine sheets with unreadable cells into a table and return the stored rows.

    The source table is left as it is, so other jobs keep using the good cells.
    """
    bad = G.validate_grade_sheets(_sheets(spark, data_dir))
    out = new_output_dir(spark, "grade_sheet_quarantine")
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def build_course_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stats table, store it as a CSV folder and return the computed rows.

    ``stored_stats`` finds the newest stored table, in later sessions too.
    """
    result = materialize(_stats(spark, data_dir))
    out = new_result(spark, "course_stats")
    write_stats_csv(result, out)
    publish(spark, "course_stats", data_dir, out)
    return result


def stored_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stats that ``build_course_stats`` stored for a data directory."""
    path = newest(spark, "course_stats", data_dir)
    if not path:
        raise LookupError(f"No stats are stored for {data_dir}; run build_course_stats first.")
    return read_stats_table(spark, path)


def load_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stats table as CSV, then read it back typed, as the answer service does."""
    out = new_output_dir(spark, "course_stats")
    write_stats_csv(_stats(spark, data_dir), out)
    return read_stats_table(spark, out)


def top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k (course, professor) rows with the highest average grade."""
    return R.top_courses(_stats(spark, data_dir))


def courses_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose average grade reaches ``threshold``, best k first."""
    return R.courses_above(_stats(spark, data_dir))


def top_professors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Professors by the unweighted mean of their stats rows' averages (a mean of means)."""
    return R.top_professors(_stats(spark, data_dir))


def subject_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best k rows whose course code contains one of ``words``, ignoring case."""
    return R.subject_by_code(_stats(spark, data_dir))


def subject_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best k rows whose course title names an AI subject."""
    s = _sheets(spark, data_dir)
    return R.subject_by_title(G.course_stats(s), s)


def department_grade_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets, students and mean grade of each department and year."""
    return T.department_grade_trends(_sheets(spark, data_dir))


def professor_grading_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient and strict professors, measured against what their courses usually give."""
    return T.professor_grading_tendency(_sheets(spark, data_dir))


def predict_course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from all earlier years, save the model, and predict the sheets of the latest year."""
    graded = materialize(T.graded_sheets(_sheets(spark, data_dir)))
    latest = graded.agg(F.max("year")).first()[0] or ""
    out = new_result(spark, "difficulty_model")
    T.fit_difficulty(graded.where(F.col("year") < latest)).write.mode("errorifexists").parquet(out)
    publish(spark, "difficulty_model", data_dir, out)
    predicted = T.predict_difficulty(graded.where(F.col("year") == latest), spark.read.parquet(out))
    return predicted.select("id", "course_code", "gpa", "predicted_gpa")
