"""Question jobs over a data directory: each reads ``questions`` (and, where named,
``grade_sheets`` or ``intent_labels``) and returns the job's DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelens.operators import answers as A
from gradelens.operators import grades as G
from gradelens.operators import questions as Q
from gradelens.sources.tables import GRADE_SHEETS, INTENT_LABELS, QUESTIONS, load_table, materialize, shared_dir


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, QUESTIONS)


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First course code and first number (8.0 if none) of each question."""
    return Q.extract_mentions(_questions(spark, data_dir))


def label_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent and argument of each question by the answering service's rules."""
    return Q.label_questions(_questions(spark, data_dir))


def label_questions_planner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planner action and argument of each question by the planner's rules."""
    return Q.label_questions_planner(_questions(spark, data_dir))


def resolve_course_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first code-like phrase of each question that is a catalogued course, else NULL."""
    catalogue = G.course_catalogue(load_table(spark, data_dir, GRADE_SHEETS))
    return Q.resolve_course_codes(_questions(spark, data_dir), catalogue)


def course_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, case-insensitive code lookup for every code asked about."""
    stats = G.course_stats(load_table(spark, data_dir, GRADE_SHEETS))
    return Q.course_lookup(_questions(spark, data_dir), stats)


def course_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substring code lookup: the asked code also finds codes that contain it."""
    stats = G.course_stats(load_table(spark, data_dir, GRADE_SHEETS))
    return Q.course_search(_questions(spark, data_dir), stats)


def grade_distribution_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade totals per asked code over every sheet whose upper-cased code contains it."""
    return Q.grade_distribution_substring(_questions(spark, data_dir), load_table(spark, data_dir, GRADE_SHEETS))


def _stats_once(spark: SparkSession, sheets: DataFrame) -> DataFrame:
    """Course stats computed once for the several lookups of an answer job."""
    shared_dir(spark)
    return materialize(G.course_stats(sheets))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every question by the rule-based route (one or more rows per question)."""
    sheets = load_table(spark, data_dir, GRADE_SHEETS)
    return A.answer_questions(_questions(spark, data_dir), _stats_once(spark, sheets), sheets)


def classify_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-matching intent label for every question, always choosing one."""
    return A.classify_questions(_questions(spark, data_dir), load_table(spark, data_dir, INTENT_LABELS))


def answer_question_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every question as the live chat does."""
    sheets = load_table(spark, data_dir, GRADE_SHEETS)
    return A.answer_question_log(_questions(spark, data_dir), _stats_once(spark, sheets), sheets,
                                 load_table(spark, data_dir, INTENT_LABELS))
