"""Comparison jobs over a data directory: courses and professors set against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelens.operators import comparisons as C
from gradelens.sources.tables import COURSE_REVIEWS, GRADE_SHEETS, QUESTIONS, load_table


def compare_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The courses that each question weighs against each other, easiest first."""
    return C.compare_courses(*(load_table(spark, data_dir, t) for t in (QUESTIONS, GRADE_SHEETS, COURSE_REVIEWS)))


def related_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each course, the ten that the same chat sessions ask about most typically."""
    return C.related_courses(load_table(spark, data_dir, QUESTIONS), load_table(spark, data_dir, GRADE_SHEETS))


def fair_course_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course ratings corrected for harsh and generous reviewers."""
    return C.fair_course_ratings(load_table(spark, data_dir, COURSE_REVIEWS))


def professor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each professor's grading next to what reviews say about them."""
    return C.professor_profile(load_table(spark, data_dir, GRADE_SHEETS), load_table(spark, data_dir, COURSE_REVIEWS))
