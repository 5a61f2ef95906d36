"""Small invented tables for the edge-case tests."""

from __future__ import annotations

from gradelens.functions.grades import GRADE_COLUMNS, GRADES
from gradelens.sources.tables import GRADE_SHEET_SCHEMA, QUESTION_SCHEMA, REVIEW_SCHEMA


def sheet(id_, code, title, prof, counts, semester="Odd", year="2020"):
    cells = [counts.get(g, "0") for g in GRADES]
    return (id_, code, title, prof, semester, year, *cells)


# Invented grade sheets: plain, blank cell, F and X, the 307/40 rounding case,
# S only, and a dirty code with a junk count.
SHEETS = [
    sheet(1, "MSE303", "Materials", "P", {"A*": "1", "A": "9", "B": "10"}),
    sheet(2, "MSE303", "Materials", "P", {"A": "", "B": "1", "C": "1"}),
    sheet(3, "MSE303", "Materials", "Q", {"A": "2", "F": "2", "X": "1"}),
    sheet(4, "EE210", "Circuits", "Q", {"B": "27", "C+": "13"}),
    sheet(5, "SEE624", "Sustainable Energy", "R", {"S": "12"}),
    sheet(6, "ee 210A", "Machine Learning", "R", {"A": "4", "B": "x"}),
]


def review(id_, key, text, star, topic=None):
    return (id_, "2024-01-01", "p@example.org", "u1", text, star, topic or key, key, "2024", "1")


# Invented reviews: a tab-only text, a half star, a blank star and a junk star.
REVIEWS = [
    review(1, "MSE 303", "Great course", "5"),
    review(2, "mse303", "\t", "4"),
    review(3, "MSE303", "Too hard", "2.5"),
    review(4, "EE210", "Fine", ""),
    review(5, "EE210", "Clear lectures", "4"),
    review(6, "CS999", "No grades yet", "bad"),
]

QUESTIONS = [
    (1, "Should I take MSE303?"), (2, "is ee210 tough?"), (3, "Average grade in AE201A"),
    (4, "Which AI/ML courses have good grading?"), (5, "Top 10 courses with good grading"),
    (6, "How many students got B+"), (7, "explain this"), (8, "top 10 or mse 303"),
]


def sheets_df(spark, rows=SHEETS):
    return spark.createDataFrame(rows, GRADE_SHEET_SCHEMA)


def reviews_df(spark, rows=REVIEWS):
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def questions_df(spark, rows=QUESTIONS):
    import datetime

    ts = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(q, ts, "s", t) for q, t in rows], QUESTION_SCHEMA)


__all__ = ["GRADE_COLUMNS", "QUESTIONS", "REVIEWS", "SHEETS", "questions_df", "reviews_df", "sheets_df"]
