"""Rankings over course statistics: top courses, threshold lists, professors, subjects.

Each ranking is a global top-k, which Spark runs as ``TakeOrderedAndProject``: every
task keeps its own k best rows and only those reach the final merge, so the cost is
one pass over the stats with no full sort and no shuffle of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelens.functions.text import compact_code, order_key
from gradelens.operators.grades import first_offering

# Substrings of a course code that mark an AI-related subject.
SUBJECT_CODE_WORDS: tuple[str, ...] = ("AI", "ML", "CS", "EE")
# Substrings of a course title that mark an AI-related subject.
SUBJECT_TITLE_WORDS: tuple[str, ...] = ("AI", "ML", "Machine Learning", "Deep Learning", "Data Science")


def stats_order() -> list[Column]:
    """Average grade descending with NULLs last, then code and professor in code-point order."""
    return [F.col("avg_grade").desc_nulls_last(), order_key("course_code").asc(),
            order_key("prof_name").asc()]


def _any_substring_ci(c: Column, words: Sequence[str]) -> Column:
    """Case-insensitive plain substring test; NULL text never matches."""
    low = F.lower(c)
    out = F.lit(False)
    for w in words:
        out = out | low.contains(w.lower())
    return F.coalesce(out, F.lit(False))


def ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based rank; a top-k, not a full sort."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_courses(stats: DataFrame, k: int = 10) -> DataFrame:
    """The k (course, professor) rows with the highest average grade."""
    return ranked(stats, stats_order(), k).select("rank", "course_code", "prof_name", "avg_grade", "samples")


def courses_above(stats: DataFrame, threshold: float = 8.0, k: int = 10) -> DataFrame:
    """Rows whose average grade reaches ``threshold``, best k first."""
    kept = stats.where(F.col("avg_grade") >= F.lit(float(threshold)))
    return top_courses(kept, k)


def top_professors(stats: DataFrame, k: int = 10, tie_places: int = 6) -> DataFrame:
    """Professors by the unweighted mean of their stats rows' averages (a mean of means).

    NULL and empty names are excluded. The mean is summed as decimals, so it does not
    depend on the order rows arrive in; values equal to ``tie_places`` decimals tie.
    """
    per_prof = (stats.where(F.col("prof_name").isNotNull() & (F.col("prof_name") != ""))
                .groupBy("prof_name")
                .agg(F.avg(F.col("avg_grade").cast("decimal(30,15)")).alias("mean"))
                .select("prof_name", F.col("mean").cast("double").alias("avg_grade")))
    order = [F.round(F.col("avg_grade"), tie_places).desc_nulls_last(), F.col("prof_name").asc()]
    return ranked(per_prof, order, k).select("rank", "prof_name", "avg_grade")


def subject_by_code(stats: DataFrame, k: int = 10,
                    words: Sequence[str] = SUBJECT_CODE_WORDS) -> DataFrame:
    """Best k rows whose course code contains one of ``words``, ignoring case."""
    return top_courses(stats.where(_any_substring_ci(F.col("course_code"), words)), k)


def subject_by_title(stats: DataFrame, sheets: DataFrame, k: int = 10,
                     words: Sequence[str] = SUBJECT_TITLE_WORDS) -> DataFrame:
    """Best k rows whose course title names an AI subject.

    The title is the stats table's own ``course_name`` when it has one, else that of
    the code's first sheet.
    """
    if "course_name" in stats.columns:
        joined = stats.withColumn("course_title", F.col("course_name")).drop("course_name")
    else:
        titles = first_offering(sheets, ["course_title"]).select(F.col("course_code").alias("code"),
                                                                 "course_title")
        keyed = stats.withColumn("code", compact_code("course_code"))
        joined = keyed.join(titles, "code", "left").drop("code")
    kept = joined.where(_any_substring_ci(F.col("course_title"), words))
    return (ranked(kept, stats_order(), k)
            .select("rank", "course_code", "prof_name", "avg_grade", "samples", "course_title"))
