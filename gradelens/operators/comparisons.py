"""Courses and professors set against each other: what questions compare, what sessions ask about
together, ratings corrected for who rated, and grades next to reviews."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradelens.functions.numbers import star_value
from gradelens.functions.text import WHITE_SPACE_CLASS, compact_code, strip_ws
from gradelens.operators.grades import course_avg_grade, course_catalogue, with_gpa
from gradelens.operators.joins import join_spread, one_per_key
from gradelens.operators.questions import named_courses
from gradelens.operators.reviews import course_avg_rating
from gradelens.sources.tables import materialize

#: Reviewers behind these names are unknown people.
UNKNOWN_REVIEWERS = ("", "anon")
_TITLES = rf"(?i)^(?:{WHITE_SPACE_CLASS}|dr\.|prof\.)+"


def compare_courses(questions: DataFrame, sheets: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each course of a question that names two or more, with grade and rating, easiest first."""
    named = named_courses(questions, course_catalogue(sheets), "query_id")
    several = (named.groupBy("query_id").agg(F.collect_set("course_code").alias("codes")).where(F.size("codes") > 1)
               .select("query_id", F.explode("codes").alias("course_code")))
    figures = course_avg_grade(sheets).join(course_avg_rating(reviews), "course_code", "left")
    easiest = Window.partitionBy("query_id").orderBy(F.desc_nulls_last("avg_grade"), "course_code")
    return (join_spread(several, figures, "course_code", "query_id")
            .select("query_id", F.row_number().over(easiest).alias("rank"), "course_code", "avg_grade", "avg_star"))


def related_courses(questions: DataFrame, sheets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` courses that share most of their asking sessions with each course (Jaccard likeness).

    A session counts once for a pair of courses, however often it asks, so it gives at most one row per pair of courses.
    """
    asked = materialize(named_courses(questions, course_catalogue(sheets), "session_id").distinct())
    sessions = asked.groupBy("course_code").agg(F.count(F.lit(1)).alias("n"))
    codes = asked.groupBy("session_id").agg(F.array_sort(F.collect_list("course_code")).alias("codes")).where(F.size("codes") > 1)
    pairs = (codes.select("codes", F.posexplode("codes").alias("at", "one"))
             .select("one", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("two"))
             .groupBy("one", "two").agg(F.count(F.lit(1)).alias("together")))
    both = pairs.select(F.explode(F.array(F.struct(F.col("one").alias("course_code"), F.col("two").alias("related_code")),
                                          F.struct(F.col("two").alias("course_code"), F.col("one").alias("related_code")))).alias("p"),
                        "together").select("p.*", "together")
    counted = (both.join(sessions, "course_code")
               .join(sessions.select(F.col("course_code").alias("related_code"), F.col("n").alias("m")), "related_code"))
    likeness = F.col("together") / (F.col("n") + F.col("m") - F.col("together"))
    best = Window.partitionBy("course_code").orderBy(F.desc("likeness"), "related_code")
    return (counted.withColumn("likeness", likeness).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("course_code", "rank", "related_code", "together", "likeness"))


def fair_course_ratings(reviews: DataFrame, lowest: float = 1.0, highest: float = 5.0, error: float = 1e-4) -> DataFrame:
    """Course levels that allow for harsh and generous reviewers.

    Course levels and reviewer tendencies together minimise the squared error of all ratings plus the
    squared tendencies. For given levels, the best tendencies are known, so only the levels are searched,
    by conjugate gradients: each step is one pass over the reviewers' ratings, and only a number per course
    comes back. Unknown reviewers have no tendency.
    """
    valid = reviews.select("id", "username", compact_code("interaction_type").alias("course_code"), star_value("overall_star").alias("star"))
    rated = one_per_key(valid, "id").where((F.col("course_code") != "") & F.col("star").between(lowest, highest))
    known = F.when(~F.col("username").isin(*UNKNOWN_REVIEWERS), F.col("username"))
    cells = materialize(rated.groupBy("course_code", known.alias("reviewer")).agg(F.count(F.lit(1)).alias("n"), F.sum("star").alias("stars")))
    courses = cells.groupBy("course_code").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars")).orderBy("course_code").toPandas()
    number = reviews.sparkSession.createDataFrame(list(enumerate(courses["course_code"])), "course int, course_code string")
    people = materialize(cells.where("reviewer is not null").join(F.broadcast(number), "course_code").groupBy("reviewer").agg(
        F.collect_list("course").alias("courses"), F.collect_list("n").alias("n"), F.sum("stars").alias("stars")))
    count, stars = courses["n"].to_numpy(np.float64), courses["stars"].to_numpy(np.float64)

    def explained(levels: np.ndarray | None) -> np.ndarray:
        """Per course, the part of its ratings' sum that tendencies explain, given stars (None) or course levels."""
        def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(count))
            for part in parts:
                for which, n, given in zip(part["courses"], part["n"], part["stars"], strict=True):
                    total[which] += n * ((given if levels is None else n @ levels[which]) / (n.sum() + 1))
            used = np.flatnonzero(total)
            yield pd.DataFrame({"course": used, "total": total[used]})

        sums = people.mapInPandas(add, "course int, total double").groupBy("course").agg(F.sum("total").alias("total")).toPandas()
        out = np.zeros(len(count))
        out[sums["course"]] = sums["total"]
        return out

    levels = stars / np.maximum(count, 1)
    rest = stars - explained(None) - (count * levels - explained(levels))
    step = scaled = rest / np.maximum(count, 1)
    while len(count) and np.abs(scaled).max() > error * 1e-3:
        image = count * step - explained(step)
        length = (rest @ scaled) / (step @ image)
        levels, new = levels + length * step, rest - length * image
        if np.abs(new).max() < 1e-12:
            break
        step, scaled, rest = new / count + (new @ (new / count)) / (rest @ scaled) * step, new / count, new
    found = zip(courses["course_code"], map(int, count), (stars / np.maximum(count, 1)).tolist(), levels.tolist(), strict=True)
    return reviews.sparkSession.createDataFrame(list(found), "course_code string, ratings long, avg_star double, fair_star double")


def professor_profile(sheets: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every professor's sheets and mean grade next to the number and mean star of the reviews about them.

    Sheets print names and reviews carry e-mail addresses: a review is about the one professor of its course whose
    initial and last name stand before the ``@``. One that fits several is about none.
    """
    words = F.filter(F.split(F.lower(F.regexp_replace("part", _TITLES, "")), f"{WHITE_SPACE_CLASS}+"), lambda w: w != "")
    graded = with_gpa(sheets).select("id", "gpa_h", compact_code("course_code").alias("course"), F.explode(F.split("prof_name", ",")).alias("part"))
    named = (graded.withColumn("words", words).where(F.size("words") > 0)
             .select("id", "gpa_h", "course", F.array_join("words", " ").alias("professor"),
                     F.concat(F.substring(F.element_at("words", 1), 1, 1), F.element_at("words", -1)).alias("handle")).distinct())
    taught = named.groupBy("professor").agg(F.count(F.lit(1)).alias("sheets"), F.try_divide(F.sum("gpa_h"), F.count("gpa_h") * 100).alias("avg_grade"))
    one = (named.where("course <> ''").groupBy("course", "handle")
           .agg(F.min("professor").alias("professor"), F.max("professor").alias("other")).where("professor = other").drop("other"))
    address = F.lower(strip_ws("prof_email"))
    about = (one_per_key(reviews.select("id", compact_code("interaction_type").alias("course"), star_value("overall_star").alias("star"),
                                        F.when(address.contains("@"), F.substring_index(address, "@", 1)).alias("handle")), "id")
             .groupBy("course", "handle").agg(F.count(F.lit(1)).alias("n"), F.sum("star").alias("stars"), F.count("star").alias("rated")))
    seen = about.join(one, ["course", "handle"]).groupBy("professor").agg(
        F.sum("n").alias("reviews"), F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_star"))
    return taught.join(seen, "professor", "left").select(
        "professor", "sheets", "avg_grade", F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_star")
