"""Comparisons of courses and professors against plain Python over the generated tables."""

from __future__ import annotations

import datetime
import os
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from gradelens.functions.numbers import star_value
from gradelens.operators import comparisons as C
from gradelens.plans import comparisons as plans
from gradelens.plans import grades, streams
from gradelens.sources.tables import QUESTION_SCHEMA
from gradelens.streaming import jobs
from tables import data_root

WHICH = ["sf0.01", "odd"]


def named(spark, folder):
    """Question, session, time and named courses, once per question."""
    known = {r.course_code for r in grades.course_catalogue(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/questions.parquet").dropDuplicates(["query_id"]).collect():
        found = re.findall(r"\b[A-Z]{2,4}\s?[0-9]{2,3}[A-Z]?\b", (r.query or "").upper())
        yield r, {re.sub(r"\s", "", c) for c in found} & known


@pytest.mark.parametrize("which", WHICH)
def test_related_courses_share_sessions(spark, which):
    folder = f"{data_root()}/{which}"
    sessions = defaultdict(set)
    for q, codes in named(spark, folder):
        for c in codes:
            sessions[c].add(q.session_id)
    want = set()
    for one, asked in sessions.items():
        likeness = {two: Fraction(len(asked & other), len(asked | other)) for two, other in sessions.items() if two != one and asked & other}
        best = sorted(likeness, key=lambda c: (-likeness[c], c))[:10]
        want |= {(one, k + 1, two, len(asked & sessions[two]), float(likeness[two])) for k, two in enumerate(best)}
    assert want and set(map(tuple, plans.related_courses(spark, folder).collect())) == want


@pytest.mark.parametrize("which", WHICH)
def test_fair_ratings_solve_the_least_squares_problem(spark, which):
    folder = f"{data_root()}/{which}"
    table = spark.read.parquet(f"{folder}/course_reviews.parquet").dropDuplicates(["id"])
    rows = [(r.interaction_type.replace(" ", "").upper(), r.username, r.star) for r in
            table.select("interaction_type", "username", star_value("overall_star").alias("star")).where("star between 1 and 5").collect()
            if (r.interaction_type or "").replace(" ", "")]
    courses, people = sorted({c for c, _, _ in rows}), sorted({u for _, u, _ in rows if u not in (None, "", "anon")})
    design = np.zeros((len(rows) + len(people), len(courses) + len(people)))
    target = np.array([s for *_, s in rows] + [0.0] * len(people))
    for k, (c, u, _) in enumerate(rows):
        design[k, courses.index(c)] = 1
        if u in people:
            design[k, len(courses) + people.index(u)] = 1
    design[len(rows):, len(courses):] = np.eye(len(people))
    fair = dict(zip(courses, np.linalg.lstsq(design, target)[0], strict=False))
    found = {r.course_code: r for r in plans.fair_course_ratings(spark, folder).collect()}
    assert set(found) == set(courses)
    assert all(abs(found[c].fair_star - fair[c]) < 1e-3 for c in courses)
    for c in courses[:50]:
        stars = [s for d, _, s in rows if d == c]
        assert found[c].ratings == len(stars) and abs(found[c].avg_star - np.mean(stars)) < 1e-9


def test_ratings_by_unknown_people_stay_as_they_are(spark):
    rows = [(1, "anon", "A1", "2"), (2, None, "a 1", "4"), (3, "", "B2", "5"), (4, "x", None, "5"), (5, "x", "C", "9")]
    table = spark.createDataFrame(rows, "id long, username string, interaction_type string, overall_star string")
    assert sorted(map(tuple, C.fair_course_ratings(table).collect())) == [("A1", 2, 3.0, 3.0), ("B2", 1, 5.0, 5.0)]
    assert C.fair_course_ratings(table.limit(0)).count() == 0


@pytest.mark.parametrize("which", WHICH)
def test_professor_profiles_match_addresses_to_names(spark, which):
    folder = f"{data_root()}/{which}"
    sheets, gpa = defaultdict(set), {r.id: r.gpa for r in grades.offering_gpa(spark, folder).collect()}
    fits = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/grade_sheets.parquet").collect():
        for part in (r.prof_name or "").split(","):
            words = re.sub(r"^(\s|dr\.|prof\.)+", "", part, flags=re.I).lower().split()
            if words:
                sheets[" ".join(words)].add(r.id)
                fits[(r.course_code or "").replace(" ", "").upper(), words[0][0] + words[-1]].add(" ".join(words))
    stars = defaultdict(list)
    table = spark.read.parquet(f"{folder}/course_reviews.parquet").dropDuplicates(["id"])
    for r in table.select("interaction_type", "prof_email", star_value("overall_star").alias("star")).collect():
        course, mail = (r.interaction_type or "").replace(" ", "").upper(), (r.prof_email or "").strip().lower()
        if course and "@" in mail and len(who := fits.get((course, mail.split("@")[0]), ())) == 1:
            stars[min(who)].append(r.star)
    mean = lambda values: np.mean(v) if (v := [x for x in values if x is not None]) else None
    found = {r.professor: r for r in plans.professor_profile(spark, folder).collect()}
    assert set(found) == set(sheets) and any(stars.values())
    for who, r in found.items():
        assert (r.sheets, r.reviews) == (len(sheets[who]), len(stars[who]))
        for a, b in ((r.avg_grade, mean(gpa[i] for i in sheets[who])), (r.avg_star, mean(stars[who]))):
            assert (a is None) == (b is None) and abs((a or 0) - (b or 0)) < 1e-9


@pytest.mark.parametrize("which", WHICH)
def test_demand_counts_each_question_in_its_week(spark, which):
    folder = f"{data_root()}/{which}"
    want = defaultdict(set)
    for q, codes in named(spark, folder):
        day = q.asked_at.date()
        for c in codes:
            want[c, day - datetime.timedelta(days=day.weekday())].add((q.query_id, q.session_id))
    found = streams.course_demand_stream(spark, folder).collect()
    assert {tuple(r) for r in found} == {(*key, len(v), len({s for _, s in v})) for key, v in want.items()}


def test_demand_is_the_same_for_every_split_and_restart(spark, tmp_path):
    # Made-up questions; the third is late, and the first comes again in a later file.
    at = datetime.datetime(2024, 1, 7, 23, 59)
    rows = [(1, at, "s", "AA100 or BB200?"), (2, at + datetime.timedelta(minutes=1), "s", "aa 100, AA100"), (3, at, "t", "AA100"), (1, at, "s", "AA100 or BB200?")]
    catalogue = spark.createDataFrame([("AA100",), ("BB200",)], "course_code string")
    os.makedirs(f"{tmp_path}/in")
    for k, row in enumerate(rows):
        spark.createDataFrame([row], QUESTION_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{k}")
        jobs.course_demand_stream(spark, f"{tmp_path}/in/*", catalogue, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    monday = datetime.date(2024, 1, 1)
    assert sorted(map(tuple, jobs.stored_course_demand(spark, f"{tmp_path}/out").collect())) == [
        ("AA100", monday, 2, 2), ("AA100", datetime.date(2024, 1, 8), 1, 1), ("BB200", monday, 1, 1)]
