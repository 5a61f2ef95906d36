"""Question-log operators: mentions, intent rules, course resolution and course cards.

Every job works on a whole table of questions. Lookups are answered once per distinct
argument (code or threshold) and joined back, so a code that a third of all questions
ask about costs one lookup; the join back splits it over tasks. Repeated questions are
removed after the small result columns are computed, so no question text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.grades import CHART_ORDER, GRADE_COLUMNS, GRADES, grade_cell
from gradelens.functions.numbers import usable_count
from gradelens.functions.text import (
    CANDIDATE_CODE_PATTERN,
    CODE_PATTERN,
    PLANNER_CODE_PATTERN,
    contains_any,
    first_match,
    first_number,
    order_key,
    remove_ws,
    strip_ws,
)
from gradelens.operators.joins import join_spread, one_per_key

# Keyword rules of the answering service, checked in this order after a course code.
GRADE_COUNT_WORDS: tuple[str, ...] = ("how many",)
HIGH_GRADE_WORDS: tuple[str, ...] = (
    "good grading", "best grading", "easy grading", "a centric", "high average", "average above",
    "average over", "average grading of",
)
AI_ML_WORDS: tuple[str, ...] = ("ai", "ml", "machine learning", "artificial intelligence", "data science")

# Keyword rules of the planner, checked in this order after a course code.
PLANNER_GRADE_WORDS: tuple[str, ...] = ("average grade", "avg grade", "grading")
PLANNER_SUBJECT_WORDS: tuple[str, ...] = ("ai", "machine learning", "ml", "data", "deep learning")

DEFAULT_THRESHOLD = 8.0
# Lengths of the texts CODE_PATTERN can match: 2-3 letters, 3 digits, optional letter.
CODE_LENGTHS: tuple[int, ...] = (5, 6, 7)


def distinct_questions(questions: DataFrame) -> DataFrame:
    """One row per query_id; repeated deliveries of a question are identical copies."""
    return one_per_key(questions, "query_id")


def asked_code(text: str | Column) -> Column:
    """First course code in the upper-cased text, NULL if none."""
    t = F.col(text) if isinstance(text, str) else text
    return first_match(F.upper(t), CODE_PATTERN)


def extract_mentions(questions: DataFrame) -> DataFrame:
    """First course code and first number (8.0 if none) of each question."""
    return distinct_questions(questions.select(
        "query_id", asked_code("query").alias("code"), first_number("query", DEFAULT_THRESHOLD).alias("number")))


def label_questions(questions: DataFrame) -> DataFrame:
    """Intent and argument of each question by the answering service's rules."""
    t = F.lower(strip_ws("query"))
    code = first_match(F.upper(t), CODE_PATTERN)
    intent = (F.when(code.isNotNull(), "course_query")
              .when(contains_any(t, list(GRADE_COUNT_WORDS)), "grade_count")
              .when(contains_any(t, list(HIGH_GRADE_WORDS)), "high_grade_courses")
              .when(contains_any(t, list(AI_ML_WORDS)), "ai_ml_courses")
              .otherwise("unknown"))
    labelled = (questions.select("query_id", intent.alias("intent"), code.alias("code"), t.alias("_t"))
                .select("query_id", "intent",
                        F.when(F.col("intent") == "course_query", F.col("code")).alias("code"),
                        F.when(F.col("intent") == "high_grade_courses",
                               first_number("_t", DEFAULT_THRESHOLD)).alias("threshold")))
    return distinct_questions(labelled)


def label_questions_planner(questions: DataFrame) -> DataFrame:
    """Planner action and argument of each question by the planner's rules."""
    q = F.col("query")
    low = F.lower(q)
    code = first_match(q, PLANNER_CODE_PATTERN)
    action = (F.when(code.isNotNull(), "get_course_info")
              .when(contains_any(low, list(PLANNER_GRADE_WORDS)), "get_top_courses")
              .when(contains_any(low, list(PLANNER_SUBJECT_WORDS)), "get_subject_courses")
              .otherwise("general"))
    labelled = (questions.select("query_id", action.alias("action"), code.alias("_code"), q)
                .select("query_id", "action",
                        F.when(F.col("action") == "get_course_info", F.col("_code"))
                        .when(F.col("action") == "get_subject_courses", F.lit("AI")).alias("arg"),
                        F.when(F.col("action") == "get_top_courses",
                               first_number("query", DEFAULT_THRESHOLD)).alias("threshold")))
    return distinct_questions(labelled)


def code_candidates(text: str | Column) -> Column:
    """Every code-like phrase of the text, upper-cased, from left to right."""
    return F.regexp_extract_all(F.upper(text), F.lit(CANDIDATE_CODE_PATTERN), F.lit(0))


def named_courses(questions: DataFrame, catalogue: DataFrame, *keys: str) -> DataFrame:
    """``keys, course_code``: every catalogued course that a question names, once per question. Also for streams."""
    codes = F.array_distinct(F.transform(code_candidates("query"), remove_ws))
    named = questions.select(*keys, F.explode(codes).alias("course_code"))
    return join_spread(named, catalogue.select("course_code"), "course_code", keys[0], "inner")


def resolve_course_codes(questions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The first code-like phrase of each question that is a catalogued course, else NULL.

    Candidates are exploded with their position and joined to the catalogue; the earliest
    known candidate wins. A question without candidates keeps one row.
    """
    candidates = (questions.select("query_id", F.posexplode_outer(code_candidates("query")).alias("pos", "cand"))
                  .select("query_id", "pos", remove_ws("cand").alias("course_code")))
    known = join_spread(candidates, catalogue.select("course_code", F.col("course_code").alias("known")),
                        "course_code", "query_id")
    first = F.min(F.when(F.col("known").isNotNull(), F.struct("pos", "known")))
    return known.groupBy("query_id").agg(first.alias("f")).select("query_id", F.col("f.known").alias("code"))


def asked_terms(questions: DataFrame) -> DataFrame:
    """Distinct course codes asked about (first code of each question)."""
    return (questions.select(asked_code("query").alias("term"))
            .where(F.col("term").isNotNull()).distinct())


def substrings(c: Column, lengths: Sequence[int] = CODE_LENGTHS) -> Column:
    """All substrings of ``c`` with the given lengths (the whole text if it is shorter)."""
    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(c) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substr(c, i, F.lit(n)))

    return F.array_distinct(F.flatten(F.array(*[of_length(n) for n in lengths])))


def containing_keys(terms: DataFrame, keys: DataFrame, key_col: str,
                    lengths: Sequence[int] = CODE_LENGTHS) -> DataFrame:
    """Pairs (term, key) where upper(key) contains the term as a substring.

    Rewritten as an equi-join: each key is expanded into its substrings of every
    length a term can have, and those are joined to the terms. Work grows with the
    number of keys times their length, not with keys times terms.
    """
    pieces = (keys.select(key_col, F.explode(substrings(F.upper(key_col), lengths)).alias("term"))
              .distinct())
    return pieces.join(terms, "term")


def first_stats_row(matches: DataFrame, group: str) -> DataFrame:
    """Per ``group``: the first matching stats row by (course_code, prof_name) and the count."""
    first = F.min(F.struct(order_key("course_code").alias("k1"), order_key("prof_name").alias("k2"),
                           "course_code", "prof_name", "avg_grade", "samples"))
    return (matches.groupBy(group)
            .agg(first.alias("f"), F.count("course_code").alias("matches"))
            .select(group, "f.course_code", "f.prof_name", "f.avg_grade", "f.samples", "matches"))


def course_lookup(questions: DataFrame, stats: DataFrame) -> DataFrame:
    """Exact, case-insensitive code lookup for every code asked about."""
    return lookup_codes(asked_terms(questions).withColumnRenamed("term", "code"), stats)


def lookup_codes(codes: DataFrame, stats: DataFrame) -> DataFrame:
    """Exact, case-insensitive lookup of distinct ``code`` values against the stats."""
    hits = codes.join(stats.withColumn("code", F.upper("course_code")), "code")
    found = first_stats_row(hits, "code")
    out = codes.join(found, "code", "left")
    return out.select("code", "prof_name", "avg_grade", "samples",
                      F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))


def course_search(questions: DataFrame, stats: DataFrame) -> DataFrame:
    """Substring code lookup: the asked code also finds codes that contain it."""
    return search_terms(asked_terms(questions), stats)


def search_terms(terms: DataFrame, stats: DataFrame) -> DataFrame:
    """Substring lookup of distinct ``term`` values against the stats."""
    pairs = containing_keys(terms, stats.select("course_code").distinct(), "course_code")
    hits = pairs.join(stats, "course_code")
    found = first_stats_row(hits, "term")
    out = terms.join(found, "term", "left")
    return out.select("term", "course_code", "prof_name", "avg_grade", "samples",
                      F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))


def grade_distribution_substring(questions: DataFrame, sheets: DataFrame,
                                 order: Sequence[str] = CHART_ORDER) -> DataFrame:
    """Grade totals per asked code over every sheet whose upper-cased code contains it.

    Sheets are first summed per distinct upper-cased code (map-side combined), so the
    substring join sees one row per code, not per sheet.
    """
    return distribution_for_terms(asked_terms(questions), sheets, order)


def distribution_for_terms(terms: DataFrame, sheets: DataFrame,
                           order: Sequence[str] = CHART_ORDER) -> DataFrame:
    """Grade totals of distinct ``term`` values over the sheets whose code contains them."""
    sums = [F.sum(usable_count(grade_cell(g, GRADE_COLUMNS))).alias(f"g{i}") for i, g in enumerate(GRADES)]
    per_code = (sheets.select(F.upper("course_code").alias("code"), *GRADE_COLUMNS.values())
                .where(F.col("code").isNotNull()).groupBy("code").agg(*sums))
    pairs = containing_keys(terms, per_code.select("code"), "code")
    per_term = (pairs.join(per_code, "code").groupBy("term")
                .agg(*[F.sum(f"g{i}").alias(f"g{i}") for i in range(len(GRADES))]))
    pos = {g: i + 1 for i, g in enumerate(order)}
    rows = F.array(*[F.struct(F.lit(g).alias("grade"), F.lit(pos[g]).alias("grade_pos"),
                              F.coalesce(F.col(f"g{i}"), F.lit(0.0)).alias("students"))
                     for i, g in enumerate(GRADES)])
    return per_term.select("term", F.inline(rows)).where(F.col("students") > 0)
