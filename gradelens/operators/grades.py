"""Grade-sheet operators: sheet GPA, course statistics, distributions and shares.

All take the raw ``grade_sheets`` DataFrame (every cell a string) and return a new
DataFrame. Aggregations group on the course key only after the per-row expressions,
so Spark does a partial aggregate per task and a single shuffle on the key; a course
with a third of all sheets is pre-aggregated map-side before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradelens.functions.grades import (
    CHART_ORDER,
    GRADE_COLUMNS,
    GRADE_POINTS,
    GRADES,
    grade_cell,
    graded_count,
    sheet_gpa_hundredths,
)
from gradelens.functions.numbers import (
    half_even_quotient,
    is_blank_or_usable,
    round_binary,
    usable_count,
)
from gradelens.functions.text import compact_code, strip_ws, trimmed_code, upper_code

CODE_MODES = {"compact": compact_code, "trim": trimmed_code, "upper": upper_code}


def require_columns(df: DataFrame, needed: Sequence[str], what: str) -> None:
    """Fail with a clear error when a required column is missing."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}; "
                         f"found: {', '.join(df.columns)}")


def normalize_codes(sheets: DataFrame, code_col: str = "course_code") -> DataFrame:
    """The three spellings of each sheet's course code that the jobs match on."""
    c = F.col(code_col)
    return sheets.select(
        "id", c.alias("course_code"),
        compact_code(c).alias("code_compact"),
        trimmed_code(c).alias("code_trim"),
        upper_code(c).alias("code_upper"))


def with_gpa(sheets: DataFrame, columns: Mapping[str, str] = GRADE_COLUMNS,
             points: Mapping[str, int] = GRADE_POINTS) -> DataFrame:
    """Add ``gpa_h`` (GPA in integer hundredths) and ``graded`` to each sheet."""
    return sheets.withColumns({
        "gpa_h": sheet_gpa_hundredths(columns, points),
        "graded": graded_count(columns, points)})


def offering_gpa(sheets: DataFrame, columns: Mapping[str, str] = GRADE_COLUMNS,
                 points: Mapping[str, int] = GRADE_POINTS) -> DataFrame:
    """Grade-point average of each sheet, rounded half-even to 2 places."""
    return (with_gpa(sheets.select("id", "course_code", "prof_name", *columns.values()), columns, points)
            .select("id", "course_code", "prof_name",
                    (F.col("gpa_h") / 100.0).alias("gpa"), "graded"))


def course_stats(sheets: DataFrame, columns: Mapping[str, str] = GRADE_COLUMNS,
                 points: Mapping[str, int] = GRADE_POINTS) -> DataFrame:
    """Statistics per raw (course_code, prof_name): mean sheet GPA and number of sheets.

    Keys are not trimmed or case-folded; a NULL key is the empty string. The mean is
    taken over the sheets' two-place GPAs as integer hundredths and divided once, which
    gives the double nearest the exact mean whatever the partitioning.
    """
    keyed = with_gpa(sheets.select("course_code", "prof_name", *columns.values()), columns, points)
    return (keyed
            .groupBy(F.coalesce("course_code", F.lit("")).alias("course_code"),
                     F.coalesce("prof_name", F.lit("")).alias("prof_name"))
            .agg(F.sum("gpa_h").alias("sum_h"), F.count("gpa_h").alias("n_gpa"),
                 F.count(F.lit(1)).alias("samples"))
            .select("course_code", "prof_name",
                    (F.col("sum_h") / (F.col("n_gpa") * 100)).alias("avg_grade"),
                    "samples"))


def course_avg_grade(sheets: DataFrame, columns: Mapping[str, str] = GRADE_COLUMNS,
                     points: Mapping[str, int] = GRADE_POINTS) -> DataFrame:
    """Mean sheet GPA per compact course code, rounded half-even to 2 places exactly."""
    keyed = with_gpa(sheets.select(compact_code("course_code").alias("course_code"),
                                   *columns.values()), columns, points)
    return (keyed.where(F.col("course_code").isNotNull() & (F.col("course_code") != ""))
            .groupBy("course_code")
            .agg(F.sum("gpa_h").alias("sum_h"), F.count("gpa_h").alias("n_gpa"))
            .select("course_code",
                    (half_even_quotient(F.col("sum_h"), F.col("n_gpa")) / 100.0).alias("avg_grade")))


def course_catalogue(sheets: DataFrame, code_col: str = "course_code") -> DataFrame:
    """Distinct compact course codes, NULL and empty excluded."""
    code = compact_code(code_col)
    return (sheets.select(code.alias("course_code"))
            .where(F.col("course_code").isNotNull() & (F.col("course_code") != ""))
            .distinct())


def first_offering(sheets: DataFrame,
                   fields: Sequence[str] = ("course_title", "prof_name", "semester", "year")) -> DataFrame:
    """The sheet with the smallest id of each compact course code, with ``fields`` of it.

    A min over a struct led by the id is an ordinary aggregate, so it is combined
    map-side before the shuffle even for a course that owns most sheets.
    """
    first = F.min(F.struct("id", *fields))
    return (sheets.select(compact_code("course_code").alias("course_code"), "id", *fields)
            .where(F.col("course_code").isNotNull() & (F.col("course_code") != ""))
            .groupBy("course_code").agg(first.alias("f"))
            .select("course_code", "f.id", *[f"f.{c}" for c in fields]))


def grade_from_stats(stats: DataFrame) -> DataFrame:
    """Each compact code's grade as the first stats row (by raw code, then professor) gives it."""
    first = F.min(F.struct(F.coalesce("course_code", F.lit("")), F.coalesce("prof_name", F.lit("")),
                           F.col("avg_grade")))
    return (stats.select(compact_code("course_code").alias("code"), "course_code", "prof_name", "avg_grade")
            .where(F.col("code").isNotNull() & (F.col("code") != ""))
            .groupBy("code").agg(first.alias("f"))
            .select(F.col("code").alias("course_code"),
                    round_binary(F.col("f.avg_grade"), 2).alias("avg_grade")))


def _grade_totals(keyed: DataFrame, key: str, grades: Sequence[str], columns: Mapping[str, str],
                  strict: bool) -> DataFrame:
    """Wide per-key totals of each grade; strict mode zeroes a grade with any bad cell."""
    aggs = []
    for i, g in enumerate(grades):
        cell = grade_cell(g, columns)
        total = F.sum(usable_count(cell))
        if strict:
            is_nan = F.lower(strip_ws(cell)) == "nan"
            ok = F.coalesce(usable_count(cell).isNotNull() | is_nan, F.lit(False))
            total = F.when(F.min(ok.cast("int")) == 1, total)
        aggs.append(F.coalesce(total, F.lit(0.0)).alias(f"g{i}"))
    return keyed.groupBy(key).agg(*aggs)


def _long_form(wide: DataFrame, key: str, grades: Sequence[str], order: Sequence[str],
               keep_zero: bool) -> DataFrame:
    """Unpivot wide totals into (key, grade, grade_pos, students)."""
    pos = {g: i + 1 for i, g in enumerate(order)}
    rows = F.array(*[F.struct(F.lit(g).alias("grade"), F.lit(pos[g]).alias("grade_pos"),
                              F.col(f"g{i}").alias("students"))
                     for i, g in enumerate(grades)])
    out = wide.select(key, F.inline(rows))
    if not keep_zero:
        out = out.where(F.col("students") > 0)
    return out


def grade_distribution(sheets: DataFrame, match: str = "upper", strict: bool = False,
                       keep_zero: bool = False, order: Sequence[str] = GRADES,
                       columns: Mapping[str, str] = GRADE_COLUMNS,
                       code_col: str = "course_code") -> DataFrame:
    """Students per grade and course, summed over the course's sheets.

    ``match`` picks the course key (``upper``: raw code upper-cased; ``trim``: outer
    white space removed too; ``compact``: all spaces removed). ``strict`` zeroes a
    grade whenever any sheet of the course has a blank or unreadable cell for it
    (a ``nan`` cell adds nothing either way). ``keep_zero`` keeps all 13 grades.
    """
    require_columns(sheets, [code_col, *columns.values()], "grade table")
    key = CODE_MODES[match](F.col(code_col)).alias("course_code")
    keyed = sheets.select(key, *[grade_cell(g, columns) for g in GRADES]).where(F.col("course_code").isNotNull())
    wide = _grade_totals(keyed, "course_code", GRADES, columns, strict)
    return _long_form(wide, "course_code", GRADES, order, keep_zero)


def grade_share(sheets: DataFrame, columns: Mapping[str, str] = GRADE_COLUMNS) -> DataFrame:
    """Percentage of a course's students in each grade with a positive total, to 1 place."""
    dist = grade_distribution(sheets, columns=columns)
    total = F.sum("students").over(Window.partitionBy("course_code"))
    return dist.select("course_code", "grade",
                       round_binary(F.lit(100.0) * (F.col("students") / total), 1).alias("share"))


def validate_grade_sheets(sheets: DataFrame, columns: Mapping[str, str] = GRADE_COLUMNS) -> DataFrame:
    """Sheets with at least one unreadable head-count cell, listing the bad grades and texts."""
    cells = F.array(*[F.struct(F.lit(g).alias("grade"), grade_cell(g, columns).alias("value"),
                               (~is_blank_or_usable(grade_cell(g, columns))).alias("bad"))
                      for g in GRADES])
    bad = F.filter(cells, lambda x: x["bad"])
    return (sheets.select("id", "course_code", bad.alias("bad"))
            .where(F.size("bad") > 0)
            .select("id", "course_code",
                    F.transform("bad", lambda x: x["grade"]).alias("bad_grades"),
                    F.transform("bad", lambda x: x["value"]).alias("bad_values")))


__all__ = [
    "CHART_ORDER", "course_avg_grade", "course_catalogue", "course_stats",
    "first_offering", "grade_distribution", "grade_from_stats", "grade_share", "normalize_codes",
    "offering_gpa", "require_columns", "validate_grade_sheets",
]
