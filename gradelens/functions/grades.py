"""Grade scale and grade-sheet column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradelens.functions.numbers import hundredths_of, usable_count

# The thirteen grades of a sheet, in sheet order.
GRADES: tuple[str, ...] = ("A*", "A", "B+", "B", "C+", "C", "D+", "D", "E", "F", "S", "S^", "X")

# Grade order used by the chat answer and the chart service.
CHART_ORDER: tuple[str, ...] = ("A", "A*", "B", "B+", "C", "C+", "D", "D+", "E", "F", "S", "S^", "X")

# Grade points of the ten point-bearing grades; S, S^ and X carry none.
GRADE_POINTS: dict[str, int] = {
    "A*": 10, "A": 10, "B+": 9, "B": 8, "C+": 7, "C": 6, "D+": 5, "D": 4, "E": 2, "F": 0,
}

# Head-count column of each grade in the grade_sheets table.
GRADE_COLUMNS: dict[str, str] = {
    "A*": "n_a_star", "A": "n_a", "B+": "n_b_plus", "B": "n_b", "C+": "n_c_plus", "C": "n_c",
    "D+": "n_d_plus", "D": "n_d", "E": "n_e", "F": "n_f", "S": "n_s", "S^": "n_s_hat", "X": "n_x",
}


def grade_cell(grade: str, columns: Mapping[str, str] = GRADE_COLUMNS) -> Column:
    return F.col(f"`{columns[grade]}`")


def graded_count(columns: Mapping[str, str] = GRADE_COLUMNS,
                 points: Mapping[str, int] = GRADE_POINTS) -> Column:
    """Students with a point-bearing grade; unusable cells add nothing."""
    total = F.lit(0.0)
    for g in points:
        total = total + F.coalesce(usable_count(grade_cell(g, columns)), F.lit(0.0))
    return total


def grade_points_sum(columns: Mapping[str, str] = GRADE_COLUMNS,
                     points: Mapping[str, int] = GRADE_POINTS) -> Column:
    total = F.lit(0.0)
    for g, p in points.items():
        total = total + F.lit(float(p)) * F.coalesce(usable_count(grade_cell(g, columns)), F.lit(0.0))
    return total


def sheet_gpa_hundredths(columns: Mapping[str, str] = GRADE_COLUMNS,
                         points: Mapping[str, int] = GRADE_POINTS) -> Column:
    """GPA of a sheet in integer hundredths, rounded half-even on the binary quotient."""
    graded = graded_count(columns, points)
    quotient = grade_points_sum(columns, points) / graded
    return F.when(graded > 0, hundredths_of(quotient))


def grade_order_array(order: Sequence[str]) -> Column:
    return F.array(*[F.lit(g) for g in order])
