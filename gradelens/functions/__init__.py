"""Column expressions: text keys, number parsing, exact rounding and the grade scale."""

from gradelens.functions.grades import (
    CHART_ORDER,
    GRADE_COLUMNS,
    GRADE_POINTS,
    GRADES,
    grade_cell,
    sheet_gpa_hundredths,
)
from gradelens.functions.numbers import (
    half_even_quotient,
    round_binary,
    shortest_decimal,
    star_decimal,
    star_value,
    usable_count,
)
from gradelens.functions.text import (
    compact_code,
    first_match,
    first_number,
    has_text,
    strip_ws,
    trimmed_code,
    upper_code,
)

__all__ = [
    "CHART_ORDER", "GRADE_COLUMNS", "GRADE_POINTS", "GRADES", "compact_code", "first_match",
    "first_number", "grade_cell", "half_even_quotient", "has_text", "round_binary",
    "sheet_gpa_hundredths", "shortest_decimal", "star_decimal", "star_value", "strip_ws",
    "trimmed_code", "upper_code", "usable_count",
]
