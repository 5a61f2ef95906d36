"""String expressions shared by the jobs: Unicode trimming, blank tests and course keys.

Everything here returns a Spark ``Column`` built from native functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: the C0 controls tab to carriage
# return, NEXT LINE (U+0085) and the separator categories (space, no-break spaces,
# the en/em space block, line and paragraph separators, ideographic space).
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# Course-code and number patterns used by the question jobs.
# First course code in upper-cased text (answering service).
CODE_PATTERN = r"[A-Z]{2,3}[0-9]{3}[A-Z]?"
# Course code as a whole word, case-sensitive (planner).
PLANNER_CODE_PATTERN = r"(?U)\b[A-Z]{2,3}[0-9]{3}\b"
# Code-like phrases: two to four letters, an optional space, two or three digits.
CANDIDATE_CODE_PATTERN = r"(?U)\b[A-Z]{2,4}" + WHITE_SPACE_CLASS + r"?[0-9]{2,3}[A-Z]?\b"
# First number in a text.
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (Python's ``str.strip``)."""
    ws = WHITE_SPACE_CLASS
    return F.regexp_replace(col_of(c), rf"^{ws}+|{ws}+\z", "")


def remove_ws(c: str | Column) -> Column:
    """Remove every Unicode white-space character."""
    return F.regexp_replace(col_of(c), WHITE_SPACE_CLASS, "")


def has_text(c: str | Column) -> Column:
    """True when the text holds a character that is not white space; NULL text is false."""
    return F.coalesce(col_of(c).rlike(r"[^\t\n\x0B\f\r\x{85}\p{Z}]"), F.lit(False))


def compact_code(c: str | Column) -> Column:
    """Course key with every U+0020 space removed, then upper-cased."""
    return F.upper(F.replace(col_of(c), F.lit(" "), F.lit("")))


def trimmed_code(c: str | Column) -> Column:
    """Course key with outer white space removed, then upper-cased."""
    return F.upper(strip_ws(c))


def upper_code(c: str | Column) -> Column:
    """Course key upper-cased only."""
    return F.upper(col_of(c))


def nonempty(c: Column) -> Column:
    """NULL for the empty string, the value otherwise."""
    return F.nullif(c, F.lit(""))


def first_match(c: str | Column, pattern: str) -> Column:
    """First match of ``pattern`` in the text, NULL when there is none."""
    return nonempty(F.regexp_extract(col_of(c), f"({pattern})", 1))


def first_number(c: str | Column, default: float | None = 8.0) -> Column:
    """First unsigned decimal number in the text as a double, ``default`` if none."""
    found = first_match(c, NUMBER_PATTERN).try_cast("double")
    return found if default is None else F.coalesce(found, F.lit(float(default)))


def contains_any(c: Column, words: list[str]) -> Column:
    """Plain substring test against several words."""
    out = F.lit(False)
    for w in words:
        out = out | c.contains(w)
    return out


def order_key(c: str | Column) -> Column:
    """Sort key for code-point order with NULL treated as the empty string."""
    return F.coalesce(col_of(c), F.lit(""))
