"""Numeric parsing and rounding expressions.

Spark's ``round`` and ``bround`` on doubles go through the decimal string of the value,
so they can disagree with rounding on the exact binary value (307/40 is stored just
below 7.675). ``format_number`` rounds half-even on the binary value, so it is used for
every "round a double" step. Means of already-rounded values are kept in integers or
decimals and divided once, so results do not depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradelens.functions.text import WHITE_SPACE_CLASS, col_of

_WS = WHITE_SPACE_CLASS
# Unsigned decimal: digits, optionally a point and more digits.
UNSIGNED_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
# Signed decimal with an optional exponent.
SIGNED_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _trimmed_match(c: Column, pattern: str) -> Column:
    """The value of ``c`` without outer white space when it matches ``pattern`` in full, else NULL."""
    got = F.regexp_extract(c, rf"^{_WS}*({pattern}){_WS}*\z", 1)
    return F.nullif(got, F.lit(""))


def usable_count(c: str | Column) -> Column:
    """Head count of a grade cell as a double; NULL unless it is an unsigned decimal."""
    return _trimmed_match(col_of(c), UNSIGNED_DECIMAL).cast("double")


def is_blank_or_usable(c: str | Column) -> Column:
    """True for NULL, empty or white-space cells and for usable counts."""
    c = col_of(c)
    return c.isNull() | c.rlike(rf"^{_WS}*(?:{UNSIGNED_DECIMAL})?{_WS}*\z")


def star_text(c: str | Column) -> Column:
    """Trimmed star text when it is a signed decimal number, else NULL."""
    return _trimmed_match(col_of(c), SIGNED_DECIMAL)


def star_value(c: str | Column) -> Column:
    """Star rating as a finite double, NULL when the text is not a valid number."""
    v = star_text(c).cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def star_decimal(c: str | Column) -> Column:
    """Star rating as an exact decimal; NULL when not valid or not exact below 10^16 with 8 fractional digits."""
    text = F.when(star_value(c).isNotNull(), star_text(c))
    exact = text.try_cast("decimal(24,8)")
    return F.when(exact == text.try_cast("decimal(38,20)"), exact)


def round_binary(x: Column, places: int) -> Column:
    """Round half-even to ``places`` on the exact binary value of a double."""
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern)).cast("double")


def hundredths_of(x: Column) -> Column:
    """Integer hundredths of a double rounded half-even on its binary value."""
    text = F.call_function("format_number", x, F.lit("0.00"))
    return F.replace(text, F.lit("."), F.lit("")).cast("bigint")


def half_even_quotient(num: Column, den: Column) -> Column:
    """round_half_even(num / den) as an integer, computed exactly.

    ``num`` is an integer or an exact decimal, ``den`` a positive integer; NULL when
    ``den`` is 0 or NULL.
    """
    d = F.nullif(den, F.lit(0))
    a = F.abs(num)
    rem = F.pmod(a, d)
    whole = ((a - rem) / d).cast("bigint")  # exact: a - rem is a multiple of d
    twice = rem * 2
    up = (twice > d) | ((twice == d) & (F.pmod(whole, F.lit(2)) == 1))
    mag = F.when(up, whole + 1).otherwise(whole)
    return F.when(num < 0, -mag).otherwise(mag)


def shortest_decimal(x: Column, missing: str = "N/A") -> Column:
    """Shortest decimal text with at least one fractional digit (8.0, 7.67); ``missing`` for NULL."""
    return F.coalesce(x.cast("string"), F.lit(missing))
