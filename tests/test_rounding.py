"""Exact rounding helpers against Python's exact arithmetic on many random cases."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from gradelens.functions.numbers import half_even_quotient, round_binary, star_value, usable_count


def half_even(fr: Fraction) -> int:
    q, r = divmod(fr.numerator, fr.denominator)
    twice = 2 * r
    if twice > fr.denominator or (twice == fr.denominator and q % 2 == 1):
        q += 1
    return q


def test_half_even_quotient_integers(spark):
    rng = random.Random(1)
    cases = [(rng.randrange(-10**12, 10**12), rng.randrange(1, 10**6)) for _ in range(3000)]
    cases += [(2 * k + 1, 2) for k in range(-20, 20)] + [(15, 2), (25, 2), (-15, 2), (0, 3)]
    df = spark.createDataFrame(cases, "a long, b long")
    got = [r.q for r in df.select(half_even_quotient(F.col("a"), F.col("b")).alias("q")).collect()]
    want = [(-1 if a < 0 else 1) * half_even(Fraction(abs(a), b)) for a, b in cases]
    assert got == want


def test_half_even_quotient_decimals(spark):
    rng = random.Random(2)
    values = [Decimal(rng.randrange(0, 10**9)) / Decimal(10**8) for _ in range(2000)]
    cases = [(v, rng.randrange(1, 500)) for v in values] + [(Decimal("7.125") * 2, 2)]
    df = spark.createDataFrame(cases, "a decimal(20,8), b long")
    got = [r.q for r in df.select(half_even_quotient(F.col("a") * 100, F.col("b")).alias("q")).collect()]
    want = [half_even(Fraction(a) * 100 / b) for a, b in cases]
    assert got == want


def test_round_binary_matches_python(spark):
    rng = random.Random(3)
    xs = [rng.randrange(0, 10**6) / rng.randrange(1, 10**4) for _ in range(3000)]
    xs += [307 / 40, 8.125, 2.675, 0.125, 1.005, 10.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select(round_binary(F.col("x"), 2).alias("r2"), round_binary(F.col("x"), 1).alias("r1")).collect()
    assert [r.r2 for r in got] == [round(x, 2) for x in xs]
    assert [r.r1 for r in got] == [round(x, 1) for x in xs]


def test_cell_and_star_parsing(spark):
    cells = ["12", " 12 ", "12.0", "\t3\n", "1.", ".5", "-1", "1e2", "x", "", " ", "N/A", None, "１２", "3.25"]
    got = [r.v for r in spark.createDataFrame([(c,) for c in cells], "c string")
           .select(usable_count("c").alias("v")).collect()]
    assert got == [12.0, 12.0, 12.0, 3.0, None, None, None, None, None, None, None, None, None, None, 3.25]
    stars = ["4", " 3.5 ", "-2", "+1", "1e0", "2.5E+0", "nan", "inf", "1e999", "five", "", "4.", None]
    got = [r.v for r in spark.createDataFrame([(s,) for s in stars], "s string")
           .select(star_value("s").alias("v")).collect()]
    assert got == [4.0, 3.5, -2.0, 1.0, 1.0, 2.5, None, None, None, None, None, None, None]


def test_gpa_law_on_random_sheets(spark):
    from gradelens.operators.grades import offering_gpa
    from rows import sheet, sheets_df

    rng = random.Random(4)
    grades = ["A*", "A", "B+", "B", "C+", "C", "D+", "D", "E", "F", "S", "S^", "X"]
    rows = [sheet(i, "C", "t", "p", {g: rng.choice(["", "x", str(rng.randrange(0, 50))]) for g in grades})
            for i in range(500)]
    got = offering_gpa(sheets_df(spark, rows))
    assert got.where(F.col("gpa").isNotNull() & ((F.col("gpa") < 0) | (F.col("gpa") > 10))).count() == 0
    assert got.where(F.col("gpa").isNull() & (F.col("graded") > 0)).count() == 0
