"""Small document tables with the rows that break naive jobs. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Further columns carry names that the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "run long, digest string, `row` string, anchor string, keep_id string")


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(1, 8))) for _ in range(n))


def rows() -> list[tuple[int | None, str | None]]:
    long, shared = words(1, 30_000), words(2, 60)
    near = words(3, 200).split()
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "One"), (5, "one"), (6, "a b c d"), (7, "A b\tc  d"),
        (8, long), (9, long), (10, shared), (11, words(4, 50) + "\n" + shared + " " + words(5, 50)),
        (12, words(6, 40) + " " + shared + " " + words(7, 3)), (13, " ".join(near)),
        (14, " ".join([*near[:100], "changed", *near[101:]])), (15, " ".join([*near[:150], "cut"])),
        (15, " ".join([*near[:150], "cut"])), (None, "no id here"), (None, words(8, 80)), (16, "é ß 漢字 🙂 " * 80),
        (17, "x" * 5000), (18, words(9, 45) * 3), (19, "\u0000 odd signs"), (9, "same id, other text")]


def table(spark: SparkSession, only: list | None = None) -> DataFrame:
    data = [(i, t, "en" if t and i and i % 2 else None, None, None, 1, "d", "r", "a", "k") for i, t in
            (rows() if only is None else only)]
    return spark.createDataFrame(data, SCHEMA)
