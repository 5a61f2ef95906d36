"""CSV storage of the course statistics table, and the typed reader the answer service uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.functions.text import WHITE_SPACE_CLASS

# Stored stats column → name used by the answer service.
SERVICE_NAMES = {"course_code": "course", "prof_name": "professor",
                 "avg_grade": "average_grade", "samples": "num_samples"}

_WS = WHITE_SPACE_CLASS
_REAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?:inf|infinity|nan)"
_INTEGER = r"[+-]?[0-9]+"


def write_stats_csv(stats: DataFrame, path: str) -> None:
    """Write stats as a CSV folder with a header row; empty strings are written as empty cells."""
    (stats.write.mode("errorifexists")
     .option("header", True).option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def _numeric(c, pattern: str, to: str):
    text = F.regexp_extract(c, rf"(?i)^{_WS}*({pattern}){_WS}*\z", 1)
    return F.nullif(text, F.lit("")).try_cast(to)


def read_stats_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored stats folder with the service's column names and types.

    Header names are trimmed and lower-cased before renaming. Empty cells become NULL
    and unreadable numbers become NULL instead of failing the read. A folder lacking a
    required column is rejected with the list of columns it has.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("multiLine", True).csv(path))
    cleaned = raw.toDF(*[c.strip().lower() for c in raw.columns])
    missing = [c for c in SERVICE_NAMES if c not in cleaned.columns]
    if missing:
        raise ValueError(f"stats table at {path} lacks required column(s): {', '.join(missing)}; "
                         f"found: {', '.join(cleaned.columns)}")
    return cleaned.select(
        F.nullif(F.col("course_code"), F.lit("")).alias("course"),
        F.nullif(F.col("prof_name"), F.lit("")).alias("professor"),
        _numeric(F.col("avg_grade"), _REAL, "double").alias("average_grade"),
        _numeric(F.col("samples"), _INTEGER, "bigint").alias("num_samples"))
