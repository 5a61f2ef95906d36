"""Streaming jobs over a data directory.

Each run treats the table's Parquet files in ``data_dir`` as the delivered files, whether
the table is one file or a folder of them,
processes everything available with a fresh checkpoint under the shared folder, and
returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelens.operators.grades import course_catalogue
from gradelens.sources.tables import (
    COURSE_REVIEWS,
    GRADE_SHEETS,
    QUESTIONS,
    REVIEW_SCHEMA,
    load_table,
    materialize,
    new_output_dir,
    table_path,
)
from gradelens.streaming import jobs as J

CLEAN_SCHEMA = "id bigint, created_at string, prof_name string, username string, review string, " \
               "overall_star string, course_code string, year string, upvotes string"


def _delivered(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to stream a table from, and the file name to pick there if the table is one file."""
    row = load_table(spark, data_dir, name).select("_metadata.file_path").first()
    single = row is None or row.file_path.endswith(f"/{name}.parquet")
    return (data_dir, f"{name}.parquet") if single else (table_path(data_dir, name), None)


def ingest_reviews_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table's review files into a clean store, once per review id, and return the store."""
    base = new_output_dir(spark, "review_stream")
    source, only = _delivered(spark, data_dir, COURSE_REVIEWS)
    J.ingest_reviews(spark, source, f"{base}/store", f"{base}/checkpoint", only)
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{base}/store")


def label_question_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table's question files into appended intent labels, once per query id."""
    base = new_output_dir(spark, "question_stream")
    source, only = _delivered(spark, data_dir, QUESTIONS)
    J.label_question_stream(spark, source, f"{base}/labels", f"{base}/checkpoint", only)
    return spark.read.schema("query_id bigint, intent string, code string, threshold double").parquet(
        f"{base}/labels")


def upsert_course_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table's grade-sheet files into the per-pair stats, counting each sheet id once."""
    base = new_output_dir(spark, "stats_stream")
    source, only = _delivered(spark, data_dir, GRADE_SHEETS)
    J.upsert_course_stats(spark, source, f"{base}/stats", f"{base}/checkpoint", only)
    return J.stored_course_stats(spark, f"{base}/stats")


def course_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table's question files into the demand per course and week."""
    base = new_output_dir(spark, "demand_stream")
    source, only = _delivered(spark, data_dir, QUESTIONS)
    catalogue = materialize(course_catalogue(load_table(spark, data_dir, GRADE_SHEETS)))
    J.course_demand_stream(spark, source, catalogue, f"{base}/demand", f"{base}/checkpoint", only)
    return J.stored_course_demand(spark, f"{base}/demand")


__all__ = ["REVIEW_SCHEMA", "ingest_reviews_stream", "course_demand_stream", "label_question_stream", "upsert_course_stats"]
