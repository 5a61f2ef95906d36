"""Parquet storage of the clean review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelens.sources.tables import new_output_dir


def store_reviews(spark: SparkSession, clean: DataFrame, path: str | None = None) -> DataFrame:
    """Write clean reviews as a Parquet table and return the table read back.

    Without ``path`` a fresh folder under the session's shared folder is used.
    """
    out = path or new_output_dir(spark, "clean_reviews")
    clean.write.mode("errorifexists").parquet(out)
    return spark.read.schema(clean.schema).parquet(out)
