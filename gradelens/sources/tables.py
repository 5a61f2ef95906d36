"""Table scans and storage locations.

Tables are Parquet, one folder or file per table under a data directory. Scans are
plain ``spark.read.parquet`` so filters and projections reach the reader.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRADE_SHEETS = "grade_sheets"
COURSE_REVIEWS = "course_reviews"
REVIEW_VECTORS = "review_vectors"
QUESTIONS = "questions"
QUERY_VECTORS = "query_vectors"
INTENT_LABELS = "intent_labels"

_S = T.StringType()

GRADE_SHEET_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()),
     *[T.StructField(c, _S) for c in ("course_code", "course_title", "prof_name", "semester", "year")],
     *[T.StructField(c, _S) for c in ("n_a_star", "n_a", "n_b_plus", "n_b", "n_c_plus", "n_c",
                                      "n_d_plus", "n_d", "n_e", "n_f", "n_s", "n_s_hat", "n_x")]])

REVIEW_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()),
     *[T.StructField(c, _S) for c in ("created_at", "prof_email", "username", "review", "overall_star",
                                      "gradeortopic", "interaction_type", "year", "upvotes")]])

QUESTION_SCHEMA = T.StructType(
    [T.StructField("query_id", T.LongType()), T.StructField("asked_at", T.TimestampType()),
     T.StructField("session_id", _S), T.StructField("query", _S)])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting); jobs that write tables need it.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if not found and sc.master.startswith("local"):
        # A single-machine session: its own temporary folder is visible to every task.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradelens-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "No shared folder is configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach.")
    return found.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/gradelens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared folder (see ``shared_dir``).

    Used for intermediate tables that several branches of a job read; it also cuts
    their lineage, so a lost executor does not recompute them from the sources.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
