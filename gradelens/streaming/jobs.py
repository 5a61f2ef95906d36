"""Incremental jobs with Structured Streaming.

Each job reads newly arriving Parquet files of one table with a fixed schema, and
keeps its exactly-once guarantees in a checkpoint folder:

- ``ingest_reviews``: clean reviews upserted into the clean store by review id. A
  streaming ``dropDuplicates`` on the id keeps every seen id in the state store, so a
  repeat delivered in any later batch adds nothing; the file sink commits each batch
  once.
- ``label_question_stream``: question intents appended once per query id.
- ``upsert_course_stats``: per (course, professor) sums kept in streaming aggregation
  state, after dropping sheet ids already applied. Each batch appends its changed pairs to a
  log; a replayed batch appends identical rows, and the stored table is the newest row of each
  pair. From time to time all newest rows are written together, and reading starts there.
- ``course_demand_stream``: questions per course, week and session kept in the same way, so
  late questions count in the week they were asked and repeated ones add nothing.

On a cluster, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider so large id sets live on executor disk rather than in memory.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradelens.operators.grades import with_gpa
from gradelens.operators.questions import label_questions, named_courses
from gradelens.operators.reviews import clean_reviews
from gradelens.sources.tables import GRADE_SHEET_SCHEMA, QUESTION_SCHEMA, REVIEW_SCHEMA

#: Keys and values of the logs that keep streamed aggregates.
STATS_KEYS, STATS_VALUES = {"course_code": "string", "prof_name": "string"}, "sum_h long, n_gpa long, samples long"
DEMAND_KEYS, DEMAND_VALUES = {"course_code": "string", "week": "date", "session_id": "string"}, "questions long"


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``source_dir`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_reviews(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                   file_glob: str | None = None, max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Clean newly delivered review files into the store, once per review id."""
    raw = file_stream(spark, source_dir, REVIEW_SCHEMA, file_glob, max_files_per_trigger)
    cleaned = clean_reviews(raw).dropDuplicates(["id"])
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("path", store_dir).option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def label_question_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Append each newly logged question's intent once per query id."""
    raw = file_stream(spark, source_dir, QUESTION_SCHEMA, file_glob, max_files_per_trigger)
    labels = label_questions(raw)
    writer = (labels.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def _logged(spark: SparkSession, log_dir: str, keys: dict[str, str], values: str) -> DataFrame:
    """The newest row of each key in a log of changed rows."""
    kinds = ", ".join(f"{name} {kind}" for name, kind in keys.items())
    log = spark.read.schema(f"{kinds}, {values}, whole boolean, written long").parquet(log_dir)
    start = log.where("whole").agg(F.max("written")).first()[0] or 0
    names = [c for c in log.columns if c not in (*keys, "whole", "written")]
    recent = log.where((F.col("written") > start) | (F.col("whole") & (F.col("written") == start)))
    return recent.groupBy(*keys).agg(F.max_by(F.struct(*names), "written").alias("v")).select(*keys, "v.*")


def _log_changes(log_dir: str, keys: dict[str, str], values: str, whole_every: int) -> Callable[[DataFrame, int], None]:
    """Appends each batch to the log by the time it is written, so later rows win even after a new checkpoint."""
    def append(rows: DataFrame, whole: bool) -> None:
        (rows.withColumns({"whole": F.lit(whole), "written": F.lit(time.time_ns() // 1000)})
         .write.mode("append").partitionBy("whole", "written").parquet(log_dir))

    def write(batch: DataFrame, number: int) -> None:
        append(batch, False)
        if number % whole_every == whole_every - 1:
            append(_logged(batch.sparkSession, log_dir, keys, values), True)
    return write


def upsert_course_stats(spark: SparkSession, source_dir: str, stats_dir: str, checkpoint_dir: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True, whole_every: int = 100):
    """Merge newly delivered grade sheets into the stored per-pair statistics."""
    sheets = file_stream(spark, source_dir, GRADE_SHEET_SCHEMA, file_glob, max_files_per_trigger)
    fresh = sheets.dropDuplicates(["id"])
    sums = (with_gpa(fresh)
            .groupBy(F.coalesce("course_code", F.lit("")).alias("course_code"),
                     F.coalesce("prof_name", F.lit("")).alias("prof_name"))
            .agg(F.sum("gpa_h").alias("sum_h"), F.count("gpa_h").alias("n_gpa"),
                 F.count(F.lit(1)).alias("samples")))
    writer = (sums.writeStream.outputMode("update").foreachBatch(
        _log_changes(stats_dir, STATS_KEYS, STATS_VALUES, whole_every))
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def week_of(time: Column) -> Column:
    """The Monday, in UTC, of the week of a timestamp."""
    day = F.floor(F.unix_micros(time) / 86_400_000_000)
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def course_demand_stream(spark: SparkSession, source_dir: str, catalogue: DataFrame, demand_dir: str, checkpoint_dir: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True, whole_every: int = 100):
    """Merge newly logged questions into the stored demand per course, week and session."""
    asked = file_stream(spark, source_dir, QUESTION_SCHEMA, file_glob, max_files_per_trigger).dropDuplicates(["query_id"])
    named = named_courses(asked.withColumn("week", week_of(F.col("asked_at"))), catalogue, "query_id", "week", "session_id")
    counts = named.groupBy("course_code", "week", "session_id").agg(F.count(F.lit(1)).alias("questions"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(
        _log_changes(demand_dir, DEMAND_KEYS, DEMAND_VALUES, whole_every))
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def stored_course_demand(spark: SparkSession, demand_dir: str) -> DataFrame:
    """The current demand: questions and sessions per course and week."""
    sessions = _logged(spark, demand_dir, DEMAND_KEYS, DEMAND_VALUES)
    return sessions.groupBy("course_code", "week").agg(F.sum("questions").alias("questions"), F.count(F.lit(1)).alias("sessions"))


def stored_course_stats(spark: SparkSession, stats_dir: str) -> DataFrame:
    """The current stats table: the newest stored row of each (course_code, prof_name)."""
    return (_logged(spark, stats_dir, STATS_KEYS, STATS_VALUES)
            .select("course_code", "prof_name", (F.col("sum_h") / (F.col("n_gpa") * 100)).alias("avg_grade"), "samples"))
