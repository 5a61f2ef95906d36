"""Stored results are found again, and stream jobs read tables of one file or many."""

from __future__ import annotations

import pytest

from gradelens.functions.numbers import star_decimal
from gradelens.operators.reviews import course_avg_rating
from gradelens.plans import grades, questions, streams


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    """The smallest tables, each as a folder of three part files."""
    import os

    source, out = f"{os.environ['TEST_DATA_DIR']}/sf0.001", str(tmp_path_factory.mktemp("folders"))
    for name in ("course_reviews", "questions", "grade_sheets"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize(("stream", "batch"), [
    (streams.label_question_stream, questions.label_questions), (streams.upsert_course_stats, grades.build_course_stats)])
def test_streams_read_folder_tables(spark, folder_tables, tiny, stream, batch):
    want = batch(spark, tiny)
    for data_dir in (folder_tables, tiny):
        found = stream(spark, data_dir).select(*want.columns)
        assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0


def test_review_stream_keeps_each_id_once(spark, folder_tables, tiny):
    ids = spark.read.parquet(f"{tiny}/course_reviews.parquet").select("id").distinct().count()
    assert streams.ingest_reviews_stream(spark, folder_tables).count() == ids


def test_stats_are_found_by_another_session(spark, tiny):
    built = grades.build_course_stats(spark, tiny)
    again = grades.stored_stats(spark.newSession(), tiny)
    assert again.count() == built.count()
    with pytest.raises(LookupError):
        grades.stored_stats(spark, "/no/such/tables")


def test_large_stars_stay_exact(spark):
    stars = spark.createDataFrame([("1000000000000",), ("9999999999999999.5",)], "star string")
    assert [str(r[0]) for r in stars.select(star_decimal("star")).collect()] == ["1000000000000.00000000", "9999999999999999.50000000"]


def test_ratings_count_stars_of_any_size(spark):
    rows = [("a b1", "4"), ("AB1", "1e17"), ("X", "4.123456789"), ("X", " 4.1 "), ("Y", "3.125"), ("Y", "bad"), ("Z", "x"), ("W", "1e300")]
    reviews = spark.createDataFrame(rows, "interaction_type string, overall_star string")
    found = {r.course_code: r.avg_star for r in course_avg_rating(reviews).collect()}
    assert found == {"AB1": 5e16 + 2, "X": 4.11, "Y": 3.12, "Z": None, "W": 1e300}
