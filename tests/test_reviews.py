"""Review cases: blank text, star classes, ratings, first reviews, summaries, sampling and splits."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gradelens.operators import reviews as V
from rows import reviews_df


def test_nonblank_keeps_text_unchanged(spark):
    got = sorted(r.id for r in V.nonblank_reviews(reviews_df(spark)).collect())
    assert got == [1, 3, 4, 5, 6]


def test_ideographic_space_is_blank(spark):
    from rows import review

    rows = [review(1, "A", "　\n", "4"), review(2, "A", None, "4"), review(3, "A", " x ", "4")]
    kept = V.nonblank_reviews(reviews_df(spark, rows)).collect()
    assert [(r.id, r.review) for r in kept] == [(3, " x ")]


def test_star_labels(spark):
    got = {r.id: (r.train_label, r.eval_label) for r in V.star_labels(reviews_df(spark)).collect()}
    assert got[1] == (2, "POSITIVE") and got[3] == (0, "NEUTRAL") and got[4] == (1, None)
    assert got[5] == (2, "POSITIVE") and got[6] == (1, "NEUTRAL")


def test_avg_rating_lenient_and_strict(spark):
    lenient = {r.course_code: r.avg_star for r in V.course_avg_rating(reviews_df(spark)).collect()}
    assert lenient == {"MSE303": 3.83, "EE210": 4.0, "CS999": None}
    strict = {r.course_code: r.avg_star for r in V.course_avg_rating(reviews_df(spark), strict=True).collect()}
    assert strict == {"MSE303": 3.83, "EE210": None, "CS999": None}


def test_first_reviews_skip_blank(spark):
    got = [(r.rank, r.id) for r in V.first_reviews(reviews_df(spark)).where("course_code = 'MSE303'")
           .orderBy("rank").collect()]
    assert got == [(1, 1), (2, 3)]


def test_clean_reviews_keeps_rows(spark):
    from rows import review

    rows = [review(1, "x", "t", None, topic="  ee 210 　"), review(1, "x", "t", None, topic="  ee 210 　")]
    got = V.clean_reviews(reviews_df(spark, rows)).collect()
    assert len(got) == 2 and got[0].course_code == "EE 210" and got[0].overall_star == ""


def test_missing_tokens_are_exact(spark):
    from rows import review

    rows = [review(1, "N/A", "NaN", " N/A"), review(2, "na", None, "Null")]
    got = {r.id: r for r in V.normalize_missing_cells(reviews_df(spark, rows)).collect()}
    assert got[1].interaction_type == "" and got[1].review == "" and got[1].overall_star == " N/A"
    assert got[2].interaction_type == "na" and got[2].review == "" and got[2].overall_star == "Null"


def _many(spark, n=300, copies_of_one=40):
    from rows import review

    rows = [review(i, "A", f"text {i}", str(1 + i % 5)) for i in range(n)]
    rows += [review(7, "A", "text 7", "3")] * copies_of_one  # a hot group of identical copies
    rows += [review(10_000 + i, "A", " ", "4") for i in range(20)]  # blank texts
    return reviews_df(spark, rows)


def test_sample_is_exact_and_partition_independent(spark):
    df = _many(spark)
    a = sorted((r.id, r.review) for r in V.sample_reviews(df, 50, seed=3).collect())
    b = sorted((r.id, r.review) for r in V.sample_reviews(df.repartition(7), 50, seed=3).collect())
    assert a == b and len(a) == 50
    assert V.sample_reviews(df, 10_000, seed=3).count() == 340
    assert sorted(r.id for r in V.sample_reviews(df, 50, seed=4).collect()) != sorted(i for i, _ in a)


def test_split_counts_and_determinism(spark):
    df = _many(spark)
    split = V.sentiment_split(df, seed=5)
    n = split.count()
    assert n == 340
    tests = split.where("split = 'test'")
    assert tests.count() == math.ceil(0.1 * n)
    again = V.sentiment_split(df.repartition(5), seed=5).where("split = 'test'")
    assert sorted(map(tuple, tests.collect())) == sorted(map(tuple, again.collect()))
    assert split.groupBy("id").count().where("id = 7").first()["count"] == 41


def test_split_hot_group_is_cut_into_pieces(spark):
    from gradelens.operators.reviews import expand_copies

    keys = spark.createDataFrame([(1, "r", 1, 25, 7), (2, "s", 0, 3, 0)],
                                 "id long, review string, label int, copies long, test_copies long")
    got = expand_copies(keys, piece=4)
    counts = {(r.id, r.split): r["count"] for r in got.groupBy("id", "split").count().collect()}
    assert counts == {(1, "test"): 7, (1, "train"): 18, (2, "train"): 3}
    assert got.where(F.col("id") == 1).count() == 25
