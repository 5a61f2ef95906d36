"""Streaming jobs: repeats across batches add nothing and a restart resumes without loss."""

from __future__ import annotations

import os
import tempfile

from gradelens.operators import grades as G
from gradelens.operators import questions as Q
from gradelens.operators import reviews as V
from gradelens.streaming import jobs as J
from rows import SHEETS, questions_df, reviews_df, sheets_df


def deliver(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def run_dirs():
    base = tempfile.mkdtemp(prefix="gradelens-stream-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    return base, src


def test_review_ingest_restart_and_repeats(spark):
    from rows import REVIEWS

    base, src = run_dirs()
    store, ckpt = os.path.join(base, "store"), os.path.join(base, "ckpt")
    deliver(reviews_df(spark, REVIEWS[:3]), src, "b1")
    deliver(reviews_df(spark, REVIEWS[2:4]), src, "b2")  # review 3 repeated in a later file
    J.ingest_reviews(spark, src + "/*", store, ckpt, max_files_per_trigger=1)
    first = spark.read.parquet(store).count()
    deliver(reviews_df(spark, REVIEWS[3:] + REVIEWS[:1]), src, "b3")  # after the restart
    J.ingest_reviews(spark, src + "/*", store, ckpt, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in spark.read.parquet(store).collect())
    want = sorted(tuple(r) for r in V.clean_reviews(reviews_df(spark)).collect())
    assert first == 4 and got == want


def test_question_labels_once_per_id(spark):
    base, src = run_dirs()
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    qs = questions_df(spark)
    deliver(qs.limit(5), src, "b1")
    deliver(qs, src, "b2")
    J.label_question_stream(spark, src + "/*", out, ckpt, max_files_per_trigger=1)
    J.label_question_stream(spark, src + "/*", out, ckpt, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in Q.label_questions(qs).collect())


def test_stats_upsert_equals_batch_stats(spark):
    base, src = run_dirs()
    stats, ckpt = os.path.join(base, "stats"), os.path.join(base, "ckpt")
    deliver(sheets_df(spark, SHEETS[:2]), src, "b1")
    deliver(sheets_df(spark, SHEETS[1:4]), src, "b2")  # sheet 2 delivered again
    J.upsert_course_stats(spark, src + "/*", stats, ckpt, max_files_per_trigger=1)
    deliver(sheets_df(spark, SHEETS[3:] + SHEETS[:1]), src, "b3")
    J.upsert_course_stats(spark, src + "/*", stats, ckpt, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in J.stored_course_stats(spark, stats).collect())
    want = sorted(tuple(r) for r in G.course_stats(sheets_df(spark)).collect())
    assert got == want


def test_stats_are_kept_whole_and_survive_a_new_checkpoint(spark):
    base, src = run_dirs()
    stats = os.path.join(base, "stats")
    for k in range(4):
        deliver(sheets_df(spark, SHEETS[k : k + 2]), src, f"b{k}")
    J.upsert_course_stats(spark, src + "/*", stats, f"{base}/c1", max_files_per_trigger=1, whole_every=3)
    deliver(sheets_df(spark, SHEETS[5:]), src, "b5")
    J.upsert_course_stats(spark, src + "/*", stats, f"{base}/c2", max_files_per_trigger=2, whole_every=3)
    want = sorted(tuple(r) for r in G.course_stats(sheets_df(spark)).collect())
    assert sorted(tuple(r) for r in J.stored_course_stats(spark, stats).collect()) == want
    assert len(os.listdir(f"{stats}/whole=true")) >= 2
