"""CSV and Parquet storage round trips."""

from __future__ import annotations

import os
import tempfile

import pytest

from gradelens.operators import grades as G
from gradelens.sources.raw_csv import read_raw_csv
from gradelens.sources.stats_csv import read_stats_table, write_stats_csv
from rows import sheets_df

TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
          "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def test_raw_csv_reader(spark):
    folder = tempfile.mkdtemp(prefix="gradelens-csv-")
    path = os.path.join(folder, "reviews.csv")
    # Invented rows: one review with a quoted newline and doubled quotes, then every
    # missing-value token in the star column.
    lines = [' id , review ,overall_star', '1,"Line one\nline ""two""",5']
    lines += [f'{i + 2},text,{t}' for i, t in enumerate(TOKENS)]
    lines += ['99,kept, N/A']
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = {r.id: r for r in read_raw_csv(spark, path).collect()}
    assert set(read_raw_csv(spark, path).columns) == {"id", "review", "overall_star"}
    assert got["1"].review == 'Line one\nline "two"'
    assert all(got[str(i + 2)].overall_star == "" for i in range(len(TOKENS)))
    assert got["99"].overall_star == " N/A"


def test_stats_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="gradelens-stats-") + "/stats"
    stats = G.course_stats(sheets_df(spark))
    write_stats_csv(stats, folder)
    back = {(r.course, r.professor): (r.average_grade, r.num_samples) for r in read_stats_table(spark, folder).collect()}
    want = {(r.course_code, r.prof_name): (r.avg_grade, r.samples) for r in stats.collect()}
    assert back == want


def test_stats_reader_rejects_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="gradelens-stats-") + "/bad"
    G.course_stats(sheets_df(spark)).drop("samples").write.option("header", True).csv(folder)
    with pytest.raises(ValueError, match="samples"):
        read_stats_table(spark, folder)


def test_stats_reader_nulls_bad_numbers(spark):
    folder = tempfile.mkdtemp(prefix="gradelens-stats-")
    path = os.path.join(folder, "s.csv")
    with open(path, "w") as fh:
        fh.write(" Course_Code ,PROF_NAME,avg_grade,samples\nEE1,,x,3d\nEE2,P, 7.5 ,4\n")
    got = {r.course: r for r in read_stats_table(spark, path).collect()}
    assert got["EE1"].professor is None and got["EE1"].average_grade is None and got["EE1"].num_samples is None
    assert got["EE2"].average_grade == 7.5 and got["EE2"].num_samples == 4
