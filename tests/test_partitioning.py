"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from gradelens.operators import grades as G
from gradelens.operators import rankings as R
from gradelens.sources.tables import load_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 13])
def test_grade_jobs_are_partition_independent(spark, sf001, parts):
    sheets = load_table(spark, sf001, "grade_sheets")
    moved = sheets.repartition(parts)
    for job in (G.course_stats, G.course_avg_grade, G.grade_share, G.first_offering):
        assert rows(job(sheets)) == rows(job(moved))
    assert rows(R.top_professors(G.course_stats(sheets))) == rows(R.top_professors(G.course_stats(moved)))
