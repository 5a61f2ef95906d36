"""Compare a Spark DataFrame with rows from DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ("grade_sheets", "course_reviews", "review_vectors", "questions", "query_vectors",
          "intent_labels")
SQL_DIR = Path(__file__).resolve().parent.parent / "gradelens" / "plans" / "sql"


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, (list, dict)) else repr(x))
                 for x in (_norm(v) for v in row))


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(df, data_dir: str, sql: str, tol: float = 1e-9, ordered: bool = False) -> int:
    cols, want = duck_rows(data_dir, sql)
    got_rows = [tuple(r) for r in df.select(*cols).collect()]
    want = [tuple(r) for r in want]
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        want = sorted(want, key=_key)
    assert len(got_rows) == len(want), f"row count {len(got_rows)} != {len(want)}"
    for g, w in zip(got_rows, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"spark {g} != duckdb {w}"
    return len(want)


def sql_of(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
