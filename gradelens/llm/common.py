"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.sources.tables import load_table, new_output_dir

#: Characters of text that one numpy step works on inside a task.
STEP_CHARS = 1 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of the documents that no model may learn from; a null id counts as an empty one."""
    text = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % 5 == 0


_held: dict[str, object] = {}


def held(name: str, make: Callable[[], object]) -> object:
    """A large object that later tasks of a worker process use again.

    A worker holds one at a time, and tasks of other jobs ``let_go`` of it, so jobs that follow each other
    in one session don't add up.
    """
    if name not in _held:
        let_go()
        _held[name] = make()
    return _held[name]


def let_go() -> None:
    """Free what an earlier job left in this worker."""
    _held.clear()


def groups_by_size(texts: Iterable[str], limit: int = STEP_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of consecutive texts of about ``limit`` characters, each with the index of its first text."""
    start, group, size = 0, [], 0
    for text in texts:
        if group and size + len(text) > limit:
            yield start, group
            start, group, size = start + len(group), [], 0
        group.append(text)
        size += len(text)
    if group:
        yield start, group


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Consecutive rows with equal first ``keys`` columns, from batches that are sorted by them."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[:keys] != key:
                if rows:
                    yield key, rows
                key, rows = row[:keys], []
            rows.append(row[keys:])
    if rows:
        yield key, rows


def whole_words(text: str, limit: int) -> Iterator[str]:
    """A very long text in parts that end at blanks."""
    at = 0
    while len(text) - at > limit:
        cut = text.find(" ", at + limit)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def picked_rows(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Up to ``most`` rows of ``rows``, picked by the hash of their key, so always the same ones."""
    return rows.join(F.broadcast(rows.select(key).distinct().orderBy(F.xxhash64(key), key).limit(most)), key)
