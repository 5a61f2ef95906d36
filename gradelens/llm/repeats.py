"""Finding every window of symbols that occurs more than once in a corpus.

Symbols are the bytes or the words of a text. Each document is cut into runs of windows that
have the same anchor (see ``winnow``). Only anchors that occur twice can be part of a repeated
window. If all runs at an anchor hold the same symbols, all their windows are repeated.
Otherwise the distinct runs are fetched from their documents and compared with a suffix
structure, one anchor at a time; the caller passes that comparison. Anchors with very many
distinct runs are not gathered: their windows are matched one by one across all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.llm.common import sorted_groups, stored
from gradelens.llm.winnow import anchors, byte_symbols, word_bounds, word_hashes

#: Distinct runs of one anchor that a task compares in memory.
GROUP_RUNS = 4000
_DOC = ["doc_id", "text_hash"]
_RUN = ["anchor", "run"]

#: Takes the distinct runs of an anchor as (copies, windows, place of the anchor, bytes), with width and gram, and
#: returns for each run the windows that occur more than once, in ascending order.
Compare = Callable[[list[tuple[int, int, int, bytes]], int, int], list[np.ndarray]]


def symbols(data: bytes, unit: str) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Hashes of the symbols, and where they start and end if they are words."""
    if unit == "bytes":
        return byte_symbols(data), None, None
    starts, ends = word_bounds(data)
    return word_hashes(data, starts, ends), starts, ends


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _packed(docs: DataFrame) -> DataFrame:
    """Compressed texts, so that joins move less."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shrink = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            bodies = pa.array([shrink(_encoded(x.as_py())) for x in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bodies], [*_DOC, "body"])

    return _keyed(docs).mapInArrow(pack, "doc_id long, text_hash long, body binary")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")


def _same_doc(a: DataFrame, b: DataFrame):
    return a.doc_id.eqNullSafe(b.doc_id) & (a.text_hash == b.text_hash)


def _window_runs(docs: DataFrame, unit: str, width: int, gram: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners, size = [], [], 0
            for i, text in enumerate(batch.column(2)):
                hashes, _, _ = symbols(_encoded(text.as_py()), unit)
                for runs in anchors(hashes, width, gram):
                    found.append(runs)
                    owners.append(np.full(len(runs[0]), i))
                    size += len(runs[0])
                if size > 200_000 or i == batch.num_rows - 1 and found:
                    anchor, first, last, place, run = (np.concatenate(c) for c in zip(*found, strict=True))
                    owner = pa.array(np.concatenate(owners))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64)), batch.column(0).take(owner),
                         batch.column(1).take(owner), pa.array(first), pa.array((last - first).astype(np.int32)),
                         pa.array((place - first).astype(np.int32))], [*_RUN, *_DOC, "first", "more", "lead"])
                    found, owners, size = [], [], 0

    return _keyed(docs).mapInArrow(
        cut, "anchor long, run long, doc_id long, text_hash long, first long, more int, lead int")


def _fetch(wanted: DataFrame, bodies: DataFrame, unit: str, width: int) -> DataFrame:
    """The bytes of the runs in ``wanted``; of crowded anchors, a digest of each window instead."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grow = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for body, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = grow(body)
                _, starts, ends = symbols(data, unit)
                cut = (lambda a, b: data[a:b]) if starts is None else (lambda a, b: data[starts[a] : ends[b - 1]])
                rows = []
                for r in runs:
                    a, n = r["first"], r["more"] + 1
                    if r["crowded"]:
                        for k in range(n):
                            part = cut(a + k, a + k + width)
                            part = part if starts is None else b" ".join(part.split())
                            rows.append((r["anchor"], r["run"], r["copies"], k, 0, hashlib.sha256(part).digest(), True))
                    else:
                        rows.append((r["anchor"], r["run"], r["copies"], n, r["lead"], cut(a, a + n - 1 + width), False))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), kinds, strict=True)], [*_RUN, "copies", "n", "lead", "part", "crowded"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()]
    per_doc = wanted.groupBy(*_DOC).agg(F.collect_list(F.struct(
        *_RUN, "first", "more", "lead", "copies", "crowded")).alias("runs"))
    return bodies.join(per_doc, _same_doc(bodies, per_doc)).select("body", "runs").mapInArrow(
        read, "anchor long, run long, copies long, n int, lead int, part binary, crowded boolean")


def repeated_windows(docs: DataFrame, unit: str, width: int, gram: int, compare: Compare) -> DataFrame:
    """``doc_id, text_hash, spans``: where windows start whose symbols also start elsewhere.

    ``spans`` lists first and last start of every run of such windows, not in order, and
    touching ones apart. Documents without any are left out.
    """
    runs = stored(_window_runs(docs, unit, width, gram), "window_runs")
    shared = stored(runs.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("run") != F.max("run")).alias("mixed")).where("n > 1").drop("n"), "anchors")
    live = stored(runs.join(shared, "anchor"), "shared_runs")
    mixed = live.where("mixed")
    distinct = mixed.groupBy(*_RUN).agg(F.count(F.lit(1)).alias("copies"),
                                        F.min(F.struct(*_DOC, "first", "more", "lead")).alias("at"))
    distinct = stored(distinct.select(*_RUN, "copies", "at.*"), "distinct_runs")
    crowds = distinct.groupBy("anchor").agg((F.count(F.lit(1)) > GROUP_RUNS).alias("crowded"))
    parts = stored(_fetch(distinct.join(crowds, "anchor"), _packed(docs), unit, width), "run_bytes")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for (anchor,), group in sorted_groups(batches, 1):
            for row, found in zip(group, compare([x[1:] for x in group], width, gram), strict=True):
                rows += [(anchor, row[0], a, b) for a, b in spans(found)]
            if len(rows) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], [*_RUN, "low", "high"])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], [*_RUN, "low", "high"])

    ordered = parts.where("not crowded").select(*_RUN, "copies", "n", "lead", "part")
    small = ordered.repartition("anchor").sortWithinPartitions("anchor", "run").mapInArrow(
        decide, "anchor long, run long, low long, high long")
    windows = parts.where("crowded")
    often = windows.groupBy("part").agg(F.sum("copies").alias("total")).where("total > 1").select("part")
    large = windows.join(often, "part").select(*_RUN, F.col("n").cast("long").alias("low"), F.col("n").cast("long").alias("high"))
    found = stored(small.unionByName(large), "repeated_windows")
    partly = mixed.join(found, _RUN).select(*_DOC, (F.col("first") + F.col("low")).alias("low"),
                                            (F.col("first") + F.col("high")).alias("high"))
    whole = live.where("not mixed").select(*_DOC, F.col("first").alias("low"), (F.col("first") + F.col("more")).alias("high"))
    return whole.union(partly).groupBy(*_DOC).agg(F.collect_list(F.struct("low", "high")).alias("spans"))


def spans(found: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each run of consecutive numbers in sorted ``found``."""
    if not len(found):
        return []
    cut = np.flatnonzero(np.diff(found) > 1)
    return list(zip(found[np.r_[0, cut + 1]].tolist(), found[np.r_[cut, len(found) - 1]].tolist(), strict=True))


def covered(windows: list[dict], width: int) -> list[tuple[int, int]]:
    """Maximal ranges of symbols, end exclusive, that windows starting in ``windows`` cover."""
    out: list[tuple[int, int]] = []
    for low, high in sorted((w["low"], w["high"] + width) for w in windows):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def without_repeats(docs: DataFrame, unit: str, width: int, gram: int, compare: Compare) -> DataFrame:
    """Every row of ``docs`` as ``doc_id, text_hash, n_units, removed, kept``.

    ``removed`` lists the ranges of symbols that repeated windows cover, end exclusive;
    ``kept`` is what remains: the bytes strung together, or the words joined by single blanks.
    """
    found = repeated_windows(docs, unit, width, gram, compare)
    bodies = _packed(docs)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grow = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows, size = [], 0
            for doc_id, text_hash, body, windows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, gone = grow(body), covered(windows or [], width)
                units = data if unit == "bytes" else data.split()
                edges = [0, *(x for r in gone for x in r), len(units)]
                parts = [units[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
                kept = b"".join(parts) if unit == "bytes" else b" ".join(w for p in parts for w in p)
                rows.append((doc_id, text_hash, len(units), [{"low": a, "high": b} for a, b in gone], kept))
                size += len(kept)
                if size > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*rows, strict=True), kinds, strict=True)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), kinds, strict=True)], names)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct({"low": pa.int64(), "high": pa.int64()})), pa.binary()]
    names = [*_DOC, "n_units", "removed", "kept"]
    return bodies.join(found, _same_doc(bodies, found), "left").select(bodies.doc_id, bodies.text_hash, "body", "spans").mapInArrow(
        remove, "doc_id long, text_hash long, n_units long, removed array<struct<low: long, high: long>>, kept binary")
