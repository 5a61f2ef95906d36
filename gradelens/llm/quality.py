"""Document quality by co-training two views of a document.

One classifier reads the text: words by their looks and beginnings. The other sees only what
is known about the page: source, language, length, and how much of it is capitals, digits,
signs, short lines or repetition. Both start from few labelled documents. In each round, either view
labels the unlabelled documents that it is surest of, and the other learns from them. In the end
each view's scores are calibrated on labelled documents, and their log-odds are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.llm.common import groups_by_size, picked_rows
from gradelens.llm.features import CLASSES, SHAPES, Sparse, sigmoid, text_features

#: Most documents that take part in training, labelled and unlabelled.
MOST_LABELLED, MOST_UNLABELLED = 3_000, 5_000
_SOURCES = 64
_PAGE = 9 + 2 * _SOURCES


def text_view(texts: list[str]) -> list[np.ndarray]:
    """Looks of words: their first characters with letters and digits made alike, and the whole."""
    return text_features(texts, table=SHAPES, lengths=(0, 3))


def page_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Everything about a page except what its words say."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    n = max(1, len(data))
    words, lines = text.split(), text.count("\n") + 1
    out = np.zeros(_PAGE)
    capital, digit, letter = ((data >= a) & (data <= b) for a, b in ((65, 90), (48, 57), (97, 122)))
    blank = (data == 32) | (data == 10)
    out[:9] = (1, np.log1p(n) / 10, 5 * capital.sum() / n, 5 * digit.sum() / n, len(set(words)) / max(1, len(words)),
               5 * (~(capital | digit | letter | blank | (data > 127))).sum() / n, np.log1p(n / lines) / 10,
               n / max(1, len(words)) / 20, not words)
    out[9 + zlib.crc32((source or "").encode()) % _SOURCES] = 1
    out[9 + _SOURCES + zlib.crc32((lang or "").encode()) % _SOURCES] = 1
    return out


def _fit_text(rows: list[np.ndarray], good: np.ndarray, steps: int = 120) -> np.ndarray:
    """Weights over the features of the text view, the offset last; good and bad rows weigh the same."""
    x = Sparse(rows)
    seen = x.back(np.ones(x.count))
    pace = (seen >= 3) / np.sqrt(seen / x.count + 0.02)
    each = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    weights, moved = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    for _ in range(steps):
        slope = (sigmoid(x.times(weights) + weights[-1]) - good) * each
        moved = 0.9 * moved + np.r_[x.back(slope) * pace + 1e-3 * weights[:-1], 0.1 * slope.sum()]
        weights -= 0.3 * moved
    return weights


def _fit_page(rows: np.ndarray, good: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method."""
    each = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())) * len(good)
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = sigmoid(rows @ weights)
        slope = rows.T @ ((p - good) * each) + weights
        weights -= np.linalg.solve((rows * (p * (1 - p) * each)[:, None]).T @ rows + np.eye(len(weights)), slope)
    return weights


def _calibration(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Slope and offset that turn a view's scores into log-odds."""
    rows, weights = np.c_[scores, np.ones(len(scores))], np.array([1.0, 0.0])
    for _ in range(25):
        p = sigmoid(rows @ weights)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2)
        weights -= np.linalg.solve(curve, rows.T @ (p - good) + 0.1 * (weights - [1, 0]))
    return weights


def co_train(texts: list[np.ndarray], pages: np.ndarray, labels: np.ndarray, rounds: int = 4,
             share: float = 0.05) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """Weights of both views and their calibrations; ``labels`` are 1, 0, or -1 if unknown.

    A fifth of the labelled documents is left out of training, for calibration. ``None`` if
    there are too few good or bad documents to learn from.
    """
    known = np.flatnonzero(labels >= 0)
    check, seed = known[::5], np.setdiff1d(known, known[::5])
    if min((labels[seed] == 1).sum(), (labels[seed] == 0).sum(), len(check)) < 2:
        return None
    own = [{int(i): bool(labels[i]) for i in seed} for _ in range(2)]
    free = np.flatnonzero(labels < 0)
    for step in range(rounds + 1):
        ids, good = zip(*((list(o), np.array(list(o.values()))) for o in own), strict=True)
        by_text = _fit_text([texts[i] for i in ids[0]], good[0])
        by_page = _fit_page(pages[ids[1]], good[1])
        scores = np.array([by_text[f].sum() + by_text[-1] for f in texts]), pages @ by_page
        if step < rounds and len(free):
            for view in range(2):
                order = free[np.argsort(scores[view][free])]
                sure = max(1, int(share * len(order)))
                for i, value in [*((i, False) for i in order[:sure]), *((i, True) for i in order[-sure:])]:
                    if (scores[view][i] > 0) == value:
                        own[1 - view].setdefault(int(i), value)
    return by_text, by_page, *(_calibration(s[check], labels[check] == 1) for s in scores)


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[np.ndarray]]]:
    for batch in batches:
        source, lang = batch.column("source").to_pylist(), batch.column("lang").to_pylist()
        texts, pages = [], []
        for first, group in groups_by_size((x.as_py() or "") for x in batch.column("text")):
            texts += text_view(group)
            pages += [page_view(t, source[first + i], lang[first + i]) for i, t in enumerate(group)]
        yield batch, texts, pages


def train(docs: DataFrame, labels: DataFrame):
    """Learn from ``labels (doc_id, quality)`` and further documents, all picked by hash."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    some = picked_rows(docs.select("doc_id"), "doc_id", MOST_UNLABELLED).distinct().join(known, "doc_id", "left_anti")
    chosen = picked_rows(known, "doc_id", MOST_LABELLED).union(some.withColumn("quality", F.lit(-1)))

    def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, pages in _views(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array([t.astype(np.int32) for t in texts], pa.list_(pa.int32())),
                 pa.array(pages, pa.list_(pa.float64()))], ["doc_id", "quality", "features", "page"])

    rows = (docs.select(F.col("doc_id").cast("long"), "text", "source", "lang").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(view, "doc_id long, quality int, features array<int>, page array<double>").orderBy("doc_id").collect())
    return co_train([np.array(r.features, np.int64) for r in rows], np.array([r.page for r in rows]).reshape(-1, _PAGE),
                    np.array([r.quality for r in rows], np.int64))


def score(docs: DataFrame, model) -> DataFrame:
    """``doc_id, score, text_score, page_score`` for every row, each from 0 (poor) to 1 (good).

    Null texts count as empty. Without a model, because labels were too few, every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, pages in _views(batches):
            odds = np.zeros((2, len(texts)))
            if shared.value and len(texts):
                by_text, by_page, *fits = shared.value
                raw = np.array([by_text[f].sum() + by_text[-1] for f in texts]), np.array(pages) @ by_page
                odds = np.array([s * fit[0] + fit[1] for s, fit in zip(raw, fits, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, sigmoid(np.array([odds.mean(axis=0), *odds])))],
                ["doc_id", "score", "text_score", "page_score"])

    return docs.select(F.col("doc_id").cast("long"), "text", "source", "lang").mapInArrow(
        predict, "doc_id long, score double, text_score double, page_score double")
