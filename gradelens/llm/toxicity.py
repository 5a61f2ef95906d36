"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts and unlabelled ones are needed. Unlabelled text contains toxic text
too, in the share given by the class prior; its risk as clean text is corrected by that share
of the toxic texts' risk. Where the correction would turn the risk negative, the model has begun to
learn single texts by heart, and the step goes the other way (Kiryo and others).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.llm.common import groups_by_size, picked_rows
from gradelens.llm.features import CLASSES, Sparse, sigmoid, text_features, with_features

#: Most texts of each kind that the model learns from.
MOST_TOXIC, MOST_UNLABELLED = 3_000, 8_000


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 250, rate: float = 0.5,
        shrink: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear model over hashed features; positive sums mean toxic.

    Features of fewer than three toxic texts, or of every fifth text, have no weight.
    """
    weights = np.zeros(CLASSES)
    if not toxic or not unlabelled:
        return weights, -5.0
    p, u = Sparse(toxic), Sparse(unlabelled)
    in_toxic, in_all = p.back(np.ones(p.count)), u.back(np.ones(u.count)) / u.count
    used = np.flatnonzero((in_toxic >= 3) & (in_all < 0.2))
    number = np.full(CLASSES, -1)
    number[used] = np.arange(len(used))
    p, u = (Sparse([n[n >= 0] for n in (number[r] for r in rows)], len(used)) for rows in (toxic, unlabelled))
    pace = 1 / np.sqrt(in_toxic[used] / p.count + in_all[used] + 0.02)  # rare features learn faster
    learnt, offset = np.zeros(len(used)), -2.0
    moved, moved_offset = np.zeros(len(used)), 0.0
    for _ in range(steps):
        fp, fu = (np.minimum(sigmoid(x.times(learnt) + offset), 1 - 1e-9) for x in (p, u))
        # Slopes of the logistic loss: f - 1 for a text taken as toxic, f for one taken as clean.
        clean_risk = -np.log1p(-fu).mean() + prior * np.log1p(-fp).mean()
        slope_u, slope_p = fu / u.count, -prior * fp / p.count
        if clean_risk >= 0:
            slope_p += prior * (fp - 1) / p.count
        else:
            slope_u, slope_p = -slope_u, -slope_p
        moved = 0.9 * moved + (p.back(slope_p) + u.back(slope_u)) * pace + shrink * learnt
        moved_offset = 0.9 * moved_offset + slope_p.sum() + slope_u.sum()
        learnt -= rate * moved
        offset -= 0.1 * rate * moved_offset
    weights[used] = learnt
    return weights, float(offset)


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Learn from ``docs``; ``labels`` says which of them are toxic (``doc_id, toxic``).

    The prior is the share of toxic rows among the labelled ones. Without toxic rows, every
    text scores near 0.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    rows = docs.select("doc_id", "text")
    toxic = picked_rows(known.where("toxic = 1").select("doc_id").distinct(), "doc_id", MOST_TOXIC)
    some = picked_rows(rows.select("doc_id"), "doc_id", MOST_UNLABELLED).distinct()
    learn = lambda ids: [np.array(r.features, np.int64) for r in with_features(
        rows.join(F.broadcast(ids), "doc_id")).orderBy("doc_id").collect()]
    return fit(learn(toxic), learn(some), prior)


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id, score`` for every row; null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = shared.value
        for batch in batches:
            texts = (x or "" for x in map(pa.StringScalar.as_py, batch.column(1)))
            sums = [weights[f].sum() for _, group in groups_by_size(texts) for f in text_features(group)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sigmoid(np.array(sums, float) + offset))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, score double")
