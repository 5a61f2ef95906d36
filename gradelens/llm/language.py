"""Language identification by cross-parsing entropy.

A suffix automaton holds all substrings of some labelled text of one language. Reading a
document through it and starting anew whenever the current phrase occurs nowhere in the
labelled text splits the document into longest matches. The language that needs the fewest
phrases, each weighed by the logarithm of its training length, describes the document best.

The automata are flattened into one transition table, so a task reads thousands of text
segments through all languages in step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelens.llm.common import groups_by_size, let_go

UNKNOWN = "und"
SCHEMA = "doc_id long, lang_pred string, score double"
#: Characters that make up the model of one language.
MODEL_CHARS = 40_000
_SEGMENT = 256
_PAD, _BLANK, _OTHER = 0, 1, 2


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in steps[at]:
            steps[at][c] = new
            at = link[at]
        if at >= 0:
            to = steps[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and steps[at].get(c) == to:
                    steps[at][c] = copy
                    at = link[at]
        last = new
    return steps


@dataclass
class LanguageModel:
    """Joint transition table of all languages; ``classes`` maps code points to columns."""

    languages: list[str]
    table: np.ndarray  # next row offset * 2 + 1 if a phrase ended
    roots: np.ndarray
    weights: np.ndarray
    classes: np.ndarray
    width: int

    def costs(self, texts: list[str]) -> np.ndarray:
        """Weighted phrases that each language needs, one row per text."""
        lanes = [max(1, -(-len(t) // _SEGMENT)) for t in texts]
        codes = np.zeros((sum(lanes), _SEGMENT), np.uint8)
        flat, at = codes.reshape(-1), 0
        for text, n in zip(texts, lanes, strict=True):
            points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            flat[at : at + len(points)] = self.classes[points]
            at += n * _SEGMENT
        state = np.repeat(self.roots[:, None] * 2, len(codes), axis=1)
        phrases = np.zeros(state.shape, np.int32)
        for column in np.ascontiguousarray(codes.T).astype(self.table.dtype):
            state = self.table.take((state >> 1) + column)
            phrases += state & 1
        first = np.cumsum([0, *lanes[:-1]])
        return np.add.reduceat(phrases, first, axis=1).T * self.weights


def _shares(texts: list[str], chars: int) -> str:
    """The starts of all texts in up to ``chars`` characters; what short texts leave is shared by the longer ones."""
    parts, left = [], chars
    for i, text in enumerate(sorted(texts, key=len)):
        parts.append(text[: max(0, left // (len(texts) - i) - 1)])
        left -= len(parts[-1]) + 1
    return "\n".join(parts)


def train(labelled: dict[str, list[str]], chars: int = MODEL_CHARS, alphabet: int = 100) -> LanguageModel:
    """Build the model from texts by language, using ``chars`` characters of each list, spread over its texts.

    The ``alphabet`` most frequent letters are told apart; all others count as one.
    """
    texts = {k: _shares(v, chars).lower() for k, v in sorted(labelled.items())}
    counts: dict[str, int] = {}
    for text in texts.values():
        for c in filter(str.isalpha, text):
            counts[c] = counts.get(c, 0) + 1
    letters = sorted(counts, key=lambda c: (-counts[c], c))[:alphabet]
    classes = np.full(0x110000, _BLANK, np.uint8)
    classes[[i for i in range(0x110000) if chr(i).isalpha()]] = _OTHER
    for i, c in enumerate(letters):
        classes[ord(c)] = i + 3
        if len(c.upper()) == 1:
            classes[ord(c.upper())] = i + 3
    width, tables, roots = len(letters) + 3, [], []
    base, most = 0, 4 * width * sum(2 * len(t) + 1 for t in texts.values())  # an automaton has at most two states a character
    whole = np.int32 if most < 2**31 else np.int64
    for text in texts.values():
        steps = suffix_automaton(classes[[ord(c) for c in text]].tolist())
        table = np.full((len(steps), width), -1, np.int64)
        for i, step in enumerate(steps):
            table[i, list(step)] = list(step.values())
        restart = np.where(table[0] < 0, 0, table[0])
        ended = table < 0
        table = np.where(ended, restart, table)
        table[:, _PAD], ended[:, _PAD] = np.arange(len(steps)), False
        tables.append(((table * width + base) * 2 + ended).astype(whole))
        roots.append(base)
        base += table.size
    weights = np.array([math.log2(max(2, len(t))) for t in texts.values()])
    return LanguageModel(list(texts), np.concatenate([t.ravel() for t in tables] or [np.zeros(0, whole)]),
                         np.array(roots, whole), weights, classes, width)


def labelled_sample(docs: DataFrame, learn: Column, per_language: int = 40, chars: int = MODEL_CHARS) -> dict[str, list[str]]:
    """``per_language`` texts of each language, picked by hash among the rows that ``learn`` allows.

    Longer texts are cut to ``chars`` characters, all that a model of a language can take of one.
    """
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h", "doc_id"))
    picked = (known.select("lang", "doc_id", F.xxhash64("doc_id").alias("h")).withColumn("n", rank)
              .where(F.col("n") <= per_language).select("lang", "doc_id").distinct())
    rows = (known.select("lang", "doc_id", F.substring("text", 1, chars).alias("text")).join(F.broadcast(picked), ["lang", "doc_id"])
            .orderBy("lang", "doc_id", "text").collect())
    out: dict[str, list[str]] = {}
    for row in rows:
        out.setdefault(row.lang, []).append(row.text)
    return out


def predictions(model: LanguageModel, texts: list[str]) -> list[tuple[str, float]]:
    """Language and score of each text, as ``identify`` explains."""
    written = [any(map(str.isalpha, t)) and bool(model.languages) for t in texts]
    if not any(written):
        return [(UNKNOWN, 0.0)] * len(texts)
    costs = model.costs(texts)
    best = costs.argmin(axis=1)
    low, second = np.sort(np.c_[costs, np.full(len(texts), 1e9)], axis=1)[:, :2].T
    scores = np.maximum(0.5, second / np.maximum(low + second, 1e-9))
    return [(model.languages[b], float(s)) if w else (UNKNOWN, 0.0) for b, s, w in zip(best, scores, written, strict=True)]


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row.

    The score compares the two best languages: 0.5 if they tie, towards 1 the clearer the
    choice. Null texts, texts without a letter, and all texts if the model knows no language
    give ``und`` with score 0. Ties go to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by languages * chars

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        model = shared.value
        for batch in batches:
            texts = (x or "" for x in map(pa.StringScalar.as_py, batch.column(1)))
            found = [p for _, group in groups_by_size(texts) for p in predictions(model, group)]
            names, scores = [n for n, _ in found], [s for _, s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, SCHEMA)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose language can't be told; all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column("text")]
            names = [n for _, group in groups_by_size(texts) for n, _ in predictions(shared.value, group)]
            yield batch.filter(pa.array([n != UNKNOWN for n in names], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
