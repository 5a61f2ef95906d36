"""Hashed text features and a linear model over them, for the classifiers of this package."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradelens.llm.common import groups_by_size, whole_words
from gradelens.llm.winnow import Rolling, byte_symbols, word_bounds

#: Hash classes of features.
CLASSES = 1 << 18


def _table(change) -> bytes:
    return bytes(change(i) for i in range(256))


#: Lower case, and everything that is neither a letter nor part of a longer UTF-8 character blank.
LETTERS = _table(lambda i: i if i > 127 or chr(i).islower() else i + 32 if chr(i).isupper() else 32)
#: What a character looks like: small and capital letters and digits become one of each.
SHAPES = _table(lambda i: 120 if i > 127 or chr(i).islower() else 88 if chr(i).isupper() else 57 if chr(i).isdigit() else i)


def _hashed(data: bytes, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word, and one feature for each word and prefix length; 0 stands for the whole word."""
    starts, ends = word_bounds(data)
    rolling = Rolling(byte_symbols(data))
    found = [rolling.slices(starts, np.minimum(starts + n, ends) if n else ends) + np.uint64(n) for n in lengths]
    return starts, np.array([(f >> np.uint64(20)) % np.uint64(CLASSES) for f in found], np.int64).reshape(len(lengths), -1)


def text_features(texts: list[str], table: bytes = LETTERS, lengths: tuple[int, ...] = (0, 4, 6, 8)) -> list[np.ndarray]:
    """The distinct features of each text: its words and the starts of its words."""
    out: list[np.ndarray] = []
    for text in texts if any(len(t) > 1 << 21 for t in texts) else ():
        parts = [text_features([p], table, lengths)[0] for p in whole_words(text, 1 << 20)] if len(text) > 1 << 21 else None
        out.append(np.unique(np.concatenate(parts)) if parts else text_features([text], table, lengths)[0])
    if out or not texts:
        return out
    data = [t.encode("utf-8", "surrogatepass").translate(table) for t in texts]
    starts, found = _hashed(b"\n".join(data), lengths)
    owner = np.searchsorted(np.cumsum([len(d) + 1 for d in data]), starts, "right")
    pairs = np.unique((owner * CLASSES + found).ravel())
    cuts = np.searchsorted(pairs, np.arange(1, len(data)) * CLASSES)
    return [p % CLASSES for p in np.split(pairs, cuts)]


def with_features(rows: DataFrame, **options) -> DataFrame:
    """``rows`` with the column ``text`` replaced by the array ``features``."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x or "" for x in map(pa.StringScalar.as_py, batch.column("text")))
            found = [f.astype(np.int32) for _, g in groups_by_size(texts) for f in text_features(g, **options)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, pa.list_(pa.int32()))],
                                             [*others, "features"])

    others = [c for c in rows.columns if c != "text"]
    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in others)
    return rows.mapInArrow(extract, kinds + "features array<int>")


class Sparse:
    """Rows of distinct features, scaled so that long rows don't outweigh short ones."""

    def __init__(self, rows: list[np.ndarray], classes: int = CLASSES) -> None:
        sizes = np.array([len(r) for r in rows], np.int64)
        self.columns = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
        self.rows, self.count, self.classes = np.repeat(np.arange(len(rows)), sizes), len(rows), classes

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.count)

    def back(self, slopes: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, slopes[self.rows], self.classes)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
