"""Texts rearranged so that a left-to-right model learns to fill in their middle.

Two cuts divide a text into prefix, middle and suffix, and the middle moves to the end behind
markers. Cuts fall between units: characters, words or lines. A wavelet matrix over the classes of
a text's characters counts the units before any place, and bisection on these counts finds the
place after a given number of units. One matrix serves all texts of a batch, whose cuts are found
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.llm.common import groups_by_size
from gradelens.llm.wavelet_matrix import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SCHEMA = "doc_id long, units long, form string, prefix_chars long, middle_chars long, output string"
_INSIDE, _BLANK, _LINE_END = range(3)
#: Classes whose characters end a unit; what follows the last of them is a unit too.
ENDS = {"character": (_INSIDE, _BLANK, _LINE_END), "word": (_BLANK, _LINE_END), "line": (_LINE_END,)}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    found = np.full(0x110000, _INSIDE, np.uint8)
    found[[i for i in range(0x110000) if chr(i).isspace()]] = _BLANK
    found[[10, 13]] = _LINE_END
    return found


class Units:
    """The units of several texts, counted and located through one wavelet matrix."""

    def __init__(self, texts: list[str], unit: str) -> None:
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.matrix, self.ends = WaveletMatrix(_classes()[points], 2), ENDS[unit]
        self.stops = np.cumsum([len(t) for t in texts])
        self.starts = self.stops - [len(t) for t in texts]
        self.before = self._ended(self.starts)
        closed = self._ended(self.stops) - self._ended(np.maximum(self.stops - 1, self.starts))
        self.counts = self._ended(self.stops) - self.before + ((closed == 0) & (self.stops > self.starts))

    def _ended(self, places: np.ndarray) -> np.ndarray:
        """Units that end before each place of the joined texts."""
        return sum(self.matrix.rank(c, places) for c in self.ends)

    def place(self, units: np.ndarray) -> np.ndarray:
        """Characters of each text up to the end of its first ``units`` units."""
        low, high = self.starts.copy(), self.stops.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            enough = self._ended(middle) - self.before >= units
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle + 1, low)
        return low - self.starts


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on nothing but the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def fill_in_middle(docs: DataFrame, unit: str = "character", share: int = 90, suffix_first: int = 20,
                   seed: int = 1) -> DataFrame:
    """One row per row of ``docs``: its id, number of units, form, lengths of prefix and middle, and new text.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of those with the suffix
    in front of the prefix (``spm``), the others in the order prefix, suffix, middle (``psm``). Both
    cuts are drawn evenly from all places between units, the ends of the text included, and depend
    only on ``seed`` and ``doc_id``. Empty and null texts and those that contain a marker stay
    ``plain``: unchanged, without lengths. A null id draws like an empty one.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.array([batch.column(i).to_numpy() for i in range(2, 6)])
            texts = (x or "" for x in map(pa.StringScalar.as_py, batch.column(1)))
            for first, group in groups_by_size(texts):
                units = Units(group, unit)
                one, two, kept, order = draws[:, first : first + len(group)]
                cuts = np.sort([one % (units.counts + 1), two % (units.counts + 1)], axis=0)
                rows = []
                for text, count, keep, turn, a, b in zip(
                        group, units.counts.tolist(), kept % 100 >= share, order % 100 < suffix_first,
                        *(units.place(c).tolist() for c in cuts), strict=True):
                    if keep or not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                        rows.append((count, PLAIN, None, None, text))
                        continue
                    head = f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}" if turn else f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}"
                    rows.append((count, SUFFIX_FIRST if turn else PREFIX_FIRST, a, b - a, f"{head}{MIDDLE}{text[a:b]}"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(group)),
                     *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True))], names)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = ["doc_id", "units", "form", "prefix_chars", "middle_chars", "output"]
    return docs.select(F.col("doc_id").cast("long"), "text", *_draws(F.col("doc_id"), seed)).mapInArrow(rearrange, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))
