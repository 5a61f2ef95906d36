"""Removing long byte strings that a corpus repeats, decided by suffix arrays.

The runs of bytes around one anchor are joined into one text with separators. All of them hold
the anchor's bytes, which count as a single symbol there. In the text's suffix array
(``suffix_array``), equal windows are neighbours. Before, every run is cut to the bytes that it
can share with any other: those next to the anchor, as far as the closest other run agrees.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from gradelens.llm.repeats import without_repeats
from gradelens.llm.suffix_array import suffix_array

WIDTH, GRAM = 200, 100
_ANCHOR, _END = chr(256), chr(257)


def _shared(parts: list[bytes]) -> list[int]:
    """Length of the longest prefix that each part has in common with any other."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    out = [0] * len(parts)
    for i, j in zip(order, order[1:], strict=False):
        n = min(len(parts[i]), len(parts[j]))
        differ = int.from_bytes(parts[i][:n]) ^ int.from_bytes(parts[j][:n])
        same = n - (differ.bit_length() + 7) // 8
        out[i], out[j] = max(out[i], same), max(out[j], same)
    return out


def repeated_in_array(runs: list[tuple[int, int, int, bytes]], width: int, gram: int) -> list[np.ndarray]:
    """For each run ``(copies, windows, anchor, bytes)``, the windows that occur more than once in all runs."""
    before = _shared([part[:lead][::-1] for _, _, lead, part in runs])
    after = _shared([part[lead + gram :] for _, _, lead, part in runs])
    pieces, owners, at = [], {}, 0
    for i, (_, windows, lead, part) in enumerate(runs):
        low, high = lead - before[i], lead + gram + after[i]
        if high - low >= width:
            piece = part[low:lead].decode("latin-1") + _ANCHOR + part[lead + gram : high].decode("latin-1") + _END
            for k in range(low, min(windows, high - width + 1)):
                owners[at + k - low] = i, k
            pieces.append(piece)
            at += len(piece)
    text, length = "".join(pieces), width - gram + 1
    found: list[set[int]] = [set() for _ in runs]
    last, window = None, ""
    for start in suffix_array(list(map(ord, text))):
        if owner := owners.get(start):
            here = text[start : start + length]
            if here == window:
                for run, k in (last, owner):
                    found[run].add(k)
            last, window = owner, here
    return [np.arange(windows) if copies > 1 else np.array(sorted(f), int)
            for (copies, windows, _, _), f in zip(runs, found, strict=True)]


def remove_repeated_bytes(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every row of ``docs`` without the bytes that a repeated ``width``-byte string covers.

    Columns as in ``repeats.without_repeats``. Strings never cross documents; overlapping
    occurrences in one document count. Null texts are empty, and texts under ``width`` bytes
    stay whole. Rows with equal ids are told apart by ``text_hash``.
    """
    return without_repeats(docs, "bytes", width, width // 2, repeated_in_array)
