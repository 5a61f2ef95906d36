"""Removing long word sequences that a corpus repeats, decided by suffix trees.

The suffixes of all documents are split by prefix: those that start around the same anchor
words form one subtree small enough for memory, and where an anchor is too common, the prefix
grows to a whole window. The leaves below a deep internal node of a subtree start with the same
words, so each such node is a maximal repeat of at least one window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from gradelens.llm.repeats import without_repeats

WIDTH, GRAM = 35, 15


def _common(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def deep_nodes(suffixes: list[tuple[int, ...]], depth: int) -> Iterator[tuple[int, list[int]]]:
    """Internal nodes at least ``depth`` symbols deep that no other such node lies above.

    Each is given with its depth and the suffixes below it. The tree's leaves in order are the
    sorted suffixes; a node spans neighbours that agree as far as its depth.
    """
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    leaves, shared = order[:1], len(suffixes[order[0]]) if order else 0
    for i, j in zip(order, order[1:], strict=False):
        same = _common(suffixes[i], suffixes[j]) if suffixes[i][:depth] == suffixes[j][:depth] else 0
        if same >= depth:
            leaves.append(j)
            shared = min(shared, same)
        else:
            if len(leaves) > 1:
                yield shared, leaves
            leaves, shared = [j], len(suffixes[j])
    if len(leaves) > 1:
        yield shared, leaves


def repeated_in_tree(runs: list[tuple[int, int, int, bytes]], width: int, gram: int) -> list[np.ndarray]:
    """For each run ``(copies, windows, anchor, bytes)``, the windows that occur more than once in all runs."""
    numbers: dict[bytes, int] = {}
    suffixes, owners = [], []
    for i, (_, windows, _, part) in enumerate(runs):
        words = tuple(numbers.setdefault(w, len(numbers)) for w in part.split())
        suffixes += [words[k:] for k in range(windows)]
        owners += [(i, k) for k in range(windows)]
    found: list[set[int]] = [set() for _ in runs]
    for _, leaves in deep_nodes(suffixes, width):
        for leaf in leaves:
            run, k = owners[leaf]
            found[run].add(k)
    return [np.arange(windows) if copies > 1 else np.array(sorted(f), int)
            for (copies, windows, _, _), f in zip(runs, found, strict=True)]


def remove_repeated_words(docs: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """Every row of ``docs`` without the words that a repeated sequence of ``width`` words covers.

    Columns as in ``repeats.without_repeats``; ASCII blanks separate words, and the kept words
    are joined by single blanks. Sequences never cross documents; overlapping occurrences in
    one document count. Null texts have no words, and texts under ``width`` words stay whole.
    """
    return without_repeats(docs, "words", width, gram, repeated_in_tree)
