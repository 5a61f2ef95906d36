"""Suffix arrays by linear grouping (Baier's construction).

The first phase sorts suffixes by their Lyndon prefix, the longest prefix smaller than all
its own proper suffixes. Groups are processed in descending order: each member finds the
closest earlier suffix in a smaller group, and those suffixes move to new groups right above
their old ones, as their prefixes grow by the group's. The second phase emits the suffixes in
ascending order: each one places those whose Lyndon prefix ends where it starts.
"""

from __future__ import annotations

from itertools import groupby


def lyndon_groups(text: list[int]) -> tuple[list[int], list[int]]:
    """For every suffix the start of its group in the suffix array, and its previous smaller suffix."""
    n = len(text)
    slots = sorted(range(n), key=text.__getitem__)
    place, group, end, prev = [0] * n, [0] * n, [0] * (n + 1), [-1] * n
    at = 0
    for _, same in groupby(slots, text.__getitem__):
        start = at
        for s in same:
            place[s], group[s] = at, start
            at += 1
        end[start] = at
    high = n
    while high:
        low = group[slots[high - 1]]
        followed: dict[int, int] = {}
        members = slots[low:high] if high - low == 1 else sorted(slots[low:high])
        for s in members:
            p = s - 1
            while p >= 0 and group[p] >= low:
                p = prev[p]
            prev[s] = p
            if p >= 0:
                followed[p] = followed.get(p, 0) + 1
        high = low
        if not followed:
            continue
        most = max(followed.values())
        for times in range(most, 0, -1):
            grown = followed if most == 1 else [p for p, k in followed.items() if k == times]
            tops: dict[int, int] = {}
            for p in grown:
                g = group[p]
                last = end[g] - 1
                tops.setdefault(g, last + 1)
                other, here = slots[last], place[p]
                slots[here], place[other] = other, here
                slots[last], place[p] = p, last
                end[g] = last
            for p in grown:
                group[p] = end[group[p]]
            for g, top in tops.items():
                end[end[g]] = top
    return group, prev


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order; a shorter one comes first."""
    n = len(text)
    group, prev = lyndon_groups(text)
    order = [0] * n
    free = list(range(n))
    placed = bytearray(n)

    def emit(before: int) -> None:
        p = before - 1
        while p >= 0 and not placed[p]:
            g = group[p]
            order[free[g]] = p
            free[g] += 1
            placed[p] = 1
            p = prev[p]

    emit(n)
    for i in range(n):
        emit(order[i])
    return order
