"""Conversation repair against a search over all edits. All conversations are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from gradelens.llm.conversation_repair import repair, reports


def cheapest(turns: list[tuple[str, str, bool, bool]]) -> tuple[int, str, str]:
    """Cost, edits and transcript of the best way, tried in the order of cost and edits.

    A turn is ``(role, text, goes, truncated)``; the transcript so far is kept with each way.
    """
    heap, seen = [(0, "", 0, ())], set()
    while True:
        cost, edits, at, out = heapq.heappop(heap)
        roles = "".join(r[:1] or "?" for r, _ in out)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, "\n".join(f"{r}:{t}" for r, t in out)
        if not re.fullmatch("s?(ua)*u?", roles) or (at, roles[-2:]) in seen:
            continue
        seen.add((at, roles[-2:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, edits + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text, goes, truncated = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, out))
            if not goes:
                heapq.heappush(heap, (cost + 3 * truncated, edits + "K", at + 1, (*out, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + 3 * truncated, edits + "R", at + 1, (*out, (other, text))))


def expected(rows: list[tuple]) -> dict:
    conversations: dict = {}
    for conv, turn, role, text in rows:
        conversations.setdefault(conv, []).append(
            (turn is not None, turn or 0, role if role is not None else " ", text if text is not None else " "))
    out = {}
    for conv, found in conversations.items():
        found.sort()
        seen, turns = set(), []
        counts = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        for _, _, role, text in found:
            written = text.strip(" \t\n\x0b\x0c\r")
            fault = ("blank" if not written else "duplicate" if (role, text) in seen
                     else "truncated" if written[-1] not in ".!?" else "")
            seen.add((role, text))
            if fault:
                counts[fault] += 1
            turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        numbers = {turn for known, turn, *_ in found if known}
        cost, edits, transcript = cheapest(turns)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts.values(), illegal, cost, edits,
                     sha256(transcript.encode()).hexdigest())
    return out


def invented(seed: int, conversations: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes?"), (-5, None, None, None), (-6, None, "assistant", "a.")]
    for conv in range(conversations):
        for turn in range(rng.choice([1, 3, 6, 12])):
            rows += [(conv, rng.choice([turn, turn, turn, None, turn + 2]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]),
                      rng.choice(["Well.", "So?", "and then", "　", " \t", "", None, f"No {turn}!", f"é {turn}. \n"]))] * rng.choice([1, 1, 1, 1, 2])
    return rows


SCHEMA = "conv_id long, turn long, role string, text string, segment string, edits string"


@pytest.mark.parametrize("segment_turns", [1, 3, 1000])
def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark, segment_turns):
    rows = invented(segment_turns, 150)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    found = reports(repair(table, segment_turns)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == expected(rows)
    assert len(found) == len({r[0] for r in rows})


def test_a_very_long_conversation_is_dealt_with_in_segments(spark):
    rows = [("long", k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(30_000) if k % 10_000 != 77]
    table = spark.createDataFrame([*rows, ("short", 1, "user", "Hm.")], "conv_id string, turn int, role string, text string")
    parts = repair(table)
    assert parts.where("conv_id = 'long'").count() == 30
    found = {r.conv_id: r for r in reports(parts).collect()}
    assert Counter(found["long"].edits) == {"K": 29_997, "I": 3}
    assert (found["long"].gaps, found["long"].illegal, found["long"].cost, found["short"].edits) == (3, 3, 9, "KI")


def test_no_conversations_give_no_rows(spark):
    assert reports(repair(spark.createDataFrame([], SCHEMA))).count() == 0
