"""The cheapest edits that turn damaged conversations into proper ones.

A proper conversation has an optional system turn and then pairs of a user's and an assistant's
turn; an empty one is proper too. Turns can be kept, given another role, deleted or inserted. The
least cost of the rest of a conversation depends only on the last role so far, which makes a vector
of four costs, and few vectors differ by more than a constant. So tables made in advance tell, for
every such vector and every block of ``BLOCK`` turns, which vector lies before the block (the method
of the Four Russians). A conversation is read from its end with one lookup a block. Then it is
read forward, each block is expanded from the vector behind it, and the first edit in alphabetical
order that keeps to the least cost is taken.

A conversation is dealt with in segments of turn numbers, so a very long one spreads over many tasks:
a first pass sums each of its segments up as a table from the vector behind it to the vector before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.llm.common import sorted_groups, stored

BLOCK = 4
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
#: Initials of roles that may follow each other.
PROPER = ("su", "ua", "au")
#: Last role so far; all but a system turn at the start must be followed by the role in ``_NEXT``.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: Symbols of a turn: twice the place of its role's initial here (4th: any other), plus 1 if truncated; or gone.
_INITIALS = "sua"
_GONE, _SYMBOLS = 8, 9
_BLANKS = " \t\n\x0b\x0c\r"
_NO_TURN = -(1 << 62)
_FINE, _TRUNCATED, _BLANK, _DUPLICATE = range(4)


def _kept(state: int, symbol: int) -> int | None:
    """The state after a turn that stays as it is, or None if it can't follow."""
    to = (_SYSTEM, _USER, _ASSISTANT, None)[symbol // 2]
    return to if to == _NEXT[state] or (to == _SYSTEM and state == _START) else None


def _choices(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn with their costs and the states after them, in alphabetical order."""
    yield DELETE, COSTS[DELETE], state
    if symbol != _GONE:
        flaw = TRUNCATED_COST * (symbol % 2)
        if (to := _kept(state, symbol)) is not None:
            yield KEEP, COSTS[KEEP] + flaw, to
        yield REROLE, COSTS[REROLE] + flaw, _NEXT[state]


def _before(behind: tuple[int, ...], symbol: int | None) -> list[int]:
    """Least costs of the rest from each state, given those behind the turn ``symbol`` (None: no turn)."""
    costs = list(behind) if symbol is None else [
        min(cost + behind[to] for _, cost, to in _choices(state, symbol)) for state in range(4)]
    for _ in range(3):
        costs = [min(c, COSTS[INSERT] + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return costs


class Tables:
    """For every normalised cost vector behind a block of turns: the vector before it and the way through."""

    def __init__(self) -> None:
        far = 99
        self.vectors = [tuple(_before((0, far, far, 0), None))]  # behind the last turn
        known, before = {self.vectors[0]: 0}, []
        for vector in self.vectors:  # grows until no turn leads to a new vector
            row = []
            for symbol in range(_SYMBOLS):
                costs = _before(vector, symbol)
                found = tuple(c - min(costs) for c in costs)
                if found not in known:
                    known[found] = len(known)
                    self.vectors.append(found)
                row.append(known[found])
            before.append(row)
        self.one = np.array(before, np.int16)
        self.one_exit = np.array([[[self.edits(v, s, q)[1] for q in range(4)] for s in range(_SYMBOLS)]
                                  for v in range(len(known))], np.int8)
        self.block, self.exit = self.one, self.one_exit
        for _ in range(BLOCK - 1):
            self.block, self.exit = self._longer()

    def _longer(self) -> tuple[np.ndarray, np.ndarray]:
        """Tables of blocks with one more turn at their end."""
        count = self.block.shape[1]
        block = self.block[self.one].transpose(0, 2, 1).reshape(len(self.one), -1)
        first = self.exit[self.one]  # by vector behind, last turn, turns before it and state
        last = self.one_exit[:, :, None, :].repeat(count, 2)
        ways = np.take_along_axis(last, first.astype(np.int64), 3)
        return block, ways.transpose(0, 2, 1, 3).reshape(len(self.one), -1, 4)

    def edits(self, behind: int, symbol: int, state: int) -> tuple[str, int]:
        """Edits up to and including one turn, and the state after it."""
        rest, costs, done = self.vectors[behind], _before(self.vectors[behind], symbol), ""
        while True:
            options = [(edit, to) for edit, cost, to in _choices(state, symbol) if cost + rest[to] == costs[state]]
            if COSTS[INSERT] + costs[_NEXT[state]] == costs[state]:
                options.append((INSERT, _NEXT[state]))
            edit, state = min(options)
            done += edit
            if edit != INSERT:
                return done, state

    @lru_cache(maxsize=1 << 16)
    def expanded(self, behind: int, symbols: tuple[int, ...], state: int) -> tuple[tuple[str, ...], int]:
        """The edits of each turn of one block, and the state after it."""
        vectors, done = [behind], []
        for symbol in symbols[:0:-1]:
            vectors.append(int(self.one[vectors[-1], symbol]))
        for symbol, vector in zip(symbols, reversed(vectors), strict=True):
            edits, state = self.edits(vector, symbol, state)
            done.append(edits)
        return tuple(done), state

    def trace(self, symbols: list[int], behind: int, state: int, last: bool) -> list[str]:
        """The edits of each turn; one more entry holds what is inserted at the end of a conversation."""
        odd = len(symbols) % BLOCK
        blocks = [tuple(symbols[i : i + BLOCK]) for i in range(odd, len(symbols), BLOCK)]
        vectors = [behind]
        for block in reversed(blocks):
            vectors.append(int(self.block[vectors[-1], _number(block)]))
        done: list[str] = []
        for block, vector in zip([tuple(symbols[:odd]), *blocks], reversed(vectors), strict=True):
            if block:
                edits, state = self.expanded(vector, block, state)
                done += edits
        return [*done, INSERT * (self.vectors[0][state] // COSTS[INSERT] if last else 0)]

    def summary(self, symbols: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """For every vector behind these turns, the vector before them and the state that each state leads to."""
        before, ways = np.arange(len(self.vectors)), np.tile(np.arange(4), (len(self.vectors), 1))
        odd = len(symbols) % BLOCK
        steps = [(self.block, self.exit, _number(symbols[i : i + BLOCK])) for i in range(odd, len(symbols), BLOCK)]
        for table, exits, number in reversed([*((self.one, self.one_exit, s) for s in symbols[:odd]), *steps]):
            ways = np.take_along_axis(ways, exits[before, number].astype(np.int64), 1)
            before = table[before, number]
        return before, ways


def _number(block: tuple[int, ...] | list[int]) -> int:
    number = 0
    for symbol in block:
        number = number * _SYMBOLS + symbol
    return number


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


def _judged(conversations: DataFrame, segment_turns: int) -> DataFrame:
    """Turns with their segment and first fault; of turns that go, only the start of the text is left."""
    space = lambda name: F.coalesce(F.col(name), F.lit(" "))
    written = F.rtrim(F.col("text"), F.lit(_BLANKS))
    turns = conversations.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"), space("role").alias("role"),
                                 space("text").alias("text")).withColumn("digest", F.sha2("text", 256))
    copies = stored(turns.where(written != "").groupBy("conv_id", "role", "digest")
                    .agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("digest").alias("same"), "first"),
                    "repeated_turns")
    joined = turns.join(copies, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by"))
                        & (F.col("digest") == F.col("same")), "left")
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    fault = (F.when(written == "", _BLANK).when(later, _DUPLICATE)
             .when(~F.substring(written, -1, 1).isin(".", "!", "?"), _TRUNCATED).otherwise(_FINE))
    return joined.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(_NO_TURN)).alias("segment"), "turn", "role",
        fault.alias("fault"), F.when(fault >= _BLANK, F.substring("text", 1, 100)).otherwise(F.col("text")).alias("text"))


def _symbol(role: str, fault: int) -> int:
    if fault >= _BLANK:
        return _GONE
    initial = _INITIALS.find(role[:1]) if role else -1
    return 2 * (initial if initial >= 0 else 3) + (fault == _TRUNCATED)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, str | None, list[tuple]]]:
    """Conversation and segment, its border and its turns ``(turn, role, fault, text)``.

    Of equal neighbours, all but the first are duplicates. Turns that go leave their text behind.
    """
    key, border, turns, last = None, None, [], None
    for batch in batches:
        for conv, segment, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (conv, segment) != key:
                if turns:
                    yield key, border, turns
                key, border, turns, last = (conv, segment), None, [], None
            if role is None:
                border = text
                continue
            if fault < _BLANK:
                if (turn, role, text) == last:
                    fault = _DUPLICATE
                last = turn, role, text
            turns.append((turn, role, fault, None if fault >= _BLANK else text))
    if turns:
        yield key, border, turns


def _record_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)


_ORDER = ["conv_id", "segment", "turn", "role", "text"]
_LONGS = pa.list_(pa.int64())


def _borders(turns: DataFrame) -> DataFrame:
    """For each segment of a conversation with several: the vector behind it, the state before it, and if it is the last.

    They come as a row without a role, which sorts before the segment's turns.
    """
    several = (turns.groupBy("conv_id").agg(F.min("segment").alias("low"), F.max("segment").alias("high"))
               .where("low < high").select(F.col("conv_id").alias("of")))
    parts = turns.join(several, F.col("conv_id").eqNullSafe(F.col("of")), "left_semi")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = ((*key, *(x.ravel().tolist() for x in tables().summary([_symbol(r, f) for _, r, f, _ in found])))
                for key, _, found in _segments(batches))
        yield from _record_batches(sums, pa.schema(
            {"conv_id": pa.string(), "segment": pa.int64(), "before": _LONGS, "ways": _LONGS}))

    def connected(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv,), found in sorted_groups(batches, 1):
            behind, state = [0], _START
            for _, before, _ in reversed(found[1:]):
                behind.append(before[behind[-1]])
            for (segment, _, ways), vector in zip(found, reversed(behind), strict=True):
                yield conv, segment, f"{vector} {state} {int(segment == found[-1][0])}"
                state = ways[4 * vector + state]

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _record_batches(connected(batches), pa.schema(
            {"conv_id": pa.string(), "segment": pa.int64(), "text": pa.string()}))

    sums = (parts.repartition("conv_id", "segment").sortWithinPartitions(*_ORDER)
            .mapInArrow(sum_up, "conv_id string, segment long, before array<long>, ways array<long>"))
    return (sums.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
            .mapInArrow(connect, "conv_id string, segment long, text string"))


def _repaired(turns: list[tuple], border: str | None) -> tuple:
    """The columns of one segment from ``low`` on."""
    vector, state, last = map(int, border.split()) if border else (0, _START, 1)
    edits = tables().trace([_symbol(role, fault) for _, role, fault, _ in turns], vector, state, bool(last))
    left, cost = [], 0
    for (_, role, fault, text), some in zip([*turns, (None, None, _GONE, None)], edits, strict=True):
        for edit in some:
            cost += COSTS[edit]
            if edit != DELETE:
                state = _kept(state, _symbol(role, fault)) if edit == KEEP else _NEXT[state]
                left.append((role if edit == KEEP else _ROLES[state], "" if edit == INSERT else text))
                cost += TRUNCATED_COST * (edit != INSERT and fault == _TRUNCATED)
    numbers = {turn for turn, *_ in turns if turn is not None}
    faults = [fault for _, _, fault, _ in turns]
    firsts = [role[:1] for _, role, _, _ in turns]
    return (min(numbers, default=None), max(numbers, default=None), len(numbers), *map(faults.count, (_BLANK, _DUPLICATE, _TRUNCATED)),
            sum(a + b not in PROPER for a, b in pairwise(firsts)), firsts[0], firsts[-1], cost, "".join(edits),
            [{"role": r, "text": t} for r, t in left])


def repair(conversations: DataFrame, segment_turns: int = 1000) -> DataFrame:
    """Repaired turns and what was done, one row per segment of a conversation.

    ``conversations`` needs ``conv_id, turn, role, text``. Turns are taken in the order of ``turn``,
    missing numbers first; turns that share a number follow by role and text. A null role or text
    counts as one blank, null ids are one conversation. A turn has at most one fault: it is blank,
    repeats an earlier role and text, or doesn't end in ``.``, ``!`` or ``?`` (truncated). Blank and
    repeated turns are deleted; a truncated turn that stays costs ``TRUNCATED_COST``. ``edits`` has the initial of
    every edit in order; of equally cheap ways, the first in alphabetical order is taken. ``illegal``
    counts neighbours whose roles may not follow each other. An empty table gives no rows.

    A segment covers ``segment_turns`` turn numbers, so only turns that share numbers must fit one task.
    """
    judged = stored(_judged(conversations, segment_turns), "judged_turns")
    none = F.lit(None)
    borders = _borders(judged).select("conv_id", "segment", none.cast("long").alias("turn"), none.cast("string").alias("role"),
                                      F.lit(0).alias("fault"), "text")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _record_batches(((*key, *_repaired(turns, border)) for key, border, turns in _segments(batches)), _SEGMENT)

    found = (judged.unionByName(borders).repartition("conv_id", "segment").sortWithinPartitions(*_ORDER).mapInArrow(
        repaired, "conv_id string, segment long, low long, high long, turns long, blank long, duplicate long, truncated long, "
        "illegal long, first string, last string, cost long, edits string, repaired array<struct<role:string,text:string>>"))
    return found.withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))


_SEGMENT = pa.schema({
    "conv_id": pa.string(), **dict.fromkeys(["segment", "low", "high", "turns", "blank", "duplicate", "truncated", "illegal"], pa.int64()),
    "first": pa.string(), "last": pa.string(), "cost": pa.int64(), "edits": pa.string(),
    "repaired": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))})


def reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``, with its faults, edits and the SHA-256 of its repaired transcript.

    The transcript has a line ``role:text`` for every turn. ``gaps`` counts the turn numbers that are
    missing between the lowest and the highest one. Segments pass through in order, so no
    conversation has to fit in memory.
    """
    kind = repaired.schema["conv_id"].dataType
    sums = ["turns", "blank", "duplicate", "truncated", "illegal", "cost"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, total = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if total is None or row["conv_id"] != key:
                    if total is not None:
                        yield finished(key, total)
                    key = row["conv_id"]
                    total = {"low": [], "high": [], "edits": [], "last": None, "text": sha256(), "glue": b"", **dict.fromkeys(sums, 0)}
                for name in sums:
                    total[name] += row[name]
                total["illegal"] += total["last"] is not None and total["last"] + row["first"] not in PROPER
                total["last"] = row["last"]
                total["edits"].append(row["edits"])
                if row["turns"]:
                    total["low"].append(row["low"])
                    total["high"].append(row["high"])
                for turn in row["repaired"]:
                    total["text"].update(total["glue"] + f"{turn['role']}:{turn['text']}".encode())
                    total["glue"] = b"\n"
        if total is not None:
            yield finished(key, total)

    def finished(key: str | None, total: dict) -> tuple:
        gaps = max(total["high"]) - min(total["low"]) + 1 - total["turns"] if total["turns"] else 0
        return (key, gaps, *(total[n] for n in sums[1:]), "".join(total["edits"]), total["text"].hexdigest())

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = dict.fromkeys(["gaps", *sums[1:]], pa.int64())
        yield from _record_batches(joined(batches), pa.schema(
            {"conv_id": pa.string(), **longs, "edits": pa.string(), "transcript_sha256": pa.string()}))

    return (repaired.withColumn("conv_id", F.col("conv_id").cast("string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "segment")
            .mapInArrow(report, "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                "edits string, transcript_sha256 string")
            .withColumn("conv_id", F.col("conv_id").cast(kind)))
