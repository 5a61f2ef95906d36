"""Packing tokenised documents into sequences of a fixed length.

Documents are tokenised and cut in tasks. Packing needs only how many pieces of each length
exist, at most ``capacity`` numbers however large the corpus is, so the plan is made from that
histogram: first the reduction of Martello and Toth fixes pairs that dominate every other way
to fill a sequence with their larger piece, then best fit decreasing packs what is left. The
plan says which ranks of each length go where; ranking and placing run in tasks again.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradelens.llm.common import STEP_CHARS, groups_by_size, held, stored, whole_words

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Words whose ids a worker remembers, in two halves; the half that was not used lately makes room.
CACHED_WORDS = 1_400_000
#: A sign that stands between words which are encoded together, and how many are.
_MARK, _ROW_WORDS = "\x01", 500
#: Latin letters and the ASCII signs after them. An apostrophe is none of these, as it may belong to letters.
_LETTERS_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]*)([!-&(-/:-@\[-`{-~]*)")
#: The end of a pattern that puts letters, digits and other signs in separate tokens.
_KINDS_APART = r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordTokenizer:
    """Encodes texts word by word, remembering the ids of words seen before.

    Only for tokenizers whose tokens never cross a blank and ignore it, so that a text's
    ids are those of its words in order. Where case and the signs after a word don't change its
    letters' ids either, letters and signs are encoded apart, each once.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.encode, self.tokenize = tokenizer.encode_batch_fast, tokenizer.model.tokenize
        self.kinds_apart = _ignores_case_and_parts_kinds(definition)
        (mark,) = self.encode([_MARK], add_special_tokens=False)
        self.mark = mark.ids[0] if len(mark.ids) == 1 else None
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS // 2:
            self.known, self.older = {"": b""}, self.known
        new = self._unknown(words)
        if self.kinds_apart:  # many words differ only in case or in the signs after them
            parts = {w: (found[1].lower(), found[2]) for w in new if (found := _LETTERS_SIGNS.fullmatch(w))}
            self._learn(self._unknown(set().union(*parts.values())))
            self.known |= {w: self.known[letters] + self.known[signs] for w, (letters, signs) in parts.items()}
            new = [w for w in new if w not in parts]
        self._learn(new)
        found = [self.known[w] for w in words]
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<u4")))
        placed = ids.take(coded.indices)
        bounds = 4 * np.asarray(placed.offsets)[np.asarray(split.offsets)]
        data = np.asarray(placed.values).tobytes()
        return [data[start:end] for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    def _unknown(self, words: Iterable[str]) -> list[str]:
        """The words that were not seen lately; those in the older half move to the newer one."""
        new = [w for w in words if w not in self.known]
        self.known |= {w: self.older[w] for w in new if w in self.older}
        return [w for w in new if w not in self.older]

    def _learn(self, words: list[str]) -> None:
        if self.kinds_apart:  # the model takes one token's lower-case ASCII text as it is
            plain = [w for w in words if w.isascii() and w.isalpha() and w.islower()]
            for word in plain:
                ids = [token.id for token in self.tokenize(word)]
                self.known[word] = pack_ids(f"<{len(ids)}I", *ids)
            words = [w for w in words if w not in self.known]
        self.known.update(zip(words, self._ids(words), strict=True))

    def _ids(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word. Words are encoded in rows with a mark between them, which is faster than one by one."""
        if self.mark is None or any(_MARK in w for w in words):
            for at in range(0, len(words), 10_000):
                for found in self.encode(words[at : at + 10_000], add_special_tokens=False):
                    yield np.array(found.ids, "<u4").tobytes()
            return
        rows = [f" {_MARK} ".join(words[at : at + _ROW_WORDS]) for at in range(0, len(words), _ROW_WORDS)]
        for at in range(0, len(rows), 20):
            for found in self.encode(rows[at : at + 20], add_special_tokens=False):
                ids = np.array(found.ids, "<u4")
                data, start = ids.tobytes(), 0
                for end in (4 * np.flatnonzero(ids == self.mark)).tolist():
                    yield data[start:end]
                    start = end + 4
                yield data[start:]


def _ignores_case_and_parts_kinds(definition: str) -> bool:
    """Whether case changes no ids, and letters never share a token with other signs, by the tokenizer's definition."""
    rules = json.loads(definition)
    steps = lambda name, inner: (rules.get(name) or {}).get(inner) or [rules.get(name) or {}]
    patterns = [(step.get("pattern") or {}).get("Regex", "") for step in steps("pre_tokenizer", "pretokenizers")]
    return (rules["model"]["type"] == "BPE" and patterns[0].endswith(_KINDS_APART)
            and [step.get("type") for step in steps("pre_tokenizer", "pretokenizers")] == ["Split", "ByteLevel"]
            and any(step.get("type") == "Lowercase" for step in steps("normalizer", "normalizers")))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                     with_ids: bool = False) -> DataFrame:
    """Every document's ids, followed by ``end_id``, in pieces of at most ``capacity``.

    Only longer documents are cut. Null and empty texts give one piece that holds ``end_id``.
    With ``with_ids``, a column ``ids`` carries each piece's little-endian 32-bit ids.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()  # a few MB at most, sent with the tasks: executors need no such file
    digest = zlib.crc32(definition.encode())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = held(f"words {digest}", lambda: WordTokenizer(definition))
        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = (x or "" for x in map(pa.StringScalar.as_py, batch.column(1)))
            for first, group in groups_by_size(texts):
                rows = []
                found = encode(group) if len(group) > 1 else [
                    b"".join(b"".join(encode([part])) for part in whole_words(group[0], STEP_CHARS))]
                for doc, data in zip(ids[first:], found, strict=False):
                    data += end
                    for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[at : at + 4 * capacity]
                        rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: 5 + with_ids])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 5 + with_ids]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many such sequences there are."""
    left = {n: c for n, c in counts.items() if c}
    sizes = sorted(left)
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...], times: int) -> None:
        plan.append((lengths, times))
        for n in lengths:
            left[n] -= times
        for n in set(lengths):
            if not left[n]:
                sizes.pop(bisect_left(sizes, n))

    for large in sorted(left, reverse=True):
        while left[large]:
            room = capacity - large
            if not sizes or sizes[0] > room or (sizes == [large] and left[large] == 1):
                take((large,), left[large])
                continue
            at = bisect_left(sizes, room + 1) - 1
            mate = sizes[at]
            if mate == large and left[large] == 1:
                at -= 1
                if at < 0:
                    take((large,), 1)
                    continue
                mate = sizes[at]
            smallest = 2 * sizes[0] if left[sizes[0]] > 1 else sizes[0] + (sizes[1] if len(sizes) > 1 else capacity)
            if mate < room and smallest <= room:
                break  # two or more pieces could fill more of the room than the best single one
            take((large, mate), left[large] // 2 if mate == large else min(left[large], left[mate]))
    return plan + _best_fit({n: left[n] for n in sizes}, capacity)


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit decreasing; sequences with equal contents are handled together."""
    open_at: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(contents: tuple[int, ...], times: int, room: int) -> None:
        if room not in open_at:
            open_at[room] = []
            insort(rooms, room)
        open_at[room].append((contents, times))

    for size in sorted(counts, reverse=True):
        todo = counts[size]
        while todo:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                each = min(todo, capacity // size)
                put((size,) * each, todo // each, capacity - each * size)
                todo %= each
                continue
            room = rooms[at]
            contents, times = open_at[room].pop()
            if not open_at[room]:
                del open_at[room], rooms[at]
            each = min(todo, room // size)
            used = min(times, todo // each)
            if used < times:
                put(contents, times - used, room)
            put(contents + (size,) * each, used, room - each * size)
            todo -= used * each
    return [x for group in open_at.values() for x in group]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, in the order of length and rank."""
    next_rank: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rank = next_rank.get(n, 0)
            rows.append((n, rank, sequence, offset))
            next_rank[n] = rank + times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 2048, blocks: int = 512) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a gapless place in a sequence for each.

    ``pieces`` needs the columns of ``tokenized_pieces`` and is read several times, so pass a
    stored table. Equal pieces are interchangeable. An empty table gives no rows.
    """
    block = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)).cast("int")
    dealt = pieces.withColumn("block", block)
    counts = dealt.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("length", "block", (F.sum("n").over(
        Window.partitionBy("length").orderBy("block")) - F.col("n")).alias("before"))
    totals = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = _slots(plan_sequences(totals, capacity))
    key = slots[:, 0] << 44 | slots[:, 1]
    own = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (dealt.withColumn("rank", F.row_number().over(own) - 1).join(before, ["length", "block"])
              .withColumn("rank", F.col("rank") + F.col("before")).select(*pieces.columns, "rank"))
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)).astype(np.int64) for c in ("length", "rank"))
            slot = slots[np.searchsorted(key, length << 44 | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])], names)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Tokenise ``docs`` and pack them into as few sequences as the method finds."""
    return pack(stored(tokenized_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)
