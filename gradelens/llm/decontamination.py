"""Finding benchmark items in documents, also when they were edited.

Edit distance is hard to search for, Hamming distance is easy. A random walk (Chakraborty,
Goldenberg and Koucky) reads a text and, at each step, a random bit for the current character
decides whether to move on; two texts with few edits soon walk in step again, so few of the
characters they read differ. Sampling some steps of the walk gives a key that such texts often
share. Several independent walks are repeated until the share of items that are found despite
edits reaches the wanted recall, which is measured on edited copies of the items themselves.

Walks start at every place whose next bytes also occur in an item, and read only characters inside
the item, so what surrounds a copy does not matter. Bitmaps of fixed size hold the items' keys
after each sampled step, so nearly all walks end early while a document is read. The text around
the others is joined with the items and passes only if its exact edit distance does.
"""

from __future__ import annotations

import random
import warnings
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.llm.common import groups_by_size, let_go, stored
from gradelens.llm.winnow import BLOCK, mix

#: Bits of each key bitmap (2 MB) and bytes of keyed items that may be sent to every task.
_SLOTS = 1 << 24
SMALL_BENCHMARK = 32 << 20
#: Bytes that must be equal where a walk starts: of 40 or more characters, a tenth of edits leaves such a run.
_GRAM = 8
_SAMPLES, _GAP, _MOST_WALKS = 6, 3, 64
_REACH = 2 * _GRAM + _SAMPLES * _GAP
#: Characters of the substrings that tell most texts apart before edits are counted.
_SHORT = 6


def normal(text: str) -> bytes:
    """Lower-cased words with single blanks between them."""
    return b" ".join(text.lower().encode("utf-8", "surrogatepass").split())


def _grams(data: bytes) -> np.ndarray:
    """A hash of the ``_GRAM`` bytes from every offset on."""
    out = np.empty(len(data), np.uint64)
    for shift in range(min(_GRAM, len(data))):
        count = len(out[shift::_GRAM])
        out[shift::_GRAM] = np.frombuffer(data[shift:] + bytes(_GRAM), "<u8", count)
    return mix(out * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=_MOST_WALKS)
def _walk(number: int) -> tuple[np.ndarray, list[int]]:
    """Whether a walk moves on, by step and character, and the steps that it samples."""
    rng = np.random.default_rng((7, number))
    return (rng.integers(0, 2, (_SAMPLES * _GAP, 256)).astype(np.int64),
            [_GAP * i + int(rng.integers(_GAP)) for i in range(_SAMPLES)])


def _walked(data: bytes, starts: np.ndarray, grams: np.ndarray, number: int,
            known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Starts, keys and ends of the text read so far, at the start and after each sample; only ``known`` keys go on."""
    moves, samples = _walk(number)
    text = np.frombuffer(data + bytes(_REACH), np.uint8)
    at, keys = starts + _GRAM, grams
    yield starts, keys, at
    for step in range(samples[-1] + 1):
        seen = text[at]
        if step in samples:
            keys = mix((keys + np.uint64(number + 1)) * np.uint64(257) + seen)
            if known is not None:
                some = known[_slot(keys)]
                starts, keys, at, seen = starts[some], keys[some], at[some], seen[some]
            yield starts, keys, at + 1
        at = at + moves[step][seen]


def _item_keys(data: bytes, number: int) -> tuple[np.ndarray, np.ndarray, int]:
    """An item's keys for one walk, those on the way to them, and their samples, which are fewer in short items."""
    starts = np.arange(max(0, len(data) - _GRAM + 1))
    steps = [(keys, ends <= len(data)) for _, keys, ends in _walked(data, starts, _grams(data)[: len(starts)], number)]
    while len(steps) > 1 and not steps[-1][1].any():
        steps.pop()
    inside = steps[-1][1]
    return steps[-1][0][inside], np.concatenate([keys[inside] for keys, _ in steps]), len(steps) - 1


def _hits(data: bytes, walks: int, fewest: int, known: np.ndarray, full: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Offsets in a text whose walks have keys of items after ``fewest`` or more samples, and these keys."""
    for low in range(0, len(data), BLOCK):
        part = data[low : low + BLOCK + _REACH]
        grams = _grams(part)[:BLOCK]
        starts = np.flatnonzero(known[_slot(grams)])
        for number in range(walks):
            for left, keys, _ in islice(_walked(part, starts, grams[starts], number, known), fewest, None):
                hit = full[_slot(keys)]
                yield left[hit] + low, keys[hit]


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(40)).astype(np.int64)


@lru_cache(maxsize=4)
def _short(text: str) -> frozenset[str]:
    return frozenset(text[i : i + _SHORT] for i in range(len(text) - _SHORT + 1))


@lru_cache(maxsize=4096)
def distance_up_to(item: str, text: str, most: int) -> int | None:
    """``edit_distance_within`` if it is at most ``most``, else None.

    An edit changes at most ``_SHORT`` substrings of that length, so most pairs are told apart by
    the number they share.
    """
    known, count = _short(text), len(item) - _SHORT + 1
    if sum(item[i : i + _SHORT] in known for i in range(count)) < count - _SHORT * most:
        return None
    found = edit_distance_within(item, text)
    return found if found <= most else None


def edit_distance_within(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (Myers' bit vectors)."""
    if item in text:
        return 0
    ones = (1 << len(item)) - 1
    last = 1 << (len(item) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score = ones, 0, len(item)
    best = score
    for c in text:
        eq = where.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        right_up = down | ~(diagonal | up) & ones
        right_down = up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & ones, right_down << 1 & ones
        up = right_down | ~(diagonal | right_up) & ones
        down = right_up & diagonal
        best = min(best, score)
    return best


def _edited(text: str, share: float, rng: random.Random) -> str:
    """``text`` with the given share of characters replaced, removed or doubled."""
    chars = list(text)
    for i in rng.sample(range(len(chars)), int(share * len(chars))):
        chars[i] = rng.choice(["", "x", chars[i] * 2])
    return "".join(chars)


def walks_needed(items: list[str], edits: float, recall: float) -> int:
    """Walks after which the wanted share of edited ``items``, amid other text, share a key with the original."""
    rng, walks = random.Random(5), 0
    missed = [(normal(t), normal(f"{t[::-1]} {_edited(t, edits, rng)} {t[::-1]}")) for t in items]
    while len(missed) > (1 - recall) * len(items) and walks < _MOST_WALKS:
        missed = [(item, text) for item, text in missed if not np.isin(_item_keys(item, walks)[0], np.concatenate(
            [keys for _, keys, _ in _walked(text, np.arange(len(text)), _grams(text), walks)])).any()]
        walks += 1
    if len(missed) > (1 - recall) * len(items):
        warnings.warn(f"{walks} walks find only {1 - len(missed) / len(items):.0%} of edited items", stacklevel=2)
    return max(1, walks)


def leaked_items(docs: DataFrame, benchmark: DataFrame, edits: float = 0.1, recall: float = 0.95,
                 least_chars: int = 40) -> DataFrame:
    """``doc_id, item_id, distance, text_hash``: every document with the items it contains.

    An item is contained if at most ``edits`` of its length in edits turn it into a part of the
    document; case and the kind of blanks don't count. Null, blank and very short items (under
    ``least_chars``, at least 8) are in no document. ``text_hash`` tells rows with equal ids apart. Both
    tables may be empty. The recall is aimed at for items whose edits are spread evenly; items
    that are contained unchanged are always found.
    """
    items = stored(benchmark.select(F.col("item_id").alias("item_id"), F.col("text").alias("item"))
                   .where(F.length(F.trim("item")) >= least_chars).distinct(), "benchmark_items")
    longest = items.agg(F.max(F.octet_length("item"))).first()[0] or 0
    tried = [r.item for r in items.orderBy(F.xxhash64("item")).limit(200).collect()]
    walks = walks_needed(tried, edits, recall)

    def item_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [normal(t) for t in batch.column(1).to_pylist()]
            found = [list(zip(*(_item_keys(t, w) for w in range(walks)), strict=True)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t.decode("utf-8", "replace") for t in texts], pa.string()),
                 *(pa.array([np.unique(np.concatenate(f[i])).view(np.int64) for f in found], pa.list_(pa.int64())) for i in (0, 1)),
                 pa.array([min(f[2]) for f in found], pa.int64())], ["item_id", "item", "full", "known", "samples"])

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    keyed = stored(items.mapInArrow(item_keys, f"item_id {id_type}, item string, full array<long>, known array<long>, samples long"), "item_keys")
    total, fewest = (x or 0 for x in keyed.agg(F.sum(F.octet_length("item") * F.size("full").cast("long")), F.min("samples")).first())
    maps = {}
    for name in ("full", "known"):
        used = np.zeros(_SLOTS, bool)
        slots = keyed.select(F.explode(name).alias("key")).select(F.shiftrightunsigned("key", 40)).distinct()
        used[[r[0] for r in slots.toLocalIterator()]] = True  # never more than the bitmap has bits
        maps[name] = np.packbits(used)
    sent = docs.sparkSession.sparkContext.broadcast(maps)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        known, full = (np.unpackbits(sent.value[n]).view(bool) for n in ("known", "full"))
        reach = int(longest * (1 + edits)) + 1
        for batch in batches:
            ids, hashes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            texts = (x or "" for x in map(pa.StringScalar.as_py, batch.column(2)))
            for first, group in groups_by_size(texts):
                parts = [normal(t) for t in group]
                data, limits = b"\n".join(parts), np.cumsum([0, *(len(p) + 1 for p in parts)])
                found = sorted((place, key) for places, keys in _hits(data, walks, fewest, known, full)
                               for place, key in zip(places.tolist(), keys.view(np.int64).tolist(), strict=True))
                near: list[tuple[int, int, int, set[int]]] = []  # document, first and last place, keys
                for place, key in found:
                    if not near or place >= min(near[-1][1] + reach, limits[near[-1][0] + 1]):
                        near.append((int(np.searchsorted(limits, place, "right")) - 1, place, place, set()))
                    doc, start, _, keys = near[-1]
                    keys.add(key)
                    near[-1] = doc, start, place, keys
                rows = [(ids[first + doc], hashes[first + doc], list(keys),
                         data[max(limits[doc], start - reach) : min(limits[doc + 1] - 1, end + reach)].decode("utf-8", "replace"))
                        for doc, start, end, keys in near]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "text_hash", "keys", "part"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [distance_up_to(item, part, int(len(item) * edits)) for item, part in zip(
                *(batch.column(n).to_pylist() for n in ("item", "part")), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in ("doc_id", "text_hash", "item_id", "item")), pa.array(found, pa.int64())],
                ["doc_id", "text_hash", "item_id", "item", "distance"])

    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.string()]
    near = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(
        windows, "doc_id long, text_hash long, keys array<long>, part string")
    # Dealt anew, as some parts of the corpus hold most copies; reading and comparing then never share an executor's memory.
    near = near.repartition("doc_id", "text_hash").withColumn("key", F.explode("keys")).drop("keys")
    one_side = keyed.select("item_id", "item", F.explode("full").alias("key"))
    pairs = near.join(F.broadcast(one_side) if total <= SMALL_BENCHMARK else one_side, "key")
    return (pairs.select("doc_id", "text_hash", "item_id", "item", "part").mapInArrow(
        verify, f"doc_id long, text_hash long, item_id {id_type}, item string, distance long")
        .where("distance is not null")
        .groupBy("doc_id", "text_hash", "item_id").agg(F.min("distance").alias("distance"))
        .select("doc_id", "item_id", "distance", "text_hash"))
