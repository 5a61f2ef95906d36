"""Near duplicates: all documents whose word shingles overlap enough, exactly.

Every document becomes its set of hashed shingles, and equal sets collapse into one. Two sets
of similarity ``percent`` share one of their rarest shingles, so all sets that have a rare
shingle in common meet in a tile. Rarity comes from a fixed-size table of counts over all
documents; its errors change only how many sets meet, never which links are found.

Inside a tile, sets are compared in order of size, each only with those large enough. Hashed
bitmaps bound the overlap of two sets from above: every bit that differs is a shingle that they
don't share. Sets that may still link are intersected exactly. Tiles with many members are
cut into blocks that are compared pairwise in different tasks. A tile returns no more links
than it has members; connected components join them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.llm.common import groups_by_size, let_go, sorted_groups, stored
from gradelens.llm.components import components
from gradelens.llm.winnow import Rolling, word_bounds, word_hashes

#: Counters of the shingle frequency table, which is sent to every task (16 MB).
COUNTERS = 1 << 22
_PART = 1 << 12
#: Members of a tile that one task compares with each other, and the shingles that they may hold (32 MB).
BLOCK_ROWS, BLOCK_SHINGLES = 3000, 1 << 22
_MAX_BITS = 1 << 13


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as lower case.

    A text with fewer words gives its whole sequence as one shingle, one without words none.
    """
    data = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    joined = b"\n".join(data)
    starts, ends = word_bounds(joined)
    limits = np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in data)])).tolist()
    rolling = Rolling(word_hashes(joined, starts, ends))
    grams = rolling.grams(words) if len(starts) >= words else np.zeros(0, np.uint64)
    out = []
    for low, high in zip(limits, limits[1:], strict=False):
        if high - low >= words:
            out.append(np.unique(grams[low : high - words + 1]))
        else:
            out.append(rolling.slices(np.arange(low, min(low + 1, high)), np.arange(high, high + (high > low))))
    return out


def _texts(column: pa.Array) -> Iterator[str]:
    return (x or "" for x in map(pa.StringScalar.as_py, column))


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How often shingles of each of ``COUNTERS`` hash classes occur in all documents.

    Tasks send their counts compressed, so a part's batch stays small however many tasks there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        total = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for _, group in groups_by_size(_texts(batch.column(0))):
                for found in shingle_sets(group, words):
                    np.add.at(total, (found & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        parts = total.reshape(-1, _PART)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), pa.array([pack(parts[i].tobytes()) for i in used], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*batch.columns, strict=True):
                total.setdefault(part.as_py(), np.zeros(_PART, np.int64))[:] += np.frombuffer(unpack(counts.as_py()), np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total, pa.int64()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    out = np.zeros((COUNTERS // _PART, _PART), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        out[row.part] = np.frombuffer(row.counts, np.int64)
    return np.minimum(out.ravel(), 2**31 - 1).astype(np.int32)


def _prepared(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per document: set size and digest, its rarest shingles, the packed text."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, words))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            rows = []
            for _, group in groups_by_size(_texts(batch.column(2))):
                for text, found in zip(group, shingle_sets(group, words), strict=True):
                    n = len(found)
                    common = counts.value[(found & np.uint64(COUNTERS - 1)).astype(np.int64)]
                    rare = found[np.lexsort((found, common))[: n - -(-percent * n // 100) + 1]]
                    other = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                    rows.append((n, int(found.sum(dtype=np.uint64).view(np.int64)),
                                 int(np.bitwise_xor.reduce(other).view(np.int64)) if n else 0, rare.view(np.int64),
                                 pack(text.encode("utf-8", "surrogatepass"))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), kinds, strict=True))], names)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    names = ["doc_id", "text_hash", "n_shingles", "sum", "xor", "rare", "body"]
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(
        prepare, "doc_id long, text_hash long, n_shingles long, sum long, xor long, rare array<long>, body binary")
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "shingle_sets")


def tile_links(sets: list[np.ndarray], percent: int, split: list[int] | None = None) -> list[tuple[int, int]]:
    """Enough links between ``sets`` to connect all that link, directly or through others.

    With ``split``, only pairs of sets from different parts are compared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    size = np.array([len(sets[i]) for i in order])
    bits = min(_MAX_BITS, 64 << int(size[-1] * 8 // 64).bit_length())
    maps = np.zeros((len(order), bits // 8), np.uint8)
    for row, i in enumerate(order):
        flags = np.zeros(bits, bool)
        flags[(sets[i] >> np.uint64(40)) % np.uint64(bits)] = True
        maps[row] = np.packbits(flags)
    maps = maps.view(np.uint64)
    part = None if split is None else np.array([split[i] for i in order])
    label, links = np.arange(len(order)), []
    for row in range(1, len(order)):
        low = int(np.searchsorted(size, -(-percent * size[row] // 100)))
        if low >= row:
            continue
        differ = np.bitwise_count(maps[low:row] ^ maps[row]).sum(axis=1, dtype=np.int64)
        both = size[low:row] + size[row]
        most = (both - differ) // 2
        fits = (100 * most >= percent * (both - most)) & (label[low:row] != label[row])
        if part is not None:
            fits &= part[low:row] != part[row]
        near = np.flatnonzero(fits)
        near = near[np.argsort(-most[near], kind="stable")] + low
        while len(near):
            other, near = int(near[0]), near[1:]
            shared = len(np.intersect1d(sets[order[other]], sets[order[row]], assume_unique=True))
            if 100 * shared >= percent * (size[other] + size[row] - shared):
                links.append((order[other], order[row]))
                label[label == label[row]] = label[other]
                near = near[label[near] != label[row]]
    return links


def _links(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the rows of ``rows``, which all have different sets."""
    rare = rows.select(F.explode("rare").alias("shingle"), "row", "n_shingles")
    lead = stored(rare.groupBy("shingle").agg(F.min(F.struct("n_shingles", "row")).alias("lead"),
                                              F.count(F.lit(1)).alias("n")).where("n > 1")
                  .select("shingle", F.col("lead.row").alias("tile")), "shared_shingles")
    members = stored(rare.join(lead, "shingle").select("tile", "row", "n_shingles").distinct(), "tiles")
    count = F.count(F.lit(1))
    blocks = members.groupBy("tile").agg(F.least(count, F.greatest(
        F.ceil(count / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))).cast("int").alias("blocks"))
    dealt = (members.join(blocks, "tile").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("tile", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "row"))
    tiles = dealt.join(rows.select("row", "body"), "row").select("tile", "i", "j", "block", "row", "body")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for (_, i, j), members in sorted_groups(batches, 3):
            if len(members) > 1:
                sets = []
                for _, group in groups_by_size(unpack(m[2]).decode("utf-8", "surrogatepass") for m in members):
                    sets += shingle_sets(group, words)
                found = tile_links(sets, percent, None if i == j else [m[0] for m in members])
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([members[x[k]][1] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (tiles.repartition("tile", "i", "j").sortWithinPartitions("tile", "i", "j")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_hash`` for every row of ``docs``.

    Two documents link when ``100 * shared >= percent * all`` of their distinct shingles.
    ``component_id`` is the smallest id that links reach. Null and empty texts and those
    without words have no shingles and link with nothing; rows with a null id link like others
    but never name a component, unless all its ids are null. ``text_hash`` tells rows with
    equal ids apart.
    """
    rows = _prepared(docs, words, percent)
    key = ["n_shingles", "sum", "xor"]
    classes = stored(rows.where("n_shingles > 0").groupBy(*key).agg(
        F.min("row").alias("row"), F.min("doc_id").alias("low")), "shingle_classes")
    found = components(_links(rows.join(classes.select("row"), "row"), words, percent))
    named = classes.join(found, classes.row == found.node, "left").withColumn(
        "component", F.coalesce("component", "row"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    by_set = stored(named.join(lowest, "component").select(*key, "component_id"), "shingle_components")
    return rows.select("doc_id", "text_hash", *key).join(by_set, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"), "text_hash")
