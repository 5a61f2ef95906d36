"""Exact and near duplicates and repeated passages, against brute force over small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from odd_documents import rows, table

from gradelens.llm import exact_dedup, jaccard, suffix_array_dedup, suffix_tree_dedup
from gradelens.llm.components import components
from gradelens.llm.suffix_array import suffix_array


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(("keep", "best"), [("largest", max), ("smallest", min)])
def test_exact_duplicates_keep_one_id_of_each_text(spark, keep, best):
    groups: dict[str, list] = {}
    for i, text in rows():
        groups.setdefault(text or "", []).append(i)
    want = Counter()
    for text, ids in groups.items():
        stays = best((i for i in ids if i is not None), default=None)
        want.update((i, stays, len(ids), i == stays, sha(text.encode())) for i in ids)
    assert Counter(map(tuple, exact_dedup.exact_duplicates(table(spark), keep).collect())) == want


def test_dropping_exact_duplicates_leaves_each_text_once_with_all_columns(spark):
    docs = table(spark)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in rows()})


def shingles(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))) if found else frozenset()


def test_near_duplicates_match_all_pairs(spark):
    data = [(i, t) for i, t in rows() if i is not None]
    sets = [shingles(t) for _, t in data]
    part = list(range(len(data)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                part = [part[j] if p == part[i] else p for p in part]
    low = {p: min(data[k][0] for k, q in enumerate(part) if q == p) for p in part}
    want = Counter((data[k][0], len(sets[k]), low[p]) for k, p in enumerate(part))
    found = jaccard.near_duplicates(table(spark, data)).drop("text_hash").collect()
    assert Counter(map(tuple, found)) == want


@pytest.mark.parametrize(("bound", "value"), [("BLOCK_ROWS", 7), ("BLOCK_SHINGLES", 800)])
def test_blocks_of_a_large_tile_find_the_same_groups(spark, monkeypatch, bound, value):
    base = [f"w{i}" for i in range(120)]
    data = [(i, " ".join([*base[: i * 5 % 110], f"v{i}", *base[i * 5 % 110 + 1 :]])) for i in range(40)]
    monkeypatch.setattr(jaccard, bound, value)
    assert {r.component_id for r in jaccard.near_duplicates(table(spark, data)).collect()} == {0}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 120)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 120)}


def test_suffix_array_is_sorted():
    rng = random.Random(4)
    for _ in range(500):
        text = [rng.randrange(1, rng.choice([2, 3, 20])) for _ in range(rng.randrange(50))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize(("unit", "width", "remove"), [
    ("words", 35, suffix_tree_dedup.remove_repeated_words), ("bytes", 200, suffix_array_dedup.remove_repeated_bytes)])
def test_repeated_windows_are_removed_exactly(spark, unit, width, remove):
    split = (lambda t: t) if unit == "bytes" else bytes.split
    units = [(i, split((t or "").encode())) for i, t in rows()]
    key = lambda u, k: u[k : k + width] if unit == "bytes" else tuple(u[k : k + width])
    often = Counter(key(u, k) for _, u in units for k in range(len(u) - width + 1))
    want = Counter()
    for i, u in units:
        gone = bytearray(len(u))
        for k in range(len(u) - width + 1):
            if often[key(u, k)] > 1:
                gone[k : k + width] = b"\1" * width
        kept = [u[k : k + 1] if unit == "bytes" else u[k] for k in range(len(u)) if not gone[k]]
        want[i, len(u), sum(gone), (b"" if unit == "bytes" else b" ").join(kept)] += 1
    found = Counter((r.doc_id, r.n_units, sum(x.high - x.low for x in r.removed), bytes(r.kept))
                    for r in remove(table(spark)).collect())
    assert found == want


def test_crowded_anchors_give_the_same_result(spark, monkeypatch):
    from gradelens.llm import repeats

    plain = {(r.doc_id, r.text_hash): bytes(r.kept) for r in suffix_array_dedup.remove_repeated_bytes(table(spark)).collect()}
    monkeypatch.setattr(repeats, "GROUP_RUNS", 1)
    assert plain == {(r.doc_id, r.text_hash): bytes(r.kept)
                     for r in suffix_array_dedup.remove_repeated_bytes(table(spark)).collect()}


@pytest.mark.parametrize("job", [exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, jaccard.near_duplicates,
                                 suffix_tree_dedup.remove_repeated_words, suffix_array_dedup.remove_repeated_bytes])
def test_empty_tables_give_no_rows(spark, job):
    assert job(table(spark, [])).collect() == []
