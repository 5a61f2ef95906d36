"""The corpus queries over a small folder of made-up tables: names, types, and values against plain Python."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from odd_documents import rows, table, words

from gradelens.llm import queries

DOCUMENT = [("doc_id", "bigint")]
SCORED = [*DOCUMENT, ("held_out", "boolean")]
TYPES = {
    "personal_data": [*DOCUMENT, *((f"n_{k}", "bigint") for k in ("email", "ip", "card", "phone")), ("base_sha256", "string"), ("spans", "string")],
    "repeated_passages": [*DOCUMENT, ("n_words", "bigint"), ("n_removed", "bigint"), ("kept_sha256", "string")],
    "document_languages": [*SCORED, ("lang_pred", "string"), ("score", "double")],
    "toxicity_scores": [*SCORED, ("score", "double"), ("predicted", "int")],
    "near_duplicate_components": [*DOCUMENT, ("n_shingles", "bigint"), ("component_id", "bigint")],
    "repeated_byte_strings": [*DOCUMENT, *((n, "bigint") for n in ("n_bytes", "n_removed", "n_spans")), ("kept_sha256", "string")],
    "exact_duplicates": [*DOCUMENT, ("keep_id", "bigint"), ("group_size", "bigint"), ("kept", "boolean"), ("text_sha256", "string")],
}


def data() -> list[tuple[int, str | None]]:
    """Documents with ids of their own, some with passages of the others."""
    shared = words(70, 90)
    more = [f"{words(71, 20)} {shared} {words(72, 9)}", f"{shared}\n{words(73, 30)}", "write to jo@example.org or +1 555 010 7788"]
    return [(k, t) for k, t in enumerate([*(t for _, t in rows()), *more])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    table(spark, data()).write.parquet(f"{path}/documents.parquet")
    labels = [(k, k % 2, int(k % 5 == 0)) for k, _ in data()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, words(70, 90)[:200])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name", sorted(TYPES))
def test_there_is_one_typed_row_per_document(spark, folder, name):
    found = getattr(queries, name)(spark, folder)
    assert found.dtypes[: len(TYPES[name])] == TYPES[name]
    assert sorted(r.doc_id for r in found.collect()) == [k for k, _ in data()]


def kept(units: list, size: int, glue: bytes) -> dict[int, tuple[int, int, str]]:
    """Units, removed units and digest of the rest, without runs of ``size`` units that start elsewhere too."""
    seen = Counter(tuple(u[i : i + size]) for _, u in units for i in range(len(u) - size + 1))
    out = {}
    for k, u in units:
        gone = {j for i in range(len(u) - size + 1) if seen[tuple(u[i : i + size])] > 1 for j in range(i, i + size)}
        out[k] = len(u), len(gone), sha256(glue.join(x for i, x in enumerate(u) if i not in gone)).hexdigest()
    return out


def test_repeated_passages_and_bytes_are_removed(spark, folder):
    short = [(k, (t or "")[:20_000]) for k, t in data()]  # keeps the plain search quick
    texts = spark.createDataFrame(short, "doc_id long, text string")
    path = f"{folder}/short"
    texts.write.parquet(f"{path}/documents.parquet")
    by_word = kept([(k, [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", t)]) for k, t in short], 35, b" ")
    assert {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages(spark, path).collect()} == by_word
    by_byte = kept([(k, [bytes([b]) for b in t.encode()]) for k, t in short], 200, b"")
    found = queries.repeated_byte_strings(spark, path).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in found} == by_byte
    assert all((r.n_spans > 0) == (r.n_removed > 0) for r in found)


def test_packed_sequences_hold_every_token(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(queries.tokenizer_file()).encode
    found = queries.packed_sequences(spark, folder)
    assert found.dtypes == [*DOCUMENT, ("piece", "int"), ("start", "bigint"), ("length", "bigint"), ("ids_crc32", "bigint"),
                            ("sequence_id", "bigint"), ("offset", "bigint")]
    want = {}
    for k, t in data():
        ids = [*encode(t or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 2048):
            part = ids[at : at + 2048]
            want[k, at // 2048] = at, len(part), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
    pieces = found.collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in pieces} == want
    used = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 2048


def test_leaks_name_the_documents_that_hold_an_item(spark, folder):
    holders = [k for k, t in data() if words(70, 90)[:200] in (t or "")]
    assert len(holders) == 2
    assert sorted((r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()) == [(k, 7) for k in holders]


def test_every_document_has_a_quality_score(spark, folder):
    found = queries.quality_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == [k for k, _ in data()]
    assert all(0 <= r.score <= 1 for r in found)
