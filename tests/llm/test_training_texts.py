"""Token counts and texts for filling in the middle, against plain Python over small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_documents import rows, table, words

from gradelens.llm import fill_in_middle, queries, token_counts
from gradelens.llm.wavelet_matrix import WaveletMatrix


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_count(path: str):
    """Counts the tokens of a whole text in one call of the library."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_file=path).encode
        return lambda text: len(encode(text))
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(path).encode
    return lambda text: len(encode(text, add_special_tokens=False).ids)


#: Special strings, endings after an apostrophe, runs of blanks and accents that stand apart.
ODD_TEXTS = ["a<|endoftext|>b <s> c", "it's  we'll\n\n x", "é a ́b  c", "漢字 かな 漢字", "<|startoftext|> <|endoftext|> x"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library_on_whole_texts(spark, name):
    count = whole_count(tokenizer_path(name))
    data = [*rows(), *enumerate(ODD_TEXTS, 100), (None, None)]
    found = token_counts.count_tokens(table(spark, data), tokenizer_path(name)).collect()
    assert Counter(map(tuple, found)) == Counter((i, len((t or "").encode()), count(t or "")) for i, t in data)
    assert token_counts.count_tokens(table(spark, []), tokenizer_path(name)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_parts_of_a_text_have_the_tokens_of_the_whole(name):
    count = whole_count(tokenizer_path(name))
    with open(tokenizer_path(name), "rb") as f:
        counted = token_counts.TokenCounter(f.read(), os.path.splitext(name)[1])
    rng = random.Random(3)
    for k in range(60):
        text = "".join(rng.choice([words(k, 2), *ODD_TEXTS, " ", ".", "'s", "7", "é"]) + rng.choice(["", " "]) for _ in range(60))
        parts = list(token_counts._parts(text, counted.lead, 20))
        assert len(parts) > 5
        assert sum(counted(parts)) == count(text) == counted([text])[0]


def test_documents_over_the_limit_are_marked(spark, tmp_path):
    tokenizer_path("word_bpe_49k.json")
    table(spark, [(1, "a " * 2048), (2, "a " * 2049), (3, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_tokens(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    assert sorted(map(tuple, found.collect())) == [(1, 4096, 2048, False), (2, 4098, 2049, True), (3, 0, 0, False)]


def test_ranks_count_earlier_symbols():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 1000):
        symbols = rng.integers(0, 8, size).astype(np.uint8)
        matrix, ends = WaveletMatrix(symbols, 3), np.arange(size + 1)
        for s in range(8):
            assert matrix.rank(s, ends).tolist() == [int((symbols[:e] == s).sum()) for e in ends]


def rearranged(doc_id: int | None, text: str, unit: str = ".") -> tuple:
    """The expected row, with units found by a pattern."""
    ends = [0, *(m.end() for m in re.finditer(unit, text, re.S))]
    n = len(ends) - 1
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, keep, turn = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((ends[one % (n + 1)], ends[two % (n + 1)]))
    if not text or re.search("<[PSM]>", text) or keep % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if turn % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


MARKED = [(200 + k, t) for k, t in enumerate(["<P>", "a <S> b", "<M", "P><S", "<", "🙂", "\n", "a\n b\r\nc", *["x <"] * 90])]


@pytest.mark.parametrize(("unit", "pattern"), [("character", "."), ("word", r"\S*\s|\S+$"), ("line", r"[^\n\r]*[\n\r]|[^\n\r]+$")])
def test_texts_are_cut_between_units_and_can_be_restored(spark, unit, pattern):
    data = [*rows(), *MARKED, (7, words(70, 200_000) + "\nend")]
    found = fill_in_middle.fill_in_middle(table(spark, data), unit)
    assert Counter(map(tuple, found.collect())) == Counter(rearranged(i, t or "", pattern) for i, t in data)
    back = found.select("doc_id", fill_in_middle.restored(found["output"], found["form"]))
    assert Counter(map(tuple, back.collect())) == Counter((i, t or "") for i, t in data)
    assert fill_in_middle.fill_in_middle(table(spark, []), unit).count() == 0


def test_middle_filling_texts_of_a_folder_carry_digests(spark, tmp_path):
    table(spark, [*rows(), *MARKED]).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.middle_filling_texts(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "string", "bigint", "bigint", "string", "string"]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(*r[:5], sha(r[5]), sha(t or "")) for i, t in [*rows(), *MARKED] for r in [rearranged(i, t or "")]]
    assert Counter(map(tuple, found.collect())) == Counter(want)
