"""How many tokens every text has, without keeping the tokens.

No token crosses a single blank between two words, so texts are split there and every distinct piece
is encoded once, in batches of about equal bytes; only counts leave the Python workers. A worker
remembers the counts of the pieces it has seen. Long texts pass in parts, so one document never
fills a worker's memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.llm.common import STEP_CHARS, groups_by_size, held

#: UTF-8 bytes that one call of the tokenizer gets, and bytes of remembered pieces and counts in a worker.
BATCH_BYTES = 1 << 20
REMEMBERED_BYTES = 150 << 20
_ENTRY_BYTES = 150
#: Where texts are split, and what shows that other blanks than these are in a text.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
_OTHER_BLANKS = re.compile(r"\s\s|^\s|\s\Z")


class TokenCounter:
    """Counts tokens piece by piece; ``lead`` is what of a break belongs to the piece after it."""

    def __init__(self, definition: bytes, kind: str) -> None:
        self.known: dict[str, int] = {}
        self.size = 0
        if kind == ".model":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=definition)
            self.lead = ""  # the library puts a blank before every text itself
            self.count = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            return
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.lead = " "
        self.count = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def pieces(self, text: str) -> list[str]:
        first, *rest = (_BREAK.split if _OTHER_BLANKS.search(text) else lambda t: t.split(" "))(text)
        return [first, *(self.lead + piece for piece in rest)] if self.lead else [first, *rest]

    def __call__(self, texts: list[str]) -> list[int]:
        split = [self.pieces(t) for t in texts]
        if self.size > REMEMBERED_BYTES:
            self.known, self.size = {}, 0
        for some in _batches(p for p in set().union(*split) if p not in self.known):
            self.known.update(zip(some, self.count(some), strict=True))
            self.size += sum(map(len, some)) + _ENTRY_BYTES * len(some)
        return [sum(map(self.known.__getitem__, pieces)) for pieces in split]


def _parts(text: str, lead: str, limit: int = STEP_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``limit`` characters that end at breaks; without a break it stays whole."""
    start = 0
    while len(text) - start > limit and (found := _BREAK.search(text, start + limit)):
        yield text[start : found.start()]
        start = found.end() - len(lead)
    yield text[start:]


def _batches(texts: Iterator[str]) -> Iterator[list[str]]:
    """Groups of about ``BATCH_BYTES`` UTF-8 bytes."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text.encode())
        if size >= BATCH_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    ``tokenizer_file`` is a ``.json`` definition of tokenizers or a ``.model`` of sentencepiece,
    read once where the job starts. Nothing is added before or after a text, and nothing is cut or
    padded; special strings inside a text count as the library has it by default. Null and empty
    texts have no bytes and no tokens. Rows with equal or null ids are counted each for itself.
    """
    with open(tokenizer_file, "rb") as f:
        definition = f.read()  # a few MB at most, sent with the tasks: executors need no such file
    kind, digest = os.path.splitext(tokenizer_file)[1], crc32(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = held(f"counts {digest}", lambda: TokenCounter(definition, kind))
        for batch in batches:
            found: list[int] = []
            texts = (x or "" for x in map(pa.StringScalar.as_py, batch.column(1)))
            for _, group in groups_by_size(texts):
                found += counted(group) if len(group) > 1 else [sum(counted([p])[0] for p in _parts(group[0], counted.lead))]
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(found, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
