"""Token ids for model training sets: padded classifier inputs and masked causal examples.

A tokenizer turns a text column into an ``array<int>`` column. The built-in one hashes
whitespace-separated words into a fixed vocabulary with a native expression; a
caller's subword tokenizer (any batch function from texts to id lists, such as a
``tokenizers.Tokenizer``) runs on Arrow batches through a pandas UDF. Truncation,
padding and loss masks are array expressions either way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradelens.functions.text import WHITE_SPACE_CLASS

# Special token ids of the sequence-classifier vocabulary.
START_ID, PAD_ID, END_ID, UNKNOWN_ID = 0, 1, 2, 3
SPECIAL_TOKENS: dict[str, int] = {"<s>": START_ID, "<pad>": PAD_ID, "</s>": END_ID, "<unk>": UNKNOWN_ID}
IGNORE_INDEX = -100


class HashedWordTokenizer:
    """Built-in tokenizer: each whitespace-separated word hashed into ``vocab_size`` ids.

    Special tokens keep their fixed ids; other words land in ids 4 and up. No word is
    unknown, and a text's tokens are the concatenation of its lines' tokens, so a
    prompt's ids are a prefix of the ids of prompt + newline + response.
    """

    def __init__(self, vocab_size: int = 50265, special: Mapping[str, int] = SPECIAL_TOKENS,
                 eos_text: str = "</s>"):
        self.vocab_size = vocab_size
        self.special = dict(special)
        self.eos_text = eos_text

    def pieces(self, text: Column) -> Column:
        """Whitespace-separated words, with special tokens split out as their own pieces."""
        specials = "|".join(re.escape(k) for k in self.special)
        splitter = f"{WHITE_SPACE_CLASS}+|(?=(?:{specials}))|(?<=(?:{specials}))"
        return F.filter(F.split(F.coalesce(text, F.lit("")), splitter), lambda w: F.length(w) > 0)

    def ids(self, text: Column, limit: int | None = None) -> Column:
        """Token ids of the text; with ``limit``, of its first ``limit`` pieces only."""
        words = self.pieces(text)
        if limit is not None:
            words = F.slice(words, 1, limit)
        table = F.create_map(*[x for k, v in self.special.items() for x in (F.lit(k), F.lit(v))])
        first = len(self.special)
        return F.transform(words, lambda w: F.coalesce(
            F.element_at(table, w),
            (F.pmod(F.xxhash64(w), F.lit(self.vocab_size - first)) + first).cast("int")).cast("int"))

    def count(self, text: Column) -> Column:
        return F.size(self.pieces(text))


class BatchTokenizer:
    """A caller's tokenizer: ``encode`` maps a list of texts to a list of id lists.

    ``factory`` is called once per task's stream of batches to build ``encode``, so a
    tokenizer with vocabulary files is loaded on the executors, not shipped per row.
    """

    def __init__(self, factory: Callable[[], Callable[[list[str]], list[list[int]]]], eos_text: str = "</s>"):
        self.factory = factory
        self.eos_text = eos_text

    def ids(self, text: Column, limit: int | None = None) -> Column:
        factory = self.factory

        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            fn = factory()
            for texts in batches:
                yield pd.Series([list(map(int, x)) for x in fn(texts.fillna("").tolist())])

        out = encode(text)
        return out if limit is None else F.slice(out, 1, limit)

    def count(self, text: Column) -> Column:
        return F.size(self.ids(text))


def padded_tokens(df: DataFrame, text_col: str, tokenizer=None, max_length: int = 256) -> DataFrame:
    """Add ``input_ids`` (start, tokens, end, padding to ``max_length``) and ``attention_mask``."""
    tok = tokenizer or HashedWordTokenizer()
    body = F.slice(tok.ids(F.col(text_col), max_length - 2), 1, max_length - 2)
    ids = F.concat(F.array(F.lit(START_ID)), body, F.array(F.lit(END_ID)))
    gap = F.lit(max_length) - F.size("_ids")
    return (df.withColumn("_ids", ids)
            .withColumn("input_ids", F.concat(F.col("_ids"), F.array_repeat(F.lit(PAD_ID), gap)))
            .withColumn("attention_mask", F.concat(F.array_repeat(F.lit(1), F.size("_ids")),
                                                   F.array_repeat(F.lit(0), gap)))
            .drop("_ids"))


def causal_tokens(df: DataFrame, prompt_col: str = "prompt", response_col: str = "response",
                  tokenizer=None, max_length: int = 512) -> DataFrame:
    """Add ``input_ids``, ``attention_mask`` and ``labels`` for causal fine-tuning.

    ``input_ids`` are the tokens of prompt + newline + response + the end-of-sequence
    text, cut to ``max_length``; ``labels`` copy them with the prompt's positions set to
    -100, so only the response is learned.
    """
    tok = tokenizer or HashedWordTokenizer()
    full = F.concat(F.coalesce(F.col(prompt_col), F.lit("")), F.lit("\n"),
                    F.coalesce(F.col(response_col), F.lit("")), F.lit(tok.eos_text))
    ids = F.slice(tok.ids(full, max_length), 1, max_length)
    prompt_len = F.least(tok.count(F.col(prompt_col)), F.lit(max_length))
    return (df.withColumn("input_ids", ids).withColumn("_p", prompt_len)
            .withColumn("labels", F.transform("input_ids", lambda x, i: F.when(i < F.col("_p"), F.lit(IGNORE_INDEX))
                                              .otherwise(x)))
            .withColumn("attention_mask", F.array_repeat(F.lit(1), F.size("input_ids")))
            .drop("_p"))
