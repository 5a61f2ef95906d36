"""From raw documents to packed training sequences, one written stage after another.

Each stage takes the documents that the one before it kept and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.llm import decontamination, exact_dedup, jaccard, language, packing
from gradelens.llm.common import documents, held_out, stored
from gradelens.llm.queries import tokenizer_file
from gradelens.sources.tables import load_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and those without a letter."""
    model = language.train(language.labelled_sample(docs, ~held_out("doc_id")))
    return language.with_language(docs, model)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``found`` names by ``doc_id`` and ``text_hash``."""
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by four fifths of their shingles, keep the one with the smallest id."""
    found = jaccard.near_duplicates(docs)
    return _without(docs, found.where(~F.col("component_id").eqNullSafe(F.col("doc_id"))))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return _without(docs, decontamination.leaked_items(docs, load_table(spark, sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", distinct_contents),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written to the shared folder and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
