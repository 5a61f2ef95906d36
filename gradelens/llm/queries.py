"""The corpus operators applied to the tables of a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.llm import (
    decontamination,
    exact_dedup,
    fill_in_middle,
    jaccard,
    language,
    packing,
    quality,
    suffix_array_dedup,
    suffix_tree_dedup,
    token_counts,
    toxicity,
)
from gradelens.llm.common import documents, held_out
from gradelens.llm import personal_data as personal_data_spans
from gradelens.sources.tables import load_table


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of every document's text stays: the one with the largest id."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir), keep="largest")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    model = language.train(language.labelled_sample(docs, ~held_out("doc_id")))
    return language.identify(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return jaccard.near_duplicates(documents(spark, data_dir)).drop("text_hash")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also with up to a tenth of it edited."""
    return decontamination.leaked_items(
        documents(spark, data_dir), load_table(spark, data_dir, "benchmark")).drop("text_hash")


def _without_spans(cleaned: DataFrame) -> DataFrame:
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["high"] - x["low"])
    return cleaned.select("doc_id", "n_units", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 35 words that occur elsewhere."""
    return _without_spans(suffix_tree_dedup.remove_repeated_words(documents(spark, data_dir))).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without 200-byte strings that occur elsewhere."""
    return _without_spans(suffix_array_dedup.remove_repeated_bytes(documents(spark, data_dir))).withColumnRenamed(
        "n_units", "n_bytes")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learnt from confirmed toxic ones in four fifths of the table."""
    docs = documents(spark, data_dir)
    model = toxicity.train(docs.where(~held_out("doc_id")), load_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document.

    The counts and ``base_sha256`` describe the plain forms; ``spans`` also lists what the tagger adds.
    """
    docs = documents(spark, data_dir)
    found = personal_data_spans.find(docs, personal_data_spans.train(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    both = F.flatten(F.array(*[F.array_sort(of(F.concat("plain", "added"), k)) for k in personal_data_spans.KINDS]))
    return found.select(
        "doc_id", *[F.size(of("plain", k)).cast("long").alias(f"n_{k}") for k in personal_data_spans.KINDS],
        F.sha2(listed("plain"), 256).alias("base_sha256"), listed(both).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learnt from the labelled ones in four fifths of the table."""
    docs = documents(spark, data_dir)
    model = quality.train(docs.where(~held_out("doc_id")), load_table(spark, data_dir, "labels"))
    return quality.score(docs, model).withColumn("held_out", held_out("doc_id"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a sequence of 2,048 tokens."""
    counts = token_counts.count_tokens(documents(spark, data_dir), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, as digests of the new and the restored text."""
    texts = fill_in_middle.fill_in_middle(documents(spark, data_dir))
    return texts.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
