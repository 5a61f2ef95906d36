"""Exact duplicates by a tree-merge of sorted digest runs, in DataFrame operations only.

Every document becomes a SHA-256 digest in one of ``runs`` runs. In each round, ``fan_in``
neighbouring runs are exchanged and merged: equal digests collapse into one entry that
keeps the surviving identifier and the number of rows. The last round knows the survivor of
each text; the answer then travels back down the same tree. No step ever holds more than
``fan_in`` entries of one digest, or one run's share of its rows, so a text that a third of
the corpus repeats is spread over all runs. A digest counts as equal only together with
the text's length and a second, independent hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.llm.common import stored

_DIGEST = ["digest", "size", "check"]

#: One row per document: the copy that stays, the number of copies and the text's digest.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _merge(entries: DataFrame, run, best) -> DataFrame:
    """Merge the entries that meet in a run; the exchange brings them together in digest order."""
    met = entries.withColumn("run", run)
    return (met.repartition("run", *_DIGEST).sortWithinPartitions("run", *_DIGEST)
            .groupBy("run", *_DIGEST).agg(best("keep_id").alias("keep_id"), F.sum("rows").alias("rows")))


def duplicate_groups(rows: DataFrame, keep: str = "largest", runs: int = 64, fan_in: int = 8) -> DataFrame:
    """Per run and repeated text: the surviving id and the number of equal rows.

    ``rows`` holds ``doc_id``, ``run`` and the digest columns made by ``digests``.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    local = rows.groupBy("run", *_DIGEST).agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("rows"))
    levels = [stored(local, "digest_runs")]
    while runs > 1:
        runs = -(-runs // fan_in)
        levels.append(stored(_merge(levels[-1], F.floor(F.col("run") / fan_in), best), "digest_runs"))
    found = levels.pop().where("rows > 1")
    while levels:
        above = found.select(F.col("run").alias("above"), *_DIGEST, "keep_id", "rows")
        below = levels.pop().select("run", F.floor(F.col("run") / fan_in).alias("above"), *_DIGEST)
        found = below.join(above, ["above", *_DIGEST]).drop("above")
    return found


def _digest_columns(doc_id: str, text: str, runs: int) -> list[Column]:
    whole = F.coalesce(F.col(text), F.lit(""))
    return [F.col(doc_id).alias("doc_id"), F.pmod(F.xxhash64(F.col(doc_id)), F.lit(runs)).alias("run"),
            F.unhex(F.sha2(whole.cast("binary"), 256)).alias("digest"), F.octet_length(whole).alias("size"),
            F.xxhash64(whole).alias("check")]


def digests(docs: DataFrame, runs: int = 64) -> DataFrame:
    """The id, run and digest of every row."""
    return docs.select(*_digest_columns("doc_id", "text", runs))


def exact_duplicates(docs: DataFrame, keep: str = "largest", runs: int = 64) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are; a null text equals an empty one. The row with the
    largest (or smallest) id of each group stays. Null ids lose to all others. Rows that share
    both text and surviving id are all marked as kept, as the id cannot tell them apart;
    ``drop_exact_duplicates`` keeps one of them. An empty table gives no rows.
    """
    rows = stored(digests(docs, runs), "digests")
    groups = duplicate_groups(rows, keep, runs)
    found = rows.join(groups, ["run", *_DIGEST], "left")
    keep_id = F.when(F.col("rows").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest", runs: int = 64) -> DataFrame:
    """``docs`` with one row of each text, all columns unchanged.

    Of several rows that share text and surviving id, any one stays.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    keyed = packed.select("row", *_digest_columns("row.doc_id", "row.text", runs))
    groups = duplicate_groups(stored(digests(docs, runs), "digests"), keep, runs)
    found = keyed.join(groups, ["run", *_DIGEST], "left")
    single = found.where(F.col("rows").isNull())
    best = found.where(F.col("rows").isNotNull() & F.col("keep_id").eqNullSafe(F.col("doc_id")))
    return single.select("row.*").unionByName(best.dropDuplicates(_DIGEST).select("row.*"))
