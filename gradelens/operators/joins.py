"""Keyed rows: removing repeats, and joins in which one key may own a third of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for batches and streams.

    Columns are named anew, as Spark cannot run ``exceptAll`` directly on ``dropDuplicates``.
    """
    return df.dropDuplicates([key]).select(*[F.col(f"`{c}`").alias(c) for c in df.columns])


def join_spread(rows: DataFrame, table: DataFrame, key: str, row_id: str, how: str = "left",
                salts: int = 32) -> DataFrame:
    """Join ``table``, which holds each ``key`` once, to ``rows``, splitting every key over tasks.

    The table is an aggregate, so adaptive skew splitting does not apply to it. Each of its rows is
    repeated ``salts`` times instead, and the rows of a key are dealt over the repeats by ``row_id``.
    """
    repeated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(salts)).cast("int"))
    return dealt.join(repeated, [key, "_salt"], how).drop("_salt")
