"""Review operators: cleaning, blank filtering, star labels, ratings and per-course comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradelens.functions.numbers import half_even_quotient, round_binary, star_decimal, star_value
from gradelens.functions.text import compact_code, has_text, strip_ws

# The spreadsheet reader's missing-value tokens: a cell whose whole text is one of
# these reads as missing.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

CLEAN_COLUMNS = ("id", "created_at", "prof_name", "username", "review", "overall_star",
                 "course_code", "year", "upvotes")


def strip_column_names(df: DataFrame) -> DataFrame:
    """Remove outer white space from column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def normalize_missing_cells(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Every string cell that is NULL or exactly a missing-value token becomes ''."""
    df = strip_column_names(df)
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c.isNull() | c.isin(list(tokens)), F.lit("")).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Raw reviews → the fixed review schema keyed by course code.

    ``course_code`` is ``gradeortopic`` stripped and upper-cased, ``prof_name`` is
    ``prof_email`` (or an existing ``prof_name``). Columns the input lacks are ''. No
    row is dropped.
    """
    cols = set(raw.columns)

    def text(name: str):
        return F.coalesce(F.col(name), F.lit("")) if name in cols else F.lit("")

    prof_src = "prof_email" if "prof_email" in cols else "prof_name"
    return raw.select(
        F.col("id"),
        text("created_at").alias("created_at"),
        text(prof_src).alias("prof_name"),
        text("username").alias("username"),
        text("review").alias("review"),
        text("overall_star").alias("overall_star"),
        (F.coalesce(F.upper(strip_ws("gradeortopic")), F.lit("")) if "gradeortopic" in cols
         else F.lit("")).alias("course_code"),
        text("year").alias("year"),
        text("upvotes").alias("upvotes"))


def nonblank_reviews(reviews: DataFrame, text_col: str = "review") -> DataFrame:
    """Rows whose review holds a non-white-space character; text is kept as it is."""
    return reviews.where(has_text(text_col))


def star_labels(reviews: DataFrame, star_col: str = "overall_star") -> DataFrame:
    """Sentiment classes from stars, one row per review id.

    ``train_label``: valid star truncated to an integer, ≤2 → 0, 3 → 1, ≥4 → 2, else 1.
    ``eval_label``: NULL for NULL or '' stars, else POSITIVE (≥4), NEGATIVE (≤2) or
    NEUTRAL, with unreadable text NEUTRAL.
    """
    star = F.col(star_col)
    value = star_value(star)
    whole = F.when(value.isNotNull(), F.when(value < 0, F.ceil(value)).otherwise(F.floor(value)))
    train = (F.when(whole.isNull(), 1).when(whole <= 2, 0).when(whole == 3, 1).otherwise(2))
    evaluation = (F.when(star.isNull() | (star == ""), F.lit(None).cast("string"))
                  .when(value >= 4, "POSITIVE").when(value <= 2, "NEGATIVE").otherwise("NEUTRAL"))
    return (reviews.select("id", star.alias("overall_star"))
            .dropDuplicates(["id"])
            .select("id", "overall_star", train.cast("int").alias("train_label"),
                    evaluation.alias("eval_label")))


def review_course_key(reviews: DataFrame, key_col: str = "interaction_type") -> DataFrame:
    """Add ``course_code``: the review's course with all spaces removed, upper-cased."""
    return reviews.withColumn("course_code", compact_code(key_col))


def course_avg_rating(reviews: DataFrame, strict: bool = False,
                      key_col: str = "interaction_type", star_col: str = "overall_star") -> DataFrame:
    """Mean valid star per course, exact and rounded half-even to 2 places.

    Every row counts, blank text and repeated rows included. Invalid stars are
    skipped; with ``strict`` any invalid or blank star makes the course's rating NULL.
    Courses with a star from 10^16 on or with more than 8 fractional digits get the mean of doubles.
    """
    keyed = (review_course_key(reviews.select(key_col, star_col), key_col)
             .where(F.col("course_code").isNotNull() & (F.col("course_code") != ""))
             .select("course_code", star_decimal(star_col).alias("star"), star_value(star_col).alias("value")))
    agg = keyed.groupBy("course_code").agg(
        F.sum("star").alias("total"), F.count("star").alias("exact"), F.count("value").alias("n"),
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("rows"))
    hundredths = half_even_quotient(F.col("total") * 100, F.col("n"))
    rating = F.when(F.col("exact") == F.col("n"), hundredths / 100.0).otherwise(
        F.when(F.abs("mean") < 1e12, round_binary(F.col("mean"), 2)).otherwise(F.col("mean")))
    if strict:
        rating = F.when(F.col("n") == F.col("rows"), rating)
    return agg.select("course_code", rating.alias("avg_star"))


def first_reviews(reviews: DataFrame, n: int = 5, key_col: str = "interaction_type") -> DataFrame:
    """First ``n`` written reviews of each course by id, ranked 1..n.

    The per-course limit runs before the shuffle (``WindowGroupLimit``), so a course
    holding a large share of the reviews sends only ``n`` rows per task.
    """
    keyed = (review_course_key(reviews.select("id", "review", key_col), key_col)
             .where(F.col("course_code").isNotNull() & (F.col("course_code") != "") & has_text("review")))
    rank = F.row_number().over(Window.partitionBy("course_code").orderBy("id"))
    return (keyed.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("course_code", "rank", "id", "review"))


def sample_reviews(reviews: DataFrame, n: int = 200, seed: int = 42) -> DataFrame:
    """``min(n, N)`` written reviews drawn without replacement by a seeded hash.

    The draw orders rows by ``xxhash64(seed, id, review)``: the same seed and input give
    the same rows whatever the partitioning, and the top-n runs per task before a
    single small merge.
    """
    written = nonblank_reviews(reviews)
    h = F.xxhash64(F.lit(seed), F.col("id"), F.col("review"))
    return (written.withColumn("_h", h).orderBy("_h", "id", "review").limit(n).drop("_h"))


def _test_cut(hashes: DataFrame, test_fraction: float) -> tuple[int, int] | None:
    """The hash at which the first ``ceil(test_fraction × N)`` rows end, and how many of its rows they take.

    Found from counts alone: first the bucket (of 65,536) that holds the cut, then the hash in it.
    """
    def reached(counts: DataFrame, key: str, want: Column):
        """First key whose running count reaches ``want``."""
        upto = F.sum("count").over(Window.orderBy(key))
        total = F.sum("count").over(Window.partitionBy())
        return (counts.select(key, "count", upto.alias("upto"), total.alias("total"))
                .select("*", want.alias("want")).where(F.col("upto") >= F.col("want")).orderBy(key).first())

    keyed = hashes.withColumn("_b", F.shiftright("_h", 48))
    bucket = reached(keyed.groupBy("_b").count(), "_b",
                     F.ceil(F.lit(float(test_fraction)) * F.col("total").cast("double")))
    if bucket is None:
        return None
    left = bucket["want"] - (bucket["upto"] - bucket["count"])
    last = reached(keyed.where(F.col("_b") == bucket["_b"]).groupBy("_h").count(), "_h", F.lit(left))
    return last["_h"], left - (last["upto"] - last["count"])


def expand_copies(keys: DataFrame, piece: int = 100_000) -> DataFrame:
    """Turn (key, copies, test_copies) back into one row per copy with its split.

    A key with many copies is cut into pieces of at most ``piece`` rows that are spread
    over tasks before they are expanded, so no task emits a hot key alone.
    """
    pieces = keys.withColumn("_p", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / piece))))
    hot = pieces.where(F.col("copies") > piece).repartition("id", "_p")
    cold = pieces.where(F.col("copies") <= piece)
    both = cold.unionByName(hot)
    lo = F.col("_p") * piece
    size = F.least(F.lit(piece), F.col("copies") - lo)
    tests_here = F.least(size, F.greatest(F.lit(0), F.col("test_copies") - lo))
    return (both.withColumn("_i", F.explode(F.sequence(F.lit(0), size - 1)))
            .withColumn("split", F.when(F.col("_i") < tests_here, "test").otherwise("train"))
            .drop("_p", "_i", "copies", "test_copies"))


def sentiment_split(reviews: DataFrame, seed: int = 42, test_fraction: float = 0.1) -> DataFrame:
    """Written reviews with train labels, split reproducibly: exactly ceil(0.1 × N) test rows.

    Rows are ordered by a seeded hash, and the first ones are test rows. Rows are marked while they
    are scanned, so no text is shuffled; only the copies of the row at the cut are counted and dealt.
    """
    h = F.xxhash64(F.lit(seed), F.col("id"), F.col("review"))
    rows = star_labels_per_row(nonblank_reviews(reviews)).select("id", "review", "label", h.alias("_h"))
    found = _test_cut(rows.select("_h"), test_fraction)
    if found is None:
        return rows.select("id", "review", "label", F.lit("train").alias("split"))
    cut, taken = found
    marked = rows.where(F.col("_h") != cut).select(
        "id", "review", "label", F.when(F.col("_h") < cut, "test").otherwise("train").alias("split"))
    same = rows.where(F.col("_h") == cut).groupBy("id", "review", "label").agg(F.count(F.lit(1)).alias("copies"))
    upto = F.sum("copies").over(Window.orderBy("id", "review", "label"))
    tests = F.least(F.col("copies"), F.greatest(F.lit(0), F.lit(taken) - (upto - F.col("copies"))))
    dealt = expand_copies(same.withColumn("test_copies", tests.cast("bigint")))
    return marked.unionByName(dealt.select("id", "review", "label", "split"))


def sentiment_dataset(reviews: DataFrame) -> DataFrame:
    """Written reviews with their train label: (review, label)."""
    return star_labels_per_row(nonblank_reviews(reviews)).select("review", "label")


def star_labels_per_row(reviews: DataFrame, star_col: str = "overall_star") -> DataFrame:
    """Each row with its ``label``: the train label of its star."""
    value = star_value(star_col)
    whole = F.when(value.isNotNull(), F.when(value < 0, F.ceil(value)).otherwise(F.floor(value)))
    train = F.when(whole.isNull(), 1).when(whole <= 2, 0).when(whole == 3, 1).otherwise(2)
    return reviews.withColumn("label", train.cast("int"))
