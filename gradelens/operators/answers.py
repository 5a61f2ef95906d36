"""Answers for whole question logs, by the rule-based route and by the live chat's route.

Each distinct argument is answered once: course cards per asked code, ranked lists
once per table. Ranked lists are at most k rows, so they are broadcast to the
questions (a proven size bound), and each question picks its rows locally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.text import strip_ws
from gradelens.sources.tables import materialize
from gradelens.operators.joins import join_spread
from gradelens.operators.questions import (
    asked_code,
    distinct_questions,
    distribution_for_terms,
    label_questions,
    lookup_codes,
    search_terms,
)
from gradelens.operators.rankings import courses_above, subject_by_code, subject_by_title, top_courses, top_professors

ANSWER_COLUMNS = ("query_id", "intent", "status", "rank", "course_code", "prof_name", "avg_grade", "samples")

# Word replacements of the built-in question classifier: abbreviations and synonyms
# are rewritten to the words that label descriptions use.
CLASSIFIER_SYNONYMS: dict[str, list[str]] = {
    "ml": ["machine", "learning"], "ai": ["artificial", "intelligence"], "dl": ["deep", "learning"],
    "prof": ["instructor"], "profs": ["instructor"], "professor": ["instructor"],
    "teacher": ["instructor"], "average": ["mean"], "avg": ["mean"], "best": ["highest"],
    "top": ["highest"], "easiest": ["easy"], "lenient": ["generous"], "marks": ["grade"],
    "scoring": ["scoring"], "electives": ["course"], "elective": ["course"],
}
# Words the classifier ignores.
CLASSIFIER_STOPWORDS: tuple[str, ...] = (
    "a", "an", "the", "is", "are", "of", "for", "in", "on", "to", "and", "or", "by", "with", "which",
    "what", "who", "whose", "where", "how", "me", "i", "my", "any", "some", "give", "about", "show",
)
MAX_LABELS = 1000


def _typed_nulls() -> dict[str, Column]:
    return {"course_code": F.lit(None).cast("string"), "prof_name": F.lit(None).cast("string"),
            "avg_grade": F.lit(None).cast("double"), "samples": F.lit(None).cast("bigint")}


def answer_questions(questions: DataFrame, stats: DataFrame, sheets: DataFrame, k: int = 10) -> DataFrame:
    """Answer every question by the rule-based route (one or more rows per question)."""
    labels = materialize(label_questions(questions))
    nulls = _typed_nulls()

    asked = labels.where(F.col("intent") == "course_query")
    lookup = lookup_codes(asked.select("code").distinct(), stats)
    cards = (join_spread(asked, lookup, "code", "query_id")
             .select("query_id", "intent",
                     F.when(F.col("matches") > 0, "ok").otherwise("no_data").alias("status"),
                     F.lit(1).alias("rank"), F.col("code").alias("course_code"),
                     "prof_name", "avg_grade", "samples"))

    # The rows reaching a threshold t are a prefix of the global order, so the best k
    # of them are the global top k rows with avg_grade >= t.
    best = F.broadcast(top_courses(stats, k).withColumnRenamed("rank", "r"))
    high = labels.where(F.col("intent") == "high_grade_courses")
    ranked = (high.join(best, best["avg_grade"] >= high["threshold"], "left")
              .select("query_id", "intent",
                      F.when(F.col("r").isNotNull(), "ok").otherwise("no_data").alias("status"),
                      F.coalesce("r", F.lit(1)).alias("rank"),
                      "course_code", "prof_name", "avg_grade", "samples"))

    subject = F.broadcast(subject_by_title(stats, sheets, k).drop("course_title")
                          .withColumn("intent", F.lit("ai_ml_courses")).withColumnRenamed("rank", "r"))
    ai = (labels.where(F.col("intent") == "ai_ml_courses").join(subject, "intent", "left")
          .select("query_id", "intent",
                  F.when(F.col("r").isNotNull(), "ok").otherwise("no_data").alias("status"),
                  F.coalesce("r", F.lit(1)).alias("rank"),
                  "course_code", "prof_name", "avg_grade", "samples"))

    helps = (labels.where(F.col("intent").isin("grade_count", "unknown"))
             .select("query_id", "intent", F.lit("help").alias("status"), F.lit(1).alias("rank"),
                     *[v.alias(n) for n, v in nulls.items()]))
    out = cards.unionByName(ranked).unionByName(ai).unionByName(helps)
    return out.select("query_id", "intent", "status", F.col("rank").cast("int").alias("rank"),
                      "course_code", "prof_name", "avg_grade", "samples")


def tokens(text: Column, synonyms: Mapping[str, Sequence[str]] = CLASSIFIER_SYNONYMS,
           stopwords: Sequence[str] = CLASSIFIER_STOPWORDS) -> Column:
    """Distinct lower-case word tokens with plural 's' removed and synonyms applied."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"),
                     lambda w: (F.length(w) > 0) & ~w.isin(list(stopwords)))
    syn = F.create_map(*[x for k, v in synonyms.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    mapped = F.flatten(F.transform(words, lambda w: F.coalesce(F.element_at(syn, w), F.array(w))))
    stem = F.transform(mapped, lambda w: F.when((F.length(w) > 3) & w.endswith("s") & ~w.endswith("ss"),
                                                F.substr(w, F.lit(1), F.length(w) - 1)).otherwise(w))
    return F.array_distinct(stem)


def classify_questions(questions: DataFrame, intent_labels: DataFrame,
                       make_scorer: Callable[[], Callable[[list[str], list[str]], Sequence[Sequence[float]]]]
                       | None = None) -> DataFrame:
    """Best-matching intent label for every question, always choosing one.

    The built-in score is the number of shared words between the question and the
    label's description (after synonyms and plural stripping); ties go to the label
    with the shorter description, then the label name. The label table is a small
    parameter list (checked to hold at most ``MAX_LABELS`` rows) compiled into the
    expression, so questions are scored row by row without a join.

    ``make_scorer`` plugs in a caller's model (for example a zero-shot classifier):
    called once per task, it returns a function from (texts, descriptions) to a
    score matrix, applied to Arrow batches; the best-scoring label wins, ties to the
    first label by name. ``score`` is then the model's score.
    """
    label_rows = (intent_labels.select("label", tokens(F.col("description")).alias("t"))
                  .orderBy("label").limit(MAX_LABELS + 1).collect())
    if not label_rows:
        raise ValueError("intent_labels is empty")
    if len(label_rows) > MAX_LABELS:
        raise ValueError(f"intent_labels holds more than {MAX_LABELS} labels")
    qs = questions.select("query_id", "query")
    if make_scorer is not None:
        return _classify_with_model(distinct_questions(qs), [(r["label"], d) for r, d in zip(
            label_rows, _descriptions(intent_labels, [r["label"] for r in label_rows]))], make_scorer)
    qt = tokens(F.coalesce(F.col("query"), F.lit("")))
    scored = []
    for i, row in enumerate(label_rows):
        desc = F.array(*[F.lit(w) for w in row["t"]]).cast("array<string>")
        score = F.size(F.array_intersect(F.col("_q"), desc))
        scored.append(F.struct(score.alias("score"), F.lit(-len(row["t"])).alias("brevity"),
                               F.lit(-i).alias("order"), F.lit(row["label"]).alias("label")))
    best = F.greatest(*scored) if len(scored) > 1 else scored[0]
    return distinct_questions(qs.select("query_id", qt.alias("_q")).select("query_id", best.alias("b"))
                              .select("query_id", F.col("b.label").alias("label"), F.col("b.score").alias("score")))


def _descriptions(intent_labels: DataFrame, labels: list[str]) -> list[str]:
    text = {r["label"]: r["description"] for r in intent_labels.select("label", "description")
            .where(F.col("label").isin(labels)).collect()}
    return [text[label] for label in labels]


def _classify_with_model(qs: DataFrame, labels: list[tuple[str, str]], make_scorer) -> DataFrame:
    import numpy as np
    import pandas as pd

    names = [n for n, _ in labels]
    descriptions = [d for _, d in labels]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = make_scorer()
        for pdf in batches:
            m = np.asarray(score(pdf["query"].fillna("").tolist(), descriptions), dtype=np.float64)
            m = m.reshape(len(pdf), len(names))
            idx = m.argmax(axis=1)
            yield pd.DataFrame({"query_id": pdf["query_id"].to_numpy(), "label": [names[i] for i in idx],
                                "score": m[np.arange(len(idx)), idx]})

    return qs.mapInPandas(run, "query_id long, label string, score double")


def answer_question_log(questions: DataFrame, stats: DataFrame, sheets: DataFrame,
                        intent_labels: DataFrame, k: int = 10, threshold: float = 8.0,
                        make_scorer=None) -> DataFrame:
    """Answer every question as the live chat does.

    A question naming a course code gets that code's card: the first stats row whose
    code contains it, and the grade totals of every sheet whose code contains it
    (``no_data`` when no stats row matches). Other questions are classified into an
    intent whose ranked list (at most k rows) is returned; ``make_scorer`` is passed
    to ``classify_questions``.
    """
    term = asked_code(F.upper(strip_ws("query")))
    coded = materialize(distinct_questions(questions.select("query_id", term.alias("term")))
                        .where(F.col("term").isNotNull()))
    terms = coded.select("term").distinct()
    search = search_terms(terms, stats)
    totals = (distribution_for_terms(terms, sheets)
              .groupBy("term").agg(F.array_sort(F.collect_list(F.struct("grade_pos", "grade", "students")))
                                   .alias("_g"))
              .select("term", F.transform("_g", lambda x: F.struct(x["grade"].alias("grade"),
                                                                   x["students"].alias("students")))
                      .alias("grade_totals")))
    cards = (coded
             .transform(join_spread, search.join(totals, "term", "left"), "term", "query_id")
             .select("query_id", F.lit("course_card").alias("intent"),
                     F.when(F.col("matches") > 0, "ok").otherwise("no_data").alias("status"),
                     F.lit(1).alias("rank"), F.col("term").alias("code"),
                     "course_code", "prof_name", "avg_grade", "samples", "grade_totals"))

    lists = (top_courses(stats, k).withColumn("label", F.lit("high_avg"))
             .unionByName(courses_above(stats, threshold, k).withColumn("label", F.lit("easy_courses")))
             .unionByName(top_professors(stats, k).withColumn("label", F.lit("professors_high_grades"))
                          .withColumns({"course_code": F.lit(None).cast("string"),
                                        "samples": F.lit(None).cast("bigint")}))
             .unionByName(subject_by_code(stats, k).withColumn("label", F.lit("ai_courses"))))
    lists = F.broadcast(lists.withColumnRenamed("rank", "r"))
    classified = classify_questions(questions.where(term.isNull()), intent_labels, make_scorer)
    ranked = (classified.join(lists, "label", "left")
              .select("query_id", F.col("label").alias("intent"),
                      F.when(F.col("r").isNotNull(), "ok").otherwise("no_data").alias("status"),
                      F.coalesce("r", F.lit(1)).alias("rank"), F.lit(None).cast("string").alias("code"),
                      "course_code", "prof_name", "avg_grade", "samples",
                      F.lit(None).cast("array<struct<grade:string,students:double>>").alias("grade_totals")))
    return (cards.unionByName(ranked)
            .select("query_id", "intent", "status", F.col("rank").cast("int").alias("rank"), "code",
                    "course_code", "prof_name", "avg_grade", "samples", "grade_totals"))
