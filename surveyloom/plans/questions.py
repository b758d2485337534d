"""The questionnaire itself: when each question was asked, and what respondents write.

Respondents are distinct ids. They are counted by reducing to one row per respondent and cell first, so no group is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from surveyloom.functions.metrics import pct
from surveyloom.functions.text import present_label
from surveyloom.operators.tabulate import stack
from surveyloom.sources.ingest import LEADING_COLUMNS

# Arabic letters and the Persian ones written for them, then the zero-width non-joiner, which has no counterpart and is removed.
ARABIC, PERSIAN = "يىك\u200c", "ییک"
WORD = r"[\p{L}\p{M}\p{Nd}]+"
# Comments that one task splits into words, in characters: some 50,000 comments of usual length.
TASK_CHARACTERS = 4_000_000


def _answered(table: DataFrame, column: str) -> Column:
    """Whether a value is an answer: anything but NULL, NaN and blank text."""
    kind, value = table.schema[column].dataType, F.col(f"`{column}`")
    if isinstance(kind, StringType):
        return F.coalesce(F.trim(value) != "", F.lit(False))
    return value.isNotNull() & ~F.isnan(value) if isinstance(kind, (DoubleType, FloatType)) else value.isNotNull()


def _coverage_of_columns(table: DataFrame, wide: bool) -> DataFrame:
    """(question, yearweek, respondents, answered) of a table with one column, or in a wide table several flags, per question."""
    questions: dict[str, Column] = {}
    for c in table.columns:
        name, flag, _ = c.partition("__")
        if c not in LEADING_COLUMNS and (flag or not wide):
            name = name if wide else c
            questions[name] = questions[name] | _answered(table, c) if name in questions else _answered(table, c)
    people = table.groupBy("yearweek", "recordID").agg(*(F.bool_or(q).alias(f"q{i}") for i, q in enumerate(questions.values())))
    weeks = people.groupBy("yearweek").agg(F.count(F.lit(1)).alias("respondents"), *(F.count_if(f"q{i}").alias(f"q{i}") for i in range(len(questions))))
    return stack(weeks, ["yearweek", "respondents"], [{"question": F.lit(name), "answered": F.col(f"q{i}")} for i, name in enumerate(questions)])


def _coverage_of_rows(table: DataFrame) -> DataFrame:
    """The same of a table with one row per answer. A week counts for every question of the table."""
    respondents = table.select("yearweek", "recordID").distinct().groupBy("yearweek").agg(F.count(F.lit(1)).alias("respondents"))
    people = (table.select("yearweek", "recordID", present_label("question").alias("question"), _answered(table, "answer").alias("answered"))
              .where("question IS NOT NULL").groupBy("question", "yearweek", "recordID").agg(F.bool_or("answered").alias("answered")))
    asked = people.groupBy("question", "yearweek").agg(F.count_if("answered").alias("answered"))
    none = F.lit(0).cast("bigint")
    weeks = [{"yearweek": F.lit(r["yearweek"]).cast("int"), "respondents": F.lit(r["respondents"]).cast("bigint"), "answered": none} for r in respondents.collect()]  # one row a week
    every = stack(asked.select("question").distinct(), ["question"], weeks or [{"yearweek": F.lit(None).cast("int"), "respondents": none, "answered": none}])
    return every.unionByName(asked.withColumn("respondents", F.lit(0).cast("bigint"))).groupBy("question", "yearweek").agg(
        F.sum("respondents").alias("respondents"), F.sum("answered").alias("answered"))


def question_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many respondents answered each question in each week that its table holds, also where nobody did.

    Tables named ``wide_*`` have flag columns ``question__option``, those named ``long_*`` one row per answer, others one column per question.
    """
    out = None
    for name, table in tables.items():
        one = _coverage_of_rows(table) if name.startswith("long_") else _coverage_of_columns(table, name.startswith("wide_"))
        one = one.select(F.lit(name).alias("table_name"), "question", F.col("yearweek").cast("int").alias("yearweek"), "respondents", "answered",
                         pct(F.col("answered"), F.col("respondents")).alias("answered_pct"))
        out = one if out is None else out.unionByName(one)
    return out


def comment_words(*long_tables: DataFrame) -> DataFrame:
    """How many respondents use each word in their answers to free-text questions, per question and week.

    A question is free text if any of its rows says so. Arabic and Persian forms of a letter, and upper and lower case, are one. ``commenters``
    wrote any word at all. Comments are dealt out to as many tasks as their length asks for, since each becomes many rows.
    """
    rows = None
    for table in long_tables:
        one = table.select(F.col("yearweek").cast("int").alias("yearweek"), "recordID", present_label("question").alias("question"), "answer", "question_type")
        rows = one if rows is None else rows.unionByName(one)
    rows = rows.where("question IS NOT NULL")
    free_text = rows.where("question_type = 'text'").select("question").distinct()  # at most the questions of the survey
    comments = rows.join(F.broadcast(free_text), "question", "left_semi").where(F.col("answer").rlike(WORD)).select("yearweek", "question", "recordID", "answer")
    tasks = 1 + (comments.agg(F.sum(F.length("answer"))).first()[0] or 0) // TASK_CHARACTERS
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.translate("answer", ARABIC, PERSIAN)), F.lit(WORD), 0))
    people = lambda df, *cell: df.select(*cell, "recordID").distinct().groupBy(*cell).agg(F.count(F.lit(1)).alias("respondents"))
    used = people(comments.repartition(tasks).withColumn("word", F.explode(words)), "yearweek", "question", "word")
    wrote = people(comments, "yearweek", "question").select(F.col("yearweek").alias("_week"), F.col("question").alias("_question"), F.col("respondents").alias("commenters"))
    return used.join(wrote, F.col("yearweek").eqNullSafe(F.col("_week")) & (F.col("question") == F.col("_question"))).select(
        "yearweek", "question", "word", "respondents", "commenters", pct(F.col("respondents"), F.col("commenters")).alias("share_pct"))
