"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder of the tables) and returns the documents that it keeps; :func:`run` writes every
stage's result and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.decontamination import find_benchmark_items
from surveyloom.llm.language_id import UNKNOWN, language_of
from surveyloom.llm.mixing import training_mix
from surveyloom.llm.ngram_join import similar_texts
from surveyloom.llm.storage import free_name, new_folder, stored, with_keys, with_row_key
from surveyloom.llm.toxicity import THRESHOLD, toxicity_of

LEAST_FIT = -4.0  # per letter gram; ordinary text is near 0, text of an unknown language further below


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't read as toxic."""
    return docs.where(toxicity_of(docs, spark.read.parquet(f"{folder}/labels.parquet")) < THRESHOLD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one or more of the corpus's languages; those without a letter or in none of them go."""
    language = free_name(docs)
    found = docs.withColumn(language, language_of(docs))
    return found.where((F.col(f"{language}.lang_pred") != UNKNOWN) & (F.col(f"{language}.fit") >= LEAST_FIT)).drop(language)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group whose five-word shingles are 80 % alike or more."""
    folder = new_folder(docs, "near_copies")
    docs, key = with_row_key(docs, f"{folder}/rows")
    copies = similar_texts(docs.select(F.col(key).alias("doc_id"), "text"), width=5, percent=80).where("doc_id <> component_id")
    kept = with_keys(docs, stored(copies.select(F.col("doc_id").alias(key)), f"{folder}/copies"), key, "left_anti")
    return kept if key == "doc_id" else kept.drop(key)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    scratch = new_folder(docs, "leaks")
    docs, key = with_row_key(docs, f"{scratch}/rows")
    leaks = find_benchmark_items(docs.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    kept = with_keys(docs, stored(leaks.select(F.col("doc_id").alias(key)).distinct(), f"{scratch}/leaks"), key, "left_anti")
    return kept if key == "doc_id" else kept.drop(key)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents sampled for training, with ``mix_copies``, how often each is used."""
    return training_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = new_folder(docs, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{kept}/{k}")
    return docs
