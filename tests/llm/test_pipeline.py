"""Every stage of the corpus pipeline on a small corpus, made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _language string, _added string"
WORDS = {"en": "the of and house river because light which morning under".split(), "de": "der die und Haus Fluss weil Licht welche Morgen unter".split()}


def text_in(lang, rng, n=60):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "n", "er"]) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "kept", "too") for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A corpus with toxic words in every fifth text, and one benchmark item."""
    rng, path = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, text_in(("en", "de")[k % 2], rng) + " zorgle blartish" * (k % 5 == 0), ("en", "de")[k % 2], f"s{k % 3}") for k in range(1000)]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 5 == 0), 1) for k in range(1000)], "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "Which river runs under the old stone bridge of the town in the morning?")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {k for k in range(1000) if k % 5}


def test_documents_in_no_known_language_go(spark, folder):
    odd = table(spark, [(2001, None, None, "s"), (2002, "12 ½ ²", None, "s"), (2003, "我们在这里" * 20, None, "s")])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.keep_known_languages(spark, docs.unionByName(odd), folder)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(1000))


def test_one_of_each_group_of_near_copies_stays(spark, folder):
    rng = random.Random(1)
    a, b, c = (text_in("en", rng, 200) for _ in "abc")
    near = c.rsplit(" ", 2)[0] + " other end"
    unique = table(spark, [(5, c, "en", "s"), (4, near, "en", "s"), (9, a, "en", "s"), (7, None, "en", "s"), (8, "", "en", "s")])
    assert {r["doc_id"] for r in pipeline.drop_near_copies(spark, unique, folder).collect()} == {4, 9, 7, 8}
    repeated = table(spark, [(1, a, "en", "s"), (2, a, "en", "s"), (2, b, "en", "s"), (3, b, "en", "s"), (None, c, "en", "s"), (None, c, "en", "s")])
    kept = pipeline.drop_near_copies(spark, repeated, folder)
    assert kept.columns == repeated.columns and sorted(r["text"] for r in kept.collect()) == sorted([a, b, c])


def test_documents_that_quote_the_benchmark_go(spark, folder):
    rng = random.Random(2)
    item, clean = spark.read.parquet(f"{folder}/benchmark.parquet").first()["text"], text_in("en", rng)
    leak = f"{text_in('en', rng)} {item.upper()} {text_in('en', rng)}"
    docs = table(spark, [(1, clean, "en", "s"), (2, leak, "en", "s")])
    assert [r["doc_id"] for r in pipeline.drop_benchmark_leaks(spark, docs, folder).collect()] == [1]
    repeated = table(spark, [(1, clean, "en", "s"), (1, leak, "en", "s"), (None, leak, "en", "s")])
    assert [r["text"] for r in pipeline.drop_benchmark_leaks(spark, repeated, folder).collect()] == [clean]


def test_whole_pipeline_keeps_whole_rows(spark, folder):
    out = pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert 100 < out.count() < 800 and out.where("doc_id % 5 = 0").count() == 0
    assert out.select(docs.columns).exceptAll(docs).count() == 0 and out.where(F.col("mix_copies") < 1).count() == 0
