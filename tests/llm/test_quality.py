"""Quality scores: measures against plain Python, tables against the scores, held-out accuracy."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyloom.llm.quality import BINS, COARSE, MEASURES, fit, measures, quality_scores, score


def test_measures_equal_plain_python():
    rng = random.Random(1)
    words = ["Big", "small", "7", "a1!", "&&", "é", "x,"]
    texts = ["".join(w + rng.choice([" ", "\n", " \t"]) for w in rng.choices(words, k=rng.randrange(90))) for _ in range(300)]
    got = measures([None, "", "\n", *texts])
    assert (got[:3] == 0).all()
    for text, row in zip(texts, got[3:]):
        own = text.split()
        if not own:
            continue
        joined, row = "".join(own), dict(zip(MEASURES, row))
        letters = sum(c.isalpha() for c in joined) + joined.count("é")  # é has two bytes
        want = {"words": np.log2(1 + len(own)), "bytes a word": len(joined.encode()) / len(own), "capitals": sum(map(str.isupper, joined)) / max(letters, 1),
                "symbols": sum(c in "!&" for c in joined) / len(joined.encode()), "digits": sum(map(str.isdigit, joined)) / len(joined.encode()),
                "repeats": sum(a == b for a, b in zip(own, own[1:])) / len(own), "distinct words": len({w.lower() for w in own}) / len(own),
                "words without letters": sum(not any(map(str.isalpha, w)) for w in own) / len(own), "words a line": np.log2(len(own) / (text.count("\n") + 1)),
                "repeats, most": max(sum(own[k] == own[k - 1] for k in range(max(a, 1), min(a + 16, len(own)))) / max(8, len(own[a:a + 16])) for a in range(0, len(own), 16))}
        assert {k: row[k] for k in want} == pytest.approx(want)


def test_tables_learn_an_interaction():
    # Good texts are those where exactly one of two measures is high, which no measure shows alone.
    rng = np.random.default_rng(4)
    values = rng.random((4000, 4))
    good = ((values[:, 0] > 0.5) ^ (values[:, 2] > 0.5)).astype(float)
    model = fit(values[:3000], good[:3000], np.ones(3000))
    assert model[2][0] == (0, 2) and model[1].shape == (4, BINS) and model[3].shape[1:] == (BINS // COARSE, BINS // COARSE)
    assert ((score(values[3000:], model) > 0) == (good[3000:] == 1)).mean() > 0.95


def test_quality_of_held_out_documents(spark):
    read = lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{name}.parquet"))
    labels = read("labels").where("quality IS NOT NULL")
    held = quality_scores(read("documents"), labels).where("held_out").join(labels, "doc_id")
    rates = {r["quality"]: r["kept"] for r in held.groupBy("quality").agg(F.avg("predicted").alias("kept")).collect()}
    assert rates[1] >= 0.98 and rates[0] <= 0.05


def test_odd_documents_and_missing_labels(spark, odd):
    read = lambda name: spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
    extra = spark.createDataFrame([(None, "x"), (None, None), (-1, ""), (-1, "A " * 400_000)], "doc_id long, text string").withColumn("score", F.lit("clash"))
    docs = read("documents").unionByName(extra, allowMissingColumns=True)
    for labels in (read("labels"), read("labels").where("quality = 1"), read("labels").limit(0)):
        assert quality_scores(docs, labels).where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality_scores(docs.limit(0), read("labels")).count() == 0
