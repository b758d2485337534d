"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only some toxic texts are known and the rest of the corpus holds more of them, so unlabelled texts
are not taken as clean. The classifiers minimise the non-negative positive-unlabelled
risk: the loss of unlabelled texts as clean, less what toxic texts among them must
contribute given their share in the corpus, and never below zero.

Each classifier is trained by one Spark task on a bounded sample; scoring reads every
whole text where it is stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.grams import gram_slices
from surveyloom.llm.storage import in_fold

CLASSIFIERS = 3
TOXIC_SAMPLE = 1_500        # most confirmed toxic texts, shared by all classifiers
UNLABELLED_SAMPLE = 6_000   # most unlabelled texts, dealt out among them
FEATURES = 4_096
SHORT, LONG = 5, 7          # bytes of a gram anywhere, and of one that starts a word
REPEATS = 3                 # a gram so often in a text is a second feature
STEPS = 300
THRESHOLD = 0.3

_LONG, _OFTEN = np.uint64(1 << 56), np.uint64(1 << 63)


def _families(texts: list[str | None]) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Per slice of texts: all short grams, and the long grams that start a word, each with the bounds of its texts."""
    for (first, short, bounds), (_, long, long_bounds) in zip(gram_slices(texts, SHORT), gram_slices(texts, LONG)):
        starts = (long & np.uint64(255)) == 32
        kept = np.concatenate(([0], np.cumsum(starts)))
        yield first, [(short, bounds), (long[starts] | _LONG, kept[long_bounds])]


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (feature, text) pairs: grams that a text holds, and again with ``_OFTEN`` those that it repeats."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for first, families in _families(texts):
        for grams, bounds in families:
            of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[grams > 0] + first
            grams = grams[grams > 0]
            order = np.lexsort((of, grams))
            grams, of = grams[order], of[order]
            at = np.flatnonzero(np.concatenate((np.ones(min(1, len(of)), bool), (grams[1:] != grams[:-1]) | (of[1:] != of[:-1]))))
            often = at[np.diff(np.append(at, len(of))) >= REPEATS]
            found += [(grams[at], of[at]), (grams[often] | _OFTEN, of[often])]
    return tuple(np.concatenate(x) for x in zip(*found))


def fit(texts: list[str | None], toxic: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """(features, weights, bias) of a linear classifier; ``toxic`` marks the confirmed texts, the others are unlabelled.

    ``prior`` is the share of toxic texts in the corpus. The features are those that set toxic texts apart most.
    """
    grams, of = _features(texts)
    n, n_toxic = len(texts), int(toxic.sum())
    if not n_toxic or n_toxic == n or not len(grams):
        return np.zeros(0, np.uint64), np.zeros(0), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    names, place = np.unique(grams, return_inverse=True)
    in_toxic = np.bincount(place, toxic[of], len(names))
    in_other = np.bincount(place, ~toxic[of], len(names))
    p, q, both = in_toxic / n_toxic, in_other / (n - n_toxic), (in_toxic + in_other) / n
    lift = np.where((in_toxic >= 3) & (p > q), (p - q) / np.sqrt(both * (1 - both) * (1 / n_toxic + 1 / (n - n_toxic)) + 1e-12), 0)
    chosen = np.sort(np.argsort(-lift, kind="stable")[:FEATURES])
    chosen = chosen[lift[chosen] > 5]
    index = np.full(len(names), -1)
    index[chosen] = np.arange(len(chosen))
    feature, row = index[place], of
    feature, row = feature[feature >= 0], row[index[place] >= 0]

    weights = np.zeros(len(chosen) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    m1, m2 = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        z = weights[-1] + np.bincount(row, weights[feature], n)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        clean_risk = as_clean[~toxic].mean() - prior * as_clean[toxic].mean()
        slope = np.where(toxic, -prior * p / n_toxic, p / (n - n_toxic))
        if clean_risk >= 0:
            slope = slope + np.where(toxic, prior * (p - 1) / n_toxic, 0)
        else:  # it has fitted the sample too far: step back
            slope = -slope
        gradient = np.append(np.bincount(feature, slope[row], len(chosen)), slope.sum())
        gradient[:-1] += 1e-4 * weights[:-1]
        m1, m2 = 0.9 * m1 + 0.1 * gradient, 0.99 * m2 + 0.01 * gradient**2
        weights -= 0.05 * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.99**step)) + 1e-8)

    # The mean probability of unlabelled texts is the prior: small samples leave the bias off it.
    evidence = np.bincount(row, weights[feature], n)[~toxic]
    low, high = -30.0, 30.0
    for _ in range(50):
        middle = (low + high) / 2
        above = (1 / (1 + np.exp(-np.clip(middle + evidence, -30, 30)))).mean() > prior
        low, high = (low, middle) if above else (middle, high)
    return names[chosen], weights[:-1], low


def train(docs: DataFrame, confirmed: DataFrame, prior: float) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Classifiers from ``docs`` (doc_id, text) and the ids of confirmed toxic texts, which may include ids that ``docs`` lacks.

    At most ``TOXIC_SAMPLE`` and ``UNLABELLED_SAMPLE`` texts are used, those whose ids come first in a shuffled order.
    """
    order = F.xxhash64("doc_id")
    toxic = docs.select("doc_id").join(confirmed.select("doc_id"), "doc_id", "left_semi").distinct().orderBy(order, "doc_id").limit(TOXIC_SAMPLE)
    other = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(order, "doc_id").limit(UNLABELLED_SAMPLE)
    chosen = (other.select("doc_id", F.lit(False).alias("toxic"), F.array(F.pmod(order, F.lit(CLASSIFIERS))).alias("part"))
              .unionByName(toxic.select("doc_id", F.lit(True).alias("toxic"), F.sequence(F.lit(0).cast("long"), F.lit(CLASSIFIERS - 1).cast("long")).alias("part"))))
    # Broadcast: at most TOXIC_SAMPLE + UNLABELLED_SAMPLE ids.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("part", F.explode("part"))

    def fit_part(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("toxic", "ascending"), ("doc_id", "ascending")])
        grams, weights, bias = fit(rows["text"].to_pylist(), np.array(rows["toxic"].to_pylist(), bool), prior)
        return pa.table({"grams": pa.array([grams.view(np.int64)], pa.list_(pa.int64())),
                         "weights": pa.array([weights], pa.list_(pa.float64())), "bias": pa.array([bias], pa.float64())})

    models = sample.groupBy("part").applyInArrow(fit_part, "grams array<long>, weights array<double>, bias double").collect()
    return [(np.array(m["grams"], np.int64).view(np.uint64), np.array(m["weights"]), m["bias"]) for m in models]


def score_texts(texts: list[str | None], models: list) -> np.ndarray:
    """The mean probability over the classifiers that each whole text is toxic."""
    names = np.unique(np.concatenate([m[0] & ~_OFTEN for m in models]))
    weights = np.zeros((2, len(models), len(names)))  # of grams held, and more for those repeated
    for k, (grams, own, _) in enumerate(models):
        weights[(grams >> np.uint64(63)).astype(int), k, np.searchsorted(names, grams & ~_OFTEN)] = own
    spread = lambda g: (g * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    maybe = np.zeros(1 << 20, bool)
    maybe[spread(names)] = True
    z = np.tile([m[2] for m in models], (len(texts), 1)).astype(float)
    for first, families in _families(texts) if len(names) else ():
        for grams, bounds in families:
            at = np.flatnonzero(maybe[spread(grams)])
            feature = np.minimum(np.searchsorted(names, grams[at]), len(names) - 1)
            at, feature = at[names[feature] == grams[at]], feature[names[feature] == grams[at]]
            hits, times = np.unique((np.searchsorted(bounds, at, "right") - 1) * len(names) + feature, return_counts=True)
            of, feature = hits // len(names), hits % len(names)
            for k in range(len(models)):
                own = weights[0, k, feature] + np.where(times >= REPEATS, weights[1, k, feature], 0)
                z[first:first + len(bounds) - 1, k] += np.bincount(of, own, len(bounds) - 1)
    return (1 / (1 + np.exp(-np.clip(z, -30, 30)))).mean(axis=1)


def toxicity_of(docs: DataFrame, labels: DataFrame, held_out: int | None = 2, folds: int = 4) -> Column:
    """The toxicity score of the ``text`` column; see :func:`toxicity_scores`."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~in_fold(held_out, folds))
    prior = min(max(known.agg(F.avg("toxic")).first()[0] or 0.0, 0.001), 0.5)
    models = train(docs.where(~in_fold(held_out, folds)), known.where("toxic = 1"), prior)
    shared = docs.sparkSession.sparkContext.broadcast(models or [(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(list(texts), shared.value))

    return score(F.col("text").cast("string"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: int | None = 2, folds: int = 4) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    Classifiers learn from the texts that ``labels`` marks toxic = 1 and from
    unlabelled text, leaving out ids whose CRC-32 modulo ``folds`` is ``held_out``; the share of toxic labels there is the prior.
    Only the text decides a score (0 to 1). Null and empty texts get the score of a text without any evidence; a null id
    keeps its row. Without any toxic label every score is the prior. Repeated rows score alike.
    """
    scored = docs.select("doc_id", in_fold(held_out, folds).alias("held_out"), toxicity_of(docs, labels, held_out, folds).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the ``toxic`` labels of three quarters of the ids."""
    return toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
