"""Quality of texts by a generalised additive model with pairwise interactions.

A text is a few measures: how long it is, and how it uses capitals, symbols, lines and repetition, on the whole and in its worst passage.
Boosting visits one measure after another, again and again, and each time adds a shallow tree of that measure alone; the sum
of a measure's trees is a table with one value per bin. Pairs of measures with the most left to explain then get tables of their own.
A score is a sum of looked-up values, so each can be read and plotted.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.shingles import slices, word_hashes
from surveyloom.llm.storage import in_fold

SAMPLE = 10_000    # most labelled texts of each class that the model learns from
BINS = 32          # of a measure by itself
COARSE = 4         # bins of a measure that make one of a pair's
PAIRS = 6
ROUNDS = 150       # over all measures, and over all pairs
RATE = 0.15
PASSAGE = 16       # words
THRESHOLD = 0.3

# Those with "most" are of the passage that has most.
MEASURES = ("words", "bytes a word", "capitals", "capitals, most", "symbols", "symbols, most", "digits", "repeats", "repeats, most",
            "distinct words", "words without letters", "words without letters, most", "words a line")

_KIND = np.zeros(256, np.uint8)  # 1: small or other letter, 2: capital, 3: digit, 4: symbol; white space and common marks are 0
_KIND[33:128] = 4
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = 0
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = 3, 2, 1, 1


def measures(texts: list[str | None]) -> np.ndarray:
    """One row of ``MEASURES`` per whole text; all are 0 for a text without words."""
    out = np.zeros((len(texts), len(MEASURES)))
    for first, part in slices(texts):
        words, at = word_hashes(part, False)
        if not len(words):
            continue
        data = np.frombuffer(b" ".join([*part, b""]), np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
        n, some = np.diff(at), np.diff(at) > 0
        small, capital, digit, symbol = (np.add.reduceat(_KIND[data] == k, starts, dtype=np.int64) for k in (1, 2, 3, 4))
        size = np.add.reduceat(~space, starts, dtype=np.int64)
        of = np.repeat(np.arange(len(part)), n)
        again = np.concatenate(([False], (words[1:] == words[:-1]) & (of[1:] == of[:-1]))).astype(np.int64)
        bare = (small + capital == 0).astype(np.int64)
        sorted_ = np.sort((of.astype(np.uint64) << np.uint64(43)) | (words >> np.uint64(21)))  # a slice has fewer than 2 ** 21 texts
        new = np.concatenate(([True], sorted_[1:] != sorted_[:-1]))
        lines = np.concatenate(([0], np.cumsum(data == 10)))[np.cumsum([len(t) + 1 for t in part])]
        lines = np.diff(np.concatenate(([0], lines))) + 1

        whole = at[:-1][some]
        passages = np.concatenate([np.arange(a, b, PASSAGE) for a, b in zip(at[:-1], at[1:])])
        owner = np.searchsorted(passages, whole)
        total = lambda x: np.add.reduceat(x, whole)

        def most(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return np.maximum.reduceat(np.add.reduceat(x, passages) / np.maximum(np.add.reduceat(y, passages), PASSAGE // 2), owner)

        one, letters = np.ones_like(size), small + capital
        out[first:first + len(part)][some] = np.stack([
            np.log2(1 + n[some]), total(size) / n[some], total(capital) / np.maximum(total(letters), 1), most(capital, letters),
            total(symbol) / total(size), most(symbol, size), total(digit) / total(size), total(again) / n[some], most(again, one),
            np.add.reduceat(new.astype(np.int64), whole) / n[some], total(bare) / n[some], most(bare, one), np.log2(n[some] / lines[some])], axis=1)
    return out


def _binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(own, column, "right") for own, column in zip(edges, values.T)])


def _best_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, float]:
    """The tree with one cut along each axis of the given cells that lowers the loss most, as a value per cell, and by how much it does."""
    rows, columns = slope.shape
    corners = []
    for x in (slope, curve):
        sums = np.zeros((rows + 1, columns + 1))
        sums[1:, 1:] = x.cumsum(0).cumsum(1)
        low, up, left, all_ = sums[:-1, :-1], sums[-1:, :-1], sums[:-1, -1:], sums[-1, -1]
        corners.append(np.stack([low, left - low, up - low, all_ - left - up + low]))
    leaf = -corners[0] / (corners[1] + 1.0)
    gain = -(leaf * corners[0]).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    tree = np.empty((rows, columns))
    tree[:i, :j], tree[:i, j:], tree[i:, :j], tree[i:, j:] = leaf[:, i, j]
    return tree, float(gain[i, j])


def fit(values: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, list[tuple[int, int]], np.ndarray, float]:
    """(bin edges, a table per measure, pairs, a table per pair, start) of the log-odds that a text is good."""
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in values.T]
    bins, side = _binned(values, edges), BINS // COARSE
    share = np.clip(np.average(good, weights=weights), 0.001, 0.999)
    start = float(np.log(share / (1 - share)))
    z = np.full(len(good), start)

    def cells(place: np.ndarray, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-z))
        return tuple(np.bincount(place, weights * x, shape[0] * shape[1]).reshape(shape) for x in (p - good, p * (1 - p)))

    def boost(places: list[np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        tables = np.zeros((len(places), *shape))
        for _ in range(ROUNDS):
            for k, place in enumerate(places):
                tree = RATE * _best_tree(*cells(place, shape))[0]
                tables[k] += tree
                z[:] += tree.ravel()[place]
        return tables

    alone = boost(list(bins), (BINS, 1))[:, :, 0]
    places = {(i, j): bins[i] // COARSE * side + bins[j] // COARSE for i, j in combinations(range(len(bins)), 2)}
    left = {pair: _best_tree(*cells(place, (side, side)))[1] for pair, place in places.items()}
    pairs = sorted(left, key=left.get, reverse=True)[:PAIRS]
    return edges, alone, pairs, boost([places[pair] for pair in pairs], (side, side)), start


def score(values: np.ndarray, model: tuple) -> np.ndarray:
    """The log-odds that texts with these measures are good."""
    edges, alone, pairs, together, start = model
    bins = _binned(values, edges)
    return (start + sum(table[own] for table, own in zip(alone, bins))
            + sum(table[bins[i] // COARSE, bins[j] // COARSE] for table, (i, j) in zip(together, pairs)))


def learn(docs: DataFrame, labels: DataFrame) -> tuple | None:
    """The model for ``docs`` (doc_id, text) whose ids ``labels`` (doc_id, quality) marks 1 or 0, or None without any.

    At most ``SAMPLE`` texts of each class are used, those whose ids come first in a shuffled order, weighted to the class's share of the labels.
    An id with both labels counts as 0.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    known = docs.select("doc_id").distinct().join(known, "doc_id")
    count = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    if not count:
        return None
    first = lambda good: known.where(F.col("good") == good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(list(measures(list(texts))))

    # Broadcast: at most 2 * SAMPLE ids.
    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(first(1).unionByName(first(0))), "doc_id")
    rows = sorted(chosen.select("doc_id", "good", measure("text").alias("measures")).collect())
    good = np.array([r["good"] for r in rows], float)
    return fit(np.array([r["measures"] for r in rows]), good, np.where(good == 1, count.get(1, 0) / max(good.sum(), 1), count.get(0, 0) / max((1 - good).sum(), 1)))


def quality_of(docs: DataFrame, labels: DataFrame, held_out: int | None = 0, folds: int = 5) -> Column:
    """The quality score of the ``text`` column; see :func:`quality_scores`."""
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs.where(~in_fold(held_out, folds)), labels))

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        if shared.value is None:
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(1 / (1 + np.exp(-score(measures(list(texts)), shared.value))))

    return judge(F.col("text").cast("string"))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: int | None = 0, folds: int = 5) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``; ``predicted`` is 1 for good texts.

    The model learns from ``labels``, leaving out ids whose CRC-32 modulo ``folds`` is ``held_out``; only the text decides a score (0 to 1). Null and
    empty texts score as texts without words. A null id keeps its row. Without any label every score is 0.5. Repeated rows score alike.
    """
    scored = docs.select("doc_id", in_fold(held_out, folds).alias("held_out"), quality_of(docs, labels, held_out, folds).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the ``quality`` labels of four fifths of the ids."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
