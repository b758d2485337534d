"""The languages of a text, as a mixture.

A language is the frequency of hashed byte 4-grams in its texts. A text is cut into short
segments; expectation-maximisation finds the share of each language that best explains
them. More than one language is accepted only if the likelihood gains more than
each added language costs.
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

GRAM = 4
BUCKETS = 1 << 16
PIECES = 16        # of a language's table, each added up by a task of its own
SEGMENT = 48       # grams, about eight words
ROUNDS = 15        # of expectation-maximisation
UNSEEN = 0.05      # share of a language's grams that its examples are taken to lack, however many they are
PENALTY = 6.0      # log-likelihood that each further language must add, besides its share of log(segments)
UNKNOWN = "und"


def _buckets(grams: np.ndarray) -> np.ndarray:
    """Hash buckets; 0 is kept for grams of spaces."""
    return np.where(grams == 0, 0, 1 + ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(BUCKETS - 1)).astype(np.int64)


def learn_languages(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and the log-probability of each gram in each, from all rows of ``examples`` (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in sorted(set(langs)):
                table = found.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for _, grams, _ in gram_slices([t for t, own in zip(texts, langs) if own == lang], GRAM):
                    table += np.bincount(_buckets(grams), minlength=BUCKETS)
        for lang, table in found.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * PIECES, pa.string()), "piece": pa.array(range(PIECES), pa.int32()),
                                              "counts": pa.array([own.tobytes() for own in np.split(table, PIECES)], pa.binary())})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS // PIECES, np.int64)
        for batch in batches:
            for part in batch.column("counts").to_pylist():
                total += np.frombuffer(part, np.int64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([key[0].as_py()], pa.string()), "piece": pa.array([key[1].as_py()], pa.int32()),
                                          "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "lang string, piece int, counts binary"
    rows = sorted(examples.select("lang", "text").mapInArrow(count, schema).groupBy("lang", "piece").applyInArrow(add, schema).collect())
    if not rows:
        return [], np.zeros((0, BUCKETS), np.float32)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows]).reshape(-1, BUCKETS) + 1e-9
    counts[:, 0] = 0
    logs = np.log((1 - UNSEEN) * counts / counts.sum(axis=1, keepdims=True) + UNSEEN / (BUCKETS - 1))
    logs[:, 0] = 0
    return [r["lang"] for r in rows[::PIECES]], logs.astype(np.float32)


def _shares(fits: np.ndarray, bounds: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood of the mixture, from the segments' fits."""
    sizes = np.diff(bounds)
    top = fits.max(axis=1, keepdims=True)
    likely = np.exp(fits - top)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        parts = likely * np.repeat(shares, sizes, axis=0)
        parts /= parts.sum(axis=1, keepdims=True) + 1e-300
        shares = np.add.reduceat(parts, bounds[:-1]) / sizes[:, None]
    total = np.log((likely * np.repeat(shares, sizes, axis=0)).sum(axis=1) + 1e-300) + top[:, 0]
    return shares, np.add.reduceat(total, bounds[:-1])


def _mixtures(fits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shares of the language set with the highest penalised likelihood for each text."""
    texts, languages = len(bounds) - 1, fits.shape[1]
    alone = np.add.reduceat(fits, bounds[:-1])
    shares = np.zeros((texts, languages))
    shares[np.arange(texts), alone.argmax(axis=1)] = 1
    cost = PENALTY + np.log(np.diff(bounds))
    best = alone.max(axis=1)
    full, reached = _shares(fits, bounds, np.ones((texts, languages)))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1, kind="stable")
    for k in range(2, languages + 1):
        # No set of k languages explains a text better than all languages do.
        open_ = np.flatnonzero(reached - (k - 1) * cost > best)
        if not len(open_):
            break
        rows = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in open_])
        own = np.concatenate(([0], np.cumsum(np.diff(bounds)[open_])))
        some, value = _shares(fits[rows], own, (rank[open_] < k).astype(float))
        value = value - (k - 1) * cost[open_]
        better = value > best[open_]
        shares[open_[better]] = some[better]
        best[open_[better]] = value[better]
    return shares


def identify(texts: list[str | None], names: list[str], logs: np.ndarray) -> list[tuple[str, float, list[str], float]]:
    """(main language, score, all languages by share, fit) of each whole text.

    The fit is the mean log-probability of the text's grams in its likeliest language, less what a text of that language has on average.
    """
    out: list = [(UNKNOWN, 0.0, [], None)] * len(texts)
    if not names:
        return out
    usual = np.array([(np.exp(own[1:]) * own[1:]).sum() for own in logs])
    for first, grams, bounds in gram_slices(texts, GRAM):
        cells = _buckets(grams)
        count = -(-np.diff(bounds) // SEGMENT)
        starts = np.concatenate([np.arange(a, a + n * SEGMENT, SEGMENT) for a, n in zip(bounds, count)])
        # Neighbouring grams overlap, so their evidence counts once.
        fits = np.stack([np.add.reduceat(own[cells], starts) for own in logs], axis=1).astype(float) / GRAM
        ends = np.concatenate(([0], np.cumsum(count)))
        shares, alone = _mixtures(fits, ends), np.add.reduceat(fits, ends[:-1])
        chance = np.exp(alone - alone.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        letters = np.add.reduceat((grams > 0).astype(int), bounds[:-1])
        fit = (alone * GRAM / np.maximum(letters, 1)[:, None] - usual).max(axis=1)
        for i, own in enumerate(shares):
            if any(map(str.isalpha, texts[first + i] or "")):
                order = np.argsort(-own, kind="stable")
                main = int(order[0])
                single = own[main] >= 1
                out[first + i] = (names[main], float(chance[i, main] if single else own[main]), [names[k] for k in order if own[k] >= 0.01], float(fit[i]))
    return out


def language_of(docs: DataFrame, held_out: int | None = 0, folds: int = 5) -> Column:
    """The language of the ``text`` column as a struct (lang_pred, score, languages, fit); see :func:`document_languages`."""
    examples = docs.where("lang IS NOT NULL AND text IS NOT NULL").where(~in_fold(held_out, folds))
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(examples))

    @F.pandas_udf("lang_pred string, score double, languages array<string>, fit double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(identify(list(texts), *shared.value), columns=["lang_pred", "score", "languages", "fit"])

    return predict(F.col("text").cast("string"))


def document_languages(docs: DataFrame, held_out: int | None = 0, folds: int = 5) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, languages, fit) for every row of ``docs``.

    Languages are learnt from all texts with a ``lang``, leaving out ids whose
    CRC-32 modulo ``folds`` is ``held_out``; a prediction uses the text alone. ``languages`` lists the languages with 1 % of the text or more,
    ``lang_pred`` has the largest share. ``score`` is that share, or the probability of the only language. ``fit`` is about 0 for ordinary text and far
    below for text in none of the languages, and hardly depends on the number of documents. A null text, or one
    without a letter, is ``und`` with score 0 and no languages, as is every text if no language is known.
    """
    found = docs.select("doc_id", in_fold(held_out, folds).alias("held_out"), language_of(docs, held_out, folds).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the ``lang`` of four fifths of the ids."""
    return document_languages(spark.read.parquet(f"{folder}/documents.parquet"))
