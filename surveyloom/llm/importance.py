"""Draw the documents that look most like a target collection.

Texts are bags of hashed word n-grams. A bucket's gain is the logarithm of how much more often the target uses it than
the corpus does, a document's weight the mean gain of its n-grams. Gumbel noise from a hash of the id is added to
the weights and the highest sums are drawn, which samples without replacement in proportion to the exponentials of the weights.

Words are split, encoded and looked up by Arrow's kernels on slices of texts, so memory doesn't grow with a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.storage import new_folder, numbered, stored

BUCKETS = 10_000
SLICE_BYTES = 4 << 20
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII but digits and small letters


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Parts of ``texts`` of about ``SLICE_BYTES``; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_BYTES, "right")))
        yield texts.slice(first, last - first)
        first = last


def ngram_buckets(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``longest``: the buckets of all runs of n words, and the bounds of each text's runs among them."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=_BETWEEN_WORDS)
    coded = pc.dictionary_encode(pc.list_flatten(split))
    words = [w.encode() for w in coded.dictionary.to_pylist()]
    codes = coded.indices.to_numpy()
    # A separator at the start or end of a text leaves an empty string there.
    filled = np.array([len(w) > 0 for w in words], bool)[codes]
    bounds = np.concatenate(([0], np.cumsum(filled)))[split.offsets.to_numpy() - split.offsets[0].as_py()]
    codes = codes[filled].astype(np.int64)
    sums = np.array([crc32(w) for w in words], np.int64)
    runs = codes
    yield sums[runs] % BUCKETS, bounds
    last_of = np.repeat(bounds[1:], np.diff(bounds))  # for each word, where its text ends
    for n in range(2, longest + 1):
        # A run is the one before it by a word, with the next word added; each distinct pair is hashed once.
        starts = np.flatnonzero(np.arange(len(codes)) + n <= last_of)
        at = starts if n == 2 else np.searchsorted(before, starts)
        pairs, runs = np.unique(runs[at] * len(words) + codes[starts + n - 1], return_inverse=True)
        sums = np.array([crc32(b" " + words[pair % len(words)], int(sums[pair // len(words)])) for pair in pairs.tolist()], np.int64)
        before = starts
        yield sums[runs] % BUCKETS, np.searchsorted(starts, bounds)


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How often each bucket occurs in the ``text`` column. The driver gets ``BUCKETS`` numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in _slices(batch.column(0)):
                for buckets, _ in ngram_buckets(part, longest):
                    found += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(held, pa.int64()), "n": pa.array(found[held], pa.int64())})

    counts = np.zeros(BUCKETS)
    for row in texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def draw_alike(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``; ``rank`` counts the drawn ones from 1 and is null for the others.

    ``percent`` % of the documents with ``least_words`` words or more are drawn, rounded down, those with the highest scores; of equal scores that with the
    smaller ``doc_id`` comes first. ``target`` has a ``text`` column. Gains, weights and noise are in thousandths, rounded down. A null or empty
    text has no features, weight 0 and is never drawn. Repeated rows score alike and have ranks of their own; rows without an id
    share the noise of an empty one and come first among equals. Without target texts, common words weigh less than rare ones.
    """
    folder = new_folder(docs, "importance")
    s, t = bucket_counts(docs, longest), bucket_counts(target, longest)
    gains = np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, sums = [], [], []
            for part in _slices(batch.column(1)):
                found = list(ngram_buckets(part, longest))
                words.append(np.diff(found[0][1]))
                features.append(sum(np.diff(bounds) for _, bounds in found))
                sums.append(sum(np.diff(np.concatenate(([0], np.cumsum(shared.value[buckets])))[bounds]) for buckets, bounds in found))
            n, total = (np.concatenate(x or [np.zeros(0, np.int64)]) for x in (features, sums))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_words": pa.array(np.concatenate(words or [n]), pa.int64()),
                                              "n_features": pa.array(n, pa.int64()), "weight": pa.array(total // np.maximum(n, 1), pa.int64())})

    weighed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(chance, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), f"{folder}/scored")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(long_enough).count() // 100
    ranked = numbered(scored, [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc()], folder)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the ``benchmark`` texts."""
    return draw_alike(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
