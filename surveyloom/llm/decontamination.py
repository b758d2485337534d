"""Find benchmark items inside a corpus.

A test item is short and the document that quotes it may be long, so their similarity is tiny; what counts is the part of
the item's word shingles that the document holds. Items are parted by size. Each keeps a MinHash sketch, its smallest
shingle hashes, and all sketches of a part lie below one bound: a document is searched for a part only with its hashes below that bound.
Documents that hold enough of a sketch are candidates, whose exact containment decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.ngram_join import FREQUENCY_BITS, shingle_frequencies
from surveyloom.llm.shingles import shingle_sets, slices, word_hashes
from surveyloom.llm.storage import new_folder, stored

WIDTH = 5            # words
CONTAINMENT = 0.8    # share of an item's shingles that a document must hold
SKETCH = 16          # hashes; an item with fewer shingles keeps them all
NEEDED = 4           # one in so many sketch hashes makes a candidate: a true one is missed with a chance below 1e-6


def find_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment, n_item_shingles): documents that hold at least 80 % of an item's five-word shingles.

    Words are compared without case (A-Z) and punctuation. An item with fewer than five words is found where a document has all of them in a row;
    items and documents without words, and rows with a null id, match nothing. Repeated rows count once; for an
    id with several texts, their shingles count together. Documents without a match have no row.
    """
    folder = new_folder(docs, "benchmark_items")
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id IS NOT NULL")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")

    def short_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.diff(word_hashes(part, True)[1]) for _, part in slices(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_pydict({"words": pa.array({int(n) for own in found for n in own if 0 < n < WIDTH}, pa.int32())})

    def shingles(batches: Iterator[pa.RecordBatch], known: np.ndarray | None, also: list[int]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for i, own in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1).to_pylist(), WIDTH, True, True, also)):
                if known is not None:
                    own = own[known[(own >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]]
                if len(own):
                    ids.append(np.full(len(own), i))
                    found.append(own.view(np.int64))
            yield pa.RecordBatch.from_pydict({"id": pa.array(np.concatenate(ids) if ids else [], pa.int64()),
                                              "shingle": pa.array(np.concatenate(found) if found else [], pa.int64())})

    schema = "id long, shingle long"
    parts = stored(items.mapInArrow(lambda b: shingles(b, None, []), schema).distinct().withColumnRenamed("id", "item_id"), f"{folder}/items")
    sizes = parts.groupBy("item_id").agg(F.count("*").alias("n_item_shingles"), F.slice(F.sort_array(F.collect_list("shingle")), 1, SKETCH).alias("sketch"))
    sizes = stored(sizes.withColumn("part", F.floor(F.log2("n_item_shingles")).cast("int")), f"{folder}/sizes")
    sketches = stored(sizes.select("item_id", "part", F.size("sketch").alias("kept"), F.explode("sketch").alias("shingle")), f"{folder}/sketches")
    bounds = {r["part"]: r["bound"] for r in sketches.groupBy("part").agg(F.max("shingle").alias("bound")).collect()}

    # Only shingles whose hash bucket occurs in some item leave the documents.
    known = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(items.select("text"), WIDTH, True) > 0)
    short = sorted(r["words"] for r in items.select("text").mapInArrow(short_lengths, "words int").distinct().collect())
    held = stored(docs.mapInArrow(lambda b: shingles(b, known.value, short), schema).withColumnRenamed("id", "doc_id"), f"{folder}/held")
    searched = F.array_compact(F.array(*(F.when(F.col("shingle") <= bound, F.lit(part)) for part, bound in sorted(bounds.items())))) if bounds else F.array().cast("array<int>")
    candidates = (held.distinct().withColumn("part", F.explode(searched)).join(sketches, ["part", "shingle"])
                  .groupBy("doc_id", "item_id").agg(F.count("*").alias("hits"), F.first("kept").alias("kept"))
                  .where(f"{NEEDED} * hits >= kept").select("doc_id", "item_id"))
    candidates = stored(candidates, f"{folder}/candidates")
    return (held.distinct().join(parts, "shingle").join(candidates, ["doc_id", "item_id"], "left_semi")
            .groupBy("doc_id", "item_id").agg(F.count("*").alias("hits")).join(sizes.drop("sketch", "part"), "item_id")
            .select("doc_id", "item_id", (F.col("hits") / F.col("n_item_shingles")).alias("containment"), "n_item_shingles")
            .where(F.col("containment") >= CONTAINMENT))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that quote a benchmark item."""
    return find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
