"""Similarity join on word n-grams: which texts are linked by a high Jaccard similarity of their shingles.

A text's shingles are put in one order for the whole corpus, rare ones first.
Two texts that are similar enough must share a shingle among the first few of
each, its *prefix*, and must share ``m`` of them once both prefixes are made ``m - 1``
longer. Every text picks the ``m`` with the lowest estimated cost of its candidates, so texts
made of common passages need more shared shingles before they are compared, and
texts with rare ones stay cheap. The filter never loses a link.

Large groups of copies are never compared in pairs. Equal texts are one entry. Every text is
first compared with the most typical text of each shared prefix shingle, its hubs, which
ties most groups of near copies together. Texts near the same hub that it does not link are then
looked up by their differences from it (see ``differences``), and only texts of
different hubs and groups by their prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyloom.llm.components import connected_components
from surveyloom.llm.shingles import mix, shingle_sets
from surveyloom.llm.storage import new_folder, stored, with_keys

FREQUENCY_BITS = 20   # the frequency table has 2**20 counters, 8 MB, whatever the corpus
_TABLE_PARTS = 64
MOST_SHARED = 4       # the most shared prefix shingles that a text may ask for
COMPARE_COST = 50.0   # cost of comparing two texts, in candidate rows
NEAR = 20             # a text this many % below the threshold is still "near" a hub


def shingle_frequencies(docs: DataFrame, width: int, normalise: bool) -> np.ndarray:
    """How many texts hold the shingles of each hash bucket, counted over all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for own in shingle_sets(batch.column(0).to_pylist(), width, normalise, True):
                np.add.at(table, (own >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), 1)
        if table.any():
            yield pa.RecordBatch.from_pydict({"part": np.arange(_TABLE_PARTS), "counts": pa.array(
                [p.tobytes() for p in np.split(table, _TABLE_PARTS)], pa.binary())})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << FREQUENCY_BITS) // _TABLE_PARTS, np.int64)
        for batch in batches:
            for part in batch.column("counts").to_pylist():
                total += np.frombuffer(part, np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int64()), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part long, counts binary"
    table = np.zeros((_TABLE_PARTS, (1 << FREQUENCY_BITS) // _TABLE_PARTS), np.int64)
    for row in docs.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect():
        table[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return table.reshape(-1)


def prefix_of(own: np.ndarray, frequency: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int, float]:
    """The prefix of a text's shingles, how many of it a partner must share, and how common the text is."""
    found = frequency[(own >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
    first = len(own) - (-(-percent * len(own) // 100)) + 1
    order = np.argsort((np.minimum(found, (1 << 24) - 1).astype(np.uint64) << np.uint64(40)) | (mix(own) >> np.uint64(24)))
    longest = min(len(own), first + MOST_SHARED - 1)
    rows = np.cumsum(np.maximum(found[order[:longest]] - usual, 1.0))[first - 1:]
    shared = np.arange(1, len(rows) + 1)
    best = int(np.argmin(rows * (1 + COMPARE_COST / shared**2)))
    return own[order[:first + best]], best + 1, float(np.log(found + 1.0).mean())


def _entries(batches: Iterator[pa.RecordBatch], width: int, normalise: bool, percent: int, frequency) -> Iterator[pa.RecordBatch]:
    table = frequency.value
    usual = float(table.mean()) + 3 * float(table.mean()) ** 0.5
    for batch in batches:
        sizes, digests, shared, common, prefixes = [], [], [], [], []
        for own in shingle_sets(batch.column(1).to_pylist(), width, normalise, True):
            prefix, m, typical = prefix_of(own, table, usual, percent) if len(own) else (own, 0, 0.0)
            sizes.append(len(own))
            digests.append(blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
            shared.append(m)
            common.append(typical)
            prefixes.append(prefix.view(np.int64))
        ends = np.cumsum([0, *map(len, prefixes)])
        values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(shared, pa.int32()),
             pa.array(common, pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
            names=["doc_id", "n_shingles", "digest", "shared", "common", "prefix"])


def _sets(texts: list[list[str]], width: int, normalise: bool) -> dict[str, np.ndarray]:
    """The shingles of each distinct text of a batch."""
    distinct = {text: None for column in texts for text in column}
    return dict(zip(distinct, shingle_sets(distinct, width, normalise, True)))


def _overlap(p: np.ndarray, q: np.ndarray) -> int:
    both = np.concatenate((p, q))
    both.sort()
    return int((both[1:] == both[:-1]).sum())


def _linked(batches: Iterator[pa.RecordBatch], width: int, normalise: bool, percent: int) -> Iterator[pa.RecordBatch]:
    """Of the candidates (a, b, text_a, text_b), the pairs whose shingles are similar enough."""
    for batch in batches:
        left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        sets = _sets([left, right], width, normalise)
        same = [(_overlap(sets[x], sets[y]), len(sets[x]) + len(sets[y])) for x, y in zip(left, right)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(
            pa.array([n > 0 and 100 * n >= percent * (total - n) for n, total in same], pa.bool_()))


def differences(own: np.ndarray, hub: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles by which a text must be found among the texts near the same hub, and how many of them
    find it when both texts lack a link to the hub.

    Let a text that is not linked to a hub link to another text. Both then differ from the
    hub in some of the same shingles, in more the further they are from it (as the symmetric
    difference obeys the triangle inequality). So some of the first differences of each suffice to find the pair.
    Shingles that the hub lacks come first; they are the rarer ones.
    """
    added, removed = np.setdiff1d(own, hub, True), np.setdiff1d(hub, own, True)
    ordered = np.concatenate((np.sort(mix(added)), np.sort(mix(removed))))
    far, near = 100 + percent, 100 - percent
    half = len(ordered) - (far * len(ordered) - near * (len(own) - len(hub))) // (2 * far)
    beyond = far * len(ordered) - near * (len(own) + len(hub))
    return ordered[:len(ordered) + 1 - -(-beyond // (2 * far)) if beyond > 0 else half], half


def _beside_hub(batches: Iterator[pa.RecordBatch], width: int, normalise: bool, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare (hub, id, text_hub, text_id): similarity, link, and the differences of texts near their hub."""
    for batch in batches:
        hubs, others = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        sets = _sets([hubs, others], width, normalise)
        out = {"similarity": [], "linked": [], "differences": [], "half": []}
        for x, y in zip(hubs, others):
            hub, own = sets[x], sets[y]
            same = _overlap(hub, own)
            union = len(hub) + len(own) - same
            found, half = differences(own, hub, percent) if 100 * same >= (percent - NEAR) * union else (None, 0)
            out["similarity"].append(same / max(union, 1))
            out["linked"].append(same > 0 and 100 * same >= percent * union)
            out["differences"].append(None if found is None else found.view(np.int64))
            out["half"].append(half)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(out["similarity"], pa.float64()), pa.array(out["linked"], pa.bool_()),
             pa.array(out["differences"], pa.list_(pa.int64())), pa.array(out["half"], pa.int32())],
            names=["hub", "id", *out])


def _with_texts(pairs: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """``pairs`` of two id columns, with both texts; only texts of these ids are shuffled."""
    a, b = pairs.columns
    pairs = stored(pairs, f"{folder}/pairs")
    ids = stored(pairs.select(F.col(a).alias("doc_id")).union(pairs.select(b)).distinct(), f"{folder}/ids")
    texts = with_keys(docs, ids, "doc_id")
    return (pairs.join(texts.select(F.col("doc_id").alias(a), F.col("text").alias("text_a")), a)
            .join(texts.select(F.col("doc_id").alias(b), F.col("text").alias("text_b")), b).select(a, b, "text_a", "text_b"))


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80, normalise: bool = False,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` with an id.

    Two texts link when their distinct shingles of ``width`` words have a Jaccard similarity of
    ``percent`` % or more; ``component_id`` is the smallest id reachable by
    links, the text's own included. The result has groups only, neither the linked pairs nor the number of links of a text: texts
    already known to be in one group are not compared. A text with fewer words is one shingle; a null text or one without words
    has none and links with nothing. Words are lower-cased (A-Z) runs between ASCII white
    space; ``normalise`` also splits them at punctuation. Rows without an id are left out. Repeated rows
    stay, in one component; an id with several texts joins their components. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).where("doc_id IS NOT NULL")
    folder = new_folder(docs, "similar_texts")
    rule = {"width": width, "normalise": normalise, "percent": percent}
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs.select("text"), width, normalise))
    entries = stored(docs.mapInArrow(partial(_entries, frequency=frequency, **rule),
                                     "doc_id long, n_shingles long, digest binary, shared int, common double, prefix array<long>"), f"{folder}/entries")

    # One entry for all equal sets: the one with the smallest id.
    filled = entries.where("n_shingles > 0")
    first = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("first_id")), f"{folder}/first")
    members = stored(filled.select("doc_id", "n_shingles", "digest").join(first, "digest").drop("digest"), f"{folder}/members")
    prefixes = (filled.join(first.select(F.col("first_id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
                .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "shared",
                        (F.col("common") + F.xxhash64("doc_id") / F.lit(2.0**83)).alias("common"), "prefix"))
    tokens = prefixes.withColumn("token", F.explode("prefix")).drop("prefix")

    # Each text beside the most typical text of each of its prefix shingles, its hubs.
    # They are written first, so that the disk holds one shuffle of the tokens at a time.
    hubs = stored(tokens.groupBy("token").agg(F.count("*").alias("rows"), F.max_by("id", "common").alias("hub"), F.max_by("n", "common").alias("hub_n"))
                  .where("rows > 1").drop("rows"), f"{folder}/shared_tokens")
    # Sharing half as much as a link needs is enough here; what this leaves out is found below.
    pairs = (tokens.join(hubs, "token").where(f"id <> hub AND 100 * least(n, hub_n) >= {percent - NEAR} * greatest(n, hub_n)")
             .groupBy("hub", "id").agg(F.count("*").alias("hits"), F.first("shared").alias("shared")).where("2 * hits >= shared").select("hub", "id"))
    beside = stored(_with_texts(pairs, docs, f"{folder}/hubs").mapInArrow(
        partial(_beside_hub, **rule), "hub long, id long, similarity double, linked boolean, differences array<long>, half int"), f"{folder}/beside")
    links = beside.where("linked").select(F.col("hub").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links, f"{folder}/hub_groups")

    # Texts near the same hub can only link if they share differences from it.
    # Each counts for the hub with the most texts near it, so that a large group has one hub.
    found = beside.where("differences IS NOT NULL")
    popular = stored(found.groupBy("hub").agg(F.count("*").alias("texts")), f"{folder}/popular")
    best = found.join(popular, "hub").groupBy("id").agg(F.max_by("hub", F.struct("texts", "similarity", "hub")).alias("hub"))
    near = stored(beside.join(best, ["id", "hub"]).select("id", "hub", "linked", "half", "differences"), f"{folder}/near")
    changed = near.select("id", "hub", "linked", "half", F.posexplode("differences").alias("place", "token"))
    apart = changed.where("NOT linked").select("hub", "token", F.col("id").alias("a"), (F.col("place") < F.col("half")).alias("early"))
    either = changed.where("place < half").select("hub", "token", F.col("id").alias("b"), F.col("linked").alias("b_linked"))
    within = (apart.join(either, ["hub", "token"]).where("a <> b AND (b_linked OR early AND a < b)").select("a", "b").distinct())

    # All other texts that share enough of their prefixes and are still in different groups.
    grouped = (prefixes.drop("common").join(groups, "id", "left").join(near.select("id", "hub"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")).withColumn("hub", F.coalesce("hub", "id"))
               .withColumn("token", F.explode("prefix")).drop("prefix"))
    mixed = grouped.groupBy("token").agg(F.min("component").alias("c1"), F.max("component").alias("c2"), F.min("hub").alias("h1"), F.max("hub").alias("h2"))
    mixed = stored(mixed.where("c1 < c2 AND h1 < h2").select("token"), f"{folder}/mixed")
    rest = stored(grouped.join(mixed, "token", "left_semi"), f"{folder}/rest")
    sides = stored(rest.groupBy("token", "hub").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"), F.max("n").alias("most")), f"{folder}/sides")
    one, two = (sides.select("token", *(F.col(c).alias(f"{c}_{s}") for c in ("hub", "low", "high", "least", "most"))) for s in "ab")
    crossed = (one.join(two, "token").where(f"hub_a < hub_b AND NOT (low_a = high_b AND high_a = low_b) AND 100 * most_a >= {percent} * least_b "
                                            f"AND 100 * most_b >= {percent} * least_a").select("token", "hub_a", "hub_b"))
    left, right = (rest.select("token", *(F.col(c).alias(f"{c}_{s}") for c in ("hub", "id", "n", "shared", "component"))) for s in "ab")
    across = (crossed.join(left, ["token", "hub_a"]).join(right, ["token", "hub_b"])
              .where(f"component_a <> component_b AND 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
              .groupBy(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
              .agg(F.count("*").alias("hits"), F.min(F.least("shared_a", "shared_b")).alias("needed")).where("hits >= needed").select("a", "b"))
    more = stored(_with_texts(within.unionByName(across), docs, f"{folder}/pairs").mapInArrow(partial(_linked, **rule), "a long, b long"), f"{folder}/links")

    # An id with several texts ties their entries.
    tied = members.groupBy("doc_id").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b")).where("a <> b").select("a", "b")
    groups = connected_components(links.unionByName(more).unionByName(tied), f"{folder}/groups")
    found = (members.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))
    return found.unionByName(entries.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def near_identical_documents(spark, folder: str) -> DataFrame:
    """Documents whose distinct three-word shingles are 90 % alike or more, with their group."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)
