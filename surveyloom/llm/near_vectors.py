"""Groups of nearly equal embeddings, found with one small-world graph per shard.

Vectors are compared only under the same label. Equal vectors are one entry. The entries of a label are dealt out to shards of bounded size, each with
its own graph, and every entry is searched in every shard of its label. A sample of the queries is audited against all vectors of the
shard; the beam is widened until the audit finds the wanted share of links. Every link is confirmed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.components import connected_components
from surveyloom.llm.hnsw import Graph
from surveyloom.llm.storage import new_folder, stored

COSINE = 0.93
SHARD = 8_192       # vectors, on average at most
QUERIES = 512       # searched at once
BEAM = 32
AUDITED = 64        # queries per pair of shards
RECALL = 0.99       # of the audited queries' links
_SLACK = 1e-5       # of single precision


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _pairs(graph: Graph, queries: np.ndarray, beam: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) pairs at or above ``cosine``. A beam full of links is widened; past a quarter of the graph, all nodes are compared."""
    found, rows = [], np.arange(len(queries))
    while len(rows) and beam * 4 < len(graph.vectors):
        ids, scores = graph.search(queries[rows], beam)
        full = scores[:, -1] >= cosine - _SLACK
        query, place = np.nonzero((scores >= cosine - _SLACK) & ~full[:, None])
        found.append((rows[query], ids[query, place]))
        rows, beam = rows[full], beam * 4
    if len(rows):
        query, node = np.nonzero(queries[rows].astype(np.float32) @ graph.vectors[:-1].T >= cosine - _SLACK)
        found.append((rows[query], node))
    return tuple(np.concatenate(x) for x in zip(*found))


def links_between(nodes: np.ndarray, queries: np.ndarray, cosine: float, graph: Graph | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, node) pairs with a cosine of at least ``cosine``, a batch of queries at a time. ``graph`` is that of the nodes, if it exists already."""
    graph = graph or Graph(nodes)
    beam, audited = BEAM, np.random.default_rng(0).permutation(len(queries))[:AUDITED]
    true = int((queries[audited] @ nodes.T >= cosine).sum())
    while beam * 4 < len(nodes) and len(_pairs(graph, queries[audited], beam, cosine)[0]) < RECALL * true:
        beam *= 2
    for at in range(0, len(queries), QUERIES):
        query, node = _pairs(graph, queries[at:at + QUERIES], beam, cosine)
        exact = np.concatenate([np.einsum("ij,ij->i", queries[at + query[k:k + 65536]], nodes[node[k:k + 65536]]) for k in range(0, len(query), 65536)] or [np.zeros(0)])
        yield at + query[exact >= cosine], node[exact >= cosine]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked entries the smallest of their labels, in place."""
    while True:
        low = np.minimum(labels[a], labels[b])
        if (labels[a] == low).all() and (labels[b] == low).all():
            return
        for end in (a, b):
            np.minimum.at(labels, labels[end], low)
            np.minimum.at(labels, end, low)
        labels[:] = labels[labels]


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label) with an id.

    Two vectors of one label and length link if their cosine is ``cosine`` or more. ``n_links`` counts the other rows linked directly, ``component_id``
    is the smallest id reachable by links, the row's own included; ``kept`` marks that row. A null label, and a vector that is null, empty, zero
    or has null or non-finite components, link with nothing. Repeated rows count as rows; other columns are ignored.
    """
    folder = new_folder(vectors, "near_vectors")
    vectors = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    infinite = F.lit(float("inf"))
    usable = (F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
              & F.exists("vector", lambda x: x != 0))
    vectors = vectors.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
        "key", F.struct(F.xxhash64("label", "vector"), F.xxhash64(F.reverse("vector"), "label")))
    good = vectors.where("usable")
    firsts = stored(good.groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), f"{folder}/firsts")
    entries = (good.join(firsts.withColumnRenamed("first_id", "vec_id"), ["key", "vec_id"]).drop("key", "usable").dropDuplicates(["vec_id", "vector"])
               .withColumn("length", F.size("vector")))
    sizes = stored(entries.groupBy("label", "length").agg(F.ceil(F.count("*") / SHARD).alias("shards")), f"{folder}/sizes")
    dealt = entries.join(sizes, ["label", "length"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")))
    shards = int(sizes.agg(F.sum("shards")).first()[0] or 1)

    def pack(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("vec_id")
        values = rows["vector"].combine_chunks().flatten().to_numpy()
        yield pa.RecordBatch.from_pydict({"label": pa.array([str(key[0].as_py())]), "length": pa.array([key[1].as_py()], pa.int32()), "shard": pa.array([key[2].as_py()], pa.int64()),
                                          "ids": pa.array([rows["vec_id"].to_numpy().tobytes()], pa.binary()), "copies": pa.array([rows["copies"].to_numpy().tobytes()], pa.binary()),
                                          "vectors": pa.array([_unit(values.reshape(len(rows), -1)).tobytes()], pa.binary())})

    packed = stored(dealt.select("label", "length", "shard", "vec_id", "copies", "vector").groupBy("label", "length", "shard").applyInArrow(
        pack, "label string, length int, shard long, ids binary, copies binary, vectors binary"), f"{folder}/shards")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                vectors = np.frombuffer(row["vectors"][0].as_py(), np.float64).reshape(-1, row["length"][0].as_py())
                yield row.append_column("graph", pa.array([Graph(vectors).links()], pa.binary()))

    built = stored(packed.repartition(min(shards, 10_000)).mapInArrow(build, "label string, length int, shard long, ids binary, copies binary, vectors binary, graph binary"),
                   f"{folder}/graphs")
    asked = built.select("label", "length", *(F.col(c).alias(f"query_{c}") for c in ("shard", "ids", "vectors")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                nodes, queries = (np.frombuffer(row[c], np.float64).reshape(-1, row["length"]) for c in ("vectors", "query_vectors"))
                copies = np.frombuffer(row["copies"], np.int64)
                everyone = np.union1d(ids, query_ids)
                labels, count = np.arange(len(everyone)), np.zeros(len(everyone), np.int64)
                place, query_place = np.searchsorted(everyone, ids), np.searchsorted(everyone, query_ids)
                for query, node in links_between(nodes, queries, cosine, Graph.restored(nodes, row["graph"])):
                    query = query_place[query]
                    other = query != place[node]
                    query, node = query[other], node[other]
                    np.add.at(count, query, copies[node])
                    _merge(labels, query, place[node])
                told = (count > 0) | (labels != np.arange(len(labels)))
                yield pa.RecordBatch.from_pydict({"id": everyone[told], "root": everyone[labels][told], "links": count[told]})

    # Each row is the search of one shard's vectors in another's graph. Only shard numbers are paired by label; the vectors join by shard, which spreads a frequent label.
    pairs = built.select("label", "length", "shard").join(asked.select("label", "length", "query_shard"), ["label", "length"])
    searched = pairs.join(built, ["label", "length", "shard"]).join(asked, ["label", "length", "query_shard"])
    found = stored(searched.repartition(min(4 * shards, 10_000)).mapInArrow(search, "id long, root long, links long"), f"{folder}/found")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), f"{folder}/groups")
    counted = stored(firsts.withColumnRenamed("first_id", "id").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
                     .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")), f"{folder}/counted")
    linked = good.select("vec_id", "key").join(counted, "key").drop("key")
    alone = vectors.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of nearly equal embeddings."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
