"""A Merkle manifest of a table: one root digest, and for every row the proof that it belongs to it.

Rows are leaves, ordered by ``doc_id`` within their source; sources are ordered by name. A leaf's place in that order is a rank in
a bitmap of the ids of its source. Bitmaps keep only their 64-bit words that have an id, merged with ``bit_or``, and directories of
counts above them give the ids before each word, so the leaves are never sorted. ``FAN`` to the power of ``STEP`` places
form a block; one task fills the block's slots with digests and reduces ``STEP`` levels at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyloom.llm.storage import new_folder, numbered, stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 16    # nodes that share a parent
STEP = 3    # levels of a block
BLOCK = FAN**STEP
DIGIT = 16  # bits of a word's number that one level of the directory resolves

NODES = "tree string, place long, size long, digest string"
PATHS = "tree string, place long, path string, subroot string"


def _digest(values: list[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes and its text, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def _ranked(words: DataFrame) -> DataFrame:
    """``words`` (tree, word, n, ...) with ``before``, the sum of ``n`` over the smaller words of the tree, and ``size``, that over all.

    Each level of the directory adds up at most 2 ** ``DIGIT`` rows of the one below, so no window holds a whole tree.
    """
    levels = [words]
    for _ in range(48 // DIGIT):
        levels.append(levels[-1].groupBy("tree", F.shiftright("word", DIGIT).alias("word")).agg(F.sum("n").alias("n")))
    tree = Window.partitionBy("tree")
    smaller = lambda window: F.coalesce(F.sum("n").over(window.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    above = levels[-1].withColumns({"before": smaller(tree), "size": F.sum("n").over(tree)})
    for level in reversed(levels[:-1]):
        own = level.withColumn("above", F.shiftright("word", DIGIT)).withColumn("within", smaller(Window.partitionBy("tree", "above")))
        above = (own.join(above.select("tree", F.col("word").alias("above"), "before", "size"), ["tree", "above"])
                 .withColumn("before", F.col("before") + F.col("within")).drop("above", "within"))
    return above


def _levels(slots: list[str], size: int) -> list[list[str]]:
    """The digests of a block level by level, from its slots up to one node; ``size`` is the number of nodes of its whole tree."""
    levels = [slots]
    while size > 1 and len(levels) <= STEP:
        below = levels[-1]
        levels.append([sha256("".join(below[a:a + FAN]).encode()).hexdigest() for a in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def _path(levels: list[list[str]], slot: int) -> list[tuple[str, str]]:
    """For each level below the top, the siblings before and after the node that leads to ``slot``."""
    path = []
    for level in levels[:-1]:
        first = slot - slot % FAN
        path.append(("".join(level[first:slot]), "".join(level[slot + 1:first + FAN])))
        slot //= FAN
    return path


def _slots(rows: pa.Table) -> list[str]:
    """The block's digests by slot. Copies of a leaf share one."""
    found = {place % BLOCK: digest for place, digest in zip(rows["place"].to_pylist(), rows["digest"].to_pylist())}
    return [found[slot] for slot in range(len(found))]


def _reduce(rows: pa.Table) -> pa.Table:
    size = rows["size"][0].as_py()
    return pa.table({"tree": rows["tree"][:1], "place": pa.array([rows["place"][0].as_py() // BLOCK], pa.int64()),
                     "size": pa.array([-(-size // BLOCK)], pa.int64()), "digest": pa.array([_levels(_slots(rows), size)[-1][0]])})


def _extend(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The path of every node of a block, given that of the block."""
    levels, rest = _levels(_slots(rows), rows["size"][0].as_py()), above["path"][0].as_py()
    paths = ["".join(f"{a} {b}\n" for a, b in _path(levels, place % BLOCK)) + rest for place in rows["place"].to_pylist()]
    return pa.table({"tree": rows["tree"], "place": rows["place"], "path": pa.array(paths, pa.string()),
                     "subroot": pa.array([above["subroot"][0].as_py()] * len(paths), pa.string())})


def _prove(rows: pa.Table, above: pa.Table) -> pa.Table:
    """For every leaf of a block the digest of its siblings, and the root that its received digest leads to."""
    levels = _levels(_slots(rows), rows["size"][0].as_py())
    rest = [tuple(line.split(" ")) for line in above["path"][0].as_py().splitlines()]
    beside = "".join(a + b for a, b in rest)
    proofs, folded = [], []
    for place, digest in zip(rows["place"].to_pylist(), rows["received"].to_pylist()):
        own = _path(levels, place % BLOCK)
        proofs.append(sha256(("".join(a + b for a, b in own) + beside).encode()).hexdigest())
        for a, b in own + rest:
            digest = sha256((a + digest + b).encode()).hexdigest()
        folded.append(digest)
    return pa.table({"doc_id": rows["doc_id"], "copies": rows["copies"], "leaf": rows["digest"],
                     "subroot": pa.array([above["subroot"][0].as_py()] * len(proofs), pa.string()),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))


def _climb(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The layers of all trees, ``nodes`` first; the last has one node per tree."""
    layers, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        layers.append(stored(_by_block(layers[-1].select("tree", "place", "size", "digest")).applyInArrow(_reduce, NODES), f"{folder}/{len(layers)}"))
        size = -(-size // BLOCK)
    return layers


def _descend(layers: list[DataFrame], paths: DataFrame, folder: str) -> DataFrame:
    """The paths of the nodes of ``layers[0]``, given those of the layer above the last."""
    for k, layer in reversed(list(enumerate(layers))):
        paths = stored(_by_block(layer).cogroup(paths.groupBy("tree", "place")).applyInArrow(_extend, PATHS), f"{folder}/{k}")
    return paths


def prove_rows(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``docs``.

    ``leaf`` is the digest of the row's ``COLUMNS``, ``subroot`` that of its source and ``root`` that of the table. ``proof_sha256`` is the
    digest of the siblings on the way from the leaf to the root. ``received`` names, for some of the columns, others that hold what a copy of
    the table has there: ``folded_root`` is the root that the copy's leaf leads to, and ``verified`` whether it is the root.

    A null source is a source of its own, before all others; other nulls are values. The manifest has one leaf for each source and
    ``doc_id``: equal rows share it. Of different rows with the same id only the one with the smallest digest is in it; the others, and rows
    without an id, have neither ``proof_sha256`` nor ``folded_root`` and aren't verified. An empty table gives an empty result.
    """
    folder = new_folder(docs, "manifest")
    copy = {c: F.col((received or {}).get(c, c)) for c in COLUMNS}
    same = F.lit(True)
    for c in received or {}:
        same = same & F.col(c).eqNullSafe(copy[c])
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
                         _digest([F.col(c) for c in COLUMNS]).alias("digest"),
                         F.when(~same, _digest(list(copy.values()))).alias("received"))
    leaves = stored(leaves, f"{folder}/leaves").withColumn("received", F.coalesce("received", "digest"))

    known = leaves.where("doc_id IS NOT NULL").withColumn("copies", F.lit(1).cast("long"))
    word, bit = F.shiftright("doc_id", 6), F.expr("shiftleft(1L, cast(doc_id & 63 AS int))")
    words = stored(known.groupBy("tree", word.alias("word")).agg(F.bit_or(bit).alias("bits"), F.count("*").alias("rows"))
                   .withColumn("n", F.bit_count("bits").cast("long")), f"{folder}/words")
    outside = leaves.where("doc_id IS NULL")
    if not words.where("rows > n").isEmpty():  # repeated ids
        chosen = known.groupBy("tree", "doc_id").agg(F.min("digest").alias("chosen"))
        known = stored(known.join(chosen, ["tree", "doc_id"]), f"{folder}/repeated")
        outside = outside.unionByName(known.where("digest <> chosen").select(outside.columns))
        known = known.where("digest = chosen").groupBy("tree", "doc_id", "digest", "received").agg(F.count("*").alias("copies"))
    before_bit = F.expr("bit_count(bits & ~shiftleft(-1L, cast(doc_id & 63 AS int)))")
    placed = (known.withColumn("word", word).join(_ranked(words.select("tree", "word", "bits", "n")), ["tree", "word"])
              .select("tree", (F.col("before") + before_bit).alias("place"), "size", "digest", "received", "doc_id", "copies"))
    placed = stored(placed, f"{folder}/placed")

    layers = _climb(placed, f"{folder}/up")
    sources = numbered(layers[-1].select("tree", "digest").distinct(), ["tree"], folder)
    sources = stored(sources.withColumn("size", F.lit(sources.count())), f"{folder}/sources")
    tops = _climb(sources.select(F.lit("").alias("tree"), "place", "size", "digest"), f"{folder}/top")
    root = (tops[-1].select("digest").first() or [None])[0]
    start = tops[-1].select("tree", F.lit(0).cast("long").alias("place"), F.lit("").alias("path"), F.lit("").alias("subroot")).distinct()
    over = _descend(tops[:-1], start, f"{folder}/over") if len(tops) > 1 else start
    paths = sources.join(over.select("place", "path"), "place").select("tree", F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    subroots = paths.select("tree", "subroot")
    paths = _descend(layers[1:-1], paths, f"{folder}/down")

    proofs = _by_block(placed).cogroup(paths.groupBy("tree", "place")).applyInArrow(
        _prove, "doc_id long, copies long, leaf string, subroot string, proof_sha256 string, folded_root string")
    proofs = proofs.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies")
    outside = outside.join(subroots, "tree", "left").select("doc_id", F.col("digest").alias("leaf"), "subroot")
    return (proofs.unionByName(outside, allowMissingColumns=True).withColumn("root", F.lit(root).cast("string"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"))
