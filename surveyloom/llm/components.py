"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyloom.llm.storage import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); the component is its smallest id.

    Each pass hands every id to whichever id within two links comes first in a
    shuffled order and contracts the graph to those parents. A star takes one pass; the
    order changes with every pass, so chains shrink fast too: the passes grow with the
    logarithm of the longest chain. Every pass is written to ``folder``; no links
    reach the driver. Self-links and repeated links are harmless; links with a
    null end are ignored. An empty table gives an empty result.
    """
    edges = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(),
                   f"{folder}/edges_0")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        k = len(steps)
        order = lambda c: F.xxhash64(F.lit(k), c)
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = lambda c: F.min_by(c, order(F.col(c)))
        own = ends.select("a", "b").unionByName(ends.select("a", F.col("a").alias("b")))
        near = stored(own.groupBy("a").agg(first("b").alias("near")), f"{folder}/near_{k}")
        reached = ends.join(near, "a").select(F.col("b").alias("id"), "near").unionByName(near.withColumnRenamed("a", "id"))
        parent = stored(reached.groupBy("id").agg(first("near").alias("parent")), f"{folder}/parents_{k}")
        steps.append(parent)
        contracted = (edges.join(parent.select(F.col("id").alias("a"), F.col("parent").alias("pa")), "a")
                      .join(parent.select(F.col("id").alias("b"), F.col("parent").alias("pb")), "b")
                      .where("pa <> pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")))
        edges = stored(contracted.distinct(), f"{folder}/edges_{k + 1}")
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    root = steps[0]
    for step in steps[1:]:
        up = step.select(F.col("id").alias("parent"), F.col("parent").alias("next"))
        root = root.join(up, "parent", "left").select("id", F.coalesce("next", "parent").alias("parent"))
    root = stored(root, f"{folder}/roots")
    smallest = root.groupBy("parent").agg(F.min("id").alias("component"))
    return stored(root.join(stored(smallest, f"{folder}/smallest"), "parent").select("id", "component"),
                  f"{folder}/components")
