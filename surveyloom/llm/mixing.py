"""Sample a corpus so that its tokens meet target shares of several margins at once.

Iterative proportional fitting scales the token weights of every combination of margin values, one margin after another, until
all margins hold. Each document then gets the weight of its combination as its expected number of copies. Only
DataFrame expressions are used; the fitted table grows with the combinations, not with the documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyloom.llm.storage import new_folder, stored

SWEEPS = 40
TOLERANCE = 1e-3
NONE = "(none)"


def rake(cells: DataFrame, targets: Mapping[str, Column], folder: str) -> DataFrame:
    """``cells`` (margin columns, tokens) with ``weight``: token weights whose sum is that of the tokens and whose margins have the target shares.

    ``targets`` gives, per margin column, the target share of a row's value as an expression that may use ``share``, the
    value's present share; shares are scaled to a sum of 1. Where no weights meet all margins, because combinations are missing, the
    last of ``SWEEPS`` sweeps counts and the last margin holds exactly.
    """
    everything = cells.agg(F.sum("tokens").alias("total"))
    for k, (column, wanted) in enumerate(targets.items()):
        values = cells.groupBy(column).agg(F.sum("tokens").alias("own")).crossJoin(F.broadcast(everything)).where("own > 0")  # total: one row
        values = values.withColumn("share", F.col("own") / F.col("total")).withColumn("wanted", wanted)
        values = stored(values, f"{folder}/margin_{k}")
        total = values.agg(F.sum("wanted")).first()[0] or 1.0
        cells = cells.join(values.select(column, (F.col("wanted") / total * F.col("total")).alias(f"target_{k}")), column)
    cells = stored(cells.withColumn("weight", F.col("tokens").cast("double")), f"{folder}/sweep_0")
    for sweep in range(1, SWEEPS + 1):
        off = F.lit(0.0)
        for k, column in enumerate(targets):
            cells = cells.withColumn("held", F.sum("weight").over(Window.partitionBy(column)))
            cells = cells.withColumn("factor", F.when(F.col("held") > 0, F.col(f"target_{k}") / F.col("held")).otherwise(0.0))
            cells = cells.withColumn("weight", F.col("weight") * F.col("factor")).withColumn(f"off_{k}", F.abs(F.col("factor") - 1))
            off = F.greatest(off, F.col(f"off_{k}"))
        cells = stored(cells.withColumn("off", off).drop("held", "factor", *(f"off_{k}" for k in range(len(targets)))), f"{folder}/sweep_{sweep}")
        if (cells.where("weight > 0").agg(F.max("off")).first()[0] or 0) < TOLERANCE:
            break
        cells = cells.drop("off")
    return cells.select(*targets, "tokens", "weight")


def mix_documents(docs: DataFrame, tokens: Column, margins: Mapping[str, Column], targets: Mapping[str, Column],
                  fraction: float = 0.5, seed: int = 0) -> DataFrame:
    """The sampled rows of ``docs`` with ``mix_tokens``, ``mix_weight`` (expected copies) and ``mix_copies`` (1 or more).

    The sample has ``fraction`` of the corpus's tokens on average, with the target shares in every margin. A document
    whose weight is 1.3 appears once, or with a probability of 0.3 twice; which, is decided by a hash of its
    ``doc_id``, so a rerun draws the same. A null margin value is a value of its own; a document without
    tokens is never sampled. Repeated rows are drawn alike. Columns of ``docs`` named like the added ones are replaced.
    """
    folder = new_folder(docs, "mix")
    names = [f"mix_margin_{k}" for k in range(len(margins))]
    docs = docs.withColumns({"mix_tokens": F.coalesce(tokens.cast("long"), F.lit(0)),
                             **{name: F.coalesce(value.cast("string"), F.lit(NONE)) for name, value in zip(names, margins.values())}})
    cells = stored(docs.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")), f"{folder}/cells")
    wanted = {name: targets[margin] for name, margin in zip(names, margins)}
    cells = rake(cells, {name: _on(value, name) for name, value in wanted.items()}, folder)
    weights = stored(cells.where("weight > 0").select(*names, (fraction * F.col("weight") / F.col("tokens")).alias("mix_weight")), f"{folder}/weights")
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    copies = F.floor("mix_weight") + (chance < F.col("mix_weight") - F.floor("mix_weight")).cast("long")
    return docs.where("mix_tokens > 0").drop("mix_weight").join(weights, names).withColumn("mix_copies", copies).where("mix_copies > 0").drop(*names)


def _on(share: Mapping[str, float] | float, column: str) -> Column:
    """Target share of a value: as listed (others keep theirs), or its present share to the given power."""
    if not isinstance(share, Mapping):
        return F.pow("share", F.lit(float(share)))
    out = F.col("share")
    for value, part in share.items():
        out = F.when(F.col(column) == value, F.lit(float(part))).otherwise(out)
    return out


# The form a text has, as a plain stand-in for its topic.
def text_form(text: Column) -> Column:
    return (F.when(text.contains("Licensed under"), "software").when(text.contains(" | "), "table")
            .when(text.contains("@"), "contact").otherwise("prose"))


LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
SOURCE_POWER = 0.5   # evens out large and small sources
FORM_SHARES = {"prose": 0.85, "software": 0.05, "table": 0.05, "contact": 0.05}


def training_mix(docs: DataFrame) -> DataFrame:
    """Half of the corpus's tokens, with even languages, damped sources and mostly prose. A token is counted as four bytes."""
    return mix_documents(docs, F.ceil(F.octet_length("text") / 4), {"source": F.col("source"), "lang": F.col("lang"), "form": text_form(F.col("text"))},
                         {"source": SOURCE_POWER, "lang": LANGUAGE_SHARES, "form": FORM_SHARES})


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled documents (without their texts) and how often each is used."""
    mixed = training_mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "source", "lang", "mix_tokens", "mix_weight", "mix_copies")
