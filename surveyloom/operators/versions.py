"""Repeated, corrected and contradictory responses.

Rows are compared by a 128-bit digest of all their columns, so wide rows are read once and only digests are grouped. Every count is reduced per
(id, digest) before it is reduced per id, so an id with very many rows is combined where the rows are stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """A digest that equal rows share; NULL equals NULL, and text compares exactly."""
    # A hash skips NULLs, so which columns are NULL is hashed too.
    parts = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *reversed(parts)).alias("b"))


def current_responses(responses: DataFrame) -> DataFrame:
    """One row per ``recordID``: its version with the latest ``datetime``, whole and unchanged.

    ``copies`` counts the response's rows and ``versions`` its different ones. A NULL ``datetime`` is earlier than any other; of
    several versions with the latest one, the digest decides, so a rerun chooses alike.
    """
    rows = responses.select("recordID", row_digest(responses).alias("_digest"), F.struct(*[F.col(f"`{c}`") for c in responses.columns]).alias("_row"))
    distinct = rows.groupBy("recordID", "_digest").agg(F.count(F.lit(1)).alias("_n"), F.any_value("_row").alias("_row"))
    latest = distinct.groupBy("recordID").agg(
        F.max_by("_row", F.struct(F.col("_row.datetime"), F.col("_digest"))).alias("_row"),
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return latest.select("_row.*", "copies", "versions")


def response_audit(tables: Mapping[str, DataFrame], main: str = "short_main") -> DataFrame:
    """One row per table: rows, ids, repeated rows, ids with different rows, ids that ``main`` lacks, and missing and contradictory week keys.

    Tables named ``long_*`` have several rows per response by design, so their different rows are not counted. A week key is contradictory
    if it differs from one that ``main`` has for the id.
    """
    def by_id(table: DataFrame) -> DataFrame:
        rows = table.select("recordID", "yearweek", row_digest(table).alias("_digest"))
        distinct = rows.groupBy("recordID", "_digest").agg(F.count(F.lit(1)).alias("n"), F.any_value("yearweek").alias("week"))
        return distinct.groupBy("recordID").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"), F.coalesce(F.sum(F.when(F.col("week").isNull(), F.col("n"))), F.lit(0)).alias("no_week"),
            F.min("week").alias("first"), F.max("week").alias("last"))

    known = tables[main].groupBy("recordID").agg(F.min("yearweek").alias("main_first"), F.max("yearweek").alias("main_last"), F.lit(True).alias("in_main"))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("bigint")
    out = None
    for name, table in tables.items():
        differs = (F.greatest("last", "main_last") != F.least("first", "main_first")) & F.col("first").isNotNull() & F.col("main_first").isNotNull()
        several = F.lit(None).cast("bigint") if name.startswith("long_") else F.count_if(F.col("versions") > 1)
        one = by_id(table).join(known, "recordID", "left").agg(
            F.lit(name).alias("table_name"), total("n").alias("n_rows"), F.count("recordID").alias("n_ids"), total(F.col("n") - F.col("versions")).alias("repeated_rows"),
            several.alias("conflicting_ids"), F.count_if(F.col("in_main").isNull()).alias("orphan_ids"), total("no_week").alias("no_week_rows"),
            F.count_if(differs).alias("week_conflict_ids"))
        out = one if out is None else out.unionByName(one)
    return out


def update_impact(stored: DataFrame, added: DataFrame, ratings: Mapping[str, str]) -> DataFrame:
    """How ``added`` responses restate each week that they belong to: its response count, and the mean of each rating before and after.

    ``ratings`` names the column of each rating. Weeks without added rows, and rows without a week, are left out.
    """
    columns = ["yearweek", *ratings.values()]
    both = stored.select(*columns, F.lit(False).alias("_new")).unionByName(added.select(*columns, F.lit(True).alias("_new")))
    new = F.col("_new")
    means = [m for name, c in ratings.items() for m in (
        F.avg(F.when(~new, F.col(c).cast("double"))).alias(f"{name}_before"), F.avg(F.col(c).cast("double")).alias(f"{name}_after"))]
    return both.where("yearweek IS NOT NULL").groupBy("yearweek").agg(
        F.count_if(~new).alias("responses_before"), F.count_if(new).alias("responses_added"), *means).where("responses_added > 0")
