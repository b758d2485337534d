"""Aggregates over main rows paired with their rare rows, without forming the pairs.

The dashboard views count every (main row, rare row) pair of a response: a
main row whose id has ``r`` rare rows stands for ``max(r, 1)`` pairs (a main
row without rare rows pairs once, with NULL rare answers). Forming the pairs
with a join is quadratic in the rows of a repeated id and puts all of them in
one task, so instead:

1. :func:`rare_summary` reduces the rare table to one row per id — its row
   count and, per rare column a view reads, the count and sum of its values
   (and the promoter / passive / detractor counts of 0-10 scores). This is a
   grouped aggregate, combined map-side, so a hot id costs no more than others.
2. :func:`weighted_rows` joins that summary to the main rows, many-to-one, and
   sets the pair weight ``_w = max(r, 1)``.
3. The aggregates below are the pair aggregates rewritten over those rows: a
   quantity of the main row counts ``_w`` times, and a quantity of the rare
   rows adds the summary parts of the row's id. Every aggregate the views use
   is a sum of (main-row factor) × (rare-row factor) over pairs, so it factors
   exactly this way; results equal those over the explicit pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyloom.functions.metrics import pct

WEIGHT = "_w"
RARE_ROWS = "_r"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def part(column: str, kind: str) -> str:
    """Name of a summary part: ``n`` (values), ``s`` (sum), ``p``/``m``/``d`` (score bands)."""
    return f"{column}__{kind}"


def rare_summary(short_rare: DataFrame, columns: Sequence[str], scores: Sequence[str] = ()) -> DataFrame:
    """One row per recordID: rare row count, and count and sum of each column; bands of each score."""
    aggs = [F.count(F.lit(1)).alias(RARE_ROWS)]
    for c in columns:
        x = _q(c).cast("double")
        aggs += [F.count(x).alias(part(c, "n")), F.sum(x).alias(part(c, "s"))]
    for c in scores:
        x = _q(c)
        aggs += [F.count_if(x >= 9).alias(part(c, "p")), F.count_if(x.between(7, 8)).alias(part(c, "m")),
                 F.count_if(x <= 6).alias(part(c, "d"))]
    return short_rare.groupBy("recordID").agg(*aggs)


def summarise_by_id(side: DataFrame, parts: Mapping[str, Column]) -> DataFrame:
    """One row per recordID of ``side``: its row count and the sum of each per-row part.

    A part is a number computed from one row of ``side`` — typically a
    condition cast to 0/1, so its sum counts the id's rows that meet it.
    """
    aggs = [F.count(F.lit(1)).alias(RARE_ROWS)]
    aggs += [F.sum(expr).alias(name) for name, expr in parts.items()]
    return side.groupBy("recordID").agg(*aggs)


def value_parts(columns: Sequence[str]) -> dict[str, Column]:
    """Per-row parts whose sums give the count and sum of each column's values, for :func:`rare_mean`."""
    out: dict[str, Column] = {}
    for c in columns:
        x = _q(c).cast("double")
        out[part(c, "n")] = x.isNotNull().cast("int")
        out[part(c, "s")] = x
    return out


def summary_columns(columns: Sequence[str], scores: Sequence[str] = ()) -> list[str]:
    """The summary parts carried by weighted rows, for copying them through reshaping steps."""
    return [WEIGHT, *[part(c, k) for c in columns for k in ("n", "s")],
            *[part(c, k) for c in scores for k in ("p", "m", "d")]]


def weighted_rows(short_main: DataFrame, summary: DataFrame, how: str = "left") -> DataFrame:
    """Main rows with their id's summary and the pair weight ``_w``.

    ``how='left'`` stands for a left join (a main row without side rows pairs
    once, with NULL side values): ``_w = max(r, 1)``. ``how='inner'`` stands
    for an inner join: main rows without side rows are dropped and ``_w = r``.

    Both sides have a row per response. Spark judges them by their compressed
    files and would broadcast millions of rows, so the join is a merge join.
    """
    joined = short_main.join(summary.hint("merge"), "recordID", how)
    if how == "inner":
        w = F.col(RARE_ROWS).cast("bigint")
    else:
        w = F.greatest(F.coalesce(F.col(RARE_ROWS), F.lit(0)), F.lit(1)).cast("bigint")
    return joined.withColumn(WEIGHT, w).drop(RARE_ROWS)


def _w() -> Column:
    return F.col(WEIGHT)


# Quantities of the main row ---------------------------------------------------------------------

def n_rows() -> Column:
    """Pairs in the group."""
    return F.sum(_w())


def count_where(cond: Column) -> Column:
    """Pairs whose main row satisfies ``cond`` (NULL counts as false)."""
    return F.coalesce(F.sum(F.when(cond, _w())), F.lit(0)).cast("bigint")


def total(x: Column) -> Column:
    """Sum of a main-row value over pairs; NULL when no value was summed."""
    return F.sum(x.cast("double") * _w())


def sum_where(x: Column, cond: Column) -> Column:
    """Sum over pairs of a main-row value where ``cond`` holds; NULL when nothing was summed."""
    return total(F.when(cond, x))


def mean(x: Column) -> Column:
    """Mean of a main-row value over pairs, NULLs ignored."""
    v = x.cast("double")
    return F.try_divide(F.sum(v * _w()), F.sum(F.when(v.isNotNull(), _w())).cast("double"))


def mean_where(x: Column, cond: Column) -> Column:
    return mean(F.when(cond, x))


def rate(cond: Column, base: Column | None = None) -> Column:
    """100·pairs(cond ∧ base)/pairs(base), conditions on the main row; NULL on an empty base."""
    if base is None:
        return pct(count_where(cond), n_rows())
    return pct(count_where(cond & base), count_where(base))


# Quantities of the rare rows --------------------------------------------------------------------

def rare_count(column: str, where: Column | None = None) -> Column:
    """Non-NULL values of a rare column over pairs (optionally of main rows where ``where`` holds)."""
    n = _q(part(column, "n"))
    return F.coalesce(F.sum(n if where is None else F.when(where, n)), F.lit(0)).cast("bigint")


def rare_mean(column: str, where: Column | None = None) -> Column:
    """Mean of a rare column over pairs, NULLs ignored (optionally of main rows where ``where`` holds)."""
    s, n = _q(part(column, "s")), _q(part(column, "n"))
    if where is not None:
        s, n = F.when(where, s), F.when(where, n)
    return F.try_divide(F.sum(s), F.sum(n).cast("double"))


def side_sum(*parts: str, where: Column | None = None) -> Column:
    """Sum over pairs of per-side-row parts (of main rows where ``where`` holds); 0 when none.

    With parts that count side rows meeting a condition, this counts the
    pairs whose side row meets it and whose main row meets ``where``.
    """
    total_part = None
    for name in parts:
        x = F.coalesce(_q(name), F.lit(0))
        total_part = x if total_part is None else total_part + x
    x = total_part if where is None else F.when(where, total_part)
    return F.coalesce(F.sum(x), F.lit(0)).cast("bigint")


def _band(column: str, kind: str) -> Column:
    return F.coalesce(F.sum(_q(part(column, kind))), F.lit(0))


def nps_parts(column: str, prefix: str) -> list[Column]:
    """Answer count, promoter/passive/detractor shares and NPS of a rare 0-10 score."""
    answers = rare_count(column)
    promoters = pct(_band(column, "p"), answers)
    passives = pct(_band(column, "m"), answers)
    detractors = pct(_band(column, "d"), answers)
    return [
        answers.alias(f"{prefix}_answers"),
        promoters.alias(f"{prefix}_promoter_pct"),
        passives.alias(f"{prefix}_passive_pct"),
        detractors.alias(f"{prefix}_detractor_pct"),
        (promoters - detractors).alias(f"{prefix}_nps"),
    ]


def nps(column: str) -> Column:
    """Net Promoter Score of a rare 0-10 score over pairs; NULL without scores."""
    answers = rare_count(column)
    return pct(_band(column, "p"), answers) - pct(_band(column, "d"), answers)
