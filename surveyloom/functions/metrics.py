"""Aggregate expressions with explicit denominators.

Every percentage in the reports states its base. These helpers build the
JVM-side aggregate expressions that the views compose, so a whole view is a
single ``groupBy().agg()`` that Spark evaluates with partial (map-side)
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def n_rows() -> Column:
    return F.count(F.lit(1))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))


def rate(cond: Column, base: Column | None = None) -> Column:
    """Percentage of base rows where ``cond`` holds: 100·#(cond ∧ base)/#(base)."""
    if base is None:
        return pct(count_where(cond), n_rows())
    return pct(count_where(cond & base), count_where(base))


def mean(x: Column) -> Column:
    return F.avg(x.cast("double"))


def mean_where(x: Column, cond: Column) -> Column:
    """Mean of ``x`` over rows where ``cond`` holds, NULLs ignored."""
    return F.avg(F.when(cond, x.cast("double")))


def sum_where(x: Column, cond: Column) -> Column:
    """Sum of ``x`` over rows where ``cond`` holds; NULL when nothing was summed."""
    return F.sum(F.when(cond, x.cast("double")))


def sum0(x: Column) -> Column:
    """Sum treating NULL as 0; 0 when there is nothing to sum."""
    return F.coalesce(F.sum(x.cast("double")), F.lit(0.0))


def nps_parts(score: Column, prefix: str) -> list[Column]:
    """Answer count and promoter/passive/detractor shares of 0-10 scores, plus NPS.

    Only non-NULL scores count. Promoters score 9-10, passives 7-8 and
    detractors 0-6; NPS is promoter % minus detractor %.
    """
    answers = F.count(score)
    promoters = pct(count_where(score >= 9), answers)
    passives = pct(count_where(score.between(7, 8)), answers)
    detractors = pct(count_where(score <= 6), answers)
    return [
        answers.alias(f"{prefix}_answers"),
        promoters.alias(f"{prefix}_promoter_pct"),
        passives.alias(f"{prefix}_passive_pct"),
        detractors.alias(f"{prefix}_detractor_pct"),
        (promoters - detractors).alias(f"{prefix}_nps"),
    ]


def nps(score: Column) -> Column:
    """Net Promoter Score of non-NULL 0-10 scores; NULL without scores."""
    answers = F.count(score)
    return pct(count_where(score >= 9), answers) - pct(count_where(score <= 6), answers)


def share_within(n: Column, *partition: str) -> Column:
    """``100 * n / sum(n)`` over a window; apply after aggregating."""
    from pyspark.sql import Window

    return pct(n, F.sum(n).over(Window.partitionBy(*partition)))
