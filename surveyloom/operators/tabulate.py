"""Tabulation operators shared by the views.

The questionnaire asks the same thing of several columns (one per dimension,
platform or option). Instead of one scan per column joined by ``UNION ALL``,
these operators turn each row into several keyed rows with ``inline`` of an
array of structs — a narrow, per-row transformation — so every view reads its
input once and aggregates once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyloom import config
from surveyloom.functions.metrics import pct


def stack(df: DataFrame, keep: Sequence[str | Column],
          branches: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Emit one row per branch for every input row.

    ``branches`` are dicts of output field -> expression; all branches must
    have the same fields with compatible types. ``keep`` columns are copied
    to every emitted row.
    """
    fields = list(branches[0].keys())
    structs = [F.struct(*[b[f].alias(f) for f in fields]) for b in branches]
    keep_cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    return df.select(*keep_cols, F.inline(F.array(*structs)))


def sort_key(value: Column, levels: Sequence[str]) -> Column:
    """Position (1-based) of ``value`` in ``levels``; 99 when unlisted."""
    m = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i + 1))])
    return F.coalesce(F.try_element_at(m, value), F.lit(config.UNKNOWN_RANK)).cast("int")


def sort_key_by_group(group: Column, value: Column,
                      levels: Mapping[str, Sequence[str]]) -> Column:
    """Sort key of ``value`` within the ordered levels of its ``group``; 99 when unlisted."""
    expr = None
    for g, lv in levels.items():
        k = sort_key(value, lv)
        expr = F.when(group == g, k) if expr is None else expr.when(group == g, k)
    return expr.otherwise(F.lit(config.UNKNOWN_RANK)).cast("int")


def with_share(df: DataFrame, n: str, partition: Sequence[str], out: str = "share_pct") -> DataFrame:
    """Add ``100 * n / sum(n)`` within ``partition``; applied after aggregation."""
    from pyspark.sql import Window

    w = Window.partitionBy(*partition)
    return df.withColumn(out, pct(F.col(n), F.sum(n).over(w)))
