"""Measures over views: week selection, gates, roll-ups, weekly changes, cost models.

A report cell is an aggregate of a view under a selection (a week, a
platform, a segment) at an explicit grain (``by``). A gate blanks the cell
(NULL) when its base is below ``min_n`` but keeps the row.

All measures work on the small, already aggregated views. Where a measure
needs a global value (the latest week, the ordered list of weeks, a total per
platform) it is computed as its own tiny aggregate and joined back; the join
side is bounded by the number of weeks or platforms, not by the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyloom import config
from surveyloom.functions.metrics import pct
from surveyloom.functions.weeks import previous_iso_week, week_label


def _c(name: str) -> Column:
    return F.col(name)


def latest_week(view: DataFrame, week_col: str = "yearweek") -> DataFrame:
    """One-row DataFrame holding the largest non-NULL week of the whole view."""
    return view.agg(F.max(week_col).alias("_week"))


def select_week(view: DataFrame, week: int | None = None, week_col: str = "yearweek") -> DataFrame:
    """Rows of one week: the given one, else the latest week of the whole view (not per city)."""
    if week is not None:
        return view.where(_c(week_col) == F.lit(week))
    # Found first (only group keys are read for it), so that the view itself is computed for one week.
    return view.where(_c(week_col) == F.lit(latest_week(view.select(week_col), week_col).first()[0]))


def gated_mean(view: DataFrame, metric: str, base: str, by: Sequence[str] = (),
               min_n: int = config.GATE_MEASURE) -> DataFrame:
    """Plain (unweighted) mean of a metric across the view's rows, gated on the summed base.

    Each row (city) counts once. The value is NULL when the summed base is
    below ``min_n``.
    """
    base_sum = F.sum(_c(base)).cast("bigint")
    return view.groupBy(*by).agg(
        base_sum.alias("base_sum"),
        F.when(base_sum >= min_n, F.avg(_c(metric).cast("double"))).alias("value"),
    )


def gated_total(view: DataFrame, base: str, cols: Mapping[str, str], by: Sequence[str],
                min_n: int | None = None, base_out: str | None = None) -> DataFrame:
    """Sums of counts or volumes per ``by``; with ``min_n`` the sums blank when the base is small."""
    base_sum = F.sum(_c(base)).cast("bigint")
    aggs = [base_sum.alias(base_out or f"{base}_sum")]
    for src, out in cols.items():
        s = F.sum(_c(src))
        aggs.append((s if min_n is None else F.when(base_sum >= min_n, s)).alias(out))
    return view.groupBy(*by).agg(*aggs)


def pooled_rate(view: DataFrame, num: str, den: str, by: Sequence[str],
                min_n: int = config.GATE_MEASURE) -> DataFrame:
    """Respondent-weighted roll-up: 100·Σnum/Σden, NULL when Σden is below ``min_n`` or 0."""
    n, d = F.sum(_c(num)).cast("bigint"), F.sum(_c(den)).cast("bigint")
    return view.groupBy(*by).agg(
        n.alias("num"), d.alias("den"),
        F.when(d >= min_n, pct(n, d)).alias("rate"),
    )


def pooled_value(view: DataFrame, num: str, den: str, by: Sequence[str]) -> DataFrame:
    """Per ``by``: value = 100·Σnum/Σden and base = Σden, over the rows of the view."""
    n, d = F.sum(_c(num)), F.sum(_c(den))
    return view.groupBy(*by).agg(pct(n, d).alias("value"), d.cast("bigint").alias("base"))


def _blank_as_zero_diff(cur: Column, prev: Column) -> Column:
    """cur − prev where a blank side counts as 0 unless both are blank."""
    return F.when(cur.isNull() & prev.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(cur, F.lit(0.0)) - F.coalesce(prev, F.lit(0.0)))


def _value_in(prev_week: Column, value: str, by: Sequence[str], week_col: str) -> Column:
    """The group's ``value`` in ``prev_week``, if that is its last week before the row's own."""
    order = Window.partitionBy(*by).orderBy(week_col)
    same = F.lag(week_col).over(order) == prev_week
    for c in by:
        same = same & _c(c).isNotNull()
    return F.when(same, F.lag(value).over(order))


def week_over_week(values: DataFrame, by: Sequence[str], min_n: int = config.GATE_MEASURE,
                   blank_as_zero: bool = True, week_col: str = "yearweek") -> DataFrame:
    """Change from the previous week present anywhere in the view, gated on the current base.

    ``values`` has ``by``, the week, ``value`` and ``base``, one row per group and week. The previous
    week of a week is the one before it in the sorted list of the view's
    distinct weeks — not the group's own previous week — so a group absent
    from that week has no previous value. Only the current week is gated.
    """
    weeks = values.where(_c(week_col).isNotNull()).select(week_col).distinct()
    order = Window.orderBy(week_col)
    prev_of = weeks.select(_c(week_col), F.lag(week_col).over(order).alias("_prev_week"))
    joined = (values.join(F.broadcast(prev_of), week_col, "left")
              .withColumn("prev", _value_in(_c("_prev_week"), "value", by, week_col)))
    cur_v = F.when(_c("base") >= min_n, _c("value"))
    delta = _blank_as_zero_diff(_c("cur"), _c("prev")) if blank_as_zero else _c("cur") - _c("prev")
    return joined.select(*by, week_col, cur_v.alias("cur"), "prev").withColumn("delta", delta)


def week_over_week_strict(values: DataFrame, by: Sequence[str], min_n: int = config.GATE_MEASURE,
                          week_col: str = "yearweek") -> DataFrame:
    """Change from the ISO week exactly seven days earlier; both weeks gated, NULL unless both exist.

    The previous week comes from the calendar (week 2601 follows 2552), not
    from ``weeknumber − 1``.
    """
    gated = values.select(*by, week_col, F.when(_c("base") >= min_n, _c("value")).alias("_v"))
    joined = gated.withColumn("prev", _value_in(previous_iso_week(week_col), "_v", by, week_col))
    return joined.select(*by, week_col, _c("_v").alias("cur"), "prev",
                         (_c("_v") - _c("prev")).alias("delta"))


def gated_distribution(view: DataFrame, bucket: str, by: Sequence[str],
                       min_n: int = config.GATE_MEASURE) -> DataFrame:
    """Bucket percentages 100·Σn / max(n_total), NULL when the total is below ``min_n`` or 0."""
    n_sum = F.sum("n").cast("bigint")
    n_total = F.max("n_total").cast("bigint")
    return view.groupBy(*by, bucket).agg(
        n_sum.alias("n_sum"), n_total.alias("n_total"),
        F.when(n_total >= min_n, pct(n_sum, n_total)).alias("pct"),
    )


def profile_shares(views: Mapping[str, tuple[DataFrame, str, str]], min_n: int = config.GATE_MEASURE) -> DataFrame:
    """Several per-city distributions as one table of gated percentages per week.

    ``views`` gives for each name the distribution (with n, total and sort_key) and its series and category columns. Week
    numbers are pooled; the percentage is NULL when the total is below ``min_n``, and the row stays.
    """
    out = None
    for name, (view, series, category) in views.items():
        n, total = F.sum("n").cast("bigint"), F.max("total").cast("bigint")
        part = view.where(_c("yearweek").isNotNull()).groupBy(
            F.lit(name).alias("view"), "yearweek", "city", _c(series).alias("series"), _c(category).alias("category")).agg(
            F.max("sort_key").alias("sort_key"), n.alias("n"), total.alias("n_total"), F.when(total >= min_n, pct(n, total)).alias("pct"))
        out = part if out is None else out.unionByName(part)
    return out


def bucket_bands(view: DataFrame, bands: Mapping[str, Sequence[str]], by: Sequence[str],
                 bucket: str = "bucket", min_n: int = config.GATE_MEASURE) -> DataFrame:
    """Merge buckets into bands as gated percentages of the group's total.

    Unlisted buckets join no band; a band without rows gives no row.
    """
    band = None
    for name, members in bands.items():
        cond = _c(bucket).isin(*members)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    total = F.max("n_total").over(Window.partitionBy(*by))
    rows = view.withColumn("_group_total", total).withColumn("band", band).where(_c("band").isNotNull())
    n = F.sum("n").cast("bigint")
    n_total = F.max("_group_total").cast("bigint")
    return rows.groupBy(*by, "band").agg(
        n.alias("n"), n_total.alias("n_total"),
        F.when(n_total >= min_n, pct(n, n_total)).alias("pct"),
    )


def latest_non_null(weekly: DataFrame, metrics: Sequence[str], week_col: str = "yearweek") -> DataFrame:
    """Per metric, its value in the latest week where it is not NULL (both NULL if never)."""
    from surveyloom.operators.tabulate import stack

    long = stack(weekly, [week_col], [
        {"metric": F.lit(m), "_v": _c(m).cast("double")} for m in metrics
    ])
    best = F.max(F.when(_c("_v").isNotNull(), F.struct(_c(week_col).alias("w"), _c("_v").alias("v"))))
    return long.groupBy("metric").agg(best.alias("_b")).select(
        "metric", _c("_b.w").cast("int").alias(week_col), _c("_b.v").alias("value"))


def week_dimension(rows: DataFrame, week_col: str = "yearweek") -> DataFrame:
    """Distinct non-NULL weeks with their ``YY-WW`` label and row count."""
    return rows.where(_c(week_col).isNotNull()).groupBy(_c(week_col).cast("int").alias(week_col)).agg(
        F.count(F.lit(1)).alias("n_responses")
    ).select(week_col, week_label(week_col).alias("label"), "n_responses")


# Cost models ------------------------------------------------------------------------------------

def funnel_inputs(funnel: DataFrame, rides: DataFrame, constants: DataFrame) -> DataFrame:
    """One row per (city, platform) of the week with the funnel, ride shares and constants.

    Every ``*_pct`` is turned into a fraction. Pairs without constants drop.
    Constants are one row per (city, platform); exact copies are removed.
    """
    f = funnel.select("city", "platform", "got_msg_pct", "free_msg_pct", "part_free_pct",
                      "part_money_free_pct")
    r = rides.select("city", "platform", "cf_rate_pct", "cf_fc_share_pct")
    k = constants.dropDuplicates(["city", "platform"])
    j = f.join(r, ["city", "platform"], "inner").join(k, ["city", "platform"], "inner")
    unit = (_c("rides_per_driver") * (_c("cf_fc_share_pct") / 100.0) * _c("commission") * _c("avg_fare"))
    return j.withColumn("unit_cost", unit)


def project_to_population(inputs: DataFrame) -> DataFrame:
    """Drivers with commission-free rides: population × share of drivers with free rides."""
    rate = _c("cf_rate_pct") / 100.0
    return inputs.select("city", "platform", "population", rate.alias("free_ride_rate"),
                         (_c("population") * rate).alias("drivers"))


def funnel_cost(inputs: DataFrame, blank_as_zero: bool = True) -> DataFrame:
    """Weekly cost from the message → offer → participation funnel.

    cost = population × messaged × offered free × participation × unit cost,
    where participation averages the free-only and money-and-free rates; a
    blank rate counts as 0 unless both are blank.
    """
    a, b = _c("part_free_pct") / 100.0, _c("part_money_free_pct") / 100.0
    if blank_as_zero:
        part = F.when(a.isNull() & b.isNull(), F.lit(None).cast("double")).otherwise(
            (F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))) / 2.0)
    else:
        part = (a + b) / 2.0
    cost = (_c("population") * (_c("got_msg_pct") / 100.0) * (_c("free_msg_pct") / 100.0)
            * part * _c("unit_cost"))
    return inputs.select("city", "platform", "unit_cost", cost.alias("cost"))


def ride_based_cost(inputs: DataFrame) -> DataFrame:
    """Weekly cost from the share of drivers with free rides: population × rate × unit cost."""
    cost = _c("population") * (_c("cf_rate_pct") / 100.0) * _c("unit_cost")
    return inputs.select("city", "platform", "unit_cost", cost.alias("cost"))


def calibrate_to_total(costs: DataFrame, actuals: DataFrame) -> DataFrame:
    """Scale city costs so that each platform's costs add up to its known total.

    ``actuals`` holds one ``total_cost`` per platform for the week (exact
    copies removed). calibrated = cost × total / Σ non-NULL city costs.
    """
    a = actuals.select("platform", "total_cost").dropDuplicates(["platform"])
    est = F.sum("cost").over(Window.partitionBy("platform"))
    j = costs.withColumn("_est", est).join(a, "platform", "left")
    calibrated = F.when(_c("cost").isNotNull() & (_c("_est") != 0),
                        F.try_divide(_c("cost") * _c("total_cost"), _c("_est")))
    return j.select("city", "platform", "cost", calibrated.alias("calibrated"))
