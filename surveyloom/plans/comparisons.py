"""Fair comparisons of satisfaction and rides: between weeks, between drivers, and between what drives them.

Plain averages mislead when the cities or the drivers behind them change. These analyses hold such differences equal.

* :func:`population_weighted_satisfaction` weighs each city by its drivers, not by its answers.
* :func:`satisfaction_change_breakdown` splits a week's change into better ratings and other respondents.
* :func:`incentive_uplift` compares participants with drivers of the same week, city and cooperation type.
* :func:`satisfaction_factors` finds what overall satisfaction depends on.
* :func:`joint_driver_factors` finds what sets drivers who also work for the competitor apart.

Each reduces the responses to counts and sums per cell in one pass; what follows works on the cells.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyloom import config
from surveyloom.functions import paired
from surveyloom.functions.metrics import pct, ratio
from surveyloom.functions.text import equals, label, present
from surveyloom.operators.tabulate import stack
from surveyloom.session import run_folder

ASPECTS = ("fare", "req_count", "income", "overall_incentive")
FITS = 25  # of the logistic model at most; it settles within ten or not at all
OVERALL = {config.HOME: "snapp_overall_satisfaction_snapp", config.RIVAL: "tapsi_overall_satisfaction_tapsi"}


def _c(name: str) -> Column:
    return F.col(name)


def _surveyed(platform: str) -> Column:
    """Whose answers count for a platform: everyone's for the home platform, joint drivers' for the competitor."""
    return F.lit(True) if platform == config.HOME else F.coalesce(_c("active_joint") == 1, F.lit(False))


def _city_ratings(short_main: DataFrame) -> DataFrame:
    """Answers (``n``) and their sum (``s``) per week, platform, metric and city; rows without one of these or a rating are left out."""
    rows = stack(short_main.where("yearweek IS NOT NULL AND city IS NOT NULL"), [_c("yearweek").cast("int").alias("yearweek"), label("city").alias("city")], [
        {"platform": F.lit(config.PLATFORM_NAME[p]), "metric": F.lit(m), "rating": F.when(_surveyed(p), _c(f"{p}_{m}_satisfaction")).cast("double")}
        for p in config.PLATFORMS for m in ASPECTS])
    return rows.where("rating IS NOT NULL").groupBy("yearweek", "platform", "metric", "city").agg(F.count("rating").alias("n"), F.sum("rating").alias("s"))


def population_weighted_satisfaction(short_main: DataFrame, city_constants: DataFrame) -> DataFrame:
    """Mean ratings per week, platform and metric, plain and with each city weighted by its driver population.

    Only cities that ``city_constants`` lists for the platform count. ``covered_pct`` is the share of the listed population that
    lives in cities with answers.
    """
    listed = city_constants.groupBy("city", "platform").agg(F.max("population").alias("population"))
    everyone = listed.groupBy("platform").agg(F.sum("population").alias("everyone"))
    cells = _city_ratings(short_main).join(listed, ["city", "platform"]).join(everyone, "platform")
    return cells.groupBy("yearweek", "platform", "metric").agg(
        F.sum("n").alias("answers"), ratio(F.sum("s"), F.sum("n")).alias("plain_avg"),
        ratio(F.sum(_c("population") * _c("s") / _c("n")), F.sum("population")).alias("weighted_avg"),
        pct(F.sum("population"), F.max("everyone")).alias("covered_pct"))


def satisfaction_change_breakdown(short_main: DataFrame) -> DataFrame:
    """What each city adds to the change of a national mean rating since the last week with answers.

    ``rating_effect`` comes from the city's own ratings, ``mix_effect`` from its share of the answers. Both, summed over the cities, give ``change``.
    A city that answered in one of the weeks only has no rating effect. The first week has no rows.
    """
    key = ["platform", "metric"]
    cities = _city_ratings(short_main)
    weeks = cities.groupBy("yearweek", *key).agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    in_order = Window.partitionBy(*key).orderBy("yearweek")
    weeks = weeks.select("*", *(F.lag(c).over(in_order).alias(f"prev_{c}") for c in ("all_n", "all_s")), F.lead("yearweek").over(in_order).alias("next_week"))
    # Each cell counts in its own week, and as the earlier one in the next.
    both = stack(cities.join(weeks.select("yearweek", *key, "next_week"), ["yearweek", *key]), [*key, "city"], [
        {"yearweek": _c("yearweek"), "n": _c("n"), "s": _c("s"), "prev_n": F.lit(0).cast("bigint"), "prev_s": F.lit(0.0)},
        {"yearweek": _c("next_week"), "n": F.lit(0).cast("bigint"), "s": F.lit(0.0), "prev_n": _c("n"), "prev_s": _c("s")}])
    cells = (both.where("yearweek IS NOT NULL").groupBy("yearweek", *key, "city").agg(*(F.sum(c).alias(c) for c in ("n", "s", "prev_n", "prev_s")))
             .join(weeks.where("prev_all_n IS NOT NULL").drop("next_week"), ["yearweek", *key]))
    share, prev_share = _c("n") / _c("all_n"), _c("prev_n") / _c("prev_all_n")
    own, prev_own = ratio(_c("s"), _c("n")), ratio(_c("prev_s"), _c("prev_n"))
    mean, prev_mean = F.coalesce(own, prev_own), F.coalesce(prev_own, own)
    total, prev_total = _c("all_s") / _c("all_n"), _c("prev_all_s") / _c("prev_all_n")
    return cells.select(
        "yearweek", *key, "city", _c("n").alias("answers"), _c("prev_n").alias("prev_answers"), (total - prev_total).alias("change"),
        ((share + prev_share) / 2 * (mean - prev_mean)).alias("rating_effect"),
        ((share - prev_share) * (mean + prev_mean - total - prev_total) / 2).alias("mix_effect"))


def incentive_uplift(short_main: DataFrame) -> DataFrame:
    """Rides and ratings of drivers who took part in an incentive against those who were offered it and didn't: one row per platform and outcome.

    ``plain_diff`` compares all of them. ``matched_diff`` compares participants only with others of the same week, city and cooperation type, and
    averages over the ``matched`` participants who have such others.
    """
    sides = []
    for p in config.PLATFORMS:
        took_part = F.when(_surveyed(p) & equals(f"{p}_gotmessage_text_incentive", "Yes") & present(f"{p}_incentive_participation"),
                           equals(f"{p}_incentive_participation", "Yes"))
        for outcome in ("ride", *ASPECTS):
            value = _c(f"{p}_{outcome}" if outcome == "ride" else f"{p}_{outcome}_satisfaction").cast("double")
            sides.append((config.PLATFORM_NAME[p], outcome, took_part, F.when(~F.isnan(value), value)))
    groups = short_main.groupBy("yearweek", label("city").alias("city"), label("cooperation_type").alias("cooperation_type")).agg(*(
        part for i, (_, _, took_part, value) in enumerate(sides) for name, condition in (("in", took_part), ("out", ~took_part))
        for part in (F.count(F.when(condition, value)).alias(f"n_{name}{i}"), F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0)).alias(f"s_{name}{i}"))))
    sums = []
    for i in range(len(sides)):
        n, s, others, s_others = (_c(f"{c}{i}") for c in ("n_in", "s_in", "n_out", "s_out"))
        matched = (n > 0) & (others > 0)
        sums += [*(F.sum(c).alias(f"{name}{i}") for c, name in ((n, "n"), (s, "s"), (others, "others"), (s_others, "s_others"))),
                 F.coalesce(F.sum(F.when(matched, n)), F.lit(0)).alias(f"matched{i}"), F.sum(F.when(matched, s - n * s_others / others)).alias(f"gain{i}")]
    return stack(groups.agg(*sums), [], [
        {"platform": F.lit(platform), "outcome": F.lit(outcome), "participants": F.coalesce(_c(f"n{i}"), F.lit(0)), "others": F.coalesce(_c(f"others{i}"), F.lit(0)),
         "plain_diff": ratio(_c(f"s{i}"), _c(f"n{i}")) - ratio(_c(f"s_others{i}"), _c(f"others{i}")), "matched": _c(f"matched{i}"),
         "matched_diff": ratio(_c(f"gain{i}"), _c(f"matched{i}"))} for i, (platform, outcome, _, _) in enumerate(sides)])


def _correlations(moments: np.ndarray, predictors: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Standard deviations and correlations from the sums of products of (1, predictors, others); None if a column never varies or a predictor follows from others."""
    n = moments[0, 0]
    if n == 0:
        return None
    spread = moments[1:, 1:] / n - np.outer(moments[0, 1:], moments[0, 1:]) / n ** 2
    deviation = np.sqrt(np.maximum(np.diag(spread), 0))
    if (deviation < 1e-9).any():
        return None
    alike = spread / np.outer(deviation, deviation)
    return (deviation, alike) if np.linalg.matrix_rank(alike[:predictors, :predictors], tol=1e-9, hermitian=True) == predictors else None


def _least_squares(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Slopes, standardised slopes and explained share from the sums of products of (1, predictors, outcome); None without a single best model."""
    found = _correlations(moments, len(moments) - 2)
    if found is None:
        return None
    deviation, alike = found
    standard = np.linalg.solve(alike[:-1, :-1], alike[:-1, -1])
    return standard * deviation[-1] / deviation[:-1], standard, float(standard @ alike[:-1, -1])


def satisfaction_factors(short_main: DataFrame, short_rare: DataFrame) -> DataFrame:
    """How strongly overall satisfaction with a platform depends on fares, requests, income and incentives: a linear model per platform.

    Every (main row, rare row) pair of a response with an overall rating and all four others counts. The model needs only sums of products, which one
    aggregate takes from the responses. All but ``n`` are NULL if several models fit equally well or the overall rating never varies.
    """
    rival = _c(OVERALL[config.RIVAL]).cast("double")
    summary = paired.summarise_by_id(short_rare, {"_y0": F.when(rival.isNotNull(), 1.0), "_y1": rival, "_y2": rival * rival})
    rows = paired.weighted_rows(short_main, summary)
    home, weight = _c(OVERALL[config.HOME]).cast("double"), _c(paired.WEIGHT).cast("double")
    powers = {config.HOME: [F.when(home.isNotNull(), weight), weight * home, weight * home * home], config.RIVAL: [_c("_y0"), _c("_y1"), _c("_y2")]}
    size, sums = len(ASPECTS) + 2, []
    for p in config.PLATFORMS:
        terms = [F.lit(1.0), *(_c(f"{p}_{m}_satisfaction").cast("double") for m in ASPECTS)]
        complete = _surveyed(p)
        for t in terms[1:]:
            complete = complete & t.isNotNull()
        for i in range(size):
            for j in range(i, size):
                x = [terms[k] for k in (i, j) if k < size - 1]
                product = powers[p][2 - len(x)]
                for factor in x:
                    product = product * factor
                sums.append(F.coalesce(F.sum(F.when(complete, product)), F.lit(0.0)).alias(f"{p}_{i}_{j}"))
    found = rows.agg(*sums).first()
    out = []
    for p in config.PLATFORMS:
        moments = np.array([[found[f"{p}_{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)])
        model = _least_squares(moments)
        for k, m in enumerate(ASPECTS):
            fit = (None, None, None) if model is None else (float(model[0][k]), float(model[1][k]), model[2])
            out.append((config.PLATFORM_NAME[p], m, int(moments[0, 0]), *fit))
    return short_main.sparkSession.createDataFrame(out, "platform string, predictor string, n bigint, coefficient double, std_coefficient double, r2 double")


def joint_driver_factors(short_main: DataFrame) -> DataFrame:
    """What sets drivers who also work for the competitor apart from exclusive ones: a logistic model of ratings, months on the platform and full-time work.

    Rows with ``active_joint`` 0 or 1 and all six factors count. Equal rows are counted once with their number as weight, so the model is fitted to few rows
    however many responses there are. ``odds_ratio`` above 1 means that joint drivers are likelier as the factor grows. It and ``coefficient`` are NULL
    if no finite or no single model is best, for instance if a factor tells the two kinds of drivers apart without fail.
    """
    spark = short_main.sparkSession
    factors = {**{m: _c(f"{config.HOME}_{m}_satisfaction") for m in ASPECTS}, "months": _c(f"{config.HOME}_LOC"), "full_time": equals("cooperation_type", "Full-Time")}
    rows = short_main.where("active_joint IN (0, 1)").select(_c("active_joint").cast("double").alias("joint"), *(x.cast("double").alias(f) for f, x in factors.items()))
    path = f"{run_folder(spark, 'joint_driver_factors')}/rows"
    rows.dropna().groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("double").alias("n")).write.parquet(path)
    rows = spark.read.parquet(path)

    terms = [F.lit(1.0), *map(_c, factors), _c("joint")]
    sums = rows.agg(*(F.coalesce(F.sum(_c("n") * a * b), F.lit(0.0)) for a in terms for b in terms)).first()
    moments = np.array(sums).reshape(len(terms), -1)
    slopes = [None] * len(factors)
    if _correlations(moments, len(factors)) is not None:
        model = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="joint", weightCol="n", maxIter=FITS, tol=1e-9).fit(
            VectorAssembler(inputCols=list(factors), outputCol="features").transform(rows))
        if model.summary.numIterations < FITS:  # without a finite best model the slopes grow for ever
            slopes = [float(x) for x in model.coefficients]
    n, joint = moments[0, 0], moments[0, -1]
    out = [(f, int(n), float(moments[k, -1] / joint) if joint else None, float((moments[0, k] - moments[k, -1]) / (n - joint)) if n > joint else None,
            slope, None if slope is None else float(np.exp(slope))) for k, (f, slope) in enumerate(zip(factors, slopes), 1)]
    return spark.createDataFrame(out, "factor string, n bigint, joint_avg double, exclusive_avg double, coefficient double, odds_ratio double")
