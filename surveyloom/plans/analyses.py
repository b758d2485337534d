"""Per-week, per-city analyses of the less frequent questions.

* :func:`rating_battery` — answer count and mean of rating questions.
* :func:`choice_crosstab` — count and share of each answer to single-choice questions.
* :func:`multiselect_incidence` / :func:`multiselect_incidence_long` — share of a
  multi-select question's respondents who picked each option, from wide flags
  or from long answer rows; respondents are distinct ids.
* :func:`car_service_review` and :func:`trip_problem_review` — the platforms' car services, and trips gone wrong.
* :func:`approx_respondents_by_city_week` — quick sizing of cells.

Distinct respondents are counted by first reducing to one row per
(respondent, cell) with a grouped aggregate and then counting, so both steps
are partial-aggregated shuffles and no group is collected into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyloom import config
from surveyloom.functions import paired
from surveyloom.functions.metrics import count_where, pct, ratio
from surveyloom.functions.text import equals, label, present, present_label
from surveyloom.operators.tabulate import stack, with_share

RATING_QUESTIONS = (
    "snapp_refer_others", "tapsi_refer_others", "snapp_speed_satisfaction", "tapsi_speed_satisfaction",
    "snapp_distancetooring_time_satisfaction", "tapsi_distancetooring_time_satisfaction",
)
CHOICE_QUESTIONS = (
    "snapp_register_type", "tapsi_register_type", "snapp_better_income", "tapsi_better_income",
    "max_demand", "demand_process", "gps_problem", "snapp_CS_satisfaction_important_reason",
)
MULTISELECT_QUESTIONS = ("decline_reason", "navigation_familiarity", "navigation_installed", "navigation_used")


def _c(name: str) -> Column:
    return F.col(name)


def _city_main(short_main: DataFrame) -> DataFrame:
    return short_main.select("recordID", _c("yearweek").cast("int").alias("yearweek"),
                             present_label("city").alias("city")).where(_c("city").isNotNull())


def rating_battery(short_main: DataFrame, short_rare: DataFrame,
                   questions: Sequence[str] = RATING_QUESTIONS) -> DataFrame:
    """Answer count (non-NULL) and mean per (yearweek, city, question).

    Every (main row, rare row) pair of a response counts. The rare rows are
    first summed per id (count and sum of each question's values) and joined
    many-to-one to the main rows, so the pairs are never formed.
    """
    summary = paired.summarise_by_id(short_rare, paired.value_parts(questions))
    rows = paired.weighted_rows(_city_main(short_main), summary, how="inner")
    long = stack(rows, ["yearweek", "city"], [
        {"question": F.lit(q), "_n": _c(paired.part(q, "n")), "_s": _c(paired.part(q, "s"))} for q in questions])
    return long.groupBy("yearweek", "city", "question").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("answered"),
        F.try_divide(F.sum("_s"), F.sum("_n").cast("double")).alias("mean"))


def _side_by_side(short_main: DataFrame, short_rare: DataFrame, side: str,
                  sides: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """Sums of rare-row quantities per (yearweek, city) and side, over all (main row, rare row) pairs.

    ``sides`` has the same quantities for every side; each group gets a row for every side. The rare rows are summed per id first.
    """
    parts = {f"_{k}_{name}": x for k, own in enumerate(sides.values()) for name, x in own.items()}
    rows = paired.weighted_rows(_city_main(short_main), paired.summarise_by_id(short_rare, parts), how="inner")
    names = list(next(iter(sides.values())))
    long = stack(rows, ["yearweek", "city"], [
        {side: F.lit(s), **{name: _c(f"_{k}_{name}").cast("double") for name in names}} for k, s in enumerate(sides)])
    return long.groupBy("yearweek", "city", side).agg(*[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in names])


def _one(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("int")


def car_service_review(short_main: DataFrame, short_rare: DataFrame) -> DataFrame:
    """Awareness, use, satisfaction and recommendation of each platform's car service, per (yearweek, city).

    Every question has its own respondents: a rating counts without an answer to the questions before it.
    """
    def quantities(s: str) -> dict[str, Column]:
        return {"familiar": _one(present(f"{s}_familiar")), "familiar_yes": _one(equals(f"{s}_familiar", config.YES)),
                "used": _one(present(f"{s}_use_ever")), "used_yes": _one(equals(f"{s}_use_ever", config.YES)),
                "rated": _one(_c(f"{s}_satisfaction_overall").isNotNull()), "rating": _c(f"{s}_satisfaction_overall"),
                "recommended": _one(_c(f"{s}_recommend").isNotNull()), "score": _c(f"{s}_recommend")}

    sums = _side_by_side(short_main, short_rare, "service", {s: quantities(s) for s in config.CAR_SERVICES})
    count = lambda name, out: _c(name).cast("bigint").alias(out)
    return sums.select(
        "yearweek", "city", "service",
        count("familiar", "familiar_n"), pct(_c("familiar_yes"), _c("familiar")).alias("familiar_pct"),
        count("used", "used_n"), pct(_c("used_yes"), _c("used")).alias("used_pct"),
        count("rated", "rated_n"), ratio(_c("rating"), _c("rated")).alias("satisfaction_avg"),
        count("recommended", "recommend_n"), ratio(_c("score"), _c("recommended")).alias("recommend_avg"))


def trip_problem_review(short_main: DataFrame, short_rare: DataFrame) -> DataFrame:
    """The stage at which GPS fails, and fares left unpaid by passengers, per (yearweek, city) and platform.

    The stage percentages, with ``other_pct`` for unlisted answers, add up to 100. ``unpaid_avg`` includes drivers without unpaid fares.
    """
    def quantities(p: str) -> dict[str, Column]:
        stage, unpaid, paid_back = f"{p}_gps_stage", _c(f"{p}_unpaid_by_passenger_count"), f"{p}_compensate_unpaid_by_passenger"
        return {"gps": _one(present(stage)), **{key: _one(equals(stage, answer)) for answer, key in config.GPS_STAGES},
                "asked": _one(unpaid.isNotNull()), "some": _one(unpaid > 0), "unpaid": unpaid,
                "compensated": _one(present(paid_back)), "compensated_yes": _one(equals(paid_back, config.YES))}

    sums = _side_by_side(short_main, short_rare, "platform", {config.PLATFORM_NAME[p]: quantities(p) for p in config.PLATFORMS})
    stages = [key for _, key in config.GPS_STAGES]
    return sums.select(
        "yearweek", "city", "platform", _c("gps").cast("bigint").alias("gps_n"),
        *[pct(_c(key), _c("gps")).alias(f"{key}_pct") for key in stages],
        pct(_c("gps") - sum(map(_c, stages)), _c("gps")).alias("other_pct"),
        _c("asked").cast("bigint").alias("unpaid_n"), pct(_c("some"), _c("asked")).alias("unpaid_pct"),
        ratio(_c("unpaid"), _c("asked")).alias("unpaid_avg"),
        _c("compensated").cast("bigint").alias("compensated_n"), pct(_c("compensated_yes"), _c("compensated")).alias("compensated_pct"))


def choice_crosstab(short_main: DataFrame, short_rare: DataFrame,
                    questions: Sequence[str] = CHOICE_QUESTIONS) -> DataFrame:
    """Count and share of each answer among those who answered, per (yearweek, city, question).

    Every (main row, rare row) pair of a response counts. Each side is first
    reduced to distinct keys per id with a multiplicity — (yearweek, city) of
    the main rows, (question, answer) of the rare rows — so the join pairs
    distinct keys, bounded by the weeks, cities and answers, never rows.
    """
    main = _city_main(short_main).groupBy("recordID", "yearweek", "city").agg(F.count(F.lit(1)).alias("_m"))
    answers = stack(short_rare, ["recordID"], [
        {"question": F.lit(q), "answer": present_label(q)} for q in questions
    ]).where(_c("answer").isNotNull()).groupBy("recordID", "question", "answer").agg(
        F.count(F.lit(1)).alias("_a"))
    pairs = main.join(answers, "recordID", "inner")
    agg = pairs.groupBy("yearweek", "city", "question", "answer").agg(
        F.sum(_c("_m") * _c("_a")).alias("n"))
    return with_share(agg, "n", ["yearweek", "city", "question"])


def _respondent_incidence(per_answer: DataFrame, cell: Sequence[str], option: str) -> DataFrame:
    """From one row per (respondent, cell, option) with 0/1 flags _ans/_pick, count respondents."""
    respondents = count_where(_c("_ans") == 1)
    picked = count_where(_c("_pick") == 1)
    return per_answer.groupBy(*cell, option).agg(respondents.alias("respondents"), picked.alias("picked"))


def multiselect_incidence(city_pairs: DataFrame, wide: DataFrame,
                          questions: Sequence[str] = MULTISELECT_QUESTIONS) -> DataFrame:
    """Share of each question's respondents who picked each option, from ``question__option`` flags.

    A respondent answered a question when any of its flags is non-NULL and
    picked an option when its flag is 1. Cells are (yearweek of the wide
    row, city of the respondent).
    """
    flags = [c for c in wide.columns if "__" in c and c.split("__", 1)[0] in questions]
    branches = []
    for q in questions:
        qflags = [f for f in flags if f.split("__", 1)[0] == q]
        if not qflags:
            continue
        answered = F.greatest(*[_c(f).isNotNull() for f in qflags])
        for f in qflags:
            branches.append({"question": F.lit(q), "option": F.lit(f.split("__", 1)[1]),
                             "_ans": answered, "_pick": F.coalesce(_c(f) == 1, F.lit(False))})
    rows = wide.select("recordID", _c("yearweek").cast("int").alias("yearweek"), *flags)
    long = stack(rows, ["recordID", "yearweek"], branches).where(_c("_ans"))
    # One row per (respondent, week, option) before the join: repeated rows of an id collapse here.
    per_id = long.groupBy("recordID", "yearweek", "question", "option").agg(
        F.max(_c("_ans").cast("int")).alias("_ans"), F.max(_c("_pick").cast("int")).alias("_pick"))
    joined = per_id.join(city_pairs, "recordID", "inner")
    out = _respondent_incidence(joined, ["yearweek", "city", "question"], "option")
    return out.withColumn("pct", pct(_c("picked"), _c("respondents")))


def multiselect_incidence_long(city_pairs: DataFrame, long_table: DataFrame) -> DataFrame:
    """Share of each multi-select question's respondents who gave each answer, from long rows.

    Repeated rows count once: respondents and pickers are distinct ids.
    """
    # Every answer also counts as an answer without text, whose rows are the question's respondents.
    rows = long_table.where((label("question_type") == "multi") & present("answer")).select(
        "recordID", _c("yearweek").cast("int").alias("yearweek"), label("question").alias("question"),
        F.explode(F.array(label("answer"), F.lit(None).cast("string"))).alias("answer"),
    ).distinct()
    cell = ["yearweek", "city", "question"]
    counts = rows.join(city_pairs, "recordID", "inner").groupBy(*cell, "answer").agg(F.count(F.lit(1)).alias("picked"))
    respondents = F.max(F.when(_c("answer").isNull(), _c("picked"))).over(Window.partitionBy(*cell))
    return counts.withColumn("respondents", respondents).where(_c("answer").isNotNull()).select(
        *cell, "answer", "respondents", "picked", pct(_c("picked"), _c("respondents")).alias("pct"))


def approx_respondents_by_city_week(short_main: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ estimate of distinct respondents per (city, yearweek)."""
    rows = short_main.select("recordID", present_label("city").alias("city"),
                             _c("yearweek").cast("int").alias("yearweek")).where(
        _c("city").isNotNull() & _c("yearweek").isNotNull())
    return rows.groupBy("city", "yearweek").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("recordID", rsd).cast("double").alias("respondents_est"),
    )
