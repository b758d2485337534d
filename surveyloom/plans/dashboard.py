"""The twenty dashboard views.

Each view is a function of the row-level inputs returning a lazy DataFrame.
Views over :func:`surveyloom.plans.base.base_rows` count every paired
main/rare row; they aggregate with :mod:`surveyloom.functions.paired`, which
weights main rows by their number of pairs instead of forming the pairs. Text labels are compared without trailing spaces; ``''`` and
NULL are "no answer". Weekly views drop rows without a week key. A gate
(``min_n``) removes groups with fewer base rows.

Every view is one aggregation over one scan of its input; views that report
several dimensions, platforms or flags turn each row into keyed rows first
(:func:`surveyloom.operators.tabulate.stack`) rather than unioning scans.
Windows (shares of a total) run only after aggregation, on small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyloom import config
from surveyloom.functions import metrics as plain
from surveyloom.functions.metrics import pct
from surveyloom.functions.paired import (
    WEIGHT, count_where, mean, mean_where, n_rows, nps, nps_parts, rare_mean, rate, sum_where, total,
)
from surveyloom.functions.text import equals, label, present_label
from surveyloom.operators.tabulate import stack, with_share
from surveyloom.plans.base import BASE_SUMMARY_COLUMNS, driver_type

S, T = config.HOME, config.RIVAL


def _joint():
    return F.col("active_joint") == 1


def _excl():
    return F.col("active_joint") == 0


def _c(name: str):
    return F.col(name)


def _weekly(base: DataFrame) -> DataFrame:
    return base.where(_c("yearweek").isNotNull())


def _city(base: DataFrame) -> DataFrame:
    return base.withColumn("city", present_label("city")).where(_c("city").isNotNull())


def _gate(df: DataFrame, n: str, min_n: int | None) -> DataFrame:
    return df if not min_n else df.where(_c(n) >= min_n)


def weekly_satisfaction(base: DataFrame, min_n: int = config.GATE_WEEKLY) -> DataFrame:
    """Weekly rating means per platform, home-minus-competitor gaps, rides, incentives."""
    agg = _weekly(base).groupBy(_c("yearweek").cast("int").alias("yearweek")).agg(
        n_rows().alias("response_count"),
        mean(_c("snapp_fare_satisfaction")).alias("snapp_fare_sat_avg"),
        mean(_c("snapp_req_count_satisfaction")).alias("snapp_req_sat_avg"),
        mean(_c("snapp_income_satisfaction")).alias("snapp_income_sat_avg"),
        mean(_c("snapp_overall_satisfaction_snapp")).alias("snapp_overall_sat_avg"),
        mean(_c("tapsi_fare_satisfaction")).alias("tapsi_fare_sat_avg"),
        mean(_c("tapsi_req_count_satisfaction")).alias("tapsi_req_sat_avg"),
        mean(_c("tapsi_income_satisfaction")).alias("tapsi_income_sat_avg"),
        rare_mean("tapsi_overall_satisfaction_tapsi").alias("tapsi_overall_sat_avg"),
        mean(_c("snapp_ride")).alias("snapp_ride_avg"),
        mean(_c("tapsi_ride")).alias("tapsi_ride_avg"),
        (F.lit(100.0) * mean(_c("active_joint"))).alias("joint_driver_pct"),
        mean(_c("snapp_incentive")).alias("snapp_incentive_avg"),
        mean(_c("tapsi_incentive")).alias("tapsi_incentive_avg"),
        rate(equals("cooperation_type", config.FULL_TIME)).alias("fulltime_pct"),
    )
    return _gate(agg, "response_count", min_n).select(
        "yearweek", "response_count",
        "snapp_fare_sat_avg", "snapp_req_sat_avg", "snapp_income_sat_avg", "snapp_overall_sat_avg",
        "tapsi_fare_sat_avg", "tapsi_req_sat_avg", "tapsi_income_sat_avg", "tapsi_overall_sat_avg",
        (_c("snapp_fare_sat_avg") - _c("tapsi_fare_sat_avg")).alias("fare_sat_gap"),
        (_c("snapp_income_sat_avg") - _c("tapsi_income_sat_avg")).alias("income_sat_gap"),
        (_c("snapp_req_sat_avg") - _c("tapsi_req_sat_avg")).alias("req_sat_gap"),
        "snapp_ride_avg", "tapsi_ride_avg", "joint_driver_pct",
        "snapp_incentive_avg", "tapsi_incentive_avg", "fulltime_pct",
    )


def weekly_nps(base: DataFrame, min_n: int = config.GATE_WEEKLY) -> DataFrame:
    """Weekly Net Promoter Score per platform; the gate counts rows, not scores."""
    agg = _weekly(base).groupBy(_c("yearweek").cast("int").alias("yearweek")).agg(
        n_rows().alias("response_count"),
        *nps_parts("snapp_recommend", "snapp"),
        *nps_parts("tapsidriver_tapsi_recommend", "tapsi"),
    )
    return _gate(agg, "response_count", min_n)


def satisfaction_by_city(base: DataFrame, min_n: int = config.GATE_CITY) -> DataFrame:
    """All-time satisfaction, NPS, rides, tenure and incentive profile per city."""
    agg = _city(base).groupBy("city").agg(
        n_rows().alias("n"),
        mean(_c("snapp_fare_satisfaction")).alias("snapp_fare_avg"),
        mean(_c("snapp_req_count_satisfaction")).alias("snapp_req_avg"),
        mean(_c("snapp_income_satisfaction")).alias("snapp_income_avg"),
        mean(_c("snapp_overall_satisfaction_snapp")).alias("snapp_overall_avg"),
        mean(_c("tapsi_fare_satisfaction")).alias("tapsi_fare_avg"),
        mean(_c("tapsi_req_count_satisfaction")).alias("tapsi_req_avg"),
        mean(_c("tapsi_income_satisfaction")).alias("tapsi_income_avg"),
        rare_mean("tapsi_overall_satisfaction_tapsi").alias("tapsi_overall_avg"),
        nps("snapp_recommend").alias("snapp_nps"),
        nps("tapsidriver_tapsi_recommend").alias("tapsi_nps"),
        mean(_c("snapp_ride")).alias("snapp_ride_avg"),
        mean(_c("tapsi_ride")).alias("tapsi_ride_avg"),
        mean(_c("snapp_LOC")).alias("snapp_loc_avg"),
        mean(_c("tapsi_LOC")).alias("tapsi_loc_avg"),
        (F.lit(100.0) * mean(_c("active_joint"))).alias("joint_driver_pct"),
        mean(_c("snapp_incentive")).alias("snapp_incentive_avg"),
        rate(equals("snapp_gotmessage_text_incentive", config.YES)).alias("got_msg_pct"),
        rate(equals("cooperation_type", config.FULL_TIME)).alias("fulltime_pct"),
    )
    return _gate(agg, "n", min_n)


def satisfaction_by_city_week(base: DataFrame, min_n: int = config.GATE_CITY_WEEK) -> DataFrame:
    """Weekly home and competitor rating means and rides per city."""
    agg = _city(_weekly(base)).groupBy("city", _c("yearweek").cast("int").alias("yearweek")).agg(
        n_rows().alias("n"),
        mean(_c("snapp_fare_satisfaction")).alias("snapp_fare_avg"),
        mean(_c("snapp_req_count_satisfaction")).alias("snapp_req_avg"),
        mean(_c("snapp_income_satisfaction")).alias("snapp_income_avg"),
        mean(_c("snapp_overall_satisfaction_snapp")).alias("snapp_overall_avg"),
        mean(_c("tapsi_fare_satisfaction")).alias("tapsi_fare_avg"),
        rare_mean("tapsi_overall_satisfaction_tapsi").alias("tapsi_overall_avg"),
        mean(_c("snapp_ride")).alias("snapp_ride_avg"),
        mean(_c("tapsi_ride")).alias("tapsi_ride_avg"),
        (F.lit(100.0) * mean(_c("active_joint"))).alias("joint_driver_pct"),
    )
    return _gate(agg, "n", min_n)


def nps_by_city_week(base: DataFrame, min_n: int = config.GATE_CITY_WEEK) -> DataFrame:
    """Weekly Net Promoter Score per city and platform, for city-level NPS trends.

    The per-city routine sheet reports mean recommendation scores; this view
    gives the promoter-minus-detractor score over the same pairs of main and
    rare rows as the national weekly NPS, gated on the city-week base.
    """
    agg = _city(_weekly(base)).groupBy("city", _c("yearweek").cast("int").alias("yearweek")).agg(
        n_rows().alias("n"),
        *nps_parts("snapp_recommend", "snapp"),
        *nps_parts("tapsidriver_tapsi_recommend", "tapsi"),
    )
    return _gate(agg, "n", min_n)


DEMOGRAPHIC_RATING_DIMENSIONS = ("age_group", "cooperation_type", "driver_type", "gender")


def satisfaction_by_demographics(base: DataFrame, min_n: int = config.GATE_DEMOGRAPHIC) -> DataFrame:
    """Rating means and rides per (dimension, category) of four demographic dimensions."""
    values = ["snapp_fare_satisfaction", "snapp_req_count_satisfaction", "snapp_income_satisfaction",
              "snapp_overall_satisfaction_snapp", "tapsi_fare_satisfaction", "snapp_ride",
              *BASE_SUMMARY_COLUMNS]
    rows = base.withColumn("driver_type", driver_type())
    long = stack(rows, values, [
        {"dimension": F.lit(d), "category": present_label(d)} for d in DEMOGRAPHIC_RATING_DIMENSIONS
    ]).where(_c("category").isNotNull())
    agg = long.groupBy("dimension", "category").agg(
        n_rows().alias("n"),
        mean(_c("snapp_fare_satisfaction")).alias("snapp_fare_avg"),
        mean(_c("snapp_req_count_satisfaction")).alias("snapp_req_avg"),
        mean(_c("snapp_income_satisfaction")).alias("snapp_income_avg"),
        mean(_c("snapp_overall_satisfaction_snapp")).alias("snapp_overall_avg"),
        mean(_c("tapsi_fare_satisfaction")).alias("tapsi_fare_avg"),
        rare_mean("tapsi_overall_satisfaction_tapsi").alias("tapsi_overall_avg"),
        mean(_c("snapp_ride")).alias("snapp_ride_avg"),
    )
    return _gate(agg, "n", min_n)


def satisfaction_by_tenure(base: DataFrame, min_n: int = config.GATE_TENURE) -> DataFrame:
    """Home-platform satisfaction, recommendation, rides and tenure by time on the platform."""
    rows = base.withColumn("snapp_age", present_label("snapp_age")).where(_c("snapp_age").isNotNull())
    agg = rows.groupBy("snapp_age").agg(
        n_rows().alias("n"),
        mean(_c("snapp_fare_satisfaction")).alias("snapp_fare_avg"),
        mean(_c("snapp_req_count_satisfaction")).alias("snapp_req_avg"),
        mean(_c("snapp_income_satisfaction")).alias("snapp_income_avg"),
        mean(_c("snapp_overall_satisfaction_snapp")).alias("snapp_overall_avg"),
        rare_mean("snapp_recommend").alias("snapp_recommend_avg"),
        mean(_c("snapp_ride")).alias("snapp_ride_avg"),
        mean(_c("snapp_LOC")).alias("snapp_loc_avg"),
    )
    return _gate(agg, "n", min_n)


PROFILE_DIMENSIONS = ("age", "age_group", "gender", "cooperation_type", "education", "marital_status",
                      "original_job", "active_time", "driver_type", "city")


def demographic_counts(base: DataFrame) -> DataFrame:
    """Respondent counts per category of ten profile dimensions, all weeks, no gate."""
    rows = base.withColumn("driver_type", driver_type())
    long = stack(rows, [WEIGHT], [
        {"dimension": F.lit(d), "category": present_label(F.col(d).cast("string"))} for d in PROFILE_DIMENSIONS
    ]).where(_c("category").isNotNull())
    return long.groupBy("dimension", "category").agg(n_rows().alias("n"))


def incentive_by_week(base: DataFrame, min_n: int = config.GATE_WEEKLY) -> DataFrame:
    """Weekly incentive amounts, ratings, messaging, participation and free-ride volumes.

    The competitor's messaged share divides by the number of joint drivers,
    not by the rows asked, so it can pass 100.
    """
    cf_sum = total(_c("snapp_commfree"))
    ride_sum = total(_c("snapp_ride"))
    agg = _weekly(base).groupBy(_c("yearweek").cast("int").alias("yearweek")).agg(
        n_rows().alias("n"),
        mean(_c("snapp_incentive")).alias("snapp_incentive_avg"),
        (mean(_c("snapp_incentive")) / F.lit(1_000_000.0)).alias("snapp_incentive_m"),
        mean(_c("tapsi_incentive")).alias("tapsi_incentive_avg"),
        mean(_c("snapp_overall_incentive_satisfaction")).alias("snapp_incentive_rating"),
        mean(_c("tapsi_overall_incentive_satisfaction")).alias("tapsi_incentive_rating"),
        rate(equals("snapp_gotmessage_text_incentive", config.YES)).alias("snapp_msg_pct"),
        pct(count_where(equals("tapsi_gotmessage_text_incentive", config.YES)),
            total(_c("active_joint"))).alias("tapsi_msg_pct"),
        rate(equals("snapp_incentive_participation", config.YES)).alias("snapp_part_pct"),
        cf_sum.alias("snapp_commfree_sum"),
        ride_sum.alias("snapp_ride_sum"),
        F.when(ride_sum > 0, pct(cf_sum, ride_sum)).alias("commfree_ride_pct"),
        mean(_c("wheel")).alias("wheel_avg"),
    )
    return _gate(agg, "n", min_n)


def incentive_by_city(base: DataFrame, min_n: int = config.GATE_INCENTIVE_CITY) -> DataFrame:
    """All-time incentive figures per city; competitor figures over joint drivers."""
    cf_sum = total(_c("snapp_commfree"))
    ride_sum = total(_c("snapp_ride"))
    agg = _city(base).groupBy("city").agg(
        n_rows().alias("n"),
        total(_c("active_joint")).cast("bigint").alias("joint_n"),
        mean(_c("snapp_incentive")).alias("snapp_incentive_avg"),
        mean(_c("snapp_overall_incentive_satisfaction")).alias("snapp_incentive_rating"),
        rate(equals("snapp_gotmessage_text_incentive", config.YES)).alias("snapp_msg_pct"),
        rate(equals("snapp_incentive_participation", config.YES)).alias("snapp_part_pct"),
        F.when(ride_sum > 0, pct(cf_sum, ride_sum)).alias("snapp_commfree_pct"),
        mean_where(_c("tapsi_incentive"), _joint()).alias("tapsi_incentive_avg_joint"),
        mean_where(_c("tapsi_overall_incentive_satisfaction"), _joint()).alias("tapsi_incentive_rating_joint"),
        mean(_c("snapp_fare_satisfaction")).alias("snapp_fare_avg"),
        mean(_c("snapp_income_satisfaction")).alias("snapp_income_avg"),
        mean(_c("snapp_req_count_satisfaction")).alias("snapp_req_avg"),
    )
    return _gate(agg, "n", min_n)


def ride_share_by_city_week(base: DataFrame) -> DataFrame:
    """Weekly ride volumes per city by joint and exclusive drivers, with shares of all rides.

    The total adds home rides to all competitor rides (NULL as 0), so it is
    NULL when no home rides were reported at all.
    """
    snapp = total(_c("snapp_ride"))
    all_rides = snapp + total(F.coalesce(_c("tapsi_ride").cast("double"), F.lit(0.0)))
    tapsi_joint = sum_where(_c("tapsi_ride"), _joint())
    agg = _city(_weekly(base)).groupBy("city", _c("yearweek").cast("int").alias("yearweek")).agg(
        n_rows().alias("n"),
        count_where(_joint()).alias("joint_n"),
        count_where(_excl()).alias("exclusive_n"),
        all_rides.alias("total_rides"),
        snapp.alias("snapp_rides"),
        sum_where(_c("snapp_ride"), _excl()).alias("snapp_rides_exclusive"),
        sum_where(_c("snapp_ride"), _joint()).alias("snapp_rides_joint"),
        tapsi_joint.alias("tapsi_rides_joint"),
    )
    positive = _c("total_rides") > 0
    return agg.withColumn(
        "snapp_share_pct", F.when(positive, pct(_c("snapp_rides"), _c("total_rides")))
    ).withColumn(
        "tapsi_share_pct", F.when(positive, pct(_c("tapsi_rides_joint"), _c("total_rides")))
    )


def incentive_amount_by_city(base: DataFrame) -> DataFrame:
    """Respondents per city, incentive amount bracket and platform; competitor over joint drivers."""
    rows = _city(base)
    long = stack(rows, ["city", WEIGHT], [
        {"bracket": present_label("snapp_incentive_rial_details"), "platform": F.lit("Snapp")},
        {"bracket": F.when(_joint(), present_label("tapsi_incentive_rial_details")), "platform": F.lit("Tapsi")},
    ]).where(_c("bracket").isNotNull())
    return long.groupBy("city", "bracket", "platform").agg(n_rows().alias("n"))


def navigation_usage(base: DataFrame) -> DataFrame:
    """Navigation app answers per question context, all drivers."""
    long = stack(base, [WEIGHT], [
        {"context": F.lit("snapp_last_trip"), "app": present_label("snapp_last_trip_navigation")},
        {"context": F.lit("tapsi_default"), "app": present_label("tapsi_navigation_type")},
    ]).where(_c("app").isNotNull())
    return long.groupBy("context", "app").agg(n_rows().alias("n"))


def navigation_by_week(base: DataFrame) -> DataFrame:
    """Weekly count and within-week share of the app used on the last home trip."""
    rows = _weekly(base).select(
        _c("yearweek").cast("int").alias("yearweek"),
        present_label("snapp_last_trip_navigation").alias("app"),
        WEIGHT,
    ).where(_c("app").isNotNull())
    agg = rows.groupBy("yearweek", "app").agg(n_rows().alias("n"))
    return with_share(agg, "n", ["yearweek"])


def incentive_type_counts(wide_main: DataFrame) -> DataFrame:
    """Incidence of each home incentive type among respondents asked (non-NULL flag)."""
    aggs = []
    for i, (opt, _lab, _k) in enumerate(config.INCENTIVE_TYPES):
        flag = _c(f"{S}_incentive_type__{opt}")
        aggs += [F.sum(flag.cast("bigint")).alias(f"s{i}"), F.count(flag).alias(f"a{i}")]
    one = wide_main.agg(*aggs)
    long = stack(one, [], [
        {"incentive_type": F.lit(lab), "n_selected": _c(f"s{i}"), "n_answered": _c(f"a{i}")}
        for i, (_o, lab, _k) in enumerate(config.INCENTIVE_TYPES)
    ]).where(_c("n_answered") > 0)
    return long.withColumn("pct", pct(_c("n_selected"), _c("n_answered")))


def dissatisfaction_mentions(wide_main: DataFrame) -> DataFrame:
    """Mentions of each dissatisfaction reason per platform and their share of the platform's mentions."""
    aggs = []
    branches = []
    for p in config.PLATFORMS:
        q = config.DISSATISFACTION_QUESTION[p]
        for opt, lab, _k in config.DISSATISFACTION_REASONS:
            name = f"{p}_{opt}"
            aggs.append(F.coalesce(F.sum(_c(f"{q}__{opt}").cast("bigint")), F.lit(0)).alias(name))
            branches.append({"platform": F.lit(config.PLATFORM_NAME[p]), "reason": F.lit(lab),
                             "mentions": _c(name)})
    long = stack(wide_main.agg(*aggs), [], branches)
    return with_share(long, "mentions", ["platform"])


def _answer_distribution(long_table: DataFrame) -> DataFrame:
    rows = long_table.select(
        label("question").alias("question"), present_label("answer").alias("answer")
    ).where(_c("answer").isNotNull())
    agg = rows.groupBy("question", "answer").agg(plain.n_rows().alias("n"))
    # Totals are joined, not windowed: a free-text question has about as many answers as rows.
    totals = rows.groupBy(F.col("question").alias("_question")).agg(plain.n_rows().alias("_total"))
    return agg.join(totals, F.col("question").eqNullSafe(F.col("_question"))).select(
        "question", "answer", "n", pct(F.col("n"), F.col("_total")).alias("share_pct"))


def answer_distribution(long_main: DataFrame) -> DataFrame:
    """Count of each answer per question of the long main table, with its share of the question."""
    return _answer_distribution(long_main)


def rare_answer_distribution(long_rare: DataFrame) -> DataFrame:
    """The answer distribution of the rare long table."""
    return _answer_distribution(long_rare)


def answers_by_city(long_rare: DataFrame, city_pairs: DataFrame) -> DataFrame:
    """Rare long answers counted per question, answer and respondent city.

    ``city_pairs`` are distinct (recordID, city) pairs; an id with two cities
    counts in both.
    """
    rows = long_rare.select(
        "recordID", label("question").alias("question"), present_label("answer").alias("answer")
    ).where(_c("answer").isNotNull())
    # Counted per (respondent, question, answer) before the join, so repeated rows of an id collapse first.
    per_id = rows.groupBy("recordID", "question", "answer").agg(plain.n_rows().alias("_k"))
    return per_id.join(city_pairs, "recordID", "inner").groupBy("question", "answer", "city").agg(
        F.sum("_k").alias("n")
    )


def kpi_summary(base: DataFrame) -> DataFrame:
    """One row of headline figures over all base rows."""
    city = present_label("city")
    gender = present_label("gender")
    age_group = present_label("age_group")
    cols = [
        n_rows().alias("responses"),
        F.count_distinct(_c("yearweek")).alias("weeks"),
        F.count_distinct(city).alias("cities"),
        (F.lit(100.0) * mean(_c("active_joint"))).alias("joint_pct"),
        rate(equals("cooperation_type", config.FULL_TIME)).alias("fulltime_pct"),
        pct(count_where(gender == config.MALE), count_where(gender.isNotNull())).alias("male_pct"),
        pct(count_where(age_group == config.YOUNG), count_where(age_group.isNotNull())).alias("young_pct"),
    ]
    recommend = {S: "snapp_recommend", T: "tapsidriver_tapsi_recommend"}
    for p in config.PLATFORMS:
        cols += [
            mean(_c(f"{p}_fare_satisfaction")).alias(f"{p}_fare_avg"),
            mean(_c(f"{p}_income_satisfaction")).alias(f"{p}_income_avg"),
            mean(_c(f"{p}_req_count_satisfaction")).alias(f"{p}_req_avg"),
            rare_mean(f"{p}_CS_satisfaction_overall").alias(f"{p}_cs_avg"),
            nps(recommend[p]).alias(f"{p}_nps"),
            (mean(_c(f"{p}_incentive")) / F.lit(1_000_000.0)).alias(f"{p}_incentive_m"),
            mean(_c(f"{p}_ride")).alias(f"{p}_ride_avg"),
        ]
    return base.agg(*cols)


PERSONA_CITY_DIMENSIONS = ("cooperation_type", "age_group", "gender", "active_time")


def persona_by_city(base: DataFrame) -> DataFrame:
    """Count and share of each category of four profile dimensions per city."""
    long = stack(_city(base), ["city", WEIGHT], [
        {"dimension": F.lit(d), "category": present_label(d)} for d in PERSONA_CITY_DIMENSIONS
    ]).where(_c("category").isNotNull())
    agg = long.groupBy("city", "dimension", "category").agg(n_rows().alias("n"))
    return with_share(agg, "n", ["city", "dimension"])


def weekly_scorecard(base: DataFrame, min_n: int = config.GATE_WEEKLY) -> DataFrame:
    """Weekly headline figures of the satisfaction, NPS and incentive views, aligned by week.

    The three views share their grain and their gate, so the scorecard is
    computed in one aggregation over the base instead of joining three.
    """
    cf_sum = total(_c("snapp_commfree"))
    ride_sum = total(_c("snapp_ride"))
    agg = _weekly(base).groupBy(_c("yearweek").cast("int").alias("yearweek")).agg(
        n_rows().alias("response_count"),
        mean(_c("snapp_overall_satisfaction_snapp")).alias("snapp_overall_sat_avg"),
        (F.lit(100.0) * mean(_c("active_joint"))).alias("joint_driver_pct"),
        nps("snapp_recommend").alias("snapp_nps"),
        nps("tapsidriver_tapsi_recommend").alias("tapsi_nps"),
        rate(equals("snapp_gotmessage_text_incentive", config.YES)).alias("snapp_msg_pct"),
        F.when(ride_sum > 0, pct(cf_sum, ride_sum)).alias("commfree_ride_pct"),
    )
    return _gate(agg, "response_count", min_n)
