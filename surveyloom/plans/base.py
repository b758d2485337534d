"""Row-level inputs shared by the views.

* :func:`base_rows` is the input of the dashboard views: every main response
  paired with each of its rare rows — carried as main rows with a pair weight
  and a per-id summary of the rare answers the views read
  (:mod:`surveyloom.functions.paired`), so no pair is formed.
* :func:`paired_rows` forms the pairs themselves, for the row-level view.
* :func:`routine_rows` is the input of the weekly routine sheets: main rows
  with a city, labels trimmed, grouped by week and city.

Joins are on ``recordID`` alone. Both sides are large survey tables, so Spark
plans a shuffle (sort-merge) join; Catalyst prunes each side to the columns a
view reads before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyloom import config
from surveyloom.functions import paired
from surveyloom.functions.text import label, present_label
from surveyloom.functions.weeks import week_label

LEADING = ("recordID", "datetime", "_source_file", "weeknumber", "yearweek")
ROUTINE_KEYS = ("yearweek", "weeknumber", "city")

# Rare answers the dashboard views read: means of ratings and scores, and the bands of the 0-10 scores.
DASHBOARD_RARE_MEANS = ("snapp_recommend", "tapsidriver_tapsi_recommend", "tapsi_overall_satisfaction_tapsi",
                        "snapp_CS_satisfaction_overall", "tapsi_CS_satisfaction_overall")
DASHBOARD_RARE_SCORES = ("snapp_recommend", "tapsidriver_tapsi_recommend")
BASE_SUMMARY_COLUMNS = tuple(paired.summary_columns(DASHBOARD_RARE_MEANS, DASHBOARD_RARE_SCORES))
# Main columns the dashboard views read: keys, profile, ratings, rides, incentives, messaging and navigation.
DASHBOARD_MAIN_COLUMNS = (
    "recordID", "yearweek", "city", "gender", "age", "age_group", "education", "marital_status", "original_job",
    "active_time", "cooperation_type", "active_joint", "snapp_age", "snapp_LOC", "tapsi_LOC",
    "snapp_fare_satisfaction", "tapsi_fare_satisfaction", "snapp_req_count_satisfaction",
    "tapsi_req_count_satisfaction", "snapp_income_satisfaction", "tapsi_income_satisfaction",
    "snapp_overall_incentive_satisfaction", "tapsi_overall_incentive_satisfaction",
    "snapp_overall_satisfaction_snapp", "snapp_ride", "tapsi_ride", "snapp_commfree", "snapp_incentive",
    "tapsi_incentive", "snapp_incentive_rial_details", "tapsi_incentive_rial_details",
    "snapp_gotmessage_text_incentive", "tapsi_gotmessage_text_incentive", "snapp_incentive_participation",
    "snapp_last_trip_navigation", "tapsi_navigation_type", "wheel",
)


def base_rows(short_main: DataFrame, short_rare: DataFrame) -> DataFrame:
    """Main rows standing for their pairs with rare rows: pair weight ``_w`` and rare summary parts.

    A main row whose id has ``r`` rare rows counts ``max(r, 1)`` times; the
    views aggregate with :mod:`surveyloom.functions.paired`. Week and city
    always come from the main row.
    """
    summary = paired.rare_summary(short_rare, DASHBOARD_RARE_MEANS, DASHBOARD_RARE_SCORES)
    return paired.weighted_rows(short_main, summary)


def paired_rows(short_main: DataFrame, short_rare: DataFrame) -> DataFrame:
    """Each main row paired with every rare row of its id, or with none.

    A repeated id multiplies rows. Rare columns keep their own names; the
    rare copy of the leading columns is dropped.

    The left join is written as an inner join plus the main rows without a
    rare row (a left-anti join): adaptive execution can split a skewed
    partition of either side of an inner join, but only the kept side of a
    left join, so an id with very many rare rows is still spread over tasks.
    """
    rare_cols = [c for c in short_rare.columns if c not in LEADING]
    rare = short_rare.select("recordID", *rare_cols)
    matched = short_main.join(rare, "recordID", "inner")
    alone = short_main.join(rare.select("recordID"), "recordID", "left_anti").select(
        *short_main.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in rare.schema.fields[1:]])
    return matched.unionByName(alone)


def driver_type(tapsi_ride: str = "tapsi_ride") -> Column:
    """'Snapp Exclusive' when the driver reports no competitor rides, else 'Joint'."""
    r = F.col(tapsi_ride)
    return F.when(r.isNull() | (r == 0), F.lit(config.EXCLUSIVE)).otherwise(F.lit(config.JOINT))


def response_base(short_main: DataFrame, short_rare: DataFrame) -> DataFrame:
    """The row-level response view with week label, driver type and renamed rating sources.

    Overall ratings come from ``snapp_overall_satisfaction_snapp`` (main) and
    ``tapsi_overall_satisfaction_tapsi`` (rare); incentive ratings from
    ``{p}_overall_incentive_satisfaction``; the competitor recommendation
    from ``tapsidriver_tapsi_recommend``. The rare columns
    ``{p}_overall_satisfaction`` and ``{p}_incentive_satisfaction`` are not used.
    """
    b = paired_rows(short_main, short_rare)
    return b.select(
        F.col("recordID").cast("bigint").alias("recordID"),
        F.col("yearweek").cast("int").alias("yearweek"),
        week_label("yearweek").alias("week_label"),
        F.col("weeknumber").cast("int").alias("weeknumber"),
        label("city").alias("city"),
        driver_type().alias("driver_type"),
        F.col("active_joint").cast("int").alias("active_joint"),
        "cooperation_type",
        F.col("snapp_ride").cast("double").alias("snapp_ride"),
        F.col("tapsi_ride").cast("double").alias("tapsi_ride"),
        F.col("snapp_fare_satisfaction").cast("int").alias("snapp_fare_satisfaction"),
        F.col("tapsi_fare_satisfaction").cast("int").alias("tapsi_fare_satisfaction"),
        F.col("snapp_overall_satisfaction_snapp").cast("int").alias("snapp_overall"),
        F.col("tapsi_overall_satisfaction_tapsi").cast("int").alias("tapsi_overall"),
        F.col("snapp_overall_incentive_satisfaction").cast("int").alias("snapp_incentive_rating"),
        F.col("tapsi_overall_incentive_satisfaction").cast("int").alias("tapsi_incentive_rating"),
        F.col("snapp_recommend").cast("int").alias("snapp_recommend"),
        F.col("tapsidriver_tapsi_recommend").cast("int").alias("tapsi_recommend"),
        F.col("snapp_incentive").cast("double").alias("snapp_incentive"),
        F.col("tapsi_incentive").cast("double").alias("tapsi_incentive"),
    )


def routine_rows(short_main: DataFrame) -> DataFrame:
    """Main rows with a city, the city label trimmed ('' is a city)."""
    return short_main.where(F.col("city").isNotNull()).withColumn("city", label("city"))


TOTAL_CITY = "Total"


def with_total_city(short_main: DataFrame, total: str = TOTAL_CITY) -> DataFrame:
    """Main rows with a city twice: under their own city and under ``total``.

    Any per-city sheet built on the result gains a pooled row for all cities,
    computed from the responses (not averaged from city rows), in the same
    scan and aggregation. Rows without a city stay single and cityless.
    """
    city = F.col("city")
    copies = F.when(city.isNull(), F.array(city)).otherwise(F.array(city, F.lit(total)))
    others = [F.col(f"`{c}`") for c in short_main.columns if c != "city"]
    return short_main.select(*others, F.explode(copies).alias("city"))


def city_pairs(short_main: DataFrame) -> DataFrame:
    """Distinct (recordID, city) pairs of main rows with a present city."""
    return (
        short_main.select("recordID", present_label("city").alias("city"))
        .where(F.col("city").isNotNull())
        .distinct()
    )
