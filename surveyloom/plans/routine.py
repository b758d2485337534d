"""The weekly routine sheets.

Each sheet reads main responses that carry a city (``''`` is a city; labels
lose trailing spaces) and aggregates them per (yearweek, weeknumber, city),
keeping NULL week keys as their own groups. Sheets have no gate: they expose
the base counts that the measures in :mod:`surveyloom.operators.measures`
gate on.

Sheets that report several platforms or segments emit one keyed row per
platform or segment from each response (a narrow ``inline``), so each sheet
is still one scan and one aggregation. Segments may overlap; membership is a
flag, not a filter, so every group gets every segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyloom import config
from surveyloom.functions import paired
from surveyloom.functions.metrics import (
    count_where, mean, mean_where, n_rows, pct, rate, sum0,
)
from surveyloom.functions.text import equals, label, present, present_label, whole_number_text
from surveyloom.operators.tabulate import sort_key, sort_key_by_group, stack
from surveyloom.plans.base import ROUTINE_KEYS, TOTAL_CITY, routine_rows

S, T = config.HOME, config.RIVAL
KEYS = list(ROUTINE_KEYS)


def _c(name: str) -> Column:
    return F.col(name)


def _joint() -> Column:
    return _c("active_joint") == 1


def _excl() -> Column:
    return _c("active_joint") == 0


def _yes(col: str) -> Column:
    return equals(col, config.YES)


def _typed_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("yearweek", _c("yearweek").cast("int")).withColumn(
        "weeknumber", _c("weeknumber").cast("int"))


def satisfaction_review(short_main: DataFrame, keys: tuple[str, ...] = ROUTINE_KEYS) -> DataFrame:
    """Incentive participation and satisfaction by cooperation type, plus an 'All Drivers' row.

    The 'All Drivers' row is computed from the group's responses, not from
    the type rows; a NULL cooperation type is its own row.
    """
    rows = _typed_keys(routine_rows(short_main))
    long = stack(rows, [
        *keys, "active_joint", "snapp_incentive_participation", "snapp_gotmessage_text_incentive",
        "tapsi_incentive_participation", "tapsi_gotmessage_text_incentive",
        *[f"{p}_{m}" for p in config.PLATFORMS for m in (
            "overall_incentive_satisfaction", "fare_satisfaction", "req_count_satisfaction",
            "income_satisfaction")],
    ], [
        {"_total": F.lit(False), "segment": label("cooperation_type")},
        {"_total": F.lit(True), "segment": F.lit(None).cast("string")},
    ])
    aggs = [n_rows().alias("n"), count_where(_joint()).alias("n_joint")]
    for p, base_name, base in ((S, "all", None), (S, "joint", _joint()), (T, "joint", _joint())):
        part, msg = _yes(f"{p}_incentive_participation"), _yes(f"{p}_gotmessage_text_incentive")
        b = F.lit(True) if base is None else base
        prefix = f"{p}_{base_name}"
        aggs += [
            rate(part, base).alias(f"{prefix}_part_pct"),
            rate(part, b & msg).alias(f"{prefix}_part_msg_pct"),
            mean_where(_c(f"{p}_overall_incentive_satisfaction"), b).alias(f"{prefix}_incentive_avg"),
            mean_where(_c(f"{p}_fare_satisfaction"), b).alias(f"{prefix}_fare_avg"),
            mean_where(_c(f"{p}_req_count_satisfaction"), b).alias(f"{prefix}_req_avg"),
            mean_where(_c(f"{p}_income_satisfaction"), b).alias(f"{prefix}_income_avg"),
        ]
    agg = long.groupBy(*keys, "_total", "segment").agg(*aggs)
    return agg.withColumn(
        "segment", F.when(_c("_total"), F.lit(config.ALL_DRIVERS)).otherwise(_c("segment"))
    ).drop("_total")


def satisfaction_sheet(short_main: DataFrame, min_n: int = config.GATE_MEASURE) -> DataFrame:
    """The satisfaction review as report cells: one row per week, segment, city or pooled Total, and metric, with its place on the colour scale.

    A value is blank if fewer than ``min_n`` drivers stand behind it. Ratings lie on a fixed scale from 1 to 5, percentages on the range of
    the cities' shown values in their week and segment. Total has no place, nor has any value where all shown ones are equal.
    """
    rows = short_main.where(_c("yearweek").isNotNull() & _c("city").isNotNull())
    rows = rows.withColumn("is_total", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "city", F.when(_c("is_total"), F.lit(TOTAL_CITY)).otherwise(_c("city")))
    keys = ["yearweek", "city", "is_total"]
    sheet = satisfaction_review(rows, tuple(keys))
    metrics = [c for c in sheet.columns if c.endswith(("_pct", "_avg"))]
    cells = stack(sheet, [*keys, "segment"], [
        {"metric": F.lit(m), "value": F.when(_c("n" if m.startswith(f"{S}_all_") else "n_joint") >= min_n, _c(m))} for m in metrics])
    shown = F.when(~_c("is_total"), _c("value"))
    group = Window.partitionBy("yearweek", "segment", "metric")
    cells = cells.withColumns({"_lo": F.min(shown).over(group), "_hi": F.max(shown).over(group)})
    place = F.when(_c("metric").endswith("_avg"), (_c("value") - 1) / 4).otherwise(F.try_divide(_c("value") - _c("_lo"), _c("_hi") - _c("_lo")))
    return cells.select("yearweek", "segment", "city", "is_total", "metric", "value",
                        F.when(~_c("is_total") & (_c("_lo") != _c("_hi")), place).alias("position"))


def cities_overview(short_main: DataFrame) -> DataFrame:
    """Bases, joint share, tenure months and messaging reach per week and city.

    E_n is every row, F_n the joint drivers (active_joint = 1) and G_n those
    with competitor tenure (tapsi_LOC > 0).
    """
    g = _c("tapsi_LOC") > 0
    msg_s, msg_t = _yes("snapp_gotmessage_text_incentive"), _yes("tapsi_gotmessage_text_incentive")
    return _typed_keys(routine_rows(short_main)).groupBy(*KEYS).agg(
        n_rows().alias("E_n"),
        count_where(_joint()).alias("F_n"),
        count_where(g).alias("G_n"),
        rate(_joint()).alias("joint_pct"),
        rate(g).alias("g_pct"),
        mean(_c("snapp_LOC")).alias("snapp_loc_all"),
        mean_where(_c("snapp_LOC"), _joint()).alias("snapp_loc_joint"),
        rate(msg_s).alias("snapp_msg_all"),
        rate(msg_s, _joint()).alias("snapp_msg_joint"),
        mean_where(_c("tapsi_LOC"), _joint()).alias("tapsi_loc_joint"),
        mean_where(_c("tapsi_LOC"), g).alias("tapsi_loc_g"),
        rate(msg_t, _joint()).alias("tapsi_msg_joint"),
        rate(msg_t, g).alias("tapsi_msg_g"),
    )


def ride_share_segments(short_main: DataFrame) -> DataFrame:
    """Ride volumes by joint and exclusive segment and their shares of all rides.

    Sums treat missing rides as 0. The total includes competitor rides of
    non-joint drivers, so the shares may add up to less than 100.
    """
    def s_where(x: str, cond: Column) -> Column:
        return sum0(F.when(cond, _c(x)))

    agg = _typed_keys(routine_rows(short_main)).groupBy(*KEYS).agg(
        n_rows().alias("n"),
        count_where(_joint()).alias("n_joint"),
        count_where(_excl()).alias("n_excl"),
        (sum0(_c("snapp_ride")) + sum0(_c("tapsi_ride"))).alias("total"),
        sum0(_c("snapp_ride")).alias("snapp_rides"),
        s_where("snapp_ride", _excl()).alias("snapp_rides_e"),
        s_where("snapp_ride", _joint()).alias("snapp_rides_j"),
        s_where("tapsi_ride", _joint()).alias("tapsi_rides_j"),
    )
    for src, out in (("snapp_rides", "snapp_pct"), ("snapp_rides_e", "snapp_e_pct"),
                     ("snapp_rides_j", "snapp_j_pct"), ("tapsi_rides_j", "tapsi_j_pct")):
        agg = agg.withColumn(out, pct(_c(src), _c("total")))
    return agg


def part_time_profile(short_main: DataFrame) -> DataFrame:
    """Part-time shares by segment and rides per driver (missing rides count as 0)."""
    part = equals("cooperation_type", config.PART_TIME)
    n_joint = count_where(_joint())
    return _typed_keys(routine_rows(short_main)).groupBy(*KEYS).agg(
        n_rows().alias("n"),
        n_joint.alias("n_joint"),
        count_where(_excl()).alias("n_excl"),
        rate(part, _joint()).alias("parttime_joint_pct"),
        rate(part, _excl()).alias("parttime_excl_pct"),
        F.try_divide(sum0(F.when(_joint(), _c("snapp_ride"))), n_joint.cast("double")).alias("snapp_rides_per_joint"),
        F.try_divide(sum0(F.when(_joint(), _c("tapsi_ride"))), n_joint.cast("double")).alias("tapsi_rides_per_joint"),
        F.try_divide(sum0(_c("snapp_ride")), n_rows().cast("double")).alias("snapp_rides_per_driver"),
    )


def _bucket_distribution(short_main: DataFrame, column: str, levels, joint_only_rival: bool,
                         name: str) -> DataFrame:
    """Per platform and present bucket: n, the (yearweek, city) total over week numbers, share, sort key."""
    rows = _typed_keys(routine_rows(short_main))
    rival = present_label(f"{T}_{column}")
    if joint_only_rival:
        rival = F.when(_joint(), rival)
    long = stack(rows, KEYS, [
        {"platform": F.lit(config.PLATFORM_NAME[S]), name: present_label(f"{S}_{column}")},
        {"platform": F.lit(config.PLATFORM_NAME[T]), name: rival},
    ]).where(_c(name).isNotNull())
    agg = long.groupBy(*KEYS, "platform", name).agg(n_rows().alias("n"))
    total = F.sum("n").over(Window.partitionBy("yearweek", "city", "platform"))
    return agg.withColumn("total", total).withColumn(
        "share_pct", pct(_c("n"), _c("total"))
    ).withColumn("sort_key", sort_key(_c(name), levels))


def incentive_amount_distribution(short_main: DataFrame) -> DataFrame:
    """Distribution of incentive amount brackets per platform; competitor over joint drivers.

    The total of a (yearweek, city, platform) adds up all its week numbers.
    """
    return _bucket_distribution(short_main, "incentive_rial_details", config.INCENTIVE_BRACKETS,
                                True, "bracket")


def incentive_duration_distribution(short_main: DataFrame) -> DataFrame:
    """Distribution of incentive active-duration buckets per platform, both over all drivers."""
    return _bucket_distribution(short_main, "incentive_active_duration", config.INCENTIVE_DURATIONS,
                                False, "bucket")


def persona_distribution(short_main: DataFrame) -> DataFrame:
    """Distribution of six persona dimensions per week and city, with sort keys."""
    rows = _typed_keys(routine_rows(short_main))
    branches = []
    for dim, col, _levels in config.PERSONA_DIMENSIONS:
        value = whole_number_text(col) if col in ("edu", "marr_stat") else present_label(col)
        branches.append({"dimension": F.lit(dim), "category": value})
    long = stack(rows, KEYS, branches).where(_c("category").isNotNull())
    agg = long.groupBy(*KEYS, "dimension", "category").agg(n_rows().alias("n"))
    total = F.sum("n").over(Window.partitionBy("yearweek", "city", "dimension"))
    levels = {dim: lv for dim, _c2, lv in config.PERSONA_DIMENSIONS}
    return agg.withColumn("total", total).withColumn(
        "share_pct", pct(_c("n"), _c("total"))
    ).withColumn("sort_key", sort_key_by_group(_c("dimension"), _c("category"), levels))


def _type_flag(p: str, opt: str) -> str:
    return f"{p}_incentive_type__{opt}"


def commission_free_funnel(short_main: DataFrame, wide_main: DataFrame,
                           keys: tuple[str, ...] = ROUTINE_KEYS) -> DataFrame:
    """Commission-free funnel per platform: message, offer category, participation.

    An offer is 'Money' (pay after ride or income, income guarantee), 'Free'
    (ride- or earning-based commission-free), both, or neither (NULL);
    missing flags count as 0. The base is every driver for the home
    platform and joint drivers for the competitor. Every (main row, wide
    row) pair of a response counts; the wide rows are first counted per
    category for each id, so the pairs are never formed.
    """
    def any_flag(p: str, opts) -> Column:
        return F.greatest(*[F.coalesce(_c(_type_flag(p, o)), F.lit(0)) for o in opts]) == 1

    parts = {}
    for p in config.PLATFORMS:
        money, free = any_flag(p, config.MONEY_TYPES), any_flag(p, config.FREE_TYPES)
        parts[f"_{p}_free"] = (free & ~money).cast("int")
        parts[f"_{p}_both"] = (free & money).cast("int")
        parts[f"_{p}_money"] = (money & ~free).cast("int")
    rows = _typed_keys(paired.weighted_rows(routine_rows(short_main), paired.summarise_by_id(wide_main, parts)))

    branches = []
    for p in config.PLATFORMS:
        branches.append({
            "platform": F.lit(config.PLATFORM_NAME[p]),
            "_b": F.lit(True) if p == S else F.coalesce(_joint(), F.lit(False)),
            "_msg": F.coalesce(_yes(f"{p}_gotmessage_text_incentive"), F.lit(False)),
            "_part": F.coalesce(_yes(f"{p}_incentive_participation"), F.lit(False)),
            "_free": _c(f"_{p}_free"), "_both": _c(f"_{p}_both"), "_money": _c(f"_{p}_money"),
        })
    long = stack(rows, [*keys, paired.WEIGHT], branches)
    m = _c("_b") & _c("_msg")
    part = _c("_part")
    category = {config.CATEGORY_FREE: "_free", config.CATEGORY_BOTH: "_both", config.CATEGORY_MONEY: "_money"}

    def part_rate(cat: str) -> Column:
        return pct(paired.side_sum(category[cat], where=m & part), paired.side_sum(category[cat], where=m))

    n_msg = paired.count_where(m)
    n = paired.count_where(_c("_b"))
    return long.groupBy(*keys, "platform").agg(
        n.alias("n"),
        n_msg.alias("n_msg"),
        pct(n_msg, n).alias("got_msg_pct"),
        pct(paired.side_sum("_free", "_both", where=m), n_msg).alias("free_msg_pct"),
        part_rate(config.CATEGORY_FREE).alias("part_free_pct"),
        part_rate(config.CATEGORY_BOTH).alias("part_money_free_pct"),
        part_rate(config.CATEGORY_MONEY).alias("part_money_pct"),
        pct(paired.side_sum("_free", "_both", "_money", where=m & part), n_msg).alias("participated_pct"),
    )


def incentive_type_funnel(short_main: DataFrame, wide_main: DataFrame) -> DataFrame:
    """Reach of and participation in each incentive type among messaged drivers, per platform.

    Bases are those of :func:`commission_free_funnel`. A driver can have several types. Every group has a row for every platform and type. The
    wide rows are counted per type for each id first, and types become rows only after the groups are summed.
    """
    sides = [(p, option) for p in config.PLATFORMS for option, _, _ in config.INCENTIVE_TYPES]
    flags = {f"_{p}_{option}": (_c(_type_flag(p, option)) == 1).cast("int") for p, option in sides}
    rows = _typed_keys(paired.weighted_rows(routine_rows(short_main), paired.summarise_by_id(wide_main, flags)))
    messaged = {S: _yes(f"{S}_gotmessage_text_incentive"), T: _joint() & _yes(f"{T}_gotmessage_text_incentive")}
    sums = rows.groupBy(*KEYS).agg(
        *[paired.count_where(messaged[p]).alias(f"_{p}_msg") for p in config.PLATFORMS],
        *[paired.side_sum(flag, where=messaged[p]).alias(f"{flag}_n") for (p, _), flag in zip(sides, flags)],
        *[paired.side_sum(flag, where=messaged[p] & _yes(f"{p}_incentive_participation")).alias(f"{flag}_part") for (p, _), flag in zip(sides, flags)])
    long = stack(sums, KEYS, [
        {"platform": F.lit(config.PLATFORM_NAME[p]), "incentive_type": F.lit(option), "n_msg": _c(f"_{p}_msg"),
         "n_type": _c(f"{flag}_n"), "n_part": _c(f"{flag}_part")} for (p, option), flag in zip(sides, flags)])
    return long.withColumns({"type_pct": pct(_c("n_type"), _c("n_msg")), "part_pct": pct(_c("n_part"), _c("n_type"))})


def commission_free_rides(short_main: DataFrame, keys: tuple[str, ...] = ROUTINE_KEYS) -> DataFrame:
    """Commission-free ride volumes and shares per platform.

    Volumes (drivers with free rides, rides, free rides) are over all rows;
    the rate and means are within the platform's base (joint drivers for the
    competitor).
    """
    rows = _typed_keys(routine_rows(short_main))
    branches = []
    for p in config.PLATFORMS:
        branches.append({
            "platform": F.lit(config.PLATFORM_NAME[p]),
            "_b": F.lit(True) if p == S else F.coalesce(_joint(), F.lit(False)),
            "_cf": _c(f"{p}_commfree").cast("double"),
            "_ride": _c(f"{p}_ride").cast("double"),
        })
    long = stack(rows, list(keys), branches)
    has_cf = _c("_cf") > 0
    b = _c("_b")
    agg = long.groupBy(*keys, "platform").agg(
        count_where(b).alias("n"),
        count_where(has_cf).alias("cf_drivers"),
        sum0(_c("_ride")).alias("rides"),
        sum0(F.when(has_cf, _c("_ride"))).alias("rides_cf"),
        sum0(_c("_cf")).alias("cf_sum"),
        pct(count_where(b & has_cf), count_where(b)).alias("cf_rate_pct"),
        mean_where(_c("_cf"), b & has_cf).alias("cf_avg"),
        mean_where(_c("_ride"), b).alias("ride_avg"),
    )
    return agg.select(
        *keys, "platform", "n", "cf_drivers", "rides", "rides_cf", "cf_sum",
        pct(_c("cf_sum"), _c("rides")).alias("cf_all_share_pct"),
        pct(_c("cf_sum"), _c("rides_cf")).alias("cf_fc_share_pct"),
        "cf_rate_pct", "cf_avg", "ride_avg",
    )


def _with_rare(short_main: DataFrame, short_rare: DataFrame, parts: dict[str, Column]) -> DataFrame:
    """Routine rows that have a rare row, standing for their (main row, rare row) pairs.

    Each id's rare rows are summed into ``parts`` first (one row per id) and
    joined many-to-one; ``_w`` is the id's number of rare rows.
    """
    summary = paired.summarise_by_id(short_rare, parts)
    return _typed_keys(paired.weighted_rows(routine_rows(short_main), summary, how="inner"))


def support_satisfaction(short_main: DataFrame, short_rare: DataFrame) -> DataFrame:
    """Customer-support ratings and solved rate per platform; non-answers stay in the base."""
    parts = ("overall", "waittime", "solution", "behaviour", "relevance")
    ratings = [f"{p}_CS_satisfaction_{x}" for p in config.PLATFORMS for x in parts]
    summary_parts = paired.value_parts(ratings)
    for p in config.PLATFORMS:
        summary_parts[f"_{p}_solved"] = F.coalesce(_yes(f"{p}_CS_solved"), F.lit(False)).cast("int")
    n = paired.n_rows()
    aggs = [n.alias("n")]
    for p in config.PLATFORMS:
        aggs += [paired.rare_mean(f"{p}_CS_satisfaction_{x}").alias(f"{p}_cs_{x}") for x in parts]
        aggs.append(pct(paired.side_sum(f"_{p}_solved"), n).alias(f"{p}_solved_pct"))
    return _with_rare(short_main, short_rare, summary_parts).groupBy(*KEYS).agg(*aggs)


RECOMMENDATION_COLUMNS = (
    ("snapp_recommend", "snapp_reco_avg"),
    ("snappdriver_tapsi_recommend", "snappdriver_tapsi_reco_avg"),
    ("tapsidriver_tapsi_recommend", "tapsidriver_tapsi_reco_avg"),
    ("recommendation_googlemap", "googlemap_reco_avg"),
    ("recommendation_waze", "waze_reco_avg"),
    ("recommendation_neshan", "neshan_reco_avg"),
    ("recommendation_balad", "balad_reco_avg"),
    ("snapp_navigation_app_satisfaction", "snapp_nav_sat_avg"),
    ("tapsi_in_app_navigation_satisfaction", "tapsi_nav_sat_avg"),
)


def recommendation_scores(short_main: DataFrame, short_rare: DataFrame) -> DataFrame:
    """Mean recommendation scores (0-10) and in-app navigation ratings; means, not NPS."""
    parts = paired.value_parts([c for c, _ in RECOMMENDATION_COLUMNS])
    return _with_rare(short_main, short_rare, parts).groupBy(*KEYS).agg(
        paired.n_rows().alias("n"), *[paired.rare_mean(c).alias(out) for c, out in RECOMMENDATION_COLUMNS]
    )


INCENTIVE_MIX_SEGMENTS = (("excl_snapp", S, False), ("joint_snapp", S, True), ("joint_tapsi", T, True))


def incentive_type_mix(short_main: DataFrame, wide_main: DataFrame) -> DataFrame:
    """Messaging reach and incentive-type mix for exclusive-home, joint-home and joint-competitor drivers."""
    parts = {f"_{p}_{k}": F.coalesce(_c(_type_flag(p, o)) == 1, F.lit(False)).cast("int")
             for p in config.PLATFORMS for o, _l, k in config.INCENTIVE_TYPES}
    rows = _typed_keys(paired.weighted_rows(routine_rows(short_main), paired.summarise_by_id(wide_main, parts)))
    branches = []
    for seg, p, joint in INCENTIVE_MIX_SEGMENTS:
        br = {
            "segment": F.lit(seg),
            "_in": F.coalesce(_joint() if joint else _excl(), F.lit(False)),
            "_msg": F.coalesce(_yes(f"{p}_gotmessage_text_incentive"), F.lit(False)),
        }
        for _o, _l, k in config.INCENTIVE_TYPES:
            br[f"_f_{k}"] = _c(f"_{p}_{k}")
        branches.append(br)
    long = stack(rows, [*KEYS, paired.WEIGHT], branches)
    size = paired.count_where(_c("_in"))
    msg = _c("_in") & _c("_msg")
    n_msg = paired.count_where(msg)
    return long.groupBy(*KEYS, "segment").agg(
        size.alias("size"),
        n_msg.alias("n_msg"),
        pct(n_msg, size).alias("msg_pct"),
        *[pct(paired.side_sum(f"_f_{k}", where=msg), n_msg).alias(f"pct_{k}")
          for _o, _l, k in config.INCENTIVE_TYPES],
    )


def joint_messaging_overlap(short_main: DataFrame) -> DataFrame:
    """Share of joint drivers messaged by both platforms or by exactly one, and mean free rides.

    "Exactly one" needs the other side answered and not 'Yes'; a missing
    answer on either side leaves the row out of that count.
    """
    ys, yt = _yes("snapp_gotmessage_text_incentive"), _yes("tapsi_gotmessage_text_incentive")
    ps, pt = present("snapp_gotmessage_text_incentive"), present("tapsi_gotmessage_text_incentive")
    exactly_one = (ys & pt & ~yt) | (yt & ps & ~ys)
    n_joint = count_where(_joint())
    return _typed_keys(routine_rows(short_main)).groupBy(*KEYS).agg(
        n_joint.alias("n_joint"),
        pct(count_where(_joint() & ys & yt), n_joint).alias("both_pct"),
        pct(count_where(_joint() & exactly_one), n_joint).alias("one_pct"),
        mean_where(_c("snapp_commfree"), _c("snapp_commfree") > 0).alias("snapp_cf_avg"),
        mean_where(_c("tapsi_commfree"), _joint() & (_c("tapsi_commfree") > 0)).alias("tapsi_cf_avg"),
    )


def _reason_flag(p: str, opt: str) -> str:
    return f"{config.DISSATISFACTION_QUESTION[p]}__{opt}"


def _low(p: str) -> Column:
    low = _c(f"{p}_overall_incentive_satisfaction") < 4
    return F.coalesce(low if p == S else (_joint() & low), F.lit(False))


def _reason_summary(wide_main: DataFrame) -> DataFrame:
    """Per id: its wide rows, and how many of them name each reason (flag = 1) per platform."""
    parts = {f"_{p}_{k}": F.coalesce(_c(_reason_flag(p, o)) == 1, F.lit(False)).cast("int")
             for p in config.PLATFORMS for o, _l, k in config.DISSATISFACTION_REASONS}
    return paired.summarise_by_id(wide_main, parts)


def dissatisfaction_by_city(short_main: DataFrame, wide_main: DataFrame) -> DataFrame:
    """Reasons for low incentive satisfaction (rating below 4) per platform among the dissatisfied.

    The home platform reads its 'last incentive' reasons; the competitor its
    'incentive' reasons, over joint drivers.
    """
    rows = _typed_keys(paired.weighted_rows(routine_rows(short_main), _reason_summary(wide_main)))
    aggs = [paired.n_rows().alias("n"), paired.count_where(_joint()).alias("n_joint"),
            paired.count_where(_low(S)).alias("n_low_snapp"), paired.count_where(_low(T)).alias("n_low_tapsi")]
    for p in config.PLATFORMS:
        for _o, _l, k in config.DISSATISFACTION_REASONS:
            aggs.append(pct(paired.side_sum(f"_{p}_{k}", where=_low(p)), paired.count_where(_low(p)))
                        .alias(f"{p}_{k}_pct"))
    return rows.groupBy(*KEYS).agg(*aggs)


NATIONAL_SEGMENTS = ((1, "All Snapp", S, False), (2, "Joint Snapp", S, True), (3, "Joint Tapsi", T, True))


def dissatisfaction_national(short_main: DataFrame, wide_main: DataFrame) -> DataFrame:
    """Weekly national reasons for low incentive satisfaction over three overlapping segments.

    Every week present gets all three segments, with n = 0 when a segment is empty.
    """
    rows = _typed_keys(paired.weighted_rows(routine_rows(short_main), _reason_summary(wide_main)))
    branches = []
    for sid, name, p, joint in NATIONAL_SEGMENTS:
        inseg = F.coalesce(_joint(), F.lit(False)) if joint else F.lit(True)
        br = {"segment_id": F.lit(sid), "segment": F.lit(name), "_in": inseg, "_low": inseg & _low(p)}
        for _o, _l, k in config.DISSATISFACTION_REASONS:
            br[f"_r_{k}"] = _c(f"_{p}_{k}")
        branches.append(br)
    long = stack(rows, ["yearweek", "weeknumber", paired.WEIGHT], branches)
    n_low = paired.count_where(_c("_low"))
    return long.groupBy("yearweek", "weeknumber", "segment_id", "segment").agg(
        paired.count_where(_c("_in")).alias("n"),
        n_low.alias("n_low"),
        *[pct(paired.side_sum(f"_r_{k}", where=_c("_low")), n_low).alias(f"{k}_pct")
          for _o, _l, k in config.DISSATISFACTION_REASONS],
    )


def navigation_by_city(short_main: DataFrame) -> DataFrame:
    """Share of each navigation app among drivers who answered, per platform.

    The competitor counts joint drivers only. An app not listed for a
    platform has a NULL column there and its answers count as other.
    """
    rows = _typed_keys(routine_rows(short_main))
    branches = []
    for p, col, joint_only in ((S, "snapp_last_trip_navigation", False), (T, "tapsi_navigation_type", True)):
        answered = present(col)
        if joint_only:
            answered = answered & F.coalesce(_joint(), F.lit(False))
        br = {"platform": F.lit(config.PLATFORM_NAME[p]), "_ans": F.coalesce(answered, F.lit(False)),
              "_app": label(col),
              "_other": ~label(col).isin(*config.NAVIGATION_LISTED[p])}
        branches.append(br)
    long = stack(rows, KEYS, branches)
    ans = _c("_ans")
    n = count_where(ans)
    aggs = [n.alias("n")]
    for app, k in config.NAVIGATION_APPS:
        aggs.append(pct(count_where(ans & (_c("_app") == app)), n).alias(f"_{k}"))
    aggs.append(pct(count_where(ans & _c("_other")), n).alias("other_pct"))
    agg = long.groupBy(*KEYS, "platform").agg(*aggs)
    out = []
    for app, k in config.NAVIGATION_APPS:
        listed = [config.PLATFORM_NAME[p] for p in config.PLATFORMS if app in config.NAVIGATION_LISTED[p]]
        out.append(F.when(_c("platform").isin(*listed), _c(f"_{k}")).cast("double").alias(f"{k}_pct"))
    return agg.select(*KEYS, "platform", "n", *out, "other_pct")


def joining_bonus(short_main: DataFrame) -> DataFrame:
    """Awareness of joining bonuses per platform among those who answered (competitor: joint drivers)."""
    rows = _typed_keys(routine_rows(short_main))
    branches = []
    for p in config.PLATFORMS:
        ans = present(f"{p}_joining_bonus")
        if p == T:
            ans = ans & F.coalesce(_joint(), F.lit(False))
        branches.append({"platform": F.lit(config.PLATFORM_NAME[p]),
                         "_ans": F.coalesce(ans, F.lit(False)),
                         "_yes": F.coalesce(_yes(f"{p}_joining_bonus"), F.lit(False))})
    long = stack(rows, KEYS, branches)
    answered = count_where(_c("_ans"))
    yes = count_where(_c("_ans") & _c("_yes"))
    return long.groupBy(*KEYS, "platform").agg(
        answered.alias("answered"), yes.alias("yes"), pct(yes, answered).alias("yes_pct"))


def inactivity_before_incentive(short_main: DataFrame) -> DataFrame:
    """Competitor-messaged drivers by how long they were inactive before the incentive.

    ``n_total`` counts messaged drivers who joined by signup in the
    (yearweek, city) across week numbers, so it may be below ``n``. One
    scan: aggregate messaged rows with missing buckets kept, total them with a
    window, then drop missing buckets and weeks.
    """
    rows = _typed_keys(routine_rows(short_main)).where(_yes("tapsi_gotmessage_text_incentive"))
    agg = rows.groupBy(*KEYS, present_label("tapsi_inactive_b4_incentive").alias("bucket")).agg(
        n_rows().alias("n"),
        count_where(_c("joint_by_signup") == 1).alias("_signup"),
    )
    total = F.sum("_signup").over(Window.partitionBy("yearweek", "city"))
    return agg.withColumn("n_total", total).where(
        _c("bucket").isNotNull() & _c("yearweek").isNotNull()
    ).select(*KEYS, "bucket", sort_key(_c("bucket"), config.INACTIVITY_BUCKETS).alias("sort_key"),
             "n", "n_total")


def lucky_wheel(short_main: DataFrame) -> DataFrame:
    """Awareness of the competitor's magical window and mean wheel amount among joint drivers."""
    n = count_where(_joint())
    n_yes = count_where(_joint() & _yes("tapsi_magical_window"))
    return _typed_keys(routine_rows(short_main)).groupBy(*KEYS).agg(
        n.alias("n"), n_yes.alias("n_yes"), pct(n_yes, n).alias("yes_pct"),
        mean_where(_c("wheel"), _joint()).alias("wheel_avg"),
    )
