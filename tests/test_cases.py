"""Hand-computed cases for the denominators, gates and rules of the reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from surveyloom import config
from surveyloom.operators import measures, versions
from surveyloom.plans import base, dashboard, routine
from tests.rows import empty, make


def _base(spark, main_rows, rare_rows=()):
    return base.base_rows(make(spark, "short_main", main_rows), make(spark, "short_rare", list(rare_rows)))


def test_nps_example(spark):
    main = [{"recordID": i, "yearweek": 2601} for i in range(1, 6)]
    rare = [{"recordID": i, "snapp_recommend": s} for i, s in zip(range(1, 6), [10, 9, 8, 6, None])]
    r = dashboard.weekly_nps(_base(spark, main, rare), min_n=0).first()
    assert r.snapp_answers == 4
    assert (r.snapp_promoter_pct, r.snapp_passive_pct, r.snapp_detractor_pct) == (50.0, 25.0, 25.0)
    assert r.snapp_nps == 25.0
    assert r.tapsi_answers == 0 and r.tapsi_nps is None


def test_weekly_gate_counts_rows_not_scores(spark):
    main = [{"recordID": i, "yearweek": 2601} for i in range(99)]
    main += [{"recordID": 1000 + i, "yearweek": 2602} for i in range(100)]
    out = {r.yearweek: r for r in dashboard.weekly_nps(_base(spark, main)).collect()}
    assert set(out) == {2602}
    assert out[2602].snapp_nps is None and out[2602].response_count == 100


def test_gap_is_difference_of_means(spark):
    main = [{"recordID": 1, "yearweek": 2601, "snapp_fare_satisfaction": 5},
            {"recordID": 2, "yearweek": 2601, "snapp_fare_satisfaction": 3, "tapsi_fare_satisfaction": 2}]
    r = dashboard.weekly_satisfaction(_base(spark, main), min_n=0).first()
    assert r.fare_sat_gap == 2.0


def test_joint_share_bases_differ(spark):
    main = [{"recordID": i, "yearweek": 2601, "weeknumber": 1, "city": "A", "active_joint": j}
            for i, j in enumerate([1, 0, None, None])]
    assert dashboard.weekly_satisfaction(_base(spark, main), min_n=0).first().joint_driver_pct == 50.0
    assert routine.cities_overview(make(spark, "short_main", main)).first().joint_pct == 25.0


def test_competitor_message_rate_can_pass_100(spark):
    main = [{"recordID": 1, "yearweek": 2601, "tapsi_gotmessage_text_incentive": "Yes", "active_joint": 1},
            {"recordID": 2, "yearweek": 2601, "tapsi_gotmessage_text_incentive": "Yes ", "active_joint": 0}]
    assert dashboard.incentive_by_week(_base(spark, main), min_n=0).first().tapsi_msg_pct == 200.0


def test_ride_share_totals(spark):
    main = [{"recordID": 1, "yearweek": 2601, "weeknumber": 1, "city": "A", "active_joint": 1,
             "snapp_ride": 10.0, "tapsi_ride": 5.0},
            {"recordID": 2, "yearweek": 2601, "weeknumber": 1, "city": "A", "active_joint": 0,
             "snapp_ride": 3.0, "tapsi_ride": 2.0}]
    v = dashboard.ride_share_by_city_week(_base(spark, main)).first()
    assert (v.total_rides, v.snapp_share_pct, v.tapsi_share_pct) == (20.0, 65.0, 25.0)
    r = routine.ride_share_segments(make(spark, "short_main", main)).first()
    assert (r.total, r.snapp_pct, r.tapsi_j_pct) == (20.0, 65.0, 25.0)


def test_ride_total_without_home_rides(spark):
    main = [{"recordID": 1, "yearweek": 2601, "weeknumber": 1, "city": "A", "tapsi_ride": 4.0}]
    assert dashboard.ride_share_by_city_week(_base(spark, main)).first().total_rides is None
    assert routine.ride_share_segments(make(spark, "short_main", main)).first().total == 4.0


def test_incentive_type_incidence_over_answered(spark):
    wide = make(spark, "wide_main", [{"recordID": i, "snapp_incentive_type__pay_after_ride": f}
                                     for i, f in enumerate([1, 0, 0, 0, None])])
    out = {r.incentive_type: r for r in dashboard.incentive_type_counts(wide).collect()}
    assert set(out) == {"Pay After Ride"}
    assert (out["Pay After Ride"].n_selected, out["Pay After Ride"].pct) == (1, 25.0)


def test_all_drivers_row_is_computed_from_responses(spark):
    rows = [{"recordID": 1, "city": "A", "cooperation_type": "Full-Time", "snapp_fare_satisfaction": 5}]
    rows += [{"recordID": 2 + i, "city": "A", "cooperation_type": "Part-Time", "snapp_fare_satisfaction": 1}
             for i in range(3)]
    rows += [{"recordID": 9, "city": "A", "cooperation_type": None, "snapp_fare_satisfaction": 4}]
    out = {r.segment: r for r in routine.satisfaction_review(make(spark, "short_main", rows)).collect()}
    assert out["All Drivers"].snapp_all_fare_avg == pytest.approx(12 / 5)
    assert out["All Drivers"].n == 5
    assert out[None].n == 1


def test_rides_per_joint_driver_count_missing_as_zero(spark):
    rows = [{"recordID": 1, "city": "A", "active_joint": 1, "snapp_ride": 10.0},
            {"recordID": 2, "city": "A", "active_joint": 1}]
    assert routine.part_time_profile(make(spark, "short_main", rows)).first().snapp_rides_per_joint == 5.0


def test_offer_categories(spark):
    main = make(spark, "short_main", [
        {"recordID": i, "city": "A", "snapp_gotmessage_text_incentive": "Yes",
         "snapp_incentive_participation": "Yes"} for i in (1, 2, 3)])
    wide = make(spark, "wide_main", [
        {"recordID": 1, "snapp_incentive_type__pay_after_income": 1},
        {"recordID": 2, "snapp_incentive_type__commission_free_on_some_trips": 1}])
    r = [x for x in routine.commission_free_funnel(main, wide).collect() if x.platform == "Snapp"][0]
    assert r.n_msg == 3
    assert r.part_money_pct == 100.0 and r.part_free_pct is None
    assert r.participated_pct == pytest.approx(100 / 3)


def test_competitor_base_is_a_flag_not_a_filter(spark):
    main = make(spark, "short_main", [{"recordID": 1, "city": "A", "active_joint": 0,
                                        "tapsi_commfree": 3.0, "tapsi_ride": 6.0}])
    r = [x for x in routine.commission_free_rides(main).collect() if x.platform == "Tapsi"][0]
    assert (r.n, r.cf_drivers, r.cf_rate_pct) == (0, 1, None)


def test_exactly_one_message_needs_the_other_side(spark):
    pairs = [("Yes", "No"), ("Yes", None), ("Yes", "Yes"), ("No", "No")]
    rows = [{"recordID": i, "city": "A", "active_joint": 1, "snapp_gotmessage_text_incentive": s,
             "tapsi_gotmessage_text_incentive": t} for i, (s, t) in enumerate(pairs)]
    r = routine.joint_messaging_overlap(make(spark, "short_main", rows)).first()
    assert (r.both_pct, r.one_pct) == (25.0, 25.0)


def test_dissatisfaction_base_excludes_missing_ratings(spark):
    cases = [(3, 1), (2, 0), (4, 1), (None, 1)]
    main = make(spark, "short_main", [{"recordID": i, "city": "A", "snapp_overall_incentive_satisfaction": r}
                                      for i, (r, _f) in enumerate(cases)])
    wide = make(spark, "wide_main", [{"recordID": i, "snapp_last_incentive_unsatisfaction__not_available": f}
                                     for i, (_r, f) in enumerate(cases)])
    r = routine.dissatisfaction_by_city(main, wide).first()
    assert (r.n_low_snapp, r.snapp_not_available_pct) == (2, 50.0)


def test_empty_national_segment_still_reported(spark):
    main = make(spark, "short_main", [{"recordID": 1, "city": "A", "yearweek": 2601, "weeknumber": 1,
                                        "active_joint": 0}])
    out = {r.segment_id: r.n for r in routine.dissatisfaction_national(main, empty(spark, "wide_main")).collect()}
    assert out == {1: 1, 2: 0, 3: 0}


def test_unweighted_mean_and_pooled_rate(spark):
    view = spark.createDataFrame([("A", 100, 10, 10.0), ("B", 300, 150, 50.0)],
                                 "city string, n bigint, yes bigint, pct double")
    assert measures.gated_mean(view, "pct", "n").first().value == 30.0
    assert measures.pooled_rate(view, "yes", "n", []).first().rate == 40.0


def test_week_over_week_uses_the_views_previous_week(spark):
    values = spark.createDataFrame(
        [("A", 1, 3.0, 100), ("A", 3, 4.0, 100), ("B", 2, 9.0, 100)],
        "city string, yearweek int, value double, base bigint")
    a3 = [r for r in measures.week_over_week(values, ["city"]).collect() if (r.city, r.yearweek) == ("A", 3)][0]
    assert (a3.prev, a3.delta) == (None, 4.0)
    strict = measures.week_over_week(values, ["city"], blank_as_zero=False).collect()
    assert [r.delta for r in strict if (r.city, r.yearweek) == ("A", 3)] == [None]


def test_strict_previous_week_crosses_new_year(spark):
    values = spark.createDataFrame([("A", 2552, 1.0, 50), ("A", 2601, 3.0, 50)],
                                   "city string, yearweek int, value double, base bigint")
    out = {r.yearweek: r.delta for r in measures.week_over_week_strict(values, ["city"]).collect()}
    assert out == {2552: None, 2601: 2.0}


def test_cost_models(spark):
    funnel = spark.createDataFrame([("A", "Snapp", 50.0, 50.0, 50.0, 50.0)],
                                   "city string, platform string, got_msg_pct double, free_msg_pct double, "
                                   "part_free_pct double, part_money_free_pct double")
    rides = spark.createDataFrame([("A", "Snapp", 50.0, 50.0)],
                                  "city string, platform string, cf_rate_pct double, cf_fc_share_pct double")
    consts = spark.createDataFrame([("A", "Snapp", 1000.0, 10.0, 0.2, 100.0)] * 2,
                                   "city string, platform string, population double, rides_per_driver double, "
                                   "commission double, avg_fare double")
    inputs = measures.funnel_inputs(funnel, rides, consts)
    assert measures.project_to_population(inputs).first().drivers == 500.0
    f = measures.funnel_cost(inputs).first()
    assert (f.unit_cost, f.cost) == (100.0, 12500.0)
    assert measures.ride_based_cost(inputs).first().cost == 50000.0


def test_lone_participation_rate_is_halved(spark):
    funnel = spark.createDataFrame([("A", "Snapp", 100.0, 100.0, 50.0, None)],
                                   "city string, platform string, got_msg_pct double, free_msg_pct double, "
                                   "part_free_pct double, part_money_free_pct double")
    rides = spark.createDataFrame([("A", "Snapp", 50.0, 100.0)],
                                  "city string, platform string, cf_rate_pct double, cf_fc_share_pct double")
    consts = spark.createDataFrame([("A", "Snapp", 100.0, 1.0, 1.0, 1.0)],
                                   "city string, platform string, population double, rides_per_driver double, "
                                   "commission double, avg_fare double")
    assert measures.funnel_cost(measures.funnel_inputs(funnel, rides, consts)).first().cost == 25.0


def test_calibration(spark):
    costs = spark.createDataFrame([("A", "Snapp", 100.0), ("B", "Snapp", 300.0), ("C", "Snapp", None)],
                                  "city string, platform string, cost double")
    actual = spark.createDataFrame([("Snapp", 800.0)], "platform string, total_cost double")
    out = {r.city: r.calibrated for r in measures.calibrate_to_total(costs, actual).collect()}
    assert out == {"A": 200.0, "B": 600.0, "C": None}


def test_upload_times_ignore_the_session_zone(spark):
    from surveyloom.sources.ingest import convert
    texts = spark.createDataFrame([("2026-03-08 02:30:00",), ("3/8/2026 2:30",), ("2026-03-08T02:30:00.7",), ("2/30/2026 1:00",)], "datetime string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in texts.select(convert("datetime", "timestamp_ntz").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2026-03-08 02:30:00"] * 3 + [None]


def test_labels_trimmed_and_case_kept(spark):
    main = [{"recordID": 1, "yearweek": 2601, "snapp_last_trip_navigation": "Neshan "},
            {"recordID": 2, "yearweek": 2601, "snapp_last_trip_navigation": "Neshan"},
            {"recordID": 3, "yearweek": 2601, "snapp_last_trip_navigation": "neshan"},
            {"recordID": 4, "yearweek": 2601, "snapp_last_trip_navigation": "  "}]
    out = {r.app: r.n for r in dashboard.navigation_by_week(_base(spark, main)).collect()}
    assert out == {"Neshan": 2, "neshan": 1}


def test_repeated_rare_ids_multiply_base_rows(spark):
    main = [{"recordID": 1, "yearweek": 2601}]
    rare = [{"recordID": 1, "snapp_recommend": 10}, {"recordID": 1, "snapp_recommend": 0}]
    r = dashboard.weekly_nps(_base(spark, main, rare), min_n=0).first()
    assert (r.response_count, r.snapp_nps) == (2, 0.0)


def test_inactivity_total_may_be_below_n(spark):
    rows = [{"recordID": i, "city": "A", "yearweek": 2601, "weeknumber": 1,
             "tapsi_gotmessage_text_incentive": "Yes", "tapsi_inactive_b4_incentive": "Same Day",
             "joint_by_signup": j} for i, j in enumerate([1, 0, 0])]
    r = routine.inactivity_before_incentive(make(spark, "short_main", rows)).first()
    assert (r.n, r.n_total, r.sort_key) == (3, 1, 1)


def test_band_gate(spark):
    view = spark.createDataFrame([(2601, "A", "Same Day", 20, 40), (2601, "A", ">6 Month Before", 5, 40),
                                  (2601, "A", "never", 5, 40)],
                                 "yearweek int, city string, bucket string, n bigint, n_total bigint")
    from surveyloom import config
    out = {r.band: (r.n, r.pct) for r in measures.bucket_bands(view, config.INACTIVITY_BANDS,
                                                               ["yearweek", "city"]).collect()}
    assert out == {"under_1_month": (20, 50.0), "over_1_month": (5, 12.5)}


def test_latest_non_null_skips_empty_weeks(spark):
    weekly = spark.createDataFrame([(2601, 5.0, None), (2602, None, None)], "yearweek int, a double, b double")
    out = {r.metric: (r.yearweek, r.value) for r in measures.latest_non_null(weekly, ["a", "b"]).collect()}
    assert out == {"a": (2601, 5.0), "b": (None, None)}


def test_select_week_is_global_not_per_city(spark):
    view = spark.createDataFrame([("A", 2601), ("B", 2602)], "city string, yearweek int")
    assert [r.city for r in measures.select_week(view).collect()] == ["B"]


def test_no_rows_dropped_by_city_ordering(spark):
    from surveyloom.plans.report import order_cities
    sheet = spark.createDataFrame([("X", 1), ("B ", 2), ("A", 3)], "city string, n int")
    order = spark.createDataFrame([("A", 1), ("B", 2)], "city string, sort_order int")
    out = [r.city for r in order_cities(sheet.withColumn("city", F.rtrim("city")), order).collect()]
    assert out == ["A", "B", "X"]


def test_hot_id_counts_every_pair_without_forming_them(spark):
    # One id with three main rows and four rare rows stands for twelve pairs.
    main = [{"recordID": 7, "yearweek": 2601, "snapp_fare_satisfaction": f} for f in (5, 3, None)]
    rare = [{"recordID": 7, "snapp_recommend": s} for s in (10, 9, 5, None)]
    rows = _base(spark, main, rare)
    assert rows.count() == 3
    r = dashboard.weekly_nps(rows, min_n=0).first()
    assert (r.response_count, r.snapp_answers) == (12, 9)
    assert r.snapp_nps == pytest.approx(100.0 * 6 / 9 - 100.0 * 3 / 9)
    s = dashboard.weekly_satisfaction(rows, min_n=0).first()
    assert (s.response_count, s.snapp_fare_sat_avg) == (12, 4.0)


def test_hot_id_at_size_is_linear(spark):
    # One made-up id holding 2,000 main and 2,000 rare rows: 4,000,000 pairs, counted from 2,000 weighted rows.
    main = make(spark, "short_main", [{"recordID": 1, "yearweek": 2601, "city": "A", "snapp_fare_satisfaction": 4}])
    rare = make(spark, "short_rare", [{"recordID": 1, "snapp_recommend": 10}])
    def repeat(df, times):
        return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(times))).alias("_copy")).drop("_copy")

    many_main = repeat(main, 2000)
    many_rare = repeat(rare.unionByName(make(spark, "short_rare", [{"recordID": 1, "snapp_recommend": 0}])), 1000)
    rows = base.base_rows(many_main, many_rare)
    assert rows.count() == 2000
    r = dashboard.weekly_nps(rows).first()
    assert (r.response_count, r.snapp_answers, r.snapp_nps) == (4_000_000, 4_000_000, 0.0)
    s = dashboard.satisfaction_by_city_week(rows).first()
    assert (s.n, s.snapp_fare_avg) == (4_000_000, 4.0)


def test_hot_id_in_routine_sheets_counts_every_pair(spark):
    # One made-up id with 1,000 main rows, 1,000 wide rows and 500 rare rows.
    def repeat(df, times):
        return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(times))).alias("_copy")).drop("_copy")

    main = repeat(make(spark, "short_main", [{
        "recordID": 3, "yearweek": 2601, "weeknumber": 1, "city": "A", "active_joint": 1,
        "snapp_gotmessage_text_incentive": "Yes", "snapp_incentive_participation": "Yes",
        "snapp_overall_incentive_satisfaction": 2}]), 1000)
    wide = repeat(make(spark, "wide_main", [{
        "recordID": 3, "snapp_incentive_type__ride_based_commission_free": 1,
        "snapp_last_incentive_unsatisfaction__improper_amount": 1}]), 1000)
    rare = repeat(make(spark, "short_rare", [{"recordID": 3, "snapp_CS_satisfaction_overall": 4,
                                              "snapp_CS_solved": "Yes"}]), 500)
    funnel = {r.platform: r for r in routine.commission_free_funnel(main, wide).collect()}
    s = funnel["Snapp"]
    assert (s.n, s.n_msg, s.free_msg_pct, s.part_free_pct) == (1_000_000, 1_000_000, 100.0, 100.0)
    d = routine.dissatisfaction_by_city(main, wide).first()
    assert (d.n, d.n_low_snapp, d.snapp_improper_amount_pct) == (1_000_000, 1_000_000, 100.0)
    cs = routine.support_satisfaction(main, rare).first()
    assert (cs.n, cs.snapp_cs_overall, cs.snapp_solved_pct) == (500_000, 4.0, 100.0)


def test_loading_handles_odd_column_names(spark):
    # Made-up batch: column names with spaces, punctuation and Persian text, and no file or week number columns.
    from surveyloom.sources import ingest

    cols = ["recordID", "datetime", "Q 1: rate / 5 (%)", "it's.odd", "سوال"]
    batch = spark.createDataFrame([(" 12 ", "2026-01-05 10:00:00", "3", "x", "متن"),
                                   ("bad", "nan", "4.0", "", None)], cols)
    types = {r.column_name: r.inferred_type for r in ingest.infer_column_types(batch).collect()}
    assert types == {"recordID": "int", "datetime": "datetime", "Q 1: rate / 5 (%)": "float",
                     "it's.odd": "str", "سوال": "str"}
    rows = ingest.prepare_batch(batch, {"recordID": "bigint", "datetime": "timestamp_ntz",
                                        "Q 1: rate / 5 (%)": "int"}).orderBy("bad_values").collect()
    assert (rows[0].recordID, rows[0].yearweek, rows[0]["Q 1: rate / 5 (%)"], rows[0]["سوال"]) == (12, 2602, 3, "متن")
    assert (rows[1].recordID, rows[1].bad_values, rows[1]["Q 1: rate / 5 (%)"]) == (None, 1, 4)


def test_same_week_number_of_different_years_stays_apart(spark):
    main = [{"recordID": 1, "yearweek": 2501, "weeknumber": 1, "city": "A", "snapp_ride": 10.0},
            {"recordID": 2, "yearweek": 2601, "weeknumber": 1, "city": "A", "snapp_ride": 30.0}]
    rows = make(spark, "short_main", main)
    sheet = {r.yearweek: r for r in routine.ride_share_segments(rows).collect()}
    assert set(sheet) == {2501, 2601}
    assert (sheet[2501].snapp_rides, sheet[2601].snapp_rides) == (10.0, 30.0)
    labels = {r.yearweek: r.week_label for r in base.response_base(rows, empty(spark, "short_rare")).collect()}
    assert labels == {2501: "25-01", 2601: "26-01"}


def test_csv_upload_reads_bom_na_and_multiline_text(spark):
    # A made-up upload file: byte-order mark, an 'NA' answer, a quoted comment over two lines, an empty field.
    import os
    import tempfile

    from surveyloom.sources import ingest

    folder = tempfile.mkdtemp(prefix="csv-upload-")
    with open(os.path.join(folder, "upload.csv"), "w", encoding="utf-8-sig", newline="") as f:
        f.write('recordID,age,comment\r\n7,NA,"first line\nsecond ""quoted"" line"\r\n8,,plain\r\n')
    rows = {r.recordID: r for r in ingest.read_survey_csv(spark, folder, multiline=True).collect()}
    assert list(ingest.read_survey_csv(spark, folder, multiline=True).columns) == ["recordID", "age", "comment"]
    assert rows["7"].age == "NA"
    assert rows["7"].comment == 'first line\nsecond "quoted" line'
    assert rows["8"].age is None and rows["8"].comment == "plain"


def test_satisfaction_cells_scale_and_total(spark):
    rows = [{"recordID": k, "yearweek": 2601, "weeknumber": 1, "city": ("A", "B ", "C")[k % 3], "cooperation_type": "Full-Time",
             "snapp_fare_satisfaction": (2, 4, None)[k % 3], "snapp_incentive_participation": "Yes" if k % 3 or k < 45 else "No"} for k in range(90)]
    small = [{"recordID": 900, "yearweek": 2601, "weeknumber": 2, "city": "Total", "cooperation_type": "Full-Time", "snapp_fare_satisfaction": 5}]
    cells = {(r.city, r.is_total, r.metric): (r.value, r.position) for r in
             routine.satisfaction_sheet(make(spark, "short_main", rows + small)).where("segment = 'Full-Time'").collect()}
    fare, part = "snapp_all_fare_avg", "snapp_all_part_pct"
    assert cells["A", False, fare] == (2.0, 0.25) and cells["B", False, fare] == (4.0, 0.75) and cells["C", False, fare] == (None, None)
    assert cells["A", False, part] == (50.0, 0.0) and cells["B", False, part] == (100.0, 1.0)
    # A city that is called Total keeps its own row, too small to show; the pooled row has no place on the scale.
    assert cells["Total", False, fare] == (None, None) and cells["Total", True, fare] == (pytest.approx(185 / 61), None)
    assert cells["A", False, "tapsi_joint_fare_avg"] == (None, None)


def test_incentive_types_of_messaged_drivers(spark):
    main = make(spark, "short_main", [
        {"recordID": 1, "city": "A", "active_joint": 0, "snapp_gotmessage_text_incentive": "Yes ", "snapp_incentive_participation": "Yes", "tapsi_gotmessage_text_incentive": "Yes"},
        {"recordID": 2, "city": "A", "active_joint": 1, "snapp_gotmessage_text_incentive": "Yes", "tapsi_gotmessage_text_incentive": "No"}])
    wide = make(spark, "wide_main", [{"recordID": 1, "snapp_incentive_type__income_guarantee": 1, "snapp_incentive_type__pay_after_ride": 1},
                                     {"recordID": 1, "snapp_incentive_type__income_guarantee": 1}])
    got = {(r.platform, r.incentive_type): (r.n_msg, r.n_type, r.n_part, r.type_pct, r.part_pct) for r in routine.incentive_type_funnel(main, wide).collect()}
    assert len(got) == 12
    assert got["Snapp", "income_guarantee"] == (3, 2, 2, pytest.approx(200 / 3), 100.0)  # a repeated wide row counts as often
    assert got["Snapp", "pay_after_income"] == (3, 0, 0, 0.0, None) and got["Tapsi", "income_guarantee"] == (0, 0, 0, None, None)


def test_schema_of_a_first_load_counts_lost_values(spark):
    from surveyloom.sources.ingest import first_load_schema

    batch = spark.createDataFrame([("1", "7", "5", "99999999999", "x"), ("2a", "NA", "5.5", "3", ""), ("nan", " 8 ", None, "4", "nan")],
                                  "recordID string, age string, weeknumber string, n string, free string")
    got = {r.column_name: tuple(r)[1:] for r in first_load_schema(batch).collect()}
    assert got == {"recordID": ("int", "name", 2, 1), "age": ("int", "declared", 3, 1), "weeknumber": ("int", "built_in", 2, 1),
                   "n": ("int", "values", 3, 1), "free": ("str", "values", 1, 0)}
    assert first_load_schema(batch, {"free": "int"}).where("column_name = 'free'").first().lost == 1
    assert {r.resolved_type for r in first_load_schema(batch.limit(0), {}).where("chosen_by = 'values'").collect()} == {"str"}


def test_current_version_of_corrected_responses(spark):
    early, late = dt.datetime(2026, 1, 5, 10), dt.datetime(2026, 1, 6, 10)
    rows = [{"recordID": 1, "datetime": late, "city": None, "gender": "Male"}, {"recordID": 1, "datetime": early, "city": "A"},
            *[{"recordID": 1, "datetime": None, "city": "B"}] * 3, {"recordID": 2, "city": "A"}, {"recordID": 2, "gender": "A"}, {"recordID": 3, "snapp_ride": float("nan")}]
    rows += [{"recordID": 3, "snapp_ride": float("nan")}] * 500
    out = versions.current_responses(make(spark, "short_main", rows))
    got = {r.recordID: r for r in out.collect()}
    assert (got[1].datetime, got[1].city, got[1].gender, got[1].copies, got[1].versions) == (late, None, "Male", 5, 3)
    assert (got[2].copies, got[2].versions, got[3].copies, got[3].versions) == (2, 2, 501, 1)
    again = versions.current_responses(out.drop("copies", "versions"))
    assert again.drop("copies", "versions").exceptAll(out.drop("copies", "versions")).count() == 0 and again.where("copies > 1").count() == 0


def test_update_restates_its_weeks(spark):
    stored = make(spark, "short_main", [{"recordID": 1, "yearweek": 2601, "snapp_fare_satisfaction": 2}, {"recordID": 2, "yearweek": 2602}, {"recordID": 3}])
    added = make(spark, "short_main", [{"recordID": 4, "yearweek": 2601, "snapp_fare_satisfaction": 5}, {"recordID": 5, "yearweek": 2603}, {"recordID": 6}])
    got = {tuple(r) for r in versions.update_impact(stored, added, {"fare": "snapp_fare_satisfaction"}).collect()}
    assert got == {(2601, 1, 1, 2.0, 3.5), (2603, 0, 1, None, None)}
    assert versions.update_impact(stored, added.limit(0), {}).count() == 0


def test_summaries_by_response_are_not_broadcast(spark):
    main, rare = (make(spark, t, [{"recordID": 1, "city": "A"}] if t == "short_main" else [{"recordID": 1, "snapp_CS_satisfaction_overall": 4}]) for t in ("short_main", "short_rare"))
    out = routine.support_satisfaction(main, rare)
    assert "Broadcast" not in out._jdf.queryExecution().toString()
    assert [(r.n, r.snapp_cs_overall) for r in out.collect()] == [(1, 4.0)]
    assert "Broadcast" not in out._jdf.queryExecution().toString()  # nor after the sizes are known


def test_large_uploads_have_a_name(spark):
    from surveyloom.sources.ingest import batch_key

    assert batch_key(spark.range(1 << 25)).startswith("2000000-")  # the sum of so many row hashes exceeds a bigint


def test_stored_ids_are_not_broadcast(spark):
    from surveyloom.sources.ingest import new_records

    out = new_records(spark.range(5).toDF("recordID"), spark.range(3).toDF("recordID"))
    assert sorted(r.recordID for r in out.collect()) == [3, 4] and "Broadcast" not in out._jdf.queryExecution().toString()
