"""Runnable reports: each function takes a session and the folder of the survey
tables and returns the report as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; they only wire the
stored tables into the views, measures and shaping operators of the package.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom import config
from surveyloom import session as _session
from surveyloom.functions import paired as _paired
from surveyloom.functions import weeks as _weeks
from surveyloom.operators import measures as _m
from surveyloom.operators import shaping as _shape
from surveyloom.operators import versions as _versions
from surveyloom.plans import analyses as _an
from surveyloom.plans import base as _base
from surveyloom.plans import comparisons as _compare
from surveyloom.plans import dashboard as _dash
from surveyloom.plans import questions as _questions
from surveyloom.plans import report as _report
from surveyloom.plans import routine as _routine
from surveyloom.sources import catalog as _catalog
from surveyloom.sources import ingest as _ingest
from surveyloom.sources import tables as _tables
from surveyloom.sources.tables import SurveyTables
from surveyloom.streaming import upload_stream as _stream


def _t(spark: SparkSession, folder: str) -> SurveyTables:
    return SurveyTables(spark, folder)


def _base_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _base.base_rows(t.short_main, t.short_rare)


# Row-level base and dashboard views -------------------------------------------------------------

def response_base(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _base.response_base(t.short_main, t.short_rare)


def weekly_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.weekly_satisfaction(_base_rows(spark, folder))


def weekly_nps(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.weekly_nps(_base_rows(spark, folder))


def satisfaction_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.satisfaction_by_city(_base_rows(spark, folder))


def satisfaction_by_city_week(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.satisfaction_by_city_week(_base_rows(spark, folder))


def nps_by_city_week(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.nps_by_city_week(_base_rows(spark, folder))


def satisfaction_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.satisfaction_by_demographics(_base_rows(spark, folder))


def satisfaction_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.satisfaction_by_tenure(_base_rows(spark, folder))


def demographic_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.demographic_counts(_base_rows(spark, folder))


def incentive_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.incentive_by_week(_base_rows(spark, folder))


def incentive_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.incentive_by_city(_base_rows(spark, folder))


def ride_share_by_city_week(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.ride_share_by_city_week(_base_rows(spark, folder))


def incentive_amount_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.incentive_amount_by_city(_base_rows(spark, folder))


def navigation_usage(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.navigation_usage(_base_rows(spark, folder))


def navigation_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.navigation_by_week(_base_rows(spark, folder))


def incentive_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.incentive_type_counts(_t(spark, folder).wide_main)


def dissatisfaction_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.dissatisfaction_mentions(_t(spark, folder).wide_main)


def answer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.answer_distribution(_t(spark, folder).long_main)


def rare_answer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.rare_answer_distribution(_t(spark, folder).long_rare)


def answers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _dash.answers_by_city(t.long_rare, _base.city_pairs(t.short_main))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.kpi_summary(_base_rows(spark, folder))


def persona_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.persona_by_city(_base_rows(spark, folder))


# Weekly routine sheets ----------------------------------------------------------------------------

def satisfaction_review(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.satisfaction_review(_t(spark, folder).short_main)


def satisfaction_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.satisfaction_sheet(_t(spark, folder).short_main)


def cities_overview(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.cities_overview(_t(spark, folder).short_main)


def cities_overview_with_total(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly city overview with a pooled 'Total' row per week, as the weekly report shows it."""
    return _routine.cities_overview(_base.with_total_city(_t(spark, folder).short_main))


def ride_share_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.ride_share_segments(_t(spark, folder).short_main)


def part_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.part_time_profile(_t(spark, folder).short_main)


def incentive_amount_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.incentive_amount_distribution(_t(spark, folder).short_main)


def incentive_duration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.incentive_duration_distribution(_t(spark, folder).short_main)


def persona_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.persona_distribution(_t(spark, folder).short_main)


def commission_free_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _routine.commission_free_funnel(t.short_main, t.wide_main)


def incentive_type_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _routine.incentive_type_funnel(t.short_main, t.wide_main)


def commission_free_rides(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.commission_free_rides(_t(spark, folder).short_main)


def support_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _routine.support_satisfaction(t.short_main, t.short_rare)


def recommendation_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _routine.recommendation_scores(t.short_main, t.short_rare)


def incentive_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _routine.incentive_type_mix(t.short_main, t.wide_main)


def joint_messaging_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.joint_messaging_overlap(_t(spark, folder).short_main)


def dissatisfaction_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _routine.dissatisfaction_by_city(t.short_main, t.wide_main)


def dissatisfaction_national(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _routine.dissatisfaction_national(t.short_main, t.wide_main)


def navigation_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.navigation_by_city(_t(spark, folder).short_main)


def joining_bonus(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.joining_bonus(_t(spark, folder).short_main)


def inactivity_before_incentive(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.inactivity_before_incentive(_t(spark, folder).short_main)


def lucky_wheel(spark: SparkSession, folder: str) -> DataFrame:
    return _routine.lucky_wheel(_t(spark, folder).short_main)


# Measures over views ------------------------------------------------------------------------------

def select_week(spark: SparkSession, folder: str, week: int | None = None) -> DataFrame:
    view = cities_overview(spark, folder)
    return _m.select_week(view, week).select("yearweek", "weeknumber", "city", "E_n", "F_n", "joint_pct")


def gated_mean(spark: SparkSession, folder: str, week: int | None = None,
               metric: str = "snapp_all_fare_avg", min_n: int = config.GATE_MEASURE) -> DataFrame:
    view = satisfaction_review(spark, folder).where(F.col("segment") == config.ALL_DRIVERS)
    one = _m.select_week(view, week)
    return _m.gated_mean(one, metric, "n", by=["yearweek"], min_n=min_n)


def gated_total(spark: SparkSession, folder: str, min_n: int | None = None) -> DataFrame:
    view = ride_share_segments(spark, folder)
    return _m.gated_total(view, "n", {"total": "total_sum", "snapp_rides": "snapp_rides_sum"},
                          ["yearweek"], min_n=min_n, base_out="n_sum")


def pooled_rate(spark: SparkSession, folder: str, min_n: int = config.GATE_MEASURE) -> DataFrame:
    return _m.pooled_rate(joining_bonus(spark, folder), "yes", "answered", ["yearweek", "platform"], min_n)


def _wheel_values(spark: SparkSession, folder: str) -> DataFrame:
    return _m.pooled_value(lucky_wheel(spark, folder), "n_yes", "n", ["city", "yearweek"])


def week_over_week(spark: SparkSession, folder: str, min_n: int = config.GATE_MEASURE,
                   blank_as_zero: bool = True) -> DataFrame:
    return _m.week_over_week(_wheel_values(spark, folder), ["city"], min_n, blank_as_zero)


def rating_week_over_week(spark: SparkSession, folder: str, min_n: int = config.GATE_MEASURE) -> DataFrame:
    """Per-city change of the mean home and competitor fare ratings from the previous week present in the view.

    Both weeks are gated (a mean over fewer than ``min_n`` responses is blank)
    and a blank side leaves the change blank, so only comparable weeks are compared.
    """
    view = satisfaction_by_city_week(spark, folder)
    values = _gated_fare_ratings(view, min_n)
    return _m.week_over_week(values, ["city", "metric"], min_n=0, blank_as_zero=False)


def _gated_fare_ratings(view: DataFrame, min_n: int) -> DataFrame:
    gated = {m: F.when(F.col("n") >= min_n, F.col(m)) for m in ("snapp_fare_avg", "tapsi_fare_avg")}
    branches = [F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in gated.items()]
    return view.select("city", "yearweek", F.col("n").alias("base"), F.inline(F.array(*branches)))


def week_over_week_strict(spark: SparkSession, folder: str, min_n: int = config.GATE_MEASURE) -> DataFrame:
    return _m.week_over_week_strict(_wheel_values(spark, folder), ["city"], min_n)


def gated_distribution(spark: SparkSession, folder: str, week: int | None = None,
                       min_n: int = config.GATE_MEASURE) -> DataFrame:
    view = _m.select_week(inactivity_before_incentive(spark, folder), week)
    return _m.gated_distribution(view, "bucket", ["city"], min_n)


def profile_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Incentive amounts, incentive durations and driver personas as gated percentages per week and city."""
    return _m.profile_shares({
        "amount": (incentive_amount_distribution(spark, folder), "platform", "bracket"),
        "duration": (incentive_duration_distribution(spark, folder), "platform", "bucket"),
        "persona": (persona_distribution(spark, folder), "dimension", "category"),
    })


def bucket_bands(spark: SparkSession, folder: str, min_n: int = config.GATE_MEASURE) -> DataFrame:
    return _m.bucket_bands(inactivity_before_incentive(spark, folder), config.INACTIVITY_BANDS,
                           ["yearweek", "city"], min_n=min_n)


def latest_non_null(spark: SparkSession, folder: str) -> DataFrame:
    rows = _base_rows(spark, folder).where(F.col("yearweek").isNotNull())
    weekly = rows.groupBy(F.col("yearweek").cast("int").alias("yearweek")).agg(
        _paired.rare_mean("snapp_recommend").alias("snapp_recommend"),
        _paired.rare_mean("tapsidriver_tapsi_recommend").alias("tapsi_recommend"))
    return _m.latest_non_null(weekly, ["snapp_recommend", "tapsi_recommend"])


def _latest_sheet_week(t: SurveyTables) -> int:
    """The latest week of the per-city sheets, from the week keys alone; 0 without any."""
    return t.short_main.where(F.col("city").isNotNull()).agg(F.max("yearweek")).first()[0] or 0


def _cost_inputs(spark: SparkSession, folder: str, week: int | None) -> DataFrame:
    t = _t(spark, folder)
    week = _latest_sheet_week(t) if week is None else week
    keys = ("yearweek", "city")
    funnel = _m.select_week(_routine.commission_free_funnel(t.short_main, t.wide_main, keys), week)
    rides = _m.select_week(_routine.commission_free_rides(t.short_main, keys), week)
    return _m.funnel_inputs(funnel, rides, t.city_constants)


def project_to_population(spark: SparkSession, folder: str, week: int | None = None) -> DataFrame:
    return _m.project_to_population(_cost_inputs(spark, folder, week))


def funnel_cost(spark: SparkSession, folder: str, week: int | None = None) -> DataFrame:
    return _m.funnel_cost(_cost_inputs(spark, folder, week))


def ride_based_cost(spark: SparkSession, folder: str, week: int | None = None) -> DataFrame:
    return _m.ride_based_cost(_cost_inputs(spark, folder, week))


def calibrate_to_total(spark: SparkSession, folder: str, week: int | None = None) -> DataFrame:
    t = _t(spark, folder)
    week = _latest_sheet_week(t) if week is None else week
    actuals = t.cost_actuals.where(F.col("yearweek") == F.lit(week))
    return _m.calibrate_to_total(funnel_cost(spark, folder, week), actuals)


def week_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _m.week_dimension(_t(spark, folder).short_main)


def weekly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return _dash.weekly_scorecard(_base_rows(spark, folder))


# Report shaping ----------------------------------------------------------------------------------

def with_week_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Survey weeks of the main table with their Solar Hijri Monday-Sunday span."""
    weeks = _m.week_dimension(_t(spark, folder).short_main)
    return _weeks.with_week_calendar(weeks, label_col="label")


def order_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    ranked = _shape.order_by_dimension(_routine.cities_overview(t.short_main), t.city_order)
    return ranked.select("city", "sort_order", "yearweek", "weeknumber", "E_n", "joint_pct") \
        .orderBy("sort_order", "yearweek")


def recode_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    return _shape.recode_ordinal(_t(spark, folder).short_main, "snapp_age", config.TENURE_CODES)


def pivot_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _shape.pivot_matrix(satisfaction_by_city_week(spark, folder), "city", "yearweek", "snapp_fare_avg")


def compare_platforms(spark: SparkSession, folder: str) -> DataFrame:
    return _shape.compare_platforms(dissatisfaction_mentions(spark, folder))


def top_category_trend(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return _shape.top_category_trend(navigation_by_week(spark, folder), "app", "n", k)


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _shape.category_shares(demographic_counts(spark, folder), _t(spark, folder).city_order)


def national_ride_share(spark: SparkSession, folder: str) -> DataFrame:
    return _shape.national_ride_share(ride_share_by_city_week(spark, folder))


def city_ride_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    return _shape.city_ride_share_trend(ride_share_by_city_week(spark, folder), _t(spark, folder).city_order)


def top_rare_answers(spark: SparkSession, folder: str, n_questions: int = 12, n_answers: int = 15) -> DataFrame:
    return _shape.top_answers(rare_answer_distribution(spark, folder), n_questions, n_answers)


def top_answers(spark: SparkSession, folder: str, n_questions: int = 12, n_answers: int = 15) -> DataFrame:
    return _shape.top_answers(answer_distribution(spark, folder), n_questions, n_answers)


def filter_sparse_series(spark: SparkSession, folder: str) -> DataFrame:
    return _shape.filter_sparse_series(weekly_nps(spark, folder), ["snapp_nps", "tapsi_nps"])


def tenure_satisfaction_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Home-platform satisfaction by time on the platform, shortest first."""
    series = {"fare": "snapp_fare_avg", "income": "snapp_income_avg", "overall": "snapp_overall_avg"}
    return _shape.category_curves(satisfaction_by_tenure(spark, folder), series, "snapp_age", config.TENURE_CODES, "tenure_rank")


def metric_spread(spark: SparkSession, folder: str) -> DataFrame:
    return _shape.metric_spread(satisfaction_by_demographics(spark, folder), ["dimension", "category"],
                                ["snapp_fare_avg", "snapp_req_avg", "snapp_income_avg", "snapp_overall_avg"])


def scale_metrics(spark: SparkSession, folder: str, week: int | None = None) -> DataFrame:
    sheet = _m.select_week(cities_overview(spark, folder), week)
    return _shape.scale_metrics(sheet, ["weeknumber", "city"],
                                {"joint_share": ["joint_pct", "g_pct"], "tenure": ["snapp_loc_all"]})


def prune_empty_columns(spark: SparkSession, folder: str, week: int | None = None) -> DataFrame:
    sheet = _m.select_week(navigation_by_city(spark, folder), week)
    return _shape.prune_empty_columns(sheet, ["yearweek", "weeknumber", "city", "platform", "n"])


# Analyses of the less frequent questions ----------------------------------------------------------

def rating_battery(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _an.rating_battery(t.short_main, t.short_rare)


def choice_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _an.choice_crosstab(t.short_main, t.short_rare)


def car_service_review(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _an.car_service_review(t.short_main, t.short_rare)


def trip_problem_review(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _an.trip_problem_review(t.short_main, t.short_rare)


def multiselect_incidence(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _an.multiselect_incidence(_base.city_pairs(t.short_main), t.wide_rare)


def multiselect_incidence_long(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _an.multiselect_incidence_long(_base.city_pairs(t.short_main), t.long_rare)


def approx_respondents_by_city_week(spark: SparkSession, folder: str) -> DataFrame:
    return _an.approx_respondents_by_city_week(_t(spark, folder).short_main)


# Comparisons that hold cities and drivers equal, and the questionnaire itself ---------------------

def population_weighted_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _compare.population_weighted_satisfaction(t.short_main, t.city_constants)


def satisfaction_change_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return _compare.satisfaction_change_breakdown(_t(spark, folder).short_main)


def incentive_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return _compare.incentive_uplift(_t(spark, folder).short_main)


def satisfaction_factors(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _compare.satisfaction_factors(t.short_main, t.short_rare)


def joint_driver_factors(spark: SparkSession, folder: str) -> DataFrame:
    return _compare.joint_driver_factors(_t(spark, folder).short_main)


def question_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _questions.question_coverage({name: t.table(name) for name in _tables.SURVEY_TABLES})


def comment_words(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _questions.comment_words(t.long_main, t.long_rare)


# Loading upload batches -------------------------------------------------------------------------

def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest.infer_column_types(_t(spark, folder).incoming_main)


def first_load_schema(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest.first_load_schema(_t(spark, folder).incoming_main)


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest.conform_types(_t(spark, folder).incoming_main)


def derive_yearweek(spark: SparkSession, folder: str) -> DataFrame:
    """Stored responses with missing week keys filled, and the rule that supplied each key."""
    main = _t(spark, folder).short_main
    return main.select("recordID", _weeks.derived_yearweek().alias("yearweek"),
                       _weeks.yearweek_source().alias("source"))


def yearweek_from_weeknumber(spark: SparkSession, folder: str) -> DataFrame:
    main = _t(spark, folder).short_main
    return main.select("recordID", _weeks.yearweek_trusting_weeknumber().alias("yearweek"))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _ingest.load_audit(_ingest.prepare_batch(t.incoming_main), t.short_main)


def weekly_upload_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the folder's upload batch to a response table; returns the appended rows.

    Ids already in the folder's ``short_main`` count as stored. Without a
    ``target`` the rows go to a new table folder under the shared folder.
    """
    t = _t(spark, folder)
    target = target or _session.run_folder(spark, "weekly_upload_ingest") + "/short_main"
    return _ingest.append_new_records(spark, t.incoming_main, target, stored=t.short_main)


def weekly_update_impact(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the folder's upload batch as :func:`weekly_upload_ingest` does and report how it restates the weeks it adds to."""
    added = weekly_upload_ingest(spark, folder, target)
    return _versions.update_impact(_ingest.with_derived_yearweek(_t(spark, folder).short_main), added, {
        "snapp_fare": "snapp_fare_satisfaction", "tapsi_fare": "tapsi_fare_satisfaction", "snapp_overall": "snapp_overall_satisfaction_snapp"})


def current_responses(spark: SparkSession, folder: str) -> DataFrame:
    return _versions.current_responses(_t(spark, folder).short_main)


def response_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _versions.response_audit({name: t.table(name) for name in _tables.SURVEY_TABLES})


def stream_upload_ingest(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream the folder's upload files into a response table and return what was appended."""
    t = _t(spark, folder)
    base = run or _session.run_folder(spark, "stream_upload_ingest")
    columns = t.incoming_main.columns
    source, name_filter = _tables.table_location(spark, folder, "incoming_main")
    return _stream.run_upload_stream(
        spark, source, columns, base + "/short_main", base + "/quarantine", base + "/checkpoint",
        t.short_main, path_glob_filter=name_filter)


def full_reload(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or _session.run_folder(spark, "full_reload") + "/short_main"
    return _ingest.full_reload(spark, _t(spark, folder).incoming_main, target)


# Whole reports ----------------------------------------------------------------------------------

def weekly_report_pack(spark: SparkSession, folder: str, week: int | None = None,
                       out_dir: str | None = None, total_row: bool = False) -> DataFrame:
    """Write one week's routine sheets (default: the latest week) and return the status manifest."""
    out_dir = out_dir or _session.run_folder(spark, "weekly_report_pack")
    return _report.weekly_report_pack(spark, _t(spark, folder), out_dir, week, total_row=total_row)


def weekly_report_pack_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The latest week's routine sheets with a pooled Total row on each per-city sheet."""
    return weekly_report_pack(spark, folder, total_row=True)


def weekly_dashboard_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Recompute and write the twenty dashboard views; returns the manifest."""
    out_dir = out_dir or _session.run_folder(spark, "weekly_dashboard_refresh")
    return _report.weekly_dashboard_refresh(spark, _t(spark, folder), out_dir)


def register_views(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Publish the folder's tables and every view in the catalog's ``schema``, by default one named after the folder's path.

    Returns each view's name, with its schema, and columns. No view is computed.
    """
    views = _catalog.publish_views(spark, folder, schema or f"survey_{crc32(folder.encode()):08x}")
    return spark.createDataFrame(sorted(views.items()), "view_name string, columns array<string>")
