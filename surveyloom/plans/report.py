"""Whole-report jobs: the weekly routine pack and the dashboard refresh.

Both writers first materialise the shared input once as a table in the
output folder (which lives on storage every executor reaches), then compute
every sheet or view from that table. This replaces one join and scan per
view with one, cuts the lineage so a lost executor recomputes from the
written input rather than from the raw tables, and keeps the per-sheet jobs
small. A sheet that fails is reported in the manifest and skipped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from surveyloom import config
from surveyloom.functions.metrics import pct
from surveyloom.plans import analyses, base, dashboard, routine
from surveyloom.sources.tables import SurveyTables

MANIFEST_SCHEMA = "sheet string, status string, rows bigint, columns string, detail string"
# Per sheet, the count that each fractional metric rests on: (pattern of metric names, count column), first match wins.
METRIC_BASES: dict[str, tuple[tuple[str, str], ...]] = {
    "satisfaction_review": ((r"_joint_", "n_joint"), (r"", "n")),
    "cities_overview": ((r"_joint$", "F_n"), (r"_g$", "G_n"), (r"", "E_n")),
    "ride_share_segments": ((r"_rides_e$", "n_excl"), (r"_rides_j$", "n_joint"), (r"", "n")),
    "part_time_profile": ((r"_joint", "n_joint"), (r"_excl_", "n_excl"), (r"", "n")),
    "incentive_amount_distribution": ((r"", "total"),),
    "incentive_duration_distribution": ((r"", "total"),),
    "persona_distribution": ((r"", "total"),),
    "commission_free_funnel": ((r"^got_msg_", "n"), (r"", "n_msg")),
    "commission_free_rides": ((r"^cf_avg$", "cf_drivers"), (r"", "n")),
    "support_satisfaction": ((r"", "n"),),
    "recommendation_scores": ((r"", "n"),),
    "incentive_type_mix": ((r"^msg_pct$", "size"), (r"", "n_msg")),
    "joint_messaging_overlap": ((r"", "n_joint"),),
    "dissatisfaction_by_city": ((r"^snapp_", "n_low_snapp"), (r"^tapsi_", "n_low_tapsi")),
    "dissatisfaction_national": ((r"", "n_low"),),
    "navigation_by_city": ((r"", "n"),),
    "joining_bonus": ((r"", "answered"),),
    "inactivity_before_incentive": ((r"", "n_total"),),
    "lucky_wheel": ((r"^wheel_", "n_yes"), (r"", "n")),
    "rating_battery": ((r"", "answered"),),
    "choice_crosstab": ((r"", "answered"),),
    "car_service_review": ((r"^familiar_", "familiar_n"), (r"^used_", "used_n"), (r"^satisfaction_", "rated_n"), (r"", "recommend_n")),
    "trip_problem_review": ((r"^unpaid_", "unpaid_n"), (r"^compensated_", "compensated_n"), (r"", "gps_n")),
    "incentive_type_funnel": ((r"^type_", "n_msg"), (r"", "n_type")),
    "multiselect_incidence": ((r"", "respondents"),),
    "multiselect_incidence_long": ((r"", "respondents"),),
}
# Sheets written at the same time by one pack or refresh.
SHEET_CONCURRENCY = 16


def gate_cells(name: str, sheet: DataFrame, min_n: int) -> DataFrame:
    """Blank (NULL) every fractional metric of the sheet ``name`` whose own base count is below ``min_n``. Rows are kept."""
    metrics = {f.name for f in sheet.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    base_of = lambda metric: next(count for pattern, count in METRIC_BASES[name] if re.search(pattern, metric))
    return sheet.select(*[
        F.when(F.col(base_of(c)) >= min_n, F.col(c)).alias(c) if c in metrics else F.col(c) for c in sheet.columns
    ])


def order_cities(sheet: DataFrame, city_order: DataFrame | None) -> DataFrame:
    """Listed cities first in list order, then the others by name, the pooled Total row last; no row is dropped."""
    if city_order is None or "city" not in sheet.columns:
        return sheet
    lst = city_order.select(F.rtrim("city").alias("city"), "sort_order").dropDuplicates(["city"])
    keys = [c for c in ("yearweek", "weeknumber") if c in sheet.columns]
    is_total = F.coalesce(F.col("city") == F.lit(base.TOTAL_CITY), F.lit(False))
    return sheet.join(lst, "city", "left").orderBy(is_total, F.col("sort_order").asc_nulls_last(), "city", *keys)


def _week_tables(spark: SparkSession, t: SurveyTables, week: int, folder: str) -> SurveyTables:
    """Write the week's main rows and what belongs to them, and the week's own multi-select answers; read them back.

    Multi-select sheets are dated by the answers' own week, so their rows are chosen by it, and
    their cities come from all main rows of these responses (``cities``).
    """
    of_week = F.col("yearweek") == F.lit(week)
    t.short_main.where(of_week).write.mode("overwrite").parquet(f"{folder}/short_main.parquet")
    ids = spark.read.parquet(f"{folder}/short_main.parquet").select("recordID").distinct()
    inputs = {name: t.table(name).join(ids, "recordID", "left_semi") for name in ("short_rare", "wide_main")}
    inputs |= {name: t.table(name).where(of_week) for name in ("wide_rare", "long_rare")}
    answered = inputs["wide_rare"].select("recordID").union(inputs["long_rare"].select("recordID")).distinct()
    inputs["cities"] = t.short_main.select("recordID", "city").join(answered, "recordID", "left_semi")
    inputs["city_order"] = t.city_order
    with ThreadPoolExecutor(max_workers=len(inputs)) as pool:
        writes = [pool.submit(df.write.mode("overwrite").parquet, f"{folder}/{name}.parquet")
                  for name, df in inputs.items()]
        for done in writes:
            done.result()
    return SurveyTables(spark, folder)


def routine_sheets(t: SurveyTables, cities: DataFrame | None = None, single: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Every sheet of the weekly routine report, as lazy builders over the given tables.

    ``cities`` has the (recordID, city) rows for the multi-select sheets, ``single`` the main rows for the national sheet, by default ``short_main``.
    """
    def pairs() -> DataFrame:
        return base.city_pairs(t.short_main if cities is None else cities)

    def inactivity() -> DataFrame:
        sheet = routine.inactivity_before_incentive(t.short_main)
        return sheet.withColumn("pct", pct(F.col("n"), F.col("n_total")))

    def choices() -> DataFrame:
        sheet = analyses.choice_crosstab(t.short_main, t.short_rare)
        return sheet.withColumn("answered", F.sum("n").over(Window.partitionBy("yearweek", "city", "question")))

    return {
        "satisfaction_review": lambda: routine.satisfaction_review(t.short_main),
        "cities_overview": lambda: routine.cities_overview(t.short_main),
        "ride_share_segments": lambda: routine.ride_share_segments(t.short_main),
        "part_time_profile": lambda: routine.part_time_profile(t.short_main),
        "incentive_amount_distribution": lambda: routine.incentive_amount_distribution(t.short_main),
        "incentive_duration_distribution": lambda: routine.incentive_duration_distribution(t.short_main),
        "persona_distribution": lambda: routine.persona_distribution(t.short_main),
        "commission_free_funnel": lambda: routine.commission_free_funnel(t.short_main, t.wide_main),
        "commission_free_rides": lambda: routine.commission_free_rides(t.short_main),
        "support_satisfaction": lambda: routine.support_satisfaction(t.short_main, t.short_rare),
        "recommendation_scores": lambda: routine.recommendation_scores(t.short_main, t.short_rare),
        "incentive_type_mix": lambda: routine.incentive_type_mix(t.short_main, t.wide_main),
        "joint_messaging_overlap": lambda: routine.joint_messaging_overlap(t.short_main),
        "dissatisfaction_by_city": lambda: routine.dissatisfaction_by_city(t.short_main, t.wide_main),
        "dissatisfaction_national": lambda: routine.dissatisfaction_national(t.short_main if single is None else single, t.wide_main),
        "navigation_by_city": lambda: routine.navigation_by_city(t.short_main),
        "joining_bonus": lambda: routine.joining_bonus(t.short_main),
        "inactivity_before_incentive": inactivity,
        "lucky_wheel": lambda: routine.lucky_wheel(t.short_main),
        "rating_battery": lambda: analyses.rating_battery(t.short_main, t.short_rare),
        "choice_crosstab": choices,
        "car_service_review": lambda: analyses.car_service_review(t.short_main, t.short_rare),
        "trip_problem_review": lambda: analyses.trip_problem_review(t.short_main, t.short_rare),
        "incentive_type_funnel": lambda: routine.incentive_type_funnel(t.short_main, t.wide_main),
        "multiselect_incidence": lambda: analyses.multiselect_incidence(pairs(), t.wide_rare),
        "multiselect_incidence_long": lambda: analyses.multiselect_incidence_long(pairs(), t.long_rare),
    }


def _write_sheet(spark: SparkSession, name: str, build: Callable[[], DataFrame], out_dir: str,
                 shape: Callable[[str, DataFrame], DataFrame], keep: Callable[[DataFrame], Sequence[str]] | None,
                 ) -> tuple:
    try:
        sheet = shape(name, build())
        rows = None
        if keep is not None:
            # One aggregate gives both the row count and which metric columns hold a value.
            kept = list(keep(sheet))
            metrics = [c for c in sheet.columns if c not in kept]
            counts = sheet.agg(F.count(F.lit(1)).alias("__rows"),
                               *[F.count(F.col(f"`{c}`")).alias(c) for c in metrics]).first()
            alive = [c for c in metrics if counts[c]]
            rows = counts["__rows"] if alive else 0
            sheet = sheet.select(*[F.col(f"`{c}`") for c in kept + alive])
            if not alive:
                sheet = sheet.where(F.lit(False))
        path = f"{out_dir}/{name}"
        sheet.write.mode("overwrite").parquet(path)
        if rows is None:
            rows = spark.read.parquet(path).count()
        return (name, "ok" if rows else "empty", rows, ",".join(sheet.columns), None)
    except Exception as exc:  # a failing sheet is reported and the pack goes on
        return (name, "failed", 0, None, f"{type(exc).__name__}: {str(exc)[:500]}")


def _write_sheets(spark: SparkSession, sheets: Mapping[str, Callable[[], DataFrame]], out_dir: str,
                  shape: Callable[[str, DataFrame], DataFrame], keep: Callable[[DataFrame], Sequence[str]] | None,
                  concurrency: int = SHEET_CONCURRENCY) -> DataFrame:
    """Write each sheet to ``<out_dir>/<name>`` and the status manifest to ``<out_dir>/_manifest``.

    Sheets are independent jobs over the same written input; up to
    ``concurrency`` of them are submitted at once so that small sheets
    share the cluster instead of running one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [pool.submit(_write_sheet, spark, name, build, out_dir, shape, keep)
                   for name, build in sheets.items()]
        status = [f.result() for f in futures]
    manifest = spark.createDataFrame(status, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/_manifest")
    return spark.read.parquet(f"{out_dir}/_manifest")


def weekly_report_pack(spark: SparkSession, t: SurveyTables, out_dir: str, week: int | None = None,
                       min_n: int = config.GATE_MEASURE, total_row: bool = False) -> DataFrame:
    """Write every routine sheet of one week (default: the latest) and return the manifest.

    The week's rows are written once as the pack's input; each sheet is then
    gated (metrics of rows with a base under ``min_n`` blanked), pruned of
    all-NULL metric columns, ordered by the report's city list and written
    to ``<out_dir>/<sheet>``. With ``total_row`` every per-city sheet also
    gets a pooled 'Total' row computed from all of the week's responses.
    """
    if week is None:
        week = t.short_main.where(F.col("city").isNotNull()).agg(F.max("yearweek")).first()[0]
    inputs = _week_tables(spark, t, week, f"{out_dir}/_input")
    cities, single = inputs.cities, inputs.short_main
    if total_row:
        inputs = inputs.replace(short_main=base.with_total_city(single))
        cities = base.with_total_city(cities)
    order = inputs.city_order

    def shape(name: str, sheet: DataFrame) -> DataFrame:
        return order_cities(gate_cells(name, sheet, min_n), order)

    def keep(sheet: DataFrame) -> list[str]:
        fractional = {f.name for f in sheet.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
        return [c for c in sheet.columns if c not in fractional]

    return _write_sheets(spark, routine_sheets(inputs, cities, single), out_dir, shape, keep)


def dashboard_views(base_rows: DataFrame, t: SurveyTables) -> dict[str, Callable[[], DataFrame]]:
    """The twenty dashboard views as lazy builders."""
    b = base_rows
    return {
        "weekly_satisfaction": lambda: dashboard.weekly_satisfaction(b),
        "weekly_nps": lambda: dashboard.weekly_nps(b),
        "satisfaction_by_city": lambda: dashboard.satisfaction_by_city(b),
        "satisfaction_by_city_week": lambda: dashboard.satisfaction_by_city_week(b),
        "satisfaction_by_demographics": lambda: dashboard.satisfaction_by_demographics(b),
        "satisfaction_by_tenure": lambda: dashboard.satisfaction_by_tenure(b),
        "demographic_counts": lambda: dashboard.demographic_counts(b),
        "incentive_by_week": lambda: dashboard.incentive_by_week(b),
        "incentive_by_city": lambda: dashboard.incentive_by_city(b),
        "ride_share_by_city_week": lambda: dashboard.ride_share_by_city_week(b),
        "incentive_amount_by_city": lambda: dashboard.incentive_amount_by_city(b),
        "navigation_usage": lambda: dashboard.navigation_usage(b),
        "navigation_by_week": lambda: dashboard.navigation_by_week(b),
        "incentive_type_counts": lambda: dashboard.incentive_type_counts(t.wide_main),
        "dissatisfaction_mentions": lambda: dashboard.dissatisfaction_mentions(t.wide_main),
        "answer_distribution": lambda: dashboard.answer_distribution(t.long_main),
        "rare_answer_distribution": lambda: dashboard.rare_answer_distribution(t.long_rare),
        "answers_by_city": lambda: dashboard.answers_by_city(t.long_rare, base.city_pairs(t.short_main)),
        "kpi_summary": lambda: dashboard.kpi_summary(b),
        "persona_by_city": lambda: dashboard.persona_by_city(b),
    }


def weekly_dashboard_refresh(spark: SparkSession, t: SurveyTables, out_dir: str) -> DataFrame:
    """Recompute the twenty dashboard views from the current tables, write them, return the manifest.

    The main/rare pairing (main rows with pair weights and the rare summary)
    is computed once and written as the views' shared input, so the rare
    aggregation and the join run once instead of once per view. Only the
    main columns the views read are written.
    """
    main = t.short_main.select(*[F.col(f"`{c}`") for c in base.DASHBOARD_MAIN_COLUMNS if c in t.short_main.columns])
    rows = base.base_rows(main, t.short_rare)
    rows.write.mode("overwrite").parquet(f"{out_dir}/_input/base_rows")
    shared = spark.read.parquet(f"{out_dir}/_input/base_rows")
    return _write_sheets(spark, dashboard_views(shared, t), out_dir, lambda _n, df: df, None)
