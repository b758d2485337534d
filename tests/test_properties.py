"""Properties every run must keep, and checks on the physical plans."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from surveyloom import jobs
from surveyloom.operators import measures
from surveyloom.plans import base, dashboard, routine
from surveyloom.plans.reference_sql import report_names
from surveyloom.sources.tables import SurveyTables
from tests.compare import assert_same


def _folder(name: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name, by", [
    ("answer_distribution", ["question"]),
    ("rare_answer_distribution", ["question"]),
    ("navigation_by_week", ["yearweek"]),
    ("persona_by_city", ["city", "dimension"]),
    ("category_shares", ["dimension"]),
    ("dissatisfaction_mentions", ["platform"]),
])
def test_shares_sum_to_100(spark, name, by):
    sums = getattr(jobs, name)(spark, _folder()).groupBy(*by).agg(F.sum("share_pct").alias("s"))
    bad = sums.where(F.abs(F.col("s") - 100.0) > 1e-6)
    assert sums.count() > 0
    assert bad.count() == 0, bad.limit(5).collect()


@pytest.mark.parametrize("name, cols", [
    ("weekly_nps", ["snapp_nps", "tapsi_nps"]),
    ("satisfaction_by_city", ["snapp_nps", "tapsi_nps"]),
    ("nps_by_city_week", ["snapp_nps", "tapsi_nps"]),
    ("kpi_summary", ["snapp_nps", "tapsi_nps"]),
])
def test_nps_within_bounds(spark, name, cols):
    df = getattr(jobs, name)(spark, _folder("odd"))
    for c in cols:
        assert df.where((F.col(c) < -100.0) | (F.col(c) > 100.0)).count() == 0


def test_loading_twice_equals_loading_once(spark):
    folder = _folder()
    target = os.path.join(tempfile.mkdtemp(prefix="load-twice-"), "short_main")
    first = jobs.weekly_upload_ingest(spark, folder, target=target).count()
    after_first = spark.read.parquet(target).count()
    second = jobs.weekly_upload_ingest(spark, folder, target=target).count()
    assert first > 0 and second == 0
    assert spark.read.parquet(target).count() == after_first == first


def test_results_do_not_depend_on_partitioning(spark):
    t = SurveyTables(spark, _folder("odd"))

    def run(main, rare, wide):
        rows = base.base_rows(main, rare)
        return {
            "weekly_satisfaction": dashboard.weekly_satisfaction(rows, min_n=0),
            "kpi_summary": dashboard.kpi_summary(rows),
            "commission_free_funnel": routine.commission_free_funnel(main, wide),
            "support_satisfaction": routine.support_satisfaction(main, rare),
        }

    one = run(t.short_main.coalesce(1), t.short_rare.coalesce(1), t.wide_main.coalesce(1))
    many = run(t.short_main.repartition(13, "city"), t.short_rare.repartition(7), t.wide_main.repartition(5))
    for name in one:
        assert_same(many[name], one[name].toPandas())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLAN_QUERIES = sorted(set(report_names()) | {
    "approx_respondents_by_city_week", "prune_empty_columns", "recode_ordinal", "with_week_calendar"})
LOADING = {"weekly_upload_ingest", "stream_upload_ingest", "full_reload"}


@pytest.mark.parametrize("name", [n for n in PLAN_QUERIES if n not in LOADING])
def test_plans_have_no_python_udf_or_cross_join(spark, name):
    plan = _plan(getattr(jobs, name)(spark, _folder("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


@pytest.mark.parametrize("name", ["demographic_counts", "persona_by_city", "satisfaction_by_demographics",
                                  "incentive_type_mix", "dissatisfaction_national", "persona_distribution"])
def test_unpivoted_views_scan_each_input_once(spark, name):
    plan = _plan(getattr(jobs, name)(spark, _folder("sf0.001")))
    scans = re.findall(r"Location: InMemoryFileIndex\(\d+ paths\)\[[^\]]*/(\w+)\.parquet\]", plan)
    assert scans, plan
    assert len(scans) == len(set(scans)), f"{name} scans {scans}"


def test_week_filter_reaches_the_scan(spark):
    t = SurveyTables(spark, _folder("sf0.001"))
    one_week = measures.select_week(routine.cities_overview(t.short_main), 2611)
    plan = _plan(one_week)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(yearweek,2611\)", plan), plan
