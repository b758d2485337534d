"""Whole-report jobs and the approximate sizing report, checked against direct computation."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from surveyloom import config, jobs
from surveyloom.plans import report
from surveyloom.sources.tables import SURVEY_TABLES, SIDE_TABLES, SurveyTables
from tests.compare import assert_same, duck, rows


def _folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_respondents_close_to_exact(spark, folder_name):
    folder = _folder(folder_name)
    exact = duck(folder, """
        SELECT rtrim(city) AS city, CAST(yearweek AS INTEGER) AS yearweek, count(*) AS rows,
               count(DISTINCT recordID) AS respondents
        FROM short_main WHERE rtrim(city) <> '' AND yearweek IS NOT NULL GROUP BY 1, 2""")
    got = jobs.approx_respondents_by_city_week(spark, folder).toPandas()
    assert list(got.columns) == ["city", "yearweek", "rows", "respondents_est"]
    merged = got.merge(exact, on=["city", "yearweek"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all(), "cells differ from the exact cells"
    assert (merged["rows_x"] == merged["rows_y"]).all()
    rel = (merged["respondents_est"] - merged["respondents"]).abs() / merged["respondents"]
    assert (rel <= 0.05).mean() >= 0.95


def test_dashboard_refresh_writes_every_view(spark):
    folder = _folder("sf0.01")
    out = tempfile.mkdtemp(prefix="dashboard-")
    manifest = {r.sheet: r for r in jobs.weekly_dashboard_refresh(spark, folder, out_dir=out).collect()}
    assert len(manifest) == 20
    assert {r.status for r in manifest.values()} == {"ok"}
    for name in ("weekly_nps", "satisfaction_by_city", "answers_by_city", "kpi_summary"):
        written = spark.read.parquet(f"{out}/{name}")
        direct = getattr(jobs, name)(spark, folder).toPandas()
        assert manifest[name].rows == len(direct)
        assert_same(written, direct)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_report_pack_sheets_are_the_weeks_gated_sheets(spark, folder_name):
    folder = _folder(folder_name)
    out = tempfile.mkdtemp(prefix="pack-")
    week = int(duck(folder, """SELECT yearweek FROM short_main WHERE city IS NOT NULL AND yearweek IS NOT NULL
                               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1""").iloc[0, 0])
    manifest = {r.sheet: r for r in jobs.weekly_report_pack(spark, folder, week=week, out_dir=out).collect()}
    t = SurveyTables(spark, folder)
    assert set(manifest) == set(report.routine_sheets(t))
    assert not [n for n, r in manifest.items() if r.status == "failed"], manifest

    # Every written sheet holds the rows of the full view for the week, with each metric blanked
    # where its own base is below the gate; only all-NULL metric columns are dropped.
    for name, build in report.routine_sheets(t).items():
        expected = report.gate_cells(name, build().where(F.col("yearweek") == week), config.GATE_MEASURE).toPandas()
        written = spark.read.parquet(f"{out}/{name}")
        doubles = [f.name for f in written.schema.fields if isinstance(f.dataType, DoubleType)]
        alive = [c for c in expected.columns if expected[c].notna().any()]
        if manifest[name].status == "ok":
            assert doubles, name
            assert_same(written.select(*[c for c in expected.columns if c in written.columns]), expected)
        assert all(c in written.columns for c in alive) or manifest[name].status == "empty", name


def test_small_answers_of_a_large_question_are_shown(spark):
    sheet = spark.createDataFrame([("A", "q", "x", 2, 5.0, 40), ("A", "r", "y", 29, 100.0, 29)],
                                  "city string, question string, answer string, n bigint, share_pct double, answered bigint")
    assert [r.share_pct for r in report.gate_cells("choice_crosstab", sheet, 30).collect()] == [5.0, None]


def _copy_tables(spark, src: str) -> str:
    dst = tempfile.mkdtemp(prefix="tables-")
    for name in (*SURVEY_TABLES, *SIDE_TABLES, "incoming_main"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(dst, f"{name}.parquet"))
    return dst


def test_uploads_with_one_name_both_load(spark):
    from surveyloom.sources.ingest import append_new_records

    batch = SurveyTables(spark, _folder("sf0.001")).incoming_main.where("recordID RLIKE '^[0-9]+$'")
    first, second = batch.where("CAST(recordID AS BIGINT) % 2 = 0"), batch.where("CAST(recordID AS BIGINT) % 2 = 1")
    target = tempfile.mkdtemp(prefix="load-") + "/table"
    counts = [append_new_records(spark, part, target, batch_id="weekly").count() for part in (first, second, first, second)]
    assert counts == [first.count(), second.count(), 0, 0]
    assert spark.read.parquet(target).count() == batch.count()
    assert not os.listdir(f"{target}/_converted")


def test_stopped_load_is_completed_and_audits_stay(spark):
    from surveyloom.sources.ingest import append_new_records

    batch = SurveyTables(spark, _folder("sf0.001")).incoming_main
    target = tempfile.mkdtemp(prefix="load-") + "/table"
    new = append_new_records(spark, batch, target, batch_id="one").count()
    whole = spark.read.parquet(target)
    partial = tempfile.mkdtemp(prefix="load-") + "/table"
    append_new_records(spark, batch.limit(0), partial, batch_id="none")
    # What a stop in the middle of the append leaves: the staged rows, and a part of them in the table.
    spark.read.parquet(f"{target}/_staging/one").write.parquet(f"{partial}/_staging/one")
    whole.limit(new // 2).write.mode("append").partitionBy("yearweek").parquet(partial)
    assert append_new_records(spark, batch, partial, batch_id="one").count() == new - new // 2
    assert rows(spark.read.parquet(partial).toPandas(), ["recordID", "city"]) == rows(whole.toPandas(), ["recordID", "city"])
    assert append_new_records(spark, batch, target, batch_id="one").count() == 0
    assert spark.read.parquet(f"{target}/_audit/one").count() == 2


def test_audit_names_upload_columns_that_the_table_lacks(spark):
    from surveyloom.sources.ingest import append_new_records

    batch = SurveyTables(spark, _folder("sf0.001")).incoming_main
    target = tempfile.mkdtemp(prefix="load-") + "/table"
    append_new_records(spark, batch.limit(20), target, batch_id="one")
    append_new_records(spark, batch.withColumn("new_question", F.lit("5")), target, batch_id="two")
    left_out = [spark.read.parquet(f"{target}/_audit/{k}").first().left_out_columns for k in ("one", "two")]
    assert left_out == [[], ["new_question"]]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_recode_ordinal_counts_and_ranks(spark, folder_name):
    from surveyloom import config

    folder = _folder(folder_name)
    levels = ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(config.TENURE_CODES))
    exact = duck(folder, f"""
        WITH c AS (SELECT trim(snapp_age) AS code, count(*) AS n FROM short_main
                   WHERE trim(snapp_age) <> '' GROUP BY 1),
             l(code, rank) AS (VALUES {levels})
        SELECT c.code, CAST(coalesce(l.rank, 99) AS INTEGER) AS rank, c.n FROM c LEFT JOIN l USING (code)""")
    got = jobs.recode_ordinal(spark, folder)
    assert_same(got.select("code", "rank", "n"), exact)
    assert got.where(F.col("label").isNull()).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_prune_empty_columns_against_pandas(spark, folder_name):
    folder = _folder(folder_name)
    sheet = jobs.navigation_by_city(spark, folder)
    week = sheet.agg(F.max("yearweek")).first()[0]
    full = sheet.where(F.col("yearweek") == week).toPandas()
    pct = [c for c in full.columns if c.endswith("_pct")]
    alive = [c for c in pct if full[c].notna().any()]
    got = jobs.prune_empty_columns(spark, folder)
    keep = ["yearweek", "weeknumber", "city", "platform", "n"]
    assert got.columns == keep + alive
    if alive:
        assert_same(got, full[keep + alive])
    else:
        assert got.count() == 0


def test_report_pack_total_row_is_last_and_pooled(spark):
    folder = _folder("sf0.01")
    out = tempfile.mkdtemp(prefix="pack-total-")
    week = 2611
    manifest = {r.sheet: r for r in jobs.weekly_report_pack(spark, folder, week=week, out_dir=out,
                                                            total_row=True).collect()}
    assert not [n for n, r in manifest.items() if r.status == "failed"], manifest
    sheet = spark.read.parquet(f"{out}/cities_overview").collect()
    totals = [r for r in sheet if r.city == "Total"]
    assert totals and sheet[-len(totals):] == totals
    assert sum(r.E_n for r in totals) == sum(r.E_n for r in sheet if r.city != "Total")
    expected = {r.weeknumber: r.joint_pct for r in jobs.cities_overview_with_total(spark, folder).where(
        (F.col("yearweek") == week) & (F.col("city") == "Total")).collect()}
    for r in totals:
        if r.joint_pct is not None:
            assert r.joint_pct == pytest.approx(expected[r.weeknumber])
