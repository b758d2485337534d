"""The survey tables and reports in the session catalog, for SQL users of any session.

Tables are external: the catalog knows their folder and schema, and dropping one leaves its files. Views are permanent and
hold the plain SQL of their report (``plans/sql``), so they need nothing of the session that published them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from surveyloom.plans.reference_sql import reference_sql
from surveyloom.sources.tables import SURVEY_TABLES, table_path

COMMENT = "Survey tables and reports"
VIEWS = (
    "response_base", "weekly_satisfaction", "weekly_nps", "satisfaction_by_city", "satisfaction_by_city_week", "nps_by_city_week",
    "satisfaction_by_demographics", "satisfaction_by_tenure", "demographic_counts", "incentive_by_week", "incentive_by_city",
    "ride_share_by_city_week", "incentive_amount_by_city", "navigation_usage", "navigation_by_week", "incentive_type_counts",
    "dissatisfaction_mentions", "answer_distribution", "rare_answer_distribution", "answers_by_city", "kpi_summary", "persona_by_city",
    "satisfaction_review", "cities_overview", "cities_overview_with_total", "ride_share_segments", "part_time_profile",
    "incentive_amount_distribution", "incentive_duration_distribution", "persona_distribution", "commission_free_funnel",
    "commission_free_rides", "support_satisfaction", "recommendation_scores", "incentive_type_mix", "joint_messaging_overlap",
    "dissatisfaction_by_city", "dissatisfaction_national", "navigation_by_city", "joining_bonus", "inactivity_before_incentive",
    "lucky_wheel", "rating_battery", "choice_crosstab", "multiselect_incidence", "multiselect_incidence_long",
    "car_service_review", "trip_problem_review", "incentive_type_funnel", "satisfaction_sheet", "profile_shares", "tenure_satisfaction_curve",
)
# With this setting on, a table laid out by week would show only the weeks that the catalog was told of.
_TRACK_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0].data_type if rows else ""


def publish_tables(spark: SparkSession, folder: str, schema: str) -> None:
    """Name the folder's survey tables in ``schema``, which is made if missing. A table of that name elsewhere is an error, and kept."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quoted(schema)} COMMENT '{COMMENT}'")
    before = spark.conf.get(_TRACK_PARTITIONS)
    spark.conf.set(_TRACK_PARTITIONS, "false")
    try:
        for name in SURVEY_TABLES:
            table, path = f"{_quoted(schema)}.{name}", table_path(folder, name)
            if not spark.catalog.tableExists(table):
                spark.catalog.createTable(table, path=path, source="parquet")
            elif _location(spark, table).split(":")[-1].rstrip("/") != path.split(":")[-1].rstrip("/"):
                raise ValueError(f"{schema}.{name} is another table, at {_location(spark, table)}; choose another schema")
    finally:
        spark.conf.set(_TRACK_PARTITIONS, before)


def publish_views(spark: SparkSession, folder: str, schema: str) -> dict[str, list[str]]:
    """Publish the folder's tables and every report in ``schema`` and return the columns of each view by its full name.

    Any session on the same catalog can read them, and publishing again replaces the views. Views are computed when read. The loading jobs
    refresh the tables of their own session; another session that has read a table before a load runs ``REFRESH TABLE`` to see the new rows.
    """
    publish_tables(spark, folder, schema)
    current, views = spark.catalog.currentDatabase(), {}
    spark.catalog.setCurrentDatabase(schema)
    try:
        def publish(name: str) -> list[str]:
            spark.sql(f"CREATE OR REPLACE VIEW {_quoted(schema)}.{name} AS {reference_sql(name)}")
            return [c.name for c in spark.catalog.listColumns(f"{_quoted(schema)}.{name}")]

        with ThreadPoolExecutor(8) as pool:
            for name, columns in zip(VIEWS, pool.map(publish, VIEWS)):
                views[f"{schema}.{name}"] = columns
    finally:
        spark.catalog.setCurrentDatabase(current)
    return views


def refresh_tables(spark: SparkSession) -> None:
    """Let this session see the files that were added to published tables."""
    for schema in spark.catalog.listDatabases():
        if schema.description == COMMENT:
            for name in SURVEY_TABLES:
                spark.catalog.refreshTable(f"{_quoted(schema.name)}.{name}")
