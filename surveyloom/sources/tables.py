"""Survey tables stored as Parquet, one folder (or file) per table.

Each table is named by its role: ``short_main``, ``short_rare``, ``wide_main``,
``wide_rare``, ``long_main``, ``long_rare``, the raw ``incoming_main`` batch, and
the fixed-size side tables ``city_order``, ``city_constants`` and
``cost_actuals``. Reads are lazy, so Catalyst prunes columns and pushes filters
(including the ``yearweek`` partition filter) into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SURVEY_TABLES = ("short_main", "short_rare", "wide_main", "wide_rare", "long_main", "long_rare")
SIDE_TABLES = ("city_order", "city_constants", "cost_actuals")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def table_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """(folder to list, file-name filter) for streaming a table stored as a folder or one file."""
    path = table_path(folder, name)
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return folder, os.path.basename(path)


class SurveyTables:
    """Lazy access to the survey tables kept in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(table_path(self.folder, name))
        return self._cache[name]

    def replace(self, **tables: DataFrame) -> "SurveyTables":
        """The same tables with some of them replaced by the given DataFrames."""
        out = SurveyTables(self.spark, self.folder)
        out._cache = {**self._cache, **tables}
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def load(spark: SparkSession, folder: str) -> SurveyTables:
    return SurveyTables(spark, folder)
