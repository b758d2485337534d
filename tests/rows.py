"""Small hand-made survey rows with the real table schemas.

All values built here are made up for the tests; only the schemas come from
the stored tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def schema_of(spark: SparkSession, table: str):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet")).schema


def make(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with ``table``'s schema; unspecified columns are NULL."""
    schema = schema_of(spark, table)
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, f"not columns of {table}: {unknown}"
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def empty(spark: SparkSession, table: str) -> DataFrame:
    return make(spark, table, [])
