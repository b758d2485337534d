"""The streaming load resumes from its checkpoint and ends with the rows of the batch load."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from surveyloom import jobs
from surveyloom.sources.tables import SurveyTables
from surveyloom.streaming.upload_stream import run_upload_stream
from tests.compare import assert_same


def test_stream_restarts_and_appends_each_row_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = SurveyTables(spark, folder)
    run = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(run, "uploads")
    # The upload batch split into three files by row position, arriving in two drops.
    parts = t.incoming_main.withColumn("_part", F.monotonically_increasing_id() % 3)
    for i in range(3):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(run, f"part{i}"))

    def drop(i: int) -> None:
        spark.read.parquet(os.path.join(run, f"part{i}")).coalesce(1).write.mode("append").parquet(source)

    args = dict(columns=t.incoming_main.columns, target=os.path.join(run, "short_main"),
                quarantine=os.path.join(run, "quarantine"), checkpoint=os.path.join(run, "checkpoint"),
                stored=t.short_main, max_files_per_trigger=1)
    drop(0)
    first = run_upload_stream(spark, source, **args).count()
    drop(1)
    drop(2)
    done = run_upload_stream(spark, source, **args)
    expected = jobs.weekly_upload_ingest(spark, folder, target=os.path.join(run, "batch_table")).toPandas()
    assert 0 < first < len(expected)
    assert_same(done, expected)

    # A restart with no new files appends nothing.
    assert run_upload_stream(spark, source, **args).count() == len(expected)
    quarantined = spark.read.parquet(os.path.join(run, "quarantine")).count()
    assert quarantined == jobs.load_audit(spark, folder).first().bad_ids
