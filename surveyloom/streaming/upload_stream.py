"""Continuous ingest of upload files with Structured Streaming.

Upload files dropped into a folder are read as a stream with a fixed text
schema, converted exactly as a batch load converts them
(:func:`surveyloom.sources.ingest.prepare_batch`), and appended to the
response table:

* New rows are those whose id is absent from the stored table *as it stood
  when the stream began*. That id set is written once, next to the stream's
  checkpoint, before the first micro-batch, and every micro-batch anti-joins
  against it (a stream-static join), so repeats across micro-batches all load.
* Appends go through Spark's file sink, whose metadata log commits each
  micro-batch exactly once: after a stop anywhere — even inside a batch — a
  restart from the checkpoint neither loses nor repeats rows. Readers of the
  table read it through that log, so the table folder is written only by the
  stream.
* Rows whose id does not convert go to a quarantine folder by a second sink
  with its own checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveyloom.sources.ingest import (
    MAIN_UPLOAD_TYPES, _exists, prepare_batch, prepare_batch_columns, text_schema,
)


def stored_id_snapshot(spark: SparkSession, stored: DataFrame, checkpoint: str) -> DataFrame:
    """The distinct stored ids at the first start of the stream; reused on every restart."""
    path = os.path.join(checkpoint, "stored_ids")
    if not _exists(spark, os.path.join(path, "_SUCCESS")):
        stored.select("recordID").where(F.col("recordID").isNotNull()).distinct() \
            .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def start_upload_stream(spark: SparkSession, source: str, columns: Sequence[str], target: str,
                        quarantine: str, checkpoint: str, stored: DataFrame,
                        types: Mapping[str, str] = MAIN_UPLOAD_TYPES, file_format: str = "parquet",
                        max_files_per_trigger: int | None = None, path_glob_filter: str | None = None,
                        available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the append and quarantine queries; returns both handles.

    ``source`` is a folder of upload files holding the text ``columns``;
    ``path_glob_filter`` limits which file names in it are read. With
    ``available_now`` the queries process what is there and stop;
    otherwise they keep polling the folder.
    """
    ids = stored_id_snapshot(spark, stored, checkpoint)
    reader = spark.readStream.schema(text_schema(columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_glob_filter:
        reader = reader.option("pathGlobFilter", path_glob_filter)
    if file_format == "csv":
        reader = reader.option("header", True).option("escape", '"')
    raw = reader.format(file_format).load(source)
    prepared = prepare_batch(raw, types)

    fresh = prepared.where(F.col("recordID").isNotNull()).join(ids, "recordID", "left_anti").drop("bad_values")
    bad = prepared.where(F.col("recordID").isNull())

    def writer(df: DataFrame, path: str, ckpt: str, partition: bool):
        w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ckpt)
        if partition:
            w = w.partitionBy("yearweek")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start(path)

    appended = writer(fresh, target, os.path.join(checkpoint, "append"), True)
    quarantined = writer(bad, quarantine, os.path.join(checkpoint, "quarantine"), False)
    return appended, quarantined


def run_upload_stream(spark: SparkSession, source: str, columns: Sequence[str], target: str,
                      quarantine: str, checkpoint: str, stored: DataFrame, **kwargs) -> DataFrame:
    """Run the stream over the files present, wait for it, and return the table as committed."""
    queries = start_upload_stream(spark, source, columns, target, quarantine, checkpoint, stored,
                                  available_now=True, **kwargs)
    for q in queries:
        q.awaitTermination()
    order = [c for c in prepare_batch_columns(columns)]
    return spark.read.parquet(target).select(*order)
