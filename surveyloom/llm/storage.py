"""Intermediate tables on shared storage, and joins that stay small where their keys are few."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyloom.session import run_folder

BROADCAST_KEYS = 2_000_000
WHILE_WRITING = {
    # Spark deletes the shuffle files of the write when it ends, as nothing reads them again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python gets few whole texts at a time, so that long ones don't fill its memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def new_folder(df: DataFrame, job: str) -> str:
    """A new folder for one run of ``job`` on the storage that all executors share."""
    return run_folder(df.sparkSession, job)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet and read back, so a lost executor never repeats what led to it.

    The settings of ``WHILE_WRITING`` hold for the write alone. Without them a long job would fill the executors' disks and memory.
    """
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in WHILE_WRITING}
    for name, value in WHILE_WRITING.items():
        conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_keys(df: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``column`` is in the stored one-column table ``keys``, or with ``left_anti`` the others.

    Up to ``BROADCAST_KEYS`` keys (16 MB of longs) are broadcast, so ``df``
    is filtered where it is read; more keys are joined with a shuffle.
    """
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return df.join(keys, column, how)


def free_name(df: DataFrame) -> str:
    """A column name that ``df`` doesn't use."""
    name = "_added"
    while name in [c.lower() for c in df.columns]:
        name = "_" + name
    return name


def with_row_key(docs: DataFrame, path: str) -> tuple[DataFrame, str]:
    """``docs`` and the column that tells its rows apart: ``doc_id``, or, if ids repeat or are missing, a number added to a copy stored at ``path``."""
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs, "doc_id"
    key = free_name(docs)
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), path), key


def numbered(rows: DataFrame, order: list[Column | str], folder: str) -> DataFrame:
    """``rows`` with ``place``, their number in the given order, counted from 0. They are sorted in parts that no task holds together."""
    # The id holds the number of the sorted partition and, in its lower 33 bits, that of the row in it.
    rows = stored(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), f"{folder}/sorted")
    ends = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(F.shiftright("place", 33).alias("part")).count().select("part", F.coalesce(F.sum("count").over(ends), F.lit(0)).alias("before"))
    # Broadcast: one row per partition.
    return (rows.withColumn("part", F.shiftright("place", 33)).join(F.broadcast(before), "part")
            .withColumn("place", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "before"))


def in_fold(fold: int | None, folds: int) -> Column:
    """Whether the CRC-32 of a row's ``doc_id`` as text, modulo ``folds``, is ``fold``. False for a null id, or without a fold."""
    if fold is None:
        return F.lit(False)
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
