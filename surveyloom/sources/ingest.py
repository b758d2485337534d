"""Loading upload batches into the response tables.

An upload batch arrives as text (CSV files, every column a string). Loading
it is a chain of DataFrame steps:

1. :func:`read_survey_csv` reads the files with a header, keeping every value as text.
2. :func:`infer_column_types` resolves a type per column from its name and all
   of its values (one aggregate over the batch; nothing is sampled).
3. :func:`conform_types` converts every row to the declared types, nulling
   blanks and unparseable values and counting the latter per row.
4. :func:`with_derived_yearweek` fills the week key from the file name, the
   response date or the survey week number.
5. :func:`append_new_records` appends only responses whose id is not stored
   yet (a left-anti join that stays on the executors), quarantines rows with
   an unusable id and writes an audit row; :func:`full_reload` replaces the
   table instead.

Appends are idempotent: new rows are those whose id is absent from the
stored table and from the target, so re-running a batch — also after a stop
halfway through — appends nothing twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from surveyloom import config
from surveyloom.functions.weeks import derived_yearweek
from surveyloom.sources.catalog import refresh_tables

# Text patterns a value must match to convert.
INT_TEXT = r"^-?\d+$"
ID_TEXT = r"^[+-]?\d+$"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
ISO_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"
US_TIMESTAMP_TEXT = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"
# Text that means "no value".
MISSING_TEXT = ("", "nan")

# Declared types of the columns of a main upload batch; other columns are text.
MAIN_UPLOAD_TYPES: dict[str, str] = {
    "recordID": "bigint",
    "datetime": "timestamp_ntz",
    "weeknumber": "int",
    "active_joint": "int",
    "snapp_fare_satisfaction": "int",
    "tapsi_fare_satisfaction": "int",
    "snapp_overall_satisfaction_snapp": "int",
    "snapp_ride": "double",
    "tapsi_ride": "double",
    "snapp_incentive": "double",
}
# Columns that hold stray text among their numbers, so that their values alone would make them text.
MIXED_COLUMN_TYPES = {"age": "int", "snapp_fare_satisfaction": "int", "tapsi_fare_satisfaction": "int", "snapp_overall_satisfaction_snapp": "int"}
LEADING_COLUMNS = ("recordID", "datetime", "_source_file", "weeknumber", "yearweek")


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def read_survey_csv(spark: SparkSession, path: str | Sequence[str], multiline: bool = False) -> DataFrame:
    """Header CSV (UTF-8, a leading byte-order mark is dropped), every column as text.

    ``""`` reads as NULL, the text ``NA`` stays text, and a doubled quote
    inside a quoted field is one quote character.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("nullValue", None)
        .option("emptyValue", None)
        .csv(path)
    )


def has_multiline_fields(spark: SparkSession, path: str | Sequence[str]) -> bool:
    """Whether a quoted field of the CSV files goes on in the next line, which leaves an odd number of quotes in a line."""
    lines = spark.read.text(path)
    return not lines.where((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1).isEmpty()


def _considered(col: str) -> Column:
    """The trimmed text, or NULL when it is missing ('' or 'nan')."""
    t = F.trim(_c(col).cast("string"))
    return F.when(~t.isin(*MISSING_TEXT), t)


def infer_column_types(batch: DataFrame) -> DataFrame:
    """One row per column with its inferred type: 'int', 'float', 'datetime' or 'str'.

    ``recordID`` is 'int' and ``datetime`` is 'datetime' by name. Otherwise all
    values of the column (trimmed; NULL, '' and 'nan' ignored) decide: none
    -> 'str'; all an optional '-' and digits -> 'int'; all decimal numbers,
    exponents allowed -> 'float'; else 'str'. Computed with one aggregate
    over the whole batch.
    """
    aggs = []
    cols = batch.columns
    for i, c in enumerate(cols):
        v = _considered(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.coalesce(F.bool_and(v.rlike(INT_TEXT)), F.lit(True)).alias(f"i{i}"),
            F.coalesce(F.bool_and(v.rlike(DECIMAL_TEXT)), F.lit(True)).alias(f"f{i}"),
        ]
    one = batch.agg(*aggs)
    branches = []
    for i, c in enumerate(cols):
        if c == "recordID":
            t = F.lit("int")
        elif c == "datetime":
            t = F.lit("datetime")
        else:
            t = (F.when(F.col(f"n{i}") == 0, F.lit("str"))
                 .when(F.col(f"i{i}"), F.lit("int"))
                 .when(F.col(f"f{i}"), F.lit("float"))
                 .otherwise(F.lit("str")))
        branches.append(F.struct(F.lit(c).alias("column_name"), t.alias("inferred_type")))
    return one.select(F.inline(F.array(*branches)))


_CONVERTED = {"int": "int", "float": "double", "datetime": "timestamp_ntz"}


def first_load_schema(batch: DataFrame, declared: Mapping[str, str] = MIXED_COLUMN_TYPES) -> DataFrame:
    """The schema for a new table from a raw text batch, and what it would cost: one row per column.

    A type ('int', 'float', 'datetime' or 'str') comes from, in this order: the names ``recordID`` and ``datetime``; ``declared``; the built-in types of known
    columns; all values of the column (:func:`infer_column_types`). ``chosen_by`` tells which. ``filled`` counts the values that are
    not missing and ``lost`` those of them that would become NULL. One aggregate over the batch.
    """
    aggs, branches = [], []
    for i, c in enumerate(batch.columns):
        v = _considered(c)
        lost = lambda t: F.count_if(v.isNotNull() & convert(c, _CONVERTED[t]).isNull())
        named = {"recordID": "int", "datetime": "datetime"}
        fixed, rule = next(((m[c], r) for m, r in ((named, "name"), (declared, "declared"), (config.UPLOAD_COLUMN_TYPES, "built_in")) if c in m), (None, "values"))
        aggs.append(F.count(v).alias(f"n{i}"))
        if fixed is None:
            aggs += [F.bool_and(v.rlike(INT_TEXT)).alias(f"i{i}"), F.bool_and(v.rlike(DECIMAL_TEXT)).alias(f"f{i}"),
                     lost("int").alias(f"li{i}"), lost("float").alias(f"lf{i}")]
            kind = F.when(_c(f"i{i}"), "int").when(_c(f"f{i}"), "float").otherwise("str")
            gone = F.when(_c(f"i{i}"), _c(f"li{i}")).when(_c(f"f{i}"), _c(f"lf{i}")).otherwise(0)
        else:
            aggs.append((F.count_if(F.lit(False)) if fixed == "str" else lost(fixed)).alias(f"l{i}"))
            kind, gone = F.lit(fixed), _c(f"l{i}")
        branches.append(F.struct(F.lit(c).alias("column_name"), kind.alias("resolved_type"), F.lit(rule).alias("chosen_by"),
                                 _c(f"n{i}").alias("filled"), gone.alias("lost")))
    return batch.agg(*aggs).select(F.inline(F.array(*branches)))


def _parse_timestamp(text: Column) -> Column:
    """Timestamp without zone from the accepted layouts; fractions cut to whole seconds."""
    part = lambda k, width: F.lpad(F.regexp_extract(text, r"^(\d+)/(\d+)/(\d+) (\d+):(\d+)$", k), width, "0")
    us = F.concat(part(3, 4), F.lit("-"), part(1, 2), F.lit("-"), part(2, 2), F.lit(" "), part(4, 2), F.lit(":"), part(5, 2), F.lit(":00"))
    iso = (F.when(text.rlike(ISO_TIMESTAMP_TEXT), F.regexp_replace(text, r"\.\d+$", "")).when(text.rlike(US_TIMESTAMP_TEXT), us))
    # Cast directly: a detour through the session's time zone would move times that a clock change skips.
    return iso.try_cast("timestamp_ntz")


def convert(col: str, type_name: str) -> Column:
    """Convert one text column to ``type_name``; blanks and unparseable text become NULL."""
    v = _considered(col)
    if col == "recordID":
        return F.when(v.rlike(ID_TEXT), v.try_cast("bigint"))
    if type_name in ("int", "bigint"):
        d = F.when(v.rlike(DECIMAL_TEXT), v.try_cast("double"))
        return F.when(d == F.floor(d), d.try_cast(type_name))
    if type_name == "double":
        return F.when(v.rlike(DECIMAL_TEXT), v.try_cast("double"))
    if type_name in ("timestamp", "timestamp_ntz"):
        return _parse_timestamp(v)
    return F.when(v.isNotNull(), F.rtrim(_c(col).cast("string")))


def conform_types(batch: DataFrame, types: Mapping[str, str] = MAIN_UPLOAD_TYPES,
                  with_bad_values: bool = True, order: Sequence[str] | None = None) -> DataFrame:
    """Every batch row converted to the declared types (others text), with a NULL ``yearweek``.

    ``bad_values`` counts, per row, the columns whose text was present (not
    '', 'nan' or NULL) but did not convert.
    """
    cols = list(order) if order is not None else list(batch.columns)
    out, bad = [], []
    for c in cols:
        if c == "yearweek":
            continue
        conv = convert(c, types.get(c, "string"))
        out.append(conv.alias(c))
        bad.append(F.when(_considered(c).isNotNull() & conv.isNull(), 1).otherwise(0))
    sel = out[:]
    pos = cols.index("weeknumber") + 1 if "weeknumber" in cols else len(sel)
    sel.insert(pos, F.lit(None).cast("int").alias("yearweek"))
    if with_bad_values:
        sel.append(sum(bad[1:], bad[0]).cast("int").alias("bad_values") if bad else F.lit(0).alias("bad_values"))
    return batch.select(*sel)


def with_derived_yearweek(df: DataFrame) -> DataFrame:
    """Fill a NULL ``yearweek``: file name, then response date, then survey week number.

    A batch without one of the source columns derives from the others.
    """
    def source(name: str, type_name: str) -> Column:
        return _c(name) if name in df.columns else F.lit(None).cast(type_name)

    yw = derived_yearweek("yearweek" if "yearweek" in df.columns else None,
                          source_file=source("_source_file", "string"), ts=source("datetime", "timestamp_ntz"),
                          weeknumber=source("weeknumber", "int"))
    return df.withColumn("yearweek", yw)


def prepare_batch_columns(columns: Sequence[str]) -> list[str]:
    """Column order of a converted batch (without ``bad_values``): ``yearweek`` follows ``weeknumber``."""
    cols = [c for c in columns if c != "yearweek"]
    pos = cols.index("weeknumber") + 1 if "weeknumber" in cols else len(cols)
    return cols[:pos] + ["yearweek"] + cols[pos:]


def prepare_batch(batch: DataFrame, types: Mapping[str, str] = MAIN_UPLOAD_TYPES) -> DataFrame:
    """Converted batch with derived week keys (and per-row ``bad_values``)."""
    return with_derived_yearweek(conform_types(batch, types))


def load_audit(prepared: DataFrame, stored: DataFrame) -> DataFrame:
    """One row counting what a prepared batch adds to the stored table.

    Batch and stored ids are brought together by one shuffle on ``recordID``
    (no join, nothing collected), then summed: stored distinct ids, batch
    rows, rows with an unusable id, new distinct ids, new rows, new rows with
    a week key, and the stored row count plus new rows.
    """
    s = stored.select("recordID", F.lit(True).alias("_s"), F.lit(None).cast("int").alias("yearweek"))
    b = prepared.select("recordID", F.lit(False).alias("_s"), "yearweek")
    both = s.unionByName(b)
    per_id = both.groupBy("recordID").agg(
        F.count_if(_c("_s")).alias("ns"),
        F.count_if(~_c("_s")).alias("nb"),
        F.count_if(~_c("_s") & _c("yearweek").isNotNull()).alias("nbw"),
    )
    usable = _c("recordID").isNotNull()
    new = usable & (_c("ns") == 0)
    return per_id.agg(
        F.count_if(usable & (_c("ns") > 0)).cast("bigint").alias("stored_ids"),
        F.sum("nb").cast("bigint").alias("batch_rows"),
        F.coalesce(F.sum(F.when(~usable, _c("nb"))), F.lit(0)).cast("bigint").alias("bad_ids"),
        F.count_if(new & (_c("nb") > 0)).cast("bigint").alias("new_ids"),
        F.coalesce(F.sum(F.when(new, _c("nb"))), F.lit(0)).cast("bigint").alias("new_rows"),
        F.coalesce(F.sum(F.when(new, _c("nbw"))), F.lit(0)).cast("bigint").alias("week_keys_filled"),
        (F.sum("ns") + F.coalesce(F.sum(F.when(new, _c("nb"))), F.lit(0))).cast("bigint").alias("final_rows"),
    )


def new_records(prepared: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Batch rows with a usable id that is not stored; repeats within the batch all stay.

    The stored ids are as many as the responses, so they are merged and never broadcast.
    """
    return prepared.where(_c("recordID").isNotNull()).join(
        stored_ids.select("recordID").where(_c("recordID").isNotNull()).distinct().hint("merge"), "recordID", "left_anti")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def _has_rows_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds table data: files or partition folders, not only ``_``/``.`` entries."""
    if not _exists(spark, path):
        return False
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.getFileStatus(p).isDirectory():
        return True
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def _partitioned_by(spark: SparkSession, path: str, column: str) -> bool:
    """True when the table folder at ``path`` is laid out in ``column=value`` sub-folders."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.getFileStatus(p).isDirectory():
        return False
    return any(st.isDirectory() and st.getPath().getName().startswith(f"{column}=")
               for st in fs.listStatus(p))


def refresh_views(spark: SparkSession) -> None:
    """Let the session's temporary views and published tables see files written since they were registered."""
    for view in spark.catalog.listTables():
        if view.isTemporary:
            spark.catalog.refreshTable(f"`{view.name}`")
    refresh_tables(spark)


def batch_key(batch: DataFrame) -> str:
    """A name for an upload made of its rows: the same for a rerun of the upload, another for the next one."""
    row = F.xxhash64(*[_c(c) for c in sorted(batch.columns)])
    total = F.sum(F.pmod(row, F.lit(1 << 40)).cast("decimal(20,0)"))  # a bigint overflows from some 17 million rows on
    one = batch.agg(F.count(F.lit(1)), total, F.bit_xor(row)).first()
    return "-".join(f"{abs(int(v or 0)):x}" for v in one)


def align_to_table(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Rows in the stored table's column order and types.

    A table's schema is fixed at its first load: table columns the rows lack
    are NULL, and row columns the table lacks are left out (changing the
    schema takes a full reload).
    """
    have = set(rows.columns)
    return rows.select(*[
        (_c(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in table.schema.fields
    ])


def _own_batch_id(spark: SparkSession, target: str, batch_id: str | None, key: str) -> str:
    """``batch_id``, or with ``key`` added if it names an upload of other rows; remembers whose name it is."""
    if batch_id is None:
        return key
    owner = os.path.join(target, "_names", batch_id)
    if _exists(spark, f"{owner}/_SUCCESS"):
        return batch_id if spark.read.text(owner).first().value == key else f"{batch_id}-{key}"
    spark.createDataFrame([(key,)], "value string").coalesce(1).write.mode("overwrite").text(owner)
    return batch_id


def _delete(spark: SparkSession, made: str) -> None:
    """Delete a folder that the calling function has written itself."""
    p = spark._jvm.org.apache.hadoop.fs.Path(made)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def _not_appended_yet(spark: SparkSession, rows: DataFrame, table: DataFrame, path: str) -> DataFrame:
    """The staged ``rows`` that a stopped run has not added to ``table``, repeats included, written to ``path`` before the table changes.

    Only the weeks of the staged rows are read.
    """
    weeks = [r[0] for r in rows.select("yearweek").distinct().collect()] if "yearweek" in table.columns else []
    if weeks:
        of_weeks = _c("yearweek").isin([w for w in weeks if w is not None])
        table = table.where(of_weeks | _c("yearweek").isNull() if None in weeks else of_weeks)
    added = table.join(rows.select("recordID").distinct(), "recordID", "left_semi").select(*table.columns)
    rows.exceptAll(added).write.parquet(path)
    return spark.read.parquet(path)


def append_new_records(spark: SparkSession, batch: DataFrame, target: str, stored: DataFrame | None = None,
                       batch_id: str | None = None, types: Mapping[str, str] = MAIN_UPLOAD_TYPES,
                       drop_columns: Sequence[str] = ("bad_values",)) -> DataFrame:
    """Append a raw batch's new responses to the table at ``target`` (Parquet, partitioned by yearweek).

    * The converted batch is written once under ``<target>/_converted``; the quarantine, the audit and the new
      rows all read that copy, so the raw batch is converted once and all three agree. It is deleted at the end.
    * Rows whose id does not convert go to ``<target>/_quarantine/<batch_id>``.
    * New rows are staged first at ``<target>/_staging/<batch_id>``, which
      fixes them before anything is appended. A rerun after a stop appends those
      staged rows that are still missing, repeats included.
    * Each run adds an audit row to ``<target>/_audit/<batch_id>``: :func:`load_audit` and
      ``left_out_columns``, the upload's columns that an existing table lacks.

    ``batch_id`` names the upload, by default after its rows (:func:`batch_key`), so
    one batch's quarantine and audit stay when the next is loaded. If another upload has had the name, the
    key of the rows is added to it, so both load and neither takes the other's staged rows for its own.

    ``stored`` is the table whose ids count as already loaded (by default the
    target itself); the target's own ids always count too, which makes a
    rerun append nothing. A new target is partitioned by ``yearweek``; an
    existing one keeps its layout and schema (:func:`align_to_table`).
    Returns the appended rows as read back.
    """
    batch_id = _own_batch_id(spark, target, batch_id, batch_key(batch))
    converted = os.path.join(target, "_converted", uuid.uuid4().hex)
    prepare_batch(batch, types).write.parquet(converted)
    prepared = spark.read.parquet(converted)
    stored_ids = None
    if stored is not None:
        stored_ids = stored.select("recordID")
    existing = _has_rows_folder(spark, target)
    left_out: list[str] = []
    if existing:
        table_columns = spark.read.parquet(target).columns
        left_out = [c for c in prepared.columns if c not in table_columns and c not in drop_columns]
        own = spark.read.parquet(target).select("recordID")
        stored_ids = own if stored_ids is None else stored_ids.unionByName(own)
    if stored_ids is None:
        stored_ids = spark.createDataFrame([], "recordID bigint")
    quarantine = os.path.join(target, "_quarantine", batch_id)
    staging = os.path.join(target, "_staging", batch_id)
    audit = os.path.join(target, "_audit", batch_id)
    prepared.where(_c("recordID").isNull()).write.mode("overwrite").parquet(quarantine)
    counts = load_audit(prepared, stored_ids)
    counts.withColumn("left_out_columns", F.lit(left_out).cast("array<string>")).write.mode("append").parquet(audit)
    fresh = new_records(prepared, stored_ids).drop(*[c for c in drop_columns if c in prepared.columns])
    rerun = _exists(spark, f"{staging}/_SUCCESS")
    if not rerun:
        fresh.write.mode("overwrite").parquet(staging)
    _delete(spark, converted)
    rows = spark.read.parquet(staging)
    if existing:
        table = spark.read.parquet(target)
        rows = align_to_table(rows, table)
        if rerun:
            rows = _not_appended_yet(spark, rows, table, os.path.join(target, "_appended", batch_id, uuid.uuid4().hex))
    writer = rows.write.mode("append")
    if not existing or _partitioned_by(spark, target, "yearweek"):
        writer = writer.partitionBy("yearweek")
    writer.parquet(target)
    refresh_views(spark)
    return rows


def load_csv_upload(spark: SparkSession, path: str | Sequence[str], target: str, stored: DataFrame | None = None,
                    batch_id: str | None = None, types: Mapping[str, str] = MAIN_UPLOAD_TYPES,
                    multiline: bool | None = None) -> DataFrame:
    """Load header CSV upload files into the response table at ``target``.

    The files are read as text and go through
    the same conversion, week keys, quarantine, audit and idempotent append as
    :func:`append_new_records`. ``multiline`` says whether quoted fields span lines; Spark reads each file with such fields in one task
    and splits others. By default the files are searched for them first. Returns the appended rows.
    """
    if multiline is None:
        multiline = has_multiline_fields(spark, path)
    batch = read_survey_csv(spark, path, multiline=multiline)
    return append_new_records(spark, batch, target, stored=stored, batch_id=batch_id, types=types)


def load_survey_export(spark: SparkSession, uploads: Mapping[str, DataFrame], tables: Mapping[str, str]) -> DataFrame:
    """Load one full export into several response tables and report what each gained per week.

    ``uploads`` has a text batch for each table name, ``tables`` the folder of the stored table, whose column types the batch is converted to. Each table loads by
    itself, as in :func:`append_new_records`: responses whose id it has are left out, and loading an export again adds nothing.
    Returns one row per table and week that it now holds, with the rows it had and the rows and ids it gained.
    """
    def load(name: str) -> DataFrame:
        types = {f.name: f.dataType.simpleString() for f in spark.read.parquet(tables[name]).schema}
        added = append_new_records(spark, uploads[name], tables[name], types=types).select("yearweek", "recordID")
        ids = added.groupBy("yearweek", "recordID").agg(F.count(F.lit(1)).alias("n"))
        held = spark.read.parquet(tables[name]).groupBy("yearweek").agg(F.count(F.lit(1)).alias("held"), F.lit(0).cast("bigint").alias("added"), F.lit(0).cast("bigint").alias("ids"))
        gained = ids.groupBy("yearweek").agg(F.lit(0).cast("bigint").alias("held"), F.sum("n").alias("added"), F.count(F.lit(1)).alias("ids"))
        return held.unionByName(gained).groupBy("yearweek").agg(
            (F.sum("held") - F.sum("added")).alias("rows_before"), F.sum("added").alias("rows_added"), F.sum("ids").alias("ids_added")).select(
            F.lit(name).alias("table_name"), _c("yearweek").cast("int").alias("yearweek"), "rows_before", "rows_added", "ids_added")

    with ThreadPoolExecutor(max_workers=len(uploads)) as pool:  # small tables share the cluster with large ones
        return reduce(DataFrame.unionByName, list(pool.map(load, uploads)))


def full_reload(spark: SparkSession, batch: DataFrame, target: str,
                types: Mapping[str, str] = MAIN_UPLOAD_TYPES) -> DataFrame:
    """Replace the table at ``target``, schema and rows, with the converted batch.

    Rows whose id does not convert are left out; the table is partitioned by
    ``yearweek``. Returns the new table as read back.
    """
    rows = prepare_batch(batch, types).drop("bad_values").where(_c("recordID").isNotNull())
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("yearweek").parquet(target)
    return spark.read.parquet(target).select(*prepare_batch_columns(batch.columns))


def jdbc_write(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               batch_size: int = 1000, mode: str = "append", partitions: int | None = None) -> None:
    """Write a table or view to a SQL database in batches of ``batch_size`` rows.

    Each task opens its own connection and commits its partition; retries
    are Spark's task retries. ``partitions`` caps concurrent connections.
    """
    out = df if partitions is None else df.coalesce(partitions)
    w = out.write.mode(mode).option("batchsize", batch_size)
    w.jdbc(url, table, properties=dict(properties or {}))


def jdbc_read(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a database table or view back, optionally split by a numeric column."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=dict(properties or {}))
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def text_schema(columns: Sequence[str]):
    """A schema of text columns, for reading upload files with a fixed schema."""
    from pyspark.sql.types import StructField, StructType

    return StructType([StructField(c, StringType(), True) for c in columns])

