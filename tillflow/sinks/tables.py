"""Append-only writers for the three output tables.

A target is either a storage path (anything containing ``/`` or ``:``) holding
a table, or the name of a catalog table.  Tables are Parquet unless
``table_format`` names another format Spark can write (for a catalog table
format such as Delta or Iceberg, its connector must be installed).  A missing
table is created with the exact schema; an existing one must already have that
schema, and is only ever appended to.

Streaming micro-batches use ``replace_batch``: each batch's rows live in their
own partition ``(stream_id, batch_id)`` and a retried batch replaces exactly
its own partition, so a replay after a failure between writes neither loses
nor doubles rows.  Readers drop the two partition columns with ``read_table``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillflow.schemas import DEAD_LETTERS, EVENT_HISTORY, TIER_HISTORY, ddl

BATCH_COLUMNS = ("stream_id", "batch_id")


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def _exists(spark: SparkSession, target: str) -> bool:
    if not _is_path(target):
        return spark.catalog.tableExists(target)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(target)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack columns {missing}; expected {ddl(schema)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def open_table(spark: SparkSession, target: str, table_format: str = "parquet") -> DataFrame:
    """A table as it is stored, with all files it has now and any batch partition columns."""
    if _is_path(target):
        return spark.read.format(table_format).load(target)
    spark.catalog.refreshTable(target)  # other sessions may have added files
    return spark.table(target)


def _plain(kind: DataType) -> str:
    """A type's name; whether parts may be NULL is left out, since storage does not keep it."""
    return kind.simpleString()


def _check_existing(
    spark: SparkSession, target: str, schema: StructType, table_format: str = "parquet", extra: tuple = ()
) -> None:
    current = open_table(spark, target, table_format).schema
    found = [(f.name, _plain(f.dataType)) for f in current.fields if f.name not in extra]
    expected = [(f.name, _plain(f.dataType)) for f in schema.fields]
    if found != expected:
        raise ValueError(f"table {target} has columns {found}, expected {expected}")


def append_table(df: DataFrame, target: str, schema: StructType, table_format: str = "parquet") -> None:
    """Append rows to ``target``, creating it with ``schema`` when missing."""
    spark = df.sparkSession
    rows = _conform(df, schema)
    if _exists(spark, target):
        _check_existing(spark, target, schema, table_format)
    writer = rows.write.mode("append").format(table_format)
    if _is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)


def append_event_history(df: DataFrame, target: str, table_format: str = "parquet") -> None:
    append_table(df, target, EVENT_HISTORY, table_format)


def append_tier_history(df: DataFrame, target: str, table_format: str = "parquet") -> None:
    append_table(df, target, TIER_HISTORY, table_format)


def append_dead_letters(df: DataFrame, target: str, table_format: str = "parquet") -> None:
    append_table(df, target, DEAD_LETTERS, table_format)


def _partition_value(value: str) -> str:
    """A value as it stands in a partition folder's name, with special characters escaped."""
    return re.sub(r"[^\w .-]", lambda m: f"%{ord(m[0]):02X}", value, flags=re.ASCII)


def _create_batch_table(spark: SparkSession, target: str, schema: StructType) -> str:
    """Create a catalog table for micro-batches when it is missing; returns the folder it lies in."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    stream, batch = BATCH_COLUMNS
    if not spark.catalog.tableExists(target):
        # Partitions are found by their folders, not listed in the catalog, so that one change of
        # the table's location replaces all of them at once (see replace_rows).
        listed = "spark.sql.hive.manageFilesourcePartitions"
        before = spark.conf.get(listed)
        spark.conf.set(listed, "false")
        try:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {target} ({columns}, {stream} string, {batch} bigint)"
                f" USING parquet PARTITIONED BY ({stream}, {batch})"
            )
        finally:
            spark.conf.set(listed, before)
    _check_existing(spark, target, schema, extra=BATCH_COLUMNS)
    if not set(BATCH_COLUMNS) <= set(open_table(spark, target).columns):
        raise ValueError(f"table {target} was made by plain appends and has no batches that can be replaced")
    return table_location(spark, target)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that a catalog table lies in."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def replace_batch(
    df: DataFrame, target: str, schema: StructType, stream_id: str, batch_id: int, files: int | None = None
) -> None:
    """Write one micro-batch's rows as partition (stream_id, batch_id) of a table.

    The partition's folder is overwritten as a whole: a retried batch, or a run
    repeated over a repaired source, replaces all rows it wrote before, also
    when it now has none.  An empty batch leaves a file without rows, so the
    table can always be read.  Other partitions are never touched.  ``files``
    is the number of files; the work before the write keeps its own number of
    tasks.

    A catalog table is created when missing.  As each batch is written in a
    folder of its own, several streams can write to one table at the same time.
    """
    rows, spark = _conform(df, schema), df.sparkSession
    root = target.rstrip("/") if _is_path(target) else _create_batch_table(spark, target, schema)
    folder = f"{root}/stream_id={_partition_value(stream_id)}/batch_id={int(batch_id)}"
    (rows.repartition(files) if files else rows).write.mode("overwrite").parquet(folder)


def replace_rows(table: str, read: DataFrame, rows: DataFrame) -> None:
    """Put ``rows`` in the place of all rows of a catalog table, at once.

    ``read`` is the frame of the table that ``rows`` were computed from.  They
    are written to a new folder beside the table's own, and only then does the
    table point there, so a failure midway leaves it as it was, and so does a
    writer that added files meanwhile, which is an error.  The former folder
    stays, for queries that still read it; delete it when none does.
    """
    spark = rows.sparkSession
    before, seen = table_location(spark, table), set(read.inputFiles())
    folder = f"{re.sub(r'~[0-9a-f]{32}$', '', before.rstrip('/'))}~{uuid.uuid4().hex}"
    batches = [name for name in BATCH_COLUMNS if name in read.columns]
    rows.write.partitionBy(*batches).parquet(folder) if batches else rows.write.parquet(folder)
    if set(open_table(spark, table).inputFiles()) != seen:
        raise RuntimeError(f"table {table} was written to during the rewrite; it was left as it is")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def read_table(spark: SparkSession, target: str, schema: StructType, table_format: str = "parquet") -> DataFrame:
    """Read a table back with exactly ``schema``'s columns, dropping batch partition columns."""
    df = open_table(spark, target, table_format)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
