"""Exact ranks over a whole table without ordering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import run_folder


def rows_below(rows: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` with ``below``, the number of rows that have a smaller one; NULL is the smallest.

    Rows are first counted per value.  The values are dealt to ranges, and a
    value's rank is the running count within its range plus the counts of all
    earlier ranges, so only as many rows as there are ranges are ordered in one task.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "value-ranges")
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    counts.repartitionByRange(column).withColumn("range", F.spark_partition_id()).write.parquet(folder)
    dealt = spark.read.parquet(folder)

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("range").agg(F.sum("n").alias("in_range")).select("range", F.sum("in_range").over(earlier).alias("before"))
    smaller = Window.partitionBy("range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce("before", F.lit(0)) + F.coalesce(F.sum("n").over(smaller), F.lit(0))
    return dealt.join(ranges, "range").select(column, below.alias("below"))
