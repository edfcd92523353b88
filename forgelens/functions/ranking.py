"""Global ranking without gathering rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.session import materialized


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number rows 1..n in ``order`` over the whole frame.

    The frame is range-partitioned by the sort; each partition numbers its own
    rows, and a table of per-partition counts (one row per partition, a bound
    set by the partition count) supplies each partition's offset. The sorted
    rows are stored once, since a second sort may cut the partitions elsewhere.
    """
    sorted_df = materialized(df.sparkSession, df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    local = sorted_df.withColumn("_local", F.row_number().over(
        Window.partitionBy("_pid").orderBy(*order)))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_pid", "_local", "_offset")
