"""Exactly-once table sinks for ``foreachBatch``.

Each micro-batch writes a complete new version of its tables into a fresh
folder whose name starts with the batch id, and then publishes it through a
pointer file. A batch whose id is already published is skipped on replay; a
batch interrupted before publishing is simply written again to a new folder,
so the published tables never lose or double count rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forgelens.plans.snapshot import current, new_run_dir, publish
from forgelens.sources.tables import table_path


def read_current(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    """The published version of table ``name`` under ``base``, or an empty one."""
    run = current(spark, base)
    if run is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path(run, name))


def versioned_writer(base: str, build: Callable[[SparkSession, DataFrame, str | None], dict]):
    """A ``foreachBatch`` function publishing the tables ``build`` returns.

    ``build(spark, batch, previous_run)`` returns the new tables by name.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = current(spark, base)
        if previous is not None and published_batch(previous) >= batch_id:
            return
        run = new_run_dir(base, f"batch-{batch_id:012d}")
        tables = build(spark, batch, previous)
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(table_path(run, name))
        publish(spark, base, run)
    return write


def published_batch(run_dir: str) -> int:
    """The micro-batch id a published folder was written for."""
    name = run_dir.rstrip("/").rsplit("/", 1)[-1]
    return int(name.split("-")[1])
