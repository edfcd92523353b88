"""Stored tables in parts, so that a load rewrites only the parts it changes.

Rows are dealt into parts by a hash of ``repo_id``. A snapshot folder holds new folders
for the parts that its load changed, and a list, ``_parts.json``, that says where
every part of every table lies. Parts that no load has changed yet stay in the plain
table from which the first load started.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.plans.snapshot import _fs

PARTS = 64
LIST = "_parts.json"


def part_of(key: Column, parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def read_list(spark: SparkSession, root: str) -> dict | None:
    """``{table: {"plain": folder, "key": column, "parts": n, "folders": {part: folder or None}}}``, or None for plain tables."""
    fs, path, jvm = _fs(spark, f"{root.rstrip('/')}/{LIST}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_list(spark: SparkSession, run: str, listed: dict) -> None:
    fs, path, _ = _fs(spark, f"{run}/{LIST}")
    out = fs.create(path, False)
    out.write(bytearray(json.dumps(listed).encode()))
    out.close()


def read_parts(spark: SparkSession, table: dict, schema, only: list[int] | None = None) -> DataFrame:
    """Rows of a listed table, or of the parts in ``only``."""
    folders = {int(p): folder for p, folder in table["folders"].items()}
    wanted = range(table["parts"]) if only is None else only
    found = [folders[p] for p in wanted if folders.get(p)]
    new = spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
    left = [p for p in wanted if p not in folders]
    if not left or table["plain"] is None:
        return new
    old = spark.read.schema(schema).parquet(table["plain"])
    if len(left) < table["parts"]:
        old = old.where(part_of(F.col(table["key"]), table["parts"]).isin(left))
    return old.unionByName(new) if found else old


def write_parts(spark: SparkSession, rows: DataFrame, table: dict, run: str, name: str, changed: list[int]) -> dict:
    """Write the ``changed`` parts, of which ``rows`` has all rows, below ``run``; returns the table's new entry.

    A part with very many rows is written by several tasks, as one repository may fill it.
    """
    part, folder = part_of(F.col(table["key"]), table["parts"]), f"{run}/{name}.parts"
    rows.withColumn("part", part).where(F.col("part").isin(changed)).hint("rebalance", "part") \
        .write.partitionBy("part").mode("errorifexists").parquet(folder)
    fs, path, _ = _fs(spark, folder)
    written = {st.getPath().getName() for st in fs.listStatus(path)}
    new = {str(p): f"{folder}/part={p}" if f"part={p}" in written else None for p in changed}
    return {**table, "folders": {**table["folders"], **new}}
