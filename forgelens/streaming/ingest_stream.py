"""Continuous ingest: landed pages are loaded as they arrive.

The latest copy of every landed page is kept beside the store, whichever copy
arrived first. A micro-batch rebuilds only the parts of the store that hold its
repositories: from these parts of the base tables, and from all latest pages of the
repositories in them. So the final store equals the batch ingest of the whole landed
table, and a replayed batch publishes the same snapshot again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.operators import load as L
from forgelens.operators import normalize as N
from forgelens.plans.snapshot import current, new_run_dir, publish
from forgelens.session import materialized
from forgelens.sources.api_pages import PATH, latest_pages, page_records
from forgelens.sources.parts import PARTS, part_of, read_list, read_parts, write_list, write_parts
from forgelens.sources.tables import API_PAGES, SCHEMAS, STORED_TABLES, read_table, table_entry
from forgelens.streaming.sinks import published_batch

LANDED = "landed_pages"
NO_PAGES = {"plain": None, "key": "repo_name", "parts": PARTS, "folders": {}}


def load_batch(spark: SparkSession, batch: DataFrame, base_root: str, previous: str | None, run: str, synced_at=None) -> None:
    """Write to ``run`` the parts that the pages of ``batch`` change, and the list of all parts.

    ``previous`` is the snapshot before this batch; ``base_root`` has the tables from
    which the stream started.
    """
    before = read_list(spark, previous) if previous else None
    base = {name: table_entry(read_list(spark, base_root), base_root, name) for name in STORED_TABLES}
    listed = before or {**base, LANDED: NO_PAGES}
    batch = materialized(spark, batch.select(*API_PAGES.fieldNames()))

    paths = batch.select(*PATH).distinct()
    page_parts = [r["part"] for r in paths.select(part_of(F.col("repo_name")).alias("part")).distinct().collect()]
    old = read_parts(spark, listed[LANDED], API_PAGES)
    renewed = latest_pages(read_parts(spark, listed[LANDED], API_PAGES, page_parts).unionByName(batch))
    pages = write_parts(spark, renewed.select(*API_PAGES.fieldNames()), listed[LANDED], run, LANDED, page_parts)
    landed = read_parts(spark, pages, API_PAGES)

    # A repository may have changed its name, so its rows under the old one are built anew as well.
    repositories = read_parts(spark, base["repositories"], SCHEMAS["repositories"])
    names = materialized(spark, N.normalize_repositories(landed.where("entity = 'meta'")).select(*PATH, "full_name"))
    was = N.normalize_repositories(old.where("entity = 'meta'")).select(*PATH, "full_name").join(paths, PATH, "left_semi")
    every = names.unionByName(was)
    ids = L.resolve_keys(repositories, every).select("full_name", "repo_id").unionByName(repositories.select("full_name", "repo_id"))
    placed = materialized(spark, every.join(ids, "full_name").select(
        *PATH, part_of(F.col("repo_id"), base["repositories"]["parts"]).alias("part")).distinct())
    changed = sorted(r["part"] for r in placed.join(paths, PATH, "left_semi").select("part").distinct().collect())
    wanted = placed.where(F.col("part").isin(changed)).select(*PATH).distinct()

    records = materialized(spark, page_records(landed.join(wanted, PATH, "left_semi")))
    stored = {name: read_parts(spark, t, SCHEMAS[name], None if name == "repositories" else changed) for name, t in base.items()}
    tables, _ = L.ingest(stored, records, synced_at)
    write_list(spark, run, {LANDED: pages, **{
        name: write_parts(spark, tables[name], listed[name], run, name, changed) for name in STORED_TABLES}})


def run_streaming_ingest(spark: SparkSession, source_dir: str, base_root: str, state_dir: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None, synced_at=None) -> str:
    """Consume landed page files under ``source_dir``; return the published store folder.

    ``base_root`` holds the six tables that the pages are loaded into; they stay as they are.
    """
    reader = spark.readStream.schema(API_PAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(source_dir)
    store_base = f"{state_dir.rstrip('/')}/store"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        previous = current(session, store_base)
        if previous is not None and published_batch(previous) >= batch_id:
            return
        run = new_run_dir(store_base, f"batch-{batch_id:012d}")
        load_batch(session, batch, base_root, previous, run, synced_at)
        publish(session, store_base, run)

    query = (pages.writeStream.option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    return current(spark, store_base)


def stored_rows_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows per landed repository and table in a published store."""
    landed = read_parts(spark, read_list(spark, store_dir)[LANDED], API_PAGES)
    names = N.normalize_repositories(landed).select("full_name").distinct()
    repos = read_table(spark, store_dir, "repositories") \
        .join(names, "full_name").select("repo_id", "full_name")
    parts = []
    for name in STORED_TABLES:
        if name == "repositories":
            continue
        t = read_table(spark, store_dir, name)
        parts.append(t.join(repos, "repo_id").groupBy("full_name").agg(F.count(F.lit(1)).alias("stored_rows"))
                     .select("full_name", F.lit(name).alias("table_name"), "stored_rows"))
    return reduce(DataFrame.unionByName, parts)
