"""Loads that write only what they change give the same tables as full ones."""

import os
from collections import Counter

from pyspark.sql import functions as F

from forgelens import jobs
from forgelens.operators import load as L
from forgelens.plans.snapshot import current
from forgelens.session import materialized
from forgelens.sources.parts import part_of, read_list
from forgelens.sources.tables import STORED_TABLES, read_table, table_path
from tests.conftest import data_dir

AT = "2027-01-01T00:00:00"


def rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_a_load_writes_only_the_parts_of_its_repositories(spark, tmp_path):
    root, work = data_dir("odd"), tmp_path / "work"
    pages = read_table(spark, root, "api_pages")
    paths = [r["repo_name"] for r in pages.where("entity = 'meta'").select("repo_name").distinct().orderBy("repo_name").limit(2).collect()]
    store = root
    stored = {name: read_table(spark, root, name) for name in STORED_TABLES}
    for n, name in enumerate(paths):  # the second load starts from the first one's snapshot
        now, source = pages.where(F.col("repo_name") == name), str(work / str(n))
        for table in STORED_TABLES if n == 0 else ():
            os.makedirs(source, exist_ok=True)
            os.symlink(table_path(root, table), table_path(source, table))
        source = source if n == 0 else store
        now.write.parquet(table_path(source, "api_pages"))
        jobs.ingest_repositories(spark, source, synced_at=AT, out_dir=str(tmp_path / f"out{n}"))
        store = current(spark, str(tmp_path / f"out{n}"))
        stored, _ = L.ingest(stored, now, synced_at=AT)
        stored = {table: materialized(spark, df) for table, df in stored.items()}
        loaded = {r["part"] for r in stored["repositories"].where(F.col("name") == name).select(
            part_of(F.col("repo_id")).alias("part")).collect()}
        for table in STORED_TABLES:
            folders = {d for d in os.listdir(f"{store}/{table}.parts") if d.startswith("part=")}
            assert folders <= {f"part={p}" for p in loaded} and len(loaded) <= 2
            assert rows(read_table(spark, store, table)) == rows(stored[table]), table
    assert len(read_list(spark, store)["commits"]["folders"]) >= 2
