"""Streaming jobs: many micro-batches, late and repeated rows, restarts."""

import os
import tempfile
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from forgelens import jobs
from forgelens.functions.exprs import week_label
from forgelens.operators import load as L
from forgelens.sources.tables import API_PAGES, COMMITS, STORED_TABLES, read_table
from forgelens.streaming.ingest_stream import run_streaming_ingest
from forgelens.streaming.weekly_commits import run_weekly_commits
from tests.conftest import data_dir


def ts(*a):
    return datetime(*a, tzinfo=timezone.utc)


def commit(repo, sha, when, author="a"):
    """A made-up commit row for the test."""
    return (repo, sha, author, "e", "m", when, 1, 1, 2)


_ARROW = {"LongType": pa.int64(), "StringType": pa.string(), "IntegerType": pa.int32(),
          "TimestampType": pa.timestamp("us", tz="UTC")}


def write_file(spark, rows, schema, folder, name):
    """One Parquet file per arriving batch, as a lander would drop it."""
    fields = [pa.field(f.name, _ARROW[type(f.dataType).__name__]) for f in schema.fields]
    columns = list(zip(*[tuple(r) for r in rows])) if rows else [[] for _ in fields]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, fields)],
                                 schema=pa.schema(fields))
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    return path


def batch_counts(df):
    d = df.where(F.col("committed_at").isNotNull()).dropDuplicates(["repo_id", "sha"])
    return Counter({(r.repo_id, r.week): r.c for r in d.groupBy(
        "repo_id", week_label(F.col("committed_at")).alias("week")).agg(F.count(F.lit(1)).alias("c")).collect()})


def test_weekly_commits_late_and_repeated_rows_and_restart(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    first = [commit(1, "a", ts(2024, 1, 2)), commit(1, "b", ts(2024, 1, 3)), commit(2, "c", ts(2024, 1, 3))]
    late = [commit(1, "d", ts(2019, 6, 1)), commit(1, "a", ts(2024, 1, 2)), commit(3, "e", None)]
    write_file(spark, first, COMMITS, landing, "part-1")
    write_file(spark, late, COMMITS, landing, "part-2")
    out = run_weekly_commits(spark, landing, state, max_files_per_trigger=1)
    got = Counter({(r.repo_id, r.week): r.commit_count for r in out.collect()})
    assert got == batch_counts(spark.createDataFrame(first + late, COMMITS))
    # restart on the same state folder with one more file: nothing lost, nothing counted twice
    more = [commit(1, "b", ts(2024, 1, 3)), commit(1, "f", ts(2024, 1, 4)), commit(2, "g", ts(2015, 3, 3))]
    write_file(spark, more, COMMITS, landing, "part-3")
    out = run_weekly_commits(spark, landing, state, max_files_per_trigger=1)
    got = Counter({(r.repo_id, r.week): r.commit_count for r in out.collect()})
    assert got == batch_counts(spark.createDataFrame(first + late + more, COMMITS))


def _rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_streaming_ingest_equals_batch_ingest(spark):
    root = data_dir("odd")
    pages = read_table(spark, root, "api_pages")
    stored = {n: read_table(spark, root, n) for n in STORED_TABLES}
    landing = tempfile.mkdtemp(prefix="pages-")
    state = tempfile.mkdtemp(prefix="ingest-")
    rows = pages.collect()
    # newest copies land first, so an older copy of a page arrives after its replacement
    rows.sort(key=lambda r: r.fetched_at, reverse=True)
    third = len(rows) // 3 + 1
    for i in range(3):
        chunk = rows[i * third:(i + 1) * third]
        if chunk:
            write_file(spark, chunk, API_PAGES, landing, f"part-{i}")
    store_dir = run_streaming_ingest(spark, landing, root, state, max_files_per_trigger=1,
                                     synced_at="2027-01-01T00:00:00")
    want, _ = L.ingest(stored, pages, synced_at="2027-01-01T00:00:00")
    for name in STORED_TABLES:
        assert _rows(read_table(spark, store_dir, name)) == _rows(want[name]), name

    # one more page touches only the parts of its repository
    page = max((r for r in rows if r.entity == "commits"), key=lambda r: (r.fetched_at, r.repo_name))
    write_file(spark, [page], API_PAGES, landing, "part-9")
    again = run_streaming_ingest(spark, landing, root, state, max_files_per_trigger=1, synced_at="2027-01-01T00:00:00")
    assert again != store_dir
    assert all(len([d for d in os.listdir(f"{again}/{name}.parts") if d.startswith("part=")]) <= 2 for name in STORED_TABLES)
    assert _rows(read_table(spark, again, "commits")) == _rows(want["commits"])


def test_tables_of_several_files_are_streamed_whole(spark):
    """Commits and pages are dealt into folders of files, as Spark writes tables."""
    root, few = data_dir("odd"), tempfile.mkdtemp(prefix="tables-")
    for name in STORED_TABLES + ("api_pages",):
        read_table(spark, root, name).repartition(3).write.parquet(f"{few}/{name}.parquet")
    assert _rows(jobs.streaming_weekly_commits(spark, few)) == Counter(
        (*key, n) for key, n in batch_counts(read_table(spark, root, "commits")).items())
    found = {(r.full_name, r.table_name): r.stored_rows for r in jobs.streaming_ingest(spark, few).collect()}
    want, loaded = L.ingest({n: read_table(spark, root, n) for n in STORED_TABLES}, read_table(spark, root, "api_pages"))
    names = [r.full_name for r in loaded.select("full_name").distinct().collect()]
    counts = want["commits"].join(want["repositories"], "repo_id").groupBy("full_name").count().collect()
    assert names and {k: n for (k, t), n in found.items() if t == "commits" and k in names} == {k: n for k, n in counts if k in names}
