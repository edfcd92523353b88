"""Weekly commit counts kept current while commits arrive as a stream.

Commits are deduplicated on ``(repo_id, sha)`` in the stream's state store,
with no watermark: a copy arriving years later must still count once, so
every key is remembered. The state is partitioned by key hash, so it spreads
evenly even when one repository holds a third of the commits. Counts per
(repository, week) are a stateful aggregation emitted in update mode; each
micro-batch upserts those absolute counts into a versioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.exprs import week_label
from forgelens.operators.load import upsert
from forgelens.sources.tables import COMMITS
from forgelens.streaming.sinks import read_current, versioned_writer

COUNTS_SCHEMA = "repo_id bigint, week string, commit_count bigint"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def weekly_commit_stream(commits: DataFrame) -> DataFrame:
    """The streaming plan: dedupe commits, then count per repository and week."""
    distinct = (commits.where(F.col("committed_at").isNotNull())
                .select("repo_id", "sha", "committed_at")
                .dropDuplicates(["repo_id", "sha"]))
    return distinct.groupBy("repo_id", week_label(F.col("committed_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("commit_count"))


def run_weekly_commits(spark: SparkSession, source_dir: str, state_dir: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every commit file under ``source_dir`` and return the published counts.

    ``state_dir`` holds the stream checkpoint (progress and state) and the
    versioned result; rerunning with the same folder resumes where it stopped.
    """
    # the dedup state holds every commit key; keep it in RocksDB unless the cluster chose a store
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, "", DEFAULT_STATE_STORE):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(COMMITS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = weekly_commit_stream(reader.parquet(source_dir))
    result_base = f"{state_dir.rstrip('/')}/result"

    def build(session, batch, previous):
        old = read_current(session, result_base, "weekly_commits", COUNTS_SCHEMA)
        return {"weekly_commits": upsert(old, batch.select("repo_id", "week", "commit_count"),
                                         ["repo_id", "week"])}

    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
             .foreachBatch(versioned_writer(result_base, build))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_current(spark, result_base, "weekly_commits", COUNTS_SCHEMA)
