"""Jobs that must leave tables behind write them where documented."""

import os

from pyspark.sql import functions as F

from forgelens import jobs
from forgelens.plans.snapshot import current
from forgelens.sources.tables import read_table
from tests.conftest import data_dir


def test_best_match_report_covers_the_best_repositories(spark):
    root = data_dir("odd")
    best = {(r.profile_id, r.rank, r.repo_id, r.total_score, r.grade)
            for r in jobs.best_repositories_per_profile(spark, root).collect()}
    report = jobs.best_match_report(spark, root).collect()
    assert {(r.profile_id, r.rank, r.repo_id, r.total_score, r.grade) for r in report} == best
    assert len(report) == len(best) and jobs.best_match_comparison(spark, root).count() == 4 * len(best)


def test_upsert_snapshot_has_ids(spark, tmp_path):
    base = str(tmp_path / "upsert")
    result = jobs.upsert_by_key(spark, data_dir("odd"), out_dir=base)
    stored = spark.read.parquet(f"{current(spark, base)}/pull_requests.parquet")
    assert stored.columns == read_table(spark, data_dir("odd"), "pull_requests").columns
    assert stored.count() == result.count() and stored.where("repo_id is null").count() == 0


def test_scan_sets_unreadable_pages_aside(spark, tmp_path):
    jobs.scan_api_pages(spark, data_dir("odd"), out_dir=str(tmp_path / "scan"))
    aside = spark.read.parquet(str(tmp_path / "scan" / "invalid_pages"))
    assert aside.count() == jobs.invalid_page_report(spark, data_dir("odd")).count() > 0


def test_validate_profiles_quarantine(spark, tmp_path):
    out = str(tmp_path / "profiles")
    checked = jobs.validate_profiles(spark, data_dir("odd"), out_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == checked.where(~F.col("valid")).count()
    assert quarantine.where(F.size("problems") == 0).count() == 0


def test_report_sections_written(spark, tmp_path):
    out = str(tmp_path / "report")
    summary = jobs.repository_health_report(spark, data_dir("odd"), out_dir=out)
    written = set(os.listdir(out))
    assert {"summary.parquet", "top_contributors.parquet", "pr_size_analysis.parquet",
            "maintainer_activity.parquet", "weekly_activity_trend.parquet"} <= written
    assert summary.count() == read_table(spark, data_dir("odd"), "repositories").count()


def test_dedup_publishes_cleaned_reviews(spark, tmp_path):
    base = str(tmp_path / "reviews")
    out = jobs.deduplicate_reviews(spark, data_dir("odd"), out_dir=base)
    cleaned = spark.read.parquet(f"{current(spark, base)}/reviews.parquet")
    assert cleaned.count() == out.count() == cleaned.distinct().count()


def test_sync_work_list_written(spark, tmp_path):
    out = str(tmp_path / "sync")
    classified = jobs.repos_to_sync(spark, data_dir("odd"), out_dir=out)
    work = spark.read.parquet(f"{out}/fetch_work_list")
    want = classified.where(F.col("status") == "new").select("owner", "name").distinct()
    assert sorted(map(tuple, work.collect())) == sorted(map(tuple, want.collect()))


def test_merge_likelihood_reports_auc(spark, tmp_path):
    out = str(tmp_path / "model")
    scores = jobs.pr_merge_likelihood(spark, data_dir("sf0.01"), out_dir=out)
    metric = spark.read.parquet(f"{out}/metrics").first()
    assert metric.metric == "areaUnderROC" and metric.value >= 0.6
    assert scores.count() == read_table(spark, data_dir("sf0.01"), "pull_requests").where(
        F.col("state") == "open").count()
