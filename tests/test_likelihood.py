"""Merge likelihood: held-out quality and repeatable scores."""

from pyspark.sql import functions as F

from forgelens.operators.likelihood import FEATURES, merge_features, trained
from forgelens.sources.tables import read_table
from tests.conftest import data_dir


def train_and_score(prs):
    with trained(prs) as (scores, auc):
        return scores.collect(), auc


def test_auc_and_determinism(spark):
    prs = read_table(spark, data_dir("sf0.01"), "pull_requests")
    scores, auc = train_and_score(prs)
    assert auc >= 0.60
    first = sorted(map(tuple, scores))
    assert len(first) == prs.where(F.col("state") == "open").count()
    assert all(0.0 <= p <= 1.0 for _, _, p in first)
    again, auc2 = train_and_score(prs)
    assert auc2 == auc
    assert sorted(map(tuple, again)) == first


def test_features_use_only_earlier_months(spark):
    rows = [(1, 1, "t", "a", "closed", True, "2024-01-05", "2024-01-06", "2024-01-06"),
            (1, 2, "t", "a", "closed", False, "2024-01-07", None, "2024-02-10"),
            (1, 3, "t", "a", "open", False, "2024-02-01", None, None)]
    df = spark.createDataFrame(rows, "repo_id long, pr_number long, title string, author_username string, "
                                     "state string, is_merged boolean, c string, m string, x string").select(
        "repo_id", "pr_number", "title", "author_username", "state", "is_merged",
        F.to_timestamp("c").alias("created_at"), F.to_timestamp("m").alias("merged_at"),
        F.to_timestamp("x").alias("closed_at"), F.lit(1).cast("long").alias("additions"),
        F.lit(1).cast("long").alias("deletions"), F.array().cast("array<string>").alias("labels"))
    feats = {r.pr_number: r for r in merge_features(df).collect()}
    assert set(FEATURES) <= set(merge_features(df).columns)
    # PR 3 opened in February sees only PR 1 closed in January; PR 2 closed in February is not known yet
    assert feats[3].repo_prior_rate == (1 + 1.0) / (1 + 2.0)
    assert feats[1].repo_prior_rate == 0.5


def test_history_is_not_broadcast(spark):
    feats = merge_features(read_table(spark, data_dir("odd"), "pull_requests"))
    assert feats.collect()
    assert "Broadcast" not in feats._jdf.queryExecution().executedPlan().toString()
