"""Merge likelihood of open pull requests, learned from closed ones.

Features are limited to what was known when a pull request was opened:
its size, labels, title and opening time, the author, and the history of
its repository and author *before the month it was opened* (closed counts and
merge rates). History is aggregated per month (map-side combined), turned
into running totals over months, and joined back by month, so a repository
or author holding a third of all pull requests never lands in one task.

The model is Spark ML logistic regression. A fixed 20% of closed pull
requests, chosen by a hash of ``(repo_id, pr_number)``, is held out to
measure the area under the ROC curve of the model trained without them, and
that model scores the open pull requests.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.session import output_dir

FEATURES = [
    "log_additions", "log_deletions", "size_unknown", "label_count", "title_length", "open_hour",
    "open_weekday", "author_missing", "author_bot", "repo_prior_closed", "repo_prior_rate",
    "author_prior_closed", "author_prior_rate", "author_prior_opened", "title_fix", "title_docs",
    "title_feature", "title_wip",
]


def holdout_flag(df: DataFrame, percent: int = 20) -> Column:
    return F.pmod(F.xxhash64(F.col("repo_id"), F.col("pr_number")), F.lit(100)) < percent


def _month(c: Column) -> Column:
    return F.date_trunc("month", c)


def _prior_history(prs: DataFrame, keys: list[str], prefix: str, known: Column) -> DataFrame:
    """Closed and merged counts per key strictly before each month, plus PRs opened before it.

    Only pull requests for which ``known`` holds count as closed.
    """
    closed = prs.where((F.col("state") == "closed") & F.col("closed_at").isNotNull() & known)
    closed_m = closed.groupBy(*keys, _month(F.col("closed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(F.col("is_merged")).alias("_m"), F.lit(0).alias("_o"))
    opened_m = prs.where(F.col("created_at").isNotNull()).groupBy(
        *keys, _month(F.col("created_at")).alias("month")).agg(
        F.lit(0).cast("long").alias("_c"), F.lit(0).cast("long").alias("_m"), F.count(F.lit(1)).alias("_o"))
    monthly = closed_m.unionByName(opened_m).groupBy(*keys, "month").agg(
        F.sum("_c").alias("_c"), F.sum("_m").alias("_m"), F.sum("_o").alias("_o"))
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return monthly.select(
        *keys, "month",
        F.coalesce(F.sum("_c").over(w), F.lit(0)).alias(f"{prefix}_prior_closed"),
        F.coalesce(F.sum("_m").over(w), F.lit(0)).alias(f"{prefix}_prior_merged"),
        F.coalesce(F.sum("_o").over(w), F.lit(0)).alias(f"{prefix}_prior_opened"))


def merge_features(prs: DataFrame, known: Column | None = None) -> DataFrame:
    """One feature row per pull request, from opening-time facts and earlier months.

    ``known`` tells which outcomes may enter the history; all by default.
    """
    known = F.lit(True) if known is None else known
    base = prs.select("repo_id", "pr_number", "author_username", "state", "is_merged", "created_at",
                      "closed_at", "additions", "deletions", "labels", "title",
                      _month(F.col("created_at")).alias("month"))
    repo_hist = _prior_history(prs, ["repo_id"], "repo", known)
    author_hist = _prior_history(prs.where(F.col("author_username").isNotNull()),
                                 ["repo_id", "author_username"], "author", known)
    # The history grows with the store, so it is never sent through the driver to every task.
    joined = (base.join(repo_hist.hint("merge"), ["repo_id", "month"], "left")
              .join(author_hist.hint("merge"), ["repo_id", "author_username", "month"], "left"))
    title = F.lower(F.coalesce(F.col("title"), F.lit("")))
    adds = F.coalesce(F.col("additions"), F.lit(0))
    dels = F.coalesce(F.col("deletions"), F.lit(0))

    def smoothed(merged: str, closed: str) -> Column:
        return (F.coalesce(F.col(merged), F.lit(0)) + 1.0) / (F.coalesce(F.col(closed), F.lit(0)) + 2.0)

    return joined.select(
        "repo_id", "pr_number", "state", "is_merged",
        F.log1p(F.greatest(adds, F.lit(0)).cast("double")).alias("log_additions"),
        F.log1p(F.greatest(dels, F.lit(0)).cast("double")).alias("log_deletions"),
        ((adds + dels) == 0).cast("double").alias("size_unknown"),
        F.coalesce(F.size("labels"), F.lit(0)).cast("double").alias("label_count"),
        F.log1p(F.length(title).cast("double")).alias("title_length"),
        F.coalesce(F.hour("created_at"), F.lit(0)).cast("double").alias("open_hour"),
        F.coalesce(F.weekday("created_at"), F.lit(0)).cast("double").alias("open_weekday"),
        F.col("author_username").isNull().cast("double").alias("author_missing"),
        F.coalesce(F.col("author_username").endswith("[bot]"), F.lit(False)).cast("double").alias("author_bot"),
        F.log1p(F.coalesce(F.col("repo_prior_closed"), F.lit(0)).cast("double")).alias("repo_prior_closed"),
        smoothed("repo_prior_merged", "repo_prior_closed").alias("repo_prior_rate"),
        F.log1p(F.coalesce(F.col("author_prior_closed"), F.lit(0)).cast("double")).alias("author_prior_closed"),
        smoothed("author_prior_merged", "author_prior_closed").alias("author_prior_rate"),
        F.log1p(F.coalesce(F.col("author_prior_opened"), F.lit(0)).cast("double")).alias("author_prior_opened"),
        title.rlike(r"\bfix").cast("double").alias("title_fix"),
        title.rlike(r"\bdoc").cast("double").alias("title_docs"),
        title.rlike(r"\b(add|feat|feature)").cast("double").alias("title_feature"),
        title.rlike(r"\bwip\b|draft").cast("double").alias("title_wip"),
    )


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[assembler, model])


@contextmanager
def trained(prs: DataFrame):
    """Fit once and yield (open pull-request scores, held-out area under the ROC curve).

    The feature table is computed once and kept (memory and disk) while the
    model trains, is evaluated and scores; it is released on exit. The model
    is trained without the held-out rows, and their outcomes enter no history, so the reported area is honest and
    the same model scores the open pull requests.
    """
    # Read back from files, the table has as many partitions as its size asks for; each of the
    # model's many steps runs a task for each. In a fixed order, sums over a partition, and so
    # the scores, come out alike in every run.
    spark = prs.sparkSession
    folder = output_dir(spark, "merge_features")
    merge_features(prs, known=~holdout_flag(prs)).sortWithinPartitions("repo_id", "pr_number").write.parquet(folder)
    feats = spark.read.parquet(folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        closed = feats.where(F.col("state") == "closed").withColumn("label", F.col("is_merged").cast("double"))
        train = closed.where(~holdout_flag(closed))
        held = closed.where(holdout_flag(closed))
        model = _pipeline().fit(train)
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(model.transform(held))
        open_prs = feats.where(F.col("state") == "open")
        scores = model.transform(open_prs).select(
            "repo_id", "pr_number", vector_to_array("probability")[1].alias("merge_probability"))
        yield scores, auc
    finally:
        feats.unpersist()

