"""Open issues that suit beginners although no label says so.

The titles of labelled issues teach a logistic regression how beginner issues
differ from others. Issues without any label are no examples: nobody has judged
them yet. All issues with one title are either learned from or held out, so a
repeated title can't give its answer away.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.operators.health import LISTING_BEGINNER_PATTERNS, has_label_like

WORD_CELLS = 1 << 14


def labelled_titles(issues: DataFrame) -> DataFrame:
    """``title``, ``label`` (1 for beginner issues) and ``held_out`` of all issues that carry a label."""
    title = F.coalesce("title", F.lit(""))
    return issues.where(F.size("labels") > 0).select(
        title.alias("title"), has_label_like(F.col("labels"), LISTING_BEGINNER_PATTERNS).cast("double").alias("label"),
        (F.pmod(F.xxhash64(F.lower(title)), F.lit(10)) < 3).alias("held_out"))


def fit_title_model(examples: DataFrame) -> PipelineModel | None:
    """A model in which both kinds of issues weigh the same; None if one kind is absent."""
    n = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        return None
    weight = F.when(F.col("label") == 1, 0.5 / n[1.0]).otherwise(0.5 / n[0.0]) * sum(n.values())
    return Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_CELLS, binary=True),
        LogisticRegression(weightCol="weight", maxIter=50, regParam=0.02),
    ]).fit(examples.withColumn("weight", weight))


def held_out_area(model: PipelineModel | None, examples: DataFrame) -> float | None:
    """Area under the ROC curve on the held-out titles; None without a model."""
    if model is None:
        return None
    return BinaryClassificationEvaluator().evaluate(model.transform(examples.where("held_out")))


def hidden_beginner_issues(issues: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """Open issues without a beginner label whose title is more like those with one.

    ``likelihood`` counts both kinds as equally frequent. Without a model nothing is found.
    """
    open_issues = issues.where((F.col("state") == "open") & ~_marked(F.col("labels"))).select(
        "repo_id", "issue_number", F.coalesce("title", F.lit("")).alias("title"))
    if model is None:
        return open_issues.where(F.lit(False)).withColumn("likelihood", F.lit(0.0))
    scored = model.transform(open_issues).withColumn("likelihood", vector_to_array("probability")[1])
    return scored.where(F.col("likelihood") > threshold).select("repo_id", "issue_number", "title", "likelihood")


def _marked(labels: Column) -> Column:
    return F.coalesce(has_label_like(labels, LISTING_BEGINNER_PATTERNS), F.lit(False))
