"""How long issues and pull requests wait for a first response, unanswered ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens import DEFAULT_AS_OF, DEFAULT_DAYS
from forgelens.functions.exprs import cutoff_ts, secs_between

GROUP = ["repo_id", "kind"]


def _waits(issues: DataFrame, pull_requests: DataFrame, reviews: DataFrame, as_of, days: int) -> DataFrame:
    """``(repo_id, kind, answered, seconds)`` of everything opened in the period."""
    first = reviews.where("submitted_at is not null").groupBy("repo_id", "pr_number").agg(F.min("submitted_at").alias("response_at"))
    columns = ["repo_id", "kind", "created_at", "closed_at", "response_at"]
    begin, end = cutoff_ts(as_of, days), cutoff_ts(as_of, 0)
    opened = (F.col("created_at") >= begin) & (F.col("created_at") < end)
    asked = issues.where(opened).withColumn("kind", F.lit("issue")).select(columns).unionByName(
        pull_requests.where(opened).withColumn("kind", F.lit("pull_request")).join(first, ["repo_id", "pr_number"], "left").select(columns))
    answered = F.coalesce(F.col("response_at") < end, F.lit(False))
    until = F.when(answered, F.col("response_at")).when(F.col("closed_at") < end, F.col("closed_at")).otherwise(end)
    return asked.select(*GROUP, answered.alias("answered"), F.greatest(F.lit(0), secs_between(F.col("created_at"), until)).alias("seconds"))


def response_survival(repositories: DataFrame, issues: DataFrame, pull_requests: DataFrame, reviews: DataFrame,
                      as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Median wait for a first response per repository and kind, by the Kaplan-Meier estimate.

    What nobody has answered yet counts for as long as it has waited. The median is NULL
    if more than half are expected to wait longer than anything answered so far. Waits
    are counted per second first, so a window holds one row per second of the period.
    """
    waits = _waits(issues, pull_requests, reviews, as_of, days).groupBy(*GROUP, "seconds").agg(
        F.count("*").alias("n"), F.count_if("answered").alias("answers"))
    order = Window.partitionBy(*GROUP).orderBy("seconds")
    left = F.sum("n").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    staying = waits.withColumn("stay", 1 - F.col("answers") / left)
    lasting = staying.withColumn("share", F.product("stay").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    medians = lasting.groupBy(*GROUP).agg(
        F.sum("n").alias("opened"), F.sum("answers").alias("answered"),
        (F.min(F.when((F.col("share") <= 0.5 + 1e-9) & (F.col("answers") > 0), F.col("seconds"))) / 3600).alias("median_hours"))
    every = repositories.select("repo_id", F.explode(F.array(F.lit("issue"), F.lit("pull_request"))).alias("kind"))
    return every.join(medians, GROUP, "left").select(
        *GROUP, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("opened", "answered")], "median_hours")
