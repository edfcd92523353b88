"""Connected components of a link table, by minimum labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.session import materialized


def connected_components(links: DataFrame, one: str = "a", other: str = "b") -> DataFrame:
    """``(node, root)`` for every node of the undirected links; the root is its component's smallest node.

    In each round every node takes the smallest label among its own and its
    neighbours', then that label's label, so distances halve. Labels are written
    to the shared checkpoint folder between rounds. No links give no rows.
    """
    spark = links.sparkSession
    both = materialized(spark, links.select(F.col(one).alias("u"), F.col(other).alias("v")).where("u <> v").unionByName(
        links.select(F.col(other).alias("u"), F.col(one).alias("v")).where("u <> v")).distinct())
    labels = materialized(spark, both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("root"))
                          .withColumnRenamed("u", "node"))
    while True:
        heard = both.join(labels, F.col("v") == F.col("node")).groupBy("u").agg(F.min("root").alias("heard"))
        nearer = labels.join(heard, F.col("node") == F.col("u")).select(
            "node", F.col("root").alias("old"), F.least("root", "heard").alias("root"))
        jump = labels.select(F.col("node").alias("at"), F.col("root").alias("beyond"))
        moved = materialized(spark, nearer.join(jump, F.col("root") == F.col("at"), "left").select(
            "node", "old", F.least("root", "beyond").alias("root")))
        labels = moved.select("node", "root")
        if moved.where("root <> old").isEmpty():
            return labels
