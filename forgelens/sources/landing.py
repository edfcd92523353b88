"""Landed API responses as files: one JSON document per page.

Layout: ``<root>/entity=<e>/repo_owner=<o>/repo_name=<r>/parent_number=<n>/page=<p>/``
holding one text file whose content is the response body. ``parent_number``
is the PR for reviews and the issue for comments, and Spark's default
partition value (NULL) otherwise. The partition columns are read with a
declared schema, so an owner named ``007`` stays ``007``; the fetch time is
the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgelens.sources.tables import API_PAGES

PARTITIONS = ["entity", "repo_owner", "repo_name", "parent_number", "page"]
_FILE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("repo_owner", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("parent_number", T.LongType()),
    T.StructField("page", T.IntegerType()),
])


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """All landed page files under ``root`` as rows of the ``api_pages`` table.

    One trailing line break (as a line-oriented writer adds) is dropped.
    """
    files = (spark.read.schema(_FILE_SCHEMA).option("wholetext", True)
             .option("basePath", root).text(root))
    return files.select(
        "repo_owner", "repo_name", "entity", "parent_number", "page",
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.regexp_replace("value", "\n\\z", "").alias("body")).select(*API_PAGES.fieldNames())


def write_landing(pages: DataFrame, root: str) -> None:
    """Land page rows as files, one folder per page (for replays and tests)."""
    (pages.repartition(*PARTITIONS).select(F.col("body").alias("value"), *PARTITIONS)
     .write.partitionBy(*PARTITIONS).mode("errorifexists").text(root))
