"""Settings and small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.session import prepare_session
from forgelens.sources.tables import table_path

# Texts can be megabytes long: small Arrow batches keep Python workers within
# a few dozen megabytes whatever the length of the documents.
ARROW_ROWS = "256"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under the store root, with the session set up for long texts."""
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return spark.read.parquet(table_path(root, name))
