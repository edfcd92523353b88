"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept and returns
documents; the last one returns where their tokens lie in training sequences.
``run`` writes every stage as a table in the shared folder, so a lost executor
costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.llm.common import read_table
from forgelens.llm.stages import (
    drop_near_duplicates, keep_known_languages, mix_sources, pack_sequences, redact_personal_data)
from forgelens.session import output_dir

STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the last one's table."""
    docs, folder = read_table(spark, sf_dir, "documents"), output_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.mode("errorifexists").parquet(path)
        docs = spark.read.parquet(path)
    return docs
