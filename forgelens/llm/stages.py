"""Steps from raw documents to training sequences.

Each takes ``(spark, docs, root)`` and returns documents with the same columns,
except for the packing, which returns where their tokens lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm import language, mixing, near_duplicates, packing, personal_data
from forgelens.session import materialized

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language; ``lang`` becomes the one found."""
    model = language.fit_language_model(docs)
    found = docs.withColumn("found", language.language_of(model, docs))
    return found.where(F.col("found.lang") != language.UNDETERMINED).withColumn("lang", F.col("found.lang")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Rows that share an id but not their text are different documents. Of rows
    that repeat both, one stays. A NULL id counts as the largest.
    """
    number = F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("null"))
    named = docs.withColumn("row", F.concat(number, F.lower(F.hex(F.xxhash64("text")))))
    classes = near_duplicates.near_duplicate_classes(named, key="row")
    copies = classes.groupBy("row").agg(F.min("class_id").alias("first"), F.count("*").alias("times")) \
        .select("row", F.when(F.col("first") != F.col("row"), "copy").when(F.col("times") > 1, "repeated").alias("fate")) \
        .where("fate is not null")
    copies = materialized(spark, copies)
    single = named.join(copies, "row", "left_anti")
    repeated = named.join(copies.where("fate = 'repeated'"), "row", "left_semi").dropDuplicates(["row"])
    return single.unionByName(repeated).select(COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind, such as ``[EMAIL]``."""
    weights = personal_data.fit_span_weights(docs)
    clean = docs.withColumn("text", personal_data.redact_personal_data(weights))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents in an order that interleaves the sources at tempered weights."""
    mixed = mixing.mix_sources(docs)
    return mixed.repartitionByRange("mix_slot", "mix_row").sortWithinPartitions("mix_slot", "mix_row").select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all tokens in sequences of 1,024 that follow the order in which the documents were written."""
    return packing.pack_documents(packing.with_written_place(docs, "position"), position="position")
