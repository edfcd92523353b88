"""The corpus operators applied to the tables of a store root, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm import batches, fingerprints, html_text, language, mixing, near_duplicates, packing
from forgelens.llm import personal_data as pii
from forgelens.llm import secret_scan, text_likelihood, token_alignment, vector_search
from forgelens.llm.common import read_table
from forgelens.session import output_dir


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(model, docs).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a training order that mixes the sources at tempered weights."""
    return mixing.mix_sources(read_table(spark, root, "documents").select("doc_id", "source"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, root, "pages")
    found = pages.select("page_id", "url", html_text.extract_main_text("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def _listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, a digest of them, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ledger = secret_scan.extend_ledger(docs, output_dir(spark, "secret_ledger"))
    found = secret_scan.findings_by_path(docs, ledger)
    basic = ("assign", "access", "hex")
    counts = [_count(F.col("spans"), kind) for kind in basic]
    return found.select("doc_id", *counts, F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256)
                        .alias("base_sha256"), _listed(F.col("spans")).alias("spans"), "content_id")


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: pattern matches by kind, a digest of them, and all spans."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", pii.personal_data_in(pii.fit_span_weights(docs)).alias("spans"))
    fixed = F.filter("spans", lambda s: s["fixed"])
    counts = [_count(fixed, kind) for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def training_batches(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return batches.packed_batches(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how it changes when the last third is exchanged.

    The edited text ends with the start of the next document in descending order.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = fingerprints.fit_lexicon(docs)
    signed = docs.withColumn("signed", fingerprints.signature("text", lexicon))
    pairs = fingerprints.with_next_document(signed, "doc_id", ["text", "signed"])
    edited = pairs.withColumn("edited", fingerprints.edited_text("text", "next_text"))
    edited = edited.withColumn("edited_signed", fingerprints.signature("edited", lexicon))
    return edited.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("signed")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited_signed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("signed"), F.col("edited_signed")).alias("near_edited"),
        fingerprints.likeness(F.col("signed"), F.col("next_signed")).alias("near_next"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers cut every document: groups of tokens over the same bytes, and how usual their links are."""
    folder = output_dir(spark, "aligned_tokens")
    token_alignment.align_tokens(read_table(spark, root, "documents"), tokens=False) \
        .write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    scored = token_alignment.score_links(stored, token_alignment.count_links(stored).toPandas())
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def scored_texts(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them; the rest is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return text_likelihood.text_likelihoods(docs.select("doc_id", held_out.alias("held_out"), "text"), ~F.col("held_out"))
