"""Runnable jobs: each takes a Spark session and a folder of tables, as the other jobs do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_rates.llm import (
    decontaminate,
    exact_dedup,
    jaccard_join,
    language_model,
    licences,
    packing,
    page_wrappers,
    quality,
    repeated_passages,
    separator_scan,
    token_files,
)
from cohort_rates.sources.tables import read_table


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which copy stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by near-equal sets of five-word runs."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of 2048."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in the corpus's token-id files, with a checksum of its ids."""
    return token_files.token_file_index(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document, counted by scanning flat token files for separators."""
    return separator_scan.document_token_counts(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones outside a held-out fifth."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scores = quality.quality_scores(docs, quality.fit(quality.labelled_texts(docs, labels)))
    passes = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scores.select("doc_id", quality.held_out(scores).alias("held_out"), "score", passes.alias("predicted"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents contain benchmark passages, replaced words included."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.benchmark_passages(docs, benchmark)


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and statements in every document."""
    return licences.licence_statements(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scores = language_model.text_scores(docs, language_model.train(docs.where(~language_model.held_out(docs))))
    first, *rest = scores.columns
    return scores.select(first, language_model.held_out(scores).alias("held_out"), *rest)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_wrappers.main_texts(read_table(spark, tables_dir, "pages"))
