"""Runs each operator on a folder of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

The queries return reports with digests in place of long texts, so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, octet_length, sha2, size
from buyerlens.llm.decontamination import find_contamination
from buyerlens.llm.documents import DOC_ID, ROW_KEY, in_fold
from buyerlens.llm.host_quality import HOST, MEASURES, evaluate_quality_by_host
from buyerlens.llm.language_id import fit_language_filters, identify_languages
from buyerlens.llm.language_model import score_texts
from buyerlens.llm.main_text import extract_main_text
from buyerlens.llm.near_duplicates import find_near_duplicate_groups
from buyerlens.llm.packing import pack_documents
from buyerlens.llm.repeated_passages import remove_repeated_passages
from buyerlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from buyerlens.session import configure

TOKENIZER_FILENAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the byte-level tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the 20% holdout set."""
    return fit_toxicity(
        read_table(spark, folder),
        read_table(spark, folder, "labels").filter(~_is_held_out()),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assignment of document chunks to sequences of up to 1,024 tokens."""
    return pack_documents(read_table(spark, folder), tokenizer_file()).drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scores = score_toxicity(read_table(spark, folder), toxicity_model(spark, folder))
    return scores.select(
        DOC_ID,
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_clauses",
        "evidence",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, folder)
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        DOC_ID, _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    scores = score_texts(read_table(spark, folder), training=~in_fold(7, 2))
    return scores.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, a too-short-or-repetitive flag, and whether it and its host are kept."""
    base_failed = (col("too_short") | col("repetitive")).alias("base_failed")
    quality_results = evaluate_quality_by_host(read_table(spark, folder))
    return quality_results.select(
        DOC_ID, *MEASURES, base_failed, "kept", HOST, "host_rate", "host_rejected"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination flag, overlapping token count and matching item ids."""
    contamination = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.withColumn(
        "item_ids", array_join(col("item_ids").cast("array<string>"), ",")
    )


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's passage deduplication statistics and a digest of the remaining text.

    A 50-byte passage is removed if it also occurs in an earlier document.
    """
    return remove_repeated_passages(read_table(spark, folder)).select(
        DOC_ID,
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(read_table(spark, folder)).drop(ROW_KEY)


def _is_held_out() -> Column:
    return in_fold(5, 0)
