"""One function of ``(spark, root)`` per corpus job, over the tables in ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadastra.llm import (
    decontamination,
    licences,
    line_templates,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    search,
    token_counts,
    url_filters,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, how much, and of which items."""
    return decontamination.contamination_report(_table(spark, root, "documents"),
                                                _table(spark, root, "benchmark"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal documents, and the one to keep of each."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality.judge_quality(_table(spark, root, "documents"))


def documents_without_templates(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines whose template recurs, and how many lines went."""
    return line_templates.drop_template_lines(_table(spark, root, "documents"), dropped="n_dropped")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training mixture: documents repeated by their source's target rate, shuffled."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which web pages the URL rules allow, aliases included."""
    return url_filters.judge_urls(_table(spark, root, "pages"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences stated in each document, and where."""
    return licences.scan_licences(_table(spark, root, "documents"))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document, and terms that give it away."""
    return personal_data.personal_data_report(_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere too."""
    return repeated_passages.remove_repeated_passages(_table(spark, root, "documents")).drop("kept")


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens per document, by default those of ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, root, "documents"), path)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
