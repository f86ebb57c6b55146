"""From raw documents to a training mixture, in five stages.

Each stage is a function of ``(spark, docs, root)``; ``run`` writes what a stage
returns and hands the written table to the next one, so a later failure never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastra.llm.decontamination import decontaminate
from cadastra.llm.line_templates import drop_template_lines
from cadastra.llm.mixing import mix_sources
from cadastra.llm.near_duplicates import drop_near_duplicates
from cadastra.llm.quality import keep_good_documents
from cadastra.sources.workspace import store


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that fail the quality rules or are outliers."""
    return keep_good_documents(docs)


def without_template_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes boilerplate lines from the texts."""
    return drop_template_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, copies with a block added or cut included."""
    return drop_near_duplicates(docs, shingle=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages of the benchmark, and drops documents made mostly of them."""
    return decontaminate(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats documents by the target rate of their source, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", good_documents),
    ("line_templates", without_template_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mixture", mixture),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
