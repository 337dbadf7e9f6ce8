"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact, and mix by source.

Each stage takes what the one before kept. Its result is written as Parquet and read again, so a failure
repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.benchmark_leaks import clean_documents
from panelkit.llm.near_duplicates import distinct_documents
from panelkit.llm.quality_rules import good_documents
from panelkit.llm.secret_scan import without_secrets
from panelkit.llm.source_mix import mixed_documents
from panelkit.llm.tables import stored
from panelkit.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return distinct_documents(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and bring their lengths up to date."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some more than once, so that the sources come near their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark leaks", drop_leaks),
    ("secrets", redact_secrets),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
