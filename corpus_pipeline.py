"""Clean and mix a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame.  Its result is
written as Parquet and read again as the next stage's documents, so a stage
that fails is the only one to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probesift.llm.decontaminate import remove_contaminated
from probesift.llm.mixing import keep_mix
from probesift.llm.neardup import drop_near_duplicates
from probesift.llm.secrets import redact_secrets
from probesift.llm.tables import saved, table
from probesift.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_contaminated(docs, table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the text; every document stays."""
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics are evened out."""
    return keep_mix(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
