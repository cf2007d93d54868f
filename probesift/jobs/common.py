"""Table names and shared lookups for jobs over the subscriber tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probesift.operators.dictionary import FeatureRoles, resolve_roles
from probesift.sources.tables import read_table

TRAIN = "subscriber_train"
VALID = "subscriber_valid"
DICTIONARY = "feature_dictionary"
RANKING = "feature_ranking"
REPORTS = "model_reports"
EXTRACT = "extract_lines"
TARGET = "churn"
KEY = "lineid"


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAIN)


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VALID)


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DICTIONARY)


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORTS)


def roles(spark: SparkSession, data_dir: str) -> FeatureRoles:
    """Feature entries of the dictionary that are training columns."""
    return resolve_roles(dictionary(spark, data_dir), train(spark, data_dir).columns)


def entry_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the feature entries present in the training table."""
    r = roles(spark, data_dir)
    return list(r.categorical + r.numerical)
