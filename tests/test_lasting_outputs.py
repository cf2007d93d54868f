"""What jobs leave behind: one place per project, and runs that go on where they stopped."""

import pytest
from pyspark.sql import functions as F
from probesift.jobs import data, model
from probesift.operators import metrics
from probesift.settings import LearnerSettings
from probesift.sources.snapshot import read_snapshot

QUICK = LearnerSettings(trees=16)


@pytest.mark.parametrize("odd", [1e12, float("nan"), float("inf"), float("-inf")])
def test_approximate_auc_withstands_outlying_scores(spark, odd):
    rows = spark.range(20_000).select(F.lit("k").alias("k"), (F.rand(5) < 0.2).cast("int").alias("y"), F.rand(6).alias("r"), "id").select(
        "k", "y", F.when(F.col("id") == 0, F.lit(odd)).otherwise(F.col("r") + F.col("y") * 0.5).alias("s"))
    exact = metrics.binary_metrics(rows, ["k"], F.col("s"), F.col("y")).first().auc
    assert abs(metrics.approx_roc_auc(rows, ["k"], F.col("s"), F.col("y")).first().auc - exact) <= 0.002
