"""Laws of the baseline model jobs at the standard learner settings (one fit, reused)."""

import pytest
from pyspark.sql import functions as F

from probesift.jobs import model as M
from probesift.operators.metrics import binary_metrics

DRIVERS = {"supporttickets", "contractmonths", "tenuremonths", "monthlyfee"}
IGNORED = {"lineid", "accountid", "snapshotmonth", "loadedat", "smscount", "ticketnote", "vip", "priorscore",
           "signupdate", "churn"}


@pytest.fixture(scope="module")
def d(data_root):
    return f"{data_root}/sf0.01"


def test_baseline_report_laws(spark, d):
    r = M.baseline_report(spark, d).first()
    for k in ("auc_train", "auc_valid", "prauc_train", "prauc_valid"):
        assert 0 <= r[k] <= 1
    assert r.auc_valid >= 0.85
    assert r.deleted_col == ""
    assert abs(sum(v.percentage for v in r.varimp) - 1) < 1e-9
    gains = [v.relative_importance for v in r.varimp]
    assert gains == sorted(gains, reverse=True) and min(gains) > 0
    feats = {v.variable.split(".")[0] for v in r.varimp}
    assert DRIVERS <= feats and not (feats & IGNORED) and "random_variable" not in feats


def test_variable_importance_laws(spark, d):
    rows = M.variable_importance(spark, d).orderBy("rank").collect()
    assert rows[0].scaled_importance == 1.0 and rows[0]["rank"] == 1
    assert abs(sum(r.percentage for r in rows) - 1) < 1e-9
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert r.variable == (r.feature if r.level is None else f"{r.feature}.{r.level}")
        assert r.feature not in IGNORED
        assert r.level != "missing(NA)" or r.feature in {"zip", "plan_type", "plan", "tier", "channel", "device",
                                                          "region", "nationcode", "payment", "contractmonths"}


def test_score_rows_laws(spark, d):
    s = M.score_rows(spark, d)
    assert s.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    m = binary_metrics(s, ["dataset"], F.col("score"), F.col("label")).collect()
    assert {r.dataset: r.auc for r in m}["valid"] >= 0.85
    # repeated rows (same key, same features) score the same
    spread = s.groupBy("dataset", "lineid").agg((F.max("score") - F.min("score")).alias("w"), F.count("*").alias("k"))
    train = spark.read.parquet(f"{d}/subscriber_train.parquet")
    exact_dupes = train.groupBy(*train.columns).count().where("count > 1").select(F.col("LineID").alias("lineid"))
    assert spread.join(exact_dupes, "lineid").where("k > 1 AND w > 1e-12 AND dataset = 'train'").count() == 0
