from datetime import datetime

from probesift.operators import history as H

# importance list of one made-up elimination round, best first
IMPORTANCE = [("spend", 50.0), ("plan.pro", 25.0), ("age", 10.0), ("random_variable", 8.0),
              ("plan.basic", 4.0), ("tenure", 2.0), ("zip.8001", 1.0)]
SCHEMA = ("run_id bigint, project string, report_kind string, model_index int, written_at timestamp, "
          "auc_train double, auc_valid double, prauc_train double, prauc_valid double, deleted_col string, "
          "varimp array<struct<variable:string,relative_importance:double,scaled_importance:double,percentage:double>>, "
          "newvar_used string, number_vars_used int, vars_used array<string>, vars_removed array<string>, "
          "number_vars_removed int")


def _reports(spark, importance, round_=0, auc=0.9):
    tot = sum(g for _, g in importance)
    top = max(g for _, g in importance)
    vi = [(v, g, g / top, g / tot) for v, g in importance]
    row = (1, "p", "variable_reduction", round_, datetime(2026, 1, 1), auc, auc, 0.5, 0.5, "", vi,
           None, 5, None, ["id"], 1)
    return spark.createDataFrame([row], SCHEMA)


def _features(df):
    return sorted(r.feature for r in df.collect())


def test_policies_on_a_known_list(spark):
    rep = _reports(spark, IMPORTANCE)
    assert _features(H.drop_any_level(rep)) == ["plan", "tenure", "zip"]
    assert _features(H.drop_plain_only(rep)) == ["tenure"]
    assert _features(H.drop_summed(rep)) == ["tenure", "zip"]


def test_tie_with_the_probe_stays(spark):
    tied = [(v, 8.0 if v == "age" else g) for v, g in IMPORTANCE]
    rep = _reports(spark, tied)
    assert "age" not in _features(H.drop_any_level(rep))
    assert "age" not in _features(H.drop_summed(rep))


def test_without_probe_nothing_is_removed(spark):
    rep = _reports(spark, [x for x in IMPORTANCE if x[0] != "random_variable"])
    assert H.drop_any_level(rep).count() == 0
    assert H.drop_summed(rep).count() == 0
    assert H.elimination_outcome(rep, ["spend", "plan", "age"]).first().stop_reason == "probe_unused"


def test_latest_written_row_wins(spark):
    old = _reports(spark, IMPORTANCE, auc=0.5)
    new = _reports(spark, IMPORTANCE, auc=0.95).selectExpr("*")
    new = new.withColumn("written_at", new.written_at + __import__("pyspark.sql.functions", fromlist=["expr"]).expr("INTERVAL 1 DAY"))
    cur = H.current_reports(old.unionByName(new).unionByName(new)).collect()
    assert len(cur) == 1 and cur[0].auc_train == 0.95
