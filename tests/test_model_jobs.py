"""The model jobs end to end with short tree ensembles, so every path runs quickly."""

from probesift.jobs import model as M
from probesift.settings import PROBE, LearnerSettings

QUICK = LearnerSettings(trees=6)


def test_selection_run_reports(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = M.selection_run(spark, d, settings=QUICK).orderBy("report_kind", "model_index").collect()
    kinds = [r.report_kind for r in rows]
    assert kinds.count("complete") == 1 and kinds.count("variable_reduction") >= 1
    red = [r for r in rows if r.report_kind == "variable_reduction"]
    assert [r.model_index for r in red] == list(range(len(red)))
    assert red[-1].stop_reason is not None
    assert all(PROBE not in r.vars_removed for r in red)
    assert len({r.run_id for r in rows}) == 1


def test_elimination_round_counts(spark, data_root):
    r = M.elimination_round(spark, f"{data_root}/sf0.01", settings=QUICK).first()
    assert r.number_vars_removed == 10 and r.number_vars_used == 21
    assert r.vars_removed == ["lineid", "accountid", "snapshotmonth", "loadedat", "smscount", "ticketnote", "vip",
                              "priorscore", "signupdate", "churn"]
