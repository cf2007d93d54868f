import pytest

from probesift.jobs import history as J
from tests.oracle import assert_same

CASES = [
    ("below_probe", J.below_probe, J.BELOW_PROBE_SQL),
    ("drop_any_level", J.drop_any_level, J.DROP_ANY_LEVEL_SQL),
    ("drop_plain_only", J.drop_plain_only, J.DROP_PLAIN_ONLY_SQL),
    ("probe_rank_history", J.probe_rank_history, J.PROBE_RANK_HISTORY_SQL),
    ("latest_round", J.latest_round, J.LATEST_ROUND_SQL),
    ("cumulative_removed", J.cumulative_removed, J.CUMULATIVE_REMOVED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_job_matches_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)

MORE = [
    ("drop_summed", J.drop_summed, J.DROP_SUMMED_SQL),
    ("drop_unused", J.drop_unused, J.DROP_UNUSED_SQL),
    ("elimination_outcome", J.elimination_outcome, J.ELIMINATION_OUTCOME_SQL),
    ("removal_policy_comparison", J.removal_policy_comparison, J.REMOVAL_POLICY_COMPARISON_SQL),
    ("feature_level_gain", J.feature_level_gain, J.FEATURE_LEVEL_GAIN_SQL),
    ("importance_shares", J.importance_shares, J.IMPORTANCE_SHARES_SQL),
    ("report_consistency_check", J.report_consistency_check, J.REPORT_CONSISTENCY_CHECK_SQL),
    ("curve_best_prefix", J.curve_best_prefix, J.CURVE_BEST_PREFIX_SQL),
    ("report_scan", J.report_scan, J.REPORT_SCAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_more_history_jobs_match_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)

RUNS = [
    ("elimination_resume", J.elimination_resume, J.ELIMINATION_RESUME_SQL),
    ("feature_removal_frequency", J.feature_removal_frequency, J.FEATURE_REMOVAL_FREQUENCY_SQL),
    ("run_summary", J.run_summary, J.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", RUNS, ids=[c[0] for c in RUNS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_level_jobs_match_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)
