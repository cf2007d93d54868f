"""Jobs that use a selection, with short tree ensembles."""

import pytest

from probesift.jobs import history, model
from probesift.operators.metrics import binary_metrics
from probesift.settings import LearnerSettings
from probesift.sources.snapshot import read_snapshot

QUICK = LearnerSettings(trees=6)


def test_changes_between_runs(spark, sf):
    rows = history.selection_changes(spark, sf).collect()
    outcome = {r.run_id: set(r.selected) for r in history.elimination_outcome(spark, sf).collect()}
    assert {r.run_id for r in rows} == set(outcome)
    auc = {r.run_id: r.auc_valid for r in rows}
    started = {r.run_id: (r.project, r.started_at, r.run_id) for r in history.run_summary(spark, sf).collect()}
    for r in rows:
        earlier = [x for x in outcome if started[x][0] == r.project and started[x] < started[r.run_id]]
        if not earlier:
            assert r.previous_run_id is None and r.gained is None and r.lost is None and r.auc_valid_change is None
            continue
        assert r.previous_run_id == max(earlier, key=started.get)
        assert (outcome[r.previous_run_id] - set(r.lost)) | set(r.gained) == outcome[r.run_id]
        assert r.gained == sorted(r.gained) and not set(r.gained) & outcome[r.previous_run_id]
        assert r.auc_valid_change == pytest.approx(r.auc_valid - auc[r.previous_run_id])
