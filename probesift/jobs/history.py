"""Jobs over the model report history (``model_reports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probesift.jobs import common
from probesift.operators import history as H

# Reference SQL: current report rows, elimination rounds and their ordered importance elements.
CURRENT_REPORTS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, report_kind, model_index
                                 ORDER BY written_at DESC) AS rn_
    FROM model_reports) WHERE rn_ = 1),
rounds AS (SELECT *, model_index AS round FROM cur WHERE report_kind = 'variable_reduction'),
elems AS (
  SELECT run_id, round, e.variable AS variable, e.relative_importance AS ri,
         row_number() OVER (PARTITION BY run_id, round
                            ORDER BY e.relative_importance DESC NULLS LAST,
                                     e.variable = 'random_variable', e.variable) AS pos
  FROM (SELECT run_id, round, unnest(varimp) AS e FROM rounds)),
probe AS (SELECT run_id, round, min(pos) AS ppos FROM elems
          WHERE variable = 'random_variable' GROUP BY run_id, round),
below AS (SELECT e.* FROM elems e JOIN probe p USING (run_id, round) WHERE e.pos > p.ppos),
cand AS (SELECT DISTINCT run_id, round, split_part(variable, '.', 1) AS feature FROM below)
"""

# Reference SQL: variables ranked below the probe in each round.
BELOW_PROBE_SQL = CURRENT_REPORTS_SQL + """
SELECT run_id, round, variable, ri AS relative_importance, CAST(pos AS INTEGER) AS rank FROM below
"""

# Reference SQL: features named by the any-level policy.
DROP_ANY_LEVEL_SQL = CURRENT_REPORTS_SQL + """
SELECT run_id, round, feature FROM cand
"""

# Reference SQL: plain below-probe variables.
DROP_PLAIN_ONLY_SQL = CURRENT_REPORTS_SQL + """
SELECT DISTINCT run_id, round, variable AS feature FROM below WHERE strpos(variable, '.') = 0
"""

# Reference SQL: per-round probe position.
PROBE_RANK_HISTORY_SQL = CURRENT_REPORTS_SQL + """
SELECT r.run_id, r.round, CAST(len(r.varimp) AS INTEGER) AS variables,
       CAST(p.ppos AS INTEGER) AS probe_rank,
       CAST(coalesce(len(r.varimp) - p.ppos, 0) AS INTEGER) AS below,
       CASE WHEN p.ppos IS NOT NULL THEN
         (SELECT min(ri) FROM elems e WHERE e.run_id = r.run_id AND e.round = r.round
                                        AND e.variable = 'random_variable')
         / list_sum(list_transform(r.varimp, lambda x: x.relative_importance)) END AS probe_share
FROM rounds r LEFT JOIN probe p USING (run_id, round)
"""

# Reference SQL: the last logged round of each run.
LATEST_ROUND_SQL = CURRENT_REPORTS_SQL + """
SELECT run_id, round, auc_train, auc_valid, number_vars_used, varimp FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round DESC) AS k FROM rounds) WHERE k = 1
"""

# Reference SQL: features removed by earlier rounds, by first naming round then name.
CUMULATIVE_REMOVED_SQL = CURRENT_REPORTS_SQL + """,
firsts AS (
  SELECT r.run_id, r.round, c.feature, min(c.round) AS first_round
  FROM rounds r JOIN cand c ON c.run_id = r.run_id AND c.round < r.round
  GROUP BY r.run_id, r.round, c.feature)
SELECT r.run_id, r.round,
       coalesce(list(f.feature ORDER BY f.first_round, f.feature)
                FILTER (WHERE f.feature IS NOT NULL), []::VARCHAR[]) AS removed
FROM rounds r LEFT JOIN firsts f USING (run_id, round)
GROUP BY r.run_id, r.round
"""


# Reference SQL: the dictionary's feature entries present in the training table.
ENTRIES_SQL = """,
entries AS (SELECT lower(FEATURE) AS f FROM feature_dictionary
            WHERE USED AND TYPE IN ('Categorical', 'Numerical')
              AND lower(FEATURE) IN (SELECT lower(column_name) FROM (DESCRIBE subscriber_train))),
fg AS (SELECT run_id, round, split_part(variable, '.', 1) AS feature, sum(coalesce(ri, 0)) AS gain
       FROM elems GROUP BY ALL)
"""

# Reference SQL: summed level importance below the probe's.
DROP_SUMMED_SQL = CURRENT_REPORTS_SQL + ENTRIES_SQL + """
SELECT f.run_id, f.round, f.feature, f.gain FROM fg f
JOIN fg p ON p.run_id = f.run_id AND p.round = f.round AND p.feature = 'random_variable'
WHERE f.gain < p.gain
"""

# Reference SQL: active features no importance element names.
DROP_UNUSED_SQL = CURRENT_REPORTS_SQL + ENTRIES_SQL + """
SELECT r.run_id, r.round, e.f AS feature FROM rounds r, entries e
WHERE NOT list_contains(coalesce(r.vars_removed, []::VARCHAR[]), e.f)
  AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(r.varimp) AS x) v
                  WHERE v.x.variable = e.f OR starts_with(v.x.variable, e.f || '.'))
"""

# Reference SQL: each run's stopping rule replayed.
ELIMINATION_OUTCOME_SQL = CURRENT_REPORTS_SQL + ENTRIES_SQL + """,
info AS (SELECT r.run_id, r.round, r.auc_train, r.vars_removed, p.ppos IS NOT NULL AS has_probe,
                (SELECT count(*) FROM cand c WHERE c.run_id = r.run_id AND c.round = r.round) AS ncand
         FROM rounds r LEFT JOIN probe p USING (run_id, round)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round DESC) AS k FROM info)
         WHERE k = 1),
fin AS (SELECT l.run_id, coalesce(
          (SELECT x.vars_removed FROM rounds x WHERE x.run_id = l.run_id AND x.auc_train >= 0.85
           ORDER BY x.round DESC LIMIT 1),
          (SELECT x.vars_removed FROM rounds x WHERE x.run_id = l.run_id AND x.round = 0),
          []::VARCHAR[]) AS rem FROM last l)
SELECT l.run_id, CAST((SELECT count(*) FROM rounds x WHERE x.run_id = l.run_id) AS INTEGER) AS fits,
       CAST(l.round AS INTEGER) AS last_round,
       CASE WHEN NOT l.has_probe THEN 'probe_unused' WHEN l.auc_train < 0.85 THEN 'below_limit'
            WHEN l.ncand = 0 THEN 'no_candidates' ELSE 'incomplete' END AS stop_reason,
       coalesce((SELECT list(f ORDER BY f) FROM entries WHERE NOT list_contains(fin.rem, f)), []::VARCHAR[]) AS selected
FROM last l JOIN fin USING (run_id)
"""

# Reference SQL: per-policy removals in each run's last round.
REMOVAL_POLICY_COMPARISON_SQL = CURRENT_REPORTS_SQL + ENTRIES_SQL + """,
last AS (SELECT run_id, max(round) AS round FROM rounds GROUP BY run_id)
SELECT l.run_id, CAST(l.round AS INTEGER) AS round,
  coalesce((SELECT list_sort(list(feature)) FROM cand c WHERE c.run_id = l.run_id AND c.round = l.round),
           []::VARCHAR[]) AS any_level,
  coalesce((SELECT list_sort(list_distinct(list(variable))) FROM below b
            WHERE b.run_id = l.run_id AND b.round = l.round AND strpos(variable, '.') = 0), []::VARCHAR[]) AS plain_only,
  coalesce((SELECT list_sort(list(f.feature)) FROM fg f
            JOIN fg p ON p.run_id = f.run_id AND p.round = f.round AND p.feature = 'random_variable'
            WHERE f.run_id = l.run_id AND f.round = l.round AND f.gain < p.gain), []::VARCHAR[]) AS summed
FROM last l
"""

# Reference SQL: summed importance per model and feature, ranked.
FEATURE_LEVEL_GAIN_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, report_kind, model_index ORDER BY written_at DESC) AS rn_
    FROM model_reports) WHERE rn_ = 1),
e AS (SELECT run_id, report_kind, model_index, split_part(x.variable, '.', 1) AS feature,
             coalesce(x.relative_importance, 0) AS ri
      FROM (SELECT run_id, report_kind, model_index, unnest(varimp) AS x FROM cur)),
g AS (SELECT run_id, report_kind, model_index, feature, sum(ri) AS gain, CAST(count(*) AS INTEGER) AS levels
      FROM e GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY run_id, report_kind, model_index
                                  ORDER BY gain DESC, feature = 'random_variable', feature) AS INTEGER) AS rank
FROM g
"""

# Reference SQL: recomputed importance shares.
IMPORTANCE_SHARES_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, report_kind, model_index ORDER BY written_at DESC) AS rn_
    FROM model_reports) WHERE rn_ = 1),
e AS (SELECT run_id, report_kind, model_index, x.variable AS variable, x.relative_importance AS ri,
             x.scaled_importance AS ss, x.percentage AS sp,
             list_max([y.relative_importance FOR y IN varimp]) AS mx,
             coalesce(list_sum([y.relative_importance FOR y IN varimp]), 0) AS sm
      FROM (SELECT *, unnest(varimp) AS x FROM cur)),
s AS (SELECT *, CASE WHEN mx <> 0 THEN ri / mx END AS scaled,
             CASE WHEN mx <> 0 AND sm <> 0 THEN ri / sm END AS share FROM e)
SELECT run_id, report_kind, model_index, variable, scaled, share,
       coalesce(abs(scaled - ss) <= 1e-6 AND abs(share - sp) <= 1e-6, false) AS matches
FROM s
"""

# Reference SQL: report rule violations.
REPORT_CONSISTENCY_CHECK_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, report_kind, model_index ORDER BY written_at DESC) AS rn_
    FROM model_reports) WHERE rn_ = 1),
c AS (SELECT *, [x.relative_importance FOR x IN varimp] AS ri, [x.percentage FOR x IN varimp] AS pc FROM cur),
flags AS (
  SELECT run_id, report_kind, model_index, unnest([
    CASE WHEN ri IS DISTINCT FROM list_sort(ri, 'DESC', 'NULLS LAST') THEN 'varimp_order' END,
    CASE WHEN len(varimp) > 0 AND abs(coalesce(list_sum(pc), 0) - 1) > 1e-6 THEN 'percentage_sum' END,
    CASE WHEN deleted_col IS DISTINCT FROM '' THEN 'deleted_col' END,
    CASE WHEN report_kind = 'variable_reduction' AND number_vars_removed IS DISTINCT FROM len(vars_removed)
         THEN 'removed_count' END,
    CASE WHEN report_kind = 'one_to_one' AND (model_index IS DISTINCT FROM number_vars_used
              OR number_vars_used IS DISTINCT FROM len(vars_used) OR newvar_used IS DISTINCT FROM vars_used[-1])
         THEN 'prefix' END,
    CASE WHEN report_kind = 'one_to_one' AND model_index = 1 AND len(varimp) > 0 THEN 'prefix1_varimp' END
  ]) AS chk FROM c)
SELECT run_id, report_kind, model_index, chk AS "check" FROM flags WHERE chk IS NOT NULL
"""

# Reference SQL: best prefix of each logged forward curve.
CURVE_BEST_PREFIX_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, report_kind, model_index ORDER BY written_at DESC) AS rn_
    FROM model_reports) WHERE rn_ = 1),
c AS (SELECT * FROM cur WHERE report_kind = 'one_to_one'),
agg AS (SELECT run_id, CAST(count(*) AS INTEGER) AS prefixes, max(auc_valid) AS best_auc_valid FROM c GROUP BY run_id),
b AS (SELECT c.run_id, min(c.model_index) AS best_prefix FROM c JOIN agg USING (run_id)
      WHERE c.auc_valid = agg.best_auc_valid GROUP BY c.run_id)
SELECT agg.run_id, prefixes, CAST(b.best_prefix AS INTEGER) AS best_prefix, best_auc_valid,
       (SELECT c.vars_used FROM c WHERE c.run_id = agg.run_id AND c.model_index = b.best_prefix) AS features,
       (SELECT c.auc_valid FROM c WHERE c.run_id = agg.run_id ORDER BY c.model_index DESC LIMIT 1) AS full_auc_valid
FROM agg LEFT JOIN b USING (run_id)
"""

# Reference SQL: importance lists unpacked per variable.
REPORT_SCAN_SQL = """
SELECT run_id, report_kind, model_index, written_at, CAST(i AS INTEGER) AS position, x.variable AS variable,
       x.relative_importance AS relative_importance, x.scaled_importance AS scaled_importance,
       x.percentage AS percentage, split_part(x.variable, '.', 1) AS feature,
       CASE WHEN strpos(x.variable, '.') > 0 THEN substr(x.variable, strpos(x.variable, '.') + 1) END AS level
FROM (SELECT *, unnest(varimp) AS x, generate_subscripts(varimp, 1) AS i FROM model_reports)
"""


# Reference SQL: each unfinished run's resume point.
ELIMINATION_RESUME_SQL = CURRENT_REPORTS_SQL + ENTRIES_SQL + """,
info AS (SELECT r.run_id, r.round, r.auc_train, r.vars_removed, p.ppos IS NOT NULL AS has_probe,
                coalesce((SELECT list_sort(list(feature)) FROM cand c WHERE c.run_id = r.run_id AND c.round = r.round),
                         []::VARCHAR[]) AS cands
         FROM rounds r LEFT JOIN probe p USING (run_id, round)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round DESC) AS k FROM info)
         WHERE k = 1)
SELECT run_id, CAST(round + 1 AS INTEGER) AS next_round, cands AS new_removals,
       coalesce((SELECT list(f ORDER BY f) FROM entries
                 WHERE NOT list_contains(coalesce(l.vars_removed, []::VARCHAR[]), f)
                   AND NOT list_contains(l.cands, f)), []::VARCHAR[]) AS active
FROM last l WHERE has_probe AND auc_train >= 0.85 AND len(cands) > 0
"""

# Reference SQL: removal frequency per feature entry across runs.
FEATURE_REMOVAL_FREQUENCY_SQL = CURRENT_REPORTS_SQL + ENTRIES_SQL + """,
removed AS (SELECT c.run_id, c.round, c.feature FROM cand c
            WHERE EXISTS (SELECT 1 FROM rounds n WHERE n.run_id = c.run_id AND n.round = c.round + 1)),
act AS (SELECT e.f AS feature, count(DISTINCT r.run_id) AS runs_active FROM rounds r, entries e
        WHERE r.round = 0 AND NOT list_contains(coalesce(r.vars_removed, []::VARCHAR[]), e.f) GROUP BY e.f),
rem AS (SELECT feature, count(DISTINCT run_id) AS runs_removed, avg(round) AS mean_round FROM removed GROUP BY feature)
SELECT e.f AS feature, coalesce(runs_active, 0) AS runs_active, coalesce(runs_removed, 0) AS runs_removed,
       CASE WHEN coalesce(runs_active, 0) > 0 THEN coalesce(runs_removed, 0) / runs_active END AS removal_rate,
       mean_round
FROM entries e LEFT JOIN act ON act.feature = e.f LEFT JOIN rem ON rem.feature = e.f
"""

# Reference SQL: one summary row per run.
RUN_SUMMARY_SQL = CURRENT_REPORTS_SQL + ENTRIES_SQL + """,
info AS (SELECT r.run_id, r.round, r.auc_train, p.ppos IS NOT NULL AS has_probe,
                (SELECT count(*) FROM cand c WHERE c.run_id = r.run_id AND c.round = r.round) AS ncand
         FROM rounds r LEFT JOIN probe p USING (run_id, round)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round DESC) AS k FROM info)
         WHERE k = 1),
s AS (SELECT run_id, arg_min(project, written_at) AS project, min(written_at) AS started_at,
             max(written_at) AS finished_at,
             max(auc_valid) FILTER (WHERE report_kind = 'complete') AS complete_auc_valid,
             CAST(count(*) FILTER (WHERE report_kind = 'one_to_one') AS INTEGER) AS curve_models,
             CAST(count(*) FILTER (WHERE report_kind = 'variable_reduction') AS INTEGER) AS rounds
      FROM cur GROUP BY run_id)
SELECT s.run_id, s.project, s.started_at, s.finished_at, s.complete_auc_valid, s.curve_models, s.rounds,
       l.auc_train AS final_auc_train,
       CASE WHEN l.run_id IS NULL THEN NULL WHEN NOT l.has_probe THEN 'probe_unused'
            WHEN l.auc_train < 0.85 THEN 'below_limit' WHEN l.ncand = 0 THEN 'no_candidates'
            ELSE 'incomplete' END AS stop_reason
FROM s LEFT JOIN last l USING (run_id)
"""


def below_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables ranked strictly below the probe in every logged elimination round."""
    return H.below_probe(common.reports(spark, data_dir))


def drop_any_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features the default any-level policy removes: any below-probe level drops the feature."""
    return H.drop_any_level(common.reports(spark, data_dir))


def drop_plain_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features the plain-only policy removes: below-probe variables without a level."""
    return H.drop_plain_only(common.reports(spark, data_dir))


def drop_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features whose summed level importance is below the probe's."""
    return H.drop_summed(common.reports(spark, data_dir))


def drop_unused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features active in a round that its model never split on."""
    return H.drop_unused(common.reports(spark, data_dir), common.entry_names(spark, data_dir))


def feature_level_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed level importance per model and feature, ranked."""
    return H.feature_level_gain(common.reports(spark, data_dir))


def latest_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's last logged elimination round."""
    return H.latest_round(common.reports(spark, data_dir))


def cumulative_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features removed before each round of each run."""
    return H.cumulative_removed(common.reports(spark, data_dir))


def elimination_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit count, stop reason and selected features of each logged run."""
    return H.elimination_outcome(common.reports(spark, data_dir), common.entry_names(spark, data_dir))


def selection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed from each logged selection run of a project to the next."""
    return H.selection_changes(common.reports(spark, data_dir), common.entry_names(spark, data_dir))


def elimination_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each unfinished run resumes and which features stay active."""
    return H.elimination_resume(common.reports(spark, data_dir), common.entry_names(spark, data_dir))


def probe_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probe's place in every logged round."""
    return H.probe_rank_history(common.reports(spark, data_dir))


def feature_removal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, and how early, each feature was removed across runs."""
    return H.feature_removal_frequency(common.reports(spark, data_dir), common.entry_names(spark, data_dir))


def removal_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each removal policy drops in each run's last round."""
    return H.removal_policy_comparison(common.reports(spark, data_dir))


def importance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed importance shares and whether stored shares agree."""
    return H.importance_shares(common.reports(spark, data_dir))


def report_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that break a report rule, with the rule's name."""
    return H.report_consistency_check(common.reports(spark, data_dir))


def curve_best_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest prefix reaching each logged curve's best validation AUC."""
    return H.curve_best_prefix(common.reports(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per selection run."""
    return H.run_summary(common.reports(spark, data_dir))


def report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance lists unpacked to one row per variable."""
    return H.report_scan(common.reports(spark, data_dir))
