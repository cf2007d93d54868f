"""Jobs that type, label, sample and profile the subscriber tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probesift.jobs import common
from probesift.operators import association as A
from probesift.operators import dictionary as D
from probesift.operators import metrics as M
from probesift.operators import prepare as P
from probesift.operators import profile as Q
from probesift.functions.hashing import keyed_uniform
from probesift.settings import PROBE, project_folder
from probesift.sources.snapshot import write_snapshot

# Reference SQL: the keyed uniform hash u(salt, LineID) as a DuckDB expression.
UNIFORM_SQL = "(('0x' || substr(md5('{salt}:' || LineID), 1, 8))::BIGINT / 4294967296.0)"

# Reference SQL: exact ROC AUC of PriorScore against Churn per dataset.
ROC_AUC_SQL = """
WITH t AS (SELECT 'train' AS dataset, PriorScore AS s, Churn AS y FROM subscriber_train
           UNION ALL SELECT 'valid', PriorScore, Churn FROM subscriber_valid),
g AS (SELECT dataset, s, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS p,
             sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS n
      FROM t WHERE s IS NOT NULL AND y IS NOT NULL GROUP BY dataset, s),
c AS (SELECT *, sum(n) OVER (PARTITION BY dataset ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lower_n,
             sum(p) OVER (PARTITION BY dataset) AS tp, sum(n) OVER (PARTITION BY dataset) AS tn FROM g)
SELECT dataset, CAST(sum(p + n) AS BIGINT) AS rows_used,
       CASE WHEN max(tp) > 0 AND max(tn) > 0
            THEN sum(p * (coalesce(lower_n, 0) + n / 2.0)) / (max(tp) * max(tn)) END AS auc
FROM c GROUP BY dataset
"""

# Reference SQL: PR AUC (trapezoid over distinct-score groups) of PriorScore per dataset.
PR_AUC_SQL = """
WITH t AS (SELECT 'train' AS dataset, PriorScore AS s, Churn AS y FROM subscriber_train
           UNION ALL SELECT 'valid', PriorScore, Churn FROM subscriber_valid),
g AS (SELECT dataset, s, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS p, count(*) AS k
      FROM t WHERE s IS NOT NULL AND y IS NOT NULL GROUP BY dataset, s),
c AS (SELECT *, sum(p) OVER w AS cp, sum(k) OVER w AS ck,
             sum(p) OVER (PARTITION BY dataset) AS tp, sum(k - p) OVER (PARTITION BY dataset) AS tn
      FROM g WINDOW w AS (PARTITION BY dataset ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT *, cp / ck AS prec,
             CASE WHEN ck - k > 0 THEN (cp - p) / (ck - k) ELSE cp / ck END AS prev FROM c)
SELECT dataset, CAST(sum(k) AS BIGINT) AS rows_used,
       CASE WHEN max(tp) > 0 AND max(tn) > 0 THEN sum(p / tp * (prec + prev) / 2) END AS pr_auc
FROM d GROUP BY dataset
"""

# Reference SQL: row counts of both tables and their 10% keyed samples.
ROW_COUNT_SQL = f"""
SELECT 'train' AS dataset, count(*) AS rows FROM subscriber_train
UNION ALL SELECT 'valid', count(*) FROM subscriber_valid
UNION ALL SELECT 'train_sample', count(*) FROM subscriber_train WHERE {UNIFORM_SQL.format(salt='sample')} < 0.1
UNION ALL SELECT 'valid_sample', count(*) FROM subscriber_valid WHERE {UNIFORM_SQL.format(salt='sample')} < 0.1
"""

# Reference SQL: label classes per dataset.
LABEL_BALANCE_SQL = """
SELECT dataset, count(*) AS rows, count(*) FILTER (WHERE Churn IS NULL) AS null_labels,
       count(*) FILTER (WHERE Churn = 1) AS positives, count(*) FILTER (WHERE Churn = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE Churn IN (0, 1)) > 0 THEN
         count(*) FILTER (WHERE Churn = 1) / count(*) FILTER (WHERE Churn IN (0, 1)) END AS positive_rate
FROM (SELECT 'train' AS dataset, Churn FROM subscriber_train UNION ALL SELECT 'valid', Churn FROM subscriber_valid)
GROUP BY dataset
"""

# Reference SQL: keyed probe values of both tables.
ADD_PROBE_SQL = f"""
SELECT 'train' AS dataset, LineID AS lineid, {UNIFORM_SQL.format(salt='probe')} AS random_variable FROM subscriber_train
UNION ALL
SELECT 'valid', LineID, {UNIFORM_SQL.format(salt='probe')} FROM subscriber_valid
"""

# Reference SQL: the keyed 10% training sample.
SAMPLE_ROWS_SQL = f"SELECT * FROM subscriber_train WHERE {UNIFORM_SQL.format(salt='sample')} < 0.1"

# Reference SQL: 0/1 labels of both tables.
ENCODE_LABEL_SQL = """
SELECT 'train' AS dataset, LineID AS lineid, CAST(Churn AS DOUBLE) AS label FROM subscriber_train WHERE Churn IS NOT NULL
UNION ALL SELECT 'valid', LineID, CAST(Churn AS DOUBLE) FROM subscriber_valid WHERE Churn IS NOT NULL
"""

# Reference SQL: dictionary feature entries with their role.
DICTIONARY_ROLES_SQL = """
SELECT pos, lower(FEATURE) AS feature, CASE TYPE WHEN 'Categorical' THEN 'categorical' ELSE 'numerical' END AS role
FROM feature_dictionary WHERE USED AND TYPE IN ('Categorical', 'Numerical')
"""

# Reference SQL: the dictionary with the probe entry appended.
REGISTER_PROBE_SQL = """
SELECT pos, lower(FEATURE) AS feature, USED AS used, TYPE AS type, MISSING AS missing FROM feature_dictionary
UNION ALL SELECT max(pos) + 1, 'random_variable', true, 'Numerical', -987654321.0 FROM feature_dictionary
"""

# Reference SQL: training rows sharing a LineID with validation rows.
TRAIN_VALID_OVERLAP_SQL = """
WITH t AS (SELECT LineID, count(*) AS train_rows FROM subscriber_train GROUP BY LineID),
v AS (SELECT LineID, count(*) AS valid_rows FROM subscriber_valid GROUP BY LineID),
allrows AS (SELECT * FROM subscriber_train WHERE LineID IN (SELECT LineID FROM v)
            UNION ALL SELECT * FROM subscriber_valid WHERE LineID IN (SELECT LineID FROM t)),
versions AS (SELECT LineID, count(*) AS k FROM (SELECT DISTINCT * FROM allrows) GROUP BY LineID)
SELECT t.LineID AS lineid, train_rows, valid_rows, versions.k = 1 AS identical
FROM t JOIN v USING (LineID) JOIN versions USING (LineID)
"""

# Reference SQL: rows occurring more than once per table.
DUPLICATE_ROW_REPORT_SQL = """
SELECT dataset, LineID AS lineid, copies_ AS copies FROM (
  SELECT *, count(*) AS copies_ FROM (
    SELECT 'train' AS dataset, * FROM subscriber_train UNION ALL SELECT 'valid', * FROM subscriber_valid)
  GROUP BY ALL HAVING count(*) > 1)
"""


# Reference SQL: the training table typed by the standard dictionary, whose feature
# lists it spells out (categoricals and numericals of the subscriber tables).
TYPED_TRAIN_SQL = """
WITH t AS (SELECT LineID AS lineid,
  CAST(Age AS DOUBLE) AS age, Zip AS zip, Plan_Type AS plan_type, Plan AS plan,
  CAST(TenureMonths AS DOUBLE) AS tenuremonths, MonthlyFee AS monthlyfee, DataGb AS datagb,
  CAST(VoiceMin AS DOUBLE) AS voicemin, RoamingEur AS roamingeur, CAST(DroppedCalls AS DOUBLE) AS droppedcalls,
  CAST(SupportTickets AS DOUBLE) AS supporttickets, Tier AS tier, Channel AS channel, Device AS device,
  Region AS region, CAST(NationCode AS VARCHAR) AS nationcode, TRY_CAST(trim(Spend) AS DOUBLE) AS spend,
  Payment AS payment, CAST(LatePayments AS DOUBLE) AS latepayments, CAST(ContractMonths AS VARCHAR) AS contractmonths,
  Churn AS churn
  FROM subscriber_train)
"""

# Reference SQL: categorical columns as text.
CAST_CATEGORICAL_SQL = TYPED_TRAIN_SQL + """
SELECT lineid, zip, plan_type, plan, tier, channel, device, region, nationcode, payment, contractmonths FROM t
"""

# Reference SQL: numerical columns as double.
CAST_NUMERICAL_SQL = TYPED_TRAIN_SQL + """
SELECT lineid, age, tenuremonths, monthlyfee, datagb, voicemin, roamingeur, droppedcalls, supporttickets, spend,
       latepayments FROM t
"""

# Reference SQL: fill values of numerical features.
NUMERIC_IMPUTATION_VALUES_SQL = TYPED_TRAIN_SQL + """,
l AS (SELECT unnest(['age','tenuremonths','monthlyfee','datagb','voicemin','roamingeur','droppedcalls',
                     'supporttickets','spend','latepayments']) AS feature,
             unnest([age, tenuremonths, monthlyfee, datagb, voicemin, roamingeur, droppedcalls, supporttickets,
                     spend, latepayments]) AS v FROM t)
SELECT feature, count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS missing_rows,
       coalesce(avg(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)), 0.0) AS fill_value
FROM l GROUP BY feature
"""

# Reference SQL: univariate ROC AUC of each numerical feature.
UNIVARIATE_AUC_SCREEN_SQL = TYPED_TRAIN_SQL + """,
l AS (SELECT unnest(['age','tenuremonths','monthlyfee','datagb','voicemin','roamingeur','droppedcalls',
                     'supporttickets','spend','latepayments']) AS feature,
             unnest([age, tenuremonths, monthlyfee, datagb, voicemin, roamingeur, droppedcalls, supporttickets,
                     spend, latepayments]) AS s, churn AS y FROM t),
g AS (SELECT feature, s, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS n
      FROM l WHERE s IS NOT NULL AND NOT isnan(s) AND y IS NOT NULL GROUP BY feature, s),
c AS (SELECT *, sum(n) OVER (PARTITION BY feature ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lo,
             sum(p) OVER (PARTITION BY feature) AS tp, sum(n) OVER (PARTITION BY feature) AS tn FROM g),
a AS (SELECT feature, CAST(sum(p + n) AS BIGINT) AS rows_used,
             CASE WHEN max(tp) > 0 AND max(tn) > 0
                  THEN sum(p * (coalesce(lo, 0) + n / 2.0)) / (max(tp) * max(tn)) END AS auc
      FROM c GROUP BY feature)
SELECT feature, rows_used, auc, greatest(auc, 1 - auc) AS auc_abs FROM a
"""

# Reference SQL: categorical levels with churn rate.
CATEGORICAL_LEVEL_PROFILE_SQL = TYPED_TRAIN_SQL + """,
l AS (SELECT unnest(['zip','plan_type','plan','tier','channel','device','region','nationcode','payment',
                     'contractmonths']) AS feature,
             unnest([zip, plan_type, plan, tier, channel, device, region, nationcode, payment, contractmonths]) AS v,
             churn FROM t WHERE churn IS NOT NULL)
SELECT feature, coalesce(v, 'missing(NA)') AS level, count(*) AS rows, count(*) FILTER (WHERE churn = 1) AS positives,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM l GROUP BY ALL
"""

# Reference SQL: training levels per categorical against a limit of 50.
LEVEL_LIMIT_GUARD_SQL = TYPED_TRAIN_SQL + """,
l AS (SELECT unnest(['zip','plan_type','plan','tier','channel','device','region','nationcode','payment',
                     'contractmonths']) AS feature,
             unnest([zip, plan_type, plan, tier, channel, device, region, nationcode, payment, contractmonths]) AS v
      FROM t)
SELECT feature, count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS levels,
       count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) > 50 AS over_limit
FROM l GROUP BY feature
"""

# Reference SQL: validation levels never seen in training.
UNSEEN_VALIDATION_LEVELS_SQL = """
WITH tv AS (SELECT unnest(['zip','plan_type','plan','tier','channel','device','region','nationcode','payment',
                           'contractmonths']) AS feature,
                   unnest([Zip, Plan_Type, Plan, Tier, Channel, Device, Region, CAST(NationCode AS VARCHAR), Payment,
                           CAST(ContractMonths AS VARCHAR)]) AS v FROM subscriber_train),
vv AS (SELECT unnest(['zip','plan_type','plan','tier','channel','device','region','nationcode','payment',
                      'contractmonths']) AS feature,
              unnest([Zip, Plan_Type, Plan, Tier, Channel, Device, Region, CAST(NationCode AS VARCHAR), Payment,
                      CAST(ContractMonths AS VARCHAR)]) AS v FROM subscriber_valid)
SELECT feature, v AS level, count(*) AS valid_rows FROM vv
WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tv WHERE tv.feature = vv.feature AND tv.v = vv.v)
GROUP BY ALL
"""

# Reference SQL: levels differing only in case, spaces or Unicode form.
LEVEL_SPELLING_VARIANTS_SQL = TYPED_TRAIN_SQL + """,
l AS (SELECT unnest(['zip','plan_type','plan','tier','channel','device','region','nationcode','payment',
                     'contractmonths']) AS feature,
             unnest([zip, plan_type, plan, tier, channel, device, region, nationcode, payment, contractmonths]) AS v
      FROM t),
g AS (SELECT feature, v, count(*) AS k FROM l WHERE v IS NOT NULL GROUP BY ALL)
SELECT feature, lower(nfc_normalize(trim(v))) AS canonical, list_sort(list(v)) AS variants, sum(k) AS rows
FROM g GROUP BY feature, canonical HAVING count(*) >= 2
"""

# Reference SQL: dictionary names against the training columns.
DICTIONARY_COVERAGE_SQL = """
WITH d AS (SELECT lower(FEATURE) AS name,
                  CASE WHEN USED AND TYPE = 'Categorical' THEN 'categorical'
                       WHEN USED AND TYPE = 'Numerical' THEN 'numerical' ELSE 'ignored' END AS role
           FROM feature_dictionary),
c AS (SELECT lower(column_name) AS name FROM (DESCRIBE subscriber_train))
SELECT coalesce(d.name, c.name) AS name, d.name IS NOT NULL AS in_dictionary, c.name IS NOT NULL AS in_data, d.role
FROM d FULL OUTER JOIN c ON d.name = c.name
"""


# The subscriber tables' columns, in table order (the reference queries below spell them out).
SUBSCRIBER_COLUMNS = [
    "LineID", "AccountID", "SnapshotMonth", "LoadedAt", "Age", "Zip", "Plan", "Plan_Type", "TenureMonths",
    "MonthlyFee", "DataGb", "VoiceMin", "SmsCount", "RoamingEur", "DroppedCalls", "SupportTickets", "TicketNote",
    "Vip", "Tier", "Channel", "Device", "Region", "NationCode", "Spend", "Payment", "LatePayments",
    "ContractMonths", "PriorScore", "SignupDate", "Churn",
]
# Typing of the standard dictionary's features, as DuckDB expressions.
_TYPED = {
    "Age": "CAST(Age AS DOUBLE)", "TenureMonths": "CAST(TenureMonths AS DOUBLE)",
    "VoiceMin": "CAST(VoiceMin AS DOUBLE)", "DroppedCalls": "CAST(DroppedCalls AS DOUBLE)",
    "SupportTickets": "CAST(SupportTickets AS DOUBLE)", "LatePayments": "CAST(LatePayments AS DOUBLE)",
    "Spend": "TRY_CAST(trim(Spend) AS DOUBLE)", "NationCode": "CAST(NationCode AS VARCHAR)",
    "ContractMonths": "CAST(ContractMonths AS VARCHAR)",
}

# Reference SQL: training rows with lowercased column names.
LOWERCASE_COLUMNS_SQL = "SELECT " + ", ".join(f'"{c}" AS {c.lower()}' for c in SUBSCRIBER_COLUMNS) + \
    " FROM subscriber_train"

# Reference SQL: both tables typed by the standard dictionary.
PREPARE_DATASET_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, " + ", ".join(f"{_TYPED.get(c, chr(34) + c + chr(34))} AS {c.lower()}"
                                               for c in SUBSCRIBER_COLUMNS) + f" FROM {table}"
    for name, table in (("train", "subscriber_train"), ("valid", "subscriber_valid")))

# Reference SQL: columns the model ignores, in table order.
IGNORED_COLUMNS_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, lower(column_name) AS "column"
FROM information_schema.columns
WHERE table_name = 'subscriber_train'
  AND lower(column_name) NOT IN (SELECT lower(FEATURE) FROM feature_dictionary
                                 WHERE USED AND TYPE IN ('Categorical', 'Numerical'))
"""

# Reference SQL: the dictionary with roles and presence in the data.
DICTIONARY_LOAD_SQL = """
SELECT pos, lower(FEATURE) AS feature, coalesce(USED, false) AS used, TYPE AS type, MISSING AS missing,
       CASE WHEN USED AND TYPE = 'Categorical' THEN 'categorical'
            WHEN USED AND TYPE = 'Numerical' THEN 'numerical' ELSE 'ignored' END AS role,
       lower(FEATURE) IN (SELECT lower(column_name) FROM information_schema.columns
                          WHERE table_name = 'subscriber_train') AS present
FROM feature_dictionary
"""

# Reference SQL: ROC AUC of the keyed probe against churn.
PROBE_LEAKAGE_CHECK_SQL = ROC_AUC_SQL.replace(
    "SELECT 'train' AS dataset, PriorScore AS s, Churn AS y FROM subscriber_train",
    f"SELECT 'train' AS dataset, {UNIFORM_SQL.format(salt='probe')} AS s, Churn AS y FROM subscriber_train",
).replace(
    "UNION ALL SELECT 'valid', PriorScore, Churn FROM subscriber_valid",
    f"UNION ALL SELECT 'valid', {UNIFORM_SQL.format(salt='probe')}, Churn FROM subscriber_valid",
).replace(
    "SELECT dataset, CAST(sum(p + n) AS BIGINT) AS rows_used,",
    "SELECT dataset, CAST(sum(p + n) AS BIGINT) AS rows_used_,",
)
PROBE_LEAKAGE_CHECK_SQL = f"SELECT dataset, auc, abs(auc - 0.5) > 0.05 AS leaky FROM ({PROBE_LEAKAGE_CHECK_SQL})"


def _train_valid(spark, data_dir):
    return common.train(spark, data_dir), common.valid(spark, data_dir)


def _prepared(spark, data_dir):
    roles = common.roles(spark, data_dir)
    tr, va = _train_valid(spark, data_dir)
    return P.prepare_dataset(tr, roles), P.prepare_dataset(va, roles), roles


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with every column name lowercased."""
    return P.lowercase_columns(common.train(spark, data_dir))


def cast_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training key and categorical features as text."""
    return P.cast_categorical(common.train(spark, data_dir), common.roles(spark, data_dir))


def cast_numerical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training key and numerical features as double."""
    return P.cast_numerical(common.train(spark, data_dir), common.roles(spark, data_dir))


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables typed by the dictionary, tagged with their dataset.

    The typed tables and the list of columns that models ignore are written to
    the project's folder; the rows returned are those read back.
    """
    tr, va, _ = _prepared(spark, data_dir)
    write_snapshot(ignored_columns(spark, data_dir), project_folder(spark, data_dir, "ignored_columns"))
    tr, va = [write_snapshot(df, project_folder(spark, data_dir, name)) for df, name in ((tr, "prepared_train"), (va, "prepared_valid"))]
    return Q.tagged(tr, va).select("dataset", *tr.columns)


def ignored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training columns the model ignores, with their table position."""
    cols = common.train(spark, data_dir).columns
    ign = set(P.ignored_columns(cols, common.roles(spark, data_dir)))
    rows = [(i + 1, c.lower()) for i, c in enumerate(cols) if c.lower() in ign]
    return spark.createDataFrame(rows, "position int, column string")


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 labels of both tables from one shared mapping."""
    tr, va = _train_valid(spark, data_dir)
    mapping = P.label_mapping(tr, common.TARGET)
    key = P.find_column(tr.columns, common.KEY)
    parts = [P.encode_label(df, common.TARGET, mapping).select(F.lit(n).alias("dataset"), F.col(key).alias("lineid"), "label")
             for n, df in (("train", tr), ("valid", va))]
    return parts[0].unionByName(parts[1])


def add_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed probe value of every row of both tables."""
    tr, va = _train_valid(spark, data_dir)
    key = P.find_column(tr.columns, common.KEY)
    parts = [P.add_probe(df, key).select(F.lit(n).alias("dataset"), F.col(key).alias("lineid"), PROBE)
             for n, df in (("train", tr), ("valid", va))]
    return parts[0].unionByName(parts[1])


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed 10% sample of training rows."""
    return P.sample_rows(common.train(spark, data_dir), common.KEY, 0.1)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both tables and of their 10% keyed samples, in one job."""
    tr, va = _train_valid(spark, data_dir)
    return Q.count_rows({"train": tr, "valid": va,
                         "train_sample": P.sample_rows(tr, common.KEY, 0.1),
                         "valid_sample": P.sample_rows(va, common.KEY, 0.1)})


def dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated dictionary with each entry's role and presence in the data."""
    return D.load_dictionary(common.dictionary(spark, data_dir), common.train(spark, data_dir).columns)


def dictionary_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary entries that are model features."""
    return D.dictionary_roles(common.dictionary(spark, data_dir))


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in the dictionary, the data, or both."""
    return D.dictionary_coverage(common.dictionary(spark, data_dir), common.train(spark, data_dir).columns)


def register_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary with the probe's entry appended."""
    return D.register_probe(common.dictionary(spark, data_dir))


def _scored(spark, data_dir, score_col="PriorScore"):
    tr, va = _train_valid(spark, data_dir)
    cols = [F.col(P.find_column(tr.columns, score_col)).cast("double").alias("score"),
            F.col(P.find_column(tr.columns, common.TARGET)).alias("y")]
    return Q.tagged(tr.select(*cols), va.select(*cols))


def _datasets(spark):
    return spark.createDataFrame([("train",), ("valid",)], "dataset string")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stored prior score against churn, per dataset."""
    m = M.binary_metrics(_scored(spark, data_dir), ["dataset"], F.col("score"), F.col("y"))
    return M.with_empty_keys(m, _datasets(spark), ["dataset"]).select("dataset", "rows_used", "auc")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall AUC of the stored prior score, per dataset."""
    m = M.binary_metrics(_scored(spark, data_dir), ["dataset"], F.col("score"), F.col("y"))
    return M.with_empty_keys(m, _datasets(spark), ["dataset"]).select("dataset", "rows_used", "pr_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned ROC AUC of the prior score, per dataset; error bounded by the bin ties."""
    m = M.approx_roc_auc(_scored(spark, data_dir), ["dataset"], F.col("score"), F.col("y"))
    return M.with_empty_keys(m, _datasets(spark), ["dataset"]).select("dataset", "rows_used", "auc")


def univariate_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each raw numerical feature against churn on training data."""
    tr, _, roles = _prepared(spark, data_dir)
    num = list(roles.numerical)
    long = Q.long_values(tr, num, keep=[F.col(common.TARGET).alias("y")], value_type="double")
    long = long.where(~F.isnan("value"))
    m = M.binary_metrics(long, ["feature"], F.col("value"), F.col("y"))
    feats = spark.createDataFrame([(f,) for f in num], "feature string")
    out = M.with_empty_keys(m, feats, ["feature"])
    return out.select("feature", "rows_used", "auc", F.greatest("auc", 1 - F.col("auc")).alias("auc_abs"))


def probe_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the keyed probe against churn, flagged when far from 0.5."""
    tr, va = _train_valid(spark, data_dir)
    cols = [keyed_uniform("probe", F.col(P.find_column(tr.columns, common.KEY))).alias("score"),
            F.col(P.find_column(tr.columns, common.TARGET)).alias("y")]
    m = M.binary_metrics(Q.tagged(tr.select(*cols), va.select(*cols)), ["dataset"], F.col("score"), F.col("y"))
    m = M.with_empty_keys(m, _datasets(spark), ["dataset"])
    return m.select("dataset", "auc", (F.abs(F.col("auc") - 0.5) > 0.05).alias("leaky"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN, blank, sentinel and placeholder counts of every column."""
    tr, va = _train_valid(spark, data_dir)
    return Q.missing_value_profile(tr, va)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label classes and missing labels per dataset."""
    tr, va = _train_valid(spark, data_dir)
    return Q.label_balance(tr, va, P.find_column(tr.columns, common.TARGET))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeated within the training or validation table."""
    tr, va = _train_valid(spark, data_dir)
    return Q.duplicate_rows(tr, va, P.find_column(tr.columns, common.KEY))


def train_valid_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations exported into both tables."""
    tr, va = _train_valid(spark, data_dir)
    return Q.train_valid_overlap(tr, va, P.find_column(tr.columns, common.KEY))


def unseen_validation_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation categorical values never seen in training."""
    tr, va, roles = _prepared(spark, data_dir)
    return Q.unseen_levels(tr, va, list(roles.categorical))


def level_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical levels differing only in case, spaces or Unicode form."""
    tr, _, roles = _prepared(spark, data_dir)
    return Q.level_spelling_variants(tr, list(roles.categorical))


def categorical_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and churn rate of every categorical level."""
    tr, _, roles = _prepared(spark, data_dir)
    return Q.categorical_level_profile(tr, list(roles.categorical), common.TARGET)


def level_limit_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts per categorical against a limit of 50 (reported, not enforced)."""
    tr, _, roles = _prepared(spark, data_dir)
    return Q.level_limit_guard(tr, list(roles.categorical), 50, fail=False)


def approx_level_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct levels per categorical."""
    tr, _, roles = _prepared(spark, data_dir)
    return Q.approx_level_cardinality(tr, list(roles.categorical))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of every numerical feature."""
    tr, _, roles = _prepared(spark, data_dir)
    return Q.approx_feature_quantiles(tr, list(roles.numerical))


def numeric_imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value and missing count of every numerical feature."""
    tr, _, roles = _prepared(spark, data_dir)
    return Q.numeric_imputation_values(tr, list(roles.numerical))


def feature_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each pair of features is associated in the training data."""
    roles = common.roles(spark, data_dir)
    return A.feature_redundancy(P.prepare_dataset(common.train(spark, data_dir), roles), roles)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature has moved from its training distribution in every month of validation data."""
    roles = common.roles(spark, data_dir)
    train, valid = (P.prepare_dataset(t, roles) for t in (common.train(spark, data_dir), common.valid(spark, data_dir)))
    return A.feature_drift(train, valid, roles, "snapshotmonth")
