import pytest

from probesift.jobs import data as J
from tests.oracle import assert_same

CASES = [
    ("roc_auc", J.roc_auc, J.ROC_AUC_SQL),
    ("pr_auc", J.pr_auc, J.PR_AUC_SQL),
    ("row_count", J.row_count, J.ROW_COUNT_SQL),
    ("label_balance", J.label_balance, J.LABEL_BALANCE_SQL),
    ("add_probe", J.add_probe, J.ADD_PROBE_SQL),
    ("sample_rows", J.sample_rows, J.SAMPLE_ROWS_SQL),
    ("encode_label", J.encode_label, J.ENCODE_LABEL_SQL),
    ("dictionary_roles", J.dictionary_roles, J.DICTIONARY_ROLES_SQL),
    ("register_probe", J.register_probe, J.REGISTER_PROBE_SQL),
    ("train_valid_overlap", J.train_valid_overlap, J.TRAIN_VALID_OVERLAP_SQL),
    ("duplicate_row_report", J.duplicate_row_report, J.DUPLICATE_ROW_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_data_job_matches_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)

PROFILE_CASES = [
    ("cast_categorical", J.cast_categorical, J.CAST_CATEGORICAL_SQL),
    ("cast_numerical", J.cast_numerical, J.CAST_NUMERICAL_SQL),
    ("numeric_imputation_values", J.numeric_imputation_values, J.NUMERIC_IMPUTATION_VALUES_SQL),
    ("univariate_auc_screen", J.univariate_auc_screen, J.UNIVARIATE_AUC_SCREEN_SQL),
    ("categorical_level_profile", J.categorical_level_profile, J.CATEGORICAL_LEVEL_PROFILE_SQL),
    ("level_limit_guard", J.level_limit_guard, J.LEVEL_LIMIT_GUARD_SQL),
    ("unseen_validation_levels", J.unseen_validation_levels, J.UNSEEN_VALIDATION_LEVELS_SQL),
    ("level_spelling_variants", J.level_spelling_variants, J.LEVEL_SPELLING_VARIANTS_SQL),
    ("dictionary_coverage", J.dictionary_coverage, J.DICTIONARY_COVERAGE_SQL),
]


# these reference queries spell out the standard dictionary's feature lists
@pytest.mark.parametrize("name,job,sql", PROFILE_CASES, ids=[c[0] for c in PROFILE_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_profile_job_matches_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_missing_value_profile_by_brute_force(spark, data_root):
    import math

    import pandas as pd

    d = f"{data_root}/odd"
    got = {(r.dataset, r.column): r for r in J.missing_value_profile(spark, d).collect()}
    for name, table in (("train", "subscriber_train"), ("valid", "subscriber_valid")):
        pdf = pd.read_parquet(f"{d}/{table}.parquet")
        for col in pdf.columns:
            r = got[(name, col.lower())]
            s = pdf[col]
            assert r.rows == len(s)
            vals = list(s)
            is_str = s.dtype == object and any(isinstance(v, str) for v in vals)
            floats = [v for v in vals if isinstance(v, float)]
            nulls = sum(1 for v in vals if v is None or (v is pd.NaT) or (isinstance(v, float) and math.isnan(v) and s.dtype == object))
            if s.dtype != object and s.dtype.kind == "f":
                # pandas shows NULL and NaN alike for float columns; together they match
                assert r.nulls + r.nans == int(s.isna().sum())
            elif s.dtype.kind in "iub" or str(s.dtype).startswith(("Int", "boolean")):
                assert r.nulls == int(s.isna().sum())
            if is_str:
                assert r.empty == sum(1 for v in vals if isinstance(v, str) and v.strip() == "")
                assert r.placeholder == sum(1 for v in vals if isinstance(v, str) and v.strip().lower() == "n/a")
                assert r.sentinel == sum(1 for v in vals if isinstance(v, str) and v.strip() == "-987654321")
            del floats, nulls

TYPING_CASES = [
    ("lowercase_columns", J.lowercase_columns, J.LOWERCASE_COLUMNS_SQL),
    ("prepare_dataset", J.prepare_dataset, J.PREPARE_DATASET_SQL),
    ("ignored_columns", J.ignored_columns, J.IGNORED_COLUMNS_SQL),
    ("dictionary_load", J.dictionary_load, J.DICTIONARY_LOAD_SQL),
    ("probe_leakage_check", J.probe_leakage_check, J.PROBE_LEAKAGE_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", TYPING_CASES, ids=[c[0] for c in TYPING_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_typing_job_matches_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_encode_features_match_levels(spark, data_root):
    from probesift.jobs import model as M
    from tests.oracle import duck
    d = f"{data_root}/sf0.01"
    got = M.encode_features(spark, d).collect()
    assert sorted(r.slot for r in got) == list(range(len(got)))
    cats, _ = duck(d, J.CATEGORICAL_LEVEL_PROFILE_SQL.replace("WHERE churn IS NOT NULL", ""))
    want_cat = {(f, lv) for f, lv, *_ in cats}
    nums, _ = duck(d, J.NUMERIC_IMPUTATION_VALUES_SQL)
    want = want_cat | {(f, None) for f, *_ in nums} | {(f, "missing(NA)") for f, m, _ in nums if m > 0}
    assert {(r.feature, r.level) for r in got} == want
    assert all(r.variable == (r.feature if r.level is None else f"{r.feature}.{r.level}") for r in got)
