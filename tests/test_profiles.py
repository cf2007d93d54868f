"""Approximate profiles against exact answers, and the encoded matrix against a brute-force encoder."""

import math

import pandas as pd

from probesift.jobs import data as J
from probesift.jobs import model as M
from tests.oracle import duck

NUMERICAL = ["age", "tenuremonths", "monthlyfee", "datagb", "voicemin", "roamingeur", "droppedcalls",
             "supporttickets", "spend", "latepayments"]
CATEGORICAL = ["zip", "plan_type", "plan", "tier", "channel", "device", "region", "nationcode", "payment",
               "contractmonths"]


def _typed(d, table):
    sql = J.PREPARE_DATASET_SQL.split(" UNION ALL ")[0 if table == "train" else 1]
    rows, cols = duck(d, sql)
    return pd.DataFrame(rows, columns=cols)


def test_quantiles_are_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    t = _typed(d, "train")
    for r in J.approx_feature_quantiles(spark, d).collect():
        vals = sorted(v for v in t[r.feature] if v is not None and not math.isnan(v))
        n = len(vals)
        lo = sum(1 for v in vals if v < r.value) + 1
        hi = sum(1 for v in vals if v <= r.value)
        target = r.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.feature, r.q)


def test_level_cardinality_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    t = _typed(d, "train")
    for r in J.approx_level_cardinality(spark, d).collect():
        exact = t[r.feature].dropna().nunique()
        if exact < 100:
            assert r.approx_levels == exact
        else:
            assert abs(r.approx_levels - exact) <= 0.05 * exact


def test_encoded_matrix_by_brute_force(spark, data_root):
    d = f"{data_root}/sf0.001"
    tr, va = _typed(d, "train"), _typed(d, "valid")
    fills, ind = {}, set()
    for f in NUMERICAL:
        s = pd.to_numeric(tr[f], errors="coerce")
        ok = s.dropna()
        fills[f] = float(ok.mean()) if len(ok) else 0.0
        if s.isna().any():
            ind.add(f)
    levels = {f: set(tr[f].map(lambda v: "missing(NA)" if v is None else v)) for f in CATEGORICAL}
    want = []
    for name, df in (("train", tr), ("valid", va)):
        for _, row in df.iterrows():
            for f in NUMERICAL:
                v = row[f]
                miss = v is None or (isinstance(v, float) and math.isnan(v))
                val = fills[f] if miss else float(v)
                if val != 0:
                    want.append((name, row["lineid"], f, round(val, 6)))
                if f in ind and miss:
                    want.append((name, row["lineid"], f"{f}.missing(NA)", 1.0))
            for f in CATEGORICAL:
                lv = "missing(NA)" if row[f] is None else row[f]
                if lv in levels[f]:
                    want.append((name, row["lineid"], f"{f}.{lv}", 1.0))
    got = [(r.dataset, r.lineid, r.variable, round(r.value, 6)) for r in M.encoded_matrix(spark, d).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
