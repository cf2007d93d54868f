"""Association and drift of features against brute-force versions."""

import datetime
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from probesift.operators.association import feature_drift, feature_redundancy
from probesift.operators.dictionary import FeatureRoles

ROLES = FeatureRoles(("a", "b", "same"), ("x", "y", "flat"))
NAN = float("nan")


@pytest.fixture(scope="module")
def table(spark):
    draw = np.random.default_rng(8)
    rows = []
    for i in range(600):
        x = round(float(draw.normal()), 1)
        a = "low" if x < 0 else "high" if x < 1 else None
        b = str(draw.choice(["", "k", "l"])) if i % 3 else (a or "k")
        y = [None, NAN, x * 2 + 1, float(draw.normal())][int(draw.choice(4, p=[0.1, 0.1, 0.4, 0.4]))]
        rows.append((datetime.date(2025, 1 + i % 3, 1), a, b, "one", x, y, 7.0))
    return spark.createDataFrame([*rows, rows[0]], "month date, a string, b string, same string, x double, y double, flat double")


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def association(p, q, numeric_p, numeric_q):
    n = len(p)
    if len(set(p)) < 2 or len(set(q)) < 2:
        return None
    if numeric_p and numeric_q:
        return abs(np.corrcoef(p, q)[0, 1])
    if numeric_p or numeric_q:
        levels, values = (q, np.array(p)) if numeric_p else (p, np.array(q))
        groups = [values[[x == g for x in levels]] for g in set(levels)]
        within, total = sum(((g - g.mean()) ** 2).sum() for g in groups), ((values - values.mean()) ** 2).sum()
        return math.sqrt(max(0, 1 - (within / (n - len(groups))) / (total / (n - 1))))
    cells, rows, columns = Counter(zip(p, q)), Counter(p), Counter(q)
    chi = sum((cells[i, j] - rows[i] * columns[j] / n) ** 2 / (rows[i] * columns[j] / n) for i in rows for j in columns)
    r, c = len(rows), len(columns)
    return math.sqrt(max(0, chi / n - (r - 1) * (c - 1) / (n - 1)) / (min(r - (r - 1) ** 2 / (n - 1), c - (c - 1) ** 2 / (n - 1)) - 1))


def test_redundancy_matches_brute_force(table):
    data = table.collect()
    got = {(r.feature_a, r.feature_b): r for r in feature_redundancy(table, ROLES).collect()}
    pairs = {tuple(sorted(p)) for p in combinations(ROLES.features, 2)}
    assert set(got) == pairs
    for a, b in pairs:
        both = [(r[a], r[b]) for r in data if not missing(r[a]) and not missing(r[b])]
        want = association(*map(list, zip(*both)), a in ROLES.numerical, b in ROLES.numerical)
        assert got[a, b].rows_used == len(both)
        assert got[a, b].association == (want if want is None else pytest.approx(want, abs=1e-9)), (a, b)


def test_redundancy_without_common_rows(spark):
    rows = spark.createDataFrame([("p", None, 1.0), (None, "q", None)], "a string, b string, x double")
    got = feature_redundancy(rows, FeatureRoles(("a", "b"), ("x",))).collect()
    assert len(got) == 3 and all(r.association is None for r in got) and sorted(r.rows_used for r in got) == [0, 0, 1]


def test_drift_matches_brute_force(spark, table):
    later = table.where("x > -0.5 or month = date'2025-02-01'").selectExpr("month", "a", "nullif(b, 'k') AS b", "same", "x + 0.3 AS x", "y", "CAST(NULL AS DOUBLE) AS flat")
    old, new = table.collect(), defaultdict(list)
    for r in later.collect():
        new[r.month].append(r)
    got = {(r.feature, r.month): r for r in feature_drift(table, later, ROLES, "month").collect()}
    assert set(got) == {(f, m) for f in ROLES.features for m in new}
    for (f, m), r in got.items():
        p, q = [x[f] for x in old if not missing(x[f])], [x[f] for x in new[m] if not missing(x[f])]
        assert r.rows == len(new[m]) and r.missing_share == pytest.approx(1 - len(q) / len(new[m])) and r.train_missing_share == pytest.approx(1 - len(p) / len(old))
        if not q:
            assert r.drift is None
        elif f in ROLES.numerical:
            gap = max(abs(sum(x <= v for x in p) / len(p) - sum(x <= v for x in q) / len(q)) for v in {*p, *q})
            assert r.drift == pytest.approx(gap, abs=1e-9), (f, m)
        else:
            cp, cq = Counter(p), Counter(q)
            assert r.drift == pytest.approx(sum(abs(cp[v] / len(p) - cq[v] / len(q)) for v in {*p, *q}) / 2, abs=1e-9), (f, m)


def test_drift_ignores_monotone_transforms(table):
    later = table.where("x > 0")
    grown = lambda t: t.selectExpr("month", "exp(x) AS x")
    roles = FeatureRoles((), ("x",))
    plain = {r.month: r.drift for r in feature_drift(table, later, roles, "month").collect()}
    assert plain == {r.month: pytest.approx(r.drift) for r in feature_drift(grown(table), grown(later), roles, "month").collect()}
