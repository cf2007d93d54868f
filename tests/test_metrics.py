import itertools

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from probesift.operators import metrics as M

# small score/label table with ties, built for the test
TIES = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.4, 0), (0.2, 1), (0.1, 0)]


def _metrics(spark, rows, buckets=M.DEFAULT_BUCKETS):
    df = spark.createDataFrame([("k", s, y) for s, y in rows], "g string, score double, y int")
    return M.binary_metrics(df, ["g"], F.col("score"), F.col("y"), buckets).first()


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_ties_give_exact_values(spark):
    r = _metrics(spark, TIES)
    assert abs(r.auc - 0.71875) < 1e-12
    assert abs(r.pr_auc - 0.769345) < 1e-6
    assert r.rows_used == 8


def test_bucketing_does_not_change_the_result(spark):
    for b in (1, 2, 3, 50):
        r = _metrics(spark, TIES, buckets=b)
        assert abs(r.auc - 0.71875) < 1e-12 and abs(r.pr_auc - 0.769345) < 1e-6


def test_one_class_gives_null(spark):
    r = _metrics(spark, [(0.3, 1), (0.5, 1)])
    assert r.auc is None and r.pr_auc is None


def test_null_scores_and_labels_are_left_out(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", 0.5, None)] + [("k", s, y) for s, y in TIES],
                               "g string, score double, y int")
    r = M.binary_metrics(df, ["g"], F.col("score"), F.col("y")).first()
    assert r.rows_used == 8 and abs(r.auc - 0.71875) < 1e-12


rows_strategy = st.lists(st.tuples(st.integers(0, 6).map(lambda x: x / 4), st.integers(0, 1)),
                         min_size=2, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_auc_equals_pair_counting(spark, rows):
    r = _metrics(spark, rows, buckets=3)
    want = brute_auc(rows)
    if want is None:
        assert r.auc is None
    else:
        assert abs(r.auc - want) < 1e-9
        # a strictly increasing transform of the score changes nothing
        t = _metrics(spark, [(s ** 3 + 2, y) for s, y in rows], buckets=5)
        assert abs(t.auc - want) < 1e-9 and abs(t.pr_auc - r.pr_auc) < 1e-9


def test_approx_auc_is_within_its_bound(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.random(), int(rnd.random() < 0.3)) for _ in range(3000)]
    df = spark.createDataFrame([("k", s, y) for s, y in rows], "g string, score double, y int")
    a = M.approx_roc_auc(df, ["g"], F.col("score"), F.col("y")).first()
    assert abs(a.auc - brute_auc(rows)) <= max(a.max_error, 1e-12) + 1e-12
    assert abs(a.auc - brute_auc(rows)) < 0.002
