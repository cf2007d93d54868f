"""Models that are grown together: the same as alone, merged or not, and after a save."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from probesift.operators.dictionary import FeatureRoles
from probesift.operators.metrics import binary_metrics
from probesift.plans import together as TG
from probesift.settings import PROBE, LearnerSettings

QUICK = LearnerSettings(trees=12)
ROLES = FeatureRoles(("plan", "c.d"), ("fee", "age", PROBE))


@pytest.fixture(scope="module")
def halves(spark):
    """Made-up subscribers: fee and plan drive the label, age has gaps, and the rest is noise."""
    draw = np.random.default_rng(3)
    rows = []
    for key in range(6000):
        fee, age, plan, other, probe, noise = map(float, draw.random(6))
        rows.append((key, fee, age if key % 9 else None, probe, "pro" if plan < 0.3 else "basic" if plan < 0.9 else None,
                     "x.y" if other < 0.5 else "z", float(fee + 0.4 * (plan < 0.3) + noise / 2 > 1)))
    frame = spark.createDataFrame(rows, f"key long, fee double, age double, {PROBE} double, plan string, `c.d` string, label double")
    return frame.where("key < 4000"), frame.where("key >= 4000")


@pytest.fixture(scope="module")
def binned(halves):
    return TG.bin_datasets(*halves, ROLES, "key")


def test_merging_sums_finds_the_same_trees(halves, binned, monkeypatch):
    monkeypatch.setattr(TG, "CELLS", 15_000)
    spread_out = TG.bin_datasets(*halves, ROLES, "key")
    assert binned.partitions == 1 and spread_out.partitions > 2
    few = LearnerSettings(trees=3)
    wanted = [TG.Wanted(binned.places(f)) for f in (["fee"], ["fee", "plan", "age"], ROLES.features)]
    a, b = TG.grow_together(binned, wanted, few), TG.grow_together(spread_out, wanted, few)
    assert (a.trees.variable == b.trees.variable).all() and (a.trees.cut == b.trees.cut).all()
    assert np.allclose(a.trees.value, b.trees.value) and (a.trees.variable >= 0).any()
    names = {TG.TRAIN: "train", TG.VALID: "valid"}
    qa, qb = TG.quality(a, names), TG.quality(b, names)
    assert all(qa[m][k] == pytest.approx(qb[m][k], abs=1e-9) for m in qa for k in qa[m])


@pytest.mark.parametrize("merged", [TG.MERGED, 1000])
def test_merging_takes_one_spark_job_a_tree_level(spark, halves, binned, monkeypatch, merged):
    monkeypatch.setattr(TG, "CELLS", 15_000)
    monkeypatch.setattr(TG, "MERGED", merged)
    monkeypatch.setattr(TG, "RESTART", 2)
    spread_out = TG.bin_datasets(*halves, ROLES, "key")
    few, wanted, group = LearnerSettings(trees=5), [TG.Wanted(binned.places(ROLES.features))], f"merging {merged}"
    spark.sparkContext.setJobGroup(group, group)
    grown = TG.grow_together(spread_out, wanted, few)
    spark.sparkContext.setJobGroup("other", "other")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) <= 5 * few.max_depth + 2
    quality = TG.quality(grown, {TG.TRAIN: "train", TG.VALID: "valid"})[0]
    assert quality == pytest.approx(TG.quality(TG.grow_together(binned, wanted, few), {TG.TRAIN: "train", TG.VALID: "valid"})[0], abs=1e-9)


def test_rows_of_several_partitions_take_fewer_jobs_than_tree_levels(spark, halves, binned, monkeypatch):
    few, wanted = LearnerSettings(trees=5), [TG.Wanted(binned.places(ROLES.features)), TG.Wanted(binned.places(["plan", "age"]))]
    monkeypatch.setattr(TG, "PART", 15_000)
    dealt = TG.bin_datasets(*halves, ROLES, "key")
    assert dealt.partitions > 2
    spark.sparkContext.setJobGroup("dealt", "dealt")
    grown = TG.grow_together(dealt, wanted, few)
    spark.sparkContext.setJobGroup("other", "other")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("dealt")) < 5 * few.max_depth
    monkeypatch.setattr(TG, "CELLS", 15_000)
    merged = TG.grow_together(TG.bin_datasets(*halves, ROLES, "key"), wanted, few)
    for other in (TG.grow_together(binned, wanted, few), merged):
        assert all((getattr(grown.trees, x) == getattr(other.trees, x)).all() for x in ("variable", "cut", "gain", "value"))


def test_variables_are_summed_together_and_apart_alike():
    draw = np.random.default_rng(5)
    variables = [TG.Variable("fee", "value", tuple(range(9))), TG.Variable("fee", "missing"), TG.Variable("plan", "level", levels=("a", "b", "c")), TG.Variable("age", "value", (1.0,))]
    block = {"hash": np.arange(20_000, dtype=np.uint64), "bins": {i: draw.integers(0, v.bins, 20_000).astype(np.uint8) for i, v in enumerate(variables)}}
    grower = TG.Grower(variables, [TG.Wanted((0, 1, 2, 3)), TG.Wanted((0, 1, 2))], QUICK)
    columns = grower.combine(block)
    assert sorted(map(sorted, columns)) == [[0, 1, 2], [3]]
    rows, node = np.flatnonzero(draw.random(20_000) < 0.7), draw.integers(0, 2, 20_000)
    slopes = draw.integers(-9, 9, len(rows)) + 1j * draw.integers(0, 9, len(rows))
    for v, sums in grower.add_up(columns, rows, slopes, node[: len(rows)], 2):
        for n, b in np.ndindex(sums.shape):
            assert sums[n, b] == slopes[(node[: len(rows)] == n) & (block["bins"][v][rows] == b)].sum()


def test_a_model_does_not_depend_on_its_neighbours(binned):
    alone = binned.fit(FeatureRoles((), ("fee",)), QUICK)
    together = TG.fit_sets(binned, [list(ROLES.features), ["fee"], ["plan"]], QUICK)[1]
    assert alone.metrics == together.metrics and alone.importance == together.importance


def test_saved_model_scores_raw_rows_as_before(spark, halves, binned, tmp_path):
    fitted = binned.fit(ROLES, QUICK)
    fitted.model.save(spark, f"{tmp_path}/model")
    scores = TG.TreeModel.load(spark, f"{tmp_path}/model").score(halves[1], ["key", "label"])
    assert scores.columns == ["key", "label", "score"] and scores.count() == 2000
    auc = binary_metrics(scores.withColumn("k", F.lit(1)), ["k"], F.col("score"), F.col("label")).first().auc
    assert auc == pytest.approx(fitted.metrics["auc_valid"], abs=1e-12)


def test_unknown_levels_and_all_missing_columns(spark):
    train = spark.createDataFrame([(i, "a" if i % 2 else "b", None, float(i % 2)) for i in range(80)], "key int, c string, n double, label double")
    later = spark.createDataFrame([(1, "new", 5.0, 1.0), (2, None, None, 0.0)], train.schema)
    fitted = TG.bin_datasets(train, later, FeatureRoles(("c",), ("n",)), "key").fit(FeatureRoles(("c",), ("n",)), QUICK)
    assert fitted.metrics["auc_train"] == 1.0 and fitted.metrics["auc_valid"] == 0.5


def test_only_rows_that_a_model_learns_from_are_summed(monkeypatch):
    draw = np.random.default_rng(5)
    edges = tuple(np.arange(0.5, 9))
    rows = {"hash": draw.integers(0, 2**63, 3000).astype(np.uint64), "group": np.arange(3000, dtype=np.int32) % 3}
    bins = draw.integers(0, 9, 3000).astype(np.uint8)
    seen, slopes = [], TG.Grower.slopes
    monkeypatch.setattr(TG.Grower, "slopes", lambda self, label, margin: seen.append(len(label)) or slopes(self, label, margin))
    block = rows | {"label": (bins > 4).astype(np.int8), "bins": {0: bins}}
    trees = TG.Grower([TG.Variable("fee", "value", edges)], [TG.Wanted((0,), (1,))], QUICK).grow(block)
    assert sum(seen) == 1000 * QUICK.trees and (trees.variable[0, :, 0] == 0).all() and trees.cut[0, 0, 0] == 4
    assert (block["group"][:1000] == 1).all() and ((block["margin"][0] > 0) == (block["label"] > 0)).all()
