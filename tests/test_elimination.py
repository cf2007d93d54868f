"""Loop mechanics of probe elimination, with short tree ensembles to keep fits quick."""

import pytest
from probesift.operators.dictionary import resolve_roles
from probesift.settings import LearnerSettings

QUICK = LearnerSettings(trees=8)


def test_unseen_levels_encode_as_no_level(spark):
    from probesift.operators.dictionary import FeatureRoles
    from probesift.operators.encoding import apply_encoding, fit_encoding
    from pyspark.ml.functions import vector_to_array
    tr = spark.createDataFrame([("a", 1.0), ("", 2.0), (None, None)], "c string, x double")
    va = spark.createDataFrame([("zz", 1.0), ("a", float("nan"))], "c string, x double")
    roles = FeatureRoles(("c",), ("x",))
    enc, ix, oh = fit_encoding(tr, roles)
    assert enc.levels["c"] == ["", "a", "missing(NA)"]
    assert enc.variables(roles) == [("x", None), ("x", "missing(NA)"), ("c", ""), ("c", "a"), ("c", "missing(NA)")]
    out = apply_encoding(va, enc, ix, oh, []).select(vector_to_array("__vec__c").alias("v"), "__num__x", "__na__x").collect()
    assert out[0].v == [0.0, 0.0, 0.0] and out[1].v == [0.0, 1.0, 0.0]
    assert out[1]["__num__x"] == 1.5 and out[1]["__na__x"] == 1.0


def test_too_many_levels_fail_by_name(spark):
    from probesift.operators.dictionary import FeatureRoles
    from probesift.operators.encoding import fit_encoding
    df = spark.range(500).selectExpr("cast(id as string) AS wide", "cast(id % 3 as string) AS narrow")
    with pytest.raises(ValueError, match="wide"):
        fit_encoding(df, FeatureRoles(("wide", "narrow"), ()), max_levels=100)
