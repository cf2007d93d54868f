import pytest
from pyspark.sql import functions as F

from probesift.functions.hashing import keyed_hash
from probesift.operators import dictionary as D
from probesift.operators import prepare as P

# a made-up dictionary with the dirty entries a real one can carry
DICT = [(1, "ID", False, "Numerical", None), (2, "Age", True, "Numerical", -987654321.0),
        (3, "Zip", True, "Categorical", None), (4, "Plan", True, "Categorical", None),
        (5, "Spend", True, "Numerical", -987654321.0), (6, "Vip", True, "numerical", None),
        (7, "Signup", False, "Categorical", None), (8, "Tier", True, "Categorical", None),
        (9, "Ghost", True, "Numerical", None), (10, "CHURN", None, "Numerical", None)]
DICT_SCHEMA = "pos bigint, FEATURE string, USED boolean, TYPE string, MISSING double"
ROWS = [(1, 34, "08001", "basic", "10.5", True, "1", 0), (2, None, "28004", "pro", "n/a", False, "2.5", 1),
        (3, 51, "41001", None, "-987654321", True, "1", 0), (4, 27, "08001", "pro.max", " 7 ", False, "", 1)]
ROW_SCHEMA = "ID bigint, Age int, Zip string, Plan string, Spend string, Vip boolean, Tier string, CHURN int"


def test_roles_and_casts(spark):
    d = spark.createDataFrame(DICT, DICT_SCHEMA)
    df = spark.createDataFrame(ROWS, ROW_SCHEMA)
    roles = D.resolve_roles(d, df.columns)
    assert roles.categorical == ("zip", "plan", "tier")
    assert roles.numerical == ("age", "spend")
    assert P.ignored_columns(df.columns, roles) == ["id", "vip", "churn"]
    out = P.prepare_dataset(df, roles).orderBy("id").collect()
    assert [r.spend for r in out] == [10.5, None, -987654321.0, 7.0]
    assert out[0].zip == "08001" and out[3].tier == ""
    assert dict(P.prepare_dataset(df, roles).dtypes)["age"] == "double"


def test_uncastable_numerical_fails_naming_it(spark):
    d = spark.createDataFrame([(1, "when", True, "Numerical", None)], DICT_SCHEMA)
    df = spark.createDataFrame([(1, "2024-01-01")], "id int, when string").withColumn("when", F.to_date("when"))
    with pytest.raises(TypeError, match="when"):
        P.prepare_dataset(df, D.resolve_roles(d, df.columns))


def test_case_collisions_and_repeats_fail(spark):
    d = spark.createDataFrame(DICT + [(11, "age", True, "Numerical", None)], DICT_SCHEMA)
    with pytest.raises(ValueError, match="age"):
        D.resolve_roles(d, ["Age"])
    with pytest.raises(ValueError):
        D.check_columns(["Age", "AGE"])


def test_label_mapping_requires_two_classes(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, None)], "id int, churn int")
    with pytest.raises(ValueError):
        P.label_mapping(df, "CHURN")
    two = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "id int, Churn int")
    m = P.label_mapping(two, "churn")
    assert (m.negative, m.positive) == (0, 1)
    assert P.encode_label(two, "churn", m).count() == 2
    bad = spark.createDataFrame([(1, 7)], "id int, churn int")
    with pytest.raises(ValueError):
        P.encode_label(bad, "churn", m)


def test_keyed_hash_is_portable(spark):
    assert spark.range(1).select(keyed_hash("probe", F.lit(1))).first()[0] == 4176278009


def test_probe_is_keyed_and_unique(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "LineID bigint")
    vals = [r.random_variable for r in P.add_probe(df, "lineid").collect()]
    assert vals[0] == vals[1] and 0 <= min(vals) and max(vals) < 1
    with pytest.raises(ValueError):
        P.add_probe(P.add_probe(df, "lineid"), "lineid")


def test_probe_modes_are_stable_once_added(spark):
    df = spark.range(50).withColumnRenamed("id", "LineID")
    for mode in ("random", "row_id"):
        p = P.add_probe(df, "lineid", mode=mode)
        a = sorted(r.random_variable for r in p.collect())
        b = sorted(r.random_variable for r in p.collect())
        assert a == b and len(set(a)) == 50
    with pytest.raises(ValueError):
        P.add_probe(df, "lineid", mode="other")


def test_unkeyed_sample_is_a_bernoulli_sample(spark):
    df = spark.range(2000)
    n = P.sample_rows(df, None, 0.1).count()
    assert 100 < n < 300
