"""Rules that hold for repeated names, absent values and any machine."""

import inspect

import pytest

from probesift.operators.dictionary import register_probe
from probesift.operators.profile import approx_level_cardinality, level_limit_guard, level_spelling_variants


def test_register_probe_keeps_repeated_and_null_names(spark):
    entries = spark.createDataFrame(
        [(1, "A", True, "Numerical", None), (2, "a", None, "Numerical", None), (3, None, True, "Numerical", None)],
        "pos long, FEATURE string, USED boolean, TYPE string, MISSING double")
    got = sorted((r.pos, r.feature, r.used) for r in register_probe(entries).collect())
    assert got == [(1, "a", True), (2, "a", None), (3, None, True), (4, "random_variable", True)]


def test_level_counts_cover_every_feature_and_fail_by_default(spark):
    rows = spark.createDataFrame([("x", None), ("y", None), ("y ", None)], "level string, absent string")
    assert {r.feature: r.approx_levels for r in approx_level_cardinality(rows, ["level", "absent"]).collect()} == {"level": 3, "absent": 0}
    assert [r.canonical for r in level_spelling_variants(rows, ["level"]).collect()] == ["y"]
    with pytest.raises(ValueError, match="level"):
        level_limit_guard(rows, ["level"], 2)
