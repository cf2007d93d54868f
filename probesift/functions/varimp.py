"""Expressions over a model's importance list (``array<struct<variable, relative_importance, ...>>``).

A list is ordered by relative importance descending, the probe after other
variables of equal importance, then by variable name.  Variables ordered
strictly after the probe are its *below-probe* variables; each removal policy
turns them into feature names.  All of these work row by row on the array, so
they need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from probesift.settings import PROBE


def ordered(varimp: Column) -> Column:
    """The list sorted by importance desc, probe last among ties, then name."""
    keyed = F.transform(
        varimp,
        lambda x: F.struct(
            (-F.coalesce(x["relative_importance"], F.lit(float("-inf")))).alias("k1"),
            (x["variable"] == F.lit(PROBE)).alias("k2"),
            x["variable"].alias("k3"),
            x.alias("e"),
        ),
    )
    return F.transform(F.sort_array(keyed), lambda x: x["e"])


def names(varimp: Column) -> Column:
    return F.transform(varimp, lambda x: x["variable"])


def probe_position(ordered_varimp: Column) -> Column:
    """1-based place of the probe in an ordered list, 0 when absent."""
    return F.array_position(names(ordered_varimp), PROBE)


def below_probe(ordered_varimp: Column) -> Column:
    """Elements ordered strictly after the probe; empty when the probe is absent."""
    pos = probe_position(ordered_varimp)
    n = F.size(ordered_varimp)
    return F.when(pos > 0, F.slice(ordered_varimp, pos + 1, n - pos)).otherwise(
        F.slice(ordered_varimp, 1, 0)
    )


def any_level(ordered_varimp: Column) -> Column:
    """Features of below-probe variables: one weak level removes the whole categorical."""
    return F.array_distinct(
        F.transform(below_probe(ordered_varimp), lambda x: F.substring_index(x["variable"], ".", 1))
    )


def plain_only(ordered_varimp: Column) -> Column:
    """Below-probe variables without a '.', so encoded levels never cause a removal."""
    return F.array_distinct(
        F.transform(
            F.filter(below_probe(ordered_varimp), lambda x: ~x["variable"].contains(".")),
            lambda x: x["variable"],
        )
    )


def feature_gains(varimp: Column) -> Column:
    """``array<struct<feature, gain, levels>>``: summed importance per feature."""
    feats = F.array_distinct(F.transform(varimp, lambda x: F.substring_index(x["variable"], ".", 1)))

    def one(f):
        members = F.filter(varimp, lambda x: F.substring_index(x["variable"], ".", 1) == f)
        gain = F.aggregate(members, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["relative_importance"], F.lit(0.0)))
        return F.struct(f.alias("feature"), gain.alias("gain"), F.size(members).alias("levels"))

    return F.transform(feats, one)


def summed(varimp: Column) -> Column:
    """Features whose summed importance is strictly below the probe's; empty without a probe."""
    gains = feature_gains(varimp)
    probe_gain = F.filter(gains, lambda g: g["feature"] == F.lit(PROBE))
    has_probe = F.size(probe_gain) > 0
    pg = F.try_element_at(probe_gain, F.lit(1))["gain"]
    return F.when(
        has_probe,
        F.transform(F.filter(gains, lambda g: g["gain"] < pg), lambda g: g["feature"]),
    ).otherwise(F.array().cast("array<string>"))


def total(varimp: Column) -> Column:
    return F.aggregate(varimp, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["relative_importance"], F.lit(0.0)))


def largest(varimp: Column) -> Column:
    return F.array_max(F.transform(varimp, lambda x: x["relative_importance"]))
