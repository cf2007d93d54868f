"""The data dictionary: which columns are features and of which kind.

A dictionary has one row per column (``feature``, ``used``, ``type``, optional
``missing``), headers in any case.  An entry is a feature when ``used`` is true
and ``type`` is exactly ``Categorical`` or ``Numerical``; other spellings (``numerical``,
``Numerical `` with a trailing space) are not features.  The dictionary describes
columns, so it is as small as the table is wide, and reading it to the driver
to build projections is bounded by the schema.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probesift.settings import MISSING_CODE, PROBE

log = logging.getLogger(__name__)

CATEGORICAL = "categorical"
NUMERICAL = "numerical"
IGNORED = "ignored"


def _header(df: DataFrame, name: str):
    for c in df.columns:
        if c.lower() == name:
            return F.col(f"`{c}`")
    return None


def _entries(raw: DataFrame) -> DataFrame:
    """Columns ``pos, feature, used, type, missing`` with lowercased names, values as stated."""
    pos = _header(raw, "pos")
    if pos is None:
        pos = F.monotonically_increasing_id() + 1
    missing = _header(raw, "missing")
    return raw.select(
        pos.cast("bigint").alias("pos"),
        F.lower(_header(raw, "feature")).alias("feature"),
        _header(raw, "used").cast("boolean").alias("used"),
        _header(raw, "type").cast("string").alias("type"),
        (missing.cast("double") if missing is not None else F.lit(None).cast("double")).alias("missing"),
    )


def normalize_dictionary(raw: DataFrame) -> DataFrame:
    """Columns ``pos, feature, used, type, missing, role`` with lowercased names.

    ``used`` NULL reads as false; ``type`` and ``missing`` are unchanged.
    """
    out = _entries(raw).withColumn("used", F.coalesce("used", F.lit(False)))
    role = (
        F.when(F.col("used") & (F.col("type") == "Categorical"), CATEGORICAL)
        .when(F.col("used") & (F.col("type") == "Numerical"), NUMERICAL)
        .otherwise(IGNORED)
    )
    return out.withColumn("role", role)


def feature_entries(dictionary: DataFrame) -> DataFrame:
    """Dictionary rows that are model features: ``pos, feature, role``."""
    d = normalize_dictionary(dictionary)
    return d.where(F.col("role") != IGNORED).select("pos", "feature", "role")


@dataclass(frozen=True)
class FeatureRoles:
    """Feature columns of a table, by kind, in dictionary order (lowercased names)."""

    categorical: tuple[str, ...]
    numerical: tuple[str, ...]
    absent: tuple[str, ...] = field(default_factory=tuple)

    @property
    def features(self) -> tuple[str, ...]:
        return self.numerical + self.categorical

    def role(self, name: str) -> str | None:
        if name in self.categorical:
            return CATEGORICAL
        if name in self.numerical:
            return NUMERICAL
        return None

    def with_probe(self) -> "FeatureRoles":
        return FeatureRoles(self.categorical, self.numerical + (PROBE,), self.absent)

    def without(self, removed) -> "FeatureRoles":
        gone = set(removed)
        return FeatureRoles(
            tuple(c for c in self.categorical if c not in gone),
            tuple(c for c in self.numerical if c not in gone),
            self.absent,
        )


def resolve_roles(dictionary: DataFrame, columns: list[str]) -> FeatureRoles:
    """Feature entries present among ``columns`` (compared lowercased).

    Entries for absent columns are skipped with a warning.  Repeated entries
    and columns whose names collide when lowercased raise an error.
    """
    rows = feature_entries(dictionary).orderBy("pos").collect()
    check_columns(columns)
    seen = {}
    for r in rows:
        if r.feature in seen:
            raise ValueError(f"dictionary lists feature {r.feature!r} more than once")
        seen[r.feature] = r.role
    present = {c.lower() for c in columns}
    absent = tuple(f for f in seen if f not in present)
    if absent:
        log.warning("dictionary features absent from the data: %s", ", ".join(absent))
    cat = tuple(f for f, r in seen.items() if r == CATEGORICAL and f in present)
    num = tuple(f for f, r in seen.items() if r == NUMERICAL and f in present)
    return FeatureRoles(cat, num, absent)


def check_columns(columns: list[str]) -> None:
    """Fail when two column names differ only by case."""
    lowered = {}
    for c in columns:
        lowered.setdefault(c.lower(), []).append(c)
    clashes = {k: v for k, v in lowered.items() if len(v) > 1}
    if clashes:
        raise ValueError(f"columns differ only by case: {sorted(clashes.values())}")


def load_dictionary(dictionary: DataFrame, columns: list[str]) -> DataFrame:
    """Dictionary entries with role and presence, validated against ``columns``.

    Fails on repeated lowercased features or case-colliding columns; warns
    about entries absent from the data.
    """
    check_columns(columns)
    d = normalize_dictionary(dictionary)
    repeats = d.groupBy("feature").count().where("count > 1").select("feature").collect()
    if repeats:
        raise ValueError(f"dictionary repeats features: {sorted(r.feature for r in repeats)}")
    present = [c.lower() for c in columns]
    out = d.withColumn("present", F.col("feature").isin(present))
    absent = [r.feature for r in out.where(~F.col("present")).select("feature").collect()]
    if absent:
        log.warning("dictionary entries absent from the data: %s", ", ".join(absent))
    return out.select("pos", "feature", "used", "type", "missing", "role", "present")


def dictionary_roles(dictionary: DataFrame) -> DataFrame:
    """Feature entries with their role, whether or not the data has the column."""
    return feature_entries(dictionary)


def dictionary_coverage(dictionary: DataFrame, columns: list[str]) -> DataFrame:
    """One row per name in the dictionary or the table: where it appears and its role."""
    spark = dictionary.sparkSession
    d = normalize_dictionary(dictionary).select(
        "feature", F.lit(True).alias("in_dictionary"), "role"
    )
    cols = spark.createDataFrame([(c.lower(),) for c in columns], "feature string").select(
        "feature", F.lit(True).alias("in_data")
    )
    return (
        d.join(cols, "feature", "full_outer")
        .select(
            F.col("feature").alias("name"),
            F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary"),
            F.coalesce("in_data", F.lit(False)).alias("in_data"),
            "role",
        )
    )


def register_probe(dictionary: DataFrame) -> DataFrame:
    """A copy of the dictionary with the probe appended as a used numerical entry."""
    base = _entries(dictionary)
    if base.where(F.col("feature") == PROBE).limit(1).count():
        raise ValueError(f"dictionary already has {PROBE!r}")
    probe = base.agg((F.max("pos") + 1).alias("pos")).select(
        F.coalesce("pos", F.lit(1)).cast("bigint").alias("pos"),
        F.lit(PROBE).alias("feature"),
        F.lit(True).alias("used"),
        F.lit("Numerical").alias("type"),
        F.lit(MISSING_CODE).alias("missing"),
    )
    return base.unionByName(probe)
