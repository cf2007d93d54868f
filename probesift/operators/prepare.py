"""Typing, labelling, sampling and the probe column.

Each step is one projection or filter, so Catalyst merges them into the scan's
stage and prunes unused columns from the Parquet read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probesift.functions.casts import to_double, to_text
from probesift.functions.hashing import keyed_uniform
from probesift.functions.names import quote
from probesift.operators.dictionary import FeatureRoles, check_columns
from probesift.settings import PROBE


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Every column renamed to lower case; types and values unchanged."""
    check_columns(df.columns)
    return df.toDF(*[c.lower() for c in df.columns])


def cast_categorical(df: DataFrame, roles: FeatureRoles, key: str = "lineid") -> DataFrame:
    """The key and each categorical feature column as text."""
    low = lowercase_columns(df)
    types = {f.name: f.dataType for f in low.schema.fields}
    return low.select(
        F.col(key),
        *[to_text(F.col(quote(c)), types[c], c).alias(c) for c in roles.categorical],
    )


def cast_numerical(df: DataFrame, roles: FeatureRoles, key: str = "lineid") -> DataFrame:
    """The key and each numerical feature column as double."""
    low = lowercase_columns(df)
    types = {f.name: f.dataType for f in low.schema.fields}
    return low.select(
        F.col(key),
        *[to_double(F.col(quote(c)), types[c], c).alias(c) for c in roles.numerical],
    )


def prepare_dataset(df: DataFrame, roles: FeatureRoles) -> DataFrame:
    """All columns lowercased, categoricals as text, numericals as double, others as they are.

    Raises ``TypeError`` naming any feature column whose type cannot take its role.
    """
    low = lowercase_columns(df)
    out = []
    for f in low.schema.fields:
        c = F.col(quote(f.name))
        if f.name in roles.categorical:
            out.append(to_text(c, f.dataType, f.name).alias(f.name))
        elif f.name in roles.numerical:
            out.append(to_double(c, f.dataType, f.name).alias(f.name))
        else:
            out.append(c)
    return low.select(*out)


def ignored_columns(columns: list[str], roles: FeatureRoles) -> list[str]:
    """Table columns (lowercased) that are not features, in table order."""
    feats = set(roles.features)
    return [c.lower() for c in columns if c.lower() not in feats]


@dataclass(frozen=True)
class LabelMapping:
    """The two training target values; ``positive`` becomes label 1.0."""

    negative: object
    positive: object

    def label(self, target: Column) -> Column:
        return (F.when(target == F.lit(self.positive), 1.0)
                .when(target == F.lit(self.negative), 0.0))


def find_column(columns: list[str], name: str) -> str:
    """The column matching ``name`` case-insensitively."""
    hits = [c for c in columns if c.lower() == name.lower()]
    if not hits:
        raise ValueError(f"no column named {name!r}")
    return hits[0]


def label_mapping(train: DataFrame, target: str, positive=None) -> LabelMapping:
    """Read the distinct training targets; exactly two are required.

    The greater value is positive unless ``positive`` names one.
    """
    col = find_column(train.columns, target)
    values = [r[0] for r in train.select(quote(col)).where(F.col(quote(col)).isNotNull())
              .distinct().limit(3).collect()]
    if len(values) != 2:
        raise ValueError(f"target {target!r} must have exactly two training values, found {sorted(values)}")
    values.sort()
    if positive is None:
        return LabelMapping(values[0], values[1])
    if positive not in values:
        raise ValueError(f"positive class {positive!r} is not a training target value")
    neg = values[0] if values[1] == positive else values[1]
    return LabelMapping(neg, positive)


def encode_label(df: DataFrame, target: str, mapping: LabelMapping,
                 label_col: str = "label", check: bool = True) -> DataFrame:
    """Rows with a target, plus ``label`` (0.0/1.0) from the shared mapping.

    With ``check``, a target value outside the mapping fails the job.
    """
    col = find_column(df.columns, target)
    t = F.col(quote(col))
    kept = df.where(t.isNotNull())
    if check:
        bad = kept.where(~t.isin(mapping.negative, mapping.positive)).select(quote(col)).limit(1).collect()
        if bad:
            raise ValueError(f"target value {bad[0][0]!r} is not one of the training classes")
    return kept.withColumn(label_col, mapping.label(t))


def add_probe(df: DataFrame, key: str, salt: str = "probe", mode: str = "keyed", seed: int = 42) -> DataFrame:
    """Add the probe column ``random_variable``.

    ``mode='keyed'`` (default) is ``u(salt, key)``: a hash of the row key, so it
    carries no label signal, is the same for repeated rows and does not depend
    on partitioning.  ``'random'`` draws ``rand(seed)`` and ``'row_id'`` numbers
    the rows; both depend on how rows are laid out, so the result is
    checkpointed once and every later read sees the same values.  A row number
    follows the input order and can leak the label when rows are sorted by it.
    """
    if any(c.lower() == PROBE for c in df.columns):
        raise ValueError(f"a column named {PROBE!r} already exists")
    if mode == "keyed":
        k = F.col(quote(find_column(df.columns, key)))
        return df.withColumn(PROBE, keyed_uniform(salt, k))
    if mode == "random":
        out = df.withColumn(PROBE, F.rand(seed))
    elif mode == "row_id":
        out = df.withColumn(PROBE, F.monotonically_increasing_id().cast("double"))
    else:
        raise ValueError(f"unknown probe mode {mode!r}")
    from probesift.operators.metrics import materialize
    return materialize(out)


def sample_rows(df: DataFrame, key: str | None, fraction: float = 0.1, salt: str = "sample",
                seed: int = 1234) -> DataFrame:
    """Keyed Bernoulli sample: a row is kept when ``u(salt, key) < fraction``.

    Rows sharing a key share one decision; the decision never depends on other
    rows, partitioning or reruns.  The filter runs inside the scan stage.
    Without a key the sample is Spark's seeded Bernoulli sample, which depends
    on partitioning, so save it (``cached_sample``) before reusing it.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    k = F.col(quote(find_column(df.columns, key)))
    return df.where(keyed_uniform(salt, k) < F.lit(float(fraction)))
