"""Encoding features into model variables.

A numerical feature ``f`` becomes variable ``f`` (gaps filled with its training
mean) and, when training has NULL or NaN values, an indicator ``f.missing(NA)``.
A categorical feature becomes one 0/1 variable ``f.level`` per distinct
training value; NULL is its own level ``missing(NA)`` and values seen only in
validation set no level.  Indexing uses Spark ML's ``StringIndexer`` (one
distributed pass over all categoricals) and ``OneHotEncoder`` (sparse vectors).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probesift.functions.names import quote
from probesift.operators.dictionary import FeatureRoles
from probesift.operators.profile import long_values, numeric_imputation_values
from probesift.settings import MISSING_LEVEL


def _plain(f: str) -> str:
    """``f`` without the characters that Spark ML would read as a path; distinct names stay distinct."""
    return f.replace("~", "~0").replace(".", "~1").replace("`", "~2")


def _num_col(f: str) -> str:
    return f"__num__{_plain(f)}"


def _ind_col(f: str) -> str:
    return f"__na__{_plain(f)}"


def _txt_col(f: str) -> str:
    return f"__txt__{_plain(f)}"


def _idx_col(f: str) -> str:
    return f"__idx__{_plain(f)}"


def _vec_col(f: str) -> str:
    return f"__vec__{_plain(f)}"


#: Groups that rows are spread over when their levels are looked up.
SPREAD = 32


@dataclass
class Encoding:
    """What the encoder learned from training data; all of it is feature-sized."""

    roles: FeatureRoles
    fills: dict[str, float]
    with_indicator: tuple[str, ...]
    levels: dict[str, list[str]]

    def columns(self, roles: FeatureRoles) -> list[str]:
        """Assembler inputs for the active features, in slot order."""
        cols = []
        for f in roles.numerical:
            cols.append(_num_col(f))
            if f in self.with_indicator:
                cols.append(_ind_col(f))
        for f in roles.categorical:
            cols.append(_vec_col(f))
        return cols

    def variables(self, roles: FeatureRoles) -> list[tuple[str, str | None]]:
        """``(feature, level)`` per slot of the vector built from ``columns(roles)``."""
        out = []
        for f in roles.numerical:
            out.append((f, None))
            if f in self.with_indicator:
                out.append((f, MISSING_LEVEL))
        for f in roles.categorical:
            out += [(f, lv) for lv in self.levels[f]]
        return out


def variable_name(feature: str, level: str | None) -> str:
    return feature if level is None else f"{feature}.{level}"


def check_level_counts(train: DataFrame, categorical: list[str], max_levels: int) -> None:
    """Fail, naming them, when categoricals have more than ``max_levels`` levels.

    One pass of HyperLogLog sketches (a few kilobytes each) estimates every
    column's distinct count before anything is collected.
    """
    if not categorical:
        return
    est = train.agg(*[F.approx_count_distinct(F.col(quote(c)), 0.05).alias(c) for c in categorical]).first()
    over = sorted(c for c in categorical if est[c] > max_levels)
    if over:
        raise ValueError(f"categorical features with more than {max_levels} levels: {over}")


def fit_encoding(train: DataFrame, roles: FeatureRoles,
                 max_levels: int | None = None) -> tuple[Encoding, object, object]:
    """Learn fill values, indicator needs and categorical levels from training rows.

    With ``max_levels``, categoricals with more levels are refused.
    """
    num = list(roles.numerical)
    fills, indicator = {}, []
    if num:
        for r in numeric_imputation_values(train, num).collect():
            fills[r.feature] = float(r.fill_value)
            if r.missing_rows > 0:
                indicator.append(r.feature)
    cat = list(roles.categorical)
    indexer_model = encoder_model = None
    levels = {}
    if max_levels is not None:
        check_level_counts(train, cat, max_levels)
    if cat:
        filled = train.select(*_texts(cat))
        indexer_model = StringIndexer(
            inputCols=[_txt_col(c) for c in cat], outputCols=[_idx_col(c) for c in cat],
            handleInvalid="keep", stringOrderType="alphabetAsc").fit(filled)
        for c, labels in zip(cat, indexer_model.labelsArray):
            levels[c] = [_level_from_label(x) for x in labels]
        # the indexer's metadata adds an "unknown" category last; dropping the
        # last category makes values unseen in training an all-zero vector
        encoder_model = OneHotEncoder(
            inputCols=[_idx_col(c) for c in cat], outputCols=[_vec_col(c) for c in cat],
            dropLast=True, handleInvalid="error").fit(indexer_model.transform(filled))
    enc = Encoding(roles, fills, tuple(indicator), levels)
    return enc, indexer_model, encoder_model


# Values are indexed as "=" + value (ML attributes reject an empty name, and
# the prefix keeps a stored "missing(NA)" text apart from NULL); NULL is
# indexed as the missing level itself.
_VALUE_MARK = "="


def _texts(cat: list[str]) -> list[Column]:
    return [F.when(F.col(quote(c)).isNull(), F.lit(MISSING_LEVEL)).otherwise(
        F.concat(F.lit(_VALUE_MARK), F.col(quote(c)))).alias(_txt_col(c)) for c in cat]


def _level_from_label(label: str) -> str:
    return label[len(_VALUE_MARK):] if label.startswith(_VALUE_MARK) else label


def apply_encoding(df: DataFrame, enc: Encoding, indexer_model, encoder_model, keep: list[str]) -> DataFrame:
    """``keep`` columns plus one encoded column per variable group."""
    cols = [F.col(quote(k)) for k in keep]
    for f in enc.roles.numerical:
        v = F.col(quote(f)).cast("double")
        miss = v.isNull() | F.isnan(v)
        cols.append(F.when(miss, F.lit(enc.fills[f])).otherwise(v).alias(_num_col(f)))
        if f in enc.with_indicator:
            cols.append(miss.cast("double").alias(_ind_col(f)))
    cat = list(enc.roles.categorical)
    out = df.select(*cols, *_texts(cat))
    if cat:
        out = encoder_model.transform(indexer_model.transform(out))
        out = out.drop(*[_txt_col(c) for c in cat], *[_idx_col(c) for c in cat])
    return out


def encode_features(train: DataFrame, roles: FeatureRoles) -> DataFrame:
    """The encoded variables of the training data: ``slot, feature, level, variable``.

    Levels come from one grouped pass over all categoricals; the variable list
    is as long as the model is wide, which is what the model itself holds.
    """
    spark = train.sparkSession
    rows = []
    num = list(roles.numerical)
    if num:
        for r in numeric_imputation_values(train, num).collect():
            rows.append((r.feature, None))
            if r.missing_rows > 0:
                rows.append((r.feature, MISSING_LEVEL))
    cat = list(roles.categorical)
    if cat:
        lv = (long_values(train, cat).select("feature", F.coalesce("value", F.lit(MISSING_LEVEL)).alias("level"))
              .distinct().collect())
        order = {f: i for i, f in enumerate(cat)}
        rows += sorted(((r.feature, r.level) for r in lv), key=lambda x: (order[x[0]], x[1]))
    schema = T.StructType([T.StructField("slot", T.IntegerType()), T.StructField("feature", T.StringType()),
                           T.StructField("level", T.StringType()), T.StructField("variable", T.StringType())])
    return spark.createDataFrame([(i, f, lv, variable_name(f, lv)) for i, (f, lv) in enumerate(rows)], schema)


def encoded_matrix(train: DataFrame, valid: DataFrame, roles: FeatureRoles, key: str) -> DataFrame:
    """Sparse encoded values: one row per input row and non-zero variable.

    Built as a long table with DataFrame expressions.  Training rows only have
    training levels; validation levels are checked against them with a semi join,
    so unseen values set no level.  Each level is repeated for ``SPREAD`` groups of
    rows, so that a level most rows have is not one task.
    """
    num = list(roles.numerical)
    cat = list(roles.categorical)
    fills, indicator = {}, set()
    if num:
        for r in numeric_imputation_values(train, num).collect():
            fills[r.feature] = float(r.fill_value)
            if r.missing_rows > 0:
                indicator.add(r.feature)

    def entries(df, name):
        items = []
        for f in num:
            v = F.col(quote(f)).cast("double")
            miss = v.isNull() | F.isnan(v)
            items.append(F.struct(F.lit(f).alias("variable"), F.lit(f).alias("feature"),
                                  F.when(miss, F.lit(fills[f])).otherwise(v).alias("value")))
            if f in indicator:
                items.append(F.struct(F.lit(f"{f}.{MISSING_LEVEL}").alias("variable"), F.lit(None).cast("string").alias("feature"),
                                      F.when(miss, 1.0).otherwise(0.0).alias("value")))
        for f in cat:
            lv = F.coalesce(F.col(quote(f)), F.lit(MISSING_LEVEL))
            items.append(F.struct(F.concat(F.lit(f + "."), lv).alias("variable"), F.lit(f).alias("feature"),
                                  F.lit(1.0).alias("value")))
        return df.select(F.lit(name).alias("dataset"), F.col(quote(key)).alias("lineid"), F.inline(F.array(*items)))

    long = entries(valid, "valid").where(F.col("value") != 0)
    if cat:
        known = (long_values(train, cat).select("feature", F.concat_ws(".", "feature", F.coalesce("value", F.lit(MISSING_LEVEL))).alias("variable"))
                 .distinct().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
        is_cat = F.col("feature").isin(cat)
        part = F.pmod(F.xxhash64("lineid"), F.lit(SPREAD)).cast("int")
        cat_rows = long.where(is_cat).withColumn("part", part).join(known, ["feature", "variable", "part"], "left_semi").drop("part")
        long = long.where(~is_cat | F.col("feature").isNull()).unionByName(cat_rows)
    long = long.unionByName(entries(train, "train").where(F.col("value") != 0))
    return long.select("dataset", "lineid", "variable", "value")
