"""Data-quality profiles of the training and validation tables.

Wide-to-long reshaping (``inline`` of an array of structs) turns per-column
questions into one grouped aggregation over ``(feature, value)``, so each
profile is a single scan with map-side partial aggregation, whatever the
number of columns.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probesift.functions.names import quote
from probesift.settings import MISSING_CODE, MISSING_LEVEL


def long_values(df: DataFrame, columns: list[str], keep: list[str] = (), value_type: str | None = None) -> DataFrame:
    """One row per input row and column: ``*keep, feature, value``."""
    def v(c):
        col = F.col(quote(c))
        return col.cast(value_type) if value_type else col
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), v(c).alias("value")) for c in columns])
    return df.select(*keep, F.inline(pairs))


def tagged(train: DataFrame, valid: DataFrame, name: str = "dataset") -> DataFrame:
    """Both tables in one frame with a ``dataset`` column ('train' or 'valid')."""
    return (train.withColumn(name, F.lit("train"))
            .unionByName(valid.withColumn(name, F.lit("valid"))))


def missing_value_profile(train: DataFrame, valid: DataFrame) -> DataFrame:
    """Per dataset and column: NULLs, NaNs, blank text, the -987654321 sentinel and 'n/a'."""
    both = tagged(train, valid, "_dataset")
    fields = [f for f in train.schema.fields]
    aggs, names = [], []
    for f in fields:
        c = F.col(quote(f.name))
        is_str = isinstance(f.dataType, T.StringType)
        is_frac = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        is_num = isinstance(f.dataType, T.NumericType)
        counts = {
            "nulls": c.isNull(),
            "nans": F.isnan(c) if is_frac else None,
            "empty": c.rlike(r"(?U)^\s*$") if is_str else None,
            "sentinel": (F.trim(c) == "-987654321") if is_str else ((c == F.lit(MISSING_CODE)) if is_num else None),
            "placeholder": (F.lower(F.trim(c)) == "n/a") if is_str else None,
        }
        for k, cond in counts.items():
            names.append((f.name, k))
            expr = F.count_if(cond) if cond is not None else F.lit(0).cast("bigint")
            aggs.append(expr.alias(f"{f.name}\u0001{k}"))
    wide = both.groupBy("_dataset").agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    per_col = F.array(*[
        F.struct(
            F.lit(f.name.lower()).alias("column"),
            *[F.col(quote(f"{f.name}\u0001{k}")).cast("bigint").alias(k)
              for k in ("nulls", "nans", "empty", "sentinel", "placeholder")],
        ) for f in fields])
    return wide.select(F.col("_dataset").alias("dataset"), F.col("_rows").alias("rows"), F.inline(per_col)).select(
        "dataset", "column", "rows", "nulls", "nans", "empty", "sentinel", "placeholder")


def label_balance(train: DataFrame, valid: DataFrame, target: str) -> DataFrame:
    """Per dataset: rows, NULL labels, positives, negatives and the positive rate."""
    both = tagged(train, valid)
    t = F.col(quote(target))
    agg = both.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(t.isNull()).alias("null_labels"),
        F.count_if(t == 1).alias("positives"), F.count_if(t == 0).alias("negatives"))
    known = F.col("positives") + F.col("negatives")
    return agg.withColumn("positive_rate", F.when(known > 0, F.col("positives") / known))


def duplicate_rows(train: DataFrame, valid: DataFrame, key: str) -> DataFrame:
    """Rows occurring at least twice in a table (all columns equal, NULL = NULL, NaN = NaN)."""
    cols = [quote(c) for c in train.columns]
    both = tagged(train, valid)
    return (both.groupBy("dataset", *cols).count().where("count > 1")
            .select("dataset", F.col(quote(key)).alias("lineid"), F.col("count").alias("copies")))


def train_valid_overlap(train: DataFrame, valid: DataFrame, key: str) -> DataFrame:
    """Keys present in both tables, their row counts, and whether all their rows are identical."""
    k = quote(key)
    tk = train.groupBy(k).agg(F.count(F.lit(1)).alias("train_rows"))
    vk = valid.groupBy(k).agg(F.count(F.lit(1)).alias("valid_rows"))
    both_keys = tk.join(vk, key)
    cols = [quote(c) for c in train.columns]
    rows = (train.select(*cols).unionByName(valid.select(*cols))
            .join(both_keys.select(k), key, "left_semi"))
    versions = rows.distinct().groupBy(k).agg(F.count(F.lit(1)).alias("_versions"))
    return both_keys.join(versions, key).select(
        F.col(k).alias("lineid"), "train_rows", "valid_rows", (F.col("_versions") == 1).alias("identical"))


def unseen_levels(train: DataFrame, valid: DataFrame, categorical: list[str]) -> DataFrame:
    """Validation values of each categorical that no training row holds, with their row counts."""
    v = (long_values(valid, categorical).where(F.col("value").isNotNull())
         .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("valid_rows")))
    t = long_values(train, categorical).where(F.col("value").isNotNull()).select("feature", "value").distinct()
    return v.join(t, ["feature", "value"], "left_anti").select(
        "feature", F.col("value").alias("level"), "valid_rows")


@F.pandas_udf(T.StringType())
def canonical_level(values: pd.Series) -> pd.Series:
    """Trimmed, NFC-normalised, lower-cased spelling of a level."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower())


def level_spelling_variants(train: DataFrame, categorical: list[str]) -> DataFrame:
    """Levels that differ only in case, surrounding spaces or Unicode form.

    Rows are aggregated to distinct levels first, so the Python normaliser only
    sees one row per distinct value.
    """
    levels = (long_values(train, categorical).where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_rows")))
    canon = levels.withColumn("canonical", canonical_level(F.col("value")))
    groups = canon.groupBy("feature", "canonical").agg(
        F.sort_array(F.collect_list("value")).alias("variants"), F.sum("_rows").alias("rows"))
    return groups.where(F.size("variants") >= 2).select("feature", "canonical", "variants", "rows")


def categorical_level_profile(train: DataFrame, categorical: list[str], target: str) -> DataFrame:
    """Per categorical level (NULL as 'missing(NA)'): rows, positives and churn rate."""
    t = F.col(quote(target))
    lv = long_values(train.where(t.isNotNull()), categorical, keep=[t.alias("_t")])
    agg = (lv.groupBy("feature", F.coalesce("value", F.lit(MISSING_LEVEL)).alias("level"))
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_t") == 1).alias("positives")))
    return agg.withColumn("churn_rate", F.col("positives") / F.col("rows"))


def level_counts(train: DataFrame, categorical: list[str]) -> DataFrame:
    """Exact number of distinct training values per categorical, NULL counted as a level."""
    lv = long_values(train, categorical).select("feature", F.coalesce("value", F.lit(None)).alias("value"))
    return (lv.groupBy("feature", "value").agg(F.lit(1).alias("_x"))
            .groupBy("feature").agg(F.count(F.lit(1)).alias("levels")))


def level_limit_guard(train: DataFrame, categorical: list[str], limit: int = 50,
                      fail: bool = True) -> DataFrame:
    """Levels per categorical and whether they exceed ``limit``.

    With ``fail`` the job raises an error naming every over-limit feature.
    """
    out = level_counts(train, categorical).withColumn("over_limit", F.col("levels") > limit)
    if fail:
        over = [r.feature for r in out.where("over_limit").select("feature").collect()]
        if over:
            raise ValueError(f"categorical features over {limit} levels: {sorted(over)}")
    return out


def approx_level_cardinality(train: DataFrame, categorical: list[str], rsd: float = 0.02,
                             exact_below: int = 100) -> DataFrame:
    """Distinct non-NULL levels per categorical by HyperLogLog, exact for small counts.

    The sketch is one pass without a shuffle of values.  Features whose estimate
    is near or under ``exact_below`` are recounted exactly from their distinct
    values only, which stay small by definition.
    """
    lv = long_values(train, categorical)
    est = lv.groupBy("feature").agg(F.approx_count_distinct("value", rsd).alias("approx_levels"))
    small = [r.feature for r in est.where(F.col("approx_levels") < 2 * exact_below).collect()]
    if not small:
        return est
    exact = (lv.where(F.col("feature").isin(small) & F.col("value").isNotNull()).select("feature", "value").distinct()
             .groupBy("feature").agg(F.count(F.lit(1)).alias("_exact")))
    return est.join(exact, "feature", "left").select(
        "feature", F.coalesce("_exact", "approx_levels").cast("bigint").alias("approx_levels"))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_feature_quantiles(train: DataFrame, numerical: list[str], probs=QUANTILES,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per numerical feature (rank error at most n / accuracy)."""
    lv = long_values(train, numerical, value_type="double")
    ok = F.col("value").isNotNull() & ~F.isnan("value")
    q = lv.where(ok).groupBy("feature").agg(F.percentile_approx("value", list(probs), accuracy).alias("_v"))
    spark = train.sparkSession
    feats = spark.createDataFrame([(f,) for f in numerical], "feature string")
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"),
                          F.coalesce("_v", F.array_repeat(F.lit(None).cast("double"), len(probs))).alias("value"))
    return feats.join(q, "feature", "left").select("feature", F.inline(zipped)).select(
        "feature", F.col("q").alias("q"), F.col("value").alias("value"))


def numeric_imputation_values(train: DataFrame, numerical: list[str]) -> DataFrame:
    """Per numerical feature: rows with NULL or NaN, and the mean of the rest (0.0 if none)."""
    aggs = []
    for c in numerical:
        v = F.col(quote(c)).cast("double")
        miss = v.isNull() | F.isnan(v)
        aggs += [F.count_if(miss).alias(f"{c}\u0001m"), F.avg(F.when(~miss, v)).alias(f"{c}\u0001f")]
    wide = train.agg(*aggs)
    per = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(quote(f"{c}\u0001m")).alias("missing_rows"),
                             F.coalesce(F.col(quote(f"{c}\u0001f")), F.lit(0.0)).alias("fill_value"))
                    for c in numerical])
    return wide.select(F.inline(per))


def count_rows(frames: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named frame, all counted in one job."""
    parts = [df.select(F.lit(name).alias("dataset")) for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))
