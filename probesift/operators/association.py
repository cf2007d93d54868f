"""How features depend on each other, and how their distributions move over time.

Both questions are answered from counts and moments that merge: rows are reduced to one
entry per value, or per pair of levels, before anything is shuffled.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probesift.functions.names import quote
from probesift.operators.dictionary import FeatureRoles
from probesift.operators.metrics import materialize, running_counts

#: Pairs of numerical features whose moments are summed in one pass.
PAIRS = 200


def _present(df: DataFrame, feature: str) -> Column:
    """A numerical feature with NaN as NULL."""
    v = F.col(quote(feature)).cast("double")
    return F.when(~F.isnan(v), v)


def _names(a: str, b: str) -> list[Column]:
    low, high = sorted((a, b))
    return [F.lit(low).alias("feature_a"), F.lit(high).alias("feature_b")]


def _numerical_pairs(df: DataFrame, numerical: list[str]) -> list[DataFrame]:
    """Absolute correlation of numerical features."""
    pairs = list(combinations(numerical, 2))
    out = []
    for start in range(0, len(pairs), PAIRS):
        some = pairs[start : start + PAIRS]
        aggregates = []
        for i, (a, b) in enumerate(some):
            x, y = _present(df, a), _present(df, b)
            both = x.isNotNull() & y.isNotNull()
            x, y = F.when(both, x), F.when(both, y)
            spread = F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), F.stddev_pop(x) * F.stddev_pop(y))
            r = F.abs(F.covar_pop(x, y) / F.nullif(spread, F.lit(0.0)))
            aggregates += [F.count_if(both).alias(f"n{i}"), F.when(r > 1, 1.0).otherwise(r).alias(f"r{i}")]
        rows = F.array(*[F.struct(*_names(a, b), F.col(f"n{i}").alias("rows_used"), F.col(f"r{i}").alias("association")) for i, (a, b) in enumerate(some)])
        out.append(df.agg(*aggregates).select(F.inline(rows)))
    return out


def _mixed_pairs(df: DataFrame, categorical: list[str], numerical: list[str]) -> DataFrame:
    """Correlation ratio of a numerical feature over the levels of a categorical one, corrected for the number of levels."""
    levels = F.array(*[F.struct(F.lit(c).alias("c"), F.col(quote(c)).alias("level")) for c in categorical])
    long = df.select(*[_present(df, f).alias(f"v{i}") for i, f in enumerate(numerical)], F.inline(levels)).where("level is not null")
    moments = long.groupBy("c", "level").agg(*[x for i in range(len(numerical)) for x in (
        F.count(f"v{i}").alias(f"n{i}"), F.avg(f"v{i}").alias(f"mean{i}"), F.var_pop(f"v{i}").alias(f"var{i}"), F.min(f"v{i}").alias(f"low{i}"), F.max(f"v{i}").alias(f"high{i}"))])
    each = moments.select("c", F.inline(F.array(*[F.struct(
        F.lit(f).alias("f"), *[F.col(f"{m}{i}").alias(m) for m in ("n", "mean", "var", "low", "high")]) for i, f in enumerate(numerical)]))).where("n > 0")
    total = each.groupBy("c", "f").agg(F.sum("n").alias("n"), F.count("*").alias("k"), F.sum(F.col("n") * F.col("var")).alias("within"),
                                       (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"), (F.min("low") < F.max("high")).alias("varied"))
    around = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("all.mean"), 2))
    between = each.alias("e").join(total.select("c", "f", F.struct("mean").alias("all")), ["c", "f"]).groupBy("c", "f").agg(around.alias("between"))
    share = (F.col("within") / F.nullif(F.col("n") - F.col("k"), F.lit(0))) / F.nullif((F.col("within") + F.col("between")) / F.nullif(F.col("n") - 1, F.lit(0)), F.lit(0.0))
    return total.join(between, ["c", "f"]).select(
        F.least("c", "f").alias("feature_a"), F.greatest("c", "f").alias("feature_b"), F.col("n").alias("rows_used"),
        F.when(F.col("varied") & (F.col("k") > 1) & share.isNotNull(), F.sqrt(F.greatest(F.lit(0.0), 1 - share))).alias("association"))


def _categorical_pairs(df: DataFrame, categorical: list[str]) -> DataFrame:
    """Cramér's V of two categorical features, corrected for chance."""
    pairs = F.array(*[F.struct(*_names(a, b), F.col(quote(min(a, b))).alias("x"), F.col(quote(max(a, b))).alias("y")) for a, b in combinations(categorical, 2)])
    cells = df.select(F.inline(pairs)).where("x is not null and y is not null").groupBy("feature_a", "feature_b", "x", "y").agg(F.count("*").alias("cell"))
    names = ["feature_a", "feature_b"]
    in_row, in_column = (F.sum("cell").over(Window.partitionBy(*names, of)) for of in ("x", "y"))
    found = (cells.withColumn("row", in_row).withColumn("column", in_column).groupBy(*names)
             .agg(F.sum("cell").alias("n"), F.sum(F.col("cell") / F.col("row") * (F.col("cell") / F.col("column"))).alias("s"),
                  F.sum(F.col("cell") / F.col("row")).alias("r"), F.sum(F.col("cell") / F.col("column")).alias("c"))
             .select(*names, "n", "s", F.round("r").alias("r"), F.round("c").alias("c")))
    others = F.nullif(F.col("n") - 1, F.lit(0))
    # chi-squared over n is s - 1
    above = F.greatest(F.lit(0.0), F.col("s") - 1 - (F.col("r") - 1) * (F.col("c") - 1) / others)
    most = F.least(F.col("r") - F.pow(F.col("r") - 1, 2) / others, F.col("c") - F.pow(F.col("c") - 1, 2) / others) - 1
    usable = (F.col("r") > 1) & (F.col("c") > 1) & (F.abs(most) > 1e-12)
    return found.select(*names, F.col("n").alias("rows_used"), F.when(usable, F.sqrt(above / most)).alias("association"))


def feature_redundancy(train: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Association from 0 to 1 of every pair of features: ``feature_a, feature_b, rows_used, association``.

    Rows where either value is missing are left out of a pair.  The measures suit the pair's
    types (correlation, correlation ratio, Cramér's V) and are corrected for what chance alone
    gives features with many levels.  The association is NULL where a feature doesn't vary.
    """
    num, cat = list(roles.numerical), list(roles.categorical)
    parts = _numerical_pairs(train, num)
    if num and cat:
        parts.append(_mixed_pairs(train, cat, num))
    if len(cat) > 1:
        parts.append(_categorical_pairs(train, cat))
    pairs = [tuple(sorted(p)) for p in combinations(num + cat, 2)]
    every = train.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string")
    if not parts:
        return every.selectExpr("*", "0L AS rows_used", "CAST(NULL AS DOUBLE) AS association")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return every.join(found, ["feature_a", "feature_b"], "left").select("feature_a", "feature_b", F.coalesce("rows_used", F.lit(0)).alias("rows_used"), "association")


def _entries(df: DataFrame, roles: FeatureRoles, keep: list[str]) -> DataFrame:
    """Rows per feature and value (a number or a level), missing values included."""
    def entry(f: str) -> Column:
        is_number = f in roles.numerical
        number = _present(df, f) + F.lit(0.0) if is_number else F.lit(None).cast("double")  # adding 0 turns -0 into 0
        return F.struct(F.lit(f).alias("feature"), number.alias("number"), (F.lit(None) if is_number else F.col(quote(f))).cast("string").alias("level"))
    return df.select(*keep, F.inline(F.array(*[entry(f) for f in roles.features]))).groupBy(*keep, "feature", "number", "level").agg(F.count("*").alias("rows"))


def feature_drift(train: DataFrame, later: DataFrame, roles: FeatureRoles, month: str) -> DataFrame:
    """How far every feature of ``later`` has moved from ``train``, by month.

    For numerical features, ``drift`` is the largest difference between the two shares of values
    up to some value; for categorical ones, half the summed difference of the levels' shares.
    Also returns the month's rows and both shares of missing values.  Missing values don't count
    for the drift, which is NULL if a side has nothing else.
    """
    if not roles.features:
        raise ValueError("no features to compare")
    then = materialize(_entries(train, roles, []))
    now = materialize(_entries(later, roles, [month]))
    known = F.col("number").isNotNull() | F.col("level").isNotNull()
    keys = ["feature", month]

    def shares(entries: DataFrame, by: list[str], prefix: str) -> DataFrame:
        missing = F.sum(F.when(known, 0).otherwise(F.col("rows")))
        return entries.groupBy(*by).agg(F.sum("rows").alias(f"{prefix}rows"), (missing / F.sum("rows")).alias(f"{prefix}missing_share"),
                                        F.sum(F.when(known, F.col("rows"))).alias(f"{prefix}known"))

    before, after = shares(then, ["feature"], "train_"), shares(now, keys, "")

    # the largest difference lies at one of the month's values, or just below one
    values = now.where("number is not null").select("feature", "number").distinct().withColumn("rows", F.lit(0).cast("long"))
    base = (then.where("number is not null").select("feature", "number", "rows").union(values)
            .groupBy("feature", F.col("number").alias("score")).agg(F.sum("rows").alias("p"), F.lit(0).cast("long").alias("n")))
    ours = now.where("number is not null").select(*keys, F.col("number").alias("score"), F.col("rows").alias("p"), F.lit(0).cast("long").alias("n"))
    base = running_counts(materialize(base), ["feature"]).where("tot_p > 0").select(
        "feature", "score", (F.col("cp") / F.col("tot_p")).alias("from_then"), ((F.col("cp") - F.col("p")) / F.col("tot_p")).alias("above_then"))
    ours = running_counts(ours, keys).select(*keys, "score", (F.col("cp") / F.col("tot_p")).alias("from_now"), ((F.col("cp") - F.col("p")) / F.col("tot_p")).alias("above_now"))
    gap = F.greatest(F.abs(F.col("from_now") - F.col("from_then")), F.abs(F.col("above_now") - F.col("above_then")))
    moved = ours.join(base, ["feature", "score"]).groupBy(*keys).agg(F.max(gap).alias("drift"))

    # levels that the month lacks add their whole training share: 1 less the shares of those it has
    old = then.where("level is not null").join(before, "feature").select("feature", "level", (F.col("rows") / F.col("train_known")).alias("old"))
    new = now.where("level is not null").join(after.drop("rows"), keys).select(*keys, "level", (F.col("rows") / F.col("known")).alias("new"))
    old_share = F.coalesce("old", F.lit(0.0))
    mixed = new.join(old, ["feature", "level"], "left").groupBy(*keys).agg(
        F.greatest(F.lit(0.0), (F.sum(F.abs(F.col("new") - old_share) - old_share) + 1) / 2).alias("drift"))

    return after.join(before, "feature", "left").join(moved.union(mixed), keys, "left").select(
        "feature", month, "rows", "missing_share", "train_missing_share", F.when(F.col("known").isNotNull() & F.col("train_known").isNotNull(), F.col("drift")).alias("drift"))
