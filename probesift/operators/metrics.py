"""Exact and approximate ROC AUC and precision-recall AUC as DataFrame jobs.

Rows are first aggregated by ``(keys, score)`` into positives ``p`` and
negatives ``n`` (map-side partial aggregation collapses hot scores).  The
running sums the curves need are then computed without a single-task global
window: distinct scores are cut into ``buckets`` ranges by approximate
quantiles, per-bucket totals (a table of ``keys x buckets`` rows) give each
bucket's offset, and a window runs only within each bucket.

With ``cp``/``cn`` the positives and negatives scoring at or above a score:

* ROC AUC = sum p * (N - cn + n / 2) / (P * N)   (ties count half)
* PR AUC  = sum (p / P) * (precision + previous precision) / 2, scores
  descending, the first group using its own precision as previous.

Both are NULL when a class is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probesift.settings import shared_dir

DEFAULT_BUCKETS = 256


def score_groups(df: DataFrame, keys: list[str], score: Column, label: Column) -> DataFrame:
    """Positives and negatives per key and distinct score; NULL scores or labels left out."""
    pos = (label == 1).cast("long")
    return (
        df.where(score.isNotNull() & label.isNotNull())
        .groupBy(*keys, score.alias("score"))
        .agg(F.sum(pos).alias("p"), F.sum(1 - pos).alias("n"))
    )


def running_counts(groups: DataFrame, keys: list[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``cp``, ``cn`` (counts at or above the score) and totals ``tot_p``, ``tot_n``.

    ``groups`` is read three times (bounds, bucket totals, running sums), so
    callers with large inputs should materialise it first.  The bounds table
    has one row per key and the offsets table ``buckets`` rows per key, so
    both are broadcast.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = (F.percentile_approx("score", probs, 10 * buckets) if probs
            else F.array().cast("array<double>"))
    bounds = groups.groupBy(*keys).agg(
        cuts.alias("_bounds"),
        F.sum("p").alias("tot_p"),
        F.sum("n").alias("tot_n"),
    )
    # bucket 0 holds the highest scores, so ascending bucket order is descending score order
    g = groups.join(F.broadcast(bounds), keys).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b > F.col("score")))
    ).drop("_bounds")
    totals = g.groupBy(*keys, "_bucket").agg(F.sum("p").alias("_bp"), F.sum("n").alias("_bn"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
    )
    within = (Window.partitionBy(*keys, "_bucket").orderBy(F.col("score").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        g.join(F.broadcast(offsets), keys + ["_bucket"])
        .withColumn("cp", F.col("_op") + F.sum("p").over(within))
        .withColumn("cn", F.col("_on") + F.sum("n").over(within))
        .drop("_op", "_on", "_bucket")
    )


def _roc_term() -> Column:
    return F.col("p") * (F.col("tot_n") - F.col("cn") + F.col("n") / 2.0)


def _pr_term() -> Column:
    prec = F.try_divide(F.col("cp"), F.col("cp") + F.col("cn"))
    prev_rows = F.col("cp") - F.col("p") + F.col("cn") - F.col("n")
    prev = F.when(prev_rows > 0, F.try_divide(F.col("cp") - F.col("p"), prev_rows)).otherwise(prec)
    return F.try_divide(F.col("p"), F.col("tot_p")) * (prec + prev) / 2.0


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder when one is set.

    Reliable checkpoints survive executor loss and cut the lineage, so later
    reads of the table do not recompute the scan and aggregation behind it.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        if not spark.conf.get("spark.checkpoint.dir", None):
            return df
        shared_dir(spark)
    return df.checkpoint(eager=True)


def binary_metrics(df: DataFrame, keys: list[str], score: Column, label: Column,
                   buckets: int = DEFAULT_BUCKETS, checkpoint: bool = True) -> DataFrame:
    """One row per key: ``rows_used, auc, pr_auc`` (exact; ties count half).

    The per-score counts are computed once and checkpointed (when the session
    has a checkpoint folder), since the bucketed running sums read them three
    times.
    """
    groups = score_groups(df, keys, score, label)
    if checkpoint:
        groups = materialize(groups)
    run = running_counts(groups, keys, buckets)
    valid = (F.col("tot_p") > 0) & (F.col("tot_n") > 0)
    agg = run.groupBy(*keys).agg(
        F.sum(F.col("p") + F.col("n")).alias("rows_used"),
        F.first("tot_p").alias("tot_p"),
        F.first("tot_n").alias("tot_n"),
        F.sum(_roc_term()).alias("_roc"),
        F.sum(_pr_term()).alias("_pr"),
    )
    return agg.select(
        *keys,
        F.col("rows_used").cast("bigint").alias("rows_used"),
        F.when(valid, F.try_divide(F.col("_roc"), F.col("tot_p") * F.col("tot_n"))).alias("auc"),
        F.when(valid, F.col("_pr")).alias("pr_auc"),
    )


def with_empty_keys(metrics: DataFrame, spark_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Keep a row (rows_used 0, NULL metrics) for keys with no usable rows."""
    out = spark_keys.join(metrics, keys, "left")
    return out.withColumn("rows_used", F.coalesce("rows_used", F.lit(0).cast("bigint")))


def approx_roc_auc(df: DataFrame, keys: list[str], score: Column, label: Column,
                   ranges: int = 100, bins: int = 200) -> DataFrame:
    """ROC AUC from score bins: no sort of distinct scores.

    Approximate quantiles cut each key's scores into ``ranges`` with about equally
    many rows, and each range into ``bins`` of equal width.  An outlying, infinite
    or NaN score thus blurs its own range only.

    Pairs inside one bin count half, so the error is at most
    ``sum(p_b * n_b) / (2 * P * N)``; ``max_error`` reports that bound.
    """
    kept = df.where(score.isNotNull() & label.isNotNull()).select(
        *keys, score.cast("double").alias("score"), label.alias("label"))
    cuts = kept.groupBy(*keys).agg(F.percentile_approx("score", [i / ranges for i in range(ranges + 1)], 10 * ranges).alias("_cuts"))
    at = F.greatest(F.size(F.filter("_cuts", lambda c: c <= F.col("score"))), F.lit(1))
    low, high = F.element_at("_cuts", F.col("_at")), F.try_element_at("_cuts", F.col("_at") + 1)
    inner = F.when((high > low) & (high - low < float("inf")), F.floor((F.col("score") - low) / (high - low) * bins))
    b = F.col("_at") * bins + F.greatest(F.lit(0), F.least(F.coalesce(inner, F.lit(0)), F.lit(bins - 1)))
    pos = (F.col("label") == 1).cast("long")
    counts = (kept.join(F.broadcast(cuts), keys).withColumn("_at", at).groupBy(*keys, b.alias("score"))
              .agg(F.sum(pos).alias("p"), F.sum(1 - pos).alias("n")))
    # at most ``ranges * bins`` rows per key, so one window per key is bounded
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc())
    run = (counts
           .withColumn("cp", F.sum("p").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
           .withColumn("cn", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
           .withColumn("tot_p", F.sum("p").over(Window.partitionBy(*keys)))
           .withColumn("tot_n", F.sum("n").over(Window.partitionBy(*keys))))
    valid = (F.col("tot_p") > 0) & (F.col("tot_n") > 0)
    agg = run.groupBy(*keys).agg(
        F.sum(F.col("p") + F.col("n")).alias("rows_used"),
        F.first("tot_p").alias("tot_p"), F.first("tot_n").alias("tot_n"),
        F.sum(_roc_term()).alias("_roc"),
        F.sum(F.col("p") * F.col("n")).alias("_tied"),
    )
    return agg.select(
        *keys,
        F.col("rows_used").cast("bigint").alias("rows_used"),
        F.when(valid, F.try_divide(F.col("_roc"), F.col("tot_p") * F.col("tot_n"))).alias("auc"),
        F.when(valid, F.try_divide(F.col("_tied"), 2.0 * F.col("tot_p") * F.col("tot_n"))).alias("max_error"),
    )
