"""What was known about an account before a month, as features.

A row may be used from the day after its month and its load day.  Rows are first
summed by account and that day, then running sums per account give the state on
every day that is asked for.  An account thus has at most a few rows per calendar
day in any window, however many subscribers it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probesift.functions.names import quote

HISTORY = ("history_rows", "history_churn_rate", "months_since")


def ratio_name(feature: str) -> str:
    """The column that compares a feature with its mean in the account's history."""
    return f"{feature}_to_history"


def account_state(train: DataFrame, asked: DataFrame, numerical: list[str]) -> DataFrame:
    """Sums over each account's usable training rows on each asked ``accountid, snapshotmonth``."""
    sums = {"_rows": F.count("*"), "_labels": F.count("churn"), "_churners": F.count_if(F.col("churn") == 1)}
    for i, f in enumerate(numerical):
        value = F.nanvl(F.col(quote(f)), F.lit(None).cast("double"))
        sums |= {f"_sum{i}": F.sum(value), f"_count{i}": F.count(value)}
    loaded = F.date_from_unix_date(F.floor(F.unix_micros(F.col("loadedat").cast("timestamp")) / 86_400_000_000).cast("int"))
    known = (train.where("accountid is not null and snapshotmonth is not null and loadedat is not null")
             .withColumn("_day", F.date_add(F.greatest("snapshotmonth", loaded), 1))
             .groupBy("accountid", "_day").agg(F.max("snapshotmonth").alias("_latest"), *[c.alias(n) for n, c in sums.items()]))
    days = asked.where("accountid is not null and snapshotmonth is not null").select("accountid", F.col("snapshotmonth").alias("_day")).distinct()
    both = known.withColumn("_asked", F.lit(False)).unionByName(days.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    # rows of the asked day itself count: they are usable from that day on
    until = Window.partitionBy("accountid").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    state = both.select("accountid", F.col("_day").alias("snapshotmonth"), "_asked", F.max("_latest").over(until).alias("_latest"),
                        *[F.sum(n).over(until).alias(n) for n in sums])
    return state.where("_asked").drop("_asked")


def with_account_history(rows: DataFrame, train: DataFrame, numerical: list[str]) -> DataFrame:
    """``rows`` with their account's history before their month, learned from ``train`` only.

    Adds history_rows, history_churn_rate, months_since and, for each numerical feature,
    its ratio to the history's mean.  Missing values and NaN don't count; a mean of 0 gives NULL.
    """
    found = rows.join(account_state(train, rows, numerical), ["accountid", "snapshotmonth"], "left")
    month = lambda d: F.year(d) * 12 + F.month(d)
    ratios = [F.try_divide(F.nanvl(F.col(quote(f)), F.lit(None).cast("double")), F.try_divide(F.col(f"_sum{i}"), F.col(f"_count{i}"))).alias(ratio_name(f))
              for i, f in enumerate(numerical)]
    return found.select(*[F.col(quote(c)) for c in rows.columns], F.coalesce("_rows", F.lit(0)).alias("history_rows"),
                        F.try_divide("_churners", "_labels").alias("history_churn_rate"),
                        (month(F.col("snapshotmonth")) - month(F.col("_latest"))).alias("months_since"), *ratios)
