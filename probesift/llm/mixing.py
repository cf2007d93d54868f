"""Sample a corpus so that its tokens meet target shares by source, language and topic.

Documents fall into cells of source, language and topic.  Iterative
proportional fitting scales the cells' token weights to each target in turn
until all hold at once.  A token budget sets how much is kept in all; groups too
small for their share of it are kept whole, and the others fill it.  A document
is kept with its cell's calibrated probability, by a hash of its id, so a sample
is the same in every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probesift.llm.tables import saved, table

CELL = ["source", "lang", "topic"]
#: Topics by what a text mentions; the first that fits counts.
TOPICS = {
    "legal": r"(?i)licen[sc]ed? under|all rights reserved|copyright",
    "contact": r"[A-Za-z0-9]@[A-Za-z0-9-]+\.|\+[0-9]{1,3} ?[(0-9]",
    "table": r"\|[^|\n]+\|",
}
OTHER = "general"
#: Default targets are the present shares to this power, which lifts small groups.
SMOOTHING = 0.7
#: Share of the corpus's tokens that is kept if neither a budget nor targets are given.
BUDGET = 0.5
ROUNDS = 8


def topic(text: Column) -> Column:
    """The topic of a text."""
    return reduce(lambda rest, t: F.when(text.rlike(t[1]), t[0]).otherwise(rest), reversed(TOPICS.items()), F.lit(OTHER))


def scaled(rows: DataFrame, group: list[str], goal: Column) -> DataFrame:
    """Scale ``weight`` within each group until the rows add up to the group's goal.

    A row counts with at most its tokens.  The goal is met at the largest of the
    factors that follow from taking the rows above each row as whole.
    """
    everyone = Window.partitionBy(*group)
    rising = everyone.orderBy(F.col("weight") / F.col("tokens")).rowsBetween(Window.unboundedPreceding, 0)
    above = F.sum("tokens").over(everyone) - F.sum("tokens").over(rising)
    rows = rows.withColumn("factor", F.try_divide(goal - above, F.sum("weight").over(rising)))
    return rows.withColumn("weight", F.col("weight") * F.coalesce(F.max("factor").over(everyone), F.lit(0.0))).drop("factor")


def calibrated(cells: DataFrame, targets: dict[str, DataFrame], budget: float | None = None) -> DataFrame:
    """Add ``probability``, with which the cells' documents meet the targets and the budget.

    ``cells`` has a row per combination of :data:`CELL` with its tokens.
    ``targets`` holds, for each of these columns that has targets, a table of its
    values and their ``share``.  Values without a target keep their tokens' share.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    groups = {}
    for name in CELL:
        held = cells.groupBy(F.col(name).alias("value")).agg(F.sum("tokens").alias("tokens"))
        own = F.col("tokens") / F.lit(float(total or 1))
        if name in targets:
            wanted = targets[name].select(F.col(name).alias("of"), F.col("share").cast("double"))
            held = held.join(wanted, F.col("value").eqNullSafe(F.col("of")), "left").select("value", "tokens", F.coalesce("share", own).alias("weight"))
        else:
            held = held.withColumn("weight", F.pow(own, SMOOTHING))
        groups[name] = saved(held, "groups")
    if budget is None and targets:
        most = [groups[name].agg(F.min(F.try_divide("tokens", "weight")) * F.sum("weight")).first()[0] for name in CELL if name in targets]
        budget = min([total, *(m for m in most if m is not None)])
    elif budget is None:
        budget = BUDGET * total
    fitted = cells.withColumn("weight", F.col("tokens").cast("double")).withColumn("whole", F.lit(False))
    for name in CELL:
        goals = scaled(groups[name], [], F.lit(float(budget))).select(
            "value", F.least("weight", "tokens").alias(f"to_{name}"), (F.col("weight") >= F.col("tokens") * (1 - 1e-9)).alias("short"))
        fitted = fitted.join(goals, F.col(name).eqNullSafe(F.col("value"))).withColumn("whole", F.col("whole") | F.col("short")).drop("value", "short")
    fitted = saved(fitted, "fitted-cells")
    for _ in range(ROUNDS):
        for name in CELL:
            fitted = scaled(fitted, [name], F.col(f"to_{name}"))
        fitted = saved(fitted, "fitted-cells")
    return fitted.select(*cells.columns, F.when(F.col("whole"), 1.0).otherwise(F.least(F.lit(1.0), F.col("weight") / F.col("tokens"))).alias("probability"))


def mixed(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0, budget: float | None = None) -> DataFrame:
    """Sample documents to target token shares.

    Returns the kept documents' doc_id, source, lang, topic, n_tokens and
    probability.  Without targets for a column, its groups' present shares are
    evened out (see :data:`SMOOTHING`).

    ``budget`` is about how many tokens to keep.  A source, language or topic
    with less than its share of them keeps every document, and the others make up
    for it.  By default it is the most at which all given targets can be met, or
    :data:`BUDGET` of the tokens if there are no targets.

    Tokens are words between white space.  Null source or lang is a group of
    its own, and null and empty texts have no tokens and are left out.  Rows
    that repeat a doc_id share one draw; without doc_id, the text decides.  Other columns are ignored.
    """
    return _sampled(docs, F.col("doc_id"), targets, seed, budget).select("doc_id", *CELL, "n_tokens", "probability")


def _sampled(docs: DataFrame, carried: Column, targets: dict[str, DataFrame] | None, seed: int, budget: float | None) -> DataFrame:
    """The sampled rows: the ``carried`` column, their cell, n_tokens and probability."""
    text = F.col("text")
    draw = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), text))
    sized = docs.select(carried, "source", "lang", topic(text).alias("topic"), F.regexp_count(text, F.lit(r"\S++")).cast("long").alias("n_tokens"), draw.alias("draw"))
    sized = saved(sized.where("n_tokens > 0"), "sized")
    cells = calibrated(saved(sized.groupBy(*CELL).agg(F.sum("n_tokens").alias("tokens")), "cells"), targets or {}, budget)
    chances = cells.select(*[F.col(c).alias(f"of_{c}") for c in CELL], "probability")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in CELL])
    return sized.join(chances, same).where(F.col("draw") / 2.0**64 + 0.5 < F.col("probability"))


def keep_mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0, budget: float | None = None) -> DataFrame:
    """The sampled documents with all their columns; each row is drawn by itself."""
    return _sampled(docs, F.struct(*docs.columns).alias("doc"), targets, seed, budget).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents whose sources, languages and topics are evened out."""
    return mixed(table(spark, folder, "documents"))
