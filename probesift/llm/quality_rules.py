"""Quality rules whose cutoffs are safe for good documents.

Fixed rules reject very short and very repetitive documents.  The other rules reject
what exceeds a cutoff, such as the share of symbols.  Their cutoffs come from labelled
documents, separately for every stratum (by default a language).  A cutoff may be used
only if the labels prove that it rejects few good documents: with ``n`` good examples of
which ``k`` exceed it, so few as ``k`` must be improbable if its true rate of false
rejections were above the limit.  That probability is an exact binomial tail, and the
accepted error is divided by the number of rules and strata tested.  Cutoffs of one rule
are tested from the loosest on, which needs no further division.  Of the proven cutoffs,
the one with the best balance of poor and good examples rejected is used; a stratum with
too few labels has none and keeps its documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probesift.llm.tables import saved, table

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
#: Words of a run that counts as repeated.
RUN = 3

#: For each rule, the value it limits and the cutoffs to try, from the loosest on.
RULES = {
    "symbols per 100 characters": ("100 * n_symbols / nullif(word_chars, 0)", [50, 40, 30, 20, 15, 10, 7, 5, 3, 2, 1]),
    "repeated words per 100": ("100 * n_repeat_words / nullif(n_words, 0)", [45, 40, 35, 30, 25, 20, 15, 10, 5]),
    "repeated lines per 100": ("100 * n_dup_lines / nullif(n_lines, 0)", [90, 80, 70, 60, 50, 40, 30, 20, 10]),
    "characters per word": ("word_chars / nullif(n_words, 0)", [30, 20, 15, 12, 10, 9, 8, 7, 6]),
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, although ``use`` may read it for every element."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of ``RUN`` words that the text holds twice or more.

    Runs are compared by 64-bit hashes.  Sorted by hash, equal runs are neighbours; sorted
    by place, their words are counted once where runs overlap.
    """
    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - RUN), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(RUN)]))

    def repeated(o: Column) -> Column:
        def as_at(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(o, i)["hash"] == x["hash"], F.lit(False))
        return F.transform(F.filter(o, lambda x, i: as_at(x, i - 1) | as_at(x, i + 1)), lambda x: x["at"])

    def add(a: Column, at: Column) -> Column:
        return F.struct((at + RUN).alias("end"), (a["words"] + at + RUN - F.greatest(a["end"], at)).alias("words"))

    def covered(r: Column) -> Column:
        by_hash = F.sort_array(F.transform(r, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(F.sort_array(let(by_hash, repeated)), nothing, add, lambda a: a["words"])

    def counted(r: Column) -> Column:
        return F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))

    return let(words, lambda w: F.when(F.size(w) < RUN, 0).otherwise(let(runs(w), counted)))


def measured(docs: DataFrame, stratum: str) -> DataFrame:
    """Counts of every document and whether it fails a fixed rule: under 50 words, or over half of them repeated."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(NOT_SPACE))
    counts = (docs.select("doc_id", F.col(stratum).alias("stratum"), text.alias("text"))
              .select("doc_id", "stratum", F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
                      let(F.array_remove(F.split("text", SPACE + "+", -1), ""), lambda w: F.struct(
                          F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
                      let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.select("doc_id", "stratum", "n_symbols", "w.*", "l.*").withColumn("base_failed", failed)


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """The probability of at most ``k`` successes in ``n`` trials, summed term by term from logarithms."""
    odds = F.lit(rate / (1 - rate))

    def add(a: Column, i: Column) -> Column:
        return F.struct((a["log"] + F.log((n - i) / (i + 1) * odds)).alias("log"), (a["sum"] + F.exp(a["log"])).alias("sum"))

    first = F.struct((n * F.log(F.lit(1 - rate))).alias("log"), F.lit(0.0).alias("sum"))
    # the last term needs no successor, whose logarithm may not exist
    return F.aggregate(F.sequence(F.lit(0).cast("long"), k), first, add, lambda a: F.least(a["sum"], F.lit(1.0)))


def safe_cutoffs(examples: DataFrame, most_rejected: float = 0.05, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum and rule that reject few good documents for certain: stratum, rule, cutoff.

    ``examples`` has stratum, the counts of ``measured`` and good (1 or 0).  With probability
    1 - ``error``, the rules together reject at most the share ``most_rejected`` of the good
    documents in every stratum.
    """
    tried = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(float(c)).alias("cutoff"), F.coalesce(F.expr(value) > c, F.lit(False)).alias("over"))
                      for rule, (value, cutoffs) in RULES.items() for c in cutoffs])
    good, over = F.col("good") == 1, F.col("over")
    counts = (examples.where("good is not null").select("stratum", "good", F.inline(tried)).groupBy("stratum", "rule", "cutoff")
              .agg(F.count_if(good).alias("n"), F.count_if(good & over).alias("k"), F.count_if(~good & over).alias("poor")))
    tests = F.lit(len(RULES)) * examples.where("good is not null").select(F.count_distinct(F.coalesce(F.col("stratum").cast("string"), F.lit("")))).scalar()
    proven = counts.where("n > 0 and k < n").where(binomial_tail(F.col("k"), F.col("n"), most_rejected / len(RULES)) <= F.lit(error) / tests)
    best = F.max_by("cutoff", F.struct(F.col("poor") - F.col("k"), "cutoff"))
    return proven.where("poor > k").groupBy("stratum", "rule").agg(best.alias("cutoff"))


def quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", most_rejected: float = 0.05, error: float = 0.05) -> DataFrame:
    """Counts of every document and whether the rules keep it.

    ``labels`` has doc_id and quality (1 good, 0 poor).  Returns a row per row of ``docs``:
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, and kept:
    no fixed rule fails and no cutoff of the document's stratum is exceeded.

    Null and empty texts have no words and fail.  A null stratum is one of its own.  Repeated
    rows are judged alike.  Examples without a label or doc_id are left out.  Other columns
    are ignored.
    """
    counts = saved(measured(docs, stratum), "quality-counts")
    examples = counts.where("not base_failed").join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id")
    cutoffs = saved(safe_cutoffs(examples, most_rejected, error), "cutoffs").groupBy(F.col("stratum").alias("of")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    exceeded = F.lit(False)
    for rule, (value, _) in RULES.items():
        exceeded = exceeded | F.coalesce(F.expr(value) > F.col("cutoffs")[rule], F.lit(False))
    return counts.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        "doc_id", *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", (~F.col("base_failed") & ~exceeded).alias("kept"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over every document, with cutoffs from all labels."""
    return quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
