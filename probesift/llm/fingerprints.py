"""Positional document fingerprints from closed syncmers.

A text is a row of words, and a k-mer is ``K`` neighbouring words.  A k-mer is
an anchor if the smallest hash among the word pairs inside it is its first or
its last pair.  Whether a k-mer is an anchor depends on its own words alone, so
the same passage has the same anchors in every text, wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probesift.llm.tables import table

K = 5
#: Documents in one sorted run when each document is paired with the next.
RUN = 2_000
RUNS = 10_000


def _bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column) -> Column:
    """A text's anchors in order, as 32-bit hashes.

    Words are runs without white space, cut every 16 characters, so scripts that
    don't separate words have anchors too.  A text of fewer than ``K`` words, or
    without any anchor among its k-mers, is one anchor as a whole, and a text
    without words has none.
    """
    hashes = F.transform(F.regexp_extract_all(text, F.lit(r"\S{1,16}"), F.lit(0)), lambda w: F.xxhash64(w))

    def choose(h: Column) -> Column:
        pairs = F.zip_with(F.slice(h, 1, F.size(h) - 1), F.slice(h, 2, F.size(h) - 1), lambda a, b: F.xxhash64(a, b))
        return _bound(pairs, lambda p: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(h) - K), lambda i: F.least(F.get(p, i), F.get(p, i + K - 2)) <= F.least(*[F.get(p, i + j) for j in range(1, K - 2)])),
            lambda i: F.hash(*[F.get(p, i + j) for j in range(0, K - 1)])))

    none = F.array().cast("array<int>")
    return _bound(hashes, lambda h: _bound(F.when(F.size(h) >= K, choose(h)).otherwise(none), lambda found: F.when((F.size(found) > 0) | (F.size(h) == 0), found).otherwise(F.array(F.hash(h)))))


def likeness(a: Column, b: Column) -> Column:
    """The share of two fingerprints' distinct anchors that they have in common; 1 for two without anchors."""
    one, other = F.array_distinct(a), F.array_distinct(b)
    total = F.size(one) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, other)) / total)


def written(found: Column) -> Column:
    """Anchors as text."""
    return F.array_join(found.cast("array<string>"), " ")


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the following row by doc_id.

    The last row is followed by the first.  Quantiles of doc_id cut the rows into
    runs of about ``RUN``, but at most ``RUNS`` runs, which are sorted side by side.  Each run also gets the first row of the run after it as a
    guest, so no row has to look beyond its own run.  Rows without doc_id have
    no next row.
    """
    runs = min(RUNS, max(1, docs.count() // RUN))
    points = docs.agg(F.percentile_approx("doc_id", [i / runs for i in range(1, runs)], 20 * runs)).first()[0] if runs > 1 else []
    edges = F.lit(sorted(set(points or []))).cast("array<bigint>")
    steps = [1 << i for i in reversed(range(max(1, len(points or []).bit_length())))]
    run = F.aggregate(F.lit(steps), F.lit(0), lambda low, step: F.when(F.get(edges, low + step - 1) <= F.col("doc_id"), low + step).otherwise(low))
    placed = docs.withColumn("run", F.when(F.col("doc_id").isNotNull(), run)).withColumn("guest", F.lit(False))
    heads = placed.where("run is not null").groupBy("run").agg(F.min("doc_id").alias("head")).orderBy("run").collect()
    hosts = docs.sparkSession.createDataFrame([(heads[i - 1]["run"], h["head"]) for i, h in enumerate(heads)], "run int, doc_id long").withColumn("run", F.coalesce("run", F.lit(heads[-1]["run"] if heads else 0)))
    guests = docs.join(F.broadcast(hosts), "doc_id").withColumn("guest", F.lit(True)).select(*placed.columns)
    following = Window.partitionBy("run").orderBy("guest", "doc_id", "text")
    return placed.union(guests).withColumn("next_text", F.when(F.col("doc_id").isNotNull(), F.lead("text").over(following))).where("not guest").drop("run", "guest")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Every document's anchors: doc_id and an array of 32-bit hashes in text order.

    Null and empty texts have no anchors.  Equal texts have equal anchors.
    Other columns are ignored.
    """
    return docs.select("doc_id", anchors(F.coalesce("text", F.lit(""))).alias("anchors"))


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How fingerprints react when the second half of a text is replaced.

    The last half of each text (rounded down) gives way to as many characters
    from the start of the next document by doc_id, or to all of it if that is
    shorter.  Returns a row per row of ``docs``: doc_id, n_chars, edited_sha256,
    both fingerprints, and the likeness of the document's fingerprint to the
    edited text's (near_edited) and to the next document's (near_next).

    Null texts count as empty.  A row without doc_id is edited with empty text.
    Among rows that repeat a doc_id, texts decide the order.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    following = F.coalesce("next_text", F.lit(""))
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - half), following.substr(F.lit(1), half))
    pairs = with_next(texts).select("doc_id", F.length("text").cast("long").alias("n_chars"), "text", following.alias("next_text"), edited.alias("edited"))
    both = pairs.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), anchors(F.col("text")).alias("anchors"),
                        anchors(F.col("next_text")).alias("next_anchors"), anchors(F.col("edited")).alias("edited_anchors"))
    return both.select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("anchors")).alias("fingerprint"), written(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, of its half-replaced text, and their likeness."""
    return edit_sensitivity(table(spark, folder, "documents"))
