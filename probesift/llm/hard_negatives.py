"""Hard negatives for training embeddings: wrong neighbours that score nearly as high as right ones.

Anchors are searched against all vectors by threshold joins.  Each task indexes a
chunk of its vectors by dimension, strongest dimensions first.  A vector's last
dimensions are left out of the index as long as their norm can't lift any product to
the threshold.  Partial products are summed up over the indexed dimensions; pairs that
the norms of what remains can't lift to the threshold are dropped, and the others are
finished.  Thresholds start high and are lowered until every wanted list is full, and
full lists raise the thresholds of the chunks that follow.

Anchors come in blocks of bounded size; each block is a pass over the vectors for its
positives and one for its negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probesift.llm.tables import saved, table

#: Most anchors that are sent to the workers at once (on average: they are dealt out by hash).
ANCHORS = 20_000
#: Vectors of an index, and anchors that search it together.
CHUNK, TOGETHER = 16_384, 256
#: Dimensions that are summed up before pairs are pruned.
STEP = 16


def _whole(vectors: np.ndarray) -> np.ndarray:
    """Integers as floats of a type that holds all their inner products exactly (up to 2^53)."""
    largest = np.einsum("ij,ij->i", vectors, vectors).max(initial=0)
    return vectors.astype(np.float32 if largest < 1 << 24 else np.float64)


class Index:
    """An inverted index of vectors for inner products of at least ``ratio`` times an anchor's norm.

    List ``d`` holds the vectors that index the dimensions ``d * STEP`` onwards; as vectors with
    more indexed dimensions come first, each list is a run from the start.
    """

    def __init__(self, vectors: np.ndarray, ratio: float):
        self.order = np.argsort(-np.einsum("ij,ij->j", vectors, vectors, dtype=np.float64), kind="stable")
        vectors = vectors[:, self.order]
        squares = np.cumsum(vectors[:, ::-1].astype(np.float64) ** 2, 1)[:, ::-1]
        edges = np.arange(0, vectors.shape[1], STEP)
        rest = np.sqrt(np.column_stack([squares[:, edges], np.zeros(len(vectors))]))
        indexed = (rest >= ratio).sum(1) if ratio > 0 else np.full(len(vectors), len(edges))
        indexed = np.minimum(indexed, len(edges))
        self.rows = np.argsort(-indexed, kind="stable")
        self.vectors, self.rest, self.indexed = vectors[self.rows], rest[self.rows], indexed[self.rows]
        self.lengths = np.searchsorted(-self.indexed, -np.arange(len(edges)), "left")

    def search(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of anchor and vector whose product is at least the anchor's threshold, with the product."""
        anchors = anchors[:, self.order]
        norms = np.sqrt(np.cumsum(anchors[:, ::-1].astype(np.float64) ** 2, 1)[:, ::-1])
        norms = np.column_stack([norms[:, ::STEP], np.zeros(len(anchors))])
        live = np.arange(self.lengths[0] if len(self.lengths) else 0)
        sums = np.zeros((len(anchors), len(live)), anchors.dtype)
        for d, length in enumerate(self.lengths):
            here = np.searchsorted(live, length)
            part = slice(d * STEP, (d + 1) * STEP)
            sums[:, :here] += anchors[:, part] @ self.vectors[live[:here], part].T
            done = np.minimum(self.indexed[live], d + 1)
            bound = norms[:, done] * self.rest[live, done] * (1 + 1e-6)
            possible = sums + bound >= least[:, None]
            keep = possible.any(0)
            if keep.mean() < 0.5 or d == len(self.lengths) - 1:
                live, sums, possible = live[keep], sums[:, keep], possible[:, keep]
        if not len(live):
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64)
        anchor, at = np.nonzero(possible)
        scores = sums[anchor, at].astype(np.int64)
        left = self.indexed[live[at]] * STEP
        for d in np.unique(left[left < self.vectors.shape[1]]):  # dimensions outside the index
            those = left == d
            scores[those] += np.einsum("ij,ij->i", anchors[anchor[those], d:], self.vectors[live[at[those]], d:]).astype(np.int64)
        reached = scores >= least[anchor]
        return anchor[reached], self.rows[live[at[reached]]], scores[reached]


@dataclass
class Lists:
    """The lists to fill: the ``size`` best vectors of an anchor with scores from ``low`` to ``high``.

    ``anchor`` is the anchor's place in the block, in ascending order.  ``same`` asks for
    vectors with the anchor's label, otherwise for those with another.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: int
    same: bool


def _best(which: np.ndarray, ids: np.ndarray, scores: np.ndarray, size: int) -> np.ndarray:
    """Places of the ``size`` best entries of every list: highest score first, ties by smaller id."""
    order = np.lexsort((ids, -scores, which))
    which = which[order]
    place = np.arange(len(which)) - np.searchsorted(which, which)
    return order[place < size]


def _fill(block):
    """Fill a task's lists from its vectors, chunk by chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        want: Lists = block.value
        count = len(want.anchor)
        held = tuple(np.zeros(0, np.int64) for _ in range(3))  # list, vec_id, score
        for ids, labels, vectors in _chunks(batches, want.vectors.shape[1]):
            both = _whole(np.concatenate([want.vectors, vectors]))
            anchors, vectors = both[: len(want.vectors)], both[len(want.vectors) :]
            norms = np.sqrt(np.einsum("ij,ij->i", anchors, anchors, dtype=np.float64))
            most = norms * math.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64).max(initial=0)) + 1
            full = np.bincount(held[0], minlength=count) >= want.size
            worst = np.full(count, np.iinfo(np.int64).max)
            np.minimum.at(worst, held[0], held[2])
            # a full list only takes what reaches its last entry; others start near the top of their range
            start = np.where(full, worst, np.minimum(want.high, most[want.anchor] / 2) - most[want.anchor] / 16)
            open_lists = np.flatnonzero(want.high >= want.low)
            step = most / 8
            while len(open_lists):
                least = np.full(len(anchors), np.inf)
                np.minimum.at(least, want.anchor[open_lists], np.maximum(start, want.low)[open_lists])
                asked = np.flatnonzero(np.isfinite(least))
                index = Index(vectors, float((least[asked] / np.maximum(norms[asked], 1e-9)).min()))
                is_open = np.zeros(count, bool)
                is_open[open_lists] = True
                new = [held]
                for at in range(0, len(asked), TOGETHER):
                    some = asked[at : at + TOGETHER]
                    anchor, row, score = index.search(anchors[some], least[some])
                    anchor = some[anchor]
                    fits = ((labels[row] == want.labels[anchor]) == want.same) & (ids[row] != want.ids[anchor])
                    anchor, row, score = anchor[fits], row[fits], score[fits]
                    first, last = np.searchsorted(want.anchor, anchor, "left"), np.searchsorted(want.anchor, anchor, "right")
                    pair = np.repeat(np.arange(len(anchor)), last - first)
                    which = first[pair] + np.arange(len(pair)) - np.searchsorted(pair, pair)
                    fits = is_open[which] & (score[pair] >= want.low[which]) & (score[pair] <= want.high[which])
                    which, pair = which[fits], pair[fits]
                    top = _best(which, ids[row[pair]], score[pair], want.size)
                    new.append((which[top], ids[row[pair[top]]], score[pair[top]]))
                lists, found, scores = (np.concatenate(x) for x in zip(*new))
                top = _best(lists, found, scores, want.size)
                lists, found, scores = lists[top], found[top], scores[top]
                reached = least[want.anchor]
                enough = np.bincount(lists[scores >= reached[lists]], minlength=count) >= want.size
                ended = ~is_open | enough | (reached <= np.maximum(want.low, -most[want.anchor]))
                # lists that aren't full yet are searched again from a lower threshold, so only ended ones keep their entries
                keep = ended[lists]
                before = ~ended[held[0]]
                held = tuple(np.concatenate([x[keep], y[before]]) for x, y in zip((lists, found, scores), held))
                open_lists = np.flatnonzero(~ended)
                start = reached - step[want.anchor]
                step = step * 2
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["list", "vec_id", "score"])
    return run


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and integer vectors, ``CHUNK`` rows at a time."""
    held, rows = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK):
            held.append(batch.slice(at, CHUNK))
            rows += held[-1].num_rows
            if rows >= CHUNK:
                yield _numbers(held, width)
                held, rows = [], 0
    if rows:
        yield _numbers(held, width)


def _numbers(batches: list[pa.RecordBatch], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    lists = rows.column("embedding")
    values = np.floor(256 * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((rows.num_rows, width))
    row = np.repeat(np.arange(rows.num_rows), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    vectors[row[place < width], place[place < width]] = values[place < width]
    return rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), vectors


def _merged(vectors: DataFrame, lists: Lists) -> DataFrame:
    """Every list's best vectors over all tasks: list, vec_id, score and rank from 1."""
    sent = vectors.sparkSession.sparkContext.broadcast(lists)
    best = Window.partitionBy("list").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInArrow(_fill(sent), "list long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= lists.size))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For every anchor and each of its positives, the highest-scoring vectors of other labels in a window.

    ``vectors`` has vec_id, embedding and label; components count as floor(256 x), and
    scores are inner products.  An anchor's positives are its best other vectors of the same
    label.  Their negatives score from ``low`` to ``high`` per cent of the positive's score.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; ties go to the smaller vec_id.

    Rows with a null id, label or vector, or a component that is null or not finite, take no
    part.  Shorter vectors count as padded with zeros.  Rows that share a vec_id with an
    anchor aren't its neighbours; of repeated anchors, one counts.  A negative positive score has no window.
    Scores are exact up to 2^53.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
                            is_anchor.alias("is_anchor")).where("vec_id is not null and label is not null and embedding is not null").where(~broken)
    chosen = saved(usable.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a")), "anchors")
    count, width = chosen.agg(F.count("*"), F.max(F.size("a.embedding"))).first()
    usable = usable.drop("is_anchor")
    blocks = max(1, math.ceil(count / ANCHORS))
    kind = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    results = []
    for block in range(blocks if width else 0):
        some = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "a.*").orderBy("vec_id").toArrow()
        if not some.num_rows:
            continue
        ids, labels, anchors = _numbers(some.to_batches(), width)
        every = np.arange(len(ids))
        right = _merged(usable, Lists(ids, labels, anchors, every, np.full(len(ids), -np.inf), np.full(len(ids), np.inf), positives, True))
        right = right.orderBy("list", "rank").toArrow()
        anchor, positive, score = (right.column(c).to_numpy() for c in ("list", "vec_id", "score"))
        lowest, highest = -(-low * score // 100), high * score // 100
        wrong = _merged(usable, Lists(ids, labels, anchors, anchor, lowest, highest, negatives, False))
        asked = spark.createDataFrame(pa.table({"list": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
        results.append(saved(wrong.join(F.broadcast(asked), "list").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    out = spark.createDataFrame([], kind)
    for result in results:
        out = out.union(result)
    return out


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Every seventh vector's label is moved on by one, so that each label also holds vectors
    that were made for another.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, folder, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)
