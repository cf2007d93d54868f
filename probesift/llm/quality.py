"""Text quality with supervised subword embeddings.

A document is the average of the learned vectors of its words and of the
character trigrams and five-grams inside them, hashed into a fixed table; a
softmax over two classes reads that average.  Both are trained by stochastic
gradient descent.  As the output is linear in the average, the trained table
folds into one number per bucket, and scoring a document adds up numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probesift.llm.tables import in_fold, labelled_examples, table
from probesift.llm.words import NOT_SPACE, mix, pieces, split_words

#: Most labelled examples of each class to learn from.
EXAMPLES = {0: 1000, 1: 2000}
BUCKETS = 1 << 18
GRAMS = (3, 5)
DIMENSIONS = 8
EPOCHS = 8
RATE = 0.5

_GRAM_VALUES = np.random.default_rng(11).integers(0, BUCKETS, (max(GRAMS), 256), dtype=np.int32)
_SPACE = ~NOT_SPACE


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``data`` and buckets: words, repeated words and character n-grams.

    Case and punctuation count, as they tell shouting and debris from prose.
    N-grams may begin or end with white space but don't span it.
    """
    words = split_words(data, offsets, NOT_SPACE, fold_case=False)
    yield words.start, (words.hash & np.uint64(BUCKETS - 1)).astype(np.int64)
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1])) + 1
    yield words.start[again], np.zeros(len(again), np.int64)
    space = np.concatenate([[0], np.cumsum(_SPACE[data])])
    for n in GRAMS:
        places = len(data) - n + 1
        if places > 0:
            bucket = np.full(places, n, np.int32)
            for k in range(n):
                bucket ^= _GRAM_VALUES[k][data[k : places + k]]
            inner = space[n - 1 : places + n - 1] == space[1 : places + 1]
            inner[np.concatenate([np.arange(max(0, o - n + 1), min(o, places)) for o in offsets[1:-1]] or [np.zeros(0, int)]).astype(int)] = False
            at = np.flatnonzero(inner)
            yield at, bucket[at].astype(np.int64)


def train(texts: list[str | None], labels: np.ndarray, seed: int = 5) -> np.ndarray:
    """Fit embeddings and softmax; return each bucket's part of the log odds, and the intercept last.

    Both classes weigh the same in the loss.  With labels of one class only, or
    none, every score is 0.5.
    """
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((2, DIMENSIONS + 1), np.float32)
    docs = []
    for text in texts:
        data = np.frombuffer((text or "").encode(), np.uint8)
        buckets = np.concatenate([b for _, b in features(data, np.array([0, len(data)]))])
        found, count = np.unique(buckets, return_counts=True)
        docs.append((found.astype(np.int32), (count / max(1, len(buckets))).astype(np.float32)))
    if len(np.unique(labels)) < 2:
        return np.zeros(BUCKETS + 1, np.float32)
    importance = len(labels) / (2 * np.bincount(labels, minlength=2))
    steps = EPOCHS * len(docs)
    for step, i in enumerate(np.concatenate([random.permutation(len(docs)) for _ in range(EPOCHS)])):
        bucket, share = docs[i]
        mean = np.append(share @ vectors[bucket], np.float32(1))
        scores = output @ mean
        probability = np.exp(scores - scores.max())
        error = probability / probability.sum()
        error[labels[i]] -= 1
        error *= np.float32(RATE * (1 - step / steps) * importance[labels[i]])
        back = error @ output[:, :DIMENSIONS]
        output -= np.outer(error, mean)
        vectors[bucket] -= np.outer(share / share.max(initial=1e-9), back) * np.float32(0.1)
    odds = output[1] - output[0]
    return np.append(vectors @ odds[:DIMENSIONS], odds[DIMENSIONS])


def _score(model, limit: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = model.value
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                total, count = np.zeros(rows.num_rows), np.zeros(rows.num_rows)
                for at, bucket in features(data, offsets):
                    sums = np.concatenate([[0.0], np.cumsum(parts[bucket], dtype=np.float64)])
                    edge = np.searchsorted(at, offsets)
                    total += np.diff(sums[edge])
                    count += np.diff(edge)
                scores = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + parts[-1], -30, 30)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores), pa.array((scores >= limit).astype(np.int32))], ["doc_id", "score", "predicted"])
    return run


def quality(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """Score every document's quality from 0 to 1.

    ``labels`` has doc_id and quality (1 good, 0 poor); at most ``EXAMPLES`` of
    each class are learned from.  Returns a row per row of ``docs``: doc_id,
    score, and predicted (1 from ``limit`` on).

    Null and empty texts get the score of a document without evidence.  Repeated
    rows are scored alike.  Other columns are ignored.
    """
    rows = labelled_examples(docs, labels, "quality", EXAMPLES)
    model = docs.sparkSession.sparkContext.broadcast(train([r[1] for r in rows], np.array([r[2] for r in rows], int)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_score(model, limit), f"doc_id {kind}, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; the rest is held out."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    scores = quality(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
