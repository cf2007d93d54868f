"""Toxicity by nearest labelled examples.

Documents are TF-IDF vectors over the whole vocabulary of the labelled examples:
words and word beginnings, so that inflected forms meet.  Terms count for more
the more toxic examples prefer them.  A document's score is the vote of its
nearest examples by exact cosine, weighted by likeness, with the usual share of
toxic text as one more voter.

The examples' inverted index keeps every term's examples and its largest weight
in each block of examples.  A search adds up a document's heaviest terms, bounds
what the others can add by the block maxima, and computes the full cosine of the
examples that can still be among the nearest.  So the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from probesift.llm.tables import in_fold, labelled_examples, table
from probesift.llm.words import ALPHANUMERIC, Words, mix, pieces, split_words

#: Most labelled examples of each class that the index holds.
EXAMPLES = {1: 2500, 0: 4000}
#: Lengths in bytes of the word beginnings that count as terms beside whole words.
BEGINNINGS = (5,)
BLOCK = 64
NEIGHBOURS = 15
#: Length of the part of a document's vector whose postings a search leaves to the bounds.
TAIL = 0.02
#: Weight of terms that toxic examples don't prefer, and the log ratio of rates from which they do.
NEUTRAL, PREFERRED = 0.001, 0.5
#: Label of the voter that every document has: the usual share of toxic text.
BASE_RATE = 0.03
SCORES = "doc_id {}, score double, predicted int, evidence array<struct<doc_id:{},likeness:double,label:int>>"


def terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of word numbers and term hashes: whole words, then beginnings by length."""
    yield np.arange(len(words.hash)), words.hash
    length = words.end - words.start
    lower = np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data).astype(np.uint64)
    key = np.zeros(len(length), np.uint64)
    at = np.arange(len(length))
    for n in range(max(BEGINNINGS)):
        long = length[at] > n
        at, key = at[long], key[long]
        key = (key ^ lower[words.start[at] + n]) * np.uint64(0x100000001B3)
        if n + 1 in BEGINNINGS:
            yield at, mix(key + np.uint64(n + 1))


def spans(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places ``start[i] : start[i] + count[i]`` of all i, one after the other."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


@dataclass
class Lists:
    """Numbers and weights of many keys; key ``k`` has the places ``first[k]:first[k + 1]``."""

    first: np.ndarray
    number: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, number: np.ndarray, weight: np.ndarray, n: int) -> Lists:
        first = np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=n))])
        number, weight = number.astype(np.int32, copy=False), weight.astype(np.float32, copy=False)
        if (keys[1:] >= keys[:-1]).all():
            return cls(first, number, weight)
        order = np.argsort(keys, kind="stable")
        return cls(first, number[order], weight[order])

    def sums(self, keys: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
        """For each number below ``n``, the sum of its weights under ``keys`` times theirs."""
        count = self.first[keys + 1] - self.first[keys]
        at = spans(self.first[keys], count)
        return np.bincount(self.number[at], self.weight[at] * np.repeat(weight, count), n)


@dataclass
class Index:
    """Labelled examples with words: postings and block maxima by term, and terms by example."""

    terms: np.ndarray
    weight: np.ndarray
    labels: np.ndarray
    ids: list
    postings: Lists
    maxima: Lists
    examples: Lists

    def __post_init__(self):
        self.query = np.zeros(len(self.terms), np.float32)
        self.length, self.spread = np.diff(self.examples.first), np.diff(self.postings.first)

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that are terms of the index, and their term numbers."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        number = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        same = np.flatnonzero(self.terms[number] == hashes)
        return same, number[same]

    def vector(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and unit-length weights of one document's term occurrences."""
        number, count = np.unique(numbers, return_counts=True)
        weight = (1 + np.log(count)) * self.weight[number]
        return number, weight / np.sqrt((weight**2).sum())

    def cosines(self, examples: np.ndarray) -> np.ndarray:
        """Exact cosines of some examples and the document whose weights are in ``query``."""
        if not len(examples):
            return np.zeros(0)
        start = self.examples.first[examples]
        count = self.examples.first[examples + 1] - start
        at = spans(start, count)
        return np.round(np.add.reduceat(self.query[self.examples.number[at]] * self.examples.weight[at], np.cumsum(count) - count), 6)

    def nearest(self, number: np.ndarray, weight: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The ``k`` examples with the largest cosine above 0, ties by position."""
        n = len(self.labels)
        order = np.argsort(-weight, kind="stable")
        rest = 1 - np.cumsum(weight[order] ** 2)
        cut = 1 + int(np.argmax(rest <= TAIL**2))
        head, tail = order[:cut], order[cut:]
        partial = self.postings.sums(number[head], weight[head], n)
        first = np.argpartition(-partial, k - 1)[:k] if n > k else np.arange(n)
        self.query[number] = weight
        cosine = np.zeros(n)
        cosine[first] = self.cosines(first)
        least = max(cosine[first].min() - 1e-5, 1e-9)
        left = partial >= least - np.sqrt(max(rest[cut - 1], 0))
        left[first] = False
        others = np.flatnonzero(left)
        if len(others) > k:
            bound = self.maxima.sums(number[tail], weight[tail], -(-n // BLOCK))
            others = others[partial[others] + bound[others // BLOCK] >= least]
        if self.length[others].sum() > self.spread[number[tail]].sum():
            # too many are left: reading the other terms' postings costs less
            cosine[others] = np.round(partial + self.postings.sums(number[tail], weight[tail], n), 6)[others]
        else:
            cosine[others] = self.cosines(others)
        self.query[number] = 0
        near = np.concatenate([first, others])
        cosine = cosine[near]
        return [(float(cosine[i]), int(near[i])) for i in np.lexsort((near, -cosine))[:k] if cosine[i] > 0]


def build_index(ids: list, texts: Iterable[str | None], labels: np.ndarray) -> Index:
    """Index every example that has words.

    A term weighs its inverse document frequency times how much more often toxic
    examples have it.  For these two counts, examples of a class that share their
    smallest word-pair hash are copies or near copies with a high chance and count
    once, so a copied text doesn't make its own words look toxic.

    Arrays with an entry per example and term are kept narrow and dropped early, as
    the caller's memory has to hold them; wider ones are made for ``BLOCK`` examples at a time.
    """
    hashes, times, rows, counted, seen = [], [], [], [], set()
    for i, text in enumerate(texts):
        groups, least = [], []
        for _, data, offsets in pieces(pa.RecordBatch.from_arrays([pa.array([text], pa.string())], ["text"])):
            words = split_words(data, offsets, ALPHANUMERIC)
            pairs = mix(words.hash[:-1] * np.uint64(3) + words.hash[1:]) if len(words.hash) > 1 else words.hash
            if len(pairs):
                least.append(int(pairs.min()))
                groups.append(np.concatenate([h for _, h in terms(words)]))
        if groups:
            each, count = np.unique(np.concatenate(groups), return_counts=True)
            hashes.append(each)
            times.append(count.astype(np.int32))
            rows.append(i)
            counted.append((int(labels[i]), min(least)) not in seen)
            seen.add((int(labels[i]), min(least)))
    n, labels, counted = len(rows), np.asarray(labels, int)[rows], np.array(counted, bool)
    first = np.cumsum([0, *map(len, hashes)])
    example = np.repeat(np.arange(n, dtype=np.int32), np.diff(first))
    parts = [(i, slice(first[i], first[min(i + BLOCK, n)])) for i in range(0, n, BLOCK)]
    times = np.concatenate(times or [np.zeros(0, np.int32)])
    hashes = np.concatenate(hashes or [np.zeros(0, np.uint64)])
    vocabulary = np.unique(hashes)
    term = np.empty(len(hashes), np.int32)
    for _, part in parts:
        term[part] = np.searchsorted(vocabulary, hashes[part])
    del hashes
    of = lambda label: np.bincount(term[(counted & (labels == label))[example]], minlength=len(vocabulary))
    toxic, other = of(1), of(0)
    n_toxic, n_other = (int((counted & (labels == y)).sum()) for y in (1, 0))
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((other + 0.5) / (n_other + 1))
    # a copy may have terms that no counted example has
    idf = np.log((1 + n_toxic + n_other) / np.maximum(toxic + other, 1))
    weights = idf * (NEUTRAL + np.maximum(ratio - PREFERRED, 0))
    weight = np.empty(len(term), np.float32)
    for start, part in parts:
        own, at = (1 + np.log(times[part])) * weights[term[part]], example[part] - start
        weight[part] = own / np.sqrt(np.bincount(at, own**2))[at]
    del times
    postings = Lists.of(term, example, weight, len(vocabulary))
    key = np.repeat(np.arange(len(vocabulary), dtype=np.int32), np.diff(postings.first))
    block = postings.number // BLOCK
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (block[1:] != block[:-1])
    starts = np.flatnonzero(new)
    highest = np.maximum.reduceat(postings.weight, starts) if len(starts) else postings.weight
    return Index(vocabulary, weights, labels, [ids[i] for i in rows], postings,
                 Lists.of(key[starts], block[starts], highest, len(vocabulary)), Lists.of(example, term, weight, n))


def _scored(known: Index, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list]]:
    """Runs of rows with their scores and evidence."""
    for batch in batches:
        for rows, data, offsets in pieces(batch):
            words = split_words(data, offsets, ALPHANUMERIC)
            doc = words.doc()
            hits = [(doc[at[place]], number) for at, hashes in terms(words) for place, number in [known.lookup(hashes)]]
            docs, numbers = (np.concatenate(x) for x in zip(*hits))
            order = np.argsort(docs, kind="stable")
            docs, numbers = docs[order], numbers[order]
            scores, evidence = np.full(rows.num_rows, BASE_RATE), [[] for _ in range(rows.num_rows)]
            for d in np.unique(docs):
                near = known.nearest(*known.vector(numbers[np.searchsorted(docs, d) : np.searchsorted(docs, d, "right")]), NEIGHBOURS)
                scores[d] = (sum(c * known.labels[i] for c, i in near) + BASE_RATE) / (sum(c for c, _ in near) + 1)
                evidence[d] = [{"doc_id": known.ids[i], "likeness": c, "label": int(known.labels[i])} for c, i in near[:3]]
            yield rows, scores, evidence


def _score(index, schema: pa.Schema, limit: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, scores, evidence in _scored(index.value, batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores), pa.array((scores >= limit).astype(np.int32)),
                                              pa.array(evidence, schema.field("evidence").type)], schema=schema)
    return run


def _keep(index, limit: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, scores, _ in _scored(index.value, batches):
            yield rows.filter(pa.array(scores < limit))
    return run


def _learned(docs: DataFrame, labels: DataFrame):
    """The broadcast index of the labelled examples."""
    rows = labelled_examples(docs, labels, "toxic", EXAMPLES)
    ids, labels = [r[0] for r in rows], np.array([r[2] for r in rows], int)
    rows.reverse()
    texts = (rows.pop()[1] for _ in ids)  # each text is dropped once it is read
    return docs.sparkSession.sparkContext.broadcast(build_index(ids, texts, labels))


def toxicity(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """Score every document's toxicity by its nearest labelled examples.

    ``labels`` has doc_id and toxic (0 or 1); at most ``EXAMPLES`` of each class
    are learned from.  Returns a row per row
    of ``docs``: doc_id, score from 0 to 1, predicted (1 from ``limit`` on) and
    evidence, the three nearest examples.

    Null and empty texts, and texts that share no term with an example, get a
    score near 0 and no evidence; without toxic examples every score is near 0.  Repeated rows are
    scored alike.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    empty = docs.sparkSession.createDataFrame([], SCORES.format(kind, kind))
    return docs.select("doc_id", "text").mapInArrow(_score(_learned(docs, labels), to_arrow_schema(empty.schema), limit), empty.schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """The documents that aren't predicted toxic, with all their columns; each row is judged by its own text."""
    return docs.mapInArrow(_keep(_learned(docs, labels), limit), docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    scores = toxicity(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")
