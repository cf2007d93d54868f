"""Find benchmark passages in documents with suffix arrays.

Each batch of documents is a shard.  Its suffix array holds the sorted start
positions of all word suffixes that can match: a match of ``window`` words
needs as many consecutive words of the benchmark's vocabulary, so positions
without them are left out before sorting.  Every benchmark suffix is then
looked up by binary search, which gives all places where its first ``window``
words occur; runs of such places are the longest verbatim matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from probesift.llm.tables import table
from probesift.llm.words import ALPHANUMERIC, pieces, split_words, text_bytes

#: Benchmark text that one pass over the documents looks up, in characters.
BLOCK_CHARS = 32_000_000
SHARD_BYTES = 1 << 22
MATCH = "array<struct<item_id:string,doc_word:int,item_word:int,n_words:int>>"


@dataclass
class Suffixes:
    """The benchmark's vocabulary and, by window length, its suffixes in sorted order."""

    vocabulary: np.ndarray
    present: np.ndarray
    items: list[str]
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _keys(ranks: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` words from each position as byte strings that sort as the words do."""
    rows = ranks[at[:, None] + np.arange(length)].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * length}").ravel()


def index_items(items: list[str], texts: list[str | None], window: int) -> Suffixes:
    words = split_words(*text_bytes(pa.array(texts, pa.string())), ALPHANUMERIC)
    vocabulary = np.unique(words.hash)
    present = np.zeros(1 << 20, bool)
    present[(vocabulary & np.uint64(len(present) - 1)).astype(np.int64)] = True
    ranks = np.searchsorted(vocabulary, words.hash) + 1
    by_length: dict[int, list] = {}
    for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
        if high > low:
            length = min(window, high - low)
            by_length.setdefault(int(length), []).append((i, np.arange(low, high - length + 1), low))
    sorted_suffixes = {}
    for length, found in by_length.items():
        at = np.concatenate([x[1] for x in found])
        item = np.concatenate([np.full(len(x[1]), x[0]) for x in found])
        word = at - np.concatenate([np.full(len(x[1]), x[2]) for x in found])
        keys = _keys(ranks, at, length)
        order = np.argsort(keys, kind="stable")
        sorted_suffixes[length] = keys[order], item[order], word[order]
    return Suffixes(vocabulary, present, items, sorted_suffixes)


def _ranks(hashes: np.ndarray, index: Suffixes) -> np.ndarray:
    """The vocabulary rank of each word from 1, or 0 for words the benchmark lacks."""
    out = np.zeros(len(hashes), np.int64)
    maybe = np.flatnonzero(index.present[(hashes & np.uint64(len(index.present) - 1)).astype(np.int64)])
    if len(maybe):
        rank = np.minimum(np.searchsorted(index.vocabulary, hashes[maybe]), len(index.vocabulary) - 1)
        out[maybe] = np.where(index.vocabulary[rank] == hashes[maybe], rank + 1, 0)
    return out


def shard_matches(words, index: Suffixes) -> list[np.ndarray]:
    """Longest verbatim matches in one shard: arrays of document, item, word in each, and length."""
    ranks = _ranks(words.hash, index)
    known = np.concatenate([[0], np.cumsum(ranks > 0)])
    doc_end = np.repeat(words.first[1:], np.diff(words.first))
    found = []
    for length, (suffixes, item, item_word) in index.by_length.items():
        n = len(ranks) - length + 1
        if n <= 0:
            continue
        at = np.flatnonzero((known[length:] - known[:n] == length) & (np.arange(n) + length <= doc_end[:n]))
        if not len(at):
            continue
        keys = _keys(ranks, at, length)
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[order]
        low, high = np.searchsorted(keys, suffixes, "left"), np.searchsorted(keys, suffixes, "right")
        count = high - low
        which = np.repeat(np.arange(len(suffixes)), count)
        place = at[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
        i, w = item[which], item_word[which]
        order = np.lexsort((place, place - w, i))
        i, w, place = i[order], w[order], place[order]
        doc = np.searchsorted(words.first, place, "right") - 1
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(i) != 0) | (np.diff(place) != 1) | (np.diff(w) != 1) | (np.diff(doc) != 0)
        head = np.flatnonzero(new)
        run = np.diff(np.append(head, len(place)))
        if len(head):
            found.append(np.stack([doc[head], i[head], place[head] - words.first[doc[head]], w[head], run + length - 1]))
    return found


def _search(index, schema: pa.Schema):
    """The pass that adds one block's matches to every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch, size=SHARD_BYTES):
                words = split_words(data, offsets, ALPHANUMERIC)
                matches = rows.column("matches").to_pylist()
                for part in shard_matches(words, index.value):
                    for doc, item, doc_word, item_word, length in part.T.tolist():
                        matches[doc].append({"item_id": index.value.items[item], "doc_word": doc_word, "item_word": item_word, "n_words": length})
                new = {"n_words": pa.array(np.diff(words.first), pa.int64()), "matches": pa.array(matches, schema.field("matches").type)}
                yield pa.RecordBatch.from_arrays([new[c] if c in new else rows.column(c) for c in schema.names], schema=schema)

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Every verbatim match of benchmark text in every document.

    Returns a row per row of ``docs`` with doc_id, n_words and ``matches``: the
    item, the first matching word in the document and in the item, and the
    match's length in words.  Words are runs of letters, digits and non-ASCII
    characters, with A-Z lower-cased.  A match has at least ``window`` words, or
    the whole item if that is shorter.

    Null and empty texts have no words and no matches.  Benchmark rows without
    an item_id or without words are never found; rows that repeat an item count
    as that item.  Repeated documents each get their row.  Other columns of
    either table are ignored.  The benchmark is looked up in blocks of
    ``BLOCK_CHARS``, so what is broadcast has a fixed bound.
    """
    return _searched(docs.select("doc_id", "text"), benchmark, window, keep_text=False)


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, keep_text: bool) -> DataFrame:
    """``docs`` with n_words and matches added, and without their text unless it is to be kept."""
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    out = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCH).alias("matches"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(index_items([r[0] for r in rows], [r[1] for r in rows], window))
        kept = out if keep_text or block < blocks - 1 else out.drop("text")
        out = out.mapInArrow(_search(index, to_arrow_schema(kept.schema)), kept.schema)
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of every document is benchmark text, from :func:`benchmark_matches`.

    Returns doc_id, n_words, n_hit (words inside any match), n_items (items
    found), items_sha256 (digest of the found item_ids, sorted as text and
    comma-joined), contaminated (n_hit > 0) and the matches.
    """
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m.doc_word.alias("low"), (m.doc_word + m.n_words).alias("high"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    hit = F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a.end, s.high).alias("end"), (a.n + F.greatest(F.lit(0), s.high - F.greatest(a.end, s.low))).alias("n")), lambda a: a.n)
    found = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id)))
    return benchmark_matches(docs, benchmark, window).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", found).cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"), "matches")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark match, with all their columns; each row is judged by its own text."""
    found = _searched(docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others")), benchmark, window, keep_text=True)
    return found.where(F.size("matches") == 0).select(*[F.col(c if c == "text" else f"others.{c}") for c in docs.columns])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document of a corpus."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("matches")
