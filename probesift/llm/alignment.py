"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut the same bytes.  Where both end a token, the text falls into
groups: the fewest tokens of one that cover whole tokens of the other.  The
places are found by divide and conquer: an end of the first tokenizer near the
middle of an interval is looked up among the second's ends by bisection, and both
halves are searched in the same way.  An interval without a shared end is a group.
All intervals of one depth are handled at once.

Inside a group, every pair of tokens that share bytes is linked.  How many documents
hold a pair linked is counted over the whole corpus.  Documents are kept in blocks
of bounded size, and each block asks only for the counts of its own pairs, so that
nothing that grows with the corpus is broadcast.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probesift.llm.tables import saved, table
from probesift.llm.words import pieces

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: How byte-level vocabularies of this kind split a text into words before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_DOCUMENT = ["n_a", "n_b", "n_groups", "n_links"]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others are numbered from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Tokenizers:
    """A byte-level BPE tokenizer (A) and a piece tokenizer (B) with the bytes of their tokens.

    A's file must list its merges in the order of their ids, as byte-level vocabularies do.
    """

    def __init__(self, byte_level: bytes, piece_model: bytes):
        import sentencepiece
        import tiktoken

        model = json.loads(byte_level)["model"]
        merged = [model["vocab"][m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level vocabulary's ids don't follow the order of its merges")
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in name): i for name, i in model["vocab"].items() if i < 256 or i <= merged[-1]}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_b = [_piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length_a[list(ranks.values())] = [len(t) for t in ranks]
        self.length_b = np.array([len(t) for t in self.bytes_b])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of both for every text; none where a text is empty or B changes its bytes, which A never does."""
        for text in texts:
            b = self.b.encode(text or "")
            same = text and b"".join(map(self.bytes_b.__getitem__, b)) == b" " + text.encode()
            yield (self.a.encode_ordinary(" " + text), b) if same else ([], [])


@lru_cache(1)
def _loaded(byte_level: bytes, piece_model: bytes) -> Tokenizers:
    """A worker keeps its tokenizers from task to task."""
    return Tokenizers(byte_level, piece_model)


def _near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval, the place strictly between low and high, nearest to its middle, whose end in ``a`` is also in ``b``; else -1."""
    cut = np.full(len(low), -1)
    middle = (low + high) // 2
    searching = np.arange(len(low))
    step = 0
    while len(searching):
        for at in {1: middle + step, -1: middle - step}.values():
            inside = searching[(at[searching] > low[searching]) & (at[searching] < high[searching]) & (cut[searching] < 0)]
            ends = a[at[inside]]
            shared = b[np.searchsorted(b, ends)] == ends
            cut[inside[shared]] = at[inside[shared]]
        step += 1
        searching = searching[(cut[searching] < 0) & ((middle + step < high)[searching] | (middle - step > low)[searching])]
    return cut


def shared_cuts(a: np.ndarray, b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in ``a`` of all ends that ``b`` has too, in order.

    ``a`` and ``b`` are increasing token ends; ``known`` are places in ``a`` of ends
    known to be shared (those of whole documents), the last one included.
    """
    low, high = np.concatenate([[-1], known[:-1]]), known
    cuts = [known]
    while len(low):
        cut = _near_middle(a, b, low, high)
        found = cut >= 0
        low, cut, high = low[found], cut[found], high[found]
        cuts.append(cut)
        low, high = np.concatenate([low, cut]), np.concatenate([cut, high])
        wide = high - low > 1
        low, high = low[wide], high[wide]
    return np.sort(np.concatenate(cuts))


@dataclass
class Aligned:
    """The aligned tokens of some documents.

    Document ``d`` has the tokens ``first_a[d]:first_a[d + 1]`` of A, and likewise for B,
    groups and links.  Group ``g`` ends with the tokens ``last_a[g]`` and ``last_b[g]``.
    Link ``k`` joins the tokens ``link_a[k]`` and ``link_b[k]``.
    """

    ids_a: np.ndarray
    ids_b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    first_group: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    first_link: np.ndarray


def align(tokens: list[tuple[list[int], list[int]]], length_a: np.ndarray, length_b: np.ndarray) -> Aligned:
    """Group and link the tokens of documents, given as ids of A and B that cover the same bytes."""
    ids_a = np.array([i for a, _ in tokens for i in a], np.int64)
    ids_b = np.array([i for _, b in tokens for i in b], np.int64)
    first_a = np.cumsum([0, *(len(a) for a, _ in tokens)])
    first_b = np.cumsum([0, *(len(b) for _, b in tokens)])
    end_a, end_b = np.cumsum(length_a[ids_a]), np.cumsum(length_b[ids_b])
    last_a = shared_cuts(end_a, end_b, np.unique(first_a[first_a > 0]) - 1) if len(ids_a) else np.zeros(0, int)
    last_b = np.searchsorted(end_b, end_a[last_a])
    here = np.zeros((2, end_a[-1] + 1 if len(end_a) else 0), bool)
    here[0, end_a], here[1, end_b] = True, True
    is_end = here[:, here.any(0)]  # a column per place where either ends: each is the last byte that one pair shares
    link_a, link_b = np.cumsum(is_end, 1) - is_end
    return Aligned(ids_a, ids_b, first_a, first_b, last_a, last_b, np.searchsorted(last_a, first_a),
                   link_a, link_b, np.searchsorted(link_a, first_a))


class _Written:
    """Writes groups as text: A ids, a bar, B ids, and a semicolon between groups."""

    def __init__(self, size: int):
        self.parts = [f"{i}{mark}".encode() for i in range(size) for mark in ",|;"]

    def __call__(self, t: Aligned) -> list[bytes]:
        group_a = np.searchsorted(t.last_a, np.arange(len(t.ids_a)))
        group_b = np.searchsorted(t.last_b, np.arange(len(t.ids_b)))
        before_a = np.concatenate([[0], t.last_b + 1])[group_a]
        codes = np.empty(len(t.ids_a) + len(t.ids_b), np.int64)
        codes[np.arange(len(t.ids_a)) + before_a] = t.ids_a * 3
        codes[np.arange(len(t.ids_b)) + t.last_a[group_b] + 1] = t.ids_b * 3
        codes[t.last_a + np.concatenate([[0], t.last_b[:-1] + 1])[: len(t.last_a)]] += 1
        codes[t.last_b + t.last_a + 1] += 2
        edge = t.first_a + t.first_b
        return [b"".join(map(self.parts.__getitem__, codes[lo:hi].tolist()))[:-1] for lo, hi in zip(edge[:-1], edge[1:])]


def _blocks(files, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _loaded(*files.value)
        written = _Written(max(len(both.length_a), len(both.length_b)))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, _, _ in pieces(batch):
                t = align(list(both.encode(rows.column("text").to_pylist())), both.length_a, both.length_b)
                pairs, link = np.unique(t.ids_a[t.link_a] << 32 | t.ids_b[t.link_b], return_inverse=True)
                doc = np.repeat(np.arange(rows.num_rows), np.diff(t.first_link))
                seen = np.bincount(np.unique(doc * max(1, len(pairs)) + link) % max(1, len(pairs)), minlength=len(pairs))
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in written(t)]
                columns = {
                    "block": pa.array([number]), "doc_id": pa.array([rows.column("doc_id").to_pylist()], pa.list_(kind)),
                    **{name: pa.array([np.diff(first)], pa.list_(pa.int64())) for name, first in
                       zip(_DOCUMENT, (t.first_a, t.first_b, t.first_group, t.first_link))},
                    "groups_sha256": pa.array([digests]), "pairs": pa.array([pairs], pa.list_(pa.int64())),
                    "seen": pa.array([seen], pa.list_(pa.int64())),
                    "links": pa.array([link.astype(np.min_scalar_type(len(pairs))).tobytes()]),
                }
                yield pa.RecordBatch.from_pydict(columns)
                number += 1
    return run


def _totals(kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                numbers = {name: row[name].values.to_numpy() for name in _DOCUMENT}
                size = len(row["pairs"].values) if row["pairs"].is_valid else 0
                link = np.frombuffer(row["links"].as_py(), np.min_scalar_type(size)).astype(np.int64)
                count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
                if size:
                    known = row["known"].values
                    at = known.field("at").to_numpy()
                    count[at], best[at] = known.field("docs").to_numpy(), known.field("best").to_numpy()
                edge = np.concatenate([[0], np.cumsum(numbers["n_links"])])
                sums = {name: np.diff(np.concatenate([[0], np.cumsum(values[link])])[edge]) for name, values in
                        (("n_best", best), ("count_sum", count))}
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_id"].values.cast(kind), **numbers, **sums, "groups_sha256": row["groups_sha256"].values})
    return run


def token_alignment(docs: DataFrame, byte_level: str, piece_model: str) -> DataFrame:
    """Align a byte-level BPE tokenizer (A) with a piece tokenizer (B) over every document.

    ``byte_level`` and ``piece_model`` are the paths of the tokenizers' files on the
    driver's machine.  A reads a space and the text; B adds that space itself.
    Returns a row per row of ``docs``: doc_id; the numbers of tokens n_a and n_b, of
    groups and of links; n_best, links whose pair is linked in as many documents as
    any pair of the same A token; count_sum, those documents added up over all links;
    and the SHA-256 of the groups' ids.

    Null and empty texts, and those that a tokenizer doesn't give back byte by byte,
    have no tokens: zeros and an empty digest.  Repeated rows count as documents of
    their own.  Other columns are ignored.
    """
    spark = docs.sparkSession
    contents = []
    for path in (byte_level, piece_model):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = spark.sparkContext.broadcast(tuple(contents))
    empty = docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"block long, doc_id array<{kind}>, {', '.join(f'{n} array<long>' for n in _DOCUMENT)}, "
              "groups_sha256 array<string>, pairs array<long>, seen array<long>, links binary")
    blocks = saved(docs.select("doc_id", "text").mapInArrow(_blocks(files, empty), schema), "aligned")
    counts = saved(blocks.select(F.inline(F.arrays_zip("pairs", "seen"))).groupBy(F.col("pairs").alias("pair"))
                   .agg(F.sum("seen").alias("docs")), "pair-counts")
    # a row per A token at most, so its size is that of the vocabulary
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("highest"))
    rated = counts.join(F.broadcast(highest), F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "docs", (F.col("docs") == F.col("highest")).cast("long").alias("best"))
    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair"))
    known = (asked.join(rated, "pair").groupBy("block")
             .agg(F.collect_list(F.struct(F.col("at").cast("long").alias("at"), "docs", "best")).alias("known")))
    result = f"doc_id {kind}, {', '.join(f'{n} long' for n in [*_DOCUMENT, 'n_best', 'count_sum'])}, groups_sha256 string"
    return blocks.drop("seen").join(known, "block", "left").mapInArrow(_totals(empty), result)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers cut every document; their files lie in the folder that TOKENIZER_DIR names."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return token_alignment(table(spark, folder, "documents"), os.path.join(tokenizers, BYTE_LEVEL), os.path.join(tokenizers, PIECES))
