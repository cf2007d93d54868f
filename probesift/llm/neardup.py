"""Groups of near-duplicate documents by HyperMinHash sketches.

Documents are sets of word shingles.  A sketch keeps, for each of 240 hash
functions, the smallest value as a leading-zero count and ten mantissa bits.
Documents that agree on six neighbouring registers (a band) are candidates;
two sets with similarity 0.8 share none of the 40 bands once in 190,000 pairs,
and more similar ones far less often.  The sketches' estimate, corrected for
registers that agree by chance, rules out clear misses, and full shingle sets
decide the rest.

Equal sets are one class from the start.  Within a band's bucket, members are
compared with one pivot, the document that shares most with others, as the
original of many edited copies does.  A group of thousands of copies thus costs
a few comparisons per copy instead of all pairs.  Members that are still apart
are compared by how they differ from the pivot.  Two sets with similarity 0.8
differ in at most a ninth of their summed sizes, so a set further than that from
the pivot shares some of its differences with every set it is linked to, and one
of these is among the rarest.  Text that the whole group shares makes no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probesift.llm.components import connected_components
from probesift.llm.tables import saved, table, unused
from probesift.llm.words import NOT_SPACE, mix, pieces, split_words

REGISTERS, ROWS = 240, 6
MANTISSA = 10
#: The estimate's standard error at 0.8 is 0.026; pairs five of these below the limit are ruled out.
MARGIN = 0.13

_random = np.random.default_rng(7)
_A = _random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = _random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(hashes: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """Each document's sorted distinct shingles; a shorter document is one shingle."""
    sums = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        sums += hashes[k : len(sums) + k] * np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
    shingles = mix(sums)
    out = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= width:
            out.append(np.unique(shingles[low : high - width + 1]))
        elif high > low:
            whole = np.uint64(high - low)
            for h in hashes[low:high]:
                whole = mix(np.array([whole ^ h]))[0]
            out.append(np.array([whole]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set: leading-zero count and mantissa of each hash function's minimum."""
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    halves = shingles.view(np.uint32).reshape(-1, 2)
    for at in range(0, len(halves), 512):
        part = halves[at : at + 512]
        low = np.minimum(low, (part[:, :1] * _A + part[:, 1:] * _B).min(axis=0))
    bits = (low.astype(np.float64) + 1).view(np.uint64) >> np.uint64(52 - MANTISSA)
    zeros = np.uint64(1023 + 32) - (bits >> np.uint64(MANTISSA))
    return (zeros << np.uint64(MANTISSA) | bits & np.uint64((1 << MANTISSA) - 1)).astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Similarity of sets of sizes ``n`` and ``m`` from their registers, without chance agreement.

    Unrelated minima agree when both fall into the same leading-zero class and
    there into the same mantissa cell.
    """
    edge = 2.0 ** -np.arange(0, 33)
    share = lambda size: (1 - edge[1:]) ** size[:, None] - (1 - edge[:-1]) ** size[:, None]
    chance = (share(n) * share(m)).sum(axis=1) / (1 << MANTISSA)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                words = split_words(data, offsets, NOT_SPACE)
                sets = shingle_sets(words.hash, words.first, width)
                digests = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                    pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())], ["doc_id", "n_shingles", "digest", "sketch"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                words = split_words(data, offsets, NOT_SPACE)
                sets = shingle_sets(words.hash, words.first, width)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array([registers(s).tobytes() for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "sketch", "shingles"])
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sides = [[np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("shingles_a", "shingles_b")]
                sketches = [np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b")]
                sizes = [np.array([len(s) for s in side], float) for side in sides]
                near = estimate(*sketches, *sizes) >= percent / 100 - MARGIN
                linked = []
                for i in np.flatnonzero(near):
                    a, b = sides[0][i], sides[1][i]
                    both = np.sort(np.concatenate([a, b]), kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                    linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
                keep = np.flatnonzero(near)[np.array(linked, bool)]
                yield batch.select(["a", "b"]).take(pa.array(keep))
    return run


def _differences(percent: int):
    """Where each member's set differs from its pivot's, a row per shingle.

    ``near`` tells whether the two are linked, ``size`` counts the differences,
    and ``apart`` and ``close`` are how many of the rarest ones can hold the
    first that a linked set shares, if that set is unlinked or linked to the pivot.
    """
    gap, both = 100 - percent, 100 + percent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets, pivots = ([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("shingles", "pivot"))
                apart = [np.setxor1d(a, b, assume_unique=True) for a, b in zip(sets, pivots)]
                n, m, size = (np.array([len(x) for x in x_], np.int64) for x_ in (sets, pivots, apart))
                near = size * both <= gap * (n + m)
                most = n * gap // percent
                shared = np.maximum((size * both + gap * (m - n)) // (2 * both) + 1, size - most)
                shared_near = np.maximum(-((gap * (n + m) - size * both) // (2 * both)), size - most)
                out_of_reach = near | (100 * size > gap * (n + m + size))
                row = np.repeat(np.arange(len(sets)), size)
                numbers = {"anchor": np.array([mix(x).sum(dtype=np.uint64) for x in pivots], np.uint64).view(np.int64),
                           "member": np.array([mix(x).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64),
                           "n": n, "size": size, "apart": size - shared + 1, "close": np.where(out_of_reach, 0, size - shared_near + 1)}
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(pa.array(row)), batch.column("component").take(pa.array(row)), pa.array(near[row]),
                     *(pa.array(x[row]) for x in numbers.values()), pa.array(np.concatenate(apart).view(np.int64))],
                    ["node", "component", "near", *numbers, "shingle"])
    return run


def _leftover_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs around one pivot that may be linked though not both are linked to the pivot.

    ``members`` has first (the pivot), node and component.  Text that all of a
    group share never makes a pair: only differences from the pivot count.
    """
    node = members.schema["node"].dataType.simpleString()
    held = members.where("node <> first").join(sets.select("node", "shingles"), "node")
    held = held.join(sets.select(F.col("node").alias("first"), F.col("shingles").alias("pivot")), "first").select("node", "component", "shingles", "pivot")
    rows = saved(held.mapInArrow(_differences(percent), f"node {node}, component {node}, near boolean, anchor long, member long, n long, size long, "
                                                        "apart long, close long, shingle long"), "differences")
    place = ["anchor", "shingle"]
    used = rows.groupBy(*place).agg(F.count("*").alias("used"), F.min("component").alias("low"), F.max("component").alias("high"))
    rank = F.row_number().over(Window.partitionBy("anchor", "member", "node", "component").orderBy("used", "shingle"))
    rare = rows.join(used, place).withColumn("rank", rank).where("rank <= greatest(apart, close) and low <> high").drop("used", "low", "high", "member")
    rare = saved(rare, "rare-differences")
    # the first difference that two sets share leaves room behind it for all others they must share
    room = f"2 * {100 + percent} * (1 + least(a.size - a.rank, b.size - b.rank)) >= {100 + percent} * (a.size + b.size) - {100 - percent} * (a.n + b.n)"
    pairs = rare.where("rank <= apart").alias("a").join(rare.where("not near").alias("b"), F.expr(
        f"a.anchor = b.anchor and a.shingle = b.shingle and a.component <> b.component and (a.near or b.rank <= b.apart and a.node < b.node) and {room}"))
    return pairs.selectExpr("a.node a", "a.n n_a", "b.node b", "b.n n_b")


def near_duplicate_links(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Components of the shingle classes: node and component, for every node that isn't its component's smallest."""
    node = classes.schema["node"].dataType.simpleString()
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // ROWS - 1)), lambda j: F.xxhash64(F.col("sketch").substr(j * (2 * ROWS) + 1, F.lit(2 * ROWS)), j))
    members = classes.select("node", F.col("n_shingles").alias("n"), F.explode(bands).alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(members.join(buckets, "bucket"), "shared-buckets")
    centrality = shared.groupBy("node").agg(F.sum("members").alias("centrality"))
    pivots = shared.join(centrality, "node").groupBy("bucket").agg(F.max(F.struct("centrality", "node", "n")).alias("pivot"))
    around = shared.join(pivots, "bucket").select(F.col("pivot.node").alias("first"), F.col("pivot.n").alias("n_first"), "node", "n")
    around = saved(around.distinct(), "pivots")
    wanted = around.select(F.col("node").alias("doc_id")).distinct()
    sets = saved(docs.join(wanted, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_sets(width), f"node {node}, sketch binary, shingles binary"), "shingles")

    def links(pairs: DataFrame) -> DataFrame:
        close = pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        pairs = close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        for side in "ab":
            pairs = pairs.join(sets.select(*[F.col(c).alias(side if c == "node" else f"{c}_{side}") for c in sets.columns]), side)
        return pairs.mapInArrow(_confirm(percent), f"a {node}, b {node}")

    found = connected_components(links(around.where("node <> first").selectExpr("first a", "n_first n_a", "node b", "n n_b")))
    placed = around.join(found, "node", "left").select("first", "node", F.coalesce("component", "node").alias("component"))
    unsettled = placed.groupBy("first").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    more = links(_leftover_pairs(placed.join(unsettled, "first", "left_semi"), sets, percent))
    return connected_components(more.union(found.select("node", "component")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` per cent alike.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Returns a row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (whether it is that one).

    Null, empty and blank texts have no shingles and no links, so each is kept;
    so are rows without doc_id, whose component is null.  Rows that repeat a
    doc_id count as one document with the links of all of them.  Other columns
    are ignored.
    """
    docs = docs.select("doc_id", "text")
    node = docs.schema["doc_id"].dataType.simpleString()
    sketches = saved(docs.mapInArrow(_sketch(width), f"doc_id {node}, n_shingles long, digest binary, sketch binary"), "sketches")
    classes = saved(sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "classes")
    found = near_duplicate_links(docs, classes, width, percent)
    named = classes.select("digest", "node").join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    rows = sketches.join(named, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Every row counts by its own text, whether it lacks a doc_id or shares it with
    other rows.  Rows with null, empty and blank texts all stay.
    """
    row = unused(docs, "row")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    dropped = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), width, percent).where("not kept")
    return rows.join(dropped.select(F.col("doc_id").alias(row)), row, "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), width=4)
