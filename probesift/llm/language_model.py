"""Score documents with a language model held in a log-frequency Bloom filter.

The model is a bigram model that backs off to single words.  Bigram counts are
quantised on a logarithmic scale, and a bigram of level q is stored q times in
a Bloom filter, once for each level up to its own; probing levels until one is
absent recovers the count.  Every bigram that occurs ``LEAST`` times is in the
model, so it grows with the corpus.  Bigrams are split by hash into blocks with
a filter of bounded size each.  A few blocks are broadcast at a time, and each
such pass over the documents needs the same memory, however many there are.  Frequent words are broadcast too; counts of all other words stay
distributed and are joined to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from probesift.llm.tables import in_fold, saved, table
from probesift.llm.words import NOT_SPACE, mix, pieces, split_words

#: Words above this share of all tokens are broadcast with their counts: at most a million.
WORD_SHARE = 2.0**-20
#: Occurrences from which a bigram is in the model.
LEAST = 2
#: Bigrams of a block, and blocks that a pass over the documents holds.
BLOCK_BIGRAMS, HELD = 4_000_000, 4
#: Ratio of neighbouring count levels.
LEVEL = 1.2
#: Share of a seen bigram's probability that is kept for it; the rest backs off.
KEPT = 0.9
#: Bits of the filter for each stored level, and probes of each.
BITS, PROBES = 14, 7
#: N-grams whose levels a filter remembers after a lookup, and the least level from which it does.
REMEMBERED, FREQUENT = 1 << 17, 5
#: Text that is counted at once before counts are shuffled.
COUNT_BYTES = 1 << 24

END = np.uint64(0x5EED0FE0D0C5)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of each document, an end token after its words, and where documents begin."""
    words = split_words(data, offsets, NOT_SPACE)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END, np.uint64)
    out[np.arange(len(words.hash)) + words.doc()] = words.hash
    return out, first


def previous(token: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The token before each token; a document's first token follows an end."""
    before = np.roll(token, 1)
    before[first[:-1]] = END
    return before


def pairs(token: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it."""
    return mix(previous(token, first) * np.uint64(0xD6E8FEB86659FD93) + token)


@dataclass
class LevelFilter:
    """A Bloom filter of n-grams and their count levels, eight bits to a byte."""

    bits: np.ndarray
    recent: tuple[np.ndarray, np.ndarray] | None = None

    @staticmethod
    def of(keys: np.ndarray, level: np.ndarray) -> LevelFilter:
        out = LevelFilter(np.zeros(1 << max(7, int(np.ceil(np.log2(max(1, level.sum(dtype=np.int64)) * BITS))) - 3), np.uint8))
        for q in range(1, int(level.max(initial=0)) + 1):
            spread = mix(keys[level >= q] + np.uint64(q))
            for probe in range(PROBES):
                byte, bit = out.place(spread, probe)
                np.bitwise_or.at(out.bits, byte, bit)
        return out

    def place(self, h: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        h = h + np.uint64(probe) * ((h >> np.uint64(32)) | np.uint64(1))
        return ((h >> np.uint64(3)) & np.uint64(len(self.bits) - 1)).astype(np.int64), np.uint8(1) << (h & np.uint64(7)).astype(np.uint8)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The low end of each n-gram's count level, or 0 for n-grams that the filter lacks."""
        level = np.zeros(len(keys), int)
        known = self.holding(keys, 1)
        # frequent n-grams have the most levels, so each is followed up once and remembered
        distinct, place = np.unique(keys[known], return_inverse=True)
        if self.recent is None:
            # these numbers belong into other slots, so every n-gram is new at first
            self.recent = np.arange(1, REMEMBERED + 1, dtype=np.uint64), np.zeros(REMEMBERED, np.uint8)
        names, levels = self.recent
        slot = (distinct & np.uint64(REMEMBERED - 1)).view(np.int64)
        highest = np.where(names[slot] == distinct, levels[slot], 0).astype(int)
        new = left = np.flatnonzero(highest == 0)
        q = 1
        while len(left):
            highest[left] = q
            q += 1
            left = left.take(self.holding(distinct.take(left), q))
        new = new[(highest[new] >= FREQUENT) & (highest[new] < 256)]
        # where two share a slot, one of them takes it as a whole
        last = np.unique(slot[new], return_index=True)[1]
        names[slot[new[last]]], levels[slot[new[last]]] = distinct[new[last]], highest[new[last]]
        level[known] = highest[place]
        return np.where(level > 0, LEAST * LEVEL ** (level - 1.0), 0.0)

    def holding(self, keys: np.ndarray, q: int) -> np.ndarray:
        """Places of the n-grams that the filter holds at level ``q``."""
        spread = mix(keys + np.uint64(q))
        step = (spread >> np.uint64(32)) | np.uint64(1)
        left = np.arange(len(keys))
        for probe in range(PROBES):
            byte = ((spread >> np.uint64(3)) & np.uint64(len(self.bits) - 1)).view(np.int64)
            held = np.flatnonzero((self.bits.take(byte) >> (spread & np.uint64(7)).astype(np.uint8)) & np.uint8(1))
            if len(held) < len(left):
                left, spread, step = left.take(held), spread.take(held), step.take(held)
            spread = spread + step
        return left


@dataclass
class Block:
    """A block's bigrams, and its rare contexts with their counts and what they leave to single words."""

    number: int
    bigrams: LevelFilter
    words: np.ndarray
    counts: np.ndarray
    rest: np.ndarray


@dataclass
class Model:
    """Frequent words with their counts and what they leave, as contexts, to single words."""

    words: np.ndarray
    counts: np.ndarray
    rest: np.ndarray
    total: int
    distinct: int
    blocks: int

    def __post_init__(self):
        self.present = np.zeros(1 << 22, bool)
        self.present[(self.words & np.uint64(len(self.present) - 1)).astype(np.int64)] = True

    def find(self, token: np.ndarray) -> np.ndarray:
        """Each token's place among the frequent words, or -1."""
        out = np.full(len(token), -1)
        maybe = np.flatnonzero(self.present[(token & np.uint64(len(self.present) - 1)).astype(np.int64)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.words, token[maybe]), len(self.words) - 1)
            out[maybe] = np.where(self.words[at] == token[maybe], at, -1)
        return out


def _tally(*columns: np.ndarray) -> list[pa.Array]:
    """Distinct rows of the columns in order, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    head = np.flatnonzero(new)
    return [*(pa.array(c[head].astype(np.uint64).view(np.int64)) for c in columns), pa.array(np.diff(np.append(head, len(order))), pa.int64())]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in pieces(batch, size=COUNT_BYTES):
            yield pa.RecordBatch.from_arrays(_tally(tokens(data, offsets)[0]), ["word", "n"])


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in pieces(batch, size=COUNT_BYTES):
            token, first = tokens(data, offsets)
            key, at, n = np.unique(pairs(token, first), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(previous(token, first)[at].view(np.int64)), pa.array(n, pa.int64())], ["pair", "before", "n"])


def _add_bigrams(model, blocks: list, schema: pa.Schema):
    """Add to every row what some blocks' contexts and bigrams change in its single-word score.

    A known bigram's probability needs its second word's own.  Rare words' isn't
    known here, so they are listed in ``seen``, with the bigram's share of the
    probability over the context's rest in ``odds``.
    """

    def changes(known: Model, own: Block, key: np.ndarray, before: np.ndarray, word: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, ...]:
        """The block's tokens and their changes, then its known bigrams with rare second words and their odds."""
        here = np.flatnonzero(np.where(context >= 0, key, before).view(np.int64) % known.blocks == own.number)
        key, before, word, context = key[here], before[here], word[here], context[here]
        count, rest = np.zeros(len(here)), np.ones(len(here))
        common = context >= 0
        count[common], rest[common] = known.counts[context[common]], known.rest[context[common]]
        if len(own.words):
            rare = np.flatnonzero(~common)
            at = np.minimum(np.searchsorted(own.words, before[rare]), len(own.words) - 1)
            same = own.words[at] == before[rare]
            count[rare[same]], rest[rare[same]] = own.counts[at[same]], own.rest[at[same]]
        change = np.log10(rest)
        hit = np.flatnonzero(count > 0)
        seen = own.bigrams.counts(key[hit])
        hit, seen = hit[seen > 0], seen[seen > 0]
        odds = KEPT * np.minimum(1, seen / count[hit]) / rest[hit]
        frequent = word[hit] >= 0
        single = (known.counts[word[hit[frequent]]] + 0.5) / (known.total + 0.5 * (known.distinct + 1))
        change[hit[frequent]] += np.log10(1 + odds[frequent] / single)
        return here, change, here[hit[~frequent]], odds[~frequent]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Model = model.value
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                token, first = tokens(data, offsets)
                before = previous(token, first)
                given = pairs(token, first), before, known.find(token), known.find(before)
                here, change, seen, odds = map(np.concatenate, zip(*(changes(known, b.value, *given) for b in blocks)))
                doc = lambda at: np.searchsorted(first, at, "right") - 1
                order = np.argsort(seen, kind="stable")
                edge = pa.array(np.searchsorted(seen[order], first), pa.int32())
                new = {"gain": pa.array(np.bincount(doc(here), change, rows.num_rows))}
                for name, values in (("seen", token[seen].view(np.int64)), ("odds", odds)):
                    new[name] = pa.ListArray.from_arrays(edge, pa.array(values[order])).cast(schema.field(name).type)
                yield pa.RecordBatch.from_arrays([new[c] if c in new else rows.column(c) for c in schema.names], schema=schema)
    return run


def _score(model):
    """Score frequent words at once, and hand on the others with their number of occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Model = model.value
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                token, first = tokens(data, offsets)
                at = known.find(token)
                frequent = at >= 0
                base = np.zeros(len(token))
                base[frequent] = np.log10(known.counts[at[frequent]] + 0.5)
                sums = lambda x: np.add.reduceat(x, first[:-1])
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))[~frequent]
                word_doc, word, n = _tally(doc.astype(np.uint64), token[~frequent]) if len(doc) else [pa.array([], pa.int64())] * 3
                edge = pa.array(np.searchsorted(word_doc.to_numpy(), np.arange(len(first))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), rows.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(sums(frequent.astype(np.int64)), pa.int64()), pa.array(sums(base)),
                     rows.column("gain"), rows.column("seen"), rows.column("odds"), pa.ListArray.from_arrays(edge, word), pa.ListArray.from_arrays(edge, n)],
                    ["row", "doc_id", "n_tokens", "n_known", "base", "gain", "seen", "odds", "words", "times"])
    return run


def train_model(docs: DataFrame) -> tuple[Model, DataFrame, DataFrame]:
    """Count all words and bigrams of the documents.

    Returns the model, every word's count and rest, and the bigrams with their
    level and block.
    """
    texts = docs.select("text")
    words = saved(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    level = F.floor(F.log(F.col("n") / LEAST) / float(np.log(LEVEL)) + 1e-9).cast("int") + 1
    bigrams = texts.mapInArrow(_count_bigrams, "pair long, before long, n long").groupBy("pair", "before").agg(F.sum("n").alias("n"))
    bigrams = saved(bigrams.where(F.col("n") >= LEAST).select("pair", "before", level.alias("level")), "bigrams")
    used = bigrams.groupBy("before").agg(F.sum(LEAST * F.pow(F.lit(LEVEL), F.col("level") - 1)).alias("used"))
    rest = F.greatest(F.lit(0.01), 1 - KEPT * F.coalesce("used", F.lit(0.0)) / F.col("n"))
    counts = saved(words.join(used, F.col("word") == F.col("before"), "left").select("word", "n", rest.alias("rest")), "contexts")
    common = counts.where(F.col("n") > total * WORD_SHARE)
    blocks = max(1, -(-bigrams.count() // BLOCK_BIGRAMS))
    if blocks > 1:
        bigrams = bigrams.join(F.broadcast(common.select("word")), F.col("before") == F.col("word"), "left")
        bigrams = saved(bigrams.select("pair", "level", F.pmod(F.when(F.col("word").isNotNull(), F.col("pair")).otherwise(F.col("before")), F.lit(blocks)).alias("block")), "placed-bigrams")
    else:
        bigrams = bigrams.select("pair", "level", F.lit(0).alias("block"))
    return Model(*_sorted_words(common), total, distinct, blocks), counts, bigrams


def _sorted_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in the order of their hashes, with their counts and rests."""
    rows = counts.select("word", "n", "rest").toArrow()
    word = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(word)
    return word[order], rows["n"].to_numpy()[order], rows["rest"].to_numpy()[order]


def _block(number: int, model: Model, counts: DataFrame, bigrams: DataFrame) -> Block:
    rows = bigrams.where(F.col("block") == number).select("pair", "level").toArrow()
    rare = counts.where((F.col("n") <= model.total * WORD_SHARE) & (F.col("rest") < 1) & (F.pmod("word", F.lit(model.blocks)) == number))
    return Block(number, LevelFilter.of(rows["pair"].to_numpy().view(np.uint64), rows["level"].to_numpy()), *_sorted_words(rare))


def language_model_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The log10 probability of every document under a model of the ``training`` documents.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; each
    document has an end token after its words.  Returns a row per row of
    ``docs``: doc_id, n_tokens, n_known (tokens that training has), train_tokens,
    base_score (smoothed single-word model) and score (bigram model).

    Null and empty texts are one end token.  Without training text every
    document scores 0 for an end token and little else.  Repeated rows are
    scored, and learned from, one by one.  Other columns are ignored.
    """
    model, counts, bigrams = train_model(training)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if model.blocks > HELD:
        rows = saved(rows, "numbered")
    empty = rows.select("*", F.lit(0.0).alias("gain"), F.array().cast("array<long>").alias("seen"), F.array().cast("array<double>").alias("odds"))
    earlier = []
    for start in range(0, model.blocks, HELD):
        blocks = [context.broadcast(_block(n, model, counts, bigrams)) for n in range(start, min(start + HELD, model.blocks))]
        parts = empty.mapInArrow(_add_bigrams(shared, blocks, to_arrow_schema(empty.schema)), empty.schema)
        if start + HELD < model.blocks:
            earlier.append(saved(parts.select("row", "gain", "seen", "odds"), "bigram-gains"))
            for block in blocks:
                block.unpersist()
    parts = saved(parts.mapInArrow(
        _score(shared), f"row long, doc_id {kind}, n_tokens long, n_known long, base double, gain double, seen array<long>, odds array<double>, words array<long>, times array<long>"), "scores")
    entry = lambda word, times, odds, gain: F.struct(word.alias("word"), times.cast("long").alias("times"), odds.alias("odds"), gain.alias("gain"))
    none, zero = F.lit(0), F.lit(0.0)
    all_rare = F.transform(F.arrays_zip("words", "times"), lambda w: entry(w["words"], w["times"], zero, zero))
    after_known = F.transform(F.arrays_zip("seen", "odds"), lambda w: entry(w["seen"], none, w["odds"], zero))
    rare = parts.select("row", F.explode(F.concat(all_rare, after_known)).alias("w"))
    for part in earlier:
        own = F.array(entry(F.lit(None).cast("long"), none, zero, F.col("gain")))
        rare = rare.union(part.select("row", F.explode(F.concat(own, after_known)).alias("w")))
    rare = rare.select("row", "w.*")
    divisor = model.total + 0.5 * (model.distinct + 1)
    count = F.coalesce("n", F.lit(0)) + 0.5
    rare = rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(count)).alias("more"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("gain") + F.log10(1 + F.col("odds") * divisor / count)).alias("more_gain"))
    base = F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(divisor))
    return parts.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("gain") + F.coalesce("more_gain", F.lit(0.0))).alias("score"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them; the rest is held out."""
    docs, held_out = table(spark, folder, "documents"), in_fold(F.col("doc_id"), 5, 1)
    scores = language_model_scores(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
