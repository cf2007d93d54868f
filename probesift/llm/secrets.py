"""Find secrets with fixed patterns and a linear-chain conditional random field.

Three patterns find assigned passwords and tokens, access keys and long hex
strings.  A conditional random field learns from these finds what secrets look
like and where they stand: each word is tagged as the begin or inside of a
secret, or outside, from its shape, its neighbours and the digits in its file.
Texts with finds are learned from again with bare random keys at other places
instead, so that the field also tags keys that no telling word announces.
Words whose outside score can't be overturned by any transition split a text
into short runs, so Viterbi decoding visits few words and is still exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from probesift.llm.spans import listed, replaced
from probesift.llm.tables import labelled_examples, table, unused
from probesift.llm.words import NOT_SPACE, Words, pieces, split_words, text_bytes

#: Patterns by kind, and the test that a match must pass.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), lambda m: True),
    "hex": (re.compile(r"[0-9a-f]{24,}"), lambda m: True),
}
TAGGED = "tagged"
#: A text without any of these has no match of the patterns.
HINTS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key", b"akia")
HINT = r"(?i)password|passwd|secret|token|api_?key|AKIA|[0-9a-f]{24}"
#: Most documents with and without a hint to learn from.
EXAMPLES = {1: 1500, 0: 700}
SEGMENT, SEGMENTS, STEPS, RATE = 24, 6000, 60, 0.15
#: Texts with bare keys to learn from.
BARE = 1500
#: Characters of the bare keys that training texts get, and beginnings that some of them have.
ALPHABETS = ("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")
BEGINNINGS = ("", "", "sk_", "pk-", "key_", "ghx_")
#: How much likelier, as a logarithm, a word must be part of a secret than not to be tagged.
CAUTION = 2.0

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
_SIZES = (64, 128, 16, 2048, 2048, 2048, 128, 128, 64)
_SHIFTS = np.concatenate([[0], np.cumsum(_SIZES)])

_bytes = np.arange(256)
#: Counts of digits, letters a-f, capitals and ASCII symbols of a word, in 16 bits each.
_CLASSES = (np.isin(_bytes, range(48, 58)).astype(np.uint64) | np.isin(_bytes, range(97, 103)).astype(np.uint64) << np.uint64(16)
            | np.isin(_bytes, range(65, 91)).astype(np.uint64) << np.uint64(32)
            | ((_bytes > 32) & (_bytes < 127) & ~np.isin(_bytes, [*range(48, 58), *range(65, 91), *range(97, 123)])).astype(np.uint64) << np.uint64(48))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, kind number and end of every pattern's matches, in that order."""
    found = [(m.start(), k, m.end()) for k, (pattern, valid) in enumerate(PATTERNS.values()) for m in pattern.finditer(text) if valid(m)]
    return sorted(found)


def hinted(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Numbers of the documents that may have a match of the patterns."""
    text = data.tobytes().lower()
    places = []
    for hint in HINTS:
        at = text.find(hint)
        while at >= 0:
            places.append(at)
            at = text.find(hint, at + 1)
    other = np.concatenate([[0], np.cumsum(~np.isin(_bytes, [*range(48, 58), *range(97, 103)])[data])])
    places = np.concatenate([np.array(places, int), np.flatnonzero(other[24:] == other[:-24]) if len(other) > 24 else np.zeros(0, int)])
    return np.unique(np.searchsorted(offsets, places, "right") - 1)


def features(words: Words) -> np.ndarray:
    """Nine feature numbers of every word."""
    n = len(words.hash)
    if not n:
        return np.zeros((0, len(_SIZES)), np.int32)
    counts = np.add.reduceat(_CLASSES[words.data], words.start)
    digits, hexes, capitals, symbols = ((counts >> np.uint64(s) & np.uint64(0xFFFF)).astype(np.int64) for s in (0, 16, 32, 48))
    length = words.end - words.start
    shape = np.searchsorted([1, 2, 3, 6, 11, 21, 33], digits, "right") * 16 + np.searchsorted([1, 2, 4], capitals, "right") * 4 + np.minimum(symbols, 3)
    beginning = np.zeros(n, np.int64)
    for k in range(4):
        at = np.minimum(words.start + k, words.end - 1)
        beginning = beginning * 131 + (words.data[at] | 32)
    hashes = (words.hash >> np.uint64(40)).astype(np.int64) % 2048
    doc = words.doc()
    ends = np.searchsorted(doc, np.arange(len(words.first)))
    dense = np.diff(np.concatenate([[0], np.cumsum(digits > 3)])[ends]) / np.maximum(1, np.diff(ends))
    density = np.searchsorted([0.001, 0.005, 0.02, 0.05, 0.1, 0.2, 0.5], dense, "right")[doc]

    def moved(x: np.ndarray, by: int) -> np.ndarray:
        out = np.roll(x, by)
        edge = words.first[:-1] if by > 0 else words.first[1:] - 1
        out[edge[np.diff(words.first) > 0]] = 0
        return out

    columns = (np.minimum(length, 63), shape, np.minimum(8 * (digits + hexes) // length, 8) + 7 * (digits == 0) * (hexes == length), beginning % 2048,
               moved(hashes, 1), moved(hashes, -1), moved(shape, 1), moved(shape, -1), density * 8 + np.minimum(digits, 7))
    return np.stack([c + s for c, s in zip(columns, _SHIFTS)], axis=1).astype(np.int32)


def disguised(text: str, spans: list[tuple[int, int, str]], random: np.random.Generator) -> tuple[str, list[tuple[int, int, str]]]:
    """The text without its secrets but with as many bare random keys between its words, and their spans."""
    kept, at = [], 0
    for start, _, end in spans:
        kept.append(text[at:max(at, start)])
        at = max(at, end)
    words = "".join([*kept, text[at:]]).split()
    places = set(random.integers(0, len(words) + 1, len(spans)).tolist())
    out, found, length = [], [], 0
    for i in range(len(words) + 1):
        if i in places:
            key = str(random.choice(BEGINNINGS)) + "".join(random.choice(list(ALPHABETS[random.integers(len(ALPHABETS))]), random.integers(16, 41)))
            found.append((length, 0, length + len(key)))
            out.append(key)
            length += len(key) + 1
        if i < len(words):
            out.append(words[i])
            length += len(words[i]) + 1
    return " ".join(out), found


def train(texts: list[str | None], seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transitions to the patterns' finds and to bare keys, by maximum likelihood.

    Texts are cut into segments.  All those with a secret or a number are used,
    and others up to ``SEGMENTS``.
    """
    random = np.random.default_rng(seed)
    inputs, targets = [], []
    examples = [(text, base_spans(text or "")) for text in texts]
    told = [e for e in examples if e[1]]
    examples += [disguised(*told[i % len(told)], random) for i in range(BARE if told else 0)]
    for text, spans in examples:
        words = split_words(*text_bytes(pa.array([text], pa.string())), NOT_SPACE)
        tags = np.zeros(len(words.hash), np.int64)
        for start, _, end in spans:
            low, high = (len((text or "")[:at].encode()) for at in (start, end))
            first, last = np.searchsorted(words.end, low, "right"), np.searchsorted(words.start, high, "left")
            tags[first:last] = np.where(tags[first:last] > 0, tags[first:last], INSIDE)
            tags[first] = BEGIN if tags[first] != INSIDE or first == 0 or tags[first - 1] == OUTSIDE else INSIDE
        rows = features(words)
        for at in range(0, len(tags) - SEGMENT + 1, SEGMENT):
            part = slice(at, at + SEGMENT)
            if tags[part].any() or (rows[part, 1] - _SHIFTS[1] >= 48).any() or random.random() < 0.1:
                inputs.append(rows[part])
                targets.append(tags[part])
    weights, moves = np.zeros((_SHIFTS[-1], 3)), np.zeros((3, 3))
    weights[_SHIFTS[1] : _SHIFTS[2], OUTSIDE] = 1.0
    if not any(t.any() for t in targets):
        return weights * 100, moves
    order = np.argsort([not t.any() for t in targets], kind="stable")[:SEGMENTS]
    x, y = np.stack([inputs[i] for i in order]), np.stack([targets[i] for i in order])
    gold = np.eye(3)[y]
    pads = np.concatenate([np.zeros((len(y), 1), int), y, np.zeros((len(y), 1), int)], axis=1)
    gold_moves = np.bincount((pads[:, :-1] * 3 + pads[:, 1:]).ravel(), minlength=9).reshape(3, 3)
    state = [np.zeros_like(p) for p in (weights, weights, moves, moves)]
    flat = x.reshape(-1, x.shape[2])
    for step in range(1, STEPS + 1):
        scores = np.exp(np.clip(weights[flat].sum(axis=1), -30, 30)).reshape(*y.shape, 3)
        factor = np.exp(moves)
        forward, backward = np.empty_like(scores), np.empty_like(scores)
        a = np.tile(np.eye(3)[OUTSIDE], (len(y), 1))
        for t in range(SEGMENT):
            a = (a @ factor) * scores[:, t]
            a /= a.sum(axis=1, keepdims=True)
            forward[:, t] = a
        b = np.tile(factor[:, OUTSIDE], (len(y), 1))
        expected = a.T @ b * 0
        final = a * b
        expected[:, OUTSIDE] += (final / final.sum(axis=1, keepdims=True)).sum(axis=0)
        for t in range(SEGMENT - 1, -1, -1):
            backward[:, t] = b
            before = forward[:, t - 1] if t else np.tile(np.eye(3)[OUTSIDE], (len(y), 1))
            joint = before[:, :, None] * factor * (scores[:, t] * b)[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            b = (scores[:, t] * b) @ factor.T
            b /= b.sum(axis=1, keepdims=True)
        marginal = forward * backward
        error = (gold - marginal / marginal.sum(axis=2, keepdims=True)).reshape(-1, 3)
        gradient = np.stack([np.bincount(flat.ravel(), np.repeat(error[:, k], flat.shape[1]), len(weights)) for k in range(3)], axis=1)
        for p, g, m, v in ((weights, gradient - 0.1 * weights, *state[:2]), (moves, gold_moves - expected - 0.1 * moves, *state[2:])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights, moves


def decode(words: Words, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The most likely tag of every word."""
    tags = np.zeros(len(words.hash), np.int64)
    rows = features(words)
    scores = np.zeros((len(rows), 3))
    for k in range(rows.shape[1]):
        scores += weights[rows[:, k]]
    scores[:, OUTSIDE] += CAUTION
    open_words = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= 2 * np.ptp(moves)) if len(rows) else np.zeros(0, int)
    if not len(open_words):
        return tags
    doc = np.searchsorted(words.first, open_words, "right")
    head = np.flatnonzero(np.concatenate([[True], (np.diff(open_words) > 1) | (np.diff(doc) > 0)]))
    start, length = open_words[head], np.diff(np.append(head, len(open_words)))
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    best = np.tile(np.array([0.0, -1e9, -1e9]), (len(start), 1))
    back = []
    for t in range(length[0]):
        live = int(np.searchsorted(-length, -t, "left"))
        options = best[:live, :, None] + moves
        back.append(options.argmax(axis=1))
        best[:live] = options.max(axis=1) + scores[start[:live] + t]
    tag = (best + moves[:, OUTSIDE]).argmax(axis=1)
    for t in range(length[0] - 1, -1, -1):
        live = len(back[t])
        tags[start[:live] + t] = tag[:live]
        tag[:live] = back[t][np.arange(live), tag[:live]]
    return tags


def _find(model, into: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                words = split_words(data, offsets, NOT_SPACE)
                tagged = np.flatnonzero(decode(words, *model.value))
                tagged_doc = np.searchsorted(words.first, tagged, "right") - 1
                spans: list[list[dict]] = [[] for _ in range(rows.num_rows)]
                for d in np.union1d(hinted(data, offsets), tagged_doc).tolist():
                    raw = data[offsets[d] : offsets[d + 1]]
                    base = base_spans(raw.tobytes().decode())
                    found = [(s, e, list(PATTERNS)[k]) for s, k, e in base]
                    points = np.concatenate([[0], np.cumsum(raw & 0xC0 != 0x80)])
                    run_end = -1
                    for w in tagged[np.searchsorted(tagged_doc, d) : np.searchsorted(tagged_doc, d, "right")].tolist():
                        s, e = (int(points[x - offsets[d]]) for x in (words.start[w], words.end[w]))
                        if any(s < high and low < e for low, high, kind in found if kind != TAGGED):
                            continue
                        if run_end == w - 1:
                            found[-1] = (found[-1][0], e, TAGGED)
                        else:
                            found.append((s, e, TAGGED))
                        run_end = w
                    rank = [*PATTERNS, TAGGED].index
                    spans[d] = [{"kind": k, "start": s, "end": e} for s, e, k in sorted(found, key=lambda x: (x[0], rank(x[2])))]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
                columns = [rows.column(c) for c in rows.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)], [*rows.schema.names, into])
    return run


def find_secrets(docs: DataFrame, into: str = "secret_spans") -> DataFrame:
    """Add the column ``into`` to every document: kind, start and end in characters, end exclusive.

    Kinds are assign, access and hex for the fixed patterns, and tagged for
    words that only the random field takes for a secret.  ``docs`` needs doc_id
    and text; all its columns are kept, but an earlier column ``into`` is
    replaced.  Null and empty texts have no spans; repeated rows are searched
    alike.  Where the patterns find nothing to learn from, nothing is tagged.
    """
    docs = docs.drop(into)
    hints = docs.select("doc_id", F.coalesce(F.col("text").rlike(HINT), F.lit(False)).cast("int").alias("hint"))
    rows = labelled_examples(docs, hints, "hint", EXAMPLES)
    model = docs.sparkSession.sparkContext.broadcast(train([r[1] for r in rows]))
    added = docs.select(F.array().cast("array<struct<kind:string,start:int,end:int>>").alias(into)).schema
    return docs.mapInArrow(_find(model, into), StructType([*docs.schema, *added]))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret in their text replaced by ``[SECRET]``.

    ``n_chars``, where there is one, follows the new text.  Every row stays, and
    null and empty texts stay as they are.
    """
    into = unused(docs, "secret_spans")
    found = find_secrets(docs, into)
    spans = F.col(into)
    clean = replaced(F.col("text"), spans, lambda span: F.lit("[SECRET]"))
    hit = F.size(spans) > 0
    out = found.withColumn("text", F.when(hit, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(hit, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    spans = F.col("secret_spans")
    base = F.filter(spans, lambda x: x.kind != TAGGED)
    count = lambda kind: F.size(F.filter(spans, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *[count(k) for k in PATTERNS], F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"), count(TAGGED))
