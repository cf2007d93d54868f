"""Words of Arrow text columns as arrays of 64-bit hashes, without Python strings.

A column of texts is one buffer of UTF-8 bytes.  Word boundaries come from a
byte table, and each word's hash is a polynomial over its bytes, so a batch of
documents costs a few vectorised passes however many words it holds.  Work is
done in pieces of about ``PIECE`` bytes, which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_bytes = np.arange(256)
#: Bytes of words separated by ASCII white space.
NOT_SPACE = ~np.isin(_bytes, [0x20, *range(0x09, 0x0E)])
#: Bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = (_bytes >= 0x80) | np.isin(_bytes, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])
_LOWER = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 1 << 64))
        m = min(done, n - done)
        out[done : done + m] = out[:m] * step
        done += m
    return out


_POWERS = {_MULTIPLIER: _powers(_MULTIPLIER, 2 * PIECE), _INVERSE: _powers(_INVERSE, 2 * PIECE)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_POWERS[base]) < n:
        return _powers(base, n)
    return _POWERS[base][:n]


@dataclass
class Words:
    """The words of some documents, in order.

    Document ``d`` has the words ``first[d]:first[d + 1]``; word ``w`` has the
    bytes ``start[w]:end[w]`` of ``data``.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def doc(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray, fold_case: bool = True) -> Words:
    """Cut documents into maximal runs of the bytes for which ``member`` is true."""
    inside = member[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    values = np.where(member, _BYTE_VALUES[_LOWER] if fold_case else _BYTE_VALUES, np.uint64(0))
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + (PIECE >> 2), "right")))
        low, high = start[at], end[stop - 1]
        sums = np.add.reduceat(values[data[low:high]] * _power(_MULTIPLIER, high - low), start[at:stop] - low)
        hashes[at:stop] = sums * _power(_INVERSE, high - low)[start[at:stop] - low]
        at = stop
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, mix(hashes))


def pieces(batch: pa.RecordBatch, text: str = "text", size: int = PIECE) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, with their bytes and offsets."""
    data, offsets = text_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, stop - at), data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at]
        at = stop
