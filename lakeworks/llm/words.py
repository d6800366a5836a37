"""Vectorised words of Arrow text columns.

Texts are handled as UTF-8 bytes: a table says which bytes belong to words, and
every word gets a 64-bit hash that depends on its letters only.  A-Z and a-z
hash alike.  Work goes in segments of bounded size, whatever the text lengths.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 15  # what a processor core keeps close by

_byte = np.arange(256)
# Words of anything but white space.
SPACED = ~np.isin(_byte, [0x20, *range(0x09, 0x0E)])
# Words of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = (_byte >= 0x80) | np.isin(_byte, [ord(c) for c in "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])

_BASE = 0x9E3779B97F4A7C15 | 1
_codes = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64)
_codes[65:91] = _codes[97:123]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the base, and their inverses, modulo 2^64."""
    return _powers(1 << max(15, size.bit_length()))


@lru_cache(4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values one-to-one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    hashes: np.ndarray  # of all words, row after row
    rows: np.ndarray  # where each row's words begin; one more entry for the end
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray

    def word(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the rows' offsets in them; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, table: np.ndarray = ALPHANUMERIC) -> Words:
    data, offsets = text_bytes(texts)
    edges = np.unique(offsets)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        upto = _cut(data, edges, table, at)
        part = data[at:upto]
        inside = table[part]
        apart = edges[np.searchsorted(edges, at):np.searchsorted(edges, upto)] - at  # first bytes of rows
        joined = np.zeros(len(part) + 1, bool)  # byte i continues the word of byte i - 1
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[apart] = False
        first = np.flatnonzero(inside & ~joined[:-1])
        last = np.flatnonzero(inside & ~joined[1:]) + 1
        up, down = powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_codes[part] * up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = upto
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts = join(starts, np.int64)
    return Words(join(hashes, np.uint64), np.searchsorted(starts, offsets), starts, join(ends, np.int64), data)


def _cut(data: np.ndarray, edges: np.ndarray, table: np.ndarray, at: int) -> int:
    """End of the segment that begins at ``at``: never inside a word."""
    size = SEGMENT_BYTES
    while at + size < len(data):
        gaps = np.flatnonzero(~table[data[at:at + size]])
        row = edges[np.searchsorted(edges, at + size, "right") - 1]
        if len(gaps) or row > at:
            return max(at + int(gaps[-1]) + 1 if len(gaps) else 0, int(row))
        size *= 2
    return len(data)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words, and where each row's runs begin.

    A row of fewer words, but not none, has its whole sequence as its only run.
    """
    n = np.diff(words.rows)
    runs = np.where(n >= k, n - k + 1, (n > 0).astype(np.int64))
    begins = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(begins[-1]) - np.repeat(begins[:-1], runs) + np.repeat(words.rows[:-1], runs)
    short = np.repeat((n < k) & (n > 0), runs)
    padded = np.concatenate([words.hashes, np.zeros(k, np.uint64)])
    out = np.zeros(len(first), np.uint64)
    left = np.repeat(n, runs)
    for i in range(k):
        word = padded[first + i]
        out = mix(out + word) if not short.any() else np.where(short & (i >= left), out, mix(out + word))
    return out, begins
