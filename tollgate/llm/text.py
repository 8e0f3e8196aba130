"""Words of Arrow text columns as numpy arrays, for use inside Spark tasks.

A task gets texts in Arrow batches.  ``slices`` cuts a batch into runs of whole
texts of bounded size, and ``split_words`` finds every word of a run at once:
byte offsets, the range of words of each text, and a 64-bit hash per word.
Nothing here looks at one word at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([9, 10, 11, 12, 13, 32])
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15 | 5)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(0xD1342543DE82EF95)
_GRAM_POWERS = (_Powers(0xAF251AF3B0F025B5), _Powers(0x2545F4914F6CDD1D))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bytes(separators: bytes) -> np.ndarray:
    """Table of the 256 byte values: True where the byte belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def lower_ascii() -> np.ndarray:
    """Table that maps A-Z to a-z and every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's start in them plus the total length."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    off = off.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[off[0] : off[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, off - off[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold ``max_bytes`` at most; a longer text comes alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, off = bytes_of(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(off, off[at] + max_bytes, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Words:
    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    hashes: np.ndarray  # uint64 of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def grams(self, k: int, which: int = 0) -> np.ndarray:
        """Hash of the k words that start at each word; meaningless where they leave the text."""
        n = len(self.hashes)
        if n < k:
            return np.zeros(n, np.uint64)
        up, down = _GRAM_POWERS[which].get(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * up[:n], out=sums[1:])
        out = np.zeros(n, np.uint64)
        out[: n - k + 1] = mix((sums[k:] - sums[: n - k + 1]) * down[: n - k + 1])
        return out

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words from each of ``starts`` up to before each of ``ends``."""
        up, down = _GRAM_POWERS[1].get(len(self.hashes) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * up[: len(self.hashes)], dtype=np.uint64)])
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def inside(self, k: int) -> np.ndarray:
        """True for each word that starts k words of one text."""
        return np.arange(len(self.hashes)) + k <= np.repeat(self.first[1:], self.counts)


def split_words(texts: pa.Array, in_word: np.ndarray, fold: np.ndarray | None = None) -> Words:
    """Find the words of all texts: longest runs of bytes that ``in_word`` marks, after ``fold``."""
    data, off = bytes_of(texts)
    if fold is not None:
        data = fold[data]
    n = len(data)
    inside = in_word[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    some = off[:-1][np.diff(off) > 0]
    before[some] = False
    after[some[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _BYTE_POWERS.get(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _ODD)
    return Words(data, starts, ends, np.searchsorted(starts, off), hashes)
