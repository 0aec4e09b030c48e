"""Word and shingle hashes of Arrow text columns, computed a block of bytes at a time.

Words are runs of bytes between separators, with A-Z taken as a-z. Every word gets
a 64-bit polynomial hash read off one running sum over the block, so no Python object is
made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Small, because every byte of a block takes dozens of bytes in work arrays.
BLOCK_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Which bytes part words: ASCII white space, or all of ASCII but letters and digits.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = _powers(_BASE, 2)
    down = _powers(_INVERSE, 2)

    @classmethod
    def upto(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            size = max(count, BLOCK_BYTES + 1)
            cls.up, cls.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return cls.up, cls.down


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column end to end, and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `most` bytes each; a longer row makes a block of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def kept_rows(batch: pa.RecordBatch, keep: np.ndarray, text_column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch to keep, about a megabyte of text at a time, so that no second copy
    of the whole batch is held on its way out."""
    for first, last in blocks(text_bytes(batch[text_column])[1], 1 << 20):
        yield batch.slice(first, last - first).filter(pa.array(keep[first:last]))


class Words:
    """The words of some rows: hashes, byte positions, and where each row's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> None:
        begin = int(offsets[0])
        self.data, self.rows = data[begin : int(offsets[-1])], offsets - begin
        if not len(self.data):
            self.starts = self.ends = np.empty(0, np.int64)
            self.bounds = np.zeros(len(offsets), dtype=np.int64)
            self.hashes = np.empty(0, np.uint64)
            return
        inside = ~separators[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = self.rows[(self.rows > 0) & (self.rows < len(self.data))]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.bounds = np.searchsorted(self.starts, self.rows)
        up, self._down = _Powers.upto(len(self.data) + 1)
        self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=self._sums[1:])
        self.hashes = self.prefixes(len(self.data))

    def prefixes(self, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes."""
        if not len(self.starts):
            return self.hashes
        ends = np.minimum(self.ends, self.starts + length)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows, and the offsets of the rows' words among them."""
    words = Words(data, offsets)
    return words.hashes, words.bounds


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that begin at each word, as far as there are so many."""
    out = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for i, weight in enumerate(_weights(size)):
        out += words[i : i + len(out)] * weight
    return mix(out)


def _weights(size: int) -> np.ndarray:
    return mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per row, its distinct shingles of `size` words as sorted hashes.

    A row of fewer words has its whole sequence as its one shingle; a row without words
    has none.
    """
    weights, every = _weights(size), run_hashes(words, size)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        count = last - first
        if count >= size:
            found = np.sort(every[first : last - size + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        elif count:
            short = (words[first:last] * weights[:count]).sum(dtype=np.uint64) + np.uint64(count)
            yield mix(np.array([short], dtype=np.uint64))
        else:
            yield np.empty(0, np.uint64)
