"""Words of many texts at once, as numpy arrays over an Arrow text column.

The operators that look at every word of a corpus would spend most of their
time creating Python strings. Here a block of texts stays one byte array:
words are found with array operations and stand for their 64-bit hashes. A
word is a run of characters other than space, tab and the line breaks
U+000A to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_OTHER_BASE = np.uint64(0xD1342543DE82EF95)
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS = {"n": 0, "up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, grown as needed."""
    if _POWERS["n"] < n:
        size = max(n, BLOCK_BYTES // 2)
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
        _POWERS["n"] = size
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Words:
    """Words of a block of texts: byte ranges, hashes, and the first word of each text."""

    rows: slice  # the texts' positions in the batch
    data: np.ndarray  # bytes of all texts of the block
    text_start: np.ndarray  # first byte of each text, and the end of the last
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words

    @property
    def row(self) -> np.ndarray:
        """For each word, which text of the block holds it."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, n: int, base: np.uint64 = _BASE) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words, by the index of their first word, and which lie in one text."""
        total = max(0, len(self.hash) - n + 1)
        h = np.zeros(total, np.uint64)
        for i in range(n):
            h = h * base + self.hash[i : i + total]
        row = self.row
        return mix(h), row[:total] == row[n - 1 :] if total else np.zeros(0, bool)


def wide_windows(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of all runs of ``n`` words: 128 bits, for telling windows apart in very large corpora."""
    return w.windows(n)[0], w.windows(n, _OTHER_BASE)[0]


def ranges_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range of ``data``."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of keys within rows: which occur twice or more in their row, and which occurred before."""
    order = np.argsort(mix(keys + rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), kind="stable")
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    later = np.concatenate(([False], same)) if len(keys) else np.zeros(0, bool)
    either = later | np.concatenate((same, [False])) if len(keys) else later
    found, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    found[order], again[order] = either, later
    return found, again


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, for work that holds several copies of their texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of an Arrow text column; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def word_blocks(column: pa.Array, fold: np.ndarray | None = None) -> Iterator[Words]:
    """Words of a text column, in blocks of about BLOCK_BYTES and whole texts.

    ``fold`` maps each byte to the one it is hashed as, for example capitals
    to small letters. A text larger than a block makes a block of its own.
    """
    offsets, data = text_buffers(column)
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        block = data[offsets[at] : offsets[to]]
        text_start = offsets[at : to + 1] - offsets[at]
        edge = np.zeros(len(block) + 1, bool)
        edge[text_start] = True
        filled = ~_SPACE[block]
        before = np.concatenate(([False], filled[:-1])) if len(block) else filled
        after = np.concatenate((filled[1:], [False])) if len(block) else filled
        start = np.flatnonzero(filled & (~before | edge[:-1]))
        end = np.flatnonzero(filled & (~after | edge[1:])) + 1
        hashes = ranges_hash(block if fold is None else fold[block], start, end)
        yield Words(slice(at, to), block, text_start, start, end, hashes, np.searchsorted(start, text_start))
        at = to
