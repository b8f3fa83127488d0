"""Words and their hashes for whole Arrow batches of texts, computed with numpy inside tasks.

The delimiters are single ASCII bytes, so the UTF-8 bytes of a batch can be cut without decoding.
Hashes depend on the words alone: every task, run and machine gives the same value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute  # makes pa.compute available

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit values, whose output bits are all usable."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}
_POWERS = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _powers(way: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the base (up) or of its inverse modulo 2^64 (down)."""
    if len(_POWERS[way]) < n:
        base = _BASE if way == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, 1 << 20), base & _MASK, dtype=np.uint64)
        steps[0] = 1
        _POWERS[way] = np.multiply.accumulate(steps)
    return _POWERS[way][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offsets of each text in them (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, delimiters: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more at the end)."""
    ends_word = np.zeros(256, dtype=bool)
    ends_word[list(delimiters)] = True
    inside = np.concatenate(([False], ~ends_word[data], [False]))
    starts_here = inside[1:] & ~inside[:-1]
    ends_here = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    both = inside[cuts] & inside[cuts + 1]  # a word that ends where the next text begins
    starts_here[cuts[both]] = True
    ends_here[cuts[both]] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; lower: A-Z count as a-z."""
    if len(starts) == 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[lower][data] * _powers("up", len(data)), out=total[1:])
    found = (total[ends] - total[starts]) * _powers("down", len(data) + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `size` words, and the index of each text's first one.

    A text with fewer words has its whole sequence as its one shingle; a text without words has none.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    begin = np.concatenate(([0], np.cumsum(n)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], n)
    ends = np.repeat(first[1:], n)
    padded = np.concatenate((words, np.zeros(size, dtype=np.uint64)))
    found = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        word = np.where(at + k < ends, padded[at + k], np.uint64(0))
        found = found * np.uint64(_BASE) + word
    return mix(found), begin


def pieces(batches, column: str = "text", rows: int = 512, size: int = 500_000):
    """Arrow batches cut into slices of at most `rows` rows and about `size` bytes of text.

    Memory then follows the longest text and not the batch; every row is in one slice.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = np.asarray(pa.compute.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
        total, at = np.cumsum(lengths), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = int(np.searchsorted(total, before + size, side="right"))
            end = min(max(end, at + 1), at + rows, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end
