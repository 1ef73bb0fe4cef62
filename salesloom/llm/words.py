"""Words of whole Arrow columns of texts, as 64-bit hashes, without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z are read as a-z unless the caller wants words unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, BLOCK_BYTES * 5 // 4)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        _POWERS[:] = made
    return _POWERS


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column and each text's offsets in them; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def text_slices(batch: pa.RecordBatch, rows: int, size: int = BLOCK_BYTES * 4) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of up to ``rows`` rows and ``size`` bytes of ``text``; a longer text is a slice of its own."""
    _, ends = text_bytes(batch["text"])
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(ends, ends[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + rows, batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def word_blocks(
    texts: pa.Array | pa.ChunkedArray, stem: int = 0, fold: bool = True
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, hashes, bounds)`` for block after block of a column's texts.

    The words of text ``first + i`` are ``hashes[bounds[i]:bounds[i + 1]]``.  With
    ``stem``, ``hashes`` has a second row with the hash of each word's first
    ``stem`` bytes, and the words are along its columns.  ``fold`` reads A-Z as a-z.
    """
    data, ends = text_bytes(texts)
    first = 0
    while first < len(ends) - 1:
        last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(ends) - 1)
        block = data[ends[first] : ends[last]]
        cuts = ends[first : last + 1] - ends[first]
        yield (first, *_hash_words(block, cuts, stem, fold))
        first = last


def _hash_words(block: np.ndarray, cuts: np.ndarray, stem: int, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    if not len(block):
        return np.zeros((2, 0) if stem else 0, np.uint64), np.zeros(len(cuts), np.int64)
    inside = ~((block == 32) | ((block >= 9) & (block <= 13)))
    edge = np.zeros(len(block) + 1, bool)
    edge[cuts] = True
    starts = edge[:-1].copy()
    starts[1:] |= ~inside[:-1]
    starts = np.flatnonzero(inside & starts)
    stops = edge[1:].copy()
    stops[:-1] |= ~inside[1:]
    stops = np.flatnonzero(inside & stops)
    up, down = powers(len(block))
    lower = block + (((block >= 65) & (block <= 90)).astype(np.uint8) << 5) if fold else block
    sums = np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * up[: len(block)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))

    def span(last: np.ndarray) -> np.ndarray:
        return mix((sums[last] - before) * down[starts] + (last - starts + 1).astype(np.uint64) * np.uint64(_BASE))

    hashes = np.stack((span(stops), span(np.minimum(stops, starts + stem - 1)))) if stem else span(stops)
    return hashes, np.searchsorted(starts, cuts)


def runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the length at the end."""
    if not len(sorted_keys):
        return np.zeros(1, np.int64)
    changes = np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1
    return np.concatenate(([0], changes, [len(sorted_keys)]))
