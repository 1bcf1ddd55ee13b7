"""Hashed character n-grams of texts, computed batch-wise with numpy.

An n-gram is a run of ``size`` successive bytes of the UTF-8 text. Every n-gram
is hashed into one of ``buckets`` columns (a power of two), so the width of a
feature matrix doesn't depend on the data. No n-gram spans two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventide.llm.frames import utf8

#: Bytes and texts handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19
BLOCK_TEXTS = 512

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_blocks(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of an Arrow column as successive blocks, each copied out of it when its turn comes."""
    start = size = 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
        if i > start and (size + length > BLOCK_BYTES or i - start == BLOCK_TEXTS):
            yield utf8(column.slice(start, i - start))
            start, size = i, 0
        size += length
    if start < len(column):
        yield utf8(column.slice(start))


def ngram_codes(texts: list[bytes], size: int, buckets: int, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram in a block of texts, and the index of its text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if lower:
        data = _LOWER[data]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    n = max(len(data) - size + 1, 0)
    codes = np.full(n, size, np.uint32)
    for k in range(size):
        codes = codes * np.uint32(0x01000193) + data[k : k + n]
    codes ^= codes >> np.uint32(15)
    codes *= np.uint32(0x2C1B3C6D)
    codes >>= np.uint32(33 - buckets.bit_length())
    inside = owner[:n] == owner[size - 1 : size - 1 + n]
    return codes[inside], owner[:n][inside]


def ngram_counts(texts: list[bytes], sizes: tuple[int, ...], buckets: int, lower: bool) -> np.ndarray:
    """N-gram counts of a block of texts: one row per text, one column per bucket."""
    counts = np.zeros(len(texts) * buckets, np.int64)
    for size in sizes:
        codes, owner = ngram_codes(texts, size, buckets, lower)
        counts += np.bincount(owner * np.int64(buckets) + codes, minlength=len(counts))
    return counts.reshape(len(texts), buckets).astype(np.float32)


def inverse_frequencies(counts: np.ndarray) -> np.ndarray:
    """A weight for every column: the rarer it is among the rows, the higher."""
    return (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)


def tf_idf(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Damped and weighted counts, every row scaled to length 1 (a row of zeros stays one)."""
    return unit_rows(np.log1p(counts) * weights)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
