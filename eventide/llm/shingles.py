"""Word shingles and MinHash values of texts, computed batch-wise with numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. A text's set holds one 64-bit hash
for each distinct run of ``words`` successive words. A text with fewer words has
one shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from eventide.llm.frames import utf8

#: Bytes of text hashed at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18
#: Rows of a column whose texts are copied out of it at once.
COPIED_ROWS = 256

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_rng = np.random.Generator(np.random.PCG64(20230301))
_BYTE_CODE = _rng.integers(1, 2**64, 256, dtype=_U)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to exponent ``n``."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, _U)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > BLOCK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def word_hashes(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of the block, and each text's first word index (one more entry at the end)."""
    data = np.frombuffer(b"\n".join(block) + b"\n", np.uint8)
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=sums[1:])
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    firsts = np.cumsum([0] + [len(t) + 1 for t in block])
    return hashes, np.searchsorted(starts, firsts)


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its shingles."""
    for start, stop in _blocks(texts):
        hashes, firsts = word_hashes(texts[start:stop])
        runs = np.zeros(max(len(hashes) - words + 1, 0), _U)
        for k in range(words):
            runs = runs * _U(_BASE) + hashes[k : k + len(runs)]
        runs = mix(runs)
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                whole = _U(b - a)
                with np.errstate(over="ignore"):
                    for h in hashes[a:b]:
                        whole = whole * _U(_BASE) + h
                yield mix(np.array([whole], _U))
            else:
                yield np.zeros(0, _U)


def column_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """:func:`shingle_sets` of an Arrow column, of which only a few texts are copied at once."""
    for start in range(0, len(texts), COPIED_ROWS):
        yield from shingle_sets(utf8(texts.slice(start, COPIED_ROWS)), words)


def min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The 32-bit minimum of each hash function over a non-empty set."""
    least = np.full(len(multipliers), 2**64 - 1, _U)
    for i in range(0, len(shingles), 4096):
        part = shingles[None, i : i + 4096] * multipliers[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return (least >> _U(32)).astype(np.uint32)
