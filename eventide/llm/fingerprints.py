"""Order-independent document fingerprints that can be updated in place.

A text is cut at line breaks and sentence ends. Every passage is hashed into a wide
vector, and the fingerprint is the sum of those vectors modulo a power of two. So it
doesn't depend on the passages' order, and passages are added to or taken from a
document by adding or subtracting their own fingerprints.

The hashed vectors hold ones and zeros. Taken around their mean, two sums are the
more alike the more passages the documents share, which ``likeness`` reads off.

A fingerprint is an array of longs: the number of passages, then packed lanes, three
to a long.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cuts after a line break, and after the white space that follows a sentence end.
PASSAGE_END = r"\n+|(?<=[.!?])[ \t]+"
SEEDS = (1, 2)
LANE_BITS = 20
_LANES = 1 | 1 << LANE_BITS | 1 << 2 * LANE_BITS
_MODULUS_MASK = (1 << 3 * LANE_BITS) - 1


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; NULL counts as empty, and an empty text has no passages."""
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), lambda passage: passage != "")
    return _with(passages, _sums)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _sums(passages: Column) -> Column:
    def lanes(hashes: Column) -> Column:
        return F.array(*(_lane_sums(hashes, shift) for shift in range(LANE_BITS)))

    return F.concat(F.array(F.size(passages).cast("bigint")), *(_with(_hashes(passages, seed), lanes) for seed in SEEDS))


def _hashes(passages: Column, seed: int) -> Column:
    return F.transform(passages, lambda passage: F.xxhash64(F.lit(seed), passage))


def _lane_sums(hashes: Column, shift: int) -> Column:
    """Sums of three bits of every hash, each in a lane of its own."""
    return F.aggregate(
        hashes,
        F.lit(0).cast("bigint"),
        lambda total, h: _add(total, F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(_LANES))),
    )


def _add(a: Column, b: Column) -> Column:
    return (a + b).bitwiseAND(F.lit(_MODULUS_MASK))


def added(a: Column, b: Column) -> Column:
    """The fingerprint of two documents' passages together."""
    return F.zip_with(a, b, _add)


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the passages of ``b``, which must be among its own."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(_MODULUS_MASK)))


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 15, "0")), ""))


def _square_distance(a: Column, b: Column) -> Column:
    """The squared distance of two fingerprints whose lanes are taken around their means."""
    lane = F.lit((1 << LANE_BITS) - 1)

    def longs_apart(x: Column, y: Column) -> Column:
        total = F.lit(0.0)
        for shift in range(0, 3 * LANE_BITS, LANE_BITS):
            more = F.shiftright(x, shift).bitwiseAND(lane) - F.shiftright(y, shift).bitwiseAND(lane)
            centred = (2 * more - (a[0] - b[0])).cast("double")
            total = total + centred * centred
        return total

    lanes = len(SEEDS) * LANE_BITS
    apart = F.zip_with(F.slice(a, 2, lanes), F.slice(b, 2, lanes), longs_apart)
    return F.aggregate(apart, F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """How alike two documents are, from 0 to 1, estimated from their fingerprints.

    1 for equal fingerprints, about the share of common passages otherwise, with a
    standard error near 0.1. A document without passages is like no other.
    """
    nothing = F.array_repeat(F.lit(0).cast("bigint"), 1 + len(SEEDS) * LANE_BITS)
    whole = _square_distance(a, nothing) + _square_distance(b, nothing)
    apart = _square_distance(a, b)
    return F.when(a == b, F.lit(1.0)).otherwise(
        _with(whole, lambda both: F.when(both == 0, 0.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / both)))
    )
