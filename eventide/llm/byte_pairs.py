"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.llm.splits import PIECES, blocks


@lru_cache(maxsize=2)
def encoding(ranks_path: str, pieces: str = PIECES) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank a line, no special tokens."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=pieces, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, own: tiktoken.Encoding) -> list[int]:
    """The ids of a text of any length, without special tokens."""
    ids: list[int] = []
    for block, single in blocks(text):
        ids += own._encode_single_piece(block) if single else own.encode_ordinary(block)
    return ids


def token_ids(text: Column, ranks_path: str) -> Column:
    """The token ids of each text, an empty array for NULL and empty texts."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoding(ranks_path)
        for column in batches:
            yield pa.array([encode(value.as_py() or "", own) for value in column], pa.list_(pa.int32()))

    return ids(text)


def decoded_bytes(ids: Column, ranks_path: str) -> Column:
    """The raw bytes that token ids stand for; they needn't be whole characters."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoding(ranks_path)
        for column in batches:
            yield pa.array([own.decode_bytes(value.as_py() or []) for value in column], pa.binary())

    return decode(ids)


def round_trip(text: Column, ranks_path: str) -> Column:
    """A struct that proves a round trip without keeping the ids.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces) and
    ``decoded_sha256`` (of the bytes decoded from the ids).
    """

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoding(ranks_path)
        names = [str(i) for i in range(own.n_vocab)]
        for column in batches:
            sizes, of_ids, of_bytes = [], [], []
            for value in column:
                ids = encode(value.as_py() or "", own)
                sizes.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join([names[i] for i in ids]).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(own.decode_bytes(ids)).hexdigest())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return check(text)
