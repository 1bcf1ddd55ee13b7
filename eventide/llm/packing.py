"""Documents packed into training sequences of a fixed length.

Every document's token ids are followed by a separator and cut into pieces of at most
one sequence. Packing is hierarchical: each task packs its own pieces by best fit and emits
all sequences but a few of the emptiest. Those become items themselves: groups of tasks
merge, and their open sequences are packed into each other by best fit again, until one
task is left.

Any two sequences of a task together exceed the capacity, so at most one is half full or
less. Joining sequences of different tasks therefore saves at most one for each task, and
needs no more than that one and as many others as tasks merge. So a round's tasks hold a
bounded number of rows, however the lengths are spread.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.frames import checkpointed, whole_row

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
#: Pieces packed together in the first round, and how many of its tasks meet in the next.
TASK_PIECES = 20_000
MERGED_TASKS = 8
#: A piece that leaves at most this share of a sequence free has it to itself.
FREE_SHARE = 1 / 512
#: Bytes of text whose words are encoded together: more bytes repeat more words, but take more memory.
BLOCK_BYTES = 1 << 22
#: A character that is one token of its own between spaces, and marks where a word's ids end.
MARK = "\x01"
#: No part of a word has a space, so one marks the part's end, which the vocabulary writes as ``WORD_END``.
END = " "
WORD_END = "</w>"
#: Words of ASCII characters and western European letters, and how the tokenizer splits them in lower case.
_PLAIN = "^[!-~À-ÖØ-öø-ÿ]*$"
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|\n|[^\na-zß-öø-ÿ0-9]+")


def merge_encoding(vocabulary_path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary's merges as an encoding of bytes, and the token id for each of its ranks.

    Single bytes come first, then every byte at the end of a word, then the merges in order.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Printable bytes are written as themselves, the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    shown = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    byte = {char: bytes([b]) for b, char in shown.items()}

    def spelled(token: str) -> bytes:
        part = token.removesuffix(WORD_END)
        return b"".join([byte[char] for char in part]) + (END.encode() if part != token else b"")

    tokens = [shown[b] + end for end in ("", WORD_END) for b in range(256)] + ["".join(pair) for pair in model["merges"]]
    ranks = {spelled(token): rank for rank, token in enumerate(tokens)}
    own = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})
    return own, np.array([model["vocab"][token] for token in tokens], "<u4")


class WordIds:
    """Token ids of texts, found once for each different word.

    The tokenizer never joins characters across a space or line break, so a text's
    ids are those of the words between them. Plain words are merged by an encoding of
    bytes, which is several times faster than the tokenizer; all others go to the tokenizer itself,
    which is only loaded for them.
    """

    def __init__(self, vocabulary_path: str) -> None:
        self.path = vocabulary_path
        self.merges, self.ids = merge_encoding(vocabulary_path)
        (self.line_end,) = self._ranks("\n" + END)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def of_text(self, text: str) -> bytes:
        """The ids of one text as little-endian 32-bit numbers."""
        return self.of_texts(pa.array([text]))[0].tobytes()

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and the places where those of each text begin and end."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        found = words.flatten().dictionary_encode()
        ids = self._of_words(found.dictionary).take(found.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        # Special tokens in a text start with "<|".
        plain = pc.and_not(pc.match_substring_regex(words, _PLAIN), pc.match_substring(words, "<|"))
        merged, others = self._merged(words.filter(plain)), words.filter(pc.invert(plain))
        if not others:
            return merged
        places = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([merged, self._encoded(others.to_pylist())]).take(pa.array(np.argsort(places)))

    def _ids(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def _ranks(self, parts: str) -> np.ndarray:
        return self.merges.encode_to_numpy(parts, disallowed_special=())

    def _merged(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words part by part."""
        # One join in Arrow is much faster than a Python string for each word.
        lines = pc.binary_join(pa.LargeListArray.from_arrays([0, len(words)], words), "\n")[0].as_py() + "\n"
        ranks = self._ranks(END.join(_PARTS.findall(lines.lower())) + END)
        return _cut(self.ids[ranks], ranks == self.line_end).slice(0, len(words))

    def _encoded(self, words: list[str]) -> pa.ListArray:
        """Encode other words in one call, which costs far less than a call for each."""
        marked = {at: self._ids(word) for at, word in enumerate(words) if MARK in word}
        ids = self._ids("".join(f"{'' if at in marked else word} {MARK} " for at, word in enumerate(words)))
        found = _cut(ids, ids == self._ids(MARK))
        if not marked:
            return found
        return pa.array([marked.get(at, own) for at, own in enumerate(found.to_pylist())], found.type)


def _cut(ids: np.ndarray, is_end: np.ndarray) -> pa.ListArray:
    """Lists of the ids before each end."""
    ends = np.flatnonzero(is_end)
    offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[~is_end], pa.uint32()))


@lru_cache(maxsize=1)
def word_ids(vocabulary_path: str) -> WordIds:
    return WordIds(vocabulary_path)


def cut_pieces(ids: np.ndarray, bounds: np.ndarray, capacity: int) -> pa.ListArray:
    """The pieces of texts whose ``ids`` lie between neighbouring ``bounds``, each text with a separator at its end."""
    data, separator = memoryview(ids.view(np.uint8)), np.array([SEPARATOR], "<u4").tobytes()
    ends, starts, lengths, checksums = [0], [], [], []
    for first, end in pairwise(bounds.tolist()):
        for start in range(first, end + 1, capacity):
            stop = min(start + capacity, end + 1)
            checksum = zlib.crc32(data[4 * start : 4 * min(stop, end)])
            starts.append(start - first)
            lengths.append(stop - start)
            checksums.append(zlib.crc32(separator, checksum) if stop > end else checksum)
        ends.append(len(starts))
    columns = [pa.array(x, pa.int64()) for x in (starts, lengths, checksums)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "ids_crc32"]))


def token_pieces(text: Column, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> Column:
    """An array of a text's pieces: ``start``, ``length`` and the CRC-32 of their ids (``ids_crc32``).

    NULL and empty texts have one piece with the separator alone.
    """

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = word_ids(vocabulary_path)
        for column in batches:
            rows = max(1, len(column) * BLOCK_BYTES // max(column.nbytes, 1))
            blocks = [column.slice(at, rows) for at in range(0, max(len(column), 1), rows)]
            yield pa.concat_arrays([cut_pieces(*words.of_texts(block), capacity) for block in blocks])

    return cut(text)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin for every item and the item's offset in it.

    Items are taken from the longest to the shortest, and each goes to the bin with the
    least free space that still holds it. Bit ``n`` of ``spaces`` tells whether a bin has
    ``n`` free places.
    """
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            target = open_bins[space].pop()
            if not open_bins[space]:
                spaces ^= 1 << space
        else:
            space, target = capacity, used
            used += 1
        bins[item], offsets[item] = target, capacity - space
        open_bins[space - length].append(target)
        spaces |= 1 << (space - length)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, task_pieces: int = TASK_PIECES) -> DataFrame:
    """Pack rows with a ``length`` of 1 to ``capacity`` into as few sequences as best fit finds.

    Adds ``sequence_id`` (any numbers) and ``offset`` (the row's place in its sequence,
    gapless from 0).
    """
    free = max(1, int(capacity * FREE_SHARE))
    rows = pieces.select(whole_row(pieces).alias("piece"), "length", F.monotonically_increasing_id().alias("sequence_id"))
    rows = checkpointed(rows.withColumn("offset", F.lit(0).cast("bigint")).withColumn("filled", F.col("length")))
    done = rows.where(F.col("filled") >= capacity - free)
    left = rows.where(F.col("filled") < capacity - free)
    tasks = -(-left.count() // task_pieces)
    left = left.withColumn("task", F.pmod(F.xxhash64("sequence_id"), F.lit(max(tasks, 1)))).withColumn("open", F.lit(True))
    fields = left.schema

    def merge(table: pa.Table) -> pa.Table:
        old, first, item = np.unique(table["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
        bins, shifts = best_fit(table["filled"].to_numpy()[first], capacity)
        _, leaders = np.unique(bins, return_index=True)
        filled = np.bincount(bins, table["filled"].to_numpy()[first]).astype(np.int64)
        emptiest = np.zeros(len(filled), bool)
        emptiest[np.argsort(filled, kind="stable")[: MERGED_TASKS + 1]] = True
        values = {
            "sequence_id": old[leaders][bins][item],
            "offset": table["offset"].to_numpy() + shifts[item],
            "filled": filled[bins][item],
            "open": emptiest[bins][item],
        }
        for name, column in values.items():
            table = table.set_column(table.schema.get_field_index(name), name, pa.array(column))
        return table

    while tasks:
        packed = checkpointed(left.groupBy("task").applyInArrow(merge, fields))
        is_open = F.col("open") if tasks > 1 else F.lit(False)
        done = done.unionByName(packed.where(~is_open).drop("task", "open"))
        tasks = -(-tasks // MERGED_TASKS) if tasks > 1 else 0
        left = packed.where(is_open).withColumn("task", F.pmod("task", F.lit(max(tasks, 1))))
    return done.select("piece.*", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Where every piece of every document goes.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Rows that repeat
    an id are packed as documents of their own.
    """
    cut = docs.select(F.col(id_col), token_pieces(F.col(text_col), vocabulary_path, capacity).alias("pieces"))
    pieces = cut.select(F.col(id_col), F.posexplode("pieces").alias("piece", "cut"))
    return pack(pieces.select(F.col(id_col), "piece", "cut.*"), capacity)
