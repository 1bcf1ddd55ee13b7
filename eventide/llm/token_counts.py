"""Token counts of byte-level BPE vocabularies by a deterministic transducer.

The vocabulary is compiled into a finite-state transducer that reads bytes. Its
states remember just what later merges can depend on, and every transition is
annotated with how many tokens it adds to (or takes from) the count of the piece
read so far. No token list is ever built. States are compiled when a text first
reaches them.

Long texts are cut into chunks of fixed length, which many tasks count at once. What
a chunk does depends on the state in which it is entered, so each chunk is turned into
a map from entry states to exit states and counts. At a break, a place where a new piece
starts whatever came before, the transducer is back in its start state. So a map needs only

* the ``head`` up to the chunk's first break, which the entry state still reaches,
* the number of tokens between its first and last break, the same for all entry states,
* the ``tail`` after its last break, from which the exit state follows.

Maps compose by joining a tail with the heads after it. A prefix scan over a text's chunks numbers
these seams, and every seam is counted like a short text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.frames import stored, whole_row
from eventide.llm.splits import PIECES, blocks

#: Pieces whose counts a task remembers, and transitions it keeps; beyond that it starts afresh.
REMEMBERED_PIECES = 300_000
COMPILED_STEPS = 2_000_000
#: Texts with more characters are counted in chunks of so many.
CHUNK_CHARS = 1 << 20

#: A piece ends here: white space only starts pieces, and letters are only followed by letters.
_BREAK = r"[^\p{White_Space}](?=\p{White_Space})|\p{L}(?=[^\p{L}\x00-\x7F])"
_FIRST_BREAK, _LAST_BREAK = regex.compile(_BREAK), regex.compile(f"(?r){_BREAK}")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class CountingTransducer:
    """Counts the tokens of single pieces.

    A state has the longest suffix read that can still grow into a token, and for
    every such suffix the token that ends before it and the count there, relative to
    the count now.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        codes = byte_characters()
        self.tokens = {token: bytes(codes[c] for c in text) for text, token in vocabulary.items()
                       if all(c in codes for c in text)}
        self.ids = {text: token for token, text in self.tokens.items()}
        self.ranks = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)
        }
        self.growing = {text[:k] for text in self.ids for k in range(len(text))}
        self.adjacent = lru_cache(maxsize=1 << 20)(self._adjacent)
        self._restart()

    def _restart(self) -> None:
        start = (b"", ((0, None, 0),))
        self.states = [start]
        self.numbers = {start: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def merged(self, text: bytes) -> list[int]:
        """The tokens of a short piece, merged pair by pair."""
        parts = [self.ids[text[i : i + 1]] for i in range(len(text))]
        while len(parts) > 1:
            found = [(self.ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
            if not found:
                break
            (_, token), i = min(found)
            parts[i : i + 2] = [token]
        return parts

    def _adjacent(self, left: int | None, right: int) -> bool:
        """Whether the two tokens stay as they are side by side; ``left`` is None at a piece's start."""
        both = [right] if left is None else [left, right]
        return self.merged(b"".join(self.tokens[t] for t in both)) == both

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte`` and the change of the count."""
        tail, starts = self.states[state]
        tail += bytes([byte])
        last, change = next(
            (token, count + 1)
            for length, before, count in starts
            if (token := self.ids.get(tail[len(tail) - 1 - length :])) is not None and self.adjacent(before, token)
        )
        kept = tuple(
            (length + 1, before, count - change)
            for length, before, count in starts
            if tail[len(tail) - 1 - length :] in self.growing
        )
        longest = max((length for length, _, _ in kept), default=0)
        after = (tail[len(tail) - longest :], (*kept, (0, last, 0)))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.steps[state << 8 | byte] = number, change
        return number, change

    def count(self, piece: bytes) -> int:
        """How many tokens the piece has."""
        if len(self.steps) > COMPILED_STEPS:
            self._restart()
        state = total = 0
        steps = self.steps
        for byte in piece:
            step = steps.get(state << 8 | byte)
            state, change = step if step is not None else self._compile(state, byte)
            total += change
        return total


class PieceCounts(dict):
    """Counts by piece, filled by the transducer when a piece is first asked for."""

    def __init__(self, transducer: CountingTransducer) -> None:
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        count = self.transducer.count(piece.encode())
        if len(piece) <= 64:
            self[piece] = count
        return count


class TextCounter:
    """Counts the tokens of whole texts as the vocabulary's own library does by default."""

    def __init__(self, vocabulary_path: str) -> None:
        with open(vocabulary_path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.pieces = PieceCounts(CountingTransducer(spec["model"]["vocab"], merges))
        self.split = regex.compile(PIECES).findall
        special = [token["content"] for token in spec.get("added_tokens", ())]
        special.sort(key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.breaks_special = any(map(_FIRST_BREAK.search, special))

    def count(self, text: str) -> int:
        """A special token's string in the text is that one token; the parts around it are split apart."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self.chunk(*chunk) for part in parts for chunk in blocks(part))

    def chunk_map(self, text: str) -> tuple[str, int, str | None]:
        """The head, the count between breaks and the tail of a chunk; without a break, all is head.

        If a special token's string could itself hold a break, chunks aren't broken at all.
        """
        first = None if self.breaks_special else _FIRST_BREAK.search(text)
        if first is None:
            return text, 0, None
        start, end = first.end(), _LAST_BREAK.search(text).end()
        return text[:start], self.count(text[start:end]), text[end:]

    def chunk(self, text: str, single: bool) -> int:
        return sum(map(self.pieces.__getitem__, [text] if single else self.split(text)))


@lru_cache(maxsize=1)
def text_counter(vocabulary_path: str) -> TextCounter:
    return TextCounter(vocabulary_path)


def token_count(text: Column, vocabulary_path: str) -> Column:
    """How many tokens each text has in a byte-level BPE vocabulary file (``.json``); 0 for NULL."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = text_counter(vocabulary_path)
        for column in batches:
            yield pa.array(np.fromiter((counter.count(v.as_py() or "") for v in column), np.int64, len(column)))

    return count(text)


def chunk_map(text: Column, vocabulary_path: str) -> Column:
    """Each chunk's map from entry to exit states, as a struct of ``head``, ``n_tokens`` and ``tail``."""

    @F.arrow_udf("head string, n_tokens bigint, tail string")
    def summarise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = text_counter(vocabulary_path)
        for column in batches:
            heads, counts, tails = zip(*(counter.chunk_map(v.as_py()) for v in column)) if len(column) else ((), (), ())
            arrays = [pa.array(heads, pa.string()), pa.array(counts, pa.int64()), pa.array(tails, pa.string())]
            yield pa.StructArray.from_arrays(arrays, ["head", "n_tokens", "tail"])

    return summarise(text)


def counted_documents(
    docs: DataFrame, vocabulary_path: str, text_col: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Every row's other columns as the struct ``row``, and the ``n_tokens`` of its text (0 for NULL).

    Texts of more than ``chunk_chars`` characters are spread over many tasks. Only a single piece, such as
    a run of letters without any break, is counted in one. Repeated rows are counted each for itself, and an
    empty table gives no rows.
    """
    text = F.col("text")
    rows = docs.select(whole_row(docs.drop(text_col)).alias("row"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.char_length(text) > chunk_chars, F.lit(False))
    short = rows.where(~is_long).select("row", token_count(text, vocabulary_path).alias("n_tokens"))

    # Stored first, so that a repeated task finds the same numbers.
    long = stored(rows.where(is_long).withColumn("number", F.monotonically_increasing_id()))
    starts = F.sequence(F.lit(1), F.char_length(text), F.lit(chunk_chars))
    cut = F.transform(starts, lambda start: F.substring(text, start, F.lit(chunk_chars)))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = long.select("number", F.posexplode(cut).alias("chunk", "text")).repartition(tasks, "number", "chunk")
    maps = stored(chunks.select("number", "chunk", chunk_map(text, vocabulary_path).alias("map")).select("number", "chunk", "map.*"))

    # A text has few chunks, so one task can scan them.
    earlier = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    scanned = maps.withColumn("seam", F.count("tail").over(earlier))
    sides = F.array(
        F.struct("seam", "chunk", F.col("head").alias("text")),
        F.struct((F.col("seam") + 1).alias("seam"), "chunk", F.col("tail").alias("text")),
    )
    parts = F.array_sort(F.collect_list(F.struct("chunk", "text")))
    seams = scanned.select("number", F.inline(sides)).where(text.isNotNull()).groupBy("number", "seam").agg(
        F.array_join(F.transform(parts, lambda part: part["text"]), "").alias("text")
    )
    counts = seams.select("number", token_count(text, vocabulary_path).alias("n_tokens"))
    totals = counts.union(maps.select("number", "n_tokens")).groupBy("number").agg(F.sum("n_tokens").alias("n_tokens"))
    return short.union(long.select("number", "row").join(totals, "number").select("row", "n_tokens"))
