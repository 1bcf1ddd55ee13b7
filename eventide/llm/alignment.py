"""How the tokens of two tokenizers line up in the same texts.

The first tokenizer is a byte-level one with a rank file, the second a sentencepiece
model that puts a space before each text; the first gets that space too. Tokens are
placed by their bytes. In each batch, ``merge_asof`` by document finds for every token start
the token of the other side that covers it. Both directions together give all overlaps.
Tokens that end at the same byte are linked, and links cut a text into the smallest
groups of tokens that both sides spell with the same bytes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor

from eventide.llm.byte_pairs import encode, encoding
from eventide.llm.frames import checkpointed, stored

#: Words aligned at once; a longer text is aligned in parts.
ALIGNED_WORDS = 100_000
#: Words whose tokens a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 300_000
#: Pairs broadcast at most. No more than this many can each hold this fraction of all links.
BROADCAST_PAIRS = 200_000

# Neither tokenizer joins characters across a single space between words.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_ID_BITS = 32


class WordTokens:
    """Both tokenizers' ids by word, as little-endian 32-bit numbers; None for words that one of them changes."""

    def __init__(self, ranks_path: str, model_path: str) -> None:
        self.first = encoding(ranks_path)
        self.second = SentencePieceProcessor(model_file=model_path)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.spelled = [
            bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        sizes = [len(self.first.decode_single_token_bytes(i)) for i in range(self.first.n_vocab)]
        self.sizes = np.array(sizes), np.array([len(piece) for piece in self.spelled])
        # Each id's text with the separator that follows it inside a group, or at the end of its side.
        self.names = tuple(
            np.array([f"{i}{end}" for end in (",", last) for i in range(len(own))], object)
            for own, last in zip(self.sizes, "|;", strict=True)
        )
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def of_words(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        new = [word for word in dict.fromkeys(words) if word not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list(dict.fromkeys(words))
        for word, second in zip(new, self.second.encode(new, num_threads=1), strict=True):
            text = f" {word}"
            same = b"".join([self.spelled[i] for i in second]) == text.encode()
            first = encode(text, self.first) if same else []
            self.known[word] = (np.array(first, "<i4").tobytes(), np.array(second, "<i4").tobytes()) if same else None
        return [self.known[word] for word in words]


@lru_cache(maxsize=1)
def word_tokens(ranks_path: str, model_path: str) -> WordTokens:
    return WordTokens(ranks_path, model_path)


def overlaps(first: pd.DataFrame, second: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The row numbers of all tokens that share bytes.

    Both frames have ``doc``, ``start`` and ``end`` in order, and cover the same bytes.
    """
    a = first[["doc", "start"]].assign(first=np.arange(len(first)))
    b = second[["doc", "start"]].assign(second=np.arange(len(second)))
    over_a = pd.merge_asof(a, b, on="start", by="doc")
    over_b = pd.merge_asof(b, a, on="start", by="doc", allow_exact_matches=False).dropna()
    over_b = over_b.astype({"first": np.int64})
    inside = first["end"].to_numpy()[over_b["first"]] > over_b["start"].to_numpy()
    return (
        np.concatenate([over_a["first"].to_numpy(), over_b["first"].to_numpy()[inside]]),
        np.concatenate([over_a["second"].to_numpy(), over_b["second"].to_numpy()[inside]]),
    )


class Alignment:
    """What is known of one text's alignment so far."""

    def __init__(self) -> None:
        self.counts = np.zeros(4, np.int64)
        self.groups = hashlib.sha256()
        self.pairs: list[np.ndarray] = []

    def add(self, counts: tuple[int, ...], groups: str, pairs: np.ndarray) -> None:
        self.groups.update(f"{';' if self.counts[0] else ''}{groups[:-1]}".encode())
        self.counts += counts
        self.pairs.append(pairs)


def align(parts: list[tuple[Alignment, bytes, bytes]], tokens: WordTokens) -> None:
    """Add the alignment of each part's ids, first and second side, to its text."""
    frames, ids = [], []
    for side in (0, 1):
        own = [np.frombuffer(part[side + 1], "<i4") for part in parts]
        ids.append(np.concatenate(own))
        ends = np.cumsum(tokens.sizes[side][ids[-1]])
        doc = np.repeat(np.arange(len(parts)), [len(x) for x in own])
        frames.append(pd.DataFrame({"doc": doc, "start": ends - tokens.sizes[side][ids[-1]], "end": ends}))
    linked = overlaps(*frames)
    together = frames[0]["end"].to_numpy()[linked[0]] == frames[1]["end"].to_numpy()[linked[1]]
    # Links never cross, so both sides ascend together.
    links = [np.sort(side[together]) for side in linked]
    pairs = ids[0][links[0]].astype(np.int64) << _ID_BITS | ids[1][links[1]]

    # Groups in writing order: the first side's tokens, then the second's.
    written = np.empty(len(ids[0]) + len(ids[1]), object)
    for side in (0, 1):
        last = np.zeros(len(ids[side]), bool)
        last[links[side]] = True
        group = np.cumsum(last) - last
        other = links[1 - side] + 1
        before = other if side else np.concatenate([[0], other])
        written[np.arange(len(last)) + before[group]] = tokens.names[side][ids[side] + len(tokens.sizes[side]) * last]

    cuts = [np.searchsorted(frame["doc"], np.arange(len(parts) + 1)) for frame in frames]
    link_cuts = np.searchsorted(links[0], cuts[0])
    for i, (text, _, _) in enumerate(parts):
        (a, b), (c, d), (e, f) = (x[i : i + 2].tolist() for x in (*cuts, link_cuts))
        text.add((b - a, d - c, f - e, f - e), "".join(written[a + c : b + d].tolist()), pairs[e:f])


def alignment(text: Column, ranks_path: str, model_path: str) -> Column:
    """A struct that describes how both tokenizers' tokens of a text line up.

    ``n_a`` and ``n_b`` tokens form ``n_groups`` groups with ``n_links`` links.
    ``groups_sha256`` is the digest of the groups as text: ids are joined by commas, sides
    by a bar and groups by a semicolon. ``pairs`` holds each linked pair of ids once (the
    first id times 2**32, plus the second) and ``times`` how often it is linked. A text that
    is NULL, empty or changed by a tokenizer has no tokens: zeros, and an empty ``groups_sha256``.
    """
    kind = (
        "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string,"
        " pairs: array<bigint>, times: array<int>>"
    )

    @F.arrow_udf(kind)
    def line_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = word_tokens(ranks_path, model_path)
        for column in batches:
            texts, parts, waiting = [], [], 0
            for value in column:
                texts.append(Alignment())
                words = _BETWEEN_WORDS.split(value.as_py() or "")
                if words == [""]:
                    continue
                found = []
                for start in range(0, len(words), ALIGNED_WORDS):
                    ids = tokens.of_words(words[start : start + ALIGNED_WORDS])
                    if None in ids:
                        break
                    found.append((texts[-1], *(b"".join(side) for side in zip(*ids, strict=True))))
                else:
                    for part in found:
                        parts.append(part)
                        waiting += len(part[1]) // 4
                        if waiting >= 2 * ALIGNED_WORDS:
                            align(parts, tokens)
                            parts, waiting = [], 0
            if parts:
                align(parts, tokens)
            yield _as_arrow(texts)

    return line_up(text)


def _as_arrow(texts: list[Alignment]) -> pa.Array:
    counts = np.array([text.counts for text in texts], np.int64).reshape(-1, 4)
    digests = [text.groups.hexdigest() if text.counts[0] else "" for text in texts]
    distinct = [np.unique(np.concatenate(text.pairs or [np.zeros(0, np.int64)]), return_counts=True) for text in texts]
    ends = pa.array(np.cumsum([0] + [len(pairs) for pairs, _ in distinct]), pa.int32())
    pairs = np.concatenate([np.zeros(0, np.int64)] + [pairs for pairs, _ in distinct])
    times = np.concatenate([np.zeros(0, np.int64)] + [times for _, times in distinct]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            *(pa.array(np.ascontiguousarray(counts[:, i])) for i in range(4)),
            pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(ends, pa.array(pairs)),
            pa.ListArray.from_arrays(ends, pa.array(times)),
        ],
        ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
    )


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts (``n``), and whether that is its second id's ``best``.

    ``links`` has ``pair`` and ``times``. The second id's pairs are at most as many as the
    first vocabulary has tokens.
    """
    counts = links.groupBy("pair").agg(F.sum("times").alias("n"))
    second = F.col("pair").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(second)))


def aligned_documents(
    docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual its links are.

    Returns one row per document: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the second id's most frequent one in all documents, ties
    included), ``count_sum`` (the pairs' frequencies added over the links) and ``groups_sha256``;
    see :func:`alignment`. Rows that repeat an id stay rows of their own.

    Texts are tokenized once. Frequent pairs are broadcast, since only so many can be
    frequent; links of rare pairs are joined by a shuffle.
    """
    lined_up = docs.select(
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        alignment(F.col(text_col), ranks_path, model_path).alias("found"),
    )
    lined_up = stored(lined_up.select("id", "row", "found.*"))
    links = lined_up.select("row", F.inline(F.arrays_zip("pairs", "times"))).toDF("row", "pair", "times")
    counts = checkpointed(pair_counts(links))
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * BROADCAST_PAIRS >= total
    found = links.join(F.broadcast(counts.where(is_common)), "pair", "left")
    rare = found.where("n is null").select("row", "pair", "times").join(counts.where(~is_common), "pair")
    sums = found.where("n is not null").unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
    zero = F.lit(0).cast("bigint")
    return lined_up.join(sums, "row", "left").select(
        F.col("id").alias(id_col),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256",
    )
