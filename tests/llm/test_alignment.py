"""Token alignment against one computed token by token with the libraries themselves."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from eventide.llm import alignment
from eventide.llm.queries import aligned_tokens
from eventide.sources.tables import read_table


@pytest.fixture(scope="module")
def tokenizers(tokenizer_dir):
    """Each text's tokens as (id, bytes) by both libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    shown = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(kept)))}
    second = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))

    def both(text):
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        pieces = [(i, second.id_to_piece(i)) for i in b]
        return (
            [(i, bytes(shown[c] for c in token)) for i, token in zip(a.ids, a.tokens, strict=True)],
            [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces],
        )

    return both


def brute(texts: list[tuple], both) -> list[tuple]:
    found, counts = [], Counter()
    for key, text in texts:
        sides = both(text) if text else ([], [])
        if any(b"".join(token for _, token in side) != (" " + (text or "")).encode() for side in sides):
            sides = ([], [])
        ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), side)) for side in sides]
        links = [(ends[0][e][0], ends[1][e][0]) for e in sorted(set(ends[0]) & set(ends[1]))]
        groups = [([], []) for _ in links]
        for side in (0, 1):
            at = end = 0
            shared = sorted(set(ends[0]) & set(ends[1]))
            for i, token in sides[side]:
                end += len(token)
                groups[at][side].append(str(i))
                at += end == shared[at]
        text = ";".join("|".join(",".join(side) for side in group) for group in groups)
        counts.update(links)
        found.append((key, len(sides[0]), len(sides[1]), links, sha256(text.encode()).hexdigest() if text else ""))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (key, a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), sha)
        for key, a, b, links, sha in found
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_match_the_libraries(spark, data_root, tokenizer_dir, tokenizers, scale):
    docs = read_table(spark, f"{data_root}/{scale}", "documents").select("doc_id", "text").collect()
    found = aligned_tokens(spark, f"{data_root}/{scale}", tokenizer_dir)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(brute([tuple(row) for row in docs], tokenizers))


def test_odd_texts_and_rare_pairs(spark, odd_docs, tokenizer_dir, tokenizers, monkeypatch):
    """Parts of a few words, a cache of a few words, and only one pair in a hundred links broadcast."""
    spaces = [" ", "  ", " a", "a ", "a  b   c", "\n a\n\n b \t\n c\n ", "a▁b", "<s> </s> <unk> <0x41>", "x  y　z", "\x00 \x1c b"]
    texts = [tuple(row) for row in odd_docs.select("doc_id", "text").collect() if row.doc_id] + list(enumerate(spaces, 100))
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 100)
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    ranks, model = (os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    found = alignment.aligned_documents(docs, ranks, model)
    assert sorted(map(tuple, found.collect())) == sorted(brute(texts, tokenizers))
    assert alignment.aligned_documents(docs.limit(0), ranks, model).count() == 0


def test_overlaps_match_brute_force():
    random = np.random.default_rng(5)
    frames = []
    for _ in range(2):
        cuts = [np.sort(random.choice(np.arange(1, 50), 15, replace=False)) + 50 * doc for doc in range(4)]
        edges = [np.concatenate([[50 * doc], cut, [50 * doc + 50]]) for doc, cut in enumerate(cuts)]
        frames.append(pd.concat(pd.DataFrame({"doc": doc, "start": e[:-1], "end": e[1:]}) for doc, e in enumerate(edges)))
    a, b = (frame.reset_index(drop=True) for frame in frames)
    wanted = {(i, j) for i, x in a.iterrows() for j, y in b.iterrows() if max(x.start, y.start) < min(x.end, y.end)}
    first, second = alignment.overlaps(a, b)
    assert len(first) == len(wanted) and set(zip(first.tolist(), second.tolist())) == wanted
