"""Token counts, encodings and packing against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import byte_pairs, packing, queries
from eventide.llm.splits import PIECES, blocks
from eventide.llm.token_counts import counted_documents, text_counter, token_count
from eventide.sources.tables import read_table

ALPHABET = list("aeinorst THE'sdlm..,!  \n\t\r0129³½éßñ漢🙂  ́\x1c\x85") + ["'s", "'ll", "<|endoftext|>", "    "]


def random_texts(n: int) -> list[str]:
    """Texts of random characters, made up for the tests."""
    pick = random.Random(4)
    return ["".join(pick.choices(ALPHABET, k=pick.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def plain_encoding(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def test_transducer_counts_like_the_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), text_counter(path)
    texts = [*random_texts(4000), "x" * 5000, " " * 5000 + "y", "ab" * 3000, "=" * 300]
    wanted = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [counter.count(text) for text in texts] == wanted


def test_chunks_of_long_texts_add_up_to_the_library(spark, tokenizer_dir, odd_docs):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = [r.text for r in odd_docs.select("text").collect()]
    unbroken = ["x" * 300, "漢字。" * 90, " " * 200, "a" + " " * 200 + "b", "=" * 150 + "'s" * 40, "<|endoftext|>" * 20]
    texts = [*odd, *unbroken, *unbroken, *random_texts(300), " ".join(random_texts(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_tokens long, text string")
    wanted = {i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts)}
    for chunk_chars in (7, 64):
        found = counted_documents(docs, path, chunk_chars=chunk_chars).select("row.n_tokens", "n_tokens").collect()
        assert len(found) == len(texts)
        assert {row[0]: row[1] for row in found} == wanted
    assert counted_documents(docs.limit(0), path).count() == 0


def test_token_counts_of_tables(spark, data_root, tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    docs = {r.doc_id: r.text or "" for r in read_table(spark, f"{data_root}/odd", "documents").collect()}
    found = queries.document_token_counts(spark, f"{data_root}/odd", tokenizer_dir).collect()
    assert len(found) == len(docs)
    for row in found:
        n = len(library.encode(docs[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(docs[row.doc_id].encode()), n, n > 512)


def test_cuts_of_long_texts_change_no_token(plain_encoding):
    for text in [" ".join(random_texts(300)), "a  b " * 500, "x" + " " * 9000 + "y z", "q" * 700, "z" + "\n" * 5000]:
        parts = list(blocks(text, 64))
        assert "".join(part for part, _ in parts) == text
        ids = [i for part, single in parts for i in (plain_encoding._encode_single_piece if single else plain_encoding.encode_ordinary)(part)]
        assert ids == plain_encoding.encode_ordinary(text)


def test_very_long_white_space_is_encoded(plain_encoding, tokenizer_dir):
    own = byte_pairs.encoding(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    text = "a" + " " * 2_000_000 + "b"
    assert own.decode(byte_pairs.encode(text, own)) == text


def test_byte_pairs_round_trip(spark, data_root, tokenizer_dir, plain_encoding, odd_docs):
    docs = {r.doc_id: r.text or "" for r in read_table(spark, f"{data_root}/odd", "documents").collect()}
    for row in queries.byte_pair_round_trips(spark, f"{data_root}/odd", tokenizer_dir).collect():
        ids = plain_encoding.encode_ordinary(docs[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(docs[row.doc_id].encode()).hexdigest()
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decoded_bytes(byte_pairs.token_ids(F.col("text"), path), path)
    for row in odd_docs.select("text", decoded.alias("decoded")).collect():
        assert bytes(row.decoded) == (row.text or "").encode()


def check_packing(rows: list, ids: dict, id_col: str = "doc_id") -> None:
    """Pieces cover every document in order, and sequences have no gap and at most 2048 tokens."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row[id_col]].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert set(pieces) == set(ids)
    for key, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        starts = range(0, len(ids[key]), 2048)
        assert [(r.piece, r.start) for r in own] == list(enumerate(starts))
        for row in own:
            part = ids[key][row.start : row.start + 2048]
            assert (row.length, row.ids_crc32) == (len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048


def test_packed_sequences_of_tables(spark, data_root, tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    docs = read_table(spark, f"{data_root}/odd", "documents").collect()
    ids = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs}
    rows = queries.packed_sequences(spark, f"{data_root}/odd", tokenizer_dir).collect()
    check_packing(rows, ids)
    least = -(-sum(map(len, ids.values())) // 2048)
    assert len({r.sequence_id for r in rows}) <= 1.02 * least


def test_packing_over_several_rounds(spark):
    pieces = spark.range(3000).select("id", (F.pmod(F.xxhash64("id"), F.lit(900)) + 1).alias("length"))
    rows = packing.pack(pieces, task_pieces=100).collect()
    assert sorted(r.id for r in rows) == list(range(3000))
    filled = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 2048
    assert len(filled) <= 1.02 * sum(r.length for r in rows) / 2048 + 1


def test_tasks_stay_small_when_pieces_leave_sequences_half_empty(spark, monkeypatch):
    best_fit = packing.best_fit

    def small_best_fit(lengths, capacity):
        assert len(lengths) <= 200
        return best_fit(lengths, capacity)

    monkeypatch.setattr(packing, "best_fit", small_best_fit)
    length = F.when(F.col("id") % 100 == 0, 900).otherwise(1100).cast("bigint")
    pieces = spark.range(3000).select("id", length.alias("length"))
    rows = packing.pack(pieces, task_pieces=100).collect()
    assert sorted(r.id for r in rows) == list(range(3000))
    assert len({r.sequence_id for r in rows}) == 2970


def test_word_ids_match_whole_texts(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, words = Tokenizer.from_file(path), packing.word_ids(path)
    for text in random_texts(3000):
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_word_ids_of_many_texts_at_once(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, words = Tokenizer.from_file(path), packing.word_ids(path)
    # Texts made up for the test: plain words, none at all, and the character that marks where a word ends.
    for texts in ([], [None, ""], ["漢字", "é漢"], [*random_texts(500), None, "a\x01b c", "don't x's, Plain Words!\n" * 50]):
        ids, bounds = words.of_texts(pa.array(texts, pa.string()))
        found = [ids[start:end].tolist() for start, end in pairwise(bounds)]
        assert found == [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_each_word_of_a_block_is_encoded_once_and_then_forgotten(tokenizer_dir, monkeypatch):
    words = packing.WordIds(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    encode, given = words._ranks, []
    monkeypatch.setattr(words, "_ranks", lambda parts: given.append(parts) or encode(parts))
    for _ in range(2):
        words.of_texts(pa.array(["low tide high tide", "tide low"] * 100))
    assert [sorted(parts.split()) for parts in given] == [["high", "low", "tide"]] * 2


def test_odd_and_empty_tables(odd_docs, tokenizer_dir):
    json_path, word_path = (os.path.join(tokenizer_dir, n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    library = Tokenizer.from_file(json_path)
    for row in odd_docs.select("text", token_count(F.col("text"), json_path).alias("found")).collect():
        assert row.found == len(library.encode(row.text or "", add_special_tokens=False).ids)
    assert packing.pack_documents(odd_docs, word_path).where("piece = 0").count() == odd_docs.count()
    assert packing.pack_documents(odd_docs.limit(0), word_path).count() == 0
