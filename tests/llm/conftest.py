"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

WORDS = "the tide rose over a low stone wall and ran along old lanes to where boats lay waiting for morning".split()


def prose(seed: int, n_words: int) -> str:
    """Invented text in which two seeds share hardly any run of three words."""
    return " ".join(f"{WORDS[(i * i + seed * 7 + i * seed) % len(WORDS)]}{(i * 31 + seed * 17) % 97}" for i in range(n_words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with NULLs, empty and long texts, copies, a repeated row and columns with clashing names."""
    long = prose(5, 40_000)
    rows = [
        (1, prose(1, 60), "en"),
        (2, prose(1, 60).upper(), "en"),
        (3, prose(1, 59) + " changed", None),
        (4, prose(2, 60), "en"),
        (4, prose(2, 60), "en"),
        (5, None, "en"),
        (6, "", None),
        (7, " \n\t ", "en"),
        (8, long, "en"),
        (9, long + " end", "en"),
        (None, prose(3, 30), "en"),
        (None, None, None),
        (10, "two words", "en"),
        (11, "Two  Words", "en"),
        (12, "Ünï ÇÖDÉ ß Σ 漢字 🙂 <|endoftext|> don't x's ''s 12 ³   z", "xx"),
        (13, "1234 5678 --- !!!", "en"),
    ]
    extra = [(i, text, lang, "s", i, "r", "k", 1, b"d", 2, "g", True) for i, text, lang in rows]
    names = "doc_id text lang source id row keys n digest score group_digest kept".split()
    kinds = "bigint string string string bigint string string int binary int string boolean".split()
    return spark.createDataFrame(extra, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    import os

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return folder
