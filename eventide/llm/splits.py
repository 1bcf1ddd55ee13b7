"""Cuts of long texts that don't change how a byte-level tokenizer splits them."""

from __future__ import annotations

from collections.abc import Iterator

import regex

#: How byte-level vocabularies split a text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 1 << 16

_LONG_SPACE = regex.compile(r"\p{White_Space}{4096,}")
_AFTER_WORD = regex.compile(r"[^\p{White_Space}](?=\p{White_Space})")


def blocks(text: str, block_chars: int = BLOCK_CHARS) -> Iterator[tuple[str, bool]]:
    """Parts that make up ``text``, each with whether it is one single piece.

    A piece holds white space only at its start, so a cut before white space that
    follows another character is always safe. All but the last character of a long
    run of white space is one piece (the whole run at the end of the text), and is
    given apart, since matching it needs stack space for every character.
    """
    if len(text) <= block_chars:
        yield text, False
        return
    done = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from _cut(text[done : run.start()], block_chars)
        yield text[run.start() : end], True
        done = end
    yield from _cut(text[done:], block_chars)


def _cut(text: str, block_chars: int) -> Iterator[tuple[str, bool]]:
    done = 0
    while len(text) - done > block_chars:
        found = _AFTER_WORD.search(text, done + block_chars)
        if not found:
            break
        yield text[done : found.end()], False
        done = found.end()
    if done < len(text):
        yield text[done:], False
