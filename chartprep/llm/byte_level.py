"""Tokenizer files of the tokenizers library, and the letters that byte-level ones write text in."""

from __future__ import annotations

import os

#: Letters that every Unicode version and regular-expression library sorts alike.
LETTERS = "A-Za-zÀ-ÖØ-öø-ſ"
#: Byte-level vocabularies write these bytes as themselves, the others from U+0100 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTED]
_AS_WRITTEN = {b: b if b in _PRINTED else 256 + _OTHERS.index(b) for b in range(256)}


def as_written(piece: str) -> str:
    """A piece of text as a byte-level vocabulary writes it."""
    return piece.encode().decode("latin-1").translate(_AS_WRITTEN)


def load(path: str):
    """The tokenizer of a file, for whole texts and one thread."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
