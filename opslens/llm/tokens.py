"""Encoding whole texts with a Hugging Face ``tokenizers`` file inside Spark tasks.

A text's ids come as little-endian bytes, which join, slice and checksum
without a Python object per token. Tokenizers that drop white space encode
each white-space separated word on its own, so a task encodes a word once and
reuses its ids; the result equals encoding the text in one piece.
"""

from __future__ import annotations

import functools
import os
import re
import string
import unicodedata
from array import array

import numpy as np

CACHED_WORDS = 400_000  # the word cache restarts beyond this size; ids stay the same


# Punctuation that ends a word is a piece of its own, so "word" and "word." can share the word's ids.
FINAL_PUNCTUATION = re.compile(rb"[!-/:-@\[-`{-~](?<=[0-9a-z].)[!-/:-@\[-`{-~]*(?=\s|\Z)")
PROBE_WORDS = ("a", "the", "tokenization", "zzxqv", "\u00fcber", "canci\u00f3n", "\u4e2d\u6587")


def byte_characters() -> dict[int, int]:
    """Characters that stand for single bytes in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class WordIds(dict):
    """The ids of words as bytes, encoded when first asked for."""

    def __init__(self, tokenizer, dtype: np.dtype) -> None:
        super().__init__()
        self._tokenizer, self._kind = tokenizer, dtype.char
        self._tokenize, self._characters = tokenizer.model.tokenize, byte_characters()
        # Where lower-case words reach the model unchanged, they can skip the tokenizer's text steps.
        self._direct = all(self._plain(w) == self._full(w) for w in PROBE_WORDS)

    def _full(self, word: str) -> bytes:
        return array(self._kind, self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _plain(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._characters)
        return array(self._kind, [t.id for t in self._tokenize(word)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(string.punctuation)
        if len(stem) < len(text) and stem.lower().isalpha():
            ids = self[word] = self[stem.encode()] + self[text[len(stem):].encode()]
            return ids
        simple = self._direct and text.isalpha() and (
            text.isascii() or text == text.lower() and unicodedata.is_normalized("NFC", text))
        ids = self[word] = self._plain(text) if simple else self._full(text)
        return ids


class TextEncoder:
    """Encodes UTF-8 texts to token ids.

    ``word_by_word`` may only be set for tokenizers that lower-case texts, drop
    white space and keep letters apart from punctuation. Special tokens are
    never added, and null texts are encoded as empty.
    """

    def __init__(self, tokenizer_file: str, *, word_by_word: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = id_type(self._tokenizer.get_vocab_size())
        self._special = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._ids_of = WordIds(self._tokenizer, self.dtype) if word_by_word else None

    def _whole(self, text: bytes) -> bytes:
        return np.array(self._tokenizer.encode(text.decode(), add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text, as bytes of ``dtype``."""
        if self._ids_of is None:
            return [self._whole(t or b"") for t in texts]
        if len(self._ids_of) > CACHED_WORDS:
            self._ids_of.clear()
        out, ids_of = [], self._ids_of.__getitem__
        for text in texts:
            lower = (text or b"").lower()
            # Texts that spell out a special token are rare and go through the tokenizer whole.
            out.append(self._whole(text) if any(s in lower for s in self._special) else
                       b"".join(map(ids_of, FINAL_PUNCTUATION.sub(rb" \g<0>", lower).split())))
        return out


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str, word_by_word: bool) -> TextEncoder:
    """The encoder of this Python worker; the tasks it runs one after the other share the words met so far."""
    return TextEncoder(tokenizer_file, word_by_word=word_by_word)


def id_type(n_ids: int) -> np.dtype:
    """The narrowest little-endian unsigned type that holds ids below ``n_ids``."""
    return np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")
