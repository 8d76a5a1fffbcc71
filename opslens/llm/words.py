"""Words of a text as runs of letters, digits and non-ASCII characters, with A-Z in lower case."""

from __future__ import annotations

import numpy as np

from opslens.llm.hashing import prefix_sums, span_hashes

# Upper case becomes lower case; every other ASCII character that is no letter or digit separates words.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    line = b" " + (text or b"").translate(WORD_BYTES) + b" "
    edges = np.flatnonzero(np.diff(np.frombuffer(line, np.uint8) == 0x20)) + 1
    return span_hashes(prefix_sums(line), edges[::2], edges[1::2])
