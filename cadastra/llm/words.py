"""Word splitting and word hashing for operators that run inside tasks.

Texts are handled as UTF-8 bytes: both word classes used here are unions of
ASCII classes and "every non-ASCII character", so splitting bytes gives the
same words as splitting characters, several times faster.
"""

from __future__ import annotations

import numpy as np
import xxhash

# A-Z become a-z; digits, letters and non-ASCII bytes stay; all else is a gap.
ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of digits, ASCII letters and non-ASCII characters."""
    return text.encode().translate(ALPHANUMERIC).split() if text else []


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, A-Z lower-cased."""
    return text.encode().lower().split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, kept while the vocabulary stays small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word shingles.

    A text of fewer words is one shingle; one without words has none.
    """
    if not words:
        return np.empty(0, np.uint64)
    h = hashes.of(words)
    size = min(size, len(h))
    value = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        value = mix(value + h[i:len(h) - size + 1 + i])
    return np.unique(value)
