"""Words of a text as bytes and as numbers, for operators that scan whole texts in Python."""

from __future__ import annotations

import numpy as np
import xxhash

# Letters A-Z in lower case, digits and bytes beyond ASCII as they are, all else a blank.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

_CACHED_WORDS = 500_000


def plain_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_PLAIN).split()


class WordHashes(dict):
    """64-bit hashes of words; words met before come from memory, which stays bounded."""

    def __missing__(self, word: bytes | str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list) -> np.ndarray:
        if len(self) > _CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


# One cache per Python worker, kept between tasks.
word_hashes = WordHashes()
