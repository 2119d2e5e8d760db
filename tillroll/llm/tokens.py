"""Words of a text and their stable hashes, for operators that work on word sequences."""

from __future__ import annotations

import xxhash

MAX_CACHED_WORDS = 300_000


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and all other characters as they are."""
    return text.encode("utf-8", "surrogatepass").lower().split()


class WordHashes(dict):
    """Word to 64-bit hash, the same in every process; frequent words are looked up, not hashed."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(self) < MAX_CACHED_WORDS:
            self[word] = found
        return found
