"""Words and word shingles as 64-bit hashes, for tasks that compare texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

TABLE_WORDS = 400_000
SLICE_CHARS = 1_000_000
LONGEST_TABLED = 64
ODD = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(32)


class WordHashes(dict):
    """64-bit hash of each word (bytes) met so far; emptied when it is full."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= LONGEST_TABLED:
            if len(self) >= TABLE_WORDS:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values, differently for each ``salt``."""
    x = (values ^ np.uint64(salt * 0xD6E8FEB86659FD93 % 2**64)) * ODD
    x ^= x >> SHIFT
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` words in a row; of all words where there are fewer."""
    count = max(len(words) - size + 1, 1 if len(words) else 0)
    value = np.zeros(count, np.uint64)
    for k in range(min(size, len(words))):
        value = mix(value + words[k : k + count], k + 1)
    return value


def ascii_words(text: str | None, *, lower: bool = True) -> list[bytes]:
    """The runs of characters other than ASCII white space, A-Z lower-cased."""
    body = (text or "").encode()
    return (body.lower() if lower else body).split()


def slices(texts: list[str]) -> Iterator[slice]:
    """Cut a batch of texts so that each part holds about ``SLICE_CHARS``
    characters, or one longer text, to bound the memory of array work."""
    start = held = 0
    for place, text in enumerate(texts):
        if held and held + len(text) > SLICE_CHARS:
            yield slice(start, place)
            start, held = place, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
