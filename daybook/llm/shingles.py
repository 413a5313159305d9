"""Sets of five-word shingles of texts, as 64-bit hashes, computed over whole Arrow batches with numpy.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A text with fewer than five words has its whole word sequence as one
shingle; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from daybook.llm.work import blocks_of

WORDS = 5
PLACES = 4096  # letters of a word further on than this reuse the factors of earlier places


def _factors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fixed random 64-bit codes of the bytes (0 for white space), and odd factors for letter and word places."""
    rng = np.random.default_rng(75)
    codes = rng.integers(1, 2**63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[[32, *range(9, 14)]] = 0
    return codes, rng.integers(1, 2**63, PLACES, dtype=np.uint64) | np.uint64(1), rng.integers(1, 2**63, WORDS + 1, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all others; different numbers stay different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block of texts, and for each text (and the end) the number of its first word."""
    codes, letters, _ = _factors()
    block = codes[data[at[0] : at[-1]]]
    inside = block != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    own = at - at[0]
    first = own[:-1][own[:-1] < len(block)]
    begins[first] = inside[first]  # a word ends with its text
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    place = np.arange(len(block))
    place[starts[0] :] -= np.repeat(starts, np.diff(starts, append=len(block)))
    return mix(np.add.reduceat(block * letters[place % PLACES], starts)), np.searchsorted(starts, own)


def shingle_sets(data: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a batch, in order."""
    _, _, places = _factors()
    for lo, hi in blocks_of(at, 1 << 20):
        words, borders = word_hashes(data, at[lo : hi + 1])
        n = len(words) - WORDS + 1
        runs = np.zeros(max(n, 0), np.uint64)
        for k in range(WORDS if n > 0 else 0):
            runs += words[k : k + n] * places[k]
        runs = mix(runs)
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            if b - a >= WORDS:
                yield np.unique(runs[a : b - WORDS + 1])
            elif b > a:
                # The factor for the length tells a short text's only shingle from those of five words.
                yield mix((words[a:b] * places[: b - a]).sum(keepdims=True) + places[WORDS] * np.array([b - a], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
