"""CRC-32 of every run of one to three words, without building the strings.

The CRC of joined bytes follows from those of the parts: appending a word of known
length turns the state of what stands before it by a fixed linear map and
adds the word's own CRC.  So each word is hashed once, and its runs cost a few table look-ups.
A head vocabulary brings the CRCs of frequent words and of frequent pairs ready-made; all
other words and pairs are worked out when met.  Both ways give the same values.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain

import numpy as np

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a blank.
LOWER = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
# Appended lengths for which the map is tabulated; longer words are hashed with what precedes them.
LONGEST = 64
MAX_WORDS = 1_000_000
PAIR_SLOTS = 1 << 18


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case; a null text has none."""
    return text.encode("utf-8", "replace").translate(LOWER).split() if text else []


def _append_tables() -> np.ndarray:
    """``[n, k, v]``: what byte ``k`` of a state, if ``v``, becomes once ``n`` bytes follow."""
    tables = np.zeros((LONGEST + 1, 4, 256), np.uint32)
    for n in range(LONGEST + 1):
        zeros = bytes(n)
        none = zlib.crc32(zeros)
        single = [[zlib.crc32(zeros, 1 << (8 * k + bit)) ^ none for bit in range(8)] for k in range(4)]
        for bit in range(8):
            tables[n, :, 1 << bit:2 << bit] = tables[n, :, :1 << bit] ^ np.array(single, np.uint32)[:, bit:bit + 1]
    return tables


@dataclass
class Head:
    """Frequent words, most frequent first, with their CRCs, and frequent pairs of them."""

    words: list[bytes] = field(default_factory=list)
    pairs: list[tuple[bytes, bytes]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.states = [zlib.crc32(w) for w in self.words]
        number = {w: k for k, w in enumerate(self.words)}
        self.pair_keys, self.pair_states = np.full(PAIR_SLOTS, -1), np.zeros(PAIR_SLOTS, np.uint32)
        for a, b in reversed(self.pairs):  # of two pairs in one slot the more frequent stays
            if a in number and b in number:
                key = number[a] * len(self.words) + number[b]
                self.pair_keys[key % PAIR_SLOTS] = key
                self.pair_states[key % PAIR_SLOTS] = zlib.crc32(a + b" " + b)


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def number_words(texts: list[str | None], numbers: _Numbers) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of words, and the numbers of all words in a row."""
    split = [words_of(text) for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    return counts, np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))


class NgramHasher:
    """Hashes texts with the help of a head vocabulary."""

    def __init__(self, head: Head) -> None:
        self.head, self.tables = head, _append_tables()
        self._restart()

    def _restart(self) -> None:
        self.numbers = _Numbers((w, k) for k, w in enumerate(self.head.words))
        self.words, self.states = list(self.head.words), np.array(self.head.states, np.uint32)
        self.spaced = np.array([zlib.crc32(b" " + w) for w in self.words], np.uint32)
        self.sizes = np.array([len(w) + 1 for w in self.words], np.int64)

    def _learn(self) -> None:
        new = [w for w, _ in zip(reversed(self.numbers), range(len(self.numbers) - len(self.words)), strict=False)][::-1]
        self.words += new
        self.states = np.append(self.states, np.fromiter(map(zlib.crc32, new), np.uint32, len(new)))
        self.spaced = np.append(self.spaced, np.fromiter((zlib.crc32(b" " + w) for w in new), np.uint32, len(new)))
        self.sizes = np.append(self.sizes, np.fromiter(map(len, new), np.int64, len(new)) + 1)

    def _append(self, states: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The states once a space and another word follow each."""
        sizes = self.sizes[following]
        rows = np.minimum(sizes, LONGEST)
        out = self.spaced[following]
        for k in range(4):
            out = out ^ self.tables[rows, k, states >> np.uint32(8 * k) & np.uint32(255)]
        for at in np.flatnonzero(sizes > LONGEST):
            out[at] = zlib.crc32(b" " + self.words[following[at]], int(states[at]))
        return out

    def hash(self, texts: list[str | None]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Each text's number of words, and for runs of one, two and three words
        ``(text number, CRC)`` of all of them."""
        if len(self.numbers) > MAX_WORDS:
            self._restart()
        counts, numbers = number_words(texts, self.numbers)
        self._learn()
        text = np.repeat(np.arange(len(texts)), counts)
        found = [(text, states := self.states[numbers])]
        n_head, joined = len(self.head.words), text[1:] == text[:-1]
        first, second = numbers[:-1][joined], numbers[1:][joined]
        keys = np.where((first < n_head) & (second < n_head), first * n_head + second, -2)
        slots = keys % PAIR_SLOTS
        known = self.head.pair_keys[slots] == keys
        pairs = np.zeros(len(joined), np.uint32)
        pairs[joined] = np.where(known, self.head.pair_states[slots], 0)
        rest = np.flatnonzero(joined)[~known]
        pairs[rest] = self._append(states[rest], numbers[rest + 1])
        found.append((text[1:][joined], pairs[joined]))
        triples = np.flatnonzero(joined[1:] & joined[:-1])
        found.append((text[triples], self._append(pairs[triples], numbers[triples + 2])))
        return counts, found


class FrequentTerms:
    """Counts the words of texts, and the pairs of neighbouring words that a block of texts repeats."""

    def __init__(self) -> None:
        self.numbers, self.counts, self.pairs = _Numbers(), np.zeros(0, np.int64), Counter()

    def add(self, texts: list[str | None]) -> None:
        sizes, numbers = number_words(texts, self.numbers)
        self.counts = np.pad(self.counts, (0, len(self.numbers) - len(self.counts))) + np.bincount(numbers, minlength=len(self.numbers))
        text = np.repeat(np.arange(len(sizes)), sizes)
        pairs, n = np.unique((numbers[:-1] << 32 | numbers[1:])[text[1:] == text[:-1]], return_counts=True)
        self.pairs.update(dict(zip(pairs[n > 1].tolist(), n[n > 1].tolist(), strict=True)))

    def most_frequent(self, share: float) -> list[tuple[bytes, bytes, int]]:
        """``(word, b"" or the next word, count)`` of all with that share of the words."""
        words, least = list(self.numbers), max(2, share * self.counts.sum())
        return ([(words[k], b"", int(self.counts[k])) for k in np.flatnonzero(self.counts >= least)]
                + [(words[pair >> 32], words[pair & 0xFFFFFFFF], n) for pair, n in self.pairs.items() if n >= least])
