"""Words of many texts at once, as numpy arrays of hashes and byte offsets.

A word is a longest run of ASCII letters, digits and non-ASCII characters,
with A-Z read as a-z.  In UTF-8 every byte of a non-ASCII character is at least
0x80, so words can be found byte by byte without decoding.  Hashes are 64-bit
polynomials; callers that need certainty compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_WORD = np.zeros(256, bool)
IS_WORD[ord("0"):ord("9") + 1] = IS_WORD[ord("a"):ord("z") + 1] = IS_WORD[0x80:] = True
IS_WORD[ord("A"):ord("Z") + 1] = True

_BASE = 0x9E3779B97F4A7C15
BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]


def powers(n: int) -> np.ndarray:
    """``_BASE ** 0 .. _BASE ** (n - 1)`` modulo 2**64."""
    steps = np.full(max(n, 1), _BASE, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the offsets of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def portions(batches, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``text`` takes about ``max_bytes``; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column("text"))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """All words of a list of texts, in order."""

    data: np.ndarray     # bytes of all texts
    starts: np.ndarray   # byte offset of each word
    lengths: np.ndarray  # bytes of each word
    hashes: np.ndarray   # a hash of each word
    first: np.ndarray    # text i holds the words first[i] .. first[i + 1] - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def joined(self, start: int, stop: int) -> str:
        """Words ``start`` to ``stop - 1`` in lower case, separated by single spaces."""
        return b" ".join(
            LOWER[self.data[s:s + n]].tobytes() for s, n in zip(self.starts[start:stop], self.lengths[start:stop])
        ).decode("utf-8", "replace")

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``size`` consecutive words of one text, and each one's first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = self.hashes[:n].copy()
        for j, p in enumerate(powers(size)[1:], 1):
            total += self.hashes[j:j + n] * p
        ends = np.repeat(self.first[1:], self.counts())[:n]
        at = np.flatnonzero(np.arange(n) + size <= ends)
        return mixed(total[at]), at


def hash_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash consecutive runs of byte values, each of at least one byte."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    begins = np.cumsum(lengths) - lengths
    within = np.arange(len(values), dtype=np.int32) - np.repeat(begins.astype(np.int32), lengths)
    return mixed(np.add.reduceat(values * powers(int(lengths.max()))[within], begins))


def prefix_hashes(words: Words, longest: int) -> np.ndarray:
    """Hash the first ``longest`` bytes of each word (all of a shorter one)."""
    lengths = np.minimum(words.lengths, longest)
    begins = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) + np.repeat(words.starts - begins, lengths)
    return hash_runs(BYTE_VALUE[words.data[at]], lengths)


def find_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inside = IS_WORD[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False  # a word ends with its text
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    lengths = np.flatnonzero(inside & ~after[1:]) + 1 - starts
    return Words(data, starts, lengths, hash_runs(BYTE_VALUE[data[inside]], lengths), np.searchsorted(starts, offsets))
