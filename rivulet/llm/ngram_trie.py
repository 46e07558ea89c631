"""Two neighbouring levels of a compact n-gram trie in memory-mapped arrays.

Contexts are the upper level, the words that follow each the lower.  Both
levels are rising sequences in Elias-Fano form: the low bits of every value
packed one after the other, the high bits as a bit vector that counts in
unary.  A successor's value is its context's place in the upper level followed
by the word's number, so that the whole lower level rises.  A third such
sequence points from each context to its first successor; a word is searched
between its context's pointer and the next.
Probabilities are kept as one byte on a logarithmic scale.
"""

from __future__ import annotations

import math
import os

import numpy as np

WORD_BITS = np.uint64(32)


def codes_per_decade(least: float) -> float:
    """A scale, at most 32, on which codes 255 to 1 reach from 1 down to the probability ``least``."""
    return min(32.0, -254 / math.log10(least))


def encode_probability(p: np.ndarray, per_decade: float) -> np.ndarray:
    return np.clip(np.rint(255 + per_decade * np.log10(np.maximum(p, 1e-30))), 1, 255).astype(np.uint8)


def probabilities(per_decade: float) -> np.ndarray:
    """What each code stands for; code 0 is an unseen word."""
    return np.where(np.arange(256) == 0, 0.0, 10.0 ** ((np.arange(256) - 255.0) / per_decade))


def mapped(values: np.ndarray, folder: str, name: str) -> np.ndarray:
    """``values`` as a read-only memory-mapped file."""
    path = os.path.join(folder, name)
    values.tofile(path)
    return np.memmap(path, values.dtype, "r").view(np.ndarray) if len(values) else values


class EliasFano:
    """A rising sequence of distinct unsigned 64-bit values."""

    def __init__(self, values: np.ndarray, folder: str, name: str):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.low_bits = min(56, max(0, (top // max(1, self.size)).bit_length() - 1))
        shift = np.uint64(self.low_bits)
        high = (values >> shift).astype(np.int64)
        self.buckets = int(high[-1]) + 1 if self.size else 0
        bits = np.zeros(-(-(self.size + self.buckets + 1) // 64) * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        self.high = mapped(np.packbits(bits, bitorder="little").view("<u8"), folder, name + ".high")
        zeros = 64 - np.bitwise_count(self.high).astype(np.int64)
        self.zeros = mapped(np.concatenate([[0], np.cumsum(zeros)]).astype(np.uint32), folder, name + ".zeros")
        packed = []
        if self.low_bits:
            step = 1 << 18  # a multiple of eight values fills whole bytes
            packed = [np.packbits(np.unpackbits(values[i:i + step].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                                bitorder="little")[:, :self.low_bits].ravel(), bitorder="little")
                      for i in range(0, self.size, step)]
        used = sum(map(len, packed))
        packed.append(np.zeros(-used % 8 + 16, np.uint8))  # whole words, and one more to read across their borders
        self.low = mapped(np.concatenate(packed).view("<u8"), folder, name + ".low")

    def _low(self, at: np.ndarray) -> np.ndarray:
        """Low bits of the values at these places."""
        bit = at * self.low_bits
        first, shift = bit >> 6, (bit & 63).astype(np.uint64)
        word = (self.low[first] >> shift) | (self.low[first + 1] << (np.uint64(63) - shift) << np.uint64(1))
        return word & np.uint64((1 << self.low_bits) - 1)

    def _select(self, nth: np.ndarray, ones: bool) -> np.ndarray:
        """Places in the bit vector of its nth ones or zeros, counted from 0."""
        before = np.arange(len(self.zeros)) * 64 - self.zeros if ones else self.zeros
        block = np.searchsorted(before, nth, "right") - 1
        word, left = self.high[block] if ones else ~self.high[block], nth - before[block]
        place = np.zeros(len(nth), np.int64)
        left = left.astype(np.uint8)
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(word & np.uint64((1 << width) - 1))
            up = left >= count
            left -= count * up
            step = up * np.uint8(width)
            place += step
            word >>= step
        return block * 64 + place

    def _bucket(self, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end of the values with these high bits: a run of ones in the bit vector between two zeros."""
        zero = np.where(bucket > 0, self._select(np.maximum(bucket - 1, 0), False), -1)
        start = zero + 1
        first = start - bucket
        room = 64 - (start & 63)
        others = ~(self.high[start >> 6] >> (start & 63).astype(np.uint64))
        run = np.bitwise_count((others & -others) - np.uint64(1)).astype(np.int64)
        longer = np.flatnonzero(run >= room)  # the run goes on in the next word
        run[longer] = self._select(bucket[longer], False) - start[longer]
        return first, first + run

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at these places."""
        high = self._select(places, True) - places
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | self._low(places)

    def find(self, values: np.ndarray, first: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Place of each value in the sequence, -1 for those not in it; looked for from ``first`` to before ``end`` if given."""
        result = np.full(len(values), -1, np.int64)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        asked = np.flatnonzero((high >= 0) & (high < self.buckets))
        if not len(asked):
            return result
        want = values[asked] & np.uint64((1 << self.low_bits) - 1)
        low, high_end = self._bucket(high[asked])
        if first is not None:
            low, high_end = np.maximum(low, first[asked]), np.minimum(high_end, end[asked])
        while len(asked):
            going = low < high_end
            asked, want, low, high_end = asked[going], want[going], low[going], high_end[going]
            middle = (low + high_end) >> 1
            value = self._low(middle)
            equal = value == want
            result[asked[equal]] = middle[equal]
            low = np.where(value < want, middle + 1, low)
            high_end = np.where(value < want, high_end, np.where(equal, low, middle))
        return result


def taken(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The values at these places, 0 for place -1."""
    result = np.zeros(len(places), values.dtype)
    result[places >= 0] = values[places[places >= 0]]
    return result


class Trie:
    """Words that follow contexts, with discounted probabilities and what each context leaves to unseen words."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, totals: np.ndarray,
                 discount: float, per_decade: float, folder: str):
        """One entry per seen pair, repeated pairs adding up: context, word's number, count, context's total."""
        known, first, place = np.unique(contexts, return_index=True, return_inverse=True)
        keys, pair = np.unique((place.astype(np.uint64) << WORD_BITS) | words.astype(np.uint64), return_inverse=True)
        count = np.bincount(pair, counts, len(keys))
        total = np.maximum(totals[first], 1).astype(float)
        owner = (keys >> WORD_BITS).astype(np.int64)
        starts = np.searchsorted(owner, np.arange(len(known) + 1)).astype(np.uint64)
        self.contexts = EliasFano(known, folder, "contexts")
        self.words = EliasFano(keys, folder, "words")
        self.pointers = EliasFano(starts, folder, "pointers")
        self.codes = mapped(encode_probability((count - discount) / total[owner], per_decade), folder, "codes")
        self.left = mapped(encode_probability(discount * np.diff(starts) / total, per_decade), folder, "left")
        self.counts = mapped(count.astype(np.int64), folder, "counts")

    def search(self, contexts: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of contexts, and of the words asked for, ``sizes`` of them per context in order; -1 for unseen ones."""
        place = self.contexts.find(contexts)
        first, end = np.zeros((2, len(contexts)), np.int64)
        first[place >= 0] = self.pointers.at(place[place >= 0])
        end[place >= 0] = self.pointers.at(place[place >= 0] + 1)
        owner = np.repeat(place, sizes)
        known = np.flatnonzero(owner >= 0)
        at = self.words.find((owner[known].astype(np.uint64) << WORD_BITS) | words[known].astype(np.uint64),
                             np.repeat(first, sizes)[known], np.repeat(end, sizes)[known])
        found = np.full(len(words), -1, np.int64)
        found[known] = at
        return place, found

    def look_up(self, contexts: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what each context leaves, and of the words asked for, ``sizes`` of them per context in order."""
        place, found = self.search(contexts, sizes, words)
        return taken(self.left, place), taken(self.codes, found)
